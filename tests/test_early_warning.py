"""Early warnings: error against the mean predictor, and no influence of later work."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewright.operators.regression import fit_linear
from scorewright.plans import early_warning as warning
from scorewright.plans import jobs
from scorewright.sources import tables


@pytest.fixture(scope="module")
def inputs(spark, medium_dir):
    return [read(spark, medium_dir) for read in (
        tables.read_roster, tables.read_assignment_grades, tables.read_quiz_grades, tables.read_course_offerings)]


def test_predictions_are_much_nearer_than_the_mean(spark, medium_dir, inputs):
    found = {(r.course_id, r.sid): r for r in jobs.early_warning(spark, medium_dir).collect()}
    offerings = inputs[3].toPandas()
    latest = offerings.sort_values(["first_homework_at", "term"]).iloc[-1]["term"]
    terms = offerings.set_index("course_id")["term"]
    graded = jobs.graded_students(spark, medium_dir).select("course_id", "sid", "final_score").toPandas()
    now = graded[graded["course_id"].map(terms) == latest]
    assert set(found) == set(zip(now["course_id"], now["sid"])) and len(found) == len(now)
    assert all(np.isfinite(r.predicted_score) and r.predicted_grade in "ABCDF" for r in found.values())
    known = now.dropna(subset="final_score")
    before = graded[graded["course_id"].map(terms) != latest]["final_score"].mean()
    errors = known["final_score"] - [found[key].predicted_score for key in zip(known["course_id"], known["sid"])]
    assert (errors**2).mean() ** 0.5 <= 0.6 * ((known["final_score"] - before) ** 2).mean() ** 0.5


def test_later_work_changes_no_prediction(spark, inputs):
    roster, assignments, quizzes, offerings = inputs
    term = offerings.orderBy(F.desc("first_homework_at"), F.desc("term")).first().term
    now = F.col("course_id").isin([r.course_id for r in offerings.where(F.col("term") == term).collect()])
    later = {c: F.when(now, F.lit(3)).otherwise(F.col(c)).cast(assignments.schema[c].dataType)
             for i in ("homework_7", "homework_10", "exam_2", "exam_3") for c in (i, f"{i}_max_points")}
    changed = quizzes.withColumn("grade", F.when(now & F.col("source_file").rlike("quiz_[345]"), 1).otherwise(F.col("grade")))
    one = warning.early_warning(roster, assignments, quizzes, offerings)
    other = warning.early_warning(roster.repartition(5), assignments.withColumns(later).repartition(3), changed, offerings)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, other.collect()))


def test_without_earlier_terms_there_are_no_warnings(inputs):
    roster, assignments, quizzes, offerings = inputs
    assert warning.early_warning(roster, assignments, quizzes, offerings.withColumn("term", F.lit("2030S"))).count() == 0
    assert warning.early_warning(roster, assignments, quizzes, offerings.where("false")).count() == 0


def test_regression_equals_least_squares(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(300, 3)).round(6)
    y = (x @ [1.5, -2, 0.25] + 0.7 + draw.normal(size=300) / 10).round(6)
    rows = [(*map(float, (*a, a[0])), float(b)) for a, b in zip(x, y)] + [(None, 1.0, 1.0, 1.0, 1.0)]
    model = fit_linear(spark.createDataFrame(rows, "a double, b double, c double, a_again double, y double"), ["a", "b", "c", "a_again"], "y")
    expected = np.linalg.lstsq(np.column_stack([np.ones(300), x]), y)[0]
    assert model.n == 300 and model.intercept == pytest.approx(expected[0])
    # A column given twice shares its weight.
    assert [2 * model.weights["a"], model.weights["b"], model.weights["c"]] == pytest.approx(expected[1:])
    assert model.weights["a"] == pytest.approx(model.weights["a_again"])
