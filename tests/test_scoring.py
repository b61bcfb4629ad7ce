"""Exact scores on small tables built in the test, including edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from scorewright.functions.scoring import ceiling_percent, letter_grade
from scorewright.operators import combine, scoring
from scorewright.plans.grading import grade_course
from scorewright.policy import DEFAULT_POLICY, MEAN_OF_RATIOS, GradingPolicy

HW = [f"homework_{n}" for n in range(1, 11)]


def _homework_frame(spark, rows, maxima):
    """Rows of (sid, points for homework 1..k) with the same maxima; other homeworks absent (0 of 0)."""
    k = len(maxima)
    data = []
    for sid, pts in rows:
        rec = {"course_id": "C", "sid": sid}
        for n in range(1, 11):
            rec[f"homework_{n}"] = float(pts[n - 1]) if n <= k and pts[n - 1] is not None else None
            rec[f"homework_{n}_max_points"] = maxima[n - 1] if n <= k else 0
        data.append(rec)
    schema = "course_id string, sid string, " + ", ".join(
        f"homework_{n} double, homework_{n}_max_points int" for n in range(1, 11))
    return spark.createDataFrame(data, schema)


def test_homework_fixture(spark):
    df = _homework_frame(spark, [("a", [80, 90, 70]), ("b", [70, 80, 90]), ("c", [80, None, 70]),
                                 ("d", [None, 80, 90])], [10, 10, 10])
    got = {r.sid: r for r in scoring.homework_scores(df).collect()}
    assert got["a"].total_homework == pytest.approx(8.0)
    assert got["a"].average_homework == pytest.approx(0.8)
    assert got["a"].homework_score == pytest.approx(8.0)
    assert got["c"].total_homework == pytest.approx(5.0)
    assert got["d"].total_homework == pytest.approx(170 / 30)


def test_homework_average_is_total_over_count_by_default(spark):
    df = _homework_frame(spark, [("x", [10, 0])], [10, 90])
    r = scoring.homework_scores(df).first()
    assert r.total_homework == pytest.approx(0.1)
    assert r.average_homework == pytest.approx(0.01)
    assert r.homework_score == pytest.approx(0.1)
    mean = scoring.homework_scores(df, DEFAULT_POLICY.with_options(homework_average=MEAN_OF_RATIOS)).first()
    assert mean.average_homework == pytest.approx(0.1)  # (1.0 + 0.0 + eight 0/0 ratios of 0) / 10
    assert mean.homework_score == pytest.approx(0.1)


def test_mean_of_ratios_two_homework_policy(spark):
    policy = GradingPolicy(n_homeworks=2, homework_average=MEAN_OF_RATIOS)
    df = spark.createDataFrame([("C", "x", 10.0, 10, 0.0, 90)],
                               "course_id string, sid string, homework_1 double, homework_1_max_points int, "
                               "homework_2 double, homework_2_max_points int")
    r = scoring.homework_scores(df, policy).first()
    assert r.average_homework == pytest.approx(0.5)
    assert r.homework_score == pytest.approx(0.5)


def test_all_maxima_zero_scores_zero(spark):
    df = _homework_frame(spark, [("z", [5, 5])], [0, 0])
    assert scoring.homework_scores(df).first().total_homework == 0.0


def _quiz_frame(spark, rows):
    return spark.createDataFrame(
        [("C", sid, *g) for sid, g in rows],
        "course_id string, sid string, quiz_1 int, quiz_2 int, quiz_3 int, quiz_4 int, quiz_5 int")


def test_quiz_fixture(spark):
    df = _quiz_frame(spark, [("p", [8, 7, 9, 6, 8]), ("q", [6, 5, 9, 9, 7]), ("r", [4, 10, 11, 7, 10])])
    got = {r.sid: r for r in scoring.quiz_scores(df).collect()}
    assert got["p"].total_quizzes == pytest.approx(0.550725, abs=1e-6)
    assert got["p"].average_quiz_scores == pytest.approx(0.563718, abs=1e-6)
    assert got["p"].quiz_score == pytest.approx(0.563718, abs=1e-6)
    assert got["r"].total_quizzes == pytest.approx(0.608696, abs=1e-6)
    assert got["r"].average_quiz_scores == pytest.approx(0.602139, abs=1e-6)
    assert got["r"].quiz_score == pytest.approx(0.608696, abs=1e-6)


def test_missing_quiz_counts_zero(spark):
    df = _quiz_frame(spark, [("m", [11, None, 17, 14, 12])])
    r = scoring.quiz_scores(df).first()
    assert r.total_quizzes == pytest.approx(54 / 69)


def test_quiz_columns_must_match_policy(spark):
    df = spark.createDataFrame([("C", "s", 1, 2)], "course_id string, sid string, quiz_1 int, quiz_2 int")
    with pytest.raises(ValueError):
        scoring.quiz_scores(df)


def _letter_frame(spark, rows):
    return spark.createDataFrame(
        rows, "sid long, exam_1_score double, exam_2_score double, exam_3_score double, "
              "quiz_score double, homework_score double")


def test_letter_fixture_ceiling_noise(spark):
    df = _letter_frame(spark, [(1, 0.9, 0.85, 0.7, 0.95, 0.8), (2, 0.6, 0.65, 0.7, 0.75, 0.7)])
    got = {r.sid: r for r in scoring.letter_grades(df).collect()}
    assert got[1].final_score == 0.8400000000000001
    assert got[1].ceiling_score == 85
    assert got[1].final_grade == "B"
    assert got[2].ceiling_score == 71
    assert got[2].final_grade == "C"
    rounded = {r.sid: r for r in scoring.letter_grades(df, DEFAULT_POLICY.with_options(round_digits=6)).collect()}
    assert rounded[1].ceiling_score == 84
    assert rounded[1].final_grade == "B"


def test_letter_scale_edges(spark):
    values = [59, 60, 69, 70, 79, 80, 89, 90, 120, None]
    df = spark.createDataFrame([(v,) for v in values], "c long")
    got = [r.g for r in df.select(letter_grade(F.col("c"), DEFAULT_POLICY).alias("g")).collect()]
    assert got == ["F", "D", "D", "C", "C", "B", "B", "A", "A", None]


def test_ceiling_percent_rounding(spark):
    df = spark.createDataFrame([(0.84,), (0.07,)], "s double")
    raw = [r.c for r in df.select(ceiling_percent("s").alias("c")).collect()]
    rounded = [r.c for r in df.select(ceiling_percent("s", 6).alias("c")).collect()]
    assert raw == [math.ceil(0.84 * 100), math.ceil(0.07 * 100)]
    assert rounded == [84, 7]


def _tables(spark, export_rows, quiz_rows, roster_rows):
    from scorewright.sources import schemas

    roster = spark.createDataFrame(roster_rows, schemas.ROSTER)
    export = spark.createDataFrame(export_rows, schemas.ASSIGNMENT_GRADES)
    quizzes = spark.createDataFrame(quiz_rows, schemas.QUIZ_GRADES)
    return roster, export, quizzes


def _export_row(course, first, last, sid, hw=80.0, exam=90.0, exam_max=100):
    row = [course, first, last, sid]
    for _ in range(10):
        row += [hw, 100, None]
    for _ in range(3):
        row += [exam, exam_max, None]
    return tuple(row)


def test_grading_edge_cases(spark):
    """Made-up students: a padded roster key, a missed quiz, a zero exam maximum,
    a name mismatch, a duplicate quiz row and an auditor without a roster row."""
    roster_rows = [
        ("C", 1, "Doe, Jane", " ABC1 ", "JANE.DOE@U.EDU ", 2),
        ("C", 1, "Doe, Jane", "ABC1", "JANE.DOE@U.EDU", 1),
        ("C", 2, "Roe, Rick", "RR2", "RICK.ROE@U.EDU", 1),
        ("C", 3, "Poe, Pat", "PP3", "PAT.POE@U.EDU", None),
        ("C", 4, "Moe, Max", "MM4", "MAX.MOE@U.EDU", 3),
    ]
    export_rows = [
        _export_row("C", "Jane", "Doe", "ABC1"),
        _export_row("C", "Jane", "Doe", "abc1"),
        _export_row("C", "Rick", "Roe", "rr2", exam_max=0),
        _export_row("C", "Pat", "Poe", "pp3"),
        _export_row("C", "Maxine", "Moe", "mm4"),
        _export_row("C", "Al", "Aud", "aa9"),
    ]
    quiz_rows = [
        ("C", "quiz_1_grades.csv", "Doe", "Jane", "jane.doe@u.edu", 5),
        ("C", "quiz_1_grades.csv", "Doe", "Jane", "JANE.DOE@U.EDU", 9),
        ("C", "quiz_2_grades.csv", "Doe", "Jane", "jane.doe@u.edu", 15),
        ("C", "quiz_1_grades.csv", "Roe", "Rick", "rick.roe@u.edu", 11),
        ("C", "quiz_3_grades.csv", "Poe", "Pat", "pat.poe@u.edu", 17),
        ("C", "quiz_1_grades.csv", "Moe", "Max", "max.moe@u.edu", 11),
        ("C", "quiz_1_grades.csv", "Aud", "Al", "al.aud@u.edu", 11),
    ]
    roster, export, quizzes = _tables(spark, export_rows, quiz_rows, roster_rows)
    got = {r.sid: r for r in grade_course(roster, export, quizzes).collect()}
    assert sorted(got) == ["abc1", "pp3", "rr2"]
    jane = got["abc1"]
    assert jane.section == 1
    assert (jane.quiz_1, jane.quiz_2, jane.quiz_3) == (9, 15, 0)
    assert jane.exam_1_score == pytest.approx(0.9)
    rick = got["rr2"]
    assert rick.exam_1_score is None and rick.final_score is None and rick.final_grade is None
    assert got["pp3"].section == 0


def test_quiz_file_outside_policy_fails(spark):
    from scorewright.sources import schemas

    quizzes = spark.createDataFrame([("C", "quiz_6_grades.csv", "Doe", "Jane", "j@u.edu", 3)], schemas.QUIZ_GRADES)
    with pytest.raises(Exception, match="quiz file outside"):
        combine.load_quizzes(quizzes).collect()


def test_scoring_adds_no_exchange_or_python(spark, small_dir):
    from scorewright.plans import jobs

    plan = jobs.combine_students(spark, small_dir)
    scored = scoring.score_all(plan)
    before = plan._jdf.queryExecution().executedPlan().toString().count("Exchange")
    after = scored._jdf.queryExecution().executedPlan().toString()
    assert after.count("Exchange") == before
    assert "EvalPython" not in after


def test_graded_plan_scans_each_source_once(spark, small_dir):
    from scorewright.plans import jobs

    plan = jobs.graded_students(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 3
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
