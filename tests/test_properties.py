"""Properties of grading: row order and partitioning never change a grade; more points never lower one."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorewright.plans.grading import grade_course
from scorewright.sources import schemas

points = st.one_of(st.none(), st.integers(0, 110).map(float))


def _student_rows(i, hw, exams, quiz):
    sid = f"s{i:03d}"
    roster = ("C", i, f"Last{i}, First{i}", sid.upper(), f"first{i}.last{i}@u.edu".upper(), 1 + i % 3)
    export = ["C", f"First{i}", f"Last{i}", sid]
    for p in hw:
        export += [p, 100, None]
    for p in exams:
        export += [p, 100, None]
    quizzes = [("C", f"quiz_{n}_grades.csv", f"Last{i}", f"First{i}", f"first{i}.last{i}@u.edu", g)
               for n, g in enumerate(quiz, start=1) if g is not None]
    return roster, tuple(export), quizzes


students = st.lists(
    st.tuples(st.lists(points, min_size=10, max_size=10), st.lists(points, min_size=3, max_size=3),
              st.lists(st.one_of(st.none(), st.integers(0, 17)), min_size=5, max_size=5)),
    min_size=1, max_size=6)


def _frames(spark, data):
    roster, export, quizzes = [], [], []
    for i, (hw, ex, qz) in enumerate(data):
        r, e, q = _student_rows(i, hw, ex, qz)
        roster.append(r)
        export.append(e)
        quizzes += q
    return (spark.createDataFrame(roster, schemas.ROSTER), spark.createDataFrame(export, schemas.ASSIGNMENT_GRADES),
            spark.createDataFrame(quizzes, schemas.QUIZ_GRADES))


def _grades(df):
    return {r.sid: (r.final_score, r.final_grade) for r in df.select("sid", "final_score", "final_grade").collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(students)
def test_order_and_partitioning_do_not_matter(spark, data):
    roster, export, quizzes = _frames(spark, data)
    base = _grades(grade_course(roster, export, quizzes))
    shuffled = _grades(grade_course(roster.repartition(3).orderBy(F.rand(1)), export.repartition(2),
                                    quizzes.orderBy(F.rand(2)).repartition(4)))
    assert base == shuffled


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(students, st.integers(0, 9), st.integers(1, 30))
def test_more_points_never_lower_a_grade(spark, data, item, extra):
    roster, export, quizzes = _frames(spark, data)
    before = _grades(grade_course(roster, export, quizzes))
    col = f"homework_{item + 1}"
    more = export.withColumn(col, F.coalesce(F.col(col), F.lit(0.0)) + F.lit(float(extra)))
    after = _grades(grade_course(roster, more, quizzes))
    for sid, (score, _) in before.items():
        if score is not None:
            assert after[sid][0] >= score
