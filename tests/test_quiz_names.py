"""Quiz rows under other names than the export's; all students are made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest

from scorewright.operators.quiz_names import corrected_quizzes, known_students, misnamed_students
from scorewright.plans import grading, jobs
from scorewright.sources import schemas, sinks, tables


def test_reported_and_corrected_rows(spark):
    students = spark.createDataFrame([
        ("C", "a1", "ann@u", "Ann", "Lee"), ("C", "b2", "bo@u", "José", "Day"), ("C", "c3", "both@u", "Cy", "Orr"),
        ("C", "d4", "both@u", "Di", "Orr"), ("D", "a1", "ann@u", "Ann", "Lee"), ("C", "e5", None, "Ed", "Fox")],
        "course_id string, sid string, email string, first_name string, last_name string")
    rows = [("C", "quiz_1_grades.csv", "Lee", "Anne", "ann@u", 5), ("C", "quiz_1_grades.csv", "Lee", "Anne", "ann@u", 5),
            ("C", "quiz_2_grades.csv", "Lee", "Anne", " ANN@u", 6), ("C", "quiz_3_grades.csv", "Lee", "Ann", "ann@u ", 7),
            ("C", "quiz_1_grades.csv", "Day", "Jose\u0301", "Bo@u", 8), ("C", "quiz_2_grades.csv", "Day", "José", "bo@u", 8),
            ("C", "quiz_1_grades.csv", "Orr", "Cy", "both@u", 9), ("C", "quiz_1_grades.csv", "Fox", "Ted", None, 9),
            ("D", "quiz_1_grades.csv", "Lee", "Ann", "ann@u", 5), ("E", "quiz_1_grades.csv", "Lee", "Anne", "ann@u", None)]
    quizzes = spark.createDataFrame(rows, schemas.QUIZ_GRADES)
    found = {(r.sid, r.quiz_first_name, r.quiz_last_name): (r.n_quizzes, r.encoding_only, r.is_graded) for r in misnamed_students(students, quizzes).collect()}
    assert found == {("a1", "Anne", "Lee"): (2, False, False), ("b2", "Jose\u0301", "Day"): (1, True, True), ("d4", "Cy", "Orr"): (1, False, False)}
    fixed = [(c, f, "Lee", "Ann", "ann@u", g) if name == "Anne" and c == "C" else (c, f, last, "José", "bo@u", g) if name == "Jose\u0301" else
             (c, f, last, name, mail, g) for c, f, last, name, mail, g in rows]
    assert Counter(map(tuple, corrected_quizzes(students, quizzes).collect())) == Counter(fixed)


@pytest.mark.parametrize("size", ["small_dir", "medium_dir"])
def test_reported_students_are_graded_from_the_corrected_table(spark, scratch_dir, request, size):
    folder = request.getfixturevalue(size)
    report = jobs.repair_quiz_names(spark, folder, out_dir=scratch_dir).toPandas()
    corrected = sinks.read_current(spark, f"{scratch_dir}/quiz_grades")
    assert corrected.count() == tables.read_quiz_grades(spark, folder).count()
    roster, export = tables.read_roster(spark, folder), tables.read_assignment_grades(spark, folder)
    before = {(r.course_id, r.sid) for r in jobs.graded_students(spark, folder).select("course_id", "sid").collect()}
    after = {(r.course_id, r.sid) for r in grading.grade_course(roster, export, corrected).select("course_id", "sid").collect()}
    owners = known_students(roster, export).groupBy("course_id", "email").count().where("count > 1").collect()
    shared = {(r.course_id, r.email) for r in owners}
    assert len(report) and len(after) > len(before)
    for r in report.itertuples():
        assert r.is_graded == ((r.course_id, r.sid) in before)
        assert (r.course_id, r.sid) in after or (r.course_id, r.email) in shared


def test_only_misnamed_rows_are_grouped(spark, small_dir, capsys):
    students = known_students(tables.read_roster(spark, small_dir), tables.read_assignment_grades(spark, small_dir))
    misnamed_students(students, tables.read_quiz_grades(spark, small_dir)).explain()
    assert "Window" not in capsys.readouterr().out
