"""Keys of one person are found through chains of roster rows."""

from __future__ import annotations

from scorewright.operators.registry import student_registry


def test_a_chain_of_roster_rows_is_one_person(spark):
    roster = spark.createDataFrame(
        [("c1", 7, "Ab 1", "x@u.example"), ("c2", 5, "ab1", None), ("c3", 9, None, "X@u.example "), ("c4", 8, "", "")],
        "course_id string, id long, netid string, email_address string")
    export = spark.createDataFrame([("c5", "AB1"), ("c6", "guest"), ("c6", None)], "course_id string, sid string")
    quizzes = spark.createDataFrame([("c7", "x@u.example")], "course_id string, email string")
    found = {(r["kind"], r["value"]): (r["person_id"], r["n_ids"], r["n_courses"])
             for r in student_registry(roster, export, quizzes, export.limit(0)).collect()}
    person = (5, 3, 5)
    assert found == {("id", "7"): person, ("id", "5"): person, ("id", "9"): person, ("netid", "ab1"): person,
                     ("email", "x@u.example"): person, ("id", "8"): (8, 1, 1), ("netid", "guest"): (None, 0, 1)}
