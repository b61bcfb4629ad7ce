"""Plain course folders, as grading systems export them; all students are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from scorewright.plans import jobs


def write_course(root, course, homeworks, students, quizzes=(1,)):
    folder = os.path.join(root, course)
    os.makedirs(folder)
    items = [f"Homework {n}" for n in homeworks] + [f"Exam {n}" for n in (1, 2, 3)]
    headers = ["First Name", "Last Name", "SID", *(h for i in items for h in (i, f"{i} - Max Points", f"{i} - Submission Time"))]
    with open(os.path.join(folder, "hw_exam_grades.csv"), "w") as fh:
        fh.write(",".join(headers) + "\n")
        for k, (first, last, sid) in enumerate(students):
            cells = []
            for n, item in enumerate(items):
                handed_in = (k, n) != (1, 0)
                cells += [str(50.0 + k + n) if handed_in else "", "100", f"2019-09-{n + 1:02d} 08:00:00-07:00" if handed_in else ""]
            fh.write(",".join([first, last, sid, *cells]) + "\n")
    with open(os.path.join(folder, "roster.csv"), "w") as fh:
        fh.write("ID,Name,NetID,Email Address,Section\n")
        for k, (first, last, sid) in enumerate(students):
            fh.write(f'{k},"{last}, {first}",{sid.upper()} ,{first.upper()}@U.EDU,1\n')
    for n in quizzes:
        with open(os.path.join(folder, f"quiz_{n}_grades.csv"), "w") as fh:
            fh.write("Last Name,First Name,Email,Grade\n" + "".join(f"{last},{first},{first.lower()}@u.edu,11\n" for first, last, _ in students))


def test_folders_with_different_homeworks_are_graded_together(spark, scratch_dir):
    students = [("Ann", "Lee", "axl00001"), ("Bo", "Day", "bxd00002")]
    write_course(scratch_dir, "MATH 1", (1, 2, 3), students)
    write_course(scratch_dir, "MATH-2", range(1, 13), students[:1], quizzes=(1, 2))
    write_course(scratch_dir, "MATH-3", (1, 2, 4), students)
    rows = {(r.course_id, r.sid): r for r in jobs.grade_plain_folders(spark, scratch_dir).collect()}
    assert set(rows) == {("MATH 1", "axl00001"), ("MATH 1", "bxd00002"), ("MATH-2", "axl00001"), ("MATH-3", "axl00001"), ("MATH-3", "bxd00002")}
    ann, bo, many = rows["MATH 1", "axl00001"], rows["MATH 1", "bxd00002"], rows["MATH-2", "axl00001"]
    assert (ann.n_homeworks, many.n_homeworks) == (3, 12)
    assert ann.total_homework == pytest.approx((50 + 51 + 52) / 300) and ann.average_homework == ann.total_homework / 3
    assert bo.total_homework == pytest.approx((52 + 53) / 300)
    assert many.total_homework == pytest.approx(sum(range(50, 62)) / 1200)
    quiz = max(11 / 69, 1 / 5)
    exams = 0.05 * 0.53 + 0.1 * 0.54 + 0.15 * 0.55
    assert ann.final_score == pytest.approx(exams + 0.3 * quiz + 0.4 * 0.51)
    assert ann.last_submitted_at == dt.datetime(2019, 9, 6, 15, 0)
    assert rows["MATH-3", "bxd00002"].total_homework == bo.total_homework


def test_a_homework_without_its_maximum_fails(spark, scratch_dir):
    write_course(scratch_dir, "C", (1, 2), [("Ann", "Lee", "axl00001")])
    path = os.path.join(scratch_dir, "C", "hw_exam_grades.csv")
    with open(path) as fh:
        text = fh.read()
    with open(path, "w") as fh:
        fh.write(text.replace("Homework 2 - Max Points", "Remarks"))
    with pytest.raises(ValueError):
        jobs.grade_plain_folders(spark, scratch_dir)
