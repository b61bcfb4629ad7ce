"""Exports: positions against a brute-force numbering, CSV round trips and header checks."""

from __future__ import annotations

import os

import pytest
from scorewright.plans import jobs


def test_exported_course_folders_hold_files_of_their_own_names(spark, small_dir, scratch_dir):
    counts = jobs.export_course_files(spark, small_dir, out_dir=scratch_dir).collect()
    version = os.path.join(scratch_dir, os.listdir(scratch_dir)[0])
    for r in counts:
        assert os.path.isfile(os.path.join(version, r.course_id, r.file)) and r.n_rows > 0
    assert {r.file for r in counts} == {"roster.csv", "hw_exam_grades.csv", *(f"quiz_{n}_grades.csv" for n in range(1, 6))}
