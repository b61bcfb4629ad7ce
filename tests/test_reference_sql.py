"""Every job that has reference SQL returns exactly what the SQL states, on the sample tables."""

from __future__ import annotations

import os

import pytest

from oracle import compare, duck
from scorewright.plans import jobs
from scorewright.plans import reference_sql as sql
from scorewright.streaming import jobs as streams

CASES = {
    "load_roster": (jobs.load_roster, sql.LOAD_ROSTER),
    "load_assignments": (jobs.load_assignments, sql.LOAD_ASSIGNMENTS),
    "load_quizzes": (jobs.load_quizzes, sql.LOAD_QUIZZES),
    "combine_students": (jobs.combine_students, sql.COMBINE_STUDENTS),
    "exam_scores": (jobs.exam_scores, sql.EXAM_SCORES),
    "homework_scores": (jobs.homework_scores, sql.HOMEWORK_SCORES),
    "quiz_scores": (jobs.quiz_scores, sql.QUIZ_SCORES),
    "grade_course": (jobs.grade_course, sql.GRADE_COURSE),
    "letter_grades": (jobs.letter_grades, sql.LETTER_GRADES),
    "score_components": (jobs.score_components, sql.SCORE_COMPONENTS),
    "letter_grades_mean_of_ratios": (jobs.letter_grades_mean_of_ratios, sql.LETTER_GRADES_MEAN_OF_RATIOS),
    "letter_grades_rounded": (jobs.letter_grades_rounded, sql.LETTER_GRADES_ROUNDED),
    "letter_grades_stripped_keys": (jobs.letter_grades_stripped_keys, sql.LETTER_GRADES_STRIPPED_KEYS),
    "student_lookup": (jobs.student_lookup, sql.STUDENT_LOOKUP),
    "grades_preview": (jobs.grades_preview, sql.GRADES_PREVIEW),
    "grade_course_stage_counts": (jobs.grade_course_stage_counts, sql.GRADE_COURSE_STAGE_COUNTS),
    "boundary_noise_audit": (jobs.boundary_noise_audit, sql.BOUNDARY_NOISE_AUDIT),
    "dropped_students": (jobs.dropped_students, sql.DROPPED_STUDENTS),
    "unmatched_quiz_rows": (jobs.unmatched_quiz_rows, sql.UNMATCHED_QUIZ_ROWS),
    "duplicate_quiz_grades": (jobs.duplicate_quiz_grades, sql.DUPLICATE_QUIZ_GRADES),
    "quarantine_invalid_rows": (jobs.quarantine_invalid_rows, sql.QUARANTINE_INVALID_ROWS),
    "course_grade_summary": (jobs.course_grade_summary, sql.COURSE_GRADE_SUMMARY),
    "mean_by_grade_section": (jobs.mean_by_grade_section, sql.MEAN_BY_GRADE_SECTION),
    "count_by_grade_section": (jobs.count_by_grade_section, sql.COUNT_BY_GRADE_SECTION),
    "distinct_sections": (jobs.distinct_sections, sql.DISTINCT_SECTIONS),
    "quiz_means": (jobs.quiz_means, sql.QUIZ_MEANS),
    "item_means": (jobs.item_means, sql.ITEM_MEANS),
    "item_catalog": (jobs.item_catalog, sql.ITEM_CATALOG),
    "section_enrollment": (jobs.section_enrollment, sql.SECTION_ENROLLMENT),
    "homework_trend": (jobs.homework_trend, sql.HOMEWORK_TREND),
    "completion_rates": (jobs.completion_rates, sql.COMPLETION_RATES),
    "submission_schedule": (jobs.submission_schedule, sql.SUBMISSION_SCHEDULE),
    "attach_item_constants": (jobs.attach_item_constants, sql.ATTACH_ITEM_CONSTANTS),
    "late_submission_counts": (jobs.late_submission_counts, sql.LATE_SUBMISSION_COUNTS),
    "score_histogram": (jobs.score_histogram, sql.SCORE_HISTOGRAM),
    "score_density": (jobs.score_density, sql.SCORE_DENSITY),
    "item_density": (jobs.item_density, sql.ITEM_DENSITY),
    "box_by_grade": (jobs.box_by_grade, sql.BOX_BY_GRADE),
    "box_by_grade_outliers": (jobs.box_by_grade_outliers, sql.BOX_BY_GRADE_OUTLIERS),
    "box_by_item": (jobs.box_by_item, sql.BOX_BY_ITEM),
    "box_by_item_outliers": (jobs.box_by_item_outliers, sql.BOX_BY_ITEM_OUTLIERS),
    "correlation_matrix": (jobs.correlation_matrix, sql.CORRELATION_MATRIX),
    "linear_fit": (jobs.linear_fit, sql.LINEAR_FIT),
    "derive_identity": (jobs.derive_identity, sql.DERIVE_IDENTITY),
    "export_roster": (jobs.export_roster, sql.EXPORT_ROSTER),
    "export_assignments": (jobs.export_assignments, sql.EXPORT_ASSIGNMENTS),
    "export_quizzes": (jobs.export_quizzes, sql.EXPORT_QUIZZES),
    "override_cells": (jobs.override_cells, sql.OVERRIDE_CELLS),
    "sorted_assignment_export": (jobs.sorted_assignment_export, sql.SORTED_ASSIGNMENT_EXPORT),
    "shuffled_quiz_export": (jobs.shuffled_quiz_export, sql.SHUFFLED_QUIZ_EXPORT),
    "apply_grade_events": (jobs.apply_grade_events, sql.APPLY_GRADE_EVENTS),
    "grade_course_resumable": (jobs.grade_course_resumable, sql.GRADE_COURSE),
    "grade_distribution_by_term": (jobs.grade_distribution_by_term, sql.GRADE_DISTRIBUTION_BY_TERM),
    "section_gap_report": (jobs.section_gap_report, sql.SECTION_GAP_REPORT),
    "quiz_difficulty": (jobs.quiz_difficulty, sql.QUIZ_DIFFICULTY),
    "needed_on_last_exam": (jobs.needed_on_last_exam, sql.NEEDED_ON_LAST_EXAM),
    "assessment_reliability": (jobs.assessment_reliability, sql.ASSESSMENT_RELIABILITY),
    "anonymous_release": (jobs.anonymous_release, sql.ANONYMOUS_RELEASE),
    "student_registry": (jobs.student_registry, sql.STUDENT_REGISTRY),
    "instructor_grade_summary": (jobs.instructor_grade_summary, sql.INSTRUCTOR_GRADE_SUMMARY),
    "advising_gaps": (jobs.advising_gaps, sql.ADVISING_GAPS),
    "student_transcripts": (jobs.student_transcripts, sql.STUDENT_TRANSCRIPTS),
    "grade_by_policy": (jobs.grade_by_policy, sql.GRADE_BY_POLICY),
    "grade_cell_history": (jobs.grade_cell_history, sql.GRADE_CELL_HISTORY),
    "ingest_grade_events": (streams.ingest_grade_events, sql.INGEST_GRADE_EVENTS),
    "stream_grade_cells": (streams.stream_grade_cells, sql.STREAM_GRADE_CELLS),
    "stream_daily_submissions": (streams.stream_daily_submissions, sql.STREAM_DAILY_SUBMISSIONS),
    "stream_late_events": (streams.stream_late_events, sql.STREAM_LATE_EVENTS),
}

# Jobs also checked on the small copy with nulls, repeated rows and repeated keys.
ODD_CASES = [
    "combine_students", "grade_course", "letter_grades_stripped_keys", "dropped_students",
    "unmatched_quiz_rows", "duplicate_quiz_grades", "quarantine_invalid_rows", "box_by_grade",
    "box_by_item", "score_histogram", "export_quizzes", "export_assignments", "apply_grade_events",
    "stream_grade_cells", "completion_rates", "attach_item_constants", "instructor_grade_summary",
    "advising_gaps", "student_transcripts", "grade_by_policy", "grade_cell_history",
    "needed_on_last_exam", "assessment_reliability", "anonymous_release", "student_registry",
]


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, small_con, name):
    job, query = CASES[name]
    problems = compare(job(spark, small_dir), small_con, query)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd sample next to the test data")
    job, query = CASES[name]
    problems = compare(job(spark, odd), duck(odd), query)
    assert not problems, "\n".join(problems)
