"""Job entry points: each reads the stored course tables below ``data_dir`` and returns a DataFrame.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds one
Parquet folder per table (``roster.parquet``, ``assignment_grades.parquet``,
``quiz_grades.parquet``, ``grade_events.parquet``, ``course_offerings.parquet``).
The result is lazy unless the job's purpose is to write (the graded table,
exports); those write below the session's checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators import combine, scoring
from scorewright.plans import grading
from scorewright.policy import DEFAULT_POLICY, MEAN_OF_RATIOS
from scorewright.sources import tables


def _graded(spark: SparkSession, data_dir: str, policy=DEFAULT_POLICY, tolerant: bool = False) -> DataFrame:
    return grading.grade_course(
        tables.read_roster(spark, data_dir),
        tables.read_assignment_grades(spark, data_dir),
        tables.read_quiz_grades(spark, data_dir),
        policy,
        tolerant=tolerant,
    )


def graded_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graded table, computed lazily (for jobs that describe it)."""
    return _graded(spark, data_dir)


def _graded_table(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The inputs as they are now, graded, written once with the given columns (default: all) and read back.

    For statistics that scan the graded rows several times (ranks, fences,
    densities) or use the same scores in many expressions: the joins and scoring
    run once, and the plan of each statistic starts at a Parquet scan.
    """
    from scorewright.sources import sinks

    graded = _graded(spark, data_dir)
    return spark.read.parquet(sinks.publish(graded.select(*columns) if columns else graded, _table_dir(spark, "graded", data_dir)))


# ---------------------------------------------------------------- loading

def load_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows with login and e-mail upper-cased and stripped of white space."""
    return combine.load_roster(tables.read_roster(spark, data_dir))


def load_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows with points and maxima; submission times dropped."""
    return combine.load_assignments(tables.read_assignment_grades(spark, data_dir))


def load_quizzes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per quiz student with the best grade of each quiz."""
    return combine.load_quizzes(tables.read_quiz_grades(spark, data_dir))


def combine_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students present in roster, export and quiz files, null numbers set to 0."""
    return combine.combine_students(
        tables.read_roster(spark, data_dir),
        tables.read_assignment_grades(spark, data_dir),
        tables.read_quiz_grades(spark, data_dir),
    )


# ---------------------------------------------------------------- scoring

def exam_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exam's share of its maximum for every distinct export row."""
    rows = tables.read_assignment_grades(spark, data_dir).distinct()
    out = scoring.exam_scores(rows.withColumn("sid", F.lower("sid")))
    return out.select("course_id", "sid", "exam_1_score", "exam_2_score", "exam_3_score")


def homework_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homework total, the total-over-count average and the better of the two per export row."""
    rows = tables.read_assignment_grades(spark, data_dir).distinct()
    out = scoring.homework_scores(rows.withColumn("sid", F.lower("sid")))
    return out.select("course_id", "sid", "total_homework", "average_homework", "homework_score")


def quiz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiz total, mean of ratios and the better of the two per quiz student."""
    out = scoring.quiz_scores(load_quizzes(spark, data_dir))
    return out.select("course_id", "email", "first_name", "last_name",
                      "total_quizzes", "average_quiz_scores", "quiz_score")


def letter_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final score, ceiling percentage and letter of every graded student."""
    return graded_students(spark, data_dir).select("course_id", "sid", "final_score", "ceiling_score", "final_grade")


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each graded student's five weighted contributions to the final score."""
    return scoring.score_components(graded_students(spark, data_dir))


def letter_grades_mean_of_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades with the homework average taken as a true mean of per-homework ratios."""
    policy = DEFAULT_POLICY.with_options(homework_average=MEAN_OF_RATIOS)
    return _graded(spark, data_dir, policy).select(
        "course_id", "sid", "average_homework", "homework_score", "final_score", "ceiling_score", "final_grade")


def letter_grades_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades with the percentage rounded to 6 decimals before the ceiling."""
    policy = DEFAULT_POLICY.with_options(round_digits=6)
    return _graded(spark, data_dir, policy).select(
        "course_id", "sid", "final_score", "ceiling_score", "final_grade")


def letter_grades_stripped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades with tolerant key matching (stripped ids and e-mails, NFC names)."""
    return _graded(spark, data_dir, tolerant=True).select(
        "course_id", "sid", "final_score", "ceiling_score", "final_grade")


def student_lookup(spark: SparkSession, data_dir: str, sid: str | None = None) -> DataFrame:
    """The graded rows of one student across courses, by exact sid.

    Without ``sid`` the smallest graded sid is looked up (a scalar subquery),
    which makes a runnable example on any data.
    """
    graded = graded_students(spark, data_dir)
    if sid is None:
        return graded.where(F.col("sid") == graded.agg(F.min("sid")).scalar())
    return combine.student_lookup(graded, sid)


def grades_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` graded rows by course and sid: a repeatable preview.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its best ``n``
    rows and only those are merged, never the whole table.
    """
    return graded_students(spark, data_dir).orderBy("course_id", "sid").limit(n)


def grade_course_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after each stage of the grading job."""
    stages = grading.grading_stages(
        tables.read_roster(spark, data_dir),
        tables.read_assignment_grades(spark, data_dir),
        tables.read_quiz_grades(spark, data_dir),
    )
    return grading.stage_counts(stages)


# ---------------------------------------------------------------- the graded table

def _table_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root.

    Jobs that publish tables take an explicit folder to keep state between
    runs (upserts, resumes); without one every run starts clean.
    """
    from scorewright.session import run_folder

    return run_folder(spark, job)


def grade_course(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole grading job: read the three sources, grade, publish the graded table.

    The table is written as a new version below ``out_dir`` (default: a folder
    under the session's checkpoint root) that replaces the previous one as
    the current version; the result is read back from the written files.
    """
    from scorewright.sources import sinks

    table_dir = out_dir or _table_dir(spark, "graded", data_dir)
    path = sinks.publish(_graded(spark, data_dir), table_dir)
    return spark.read.parquet(path)


def boundary_noise_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose ceiling percentage (and maybe letter) comes from floating-point noise.

    Compares the raw ceiling with the ceiling of the percentage rounded to 6
    decimals; only students where the two differ are listed.
    """
    from scorewright.functions.scoring import ceiling_percent, letter_grade

    g = graded_students(spark, data_dir).where(F.col("final_score").isNotNull())
    out = g.select(
        "course_id", "sid", "final_score",
        F.col("ceiling_score").alias("c_raw"),
        ceiling_percent("final_score", 6).alias("c_round"),
    ).where(F.col("c_raw") != F.col("c_round"))
    return out.withColumns({
        "letter_raw": letter_grade(F.col("c_raw"), DEFAULT_POLICY),
        "letter_round": letter_grade(F.col("c_round"), DEFAULT_POLICY),
    })


# ---------------------------------------------------------------- quality

def dropped_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster students who get no grade, with the reason."""
    from scorewright.operators import quality

    return quality.dropped_students(
        tables.read_roster(spark, data_dir), tables.read_assignment_grades(spark, data_dir),
        graded_students(spark, data_dir))


def unmatched_quiz_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quiz rows that belong to no student found in roster and export."""
    from scorewright.operators import quality

    return quality.unmatched_quiz_rows(
        tables.read_roster(spark, data_dir), tables.read_assignment_grades(spark, data_dir),
        tables.read_quiz_grades(spark, data_dir))


def duplicate_quiz_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students listed more than once in one quiz file, and the grade kept."""
    from scorewright.operators import quality

    return quality.duplicate_quiz_grades(tables.read_quiz_grades(spark, data_dir))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Divert rows that cannot be keyed or read into a quarantine table; count them by reason.

    The quarantine (table, reason, row as JSON) is published below
    ``out_dir``; the counts are computed from the written table.
    """
    from scorewright.operators import quality
    from scorewright.sources import sinks

    rules = quality.quarantine_rules()
    parts = [quality.invalid_rows(tables.read_table(spark, data_dir, t), t, rules)
             for t in ("roster", "assignment_grades", "quiz_grades", "grade_events")]
    bad = parts[0]
    for p in parts[1:]:
        bad = bad.unionByName(p)
    out_dir = out_dir or _table_dir(spark, "quarantine", data_dir)
    path = sinks.publish(bad, out_dir)
    for name, valid in valid_inputs(spark, data_dir).items():
        sinks.publish(valid, f"{out_dir.rstrip('/')}/valid_{name}")
    return quality.quarantine_counts(spark.read.parquet(path))


def valid_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The raw inputs with invalid rows left out, ready to pass on."""
    from scorewright.operators import quality

    rules = quality.quarantine_rules()
    return {t: quality.valid_rows(tables.read_table(spark, data_dir, t), t, rules)
            for t in ("roster", "assignment_grades", "quiz_grades", "grade_events")}


# ---------------------------------------------------------------- summaries

def course_grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per course: graded students, mean final score, letters."""
    from scorewright.operators import summary

    return summary.course_grade_summary(graded_students(spark, data_dir))


def mean_by_grade_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean final score by course, letter and section."""
    from scorewright.operators import summary

    return summary.mean_by_grade_section(graded_students(spark, data_dir))


def count_by_grade_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students by course, letter and section."""
    from scorewright.operators import summary

    return summary.count_by_grade_section(graded_students(spark, data_dir))


def distinct_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sections among each course's graded students."""
    from scorewright.operators import summary

    return summary.distinct_sections(graded_students(spark, data_dir))


def quiz_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean points of each quiz per course beside its maximum."""
    from scorewright.operators import summary

    return summary.quiz_means(graded_students(spark, data_dir))


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean points of every homework and exam per course beside its maximum."""
    from scorewright.operators import summary

    return summary.item_means(graded_students(spark, data_dir))


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 assessed items of every course with their maximum points."""
    from scorewright.operators import summary

    return summary.item_catalog(tables.read_assignment_grades(spark, data_dir))


def section_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled students per course section."""
    from scorewright.operators import summary

    return summary.section_enrollment(tables.read_roster(spark, data_dir))


def homework_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean share of the maximum on each homework, per course."""
    from scorewright.operators import summary

    return summary.homework_trend(tables.read_assignment_grades(spark, data_dir))


def completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of enrolled students who handed in each item, per course."""
    from scorewright.operators import summary

    return summary.completion_rates(tables.read_roster(spark, data_dir),
                                    tables.read_assignment_grades(spark, data_dir))


# ---------------------------------------------------------------- schedule

def submission_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Due time of every homework and exam of every course."""
    from scorewright.operators import schedule

    return schedule.submission_schedule(tables.read_course_offerings(spark, data_dir))


def attach_item_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster student with each item's maximum and due time."""
    from scorewright.operators import schedule

    return schedule.attach_item_constants(
        tables.read_roster(spark, data_dir), tables.read_assignment_grades(spark, data_dir),
        tables.read_course_offerings(spark, data_dir))


def late_submission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions after the due time, per course and item."""
    from scorewright.operators import schedule

    return schedule.late_submission_counts(tables.read_assignment_grades(spark, data_dir),
                                           tables.read_course_offerings(spark, data_dir))


# ---------------------------------------------------------------- chart statistics
# Statistics that scan the graded rows several times start from a written table
# of the columns they need; single-pass aggregations stay lazy.

def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of final scores in 20 equal-width bins per course."""
    from scorewright.plans import analysis

    return analysis.score_histogram(_graded_table(spark, data_dir, "course_id", "final_score"))


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the final score per course, also scaled to histogram counts."""
    from scorewright.plans import analysis

    return analysis.score_density(_graded_table(spark, data_dir, "course_id", "final_score"))


def item_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each quiz and homework per course, with the item's maximum."""
    from scorewright.plans import analysis

    policy = DEFAULT_POLICY
    homeworks = policy.homework_items()
    return analysis.item_density(_graded_table(
        spark, data_dir, "course_id", "sid", *policy.quiz_items(), *homeworks, *(f"{h}_max_points" for h in homeworks)))


def box_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot summary of the final score per course and letter (exact quartiles)."""
    from scorewright.plans import analysis

    return analysis.box_by_grade(_graded_table(spark, data_dir, "course_id", "final_grade", "final_score"))


def box_by_grade_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students drawn as outliers in the per-letter box plots."""
    from scorewright.plans import analysis

    return analysis.box_by_grade_outliers(_graded_table(spark, data_dir, "course_id", "sid", "final_grade", "final_score"))


def box_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot summary of every quiz, homework and exam per course, with the item's maximum."""
    from scorewright.plans import analysis

    return analysis.box_by_item(_graded_table(spark, data_dir))


def box_by_item_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-item box summary with approximate quartiles (bounded memory per course)."""
    from scorewright.plans import analysis

    return analysis.box_by_item(_graded_table(spark, data_dir), approximate=True)


def box_by_item_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students drawn as outliers in the per-item box plots."""
    from scorewright.plans import analysis

    return analysis.box_by_item_outliers(_graded_table(spark, data_dir))


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of the final score per course."""
    from scorewright.plans import analysis

    return analysis.score_quantiles_approx(graded_students(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among the component and final scores, per course."""
    from scorewright.plans import analysis

    return analysis.correlation_matrix(_graded_table(spark, data_dir, "course_id", *analysis.SCORE_COLUMNS))


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of final score on quiz score per course."""
    from scorewright.plans import analysis

    return analysis.linear_fit(graded_students(spark, data_dir))


def linear_fit_band(spark: SparkSession, data_dir: str, n_boot: int = 1000, seed: int = 11111) -> DataFrame:
    """95% bootstrap band around the line of final score on quiz score, at 100 points per course."""
    from scorewright.plans import analysis

    return analysis.linear_fit_band(_graded_table(spark, data_dir, "course_id", "sid", "quiz_score", "final_score"), n_boot=n_boot, seed=seed)


def grading_analysis_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The analysis notebook as one job: grade once, write every chart statistic, list them."""
    from scorewright.plans import analysis

    out = out_dir or _table_dir(spark, "report", data_dir)
    return analysis.analysis_report(_graded_table(spark, data_dir), out)


def grade_course_resumable(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                           n_units: int = 8, max_units: int | None = None) -> DataFrame:
    """The grading job in resumable units of courses; returns the stored table.

    Pass the same ``table_dir`` to resume a stopped run; ``max_units`` stops
    after that many units (a planned stop).
    """
    from scorewright.plans.resumable import ResumableGrading
    from scorewright.session import run_folder

    job = ResumableGrading(table_dir or run_folder(spark, "grade_course_resumable"), n_units=n_units)
    job.run(tables.read_roster(spark, data_dir), tables.read_assignment_grades(spark, data_dir),
            tables.read_quiz_grades(spark, data_dir), max_units=max_units)
    return job.result(spark)


# ---------------------------------------------------------------- exports

def derive_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing login ids and e-mails on the roster from name and id."""
    from scorewright.operators import export

    return export.derive_identity(tables.read_roster(spark, data_dir))


def _export_dir(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    return out_dir or _table_dir(spark, "course_files", data_dir)


def export_roster(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a clean ``roster.csv`` per course; return what was written, read back."""
    from scorewright.operators import export
    from scorewright.sources import csv_files

    clean = export.clean_roster(tables.read_roster(spark, data_dir))
    folder = csv_files.write_course_csv(clean, _export_dir(spark, data_dir, out_dir), export.ROSTER_HEADERS,
                                        csv_files.ROSTER_FILE, sort_cols=["id"])
    return csv_files.read_roster_csv(spark, f"{folder}/*/{csv_files.ROSTER_FILE}")


def export_assignments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``hw_exam_grades.csv`` per course, rows by first name; return rows with positions."""
    from scorewright.operators import export
    from scorewright.sources import csv_files

    rows = export.sorted_export(tables.read_assignment_grades(spark, data_dir))
    csv_files.write_course_csv(rows, _export_dir(spark, data_dir, out_dir), export.assignment_headers(),
                               csv_files.EXPORT_FILE, sort_cols=["position"])
    return rows


def export_quizzes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one ``quiz_<n>_grades.csv`` per course and quiz; return the rows written, read back."""
    from scorewright.functions.keys import quiz_number
    from scorewright.operators import export
    from scorewright.sources import csv_files

    rows = export.quiz_export_rows(tables.read_quiz_grades(spark, data_dir))
    folder = csv_files.write_course_csv(rows, _export_dir(spark, data_dir, out_dir), export.QUIZ_HEADERS,
                                        csv_files.quiz_file_name(F.col("quiz_no")))
    return csv_files.read_quiz_csv(spark, f"{folder}/*/quiz_*_grades.csv").select(
        "course_id", quiz_number("source_file").alias("quiz_no"), "last_name", "first_name", "email", "grade")


def override_cells(spark: SparkSession, data_dir: str, course_id: str | None = None,
                   sid: str | None = None, column: str = "homework_1", value=None) -> DataFrame:
    """Replace or clear one column for one student's export rows.

    Without ``course_id``/``sid`` the first course and its first sid are
    chosen (scalar subqueries), clearing ``homework_1`` as the sample
    generator does for its missing-homework student.
    """
    from scorewright.operators import export

    rows = tables.read_assignment_grades(spark, data_dir)
    c = course_id if course_id is not None else rows.agg(F.min("course_id")).scalar()
    if sid is None:
        first_course = rows.agg(F.min("course_id")).scalar()
        s = rows.where(F.col("course_id") == first_course).agg(F.min(F.lower("sid"))).scalar()
    else:
        s = sid
    return export.override_cells(rows, c, s, column, value)


def sorted_assignment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each course's export rows ordered by first name, then sid, with an explicit position."""
    from scorewright.operators.ordering import with_positions

    rows = tables.read_assignment_grades(spark, data_dir).select("course_id", "first_name", "sid")
    return with_positions(rows, ["course_id"], ["first_name", "sid"]) \
        .select("course_id", "position", "first_name", "sid")


def shuffled_quiz_export(spark: SparkSession, data_dir: str, seed: int = 11111) -> DataFrame:
    """Each quiz file's rows reproducibly shuffled with a seed, with positions."""
    from scorewright.operators import export

    return export.shuffled_quiz_rows(tables.read_quiz_grades(spark, data_dir), seed)


def export_course_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every course's folder (roster, homework/exam export and quiz files); count the rows in each file.

    The files are read back through the same CSV readers a grading run uses,
    so the counts also prove the written layout loads again.
    """
    from scorewright.operators import export
    from scorewright.sources import csv_files
    from scorewright.sources.sinks import new_version_name

    folder = f"{_export_dir(spark, data_dir, out_dir).rstrip('/')}/{new_version_name()}"
    quizzes = export.shuffled_quiz_rows(tables.read_quiz_grades(spark, data_dir))
    csv_files.write_course_files(export.clean_roster(tables.read_roster(spark, data_dir)), folder,
                                 export.ROSTER_HEADERS, csv_files.ROSTER_FILE, sort_cols=["id"])
    csv_files.write_course_files(export.sorted_export(tables.read_assignment_grades(spark, data_dir)), folder,
                                 export.assignment_headers(), csv_files.EXPORT_FILE, sort_cols=["position"])
    csv_files.write_course_files(quizzes, folder, export.QUIZ_HEADERS, csv_files.quiz_file_name(F.col("quiz_no")),
                                 sort_cols=["position"])
    back = [
        csv_files.read_roster_csv(spark, f"{folder}/*/{csv_files.ROSTER_FILE}")
        .select("course_id", F.lit(csv_files.ROSTER_FILE).alias("file")),
        csv_files.read_assignments_csv(spark, f"{folder}/*/{csv_files.EXPORT_FILE}")
        .select("course_id", F.lit(csv_files.EXPORT_FILE).alias("file")),
        csv_files.read_quiz_csv(spark, f"{folder}/*/quiz_*_grades.csv").select("course_id", F.col("source_file").alias("file")),
    ]
    return back[0].union(back[1]).union(back[2]).groupBy("course_id", "file").agg(F.count("*").alias("n_rows"))


# ---------------------------------------------------------------- change feed (batch)

CELL_COLUMNS = ["course_id", "sid", "item", "points", "max_points", "source"]


def apply_grade_events(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the change feed into the stored cell table; return the current value of every cell.

    The stored table (default: below the checkpoint root) starts as the
    export's cells; each run brings it up to the current export and upserts the
    event winners.  An event only replaces a cell decided by an older event,
    so running again with the same events changes nothing.  The table is
    kept in buckets of students, and only those with a changed cell are written.
    """
    from scorewright.operators import events
    from scorewright.sources import sinks

    table_dir = table_dir or _table_dir(spark, "cells", data_dir)
    exported = events.initial_cells(tables.read_assignment_grades(spark, data_dir))
    winners = events.cell_winners(tables.read_grade_events(spark, data_dir))
    places = sinks.current_buckets(spark, table_dir)
    if places:
        stored = spark.read.schema(exported.schema).parquet(*places.values())
        merged = events.in_buckets(events.merge_cells(events.follow_export(stored, exported), winners))
        changed = merged.exceptAll(events.in_buckets(stored)).select("bucket").distinct()
        merged = merged.where(F.col("bucket").isin([r["bucket"] for r in changed.collect()]))
    else:
        merged = events.in_buckets(events.merge_cells(exported, winners))
    places = sinks.publish_buckets(merged, table_dir)
    if not places:
        return merged.select(*CELL_COLUMNS)
    return spark.read.schema(exported.schema).parquet(*places.values()).select(*CELL_COLUMNS)


def _regraded(spark: SparkSession, data_dir: str) -> DataFrame:
    from scorewright.operators import events

    assignments = tables.read_assignment_grades(spark, data_dir)
    cells = events.apply_events(assignments, tables.read_grade_events(spark, data_dir))
    return grading.grade_course(tables.read_roster(spark, data_dir), events.cells_to_export(cells, assignments),
                                tables.read_quiz_grades(spark, data_dir))


def regrade_after_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every course graded again after merging the change feed: the current grades."""
    from scorewright.sources import sinks

    path = sinks.publish(_regraded(spark, data_dir), _table_dir(spark, "regraded", data_dir))
    return spark.read.parquet(path)


def letter_changes_after_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose letter changes once the change feed is merged, for notification."""
    before = _graded_table(spark, data_dir, "course_id", "sid", "email", "final_score", "final_grade").select(
        "course_id", "sid", "email", F.col("final_score").alias("final_before"),
        F.col("final_grade").alias("letter_before"))
    after = regrade_after_events(spark, data_dir).select(
        "course_id", "sid", F.col("email").alias("_email_after"), F.col("final_score").alias("final_after"),
        F.col("final_grade").alias("letter_after"))
    j = before.join(after, ["course_id", "sid"], "full")
    return j.where(~F.col("letter_before").eqNullSafe(F.col("letter_after"))).select(
        "course_id", "sid", F.coalesce("email", "_email_after").alias("email"),
        "letter_before", "letter_after", "final_before", "final_after")


# ---------------------------------------------------------------- grading from files

def grade_course_files(spark: SparkSession, folder: str) -> DataFrame:
    """Grade course folders that all have the policy's items, keeping every column of the graded table.

    ``folder`` holds one folder per course (see ``scorewright.sources.csv_files``).
    Schemas are declared and headers checked, so a file with reordered columns
    fails instead of being misread.
    """
    from scorewright.sources import csv_files

    return grading.grade_course(csv_files.read_roster_csv(spark, f"{folder}/*/{csv_files.ROSTER_FILE}"),
                                csv_files.read_assignments_csv(spark, f"{folder}/*/{csv_files.EXPORT_FILE}"),
                                csv_files.read_quiz_csv(spark, f"{folder}/*/quiz_*_grades.csv"))


def grade_plain_folders(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Grade course folders as they come from a grading system, with any number of homeworks; publish the graded table."""
    from scorewright.plans.course_folders import grade_folders
    from scorewright.sources import sinks

    path = sinks.publish(grade_folders(spark, folder.rstrip("/")), out_dir or _table_dir(spark, "graded_folders", folder))
    return spark.read.parquet(path)


# ---------------------------------------------------------------- course reviews

def grade_distribution_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter counts and shares per subject and term, to compare offerings over time."""
    from scorewright.operators import summary

    return summary.grade_distribution_by_term(_graded_table(spark, data_dir, "course_id", "final_grade", "final_score"),
                                              tables.read_course_offerings(spark, data_dir))


def section_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section means against the course mean and spread, flagging sections far from it."""
    from scorewright.operators import summary

    return summary.section_gap_report(_graded_table(spark, data_dir, "course_id", "section", "final_score"))


def quiz_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of students at the maximum and below half of it, per course and quiz."""
    from scorewright.operators import summary

    return summary.quiz_difficulty(graded_students(spark, data_dir))


def instructor_grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter shares and mean final score per instructor and term, to compare how instructors grade."""
    from scorewright.operators import reviews

    return reviews.instructor_grade_summary(_graded_table(spark, data_dir, "course_id", "final_grade", "final_score"), tables.read_course_offerings(spark, data_dir))


def advising_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose exam scores fall far below their homework score, for advising."""
    from scorewright.operators import reviews

    return reviews.advising_gaps(_graded_table(spark, data_dir, "course_id", "sid", "first_name", "last_name", "email", "section", "homework_score",
                                               *(f"{e}_score" for e in DEFAULT_POLICY.exam_items())))


def student_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's grade point average per term and so far, over all courses."""
    from scorewright.operators import reviews

    return reviews.student_transcripts(_graded_table(spark, data_dir, "course_id", "sid", "final_grade"), tables.read_course_offerings(spark, data_dir))


def grade_by_policy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Grade every course by its own weights and quiz maxima, and publish the result like ``grade_course`` does."""
    from scorewright.operators import reviews
    from scorewright.sources import sinks

    graded = reviews.grade_by_policy(_graded_table(spark, data_dir), tables.read_grading_policies(spark, data_dir))
    return spark.read.parquet(sinks.publish(graded, out_dir or _table_dir(spark, "graded_by_policy", data_dir)))


def grade_cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that each homework and exam grade has had, and when it stood, so that an appeal can look it up."""
    from scorewright.operators import events

    return events.cell_history(tables.read_assignment_grades(spark, data_dir), tables.read_grade_events(spark, data_dir))


def early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final score and letter to expect for each student of the current term, as known at the first exam."""
    from scorewright.plans import early_warning as warning

    return warning.early_warning(tables.read_roster(spark, data_dir), tables.read_assignment_grades(spark, data_dir),
                                 tables.read_quiz_grades(spark, data_dir), tables.read_course_offerings(spark, data_dir))


def repair_quiz_names(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Students whose quiz rows carry another name than the export; publish the quiz table with those rows corrected.

    The corrected table is the current version of ``<out_dir>/quiz_grades``.
    """
    from scorewright.operators import quiz_names
    from scorewright.sources import sinks

    quizzes = tables.read_quiz_grades(spark, data_dir)
    students = quiz_names.known_students(tables.read_roster(spark, data_dir), tables.read_assignment_grades(spark, data_dir))
    out = out_dir or _table_dir(spark, "repaired", data_dir)
    sinks.publish(quiz_names.corrected_quizzes(students, quizzes), f"{out.rstrip('/')}/quiz_grades")
    return quiz_names.misnamed_students(students, quizzes)


def needed_on_last_exam(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points in the last exam that each letter still takes, for every student."""
    from scorewright.operators import outlook

    *others, last = DEFAULT_POLICY.exam_items()
    return outlook.needed_on_last_exam(_graded_table(
        spark, data_dir, "course_id", "sid", "quiz_score", "homework_score", f"{last}_max_points", *(f"{e}_score" for e in others)))


def assessment_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How consistently the homeworks, quizzes and exams of a course measure the same ability."""
    from scorewright.operators import outlook

    return outlook.assessment_reliability(graded_students(spark, data_dir))


def anonymous_release(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the graded results without student keys and without groups of fewer than ten students."""
    from scorewright.operators import release
    from scorewright.sources import sinks

    scores = ["homework_score", "quiz_score", *(f"{e}_score" for e in DEFAULT_POLICY.exam_items())]
    graded = _graded_table(spark, data_dir, "course_id", "section", *scores, "final_grade")
    return spark.read.parquet(sinks.publish(release.anonymous_release(graded), out_dir or _table_dir(spark, "release", data_dir)))


def student_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which university ids, logins and e-mail addresses belong to one person, across courses and sources."""
    from scorewright.operators import registry

    return registry.student_registry(
        tables.read_roster(spark, data_dir), tables.read_assignment_grades(spark, data_dir),
        tables.read_quiz_grades(spark, data_dir), tables.read_grade_events(spark, data_dir))
