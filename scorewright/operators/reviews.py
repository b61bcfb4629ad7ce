"""Reviews of graded students across courses: transcripts, advising, instructors and course policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.scoring import ceiling_percent, family_sum, letter_grade, ratio
from scorewright.policy import DEFAULT_POLICY, GradingPolicy

# Grade points of each letter.
GRADE_POINTS = {"A": 4, "B": 3, "C": 2, "D": 1, "F": 0}

# Two steps of the letter scale.
ADVISING_GAP = 0.2


def instructor_grade_summary(graded: DataFrame, offerings: DataFrame) -> DataFrame:
    """Letter shares and mean final score per instructor and term.

    Students are summed up per course before the course table is joined, so
    the join sees one row per course.  Courses without an instructor form one
    group per term; a group without any letter has null shares.
    """
    letters = [*(x for _, x in DEFAULT_POLICY.letter_scale), DEFAULT_POLICY.lowest_letter]
    courses = graded.groupBy("course_id").agg(
        F.count("*").alias("students"), F.sum("final_score").alias("total"), F.count("final_score").alias("scored"),
        F.count("final_grade").alias("lettered"), *(F.count_if(F.col("final_grade") == x).alias(x) for x in letters))
    taught = courses.join(offerings.select("course_id", "instructor", "term").distinct(), "course_id")
    return taught.groupBy("instructor", "term").agg(
        F.count("*").alias("n_courses"), F.sum("students").alias("n_students"),
        ratio(F.sum("total"), F.sum("scored")).alias("mean_final"),
        *(ratio(F.sum(x), F.sum("lettered")).alias(f"share_{x.lower()}") for x in letters))


def advising_gaps(graded: DataFrame, least: float = ADVISING_GAP) -> DataFrame:
    """Students whose mean exam score lies at least ``least`` below their homework score.

    Exams without a score (maximum 0) don't count; students without any exam
    score are left out.
    """
    exams = [F.col(f"{e}_score") for e in DEFAULT_POLICY.exam_items()]
    mean = ratio(family_sum([F.coalesce(e, F.lit(0.0)) for e in exams]), family_sum([e.isNotNull().cast("int") for e in exams]))
    return (graded.withColumn("exam_mean", mean).withColumn("gap", F.round(F.col("homework_score") - F.col("exam_mean"), 6))
            .where(F.col("gap") >= least)
            .select("course_id", "sid", "first_name", "last_name", "email", "section", "homework_score", "exam_mean", "gap"))


def student_transcripts(graded: DataFrame, offerings: DataFrame) -> DataFrame:
    """Each student's grade point average per term and over all terms so far.

    Terms run in the order of their first homework, ties by name.  All courses
    weigh the same; students without a letter in a course don't have it counted.
    """
    starts = offerings.groupBy("term").agg(F.min("first_homework_at").alias("starts"))
    terms = offerings.select("course_id", "term").distinct().join(starts, "term")
    points = F.element_at(F.create_map(*(F.lit(x) for pair in GRADE_POINTS.items() for x in pair)), F.col("final_grade"))
    per_term = (graded.where("final_grade is not null").join(terms, "course_id").groupBy("sid", "term", "starts")
                .agg(F.count("*").alias("n_courses"), F.sum(points).alias("points")))
    by_term = Window.partitionBy("sid").orderBy("starts", "term")
    so_far = by_term.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gpa = F.col("points") / F.col("n_courses")
    return per_term.select(
        "sid", "term", "n_courses", gpa.alias("term_gpa"), F.sum("n_courses").over(so_far).alias("total_courses"),
        (F.sum("points").over(so_far) / F.sum("n_courses").over(so_far)).alias("total_gpa"),
        (gpa - F.lag(gpa).over(by_term)).alias("gpa_change"))


def grade_by_policy(graded: DataFrame, policies: DataFrame, standard: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Final scores and letters under each course's own weights and quiz maxima.

    ``policies`` has one row per course; courses without one keep the scores in
    ``graded``.  A quiz with a null maximum is practice and doesn't count.  A
    component of weight 0 adds nothing even where its score is null; any other
    null score leaves the student without a final score.
    """
    quizzes = range(1, standard.n_quizzes + 1)
    counted = {n: F.coalesce(F.col(f"quiz_{n}_max_points") > 0, F.lit(False)) for n in quizzes}

    def over_counted(value) -> F.Column:
        return family_sum([F.when(counted[n], value(n)).otherwise(F.lit(0.0)) for n in quizzes])

    share = ratio(over_counted(lambda n: F.col(f"quiz_{n}").cast("double")), over_counted(lambda n: F.col(f"quiz_{n}_max_points").cast("double")))
    mean = ratio(over_counted(lambda n: ratio(f"quiz_{n}", f"quiz_{n}_max_points")), over_counted(lambda n: F.lit(1.0)))
    parts = [*((f"exam_{n}_weight", f"exam_{n}_score") for n in range(1, standard.n_exams + 1)),
             ("quiz_weight", "own_quiz_score"), ("homework_weight", "homework_score")]
    final = family_sum([F.when(F.col(w) == 0, F.lit(0.0)).otherwise(F.col(w) * F.col(s)) for w, s in parts])
    ruled = (graded.join(policies.distinct().withColumn("has_policy", F.lit(True)), "course_id", "left")
             .withColumn("has_policy", F.coalesce("has_policy", F.lit(False)))
             .withColumn("own_quiz_score", F.greatest(share, mean)))
    return ruled.select(
        "course_id", "sid", "has_policy",
        F.when(F.col("has_policy"), F.col("own_quiz_score")).otherwise(F.col("quiz_score")).alias("quiz_score"),
        F.when(F.col("has_policy"), final).otherwise(F.col("final_score")).alias("final_score"),
    ).withColumn("ceiling_score", ceiling_percent("final_score", standard.round_digits)).withColumn(
        "final_grade", letter_grade("ceiling_score", standard))
