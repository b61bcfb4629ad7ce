"""What students can still reach, and how well a course's items measure it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.scoring import ceiling_percent, family_sum, ratio, weighted_sum
from scorewright.policy import DEFAULT_POLICY, GradingPolicy

# Sums of shares that differ by no more are equal but for rounding.
ROUNDING = 1e-9


def needed_on_last_exam(graded: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """The fewest whole points in the last exam with which each student gets each letter or a better one.

    One row per graded row and letter above the lowest.  All other work counts
    as it stands; the points that the last exam has so far don't.  0 means that
    the letter is safe; null, that the maximum isn't enough or that an exam has
    no score because its maximum is 0.
    """
    *_, last = exams = policy.exam_items()
    most = F.col(f"{last}_max_points").cast("long")

    def final(points: Column) -> Column:
        scores = [ratio(points, most) if e == last else F.col(f"{e}_score") for e in exams]
        return weighted_sum([*zip(scores, policy.exam_weights), ("quiz_score", policy.quiz_weight), ("homework_score", policy.homework_weight)])

    targets = F.explode(F.array(*(F.struct(F.lit(letter).alias("target_grade"), F.lit(percent).alias("percent"))
                                  for percent, letter in policy.letter_scale))).alias("target")
    # The ceiling reaches a percentage just above the one before it.  Rounding may move that
    # point by less than one, so the real formula is tried on the whole numbers around it.
    short = (F.col("percent") - 1) / 100 - final(F.lit(0))
    around = F.floor(short / F.lit(policy.exam_weights[-1]) * most)
    tried = F.transform(F.array(*(F.lit(i) for i in range(-1, 3))), lambda i: F.greatest(F.lit(0), F.least(around + i, most)))
    enough = F.filter(tried, lambda p: ceiling_percent(final(p), policy.round_digits) >= F.col("percent"))
    return (graded.select("*", targets).select("*", "target.*")
            .select("course_id", "sid", "target_grade", F.array_min(enough).cast("int").alias("needed_points")))


def assessment_reliability(graded: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    """How consistently the items of each course measure the same ability (Cronbach's alpha), and which don't fit.

    Items count as shares of their maximum; students with a maximum of 0 in any
    item are left out.  One row per course and item: ``rest_correlation`` is the
    item's correlation with the sum of the other items, ``alpha_without`` the
    alpha of the others.  Measures of something constant are null, as are those
    of a single student.
    """
    maxima = {**{i: F.col(f"{i}_max_points") for i in policy.graded_items()}, **dict(zip(policy.quiz_items(), map(F.lit, policy.quiz_max_points)))}
    k = len(maxima)
    shares = graded.select("course_id", *(ratio(i, m).alias(i) for i, m in maxima.items())).dropna()
    items = F.explode(F.array(*(
        F.struct(F.lit(i).alias("item"), F.col(i).alias("share"), family_sum([o for o in maxima if o != i]).alias("rest")) for i in maxima))).alias("i")
    total = F.col("share") + F.col("rest")
    # Tasks sum up their own students first, so that one row per course and item is shuffled from each.
    measured = shares.select("course_id", items).select("course_id", "i.*").groupBy("course_id", "item").agg(
        F.count("*").alias("n_students"), F.avg("share").alias("mean_share"), F.corr("share", "rest").alias("correlation"),
        F.var_samp("share").alias("own"), F.var_samp("rest").alias("others"), F.var_samp(total).alias("all"),
        *((F.max(c) - F.min(c) > ROUNDING).alias(f"{name}_vary") for name, c in (("own", F.col("share")), ("others", F.col("rest")), ("all", total))))
    summed = F.sum("own").over(Window.partitionBy("course_id"))

    def alpha(n: int, items_variance: Column, of: str) -> Column:
        return F.when(F.col(f"{of}_vary"), F.lit(n / (n - 1)) * (1 - items_variance / F.col(of)))

    return measured.select(
        "course_id", "item", "n_students", "mean_share",
        F.when(F.col("own_vary") & F.col("others_vary"), F.col("correlation")).alias("rest_correlation"),
        alpha(k, summed, "all").alias("alpha"), alpha(k - 1, summed - F.col("own"), "others").alias("alpha_without"))
