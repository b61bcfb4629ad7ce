"""The grading job run in units of courses into a stored table, resumable after a stop.

Courses are assigned to ``n_units`` units by a hash of ``course_id``.  The
three inputs are first staged once, partitioned by unit, so grading a unit
reads only that unit's folders (partition pruning) instead of rescanning
every input per unit.  Each unit is then graded and written as one unit:

* the staging write needs no shuffle: every task writes its rows into the
  unit folders they belong to;
* rows go to ``units/unit=<u>/attempt=<id>``; a folder without a commit
  record is invisible, so a course's rows appear all together or not at all;
* a commit record naming the attempt and listing the unit's courses is
  written last, recording the finished courses;
* on restart, committed units are skipped and unfinished ones are graded
  again in a fresh attempt folder, so nothing is redone or duplicated.

Nothing is deleted: abandoned attempts stay behind, unread.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.plans.grading import grade_course
from scorewright.policy import DEFAULT_POLICY, GradingPolicy

_COMMIT = T.StructType([
    T.StructField("course_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("attempt", T.StringType()),
])
_STAGE_DONE = T.StructType([T.StructField("path", T.StringType()), T.StructField("n_units", T.IntegerType()), T.StructField("attempt", T.StringType())])


def unit_of(course_id, n_units: int):
    """The unit of a course: a stable hash of its id."""
    return F.pmod(F.xxhash64(course_id), F.lit(n_units)).cast(T.IntegerType())


@dataclass(frozen=True)
class ResumableGrading:
    """A resumable grading run keeping its state below ``table_dir``."""

    table_dir: str
    n_units: int = 8
    policy: GradingPolicy = DEFAULT_POLICY
    parallel_units: int = 4

    def _p(self, *parts: str) -> str:
        return "/".join([self.table_dir.rstrip("/"), *parts])

    # -- staging ---------------------------------------------------------

    def _staged(self, spark: SparkSession) -> tuple[str, int] | None:
        """Folder and number of units of the staged inputs, once they are complete."""
        try:
            done = spark.read.schema(_STAGE_DONE).json(self._p("staged_commits"))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        row = done.agg(F.min(F.struct("attempt", "path", "n_units")).alias("s")).first()
        return (row["s"]["path"], row["s"]["n_units"]) if row and row["s"] else None

    def stage(self, roster: DataFrame, assignments: DataFrame, quizzes: DataFrame) -> tuple[str, int]:
        """Write the inputs once, partitioned by unit; returns their folder and number of units.

        Inputs staged by an earlier run keep the number of units they were
        staged with, whatever this run was asked for.
        """
        spark = roster.sparkSession
        done = self._staged(spark)
        if done:
            return done
        attempt = uuid.uuid4().hex
        base = self._p("staged", f"attempt={attempt}")
        for name, df in (("roster", roster), ("assignments", assignments), ("quizzes", quizzes)):
            (df.withColumn("unit", unit_of(F.col("course_id"), self.n_units))
             .sortWithinPartitions("unit").write.mode("errorifexists")
             .partitionBy("unit").parquet(f"{base}/{name}"))
        spark.createDataFrame([(base, self.n_units)], "path string, n_units int").coalesce(1).write.mode("errorifexists") \
            .json(self._p("staged_commits", f"attempt={attempt}"))
        return base, self.n_units

    # -- units -----------------------------------------------------------

    def commits(self, spark: SparkSession) -> DataFrame:
        """Committed (course, attempt folder) records, one attempt per unit.

        ``course_id`` is null on the record that marks the unit itself.
        """
        try:
            rows = spark.read.schema(_COMMIT).json(self._p("commits"))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return spark.createDataFrame([], _COMMIT)
            raise
        first = rows.groupBy("unit").agg(F.min("attempt").alias("attempt"))
        return rows.join(F.broadcast(first), ["unit", "attempt"])

    def finished_units(self, spark: SparkSession) -> set[int]:
        """Units with a commit record (at most ``n_units`` small rows reach the driver)."""
        return {r["unit"] for r in self.commits(spark).select("unit").distinct().collect()}

    def grade_unit(self, spark: SparkSession, staged: str, unit: int) -> str:
        """Grade one unit from its staged folders and commit it; returns the attempt folder."""
        def part(name: str) -> DataFrame:
            return spark.read.parquet(f"{staged}/{name}").where(F.col("unit") == unit).drop("unit")

        graded = grade_course(part("roster"), part("assignments"), part("quizzes"), self.policy)
        attempt = uuid.uuid4().hex
        path = self._p("units", f"unit={unit}", f"attempt={attempt}")
        graded.write.mode("errorifexists").parquet(path)
        # One record per finished course, plus one for the unit itself (a unit may hold no course).
        unit_row = spark.createDataFrame([(None,)], "course_id string")
        finished = spark.read.parquet(path).select("course_id").distinct().unionByName(unit_row) \
            .withColumn("path", F.lit(path)).coalesce(1)
        finished.write.mode("errorifexists").json(self._p("commits", f"unit={unit}", f"attempt={attempt}"))
        return path

    def run(self, roster: DataFrame, assignments: DataFrame, quizzes: DataFrame,
            max_units: int | None = None) -> int:
        """Grade every unfinished unit (at most ``max_units`` this run); returns the number graded.

        Up to ``parallel_units`` units are submitted at once (Spark runs jobs
        from several threads side by side); each unit commits on its own, so
        a stop leaves every unit either committed or invisible.
        """
        from concurrent.futures import ThreadPoolExecutor

        spark = roster.sparkSession
        staged, n_units = self.stage(roster, assignments, quizzes)
        done = self.finished_units(spark)
        todo = [u for u in range(n_units) if u not in done]
        if max_units is not None:
            todo = todo[:max_units]
        with ThreadPoolExecutor(max_workers=max(1, self.parallel_units)) as pool:
            list(pool.map(lambda u: self.grade_unit(spark, staged, u), todo))
        return len(todo)

    def result(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """The stored table: the rows of every committed unit."""
        paths = [r["path"] for r in self.commits(spark).select("path").distinct().collect()]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"nothing committed below {self.table_dir}")
            return spark.createDataFrame([], schema)
        return spark.read.parquet(*paths)
