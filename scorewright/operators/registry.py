"""Which ids, logins and e-mail addresses belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.keys import lower_key
from scorewright.operators.components import connected_components


def _key(kind: str, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), value.alias("value"))


def student_registry(roster: DataFrame, assignments: DataFrame, quizzes: DataFrame, events: DataFrame) -> DataFrame:
    """Every key in the four tables with the person it belongs to.

    Keys of one roster row belong to one person, and so do keys that a chain of
    roster rows links, in whatever courses.  Logins and e-mail addresses are
    compared in lower case without white space; null and empty ones are no
    keys.  ``person_id`` is the smallest id among a person's keys, null for keys
    without any; ``n_ids`` above 1 shows ids that share a login or an address;
    ``n_courses`` counts the courses in which any of the person's keys occurs.
    """
    of_row = F.filter(F.array(_key("id", F.col("id").cast("string")), _key("netid", lower_key("netid")), _key("email", lower_key("email_address"))),
                      lambda k: k["value"] != "")
    enrolled = roster.select("course_id", of_row.alias("keys")).distinct()
    # The first key of a row leads to its others.
    links = enrolled.where(F.size("keys") > 1).select(F.col("keys")[0].alias("a"), F.explode(F.slice("keys", 2, 2)).alias("b")).distinct()
    persons = connected_components(links).select("node.*", F.col("component").alias("person"))

    elsewhere = [assignments.select("course_id", _key("netid", lower_key("sid")).alias("key")),
                 events.select("course_id", _key("netid", lower_key("sid")).alias("key")),
                 quizzes.select("course_id", _key("email", lower_key("email")).alias("key"))]
    seen = enrolled.select("course_id", F.explode("keys").alias("key"))
    for rows in elsewhere:
        seen = seen.union(rows)
    seen = seen.select("course_id", "key.*").where("value <> ''").distinct()
    held = seen.join(persons, ["kind", "value"], "left").withColumn("person", F.coalesce("person", F.struct("kind", "value")))

    ids = held.where("kind = 'id'").select("person", F.col("value").cast("long").alias("id")).distinct().groupBy("person").agg(
        F.min("id").alias("person_id"), F.count("*").alias("n_ids"))
    courses = held.select("person", "course_id").distinct().groupBy("person").agg(F.count("course_id").alias("n_courses"))
    return (held.select("kind", "value", "person").distinct().join(courses, "person").join(ids, "person", "left")
            .select("kind", "value", "person_id", F.coalesce("n_ids", F.lit(0)).cast("long").alias("n_ids"), "n_courses"))
