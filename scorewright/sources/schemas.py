"""Declared schemas of the stored tables, so no read needs an inference pass."""

from __future__ import annotations

from pyspark.sql import types as T

from scorewright.policy import DEFAULT_POLICY, GradingPolicy

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


COURSE_OFFERINGS = _fields(
    ("course_id", S), ("subject", S), ("catalog_number", I), ("term", S), ("title", S),
    ("instructor", S), ("sections", I), ("first_homework_at", TS), ("first_exam_at", TS),
)

ROSTER = _fields(
    ("course_id", S), ("id", L), ("name", S), ("netid", S), ("email_address", S), ("section", I),
)


def assignment_grades_schema(policy: GradingPolicy = DEFAULT_POLICY) -> T.StructType:
    pairs = [("course_id", S), ("first_name", S), ("last_name", S), ("sid", S)]
    for item in policy.graded_items():
        pairs += [(item, D), (f"{item}_max_points", I), (f"{item}_submitted_at", TS)]
    return _fields(*pairs)


ASSIGNMENT_GRADES = assignment_grades_schema()

QUIZ_GRADES = _fields(
    ("course_id", S), ("source_file", S), ("last_name", S), ("first_name", S), ("email", S),
    ("grade", I),
)

GRADE_EVENTS = _fields(
    ("event_id", L), ("course_id", S), ("sid", S), ("item", S), ("points", D),
    ("max_points", I), ("submitted_at", TS), ("recorded_at", TS),
)

GRADING_POLICIES = _fields(
    ("course_id", S), ("exam_1_weight", D), ("exam_2_weight", D), ("exam_3_weight", D), ("quiz_weight", D),
    ("homework_weight", D), *((f"quiz_{n}_max_points", I) for n in range(1, 6)),
)

TABLES = {
    "course_offerings": COURSE_OFFERINGS,
    "roster": ROSTER,
    "assignment_grades": ASSIGNMENT_GRADES,
    "quiz_grades": QUIZ_GRADES,
    "grade_events": GRADE_EVENTS,
    "grading_policies": GRADING_POLICIES,
}
