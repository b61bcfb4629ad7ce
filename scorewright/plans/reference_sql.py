"""Reference SQL (DuckDB dialect) stating what the grading queries return.

Each constant is a complete query over the stored tables registered as views
under their own names.  The test suite runs them in DuckDB beside the Spark
jobs and compares the results; they are a specification, not an execution
path.  Doubles in SQL text are cast explicitly, since ``0.05`` is a decimal.
"""

from __future__ import annotations

# White space as Java's Unicode \s sees it, for RE2: ASCII white space plus
# vertical tab, next line, no-break space and the Unicode space separators.
WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

HOMEWORKS = [f"homework_{n}" for n in range(1, 11)]
EXAMS = [f"exam_{n}" for n in range(1, 4)]
ITEMS = HOMEWORKS + EXAMS
QUIZZES = [f"quiz_{n}" for n in range(1, 6)]
# Maximum points of quiz 1 to quiz 5.
QUIZ_MAX = [11, 15, 17, 14, 12]

_POINT_COLS = ", ".join(f"{i}, {i}_max_points" for i in ITEMS)
_ORDER_COLS = ", ".join(f"{c} ASC NULLS FIRST" for c in
                        ["first_name", "last_name"] + [x for i in ITEMS for x in (i, f"{i}_max_points")])
_FILLED = ", ".join(f"coalesce(e.{i}, 0) AS {i}, coalesce(e.{i}_max_points, 0) AS {i}_max_points" for i in ITEMS)
_QUIZ_PIVOT = ", ".join(f"max(CASE WHEN quiz_no = {n} THEN grade END) AS quiz_{n}" for n in range(1, 6))
_QUIZ_FILLED = ", ".join(f"coalesce(q.quiz_{n}, 0) AS quiz_{n}" for n in range(1, 6))
_HW_SUM = " + ".join(HOMEWORKS)
_HW_MAX_SUM = " + ".join(f"{h}_max_points" for h in HOMEWORKS)
_QUIZ_SUM = " + ".join(QUIZZES)
_QUIZ_RATIOS = " + ".join(f"CAST(quiz_{n} AS DOUBLE) / {m}" for n, m in zip(range(1, 6), QUIZ_MAX))

GRADED_COLUMNS = ", ".join(
    ["course_id", "sid", "first_name", "last_name", "email", "section", _POINT_COLS, ", ".join(QUIZZES),
     "exam_1_score", "exam_2_score", "exam_3_score", "total_homework", "average_homework",
     "homework_score", "quiz_score", "total_quizzes", "average_quiz_scores", "final_score",
     "ceiling_score", "final_grade"]
)

# Stacked quiz rows with the quiz number taken from the file name.
QUIZ_ROWS_CTE = r"""
quiz_rows AS (
    SELECT course_id, lower(email) AS email, first_name, last_name, grade,
           CAST(nullif(regexp_extract(source_file, '(?i)^quiz_(\d+)_grades\.csv$', 1), '') AS INTEGER) AS quiz_no
    FROM quiz_grades
)"""

# Roster students, export students and quiz students, each one row per key.
STUDENT_CTES = f"""
roster_students AS (
    SELECT course_id, netid, min(email) AS email, min(section) AS section
    FROM (SELECT course_id,
                 lower(regexp_replace(netid, '{WS}', '', 'g')) AS netid,
                 lower(regexp_replace(email_address, '{WS}', '', 'g')) AS email,
                 section
          FROM roster WHERE netid IS NOT NULL)
    GROUP BY course_id, netid
),
export_rows AS (
    SELECT DISTINCT course_id, lower(sid) AS sid, first_name, last_name, {_POINT_COLS}
    FROM assignment_grades
),
export_students AS (
    SELECT * EXCLUDE (pick) FROM (
        SELECT *, row_number() OVER (PARTITION BY course_id, sid ORDER BY {_ORDER_COLS}) AS pick
        FROM export_rows)
    WHERE pick = 1
),
{QUIZ_ROWS_CTE.strip()},
quiz_students AS (
    SELECT course_id, email, first_name, last_name, {_QUIZ_PIVOT}
    FROM quiz_rows GROUP BY course_id, email, first_name, last_name
),
combined AS (
    SELECT e.course_id, e.sid, e.first_name, e.last_name, r.email, coalesce(r.section, 0) AS section,
           {_FILLED}, {_QUIZ_FILLED}
    FROM roster_students r
    JOIN export_students e ON r.course_id = e.course_id AND r.netid = e.sid
    JOIN quiz_students q ON q.course_id = e.course_id AND q.first_name = e.first_name
         AND q.last_name = e.last_name AND q.email = r.email
)"""

# Scores on top of ``combined``; the last CTE is ``graded``.
SCORING_CTES = f"""
scored AS (
    SELECT *,
           exam_1 / nullif(exam_1_max_points, 0) AS exam_1_score,
           exam_2 / nullif(exam_2_max_points, 0) AS exam_2_score,
           exam_3 / nullif(exam_3_max_points, 0) AS exam_3_score,
           CASE WHEN ({_HW_MAX_SUM}) = 0 THEN CAST(0 AS DOUBLE)
                ELSE ({_HW_SUM}) / ({_HW_MAX_SUM}) END AS total_homework,
           CAST({_QUIZ_SUM} AS DOUBLE) / 69 AS total_quizzes,
           ({_QUIZ_RATIOS}) / 5 AS average_quiz_scores
    FROM combined
),
scored2 AS (
    SELECT *, total_homework / 10 AS average_homework,
           greatest(total_homework, total_homework / 10) AS homework_score,
           greatest(total_quizzes, average_quiz_scores) AS quiz_score
    FROM scored
),
scored3 AS (
    SELECT *, exam_1_score * CAST(0.05 AS DOUBLE) + exam_2_score * CAST(0.1 AS DOUBLE)
              + exam_3_score * CAST(0.15 AS DOUBLE) + quiz_score * CAST(0.3 AS DOUBLE)
              + homework_score * CAST(0.4 AS DOUBLE) AS final_score
    FROM scored2
),
scored4 AS (
    SELECT *, CAST(ceil(final_score * 100) AS BIGINT) AS ceiling_score FROM scored3
),
graded AS (
    SELECT {GRADED_COLUMNS.replace('final_grade', '''CASE WHEN ceiling_score IS NULL THEN NULL
        WHEN ceiling_score >= 90 THEN 'A' WHEN ceiling_score >= 80 THEN 'B'
        WHEN ceiling_score >= 70 THEN 'C' WHEN ceiling_score >= 60 THEN 'D' ELSE 'F' END AS final_grade''')}
    FROM scored4
)"""

GRADED_CTES = "WITH " + STUDENT_CTES.strip() + ",\n" + SCORING_CTES.strip()

GRADE_COURSE = GRADED_CTES + "\nSELECT * FROM graded"

LETTER_GRADES = GRADED_CTES + "\nSELECT course_id, sid, final_score, ceiling_score, final_grade FROM graded"

SCORE_COMPONENTS = GRADED_CTES + """
SELECT course_id, sid,
       exam_1_score * CAST(0.05 AS DOUBLE) AS exam_1_part,
       exam_2_score * CAST(0.1 AS DOUBLE) AS exam_2_part,
       exam_3_score * CAST(0.15 AS DOUBLE) AS exam_3_part,
       quiz_score * CAST(0.3 AS DOUBLE) AS quiz_part,
       homework_score * CAST(0.4 AS DOUBLE) AS homework_part
FROM graded"""

COMBINE_STUDENTS = "WITH " + STUDENT_CTES.strip() + "\nSELECT course_id, sid, first_name, last_name, email, section, " \
    + _POINT_COLS + ", " + ", ".join(QUIZZES) + " FROM combined"

LOAD_ROSTER = f"""
SELECT course_id, section,
       upper(regexp_replace(email_address, '{WS}', '', 'g')) AS email,
       upper(regexp_replace(netid, '{WS}', '', 'g')) AS netid
FROM roster"""

LOAD_ASSIGNMENTS = f"SELECT course_id, first_name, last_name, sid, {_POINT_COLS} FROM assignment_grades"

LOAD_QUIZZES = "WITH " + QUIZ_ROWS_CTE.strip() + f"""
SELECT course_id, email, first_name, last_name, {_QUIZ_PIVOT}
FROM quiz_rows GROUP BY course_id, email, first_name, last_name"""

EXAM_SCORES = """
SELECT course_id, lower(sid) AS sid,
       coalesce(exam_1, 0) / nullif(exam_1_max_points, 0) AS exam_1_score,
       coalesce(exam_2, 0) / nullif(exam_2_max_points, 0) AS exam_2_score,
       coalesce(exam_3, 0) / nullif(exam_3_max_points, 0) AS exam_3_score
FROM (SELECT DISTINCT * FROM assignment_grades)"""

_HW_SUM0 = " + ".join(f"coalesce({h}, 0)" for h in HOMEWORKS)
_HW_MAX_SUM0 = " + ".join(f"coalesce({h}_max_points, 0)" for h in HOMEWORKS)
HOMEWORK_SCORES = f"""
WITH t AS (
    SELECT course_id, lower(sid) AS sid,
           CASE WHEN ({_HW_MAX_SUM0}) = 0 THEN CAST(0 AS DOUBLE)
                ELSE ({_HW_SUM0}) / ({_HW_MAX_SUM0}) END AS total_homework
    FROM (SELECT DISTINCT * FROM assignment_grades)
)
SELECT course_id, sid, total_homework, total_homework / 10 AS average_homework,
       greatest(total_homework, total_homework / 10) AS homework_score
FROM t"""

_QUIZ_SUM0 = " + ".join(f"coalesce(quiz_{n}, 0)" for n in range(1, 6))
_QUIZ_RATIOS0 = " + ".join(f"CAST(coalesce(quiz_{n}, 0) AS DOUBLE) / {m}" for n, m in zip(range(1, 6), QUIZ_MAX))
QUIZ_SCORES = "WITH " + QUIZ_ROWS_CTE.strip() + f""",
q AS (
    SELECT course_id, email, first_name, last_name, {_QUIZ_PIVOT}
    FROM quiz_rows GROUP BY course_id, email, first_name, last_name
)
SELECT course_id, email, first_name, last_name,
       CAST({_QUIZ_SUM0} AS DOUBLE) / 69 AS total_quizzes,
       ({_QUIZ_RATIOS0}) / 5 AS average_quiz_scores,
       greatest(CAST({_QUIZ_SUM0} AS DOUBLE) / 69, ({_QUIZ_RATIOS0}) / 5) AS quiz_score
FROM q"""

LETTER_GRADES_ROUNDED = GRADED_CTES + """
, r AS (SELECT course_id, sid, final_score, CAST(ceil(round(final_score * 100, 6)) AS BIGINT) AS ceiling_score FROM graded)
SELECT course_id, sid, final_score, ceiling_score,
       CASE WHEN ceiling_score IS NULL THEN NULL WHEN ceiling_score >= 90 THEN 'A' WHEN ceiling_score >= 80 THEN 'B'
            WHEN ceiling_score >= 70 THEN 'C' WHEN ceiling_score >= 60 THEN 'D' ELSE 'F' END AS final_grade
FROM r"""

_LETTER = """CASE WHEN {c} IS NULL THEN NULL WHEN {c} >= 90 THEN 'A' WHEN {c} >= 80 THEN 'B'
            WHEN {c} >= 70 THEN 'C' WHEN {c} >= 60 THEN 'D' ELSE 'F' END"""

BOUNDARY_NOISE_AUDIT = GRADED_CTES + f"""
, r AS (SELECT course_id, sid, final_score, ceiling_score AS c_raw,
               CAST(ceil(round(final_score * 100, 6)) AS BIGINT) AS c_round
        FROM graded WHERE final_score IS NOT NULL)
SELECT course_id, sid, final_score, c_raw, c_round,
       {_LETTER.format(c='c_raw')} AS letter_raw, {_LETTER.format(c='c_round')} AS letter_round
FROM r WHERE c_raw <> c_round"""

_HW_RATIOS = " + ".join(
    f"coalesce(CAST({h} AS DOUBLE) / nullif({h}_max_points, 0), 0)" for h in HOMEWORKS)

LETTER_GRADES_MEAN_OF_RATIOS = GRADED_CTES.replace(
    "SELECT *, total_homework / 10 AS average_homework,\n           greatest(total_homework, total_homework / 10) AS homework_score,",
    f"SELECT *, ({_HW_RATIOS}) / 10 AS average_homework,\n           greatest(total_homework, ({_HW_RATIOS}) / 10) AS homework_score,",
) + "\nSELECT course_id, sid, average_homework, homework_score, final_score, ceiling_score, final_grade FROM graded"

STUDENT_LOOKUP = GRADED_CTES + "\nSELECT * FROM graded WHERE sid = (SELECT min(sid) FROM graded)"

GRADES_PREVIEW = GRADED_CTES + "\nSELECT * FROM graded ORDER BY course_id, sid LIMIT 20"

GRADE_COURSE_STAGE_COUNTS = "WITH " + STUDENT_CTES.strip() + f""",
counts AS (
    SELECT 'roster_rows' AS stage, (SELECT count(*) FROM roster) AS n_rows
    UNION ALL SELECT 'export_rows', (SELECT count(*) FROM assignment_grades)
    UNION ALL SELECT 'quiz_rows', (SELECT count(*) FROM quiz_grades)
    UNION ALL SELECT 'roster_students', (SELECT count(*) FROM roster_students)
    UNION ALL SELECT 'quiz_students',
        (SELECT count(*) FROM (SELECT DISTINCT course_id, email, first_name, last_name FROM quiz_rows WHERE email IS NOT NULL))
    UNION ALL SELECT 'combined',
        (SELECT count(*) FROM roster_students r JOIN export_students e ON r.course_id = e.course_id AND r.netid = e.sid)
    UNION ALL SELECT 'graded', (SELECT count(*) FROM combined)
)
SELECT stage, n_rows FROM counts"""

DROPPED_STUDENTS = GRADED_CTES + """
SELECT r.course_id, r.netid,
       CASE WHEN e.sid IS NULL THEN 'no_export_row' ELSE 'no_quiz_match' END AS reason,
       r.email, e.first_name, e.last_name
FROM roster_students r
LEFT JOIN export_students e ON r.course_id = e.course_id AND r.netid = e.sid
WHERE NOT EXISTS (SELECT 1 FROM graded g WHERE g.course_id = r.course_id AND g.sid = r.netid)"""

UNMATCHED_QUIZ_ROWS = "WITH " + STUDENT_CTES.strip() + """
, joined AS (
    SELECT DISTINCT e.course_id, e.first_name, e.last_name, r.email
    FROM roster_students r JOIN export_students e ON r.course_id = e.course_id AND r.netid = e.sid
)
SELECT q.course_id, q.source_file,
       CAST(nullif(regexp_extract(q.source_file, '(?i)^quiz_(\\d+)_grades\\.csv$', 1), '') AS INTEGER) AS quiz_no,
       q.last_name, q.first_name, q.email, q.grade
FROM quiz_grades q
WHERE NOT EXISTS (SELECT 1 FROM joined j WHERE j.course_id = q.course_id AND j.first_name = q.first_name
                  AND j.last_name = q.last_name AND j.email = lower(q.email))"""

DUPLICATE_QUIZ_GRADES = r"""
SELECT course_id, quiz_no, email, first_name, last_name, count(*) AS n_rows,
       count(DISTINCT grade) AS n_grades, max(grade) AS kept_grade
FROM (SELECT course_id, lower(email) AS email, first_name, last_name, grade,
             CAST(nullif(regexp_extract(source_file, '(?i)^quiz_(\d+)_grades\.csv$', 1), '') AS INTEGER) AS quiz_no
      FROM quiz_grades)
GROUP BY course_id, quiz_no, email, first_name, last_name
HAVING count(*) > 1"""

_ITEM_LIST = ", ".join(f"'{i}'" for i in ITEMS)
QUARANTINE_INVALID_ROWS = f"""
WITH r AS (
    SELECT 'roster' AS table_name, 'roster_no_netid' AS reason FROM roster
        WHERE netid IS NULL OR regexp_replace(netid, '{WS}', '', 'g') = ''
    UNION ALL SELECT 'roster', 'roster_no_email' FROM roster
        WHERE email_address IS NULL OR regexp_replace(email_address, '{WS}', '', 'g') = ''
    UNION ALL SELECT 'assignment_grades', 'export_no_sid' FROM assignment_grades
        WHERE sid IS NULL OR regexp_replace(sid, '{WS}', '', 'g') = ''
    UNION ALL SELECT 'quiz_grades', 'quiz_no_email' FROM quiz_grades
        WHERE email IS NULL OR regexp_replace(email, '{WS}', '', 'g') = ''
    UNION ALL SELECT 'quiz_grades', 'quiz_bad_file' FROM quiz_grades
        WHERE source_file IS NULL OR NOT regexp_matches(source_file, '(?i)^quiz_0*[1-5]_grades\\.csv$')
    UNION ALL SELECT 'grade_events', 'event_bad_item' FROM grade_events
        WHERE item IS NULL OR item NOT IN ({_ITEM_LIST})
)
SELECT table_name, reason, count(*) AS n_rows FROM r GROUP BY table_name, reason"""

_SUMMARY_LETTERS = ", ".join(f"count(*) FILTER (WHERE final_grade = '{x}') AS n_{x.lower()}" for x in "ABCDF")
COURSE_GRADE_SUMMARY = GRADED_CTES + f"""
SELECT course_id, count(*) AS n_students, avg(final_score) AS mean_final, {_SUMMARY_LETTERS},
       count(*) FILTER (WHERE final_grade IS NULL) AS n_ungraded
FROM graded GROUP BY course_id"""

MEAN_BY_GRADE_SECTION = GRADED_CTES + """
SELECT course_id, final_grade, section, avg(final_score) AS mean_final_score
FROM graded WHERE final_grade IS NOT NULL GROUP BY course_id, final_grade, section"""

COUNT_BY_GRADE_SECTION = GRADED_CTES + """
SELECT course_id, final_grade, section, count(*) AS n
FROM graded WHERE final_grade IS NOT NULL GROUP BY course_id, final_grade, section"""

DISTINCT_SECTIONS = GRADED_CTES + """
SELECT course_id, count(DISTINCT section) AS n_sections FROM graded GROUP BY course_id"""

QUIZ_MEANS = GRADED_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT course_id, {n} AS quiz_no, avg(quiz_{n}) AS mean_points, {m} AS max_points FROM graded GROUP BY course_id"
    for n, m in zip(range(1, 6), QUIZ_MAX))

ITEM_MEANS = GRADED_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT course_id, '{i}' AS item, avg({i}) AS mean_points, max({i}_max_points) AS max_points "
    f"FROM graded GROUP BY course_id" for i in ITEMS)

ITEM_CATALOG = "\nUNION ALL\n".join(
    [f"SELECT course_id, '{i}' AS item, '{i.split('_')[0]}' AS kind, {i.split('_')[1]} AS item_no, "
     f"max({i}_max_points) AS max_points FROM assignment_grades GROUP BY course_id" for i in ITEMS]
    + [f"SELECT DISTINCT course_id, 'quiz_{n}' AS item, 'quiz' AS kind, {n} AS item_no, {m} AS max_points "
       f"FROM assignment_grades" for n, m in zip(range(1, 6), QUIZ_MAX)])

SECTION_ENROLLMENT = f"""
SELECT course_id, section, count(DISTINCT netid) AS n_students
FROM (SELECT course_id, section, lower(regexp_replace(netid, '{WS}', '', 'g')) AS netid FROM roster)
WHERE netid IS NOT NULL AND section IS NOT NULL
GROUP BY course_id, section"""

HOMEWORK_TREND = "WITH d AS (SELECT DISTINCT * FROM assignment_grades)\n" + "\nUNION ALL\n".join(
    f"SELECT course_id, {n} AS homework_no, "
    f"count(*) FILTER (WHERE homework_{n} IS NOT NULL AND homework_{n}_max_points > 0) AS n_graded, "
    f"avg(CASE WHEN homework_{n} IS NOT NULL AND homework_{n}_max_points > 0 "
    f"THEN homework_{n} / homework_{n}_max_points END) AS mean_ratio FROM d GROUP BY course_id"
    for n in range(1, 11))

COMPLETION_RATES = f"""
WITH enrolled AS (
    SELECT DISTINCT course_id, lower(regexp_replace(netid, '{WS}', '', 'g')) AS netid FROM roster WHERE netid IS NOT NULL
),
flags AS (
    SELECT course_id, lower(sid) AS sid, {", ".join(f"max(CASE WHEN {i} IS NOT NULL THEN 1 ELSE 0 END) AS {i}" for i in ITEMS)}
    FROM assignment_grades GROUP BY course_id, lower(sid)
),
j AS (
    SELECT e.course_id, {", ".join(f"coalesce(f.{i}, 0) AS {i}" for i in ITEMS)}
    FROM enrolled e LEFT JOIN flags f ON e.course_id = f.course_id AND e.netid = f.sid
)
""" + "\nUNION ALL\n".join(
    f"SELECT course_id, '{i}' AS item, count(*) AS n_enrolled, CAST(sum({i}) AS BIGINT) AS n_submitted, "
    f"sum({i}) / count(*) AS rate FROM j GROUP BY course_id" for i in ITEMS)

_DUE = {
    **{h: f"first_homework_at + INTERVAL {7 * (n - 1)} DAY" for n, h in enumerate(HOMEWORKS, start=1)},
    **{e: f"first_exam_at + INTERVAL {n - 1} MONTH" for n, e in enumerate(EXAMS, start=1)},
}

SUBMISSION_SCHEDULE = "\nUNION ALL\n".join(
    f"SELECT course_id, '{i}' AS item, {_DUE[i]} AS due_at FROM course_offerings" for i in ITEMS)

ATTACH_ITEM_CONSTANTS = f"""
WITH students AS (
    SELECT DISTINCT course_id, lower(regexp_replace(netid, '{WS}', '', 'g')) AS netid FROM roster WHERE netid IS NOT NULL
),
maxima AS (SELECT course_id, {", ".join(f"max({i}_max_points) AS {i}" for i in ITEMS)} FROM assignment_grades GROUP BY course_id)
""" + "\nUNION ALL\n".join(
    f"SELECT s.course_id, s.netid, '{i}' AS item, m.{i} AS max_points, "
    f"(SELECT {_DUE[i]} FROM course_offerings o WHERE o.course_id = s.course_id) AS due_at "
    f"FROM students s LEFT JOIN maxima m ON s.course_id = m.course_id" for i in ITEMS)

LATE_SUBMISSION_COUNTS = """
WITH d AS (SELECT a.*, o.first_homework_at, o.first_exam_at
           FROM (SELECT DISTINCT * FROM assignment_grades) a JOIN course_offerings o ON a.course_id = o.course_id)
""" + "\nUNION ALL\n".join(
    f"SELECT course_id, '{i}' AS item, count({i}_submitted_at) AS n_submitted, "
    f"count(*) FILTER (WHERE {i}_submitted_at > {_DUE[i]}) AS n_late FROM d GROUP BY course_id" for i in ITEMS)

_TRIM = "nfc_normalize(regexp_replace({c}, '^{ws}+|{ws}+$', '', 'g'))"
LETTER_GRADES_STRIPPED_KEYS = (
    GRADED_CTES
    .replace("SELECT DISTINCT course_id, lower(sid) AS sid, first_name, last_name,",
             f"SELECT DISTINCT course_id, lower(regexp_replace(sid, '{WS}', '', 'g')) AS sid, "
             f"{_TRIM.format(c='first_name', ws=WS)} AS first_name, {_TRIM.format(c='last_name', ws=WS)} AS last_name,")
    .replace("SELECT course_id, lower(email) AS email, first_name, last_name, grade,",
             f"SELECT course_id, lower(regexp_replace(email, '{WS}', '', 'g')) AS email, "
             f"{_TRIM.format(c='first_name', ws=WS)} AS first_name, {_TRIM.format(c='last_name', ws=WS)} AS last_name, grade,")
    + "\nSELECT course_id, sid, final_score, ceiling_score, final_grade FROM graded"
)

SCORE_HISTOGRAM = GRADED_CTES + """
, v AS (SELECT course_id, final_score AS x FROM graded WHERE final_score IS NOT NULL),
s AS (SELECT course_id, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM v GROUP BY course_id),
g AS (SELECT v.course_id, v.x, s.lo, s.hi, s.w,
             least(greatest(floor((v.x - s.lo) / s.w) + 1, 1), 20) AS guess
      FROM v JOIN s ON v.course_id = s.course_id),
b AS (SELECT course_id,
             CASE WHEN hi = lo THEN 1
                  WHEN guess > 1 AND x < lo + (guess - 1) * w THEN guess - 1
                  WHEN guess < 20 AND x >= lo + guess * w THEN guess + 1
                  ELSE guess END AS bin
      FROM g),
c AS (SELECT course_id, bin, count(*) AS n FROM b GROUP BY course_id, bin),
grid AS (SELECT s.course_id, CAST(k AS INTEGER) AS bin,
                CASE WHEN s.hi = s.lo THEN s.lo ELSE s.lo + (k - 1) * s.w END AS bin_lo,
                CASE WHEN s.hi = s.lo THEN s.hi ELSE s.lo + k * s.w END AS bin_hi
         FROM s, range(1, 21) r(k) WHERE s.hi > s.lo OR k = 1)
SELECT grid.course_id, grid.bin, grid.bin_lo, grid.bin_hi, coalesce(c.n, 0) AS n
FROM grid LEFT JOIN c ON grid.course_id = c.course_id AND grid.bin = c.bin"""

_KDE = """
, kv AS (SELECT {keys}, CAST({value} AS DOUBLE) AS v FROM {src} WHERE {value} IS NOT NULL),
ks AS (SELECT {keys}, count(*) AS n, min(v) AS mn, max(v) AS mx,
              stddev_samp(v) * pow(count(*), -0.2) AS h
       FROM kv GROUP BY {keys} HAVING count(*) >= 2 AND max(v) > min(v)),
kg AS (SELECT {kkeys}, ks.n, ks.mn, ks.mx, ks.h, CAST(i AS INTEGER) AS i,
              CASE WHEN i = 199 THEN ks.mx + {cut} * ks.h
                   ELSE (ks.mn - {cut} * ks.h) + i * (((ks.mx + {cut} * ks.h) - (ks.mn - {cut} * ks.h)) / 199) END AS x
       FROM ks, range(0, 200) r(i)),
kd AS (SELECT {gkeys}, kg.i, kg.x, kg.n, kg.mn, kg.mx,
              sum(exp(-0.5 * ((kg.x - kv.v) / kg.h) * ((kg.x - kv.v) / kg.h))) / (kg.n * kg.h * sqrt(2 * pi())) AS density
       FROM kg JOIN kv ON {on}
       GROUP BY {gkeys}, kg.i, kg.x, kg.n, kg.mn, kg.mx, kg.h)"""

SCORE_DENSITY = GRADED_CTES + _KDE.format(
    keys="course_id", value="final_score", src="graded", kkeys="ks.course_id", cut="0.0",
    gkeys="kg.course_id", on="kg.course_id = kv.course_id") + """
SELECT course_id, i, x, density, density * n * (mx - mn) / 20 AS scaled FROM kd"""



def _long(items: list[str], src: str = "graded") -> str:
    """Unpivot item columns of ``src`` into (course_id, sid, item, points)."""
    return "\nUNION ALL\n".join(
        f"SELECT course_id, sid, '{i}' AS item, CAST({i} AS DOUBLE) AS points FROM {src}" for i in items)


_MAXIMA = "\nUNION ALL\n".join(
    [f"SELECT course_id, 'quiz_{n}' AS item, {m} AS max_points FROM graded GROUP BY course_id"
     for n, m in zip(range(1, 6), QUIZ_MAX)]
    + [f"SELECT course_id, '{i}' AS item, max({i}_max_points) AS max_points FROM graded GROUP BY course_id"
       for i in ITEMS])

ITEM_DENSITY = GRADED_CTES + f"""
, lp AS ({_long(QUIZZES + HOMEWORKS)}),
mx AS ({_MAXIMA})""" + _KDE.format(
    keys="course_id, item", value="points", src="lp", kkeys="ks.course_id, ks.item", cut="3.0",
    gkeys="kg.course_id, kg.item", on="kg.course_id = kv.course_id AND kg.item = kv.item") + """
SELECT kd.course_id, kd.item, kd.i, kd.x, kd.density, mx.max_points
FROM kd JOIN mx ON kd.course_id = mx.course_id AND kd.item = mx.item"""

_BOX = """
, bq AS (SELECT {keys}, count(*) AS n,
                quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
         FROM bv GROUP BY {keys}),
bf AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM bq),
be AS (SELECT {bkeys}, min(CASE WHEN bv.v >= bf.lo_f THEN bv.v END) AS wlo,
              max(CASE WHEN bv.v <= bf.hi_f THEN bv.v END) AS whi,
              count(*) FILTER (WHERE bv.v < bf.lo_f OR bv.v > bf.hi_f) AS n_outliers
       FROM bv JOIN bf ON {on} GROUP BY {bkeys}),
box AS (SELECT {fkeys}, bf.n, bf.q1, bf.median, bf.q3,
               least(coalesce(be.wlo, bf.q1), bf.q1) AS whisker_lo,
               greatest(coalesce(be.whi, bf.q3), bf.q3) AS whisker_hi, be.n_outliers
        FROM bf JOIN be ON {on2})"""

BOX_BY_GRADE = GRADED_CTES + """
, bv AS (SELECT course_id, final_grade, sid, final_score AS v FROM graded
         WHERE final_grade IS NOT NULL AND final_score IS NOT NULL)""" + _BOX.format(
    keys="course_id, final_grade", bkeys="bv.course_id, bv.final_grade",
    on="bv.course_id = bf.course_id AND bv.final_grade = bf.final_grade",
    fkeys="bf.course_id, bf.final_grade", on2="be.course_id = bf.course_id AND be.final_grade = bf.final_grade") + """
SELECT * FROM box"""

BOX_BY_GRADE_OUTLIERS = GRADED_CTES + """
, bv AS (SELECT course_id, final_grade, sid, final_score AS v FROM graded
         WHERE final_grade IS NOT NULL AND final_score IS NOT NULL)""" + _BOX.format(
    keys="course_id, final_grade", bkeys="bv.course_id, bv.final_grade",
    on="bv.course_id = bf.course_id AND bv.final_grade = bf.final_grade",
    fkeys="bf.course_id, bf.final_grade", on2="be.course_id = bf.course_id AND be.final_grade = bf.final_grade") + """
SELECT bv.course_id, bv.final_grade, bv.sid, bv.v AS final_score
FROM bv JOIN bf ON bv.course_id = bf.course_id AND bv.final_grade = bf.final_grade
WHERE bv.v < bf.lo_f OR bv.v > bf.hi_f"""

_ITEM_BOX = GRADED_CTES + f"""
, bv AS (SELECT course_id, item, sid, points AS v FROM ({_long(QUIZZES + ITEMS)})),
mx AS ({_MAXIMA})""" + _BOX.format(
    keys="course_id, item", bkeys="bv.course_id, bv.item",
    on="bv.course_id = bf.course_id AND bv.item = bf.item",
    fkeys="bf.course_id, bf.item", on2="be.course_id = bf.course_id AND be.item = bf.item")

BOX_BY_ITEM = _ITEM_BOX + """
SELECT box.*, mx.max_points FROM box JOIN mx ON box.course_id = mx.course_id AND box.item = mx.item"""

BOX_BY_ITEM_OUTLIERS = _ITEM_BOX + """
SELECT bv.course_id, bv.item, bv.sid, bv.v AS points
FROM bv JOIN bf ON bv.course_id = bf.course_id AND bv.item = bf.item
WHERE bv.v < bf.lo_f OR bv.v > bf.hi_f"""

_SCORE_COLS = ["homework_score", "quiz_score", "exam_1_score", "exam_2_score", "exam_3_score", "final_score"]
CORRELATION_MATRIX = GRADED_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT course_id, '{a}' AS a, '{b}' AS b, "
    f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r "
    f"FROM graded GROUP BY course_id"
    for a in _SCORE_COLS for b in _SCORE_COLS)

LINEAR_FIT = GRADED_CTES + """
SELECT course_id, regr_count(final_score, quiz_score) AS n,
       CASE WHEN regr_count(final_score, quiz_score) >= 2 AND regr_sxx(final_score, quiz_score) > 0
            THEN regr_sxy(final_score, quiz_score) / regr_sxx(final_score, quiz_score) END AS slope,
       CASE WHEN regr_count(final_score, quiz_score) >= 2 AND regr_sxx(final_score, quiz_score) > 0
            THEN regr_avgy(final_score, quiz_score)
                 - regr_sxy(final_score, quiz_score) / regr_sxx(final_score, quiz_score) * regr_avgx(final_score, quiz_score)
       END AS intercept
FROM graded GROUP BY course_id"""

_SUFFIX_RE = r"\s+(Jr\.|Sr\.|II|III)$"
DERIVE_IDENTITY = rf"""
WITH p AS (
    SELECT course_id, id, netid, email_address,
           regexp_replace(trim(split_part(name, ',', 1)), '{_SUFFIX_RE}', '') AS last,
           trim(regexp_extract(name, '^[^,]*,(.*)$', 1)) AS after
    FROM roster
), q AS (
    SELECT *, regexp_extract(after, '^(\S+)', 1) AS first,
           trim(regexp_replace(after, '^\S+', '')) AS middle
    FROM p
)
SELECT course_id, id,
       coalesce(upper(regexp_replace(netid, '{WS}', '', 'g')),
                upper(substr(first, 1, 1) || CASE WHEN middle = '' THEN 'x' ELSE substr(middle, 1, 1) END
                      || substr(last, 1, 1) || lpad(CAST(id % 100000 AS VARCHAR), 5, '0'))) AS netid,
       coalesce(upper(regexp_replace(email_address, '{WS}', '', 'g')),
                upper(regexp_replace(first, '[\s-]+', '', 'g') || '.' || regexp_replace(last, '[\s-]+', '', 'g')
                      || '@UNI.EXAMPLE.EDU')) AS email,
       netid IS NULL AS netid_derived, email_address IS NULL AS email_derived
FROM q"""

EXPORT_ROSTER = f"""
SELECT course_id, id, min(name) AS name,
       min(upper(regexp_replace(netid, '{WS}', '', 'g'))) AS netid,
       min(upper(regexp_replace(email_address, '{WS}', '', 'g'))) AS email_address,
       min(section) AS section
FROM roster GROUP BY course_id, id"""

_EXPORT_COLS = ", ".join(["first_name", "last_name", "sid"] + [x for i in ITEMS for x in (i, f"{i}_max_points", f"{i}_submitted_at")])
_EXPORT_TIES = ", ".join(f"{c} NULLS FIRST" for c in _EXPORT_COLS.split(", ") if c not in ("first_name", "sid"))
EXPORT_ASSIGNMENTS = f"""
SELECT course_id,
       CAST(row_number() OVER (PARTITION BY course_id ORDER BY first_name, sid, {_EXPORT_TIES}) AS INTEGER) AS position,
       {_EXPORT_COLS}
FROM (SELECT DISTINCT course_id, {_EXPORT_COLS} FROM assignment_grades)"""

_QUIZ_LONG = "WITH " + QUIZ_ROWS_CTE.strip() + f""",
wide AS (SELECT course_id, email, first_name, last_name, {_QUIZ_PIVOT}
         FROM quiz_rows GROUP BY course_id, email, first_name, last_name),
long AS (""" + "\nUNION ALL\n".join(
    f"SELECT course_id, {n} AS quiz_no, last_name, first_name, email, quiz_{n} AS grade FROM wide WHERE quiz_{n} IS NOT NULL"
    for n in range(1, 6)) + ")"

EXPORT_QUIZZES = _QUIZ_LONG + "\nSELECT course_id, quiz_no, last_name, first_name, email, grade FROM long"

SHUFFLED_QUIZ_EXPORT = _QUIZ_LONG + """
SELECT course_id, quiz_no,
       CAST(row_number() OVER (PARTITION BY course_id, quiz_no
            ORDER BY md5('11111:' || coalesce(email, '') || ':' || first_name || ':' || last_name)) AS INTEGER) AS position,
       email, first_name, last_name, grade
FROM long"""

SORTED_ASSIGNMENT_EXPORT = """
SELECT course_id, CAST(row_number() OVER (PARTITION BY course_id ORDER BY first_name, sid) AS INTEGER) AS position,
       first_name, sid
FROM assignment_grades"""

_OVERRIDE_COLS = ", ".join(
    ["course_id", "first_name", "last_name", "sid"]
    + [x for i in ITEMS for x in (
        (f"CASE WHEN hit THEN NULL ELSE {i} END AS {i}" if i == "homework_1" else i),
        f"{i}_max_points", f"{i}_submitted_at")])
OVERRIDE_CELLS = f"""
WITH c AS (SELECT min(course_id) AS c FROM assignment_grades),
s AS (SELECT min(lower(sid)) AS s FROM assignment_grades WHERE course_id = (SELECT c FROM c)),
t AS (SELECT *, coalesce(course_id = (SELECT c FROM c) AND lower(sid) = (SELECT s FROM s), false) AS hit
      FROM assignment_grades)
SELECT {_OVERRIDE_COLS} FROM t"""

_EXPORT_CELLS = "\nUNION ALL\n".join(
    f"SELECT course_id, sid, '{i}' AS item, {i} AS points, {i}_max_points AS max_points FROM export_students"
    for i in ITEMS)
APPLY_GRADE_EVENTS = "WITH " + STUDENT_CTES.strip() + f""",
ec AS ({_EXPORT_CELLS}),
ev AS (SELECT DISTINCT event_id, course_id, lower(sid) AS sid, item, points, max_points, recorded_at FROM grade_events),
win AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY course_id, sid, item ORDER BY recorded_at DESC, event_id DESC) AS rn
          FROM ev) WHERE rn = 1)
SELECT coalesce(w.course_id, e.course_id) AS course_id, coalesce(w.sid, e.sid) AS sid, coalesce(w.item, e.item) AS item,
       CASE WHEN w.event_id IS NOT NULL THEN w.points ELSE e.points END AS points,
       CASE WHEN w.event_id IS NOT NULL THEN w.max_points ELSE e.max_points END AS max_points,
       CASE WHEN w.event_id IS NOT NULL THEN 'event' ELSE 'export' END AS source
FROM ec e FULL JOIN win w ON e.course_id = w.course_id AND e.sid = w.sid AND e.item = w.item"""

INGEST_GRADE_EVENTS = """
SELECT DISTINCT event_id, course_id, sid, item, points, max_points, submitted_at, recorded_at FROM grade_events"""

STREAM_GRADE_CELLS = """
WITH ev AS (SELECT DISTINCT event_id, course_id, lower(sid) AS sid, item, points, max_points, recorded_at FROM grade_events),
r AS (SELECT *, row_number() OVER (PARTITION BY course_id, sid, item ORDER BY recorded_at DESC, event_id DESC) AS rn,
             count(*) OVER (PARTITION BY course_id, sid, item) AS n_events
      FROM ev)
SELECT course_id, sid, item, points, max_points, recorded_at AS last_recorded_at, n_events FROM r WHERE rn = 1"""

STREAM_DAILY_SUBMISSIONS = """
SELECT course_id, item, CAST(submitted_at AS DATE) AS day, count(DISTINCT event_id) AS n_events,
       count(DISTINCT lower(sid)) AS n_students
FROM grade_events GROUP BY course_id, item, CAST(submitted_at AS DATE)"""

STREAM_LATE_EVENTS = """
WITH ev AS (SELECT DISTINCT event_id, course_id, submitted_at, recorded_at FROM grade_events)
SELECT course_id, count(*) AS n_events,
       count(*) FILTER (WHERE epoch_us(recorded_at) - epoch_us(submitted_at) > CAST(172800000000 AS BIGINT)) AS n_late,
       max(CAST(epoch_us(recorded_at) - epoch_us(submitted_at) AS DOUBLE) / 3600000000) AS max_delay_hours
FROM ev GROUP BY course_id"""

GRADE_DISTRIBUTION_BY_TERM = GRADED_CTES + """
, c AS (SELECT o.subject, o.term, g.final_grade, count(*) AS n_students
        FROM graded g JOIN course_offerings o ON g.course_id = o.course_id
        WHERE g.final_grade IS NOT NULL GROUP BY o.subject, o.term, g.final_grade)
SELECT subject, term, final_grade, n_students,
       n_students / sum(n_students) OVER (PARTITION BY subject, term) AS share
FROM c"""

SECTION_GAP_REPORT = GRADED_CTES + """
, s AS (SELECT course_id, section, count(*) AS n_students, avg(final_score) AS section_mean
        FROM graded WHERE final_score IS NOT NULL GROUP BY course_id, section),
c AS (SELECT course_id, avg(final_score) AS course_mean, stddev_samp(final_score) AS course_sd
      FROM graded WHERE final_score IS NOT NULL GROUP BY course_id)
SELECT s.course_id, s.section, s.n_students, s.section_mean, c.course_mean, c.course_sd,
       s.section_mean - c.course_mean AS gap,
       coalesce(abs(s.section_mean - c.course_mean) > c.course_sd, false) AS flagged
FROM s JOIN c ON s.course_id = c.course_id"""

QUIZ_DIFFICULTY = GRADED_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT course_id, {n} AS quiz_no, {m} AS max_points, count(*) AS n_students, "
    f"avg(CASE WHEN quiz_{n} >= {m} THEN 1.0 ELSE 0.0 END) AS share_full, "
    f"avg(CASE WHEN quiz_{n} < {m / 2.0} THEN 1.0 ELSE 0.0 END) AS share_below_half, "
    f"avg(quiz_{n} / CAST({m} AS DOUBLE)) AS mean_ratio FROM graded GROUP BY course_id"
    for n, m in zip(range(1, 6), QUIZ_MAX))

INSTRUCTOR_GRADE_SUMMARY = GRADED_CTES + """
SELECT o.instructor, o.term, count(DISTINCT g.course_id) AS n_courses, count(*) AS n_students, avg(g.final_score) AS mean_final,
       """ + ", ".join(f"count(*) FILTER (WHERE final_grade = '{x}') / nullif(count(final_grade), 0) AS share_{x.lower()}" for x in "ABCDF") + """
FROM graded g JOIN (SELECT DISTINCT course_id, instructor, term FROM course_offerings) o ON g.course_id = o.course_id
GROUP BY o.instructor, o.term"""

ADVISING_GAPS = GRADED_CTES + """
, m AS (SELECT *, list_avg(list_filter([exam_1_score, exam_2_score, exam_3_score], lambda x: x IS NOT NULL)) AS exam_mean FROM graded)
SELECT course_id, sid, first_name, last_name, email, section, homework_score, exam_mean,
       round(homework_score - exam_mean, 6) AS gap
FROM m WHERE round(homework_score - exam_mean, 6) >= 0.2"""

STUDENT_TRANSCRIPTS = GRADED_CTES + """
, t AS (SELECT term, min(first_homework_at) AS starts FROM course_offerings GROUP BY term),
p AS (SELECT g.sid, t.term, t.starts, 4 - (instr('ABCDF', g.final_grade) - 1) AS points
      FROM graded g JOIN (SELECT DISTINCT course_id, term FROM course_offerings) o ON g.course_id = o.course_id
      JOIN t ON o.term = t.term WHERE g.final_grade IS NOT NULL),
s AS (SELECT DISTINCT sid, term, starts FROM p),
g AS (SELECT s.*, (SELECT count(*) FROM p WHERE p.sid = s.sid AND p.term = s.term) AS n_courses,
             (SELECT avg(points) FROM p WHERE p.sid = s.sid AND p.term = s.term) AS term_gpa FROM s),
e AS (SELECT s.sid, s.term, count(*) AS total_courses, avg(p.points) AS total_gpa
      FROM s JOIN p ON p.sid = s.sid AND (p.starts < s.starts OR p.starts = s.starts AND p.term <= s.term) GROUP BY s.sid, s.term)
SELECT g.sid, g.term, n_courses, term_gpa, total_courses, total_gpa,
       term_gpa - lag(term_gpa) OVER (PARTITION BY g.sid ORDER BY g.starts, g.term) AS gpa_change
FROM g JOIN e ON g.sid = e.sid AND g.term = e.term"""

_OWN_QUIZZES = "list_filter([" + ", ".join(
    f"{{'g': CAST(quiz_{n} AS DOUBLE), 'm': CAST(quiz_{n}_max_points AS DOUBLE)}}" for n in range(1, 6)) + "], lambda q: q.m > 0)"
GRADE_BY_POLICY = GRADED_CTES + f"""
, r AS (SELECT g.*, p.* EXCLUDE (course_id), p.course_id IS NOT NULL AS has_policy, {_OWN_QUIZZES} AS own
        FROM graded g LEFT JOIN (SELECT DISTINCT * FROM grading_policies) p ON g.course_id = p.course_id),
q AS (SELECT * REPLACE (CASE WHEN has_policy THEN greatest(
          list_sum(list_transform(own, lambda x: x.g)) / list_sum(list_transform(own, lambda x: x.m)),
          list_sum(list_transform(own, lambda x: x.g / x.m)) / len(own)) ELSE quiz_score END AS quiz_score) FROM r),
f AS (SELECT course_id, sid, has_policy, quiz_score, CASE WHEN has_policy THEN
        """ + " + ".join(f"CASE WHEN {w} = 0 THEN 0 ELSE {w} * {s} END" for w, s in [
            *((f"exam_{n}_weight", f"exam_{n}_score") for n in range(1, 4)), ("quiz_weight", "quiz_score"),
            ("homework_weight", "homework_score")]) + """
        ELSE final_score END AS final_score FROM q)
SELECT *, CAST(ceil(final_score * 100) AS BIGINT) AS ceiling_score, """ + _LETTER.format(c="ceil(final_score * 100)") + """ AS final_grade
FROM f"""

GRADE_CELL_HISTORY = "WITH " + STUDENT_CTES.strip() + f""",
ec AS ({_EXPORT_CELLS}),
ev AS (SELECT course_id, lower(sid) AS sid, item, recorded_at, max(event_id) AS event_id
       FROM grade_events GROUP BY course_id, lower(sid), item, recorded_at),
h AS (SELECT course_id, sid, item, NULL AS event_id, points, max_points, NULL AS valid_from FROM ec
      UNION ALL
      SELECT ev.course_id, ev.sid, ev.item, ev.event_id, e.points, e.max_points, ev.recorded_at
      FROM ev JOIN (SELECT DISTINCT event_id, points, max_points FROM grade_events) e ON ev.event_id = e.event_id)
SELECT *, (SELECT min(l.recorded_at) FROM ev l WHERE l.course_id = h.course_id AND l.sid = h.sid AND l.item = h.item
           AND (h.valid_from IS NULL OR l.recorded_at > h.valid_from)) AS valid_to
FROM h"""

# Every whole number of points is tried with the formula of the final score.
NEEDED_ON_LAST_EXAM = GRADED_CTES + """
, t AS (SELECT * FROM (VALUES ('A', 90), ('B', 80), ('C', 70), ('D', 60)) AS t(target_grade, percent)),
tried AS (SELECT row, p, exam_1_score * CAST(0.05 AS DOUBLE) + exam_2_score * CAST(0.1 AS DOUBLE)
                 + CAST(p AS DOUBLE) / nullif(exam_3_max_points, 0) * CAST(0.15 AS DOUBLE) + quiz_score * CAST(0.3 AS DOUBLE)
                 + homework_score * CAST(0.4 AS DOUBLE) AS final
          FROM (SELECT *, row_number() OVER () AS row, unnest(range(0, CAST(exam_3_max_points AS BIGINT) + 1)) AS p FROM graded))
SELECT course_id, sid, target_grade, CAST(needed AS INTEGER) AS needed_points
FROM (SELECT course_id, sid, row_number() OVER () AS row FROM graded) g CROSS JOIN t
LEFT JOIN (SELECT row, percent, min(p) AS needed FROM tried JOIN t ON ceil(final * 100) >= percent GROUP BY row, percent) n
     ON n.row = g.row AND n.percent = t.percent"""

_SHARES = {**{i: f"CAST({i} AS DOUBLE) / nullif({i}_max_points, 0)" for i in ITEMS},
           **{q: f"CAST({q} AS DOUBLE) / {m}" for q, m in zip(QUIZZES, QUIZ_MAX)}}
ASSESSMENT_RELIABILITY = GRADED_CTES + f"""
, s AS (SELECT course_id, {", ".join(f"{x} AS {i}" for i, x in _SHARES.items())} FROM graded
        WHERE {" AND ".join(f"{i}_max_points <> 0" for i in ITEMS)}),
v AS (SELECT course_id, {" + ".join(f"var_samp({i})" for i in _SHARES)} AS parts,
             var_samp({" + ".join(_SHARES)}) AS total FROM s GROUP BY course_id),
r AS (""" + "\nUNION ALL\n".join(
    f"SELECT course_id, '{i}' AS item, count(*) AS n_students, avg({i}) AS mean_share, var_samp({i}) AS own, "
    f"var_samp({' + '.join(o for o in _SHARES if o != i)}) AS rest, "
    f"covar_samp({i}, {' + '.join(o for o in _SHARES if o != i)}) AS paired FROM s GROUP BY course_id" for i in _SHARES) + """)
SELECT course_id, item, n_students, mean_share,
       CASE WHEN own > 1e-18 AND rest > 1e-18 THEN paired / sqrt(own * rest) END AS rest_correlation,
       CASE WHEN total > 1e-18 THEN CAST(18 AS DOUBLE) / 17 * (1 - parts / total) END AS alpha,
       CASE WHEN rest > 1e-18 THEN CAST(17 AS DOUBLE) / 16 * (1 - (parts - own) / rest) END AS alpha_without
FROM r JOIN v USING (course_id)"""

ANONYMOUS_RELEASE = GRADED_CTES + """
, n AS (SELECT course_id, section, count(*) AS n FROM graded GROUP BY course_id, section),
c AS (SELECT course_id, sum(n) AS n, coalesce(sum(n) FILTER (WHERE n < 10), 0) AS hidden,
             arg_min(section, n * 1000000 + section) FILTER (WHERE n >= 10) AS next FROM n GROUP BY course_id HAVING sum(n) >= 10)
SELECT g.course_id, CASE WHEN n.n >= 10 AND NOT (hidden BETWEEN 1 AND 9 AND g.section = next) THEN g.section END AS section,
       """ + ", ".join(_LETTER.format(c=f"ceil({s}_score * 100)") + f" AS {s}_grade" for s in ("homework", "quiz", "exam_1", "exam_2", "exam_3")) + """,
       final_grade
FROM graded g JOIN n ON g.course_id = n.course_id AND g.section = n.section JOIN c ON g.course_id = c.course_id"""

_KEYS = {c: f"nullif(lower(regexp_replace({c}, '{WS}', '', 'g')), '')" for c in ("netid", "email_address", "sid", "email")}
STUDENT_REGISTRY = f"""
WITH RECURSIVE r AS (
    SELECT DISTINCT 'id ' || id AS i, 'netid ' || {_KEYS['netid']} AS n, 'email ' || {_KEYS['email_address']} AS e
    FROM roster),
links AS (SELECT i AS a, n AS b FROM r UNION SELECT i, e FROM r UNION SELECT n, e FROM r),
paired AS (SELECT a, b FROM links WHERE a IS NOT NULL AND b IS NOT NULL UNION SELECT b, a FROM links WHERE a IS NOT NULL AND b IS NOT NULL),
reach AS (SELECT key, key AS other FROM (SELECT i AS key FROM r UNION SELECT n FROM r UNION SELECT e FROM r) WHERE key IS NOT NULL
          UNION SELECT reach.key, paired.b FROM reach JOIN paired ON reach.other = paired.a),
seen AS (SELECT course_id, 'id ' || id AS key FROM roster
         UNION SELECT course_id, 'netid ' || {_KEYS['netid']} FROM roster
         UNION SELECT course_id, 'email ' || {_KEYS['email_address']} FROM roster
         UNION SELECT course_id, 'netid ' || {_KEYS['sid']} FROM assignment_grades
         UNION SELECT course_id, 'netid ' || {_KEYS['sid']} FROM grade_events
         UNION SELECT course_id, 'email ' || {_KEYS['email']} FROM quiz_grades),
near AS (SELECT * FROM reach UNION SELECT key, key FROM seen WHERE key IS NOT NULL)
SELECT split_part(near.key, ' ', 1) AS kind, substr(near.key, instr(near.key, ' ') + 1) AS value,
       min(CASE WHEN other LIKE 'id %' THEN CAST(substr(other, 4) AS BIGINT) END) AS person_id,
       count(DISTINCT CASE WHEN other LIKE 'id %' THEN other END) AS n_ids, count(DISTINCT seen.course_id) AS n_courses
FROM near JOIN seen ON seen.key = near.other GROUP BY near.key"""
