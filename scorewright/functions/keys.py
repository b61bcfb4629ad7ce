"""Column expressions that clean join keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regex for one or more Unicode white space characters (space, tab,
# no-break space and the other White_Space code points).
WHITESPACE_RUN = r"(?U)\s+"

# File names of stacked quiz files: quiz_<n>_grades.csv, any case.
QUIZ_FILE_PATTERN = r"(?i)^quiz_(\d+)_grades\.csv$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove every white space character; null stays null."""
    return F.regexp_replace(_col(c), WHITESPACE_RUN, "")


def upper_key(c: str | Column) -> Column:
    """Registrar form of a key: white space removed, upper case."""
    return F.upper(strip_whitespace(c))


def lower_key(c: str | Column) -> Column:
    """Join form of a roster key: white space removed, lower case."""
    return F.lower(strip_whitespace(c))


def quiz_number(source_file: str | Column) -> Column:
    """Quiz number from a ``quiz_<n>_grades.csv`` file name, null when it does not fit."""
    digits = F.regexp_extract(_col(source_file), QUIZ_FILE_PATTERN, 1)
    return F.when(digits != "", digits.try_cast(T.IntegerType()))


def checked_quiz_number(source_file: str | Column, n_quizzes: int) -> Column:
    """Quiz number that fails the job for a file outside quiz_1 .. quiz_<n_quizzes>.

    The check is an expression inside the scan's projection, so it costs no
    extra pass over the data.
    """
    n = quiz_number(source_file)
    return F.when(n.between(1, n_quizzes), n).otherwise(
        F.raise_error(
            F.concat(
                F.lit(f"quiz file outside quiz_1..quiz_{n_quizzes}: "),
                F.coalesce(_col(source_file).cast("string"), F.lit("<null>")),
            )
        )
    ).cast(T.IntegerType())


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: str | Column) -> Column:
    """Unicode NFC form, so decomposed and composed spellings compare equal.

    Spark has no built-in normalization, so this is an Arrow-batched pandas
    UDF, a per-value helper on the names of the rows being joined.
    """
    return _nfc(_col(c))


def tolerant_name(c: str | Column) -> Column:
    """Name as compared by tolerant matching: trimmed and in NFC form, case kept."""
    return nfc(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))
