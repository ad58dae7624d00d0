"""Splitting of headerless comma-separated lines into fields.

Lines are split on every comma with no quoting, trimming or unescaping.
Trailing empty fields are dropped before the fields are counted, so
``a,b,c,,`` has three fields, while leading and interior empty fields count
(``,b,c`` has three). An empty line and a line of only commas have no
fields. All of this is plain Spark expressions, evaluated inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum number of fields of an accepted telemetry record.
TELEMETRY_MIN_FIELDS = 18
# Exact number of fields of an accepted catalog line.
CATALOG_FIELDS = 3

# Zero-based positions of the telemetry fields the jobs read.
PLATE_FIELD = 0
COLOR_FIELD = 1
TIME_FIELD = 7
STATUS_FIELD = 16
ALARM_FIELD = 17


def split_fields(line: Column) -> Column:
    """Array of the comma-separated fields of ``line``, trailing empty ones dropped.

    An empty result (no fields) is an empty array.
    """
    stripped = F.rtrim(line, F.lit(","))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",", -1)
    )


def has_min_fields(line: Column, n: int) -> Column:
    """True when ``line`` has at least ``n`` fields, tested without splitting it.

    That is: at least ``n - 1`` commas followed later by a non-comma
    character. Possessive quantifiers keep the match linear in the line.
    """
    return F.coalesce(line.rlike("^(?:[^,]*+,){%d}+,*+[^,]" % (n - 1)), F.lit(False))


def has_exact_fields(line: Column, n: int) -> Column:
    """True when ``line`` has exactly ``n`` fields (trailing empty fields dropped)."""
    pattern = r"\A(?:[^,]*+,){%d}+[^,]++,*+\z" % (n - 1)
    return F.coalesce(line.rlike(pattern), F.lit(False))


def field_count(fields: Column) -> Column:
    """Number of fields in an array made by :func:`split_fields`."""
    return F.size(fields).cast("int")


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (zero-based) of a field array, null when absent."""
    return F.get(fields, F.lit(index))
