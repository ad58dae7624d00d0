"""The jobs' text reports as rows: one line per group, with its file position.

The activity report is ``activity_key,vehicle_count,record_count`` ordered
by the key's UTF-8 bytes (so slot 100 comes before slot 10 and the empty
key first); the histograms are ``bit_index<TAB>record_count`` in bit order;
the word count is ``word<TAB>word_count`` in word byte order. Spark compares
strings by their UTF-8 bytes, so ordering by the text column gives exactly
the file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wayline.operators.position import with_position
from wayline.plans.activity import vehicle_activity
from wayline.plans.flags import alarm_bit_histogram, status_bit_histogram
from wayline.plans.words import word_count
from wayline.sources.reports import render_lines


def activity_lines(activity: DataFrame) -> DataFrame:
    """Rendered activity report lines with the sort key ``activity_key``."""
    return render_lines(activity, ",", "activity_key", "vehicle_count", "record_count")


def histogram_lines(histogram: DataFrame) -> DataFrame:
    """Rendered histogram report lines with the sort key ``bit_index``."""
    return render_lines(histogram, "\t", "bit_index", "record_count")


def word_lines(counts: DataFrame) -> DataFrame:
    """Rendered word count report lines with the sort key ``word``."""
    return render_lines(counts, "\t", "word", "word_count")


def activity_report_lines(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """The vehicle activity report as rows of (pos, line) in file order."""
    lines = activity_lines(vehicle_activity(feed, catalog))
    return with_position(lines, ["activity_key"]).select("pos", "line")


def status_report_lines(feed: DataFrame) -> DataFrame:
    """The status bit histogram report as rows of (pos, line) in file order."""
    lines = histogram_lines(status_bit_histogram(feed))
    return with_position(lines, ["bit_index"]).select("pos", "line")


def alarm_report_lines(feed: DataFrame) -> DataFrame:
    """The alarm bit histogram report as rows of (pos, line) in file order."""
    lines = histogram_lines(alarm_bit_histogram(feed))
    return with_position(lines, ["bit_index"]).select("pos", "line")


def word_count_report_lines(notes: DataFrame) -> DataFrame:
    """The word count report as rows of (pos, line) in file order."""
    lines = word_lines(word_count(notes))
    return with_position(lines, ["word"]).select("pos", "line")


# Reference SQL (DuckDB) for the report files. DuckDB's default collation
# compares strings by their bytes, as the report order requires.
def _report_sql(inner: str, key: str, render: str) -> str:
    return f"""
WITH q AS ({inner})
SELECT CAST(row_number() OVER (ORDER BY {key}) AS BIGINT) AS pos, {render} AS line FROM q
"""


def _activity_report_sql() -> str:
    from wayline.plans.activity import VEHICLE_ACTIVITY_SQL

    return _report_sql(
        VEHICLE_ACTIVITY_SQL,
        "activity_key",
        "activity_key || ',' || CAST(vehicle_count AS VARCHAR) || ',' || CAST(record_count AS VARCHAR)",
    )


def _status_report_sql() -> str:
    from wayline.plans.flags import STATUS_BIT_HISTOGRAM_SQL

    return _report_sql(
        STATUS_BIT_HISTOGRAM_SQL,
        "bit_index",
        "CAST(bit_index AS VARCHAR) || chr(9) || CAST(record_count AS VARCHAR)",
    )


def _word_report_sql() -> str:
    from wayline.plans.words import WORD_COUNT_SQL

    return _report_sql(
        WORD_COUNT_SQL, "word", "word || chr(9) || CAST(word_count AS VARCHAR)"
    )


def _alarm_report_sql() -> str:
    from wayline.plans.flags import ALARM_BIT_HISTOGRAM_SQL

    return _report_sql(
        ALARM_BIT_HISTOGRAM_SQL,
        "bit_index",
        "CAST(bit_index AS VARCHAR) || chr(9) || CAST(record_count AS VARCHAR)",
    )


# Reference SQL for activity_report_lines.
ACTIVITY_REPORT_LINES_SQL = _activity_report_sql()
# Reference SQL for status_report_lines.
STATUS_REPORT_LINES_SQL = _status_report_sql()
# Reference SQL for word_count_report_lines.
WORD_COUNT_REPORT_LINES_SQL = _word_report_sql()
# Reference SQL for alarm_report_lines.
ALARM_REPORT_LINES_SQL = _alarm_report_sql()
