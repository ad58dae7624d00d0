"""Feed records: loading, quarantine, typing of times and flag words.

The feed is raw comma-separated report lines. A line with at least 18
fields (trailing empty fields dropped) is an *accepted record*; the jobs
read five of its fields: plate (0), plate colour (1), report time (7),
status word (16) and alarm word (17). Shorter lines are dropped by the jobs
and listed by :func:`telemetry_rejects`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions import fields as fx
from wayline.functions import flags as fl
from wayline.functions import times as tm

RECORD_COLUMNS = [
    "feed_path", "line_no", "landed_at", "plate", "plate_color", "ts_raw", "status_raw", "alarm_raw",
]


def telemetry_load(feed: DataFrame) -> DataFrame:
    """Accepted records with the five fields the jobs read, as exact text.

    Each line is parsed into zero or one record by a generator, so the line
    is split once, and filters on the parsed fields stay above the parse
    instead of being re-evaluated on the raw line.
    """
    f = F.col("_fields")
    record = F.struct(
        fx.field(f, fx.PLATE_FIELD).alias("plate"),
        fx.field(f, fx.COLOR_FIELD).alias("plate_color"),
        fx.field(f, fx.TIME_FIELD).alias("ts_raw"),
        fx.field(f, fx.STATUS_FIELD).alias("status_raw"),
        fx.field(f, fx.ALARM_FIELD).alias("alarm_raw"),
    )
    split = feed.select(
        "feed_path", "line_no", "landed_at", fx.split_fields(F.col("line")).alias("_fields")
    )
    accepted = F.size(f) >= fx.TELEMETRY_MIN_FIELDS
    return split.select(
        "feed_path", "line_no", "landed_at", F.inline(F.when(accepted, F.array(record)))
    )


def telemetry_rejects(feed: DataFrame) -> DataFrame:
    """Feed lines with fewer than 18 fields, with their field count."""
    return (
        feed.select("feed_path", "line_no", "landed_at", "line")
        .where(~fx.has_min_fields(F.col("line"), fx.TELEMETRY_MIN_FIELDS))
        .withColumn("field_count", fx.field_count(fx.split_fields(F.col("line"))))
    )


def with_vehicle_key(records: DataFrame) -> DataFrame:
    """Add ``vehicle_key`` = plate + '_' + plate_color."""
    return records.withColumn("vehicle_key", F.concat_ws("_", "plate", "plate_color"))


def with_report_time(records: DataFrame, ts_col: str = "ts_raw") -> DataFrame:
    """Add time_valid, day, second_of_day, minute_of_day and slot read from ``ts_col``."""
    return tm.with_clock(records, ts_col)


def record_time_slots(feed: DataFrame) -> DataFrame:
    """Per accepted record: ts_raw, day, minute_of_day and slot (null for a bad time)."""
    return with_report_time(telemetry_load(feed)).select(
        "feed_path", "line_no", "ts_raw", "day", "minute_of_day", "slot"
    )


def timed_records(feed: DataFrame) -> DataFrame:
    """Accepted records with a readable report time, with vehicle_key and time columns."""
    return with_report_time(with_vehicle_key(telemetry_load(feed))).where("time_valid")


def timeline_records(feed: DataFrame) -> DataFrame:
    """:func:`on_timeline` for all accepted records."""
    return on_timeline(telemetry_load(feed))


def on_timeline(accepted: DataFrame) -> DataFrame:
    """Timed records whose day is a real ``yyyy-MM-dd`` date, with ``event_time``.

    ``event_time`` is that date plus the clock's seconds of day (rolled over
    past midnight), a timestamp without zone. Records without a date are left
    out by a generator: a filter would move below the parse and repeat it.
    """
    dated = with_report_time(with_vehicle_key(accepted)).withColumn("_date", tm.calendar_day(F.col("day")))
    records = dated.withColumn("event_date", F.explode(F.when(F.col("_date").isNotNull(), F.array("_date")))).drop("_date")
    return records.withColumn("event_time", tm.event_time(F.col("event_date"), F.col("second_of_day")))


def with_flag_words(records: DataFrame, strict: bool = True) -> DataFrame:
    """Add status_word and alarm_word typed as unsigned 32-bit values.

    With ``strict`` an invalid word fails the job; otherwise it is null.
    """
    out = fl.with_typed_word(records, "status_raw", "status_word")
    out = fl.with_typed_word(out, "alarm_raw", "alarm_word")
    if strict:
        out = out.withColumn("status_word", fl.fail_if_null(F.col("status_word"), F.col("status_raw"), "status"))
        out = out.withColumn("alarm_word", fl.fail_if_null(F.col("alarm_word"), F.col("alarm_raw"), "alarm"))
    return out


def flag_words_typed(feed: DataFrame) -> DataFrame:
    """Per accepted record, its status and alarm words typed; invalid words fail."""
    return with_flag_words(telemetry_load(feed)).select(
        "feed_path", "line_no", "status_word", "alarm_word"
    )


def status_set_bits(feed: DataFrame) -> DataFrame:
    """One row per accepted record and set bit of its status word.

    Only the status word is read: an invalid alarm word does not matter here.
    """
    return with_flag_words(telemetry_load(feed)).select(
        "feed_path",
        "line_no",
        F.explode(fl.set_bits(F.col("status_word"))).alias("bit_index"),
    )


def flag_word_quarantine(feed: DataFrame) -> DataFrame:
    """Accepted records with an invalid status or alarm word; never fails."""
    typed = with_flag_words(telemetry_load(feed), strict=False)
    bad_status = F.col("status_word").isNull()
    bad_alarm = F.col("alarm_word").isNull()
    return typed.where(bad_status | bad_alarm).select(
        "feed_path",
        "line_no",
        "status_raw",
        "alarm_raw",
        F.when(bad_status & bad_alarm, "both").when(bad_status, "status").otherwise("alarm").alias("bad"),
    )


def bad_time_records(feed: DataFrame) -> DataFrame:
    """Accepted records whose report time cannot be read."""
    return (
        with_report_time(telemetry_load(feed))
        .where(~F.col("time_valid"))
        .select("feed_path", "line_no", "plate", "ts_raw")
    )


# Reference SQL (DuckDB) for the record rules, written independently of the
# Spark expressions: the leading CTEs ``records`` (accepted records with
# vehicle_key, time_valid, day, second_of_day, minute_of_day, slot,
# status_word and alarm_word) and ``raw_lines`` (every feed line split).
RECORDS_CTES_SQL = r"""
raw_lines AS (
  SELECT feed_path, line_no, landed_at, line,
         CASE WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM telemetry_feed
),
accepted AS (
  SELECT feed_path, line_no, landed_at, line, f[1] AS plate, f[2] AS plate_color,
         f[8] AS ts_raw, f[17] AS status_raw, f[18] AS alarm_raw
  FROM raw_lines WHERE len(f) >= 18
),
clocked AS (
  SELECT *, regexp_extract(ts_raw,
      '^[ \t]*[0-9]+-[ \t]*[0-9]+-[ \t]*[0-9]+ [ \t]*([0-9]+):[ \t]*([0-9]+):[ \t]*([0-9]+)',
      ['h', 'm', 's']) AS c
  FROM accepted
),
numbered AS (
  SELECT *,
    CASE WHEN c.h = '' THEN NULL WHEN ltrim(c.h, '0') = '' THEN 0
         ELSE TRY_CAST(ltrim(c.h, '0') AS HUGEINT) END AS hh,
    CASE WHEN c.m = '' THEN NULL WHEN ltrim(c.m, '0') = '' THEN 0
         ELSE TRY_CAST(ltrim(c.m, '0') AS HUGEINT) END AS mm,
    CASE WHEN c.s = '' THEN NULL WHEN ltrim(c.s, '0') = '' THEN 0
         ELSE TRY_CAST(ltrim(c.s, '0') AS HUGEINT) END AS ss,
    CASE WHEN regexp_full_match(status_raw, '[+-]?[0-9]+') THEN TRY_CAST(status_raw AS HUGEINT) END AS sv,
    CASE WHEN regexp_full_match(alarm_raw, '[+-]?[0-9]+') THEN TRY_CAST(alarm_raw AS HUGEINT) END AS av
  FROM clocked
),
valid AS (
  SELECT *, coalesce(hh <= 2147483647 AND mm <= 2147483647 AND ss <= 2147483647, false) AS time_valid
  FROM numbered
),
records AS (
  SELECT feed_path, line_no, landed_at, line, plate, plate_color, ts_raw, status_raw, alarm_raw,
    plate || '_' || plate_color AS vehicle_key,
    time_valid,
    CASE WHEN time_valid THEN split_part(ts_raw, ' ', 1) END AS day,
    CASE WHEN time_valid THEN CAST((hh * 3600 + mm * 60 + ss) % 86400 AS INTEGER) END AS second_of_day,
    CASE WHEN time_valid THEN CAST(((hh * 3600 + mm * 60 + ss) % 86400) // 60 AS INTEGER) END AS minute_of_day,
    CASE WHEN time_valid THEN CAST((((hh * 3600 + mm * 60 + ss) % 86400) // 60 + 1) // 5 AS INTEGER) END AS slot,
    CASE WHEN sv BETWEEN -2147483648 AND 4294967295
         THEN CAST(CASE WHEN sv < 0 THEN sv + 4294967296 ELSE sv END AS BIGINT) END AS status_word,
    CASE WHEN av BETWEEN -2147483648 AND 4294967295
         THEN CAST(CASE WHEN av < 0 THEN av + 4294967296 ELSE av END AS BIGINT) END AS alarm_word
  FROM valid
),
timeline AS (
  SELECT *, CAST(event_date AS TIMESTAMP) + to_seconds(second_of_day) AS event_time
  FROM (SELECT *, CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN TRY_CAST(day AS DATE) END AS event_date FROM records WHERE time_valid)
  WHERE event_date IS NOT NULL
)
"""


def _records_sql(body: str) -> str:
    return "WITH " + RECORDS_CTES_SQL + body


# Reference SQL for telemetry_load.
TELEMETRY_LOAD_SQL = _records_sql("""
SELECT feed_path, line_no, landed_at, plate, plate_color, ts_raw, status_raw, alarm_raw FROM accepted
""")

# Reference SQL for telemetry_rejects.
TELEMETRY_REJECTS_SQL = _records_sql("""
SELECT feed_path, line_no, landed_at, line, CAST(len(f) AS INTEGER) AS field_count
FROM raw_lines WHERE len(f) < 18
""")

# Reference SQL for record_time_slots.
RECORD_TIME_SLOTS_SQL = _records_sql("""
SELECT feed_path, line_no, ts_raw, day, minute_of_day, slot FROM records
""")

# Reference SQL for flag_words_typed.
FLAG_WORDS_TYPED_SQL = _records_sql("""
SELECT feed_path, line_no, status_word, alarm_word FROM records
""")

# Reference SQL for status_set_bits.
STATUS_SET_BITS_SQL = _records_sql("""
SELECT feed_path, line_no, CAST(b AS INTEGER) AS bit_index
FROM records, range(32) AS r(b)
WHERE (status_word >> b) & 1 = 1
""")

# Reference SQL for flag_word_quarantine.
FLAG_WORD_QUARANTINE_SQL = _records_sql("""
SELECT feed_path, line_no, status_raw, alarm_raw,
       CASE WHEN status_word IS NULL AND alarm_word IS NULL THEN 'both'
            WHEN status_word IS NULL THEN 'status' ELSE 'alarm' END AS bad
FROM records WHERE status_word IS NULL OR alarm_word IS NULL
""")

# Reference SQL for bad_time_records.
BAD_TIME_RECORDS_SQL = _records_sql("""
SELECT feed_path, line_no, plate, ts_raw FROM records WHERE NOT time_valid
""")
