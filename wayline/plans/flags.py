"""Status and alarm bit histograms and their breakdowns.

Every job here validates the flag words of all accepted records and fails on
the first invalid one, except the lenient histogram, which skips records
with an invalid status word (they are listed by
:func:`wayline.plans.telemetry.flag_word_quarantine`).
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.flags import set_bits, with_bit
from wayline.operators.bits import bit_counts, bit_pair_counts
from wayline.plans.activity import NULL_TYPE
from wayline.plans.catalog import catalog_current, enrich_vehicle_type
from wayline.plans.telemetry import (
    telemetry_load,
    with_flag_words,
    with_report_time,
    with_vehicle_key,
)
from wayline.session import checkpoint


def _typed(feed: DataFrame) -> DataFrame:
    return with_flag_words(telemetry_load(feed))


def both_words_checked(records: DataFrame) -> DataFrame:
    """``records`` whose status and alarm words are both validated.

    A query that reads only one word would otherwise let Spark prune the
    other, and with it the check that fails the job on an invalid word. The
    records pass through a generator: later conditions then stay above the check,
    and its own is not spelled out in terms of the raw text, which makes code too
    long for the JVM to compile.
    """
    typed = records.select(F.inline(F.array(F.struct(*records.columns))))
    return typed.where(F.col("status_word").isNotNull() & F.col("alarm_word").isNotNull())


def _typed_both(feed: DataFrame) -> DataFrame:
    return both_words_checked(_typed(feed))


def status_bit_histogram(feed: DataFrame) -> DataFrame:
    """Per status bit set at least once: accepted records with it set.

    Only the status word is validated, so a bad alarm word does not stop it.
    """
    return bit_counts(_typed(feed), "status_word")


def alarm_bit_histogram(feed: DataFrame) -> DataFrame:
    """Per alarm bit set at least once: accepted records with it set."""
    return bit_counts(_typed(feed), "alarm_word")


def status_histogram_lenient(feed: DataFrame) -> DataFrame:
    """Status bit histogram skipping records with an invalid status word."""
    typed = with_flag_words(telemetry_load(feed), strict=False).where(F.col("status_word").isNotNull())
    return bit_counts(typed, "status_word")


def status_bits_by_type(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Status bit histogram per current catalog type, with each bit's share."""
    recs = enrich_vehicle_type(with_vehicle_key(_typed_both(feed)), catalog_current(catalog)).withColumn(
        "vehicle_type", F.coalesce("vehicle_type", F.lit(NULL_TYPE))
    )
    counts = bit_counts(recs, "status_word", ["vehicle_type"], total_name="type_records")
    return counts.withColumn("share", F.col("record_count") / F.col("type_records")).select(
        "vehicle_type", "bit_index", "record_count", "type_records", "share"
    )


def status_bits_by_day(feed: DataFrame) -> DataFrame:
    """Status bit histogram per report day (records with a readable time)."""
    recs = with_report_time(_typed_both(feed)).where("time_valid")
    return bit_counts(recs, "status_word", ["day"], total_name="day_records")


def status_bits_by_hour(feed: DataFrame) -> DataFrame:
    """Status bit histogram per hour of day over all days (readable times only)."""
    recs = with_report_time(_typed_both(feed)).where("time_valid").withColumn(
        "hour", F.floor(F.col("minute_of_day") / 60).cast("int")
    )
    return bit_counts(recs, "status_word", ["hour"], total_name="hour_records")


def alarm_bits_by_vehicle(feed: DataFrame) -> DataFrame:
    """Per vehicle and alarm bit raised at least once: records raising it."""
    recs = with_vehicle_key(_typed_both(feed))
    return bit_counts(recs, "alarm_word", ["vehicle_key"], total_name="vehicle_records")


def alarm_bit_pairs(feed: DataFrame) -> DataFrame:
    """Records per pair of alarm bits set together."""
    return bit_pair_counts(_typed_both(feed), "alarm_word")


def frequent_status_bitsets(feed: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every set of status bits present together in at least ``min_support`` of records.

    Level-wise search over the distinct status words with their record
    counts. Level k extends each frequent (k-1)-set contained in a word by
    one larger bit of that word, counts the new sets exactly with an
    aggregation and keeps the frequent ones. Since every subset of a
    frequent set is frequent, every frequent set is reached through its
    prefix chain. Each level's frontier is checkpointed, so the plan stays
    short however many levels there are.
    """
    spark = feed.sparkSession
    words = _typed_both(feed).groupBy("status_word").agg(F.count(F.lit(1)).alias("cnt"))
    words = checkpoint(words)
    total = words.agg(F.sum("cnt")).first()[0] or 0
    threshold = max(1, ceil(Fraction(str(min_support)) * total))
    frontier = words.where(F.col("status_word") != 0).select(
        "status_word", "cnt", F.lit(0).cast("long").alias("items"), F.lit(-1).alias("last")
    )
    levels = []
    size = 0
    while True:
        size += 1
        bits = set_bits(F.col("status_word"))
        extended = frontier.select(
            "status_word",
            "cnt",
            "items",
            F.explode(F.filter(bits, lambda b: b > F.col("last"))).alias("bit"),
        ).select(
            "status_word",
            "cnt",
            with_bit(F.col("items"), F.col("bit")).alias("items"),
            F.col("bit").alias("last"),
        )
        counted = extended.groupBy("items").agg(F.sum("cnt").alias("_support"))
        frequent = counted.where(F.col("_support") >= threshold).select("items")
        frontier = checkpoint(extended.join(frequent, "items", "left_semi"))
        if frontier.isEmpty():
            break
        levels.append(
            frontier.groupBy("items")
            .agg(F.sum("cnt").cast("long").alias("record_count"))
            .withColumn("size", F.lit(size))
        )
    if not levels:
        return spark.createDataFrame(
            [], "bits array<int>, size int, record_count long, support double"
        )
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select(
        set_bits(F.col("items")).alias("bits"),
        F.col("size").cast("int").alias("size"),
        "record_count",
        (F.col("record_count") / F.lit(float(total))).alias("support"),
    )


def _flags_sql(body: str) -> str:
    from wayline.plans.catalog import CATALOG_CTES_SQL
    from wayline.plans.telemetry import RECORDS_CTES_SQL

    return "WITH " + RECORDS_CTES_SQL + "," + CATALOG_CTES_SQL + body


# Reference SQL for status_bit_histogram.
STATUS_BIT_HISTOGRAM_SQL = _flags_sql("""
SELECT CAST(b AS INTEGER) AS bit_index, count(*) AS record_count
FROM records, range(32) AS r(b) WHERE (status_word >> b) & 1 = 1 GROUP BY b
""")

# Reference SQL for alarm_bit_histogram.
ALARM_BIT_HISTOGRAM_SQL = _flags_sql("""
SELECT CAST(b AS INTEGER) AS bit_index, count(*) AS record_count
FROM records, range(32) AS r(b) WHERE (alarm_word >> b) & 1 = 1 GROUP BY b
""")

# Reference SQL for status_histogram_lenient.
STATUS_HISTOGRAM_LENIENT_SQL = STATUS_BIT_HISTOGRAM_SQL

# Reference SQL for status_bits_by_type.
STATUS_BITS_BY_TYPE_SQL = _flags_sql("""
, typed AS (
  SELECT r.*, coalesce(c.vehicle_type, 'null') AS vtype
  FROM records r LEFT JOIN cat_current c ON r.vehicle_key = c.vehicle_key
)
SELECT t.vtype AS vehicle_type, CAST(b AS INTEGER) AS bit_index, count(*) AS record_count,
       any_value(n.type_records) AS type_records, count(*) / any_value(n.type_records) AS share
FROM typed t, range(32) AS r(b),
     (SELECT vtype, count(*) AS type_records FROM typed GROUP BY 1) n
WHERE (t.status_word >> b) & 1 = 1 AND n.vtype = t.vtype
GROUP BY 1, 2
""")

# Reference SQL for status_bits_by_day.
STATUS_BITS_BY_DAY_SQL = _flags_sql("""
SELECT t.day, CAST(b AS INTEGER) AS bit_index, count(*) AS record_count, any_value(n.day_records) AS day_records
FROM records t, range(32) AS r(b),
     (SELECT day, count(*) AS day_records FROM records WHERE time_valid GROUP BY 1) n
WHERE t.time_valid AND (t.status_word >> b) & 1 = 1 AND n.day = t.day
GROUP BY 1, 2
""")

# Reference SQL for status_bits_by_hour.
STATUS_BITS_BY_HOUR_SQL = _flags_sql("""
SELECT t.hour, CAST(b AS INTEGER) AS bit_index, count(*) AS record_count, any_value(n.hour_records) AS hour_records
FROM (SELECT *, CAST(minute_of_day // 60 AS INTEGER) AS hour FROM records WHERE time_valid) t, range(32) AS r(b),
     (SELECT CAST(minute_of_day // 60 AS INTEGER) AS hour, count(*) AS hour_records
      FROM records WHERE time_valid GROUP BY 1) n
WHERE (t.status_word >> b) & 1 = 1 AND n.hour = t.hour
GROUP BY 1, 2
""")

# Reference SQL for alarm_bits_by_vehicle.
ALARM_BITS_BY_VEHICLE_SQL = _flags_sql("""
SELECT t.vehicle_key, CAST(b AS INTEGER) AS bit_index, count(*) AS record_count,
       any_value(n.vehicle_records) AS vehicle_records
FROM records t, range(32) AS r(b),
     (SELECT vehicle_key, count(*) AS vehicle_records FROM records GROUP BY 1) n
WHERE (t.alarm_word >> b) & 1 = 1 AND n.vehicle_key = t.vehicle_key
GROUP BY 1, 2
""")

# Reference SQL for alarm_bit_pairs.
ALARM_BIT_PAIRS_SQL = _flags_sql("""
SELECT CAST(a AS INTEGER) AS bit_a, CAST(b AS INTEGER) AS bit_b, count(*) AS record_count
FROM records, range(32) AS ra(a), range(32) AS rb(b)
WHERE a < b AND (alarm_word >> a) & 1 = 1 AND (alarm_word >> b) & 1 = 1
GROUP BY 1, 2
""")

# Reference SQL for frequent_status_bitsets (minimum support 1%): sets grow
# one larger bit at a time, kept while at least 1% of records contain them.
FREQUENT_STATUS_BITSETS_SQL = _flags_sql("""
, words AS (SELECT status_word AS w, count(*) AS c FROM records GROUP BY 1),
total AS (SELECT sum(c) AS n FROM words),
singles AS (
  SELECT CAST(1 AS BIGINT) << b AS mask, b AS last, 1 AS size
  FROM range(32) AS r(b)
  WHERE (SELECT coalesce(sum(c), 0) FROM words WHERE (w >> b) & 1 = 1) * 100 >= (SELECT n FROM total)
),
sets AS (
  SELECT * FROM singles
  UNION ALL
  SELECT s.mask | (CAST(1 AS BIGINT) << r.b), r.b, s.size + 1
  FROM sets s JOIN range(32) AS r(b) ON r.b > s.last
  WHERE (SELECT coalesce(sum(c), 0) FROM words
         WHERE w & (s.mask | (CAST(1 AS BIGINT) << r.b)) = (s.mask | (CAST(1 AS BIGINT) << r.b))) * 100
        >= (SELECT n FROM total)
)
SELECT list_transform(list_filter(range(32), lambda x: (mask >> x) & 1 = 1), lambda x: CAST(x AS INTEGER)) AS bits,
       CAST(size AS INTEGER) AS size,
       CAST((SELECT sum(c) FROM words WHERE w & mask = mask) AS BIGINT) AS record_count,
       (SELECT sum(c) FROM words WHERE w & mask = mask) / (SELECT n FROM total) AS support
FROM sets
""").replace("WITH ", "WITH RECURSIVE ", 1)
