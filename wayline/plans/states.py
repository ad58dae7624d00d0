"""What a vehicle's words say over time: how long bits stay on, and which alarms announce others.

Both jobs read the vehicle timelines of :mod:`wayline.plans.timeline` and cut them
by time, so that a vehicle that floods the feed is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions import times as tm
from wayline.functions.flags import WORD_BITS, bit_is_set, set_bits
from wayline.operators.sequence import ordered_scan
from wayline.plans.flags import both_words_checked
from wayline.plans.telemetry import on_timeline, telemetry_load, with_flag_words
from wayline.plans.timeline import ALARM_ONSETS_SQL, ORDER, SESSION_GAP_SECONDS, alarm_onset_masks, hour_of

#: An alarm announces another that switches on within so many seconds.
ANNOUNCED_SECONDS = 1800


def status_bit_durations(feed: DataFrame, max_gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per vehicle, date and status bit: the seconds it was on, beside all seconds online.

    A status word holds until the vehicle's next record, unless more than
    ``max_gap`` seconds lie between, where the vehicle was offline. Time across
    midnight counts for both dates. An invalid word fails the job.
    """
    recs = on_timeline(both_words_checked(with_flag_words(telemetry_load(feed)))).select("vehicle_key", *ORDER, "status_word")
    scanned = ordered_scan(recs, ["vehicle_key"], ORDER, previous=["event_time", "status_word"], part=hour_of())
    start, end = F.col("prev_event_time"), F.col("event_time")
    gap = tm.seconds_between(start, end)
    held = scanned.where((gap > 0) & (gap <= max_gap)).select(
        "vehicle_key",
        F.col("prev_status_word").alias("word"),
        start.alias("start"),
        end.alias("end"),
        F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("day"),
    )
    midnight = F.col("day").cast("timestamp_ntz")
    seconds = tm.seconds_between(F.greatest("start", midnight), F.least("end", midnight + F.expr("interval 1 day")))
    timed = held.select("vehicle_key", "day", "word", seconds.alias("seconds"))
    on = [F.sum(bit_is_set(F.col("word"), b) * F.col("seconds")).alias(f"_b{b}") for b in range(WORD_BITS)]
    totals = timed.groupBy("vehicle_key", "day").agg(F.sum("seconds").alias("online_seconds"), *on)
    bits = F.array(*[F.struct(F.lit(b).alias("bit_index"), F.col(f"_b{b}").alias("seconds_on")) for b in range(WORD_BITS)])
    rows = totals.select("vehicle_key", "day", "online_seconds", F.inline(bits)).where("seconds_on > 0")
    return rows.select("vehicle_key", "day", "bit_index", "seconds_on", "online_seconds")


def _with_bits_after(onsets: DataFrame, within: int) -> DataFrame:
    """Add ``after``: all bits that switch on up to ``within`` seconds later on the same vehicle.

    Time is cut into spans of that length. Each onset is looked at in its own span
    and seen from the span before, so two spans hold all that can follow, and no
    task has more of a vehicle than that.
    """
    second = tm.seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("event_time"))
    own = F.floor(F.col("second") / within)
    seen = onsets.select("vehicle_key", "onset_mask", second.alias("second")).withColumn("own", own)
    seen = seen.withColumn("span", F.explode(F.array(F.col("own"), F.col("own") - 1)))
    later = Window.partitionBy("vehicle_key", "span").orderBy("second").rangeBetween(1, within)
    return seen.withColumn("after", F.coalesce(F.bit_or("onset_mask").over(later), F.lit(0))).where("span = own")


def alarm_precursors(feed: DataFrame, within: int = ANNOUNCED_SECONDS) -> DataFrame:
    """How often alarm ``bit_b`` switches on within ``within`` seconds after ``bit_a`` did, against the usual rate.

    ``share`` is the part of ``bit_a``'s onsets that ``bit_b`` follows, and
    ``usual_share`` the same for the onsets of all bits but ``bit_b``; a ``lift``
    well above 1 marks an alarm that announces another. Bits that switch on in
    the same second do not follow each other.
    """
    onsets = alarm_onset_masks(feed).where("onset_mask != 0")
    masks = _with_bits_after(onsets, within).groupBy("onset_mask", "after").agg(F.count(F.lit(1)).alias("n"))
    # A row without bit_b counts all onsets of bit_a.
    by_bit = masks.select("n", "after", F.explode(set_bits(F.col("onset_mask"))).alias("bit_a"))
    followers = F.filter(set_bits(F.col("after")), lambda b: b != F.col("bit_a"))
    pairs = by_bit.select("n", "bit_a", F.explode(F.array_append(followers, F.lit(None).cast("int"))).alias("bit_b"))
    counts = pairs.groupBy("bit_a", "bit_b").agg(F.sum("n").alias("followed"))
    # From here on there are at most 33 rows for each of 32 bits.
    whole = Window.partitionBy(F.lit(0))
    entry = F.when(F.col("bit_b").isNull(), F.struct("bit_a", "followed"))
    totals = counts.select(
        "*",
        F.map_from_entries(F.collect_list(entry).over(whole)).alias("of_bit"),
        F.sum(F.when(F.col("bit_b").isNull(), F.col("followed"))).over(whole).alias("of_all"),
        F.sum("followed").over(Window.partitionBy("bit_b")).alias("before_b"),
    ).where("bit_b IS NOT NULL")
    shares = totals.select(
        "bit_a",
        "bit_b",
        F.col("of_bit")[F.col("bit_a")].alias("onsets"),
        "followed",
        (F.col("followed") / F.col("of_bit")[F.col("bit_a")]).alias("share"),
        (F.col("before_b") / (F.col("of_all") - F.col("of_bit")[F.col("bit_b")])).alias("usual_share"),
    )
    return shares.withColumn("lift", F.col("share") / F.col("usual_share"))


def _status_bit_durations_sql() -> str:
    from wayline.plans.telemetry import RECORDS_CTES_SQL

    return f"""
WITH {RECORDS_CTES_SQL},
following AS (
  SELECT vehicle_key, status_word, event_time AS s,
         lead(event_time) OVER (PARTITION BY vehicle_key ORDER BY event_time, landed_at, feed_path, line_no) AS e
  FROM timeline
),
days AS (
  SELECT vehicle_key, status_word, s, e, unnest(generate_series(date_trunc('day', s), date_trunc('day', e), INTERVAL 1 DAY)) AS d
  FROM following WHERE epoch(e) - epoch(s) BETWEEN 1 AND 600
),
held AS (
  SELECT vehicle_key, CAST(d AS DATE) AS day, status_word, epoch(least(e, d + INTERVAL 1 DAY)) - epoch(greatest(s, d)) AS seconds FROM days
),
online AS (SELECT vehicle_key, day, sum(seconds) AS online_seconds FROM held GROUP BY ALL)
SELECT vehicle_key, day, CAST(b AS INTEGER) AS bit_index, CAST(sum(seconds) AS BIGINT) AS seconds_on,
       CAST(any_value(online_seconds) AS BIGINT) AS online_seconds
FROM held JOIN online USING (vehicle_key, day), range(32) AS r(b)
WHERE (status_word >> b) & 1 = 1 GROUP BY vehicle_key, day, b HAVING sum(seconds) > 0
"""


# Reference SQL for status_bit_durations.
STATUS_BIT_DURATIONS_SQL = _status_bit_durations_sql()

# Reference SQL for alarm_precursors.
ALARM_PRECURSORS_SQL = f"""
WITH onsets AS (SELECT row_number() OVER () AS id, * FROM ({ALARM_ONSETS_SQL})),
totals AS (SELECT bit_index, count(*) AS n FROM onsets GROUP BY 1),
followed AS (
  SELECT a.bit_index AS bit_a, b.bit_index AS bit_b, count(DISTINCT a.id) AS followed
  FROM onsets a JOIN onsets b ON a.vehicle_key = b.vehicle_key AND a.bit_index <> b.bit_index
   AND b.event_time > a.event_time AND b.event_time <= a.event_time + INTERVAL 1800 SECOND
  GROUP BY 1, 2
),
usual AS (
  SELECT bit_b, sum(followed) / ((SELECT sum(n) FROM totals) - (SELECT n FROM totals WHERE bit_index = bit_b)) AS usual_share
  FROM followed GROUP BY bit_b
)
SELECT bit_a, bit_b, n AS onsets, followed, followed / n AS share, usual_share, followed / n / usual_share AS lift
FROM followed JOIN totals ON bit_index = bit_a JOIN usual USING (bit_b)
"""
