"""Per-vehicle timelines: sessions, alarm onsets and episodes, reporting gaps.

A vehicle's timeline is its accepted records with a readable time on a real
calendar date, ordered by event time, then landing time, file and line
(a total order). All ordered work goes through
:func:`wayline.operators.sequence.ordered_scan`, so a vehicle that floods
the feed is spread over many tasks, an hour of its reports to each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions import times as tm
from wayline.functions.flags import set_bits
from wayline.operators.asof import next_event
from wayline.operators.sequence import ordered_scan
from wayline.plans.activity import NULL_TYPE
from wayline.plans.catalog import CATALOG_CURRENT_SQL, catalog_current
from wayline.plans.flags import both_words_checked
from wayline.plans.telemetry import on_timeline, telemetry_load, timeline_records, with_flag_words
from wayline.session import checkpoint

ORDER = ["event_time", "landed_at", "feed_path", "line_no"]
# A gap longer than this many seconds starts a new online session.
SESSION_GAP_SECONDS = 600


def hour_of(time: str = "event_time") -> Column:
    """The hour a report falls in, by which a vehicle's timeline is cut."""
    return F.struct(F.to_date(time).alias("date"), F.hour(time).alias("hour"))


def vehicle_sessions(feed: DataFrame, max_gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Runs of a vehicle's reports with no gap longer than ``max_gap`` seconds."""
    recs = timeline_records(feed).select("vehicle_key", *ORDER)

    def starts(prev, cur):
        gap = tm.seconds_between(prev("event_time"), cur("event_time"))
        return F.when(prev("event_time").isNull() | (gap > max_gap), 1).otherwise(0)

    numbered = ordered_scan(recs, ["vehicle_key"], ORDER, previous=["event_time"], step=("_start", starts), part=hour_of())
    return (
        numbered.groupBy("vehicle_key", F.col("run__start").cast("int").alias("session_no"))
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            F.count(F.lit(1)).alias("records"),
        )
        .withColumn("duration_s", tm.seconds_between(F.col("start_time"), F.col("end_time")))
    )


def _alarm_timeline(feed: DataFrame, *more: str) -> DataFrame:
    # Words are checked on all accepted records, before those with bad times go.
    recs = on_timeline(both_words_checked(with_flag_words(telemetry_load(feed)))).select("vehicle_key", *ORDER, "alarm_word", *more)
    scanned = ordered_scan(recs, ["vehicle_key"], ORDER, previous=["alarm_word"], position="pos", part=hour_of())
    onset_mask = F.when(
        F.col("prev_alarm_word").isNull(), F.col("alarm_word")
    ).otherwise(F.col("alarm_word").bitwiseAND(F.bitwise_not(F.col("prev_alarm_word"))))
    return scanned.withColumn("onset_mask", onset_mask)


def alarm_onset_masks(feed: DataFrame) -> DataFrame:
    """Per record on a vehicle's timeline, ``onset_mask``: the alarm bits that it switches on."""
    return _alarm_timeline(feed).select("vehicle_key", "event_time", "onset_mask")


def alarm_onsets(feed: DataFrame, *more: str) -> DataFrame:
    """Records where a vehicle's alarm bit switches on, one row per bit; with the columns ``more`` of the record."""
    timeline = _alarm_timeline(feed, *more)
    return timeline.select(
        "vehicle_key",
        F.explode(set_bits(F.col("onset_mask"))).alias("bit_index"),
        "event_time",
        "feed_path",
        "line_no",
        *more,
    )


def alarm_first_contact(feed: DataFrame, notes: DataFrame) -> DataFrame:
    """For each alarm onset, the first message about its plate at or after it, and the seconds until then.

    Messages of one time are taken by their id; redelivered copies change
    nothing. ``note_id``, ``sent_at`` and ``wait_s`` are null when no message follows.
    """
    # Kept, as the onsets are read twice and each time would be found anew.
    onsets = checkpoint(alarm_onsets(feed, "plate"))
    contacts = next_event(onsets, notes.select("plate", "sent_at", "note_id"), "plate", "event_time", "sent_at", hour_of("_time"), "note_id")
    return contacts.select(
        "vehicle_key",
        "bit_index",
        "event_time",
        "feed_path",
        "line_no",
        "next.note_id",
        "next.sent_at",
        tm.seconds_between(F.col("event_time"), F.col("next.sent_at")).alias("wait_s"),
    )


def online_vehicles_peak(feed: DataFrame) -> DataFrame:
    """Per calendar day: the most vehicles online in one second, the first such second, and all online seconds.

    A vehicle is online from the first to the last second of each session. Each
    session adds one where it starts and takes one after it ends; the running
    total is scanned in order of time, cut into hours.
    """
    second = F.expr("interval 1 second")
    sessions = vehicle_sessions(feed).select("start_time", "end_time")
    by_day = sessions.withColumn("day", F.explode(F.sequence(F.to_date("start_time"), F.to_date("end_time"))))
    midnight = F.col("day").cast("timestamp_ntz")
    # A day begins with the vehicles that are online at midnight, although none of them starts there.
    begins = by_day.select(F.greatest("start_time", midnight).alias("time"), (F.col("start_time") >= midnight).cast("long").alias("change"))
    ends = sessions.select((F.col("end_time") + second).alias("time"), F.lit(-1).cast("long").alias("change"))
    changes = begins.unionByName(ends).groupBy("time").agg(F.sum("change").alias("change")).withColumn("fleet", F.lit(0))
    online = ordered_scan(changes, ["fleet"], ["time"], running=["change"], part=hour_of("time"))
    first_most = F.min(F.struct((-F.col("run_change")).alias("n"), F.col("time")))
    peaks = online.groupBy(F.to_date("time").alias("day")).agg(first_most.alias("peak"))
    last = F.least("end_time", midnight + F.expr("interval '23:59:59' hour to second"))
    seconds = tm.seconds_between(F.greatest("start_time", midnight), last) + 1
    totals = by_day.groupBy("day").agg(F.sum(seconds).alias("online_seconds"))
    return totals.join(peaks, "day").select("day", (-F.col("peak.n")).alias("peak_vehicles"), F.col("peak.time").alias("peak_time"), "online_seconds")


def alarm_episodes(feed: DataFrame) -> DataFrame:
    """Maximal runs of a vehicle's consecutive records with the same alarm bit set."""
    timeline = _alarm_timeline(feed).drop("_chunk")
    per_bit = timeline.select(
        "vehicle_key",
        "pos",
        "event_time",
        "onset_mask",
        F.explode(set_bits(F.col("alarm_word"))).alias("bit_index"),
    ).withColumn("_onset", F.getbit(F.col("onset_mask"), F.col("bit_index")).cast("long"))
    numbered = ordered_scan(
        per_bit.drop("onset_mask"), ["vehicle_key", "bit_index"], ["pos"], running=["_onset"], part=hour_of()
    )
    return numbered.groupBy("vehicle_key", "bit_index", F.col("run__onset").alias("_episode")).agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.count(F.lit(1)).alias("records"),
    ).drop("_episode")


def alarm_episode_lengths_by_type(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Median, 90th percentile and maximum length of alarm episodes per vehicle type and bit.

    Lengths are counted per distinct value first, so the exact ranks order a
    group's distinct lengths only.
    """
    types = catalog_current(catalog).select("vehicle_key", "vehicle_type")
    episodes = alarm_episodes(feed).join(types, "vehicle_key", "left")
    seconds = tm.seconds_between(F.col("start_time"), F.col("end_time"))
    lengths = F.map_from_arrays(F.array(F.lit("records"), F.lit("seconds")), F.array("records", seconds))
    group = ["vehicle_type", "bit_index"]
    counted = (
        episodes.select(F.coalesce("vehicle_type", F.lit(NULL_TYPE)).alias("vehicle_type"), "bit_index", F.explode(lengths).alias("unit", "length"))
        .groupBy(*group, "unit", "length")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    same_unit = Window.partitionBy(*group, "unit")
    ranked = counted.withColumns({"upto": F.sum("n").over(same_unit.orderBy("length")), "total": F.sum("n").over(same_unit)})

    def of(unit: str, value: str = "length", having: Column | None = None) -> Column:
        fits = F.col("unit") == unit
        return F.when(fits if having is None else fits & having, F.col(value))

    half, nine_tenths = F.col("upto") * 2 >= F.col("total"), F.col("upto") * 10 >= F.col("total") * 9
    return ranked.groupBy(*group).agg(
        F.sum(of("records", "n")).alias("episode_count"),
        F.coalesce(F.sum(of("records", "n", F.col("length") == 1)), F.lit(0)).alias("single_record"),
        *[
            measure
            for unit in ("records", "seconds")
            for measure in (
                F.min(of(unit, having=half)).alias(f"median_{unit}"),
                F.min(of(unit, having=nine_tenths)).alias(f"p90_{unit}"),
                F.max(of(unit)).alias(f"max_{unit}"),
            )
        ],
    )


def report_gaps(feed: DataFrame) -> DataFrame:
    """Seconds between successive distinct event times of each vehicle."""
    times = timeline_records(feed).select("vehicle_key", "event_time").distinct()
    scanned = ordered_scan(times, ["vehicle_key"], ["event_time"], previous=["event_time"], part=hour_of())
    return scanned.where(F.col("prev_event_time").isNotNull()).select(
        "vehicle_key",
        tm.seconds_between(F.col("prev_event_time"), F.col("event_time")).alias("gap"),
    )


def report_gap_stats(feed: DataFrame) -> DataFrame:
    """Per vehicle: number, minimum, median and maximum of its reporting gaps.

    The median is exact: gaps are counted per distinct value, and the value
    whose cumulative count first reaches ceil(n / 2) is taken, so only a
    vehicle's distinct gap values are ordered together.
    """
    per_value = report_gaps(feed).groupBy("vehicle_key", "gap").agg(F.count(F.lit(1)).alias("_n"))
    by_value = Window.partitionBy("vehicle_key").orderBy("gap")
    whole = Window.partitionBy("vehicle_key")
    ranked = per_value.select(
        "vehicle_key",
        "gap",
        F.sum("_n").over(by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_n").over(whole).alias("gap_count"),
    )
    half = F.ceil(F.col("gap_count") / 2)
    return ranked.groupBy("vehicle_key").agg(
        F.first("gap_count").cast("long").alias("gap_count"),
        F.min("gap").alias("min_gap"),
        F.min(F.when(F.col("_cum") >= half, F.col("gap"))).alias("median_gap"),
        F.max("gap").alias("max_gap"),
    )


def approx_gap_quantiles(feed: DataFrame, catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of reporting gaps per vehicle type.

    ``percentile_approx`` keeps a mergeable quantile summary per type, so the
    gaps are never sorted together; the rank error is at most
    ``gap_count / accuracy``.
    """
    gaps = report_gaps(feed).join(
        catalog_current(catalog).select("vehicle_key", "vehicle_type"), "vehicle_key", "left"
    ).withColumn("vehicle_type", F.coalesce("vehicle_type", F.lit(NULL_TYPE)))
    q = F.percentile_approx("gap", [0.5, 0.9, 0.99], accuracy)
    return gaps.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("gap_count"), q.alias("_q")).select(
        "vehicle_type",
        "gap_count",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def _timeline_sql(body: str) -> str:
    from wayline.plans.telemetry import RECORDS_CTES_SQL

    return "WITH " + RECORDS_CTES_SQL + body


# Reference SQL for vehicle_sessions.
VEHICLE_SESSIONS_SQL = _timeline_sql(""",
marked AS (
  SELECT *, CASE WHEN prev IS NULL OR epoch(event_time) - epoch(prev) > 600 THEN 1 ELSE 0 END AS s
  FROM (SELECT *, lag(event_time) OVER w AS prev FROM timeline
        WINDOW w AS (PARTITION BY vehicle_key ORDER BY event_time, landed_at, feed_path, line_no))
),
sessioned AS (
  SELECT *, sum(s) OVER (PARTITION BY vehicle_key ORDER BY event_time, landed_at, feed_path, line_no
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked
)
SELECT vehicle_key, CAST(session_no AS INTEGER) AS session_no, min(event_time) AS start_time,
       max(event_time) AS end_time, count(*) AS records,
       CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_s
FROM sessioned GROUP BY vehicle_key, session_no
""")

# Reference SQL for alarm_onsets.
ALARM_ONSETS_SQL = _timeline_sql(""",
seq AS (
  SELECT *, lag(alarm_word) OVER (PARTITION BY vehicle_key
                                  ORDER BY event_time, landed_at, feed_path, line_no) AS prev
  FROM timeline
)
SELECT vehicle_key, CAST(b AS INTEGER) AS bit_index, event_time, feed_path, line_no
FROM seq, range(32) AS r(b)
WHERE (alarm_word >> b) & 1 = 1 AND (prev IS NULL OR (prev >> b) & 1 = 0)
""")

# Reference SQL for alarm_episodes.
ALARM_EPISODES_SQL = _timeline_sql(""",
seq AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_key
                               ORDER BY event_time, landed_at, feed_path, line_no) AS pos
  FROM timeline
),
bits AS (
  SELECT vehicle_key, CAST(b AS INTEGER) AS bit_index, pos, event_time FROM seq, range(32) AS r(b)
  WHERE (alarm_word >> b) & 1 = 1
),
runs AS (
  SELECT *, pos - row_number() OVER (PARTITION BY vehicle_key, bit_index ORDER BY pos) AS grp FROM bits
)
SELECT vehicle_key, bit_index, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS records
FROM runs GROUP BY vehicle_key, bit_index, grp
""")

# Reference SQL for report_gap_stats.
REPORT_GAP_STATS_SQL = _timeline_sql(""",
times AS (SELECT DISTINCT vehicle_key, event_time FROM timeline),
gaps AS (
  SELECT vehicle_key,
         CAST(epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY vehicle_key ORDER BY event_time))
              AS BIGINT) AS gap
  FROM times
)
SELECT vehicle_key, count(*) AS gap_count, min(gap) AS min_gap,
       list_sort(list(gap))[CAST(ceil(count(*) / 2) AS BIGINT)] AS median_gap, max(gap) AS max_gap
FROM gaps WHERE gap IS NOT NULL GROUP BY vehicle_key
""")

# Reference SQL for alarm_episode_lengths_by_type.
ALARM_EPISODE_LENGTHS_BY_TYPE_SQL = f"""
WITH lengths AS (
  SELECT coalesce(c.vehicle_type, 'null') AS vehicle_type, bit_index, records,
         CAST(epoch(end_time) - epoch(start_time) AS BIGINT) AS seconds
  FROM ({ALARM_EPISODES_SQL}) e LEFT JOIN ({CATALOG_CURRENT_SQL}) c ON e.vehicle_key = c.vehicle_key
)
SELECT vehicle_type, bit_index, count(*) AS episode_count, count(*) FILTER (WHERE records = 1) AS single_record,
       list_sort(list(records))[(count(*) + 1) // 2] AS median_records,
       list_sort(list(records))[(9 * count(*) + 9) // 10] AS p90_records, max(records) AS max_records,
       list_sort(list(seconds))[(count(*) + 1) // 2] AS median_seconds,
       list_sort(list(seconds))[(9 * count(*) + 9) // 10] AS p90_seconds, max(seconds) AS max_seconds
FROM lengths GROUP BY ALL
"""

# Reference SQL for alarm_first_contact.
ALARM_FIRST_CONTACT_SQL = _timeline_sql(""",
seq AS (
  SELECT *, lag(alarm_word) OVER (PARTITION BY vehicle_key
                                  ORDER BY event_time, landed_at, feed_path, line_no) AS prev
  FROM timeline
),
onsets AS (
  SELECT vehicle_key, plate, CAST(b AS INTEGER) AS bit_index, event_time, feed_path, line_no
  FROM seq, range(32) AS r(b)
  WHERE (alarm_word >> b) & 1 = 1 AND (prev IS NULL OR (prev >> b) & 1 = 0)
),
messages AS (SELECT plate, sent_at, min(note_id) AS note_id FROM dispatch_notes WHERE plate IS NOT NULL GROUP BY ALL)
SELECT o.vehicle_key, bit_index, event_time, feed_path, line_no, note_id, sent_at,
       CAST(floor(epoch(sent_at - event_time)) AS BIGINT) AS wait_s
FROM onsets o ASOF LEFT JOIN messages m ON m.plate = o.plate AND m.sent_at >= o.event_time
""")

# Reference SQL for online_vehicles_peak.
ONLINE_VEHICLES_PEAK_SQL = f"""
WITH sessions AS ({VEHICLE_SESSIONS_SQL}),
parts AS (
  SELECT CAST(d AS DATE) AS day, greatest(start_time, d) AS s, least(end_time, d + INTERVAL 86399 SECOND) AS e
  FROM (SELECT start_time, end_time, unnest(generate_series(date_trunc('day', start_time), date_trunc('day', end_time), INTERVAL 1 DAY)) AS d FROM sessions)
),
changes AS (
  SELECT day, t, sum(c) AS c
  FROM (SELECT day, s AS t, 1 AS c FROM parts UNION ALL SELECT day, e + INTERVAL 1 SECOND, -1 FROM parts) GROUP BY day, t
),
running AS (SELECT day, t, sum(c) OVER (PARTITION BY day ORDER BY t) AS n FROM changes),
peaks AS (SELECT day, max(n) AS n, arg_min(t, (-n, t)) AS t FROM running GROUP BY day)
SELECT day, CAST(n AS BIGINT) AS peak_vehicles, t AS peak_time, online_seconds
FROM peaks JOIN (SELECT day, CAST(sum(epoch(e) - epoch(s) + 1) AS BIGINT) AS online_seconds FROM parts GROUP BY day) USING (day)
"""
