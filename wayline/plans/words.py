"""Word counts and related views of the dispatch notes.

Words are whitespace tokens as defined in :mod:`wayline.functions.tokens`.
Counting is a ``groupBy`` with map-side partial aggregation, so each task
ships one row per distinct word it saw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.tokens import tokens
from wayline.operators.topk import top_n_per_group
from wayline.plans.telemetry import telemetry_load

#: A rise that chance alone gives one word in a hundred (chi-squared, one degree of freedom).
TRENDING_SCORE = 6.63


def note_tokens(notes: DataFrame) -> DataFrame:
    """One row per token occurrence: note_id, 1-based token_pos, token."""
    return notes.select(
        "note_id", F.posexplode(tokens(F.col("body"))).alias("_pos", "token")
    ).select("note_id", (F.col("_pos") + 1).cast("int").alias("token_pos"), "token")


def _words(notes: DataFrame, *keep: str) -> DataFrame:
    return notes.select(*keep, F.explode(tokens(F.col("body"))).alias("word"))


def word_count(notes: DataFrame) -> DataFrame:
    """Occurrences of each word over all note bodies, repeated rows included."""
    return _words(notes).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def word_count_by_channel(notes: DataFrame) -> DataFrame:
    """Occurrences of each word per channel; a null channel is its own group."""
    return _words(notes, "channel").groupBy("channel", "word").agg(
        F.count(F.lit(1)).alias("word_count")
    )


def top_words_per_day(notes: DataFrame, n: int = 20) -> DataFrame:
    """Per calendar day of sending, the ``n`` most frequent words."""
    daily = (
        _words(notes.withColumn("date", F.to_date("sent_at")), "date")
        .groupBy("date", "word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )
    top = top_n_per_group(daily, ["date"], [F.desc("word_count"), F.asc("word")], n, ["word"])
    return top.select("date", "rank", "word", "word_count")


def notes_dedup(notes: DataFrame) -> DataFrame:
    """One row per note_id with its columns and number of deliveries."""
    return (
        notes.groupBy("note_id")
        .agg(
            F.min(F.struct("sent_at", "plate", "channel", "body")).alias("_n"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        .select(
            "note_id",
            F.col("_n.sent_at").alias("sent_at"),
            F.col("_n.plate").alias("plate"),
            F.col("_n.channel").alias("channel"),
            F.col("_n.body").alias("body"),
            "deliveries",
        )
    )


def distinct_notes(notes: DataFrame) -> DataFrame:
    """Notes with redelivered copies removed (copies are equal in every column)."""
    return notes.dropDuplicates(["note_id"])


def word_note_frequency(notes: DataFrame) -> DataFrame:
    """Per word: distinct messages containing it and its occurrences in them."""
    return (
        _words(distinct_notes(notes), "note_id")
        .groupBy("word")
        .agg(F.count_distinct("note_id").alias("note_count"), F.count(F.lit(1)).alias("word_count"))
    )


def _log_likelihood(k: Column, total: Column, share: Column) -> Column:
    """Of ``k`` hits in ``total`` tries at a rate of ``share``; a part without hits or misses adds nothing."""
    hits = F.when(k > 0, k * F.log(share)).otherwise(0.0)
    return hits + F.when(total > k, (total - k) * F.log(1 - share)).otherwise(0.0)


def trending_words(notes: DataFrame, least: float = TRENDING_SCORE) -> DataFrame:
    """Words that clearly more messages of a date use than messages of all earlier dates together.

    ``score`` is the log-likelihood ratio of one rate on both sides against two;
    rows below ``least`` are left out. A message counts once for a word.
    """
    # A null beside a message's words counts the message itself.
    found = F.array_append(F.array_distinct(tokens(F.col("body"))), F.lit(None).cast("string"))
    dated = distinct_notes(notes).where("sent_at IS NOT NULL").select(F.to_date("sent_at").alias("date"), F.explode(found).alias("word"))
    daily = dated.groupBy("date", "word").agg(F.count(F.lit(1)).alias("notes"))
    earlier = Window.partitionBy("word").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    counts = daily.withColumn("notes_before", F.coalesce(F.sum("notes").over(earlier), F.lit(0)))
    messages = counts.where("word IS NULL").select("date", F.col("notes").alias("m"), F.col("notes_before").alias("n"))
    a, b, m, n = (F.col(c) for c in ("notes", "notes_before", "m", "n"))
    both = (a + b) / (m + n)
    # The first date has nothing before it to compare with.
    compared = counts.where("word IS NOT NULL").join(messages.where("n > 0"), "date").where(a / m > b / n)
    gain = _log_likelihood(a, m, a / m) + _log_likelihood(b, n, b / n) - _log_likelihood(a, m, both) - _log_likelihood(b, n, both)
    return compared.select("date", "word", "notes", "notes_before", (2 * gain).alias("score")).where(F.col("score") >= least)


def note_plate_mentions(notes: DataFrame, feed: DataFrame) -> DataFrame:
    """Per message and reporting plate named as a word of its body: occurrences."""
    plates = telemetry_load(feed).select(F.col("plate").alias("word")).distinct()
    words = _words(distinct_notes(notes), "note_id", "plate")
    return (
        words.join(plates, "word", "left_semi")
        .groupBy("note_id", F.col("word").alias("mentioned_plate"))
        .agg(
            F.count(F.lit(1)).cast("int").alias("mentions"),
            F.first("plate").alias("_about"),
        )
        .select(
            "note_id",
            "mentioned_plate",
            "mentions",
            F.coalesce(F.col("_about") == F.col("mentioned_plate"), F.lit(False)).alias("about_same"),
        )
    )


def notes_vs_activity(notes: DataFrame, feed: DataFrame) -> DataFrame:
    """Per plate and date: distinct messages about it and telemetry records it sent."""
    from wayline.plans.telemetry import timeline_records

    note_counts = (
        notes.where(F.col("plate").isNotNull())
        .groupBy("plate", F.to_date("sent_at").alias("date"))
        .agg(F.count_distinct("note_id").alias("note_count"))
    )
    record_counts = (
        timeline_records(feed)
        .groupBy("plate", F.col("event_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("record_count"))
    )
    return note_counts.join(record_counts, ["plate", "date"], "full_outer").select(
        "plate",
        "date",
        F.coalesce("note_count", F.lit(0)).cast("long").alias("note_count"),
        F.coalesce("record_count", F.lit(0)).cast("long").alias("record_count"),
    )


# Reference SQL (DuckDB) CTE: one row per word occurrence of every note row.
_WORDS_CTE = r"""
WITH note_words AS (
  SELECT note_id, sent_at, plate, channel,
         unnest(regexp_extract_all(coalesce(body, ''), '[^ \t\n\r\f]+')) AS word
  FROM dispatch_notes
)
"""

# Reference SQL for word_count.
WORD_COUNT_SQL = _WORDS_CTE + """
SELECT word, count(*) AS word_count FROM note_words GROUP BY word
"""

# Reference SQL for word_count_by_channel.
WORD_COUNT_BY_CHANNEL_SQL = _WORDS_CTE + """
SELECT channel, word, count(*) AS word_count FROM note_words GROUP BY channel, word
"""

# Reference SQL for top_words_per_day.
TOP_WORDS_PER_DAY_SQL = _WORDS_CTE + """
SELECT date, rank, word, word_count FROM (
  SELECT date, word, word_count,
         CAST(row_number() OVER (PARTITION BY date ORDER BY word_count DESC, word) AS INTEGER) AS rank
  FROM (SELECT CAST(sent_at AS DATE) AS date, word, count(*) AS word_count FROM note_words GROUP BY 1, 2)
) WHERE rank <= 20
"""

# Reference SQL for word_note_frequency.
WORD_NOTE_FREQUENCY_SQL = r"""
WITH notes AS (SELECT DISTINCT ON (note_id) * FROM dispatch_notes),
note_words AS (
  SELECT note_id, unnest(regexp_extract_all(coalesce(body, ''), '[^ \t\n\r\f]+')) AS word FROM notes
)
SELECT word, count(DISTINCT note_id) AS note_count, count(*) AS word_count FROM note_words GROUP BY word
"""

# Reference SQL for notes_dedup.
NOTES_DEDUP_SQL = """
SELECT note_id, any_value(sent_at) AS sent_at, any_value(plate) AS plate, any_value(channel) AS channel,
       any_value(body) AS body, count(*) AS deliveries
FROM dispatch_notes GROUP BY note_id
"""

# Reference SQL for note_tokens.
NOTE_TOKENS_SQL = r"""
SELECT note_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS token_pos, unnest(w) AS token
FROM (SELECT note_id, regexp_extract_all(coalesce(body, ''), '[^ \t\n\r\f]+') AS w FROM dispatch_notes)
"""


def _notes_records_sql(body: str) -> str:
    from wayline.plans.telemetry import RECORDS_CTES_SQL

    return "WITH " + RECORDS_CTES_SQL + body


# Reference SQL for note_plate_mentions.
NOTE_PLATE_MENTIONS_SQL = _notes_records_sql(r""",
notes AS (SELECT DISTINCT ON (note_id) * FROM dispatch_notes),
note_words AS (
  SELECT note_id, plate, unnest(regexp_extract_all(coalesce(body, ''), '[^ \t\n\r\f]+')) AS word FROM notes
)
SELECT note_id, word AS mentioned_plate, CAST(count(*) AS INTEGER) AS mentions,
       coalesce(any_value(plate) = word, false) AS about_same
FROM note_words WHERE word IN (SELECT plate FROM accepted)
GROUP BY note_id, word
""")

# Reference SQL for notes_vs_activity.
NOTES_VS_ACTIVITY_SQL = _notes_records_sql(""",
n AS (SELECT plate, CAST(sent_at AS DATE) AS date, count(DISTINCT note_id) AS note_count
      FROM dispatch_notes WHERE plate IS NOT NULL GROUP BY 1, 2),
r AS (SELECT plate, event_date AS date, count(*) AS record_count FROM timeline GROUP BY 1, 2)
SELECT coalesce(n.plate, r.plate) AS plate, coalesce(n.date, r.date) AS date,
       coalesce(n.note_count, 0) AS note_count, coalesce(r.record_count, 0) AS record_count
FROM n FULL OUTER JOIN r ON n.plate = r.plate AND n.date = r.date
""")

# Reference SQL for trending_words.
TRENDING_WORDS_SQL = r"""
WITH notes AS (SELECT DISTINCT ON (note_id) CAST(sent_at AS DATE) AS date, regexp_extract_all(coalesce(body, ''), '[^ \t\n\r\f]+') AS words FROM dispatch_notes),
messages AS (SELECT date, count(*) AS m, sum(count(*)) OVER (ORDER BY date) - count(*) AS n FROM notes GROUP BY date),
daily AS (SELECT date, word, count(*) AS a FROM (SELECT date, unnest(list_distinct(words)) AS word FROM notes) GROUP BY ALL),
counts AS (
  SELECT date, word, a, sum(a) OVER (PARTITION BY word ORDER BY date) - a AS b, m, n, a / m AS p, b / n AS q, (a + b) / (m + n) AS r
  FROM daily JOIN messages USING (date) WHERE true
),
scored AS (
  SELECT *, 2 * (a * ln(p) + CASE WHEN m > a THEN (m - a) * ln(1 - p) ELSE 0 END
               + CASE WHEN b > 0 THEN b * ln(q) ELSE 0 END + CASE WHEN n > b THEN (n - b) * ln(1 - q) ELSE 0 END
               - (a + b) * ln(r) - CASE WHEN m + n > a + b THEN (m + n - a - b) * ln(1 - r) ELSE 0 END) AS score
  FROM counts WHERE n > 0 AND p > q
)
SELECT date, word, a AS notes, CAST(b AS BIGINT) AS notes_before, score FROM scored WHERE score >= 6.63
"""
