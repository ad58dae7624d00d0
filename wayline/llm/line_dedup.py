"""Removal of passages that repeat across documents.

A text is cut into lines, and long paragraphs further at sentence ends. Hashes
rolling over each two neighbouring lines choose where chunks end, so the same
passage is cut alike wherever it stands; a very long line is a chunk of its own.
A chunk found in several documents is compared byte by byte with its first
occurrence, together with as many lines beside it as agree too; runs of several
lines and enough words found so, and very long lines, are removed from all
documents but the first.

Everything is DataFrame operations. Texts move only to meet the chunks found
in them; chunks are grouped by hashes.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.llm.expressions import let

_LINE_END = r"(?<=\n)|(?<=[.!?] )"

#: A line of at least this many words is a passage by itself.
LONG_LINE_WORDS = 50

#: One in so many places between lines is no end of a chunk.
_JOINED = 4

#: Copies of a chunk that are compared in one group.
_SHARE = 2000

#: One in so many documents is looked at to learn which chunks are very common.
_LOOKED_AT = 64

#: A chunk found more often than this in those documents is dealt out to several groups.
_COMMON = 100

#: So many of the most common chunks are dealt out; each other one is less than this part of all chunks.
_MOST_COMMON = 1000

_SPACE = " \t\n\x0b\x0c\r"

_MARK = "\x1e"


def _pieces(text: Column) -> Column:
    """A text cut after each line end, and after each sentence end with a space."""
    marked = text
    for end in ("\n", ". ", "! ", "? "):
        marked = F.replace(marked, F.lit(end), F.lit(end + _MARK))
    # Splitting at one character takes half the time of the pattern, which texts with that character need.
    return F.when(F.contains(text, F.lit(_MARK)), F.split(text, _LINE_END)).otherwise(F.split(marked, _MARK))


def _lines(text: Column) -> Column:
    """The lines of a text, without the white space around them."""
    return F.transform(_pieces(text), lambda x: F.btrim(x, F.lit(_SPACE)))


def _n_words(line: Column) -> Column:
    """Number of words in a line without white space around it."""
    # Where only single spaces part the words, counting those takes a fraction of the pattern's time.
    uneven = reduce(or_, [F.contains(line, F.lit(x)) for x in ("  ", *_SPACE.strip(" "))])
    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    return F.when(uneven, F.size(F.split(line, r"\s+"))).otherwise(spaces + 1)


def _is_long(line: Column) -> Column:
    # So many words take a letter each and the spaces between them; few lines need counting.
    return (F.octet_length(line) >= 2 * LONG_LINE_WORDS - 1) & (_n_words(line) >= LONG_LINE_WORDS)


def _chunks(lines: Column) -> Column:
    """Chunks as structs of ``hash``, ``first`` line and ``n`` lines."""
    last = F.size(lines) - 1

    def end(x: Column, i: Column) -> Column:
        chosen = F.pmod(F.xxhash64(F.get(lines, i - 1), x), F.lit(_JOINED)) != 0
        return F.when(chosen | (i == last) | _is_long(x) | _is_long(F.get(lines, i + 1)), i)

    ends = F.filter(F.transform(lines, end), lambda i: i.isNotNull())

    def cut(ends: Column) -> Column:
        def chunk(end: Column, k: Column) -> Column:
            first = F.coalesce(F.get(ends, k - 1) + 1, F.lit(0))
            n = end - first + 1
            return F.struct(F.xxhash64(F.slice(lines, first + 1, n)).alias("hash"), first.alias("first"), n.alias("n"))

        return F.transform(ends, chunk)

    return let(ends, cut)


def _dealt_out(chunks: DataFrame) -> DataFrame:
    """``chunks`` with the copies of very common ones dealt out to several hashes.

    Each such hash also gets the chunk of one early document, the first of those
    looked at, so all later copies still meet an earlier one. Documents before
    it keep the chunk's own hash, as it does itself. What is looked at decides
    on the groups only: any choice finds a copy of every chunk that repeats.
    """
    looked_at = chunks.where(F.pmod(F.xxhash64("_id"), F.lit(_LOOKED_AT)) == 0)
    common = looked_at.groupBy("hash").agg(F.min("_id").alias("early"), F.count(F.lit(1)).alias("seen")).where(F.col("seen") > _COMMON)
    common = common.orderBy(F.desc("seen"), "hash").limit(_MOST_COMMON)
    common = common.select(F.col("hash").alias("common"), "early", (1 + F.col("seen") / _COMMON).cast("int").alias("groups"))
    dealt = chunks.join(F.broadcast(common), F.col("hash") == F.col("common"), "left")
    every = F.transform(F.sequence(F.lit(0), F.col("groups") - 1), lambda k: F.xxhash64("hash", k))
    one = F.array(F.xxhash64("hash", F.pmod(F.hash("_id", "_sign"), "groups")))
    own = F.array("hash")
    hashes = F.when(F.col("_id") > F.col("early"), one).when(F.col("_id") == F.col("early"), F.concat(own, every)).otherwise(own)
    return dealt.select("_id", "_sign", F.explode(hashes).alias("hash"), "first", "n")


def _with_lines(found: Column, lines: Column, document: Column) -> Column:
    """Chunks found elsewhere, in order, each with its lines and the ones above and below it.

    Where a passage ends, one line has mostly merged with its surroundings. A chunk
    beside it that is a copy too is compared by itself, so its lines need no second
    look, except in the source that others are compared with.
    """

    def with_lines(x: Column, i: Column) -> Column:
        previous, following, source = F.get(found, i - 1), F.get(found, i + 1), x["source"] == document
        end = x["first"] + x["n"]
        above = F.coalesce((previous["first"] + previous["n"] == x["first"]) & (previous["source"] != document), F.lit(False))
        below = F.coalesce((following["first"] == end) & (following["source"] != document), F.lit(False))
        share = F.when(source, F.sequence(F.lit(0), x["shares"] - 1)).otherwise(F.array(F.pmod(F.hash(document), x["shares"])))
        return F.struct(
            x["hash"].alias("hash"),
            source.alias("is_source"),
            share.alias("share"),
            x["first"].alias("first"),
            F.struct(
                F.when(source | ~above, F.get(lines, x["first"] - 1)).alias("above"),
                F.slice(lines, x["first"] + 1, x["n"]).alias("own"),
                F.when(source | ~below, F.get(lines, end)).alias("below"),
            ).alias("text"),
        )

    return F.transform(found, with_lines)


def repeated_lines(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """``_id``, ``_sign`` and ``_lines``: places of the lines to remove from each document.

    ``documents`` has ``_id``, ``_sign`` (a hash of the text, which tells
    documents of one id apart) and ``_text``, none of them null.
    """
    chunks = documents.select("_id", "_sign", F.inline(let(_lines(F.col("_text")), _chunks)))
    # One shuffle finds the chunks that repeat, with their places.
    copies = Window.partitionBy("hash")
    repeated = _dealt_out(chunks).select(
        "*", F.min("_id").over(copies).alias("source"), F.max("_id").over(copies).alias("other"), (1 + F.count(F.lit(1)).over(copies) / _SHARE).cast("int").alias("shares")
    ).where("source < other")
    found = repeated.groupBy("_id", "_sign").agg(F.sort_array(F.collect_list(F.struct("first", "n", "hash", "source", "shares"))).alias("found"))
    lined = documents.join(found, ["_id", "_sign"]).select("_id", "_sign", _lines(F.col("_text")).alias("lines"), "found")
    placed = lined.select("_id", "_sign", F.inline(_with_lines(F.col("found"), F.col("lines"), F.col("_id"))))
    # The copies of a common chunk are dealt out to several shares, each with the source's lines, which come first.
    shared = placed.select("_id", "_sign", "hash", "is_source", F.explode("share").alias("share"), "first", "text")
    in_order = Window.partitionBy("hash", "share").orderBy(F.desc("is_source"), "first").rowsBetween(Window.unboundedPreceding, 0)
    copies = shared.withColumn("of_source", F.first("text").over(in_order)).where(~F.col("is_source"))
    copies = copies.where(F.col("text.own") == F.col("of_source.own"))
    above, below = (F.coalesce(F.col(f"text.{x}") == F.col(f"of_source.{x}"), F.lit(False)) for x in ("above", "below"))
    # Lines that differ are null here.
    same = F.concat(F.array(F.when(above, F.col("text.above"))), "text.own", F.array(F.when(below, F.col("text.below"))))
    agreeing = copies.select("_id", "_sign", (F.col("first") - 1).alias("start"), F.transform(same, _n_words).alias("words"))
    # Lines are told apart only after the shuffle that brings those of a document together.
    lines = agreeing.repartition("_id", "_sign").select("_id", "_sign", "start", F.posexplode("words").alias("at", "words")).where("words is not null")
    lines = lines.select("_id", "_sign", (F.col("start") + F.col("at")).alias("place"), "words")
    # Neighbouring places share their distance from their rank.
    ranked = lines.withColumn("run", F.col("place") - F.dense_rank().over(Window.partitionBy("_id", "_sign").orderBy("place")))
    runs = ranked.groupBy("_id", "_sign", "run").agg(F.collect_set(F.struct("place", "words")).alias("places"))
    words = F.aggregate("places", F.lit(0), lambda total, x: total + x["words"])
    runs = runs.where((words >= min_words) & ((F.size("places") > 1) | (words >= LONG_LINE_WORDS)))
    return runs.groupBy("_id", "_sign").agg(F.flatten(F.collect_list("places.place")).alias("_lines"))


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 20) -> DataFrame:
    """``documents`` without passages that a document with a smaller key has too.

    A passage is two or more lines or sentences with ``min_words`` words in
    all, or one of ``LONG_LINE_WORDS`` if that is not fewer. ``text`` is replaced
    and ``removed_lines`` (replaced if there is one) counts what has gone; a text
    may end up empty. Rows without key or text stay as they are, and repeats
    within one document stay. Other columns may have any names.
    """
    complete = F.col(key).isNotNull() & F.col(text).isNotNull()
    columns = [c for c in documents.columns if c != "removed_lines"]
    others = [c for c in columns if c not in (key, text)]
    # Both uses of the texts have the same columns where there are no others, so Spark shuffles them once.
    rest = [F.struct(*[F.col(f"`{c}`") for c in others]).alias("_rest")] if others else []
    signed = documents.where(complete).select(F.col(key).alias("_id"), F.hash(text).alias("_sign"), F.col(text).alias("_text"), *rest)
    joined = signed.join(repeated_lines(signed, min_words), ["_id", "_sign"], "left")

    def without(pieces: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), "_lines")
        return F.array_join(F.transform(places, lambda i: F.get(pieces, i)), "")

    left = F.when(F.col("_lines").isNull(), F.col("_text")).otherwise(let(_pieces(F.col("_text")), without))
    removed = F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines"))
    values = {text: left, key: F.col("_id")} | {c: F.col("_rest")[c] for c in others}
    cleaned = joined.select(*[values[c].alias(c) for c in columns], removed.alias("removed_lines"))
    return cleaned.unionByName(documents.where(~complete).select(*[F.col(f"`{c}`") for c in columns], F.lit(0).alias("removed_lines")))
