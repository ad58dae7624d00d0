"""Allow and block rules for URLs, matched without joins.

A rule names a host and the beginning of a path, and covers that host, its
subdomains and every path that begins so; the longest rule that covers a URL
decides. A URL is therefore looked up through few keys: each ending of its host
at a dot, with each beginning of its path of a length that rules have.

Rule lists are held as cascades of Bloom filters. The first filter holds the
listed keys; the next holds the keys of the corpus that pass it wrongly; the
next the listed keys that pass that one wrongly; and so on, until a level has
no wrong passes. As every key of the corpus took part in building it, the
cascade's answer is exact for that corpus. Its size follows the list and the
logarithm of the corpus, so it travels inside the query plan.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits set for each key.
_HASHES = 4


@dataclass(frozen=True)
class Rule:
    """Verdict ``allow`` or ``block`` for a host, its subdomains and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class BloomFilter:
    """Bits in words of 64; ``seed`` makes the hashes of each level independent."""

    words: tuple[int, ...]
    seed: int

    def might_hold(self, key: Column) -> Column:
        """False only for keys that were not put in."""
        # One string literal, which Spark turns into an array once per query.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        tests = [F.get(words, F.shiftright(p, 6).cast("int")).bitwiseAND(_bit(p)) != 0 for p in _positions(key, 64 * len(self.words), self.seed)]
        return functools.reduce(Column.__and__, tests)


def _positions(key: Column, bits: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed * _HASHES + i)), F.lit(bits)) for i in range(_HASHES)]


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(position, F.lit(64)).cast("int"))


def _fill(keys: DataFrame, count: int, bits_per_key: float, seed: int) -> BloomFilter:
    """Filter of the column ``key``; the words are collected, as many as ``count`` asks for."""
    size = max(1, math.ceil(count * bits_per_key / 64))
    position = F.explode(F.array(*_positions(F.col("key"), 64 * size, seed)))
    rows = keys.select(position.alias("p")).groupBy(F.shiftright("p", 6).alias("word")).agg(F.bit_or(_bit(F.col("p"))).alias("bits")).collect()
    words = {r["word"]: r["bits"] for r in rows}
    return BloomFilter(tuple(words.get(i, 0) for i in range(size)), seed)


def build_cascade(listed: list[str], universe: DataFrame) -> list[BloomFilter]:
    """Filters that tell the ``listed`` keys from all others in the column ``key`` of ``universe``."""
    if not listed:
        return []
    spark = universe.sparkSession
    own = spark.createDataFrame([(k,) for k in sorted(set(listed))], "key string")
    others = max(1, universe.select(F.approx_count_distinct("key")).first()[0])
    # The wrong passes of the first level should be no more than the keys listed.
    chance = min(0.25, len(set(listed)) / others)
    levels = [_fill(own, len(set(listed)), _HASHES / -math.log(1 - chance ** (1 / _HASHES)), 0)]
    wrong = universe.where(levels[0].might_hold(F.col("key"))).distinct().join(own, "key", "left_anti")
    inside, outside = own, wrong.persist()
    while count := outside.count():
        levels.append(_fill(outside, count, 8, len(levels)))
        inside, outside = outside, inside.where(levels[-1].might_hold(F.col("key")))
    wrong.unpersist()
    return levels


def in_cascade(key: Column, levels: list[BloomFilter]) -> Column:
    """Whether ``key`` is listed: whether the first level that refuses it holds unlisted keys."""
    answer = F.lit(len(levels) % 2 == 1)
    for depth, level in reversed(list(enumerate(levels))):
        answer = F.when(level.might_hold(key), answer).otherwise(F.lit(depth % 2 == 1))
    return answer


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Host and path of every rule that could cover a URL."""
    labels = max(r.host.count(".") for r in rules) + 1
    lengths = sorted({len(r.path) for r in rules}, reverse=True)
    hosts = F.array_distinct(F.array(*[F.substring_index(host, ".", -n) for n in range(labels, 0, -1)]))
    starts = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths])
    return F.flatten(F.transform(hosts, lambda h: F.transform(F.array_compact(starts), lambda p: F.concat(h, p))))


def judge_urls(urls: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of those names are replaced.

    ``rule`` is the host and path of the deciding rule, null where none covers
    the URL, which then gets ``default``. Null URLs and those without ``://``
    have an empty host and path and no rule.
    """
    parts = urls.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    if not rules:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = _keys(F.col("host"), F.col("path"), rules)
    universe = parts.select(F.explode(keys).alias("key"))
    cascades = {v: build_cascade([r.host + r.path for r in rules if r.verdict == v], universe) for v in ("allow", "block")}

    def ruled(key: Column) -> Column:
        verdict = F.when(in_cascade(key, cascades["allow"]), "allow").when(in_cascade(key, cascades["block"]), "block")
        return F.struct(F.length(key).alias("length"), key.alias("rule"), verdict.alias("verdict"))

    longest = F.array_max(F.filter(F.transform(keys, ruled), lambda k: k["verdict"].isNotNull()))
    judged = parts.withColumn("rule", longest)
    return judged.withColumns({"rule": F.col("rule.rule"), "verdict": F.coalesce(F.col("rule.verdict"), F.lit(default))})
