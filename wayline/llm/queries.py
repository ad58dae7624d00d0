"""Corpus queries over a folder of tables: ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm import decontamination, language, license_scan, line_dedup, near_duplicates, quality, token_counts, token_ids, toxicity, url_filter, warc
from wayline.llm.bpe_rules import read_definition
from wayline.session import checkpoint_root
from wayline.sources.tables import read_table

#: Hosts and paths whose pages are taken or left; the longest that covers a page decides.
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

#: The licenses that texts name most, whose places are counted.
KNOWN_LICENSES = [
    license_scan.Template("gpl", "gnu general public license"),
    license_scan.Template("apache", "apache license"),
    license_scan.Template("cc-by", "cc by"),
    license_scan.Template("mit", "mit license"),
]

#: Tokens of the longest text that a model takes at once.
CONTEXT_TOKENS = 2048


def _fold(folds: int) -> Column:
    """A document's fold for held-out tests, from its id alone; 0 without an id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, folder, "pages")
    return url_filter.judge_urls(pages.select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three of four folds."""
    documents = read_table(spark, folder, "documents")
    held_out = _fold(4) == 2
    model = language.train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    definition = read_definition(vocabulary, BYTE_VOCABULARY)
    encoded = read_table(spark, folder, "documents").select("doc_id", token_ids.encode(F.col("text"), definition).alias("ids"))
    decoded = encoded.withColumn("decoded", token_ids.decode(F.col("ids"), definition))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the group of near duplicates it belongs to."""
    groups = near_duplicates.near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from the labels of four of five folds."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = _fold(5) == 0
    model = toxicity.train(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line statistics of each document and whether it is kept."""
    judged = quality.judge_quality(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a model's context."""
    definition = read_definition(vocabulary, WORD_VOCABULARY)
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_counts.token_count(F.col("text"), definition).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the passages that an earlier document has too."""
    cleaned = line_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, and which."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives written for it."""
    archives = f"{checkpoint_root(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    records = warc.scan_archives(spark, archives)
    # Archives just written have no gaps; one would mean lost pages.
    gap = F.raise_error(F.format_string("no sound record at byte %s of %s", "offset", "archive"))
    kind = F.when(F.col("record_type").isNull(), gap).otherwise(F.col("record_type"))
    return records.select("page_id", "payload_bytes", "payload_digest", kind.alias("record_type"), "refers_to")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document names one of the best-known licenses, and the labels of all licenses found in it."""
    templates = [*KNOWN_LICENSES, *license_scan.PHRASES, *license_scan.NOTICES]
    scanned = license_scan.scan_licenses(read_table(spark, folder, "documents"), templates)
    named = F.filter("spans", lambda s: s["template"] < len(KNOWN_LICENSES))
    starts = F.transform(named, lambda s: s["first"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["similarity"])), F.lit(0.0)).alias("score"),
    )
