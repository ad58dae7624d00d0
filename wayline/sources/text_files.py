"""Text-file sources: landed feed files read as lines with file and line number.

A line is ended by LF, CR or CRLF; compressed files are decompressed by
extension; files and folders whose names start with ``_`` or ``.`` are
skipped. Line numbers are exact even when a large file is split across
many tasks: each split's lines are numbered inside the split, and a small
table of per-split line counts gives each split's offset in its file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.sources.reports import normal, qualified


def _raw_lines(spark: SparkSession, paths: str | Sequence[str], **options: str) -> DataFrame:
    reader = spark.read.format("text")
    for k, v in options.items():
        reader = reader.option(k, v)
    if isinstance(paths, str):
        paths = [paths]
    return reader.load(list(paths)).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_row_id"),
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add the 1-based ``line_no`` of each line within its file.

    ``lines`` must come straight from a scan with ``file_path``, ``block_start``
    and a per-partition increasing ``_row_id``. Rows of one split are
    contiguous and increasing in ``_row_id``, so a line's number is its
    split's offset plus its distance from the split's first row.
    """
    blocks = lines.groupBy("file_path", "block_start").agg(
        F.min("_row_id").alias("_first_row"), F.count(F.lit(1)).alias("_block_lines")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn(
        "_offset", F.coalesce(F.sum("_block_lines").over(earlier), F.lit(0))
    ).drop("_block_lines")
    return lines.join(blocks, ["file_path", "block_start"]).select(
        "file_path",
        (F.col("_offset") + F.col("_row_id") - F.col("_first_row") + 1).alias("line_no"),
        "line",
    )


def relative_path(spark: SparkSession, file_path: Column, root: str) -> Column:
    """The part of a file URI below ``root``, with a leading ``/``.

    Below a glob that is the part after its last plain folder; for a single
    file it is the file's name.
    """
    plain = re.split(r"[*?\[{]", root)[0]
    folder = root if plain == root else plain.rpartition("/")[0]
    base = normal(unquote(qualified(spark, folder))) + "/"
    # Only percent codes are decoded: a plus sign in a name stands for itself.
    path = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(path, "^file:/+", "file:/")
    return F.when(path.startswith(base), F.substring(path, len(base), 1 << 30)).otherwise(
        F.concat(F.lit("/"), F.substring_index(path, "/", -1))
    )


def _feed_lines(spark: SparkSession, lines: DataFrame, root: str, numbered: bool) -> DataFrame:
    lines = with_line_numbers(lines) if numbered else lines.withColumn("line_no", F.lit(None).cast("long"))
    return lines.select(relative_path(spark, F.col("file_path"), root).alias("feed_path"), "line_no", "line")


def scan_lines(spark: SparkSession, root: str, numbered: bool = True) -> DataFrame:
    """Every line of every file below ``root`` at any depth.

    Returns feed_path (the file's path below the root, with a leading ``/``),
    line_no (1-based within the file) and line. Numbering reads the text twice
    and joins the splits' offsets; without ``numbered`` the number is null and the
    text is read once.
    """
    return _feed_lines(spark, _raw_lines(spark, root, recursiveFileLookup="true"), root, numbered)


def scan_named_files(spark: SparkSession, root: str, name: str, numbered: bool = True) -> DataFrame:
    """Lines of the files below ``root`` whose base name matches the glob ``name``, as :func:`scan_lines` gives them.

    Fails with :class:`FileNotFoundError` naming the pattern when no file
    matches, so that a mistyped name cannot quietly yield an empty result.
    """
    lines = _raw_lines(spark, root, recursiveFileLookup="true", pathGlobFilter=name)
    probe = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", name).text(root)
    if not probe.inputFiles():
        raise FileNotFoundError(f"no file named {name!r} below {root}")
    return _feed_lines(spark, lines, root, numbered)


def union_inputs(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """UNION ALL of the listed files below ``root``, in one scan.

    Lines of a path listed twice appear under both listings. Returns listing
    (1-based position in ``paths``), feed_path, line_no, line. A listed path
    that does not exist fails the read.
    """
    if not paths:
        raise ValueError("no input paths listed")
    full = {p: root.rstrip("/") + "/" + p.lstrip("/") for p in paths}
    lines = with_line_numbers(_raw_lines(spark, sorted(set(full.values()))))
    lines = lines.withColumn("_below", relative_path(spark, F.col("file_path"), root))
    rows = [(i, p, "/" + p.lstrip("/")) for i, p in enumerate(paths, start=1)]
    listings = spark.createDataFrame(rows, "listing int, feed_path string, _below string")
    return lines.join(listings, "_below").select("listing", "feed_path", "line_no", "line")
