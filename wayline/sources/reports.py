"""Text report sinks: headerless lines in one sorted file, rerunnable.

A report is rendered as one text line per row and written as a single file
in key order. Writing replaces the previous contents of the output folder,
so a rerun leaves no stale file, but only after checking that the folder is
neither an input file nor a folder holding one (overwriting such a folder
would delete the job's own input before reading it) and that it is empty or
an earlier job output.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def render_lines(df: DataFrame, separator: str, *cols: str) -> DataFrame:
    """One ``line`` per row: the columns as plain text joined by ``separator``."""
    parts: list[Column] = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    return df.select(*cols, F.concat_ws(separator, *parts).alias("line"))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI of its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().toString()


def normal(uri: str) -> str:
    """A URI without the variants that name the same folder."""
    if uri.startswith("file:"):
        uri = "file:/" + uri[len("file:"):].lstrip("/")
    return uri.rstrip("/")


def check_output_path(spark: SparkSession, out: str, inputs: Iterable[str]) -> None:
    """Raise ValueError when ``out`` is an input file or a folder above one."""
    target = normal(qualified(spark, out))
    for f in inputs:
        # Files that Spark lists are full URIs already.
        src = normal(f if re.match(r"[A-Za-z][\w+.-]*:/", f) else qualified(spark, f))
        if src == target or src.startswith(target + "/"):
            raise ValueError(f"output folder {out} is or contains input {f}; refusing to overwrite it")


def check_replaceable(spark: SparkSession, out: str) -> None:
    """Raise ValueError unless ``out`` is missing, empty or an earlier job output.

    A folder is replaced only when all that it holds has a name that Spark's
    writer gives, finished or not, so a mistyped path cannot wipe unrelated
    files and a stopped run can be repeated.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return
    if not fs.getFileStatus(path).isDirectory():
        raise ValueError(f"output path {out} is a file; refusing to replace it")
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    if not all(re.fullmatch(r"_SUCCESS|_temporary|part-.*|\..*\.crc", n) for n in names):
        raise ValueError(f"output folder {out} is not an earlier report output; refusing to replace it")


def write_report(lines: DataFrame, out: str, order: list[str], inputs: Iterable[str]) -> None:
    """Write ``lines.line`` sorted by ``order`` as one text file in ``out``.

    One task sorts and writes the finished, aggregated report: sorting before
    gathering the partitions would leave their order to the cluster.
    """
    check_output_path(lines.sparkSession, out, inputs)
    check_replaceable(lines.sparkSession, out)
    (
        lines.repartition(1)
        .sortWithinPartitions(*order)
        .select("line")
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .text(out)
    )
