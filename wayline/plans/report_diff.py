"""Comparison of two written activity reports, to see what a new run would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE = r"(?s)^(.*),([0-9]+),([0-9]+)$"


def read_activity_report(spark: SparkSession, path: str) -> DataFrame:
    """``activity_key``, ``vehicle_count`` and ``record_count`` of a written report.

    A key may hold commas: the counts are the last two fields. Any other line
    fails the read, as the file is then no activity report.
    """
    line = F.col("value")
    wrong = F.raise_error(F.concat(F.lit("not a line of an activity report: "), line)).cast("string")
    key = F.when(line.rlike(_LINE), F.regexp_extract(line, _LINE, 1)).otherwise(wrong)
    return spark.read.option("lineSep", "\n").text(path).select(
        key.alias("activity_key"), *[F.substring_index(F.substring_index(line, ",", -back), ",", 1).try_cast("long").alias(name) for name, back in (("vehicle_count", 2), ("record_count", 1))]
    )


def activity_report_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Groups that only one of two activity reports has (``added``, ``removed``), or with other counts (``changed``)."""

    def side(report: DataFrame, name: str) -> DataFrame:
        return report.select("activity_key", F.col("vehicle_count").alias(f"{name}_vehicles"), F.col("record_count").alias(f"{name}_records"))

    both = side(old, "old").join(side(new, "new"), "activity_key", "full")
    differs = ~(F.col("old_vehicles").eqNullSafe(F.col("new_vehicles")) & F.col("old_records").eqNullSafe(F.col("new_records")))
    change = F.when(F.col("old_records").isNull(), "added").when(F.col("new_records").isNull(), "removed").otherwise("changed")
    return both.where(differs).select("activity_key", change.alias("change"), "old_vehicles", "new_vehicles", "old_records", "new_records")
