"""Vehicles that report under several keys, known by the terminals they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions import fields as fx
from wayline.operators.components import linked_groups
from wayline.session import checkpoint

DEVICE_FIELD = 2

#: Plate texts of terminals on which no plate is set.
NO_PLATE = ("", "0")


def reported_devices(feed: DataFrame) -> DataFrame:
    """Distinct ``vehicle_key`` and ``device`` of the accepted records that name both."""
    f = F.col("_fields")
    split = feed.where(fx.has_min_fields(F.col("line"), fx.TELEMETRY_MIN_FIELDS)).select(fx.split_fields(F.col("line")).alias("_fields"))
    named = split.select(
        fx.field(f, fx.PLATE_FIELD).alias("plate"), fx.field(f, fx.COLOR_FIELD).alias("color"), fx.field(f, DEVICE_FIELD).alias("device")
    ).where(~F.col("plate").isin(*NO_PLATE) & (F.col("device") != ""))
    return named.select(F.concat_ws("_", "plate", "color").alias("vehicle_key"), "device").distinct()


def vehicle_identity_groups(feed: DataFrame) -> DataFrame:
    """Per vehicle key: the group of keys linked to it by shared terminals, and that group's keys and terminals.

    A terminal links all its keys to the smallest of them, so one that many
    vehicles have used costs a link for each and not for each pair.
    """
    used = checkpoint(reported_devices(feed))
    first = used.groupBy("device").agg(F.min("vehicle_key").alias("first"))
    groups = checkpoint(linked_groups(used.join(first, "device").select(F.col("vehicle_key").alias("a"), F.col("first").alias("b"))))
    keys = groups.groupBy("group").agg(F.count(F.lit(1)).alias("group_keys"))
    # All keys of a terminal are in one group, so each terminal counts once, with its first key.
    devices = first.join(groups, F.col("first") == F.col("member")).groupBy("group").agg(F.count(F.lit(1)).alias("group_devices"))
    return groups.join(keys, "group").join(devices, "group").select(
        F.col("member").alias("vehicle_key"), F.col("group").alias("group_id"), "group_keys", "group_devices"
    )


# Reference SQL for vehicle_identity_groups: labels spread over shared devices until nothing changes.
VEHICLE_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE fields AS (
  SELECT string_split(rtrim(line, ','), ',') AS f FROM telemetry_feed
),
used AS (
  SELECT DISTINCT f[1] || '_' || f[2] AS vehicle_key, f[3] AS device
  FROM fields WHERE len(f) >= 18 AND f[1] NOT IN ('', '0') AND f[3] <> ''
),
reached(vehicle_key, other) AS (
  SELECT vehicle_key, vehicle_key FROM used
  UNION
  SELECT r.vehicle_key, b.vehicle_key
  FROM reached r JOIN used a ON a.vehicle_key = r.other JOIN used b ON b.device = a.device
),
grouped AS (SELECT vehicle_key, min(other) AS group_id, count(*) AS group_keys FROM reached GROUP BY vehicle_key),
devices AS (SELECT group_id, count(DISTINCT device) AS group_devices FROM grouped JOIN used USING (vehicle_key) GROUP BY group_id)
SELECT vehicle_key, group_id, group_keys, group_devices FROM grouped JOIN devices USING (group_id)
"""
