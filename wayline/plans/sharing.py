"""The feed for outside analysts: plates and terminals become pseudonyms, free text stays here.

A pseudonym is a keyed hash (HMAC-SHA-256, its first 128 bits). Equal texts have equal
pseudonyms in every table and every run with the same secret, so the shared
tables still join. Without the secret nobody can find a plate by trying all
plates. The secret travels to the tasks inside the function that
uses it, never in an expression or a setting, which Spark would write into plans and logs.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions import fields as fx
from wayline.plans.catalog import catalog_load
from wayline.plans.identity import DEVICE_FIELD

#: Shorter secrets could be found by trying them all.
MIN_SECRET_BYTES = 16


def pseudonymiser(secret: bytes):
    """A function of a text column that gives pseudonyms; null stays null and empty text empty."""
    if not secret or len(secret) < MIN_SECRET_BYTES:
        raise ValueError(f"a secret of at least {MIN_SECRET_BYTES} bytes is needed to share the feed")

    def name(text: str) -> str:
        return text and hmac.new(secret, text.encode("utf-8"), hashlib.sha256).hexdigest()[:32]

    @F.pandas_udf("string")
    def pseudonym(texts: pd.Series) -> pd.Series:
        # A batch names few vehicles many times.
        names = {text: name(text) for text in texts.dropna().unique()}
        return pd.Series([names.get(text) for text in texts], dtype=object)

    return pseudonym


def shared_feed(feed: DataFrame, secret: bytes) -> DataFrame:
    """Accepted records with ``plate_id``, ``device_id`` and the other fields up to the 18th as ``readings``.

    Fields beyond those are left out, since they may hold anything.
    """
    pseudonym, f = pseudonymiser(secret), F.col("_fields")

    def several(start: int, end: int) -> Column:
        return F.slice(f, start + 1, end - start + 1)

    readings = F.concat_ws(",", several(fx.COLOR_FIELD, fx.COLOR_FIELD), several(DEVICE_FIELD + 1, fx.ALARM_FIELD))
    record = F.struct(fx.field(f, fx.PLATE_FIELD).alias("plate"), fx.field(f, DEVICE_FIELD).alias("device"), readings.alias("readings"))
    split = feed.select("feed_path", "line_no", fx.split_fields(F.col("line")).alias("_fields"))
    records = split.select("feed_path", "line_no", F.inline(F.when(F.size(f) >= fx.TELEMETRY_MIN_FIELDS, F.array(record))))
    return records.select("feed_path", "line_no", pseudonym("plate").alias("plate_id"), pseudonym("device").alias("device_id"), "readings")


def shared_catalog(catalog: DataFrame, secret: bytes) -> DataFrame:
    """The accepted catalog lines with ``plate_id`` for the plate and every key made of it."""
    return catalog_load(catalog).withColumn("plate_id", pseudonymiser(secret)("plate")).drop("plate", "vehicle_key")


def shared_notes(notes: DataFrame, secret: bytes) -> DataFrame:
    """The dispatch messages with ``plate_id`` for the plate, without their text."""
    return notes.withColumn("plate_id", pseudonymiser(secret)("plate")).drop("plate", "body")


def export_shared(feed: DataFrame, catalog: DataFrame, notes: DataFrame, secret: bytes, out: str) -> DataFrame:
    """Write the three shared tables below ``out``, which must not hold them yet; returns the written feed."""
    tables = {"feed": shared_feed(feed, secret), "catalog": shared_catalog(catalog, secret), "notes": shared_notes(notes, secret)}
    for name, table in tables.items():
        table.write.parquet(f"{out.rstrip('/')}/{name}")
    return feed.sparkSession.read.parquet(f"{out.rstrip('/')}/feed")
