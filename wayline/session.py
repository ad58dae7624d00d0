"""Session helpers: the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set in ``spark.checkpoint.dir``.

    Raises when it is not set: results that must survive the loss of an
    executor are written there, never to a machine-local folder.
    """
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir() or conf_dir
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder.

    The returned DataFrame reads that table, so its lineage is cut: later
    stages, retries after a lost executor and several uses of the result all
    read the same written rows instead of recomputing them. One write job
    suffices, unlike an RDD checkpoint, which computes its input twice.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/wayline-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
