"""Intermediate tables: written once to shared storage, and broadcast only when small."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table, in bytes, that is sent to every executor.
BROADCAST_BYTES = 48 << 20

# Most text, in bytes, that a Python worker receives at once, a single longer text aside.
BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Have the session send rows to Python workers in batches of ``BATCH_BYTES``.

    Spark's own limit counts rows, and thousands of long texts at once fill a worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def shared_folder(spark: SparkSession) -> str:
    """A new path under ``spark.checkpoint.dir``, the storage that all executors share."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/stage-{uuid.uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """``df`` as a stored table: later steps read it instead of computing it again."""
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df`` marked for broadcast if its rows fit; else unmarked, for a shuffled join.

    ``df`` should be a stored table, as its rows are counted first.
    """
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df
