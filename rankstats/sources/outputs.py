"""Tables that jobs write, each replaced as a whole through the session's catalog.

A job writes its rows to a new folder and then points the catalog's view at it, in one
statement. Readers use the view's name: they see the last complete result, a stopped run
changes nothing, and a rerun replaces rather than adds. Folders of earlier results stay until
their owner removes them. With a shared metastore the names outlive the session.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/rankstats"


def own_name(name: str, data_dir: str) -> str:
    """``name`` with a suffix for ``data_dir``, so results of different inputs never mix."""
    return f"{name}_{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, so later steps don't compute it again."""
    path = f"{work_root(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, table: str, partition_by: Sequence[str] = (), source: str = "parquet") -> DataFrame:
    """Write ``df`` as the catalog's ``table``, in place of what it held; returns the written rows.

    ``source`` is the file format. The result keeps reading these rows when the table is
    replaced again.
    """
    spark = df.sparkSession
    version = f"{table}_{uuid.uuid4().hex}"
    path = f"{work_root(spark)}/{table}/{version}"
    df.write.partitionBy(*partition_by).format(source).option("path", path).saveAsTable(version)
    columns = ", ".join(f"`{name}`" for name in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {columns} FROM {version}")
    return spark.table(table)
