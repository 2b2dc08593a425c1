"""Readers for the measurement tables, always with an explicit schema.

Each table is one Parquet dataset named ``<name>.parquet`` under a data directory.
Declaring the schema avoids inference jobs and pins the types the operators expect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS = {
    "studies": T.StructType(
        [
            T.StructField("study_id", T.LongType()),
            T.StructField("code", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("metrics", T.ArrayType(T.StringType())),
            T.StructField("x_metric", T.StringType()),
            T.StructField("y_metric", T.StringType()),
            T.StructField("unit", T.StringType()),
            T.StructField("opened_on", T.DateType()),
            T.StructField("notes", T.StringType()),
        ]
    ),
    "noise_plans": T.StructType(
        [
            T.StructField("plan_id", T.LongType()),
            T.StructField("study_id", T.LongType()),
            T.StructField("seed", T.LongType()),
            T.StructField("p", T.DoubleType()),
            T.StructField("m", T.DoubleType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
    "rank_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("study_id", T.LongType()),
            T.StructField("metric", T.StringType()),
            T.StructField("position", T.LongType()),
        ]
    ),
    "readings": T.StructType(
        [
            T.StructField("reading_id", T.LongType()),
            T.StructField("study_id", T.LongType()),
            T.StructField("subject_id", T.LongType()),
            T.StructField("metric", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("taken_at", T.TimestampType()),
            T.StructField("loaded_at", T.TimestampType()),
            T.StructField("device", T.StringType()),
        ]
    ),
    "paired_obs": T.StructType(
        [
            T.StructField("obs_id", T.LongType()),
            T.StructField("study_id", T.LongType()),
            T.StructField("subject_id", T.LongType()),
            T.StructField("x", T.DoubleType()),
            T.StructField("y", T.DoubleType()),
            T.StructField("observed_at", T.TimestampType()),
        ]
    ),
    "number_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("text", T.StringType()),
        ]
    ),
}
SCHEMAS["pair_lines"] = SCHEMAS["number_lines"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """The table location as a glob matching exactly ``<name>.parquet``.

    A file stream source takes a folder or a glob; the glob form accepts both a table
    stored as one file and a folder of files that keeps growing.
    """
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a streaming source: new files are picked up as they land."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(data_dir, name))
