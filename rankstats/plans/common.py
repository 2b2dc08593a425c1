"""Inputs shared by the jobs: one row per id, cleaned metric names."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.functions.values import clean_metric
from rankstats.sources.tables import read_table


# Columns most jobs need; jobs ask for more by name.
READING_COLUMNS = ("reading_id", "study_id", "metric", "value")
PAIR_COLUMNS = ("obs_id", "study_id", "x", "y")


def unique_rows(df: DataFrame, key: str, columns) -> DataFrame:
    """One row per ``key``, keeping ``columns`` exactly as given.

    Rows sharing a key are copies, equal in every column. Grouping by the key and the
    variable-width (string) columns and taking the first of each fixed-width column keeps
    one row per key as a hash aggregate over only the needed columns. (Dropping
    duplicates by key alone takes the first of string columns through a sort-based
    aggregate; a plain distinct would rewrite -0.0 as 0.0.)
    """
    columns = list(dict.fromkeys([key, *columns]))
    types = dict(df.select(*columns).dtypes)
    grouped = [c for c in columns if c == key or types[c] in ("string", "binary") or types[c].startswith("array")]
    firsts = [c for c in columns if c not in grouped]
    out = df.groupBy(*grouped).agg(*[F.first(c).alias(c) for c in firsts]) if firsts else df.select(*grouped).distinct()
    return out.select(*columns)


def unique_readings(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Readings with re-delivered copies removed (all columns unless ``columns`` given)."""
    rows = read_table(spark, data_dir, "readings")
    return unique_rows(rows, "reading_id", columns or rows.columns)


def clean_readings(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """Unique readings (id, study, metric, value plus ``extra``) with the metric trimmed
    and lower-cased."""
    rows = unique_readings(spark, data_dir, [*READING_COLUMNS, *extra])
    return rows.withColumn("metric", clean_metric("metric"))


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings as delivered (copies included) with cleaned metric names.

    Counting these per group bounds the unique readings per group; the operators use it
    to size groups with a scan of the key columns only.
    """
    return read_table(spark, data_dir, "readings").withColumn("metric", clean_metric("metric"))


def raw_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired observations as delivered (copies included), for sizing groups."""
    return read_table(spark, data_dir, "paired_obs")


def unique_pairs(spark: SparkSession, data_dir: str, columns=None, extra=()) -> DataFrame:
    """Paired observations with re-delivered copies removed.

    ``columns`` defaults to id, study, x and y; ``extra`` adds more, ``columns='all'``
    keeps every column.
    """
    rows = read_table(spark, data_dir, "paired_obs")
    if columns == "all":
        columns = rows.columns
    return unique_rows(rows, "obs_id", [*(columns or PAIR_COLUMNS), *extra])


def study_metric_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``study_id, x_metric, y_metric`` of every study."""
    return read_table(spark, data_dir, "studies").select("study_id", "x_metric", "y_metric")


def utc_instant(text: str):
    """A timestamp literal for an instant written in UTC, e.g. '2026-01-01 00:00:00'.

    Text with an explicit offset keeps it; the session time zone plays no part.
    """
    moment = datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return F.lit(moment)
