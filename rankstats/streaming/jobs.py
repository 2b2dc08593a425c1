"""Streaming jobs: parsing, deduplication, noise and exact running statistics.

Exact medians and rank correlations cannot be updated from a fixed-size summary, so the
streams keep the smallest exact state: a histogram of (group, value) counts for medians
and weighted (group, x, y) cells for rank correlations. Each micro-batch writes only the
histogram rows it changed (update mode); the current result is computed from the latest
count of every row with the batch operators, which spread even a hot group over tasks.

Readings and observations are deduplicated by id, whatever order they arrive in. The ids
seen are kept without expiry, spread over the shuffle partitions; on large streams use
Spark's RocksDB state store, which keeps them on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.functions.draws import check_noise_params
from rankstats.functions.values import clean_metric, is_usable, normalize_zero, utc_day
from rankstats.operators.correlation import (
    PAIR_COUNTS,
    pair_counts_from_cells,
    rank_sums_from_cells,
    spearman_columns,
)
from rankstats.operators.noise import add_noise
from rankstats.operators.prefix import join_on
from rankstats.operators.quantiles import quantile_table
from rankstats.sources import lines as L
from rankstats.sources.outputs import own_name, work_root
from rankstats.sources.tables import read_stream


def _base(spark: SparkSession, name: str, data_dir: str, out_dir: str | None) -> str:
    return (out_dir or f"{work_root(spark)}/streams/{own_name(name, data_dir)}").rstrip("/")


def _run_to_file(df: DataFrame, path: str, checkpoint: str, partition_by=()) -> None:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.trigger(availableNow=True).start(path).awaitTermination()


def _append(batch: DataFrame, epoch: int, path: str) -> None:
    batch.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(path)


def _run_to_updates(
    df: DataFrame, keys: list[str], values: list[str], base: str, mode: str = "update", change=lambda batch: batch
) -> DataFrame:
    """Append what every micro-batch reports, and return each key's latest values.

    ``change`` turns a batch into rows of ``keys`` and ``values``. A batch that is replayed
    after a stop reports the same values under the same epoch again, so rows it left before
    do no harm.
    """
    path = f"{base}/updates"
    writer = df.writeStream.foreachBatch(lambda batch, epoch: _append(change(batch).select(*keys, *values), epoch, path))
    writer = writer.option("checkpointLocation", f"{base}/_checkpoint").outputMode(mode)
    writer.trigger(availableNow=True).start().awaitTermination()
    spark = df.sparkSession
    # A stream that never had a batch has no folder yet.
    _append(change(spark.createDataFrame([], df.schema)).select(*keys, *values), -1, path)
    latest = F.max_by(F.struct(*values), "epoch")
    rows = spark.read.parquet(path).groupBy(*keys).agg(latest.alias("_v"))
    return rows.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def stream_read_number_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parse number lines as files arrive; non-numbers go to a quarantine sink."""
    base = _base(spark, "read_number_lines", data_dir, out_dir)
    lines = read_stream(spark, data_dir, "number_lines", max_files_per_trigger)
    classified = L.classify_number_lines(lines)
    good = classified.filter(F.col("reason").isNull()).select(*L.LINE_KEYS, "value")
    bad = classified.filter(F.col("reason").isNotNull()).select(*L.LINE_KEYS, "text", "reason")
    _run_to_file(bad, f"{base}/quarantine", f"{base}/_checkpoints/quarantine")
    _run_to_file(good, f"{base}/numbers", f"{base}/_checkpoints/numbers")
    return spark.read.parquet(f"{base}/numbers")


def stream_read_pair_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parse pair lines as files arrive; misshapen lines are dropped, unparsable quarantined."""
    base = _base(spark, "read_pair_lines", data_dir, out_dir)
    lines = read_stream(spark, data_dir, "pair_lines", max_files_per_trigger)
    classified = L.classify_pair_lines(lines)
    good = classified.filter(F.col("reason").isNull()).select(*L.LINE_KEYS, "x", "y")
    bad = classified.filter(F.col("reason") == "number").select(*L.LINE_KEYS, "text", "reason")
    _run_to_file(bad, f"{base}/quarantine", f"{base}/_checkpoints/quarantine")
    _run_to_file(good, f"{base}/pairs", f"{base}/_checkpoints/pairs")
    return spark.read.parquet(f"{base}/pairs")


def stream_pair_file_validation_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running per-file counts of kept, misshapen and unparsable pair lines."""
    base = _base(spark, "pair_file_validation_counts", data_dir, out_dir)
    lines = read_stream(spark, data_dir, "pair_lines", max_files_per_trigger)
    counts = L.pair_validation_counts(L.classify_pair_lines(lines))
    return _run_to_updates(counts, ["file_name"], ["lines", "kept", "shape_dropped", "bad_number"], base)


def _unique_reading_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return read_stream(spark, data_dir, "readings", max_files_per_trigger).dropDuplicates(["reading_id"])


def stream_readings_deduplicated(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Pass each reading through once; re-delivered copies are dropped."""
    base = _base(spark, "readings_deduplicated", data_dir, out_dir)
    rows = _unique_reading_stream(spark, data_dir, max_files_per_trigger)
    _run_to_file(rows, f"{base}/data", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/data")


def stream_noise_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    seed: int = 42,
    p: float = 0.3,
    m: float = 5.0,
) -> DataFrame:
    """Keyed release noise on readings as they arrive, each reading emitted once."""
    check_noise_params(p, m)
    base = _base(spark, "noise_readings", data_dir, out_dir)
    rows = _unique_reading_stream(spark, data_dir, max_files_per_trigger)
    noisy = add_noise(rows, "value", p, m, seed=seed, key="reading_id").select(
        "reading_id", "study_id", "metric", "value", "noisy"
    )
    _run_to_file(noisy, f"{base}/data", f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/data")


def stream_median_by_study_metric(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Exact medians per study and metric kept current from a streamed value histogram."""
    base = _base(spark, "median_by_study_metric", data_dir, out_dir)
    rows = _unique_reading_stream(spark, data_dir, max_files_per_trigger)
    hist = (
        rows.select(
            "study_id",
            clean_metric("metric").alias("metric"),
            F.when(is_usable("value"), normalize_zero("value")).alias("v"),
        )
        .groupBy("study_id", "metric", "v")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    current = _run_to_updates(hist, ["study_id", "metric", "v"], ["count"], base)
    return quantile_table(current, "v", ["study_id", "metric"], medians=["median"], weight="count")


def _cell_stream(spark: SparkSession, data_dir: str, name: str, out_dir: str | None, max_files: int | None) -> DataFrame:
    base = _base(spark, name, data_dir, out_dir)
    pairs = read_stream(spark, data_dir, "paired_obs", max_files).dropDuplicates(["obs_id"])
    complete = is_usable("x") & is_usable("y")
    cells = (
        pairs.select(
            "study_id",
            F.when(complete, normalize_zero("x")).alias("x"),
            F.when(complete, normalize_zero("y")).alias("y"),
        )
        .groupBy("study_id", "x", "y")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    return _run_to_updates(cells, ["study_id", "x", "y"], ["w"], base)


def _groups(cells: DataFrame) -> DataFrame:
    return cells.groupBy("study_id").agg(F.sum(F.when(F.col("x").isNotNull(), F.col("w")).otherwise(0)).alias("n"))


def stream_spearman_by_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Spearman's rho per study kept current from streamed (x, y) cells."""
    cells = _cell_stream(spark, data_dir, "spearman_by_study", out_dir, max_files_per_trigger)
    complete = cells.filter(F.col("x").isNotNull())
    sums = rank_sums_from_cells(complete, "x", "y", ["study_id"]).drop("n")
    out = join_on(_groups(cells), sums, ["study_id"], "left")
    rho, _ = spearman_columns(F.col("n"), F.col("sum_d2"), F.col("sx"), F.col("sy"))
    return out.select("study_id", F.col("n").cast("long").alias("n"), rho.alias("rho"))


def stream_concordance_counts_by_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Concordant, discordant and tied pair counts per study from streamed cells."""
    cells = _cell_stream(spark, data_dir, "concordance_counts_by_study", out_dir, max_files_per_trigger)
    complete = cells.filter(F.col("x").isNotNull())
    counts = pair_counts_from_cells(complete, "x", "y", ["study_id"]).drop("n")
    out = join_on(_groups(cells), counts, ["study_id"], "left")
    return out.select(
        "study_id",
        F.col("n").cast("long").alias("n"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in PAIR_COUNTS],
    )


def stream_daily_median_with_watermark(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str = "2 days",
) -> DataFrame:
    """Daily exact median per study and metric, each day closed after ``lateness``.

    Rows are windowed by the UTC day they were taken. A day's value histogram is emitted
    once, when the watermark (latest taken_at minus ``lateness``) passes the day's end;
    rows for a closed day arrive too late and are dropped. Each micro-batch turns the
    days it closed into exact medians.
    """
    base = _base(spark, "daily_median_with_watermark", data_dir, out_dir)
    readings = read_stream(spark, data_dir, "readings", max_files_per_trigger)
    # Ids are kept with their day, so a late row counts for as long as its day is open.
    days = readings.withWatermark("taken_at", lateness).withColumn("w", F.window("taken_at", "1 day"))
    rows = days.dropDuplicates(["reading_id", "w"])
    hist = (
        rows.select(
            "study_id",
            clean_metric("metric").alias("metric"),
            "w",
            F.when(is_usable("value"), normalize_zero("value")).alias("v"),
        )
        .groupBy("w", "study_id", "metric", "v")
        .agg(F.count(F.lit(1)).alias("count"))
    )

    def close_days(batch: DataFrame) -> DataFrame:
        days = batch.withColumn("day", utc_day(F.col("w.start")))
        return quantile_table(days, "v", ["study_id", "metric", "day"], medians=["median"], weight="count")

    return _run_to_updates(hist, ["study_id", "metric", "day"], ["n", "median"], base, "append", close_days)
