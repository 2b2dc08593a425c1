"""Approximate statistics for groups too large for exact order (bounded sketches)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.operators.approx import approx_percentile, approx_quantiles, approx_rank_correlation
from rankstats.plans.common import clean_readings, study_metric_pairs, unique_pairs

GROUP = ["study_id", "metric"]


def approx_median_by_study_metric(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per study and metric (rank error at most n / accuracy)."""
    out = approx_quantiles(clean_readings(spark, data_dir), "value", GROUP, [0.5], accuracy)
    return out.select(*GROUP, "n", F.get(F.col("quantiles"), 0).alias("median"))


def approx_deciles_by_study_metric(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles per study and metric, one row per decile k = 1..9."""
    probs = [k / 10 for k in range(1, 10)]
    out = approx_quantiles(clean_readings(spark, data_dir), "value", GROUP, probs, accuracy)
    k = F.posexplode_outer(F.coalesce(F.col("quantiles"), F.array_repeat(F.lit(None).cast("double"), 9)))
    return out.select(*GROUP, "n", k.alias("pos", "value")).select(
        *GROUP, (F.col("pos") + 1).cast("int").alias("k"), "n", "value"
    )


def approx_percentile_rank_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentile (average rank / n) of each usable reading, within 0.01."""
    rows = clean_readings(spark, data_dir).select("reading_id", *GROUP, "value")
    return approx_percentile(rows, "value", GROUP).select("reading_id", *GROUP, "percentile")


def _pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_pairs(spark, data_dir).join(study_metric_pairs(spark, data_dir), "study_id", "inner")


def approx_spearman_by_metric_pair(spark: SparkSession, data_dir: str, bins: int = 1024) -> DataFrame:
    """Approximate pooled Spearman's rho per metric pair from quantile-bin ranks."""
    out = approx_rank_correlation(_pooled(spark, data_dir), "x", "y", ["x_metric", "y_metric"], bins)
    return out.select("x_metric", "y_metric", "n", "rho")


def approx_kendall_by_metric_pair(spark: SparkSession, data_dir: str, bins: int = 1024) -> DataFrame:
    """Approximate pooled Kendall's tau-b per metric pair over quantile bins."""
    out = approx_rank_correlation(_pooled(spark, data_dir), "x", "y", ["x_metric", "y_metric"], bins)
    return out.select("x_metric", "y_metric", "n", "tau_b")
