"""How readings follow each other in time: moving medians, and metrics that foreshadow others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.operators.correlation import spearman
from rankstats.operators.prefix import join_on, plan_split
from rankstats.operators.timelines import latest_of_other_kinds, moving_median
from rankstats.functions.values import is_usable
from rankstats.plans.common import clean_readings, raw_readings

WINDOW_DAYS = 30
MICROS_PER_DAY = 86_400_000_000


def moving_median_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every reading, the median of its study's readings of that metric over the last 30 days."""
    rows = clean_readings(spark, data_dir, extra=["taken_at"]).withColumn("t", F.unix_micros("taken_at"))
    width = WINDOW_DAYS * MICROS_PER_DAY
    sizes = raw_readings(spark, data_dir).withColumn("t", F.unix_micros("taken_at"))
    found = moving_median(rows, "t", "value", "reading_id", width, ["study_id", "metric"], sizes=sizes)
    return found.select("reading_id", "study_id", "metric", "taken_at", "n", "median")


def lagged_metric_correlation_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one metric of a study foreshadows another, for every ordered pair of its metrics.

    Each reading is matched with the same subject's latest earlier reading of the other metric.
    ``rho`` is the Pearson correlation of both sides' average ranks over the ``n`` matches.
    """
    raw = raw_readings(spark, data_dir)
    # A pair of metrics has at most as many matches as the later one has readings.
    split = plan_split(raw.withColumnRenamed("metric", "later_metric"), ["study_id", "later_metric"])
    metrics = raw.select("study_id", "metric").distinct()
    earlier = metrics.withColumnRenamed("metric", "earlier_metric")
    later = metrics.withColumnRenamed("metric", "later_metric")
    pairs = earlier.join(later, "study_id").filter("earlier_metric != later_metric")

    rows = clean_readings(spark, data_dir, extra=["subject_id", "taken_at"]).filter(is_usable("value"))
    matches = latest_of_other_kinds(rows, "metric", "value", "taken_at", "reading_id", ["study_id", "subject_id"], ["study_id"], sizes=raw)
    matches = matches.withColumnsRenamed({"earlier_kind": "earlier_metric", "later_kind": "later_metric"})
    key = ["study_id", "earlier_metric", "later_metric"]
    found = join_on(pairs, spearman(matches, "before", "after", key, split=split), key, "left")
    return found.select(*key, F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.col("rho_tie_corrected").alias("rho"))


# Reference SQL (DuckDB dialect) stating what the jobs above return; tests compare with it.
_READINGS = """
r AS (
    SELECT reading_id, study_id, subject_id, lower(trim(metric)) AS metric, taken_at, epoch_us(taken_at) AS t,
           CASE WHEN isnan(value) THEN NULL WHEN value = 0 THEN 0.0 ELSE value END AS v
    FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1
)"""

MOVING_MEDIAN_READINGS_SQL = f"""
WITH {_READINGS}
SELECT reading_id, study_id, metric, taken_at, count(v) OVER w AS n, median(v) OVER w AS median
FROM r WINDOW w AS (PARTITION BY study_id, metric ORDER BY t RANGE BETWEEN 2591999999999 PRECEDING AND CURRENT ROW)
"""

LAGGED_METRIC_CORRELATION_BY_STUDY_SQL = f"""
WITH {_READINGS},
p AS (
    SELECT DISTINCT a.study_id, a.metric AS earlier_metric, b.metric AS later_metric
    FROM (SELECT DISTINCT study_id, metric FROM r) a JOIN (SELECT DISTINCT study_id, metric FROM r) b
      ON a.study_id = b.study_id AND a.metric <> b.metric
),
m AS (
    SELECT b.study_id, a.metric AS earlier_metric, b.metric AS later_metric, b.v AS y, max_by(a.v, (a.t, a.reading_id)) AS x
    FROM r a JOIN r b ON a.study_id = b.study_id AND a.subject_id = b.subject_id AND a.metric <> b.metric AND a.t < b.t
    WHERE a.v IS NOT NULL AND b.v IS NOT NULL
    GROUP BY b.reading_id, b.study_id, a.metric, b.metric, b.v
),
k AS (
    SELECT study_id, earlier_metric, later_metric,
           rank() OVER (g ORDER BY x) + (count(*) OVER (PARTITION BY study_id, earlier_metric, later_metric, x) - 1) / 2.0 AS rx,
           rank() OVER (g ORDER BY y) + (count(*) OVER (PARTITION BY study_id, earlier_metric, later_metric, y) - 1) / 2.0 AS ry
    FROM m WINDOW g AS (PARTITION BY study_id, earlier_metric, later_metric)
),
s AS (
    SELECT study_id, earlier_metric, later_metric, count(*) AS n,
           CASE WHEN count(*) >= 2 AND var_pop(rx) > 0 AND var_pop(ry) > 0 THEN covar_pop(rx, ry) / sqrt(var_pop(rx) * var_pop(ry)) END AS rho
    FROM k GROUP BY ALL
)
SELECT study_id, earlier_metric, later_metric, coalesce(n, 0) AS n, rho
FROM p LEFT JOIN s USING (study_id, earlier_metric, later_metric)
"""
