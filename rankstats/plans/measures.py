"""Exact order statistics of readings: medians, quantiles, positions and ranks.

Groups are (study, metric) unless a job says otherwise; metric names are compared
trimmed and lower-cased; values that are NULL or NaN are left out of every statistic.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.functions.values import clean_metric, is_usable, utc_day
from rankstats.operators.prefix import join_on
from rankstats.operators.quantiles import median, median_absolute_deviation, quantile_table, values_at_positions
from rankstats.operators.ranking import average_rank, sorted_position, value_ranks
from rankstats.operators.prefix import plan_split
from rankstats.plans.common import clean_readings, raw_readings, unique_rows, utc_instant
from rankstats.sources.tables import read_table

GROUP = ["study_id", "metric"]
DEFAULT_CUTOFF = "2026-01-01 00:00:00"


def median_by_study_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median per study and metric (mean of the two middle values for even n)."""
    return median(clean_readings(spark, data_dir), "value", GROUP, sizes=raw_readings(spark, data_dir))


def median_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median per metric pooled over all studies: few, very large groups."""
    return median(clean_readings(spark, data_dir), "value", ["metric"], sizes=raw_readings(spark, data_dir))


def median_by_study_metric_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily median per study and metric by the UTC day a reading was taken."""
    rows = clean_readings(spark, data_dir, extra=["taken_at"]).withColumn("day", utc_day("taken_at"))
    sizes = raw_readings(spark, data_dir).withColumn("day", utc_day("taken_at"))
    return median(rows, "value", GROUP + ["day"], sizes=sizes).select(*GROUP, "day", "n", "median")


def subject_median_by_study_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median per subject within each study and metric."""
    by = ["study_id", "subject_id", "metric"]
    rows = clean_readings(spark, data_dir, extra=["subject_id"])
    return median(rows, "value", by, sizes=raw_readings(spark, data_dir))


def median_by_study_metric_as_of(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Study-metric medians as they stood at a load cutoff (UTC): later arrivals ignored."""
    rows = read_table(spark, data_dir, "readings").filter(F.col("loaded_at") < utc_instant(cutoff))
    rows = unique_rows(rows, "reading_id", ["study_id", "metric", "value"])
    rows = rows.withColumn("metric", clean_metric("metric"))
    return median(rows, "value", GROUP, sizes=raw_readings(spark, data_dir))


def quartiles_by_study_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated lower quartile, median and upper quartile per study and metric."""
    rows, sizes = clean_readings(spark, data_dir), raw_readings(spark, data_dir)
    qs = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    found = quantile_table(rows, "value", GROUP, quantiles=qs, medians=["q2"], sizes=sizes)
    return found.select(*GROUP, "n", "q1", "q2", "q3")


def deciles_by_study_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated deciles per study and metric, one row per decile k = 1..9."""
    qs = {f"d{k}": Fraction(k, 10) for k in range(1, 10)}
    wide = quantile_table(clean_readings(spark, data_dir), "value", GROUP, quantiles=qs, sizes=raw_readings(spark, data_dir))
    pairs = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"d{k}").alias("value")) for k in range(1, 10)])
    return wide.select(*GROUP, "n", F.inline(pairs)).select(*GROUP, "k", "n", "value")


def median_absolute_deviation_by_study_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust spread per study and metric over finite values: median and MAD."""
    return median_absolute_deviation(clean_readings(spark, data_dir), "value", GROUP, sizes=raw_readings(spark, data_dir))


def sorted_position_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position by (value, reading_id) within each study and metric."""
    rows = clean_readings(spark, data_dir).select("reading_id", "study_id", "metric", "value")
    return sorted_position(rows, "value", "reading_id", GROUP, sizes=raw_readings(spark, data_dir))


def sorted_position_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position by (value, reading_id) within each metric across all studies."""
    rows = clean_readings(spark, data_dir).select("reading_id", "metric", "value")
    return sorted_position(rows, "value", "reading_id", ["metric"], sizes=raw_readings(spark, data_dir))


def order_statistics_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each rank request with the value at its 0-based sorted position."""
    requests = read_table(spark, data_dir, "rank_requests").select(
        "request_id", "study_id", clean_metric("metric").alias("metric"), "position"
    )
    out = values_at_positions(
        clean_readings(spark, data_dir), "value", GROUP, requests, "position", "value", sizes=raw_readings(spark, data_dir)
    )
    return out.select("request_id", "study_id", "metric", "position", "value")


def average_rank_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rank of each reading within its study and metric (NULL when unusable)."""
    rows = clean_readings(spark, data_dir).select("reading_id", "study_id", "metric", "value")
    return average_rank(rows, "value", GROUP, sizes=raw_readings(spark, data_dir))


def percentile_rank_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rank divided by group size for every usable reading."""
    rows = (
        clean_readings(spark, data_dir)
        .filter(is_usable("value"))
        .select("reading_id", "study_id", "metric", F.when(F.col("value") == 0, 0.0).otherwise(F.col("value")).alias("v"))
    )
    split = plan_split(raw_readings(spark, data_dir), GROUP)
    ranks = value_ranks(rows, "v", GROUP, split=split).select(*GROUP, "v", "rank", "n")
    out = join_on(rows, ranks, GROUP + ["v"], "inner")
    return out.select(
        "reading_id", "study_id", "metric", "rank", "n", (F.col("rank") / F.col("n")).alias("percentile")
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return; tests compare with it.
# Tables are views named after the tables. Copies of a reading are removed first.
UNIQUE_READINGS_SQL = """
r AS (
    SELECT reading_id, study_id, subject_id, lower(trim(metric)) AS metric, value, taken_at, loaded_at
    FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1
),
u AS (
    SELECT *, CASE WHEN value = 0 THEN 0.0 ELSE value END AS v,
           value IS NOT NULL AND NOT isnan(value) AS ok
    FROM r
)"""

MEDIAN_BY_STUDY_METRIC_SQL = f"""
WITH {UNIQUE_READINGS_SQL}
SELECT study_id, metric, count(*) FILTER (WHERE ok) AS n, median(v) FILTER (WHERE ok) AS median
FROM u GROUP BY study_id, metric
"""

MEDIAN_BY_METRIC_SQL = f"""
WITH {UNIQUE_READINGS_SQL}
SELECT metric, count(*) FILTER (WHERE ok) AS n, median(v) FILTER (WHERE ok) AS median
FROM u GROUP BY metric
"""

MEDIAN_BY_STUDY_METRIC_DAY_SQL = f"""
WITH {UNIQUE_READINGS_SQL}
SELECT study_id, metric, CAST(timezone('UTC', taken_at) AS DATE) AS day,
       count(*) FILTER (WHERE ok) AS n, median(v) FILTER (WHERE ok) AS median
FROM u GROUP BY ALL
"""

SUBJECT_MEDIAN_BY_STUDY_METRIC_SQL = f"""
WITH {UNIQUE_READINGS_SQL}
SELECT study_id, subject_id, metric, count(*) FILTER (WHERE ok) AS n, median(v) FILTER (WHERE ok) AS median
FROM u GROUP BY ALL
"""

MEDIAN_BY_STUDY_METRIC_AS_OF_SQL = """
WITH r AS (
    SELECT reading_id, study_id, lower(trim(metric)) AS metric, value
    FROM readings WHERE loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1
)
SELECT study_id, metric,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS n,
       median(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS median
FROM r GROUP BY ALL
"""

QUARTILES_BY_STUDY_METRIC_SQL = f"""
WITH {UNIQUE_READINGS_SQL}
SELECT study_id, metric, count(*) FILTER (WHERE ok) AS n,
       quantile_cont(v, 0.25) FILTER (WHERE ok) AS q1,
       quantile_cont(v, 0.5) FILTER (WHERE ok) AS q2,
       quantile_cont(v, 0.75) FILTER (WHERE ok) AS q3
FROM u GROUP BY ALL
"""

DECILES_BY_STUDY_METRIC_SQL = f"""
WITH {UNIQUE_READINGS_SQL},
g AS (
    SELECT study_id, metric, count(*) FILTER (WHERE ok) AS n,
           quantile_cont(v, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) FILTER (WHERE ok) AS qs
    FROM u GROUP BY ALL
)
SELECT study_id, metric, CAST(k AS INTEGER) AS k, n, qs[k] AS value
FROM g, range(1, 10) t(k)
"""

MEDIAN_ABSOLUTE_DEVIATION_BY_STUDY_METRIC_SQL = f"""
WITH {UNIQUE_READINGS_SQL},
f AS (SELECT study_id, metric, CASE WHEN ok AND NOT isinf(v) THEN v END AS fv FROM u),
m AS (SELECT study_id, metric, count(fv) AS n, median(fv) AS median FROM f GROUP BY ALL)
SELECT m.study_id, m.metric, m.n, m.median, median(abs(f.fv - m.median)) AS mad
FROM m JOIN f USING (study_id, metric) GROUP BY ALL
"""

SORTED_POSITION_READINGS_SQL = f"""
WITH {UNIQUE_READINGS_SQL}
SELECT reading_id, study_id, metric, value,
       CASE WHEN ok THEN row_number() OVER (PARTITION BY study_id, metric, ok ORDER BY v, reading_id) - 1 END
           AS position
FROM u
"""

SORTED_POSITION_BY_METRIC_SQL = f"""
WITH {UNIQUE_READINGS_SQL}
SELECT reading_id, metric, value,
       CASE WHEN ok THEN row_number() OVER (PARTITION BY metric, ok ORDER BY v, reading_id) - 1 END AS position
FROM u
"""

ORDER_STATISTICS_REQUESTS_SQL = f"""
WITH {UNIQUE_READINGS_SQL},
s AS (
    SELECT study_id, metric, v, row_number() OVER (PARTITION BY study_id, metric ORDER BY v) - 1 AS pos
    FROM u WHERE ok
)
SELECT q.request_id, q.study_id, lower(trim(q.metric)) AS metric, q.position, s.v AS value
FROM rank_requests q JOIN s
  ON s.study_id = q.study_id AND s.metric = lower(trim(q.metric)) AND s.pos = q.position
"""

AVERAGE_RANK_READINGS_SQL = f"""
WITH {UNIQUE_READINGS_SQL}
SELECT reading_id, study_id, metric, value,
       CASE WHEN ok THEN rank() OVER (PARTITION BY study_id, metric, ok ORDER BY v)
            + (count(*) OVER (PARTITION BY study_id, metric, ok, v) - 1) / 2.0 END AS rank
FROM u
"""

PERCENTILE_RANK_READINGS_SQL = f"""
WITH {UNIQUE_READINGS_SQL},
k AS (
    SELECT reading_id, study_id, metric,
           rank() OVER (PARTITION BY study_id, metric ORDER BY v)
             + (count(*) OVER (PARTITION BY study_id, metric, v) - 1) / 2.0 AS rank,
           count(*) OVER (PARTITION BY study_id, metric) AS n
    FROM u WHERE ok
)
SELECT reading_id, study_id, metric, rank, n, rank / n AS percentile FROM k
"""
