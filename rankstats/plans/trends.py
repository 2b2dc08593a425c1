"""Association between metrics and over time, built from the rank operators.

Metric matrices work on subject levels: a subject's level for a metric is the exact median
of its usable readings there. Pairs of metrics meet per subject (at most a handful of
metrics per study), never as pairs of readings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.functions.values import is_usable, normalize_zero
from rankstats.operators.changes import change_point
from rankstats.operators.correlation import concordance_counts, spearman, tau_columns
from rankstats.operators.prefix import join_on
from rankstats.operators.quantiles import median
from rankstats.operators.prefix import plan_split
from rankstats.operators.ranking import value_histogram, value_ranks
from rankstats.operators.slopes import median_slope
from rankstats.plans.common import clean_readings, raw_readings
from rankstats.sources.outputs import stored

GROUP = ["study_id", "metric"]
PAIR = ["study_id", "metric_a", "metric_b"]
MICROS_PER_DAY = 86_400_000_000

# Least determinant of a correlation matrix that is inverted.
SINGULAR = 1e-9


def subject_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``study_id, subject_id, metric, level``: median per subject and metric (NULL if none)."""
    rows = clean_readings(spark, data_dir, extra=["subject_id"])
    by = ["study_id", "subject_id", "metric"]
    return median(rows, "value", by, "level", sizes=raw_readings(spark, data_dir)).drop("n")


def _level_pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    levels = subject_levels(spark, data_dir)
    a = levels.select("study_id", "subject_id", F.col("metric").alias("metric_a"), F.col("level").alias("level_a"))
    b = levels.select("study_id", "subject_id", F.col("metric").alias("metric_b"), F.col("level").alias("level_b"))
    per_subject = a.join(b, ["study_id", "subject_id"]).filter(F.col("metric_a") < F.col("metric_b"))
    # Subjects of a study bound the rows of each of its metric pairs.
    split = plan_split(raw_readings(spark, data_dir), ["study_id"])
    metrics = levels.select("study_id", "metric").distinct()
    ma = metrics.select("study_id", F.col("metric").alias("metric_a"))
    mb = metrics.select("study_id", F.col("metric").alias("metric_b"))
    all_pairs = ma.join(mb, "study_id").filter(F.col("metric_a") < F.col("metric_b"))
    return per_subject, all_pairs, split


def metric_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study and pair of its metrics: Pearson correlation of the subjects' level ranks."""
    per_subject, all_pairs, split = _level_pairs(spark, data_dir)
    stats = spearman(per_subject, "level_a", "level_b", PAIR, split=split)
    out = join_on(all_pairs, stats, PAIR, "left")
    return out.select(*PAIR, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), F.col("rho_tie_corrected").alias("rho"))


def metric_kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study and pair of its metrics: Kendall's tau-b of the subjects' levels."""
    per_subject, all_pairs, split = _level_pairs(spark, data_dir)
    counts = join_on(all_pairs, concordance_counts(per_subject, "level_a", "level_b", PAIR, split=split), PAIR, "left")
    counts = counts.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    _, tau_b, _ = tau_columns(F.col("n"), F.col("concordant"), F.col("discordant"), F.col("tied_x"), F.col("tied_y"))
    return counts.select(*PAIR, "n", tau_b.alias("tau_b"))


def _partial_correlations(matrix: pd.DataFrame) -> pd.DataFrame:
    """Partial correlations of one study from the products of its metrics' centred ranks."""
    names = sorted(set(matrix["metric_a"]))
    place = {name: i for i, name in enumerate(names)}
    a, b = matrix["metric_a"].map(place), matrix["metric_b"].map(place)
    products = np.zeros((len(names), len(names)))
    products[a, b] = products[b, a] = matrix["product"]
    spread = np.sqrt(np.diag(products))
    out = matrix[a != b].drop(columns="product").assign(partial_rho=None)
    if (spread > 0).all():
        rho = products / np.outer(spread, spread)
        if np.linalg.det(rho) >= SINGULAR:
            inverse = np.linalg.inv(rho)
            scale = np.sqrt(np.diag(inverse))
            partial = np.clip(-inverse / np.outer(scale, scale), -1, 1)
            out["partial_rho"] = partial[a[a != b], b[a != b]]
    return out


def partial_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study and pair of its metrics: how they go together once its other metrics are accounted for.

    Only the ``n`` subjects with a level for every metric of the study count. ``partial_rho`` is
    NULL with fewer than two, if a metric never varies, or if one follows from the others.
    """
    levels = subject_levels(spark, data_dir)
    metrics = raw_readings(spark, data_dir).select("study_id", "metric").distinct()
    wanted = metrics.groupBy("study_id").agg(F.count("metric").alias("wanted"))
    # One entry per metric of the study.
    subjects = levels.filter("level IS NOT NULL").groupBy("study_id", "subject_id").agg(F.collect_list(F.struct("metric", "level")).alias("l"))
    complete = join_on(subjects, wanted, ["study_id"]).filter(F.size("l") == F.col("wanted")).select("study_id", "subject_id", F.inline("l"))
    complete = stored(complete)

    split = plan_split(complete, GROUP)
    ranks = value_ranks(complete, "level", GROUP, split=split).select(*GROUP, "level", "n", F.expr("rank - (n + 1) / 2").alias("off"))
    placed = join_on(complete.withColumn("level", normalize_zero("level")), ranks, [*GROUP, "level"])
    together = placed.groupBy("study_id", "subject_id").agg(F.first("n").alias("n"), F.collect_list(F.struct("metric", "off")).alias("l"))
    first = together.select("study_id", "n", "l", F.inline("l").alias("metric_a", "off_a"))
    both = first.select("study_id", "n", "metric_a", "off_a", F.inline("l").alias("metric_b", "off_b")).filter("metric_a <= metric_b")
    products = both.groupBy(*PAIR).agg(F.first("n").alias("n"), F.sum(F.expr("off_a * off_b")).alias("product"))
    partial = products.groupBy("study_id").applyInPandas(
        _partial_correlations, "study_id long, metric_a string, metric_b string, n long, partial_rho double"
    )
    a, b = (metrics.withColumnRenamed("metric", f"metric_{side}") for side in "ab")
    out = join_on(a.join(b, "study_id").filter("metric_a < metric_b"), partial, PAIR, "left")
    # A study of which no subject is complete has no ranks at all.
    return out.select(*PAIR, F.coalesce("n", F.lit(0)).cast("long").alias("n"), "partial_rho")


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    # Microseconds since the epoch are exact in a double for any date in the data.
    rows = clean_readings(spark, data_dir, extra=["taken_at"])
    return rows.withColumn("t", F.unix_micros("taken_at").cast("double"))


def trend_spearman_by_study_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation between when a reading was taken and its value."""
    rows = _timed(spark, data_dir)
    rows = rows.withColumn("t", F.when(is_usable("value"), F.col("t")))
    out = spearman(rows, "t", "value", GROUP, sizes=raw_readings(spark, data_dir))
    return out.select(*GROUP, "n", F.col("rho_tie_corrected").alias("rho"))


def trend_kendall_by_study_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall's S = C - D and tau-b between taken_at and value per study and metric."""
    rows = _timed(spark, data_dir)
    counts = concordance_counts(rows, "value", "t", GROUP, sizes=raw_readings(spark, data_dir))
    # Counts were taken with value first; swap the one-sided ties back to (time, value).
    _, tau_b, _ = tau_columns(F.col("n"), F.col("concordant"), F.col("discordant"), F.col("tied_y"), F.col("tied_x"))
    return counts.select(*GROUP, "n", (F.col("concordant") - F.col("discordant")).alias("s"), tau_b.alias("tau_b"))


def trend_slope_by_study_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each study's metric drifts: the median slope per day over all pairs of readings.

    Outliers barely move it. ``pairs`` counts pairs of finite readings taken at different times.
    """
    rows = clean_readings(spark, data_dir, extra=["taken_at"]).withColumn("t", F.unix_micros("taken_at"))
    found = median_slope(rows, "t", "value", GROUP)
    return found.select(*GROUP, "n", "pairs", (F.col("slope") * MICROS_PER_DAY).alias("slope_per_day"))


def change_point_by_study_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each study's metric shifted to another level, with the medians before and after."""
    rows = clean_readings(spark, data_dir, extra=["taken_at"])
    return change_point(rows, "taken_at", "value", GROUP, sizes=raw_readings(spark, data_dir))


def device_bias_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that read too high or too low, by where their readings rank in each study.

    A reading's place runs from 0 to 1 among all of its study and metric. ``mean_place`` is 0.5
    without bias, and ``z`` how far the sum of places is from that in standard deviations.
    """
    rows = clean_readings(spark, data_dir, extra=["device"])
    split = plan_split(raw_readings(spark, data_dir), GROUP)
    off = ((F.col("rank") - 0.5) / F.col("n") - 0.5).alias("off")
    ranks = value_ranks(rows, "value", GROUP, split=split).select(*GROUP, "value", "ties", "n", off)
    spread = ranks.groupBy(*GROUP).agg(F.first("n").alias("n"), (F.sum(F.expr("ties * off * off")) / F.first("n")).alias("v"))
    own = value_histogram(rows.filter("device IS NOT NULL"), "value", [*GROUP, "device"])
    placed = join_on(own, ranks.select(*GROUP, "value", "off"), [*GROUP, "value"])
    per_study = placed.groupBy(*GROUP, "device").agg(F.sum("ties").alias("k"), F.sum(F.expr("ties * off")).alias("off"))
    variance = F.expr("IF(n > 1, k * (n - k) * v / (n - 1), 0D)")
    totals = join_on(per_study, spread, GROUP).groupBy("metric", "device").agg(
        F.count(F.lit(1)).alias("studies"), F.sum("k").alias("n"), F.sum("off").alias("off"), F.sum(variance).alias("variance")
    )
    z = F.when(F.col("variance") > 0, F.col("off") / F.sqrt("variance"))
    return totals.select("metric", "device", "studies", "n", (F.col("off") / F.col("n") + 0.5).alias("mean_place"), z.alias("z"))


def study_difference_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric: whether its studies differ in level, by the Kruskal-Wallis rank comparison.

    ``effect`` is the share of rank variation that lies between studies and ``h`` the test
    statistic; both are NULL with fewer than two studies or without any variation.
    """
    rows = clean_readings(spark, data_dir)
    raw = raw_readings(spark, data_dir)
    ranks = value_ranks(rows, "value", ["metric"], split=plan_split(raw, ["metric"]))
    cells = value_histogram(rows, "value", ["metric", "study_id"])
    ranked = join_on(cells, ranks.select("metric", "value", "n", "rank"), ["metric", "value"])
    off = F.col("rank") - (F.col("n") + 1) / 2
    per_study = ranked.groupBy("metric", "study_id").agg(
        F.sum("ties").alias("size"), F.sum(F.col("ties") * off).alias("off"), F.sum(F.col("ties") * off * off).alias("square")
    )
    stats = per_study.groupBy("metric").agg(
        F.count("study_id").alias("studies"),
        F.sum("size").alias("n"),
        F.sum(F.col("off") * F.col("off") / F.col("size")).alias("between"),
        F.sum("square").alias("total"),
    )
    effect = F.when((F.col("studies") >= 2) & (F.col("total") > 0), F.least(F.lit(1.0), F.col("between") / F.col("total")))
    found = join_on(raw.select("metric").distinct(), stats.withColumn("effect", effect), ["metric"], "left")
    return found.select(
        "metric",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("studies", "n")],
        ((F.col("n") - 1) * F.col("effect")).alias("h"),
        "effect",
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return; tests compare with it.
def _pearson_of_ranks_sql(source: str, group: str, a: str, b: str) -> str:
    """Rows ``group, n, rho, C, D, Ta, Tb`` for columns a, b of ``source`` (complete rows)."""
    on = " AND ".join(f"l.{c} = r.{c}" for c in group.split(", "))
    return f"""
k AS (
    SELECT *, rank() OVER (PARTITION BY {group} ORDER BY {a}) + (count(*) OVER (PARTITION BY {group}, {a}) - 1) / 2.0 AS ra,
              rank() OVER (PARTITION BY {group} ORDER BY {b}) + (count(*) OVER (PARTITION BY {group}, {b}) - 1) / 2.0 AS rb,
              row_number() OVER () AS rid
    FROM {source}
),
s AS (
    SELECT {group}, count(*) AS n,
           CASE WHEN count(*) >= 2 AND var_pop(ra) > 0 AND var_pop(rb) > 0
                THEN covar_pop(ra, rb) / sqrt(var_pop(ra) * var_pop(rb)) END AS rho
    FROM k GROUP BY {group}
),
sg AS (
    SELECT l.{group.replace(', ', ', l.')},
           CASE WHEN l.{a} < r.{a} THEN -1 WHEN l.{a} > r.{a} THEN 1 ELSE 0 END AS sa,
           CASE WHEN l.{b} < r.{b} THEN -1 WHEN l.{b} > r.{b} THEN 1 ELSE 0 END AS sb
    FROM k l JOIN k r ON {on} AND l.rid < r.rid
),
t AS (
    SELECT {group}, count(*) FILTER (WHERE sa * sb = 1) AS c, count(*) FILTER (WHERE sa * sb = -1) AS d,
           count(*) FILTER (WHERE sa = 0 AND sb <> 0) AS ta, count(*) FILTER (WHERE sb = 0 AND sa <> 0) AS tb
    FROM sg GROUP BY {group}
),
st AS (
    SELECT s.*, coalesce(c, 0) AS c, coalesce(d, 0) AS d, coalesce(ta, 0) AS ta, coalesce(tb, 0) AS tb,
           CASE WHEN s.n >= 2 AND (coalesce(c, 0) + coalesce(d, 0) + coalesce(ta, 0))::DOUBLE * (coalesce(c, 0) + coalesce(d, 0) + coalesce(tb, 0)) > 0
                THEN (coalesce(c, 0) - coalesce(d, 0)) / sqrt((coalesce(c, 0) + coalesce(d, 0) + coalesce(ta, 0))::DOUBLE * (coalesce(c, 0) + coalesce(d, 0) + coalesce(tb, 0)))
           END AS tau_b
    FROM s LEFT JOIN t USING ({group})
)"""


_READINGS = """
r AS (
    SELECT reading_id, study_id, subject_id, lower(trim(metric)) AS metric, value, taken_at,
           CASE WHEN value = 0 THEN 0.0 ELSE value END AS v,
           value IS NOT NULL AND NOT isnan(value) AS ok,
           epoch_us(taken_at)::DOUBLE AS t
    FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1
),
g AS (SELECT DISTINCT study_id, metric FROM r),
c AS (SELECT * FROM r WHERE ok)"""

TREND_SPEARMAN_BY_STUDY_METRIC_SQL = f"""
WITH {_READINGS}, {_pearson_of_ranks_sql('c', 'study_id, metric', 't', 'v')}
SELECT g.study_id, g.metric, coalesce(st.n, 0) AS n, st.rho FROM g LEFT JOIN st USING (study_id, metric)
"""

TREND_KENDALL_BY_STUDY_METRIC_SQL = f"""
WITH {_READINGS}, {_pearson_of_ranks_sql('c', 'study_id, metric', 't', 'v')}
SELECT g.study_id, g.metric, coalesce(st.n, 0) AS n, coalesce(st.c - st.d, 0) AS s, st.tau_b
FROM g LEFT JOIN st USING (study_id, metric)
"""

DEVICE_BIAS_BY_METRIC_SQL = """
WITH r AS (
    SELECT study_id, lower(trim(metric)) AS metric, device, CASE WHEN value = 0 THEN 0.0 ELSE value END AS v
    FROM readings WHERE value IS NOT NULL AND NOT isnan(value)
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1
),
p AS (
    SELECT *, count(*) OVER (PARTITION BY study_id, metric) AS n,
           (rank() OVER (PARTITION BY study_id, metric ORDER BY v) + (count(*) OVER (PARTITION BY study_id, metric, v) - 1) / 2.0 - 0.5)
           / count(*) OVER (PARTITION BY study_id, metric) - 0.5 AS off
    FROM r
),
q AS (SELECT *, avg(off * off) OVER (PARTITION BY study_id, metric) AS sq FROM p),
d AS (
    SELECT study_id, metric, device, count(*) AS k, sum(off) AS off, any_value(n) AS n, any_value(sq) AS sq
    FROM q WHERE device IS NOT NULL GROUP BY ALL
)
SELECT metric, device, count(*) AS studies, sum(k)::BIGINT AS n, sum(off) / sum(k) + 0.5 AS mean_place,
       CASE WHEN sum(CASE WHEN n > 1 THEN k * (n - k) * sq / (n - 1) ELSE 0 END) > 0
            THEN sum(off) / sqrt(sum(CASE WHEN n > 1 THEN k * (n - k) * sq / (n - 1) ELSE 0 END)) END AS z
FROM d GROUP BY ALL
"""

TREND_SLOPE_BY_STUDY_METRIC_SQL = f"""
WITH {_READINGS},
f AS (SELECT * FROM c WHERE isfinite(v)),
s AS (
    SELECT a.study_id, a.metric, count(*) AS pairs, median((b.v - a.v) / ((b.t - a.t) / 86400e6)) AS slope_per_day
    FROM f a JOIN f b ON a.study_id = b.study_id AND a.metric = b.metric AND a.t < b.t GROUP BY ALL
),
k AS (SELECT study_id, metric, count(*) AS n FROM f GROUP BY ALL)
SELECT g.study_id, g.metric, coalesce(n, 0) AS n, coalesce(pairs, 0) AS pairs, slope_per_day
FROM g LEFT JOIN k USING (study_id, metric) LEFT JOIN s USING (study_id, metric)
"""

CHANGE_POINT_BY_STUDY_METRIC_SQL = f"""
WITH {_READINGS},
k AS (
    SELECT *, count(*) OVER p AS n,
           2 * rank() OVER (PARTITION BY study_id, metric ORDER BY v) + count(*) OVER (PARTITION BY study_id, metric, v) - 1 AS r
    FROM c WINDOW p AS (PARTITION BY study_id, metric)
),
u AS (
    SELECT study_id, metric, n, taken_at,
           abs(sum(r) OVER w - count(*) OVER w * (n + 1)) AS u
    FROM k WINDOW w AS (PARTITION BY study_id, metric ORDER BY taken_at RANGE UNBOUNDED PRECEDING)
),
b AS (SELECT study_id, metric, any_value(n) AS n, max(u)::BIGINT AS statistic, min_by(taken_at, (-u, taken_at)) AS t FROM u GROUP BY ALL),
m AS (
    SELECT study_id, metric, median(c.v) FILTER (WHERE c.taken_at <= b.t) AS median_before, median(c.v) FILTER (WHERE c.taken_at > b.t) AS median_after
    FROM c JOIN b USING (study_id, metric) WHERE statistic > 0 GROUP BY ALL
)
SELECT g.study_id, g.metric, coalesce(n, 0) AS n, statistic, CASE WHEN statistic > 0 THEN t END AS last_before,
       least(1, 2 * exp(-6 * pow(statistic, 2) / (pow(n, 3) + pow(n, 2)))) AS p_value, median_before, median_after
FROM g LEFT JOIN b USING (study_id, metric) LEFT JOIN m USING (study_id, metric)
"""

STUDY_DIFFERENCE_BY_METRIC_SQL = f"""
WITH {_READINGS},
k AS (
    SELECT metric, study_id, count(*) OVER (PARTITION BY metric) AS n,
           rank() OVER (PARTITION BY metric ORDER BY v) + (count(*) OVER (PARTITION BY metric, v) - 1) / 2.0 AS rk
    FROM c
),
s AS (
    SELECT metric, study_id, count(*) * pow(avg(rk) - (any_value(n) + 1) / 2.0, 2) AS b,
           sum(pow(rk - (n + 1) / 2.0, 2)) AS t, count(*) AS size
    FROM k GROUP BY ALL
),
e AS (
    SELECT metric, count(*) AS studies, sum(size) AS n, CASE WHEN count(*) >= 2 AND sum(t) > 0 THEN sum(b) / sum(t) END AS effect
    FROM s GROUP BY metric
)
SELECT metric, coalesce(studies, 0) AS studies, coalesce(n, 0) AS n, (n - 1) * effect AS h, effect
FROM (SELECT DISTINCT metric FROM g) LEFT JOIN e USING (metric)
"""

_LEVELS = """
r AS (
    SELECT reading_id, study_id, subject_id, lower(trim(metric)) AS metric, value
    FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1
),
lv AS (
    SELECT study_id, subject_id, metric, median(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS level
    FROM r GROUP BY ALL
),
ms AS (SELECT DISTINCT study_id, metric FROM lv),
mp AS (SELECT a.study_id, a.metric AS metric_a, b.metric AS metric_b FROM ms a JOIN ms b ON a.study_id = b.study_id AND a.metric < b.metric),
ps AS (
    SELECT a.study_id, a.metric AS metric_a, b.metric AS metric_b, a.subject_id,
           CASE WHEN a.level = 0 THEN 0.0 ELSE a.level END AS la, CASE WHEN b.level = 0 THEN 0.0 ELSE b.level END AS lb
    FROM lv a JOIN lv b ON a.study_id = b.study_id AND a.subject_id = b.subject_id AND a.metric < b.metric
    WHERE a.level IS NOT NULL AND b.level IS NOT NULL
)"""

METRIC_SPEARMAN_MATRIX_SQL = f"""
WITH {_LEVELS}, {_pearson_of_ranks_sql('ps', 'study_id, metric_a, metric_b', 'la', 'lb')}
SELECT mp.study_id, mp.metric_a, mp.metric_b, coalesce(st.n, 0) AS n, st.rho
FROM mp LEFT JOIN st USING (study_id, metric_a, metric_b)
"""

METRIC_KENDALL_MATRIX_SQL = f"""
WITH {_LEVELS}, {_pearson_of_ranks_sql('ps', 'study_id, metric_a, metric_b', 'la', 'lb')}
SELECT mp.study_id, mp.metric_a, mp.metric_b, coalesce(st.n, 0) AS n, st.tau_b
FROM mp LEFT JOIN st USING (study_id, metric_a, metric_b)
"""
