"""Noise on readings and observations, and what it does to medians and ranks.

Keyed noise: g and u are md5 draws for (seed, 'gate'|'delta', key); a finite value becomes
value + (2u - 1) m when g < p. Readings are keyed by reading_id, observation coordinates
by '<obs_id>:x' and '<obs_id>:y'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.functions.draws import check_noise_params, keyed_noise, noise_plan_problem
from rankstats.functions.values import is_usable
from rankstats.operators.correlation import rho_and_tau
from rankstats.operators.noise import add_noise, changed_flag, noise_audit
from rankstats.operators.prefix import join_on
from rankstats.operators.quantiles import median, median_near_guess
from rankstats.operators.ranking import value_ranks
from rankstats.operators.prefix import plan_split
from rankstats.plans.common import clean_readings, raw_pairs, raw_readings, unique_pairs, unique_readings
from rankstats.sources.outputs import own_name, replace_table
from rankstats.sources.tables import read_table

GROUP = ["study_id", "metric"]
SEED, P, M = 42, 0.3, 5.0


def noisy_readings(spark: SparkSession, data_dir: str, seed: int = SEED, p: float = P, m: float = M) -> DataFrame:
    """Unique readings plus ``noisy`` (keyed by reading_id)."""
    rows = unique_readings(spark, data_dir, ["reading_id", "study_id", "metric", "value"])
    return add_noise(rows, "value", p, m, seed=seed, key="reading_id")


def noise_readings(spark: SparkSession, data_dir: str, seed: int = SEED, p: float = P, m: float = M) -> DataFrame:
    """Reproducible keyed noise on every reading."""
    return noisy_readings(spark, data_dir, seed, p, m).select("reading_id", "study_id", "metric", "value", "noisy")


def noise_audit_readings(
    spark: SparkSession, data_dir: str, seed: int = SEED, p: float = P, m: float = M
) -> DataFrame:
    """Before-and-after audit of keyed noise, flagging readings whose value changed."""
    rows = unique_readings(spark, data_dir, ["reading_id", "value"])
    audit = noise_audit(rows, "value", p, m, seed=seed, key="reading_id")
    return audit.select("reading_id", "value", "noisy", "change", "changed")


def noise_readings_unkeyed(spark: SparkSession, data_dir: str, p: float = P, m: float = M) -> DataFrame:
    """Unseeded noise: each reading changes with probability p by a uniform amount in (-m, m)."""
    out = add_noise(unique_readings(spark, data_dir, ["reading_id", "study_id", "metric", "value"]), "value", p, m)
    return out.select("reading_id", "study_id", "metric", "value", "noisy")


def _plans(spark: SparkSession, data_dir: str) -> DataFrame:
    plans = read_table(spark, data_dir, "noise_plans")
    return plans.withColumn("problem", noise_plan_problem(F.col("p"), F.col("m")))


def invalid_noise_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise plans that cannot be applied, with the reason."""
    return _plans(spark, data_dir).filter(F.col("problem").isNotNull()).select(
        "plan_id", "study_id", "seed", "p", "m", F.col("problem").alias("reason")
    )


def _plan_noise(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    plans = _plans(spark, data_dir).filter(F.col("problem").isNull()).select("plan_id", "study_id", "seed", "p", "m")
    readings = unique_readings(spark, data_dir, ["reading_id", "study_id", "value"])
    applied = readings.join(plans, "study_id", "inner")
    applied = applied.withColumn("noisy", keyed_noise("value", "reading_id", F.col("seed"), F.col("p"), F.col("m")))
    applied = applied.withColumn("changed", changed_flag(F.col("value"), F.col("noisy")))
    return plans, applied


def noise_readings_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid noise plan applied to its study's readings with its own seed, p and m.

    Plans that cannot be applied are written to a table of rejects, with the reason.
    """
    replace_table(invalid_noise_plans(spark, data_dir), own_name("rejected_noise_plans", data_dir))
    _, applied = _plan_noise(spark, data_dir)
    return applied.select("plan_id", "reading_id", "value", "noisy", "changed")


def noise_change_summary_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid plan: readings of its study, how many changed, mean and max |change|."""
    plans, applied = _plan_noise(spark, data_dir)
    size = F.abs(F.col("noisy") - F.col("value"))
    stats = applied.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("changed"), 1)).alias("changed"),
        F.avg(F.when(F.col("changed"), size)).alias("mean_abs_change"),
        F.max(F.when(F.col("changed"), size)).alias("max_abs_change"),
    )
    out = join_on(plans.select("plan_id", "study_id"), stats, ["plan_id"], "left")
    return out.select(
        "plan_id",
        "study_id",
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
        F.coalesce(F.col("changed"), F.lit(0)).cast("long").alias("changed"),
        "mean_abs_change",
        "max_abs_change",
    )


def median_after_noise_by_study_metric(
    spark: SparkSession, data_dir: str, seed: int = SEED, p: float = P, m: float = M
) -> DataFrame:
    """Exact medians per study and metric before and after keyed noise, and the shift."""
    rows = add_noise(clean_readings(spark, data_dir), "value", p, m, seed=seed, key="reading_id")
    split = plan_split(raw_readings(spark, data_dir), GROUP)
    before = median(rows, "value", GROUP, "median", split=split)
    after = median(rows, "noisy", GROUP, "noisy_median", split=split).drop("n")
    out = join_on(before, after, GROUP, "left")
    return out.select(*GROUP, "n", "median", "noisy_median", (F.col("noisy_median") - F.col("median")).alias("shift"))


def rank_stability_after_noise(
    spark: SparkSession, data_dir: str, seed: int = SEED, p: float = P, m: float = M
) -> DataFrame:
    """Rank correlation (rho of ranks and tau-b) between original and noised values."""
    rows = add_noise(clean_readings(spark, data_dir), "value", p, m, seed=seed, key="reading_id")
    split = plan_split(raw_readings(spark, data_dir), GROUP)
    return rho_and_tau(rows, "value", "noisy", GROUP, split)


def rank_shift_after_noise(
    spark: SparkSession, data_dir: str, seed: int = SEED, p: float = P, m: float = M
) -> DataFrame:
    """Each usable reading's average rank in its group before and after keyed noise."""
    rows = add_noise(clean_readings(spark, data_dir), "value", p, m, seed=seed, key="reading_id")
    rows = rows.filter(is_usable("value")).select(
        "reading_id",
        *GROUP,
        F.when(F.col("value") == 0, 0.0).otherwise(F.col("value")).alias("v"),
        F.when(F.col("noisy") == 0, 0.0).otherwise(F.col("noisy")).alias("nv"),
    )
    split = plan_split(raw_readings(spark, data_dir), GROUP)
    before = value_ranks(rows, "v", GROUP, split=split).select(*GROUP, "v", F.col("rank").alias("rank_before"))
    after = value_ranks(rows, "nv", GROUP, split=split).select(*GROUP, "nv", F.col("rank").alias("rank_after"))
    out = join_on(join_on(rows, before, GROUP + ["v"]), after, GROUP + ["nv"])
    return out.select(
        "reading_id", *GROUP, "rank_before", "rank_after", (F.col("rank_after") - F.col("rank_before")).alias("shift")
    )


def noise_sensitivity_trials(
    spark: SparkSession, data_dir: str, trials: int = 20, p: float = P, m: float = M
) -> DataFrame:
    """Median per study, metric and trial under keyed noise with seeds 1..trials."""
    check_noise_params(p, m)
    rows = clean_readings(spark, data_dir).select("reading_id", *GROUP, "value")
    rows = rows.withColumn("trial", F.explode(F.sequence(F.lit(1), F.lit(trials))))
    rows = rows.withColumn("noisy", keyed_noise("value", "reading_id", F.col("trial"), p, m))
    # A (study, metric) group that fits one task fits it in every trial.
    split = plan_split(raw_readings(spark, data_dir), GROUP)
    some = F.pmod(F.xxhash64("reading_id"), F.lit(16)) == 0
    out = median_near_guess(rows, "noisy", GROUP + ["trial"], "noisy_median", some, split=split)
    return out.select(*GROUP, F.col("trial").cast("int").alias("trial"), "n", "noisy_median")


def noisy_pairs(spark: SparkSession, data_dir: str, seed: int = SEED, p: float = P, m: float = M) -> DataFrame:
    """Unique observations with x and y each noised under keys '<obs_id>:x' and '<obs_id>:y'."""
    check_noise_params(p, m)
    pairs = unique_pairs(spark, data_dir, columns="all")
    key = F.col("obs_id").cast("string")
    return pairs.withColumns(
        {
            "noisy_x": keyed_noise("x", F.concat(key, F.lit(":x")), seed, p, m),
            "noisy_y": keyed_noise("y", F.concat(key, F.lit(":y")), seed, p, m),
        }
    )


def correlation_after_noise_by_study(
    spark: SparkSession, data_dir: str, seed: int = SEED, p: float = P, m: float = M
) -> DataFrame:
    """Per study, rho of ranks and tau-b of x and y before and after the release noise."""
    rows = noisy_pairs(spark, data_dir, seed, p, m)
    split = plan_split(raw_pairs(spark, data_dir), ["study_id"])
    # Each observation once as it was and once with noise, so that it is read and drawn for only once.
    versions = [F.struct(F.lit(noised).alias("noised"), F.col(x).alias("x"), F.col(y).alias("y")) for noised, x, y in ((False, "x", "y"), (True, "noisy_x", "noisy_y"))]
    both = rho_and_tau(rows.select("study_id", F.inline(F.array(*versions))), "x", "y", ["study_id", "noised"], split)
    return both.groupBy("study_id").agg(
        F.max("n").alias("n"),
        *[F.max(F.when(F.col("noised") == noised, F.col(c))).alias(name) for c in ("rho", "tau_b") for noised, name in ((False, c), (True, f"noisy_{c}"))],
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return; tests compare with it.
def draw_sql(seed: str, tag: str, key: str) -> str:
    """The md5 uniform draw for (seed, tag, key) in SQL."""
    return f"(('0x' || substr(md5(CAST({seed} AS VARCHAR) || ':{tag}:' || CAST({key} AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0)"


def noisy_sql(value: str, key: str, seed: str = "42", p: str = "0.3", m: str = "5.0") -> str:
    g, u = draw_sql(seed, "gate", key), draw_sql(seed, "delta", key)
    return (
        f"CASE WHEN {value} IS NOT NULL AND NOT isnan({value}) AND NOT isinf({value}) AND {g} < {p} "
        f"THEN {value} + (2.0 * {u} - 1.0) * {m} ELSE {value} END"
    )


_UNIQUE = "QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1"

NOISE_READINGS_SQL = f"""
SELECT reading_id, study_id, metric, value, {noisy_sql('value', 'reading_id')} AS noisy FROM readings {_UNIQUE}
"""

NOISE_AUDIT_READINGS_SQL = f"""
WITH a AS (SELECT reading_id, value, {noisy_sql('value', 'reading_id')} AS noisy FROM readings {_UNIQUE})
SELECT reading_id, value, noisy,
       CASE WHEN isfinite(noisy - value) THEN noisy - value END AS change,
       noisy IS DISTINCT FROM value AS changed
FROM a
"""

_PLANS = """
v AS (
    SELECT plan_id, study_id, seed, p, m FROM noise_plans
    WHERE p IS NOT NULL AND NOT isnan(p) AND p >= 0 AND p <= 1 AND m IS NOT NULL AND isfinite(m) AND m >= 0
),
r AS (SELECT reading_id, study_id, value FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1)"""

NOISE_READINGS_BY_PLAN_SQL = f"""
WITH {_PLANS},
a AS (
    SELECT v.plan_id, r.reading_id, r.value, {noisy_sql('r.value', 'r.reading_id', 'v.seed', 'v.p', 'v.m')} AS noisy
    FROM v JOIN r USING (study_id)
)
SELECT plan_id, reading_id, value, noisy, noisy IS DISTINCT FROM value AS changed FROM a
"""

NOISE_CHANGE_SUMMARY_BY_PLAN_SQL = f"""
WITH {_PLANS},
a AS (
    SELECT v.plan_id, r.value, {noisy_sql('r.value', 'r.reading_id', 'v.seed', 'v.p', 'v.m')} AS noisy
    FROM v JOIN r USING (study_id)
),
s AS (
    SELECT plan_id, count(*) AS readings, count(*) FILTER (WHERE noisy IS DISTINCT FROM value) AS changed,
           avg(abs(noisy - value)) FILTER (WHERE noisy IS DISTINCT FROM value) AS mean_abs_change,
           max(abs(noisy - value)) FILTER (WHERE noisy IS DISTINCT FROM value) AS max_abs_change
    FROM a GROUP BY plan_id
)
SELECT v.plan_id, v.study_id, coalesce(s.readings, 0) AS readings, coalesce(s.changed, 0) AS changed,
       s.mean_abs_change, s.max_abs_change
FROM v LEFT JOIN s USING (plan_id)
"""

_NOISY_GROUPS = f"""
r AS (
    SELECT reading_id, study_id, lower(trim(metric)) AS metric, value,
           {noisy_sql('value', 'reading_id')} AS noisy
    FROM readings {_UNIQUE}
),
u AS (
    SELECT *, CASE WHEN value = 0 THEN 0.0 ELSE value END AS v, CASE WHEN noisy = 0 THEN 0.0 ELSE noisy END AS nv,
           value IS NOT NULL AND NOT isnan(value) AS ok
    FROM r
)"""

MEDIAN_AFTER_NOISE_BY_STUDY_METRIC_SQL = f"""
WITH {_NOISY_GROUPS}
SELECT study_id, metric, count(*) FILTER (WHERE ok) AS n, median(v) FILTER (WHERE ok) AS median,
       median(nv) FILTER (WHERE ok) AS noisy_median,
       median(nv) FILTER (WHERE ok) - median(v) FILTER (WHERE ok) AS shift
FROM u GROUP BY ALL
"""

RANK_SHIFT_AFTER_NOISE_SQL = f"""
WITH {_NOISY_GROUPS},
k AS (
    SELECT reading_id, study_id, metric,
           rank() OVER (PARTITION BY study_id, metric ORDER BY v) + (count(*) OVER (PARTITION BY study_id, metric, v) - 1) / 2.0 AS rank_before,
           rank() OVER (PARTITION BY study_id, metric ORDER BY nv) + (count(*) OVER (PARTITION BY study_id, metric, nv) - 1) / 2.0 AS rank_after
    FROM u WHERE ok
)
SELECT reading_id, study_id, metric, rank_before, rank_after, rank_after - rank_before AS shift FROM k
"""

NOISE_SENSITIVITY_TRIALS_SQL = f"""
WITH r AS (
    SELECT reading_id, study_id, lower(trim(metric)) AS metric, value FROM readings {_UNIQUE}
),
t AS (
    SELECT study_id, metric, CAST(trial AS INTEGER) AS trial, value IS NOT NULL AND NOT isnan(value) AS ok,
           {noisy_sql('value', 'reading_id', 'trial')} AS noisy
    FROM r, range(1, 21) tr(trial)
)
SELECT study_id, metric, trial, count(*) FILTER (WHERE ok) AS n, median(noisy) FILTER (WHERE ok) AS noisy_median
FROM t GROUP BY ALL
"""


def _stability_sql():
    from rankstats.plans.trends import _pearson_of_ranks_sql

    rank_stability = f"""
WITH {_NOISY_GROUPS},
g AS (SELECT DISTINCT study_id, metric FROM u),
c AS (SELECT * FROM u WHERE ok),
{_pearson_of_ranks_sql('c', 'study_id, metric', 'v', 'nv')}
SELECT g.study_id, g.metric, coalesce(st.n, 0) AS n, st.rho, st.tau_b FROM g LEFT JOIN st USING (study_id, metric)
"""
    pairs = f"""
p AS (
    SELECT obs_id, study_id,
           CASE WHEN x = 0 THEN 0.0 ELSE x END AS cx, CASE WHEN y = 0 THEN 0.0 ELSE y END AS cy,
           {noisy_sql('x', "CAST(obs_id AS VARCHAR) || ':x'")} AS nx0,
           {noisy_sql('y', "CAST(obs_id AS VARCHAR) || ':y'")} AS ny0,
           x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y) AS ok
    FROM paired_obs QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY obs_id) = 1
),
q AS (SELECT *, CASE WHEN nx0 = 0 THEN 0.0 ELSE nx0 END AS nx, CASE WHEN ny0 = 0 THEN 0.0 ELSE ny0 END AS ny FROM p WHERE ok),
g AS (SELECT DISTINCT study_id FROM p)"""
    before = _pearson_of_ranks_sql("q", "study_id", "cx", "cy")
    after = _pearson_of_ranks_sql("q", "study_id", "nx", "ny").replace("k AS (", "k2 AS (").replace(
        "FROM k", "FROM k2"
    ).replace(" k l JOIN k r", " k2 l JOIN k2 r")
    for name in ["s", "sg", "t", "st"]:
        after = after.replace(f"\n{name} AS (", f"\n{name}2 AS (")
    after = (
        after.replace("FROM s LEFT JOIN t", "FROM s2 s LEFT JOIN t2 t")
        .replace("FROM sg GROUP", "FROM sg2 GROUP")
    )
    correlation = f"""
WITH {pairs}, {before}, {after}
SELECT g.study_id, coalesce(st.n, 0) AS n, st.rho, st2.rho AS noisy_rho, st.tau_b, st2.tau_b AS noisy_tau_b
FROM g LEFT JOIN st USING (study_id) LEFT JOIN st2 USING (study_id)
"""
    return rank_stability, correlation


RANK_STABILITY_AFTER_NOISE_SQL, CORRELATION_AFTER_NOISE_BY_STUDY_SQL = _stability_sql()
