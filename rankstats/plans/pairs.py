"""Rank correlation of paired observations: per study, per month, pooled per metric pair.

An observation is complete when x and y are both neither NULL nor NaN; only complete
observations are ranked or counted. -0.0 equals 0.0 and infinities sort as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankstats.functions.values import clean_metric, is_finite, is_usable, normalize_zero, utc_month
from rankstats.operators.correlation import (
    PAIR_COUNTS,
    complete_cells,
    concordance_counts,
    spearman,
    tau_columns,
    tau_without_each,
)
from rankstats.operators.prefix import join_on
from rankstats.operators.quantiles import median
from rankstats.operators.ranking import rank_pairs
from rankstats.operators.prefix import plan_split
from rankstats.plans.common import clean_readings, raw_pairs, raw_readings, study_metric_pairs, unique_pairs
from rankstats.sources.tables import read_table

STUDY = ["study_id"]


def _taus(df: DataFrame):
    return tau_columns(F.col("n"), F.col("concordant"), F.col("discordant"), F.col("tied_x"), F.col("tied_y"))


def median_pair_columns_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians of x and of y per study, each over all its own usable values."""
    pairs = unique_pairs(spark, data_dir)
    split = plan_split(raw_pairs(spark, data_dir), STUDY)
    mx = median(pairs, "x", STUDY, "median_x", split=split).withColumnRenamed("n", "n_x")
    my = median(pairs, "y", STUDY, "median_y", split=split).withColumnRenamed("n", "n_y")
    return join_on(mx, my, STUDY, "full").select("study_id", "n_x", "median_x", "n_y", "median_y")


def spearman_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman's rho per study from squared rank differences, without tie correction."""
    return spearman(unique_pairs(spark, data_dir), "x", "y", STUDY, sizes=raw_pairs(spark, data_dir)).select("study_id", "n", "rho")


def spearman_tie_corrected_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tie-corrected Spearman's rho per study: Pearson's correlation of average ranks."""
    out = spearman(unique_pairs(spark, data_dir), "x", "y", STUDY, sizes=raw_pairs(spark, data_dir))
    return out.select("study_id", "n", F.col("rho_tie_corrected").alias("rho"))


def concordance_counts_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concordant, discordant and tied pair counts per study."""
    return concordance_counts(unique_pairs(spark, data_dir), "x", "y", STUDY, sizes=raw_pairs(spark, data_dir))


def kendall_tau_a_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall's tau-a per study: (C - D) / (n (n - 1) / 2)."""
    counts = concordance_counts_by_study(spark, data_dir)
    tau_a, _, _ = _taus(counts)
    return counts.select("study_id", "n", tau_a.alias("tau"))


def kendall_tau_b_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall's tau-b per study, corrected for ties."""
    counts = concordance_counts_by_study(spark, data_dir)
    _, tau_b, _ = _taus(counts)
    return counts.select("study_id", "n", tau_b.alias("tau"))


def kendall_ordered_pairs_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical ordered-pairs variant 2 (C - D - Tx - Ty) / n0 per study."""
    counts = concordance_counts_by_study(spark, data_dir)
    _, _, ordered = _taus(counts)
    return counts.select("study_id", "n", ordered.alias("tau"))


def _pooled_by_metric_pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    studies = study_metric_pairs(spark, data_dir)
    pairs = unique_pairs(spark, data_dir).join(studies, "study_id", "inner")
    sizes = raw_pairs(spark, data_dir).join(studies, "study_id", "inner")
    per_pair = studies.groupBy("x_metric", "y_metric").agg(F.count(F.lit(1)).alias("studies"))
    return pairs, per_pair, sizes


def spearman_by_metric_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman's rho pooled over all studies pairing the same two metrics."""
    pairs, per_pair, sizes = _pooled_by_metric_pair(spark, data_dir)
    by = ["x_metric", "y_metric"]
    stats = spearman(pairs, "x", "y", by, sizes=sizes)
    out = join_on(per_pair, stats, by, "left")
    return out.select(
        *by, "studies", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "rho", "rho_tie_corrected"
    )


def kendall_by_metric_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts and tau-b pooled over all studies pairing the same two metrics."""
    pairs, per_pair, sizes = _pooled_by_metric_pair(spark, data_dir)
    by = ["x_metric", "y_metric"]
    counts = join_on(per_pair.select(*by), concordance_counts(pairs, "x", "y", by, sizes=sizes), by, "left")
    counts = counts.select(*by, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["n"] + PAIR_COUNTS])
    _, tau_b, _ = _taus(counts)
    return counts.select(*by, "n", *PAIR_COUNTS, tau_b.alias("tau_b"))


def spearman_by_study_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman's rho (plain and tie-corrected) per study and UTC month of observation."""
    rows = unique_pairs(spark, data_dir, extra=["observed_at"]).withColumn("month", utc_month("observed_at"))
    sizes = raw_pairs(spark, data_dir).withColumn("month", utc_month("observed_at"))
    return spearman(rows, "x", "y", ["study_id", "month"], sizes=sizes)


def kendall_tau_b_by_study_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall's tau-b per study and UTC month of observation."""
    rows = unique_pairs(spark, data_dir, extra=["observed_at"]).withColumn("month", utc_month("observed_at"))
    sizes = raw_pairs(spark, data_dir).withColumn("month", utc_month("observed_at"))
    counts = concordance_counts(rows, "x", "y", ["study_id", "month"], sizes=sizes)
    _, tau_b, _ = _taus(counts)
    return counts.select("study_id", "month", "n", tau_b.alias("tau_b"))


def kendall_tau_b_by_metric_pair_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall's tau-b per metric pair and UTC month, pooled over studies."""
    studies = study_metric_pairs(spark, data_dir)
    by = ["x_metric", "y_metric", "month"]

    def monthly(rows: DataFrame) -> DataFrame:
        return rows.join(studies, "study_id").withColumn("month", utc_month("observed_at"))

    rows = monthly(unique_pairs(spark, data_dir, extra=["observed_at"]))
    counts = concordance_counts(rows, "x", "y", by, sizes=monthly(raw_pairs(spark, data_dir)))
    _, tau_b, _ = _taus(counts)
    return counts.select(*by, "n", tau_b.alias("tau_b"))


def rank_differences_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation's x rank, y rank, their difference and its square within its study."""
    rows = unique_pairs(spark, data_dir).select("obs_id", "study_id", "x", "y")
    return rank_pairs(rows, "x", "y", STUDY, sizes=raw_pairs(spark, data_dir)).select("obs_id", "study_id", "rank_x", "rank_y", "d", "d2")


def top_rank_disagreements(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per study, the ``top`` observations whose x and y ranks disagree most.

    The ``row_number() <= top`` filter is planned as a window group limit: each map task
    keeps only its own top rows per study before the shuffle, so a hot study sends at
    most ``top`` rows per task to the final ranking.
    """
    ranked = rank_differences_pairs(spark, data_dir).filter(F.col("d").isNotNull())
    ranked = ranked.withColumn("abs_d", F.abs("d"))
    win = Window.partitionBy("study_id").orderBy(F.col("abs_d").desc(), F.col("obs_id").asc())
    out = ranked.withColumn("place", F.row_number().over(win)).filter(F.col("place") <= top)
    return out.select("study_id", F.col("place").cast("int").alias("place"), "obs_id", "rank_x", "rank_y", "abs_d")


def _influence(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = complete_cells(unique_pairs(spark, data_dir), "x", "y", STUDY)
    return tau_without_each(cells, "x", "y", STUDY, split=plan_split(raw_pairs(spark, data_dir), STUDY))


def kendall_influence_by_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """With how many others of its study each observation agrees, and Kendall's tau-b without it.

    Incomplete observations are given with NULLs.
    """
    rows = unique_pairs(spark, data_dir).select("obs_id", "study_id", normalize_zero("x").alias("x"), normalize_zero("y").alias("y"))
    found = join_on(rows, _influence(spark, data_dir), ["study_id", "x", "y"], "left")
    return found.select("obs_id", "study_id", "concordant", "discordant", "tau_b_without")


def kendall_standard_error_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each study's tau-b with its standard error, from leaving out one observation at a time."""
    # Squares are taken around tau-b, next to which all values lie, so none is lost to rounding.
    off = F.col("tau_b_without") - F.col("tau_b")
    sums = _influence(spark, data_dir).groupBy("study_id").agg(
        F.first("tau_b").alias("tau_b"),
        F.bool_and(off.isNotNull()).alias("defined"),
        F.sum(F.col("w") * off).alias("sum"),
        F.sum(F.col("w") * off * off).alias("squares"),
    )
    complete = F.count(F.when(is_usable("x") & is_usable("y"), 1))
    groups = unique_pairs(spark, data_dir).groupBy("study_id").agg(complete.alias("n"))
    spread = F.greatest(F.lit(0.0), F.col("squares") - F.col("sum") * F.col("sum") / F.col("n"))
    error = F.when(F.col("defined"), F.sqrt((F.col("n") - 1) / F.col("n") * spread))
    return join_on(groups, sums, STUDY, "left").select("study_id", "n", "tau_b", error.alias("standard_error"))


def subject_agreement_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a study's readings and paired observations agree, subject by subject.

    A subject's level is the median of its finite readings of the study's x metric, and that of
    its finite x among the pairs. ``median_difference`` (pairs minus readings) and ``rho``
    compare both levels over the ``n`` subjects that have them.
    """
    subject = ["study_id", "subject_id"]
    studies = read_table(spark, data_dir, "studies").select("study_id", "x_metric")
    named = studies.select("study_id", clean_metric("x_metric").alias("metric"))
    readings = clean_readings(spark, data_dir, extra=["subject_id"]).filter(is_finite("value")).join(named, ["study_id", "metric"])
    observed = unique_pairs(spark, data_dir, extra=["subject_id"]).filter(is_finite("x"))
    levels = median(readings, "value", subject, "reading_level", sizes=raw_readings(spark, data_dir)).drop("n")
    paired = median(observed, "x", subject, "paired_level", sizes=raw_pairs(spark, data_dir)).drop("n")
    both = join_on(levels, paired, subject).withColumn("difference", F.col("paired_level") - F.col("reading_level"))
    split = plan_split(raw_pairs(spark, data_dir), ["study_id"])
    middle = median(both, "difference", ["study_id"], "median_difference", split=split)
    rho = spearman(both, "paired_level", "reading_level", ["study_id"], split=split).drop("n", "rho")
    found = join_on(join_on(studies, middle, ["study_id"], "left"), rho, ["study_id"], "left")
    return found.select(
        "study_id", "x_metric", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "median_difference", F.col("rho_tie_corrected").alias("rho")
    )


def study_correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per study: measures, medians of complete x and y, and all rank correlations."""
    studies = read_table(spark, data_dir, "studies").select("study_id", "code", "x_metric", "y_metric")
    pairs = unique_pairs(spark, data_dir)
    complete = pairs.filter(is_usable("x") & is_usable("y"))
    split = plan_split(raw_pairs(spark, data_dir), STUDY)
    mx = median(complete, "x", STUDY, "median_x", split=split)
    my = median(complete, "y", STUDY, "median_y", split=split).drop("n")
    rho = spearman(pairs, "x", "y", STUDY, split=split).drop("n")
    counts = concordance_counts(pairs, "x", "y", STUDY, split=split).drop("n")
    stats = join_on(join_on(join_on(mx, my, STUDY, "left"), rho, STUDY, "left"), counts, STUDY, "left")
    out = join_on(studies, stats, STUDY, "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    tau_a, tau_b, _ = _taus(out)
    return out.select(
        "study_id",
        "code",
        "x_metric",
        "y_metric",
        "n",
        "median_x",
        "median_y",
        "rho",
        "rho_tie_corrected",
        tau_a.alias("tau_a"),
        tau_b.alias("tau_b"),
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return; tests compare with it.
# Pair counts come from an explicit self-join, which is only viable for small test tables.
UNIQUE_PAIRS_SQL = """
p AS (
    SELECT obs_id, study_id, subject_id, x, y, observed_at,
           CASE WHEN x = 0 THEN 0.0 ELSE x END AS cx, CASE WHEN y = 0 THEN 0.0 ELSE y END AS cy,
           x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y) AS ok
    FROM paired_obs QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY obs_id) = 1
)"""


def ranks_sql(group: str) -> str:
    """CTE ``k``: complete rows of ``p`` with average ranks rx, ry within ``group``."""
    return f"""
k AS (
    SELECT *, rank() OVER (PARTITION BY {group} ORDER BY cx) + (count(*) OVER (PARTITION BY {group}, cx) - 1) / 2.0 AS rx,
              rank() OVER (PARTITION BY {group} ORDER BY cy) + (count(*) OVER (PARTITION BY {group}, cy) - 1) / 2.0 AS ry
    FROM p WHERE ok
)"""


def spearman_sql(group: str) -> str:
    """Rows ``group, n, rho, rho_tie_corrected`` over the groups of ``p``."""
    return f"""
WITH {UNIQUE_PAIRS_SQL}, {ranks_sql(group)},
s AS (
    SELECT {group}, count(*) AS n, sum((rx - ry) * (rx - ry)) AS d2,
           covar_pop(rx, ry) AS cv, var_pop(rx) AS vx, var_pop(ry) AS vy
    FROM k GROUP BY {group}
),
g AS (SELECT DISTINCT {group} FROM p)
SELECT g.{group.replace(', ', ', g.')}, coalesce(s.n, 0) AS n,
       CASE WHEN s.n >= 2 THEN 1 - 6 * s.d2 / (s.n::DOUBLE * (s.n::DOUBLE * s.n - 1)) END AS rho,
       CASE WHEN s.n >= 2 AND s.vx > 0 AND s.vy > 0 THEN s.cv / sqrt(s.vx * s.vy) END AS rho_tie_corrected
FROM g LEFT JOIN s USING ({group})
"""


def pair_counts_sql(group: str) -> str:
    """Rows ``group, n, concordant, discordant, tied_x, tied_y, tied_xy, tau_a, tau_b, tau_ordered``."""
    on = " AND ".join(f"a.{c} = b.{c}" for c in group.split(", "))
    return f"""
WITH {UNIQUE_PAIRS_SQL},
c AS (SELECT * FROM p WHERE ok),
sg AS (
    SELECT a.{group.replace(', ', ', a.')},
           CASE WHEN a.cx < b.cx THEN -1 WHEN a.cx > b.cx THEN 1 ELSE 0 END AS sx,
           CASE WHEN a.cy < b.cy THEN -1 WHEN a.cy > b.cy THEN 1 ELSE 0 END AS sy
    FROM c a JOIN c b ON {on} AND a.obs_id < b.obs_id
),
t AS (
    SELECT {group},
           count(*) FILTER (WHERE sx * sy = 1) AS concordant,
           count(*) FILTER (WHERE sx * sy = -1) AS discordant,
           count(*) FILTER (WHERE sx = 0 AND sy <> 0) AS tied_x,
           count(*) FILTER (WHERE sy = 0 AND sx <> 0) AS tied_y,
           count(*) FILTER (WHERE sx = 0 AND sy = 0) AS tied_xy
    FROM sg GROUP BY {group}
),
g AS (SELECT {group}, count(*) FILTER (WHERE ok) AS n FROM p GROUP BY {group}),
z AS (
    SELECT g.*, coalesce(concordant, 0) AS concordant, coalesce(discordant, 0) AS discordant,
           coalesce(tied_x, 0) AS tied_x, coalesce(tied_y, 0) AS tied_y, coalesce(tied_xy, 0) AS tied_xy
    FROM g LEFT JOIN t USING ({group})
)
SELECT *,
       CASE WHEN n >= 2 THEN (concordant - discordant) / (n * (n - 1) / 2.0) END AS tau_a,
       CASE WHEN n >= 2 AND (concordant + discordant + tied_x)::DOUBLE * (concordant + discordant + tied_y) > 0
            THEN (concordant - discordant) / sqrt((concordant + discordant + tied_x)::DOUBLE * (concordant + discordant + tied_y))
       END AS tau_b,
       CASE WHEN n >= 2 THEN 2.0 * (concordant - discordant - tied_x - tied_y) / (n * (n - 1) / 2.0) END AS tau_ordered
FROM z
"""


MEDIAN_PAIR_COLUMNS_BY_STUDY_SQL = f"""
WITH {UNIQUE_PAIRS_SQL}
SELECT study_id,
       count(*) FILTER (WHERE x IS NOT NULL AND NOT isnan(x)) AS n_x,
       median(cx) FILTER (WHERE x IS NOT NULL AND NOT isnan(x)) AS median_x,
       count(*) FILTER (WHERE y IS NOT NULL AND NOT isnan(y)) AS n_y,
       median(cy) FILTER (WHERE y IS NOT NULL AND NOT isnan(y)) AS median_y
FROM p GROUP BY study_id
"""

SPEARMAN_BY_STUDY_SQL = f"SELECT study_id, n, rho FROM ({spearman_sql('study_id')})"
SPEARMAN_TIE_CORRECTED_BY_STUDY_SQL = (
    f"SELECT study_id, n, rho_tie_corrected AS rho FROM ({spearman_sql('study_id')})"
)
CONCORDANCE_COUNTS_BY_STUDY_SQL = (
    f"SELECT study_id, n, concordant, discordant, tied_x, tied_y, tied_xy FROM ({pair_counts_sql('study_id')})"
)
KENDALL_TAU_A_BY_STUDY_SQL = f"SELECT study_id, n, tau_a AS tau FROM ({pair_counts_sql('study_id')})"
KENDALL_TAU_B_BY_STUDY_SQL = f"SELECT study_id, n, tau_b AS tau FROM ({pair_counts_sql('study_id')})"
KENDALL_ORDERED_PAIRS_BY_STUDY_SQL = f"SELECT study_id, n, tau_ordered AS tau FROM ({pair_counts_sql('study_id')})"

_MONTH = "strftime(timezone('UTC', observed_at), '%Y-%m')"
SPEARMAN_BY_STUDY_MONTH_SQL = spearman_sql("study_id, month").replace(
    "FROM paired_obs QUALIFY", f", {_MONTH} AS month FROM paired_obs QUALIFY"
).replace("observed_at,\n", "observed_at,\n", 1)
KENDALL_TAU_B_BY_STUDY_MONTH_SQL = (
    "SELECT study_id, month, n, tau_b FROM ("
    + pair_counts_sql("study_id, month").replace("FROM paired_obs QUALIFY", f", {_MONTH} AS month FROM paired_obs QUALIFY")
    + ")"
)

KENDALL_TAU_B_BY_METRIC_PAIR_MONTH_SQL = (
    "SELECT x_metric, y_metric, month, n, tau_b FROM ("
    + pair_counts_sql("x_metric, y_metric, month").replace(
        "FROM paired_obs QUALIFY",
        f", {_MONTH} AS month, x_metric, y_metric"
        " FROM paired_obs JOIN (SELECT study_id, x_metric, y_metric FROM studies) USING (study_id) QUALIFY",
    )
    + ")"
)

RANK_DIFFERENCES_PAIRS_SQL = f"""
WITH {UNIQUE_PAIRS_SQL}, {ranks_sql('study_id')}
SELECT p.obs_id, p.study_id, k.rx AS rank_x, k.ry AS rank_y, k.rx - k.ry AS d, (k.rx - k.ry) * (k.rx - k.ry) AS d2
FROM p LEFT JOIN k USING (obs_id)
"""

TOP_RANK_DISAGREEMENTS_SQL = f"""
WITH {UNIQUE_PAIRS_SQL}, {ranks_sql('study_id')},
o AS (
    SELECT study_id, obs_id, rx AS rank_x, ry AS rank_y, abs(rx - ry) AS abs_d,
           row_number() OVER (PARTITION BY study_id ORDER BY abs(rx - ry) DESC, obs_id) AS place
    FROM k
)
SELECT study_id, CAST(place AS INTEGER) AS place, obs_id, rank_x, rank_y, abs_d FROM o WHERE place <= 10
"""

_INFLUENCE = """
p AS (SELECT obs_id, study_id, x, y FROM paired_obs QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY obs_id) = 1),
c AS (SELECT * FROM p WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
s AS (
    SELECT a.obs_id, a.study_id, CASE WHEN a.x < b.x THEN -1 WHEN a.x > b.x THEN 1 ELSE 0 END AS sx,
           CASE WHEN a.y < b.y THEN -1 WHEN a.y > b.y THEN 1 ELSE 0 END AS sy
    FROM c a JOIN c b ON a.study_id = b.study_id AND a.obs_id <> b.obs_id
),
i AS (
    SELECT c.obs_id, c.study_id, count(*) FILTER (WHERE sx * sy = 1) AS c, count(*) FILTER (WHERE sx * sy = -1) AS d,
           count(*) FILTER (WHERE sx = 0 AND sy <> 0) AS tx, count(*) FILTER (WHERE sy = 0 AND sx <> 0) AS ty
    FROM c LEFT JOIN s USING (obs_id) GROUP BY ALL
),
g AS (SELECT study_id, count(*) AS n, sum(c) / 2 AS c, sum(d) / 2 AS d, sum(tx) / 2 AS tx, sum(ty) / 2 AS ty FROM i GROUP BY study_id),
t AS (
    SELECT i.obs_id, i.study_id, i.c, i.d, g.n, g.c + g.d + g.tx AS ax, g.c + g.d + g.ty AS ay, g.c - g.d AS diff,
           ax - i.c - i.d - i.tx AS bx, ay - i.c - i.d - i.ty AS by_,
           CASE WHEN g.n > 2 AND bx > 0 AND by_ > 0 THEN (diff - i.c + i.d) / sqrt(bx * by_) END AS without
    FROM i JOIN g USING (study_id)
)"""

KENDALL_INFLUENCE_BY_OBSERVATION_SQL = f"""
WITH {_INFLUENCE}
SELECT obs_id, p.study_id, c AS concordant, d AS discordant, without AS tau_b_without FROM p LEFT JOIN t USING (obs_id)
"""

KENDALL_STANDARD_ERROR_BY_STUDY_SQL = f"""
WITH {_INFLUENCE},
e AS (
    SELECT study_id, any_value(n) AS n, any_value(CASE WHEN ax > 0 AND ay > 0 THEN diff / sqrt(ax * ay) END) AS tau_b,
           CASE WHEN count(without) = count(*) THEN sqrt((count(*) - 1) * var_pop(without)) END AS standard_error
    FROM t GROUP BY study_id
)
SELECT study_id, coalesce(n, 0) AS n, tau_b, standard_error FROM (SELECT DISTINCT study_id FROM p) LEFT JOIN e USING (study_id)
"""

SUBJECT_AGREEMENT_BY_STUDY_SQL = """
WITH r AS (
    SELECT study_id, subject_id, lower(trim(metric)) AS metric, value
    FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1
),
p AS (SELECT study_id, subject_id, x FROM paired_obs QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY obs_id) = 1),
a AS (
    SELECT study_id, subject_id, median(value) + 0.0 AS a
    FROM r JOIN studies s USING (study_id) WHERE metric = lower(trim(x_metric)) AND isfinite(value) GROUP BY ALL
),
b AS (SELECT study_id, subject_id, median(x) + 0.0 AS b FROM p WHERE isfinite(x) GROUP BY ALL),
k AS (
    SELECT study_id, b - a AS d,
           rank() OVER (PARTITION BY study_id ORDER BY a) + (count(*) OVER (PARTITION BY study_id, a) - 1) / 2.0 AS ra,
           rank() OVER (PARTITION BY study_id ORDER BY b) + (count(*) OVER (PARTITION BY study_id, b) - 1) / 2.0 AS rb
    FROM a JOIN b USING (study_id, subject_id)
),
g AS (
    SELECT study_id, count(*) AS n, median(d) AS median_difference,
           CASE WHEN var_pop(ra) > 0 AND var_pop(rb) > 0 THEN covar_pop(ra, rb) / sqrt(var_pop(ra) * var_pop(rb)) END AS rho
    FROM k GROUP BY study_id
)
SELECT study_id, x_metric, coalesce(n, 0) AS n, median_difference, rho FROM studies LEFT JOIN g USING (study_id)
"""

STUDY_CORRELATION_REPORT_SQL = f"""
WITH s AS ({spearman_sql('study_id')}),
t AS ({pair_counts_sql('study_id')}),
mp AS (
    WITH {UNIQUE_PAIRS_SQL}
    SELECT study_id, median(cx) AS median_x, median(cy) AS median_y FROM p WHERE ok GROUP BY study_id
)
SELECT st.study_id, st.code, st.x_metric, st.y_metric, coalesce(s.n, 0) AS n, mp.median_x, mp.median_y,
       s.rho, s.rho_tie_corrected, t.tau_a, t.tau_b
FROM studies st LEFT JOIN s USING (study_id) LEFT JOIN t USING (study_id) LEFT JOIN mp USING (study_id)
"""

SPEARMAN_BY_METRIC_PAIR_SQL = f"""
WITH sp AS (
    {spearman_sql('x_metric, y_metric').replace(
        "FROM paired_obs QUALIFY",
        "FROM paired_obs JOIN (SELECT study_id, x_metric, y_metric FROM studies) USING (study_id) QUALIFY",
    ).replace("observed_at,\n", "observed_at, x_metric, y_metric,\n", 1).replace("SELECT DISTINCT x_metric, y_metric FROM p", "SELECT DISTINCT x_metric, y_metric FROM studies")}
),
ns AS (SELECT x_metric, y_metric, count(*) AS studies FROM studies GROUP BY ALL)
SELECT x_metric, y_metric, studies, n, rho, rho_tie_corrected FROM ns JOIN sp USING (x_metric, y_metric)
"""

KENDALL_BY_METRIC_PAIR_SQL = (
    "SELECT x_metric, y_metric, n, concordant, discordant, tied_x, tied_y, tied_xy, tau_b FROM ("
    + pair_counts_sql("x_metric, y_metric")
    .replace(
        "FROM paired_obs QUALIFY",
        "FROM paired_obs JOIN (SELECT study_id, x_metric, y_metric FROM studies) USING (study_id) QUALIFY",
    )
    .replace("observed_at,\n", "observed_at, x_metric, y_metric,\n", 1)
    .replace(
        "g AS (SELECT x_metric, y_metric, count(*) FILTER (WHERE ok) AS n FROM p GROUP BY x_metric, y_metric)",
        "g AS (SELECT s.x_metric, s.y_metric, count(p.obs_id) FILTER (WHERE p.ok) AS n"
        " FROM (SELECT DISTINCT x_metric, y_metric FROM studies) s LEFT JOIN p USING (x_metric, y_metric)"
        " GROUP BY s.x_metric, s.y_metric)",
    )
    + ")"
)
