"""Jobs that write tables: deduplicated bases, noised releases and a median store.

Each job replaces a table of the session's catalog as a whole, so a rerun after a stop gives
the same complete table, without duplicates or gaps. Names default to one per input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.functions.values import clean_metric, is_finite, is_usable
from rankstats.operators.prefix import join_on
from rankstats.operators.quantiles import median, median_absolute_deviation
from rankstats.plans.common import unique_pairs, unique_readings, unique_rows, utc_instant
from rankstats.plans.noise import SEED, P, M, noisy_pairs
from rankstats.operators.noise import add_noise
from rankstats.sources.lines import parse_pairs
from rankstats.sources.outputs import own_name, replace_table
from rankstats.sources.tables import read_table

GROUP = ["study_id", "metric"]


def readings_deduplicated(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write each reading once (re-delivered copies dropped), every column as given."""
    rows = unique_readings(spark, data_dir)
    return replace_table(rows, table or own_name("readings_deduplicated", data_dir))


def paired_obs_deduplicated(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write each paired observation once."""
    rows = unique_pairs(spark, data_dir, columns="all")
    return replace_table(rows, table or own_name("paired_obs_deduplicated", data_dir))


def noisy_readings_release(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    seed: int = SEED,
    p: float = P,
    m: float = M,
) -> DataFrame:
    """Write a keyed-noise copy of the unique readings, partitioned by study.

    The original value is not released. Rows are clustered by study before the write so
    each task writes few study folders.
    """
    columns = ["reading_id", "study_id", "subject_id", "metric", "value", "taken_at"]
    rows = add_noise(unique_readings(spark, data_dir, columns), "value", p, m, seed=seed, key="reading_id")
    release = rows.select(
        "reading_id", "study_id", "subject_id", clean_metric("metric").alias("metric"), F.col("noisy").alias("value"), "taken_at"
    ).repartition("study_id", "subject_id")
    return replace_table(release, table or own_name("noisy_readings_release", data_dir), ["study_id"])


def noisy_pairs_release(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    seed: int = SEED,
    p: float = P,
    m: float = M,
) -> DataFrame:
    """Write a copy of the observations with x and y each noised independently."""
    rows = noisy_pairs(spark, data_dir, seed, p, m).select(
        "obs_id", "study_id", "subject_id", F.col("noisy_x").alias("x"), F.col("noisy_y").alias("y"), "observed_at"
    )
    return replace_table(rows, table or own_name("noisy_pairs_release", data_dir))


# A reading is an outlier if its score is larger. The factors make scores of normally spread
# values comparable with standard deviations, whichever measure of spread is used.
OUTLIER_SCORE = 3.5
PER_MEDIAN_DEVIATION = 0.6745
PER_MEAN_DEVIATION = 1 / 1.2533


def scored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique readings as given, with ``name`` (clean metric), ``median``, ``mad``, ``score`` and ``outlier``.

    ``score`` is the distance from the group's median in units of its spread: the median
    deviation or, where that is 0, the mean deviation. A group without two different finite
    values has no scores.
    """
    by = ["study_id", "name"]
    rows = unique_readings(spark, data_dir).withColumn("name", clean_metric("metric"))
    sizes = read_table(spark, data_dir, "readings").withColumn("name", clean_metric("metric"))
    spread = median_absolute_deviation(rows, "value", by, sizes=sizes).drop("n")
    distance = F.col("value") - F.col("median")
    mean = join_on(rows.filter(is_finite("value")), spread, by).groupBy(*by).agg(F.avg(F.abs(distance)).alias("mean_deviation"))
    measured = join_on(join_on(rows, spread, by, "left"), mean, by, "left")
    score = F.when(F.col("mad") > 0, PER_MEDIAN_DEVIATION * distance / F.col("mad")).when(
        F.col("mean_deviation") > 0, PER_MEAN_DEVIATION * distance / F.col("mean_deviation")
    )
    measured = measured.withColumn("score", F.when(is_usable("value"), score)).drop("mean_deviation")
    return measured.withColumn("outlier", F.coalesce(F.abs("score") > OUTLIER_SCORE, F.lit(False)))


def outlier_readings_quarantine(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Set aside readings far from their study's median for the metric; returns those.

    One write sends every reading to the outliers or to the others, so none can be in both or
    in neither, also after a stop. ``<table>_quarantine`` and ``<table>_kept`` show the two.
    """
    table = table or own_name("screened_readings", data_dir)
    replace_table(scored_readings(spark, data_dir), table, ["outlier"])
    given = ", ".join(read_table(spark, data_dir, "readings").columns)
    spark.sql(f"CREATE OR REPLACE VIEW {table}_kept AS SELECT {given} FROM {table} WHERE NOT outlier")
    spark.sql(
        f"CREATE OR REPLACE VIEW {table}_quarantine AS "
        f"SELECT reading_id, study_id, name AS metric, value, median, mad, score FROM {table} WHERE outlier"
    )
    return spark.table(f"{table}_quarantine")


def study_pairs_text_export(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write each study's complete observations as lines ``x<TAB>y``, and return them as read back.

    Files have no header and lie in one folder per study (``study_id=...``), so a correlation
    job can take a single study's. ``spark.table(table).inputFiles()`` lists them. Doubles are
    written with as many digits as it takes to read the same double again.
    """
    pairs = unique_pairs(spark, data_dir).filter(is_usable("x") & is_usable("y"))
    lines = pairs.select(F.concat_ws("\t", F.col("x").cast("string"), F.col("y").cast("string")).alias("value"), "study_id")
    written = replace_table(lines, table or own_name("study_pairs_text", data_dir), ["study_id"], source="text")
    return parse_pairs(written).select("study_id", "x", "y")


class MedianStore:
    """A stored table of exact study-metric medians, updated load by load.

    Each load replaces its own table of readings and then recomputes medians only for the
    groups it touched, from all stored readings of those groups. Untouched rows are carried
    over unchanged. Readings are stored by study, so a touched group's history prunes to the
    files of its study.
    """

    def __init__(self, spark: SparkSession, table: str):
        self.spark = spark
        self.table = table

    def _stored(self, name: str) -> list[DataFrame]:
        return [self.spark.table(name)] if self.spark.catalog.tableExists(name) else []

    def load(self, rows: DataFrame, load: str, others: list[str]) -> DataFrame:
        """Store ``rows`` as load ``load`` and merge its groups into the median table.

        ``others`` names the other loads that may be stored already; those that are not are
        skipped. Rerunning any load leaves the same readings and medians.
        """
        clean = rows.select("reading_id", "study_id", clean_metric("metric").alias("metric"), "value")
        history = replace_table(unique_rows(clean, "reading_id", clean.columns), f"{self.table}_{load}", ["study_id"])
        for other in others:
            for stored in self._stored(f"{self.table}_{other}"):
                history = history.unionByName(stored)
        touched = clean.select(*GROUP).distinct()
        affected = history.join(touched, GROUP, "left_semi")
        merged = median(unique_rows(affected, "reading_id", affected.columns), "value", GROUP)
        for previous in self._stored(self.table):
            merged = merged.unionByName(previous.join(touched, GROUP, "left_anti"))
        return replace_table(merged.select(*GROUP, "n", "median"), self.table)


def median_results_upsert(
    spark: SparkSession, data_dir: str, table: str | None = None, cutoff: str = "2026-01-01 00:00:00"
) -> DataFrame:
    """Build the median table from readings loaded before ``cutoff``, then merge the rest."""
    store = MedianStore(spark, table or own_name("study_medians", data_dir))
    readings = read_table(spark, data_dir, "readings")
    first = readings.filter(F.col("loaded_at") < utc_instant(cutoff))
    second = readings.filter(F.col("loaded_at") >= utc_instant(cutoff))
    store.load(first, "first", ["second"])
    return store.load(second, "second", ["first"])


def median_results_upsert_rerun(
    spark: SparkSession, data_dir: str, table: str | None = None, cutoff: str = "2026-01-01 00:00:00"
) -> DataFrame:
    """The median table after its second load is merged once more, which changes nothing."""
    table = table or own_name("study_medians_rerun", data_dir)
    median_results_upsert(spark, data_dir, table, cutoff)
    second = read_table(spark, data_dir, "readings").filter(F.col("loaded_at") >= utc_instant(cutoff))
    return MedianStore(spark, table).load(second, "second", ["first"])


# Reference SQL (DuckDB dialect) stating what the written tables hold; tests compare with it.
READINGS_DEDUPLICATED_SQL = """
SELECT reading_id, study_id, subject_id, metric, value, taken_at, loaded_at, device
FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1
"""

PAIRED_OBS_DEDUPLICATED_SQL = """
SELECT obs_id, study_id, subject_id, x, y, observed_at
FROM paired_obs QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY obs_id) = 1
"""


STUDY_PAIRS_TEXT_EXPORT_SQL = """
WITH p AS (SELECT * FROM paired_obs QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY obs_id) = 1)
SELECT study_id, x, y FROM p WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
"""

OUTLIER_READINGS_QUARANTINE_SQL = """
WITH r AS (
    SELECT reading_id, study_id, lower(trim(metric)) AS metric, value
    FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1
),
m AS (SELECT study_id, metric, median(value) AS median FROM r WHERE isfinite(value) GROUP BY ALL),
d AS (
    SELECT study_id, metric, any_value(median) AS median, median(abs(value - median)) AS mad, avg(abs(value - median)) AS a
    FROM r JOIN m USING (study_id, metric) WHERE isfinite(value) GROUP BY ALL
),
s AS (
    SELECT reading_id, study_id, metric, value, median, mad,
           CASE WHEN mad > 0 THEN 0.6745 * (value - median) / mad WHEN a > 0 THEN (value - median) / (1.2533 * a) END AS score
    FROM r JOIN d USING (study_id, metric) WHERE NOT isnan(value)
)
SELECT * FROM s WHERE abs(score) > 3.5
"""


def _release_sql():
    from rankstats.plans.noise import noisy_sql

    readings = f"""
SELECT reading_id, study_id, subject_id, lower(trim(metric)) AS metric,
       {noisy_sql('value', 'reading_id')} AS value, taken_at
FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY reading_id) = 1
"""
    pairs = f"""
SELECT obs_id, study_id, subject_id,
       {noisy_sql('x', "CAST(obs_id AS VARCHAR) || ':x'")} AS x,
       {noisy_sql('y', "CAST(obs_id AS VARCHAR) || ':y'")} AS y, observed_at
FROM paired_obs QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY obs_id) = 1
"""
    return readings, pairs


NOISY_READINGS_RELEASE_SQL, NOISY_PAIRS_RELEASE_SQL = _release_sql()
