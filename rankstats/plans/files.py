"""Jobs over raw number and pair files: parse, quarantine, validate and summarise.

Lines arrive as rows (file_name, line_no, text). Jobs take the location of the line table
as an option (default: the table of ``data_dir``) and never need a whole file in one task:
per-file statistics are ordinary grouped operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.operators.correlation import concordance_counts, spearman, tau_columns, PAIR_COUNTS
from rankstats.operators.prefix import join_on, plan_split
from rankstats.operators.noise import noise_audit
from fractions import Fraction

from rankstats.operators.quantiles import median, quantile_table
from rankstats.functions.draws import check_noise_params
from rankstats.sources import lines as L
from rankstats.sources.outputs import own_name, replace_table
from rankstats.sources.tables import SCHEMAS, read_table

FILE = ["file_name"]


def number_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Raw number lines, read with the declared line schema."""
    if path:
        return spark.read.schema(SCHEMAS["number_lines"]).parquet(path)
    return read_table(spark, data_dir, "number_lines")


def pair_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Raw pair lines, read with the declared line schema."""
    if path:
        return spark.read.schema(SCHEMAS["pair_lines"]).parquet(path)
    return read_table(spark, data_dir, "pair_lines")


def read_number_lines(spark: SparkSession, data_dir: str, path: str | None = None, table: str | None = None) -> DataFrame:
    """Parse number lines into ``table``, and the others into ``<table>_quarantine``; return the numbers."""
    table = table or own_name("parsed_numbers", data_dir)
    raw = number_lines(spark, data_dir, path)
    replace_table(L.number_line_rejects(raw), f"{table}_quarantine")
    return replace_table(L.parse_number_lines(raw), table)


def number_line_rejects(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Number lines that are not numbers, with their text and the reason."""
    return L.number_line_rejects(number_lines(spark, data_dir, path))


def read_pair_lines(spark: SparkSession, data_dir: str, path: str | None = None, table: str | None = None) -> DataFrame:
    """Parse pair lines into ``table``; unparsable ones go to ``<table>_quarantine``, misshapen ones nowhere."""
    table = table or own_name("parsed_pairs", data_dir)
    raw = pair_lines(spark, data_dir, path)
    bad = L.pair_line_rejects(raw).filter(F.col("reason") == "number")
    replace_table(bad, f"{table}_quarantine")
    return replace_table(L.parse_pair_lines(raw), table)


def pair_line_rejects(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Pair lines giving no pair, with reason 'shape' or 'number'."""
    return L.pair_line_rejects(pair_lines(spark, data_dir, path))


def number_file_validation(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Per number file: line counts by kind and whether a strict reader accepts it."""
    out = L.number_file_validation(number_lines(spark, data_dir, path))
    return out.select("file_name", "lines", "numbers", "blank", "invalid", "strict_ok")


def pair_file_validation(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Per pair file: kept, misshapen and unparsable line counts and strict acceptance."""
    out = L.pair_file_validation(pair_lines(spark, data_dir, path))
    return out.select("file_name", "lines", "kept", "shape_dropped", "bad_number", "strict_ok")


def number_file_median(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Exact median of each number file; files without a usable number get NULL."""
    raw = number_lines(spark, data_dir, path)
    return median(L.classify_number_lines(raw), "value", FILE, sizes=raw).select("file_name", "n", "median")


def number_file_noise_audit(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    seed: int = 42,
    p: float = 0.3,
    m: float = 5.0,
    table: str | None = None,
) -> DataFrame:
    """Keyed noise on every parsed number (key line_id), written per file in line order."""
    check_noise_params(p, m)
    numbers = L.parse_number_lines(number_lines(spark, data_dir, path))
    audit = noise_audit(numbers, "value", p, m, seed=seed, key="line_id").select(
        "line_id", "file_name", "line_no", "value", "noisy", "changed"
    )
    ordered = audit.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    return replace_table(ordered, table or own_name("number_file_noise_audit", data_dir))


def pair_file_spearman(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Spearman's rho per pair file by the squared-rank-difference formula."""
    raw = pair_lines(spark, data_dir, path)
    return spearman(L.classify_pair_lines(raw), "x", "y", FILE, sizes=raw).select("file_name", "n", "rho")


def pair_file_spearman_tie_corrected(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Per pair file: Spearman's rho by the squared-difference formula next to the
    tie-corrected one (Pearson's correlation of average ranks), which integer scales need."""
    raw = pair_lines(spark, data_dir, path)
    out = spearman(L.classify_pair_lines(raw), "x", "y", FILE, sizes=raw)
    return out.select("file_name", "n", "rho", "rho_tie_corrected")


def number_file_quartiles(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Per number file: n and the interpolated quartiles of its parsed, non-NaN values."""
    raw = number_lines(spark, data_dir, path)
    qs = {"q1": Fraction(1, 4), "q2": Fraction(1, 2), "q3": Fraction(3, 4)}
    out = quantile_table(L.classify_number_lines(raw), "value", FILE, quantiles=qs, sizes=raw)
    return out.select("file_name", "n", "q1", "q2", "q3")


def pair_file_kendall(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Pair counts and Kendall's tau (a, b and the ordered-pairs variant) per pair file."""
    raw = pair_lines(spark, data_dir, path)
    counts = concordance_counts(L.classify_pair_lines(raw), "x", "y", FILE, sizes=raw)
    tau_a, tau_b, ordered = tau_columns(
        F.col("n"), F.col("concordant"), F.col("discordant"), F.col("tied_x"), F.col("tied_y")
    )
    return counts.select(
        "file_name", "n", *PAIR_COUNTS, tau_a.alias("tau_a"), tau_b.alias("tau_b"), ordered.alias("tau_ordered")
    )


def folder_median(spark: SparkSession, folder: str) -> DataFrame:
    """``n, median`` of all plain text number files in ``folder``, read as one list.

    Lines that are not numbers are left out; without any number n is 0 and the median NULL.
    """
    return median(L.read_numbers(spark, folder, on_error="drop"), "value")


def folder_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pair counts, Spearman's rho and Kendall's tau of all pair files in ``folder`` as one sample.

    One row, also without any pair; correlations that are not defined are NULL.
    """
    pairs = L.read_pairs(spark, folder, on_error="drop")
    split = plan_split(pairs, [])
    counts = concordance_counts(pairs, "x", "y", split=split)
    both = join_on(counts, spearman(pairs, "x", "y", split=split).drop("n"), [])
    tau_a, tau_b, _ = tau_columns(*(F.col(c) for c in ("n", "concordant", "discordant", "tied_x", "tied_y")))
    return both.select("n", *PAIR_COUNTS, "rho", "rho_tie_corrected", tau_a.alias("tau_a"), tau_b.alias("tau_b"))


# Reference SQL (DuckDB dialect) stating what the jobs above return; tests compare with it.
_PAD = "' ' || chr(9) || chr(13) || chr(10)"
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_SPECIAL = r"'^[+-]?(nan|inf|infinity)$'"


def _is_number_sql(t: str) -> str:
    return f"(regexp_full_match({t}, {_NUM}) OR regexp_full_match(lower({t}), {_SPECIAL}))"


def _parse_sql(t: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({t}, {_NUM}) THEN CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '^[+-]?nan$') THEN 'nan'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '^-inf(inity)?$') THEN '-inf'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '^[+]?inf(inity)?$') THEN 'inf'::DOUBLE END"
    )


NUMBER_LINES_SQL = f"""
nl AS (
    SELECT line_id, file_name, line_no, text, trim(text, {_PAD}) AS s FROM number_lines
),
cl AS (
    SELECT *, CASE WHEN s = '' THEN 'blank' WHEN NOT {_is_number_sql('s')} THEN 'not_number' END AS reason,
           {_parse_sql('s')} AS value
    FROM nl
)"""

READ_NUMBER_LINES_SQL = f"WITH {NUMBER_LINES_SQL} SELECT line_id, file_name, line_no, value FROM cl WHERE reason IS NULL"
NUMBER_LINE_REJECTS_SQL = (
    f"WITH {NUMBER_LINES_SQL} SELECT line_id, file_name, line_no, text, reason FROM cl WHERE reason IS NOT NULL"
)
NUMBER_FILE_VALIDATION_SQL = f"""
WITH {NUMBER_LINES_SQL}
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS numbers,
       count(*) FILTER (WHERE reason = 'blank') AS blank, count(*) FILTER (WHERE reason = 'not_number') AS invalid,
       count(*) FILTER (WHERE reason IS NOT NULL) = 0 AS strict_ok
FROM cl GROUP BY file_name
"""
NUMBER_FILE_MEDIAN_SQL = f"""
WITH {NUMBER_LINES_SQL}
SELECT file_name, count(*) FILTER (WHERE reason IS NULL AND NOT isnan(value)) AS n,
       median(value) FILTER (WHERE reason IS NULL AND NOT isnan(value)) AS median
FROM cl GROUP BY file_name
"""

PAIR_LINES_SQL = f"""
pl AS (
    SELECT line_id, file_name, line_no, text, string_split(trim(text, {_PAD}), chr(9)) AS f FROM pair_lines
),
pf AS (SELECT *, trim(f[1], ' ') AS a, trim(f[2], ' ') AS b, len(f) = 2 AS shape_ok FROM pl),
cp AS (
    SELECT *, CASE WHEN NOT shape_ok THEN 'shape'
                   WHEN NOT ({_is_number_sql('a')} AND {_is_number_sql('b')}) THEN 'number' END AS reason,
           {_parse_sql('a')} AS x, {_parse_sql('b')} AS y
    FROM pf
)"""

READ_PAIR_LINES_SQL = f"WITH {PAIR_LINES_SQL} SELECT line_id, file_name, line_no, x, y FROM cp WHERE reason IS NULL"
PAIR_LINE_REJECTS_SQL = (
    f"WITH {PAIR_LINES_SQL} SELECT line_id, file_name, line_no, text, reason FROM cp WHERE reason IS NOT NULL"
)
PAIR_FILE_VALIDATION_SQL = f"""
WITH {PAIR_LINES_SQL}
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS kept,
       count(*) FILTER (WHERE reason = 'shape') AS shape_dropped,
       count(*) FILTER (WHERE reason = 'number') AS bad_number,
       count(*) FILTER (WHERE reason = 'number') = 0 AS strict_ok
FROM cp GROUP BY file_name
"""

_PAIR_FILE_P = f"""{PAIR_LINES_SQL},
p AS (
    SELECT line_id AS obs_id, file_name, CASE WHEN x = 0 THEN 0.0 ELSE x END AS cx,
           CASE WHEN y = 0 THEN 0.0 ELSE y END AS cy,
           reason IS NULL AND NOT isnan(x) AND NOT isnan(y) AS ok
    FROM cp
)"""


def _file_sql(template: str) -> str:
    """Rewrite a study-level pair statistic to run per pair file."""
    from rankstats.plans.pairs import UNIQUE_PAIRS_SQL

    return template.replace(UNIQUE_PAIRS_SQL, _PAIR_FILE_P)


def _pair_file_sql():
    from rankstats.plans.pairs import pair_counts_sql, spearman_sql

    rho = f"SELECT file_name, n, rho FROM ({_file_sql(spearman_sql('file_name'))})"
    taus = (
        "SELECT file_name, n, concordant, discordant, tied_x, tied_y, tied_xy, tau_a, tau_b, tau_ordered FROM ("
        + _file_sql(pair_counts_sql("file_name"))
        + ")"
    )
    return rho, taus


PAIR_FILE_SPEARMAN_SQL, PAIR_FILE_KENDALL_SQL = _pair_file_sql()

PAIR_FILE_VALIDATION_COUNTS_SQL = f"""
WITH {PAIR_LINES_SQL}
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS kept,
       count(*) FILTER (WHERE reason = 'shape') AS shape_dropped,
       count(*) FILTER (WHERE reason = 'number') AS bad_number
FROM cp GROUP BY file_name
"""


def _audit_sql():
    from rankstats.plans.noise import noisy_sql

    return f"""
WITH {NUMBER_LINES_SQL},
a AS (SELECT line_id, file_name, line_no, value, {noisy_sql('value', 'line_id')} AS noisy FROM cl WHERE reason IS NULL)
SELECT line_id, file_name, line_no, value, noisy, noisy IS DISTINCT FROM value AS changed FROM a
"""


NUMBER_FILE_NOISE_AUDIT_SQL = _audit_sql()


def _extra_file_sql():
    from rankstats.plans.pairs import spearman_sql

    rho = f"SELECT file_name, n, rho, rho_tie_corrected FROM ({_file_sql(spearman_sql('file_name'))})"
    quartiles = f"""
WITH {NUMBER_LINES_SQL}
SELECT file_name, count(*) FILTER (WHERE reason IS NULL AND NOT isnan(value)) AS n,
       quantile_cont(CASE WHEN value = 0 THEN 0.0 ELSE value END, 0.25) FILTER (WHERE reason IS NULL AND NOT isnan(value)) AS q1,
       quantile_cont(CASE WHEN value = 0 THEN 0.0 ELSE value END, 0.5) FILTER (WHERE reason IS NULL AND NOT isnan(value)) AS q2,
       quantile_cont(CASE WHEN value = 0 THEN 0.0 ELSE value END, 0.75) FILTER (WHERE reason IS NULL AND NOT isnan(value)) AS q3
FROM cl GROUP BY file_name
"""
    return rho, quartiles


PAIR_FILE_SPEARMAN_TIE_CORRECTED_SQL, NUMBER_FILE_QUARTILES_SQL = _extra_file_sql()
