"""Jobs against their reference SQL on the smallest tables, run through DuckDB."""

import math
import os

import duckdb
import pandas as pd
import pytest

from rankstats.plans import files, measures, noise, pairs, releases, timelines, trends

TABLES = ["studies", "noise_plans", "rank_requests", "readings", "paired_obs", "number_lines", "pair_lines"]

CASES = [
    (measures.median_by_study_metric, measures.MEDIAN_BY_STUDY_METRIC_SQL),
    (measures.median_by_metric, measures.MEDIAN_BY_METRIC_SQL),
    (measures.subject_median_by_study_metric, measures.SUBJECT_MEDIAN_BY_STUDY_METRIC_SQL),
    (measures.median_by_study_metric_as_of, measures.MEDIAN_BY_STUDY_METRIC_AS_OF_SQL),
    (measures.quartiles_by_study_metric, measures.QUARTILES_BY_STUDY_METRIC_SQL),
    (measures.deciles_by_study_metric, measures.DECILES_BY_STUDY_METRIC_SQL),
    (measures.median_absolute_deviation_by_study_metric, measures.MEDIAN_ABSOLUTE_DEVIATION_BY_STUDY_METRIC_SQL),
    (measures.sorted_position_readings, measures.SORTED_POSITION_READINGS_SQL),
    (measures.sorted_position_by_metric, measures.SORTED_POSITION_BY_METRIC_SQL),
    (measures.order_statistics_requests, measures.ORDER_STATISTICS_REQUESTS_SQL),
    (measures.average_rank_readings, measures.AVERAGE_RANK_READINGS_SQL),
    (measures.percentile_rank_readings, measures.PERCENTILE_RANK_READINGS_SQL),
    (pairs.median_pair_columns_by_study, pairs.MEDIAN_PAIR_COLUMNS_BY_STUDY_SQL),
    (pairs.spearman_by_study, pairs.SPEARMAN_BY_STUDY_SQL),
    (pairs.spearman_tie_corrected_by_study, pairs.SPEARMAN_TIE_CORRECTED_BY_STUDY_SQL),
    (pairs.concordance_counts_by_study, pairs.CONCORDANCE_COUNTS_BY_STUDY_SQL),
    (pairs.kendall_tau_b_by_study, pairs.KENDALL_TAU_B_BY_STUDY_SQL),
    (pairs.kendall_ordered_pairs_by_study, pairs.KENDALL_ORDERED_PAIRS_BY_STUDY_SQL),
    (pairs.spearman_by_metric_pair, pairs.SPEARMAN_BY_METRIC_PAIR_SQL),
    (pairs.kendall_by_metric_pair, pairs.KENDALL_BY_METRIC_PAIR_SQL),
    (pairs.spearman_by_study_month, pairs.SPEARMAN_BY_STUDY_MONTH_SQL),
    (pairs.kendall_tau_b_by_metric_pair_month, pairs.KENDALL_TAU_B_BY_METRIC_PAIR_MONTH_SQL),
    (trends.study_difference_by_metric, trends.STUDY_DIFFERENCE_BY_METRIC_SQL),
    (trends.device_bias_by_metric, trends.DEVICE_BIAS_BY_METRIC_SQL),
    (trends.trend_slope_by_study_metric, trends.TREND_SLOPE_BY_STUDY_METRIC_SQL),
    (trends.change_point_by_study_metric, trends.CHANGE_POINT_BY_STUDY_METRIC_SQL),
    (timelines.moving_median_readings, timelines.MOVING_MEDIAN_READINGS_SQL),
    (timelines.lagged_metric_correlation_by_study, timelines.LAGGED_METRIC_CORRELATION_BY_STUDY_SQL),
    (releases.outlier_readings_quarantine, releases.OUTLIER_READINGS_QUARANTINE_SQL),
    (releases.study_pairs_text_export, releases.STUDY_PAIRS_TEXT_EXPORT_SQL),
    (releases.median_results_upsert_rerun, measures.MEDIAN_BY_STUDY_METRIC_SQL),
    (pairs.rank_differences_pairs, pairs.RANK_DIFFERENCES_PAIRS_SQL),
    (pairs.top_rank_disagreements, pairs.TOP_RANK_DISAGREEMENTS_SQL),
    (pairs.kendall_influence_by_observation, pairs.KENDALL_INFLUENCE_BY_OBSERVATION_SQL),
    (pairs.kendall_standard_error_by_study, pairs.KENDALL_STANDARD_ERROR_BY_STUDY_SQL),
    (pairs.subject_agreement_by_study, pairs.SUBJECT_AGREEMENT_BY_STUDY_SQL),
    (pairs.study_correlation_report, pairs.STUDY_CORRELATION_REPORT_SQL),
    (files.number_line_rejects, files.NUMBER_LINE_REJECTS_SQL),
    (files.pair_line_rejects, files.PAIR_LINE_REJECTS_SQL),
    (files.number_file_validation, files.NUMBER_FILE_VALIDATION_SQL),
    (files.pair_file_validation, files.PAIR_FILE_VALIDATION_SQL),
    (files.number_file_median, files.NUMBER_FILE_MEDIAN_SQL),
    (files.pair_file_spearman, files.PAIR_FILE_SPEARMAN_SQL),
    (files.pair_file_kendall, files.PAIR_FILE_KENDALL_SQL),
    (noise.noise_readings, noise.NOISE_READINGS_SQL),
    (noise.noise_audit_readings, noise.NOISE_AUDIT_READINGS_SQL),
    (noise.noise_readings_by_plan, noise.NOISE_READINGS_BY_PLAN_SQL),
    (noise.noise_change_summary_by_plan, noise.NOISE_CHANGE_SUMMARY_BY_PLAN_SQL),
    (noise.median_after_noise_by_study_metric, noise.MEDIAN_AFTER_NOISE_BY_STUDY_METRIC_SQL),
    (noise.rank_shift_after_noise, noise.RANK_SHIFT_AFTER_NOISE_SQL),
]


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _canon(df: pd.DataFrame):
    rows = []
    for rec in df.itertuples(index=False):
        out = []
        for v in rec:
            if v is None or (isinstance(v, float) and math.isnan(v)):
                out.append(None)
            elif isinstance(v, float):
                out.append(round(v, 7) if math.isfinite(v) else v)
            elif hasattr(v, "isoformat"):
                out.append(str(v)[:10])
            else:
                out.append(v)
        rows.append(tuple(out))
    return sorted(rows, key=repr)


def _same(got: pd.DataFrame, want: pd.DataFrame):
    assert list(got.columns) == list(want.columns)
    a, b = _canon(got), _canon(want)
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y or (pd.isna(x) and pd.isna(y)), (ra, rb)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, job, sql):
    for sf in ["sf0.001"]:
        data_dir = f"{data_root}/{sf}"
        got = job(spark, data_dir).toPandas()
        want = _duck(data_dir).execute(sql).df()
        _same(got, want)


def test_odd_tables(spark, data_root):
    """The copy with nulls, repeated rows and repeated keys gives the same answers."""
    data_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("no odd tables next to the scale folders")
    for job, sql in [
        (measures.median_by_study_metric, measures.MEDIAN_BY_STUDY_METRIC_SQL),
        (pairs.concordance_counts_by_study, pairs.CONCORDANCE_COUNTS_BY_STUDY_SQL),
        (pairs.spearman_by_study, pairs.SPEARMAN_BY_STUDY_SQL),
        (measures.sorted_position_readings, measures.SORTED_POSITION_READINGS_SQL),
        (trends.trend_slope_by_study_metric, trends.TREND_SLOPE_BY_STUDY_METRIC_SQL),
        (trends.change_point_by_study_metric, trends.CHANGE_POINT_BY_STUDY_METRIC_SQL),
        (releases.outlier_readings_quarantine, releases.OUTLIER_READINGS_QUARANTINE_SQL),
        (releases.study_pairs_text_export, releases.STUDY_PAIRS_TEXT_EXPORT_SQL),
        (timelines.moving_median_readings, timelines.MOVING_MEDIAN_READINGS_SQL),
        (timelines.lagged_metric_correlation_by_study, timelines.LAGGED_METRIC_CORRELATION_BY_STUDY_SQL),
    ]:
        _same(job(spark, data_dir).toPandas(), _duck(data_dir).execute(sql).df())


def test_release_rerun_gives_same_rows(spark, small_data):
    first = releases.noisy_readings_release(spark, small_data, table="release_rerun").toPandas()
    second = releases.noisy_readings_release(spark, small_data, table="release_rerun").toPandas()
    key = ["reading_id"]
    first = first.sort_values(key).reset_index(drop=True)
    second = second.sort_values(key).reset_index(drop=True)
    assert first["reading_id"].is_unique
    pd.testing.assert_frame_equal(first, second)


def test_median_upsert_equals_full_recompute(spark, small_data):
    got = releases.median_results_upsert(spark, small_data, table="medians_of_two_loads").toPandas()
    want = measures.median_by_study_metric(spark, small_data).toPandas()
    _same(got[want.columns.tolist()], want)


def test_median_upsert_rerun_leaves_same_table(spark, small_data):
    """Applying the second load again (as after a stop) leaves the stored table unchanged."""
    from pyspark.sql import functions as F

    from rankstats.plans.common import utc_instant

    store = releases.MedianStore(spark, "medians_rerun")
    readings = releases.read_table(spark, small_data, "readings")
    cutoff = utc_instant("2026-01-01 00:00:00")
    store.load(readings.filter(F.col("loaded_at") < cutoff), "first", [])
    once = store.load(readings.filter(F.col("loaded_at") >= cutoff), "second", ["first"]).toPandas()
    twice = store.load(readings.filter(F.col("loaded_at") >= cutoff), "second", ["first"]).toPandas()
    _same(once, twice)
    _same(twice, measures.median_by_study_metric(spark, small_data).toPandas()[once.columns.tolist()])


def test_every_reading_is_kept_or_quarantined_once(spark, small_data):
    for _ in range(2):  # a rerun replaces both tables
        releases.outlier_readings_quarantine(spark, small_data, table="screened")
        kept, aside = (spark.table(f"screened_{part}").select("reading_id") for part in ("kept", "quarantine"))
        ids = releases.read_table(spark, small_data, "readings").select("reading_id").distinct()
        both = kept.union(aside)
        assert aside.count() > 0 and both.count() == ids.count() == both.distinct().count()
        assert both.join(ids, "reading_id").count() == ids.count()


def test_one_studys_text_files_feed_the_correlation_job(spark, small_data):
    pairs = releases.study_pairs_text_export(spark, small_data, table="pair_texts").cache()
    study = pairs.groupBy("study_id").count().orderBy("study_id").first()
    folder = {f.rsplit("/", 1)[0] for f in spark.table("pair_texts").inputFiles() if f"study_id={study.study_id}/" in f}
    assert len(folder) == 1
    assert files.folder_correlation(spark, folder.pop()).first().n == study["count"]
