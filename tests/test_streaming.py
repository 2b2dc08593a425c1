"""Streams over inputs split into several files, compared with the batch jobs."""

import os

import pandas as pd
import pytest

from rankstats import streaming
from rankstats.plans import files, measures, pairs
from rankstats.plans.common import unique_readings
from rankstats.sources.tables import read_table


ARRIVAL = {"readings": "loaded_at", "paired_obs": "obs_id", "number_lines": "line_id", "pair_lines": "line_id"}


def _split_copy(spark, src_dir, dst_dir, name, parts):
    """Write a table as ``parts`` files, one after another in arrival order, so a stream
    sees several batches that arrive as the rows did."""
    df = read_table(spark, src_dir, name)
    order = ARRIVAL[name]
    if name == "readings":
        timed = df.withColumn("_t", df[order].cast("double"))
        cuts = timed.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
        key, source = "_t", timed
    else:
        key, source = order, df
        cuts = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    bounds = [None] + cuts + [None]
    path = os.path.join(dst_dir, f"{name}.parquet")
    for lo, hi in zip(bounds, bounds[1:]):
        part = source
        if lo is not None:
            part = part.filter(part[key] > lo)
        if hi is not None:
            part = part.filter(part[key] <= hi)
        part.select(*df.columns).coalesce(1).write.mode("append").parquet(path)


def _sorted(df: pd.DataFrame, key):
    return df.sort_values(key).reset_index(drop=True)


@pytest.fixture(scope="module")
def split_data(spark, tmp_path_factory):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    dst = str(tmp_path_factory.mktemp("split"))
    for name in ["readings", "paired_obs", "number_lines", "pair_lines"]:
        _split_copy(spark, src, dst, name, 4)
    return dst


def test_number_lines_stream_equals_batch_and_survives_rerun(spark, split_data, scratch_dir):
    out = f"{scratch_dir}/numbers"
    first = streaming.stream_read_number_lines(spark, split_data, out_dir=out, max_files_per_trigger=1).toPandas()
    again = streaming.stream_read_number_lines(spark, split_data, out_dir=out, max_files_per_trigger=1).toPandas()
    want = files.read_number_lines(spark, split_data).toPandas()
    key = ["line_id"]
    pd.testing.assert_frame_equal(_sorted(first, key), _sorted(want, key), check_dtype=False)
    pd.testing.assert_frame_equal(_sorted(again, key), _sorted(want, key), check_dtype=False)


def test_pair_lines_stream(spark, split_data, scratch_dir):
    got = streaming.stream_read_pair_lines(spark, split_data, out_dir=scratch_dir, max_files_per_trigger=2).toPandas()
    want = files.read_pair_lines(spark, split_data).toPandas()
    pd.testing.assert_frame_equal(_sorted(got, ["line_id"]), _sorted(want, ["line_id"]), check_dtype=False)
    counts = streaming.stream_pair_file_validation_counts(spark, split_data, out_dir=f"{scratch_dir}/v", max_files_per_trigger=1)
    batch = files.pair_file_validation(spark, split_data).drop("strict_ok")
    pd.testing.assert_frame_equal(
        _sorted(counts.toPandas(), ["file_name"]), _sorted(batch.toPandas(), ["file_name"]), check_dtype=False
    )


def test_readings_streams(spark, split_data, scratch_dir):
    dedup = streaming.stream_readings_deduplicated(spark, split_data, out_dir=f"{scratch_dir}/d", max_files_per_trigger=1)
    want = unique_readings(spark, split_data)
    assert dedup.count() == want.count() == dedup.select("reading_id").distinct().count()
    med = streaming.stream_median_by_study_metric(spark, split_data, out_dir=f"{scratch_dir}/m", max_files_per_trigger=1)
    batch = measures.median_by_study_metric(spark, split_data)
    key = ["study_id", "metric"]
    pd.testing.assert_frame_equal(
        _sorted(med.toPandas(), key), _sorted(batch.toPandas(), key), check_dtype=False, rtol=1e-9
    )


def test_pair_statistic_streams(spark, split_data, scratch_dir):
    rho = streaming.stream_spearman_by_study(spark, split_data, out_dir=f"{scratch_dir}/s", max_files_per_trigger=1)
    want = pairs.spearman_by_study(spark, split_data)
    key = ["study_id"]
    pd.testing.assert_frame_equal(_sorted(rho.toPandas(), key), _sorted(want.toPandas(), key), check_dtype=False)
    cc = streaming.stream_concordance_counts_by_study(spark, split_data, out_dir=f"{scratch_dir}/c", max_files_per_trigger=1)
    want = pairs.concordance_counts_by_study(spark, split_data)
    pd.testing.assert_frame_equal(_sorted(cc.toPandas(), key), _sorted(want.toPandas(), key), check_dtype=False)


def test_stream_resumes_with_new_files(spark, small_data, scratch_dir):
    """A stopped stream picks up only the files that arrived since, counting each once."""
    src = read_table(spark, small_data, "number_lines")
    landing = f"{scratch_dir}/landing"
    names = sorted(r["file_name"] for r in src.select("file_name").distinct().collect())
    early = names[: len(names) // 2]
    first, second = src.filter(src.file_name.isin(early)), src.filter(~src.file_name.isin(early))
    first.write.parquet(f"{landing}/number_lines.parquet")
    out = f"{scratch_dir}/resume"
    streaming.stream_read_number_lines(spark, landing, out_dir=out)
    second.write.mode("append").parquet(f"{landing}/number_lines.parquet")
    got = streaming.stream_read_number_lines(spark, landing, out_dir=out).toPandas()
    batch = files.read_number_lines(spark, small_data).toPandas()
    pd.testing.assert_frame_equal(_sorted(got, ["line_id"]), _sorted(batch, ["line_id"]), check_dtype=False)


def test_daily_median_closes_days_after_lateness(spark, small_data, scratch_dir):
    from pyspark.sql import functions as F

    got = streaming.stream_daily_median_with_watermark(spark, small_data, out_dir=scratch_dir, lateness="2 days")
    got = got.toPandas()
    assert len(got) > 0
    batch = measures.median_by_study_metric_day(spark, small_data).toPandas()
    merged = got.merge(batch, on=["study_id", "metric", "day"], suffixes=("", "_batch"))
    # One batch holds every row, so no row is late and each closed day is complete.
    assert len(merged) == len(got)
    assert (merged["n"] == merged["n_batch"]).all()
    same = (merged["median"] == merged["median_batch"]) | (merged["median"].isna() & merged["median_batch"].isna())
    assert same.all()
    # Only days that ended before the watermark (latest taken_at minus lateness) are closed.
    latest = read_table(spark, small_data, "readings").agg(F.max("taken_at")).first()[0]
    cutoff = (pd.Timestamp(latest) - pd.Timedelta(days=2)).date()
    assert (pd.to_datetime(got["day"]).dt.date < cutoff).all()


def test_readings_in_any_order_pass_once(spark, small_data, scratch_dir):
    readings = read_table(spark, small_data, "readings")
    readings.repartition(4, "value").write.parquet(f"{scratch_dir}/readings.parquet")
    got = streaming.stream_readings_deduplicated(spark, scratch_dir, out_dir=f"{scratch_dir}/out", max_files_per_trigger=1)
    assert got.count() == got.select("reading_id").distinct().count() == readings.select("reading_id").distinct().count()


def test_daily_median_counts_late_rows_of_open_days(spark, scratch_dir):
    from datetime import datetime

    from rankstats.sources.tables import SCHEMAS

    def arrive(*rows):
        full = [(i, 1, 1, "m", v, datetime(2025, 1, d, h), datetime(2025, 2, 1), "a") for i, v, d, h in rows]
        table = spark.createDataFrame(full, SCHEMAS["readings"])
        table.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/readings.parquet")

    arrive((1, 1.0, 3, 20), (2, 5.0, 5, 12))  # the watermark is now noon on the 3rd
    arrive((3, 3.0, 3, 6), (3, 3.0, 3, 6))  # late, but the 3rd is still open
    arrive((5, 7.0, 20, 0), (4, 9.0, 2, 6))  # a batch has closed the 2nd since
    got = streaming.stream_daily_median_with_watermark(spark, scratch_dir, out_dir=f"{scratch_dir}/o", max_files_per_trigger=1)
    assert sorted((r.day.day, r.n, r.median) for r in got.collect()) == [(3, 2, 2.0), (5, 1, 5.0)]
