"""Physical plans stay on the JVM, never enumerate pairs and prune their scans."""

import pytest

from rankstats.plans import files, measures, noise, pairs, trends

JOBS = [
    measures.median_by_study_metric,
    measures.sorted_position_readings,
    measures.average_rank_readings,
    pairs.spearman_by_study,
    pairs.concordance_counts_by_study,
    pairs.top_rank_disagreements,
    files.pair_file_kendall,
    noise.noise_readings,
    trends.trend_kendall_by_study_metric,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_pair_enumeration(spark, small_data, job):
    plan = _plan(job(spark, small_data))
    for banned in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert banned not in plan, banned


def test_scan_reads_only_needed_columns(spark, small_data):
    plan = _plan(measures.median_by_study_metric(spark, small_data))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        assert "device" not in line and "subject_id" not in line


def test_top_k_is_limited_before_the_shuffle(spark, small_data):
    plan = _plan(pairs.top_rank_disagreements(spark, small_data))
    assert "WindowGroupLimit" in plan
