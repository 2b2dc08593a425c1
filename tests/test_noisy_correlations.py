"""How many times the correlations of noised values read their input."""

from rankstats.plans import noise


def joins(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")


def test_rank_stability_joins_only_its_two_results(spark, small_data):
    assert joins(noise.rank_stability_after_noise(spark, small_data)) == 0


def test_correlation_after_noise_joins_only_its_results(spark, small_data):
    assert joins(noise.correlation_after_noise_by_study(spark, small_data)) == 0
