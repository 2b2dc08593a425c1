import math

import pytest
from pyspark.sql import functions as F

from rankstats.functions.draws import keyed_uniform
from rankstats.operators.noise import add_noise, noise_audit


def test_draw_is_md5_prefix(spark):
    got = spark.range(1).select((keyed_uniform(42, "gate", F.lit(1)) * F.lit(2.0**52)).cast("long")).first()[0]
    assert got == 656649201823156


def test_keyed_noise_bounds_and_reproducibility(spark):
    df = spark.range(20000).withColumn("v", (F.col("id") % 7).cast("double"))
    a = add_noise(df, "v", 0.3, 5.0, seed=42, key="id").repartition(5)
    b = add_noise(df.repartition(3), "v", 0.3, 5.0, seed=42, key="id")
    joined = a.alias("a").join(b.alias("b"), "id")
    assert joined.filter(~F.col("a.noisy").eqNullSafe(F.col("b.noisy"))).count() == 0
    stats = noise_audit(df, "v", 0.3, 5.0, seed=42, key="id").agg(
        F.max(F.abs("change")).alias("mx"),
        F.avg(F.col("changed").cast("int")).alias("share"),
        F.avg(F.when(F.col("changed"), F.col("change"))).alias("mean"),
        F.var_pop(F.when(F.col("changed"), F.col("change"))).alias("var"),
    ).first()
    assert stats["mx"] <= 5.0
    assert abs(stats["share"] - 0.3) < 5 * math.sqrt(0.21 / 20000)
    assert abs(stats["mean"]) < 0.2
    assert stats["var"] == pytest.approx(25 / 3, rel=0.1)


def test_identity_and_special_values(spark):
    rows = [(1, 1.0), (2, None), (3, float("nan")), (4, float("inf")), (5, -0.0)]
    df = spark.createDataFrame(rows, "id long, v double")
    same = add_noise(df, "v", 0.0, 5.0, seed=1, key="id").collect()
    assert all((r["v"] == r["noisy"]) or (r["v"] is None and r["noisy"] is None) or math.isnan(r["v"]) for r in same)
    full = noise_audit(df, "v", 1.0, 5.0, seed=1, key="id").collect()
    by_id = {r["id"]: r for r in full}
    assert by_id[2]["noisy"] is None and by_id[2]["changed"] is False
    assert math.isnan(by_id[3]["noisy"]) and by_id[3]["changed"] is False
    assert by_id[4]["noisy"] == float("inf") and by_id[4]["change"] is None
    assert by_id[1]["changed"] is True


def test_parameters_are_checked(spark):
    df = spark.range(3).withColumn("v", F.lit(1.0))
    for p, m in [(-0.1, 1.0), (1.5, 1.0), (0.3, -1.0), (0.3, float("inf")), (0.3, float("nan"))]:
        with pytest.raises(ValueError):
            add_noise(df, "v", p, m, seed=1, key="id")


def test_unkeyed_noise_share(spark):
    df = spark.range(20000).withColumn("v", F.lit(10.0))
    out = add_noise(df, "v", 0.3, 5.0).cache()
    share = out.agg(F.avg((F.col("noisy") != F.col("v")).cast("int"))).first()[0]
    assert abs(share - 0.3) < 5 * math.sqrt(0.21 / 20000)
    assert out.agg(F.max(F.abs(F.col("noisy") - F.col("v")))).first()[0] <= 5.0
    out.unpersist()
