"""Statistics of a whole table and of a NULL group, cut into value ranges."""

import statistics

import pytest
from pyspark.sql import functions as F

from rankstats.functions.numbers import is_number
from rankstats.operators.correlation import _pairs, concordance_counts, kendall, spearman
from rankstats.operators.quantiles import median, order_statistics, quantile_table
from rankstats.operators.ranking import average_rank, sorted_position

VALUES = [5, 3, 3, 9, 1, 7, 7, 7, 2, 8, 4, 6, 3]


@pytest.fixture()
def rows(spark):
    pairs = [(k, None if k % 2 else "a", float(v), float((v * 5 + k) % 11)) for k, v in enumerate(VALUES)]
    return spark.createDataFrame(pairs, "id long, g string, x double, y double")


def counts(points):
    both = [(a, b) for i, a in enumerate(points) for b in points[:i]]
    signs = [(a[0] - b[0]) * (a[1] - b[1]) for a, b in both]
    return sum(s > 0 for s in signs), sum(s < 0 for s in signs)


def test_whole_table_without_groups(rows, split_groups):
    order = sorted(VALUES)
    assert tuple(median(rows, "x").first()) == (13, statistics.median(VALUES))
    positions = order_statistics(rows, "x", [0, 6, 12, 13]).collect()
    assert {r.position: r.value for r in positions} == {0: 1, 6: 5, 12: 9}
    for row in average_rank(rows, "x").collect():
        assert row["rank"] == order.index(row.x) + (VALUES.count(row.x) + 1) / 2
    found = {r.position: r.x for r in sorted_position(rows, "x", "id").collect()}
    assert [found[k] for k in range(13)] == order
    points = [(r.x, r.y) for r in rows.collect()]
    agree, differ = counts(points)
    found = concordance_counts(rows, "x", "y").first()
    assert (found.n, found.concordant, found.discordant) == (13, agree, differ)
    assert kendall(rows, "x", "y").first().tau == pytest.approx((agree - differ) / 78)
    assert -1 <= spearman(rows, "x", "y").first().rho <= 1


def test_null_group_is_cut_like_any_other(rows, split_groups):
    found = {r.g: (r.n, r.median) for r in median(rows, "x", ["g"]).collect()}
    assert found == {g: (len(v), statistics.median(v)) for g, v in (("a", VALUES[::2]), (None, VALUES[1::2]))}
    found = {r.g: (r.concordant, r.discordant) for r in concordance_counts(rows, "x", "y", ["g"]).collect()}
    points = [(r.g, (r.x, r.y)) for r in rows.collect()]
    assert found == {g: counts([p for own, p in points if own == g]) for g in ("a", None)}


def test_empty_table_counts_zero(rows):
    assert spearman(rows.limit(0), "x", "y").first().n == 0


def test_requested_quantile_is_taken_exactly(spark):
    values = spark.range(20001).select(F.col("id").cast("double").alias("x"))
    assert quantile_table(values, "x", quantiles={"q": 0.99995}).first().q == 19999


def test_pair_counts_up_to_64_bits(spark):
    most = 4_294_967_296
    assert spark.range(1).select(_pairs(F.lit(most)).alias("c")).first().c == most * (most - 1) // 2


def test_a_line_separator_is_not_part_of_a_number(spark):
    ends = ["", "\u0085", "\u2028", "\u2029", "\n"]
    lines = spark.createDataFrame([("12" + end,) for end in ends], "text string")
    assert [r[0] for r in lines.select(is_number("text")).collect()] == [True, False, False, False, False]
