"""Tables written by jobs: replaced as a whole, never mixed or deleted."""

import pytest

from rankstats.sources.outputs import own_name, replace_table


def test_a_rerun_replaces_the_table(spark):
    first = replace_table(spark.createDataFrame([(1,)], "a long"), "replaced")
    second = replace_table(spark.createDataFrame([(2, "x"), (3, "x")], "a long, b string"), "replaced", ["b"])
    assert [tuple(r) for r in first.collect()] == [(1,)]
    assert sorted(map(tuple, spark.table("replaced").collect())) == sorted(map(tuple, second.collect())) == [(2, "x"), (3, "x")]


def test_a_stopped_run_changes_nothing(spark):
    replace_table(spark.createDataFrame([(1,)], "a long"), "stopped")
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(4).selectExpr("if(id = 3, raise_error('made to fail'), id) AS a"), "stopped")
    assert [r.a for r in spark.table("stopped").collect()] == [1]


def test_partition_types_and_odd_values_are_kept(spark):
    rows = [(7, "a"), (None, "b"), (7, None)]
    found = replace_table(spark.createDataFrame(rows, "k long, v string"), "typed", ["k"])
    assert dict(found.dtypes) == {"k": "bigint", "v": "string"}
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)


def test_empty_tables(spark):
    for by in ([], ["k"]):
        assert replace_table(spark.createDataFrame([], "k long, v string"), "empty", by).count() == 0


def test_inputs_have_their_own_names():
    assert own_name("t", "/a/") == own_name("t", "/a") != own_name("t", "/b")
