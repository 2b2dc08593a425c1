import pytest
from pyspark.sql.utils import PythonException
from pyspark.errors import SparkRuntimeException

from rankstats.functions.numbers import is_number, parse_number, strip_line
from rankstats.sources import lines as L


NUMBERS = {
    "12": 12.0,
    "  36 ": 36.0,
    "3.942e+01": 39.42,
    "+7": 7.0,
    ".5": 0.5,
    "5.": 5.0,
    "-0": -0.0,
    "1E3": 1000.0,
    "Infinity": float("inf"),
    "-inf": float("-inf"),
    "7\r": 7.0,
    "\t8\n": 8.0,
}
NOT_NUMBERS = ["", "   ", "value", "1,5", "12kg", "1d", "1f", "0x1p3", "1_000", "- 4", "--", " 5", "−4", "1 2", "e5", "."]


def _lines(spark, texts):
    rows = [(i, "f.txt", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, text string")


def test_number_grammar(spark):
    texts = list(NUMBERS) + NOT_NUMBERS + ["nan", "-NaN"]
    df = _lines(spark, texts).select("text", is_number(strip_line("text")).alias("ok"), parse_number(strip_line("text")).alias("v"))
    got = {r["text"]: (r["ok"], r["v"]) for r in df.collect()}
    for t, v in NUMBERS.items():
        assert got[t][0] and got[t][1] == v, t
    assert str(got["-0"][1]) == "-0.0"
    for t in NOT_NUMBERS:
        assert got[t] == (False, None), t
    assert got["nan"][0] and got["nan"][1] != got["nan"][1]
    assert got["-NaN"][0]


def test_number_lines_split_cover_every_line(spark):
    texts = list(NUMBERS) + NOT_NUMBERS
    df = _lines(spark, texts)
    parsed = L.parse_number_lines(df).collect()
    rejects = L.number_line_rejects(df).collect()
    assert len(parsed) + len(rejects) == len(texts)
    reasons = {r["text"]: r["reason"] for r in rejects}
    assert reasons[""] == "blank" and reasons["   "] == "blank" and reasons["1d"] == "not_number"
    val = L.number_file_validation(df).first()
    assert (val["lines"], val["numbers"], val["blank"], val["invalid"], val["strict_ok"]) == (
        len(texts), len(NUMBERS), 2, len(NOT_NUMBERS) - 2, False
    )


# Raw pair lines made up for the test, with the expected outcome: a pair, or a reason.
PAIRS = {
    "1\t2": (1.0, 2.0),
    "  1e3\t-2.5  ": (1000.0, -2.5),
    "1\t2\t": (1.0, 2.0),
    "\t1\t2": (1.0, 2.0),
    " 3 \t 4 ": (3.0, 4.0),
    "5\t6\r": (5.0, 6.0),
    "": "shape",
    "1": "shape",
    "1\t": "shape",
    "1,2": "shape",
    "1\t2\t3": "shape",
    "1\t\t2": "shape",
    "x\ty": "number",
    "1d\t2": "number",
    "0x10\t3": "number",
    " 5\t6": "number",
    "4\tn/a": "number",
}


def test_pair_lines(spark):
    df = _lines(spark, list(PAIRS))
    got = {r["text"]: r for r in L.classify_pair_lines(df).collect()}
    for text, want in PAIRS.items():
        row = got[text]
        if isinstance(want, tuple):
            assert row["reason"] is None and (row["x"], row["y"]) == want, text
        else:
            assert row["reason"] == want and row["x"] is None, text
    v = L.pair_file_validation(df).first()
    assert v["lines"] == v["kept"] + v["shape_dropped"] + v["bad_number"]
    assert v["strict_ok"] is False


def test_text_readers(spark, scratch_dir):
    path = f"{scratch_dir}/numbers"
    spark.createDataFrame([("1",), ("2.5",), ("x",)], "value string").coalesce(1).write.text(path)
    assert sorted(r["value"] for r in L.read_numbers(spark, path, on_error="drop").collect()) == [1.0, 2.5]
    with pytest.raises((SparkRuntimeException, PythonException, Exception)):
        L.read_numbers(spark, path).collect()
    tsv = f"{scratch_dir}/pairs"
    spark.createDataFrame([("1\t2",), ("3",), ("4\t5\t",)], "value string").coalesce(1).write.text(tsv)
    assert sorted(tuple(r) for r in L.read_pairs(spark, tsv).collect()) == [(1.0, 2.0), (4.0, 5.0)]


def test_parse_pairs_keeps_other_columns(spark):
    df = spark.createDataFrame([(1, "1\t2"), (2, "3"), (3, "x\ty")], "id long, value string")
    assert sorted((r["id"], r["x"], r["y"]) for r in L.parse_pairs(df, on_error="drop").collect()) == [(1, 1.0, 2.0)]
