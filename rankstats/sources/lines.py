"""Raw number and pair lines: parsing, quarantine and per-file validation.

Number lines: one number per line, no header. Pair lines: two tab-separated numbers per
line, no header. The grammar is in ``rankstats.functions.numbers``.

Pair rules: strip spaces, tabs, CR and LF from both ends; a line has the right shape when
the stripped text splits on tab into exactly two fields; each field may carry surrounding
ASCII spaces and must then be a number. Misshapen lines are dropped silently (they are
not data); right-shaped lines with an unparsable field go to quarantine. Every line ends
up in exactly one of the parsed output or the reject output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.functions.numbers import is_number, parse_valid_number, strip_line

LINE_KEYS = ["line_id", "file_name", "line_no"]


def classify_number_lines(lines: DataFrame, text: str = "text") -> DataFrame:
    """Add ``value`` (double or NULL) and ``reason`` (NULL, 'blank' or 'not_number').

    Intermediate columns are computed once each and dropped at the end, so every line
    is stripped and matched against the grammar a single time.
    """
    staged = lines.withColumn("_nl_s", strip_line(text)).withColumn("_nl_ok", is_number("_nl_s"))
    return staged.withColumns(
        {
            "value": F.when(F.col("_nl_ok"), parse_valid_number("_nl_s")),
            "reason": F.when(F.col("_nl_s") == "", F.lit("blank")).when(~F.col("_nl_ok"), F.lit("not_number")),
        }
    ).drop("_nl_s", "_nl_ok")


def parse_number_lines(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, line_no, value`` for every line that is a number."""
    return classify_number_lines(lines).filter(F.col("reason").isNull()).select(*LINE_KEYS, "value")


def number_line_rejects(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, line_no, text, reason`` for every line that is not a number."""
    return classify_number_lines(lines).filter(F.col("reason").isNotNull()).select(*LINE_KEYS, "text", "reason")


def number_file_validation(lines: DataFrame) -> DataFrame:
    """Per file: lines, numbers, blank, invalid and whether a strict reader accepts it."""
    c = classify_number_lines(lines)
    out = c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("numbers"),
        F.count(F.when(F.col("reason") == "blank", 1)).alias("blank"),
        F.count(F.when(F.col("reason") == "not_number", 1)).alias("invalid"),
    )
    return out.withColumn("strict_ok", (F.col("blank") == 0) & (F.col("invalid") == 0))


def classify_pair_lines(lines: DataFrame, text: str = "text") -> DataFrame:
    """Add ``x``, ``y`` (doubles or NULL) and ``reason`` (NULL, 'shape' or 'number').

    Intermediate columns are computed once each and dropped at the end.
    """
    staged = (
        lines.withColumn("_pl_f", F.split(strip_line(text), "\t", -1))
        .withColumn("_pl_shape", F.size("_pl_f") == 2)
        .withColumn("_pl_x", F.btrim(F.get("_pl_f", 0), F.lit(" ")))
        .withColumn("_pl_y", F.btrim(F.get("_pl_f", 1), F.lit(" ")))
        .withColumn("_pl_ok", F.col("_pl_shape") & is_number("_pl_x") & is_number("_pl_y"))
    )
    return staged.withColumns(
        {
            "x": F.when(F.col("_pl_ok"), parse_valid_number("_pl_x")),
            "y": F.when(F.col("_pl_ok"), parse_valid_number("_pl_y")),
            "reason": F.when(~F.col("_pl_shape"), F.lit("shape")).when(~F.col("_pl_ok"), F.lit("number")),
        }
    ).drop("_pl_f", "_pl_shape", "_pl_x", "_pl_y", "_pl_ok")


def parse_pair_lines(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, line_no, x, y`` for every line giving a pair."""
    return classify_pair_lines(lines).filter(F.col("reason").isNull()).select(*LINE_KEYS, "x", "y")


def pair_line_rejects(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, line_no, text, reason`` for lines giving no pair."""
    return classify_pair_lines(lines).filter(F.col("reason").isNotNull()).select(*LINE_KEYS, "text", "reason")


def pair_validation_counts(classified: DataFrame) -> DataFrame:
    """Per file: lines, kept, shape_dropped and bad_number from classified pair lines."""
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("kept"),
        F.count(F.when(F.col("reason") == "shape", 1)).alias("shape_dropped"),
        F.count(F.when(F.col("reason") == "number", 1)).alias("bad_number"),
    )


def pair_file_validation(lines: DataFrame) -> DataFrame:
    """Per file counts plus ``strict_ok``: a strict reader drops misshapen lines silently
    but fails on an unparsable field, so it accepts a file exactly when bad_number is 0."""
    out = pair_validation_counts(classify_pair_lines(lines))
    return out.withColumn("strict_ok", F.col("bad_number") == 0)


def parse_pairs(df: DataFrame, text: str = "value", on_error: str = "fail") -> DataFrame:
    """Turn a DataFrame of raw pair lines into ``x double, y double``.

    Misshapen lines are dropped silently; a right-shaped line with an unparsable field
    fails the job with ``on_error='fail'`` and is dropped with ``'drop'``. Other input
    columns are kept.
    """
    classified = classify_pair_lines(df, text).filter(F.coalesce(F.col("reason") != "shape", F.lit(True)))
    return _strict(classified, on_error, "unparsable pair field").drop("reason")


def read_numbers(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Read plain-text number files (one number per line) into ``value double``.

    ``on_error='fail'`` fails the job on the first line that is not a number, like a
    strict reader; ``'drop'`` skips such lines.
    """
    classified = classify_number_lines(spark.read.text(path).withColumnRenamed("value", "text"))
    return _strict(classified, on_error, "not a number").select("value")


def read_pairs(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Read headerless tab-separated pair files into ``x double, y double``.

    Misshapen lines are always dropped silently. An unparsable field fails the job with
    ``on_error='fail'`` and drops the line with ``'drop'``.
    """
    return parse_pairs(spark.read.text(path), "value", on_error).select("x", "y")


def _strict(classified: DataFrame, on_error: str, message: str) -> DataFrame:
    if on_error == "drop":
        return classified.filter(F.col("reason").isNull())
    if on_error != "fail":
        raise ValueError(f"on_error must be 'fail' or 'drop', got {on_error!r}")
    guard = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(F.lit(message)))
    return classified.filter(guard)
