"""The filter audit against applying the filters one after the other."""

import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from rankstats.llm.interactions import audit_removals, document_failures, filter_audit_of_documents

FEW, MANY = "word ", " ".join(f"w{k}" for k in range(250))

# Made-up documents: doc_id, source, text.
DOCS = [
    (1, "a", None),
    (2, None, ""),
    (3, "a", MANY),
    (4, "b", MANY),
    (5, "b", MANY),
    (6, "a", FEW * 400),
    (7, "a", FEW * 400),
    (8, "b", "LOUD " + MANY),
    (9, "b", "LOUD NOISE " * 100 + "$"),
    (10, "b", "é\x0b\x1cé | " + MANY),
    (11, "a", " ".join(["x"] * 300) + "漢字 " * 30_000),
    (12, "", " \t\n"),
]
LABELS = [(3, 1, 0), (4, 1, 1), (5, 0, 1), (8, 1, None), (9, None, 1), (99, 1, 1)]


def failures(docs):
    out = {}
    for doc_id, source, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and i < doc_id for i, _, t in docs),
        }
        out[doc_id] = (source or "", {k for k, v in fails.items() if v})
    return out


def step_by_step(docs, labels):
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    found, rows = failures(docs), {}
    for part in {p for p, _ in found.values()}:
        own = {i: f for i, (p, f) in found.items() if p == part}
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in own[i]}
                redundant = sum(name in own[i] for i in own if i not in left)
                left -= gone
                shares[name] += len(gone)
                alone = sum(f == {name} for f in own.values())
                rows[part, "".join(order), step] = [len(left), len(gone), redundant, alone, len(gone & good), len(gone & toxic)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return rows


def test_audit_equals_filtering_step_by_step(spark, scratch_dir):
    docs = spark.createDataFrame(DOCS, "doc_id long, source string, text string").withColumn("failed", F.lit("clash"))
    docs.repartition(4).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    result = filter_audit_of_documents(spark, scratch_dir)
    assert result.columns[3:] == ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r[:3]): list(r[3:]) for r in result.collect()} == step_by_step(DOCS, LABELS)
    assert audit_removals(document_failures(docs.limit(0), labels), "ABCDE", ["good"]).count() == 0


def test_repeated_rows_count_as_copies(spark):
    docs = spark.createDataFrame([(1, "a", MANY)] * 3, "doc_id long, source string, text string")
    labels = spark.createDataFrame([(1, 1, 0)] * 2, "doc_id long, quality int, toxic int")
    audit = audit_removals(document_failures(docs, labels), "ABCDE", ["good"]).filter("filter_order = 'EABCD' and step = 1")
    assert [tuple(r) for r in audit.select("kept", "removed", "good_lost").collect()] == [(1, 2, 2)]


def test_number_of_filters_is_bounded(spark):
    with pytest.raises(ValueError):
        audit_removals(spark.range(1), "ABCDEFGH")
