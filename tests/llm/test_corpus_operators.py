"""Duplicates, repeated passages, leaks, shards and search against brute force."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankstats.llm import neardup
from rankstats.llm.contamination import contaminated_passages
from rankstats.llm.neardup import components, near_duplicates
from rankstats.llm.passages import without_repeated_passages
from rankstats.llm.shards import hilbert_index, hilbert_shards, write_shards
from rankstats.llm.topk import top_products, whole_vectors


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{k}" for k in range(400)]
    base = rng.choices(words, k=200)
    texts = [None, "", " \t", "One two", "one TWO", "one two three"]
    for k in range(60):
        copy = list(base) if k < 45 else rng.choices(words, k=30)
        for _ in range(k % 7):
            copy[rng.randrange(len(copy))] = f"new{rng.random()}"
        texts.append(" ".join(copy[k % 3 * 5 :]))
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert near_duplicates(documents(spark, texts).limit(0)).count() == 0
    assert neardup.SIDE**2 == 100


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(0, 40)] + [(100, 90), (90, 90)], "a long, b long")
    found = {r.id: r.root for r in components(links).collect()}
    assert found == {**{k: 0 for k in range(41)}, 90: 90, 100: 90}


def kept_bytes(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        out[i] = hashlib.sha256(bytes(c for c, g in zip(data, gone) if not g)).hexdigest()
    return out


@pytest.mark.parametrize("group_runs", [20_000, 3])
def test_repeated_passages_equal_a_scan_of_all_strings(spark, group_runs):
    rng = random.Random(2)
    parts = ["".join(rng.choices("ab", k=k)) for k in (3, 40, 99, 100, 101, 150)] + ["a" * 130, "ab" * 90, "é" * 70]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(0, 7))) for _ in range(80))]
    found = without_repeated_passages(documents(spark, texts), group_runs).select("doc_id", F.sha2("kept", 256).alias("kept"))
    assert {r.doc_id: r.kept for r in found.collect()} == kept_bytes(texts)
    assert without_repeated_passages(documents(spark, texts).limit(0)).count() == 0


def test_contamination_finds_copies_and_edits_only(spark):
    rng = random.Random(3)
    prose = [f"word{k}" for k in range(3000)]
    item = rng.sample(prose, 30)
    edited = [w if k % 9 else "other" for k, w in enumerate(item)]
    del edited[14]
    texts = [None, "", " ".join(rng.choices(prose, k=300))]
    texts += [f"{' '.join(rng.choices(prose, k=50))}. {' '.join(t).upper()}! {' '.join(rng.choices(prose, k=50))}" for t in (item, edited)]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r for r in contaminated_passages(documents(spark, texts), items).collect()}
    assert set(found) == {3, 4} and {r.item_id for r in found.values()} == {7}
    assert found[3].score == 1 and found[3].passage == " ".join(item).upper()
    assert 0.5 <= found[4].score < 1
    assert contaminated_passages(documents(spark, texts), items.limit(0)).count() == 0


@pytest.mark.parametrize("exact_copies", [0, 3])
def test_contamination_finds_heavily_edited_and_partial_copies(spark, exact_copies):
    rng = random.Random(8)
    prose = [f"word{k}" for k in range(3000)]
    edits = [lambda item, n=n: [w if k % n else "other" for k, w in enumerate(item, 1)] for n in (4, 5, 6)]
    edits += [lambda item, a=a: item[a : a + 24] for a in (0, 8, 16)]
    items = [rng.sample(prose, 40) for _ in range(len(edits) + 1)]
    copies = [edit(item) for edit, item in zip(edits, items)] + [items[-1][10:13]]
    copies += [item for item in items[:-1] for _ in range(exact_copies)]
    texts = [" ".join(rng.choices(prose, k=50) + copy + rng.choices(prose, k=50)) for copy in copies]
    rows = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated_passages(documents(spark, texts), rows).collect()}
    exact = {(len(items) + k, k // exact_copies) for k in range(len(edits) * exact_copies)}
    assert found == {(k, k) for k in range(len(edits))} | exact


def test_contamination_ignores_the_case_of_every_letter(spark):
    item = "où était l'élève français? El niño comió piñas; die große Straße führt über Köln"
    texts = [f"«İ» ŉ {text(item)}! Ça suffit" for text in (str, str.upper, str.title)]
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {r.doc_id: (r.score, r.passage) for r in contaminated_passages(documents(spark, texts), items).collect()}
    assert found == {k: (1, text(item)) for k, text in enumerate((str, str.upper, str.title))}


def test_hilbert_curve_visits_neighbours():
    cells = sorted(product(range(8), repeat=3), key=lambda c: hilbert_index(c, 3))
    assert [hilbert_index(c, 3) for c in cells] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(cells, cells[1:]))


def test_shards_are_even_and_prunable(spark, tmp_path):
    rows = [(k, None if k % 50 == 0 else f"s{k % 9}", k * 7 % 1000, "clash") for k in range(1003)] + [(5, "s5", 35, "clash")]
    df = spark.createDataFrame(rows, "id long, source string, size long, shard string")
    found = hilbert_shards(df, ["source", "size"], "id", 8)
    slots = found.groupBy("shard").agg(F.count("*").alias("n"), F.min("slot"), F.max("slot"), F.countDistinct("slot")).collect()
    assert sum(r.n for r in slots) == len(rows) and {r.n for r in slots} <= {125, 126}
    assert all(tuple(r)[2:] == (0, r.n - 1, r.n) for r in slots)
    write_shards(found, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)
    spans = found.groupBy("shard").agg((F.max("size") - F.min("size")).alias("span")).collect()
    assert min(r.span for r in spans) < 600
    assert hilbert_shards(df.limit(0), ["source", "size"], "id", 8).count() == 0


def test_top_products_equal_all_products(spark):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(120, 12)).round(1)
    matrix[60:90] = matrix[60]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(matrix)]
    odd = [(500, None), (550, [1.0, None]), (600, [float("nan")] * 12), (650, [float("inf")] * 12), (700, [1.0, 2.0])]
    vectors = whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4))
    found = top_products(vectors, vectors.filter("vec_id % 50 = 0"), 5)
    whole = np.floor(matrix * 256).astype(int)
    expected = []
    for q in (0, 50, 100):
        score = whole @ whole[q]
        order = [v for v in np.lexsort((np.arange(120), -score)) if v != q][:5]
        expected += [(q, rank + 1, v, score[v]) for rank, v in enumerate(order)]
    assert sorted(map(tuple, found.collect())) == expected
    assert top_products(vectors.limit(0), vectors.limit(0), 5).count() == 0
