"""Classifiers are judged on documents that they were not fitted on."""

import random

from pyspark.sql import functions as F

from rankstats.llm import quality, toxicity


def tables(spark, marks):
    """Invented prose; documents of the rarer class carry words of ``marks``."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    docs, labels = [], []
    for k in range(900):
        marked = k % 3 == 0
        text = rng.choices(words, k=rng.randint(20, 80))
        for _ in range(len(text) // 10 if marked else 0):
            text[rng.randrange(len(text))] = rng.choice(marks)
        docs.append((k, " ".join(text), "en" if k % 2 else "de", "clash"))
        labels.append((k, 1 - marked, int(marked)))
    docs += [(1000, None, None, None), (1001, "", "en", ""), (1002, "zz " * 20000, "en", "")]
    labels += [(1000, None, None), (2000, 1, 0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, score string")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_of_held_out_documents(spark):
    docs, labels = tables(spark, ["%%%", "$$$", "***"])
    found = quality.score_documents(docs, labels, "score")
    assert found.columns == docs.columns and found.filter("score between 0 and 1").count() == docs.count()
    known = found.join(labels, "doc_id").filter(quality.held_out("doc_id") & F.col("quality").isNotNull())
    right = known.agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    assert quality.score_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_toxicity_of_unseen_documents(spark):
    # Stand-ins for insults.
    docs, labels = tables(spark, ["kwyx", "kwyxer", "kwyxing"])
    chain = toxicity.fit(docs, labels.filter("doc_id % 5 <> 0"))
    assert chain.categories == ["toxic_de", "toxic_en", "toxic"]
    found = docs.select("doc_id", chain.score("text")["toxic"].alias("p")).join(labels, "doc_id").filter("doc_id % 5 = 0")
    right = found.filter("toxic is not null").agg(F.avg(((F.col("p") >= 0.5) == (F.col("toxic") == 1)).cast("int")))
    assert right.first()[0] > 0.95
    assert toxicity.fit(docs.limit(0), labels.limit(0)).categories == ["toxic"]


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words " * 300, "en"), (2, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    chain = toxicity.fit(docs, labels)
    assert [r.p["toxic"] for r in docs.select(chain.score("text").alias("p")).collect()] == [0.5, 0.5]
