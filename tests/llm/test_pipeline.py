"""The corpus stages one after the other, over a handful of documents."""

import corpus_pipeline

ITEM = "Which river flows through the old capital before it reaches the northern sea"


def _text(first, words=40):
    return " ".join(f"word{first + k}" for k in range(words))


def test_stages_drop_copies_and_leaks_and_keep_the_rest(spark, tmp_path):
    texts = {1: _text(0), 2: _text(0), 3: f"{_text(100)} {ITEM} {_text(200)}", 4: _text(300), 5: None, 6: ""}
    rows = [(i, text, None if text is None else len(text)) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    # Without labels the classifier rejects nothing.
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}

    assert sorted(found) == [1, 4, 5, 6]
    assert found[1].text == texts[1] and found[4].text == texts[4]
    assert len(found[1].ids) > 40 and len(found[5].ids) == len(found[6].ids) == 1


def test_copies_that_share_four_fifths_are_dropped(spark):
    # 46 of 56, and 41 of 56, sequences of five words are shared.
    texts = [(1, _text(0, 60)), (2, _text(0, 50)), (3, _text(500, 60)), (4, _text(500, 45))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
