"""Stages of the corpus pipeline on documents made up for the test."""

from collections import Counter

import corpus_pipeline


def test_mix_keeps_columns_whatever_their_names(spark):
    columns = "doc_id long, text string, source string, passes string, pass int, size int"
    docs = spark.createDataFrame([(k, "some words here", "ab"[k % 2], "own", 7, k) for k in range(40)], columns)
    mixed = corpus_pipeline.mix_by_source(spark, docs, "")
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert {(r["passes"], r["pass"]) for r in rows} == {("own", 7)} and all(r["size"] == r["doc_id"] for r in rows)
    times = Counter(r["doc_id"] for r in rows)
    assert len(rows) == 60 and set(times.values()) <= {1, 2}


def test_similar_documents_leave_one(spark):
    text = " ".join(f"word{k}" for k in range(60))
    docs = spark.createDataFrame([(3, text, "a"), (1, text + " end", "b"), (2, None, "a"), (4, "else", "a")],
                                 "doc_id long, text string, component_id string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 4]
