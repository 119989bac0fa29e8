"""Document operators against plain restatements, on small texts made up for the tests.

The rows include null and empty texts, repeats, a long text, and extra columns.
"""

import functools
import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from cardwatch.llm import (jaccard_join, quality_model, quality_rules, source_mixing,
                           substring_dedup)
from cardwatch.llm.components import Scratch

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = " ".join(f"word{k}" for k in range(60))
TEXTS = [BASE, None, "", BASE, BASE.replace("word30", "other"), "  \n\t ", "one two", "One TWO", "one two three",
         "É ü 漢字 \U0001F600 " * 3, "same line here\nsame line here\nnew", "a b c d e f g h " * 40,
         BASE + " tail", "x" * 200, "y" + "x" * 120, " ".join(f"w{k % 700}" for k in range(5000)), "a # b | c <d>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, f"s{k % 3}" if k % 5 else None, "clash") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string").repartition(3).cache()


def test_similar_documents(spark, docs):
    sets = {}
    for k, text in enumerate(TEXTS):
        words = WORD.findall((text or "").lower())
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = jaccard_join.similar_documents(docs, Scratch(spark, "test")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        k: (len(s), component[k]) for k, s in sets.items()}


def test_large_families_are_sliced(spark, monkeypatch):
    """Slices stay small though all documents share a shingle, and links count once however many slices there are."""
    family = spark.range(5000).selectExpr("id AS doc_id", "0L AS family", "1L AS copies", "7L AS tag")
    sizes = jaccard_join.family_slices(family).groupBy("i", "j").count().collect()
    assert max(r["count"] for r in sizes) < 3 * jaccard_join.SLICE_ROWS

    monkeypatch.setattr(jaccard_join, "SLICE_ROWS", 4)
    words = [f"word{k}" for k in range(60)]
    texts = [" ".join([*words[:3 * k], "other", *words[3 * k + 1:]]) for k in range(20)]
    sets = [{tuple(w[i:i + 5]) for i in range(56)} for w in map(str.split, texts)]
    links = [sum(100 * len(a & b) >= 80 * len(a | b) for b in sets) - 1 for a in sets]
    assert max(links) > 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = jaccard_join.similar_documents(docs, Scratch(spark, "test")).collect()
    assert {r["doc_id"]: r["n_links"] for r in got} == dict(enumerate(links))


def test_repeated_passages(spark, docs):
    seen, want = {}, {}
    for k, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 49):
            if seen.setdefault(data[at:at + 50], k) < k:
                gone[at:at + 50] = True
        want[k] = hashlib.sha256(bytes(np.frombuffer(data, np.uint8)[~gone])).hexdigest()
    clean = substring_dedup.deduplicate_passages(docs, Scratch(spark, "test"))
    assert clean.columns == docs.columns
    rows = clean.collect()
    assert {r["doc_id"]: hashlib.sha256((r["text"] or "").encode()).hexdigest() for r in rows} == want
    assert [r["text"] for r in rows if r["doc_id"] == 1] == [None]


def test_base_rules(docs):
    got = {r["doc_id"]: r for r in quality_rules.score_documents(docs, np.zeros(quality_rules.BUCKETS)).collect()}
    assert len(got) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often, repeated = Counter(windows), set()
        for i, window in enumerate(windows):
            if often[window] > 1:
                repeated.update(range(i, i + 8))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        row = got[k]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"],
                row["base_failed"], row["kept"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated), failed, not failed)


def test_all_good_documents_are_trusted(spark, tmp_path):
    labels = spark.range(25_000).selectExpr("id AS doc_id", "CAST(id % 10 > 0 AS INT) AS quality")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    trusted = quality_rules.trusted_documents(spark, str(tmp_path))
    assert trusted.count() == 22_500
    docs = spark.range(25_000).selectExpr("id AS doc_id", "'word' AS text")
    corpus, target = quality_rules.ngram_counts(docs, trusted)
    assert (corpus.sum(), target.sum()) == (25_000, 22_500)


def test_mix_meets_targets(docs):
    rows = source_mixing.mix_sources(docs).collect()
    sizes = {k: len(WORD.findall(t or "")) for k, t in enumerate(TEXTS)}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    targets = {r["source_size"]: r["target"] for r in rows}
    assert math.isclose(sum(targets.values()), 1.5 * sum(sizes.values()))
    assert rows == source_mixing.mix_sources(docs).collect() or sorted(rows) == sorted(
        source_mixing.mix_sources(docs).collect())


def test_additive_model_learns_and_survives_odd_input(docs):
    random = np.random.default_rng(1)
    rows = random.random((2000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(rows[:1500], labels[:1500])
    assert ((model.score(rows[1500:]) > 0.5) == labels[1500:]).mean() > 0.9
    empty = quality_model.fit(np.zeros((0, len(quality_model.MEASURES))), np.zeros(0))
    assert quality_model.classify(docs, empty).count() == len(TEXTS)
