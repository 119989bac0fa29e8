"""Source divergence against a plain restatement.  Texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cardwatch.llm.components import Scratch
from cardwatch.llm.source_divergence import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows: list, min_docs: int, top: int) -> set:
    counts, found = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        found[lang or ""].update(set(terms))
    out = set()
    for lang, docs in found.items():
        kept = sorted(t for t, n in docs.items() if n >= min_docs)
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o != s)
            terms = sorted((q[t] - p[s][t], t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t])[:top]
            for part, ranked in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("cells", [1 << 22, 30])
def test_divergence(spark, cells):
    rng = random.Random(2)
    words = ["The", "the", "cat7dog", "über", "ÜBER", "a-b", "日本", "x", "y_z", " ", "\x00", "Zoë's"] + [f"w{c}" for c in "abcdefgh"]
    rows = [(" ".join(rng.choices(words[k % 5:], k=rng.randint(0, 12))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "é", None, "s3"]))
            for k in range(200)]
    rows += [(None, "fr", "s1"), ("rare word", "fr", "s2"), ("alone", "it", "s1"), ("the " * 3000, "en", "s1")]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, source string, n long, term string").repartition(3)
    got = [tuple(r) for r in divergence(docs, Scratch(spark, "test"), min_docs=9, top_terms=4, cells=cells).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, 9, 4)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence(docs, Scratch(spark, "test")).count() == 0
