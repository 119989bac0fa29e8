"""URL rules, archives, token ids and embeddings on small rows made up for the tests."""

import io
import os
import random

import duckdb
import numpy as np
import pytest

from cardwatch.llm import embedding_join, sentencepiece_codec, url_filter, warc
from cardwatch.llm.components import Scratch

URLS = ["http://a.Example.NET/en/x", "http://example.net/de", "https://net", "http://x.net/?q", "ftp://b.org/fr/", None,
        "", "no scheme", "http://example.com/de/1#f", "http://notexample.com/de/", "http://org/fr/x", "://net/", "a://"]


def test_url_rules_match_sql(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    got = sorted(map(tuple, url_filter.filter_urls(pages).collect()))
    con = duckdb.connect()
    con.execute("CREATE TABLE pages (page_id BIGINT, url VARCHAR)")
    con.executemany("INSERT INTO pages VALUES (?, ?)", list(enumerate(URLS)))
    want = sorted(con.execute(url_filter.PAGE_URL_VERDICTS_SQL).fetchall())
    assert [(i, h or "", p or "", r, v) for i, h, p, r, v in want] == got
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_archives_give_pages_back(spark):
    html = ["<p>é</p>", None, "", "<p>é</p>", "x\r\n\r\ny" * 50_000]
    pages = spark.createDataFrame([(k, URLS[k], h) for k, h in enumerate(html)], "page_id long, url string, html string")
    archives = warc.write_archives(pages, Scratch(spark, "test"), archive_bytes=300)
    got = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert {k: r["record_type"] for k, r in got.items()} == {0: "response", 1: "response", 2: "revisit", 3: "revisit",
                                                             4: "response"}
    assert got[3]["refers_to"] == 0 and got[3]["payload_bytes"] == len("<p>é</p>".encode())
    assert all(r["payload"] == (html[k] or "").encode() for k, r in got.items() if r["record_type"] == "response")


def test_damaged_record_is_noticed():
    good = warc.encode_record(1, "http://a", b"payload", None)
    for broken in (good[:-9], good[:40] + b"\0\0" + good[42:]):
        with pytest.raises((warc.WarcError, warc.zlib.error)):
            for pieces in warc.members(io.BytesIO(broken), 16):
                warc.decode_record(pieces)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model")
def test_ids_equal_the_library(spark):
    import sentencepiece
    model = sentencepiece_codec.load_model()
    codec, library = sentencepiece_codec.Codec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    pick = random.Random(3)
    parts = [" ", "  ", "a", "th", "\n", "0", "é", "漢", "\U0001F600", "\x00", "the ", "====", "aaaa", "\t", "er"]
    texts = ["", "longwordwithoutspaces" * 200] + ["".join(pick.choices(parts, k=pick.randint(0, 100)))
                                                   for _ in range(300)]
    for text in texts:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text)
        assert codec.decode(ids) == text
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    encoded = sentencepiece_codec.encode_documents(docs, model)
    assert {r["doc_id"]: r["text"] for r in sentencepiece_codec.decode_documents(encoded, model).collect()} == {
        1: "", 2: "a b"}


def test_embedding_links(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    rows = [(k, (centres[k % 12] + rng.normal(size=8) * 0.12).tolist(), k % 2) for k in range(240)]
    rows += [(240, rows[0][1], 0), (241, None, 0), (242, [0.0] * 8, 0), (243, [float("nan")] * 8, 0),
             (244, rows[0][1], None), (245, [], 1), (246, [1.0, None], 1)]
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, _ in rows[:241]}
    label = {k: x for k, _, x in rows}
    links = {k: [j for j in unit if j != k and label[j] == label[k] and unit[j] @ unit[k] >= 0.98] for k in unit}
    component = {k: k for k, _, _ in rows}
    for _ in range(20):
        for k, others in links.items():
            component[k] = min([component[k], *(component[j] for j in others)])
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = embedding_join.near_duplicates(frame, Scratch(spark, "test"), cell_rows=20, slice_rows=15).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {
        k: (len(links.get(k, [])), component[k]) for k, _, _ in rows}


def test_dense_cluster(spark):
    """Most slices of a tight cluster hold no vector of the cell itself."""
    rng = np.random.default_rng(6)
    rows = [(k, (np.ones(6) + rng.normal(size=6) * 0.02).tolist(), 1) for k in range(300)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = embedding_join.near_duplicates(frame, Scratch(spark, "test"), cell_rows=10, slice_rows=15).collect()
    assert {(r["n_links"], r["component_id"]) for r in got} == {(299, 0)}
    assert embedding_join.near_duplicates(frame.limit(0), Scratch(spark, "test")).count() == 0
