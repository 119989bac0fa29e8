"""Token files against the tokenizer library, and their checks.  Texts are made up for the test."""

import io
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardwatch.llm import range_coder
from cardwatch.llm.components import Scratch
from cardwatch.llm.token_files import (TokenFileError, TokenFileReader, TokenFileWriter, WordTokenizer, load_tokenizer,
                                       read_token_files, write_token_files)

TEXTS = ["Hello, world! It's fine.", None, "", " \n\t ", "## a#b ...", "Él dijo: ¿qué?! Straße... ΟΔΟΣ. ΣΣ, x", "I'll we've 'tis o'clock's.",
         "<|endoftext|> and <|ENDOFTEXT|>.", "日本語 text 🙂. é. ≠ a b. c d", "x" * 5000 + ".", "3.14, 1,000! A.B.C. (yes). end.́",
         " ".join(f"word{k % 97}." for k in range(4000))]


@pytest.fixture(scope="module")
def definition():
    return load_tokenizer()


def test_words_give_the_ids_of_whole_texts(definition):
    library = Tokenizer.from_str(definition)
    words = WordTokenizer(definition)
    for text in TEXTS:
        ids = words.encode((text or "").encode())
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("ids", [[5], [7] * 1000, list(range(70_000)), [0, 1] * 5000 + [2]])
def test_coded_ids_come_back(ids):
    ids = np.array(ids, dtype=np.uint32)
    table = range_coder.FrequencyTable.of(ids)
    assert table.frequency.sum() == 1 << range_coder.TOTAL_BITS
    assert (range_coder.decode(len(ids), *range_coder.encode(ids, table), table) == ids).all()


def small_file() -> tuple[bytes, list]:
    rng = random.Random(1)
    docs = [(k * 3, np.array(rng.choices(range(50), k=rng.choice([1, 5, 60, 700])), "<u4").tobytes()) for k in range(80)]
    out = io.BytesIO()
    out.close, finish = lambda: None, out.close
    writer = TokenFileWriter(out, segment_ids=1000, block_ids=300)
    for doc in docs:
        writer.add(*doc)
    writer.close()
    data = out.getvalue()
    finish()
    return data, docs


def test_every_block_is_an_entry():
    data, docs = small_file()
    reader = TokenFileReader(io.BytesIO(data))
    assert len(reader.index) > 20
    starts = np.cumsum([0] + [len(ids) // 4 for _, ids in docs]).tolist()
    want = [(doc_id, start, ids) for (doc_id, ids), start in zip(docs, starts)]
    assert list(reader.documents()) == want
    assert [doc for k in range(len(reader.index)) for doc in reader.documents(k, k + 1)] == want


def test_damage_is_noticed():
    data, _ = small_file()
    for place in (len(data) - 3, len(data) - 40, 12, 400, len(data) // 2):
        broken = bytearray(data)
        broken[place] ^= 1
        with pytest.raises(TokenFileError):
            list(TokenFileReader(io.BytesIO(bytes(broken))).documents())
    with pytest.raises(TokenFileError):
        TokenFileReader(io.BytesIO(data[:-1]))


def test_documents_come_back_in_order(spark, definition):
    rows = [(10 * k, t, "clash") for k, t in enumerate(TEXTS)] + [(None, "no id", "clash"), (10, "same id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    files = write_token_files(docs, definition, 2, Scratch(spark, "test"), file_bytes=2000, segment_ids=500, block_ids=64)
    got = read_token_files(files, blocks_per_task=2).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, 0, 10, 10, *range(20, 10 * len(TEXTS), 10)]
    library, start = Tokenizer.from_str(definition), 0
    texts = {(d, len(t or "")): t for d, t, _ in rows}
    for row in got:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["start"], row["n_tokens"], ids[-1]) == (start, len(ids), 2)
        assert any(ids[:-1] == library.encode(t or "", add_special_tokens=False).ids for (d, _), t in texts.items() if d == row["doc_id"])
        start += len(ids)
    none = write_token_files(docs.limit(0), definition, 2, Scratch(spark, "test"))
    assert read_token_files(none).count() == 0
