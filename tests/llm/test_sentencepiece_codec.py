"""SentencePiece ids against the sentencepiece library, and back to text."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from cardwatch.llm.sentencepiece_codec import CACHED_LENGTH, Codec, load_model


@pytest.fixture(scope="module")
def model():
    return load_model()


def odd_texts() -> list[str]:
    """Texts made up for the test: words that begin alike, long runs, spaces, lines and rare characters."""
    rng = random.Random(5)
    letters = "etaoinshrdlu" * 3 + "bcfgkmpvwxyz" + "éßжя"
    word = lambda n: "".join(rng.choices(letters, k=n))
    stems = [word(6) for _ in range(20)]
    texts = [" ".join(rng.choice(stems) + word(rng.randint(0, 9)) for _ in range(60)) for _ in range(20)]
    return texts + ["", " ", "  two  spaces ", "line\n\nbreak\ttab", "a", "日本語 text 🙂", "x" * 500, word(5 * CACHED_LENGTH),
                    "internationalization internationally international inter"]


def test_ids_equal_the_library_and_decode_to_the_text(model):
    codec, library = Codec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in odd_texts():
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text), text[:80]
        assert codec.decode(ids) == text


def test_streaming_gives_the_same_pieces(model):
    codec = Codec(model)
    for text in odd_texts():
        part = text.replace(" ", "")[:CACHED_LENGTH]
        assert list(codec.segment(iter(part))) == list(codec.segment(part))
