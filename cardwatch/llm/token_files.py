"""Token ids in entropy-coded binary files that many tasks decode at once.

A file holds the ids of consecutive documents as one long run:

    magic, segment, segment, ..., index, trailer
    segment: frequency table (deflated), block, block, ...
    block:   header, doc_ids, document lengths, lane states, words, CRC-32

The blocks of a segment share its frequency table (see ``range_coder``) and can
each be decoded alone.  The index is the list of checkpoints: for each block
its place, its table's place and the number of ids before it.  So a reader
enters a file at any block and goes on until its last document is complete.
"""

from __future__ import annotations

import io
import os
import string
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import count, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm import range_coder
from cardwatch.llm.components import Scratch
from cardwatch.llm.text import blocks
from cardwatch.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
FILE_BYTES = 64 << 20
SEGMENT_IDS = 1 << 23
BLOCK_IDS = 1 << 20
BLOCKS_PER_TASK = 8
CACHED_WORDS = 1 << 20

MAGIC = b"TOKENS01"
# A document without an id is filed under this one.
NO_ID = -(1 << 63)
_HEADER = struct.Struct("<5I")
_TRAILER = struct.Struct("<QI8s")


class TokenFileError(ValueError):
    """A file that breaks the format or fails a checksum."""


# ------------------------------------------------------------------- words

def _byte_characters() -> dict[int, str]:
    """Byte-level models write bytes that have no visible Latin-1 character as characters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(zip((b for b in range(256) if b not in visible), map(chr, count(256))))


class WordTokenizer(dict):
    """Ids of whole texts; the ids of each distinct word are worked out once and kept.

    For byte-level models that lower letters, drop white space and cut between letters and
    other characters.  Words of letters go straight to the model; the rest, and texts that
    could hold a special token, take the tokenizer's whole way.  Ids are packed as
    little-endian 32-bit numbers.
    """

    BYTE_CHARACTERS = _byte_characters()
    # An apostrophe can belong to the letters after it.
    MARKS = string.punctuation.replace("'", "").encode()

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenize, self.normalize = self.tokenizer.model.tokenize, self.tokenizer.normalizer.normalize_str

    def whole(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        """Words share the ids of their letters and of the marks that follow these."""
        letters = word.rstrip(self.MARKS)
        if len(letters) < len(word) and letters and letters.decode().isalpha():
            found = self[letters] + self[word[len(letters):]]
        elif word.isalpha():
            lower = word.lower()
            found = self._pack(lower.decode()) if lower == word else self[lower]
        elif word.isascii() or not word.decode().isalpha() or not (lower := self.normalize(word.decode())).isalpha():
            found = self.whole(word)
        else:
            found = self._pack(lower.encode().decode("latin-1").translate(self.BYTE_CHARACTERS))
        self[word] = found
        return found

    def _pack(self, written: str) -> bytes:
        ids = [token.id for token in self.tokenize(written)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text."""
        if len(self) > CACHED_WORDS:
            self.clear()
        return self.whole(text) if b"<|" in text else b"".join(map(self.__getitem__, text.split()))


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """This worker's tokenizer, kept with its words between tasks."""
    if definition not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[definition] = WordTokenizer(definition)
    return _tokenizers[definition]


# ------------------------------------------------------------------- files

class TokenFileWriter:
    """Writes documents to ``out``, holding the ids of one segment at a time."""

    def __init__(self, out: BinaryIO, segment_ids: int = SEGMENT_IDS, block_ids: int = BLOCK_IDS):
        self.out, self.segment_ids, self.block_ids = out, segment_ids, block_ids
        self.place = self.total = self.held = 0
        self.ids: list[bytes] = []
        self.docs: list[tuple[int, int, int]] = []
        self.index: list[tuple[int, int, int]] = []
        self._write(MAGIC)

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.place += len(data)

    def add(self, doc_id: int, ids: bytes) -> None:
        self.docs.append((doc_id, len(ids) // 4, self.held))
        self.ids.append(ids)
        self.held += len(ids) // 4
        if self.held >= self.segment_ids:
            self._end_segment()

    def _end_segment(self) -> None:
        if not self.held:
            return
        ids = np.frombuffer(b"".join(self.ids), dtype="<u4")
        docs = np.array(self.docs, dtype="<i8")
        table, table_place = range_coder.FrequencyTable.of(ids), self.place
        packed = zlib.compress(table.frequency.astype("<u4").tobytes())
        self._write(struct.pack("<2I", len(packed), zlib.crc32(packed)) + packed)
        for at in range(0, len(ids), self.block_ids):
            part = ids[at:at + self.block_ids]
            first, last = np.searchsorted(docs[:, 2], [at, at + len(part)])
            lead = (docs[first, 2] if first < last else at + len(part)) - at
            states, words = range_coder.encode(part, table)
            block = b"".join([_HEADER.pack(len(part), last - first, lead, len(states), len(words)),
                              docs[first:last, 0].tobytes(), docs[first:last, 1].tobytes(),
                              states.astype("<u8").tobytes(), words.astype("<u4").tobytes()])
            self.index.append((self.place, table_place, self.total + at))
            self._write(block + struct.pack("<I", zlib.crc32(block)))
        self.total += len(ids)
        self.ids, self.docs, self.held = [], [], 0

    def close(self) -> None:
        self._end_segment()
        index = np.array(self.index, dtype="<u8").tobytes()
        self._write(index + _TRAILER.pack(self.place, zlib.crc32(index), MAGIC))
        self.out.close()


class TokenFileReader:
    """Decodes any range of blocks of a seekable file."""

    def __init__(self, source: BinaryIO):
        self.source, self.tables = source, {}
        end = source.seek(0, io.SEEK_END) - _TRAILER.size
        place, check, magic = _TRAILER.unpack(self._read(max(end, 0), _TRAILER.size))
        if magic != MAGIC:
            raise TokenFileError("not a token file, or cut short")
        index = self._read(place, end - place)
        if zlib.crc32(index) != check:
            raise TokenFileError("index fails its checksum")
        self.index = np.frombuffer(index, dtype="<u8").reshape(-1, 3).astype(np.int64)
        self.ends = [*self.index[1:, 0].tolist(), place]

    def _read(self, place: int, size: int) -> bytes:
        self.source.seek(place)
        data = self.source.read(size)
        if len(data) != size:
            raise TokenFileError("file ends too early")
        return data

    def _table(self, place: int) -> range_coder.FrequencyTable:
        if place not in self.tables:
            size, check = struct.unpack("<2I", self._read(place, 8))
            packed = self._read(place + 8, size)
            if zlib.crc32(packed) != check:
                raise TokenFileError("frequency table fails its checksum")
            self.tables = {place: range_coder.FrequencyTable(np.frombuffer(zlib.decompress(packed), dtype="<u4"))}
        return self.tables[place]

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """(ids, doc_ids, lengths, ids before the first document that starts here) of a block."""
        place, table, _ = self.index[number].tolist()
        # The next segment's table may lie before the next block, so the size follows from the header.
        n, docs, lead, lanes, words = _HEADER.unpack(self._read(place, _HEADER.size))
        size = _HEADER.size + 16 * docs + 8 * lanes + 4 * words
        if place + size + 4 > self.ends[number]:
            raise TokenFileError("block is longer than its place")
        data = self._read(place, size + 4)
        if zlib.crc32(data[:-4]) != struct.unpack("<I", data[-4:])[0]:
            raise TokenFileError("block fails its checksum")
        at = _HEADER.size
        doc_ids, lengths = np.frombuffer(data, "<i8", 2 * docs, at).reshape(2, docs)
        states = np.frombuffer(data, "<u8", lanes, at + 16 * docs)
        coded = np.frombuffer(data, "<u4", words, at + 16 * docs + 8 * lanes)
        return range_coder.decode(n, states, coded, self._table(table)), doc_ids, lengths, lead

    def documents(self, first: int = 0, last: int | None = None) -> Iterator[tuple[int, int, bytes]]:
        """(doc_id, ids before it, ids) of the documents that start in blocks ``first`` to ``last``, ``last`` excluded."""
        last = len(self.index) if last is None else min(last, len(self.index))
        open_id, open_start, missing, parts = 0, 0, 0, []
        for number in range(first, len(self.index)):
            if number >= last and not missing:
                break
            ids, doc_ids, lengths, lead = self.block(number)
            if missing:
                parts.append(ids[:missing].astype("<u4").tobytes())
                missing -= min(missing, len(ids))
                if not missing:
                    yield open_id, open_start, b"".join(parts)
            if number >= last:
                continue
            data, before = ids.astype("<u4").tobytes(), int(self.index[number, 2])
            for doc_id, length in zip(doc_ids.tolist(), lengths.tolist(), strict=True):
                if lead + length <= len(ids):
                    yield doc_id, before + lead, data[4 * lead:4 * (lead + length)]
                else:
                    open_id, open_start, parts = doc_id, before + lead, [data[4 * lead:]]
                    missing = lead + length - len(ids)
                lead += length


# -------------------------------------------------------------------- jobs

_FILES = pa.schema([("path", pa.string()), ("first_doc", pa.int64()), ("n_ids", pa.int64()), ("blocks", pa.int32())])
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, scratch: Scratch, file_bytes: int = FILE_BYTES,
                      segment_ids: int = SEGMENT_IDS, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into files in ascending doc_id order, ``end_id`` after each document.

    ``tokenizer`` is the JSON definition of a tokenizer that drops white space.
    Returns the files: path, first_doc, n_ids, blocks, and ``start``, the ids in all files before.
    Every attempt of a task writes a file of its own, and only those of attempts that Spark
    accepted are listed, so a lost executor leaves no gap and no double.

    Null and empty texts are documents of one id, ``end_id``.  A document without an id comes
    first; equal doc_ids stay together, in any order.  A text is held whole, other ids a segment
    at a time.  No documents give no files.
    """
    folder = f"{scratch.folder}/tokens"
    end = np.array([end_id], dtype="<u4").tobytes()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(-(-size // file_bytes), docs.sparkSession.sparkContext.defaultParallelism)
    ordered = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
               .repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        words, writer, name, first_doc = _tokenizer(tokenizer), None, f"{uuid.uuid4().hex}.tokens", None
        for block in blocks(batches):
            data = block.data.tobytes()
            for doc_id, (a, b) in zip(block.rows.column("doc_id").to_pylist(), pairwise(block.offsets.tolist()), strict=True):
                if writer is None:
                    writer, first_doc = TokenFileWriter(store.open_output_stream(f"{root}/{name}", compression=None),
                                                        segment_ids, block_ids), doc_id
                writer.add(doc_id, words.encode(data[a:b]) + end)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "first_doc": first_doc,
                                               "n_ids": writer.total, "blocks": len(writer.index)}], _FILES)

    written = scratch.save(ordered.mapInArrow(write, "path string, first_doc long, n_ids long, blocks int"))
    # One row per file, so a single ordered window is small.
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _batches(documents: Iterable[tuple[int, int, bytes]], start: int) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for doc_id, at, ids in documents:
        rows.append((doc_id, start + at, len(ids) // 4, ids))
        held += len(ids) + 100
        if held > 1 << 23:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _DOCUMENTS)], schema=_DOCUMENTS)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _DOCUMENTS)], schema=_DOCUMENTS)


def read_token_files(files: DataFrame, blocks_per_task: int = BLOCKS_PER_TASK) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in ``files`` (path, blocks, start).

    ``start`` counts the ids of all documents before; ``ids`` are little-endian 32-bit numbers.
    Each task enters a file at a checkpoint of its own.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    yield from _batches(TokenFileReader(source).documents(first, first + blocks_per_task), start)

    parts = files.select("path", "start", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1, F.lit(blocks_per_task)))
                         .alias("first"))
    tasks = max(1, parts.count())
    return (parts.repartition(tasks, "path", "first").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def load_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer definition in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and list where reading them back finds each, with a checksum of its ids."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    files = write_token_files(docs, load_tokenizer(), END_ID, Scratch(spark, "token-files"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
