"""Remove passages that an earlier document already contains.

A byte goes if it belongs to a string of ``length`` bytes that also starts in a
document with a smaller id.  Only beginnings of ``length`` bytes matter, so
suffixes are sorted to that depth; of equal ones the earliest document keeps its
bytes.  No longest-previous-factor array is needed for that.

Sorting all suffixes of a corpus would be wasteful, as most occur once.  Each
string of ``length`` bytes is therefore filed under the smallest hash of the
shorter strings inside it, its anchor; equal strings have equal anchors.  Only
suffixes whose anchor occurs in different texts are sorted.  Anchors need few
bytes, and each task sorts the suffixes of its own anchors.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.components import Scratch
from cardwatch.llm.text import Block, as_long, blocks, mix, prefix_hashes, range_hash
from cardwatch.tables import read_table

LENGTH = 50
GRAM = 20
# Text whose anchors one task compares, and text whose anchors one row packs.
PART_BYTES = 48 << 20
PACKED_BYTES = 16 << 20
_SPAN = LENGTH - GRAM + 1


def _anchors(block: Block, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, anchors and texts of runs of neighbouring suffixes that have one anchor.

    A run never has more than ``_SPAN`` suffixes, so those of one run overlap.
    """
    n = len(block.data) - LENGTH + 1
    if n <= 0:
        none = np.zeros(0, dtype=np.int64)
        return none, none.view(np.uint64), none
    at = np.arange(len(block.data) - GRAM + 1)
    least = range_hash(sums, at, at + GRAM)
    width = 1
    while 2 * width <= _SPAN:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[_SPAN - width:_SPAN - width + n])
    sizes = np.diff(block.offsets)
    text = np.repeat(np.arange(len(sizes)), sizes)[:n]
    inside = at[:n] + LENGTH <= block.offsets[text + 1]
    change = np.ones(n, dtype=bool)
    change[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(change)
    lengths = np.diff(np.append(starts, n))
    cuts = -(-lengths // _SPAN)
    starts = np.repeat(starts, cuts) + _SPAN * (np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts))
    starts = starts[inside[starts]]
    return starts, least[starts], text[starts]


def packed_anchors(docs: DataFrame, parts: int) -> DataFrame:
    """(part, doc_ids, texts, counts, anchors): the distinct anchors of many texts, packed by hash range."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for block in blocks(batches):
            sums = prefix_hashes(block.data)
            _, anchors, text = _anchors(block, sums)
            names = range_hash(sums, block.offsets[:-1], block.offsets[1:])
            held.append((block.rows.column("doc_id").to_numpy(), names, anchors, text))
            size += len(block.data)
            if size >= PACKED_BYTES:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)

    def packed(held: list[tuple]) -> pa.RecordBatch:
        doc_ids, names = np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])
        shift = np.cumsum([0] + [len(h[0]) for h in held[:-1]])
        anchors = np.concatenate([h[2] for h in held])
        text = np.concatenate([h[3] + k for h, k in zip(held, shift, strict=True)])
        # Of texts that repeat within the pack, the earliest document stands for all.
        order = np.lexsort((doc_ids, names))
        new = np.zeros(len(names), dtype=bool)
        new[order] = np.concatenate(([True], names[order][1:] != names[order][:-1]))
        anchors, text = anchors[new[text]], text[new[text]]
        part = (anchors >> np.uint64(40)) % np.uint64(parts)
        order = np.lexsort((text, part))
        anchors, text, part = anchors[order], text[order], part[order]
        rows = {"part": [], "doc_ids": [], "texts": [], "counts": [], "anchors": []}
        borders = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))) if len(part) else []
        for a, b in zip(borders, [*borders[1:], len(part)], strict=True):
            own, counts = np.unique(text[a:b], return_counts=True)
            for name, value in zip(rows, (int(part[a]), doc_ids[own].tobytes(), names[own].tobytes(),
                                          counts.astype(np.uint32).tobytes(), anchors[a:b].tobytes()), strict=True):
                rows[name].append(value)
        types = [pa.int64(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), types, strict=True)], [*rows])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(pack, "part long, doc_ids binary, texts binary, counts binary, anchors binary"))


def _shared(table: pa.Table) -> pa.Table:
    """(doc_id, anchors) of the anchors of one part that occur in different texts."""
    unpack = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)
    counts, anchors = unpack("counts", np.uint32), unpack("anchors", np.uint64)
    docs, texts = np.repeat(unpack("doc_ids", np.int64), counts), np.repeat(unpack("texts", np.uint64), counts)
    order = np.argsort(anchors)
    anchors, docs, texts = anchors[order], docs[order], texts[order]
    starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    differ = np.minimum.reduceat(texts, starts) != np.maximum.reduceat(texts, starts)
    shared = np.repeat(differ, np.diff(np.append(starts, len(anchors))))
    anchors, docs = anchors[shared], docs[shared]
    order = np.argsort(docs, kind="stable")
    own, firsts = np.unique(docs[order], return_index=True)
    return pa.table({"doc_id": own, "anchors": pa.ListArray.from_arrays(
        pa.array(np.append(firsts, len(docs)), pa.int32()), pa.array(as_long(anchors[order])))})


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of suffixes with a shared anchor: (anchor, doc_id, start, bytes) for rows with anchors."""
    for block in blocks(b.filter(b.column("anchors").is_valid()) for b in batches):
        starts, anchors, text = _anchors(block, prefix_hashes(block.data))
        lists = block.rows.column("anchors")
        salt = mix(np.arange(1, len(lists) + 1, dtype=np.uint64))
        wanted = np.sort(lists.flatten().to_numpy().view(np.uint64)
                         ^ np.repeat(salt, lists.value_lengths().to_numpy()))
        keys = anchors ^ salt[text]
        # A run ends where the next begins, or with the last suffix of its text.
        ends = np.minimum(np.append(starts[1:], len(block.data)), block.offsets[text + 1] - LENGTH + 1)
        ends = np.minimum(ends, starts + _SPAN) + LENGTH - 1
        hit = wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys if len(wanted) else \
            np.zeros(len(keys), dtype=bool)
        starts, ends, anchors, text = starts[hit], ends[hit], anchors[hit], text[hit]
        sizes = ends - starts
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        picked = block.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
        pieces = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int32)),
                                                                 pa.py_buffer(picked)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(as_long(anchors)), block.rows.column("doc_id").take(pa.array(text)),
             pa.array(starts - block.offsets[text]), pieces], ["anchor", "doc_id", "start", "bytes"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, start, end) of bytes with a previous factor of full length, from rows in (anchor, doc_id) order.

    Of the anchor at a batch's end, each distinct suffix stays in memory with
    its first document; whole groups of documents never do.
    """
    kind = f"S{LENGTH}"
    held_anchor, held, held_docs = None, np.zeros(0, dtype=kind), np.zeros(0, dtype=np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors, docs, starts = (batch.column(k).to_numpy() for k in range(3))
        pieces = batch.column(3)
        data = np.frombuffer(b"".join(pieces.to_pylist()), dtype=np.uint8)
        sizes = np.diff(np.frombuffer(pieces.buffers()[1], dtype=np.int32)
                        [pieces.offset:pieces.offset + len(pieces) + 1]).astype(np.int64)
        counts = sizes - LENGTH + 1
        run = np.repeat(np.arange(len(counts)), counts)
        begins = np.cumsum(sizes) - sizes
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        suffixes = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[begins[run] + within]
        suffixes = np.ascontiguousarray(suffixes).view(kind).ravel()
        if anchors[0] != held_anchor:
            held, held_docs = held[:0], held_docs[:0]
        n_held = len(held)
        suffixes, owners = np.concatenate((held, suffixes)), np.concatenate((held_docs, docs[run]))
        # Documents come in order, so among equal suffixes the first in a stable order is the earliest.
        order = np.argsort(suffixes, kind="stable")
        ordered = suffixes[order]
        first = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        earliest = np.empty_like(owners)
        earliest[order] = owners[order][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
        repeated = (owners > earliest)[n_held:]

        last_row = anchors[run] == anchors[-1]
        keep = np.concatenate((np.full(n_held, held_anchor == anchors[-1]), last_row))
        firsts = np.zeros(len(order), dtype=bool)
        firsts[order[first]] = True
        held_anchor, held, held_docs = anchors[-1], suffixes[keep & firsts], owners[keep & firsts]

        at, row = within[repeated], run[repeated]
        borders = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1]))) if len(row) else row
        rows = row[borders]
        ends = at[np.append(borders[1:], len(row)) - 1] if len(row) else at
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[rows]), pa.array(starts[rows] + at[borders]), pa.array(starts[rows] + ends + LENGTH)],
            ["doc_id", "start", "end"])


def repeated_spans(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """(doc_id, spans) of the bytes to remove from ``docs`` (doc_id, text), unordered and overlapping.

    A text equal to an earlier one is a single span and is not searched.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named = scratch.save(texts.select("doc_id", F.octet_length("text").cast("long").alias("size"),
                                      F.sha2("text", 256).alias("name")))
    total = named.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    parts = max(docs.sparkSession.sparkContext.defaultParallelism * 2, math.ceil(total / PART_BYTES))
    firsts = named.where(F.col("size") >= LENGTH).groupBy("name").agg(F.min("doc_id").alias("first"))
    copies = scratch.save(named.join(firsts, "name").where("doc_id > first")
                          .select("doc_id", F.lit(0).cast("long").alias("start"), F.col("size").alias("end")))
    shared = scratch.save(packed_anchors(docs, parts).groupBy("part")
                          .applyInArrow(_shared, "doc_id long, anchors array<long>")
                          .join(copies.select("doc_id"), "doc_id", "left_anti")
                          .groupBy("doc_id").agg(F.flatten(F.collect_list("anchors")).alias("anchors")))
    repeats = (docs.select("doc_id", "text").join(shared.hint("shuffle_hash"), "doc_id", "left")
               .mapInArrow(_suffixes, "anchor long, doc_id long, start long, bytes binary")
               .repartition("anchor").sortWithinPartitions("anchor", "doc_id")
               .mapInArrow(_repeats, "doc_id long, start long, end long"))
    return (repeats.unionByName(copies).groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def merged_spans(spans: np.ndarray) -> np.ndarray:
    """Maximal runs covered by ``spans`` (start, end), in order."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate(([True], spans[1:, 0] > reach[:-1]))
    starts = np.flatnonzero(new)
    return np.column_stack((spans[starts, 0], reach[np.append(starts[1:], len(spans)) - 1]))


def _cut(batch: pa.RecordBatch, text: str, spans: str) -> Iterator[tuple[bytes, np.ndarray]]:
    """What is left of each text, and the runs removed from it."""
    lists = batch.column(spans)
    flat = lists.flatten()
    pairs = np.column_stack([flat.field(k).to_numpy() for k in range(2)]) if len(flat) else np.zeros((0, 2), np.int64)
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    for value, end, start in zip(batch.column(text), ends, np.concatenate(([0], ends[:-1])), strict=True):
        data = (value.as_py() or "").encode()
        runs = merged_spans(pairs[start:end])
        kept, at = [], 0
        for a, b in runs.tolist():
            kept.append(data[at:a])
            at = b
        yield b"".join([*kept, data[at:]]), runs


def deduplicate_passages(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut out of ``text``; all other columns stay.

    Null texts stay null and empty ones empty.  A cut inside a character drops
    what is left of it.  Where ``docs`` has a column ``n_chars``, it follows the text.
    """
    schema, spans = docs.schema, "spans of repeated bytes"

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if old is None else left.decode("utf-8", "ignore") for (left, _), old in
                     zip(_cut(batch, "text", spans), batch.column("text").to_pylist(), strict=True)]
            columns = {f.name: batch.column(f.name) for f in schema}
            columns["text"] = pa.array(texts, pa.string())
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts],
                                              columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    found = repeated_spans(docs, scratch).withColumnRenamed("spans", spans)
    return docs.join(found.hint("shuffle_hash"), "doc_id", "left").mapInArrow(clean, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier ones already hold, with a digest of the rest."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(left), int((runs[:, 1] - runs[:, 0]).sum()), len(runs), hashlib.sha256(left).hexdigest())
                    for left, runs in _cut(batch, "text", "spans")]
            left, removed, runs, digests = (list(c) for c in zip(*rows, strict=True)) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([a + b for a, b in zip(left, removed, strict=True)], pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return (docs.join(repeated_spans(docs, Scratch(spark, "repeats")).hint("shuffle_hash"), "doc_id", "left")
            .mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
