"""Exact Jaccard join of documents on word shingles with a token-group matrix.

Documents with equal shingle sets are folded into one.  Two different sets as
similar as asked must share one of their rarest shingles.  Of the documents that
do, a small profile of each set bounds how much they can overlap.  Documents
that this leaves connected, directly or through others, form a family; all
similar pairs lie inside families.  Inside a family similar documents are put into
small groups, and each group keeps the union of its members' shingles.  A
document's overlap with that union bounds its overlap with every member, so only
groups whose bound suffices are opened and compared member by member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.components import Scratch, connected_components, most_frequent, smallest_connected
from cardwatch.llm.text import as_long, blocks, mix, shingle_sets
from cardwatch.tables import read_table

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
# A shingle counts as common if so many of a task's texts share it.
COMMON_AT = 2
# Documents that share one rare shingle are compared by profile up to this number.
LONG_RUN = 4096
COMMON_TABLE = 1 << 19
COUNTED_SHINGLES = 1 << 22
SLICE_ROWS = 512
GROUP_ROWS = 16
COLUMNS = 1 << 13


def common_shingles(docs: DataFrame, scratch: Scratch, table_size: int = COMMON_TABLE) -> np.ndarray:
    """Shingles that many texts share, from the least to the most common.

    Only the order in which shingles are tried depends on this table, never a
    result, so its bounded size costs at most time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen, size = [], set(), 0
        for block in blocks(batches):
            for shingles in shingle_sets(block, SHINGLE_WORDS):
                key = (len(shingles), int(shingles.sum())) if len(shingles) else None
                if key and key not in seen:
                    seen.add(key)
                    held.append(shingles)
                    size += len(shingles)
            if size >= COUNTED_SHINGLES:
                yield counted(held)
                held, seen, size = [], set(), 0
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        ordered = np.sort(np.concatenate(held))
        starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        sizes = np.diff(np.append(starts, len(ordered)))
        often = sizes >= COMMON_AT
        return pa.RecordBatch.from_arrays([pa.array(as_long(ordered[starts[often]])), pa.array(sizes[often])],
                                          ["shingle", "n"])

    counts = scratch.save(docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle")
                          .agg(F.sum("n").alias("n")))
    found = most_frequent(counts, table_size).toArrow()
    shingles, n = found.column("shingle").to_numpy().view(np.uint64), found.column("n").to_numpy()
    return shingles[np.lexsort((shingles, n))]


def profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of about half as many parts; parts come in powers of two."""
    parts = 1 << max(0, (len(shingles) // 2).bit_length() - 1)
    return np.minimum(np.bincount((shingles & np.uint64(parts - 1)).astype(np.int64), minlength=parts),
                      255).astype(np.uint8).tobytes()


def document_sets(docs: DataFrame, common: Broadcast) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, profile, rarest) of every document.

    ``set_a`` and ``set_b`` name the set with 128 bits; ``rarest`` are the
    shingles to try.

    A set of n shingles must share one of its ``n - needed + 1`` rarest with
    every set that it overlaps in ``needed``.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(common.value)
        table = common.value[order]
        for block in blocks(batches):
            sets = shingle_sets(block, SHINGLE_WORDS)
            sizes = np.array([len(s) for s in sets])
            tried = np.where(sizes > 0, sizes - (LEAST_PERCENT * sizes + 99) // 100 + 1, 0)
            rarest = []
            for shingles, n in zip(sets, tried.tolist(), strict=True):
                if n and len(table):
                    at = np.minimum(np.searchsorted(table, shingles), len(table) - 1)
                    often = table[at] == shingles
                    if often[:n].any():
                        late = shingles[often][np.argsort(order[at[often]])]
                        shingles = np.concatenate((shingles[~often], late))
                rarest.append(shingles[:n])
            names = [np.array([(mix(s ^ np.uint64(salt))).sum() for s in sets], dtype=np.uint64) for salt in (1, 2)]
            ends = np.concatenate(([0], np.cumsum(tried)))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(sizes), *(pa.array(as_long(x)) for x in names),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(as_long(np.concatenate(rarest)))),
                 pa.array([profile(s) for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "rarest", "profile"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(describe, "doc_id long, n_shingles long, set_a long, set_b long, rarest array<long>, "
                                  "profile binary"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray, bool]]:
    """Cut sorted rows into runs of equal first columns; yields columns, run starts, and a mark.

    A run that goes on in the next batch is held back, unless it is long
    already: then it is handed out in parts that all begin with its first row,
    and the mark says that the first run is such a part.
    """
    held, is_part = None, False
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
        if not len(columns[0]):
            continue
        starts = np.flatnonzero(np.concatenate(([True], columns[0][1:] != columns[0][:-1])))
        last = starts[-1]
        if last:
            yield [c[:last] for c in columns], starts[:-1], is_part
            is_part = False
        held = [c[last:] for c in columns]
        if len(held[0]) > LONG_RUN:
            yield held, np.zeros(1, dtype=np.int64), True
            held, is_part = [c[:1] for c in held], True
    if held is not None:
        yield held, np.zeros(1, dtype=np.int64), is_part


def sharing_documents(tried: DataFrame) -> DataFrame:
    """(run, doc_id, leader) of documents in ``tried`` (shingle, doc_id) that share a shingle.

    ``run`` names the set of documents that share it, so shingles shared by the
    same documents give the same rows.  In long runs ``leader`` is one document
    to link all others with, and null otherwise.
    """
    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, docs), starts, is_part in _runs(batches):
            lengths = np.diff(np.append(starts, len(docs)))
            is_long = lengths > LONG_RUN
            is_long[0] |= is_part
            is_long = np.repeat(is_long, lengths)
            names = np.repeat(np.add.reduceat(mix(docs.view(np.uint64)), starts), lengths)
            leaders, lengths = np.repeat(docs[starts], lengths), np.repeat(lengths, lengths)
            shared = lengths > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(as_long(names[shared])), pa.array(docs[shared]),
                 pa.array(leaders[shared], mask=~is_long[shared])], ["run", "doc_id", "leader"])

    return (tried.select("shingle", "doc_id").repartition("shingle").sortWithinPartitions("shingle")
            .mapInArrow(share, "run long, doc_id long, leader long").distinct())


def _possible_links(docs: np.ndarray, sizes: np.ndarray, profiles: np.ndarray) -> Iterator[tuple[int, int]]:
    """Enough pairs to connect all documents of a run whose profiles allow the similarity asked for."""
    order = np.argsort(sizes, kind="stable")
    docs, sizes = docs[order], sizes[order]
    counts = [np.frombuffer(profiles[k], dtype=np.uint8) for k in order]
    label = np.arange(len(docs))
    ends = np.searchsorted(100 * sizes, 10_000 * sizes // LEAST_PERCENT, side="right")
    for k in range(len(docs) - 1):
        others = np.arange(k + 1, ends[k])
        others = others[label[others] != label[k]]
        if not len(others):
            continue
        own = counts[k].astype(np.int64)
        folded = np.array([counts[o].reshape(-1, len(own)).sum(axis=0) for o in others])
        overlap = np.minimum(folded, own).sum(axis=1)
        near = others[100 * overlap >= LEAST_PERCENT * (sizes[k] + sizes[others] - overlap)]
        for other in near:
            if label[other] != label[k]:
                yield docs[k], docs[other]
                label[label == label[other]] = label[k]


def possible_links(runs: DataFrame) -> DataFrame:
    """Links (a, b) that connect all possibly similar documents of ``runs`` (run, doc_id, n_shingles, profile)."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, docs, sizes, profiles), starts, _ in _runs(batches):
            ends = np.append(starts[1:], len(docs))
            pairs = {pair for a, b in zip(starts, ends, strict=True) if b - a > 1
                     for pair in _possible_links(docs[a:b], sizes[a:b], profiles[a:b])}
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.int64()),
                                              pa.array([p[1] for p in pairs], pa.int64())], ["a", "b"])

    return (runs.select("run", "doc_id", "n_shingles", "profile").repartition("run").sortWithinPartitions("run")
            .mapInArrow(link, "a long, b long"))


class TokenGroupMatrix:
    """Shingle sets as rows over the shingles that at least two of them share.

    Rows stand in an order that brings similar sets together, and each
    ``GROUP_ROWS`` of them form a group.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        tokens = np.concatenate(sets)
        rows = np.repeat(np.arange(len(sets)), self.sizes)
        _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        shared = counts[codes] > 1
        column = np.cumsum(counts > 1) - 1
        self.rows, self.codes = rows[shared], column[codes[shared]]
        order = np.argsort(self.codes, kind="stable")
        self.rows, self.codes = self.rows[order], self.codes[order]
        self.starts = np.arange(0, len(sets), GROUP_ROWS)

    def parts(self) -> Iterator[np.ndarray]:
        """The matrix, some columns at a time."""
        borders = np.searchsorted(self.codes, np.arange(0, (self.codes[-1] if len(self.codes) else 0) + COLUMNS + 1,
                                                        COLUMNS))
        for k, (a, b) in enumerate(zip(borders[:-1], borders[1:], strict=True)):
            if b > a:
                part = np.zeros((len(self.sizes), COLUMNS), dtype=np.float32)
                part[self.rows[a:b], self.codes[a:b] - k * COLUMNS] = 1
                yield part

    def links(self, least_percent: int) -> np.ndarray:
        """Which pairs of sets are similar enough, as a square matrix without its diagonal."""
        n = len(self.sizes)
        bound = np.zeros((n, len(self.starts)), dtype=np.float32)
        for part in self.parts():
            bound += part @ np.maximum.reduceat(part, self.starts, axis=0).T
        opened = 100 * bound >= least_percent * self.sizes[:, None]
        overlap = np.zeros((n, n), dtype=np.float32)
        for part in self.parts():
            for group, start in enumerate(self.starts):
                rows = np.flatnonzero(opened[:, group])
                overlap[rows, start:start + GROUP_ROWS] += part[rows] @ part[start:start + GROUP_ROWS].T
        union = self.sizes[:, None] + self.sizes - overlap
        close = 100 * overlap.astype(np.float64) >= least_percent * union
        np.fill_diagonal(close, False)
        return close


def _join_slices(table: pa.Table) -> pa.Table:
    """Links between the documents of one slice, or across two, and the smallest document each is connected with."""
    table = table.sort_by([("tag", "ascending"), ("doc_id", "ascending")])
    sets = [s for block in blocks(iter(table.combine_chunks().to_batches())) for s in
            shingle_sets(block, SHINGLE_WORDS)]
    close = TokenGroupMatrix(sets).links(LEAST_PERCENT)
    part = table.column("part").to_numpy()
    if table.column("i")[0] != table.column("j")[0]:
        close &= part[:, None] != part
    ids, copies = table.column("doc_id").to_numpy(), table.column("copies").to_numpy()
    roots = smallest_connected(ids, (np.append(np.flatnonzero(row), k) for k, row in enumerate(close) if row.any()))
    return pa.table({"doc_id": ids, "links": close @ copies, "root": roots})


def family_slices(families: DataFrame) -> DataFrame:
    """Deal each family of ``families`` (doc_id, family, copies, tag) into slices and pair these up.

    Slice ``i`` meets slice ``j`` once; links inside a slice are found where it
    meets itself.  Hashed ids make slices of like size, however many documents
    share a shingle.
    """
    slices = F.ceil(F.col("n") / SLICE_ROWS).cast("int")
    return (families.join(families.groupBy("family").agg(F.count("*").alias("n")), "family")
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), slices).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
            .select("doc_id", "family", "copies", "tag", "part", F.least("part", "other").alias("i"),
                    F.greatest("part", "other").alias("j")))


def similar_documents(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Link the rows of ``docs`` (doc_id, text) whose shingle sets are similar enough.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by
    links) and n_links.  A document with fewer than five words has its whole
    word sequence as its only shingle.  Null and wordless texts have none and
    link with nothing.  doc_ids must be distinct; other columns are ignored.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, scratch))
    sets = scratch.save(document_sets(docs, common))
    named = ["n_shingles", "set_a", "set_b"]
    firsts = scratch.save(sets.where("n_shingles > 0").groupBy(*named)
                          .agg(F.min(F.struct("doc_id", "rarest", "profile")).alias("first"), F.count("*").alias("copies"))
                          .select(*named, "first.*", "copies"))
    runs = scratch.save(sharing_documents(firsts.select(F.explode("rarest").alias("shingle"), "doc_id")))
    links = (possible_links(runs.where("leader is null").join(firsts, "doc_id"))
             .unionByName(runs.where("leader is not null").select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))))
    families = scratch.save(connected_components(links, scratch)
                            .withColumnsRenamed({"node": "doc_id", "component": "family"})
                            .join(firsts.select("doc_id", "copies", F.get("rarest", F.lit(0)).alias("tag")), "doc_id"))
    found = scratch.save(docs.select("doc_id", "text").join(family_slices(families).hint("shuffle_hash"), "doc_id")
                         .groupBy("family", "i", "j")
                         .applyInArrow(_join_slices, "doc_id long, links long, root long"))
    components = connected_components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")), scratch)
    linked = (firsts.select(*named, F.col("doc_id").alias("first"), "copies")
              .join(found.groupBy(F.col("doc_id").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
              .join(components.withColumnRenamed("node", "first"), "first", "left"))
    return (sets.select("doc_id", *named).join(linked, named, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"),
                    F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, from exact similarities of all of them."""
    return similar_documents(read_table(spark, folder, "documents", ["doc_id", "text"]), Scratch(spark, "jaccard"))
