"""Quality classifier: a generalised additive model with pairwise interactions.

Each text is described by a few measures.  Boosting visits the measures in
turn, again and again, and adds a shallow tree of that one measure, so the model
ends as one lookup table per measure.  Afterwards the same is done for the pairs
of measures that explain most of what is left.  Scoring a text is adding up the
table entries of its bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text import Block, blocks, mix, prefix_hashes, range_hash
from cardwatch.tables import read_table

TRAINING_SAMPLE = 20_000
ACCEPT_SCORE = 0.3
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 150, 60, 6
RATE = 0.1
# Added to each leaf's curvature, so that leaves with few rows stay near zero.
DAMPING = 2.0

MEASURES = ("log_words", "word_length", "symbols", "upper_case", "digits", "punctuation", "exclamations",
            "foreign", "distinct_words", "same_as_previous", "short_words", "words_per_line", "repeated_lines")


def _flags(*characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(b"".join(characters))] = True
    return table


_SYMBOL = _flags(b"#*$%&|<>=_~^{}[]\\@+")
_UPPER = _flags(bytes(range(65, 91)))
_DIGIT = _flags(bytes(range(48, 58)))
_PUNCTUATION = _flags(b".,;:?'\"()-")
_EXCLAMATION = _flags(b"!")
_FOREIGN = _flags(bytes(range(192, 256)))


def measure(block: Block) -> np.ndarray:
    """One row of ``MEASURES`` per text; texts without words get zeros."""
    data, offsets = block.data, block.offsets
    starts, ends, firsts = block.words()
    n = np.diff(firsts)
    some = np.maximum(n, 1)
    text = np.repeat(np.arange(len(n)), n)
    sums = prefix_hashes(data)
    words = range_hash(sums, starts, ends)

    def per_word(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return (total[offsets[1:]] - total[offsets[:-1]]) / some

    def share(flags: np.ndarray) -> np.ndarray:
        return np.bincount(text[flags], minlength=len(n)) / some

    salt = mix(np.arange(1, len(n) + 1, dtype=np.uint64))
    _, first_words = np.unique(words ^ salt[text], return_index=True)
    same = np.zeros(len(words), dtype=bool)
    same[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])

    line_ends = np.union1d(np.flatnonzero(data == 10), offsets[1:])
    line_starts = np.concatenate(([0], line_ends[:-1]))[:len(line_ends)]
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_starts = line_starts + (data[line_starts] == 10)
    line_text = np.searchsorted(offsets, line_starts, side="right") - 1
    lines = np.maximum(np.bincount(line_text, minlength=len(n)), 1)
    _, first_lines = np.unique(range_hash(sums, line_starts, line_ends) ^ salt[line_text], return_index=True)
    return np.column_stack([
        np.log1p(n), np.bincount(text, weights=ends - starts, minlength=len(n)) / some,
        *[per_word(table[data]) for table in (_SYMBOL, _UPPER, _DIGIT, _PUNCTUATION, _EXCLAMATION, _FOREIGN)],
        np.bincount(text[first_words], minlength=len(n)) / some, share(same), share(ends - starts <= 3),
        n / lines, 1 - np.bincount(line_text[first_lines], minlength=len(n)) / lines])


@dataclass
class AdditiveModel:
    """Bin borders and lookup tables; the score is the sum of the table entries of a row's bins."""

    start: float
    borders: list[np.ndarray]
    tables: list[np.ndarray]
    pair_borders: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(rows), self.start)
        for column, borders, table in zip(rows.T, self.borders, self.tables, strict=True):
            total += table[np.searchsorted(borders, column, side="right")]
        coarse = [np.searchsorted(b, c, side="right") for c, b in zip(rows.T, self.pair_borders, strict=False)]
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[coarse[i] * PAIR_BINS + coarse[j]]
        return 1 / (1 + np.exp(-total))


def _quantiles(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _shallow_tree(gradient: np.ndarray, curvature: np.ndarray, splits: int = 2) -> np.ndarray:
    """Leaf values per bin of a tree that cuts ordered bins ``splits`` times at the best places."""
    g, h = np.concatenate(([0], np.cumsum(gradient))), np.concatenate(([0], np.cumsum(curvature)))
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + DAMPING)
    cuts = [0, len(gradient)]
    for _ in range(splits):
        found = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gains = gain(a, at) + gain(at, b) - gain(a, b)
                found.append((gains.max(), int(at[gains.argmax()])))
        if not found:
            break
        cuts = sorted([*cuts, max(found)[1]])
    leaves = [(g[b] - g[a]) / (h[b] - h[a] + DAMPING) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return np.repeat(leaves, np.diff(cuts))


def fit(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables by cyclic boosting of the logistic loss.

    Without rows, or with one label only, the model scores every text alike.
    """
    n_columns = rows.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    model = AdditiveModel(start, [np.zeros(0)] * n_columns, [np.zeros(1)] * n_columns)
    if len(set(labels.tolist())) < 2:
        return model
    model.borders = [_quantiles(c, BINS) for c in rows.T]
    model.tables = [np.zeros(len(b) + 1) for b in model.borders]
    bins = [np.searchsorted(b, c, side="right") for c, b in zip(rows.T, model.borders, strict=True)]
    total = np.full(len(rows), start)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, labels - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(ROUNDS):
        for at, table in zip(bins, model.tables, strict=True):
            step = RATE * _shallow_tree(*sums(at, len(table)))
            table += step
            total += step[at]

    model.pair_borders = [_quantiles(c, PAIR_BINS) for c in rows.T]
    coarse = [np.searchsorted(b, c, side="right") for c, b in zip(rows.T, model.pair_borders, strict=True)]
    size = PAIR_BINS * PAIR_BINS

    def left_over(pair: tuple[int, int]) -> float:
        g, h = sums(coarse[pair[0]] * PAIR_BINS + coarse[pair[1]], size)
        return float((g * g / (h + DAMPING)).sum())

    model.pairs = sorted(combinations(range(n_columns), 2), key=left_over, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros(size) for _ in model.pairs]
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
            at = coarse[i] * PAIR_BINS + coarse[j]
            g, h = sums(at, size)
            # A cell by cell step is a tree that splits on both measures.
            step = RATE * g / (h + DAMPING)
            table += step
            total += step[at]
    return model


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, label, measures) of ``docs`` (doc_id, label, text)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            values = measure(block)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()),
                                             pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), block.rows.column("label"), lists],
                                             ["doc_id", "label", "measures"])

    return docs.mapInArrow(rows, "doc_id long, label int, measures array<double>")


def train(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_SAMPLE) -> AdditiveModel:
    """Fit on at most ``sample`` labelled rows, picked by a hash of their id.

    ``labels`` holds (doc_id, label); rows without a label or document are ignored.
    """
    chosen = (labels.where("doc_id is not null and label is not null").groupBy("doc_id")
              .agg(F.min("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    found = (measured(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                      .select("doc_id", "label", "text")).orderBy("doc_id").toPandas())
    rows = np.array(found["measures"].tolist(), dtype=float).reshape(-1, len(MEASURES))
    return fit(rows, found["label"].to_numpy(dtype=float))


def classify(docs: DataFrame, model: AdditiveModel, accept: float = ACCEPT_SCORE) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``; null texts count as empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            scores = np.round(model.score(measure(block)), 6)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(scores), pa.array((scores >= accept).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(score, "doc_id long, score double, predicted int"))


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document stays out of training: one in ``parts``, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % parts == 0


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document with a model learnt from four fifths of the labels."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = (read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
              .where(~held_out(F.col("doc_id"), 5)))
    return (classify(docs, train(docs, labels))
            .select("doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "score", "predicted"))
