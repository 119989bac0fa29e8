"""Quality rules: counted base rules, then a log-likelihood ratio against trusted text.

The ratio compares two multinomials over hashed word unigrams and bigrams:
one estimated from documents that people marked as good (the trusted target),
one from the whole corpus.  A document's mean log ratio per n-gram tells
whether it reads more like the trusted text than like the rest.  Every document
is judged by a fixed threshold, so equal texts always get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text import Block, blocks, mix, prefix_hashes, range_hash, window_hashes
from cardwatch.tables import read_table

BUCKETS = 1 << 14
THRESHOLD = -0.06
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
ID_SPOTS = 1 << 22

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

SCORES = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, ratio double, kept boolean")


def _ngram_buckets(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and of every pair of neighbouring words of a block."""
    mask = np.uint64(BUCKETS - 1)
    return (words & mask).astype(np.int64), (window_hashes(words, 2) & mask).astype(np.int64)


def _per_text(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive borders."""
    sums = np.concatenate(([0], np.cumsum(flags)))
    return sums[borders[1:]] - sums[borders[:-1]]


def _keep_pairs_inside(firsts: np.ndarray, n_words: int) -> np.ndarray:
    """Which neighbouring word pairs lie inside one text."""
    inside = np.ones(max(0, n_words - 1), dtype=bool)
    last = firsts[1:-1] - 1
    inside[last[(last >= 0) & (last < len(inside))]] = False
    return inside


def rows_with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) whose doc_id is among ``ids``, shuffling few others.

    The hashes of all ids fill a table of fixed size, which every task holds.  Only texts that
    it lets through go to the exact join, which is planned alike at every size.
    """
    spot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(ID_SPOTS)).alias("spot")
    taken = np.zeros(ID_SPOTS, dtype=bool)
    taken[ids.select(spot).distinct().toArrow().column("spot").to_numpy()] = True
    held = docs.sparkSession.sparkContext.broadcast(np.packbits(taken))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = np.unpackbits(held.value).astype(bool)
        for batch in batches:
            yield batch.filter(pa.array(taken[batch.column("spot").to_numpy()])).select(["doc_id", "text"])

    possible = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", spot).mapInArrow(pick, "doc_id long, text string")
    return possible.join(ids.select("doc_id").hint("merge"), "doc_id", "left_semi")


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Hashed n-gram counts of ``docs`` (text).

    Each task adds up its own counts first, so the shuffle carries at most one row per bucket
    and task, and the driver gets one per bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, dtype=np.int64)
        for block in blocks(batches):
            words, firsts = block.word_hashes()
            single, pair = _ngram_buckets(words)
            totals += np.bincount(single, minlength=BUCKETS)
            totals += np.bincount(pair[_keep_pairs_inside(firsts, len(words))], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)], ["bucket", "n"])

    counts = np.zeros(BUCKETS)
    for bucket, n in (docs.select("text").mapInArrow(count, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        counts[bucket] = n
    return counts


def ngram_counts(docs: DataFrame, trusted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-gram counts of all documents and of the trusted ones.

    ``trusted`` holds distinct ``doc_id`` values.
    """
    return count_ngrams(docs), count_ngrams(rows_with_ids(docs, trusted))


def log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of target over corpus probability per bucket; all zero without trusted text."""
    if not target.sum():
        return np.zeros(BUCKETS)
    smooth = lambda counts: np.log((counts + 1.0) / (counts.sum() + BUCKETS))
    return smooth(target) - smooth(corpus)


def _judge(block: Block, ratios: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    """Counts, ratio and verdict of every text of a block."""
    data, offsets = block.data, block.offsets
    starts, ends, firsts = block.words()
    n_words = np.diff(firsts)
    text_of_word = np.repeat(np.arange(len(n_words)), n_words)
    sums = prefix_hashes(data)
    words = range_hash(sums, starts, ends)

    leading = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    word_chars = _per_text(leading[ends] - leading[starts], firsts)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(offsets[:-1], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.concatenate((line_starts[1:], [len(data)]))[:len(line_starts)]
    line_ends = line_ends - ((line_ends > line_starts) & (data[line_ends - 1] == 10))
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    text_of_line = np.searchsorted(offsets, line_starts, side="right") - 1
    salt = mix(np.arange(1, len(n_words) + 1, dtype=np.uint64))
    _, first_lines = np.unique(range_hash(sums, line_starts, line_ends) ^ salt[text_of_line], return_index=True)
    n_dup_lines = (np.bincount(text_of_line, minlength=len(n_words))
                   - np.bincount(text_of_line[first_lines], minlength=len(n_words)))

    covered = np.zeros(len(words) + 1, dtype=np.int64)
    windows = window_hashes(words, REPEAT_WINDOW)
    at = np.flatnonzero(text_of_word[:len(windows)] == text_of_word[REPEAT_WINDOW - 1:]) if len(windows) else \
        np.zeros(0, dtype=np.int64)
    keys = windows[at] ^ salt[text_of_word[at]]
    ordered = np.sort(keys)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(repeated):
        hits = at[repeated[np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)] == keys]
        np.add.at(covered, hits, 1)
        np.add.at(covered, hits + REPEAT_WINDOW, -1)
    n_repeat_words = _per_text(np.cumsum(covered[:-1]) > 0, firsts)

    single, pair = _ngram_buckets(words)
    inside = _keep_pairs_inside(firsts, len(words))
    evidence = ratios[single]
    evidence[:-1] += np.where(inside, ratios[pair], 0.0)
    total = np.concatenate(([0.0], np.cumsum(evidence)))
    n_grams = np.maximum(1, 2 * n_words - 1)
    ratio = np.round((total[firsts[1:]] - total[firsts[:-1]]) / n_grams, 6)

    failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": _per_text(_SYMBOL[data], offsets),
            "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words, "base_failed": failed,
            "ratio": ratio, "kept": ~failed & (ratio >= threshold)}


def score_documents(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """One row of counts, ratio and verdict per row of ``docs`` (doc_id, text).

    Null and empty texts have no words and fail the base rules.  Other columns
    of ``docs`` are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            judged = _judge(block, ratios, threshold)
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), *map(pa.array, judged.values())],
                                             ["doc_id", *judged])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, SCORES)


def keep_good_documents(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns and without a join."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield block.rows.filter(pa.array(_judge(block, ratios, threshold)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that people marked as good."""
    return read_table(spark, folder, "labels").where("quality = 1 and doc_id is not null").select("doc_id").distinct()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the base rules and by its likeness to trusted text."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return score_documents(docs, log_ratios(*ngram_counts(docs, trusted_documents(spark, folder))))
