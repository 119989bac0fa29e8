"""How the sources of a language differ in their words.

A term is a run of letters: one ``bytes.translate`` lowers A-Z and blanks every
other ASCII character, and ``bytes.split`` cuts the rest.  Each document's
``Counter`` adds to its source's sparse counts.  From these come smoothed term
shares per source, the distance of any two sources, and the terms that a source
uses more than its language does.  Shares are whole billionths, so all results
are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.components import Scratch
from cardwatch.llm.text import blocks
from cardwatch.tables import read_table

MIN_DOCS = 30
TOP_TERMS = 50
# A share is 1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * terms)).
SCALE = 1_000_000_000
SMOOTHING = 5
HELD_TERMS = 1 << 18
CELLS = 1 << 22

TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()),
                     ("docs", pa.int64())])


def term_counts(docs: DataFrame, held_terms: int = HELD_TERMS) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every term per (lang, source); nulls count as ''.

    A document without terms leaves its (lang, source) a row for the empty term, which never
    occurs.  Tasks add up the counts of ``held_terms`` terms at a time before they pass them on.
    """
    def rows(seen: dict, more: dict) -> pa.RecordBatch:
        columns = [[], [], [], [], []]
        for (lang, source), terms in seen.items():
            extra = more[lang, source]
            columns[0] += [lang] * len(terms)
            columns[1] += [source] * len(terms)
            columns[2] += [t.decode() for t in terms]
            columns[3] += [n + extra[t] if t else 0 for t, n in terms.items()]
            columns[4] += [n if t else 0 for t, n in terms.items()]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _COUNTS)], schema=_COUNTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, more = defaultdict(Counter), defaultdict(Counter)
        for block in blocks(batches):
            data = block.data.tobytes().translate(TERM_BYTES)
            keys = zip(block.rows.column("lang").to_pylist(), block.rows.column("source").to_pylist(), strict=True)
            for key, (a, b) in zip(keys, pairwise(block.offsets.tolist()), strict=True):
                terms = Counter(data[a:b].split())
                seen[key].update(terms.keys() or [b""])
                repeated = more[key]
                for term, n in terms.items():
                    if n > 1:
                        repeated[term] += n - 1
            if sum(map(len, seen.values())) > held_terms:
                yield rows(seen, more)
                seen, more = defaultdict(Counter), defaultdict(Counter)
        yield rows(seen, more)

    named = docs.select("text", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    return (named.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(count: str, total: str, terms: str) -> F.Column:
    """A smoothed share in billionths, in whole numbers throughout."""
    return F.expr(f"1 + (cast({SCALE} as decimal(20,0)) * ({count} + {SMOOTHING})) div ({total} + {SMOOTHING} * {terms})")


def _distances(rows: pa.Table) -> pa.Table:
    """Sum over some terms of how far the shares of each two sources of one language lie apart."""
    lang, sources = rows.column("lang")[0].as_py(), rows.column("source").combine_chunks().dictionary_encode()
    terms = rows.column("term").combine_chunks().dictionary_encode()
    source = sources.indices.to_numpy(zero_copy_only=False)
    absent = terms.indices.is_null().to_numpy(zero_copy_only=False)
    p = rows.column("p").to_numpy()
    matrix = np.zeros((len(sources.dictionary), len(terms.dictionary)), dtype=np.int64)
    matrix[source[absent]] = p[absent][:, None]
    matrix[source[~absent], terms.indices.drop_null().to_numpy()] = p[~absent]
    names = sources.dictionary.to_pylist()
    out = {"lang": [], "source": [], "item": [], "value": []}
    for k, name in enumerate(names):
        out["lang"] += [lang] * (len(names) - 1)
        out["source"] += [name] * (len(names) - 1)
        out["item"] += names[:k] + names[k + 1:]
        out["value"] += np.delete(np.abs(matrix - matrix[k]).sum(axis=1), k).tolist()
    return pa.table(out, pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()),
                                    ("value", pa.int64())]))


def divergence(docs: DataFrame, scratch: Scratch, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS,
               cells: int = CELLS) -> DataFrame:
    """Compare the (lang, source) groups of ``docs`` (text, lang, source); nulls count as ''.

    A language keeps the terms found in at least ``min_docs`` of its documents.  Returns lang,
    source, part, item, value and rank, the greatest value first and ties by item:

    * part ``pair``: for every other source of the language, the summed distance of all shares
      (0 if the language keeps no term),
    * part ``term``: the ``top_terms`` terms that the source uses more than its language does.

    Sources are compared in blocks of terms, about ``cells`` shares to a task, so neither a
    large language nor a large source lands in one task.  No documents give no rows.
    """
    counts = scratch.save(term_counts(docs))
    kept = (counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_docs).drop("docs"))
    known = scratch.save(counts.drop("docs").join(kept, ["lang", "term"]))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = scratch.save(
        counts.select("lang", "source").distinct()
        .join(known.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("terms") * F.count("*").over(Window.partitionBy("lang"))
                                                         / F.lit(cells)))))
    shares = (known.join(groups, ["lang", "source"])
              .select("lang", "source", "term", share("n", "total", "terms").alias("p"),
                      share("lang_n", "lang_total", "terms").alias("q"), "parts"))

    # Sources lack most terms: one row without a term gives the share of all that a source lacks.
    lacking = groups.select("lang", "source", F.lit(None).cast("string").alias("term"),
                            F.when(F.col("terms") > 0, share("0", "total", "terms")).otherwise(0).alias("p"),
                            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    dealt = (shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), "parts").alias("part"))
             .unionByName(lacking))
    pairs = (dealt.groupBy("lang", "part").applyInArrow(_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select("*", rank).select(columns)
            .unionByName(terms.withColumn("part", F.lit("term")).select("*", rank).where(F.col("rank") <= top_terms)
                         .select(columns)))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of all documents, language by language."""
    return divergence(read_table(spark, folder, "documents", ["text", "lang", "source"]), Scratch(spark, "divergence"))
