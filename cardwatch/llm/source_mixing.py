"""Mix sources to target weights.

Every document gets a hash-random key.  Inside a source, documents are taken in
key order until the source's budget of words is reached; a budget beyond the
source's size takes whole passes over it first.  Where the cut falls follows
from prefix sums over key ranges, so only the one range that holds the cut is
ever sorted and a source with most of the rows stays spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_PASSES = 2
KEY_RANGES = 1 << 12


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Target words per source from (source, source_size), one row per source.

    Sources in code point order, null last, take ``weights`` in turn and split
    ``share`` times all words by weight.  No target exceeds ``max_passes``
    times its source; what a full source can't take goes to the others by
    weight.  That fills sources in order of size per weight, so one ordered
    pass finds the level at which the rest share evenly.
    """
    ranked = sizes.withColumn("turn", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("turn") % len(weights) + 1).cast("int"))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    before, rest = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    return (ranked.select("source", "source_size", "turn", weight.alias("weight"),
                          (F.col("source_size") * float(max_passes)).alias("cap"))
            .withColumn("level", (F.sum("source_size").over(everyone) * share
                                  - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
            # The first source that isn't filled sets the level for all after it.
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"),
                                              F.struct(F.col("cap") / F.col("weight"), "turn", "level")))
                        .over(everyone)["level"])
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                max_passes: int = MAX_PASSES) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, source, text).

    Returns doc_id, size, source_size, target, passes (times taken) and taken
    (words taken).  The last document taken is the one whose middle lies below
    the budget, so a source misses its target by at most half a document.
    Null sources form a source of their own; null and empty texts have size 0
    and never use up budget.  Equal doc_ids are taken or left together.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    keyed = sized.withColumn("key", F.xxhash64(F.col("doc_id").cast("string"), F.lit("mix")))
    keyed = keyed.withColumn("range", F.pmod(F.shiftrightunsigned("key", 48), F.lit(KEY_RANGES)).cast("int"))
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = (source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                              weights, share, max_passes)
               .withColumn("full", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(F.lit(0)))
               .withColumn("budget", F.col("target") - F.col("full") * F.col("source_size")))
    so_far = F.sum("range_size").over(Window.partitionBy("source").orderBy("range"))
    cuts = (ranges.withColumn("start", so_far - F.col("range_size"))
            .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .drop("of"))
    # Ranges below the cut are taken whole and those above it left; F.broadcast is safe for
    # the one range per source that holds the cut, as sources are few.
    cuts = cuts.withColumn("extra", F.when(F.col("start") >= F.col("budget"), 0)
                           .when(F.col("start") + F.col("range_size") <= F.col("budget"), 1))
    placed = (keyed.withColumnsRenamed({"source": "s", "range": "r"})
              .join(cuts, F.col("s").eqNullSafe(F.col("source")) & (F.col("r") == F.col("range"))))
    whole = placed.where("extra is not null")
    within = F.sum("size").over(Window.partitionBy("source", "range").orderBy("key", "doc_id"))
    cut = (placed.where("extra is null")
           .withColumn("extra", F.when(F.col("start") + within - F.col("size") / 2 < F.col("budget"), 1).otherwise(0)))
    return (whole.unionByName(cut)
            .select("doc_id", "size", "source_size", "target", (F.col("full") + F.col("extra")).alias("passes"))
            .withColumn("taken", F.col("passes") * F.col("size")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: half as many words again as there are, by source weight."""
    return mix_sources(read_table(spark, folder, "documents", ["doc_id", "source", "text"]))
