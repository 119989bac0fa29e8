"""The prefix trie of conversations: which of them begin alike, and how far.

A node stands for one distinct sequence of first turns.  The trie is built from
its deepest level up: conversations that end at a depth meet the nodes that
survive from below, equal sequences merge, and the last turn is stripped for the
next round.  Every node's totals are complete when it is found, so one pass
gives both the nodes and what their subtrees hold.

A turn travels as a code of 20 bytes: the MD5 of role and text, and the text's
number of words.  A sequence is its turns' codes in a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.components import Scratch
from cardwatch.llm.source_mixing import word_count

CODE_BYTES = 20
# Ids are joined 2 ** ID_BITS at most to a piece before they are hashed in order.
ID_BITS = 12
BUSY_PARENTS = 1 << 10

NO_IDS = hashlib.sha256().hexdigest()
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _first_turns(depth: Column | str) -> Column:
    """The sequence of the first ``depth`` turns of ``path``."""
    return F.substring(F.col("path"), F.lit(1), (F.expr(depth) if isinstance(depth, str) else depth).cast("int") * CODE_BYTES)


def _words(depth: Column) -> Column:
    """Words of the turn at ``depth`` of ``path``, the last 4 bytes of its code."""
    count = F.substring(F.col("path"), depth.cast("int") * CODE_BYTES - 3, F.lit(4))
    return F.conv(F.hex(count), 16, 10).cast("long")


def turn_sequences(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) of every conversation in ``turns`` and, without turns, of all others in ``members``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    code = F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)),
                    F.lpad(F.hex(word_count(text)), 8, "0"))
    coded = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                         F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"),
                                  code.alias("code")).alias("turn"))
    if members is not None:
        coded = coded.unionByName(members.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    in_order = F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["code"])
    return (coded.where("conv_id is not null").groupBy("conv_id")
            .agg(F.unhex(F.array_join(in_order, "")).alias("path")))


def equal_conversations(sequences: DataFrame) -> DataFrame:
    """Each distinct sequence with its conversations: n_convs, the smallest conv_id, and ends_sha256.

    The hash covers all ids in ascending order and can't be split, so one task reads a
    sequence's ids; they come to it sorted, in pieces, and are never held together.
    """
    pieces = (sequences.groupBy("path", F.shiftright("conv_id", ID_BITS).alias("piece"))
              .agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                   F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    schema = pa.schema([("path", pa.binary()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("ends_sha256", pa.string())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, n, first, digest = None, 0, 0, hashlib.sha256()
        for batch in batches:
            done = []
            for next_path, next_n, next_first, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if next_path == path:
                    digest.update(b",")
                else:
                    if path is not None:
                        done.append((path, n, first, digest.hexdigest()))
                    path, n, first, digest = next_path, 0, next_first, hashlib.sha256()
                n += next_n
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if path is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (path, n, first, digest.hexdigest())))], schema)

    return (pieces.repartition("path").sortWithinPartitions("path", "piece").select("path", "n_convs", "conv_id", "ids")
            .mapInArrow(add_up, "path binary, n_convs long, conv_id long, ends_sha256 string"))


def with_own_depth(ended: DataFrame) -> DataFrame:
    """Adds ``at``: a depth from which no other sequence goes the same way, or the whole depth.

    Only depths that are powers of two are tried.  Below ``at`` a sequence forms a plain chain,
    which needs no merging, so the rounds are as many as the turns that conversations share
    (twice that at most), however long the longest one is.
    """
    tried = F.expr("transform(sequence(0, length(bin(depth)) - 1), k -> shiftleft(1L, k))")
    single = (ended.where("depth > 0").select("path", "conv_id", F.explode(tried).alias("at"))
              .groupBy(_first_turns("at").alias("start"), "at")
              .agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id")).where("n = 1")
              .groupBy("conv_id").agg(F.min("at").alias("at")))
    return ended.join(single, "conv_id", "left").withColumn("at", F.coalesce("at", "depth"))


def chain_nodes(ended: DataFrame) -> DataFrame:
    """The nodes of every sequence below its own depth ``at``: each has one child but the last."""
    turns = (ended.where("depth > at").withColumn("end", F.col("depth"))
             .withColumn("depth", F.explode(F.sequence(F.col("at") + 1, F.col("depth"))))
             .withColumn("words", _words(F.col("depth"))).drop("path"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    return turns.select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), "n_convs",
        (F.col("depth") < F.col("end")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.sum("words").over(below)).alias("saved_tokens"),
        F.when(F.col("depth") == F.col("end"), F.col("ends_sha256")).otherwise(NO_IDS).alias("ends_sha256"))


def merge_level(rows: DataFrame, depth: int) -> DataFrame:
    """The nodes at ``depth`` from the conversations that end there and the children that lost their last turn."""
    return (rows.groupBy("path")
            .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
                 F.max("ends_sha256").alias("ends_sha256"))
            .withColumn("depth", F.lit(depth).cast("long"))
            .withColumn("n_leaves", F.greatest("n_leaves", F.lit(1)))
            .withColumn("saved_tokens", F.col("saved_tokens")
                        + ((F.col("n_convs") - 1) * _words(F.lit(depth)) if depth else F.lit(0)))
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_IDS))))


def with_parents(nodes: DataFrame) -> DataFrame:
    """Adds each node's ``parent_conv_id``.

    The few parents with very many children are found through a broadcast: as each has more
    than 1 in BUSY_PARENTS of all nodes below it, there are fewer than BUSY_PARENTS of them.
    """
    keyed = nodes.withColumn("key", F.md5("path")).withColumn(
        "parent", F.when(F.col("depth") > 0, F.md5(_first_turns("depth - 1")))).drop("path")
    parents = keyed.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                   (F.col("n_children") * BUSY_PARENTS > nodes.count()).alias("busy"))
    busy = parents.where("busy").drop("busy")
    return (keyed.join(F.broadcast(busy), "parent")
            .unionByName(keyed.join(F.broadcast(busy), "parent", "left_anti")
                         .join(parents.where("not busy").drop("busy"), "parent", "left")))


def build_trie(turns: DataFrame, scratch: Scratch, members: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id, turn, role, text), from the textless root on.

    ``members`` (conv_id) may name conversations without turns; they end at the root.
    Returns for every node its smallest conversation, depth, the parent's smallest
    conversation, its conversations and children, the childless nodes in its subtree, the
    words that sharing saves in its subtree, and a hash of the ids that end in it.

    Null roles and texts are empty.  Turns are taken by number, null first, and equal numbers
    in a fixed order; repeated rows are turns of their own.  Rows without conv_id belong to no
    conversation.  One conversation's codes are held together, its texts never.  Without
    conversations there are no nodes.
    """
    ended = scratch.save(with_own_depth(
        equal_conversations(turn_sequences(turns, members))
        .withColumn("depth", F.expr(f"cast(octet_length(path) div {CODE_BYTES} as long)"))))
    chain = F.col("depth") > F.col("at")
    # Where a chain hangs below, the sequence arrives as a child that was cut to its own depth.
    below = F.aggregate(F.sequence(F.col("at") + 1, "depth"), F.lit(0).cast("long"), lambda total, depth: total + _words(depth))
    entering = scratch.save(ended.withColumn("below", below).select(
        _first_turns("at").alias("path"), "conv_id", "n_convs", chain.cast("long").alias("n_children"),
        chain.cast("long").alias("n_leaves"),
        F.when(chain, (F.col("n_convs") - 1) * F.col("below")).otherwise(0).alias("saved_tokens"),
        F.when(~chain, F.col("ends_sha256")).alias("ends_sha256"), "at"), partition_by="at")

    found, children = chain_nodes(ended).select(NODE_COLUMNS), None
    deepest = entering.agg(F.max("at")).first()[0]
    if deepest is None:
        return found
    levels = []
    for depth in range(deepest, -1, -1):
        rows = entering.where(F.col("at") == depth).drop("at")
        nodes = scratch.save(merge_level(rows if children is None else rows.unionByName(children), depth))
        levels.append(nodes)
        children = nodes.select(_first_turns("depth - 1").alias("path"), "conv_id", "n_convs",
                                F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                                F.lit(None).cast("string").alias("ends_sha256"))
    merged = levels[0]
    for nodes in levels[1:]:
        merged = merged.unionByName(nodes)
    return found.unionByName(with_parents(merged).select(NODE_COLUMNS))
