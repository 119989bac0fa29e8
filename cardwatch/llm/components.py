"""Scratch tables and connected components for the near-duplicate operators."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.session import new_run_dir


class Scratch:
    """A fresh folder under the shared directory for the tables of one operator call.

    Written tables cut the lineage: losing an executor never repeats more than
    the step that was running.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder, self.count = spark, new_run_dir(spark, label), 0

    def save(self, frame: DataFrame, partition_by: str | None = None) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        frame.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(frame.schema).parquet(path)


def most_frequent(counted: DataFrame, bound: int) -> DataFrame:
    """The rows of ``counted`` with the greatest counts ``n``, ``bound`` at most.

    Counts are grouped by size, eight groups to a doubling, and whole groups are
    taken from the top.  So equal counts stay together, nothing is sorted, and
    the driver sees a few hundred numbers.
    """
    group = F.floor(F.log2("n") * 8)
    least, total = None, 0
    for row in sorted(counted.groupBy(group.alias("size")).count().collect(), reverse=True):
        total += row["count"]
        if total > bound:
            break
        least = row["size"]
    return counted.where(F.lit(False) if least is None else group >= least)


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach.

    Each round points every node at the smallest neighbour of itself and its
    neighbours, larger ones first and then smaller ones, so chains shrink by a
    constant factor and no task ever holds a whole component: neighbours are
    only reduced to their minimum.  Returns (node, component), both long;
    self-links and repeated edges are allowed.
    """
    edges = scratch.save(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a <> b").distinct())
    while True:
        # Larger neighbours of every node move to the node's smallest neighbour.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        # Then each node and its smaller neighbours move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                                 F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                                               .alias("e")).select("e.*").where("a <> b").distinct())
        new = scratch.save(small)
        same = new.count() == edges.count() and new.exceptAll(edges).isEmpty()
        edges = new
        if same:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def smallest_connected(ids: np.ndarray, links: Iterable[np.ndarray]) -> np.ndarray:
    """The smallest id connected with each id, given for some of them the positions that link together."""
    order = np.argsort(ids, kind="stable")
    label = np.empty(len(ids), dtype=np.int64)
    label[order] = np.arange(len(ids))
    for members in links:
        found = np.unique(label[members])
        if len(found) > 1:
            label[np.isin(label, found)] = found[0]
    return ids[order][label]
