"""Text deliveries as one row per line, with the file's name and the line's number.

Spark may read a large file in several blocks.  A block's lines are numbered in the
order they are read, and the blocks before it in the file add their line counts,
so no file passes through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(file_name, line_no, line) of every line under ``paths``; numbers start at 1, lines end at a line feed."""
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        "_metadata.file_path", "_metadata.file_name", F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_path", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"))
    return (lines.join(blocks, ["file_path", "block"])
            .select("file_name", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line"))
