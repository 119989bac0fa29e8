"""Database sources and sinks.

``extract_changed`` reads a source table in parallel slices of a numeric or
date column, with the incremental predicate written in the form the JDBC
source pushes into the database (``update > mark OR (update IS NULL AND
create > mark)``; a ``coalesce`` would be evaluated in Spark after a full
read).  ``append_table`` bulk-inserts in batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions.columns import changed_after


def read_table_parallel(spark: SparkSession, url: str, table: str, columns: Sequence[str],
                        partition_column: str | None = None, lower=None, upper=None,
                        partitions: int = 8, properties: dict | None = None,
                        custom_schema: str | None = None) -> DataFrame:
    """Chosen columns of a database table, read in ``partitions`` parallel slices."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
                   .option("preferTimestampNTZ", "true").option("fetchsize", "10000"))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                        .option("lowerBound", str(lower)).option("upperBound", str(upper))
                        .option("numPartitions", str(partitions)))
    return reader.load().select(*columns)


def extract_changed(spark: SparkSession, url: str, table: str, columns: Sequence[str],
                    mark: dt.datetime, **kwargs) -> DataFrame:
    """Rows changed after ``mark``, with the test pushed down to the database."""
    return read_table_parallel(spark, url, table, columns, **kwargs).where(changed_after(mark))


def append_table(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
                 properties: dict | None = None) -> None:
    """Bulk-append ``df`` into a database table, one batched insert stream per partition."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
                .option("batchsize", str(batch_size)).mode("append"))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
