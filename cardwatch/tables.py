"""Access to the warehouse tables a job reads.

Jobs take the folder that holds the tables as an argument; each table is a
Parquet dataset named after it.  Column selection happens right after the
read so that Spark prunes the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.specs import MARK_MISSING


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    """Read one warehouse table, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def stored_mark(marks: DataFrame, table: str, default: dt.datetime = MARK_MISSING) -> dt.datetime:
    """The stored high-water mark of ``table`` (names compare in any case).

    The mark table holds one row per (schema, table); the result is a single
    scalar, returned to the driver so that later scans can use it as a
    literal filter.
    """
    row = (marks.where(F.upper("table_name") == table.upper())
                .agg(F.max("last_update_dt").alias("m")).first())
    value = row["m"] if row else None
    return value if value is not None else default


def report_time(spark: SparkSession, folder: str) -> dt.datetime | None:
    """The report timestamp: the stored TRANSACTIONS mark."""
    marks = read_table(spark, folder, "load_marks")
    row = (marks.where(F.upper("table_name") == "TRANSACTIONS")
                .agg(F.max("last_update_dt").alias("m")).first())
    return row["m"] if row else None
