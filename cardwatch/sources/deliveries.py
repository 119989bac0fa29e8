"""Delivery bookkeeping: which files are pending and which comes next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import file_date_from_name, ts_lit
from cardwatch.specs import FILE_DATE_LIMIT


def pending_deliveries(file_names: DataFrame, table: str, mark: dt.datetime) -> DataFrame:
    """Files whose name contains ``table`` (any case) dated after ``mark``.

    ``file_names`` has a ``file_name`` column; the date is the DDMMYYYY after
    the last underscore.  Returns distinct (file_name, file_date).
    """
    names = file_names.select("file_name").distinct()
    dated = names.withColumn("file_date", file_date_from_name("file_name"))
    return dated.where(F.lower("file_name").contains(table.lower())
                       & (F.col("file_date") > ts_lit(mark))
                       & (F.col("file_date") < ts_lit(FILE_DATE_LIMIT)))


def oldest_delivery(pending: DataFrame) -> DataFrame:
    """The earliest pending delivery, ties broken by the smallest name (top-1)."""
    return pending.orderBy("file_date", "file_name").limit(1)
