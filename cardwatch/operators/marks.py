"""High-water marks over ordered batches.

Loading batches in order, where each batch appends its rows past the current
mark and the mark then becomes the greatest value loaded, is a sequential
fold.  Because a batch can only raise the mark to its own maximum, the mark
before batch ``j`` is the running maximum of the earlier batches' maxima
(and the starting mark).  So every row's threshold comes from one small
aggregate per batch and a running max over that per-batch table, and all
batches are filtered in a single parallel pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import ts_lit


def batch_thresholds(rows: DataFrame, batch_col: str, value_col: str, start_mark: dt.datetime,
                     floor: dt.datetime | None = None) -> DataFrame:
    """Per batch: ``threshold`` (the mark it loads past) and ``mark_after``.

    ``floor`` is a value every mark after the first batch reaches anyway
    (for example the greatest value already in the fact).  The result has
    one row per batch, a table as small as the number of deliveries.
    """
    per_batch = rows.groupBy(batch_col).agg(F.max(value_col).alias("batch_max"))
    w_before = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    w_upto = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, 0)
    base = F.greatest(ts_lit(start_mark), ts_lit(floor)) if floor else ts_lit(start_mark)
    first = F.row_number().over(Window.orderBy(batch_col)) == 1
    threshold = F.when(first, ts_lit(start_mark)).otherwise(
        F.greatest(base, F.max("batch_max").over(w_before)))
    mark_after = F.greatest(base, F.max("batch_max").over(w_upto))
    return per_batch.select(batch_col, threshold.alias("threshold"), mark_after.alias("mark_after"))


def rows_past_marks(rows: DataFrame, batch_col: str, value_col: str, start_mark: dt.datetime,
                    floor: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows each batch appends, per-batch thresholds and marks)."""
    th = batch_thresholds(rows, batch_col, value_col, start_mark, floor)
    kept = (rows.join(th.select(batch_col, "threshold"), batch_col)
                .where(F.col(value_col) > F.col("threshold")).drop("threshold"))
    return kept, th
