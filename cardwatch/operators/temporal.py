"""Point-in-time operators over type-2 histories.

A history row is valid over ``[effective_from, effective_to]``, both ends
inclusive.  Joins always keep an equality on the (blank-stripped) key so that
Spark plans a hash or sort-merge join with the time test as a residual, never
a nested loop; adaptive execution broadcasts the history side only when its
measured size is below the broadcast threshold and splits skewed key
partitions otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import strip_key, ts_lit
from cardwatch.operators.sequences import time_slice
from cardwatch.specs import OPEN_END


def open_versions(hist: DataFrame, live_only: bool = True) -> DataFrame:
    """Versions still open (ending at the open end), by default undeleted only."""
    cond = F.col("effective_to") == ts_lit(OPEN_END)
    if live_only:
        cond = cond & (F.col("deleted_flg") == "N")
    return hist.where(cond)


def versions_at(hist: DataFrame, ts: dt.datetime | Column, live_only: bool = True) -> DataFrame:
    """Versions valid at ``ts``, both interval ends inclusive."""
    t = ts_lit(ts) if isinstance(ts, dt.datetime) else ts
    cond = (F.col("effective_from") <= t) & (t <= F.col("effective_to"))
    if live_only:
        cond = cond & (F.col("deleted_flg") == "N")
    return hist.where(cond)


def prefixed(hist: DataFrame, key: str, prefix: str, columns: Sequence[str],
             strip: bool = True) -> DataFrame:
    """History projected to ``columns`` renamed ``prefix + name`` plus a join key.

    The join key ``prefix + '_k'`` is the key without trailing blanks when
    ``strip`` is set, otherwise the key as stored.
    """
    k = strip_key(key) if strip else F.col(key)
    return hist.select(k.alias(f"{prefix}_k"), *[F.col(c).alias(f"{prefix}_{c}") for c in columns])


def as_of_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: str,
               at: Column, right_from: str, right_to: str, how: str = "left") -> DataFrame:
    """Join each left row to the right versions whose interval contains ``at``.

    ``left_key`` is an expression over the left side, ``right_key`` a column of
    the (already prefixed) right side.  A left row with no valid version keeps
    NULL right columns under ``how='left'``; several valid versions give
    several rows.
    """
    cond = (left_key == F.col(right_key)) & (F.col(right_from) <= at) & (at <= F.col(right_to))
    return left.join(right, cond, how)


def as_of_join_by_slice(left: DataFrame, right: DataFrame, left_key: Column, right_key: str,
                        at: Column, right_from: str, right_to: str, unit: str = "day") -> DataFrame:
    """``as_of_join`` for keys that hold a large share of the rows and have many versions.

    Versions are first dealt to the time slices in which their key has left
    rows.  The left rows then meet only the versions of their own slice, under a
    join key that holds the slice, so a hot key is spread over as many tasks as it has slices.
    """
    sliced = left.withColumns({"_as_key": left_key, "_as_slice": time_slice(at, unit)}).withColumn("_as_at", at)
    slices = sliced.select(F.col("_as_key").alias("_v_key"), F.col("_as_slice").alias("_v_slice")).distinct()
    in_slice = (time_slice(right_from, unit) <= F.col("_v_slice")) & (F.col("_v_slice") <= F.col(right_to))
    versions = slices.join(right, (F.col("_v_key") == F.col(right_key)) & in_slice)
    cond = ((F.col("_as_key") == F.col("_v_key")) & (F.col("_as_slice") == F.col("_v_slice"))
            & (F.col(right_from) <= F.col("_as_at")) & (F.col("_as_at") <= F.col(right_to)))
    return sliced.join(versions, cond, "left").drop("_as_key", "_as_slice", "_as_at", "_v_key", "_v_slice")
