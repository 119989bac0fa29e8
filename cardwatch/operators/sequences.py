"""Per-key ordered sequences that stay parallel when one key is huge.

A plain ``Window.partitionBy(card)`` sends all rows of a card to one task; a
corporate card holding a third of all operations would then run in a single
task.  These operators split long sequences into time slices (an hour by
default), do the window work per (key, slice), and stitch the slices back
together with a small *carry*: for each slice, the last ``depth`` rows that
precede it.  The carry is computed from at most ``depth`` rows per slice, so
its size is bounded by ``depth`` times the number of (key, slice) pairs and
no task ever holds more than one slice of one key.  Most keys have few rows;
looking back keeps those whole, as their carry would be as large as the rows.

The per-slice frame feeds both the carry and the final join.  It is not
cached: re-reading the pruned input is about as costly as writing a cache of
it, and nothing is left held in executor memory after the job.

Counting operators use partial (map-side) aggregation per slice and a running
sum over slices instead of one window over the whole key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = "_sq_key"
_SLICE = "_sq_slice"
_POS = "_sq_pos"
_LEN = "_sq_len"
_GROUP = "_sq_group"
_RANK = "_sq_rank"


# Slice width for per-card sequences.  An hour keeps even a card with a third
# of many years of operations to small slices; light cards are unaffected.
SLICE_UNIT = "hour"
# Keys with more rows than this are sliced where rows look back.
WHOLE_KEY_ROWS = 20_000


def time_slice(ts: str | Column, unit: str | None = None) -> Column:
    """The slice of a row: its ordering timestamp truncated to ``unit`` (default ``SLICE_UNIT``)."""
    return F.date_trunc(unit or SLICE_UNIT, F.col(ts) if isinstance(ts, str) else ts).cast("timestamp_ntz")


def day_slice(ts: str | Column) -> Column:
    """Slicing by calendar day."""
    return time_slice(ts, "day")


def crowded_keys(df: DataFrame, key: Column) -> DataFrame:
    """(``_sq_crowded``) of the keys with more rows than one task should order; one key per ``WHOLE_KEY_ROWS`` rows at most."""
    return (df.groupBy(key.alias("_sq_crowded")).agg(F.count(F.lit(1)).alias("_sq_n"))
              .where((F.col("_sq_n") > WHOLE_KEY_ROWS) & F.col("_sq_crowded").isNotNull()).select("_sq_crowded"))


def previous_rows(df: DataFrame, key: Column, order: Sequence[Column | str], values: Mapping[str, Column],
                  depth: int, slice_by: Column, crowded: DataFrame | None = None,
                  first_of: Column | None = None) -> DataFrame:
    """Add ``<name>_<i>``: the value ``i`` rows earlier in the key's order.

    ``order`` must be a total order up to rows that are interchangeable, and
    ``slice_by`` must never decrease along it (for example the day of the
    first order column).  ``i`` runs from 1 to ``depth``; a row with fewer
    predecessors gets NULL.  ``crowded`` names the keys to slice if a cheaper
    frame than ``df`` tells them (see ``crowded_keys``).  ``first_of`` adds a
    boolean ``is_first``: no row of the key with an equal value (NULLs are
    equal) comes strictly earlier.  It needs no shuffle of its own.
    """
    names = list(values)
    if crowded is None:
        crowded = crowded_keys(df, key)
    d = df.withColumn(_KEY, key).join(F.broadcast(crowded), F.col(_KEY) == F.col("_sq_crowded"), "left")
    # Keys that fit one task have no slices, and so no carry.
    d = d.withColumn(_SLICE, F.when(F.col("_sq_crowded").isNotNull() | F.col(_KEY).isNull(), slice_by))
    w = Window.partitionBy(_KEY, _SLICE).orderBy(*order)

    # The last `depth` rows of every slice, chained across slices of the key.
    tails = (d.where(F.col("_sq_crowded").isNotNull())
             .withColumns({_POS: F.row_number().over(w), _LEN: F.count(F.lit(1)).over(Window.partitionBy(_KEY, _SLICE))})
             .where(F.col(_POS) > F.col(_LEN) - depth)
             .select(_KEY, _SLICE, _POS, _LEN, *[c.alias(f"_sv_{n}") for n, c in values.items()]))
    wt = Window.partitionBy(_KEY).orderBy(_SLICE, _POS)
    carry = tails.select(
        _KEY, _SLICE, _POS, _LEN,
        *[F.lag(f"_sv_{n}", i).over(wt).alias(f"_c_{n}_{i}")
          for n in names for i in range(1, depth + 1)])
    # Lags of a slice's first tail row are the `depth` rows before the slice.
    carry = carry.where(F.col(_POS) == F.greatest(F.col(_LEN) - depth + 1, F.lit(1)))
    carry = carry.drop(_POS, _LEN)

    out = d.drop("_sq_crowded").withColumns({
        _POS: F.row_number().over(w),
        **{f"_in_{n}_{i}": F.lag(c, i).over(w) for n, c in values.items() for i in range(1, depth + 1)}})
    if first_of is not None:
        out = out.withColumn(_GROUP, first_of)
        out = out.withColumn(_RANK, F.rank().over(Window.partitionBy(_KEY, _SLICE, _GROUP).orderBy(*order)))
    out = out.join(carry, [_KEY, _SLICE], "left")
    final = {}
    for n in names:
        for i in range(1, depth + 1):
            e = F.when(F.col(_POS) > i, F.col(f"_in_{n}_{i}"))
            for p in range(1, i + 1):
                e = e.when(F.col(_POS) == p, F.col(f"_c_{n}_{i - p + 1}"))
            final[f"{n}_{i}"] = e
    out = out.withColumns(final)
    drop = [_KEY, _SLICE, _POS]
    if first_of is not None:
        # A key with slices may have had the value in an earlier one.
        since = (d.where(F.col(_SLICE).isNotNull()).groupBy(F.col(_KEY).alias("_f_key"), first_of.alias("_f_group"))
                 .agg(F.min(_SLICE).alias("_f_slice")))
        out = out.join(since, F.col(_KEY).eqNullSafe(F.col("_f_key")) & F.col(_GROUP).eqNullSafe(F.col("_f_group")), "left")
        out = out.withColumn("is_first", (F.col(_RANK) == 1) & (F.col(_SLICE).isNull() | (F.col(_SLICE) == F.col("_f_slice"))))
        drop += [_GROUP, _RANK, "_f_key", "_f_group", "_f_slice"]
    drop += [f"_in_{n}_{i}" for n in names for i in range(1, depth + 1)]
    drop += [f"_c_{n}_{i}" for n in names for i in range(1, depth + 1)]
    return out.drop(*drop)


def _null_safe_keys(keys: Mapping[str, Column]) -> dict[str, Column]:
    """Replace possibly-NULL grouping keys by a (is-null flag, value) pair.

    Equi-joins on the pair are plain (non null-aware) joins, so Spark can keep
    the hash partitioning of both sides.
    """
    out = {}
    for name, c in keys.items():
        out[f"{name}__null"] = c.isNull()
        out[f"{name}__val"] = F.coalesce(c.cast("string"), F.lit(""))
    return out


def running_number(df: DataFrame, keys: Mapping[str, Column], order: Sequence[Column | str],
                   slice_by: Column, name: str) -> DataFrame:
    """Add ``name``: 1, 2, ... along ``order`` within each group of ``keys``.

    NULL key values form their own group.  Rows tied on ``order`` take
    consecutive numbers in either order.
    """
    gk = _null_safe_keys(keys)
    gnames = list(gk)
    d = df.withColumns({**gk, _SLICE: slice_by})
    w = Window.partitionBy(*gnames, _SLICE).orderBy(*order)
    d = d.withColumn(_POS, F.row_number().over(w))
    counts = d.groupBy(*gnames, _SLICE).agg(F.count(F.lit(1)).alias("_sq_n"))
    before = Window.partitionBy(*gnames).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*gnames, _SLICE,
                            F.coalesce(F.sum("_sq_n").over(before), F.lit(0)).alias("_sq_off"))
    out = d.join(offsets, [*gnames, _SLICE], "left")
    out = out.withColumn(name, (F.col(_POS) + F.col("_sq_off")).cast("int"))
    return out.drop(*gnames, _SLICE, _POS, "_sq_off")


def first_in_group(df: DataFrame, keys: Mapping[str, Column], order: Sequence[str],
                   name: str) -> DataFrame:
    """Add boolean ``name``: no row of the group comes strictly earlier in ``order``.

    Computed with a partially aggregated minimum per group, so a hot group is
    combined map-side rather than sorted in one task.
    """
    gk = _null_safe_keys(keys)
    gnames = list(gk)
    d = df.withColumns(gk)
    firsts = d.groupBy(*gnames).agg(F.min(F.struct(*order)).alias("_sq_first"))
    out = d.join(firsts, gnames, "left")
    out = out.withColumn(name, F.struct(*order).eqNullSafe(F.col("_sq_first")))
    return out.drop(*gnames, "_sq_first")
