"""Type-2 history maintenance as DataFrame plans.

Parquet has no MERGE, so a load computes the whole next history in one plan:
untouched versions pass through, superseded or vanished open versions are
closed one second before the change, and new versions and deletion markers
are added.  Every step joins on the blank-stripped key only, so the plan is a
handful of key-partitioned shuffles at dimension size.

Rules per key (``OPEN`` is the open end of time):

* no history and a delta row            -> open ``[t, OPEN]`` 'N'
* open 'N' version, delta row differing  -> close at ``t - 1s``, open ``[t, OPEN]`` 'N'
* open 'N' version, delta row equal      -> nothing
* history but no open 'N' version        -> nothing (deleted keys never return)
* open 'N' version, key not live         -> close at ``d - 1s``, tombstone ``[d, OPEN]`` 'Y'

With ``keys_return`` a later delta row ends a key's tombstones at ``t - 1s`` and
opens ``[t, OPEN]`` 'N'.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import (attrs_differ, change_time, changed_after, shift_seconds,
                                         strip_key, ts_lit)
from cardwatch.specs import OPEN_END, DimensionSpec

K = "_hk"


def _t(value: dt.datetime | Column) -> Column:
    return ts_lit(value) if isinstance(value, dt.datetime) else value


def with_key(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(K, strip_key(key))


def delta_rows(src: DataFrame, spec: DimensionSpec, mark: dt.datetime) -> DataFrame:
    """Source rows changed strictly after ``mark``, with their change time in ``t``."""
    update_col, create_col = spec.change_cols
    return (src.where(changed_after(mark, update_col, create_col))
               .withColumn("t", change_time(spec.change_cols)))


def split_repeated(delta: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose key occurs once, rows whose key occurs more than once)."""
    counted = delta.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(strip_key(key))))
    return (counted.where(F.col("_n") == 1).drop("_n"),
            counted.where(F.col("_n") > 1).drop("_n"))


def live_keys(src: DataFrame, key: str) -> DataFrame:
    """Distinct blank-stripped keys still present in the source (NULLs left out)."""
    return src.select(strip_key(key).alias(K)).where(F.col(K).isNotNull()).distinct()


def is_open_live() -> Column:
    return (F.col("effective_to") == ts_lit(OPEN_END)) & (F.col("deleted_flg") == "N")


@dataclass
class HistoryChanges:
    """The parts of one SCD2 step; ``history`` is the whole next history."""

    new_keys: DataFrame
    new_versions: DataFrame
    closed_changed: DataFrame
    tombstones: DataFrame
    closed_deleted: DataFrame
    history: DataFrame
    pairs: DataFrame


def _version(df: DataFrame, spec: DimensionSpec, start: Column, flag: str,
             prefix: str = "") -> DataFrame:
    key = strip_key(prefix + spec.key) if spec.trim_key_output else F.col(prefix + spec.key)
    return df.select(key.alias(spec.key),
                     *[F.col(prefix + c).alias(c) for c in spec.tracked],
                     start.alias("effective_from"),
                     ts_lit(OPEN_END).alias("effective_to"),
                     F.lit(flag).alias("deleted_flg"))


def returning_keys(h: DataFrame, d: DataFrame) -> DataFrame:
    """(key, ``r_t``) of deleted keys that the delta shows again after their deletion."""
    deleted = (h.where(F.col("effective_to") == ts_lit(OPEN_END)).groupBy(K)
               .agg(F.max(F.col("deleted_flg") == "N").alias("alive"), F.max("effective_from").alias("deleted_at"))
               .where(~F.col("alive")))
    return (d.select(K, F.col("t").alias("r_t")).join(deleted, K)
            .where(F.col("r_t") > F.col("deleted_at")).select(K, "r_t"))


def next_history(h: DataFrame, d: DataFrame, live: DataFrame | None, spec: DimensionSpec,
                 delete_ts: dt.datetime | Column) -> DataFrame:
    """The versions of ``h`` after one step, each classified where it lies, and those that follow them.

    A superseded or vanished version becomes two rows: itself, closed, and its successor.  So the
    history is read and shuffled once.  Keys new to the history are not among the result.
    """
    incoming = d.select(K, F.struct(spec.key, *spec.tracked).alias("_new"), F.col("t").alias("_t"))
    rows = h.join(incoming, K, "left")
    rows = rows.join(live.withColumn("_live", F.lit(True)), K, "left") if live is not None else rows.withColumn("_live", F.lit(True))
    changed = is_open_live() & F.col("_t").isNotNull() & attrs_differ(
        [F.col("_new")[c] for c in spec.tracked], [F.col(c) for c in spec.tracked])
    rows = rows.withColumn("_changed", changed)
    vanished = is_open_live() & ~F.col("_changed") & F.col("_live").isNull()
    # A key with several open versions still gets one successor.
    turn = F.row_number().over(Window.partitionBy(K, "_changed").orderBy("effective_from"))

    def version(key: Column, attributes: Sequence[Column], start: Column, end: Column, flag: Column) -> Column:
        values = [strip_key(key) if spec.trim_key_output else key, *attributes, start, end, flag]
        return F.struct(*[v.alias(c) for v, c in zip(values, spec.history_columns)])

    own, open_end = [F.col(c) for c in spec.tracked], ts_lit(OPEN_END)
    ended = (F.when(F.col("_changed"), shift_seconds("_t", -1)).when(vanished, shift_seconds(_t(delete_ts), -1))
             .otherwise(F.col("effective_to")))
    after = (F.when(F.col("_changed") & (F.col("_turn") == 1),
                    version(F.col("_new")[spec.key], [F.col("_new")[c] for c in spec.tracked], F.col("_t"), open_end, F.lit("N")))
             .when(vanished, version(F.col(spec.key), own, _t(delete_ts), open_end, F.lit("Y"))))
    before = version(F.col(spec.key), own, F.col("effective_from"), ended, F.col("deleted_flg"))
    return rows.withColumn("_turn", turn).select(F.explode(F.array_compact(F.array(before, after))).alias("v")).select("v.*")


def scd2_apply(hist: DataFrame, delta: DataFrame, live: DataFrame | None, spec: DimensionSpec,
               delete_ts: dt.datetime | Column, keys_return: bool = False) -> HistoryChanges:
    """One SCD2 step.

    ``delta`` holds source rows with a unique key and the change time ``t``;
    ``live`` holds the blank-stripped keys still in the source (column
    ``_hk``) or None to skip deletion handling.  ``keys_return`` lets deleted
    keys come back to life.
    """
    cols = list(spec.history_columns)
    h = with_key(hist.select(*cols), spec.key)
    d = with_key(delta.select(spec.key, *spec.tracked, "t"), spec.key)

    open_n = h.where(is_open_live())
    others = h.where(~is_open_live())
    returned = None
    if keys_return:
        returned = returning_keys(h, d)
        ended = F.col("r_t").isNotNull() & (F.col("effective_to") == ts_lit(OPEN_END))
        others = (others.join(returned, K, "left")
                  .withColumn("effective_to", F.when(ended, shift_seconds("r_t", -1)).otherwise(F.col("effective_to"))))
    others = others.select(*cols)
    old = open_n.select(K, *[F.col(c).alias(f"o_{c}") for c in cols])
    pairs = d.join(old, K)

    # Classify every open live version on its own row (the delta has one row per key).
    incoming = d.select(K, *[F.col(c).alias(f"n_{c}") for c in spec.tracked], F.col("t").alias("n_t"))
    o = open_n.join(incoming, K, "left")
    changed = F.col("n_t").isNotNull() & attrs_differ(
        [F.col(f"n_{c}") for c in spec.tracked], [F.col(c) for c in spec.tracked])
    o = o.withColumn("_changed", changed)
    if live is not None:
        o = o.join(live.withColumn("_live", F.lit(True)), K, "left")
        vanished = ~F.col("_changed") & F.col("_live").isNull()
    else:
        vanished = F.lit(False)
    o = o.withColumn("_vanished", vanished)
    new_to = (F.when(F.col("_changed"), shift_seconds("n_t", -1))
               .when(F.col("_vanished"), shift_seconds(_t(delete_ts), -1))
               .otherwise(F.col("effective_to")))
    open_after = o.withColumn("effective_to", new_to)

    closed_changed = open_after.where("_changed").select(*cols)
    closed_deleted = open_after.where("_vanished").select(*cols)
    untouched_open = open_after.where(~F.col("_changed") & ~F.col("_vanished")).select(*cols)
    tombstones = _version(o.where("_vanished"), spec, _t(delete_ts), "Y")

    changed_keys = o.where("_changed").select(K).distinct()
    new_versions = _version(d.join(changed_keys, K, "left_semi"), spec, F.col("t"), "N")
    if returned is not None:
        new_versions = new_versions.unionByName(_version(d.join(returned, K, "left_semi"), spec, F.col("t"), "N"))
    any_history = h.select(K).distinct()
    new_keys = _version(d.join(any_history, K, "left_anti"), spec, F.col("t"), "N")

    if keys_return:
        history = others
        for part in (untouched_open, closed_changed, closed_deleted, new_versions, tombstones, new_keys):
            history = history.unionByName(part)
    else:
        history = next_history(h, d, live, spec, delete_ts).unionByName(new_keys)
    if spec.trim_key_output:
        history = history.withColumn(spec.key, strip_key(spec.key))
    history = even_partitions(history)
    return HistoryChanges(new_keys, new_versions, closed_changed, tombstones, closed_deleted,
                          history, pairs)


# --------------------------------------------------------------- snapshots

def snapshot_listing(snaps: DataFrame, spec: DimensionSpec, date_col: str = "file_date") -> DataFrame:
    """One row per (key, snapshot date): how often it is listed and its attributes.  Rows without a key list nothing."""
    attrs = F.struct(*[F.col(c) for c in spec.tracked])
    return (snaps.where(F.col(spec.key).isNotNull()).groupBy(strip_key(spec.key).alias(K), F.col(date_col).alias("d"))
                 .agg(F.count(F.lit(1)).alias("n"), F.first(spec.key).alias("raw_key"),
                      F.first(attrs).alias("a")))


def snapshot_calendar(snaps: DataFrame, date_col: str = "file_date") -> DataFrame:
    """The distinct snapshot dates with the previous and next date.

    One row per delivery date; the window runs over that tiny table only.
    """
    w = Window.orderBy("d")
    return (snaps.select(F.col(date_col).alias("d")).distinct()
                 .select("d", F.lag("d").over(w).alias("prev_d"), F.lead("d").over(w).alias("next_d")))


def snapshot_backfill(snaps: DataFrame, spec: DimensionSpec, date_col: str = "file_date",
                      hist: DataFrame | None = None, after: dt.datetime | None = None) -> DataFrame:
    """The history that applying every snapshot date in order gives.

    A key's first version starts at the first date listing it once; a change
    of attributes starts a version at that date; the first later date that
    does not list it closes the version a second earlier and opens a
    deletion marker, after which the key gains nothing.  A key listed twice
    on a date counts as present but changes nothing that date.  All of this
    is computed with per-key windows (bounded by the number of dates).

    With ``hist`` and ``after`` (the stored mark), the snapshots dated after
    the mark continue an existing history: each key's open live version acts
    as a listing at the mark, keys whose history has no open live version
    gain nothing, and untouched versions pass through.  The existing history
    must hold at most one open live version per key.
    """
    if after is not None:
        snaps = snaps.where(F.col(date_col) > ts_lit(after))
    listing = snapshot_listing(snaps, spec, date_col).withColumn("seed_from", F.lit(None).cast("timestamp_ntz"))
    cal = snapshot_calendar(snaps, date_col)
    passthrough = None
    if hist is not None:
        h = with_key(hist.select(*spec.history_columns), spec.key)
        open_live = h.where(is_open_live())
        frozen = h.select(K).distinct().join(open_live.select(K), K, "left_anti")
        listing = listing.join(frozen, K, "left_anti")
        seeds = open_live.select(K, ts_lit(after).alias("d"), F.lit(1).cast("long").alias("n"),
                                 F.col(spec.key).alias("raw_key"),
                                 F.struct(*[F.col(c) for c in spec.tracked]).alias("a"),
                                 F.col("effective_from").alias("seed_from"))
        listing = listing.unionByName(seeds)
        first_date = cal.agg(F.min("d")).first()[0]
        cal = cal.unionByName(cal.sparkSession.createDataFrame(
            [(after, None, first_date)], "d timestamp_ntz, prev_d timestamp_ntz, next_d timestamp_ntz"))
        passthrough = h.where(~is_open_live()).select(*spec.history_columns)
    wk = Window.partitionBy(K).orderBy("d")
    rows = listing.join(cal.select("d", "next_d"), "d")
    start = F.min(F.when(F.col("n") == 1, F.col("d"))).over(Window.partitionBy(K))
    rows = rows.withColumn("start", start).where(F.col("start").isNotNull() & (F.col("d") >= F.col("start")))
    rows = rows.withColumn("next_listed", F.lead("d").over(wk))
    gap = F.when(F.col("next_d").isNotNull()
                 & (F.col("next_listed").isNull() | (F.col("next_listed") > F.col("next_d"))),
                 F.col("next_d"))
    rows = rows.withColumn("gap", F.min(gap).over(Window.partitionBy(K)))
    singles = rows.where((F.col("n") == 1) & (F.col("gap").isNull() | (F.col("d") < F.col("gap"))))
    prev_a = F.lag("a").over(wk)
    singles = singles.withColumn("is_new", prev_a.isNull() | ~F.col("a").eqNullSafe(prev_a))
    starts = singles.where("is_new")
    starts = starts.withColumn("next_start", F.lead("d").over(wk))
    ends = F.when(F.col("next_start").isNotNull(), shift_seconds("next_start", -1)) \
            .when(F.col("gap").isNotNull(), shift_seconds("gap", -1)) \
            .otherwise(ts_lit(OPEN_END))
    key_out = strip_key("raw_key") if spec.trim_key_output else F.col("raw_key")
    versions = starts.select(key_out.alias(spec.key), *[F.col("a")[c].alias(c) for c in spec.tracked],
                             F.coalesce("seed_from", "d").alias("effective_from"), ends.alias("effective_to"),
                             F.lit("N").alias("deleted_flg"))
    last = starts.where(F.col("next_start").isNull() & F.col("gap").isNotNull())
    tombs = last.select(key_out.alias(spec.key), *[F.col("a")[c].alias(c) for c in spec.tracked],
                        F.col("gap").alias("effective_from"), ts_lit(OPEN_END).alias("effective_to"),
                        F.lit("Y").alias("deleted_flg"))
    out = versions.unionByName(tombs)
    return out if passthrough is None else even_partitions(passthrough.unionByName(out))


def even_partitions(new: DataFrame) -> DataFrame:
    """Spread ``new`` over partitions by its size, so each rewrite has files of a sensible size.

    A new history is a union of several pieces of the old one; without this
    its file count would grow with each load.
    """
    return new.hint("rebalance")


def max_open_versions(hist: DataFrame, key: str) -> int:
    """The largest number of open live versions any key has (0 for none)."""
    top = (with_key(hist, key).where(is_open_live()).groupBy(K).count()
           .agg(F.max("count")).first()[0])
    return top or 0


def snapshot_changes(snaps: DataFrame, spec: DimensionSpec, date_col: str = "file_date") -> DataFrame:
    """Day-over-day changes between consecutive snapshots: new, returned, changed, gone."""
    listing = snapshot_listing(snaps, spec, date_col)
    cal = snapshot_calendar(snaps, date_col)
    wk = Window.partitionBy(K).orderBy("d")
    rows = listing.join(cal, "d")
    rows = rows.withColumns({
        "prev_listed": F.lag("d").over(wk), "prev_n": F.lag("n").over(wk),
        "prev_a": F.lag("a").over(wk), "next_listed": F.lead("d").over(wk),
    })
    change = (F.when(F.col("prev_d").isNull(), F.lit(None))
               .when(F.col("prev_listed").isNull(), F.lit("new"))
               .when(F.col("prev_listed") < F.col("prev_d"), F.lit("returned"))
               .when((F.col("n") == 1) & (F.col("prev_n") == 1) & ~F.col("a").eqNullSafe(F.col("prev_a")),
                     F.lit("changed")))
    present = rows.select(F.col("d").alias(date_col), F.col("raw_key").alias(spec.key),
                          change.alias("change")).where(F.col("change").isNotNull())
    gone = rows.where(F.col("next_d").isNotNull()
                      & (F.col("next_listed").isNull() | (F.col("next_listed") > F.col("next_d"))))
    gone = gone.select(F.col("next_d").alias(date_col), F.col("raw_key").alias(spec.key),
                       F.lit("gone").alias("change"))
    return present.unionByName(gone)


def history_problems(hist: DataFrame, key: str, table_name: str) -> DataFrame:
    """Ordering, gap, overlap, open-version and after-deletion problems per key."""
    k = strip_key(key)
    w = Window.partitionBy("key").orderBy("effective_from", "effective_to", "deleted_flg")
    h = hist.select(k.alias("key"), "effective_from", "effective_to", "deleted_flg")
    h = h.withColumns({
        "prev_to": F.lag("effective_to").over(w),
        "seen_y": F.max((F.col("deleted_flg") == "Y").cast("int")).over(
            w.rowsBetween(Window.unboundedPreceding, -1)),
        "opens": F.sum((F.col("effective_to") == ts_lit(OPEN_END)).cast("int")).over(
            Window.partitionBy("key")),
    })
    checks = [
        ("order", F.col("effective_to") < F.col("effective_from")),
        ("overlap", F.col("effective_from") <= F.col("prev_to")),
        ("gap", F.col("effective_from") > shift_seconds("prev_to", 1)),
        ("open", (F.col("effective_to") == ts_lit(OPEN_END)) & (F.col("opens") > 1)),
        ("after_tombstone", F.col("seen_y") == 1),
    ]
    flags = F.array(*[F.when(c, F.lit(name)) for name, c in checks])
    out = h.select(F.lit(table_name).alias("table_name"), "key", "effective_from",
                   F.explode(flags).alias("problem")).where(F.col("problem").isNotNull())
    return out.distinct()


def latest_per_key(src: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per blank-stripped key (type-1 upsert).

    Uses a partially aggregated ``max`` over a struct, so a key with very many
    rows is combined map-side instead of sorted in one task.
    """
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          *[F.col(c).alias(c) for c in columns])).alias("_best")
    agg = src.groupBy(strip_key(key).alias(K)).agg(best)
    return agg.select(*[(F.col(K) if c == key else F.col("_best")[c]).alias(c) for c in columns])


def rows_not_in(df: DataFrame, col: Column, keys: DataFrame, key_col: str) -> DataFrame:
    """SQL ``col NOT IN (keys)``: null-aware, unlike a plain anti join.

    A NULL among the keys empties the result, and rows whose own value is
    NULL never qualify.  The NULL test reads at most one key row, so the
    frame broadcast for it holds at most one row.
    """
    present = keys.select(F.col(key_col).alias("_nk")).where(F.col("_nk").isNotNull())
    candidates = df.where(col.isNotNull()).join(present, col == F.col("_nk"), "left_anti")
    any_null = keys.where(F.col(key_col).isNull()).limit(1).select(F.lit(1).alias("_null_key"))
    return candidates.join(F.broadcast(any_null), how="left_anti")
