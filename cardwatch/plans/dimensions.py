"""Dimension jobs: incremental SCD2 loads, their parts, and history lookups.

A database dimension load reads the whole current source once: rows changed
after the stored mark form the delta (keys repeated in the delta are set
aside in a quarantine table), all source keys form the live-key snapshot,
and ``scd2_apply`` computes the next history in one plan.  The history is
written as a new version, then the key snapshot, then the mark.

Terminal snapshots are applied date by date in date order; each step's
history is written before the next so the plan never grows with the number
of dates.  ``scd2_backfill`` rebuilds the same history from all snapshots in
one windowed pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import changed_attributes, strip_key, ts_lit
from cardwatch.operators.history import (K, delta_rows, history_problems, is_open_live, latest_per_key, live_keys,
                                         max_open_versions, scd2_apply, snapshot_backfill,
                                         snapshot_changes, snapshot_listing, split_repeated, with_key)
from cardwatch.operators.temporal import open_versions, versions_at
from cardwatch.session import new_run_dir
from cardwatch.sources.layers import history_columns
from cardwatch.sources.store import WarehouseStore
from cardwatch.specs import (ACCOUNTS, CARDS, CLIENTS, OPEN_END, TERMINALS, WAREHOUSE_SCHEMA,
                             DimensionSpec)
from cardwatch.tables import read_table, stored_mark

# Clock of a scheduled run: deletion time of keys missing from a source.
RUN_TS = dt.datetime(2024, 4, 1, 0, 0, 0)
VERSIONS_AS_OF_TS = dt.datetime(2024, 2, 15, 12, 0, 0)


def key_snapshot_of(src: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct blank-stripped source keys, NULLs left out."""
    return live_keys(src, spec.key).withColumnRenamed(K, spec.key)


def history_step(spark: SparkSession, folder: str, spec: DimensionSpec, hist: DataFrame | None = None,
                 src: DataFrame | None = None, run_ts: dt.datetime = RUN_TS,
                 marks: DataFrame | None = None, keys_return: bool = False):
    """Delta, quarantined rows and SCD2 changes of one database dimension load."""
    marks = marks if marks is not None else read_table(spark, folder, "load_marks")
    wm = stored_mark(marks, spec.table)
    src = src if src is not None else read_table(spark, folder, spec.source)
    hist = hist if hist is not None else read_table(spark, folder, spec.history)
    delta, repeated = split_repeated(delta_rows(src, spec, wm), spec.key)
    changes = scd2_apply(hist, delta, live_keys(src, spec.key), spec, run_ts, keys_return)
    return wm, delta, repeated, changes, src


def stored_history(store: WarehouseStore, spec: DimensionSpec) -> DataFrame:
    """The history as the last load left it; empty after a drop."""
    hist = store.read(spec.history)
    return hist if hist is not None else store.spark.createDataFrame([], history_columns(spec.table))


def load_dimension(store: WarehouseStore, folder: str, spec: DimensionSpec,
                   run_ts: dt.datetime = RUN_TS, keys_return: bool = False) -> tuple[DataFrame, dt.datetime]:
    """Run one incremental SCD2 load into ``store``; returns (new history, new mark).

    Writes, in order: the new history version, the key snapshot, the
    quarantined delta rows.  The caller records the mark last.  A load run
    again from the same mark changes nothing and replaces its quarantined rows.
    """
    spark = store.spark
    hist = stored_history(store, spec)
    src = read_table(spark, folder, spec.source)
    wm, delta, repeated, changes, src = history_step(spark, folder, spec, hist, src, run_ts,
                                                     store.read("load_marks"), keys_return)
    new_hist = store.replace(spec.history, changes.history)
    store.replace(f"{spec.history}_keys", key_snapshot_of(src, spec))
    store.write_batches(f"{spec.history}_quarantine",
                        repeated.withColumns({"quarantined_at": ts_lit(run_ts),
                                              "batch": F.lit(f"{wm:%Y%m%d%H%M%S}")}), "batch")
    top = delta.agg(F.max("t")).first()[0]
    new_mark = max(wm, top) if top is not None else wm
    return new_hist, new_mark


def record_marks(store: WarehouseStore, folder: str, marks: dict[str, dt.datetime]) -> DataFrame:
    """Write the mark table with ``marks`` applied: none is lowered, and missing ones get a row."""
    current = store.read("load_marks")
    rows = [(name, value) for name, value in marks.items()]
    upd = store.spark.createDataFrame(rows, "u_table string, u_dt timestamp_ntz") if rows else None
    out = current
    if upd is not None:
        out = (current.join(upd, F.upper("table_name") == F.upper("u_table"), "full")
                      .select(F.when(F.col("table_name").isNull(), WAREHOUSE_SCHEMA).otherwise(F.col("schema_name"))
                              .alias("schema_name"),
                              F.coalesce("table_name", "u_table").alias("table_name"),
                              F.greatest("last_update_dt", "u_dt").alias("last_update_dt")))
    return store.replace("load_marks", out.checkpoint())


def _load_job(spark: SparkSession, folder: str, spec: DimensionSpec) -> DataFrame:
    store = WarehouseStore(spark, new_run_dir(spark, f"load-{spec.table.lower()}"), seed_folder=folder)
    hist, mark = load_dimension(store, folder, spec)
    record_marks(store, folder, {spec.table: mark})
    return hist


def load_dim_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental SCD2 load of the card dimension; returns the whole new history."""
    return _load_job(spark, folder, CARDS)


def load_dim_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental SCD2 load of the account dimension; returns the whole new history."""
    return _load_job(spark, folder, ACCOUNTS)


def load_dim_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental SCD2 load of the card-holder dimension; returns the whole new history."""
    return _load_job(spark, folder, CLIENTS)


# ------------------------------------------------------------- terminals

def snapshot_dates(snaps: DataFrame, after: dt.datetime) -> list[dt.datetime]:
    """Pending snapshot dates in order (a short list: one per delivery)."""
    rows = (snaps.where(F.col("file_date") > ts_lit(after)).select("file_date").distinct()
                 .orderBy("file_date").collect())
    return [r[0] for r in rows]


def apply_snapshot(hist: DataFrame, day_rows: DataFrame, day: dt.datetime,
                   spec: DimensionSpec = TERMINALS, keys_return: bool = False):
    """One snapshot date: its rows are the delta and the live keys; t = d = the date."""
    delta, repeated = split_repeated(day_rows.where(F.col(spec.key).isNotNull()).withColumn("t", ts_lit(day)), spec.key)
    changes = scd2_apply(hist, delta, live_keys(day_rows, spec.key), spec, day, keys_return)
    return changes, repeated


def apply_snapshots(hist: DataFrame, snaps: DataFrame, after: dt.datetime,
                    spec: DimensionSpec = TERMINALS, checkpoint_steps: bool = True, keys_return: bool = False):
    """Apply the snapshot dates after ``after`` to ``hist`` in date order.

    Returns (history, repeated rows, last date applied or ``after``).  When deleted
    keys stay deleted and no key has more than one open live version, all dates are applied in one
    windowed pass; otherwise date by date, each step checkpointed so the plan
    does not grow with the number of dates.
    """
    pending = snaps.where(F.col("file_date") > ts_lit(after))
    last = pending.agg(F.max("file_date")).first()[0]
    if last is None:
        return hist, pending.limit(0), after
    listing = snapshot_listing(pending, spec)
    repeated = pending.join(
        listing.where(F.col("n") > 1).select(F.col(K).alias("_q"), F.col("d").alias("_qd")),
        (strip_key(spec.key) == F.col("_q")) & (F.col("file_date") == F.col("_qd")), "left_semi")
    if not keys_return and max_open_versions(hist, spec.key) <= 1:
        return snapshot_backfill(pending, spec, hist=hist, after=after), repeated, last
    for day in snapshot_dates(pending, after):
        changes, _ = apply_snapshot(hist, pending.where(F.col("file_date") == ts_lit(day)), day, spec,
                                    keys_return)
        hist = changes.history.checkpoint() if checkpoint_steps else changes.history
    return hist, repeated, last


def load_snapshots(store: WarehouseStore, snaps: DataFrame, after: dt.datetime,
                   spec: DimensionSpec = TERMINALS, keys_return: bool = False) -> tuple[DataFrame, dt.datetime]:
    """Apply every snapshot date after ``after`` in date order; returns (history, mark).

    Dates that the stored history already holds are not applied again, even if
    the load that wrote it stopped before its mark was recorded.
    """
    after = max(after, store.reached(spec.history) or after)
    hist, repeated, last = apply_snapshots(stored_history(store, spec), snaps, after, spec,
                                           keys_return=keys_return)
    if last == after:
        return hist, after
    store.write_batches(f"{spec.history}_quarantine",
                        repeated.withColumn("batch", F.date_format("file_date", "yyyyMMdd")), "batch")
    return store.replace(spec.history, hist, reached=last), last


def load_snapshots_stepwise(store: WarehouseStore, snaps: DataFrame, after: dt.datetime,
                            spec: DimensionSpec = TERMINALS) -> tuple[DataFrame, dt.datetime]:
    """Apply every snapshot date after ``after`` one at a time, writing each step's history."""
    mark = after
    hist = store.read(spec.history)
    for day in snapshot_dates(snaps, after):
        day_rows = snaps.where(F.col("file_date") == ts_lit(day))
        changes, repeated = apply_snapshot(hist, day_rows, day, spec)
        store.append(f"{spec.history}_quarantine", repeated.drop("t"))
        hist = store.replace(spec.history, changes.history)
        mark = day
    return hist, mark


def load_dim_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Terminal SCD2 load from the pending daily snapshots, applied in date order."""
    store = WarehouseStore(spark, new_run_dir(spark, "load-terminals"), seed_folder=folder)
    wm = stored_mark(read_table(spark, folder, "load_marks"), TERMINALS.table)
    hist, mark = load_snapshots(store, read_table(spark, folder, "terminal_snap"), wm)
    record_marks(store, folder, {TERMINALS.table: mark})
    return hist


def scd2_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Terminal history from all snapshots in one job, as successive daily loads would give."""
    return snapshot_backfill(read_table(spark, folder, "terminal_snap"), TERMINALS)


def snapshot_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """New, changed, gone and returned terminals between consecutive snapshots."""
    return snapshot_changes(read_table(spark, folder, "terminal_snap"), TERMINALS)


def latest_snapshot_date(spark: SparkSession, folder: str) -> DataFrame:
    """The latest snapshot date: deletion time of terminals missing from it."""
    return read_table(spark, folder, "terminal_snap").agg(F.max("file_date").alias("latest_dt"))


# ------------------------------------------------- all histories together

def uniform_versions(hist: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Versions in one layout for every dimension, the tracked attributes as an array of text."""
    return hist.select(F.lit(spec.table).alias("table_name"), strip_key(spec.key).alias("key"),
                       F.array(*[F.col(c).cast("string") for c in spec.tracked]).alias("attributes"),
                       "effective_from", "effective_to", "deleted_flg")


def load_dimensions(store: WarehouseStore, folder: str, run_ts: dt.datetime = RUN_TS,
                    keys_return: bool = False) -> dict[str, dt.datetime]:
    """Load the four histories; returns their new marks (not yet recorded)."""
    marks = {spec.table: load_dimension(store, folder, spec, run_ts, keys_return)[1]
             for spec in (CARDS, ACCOUNTS, CLIENTS)}
    after = stored_mark(store.read("load_marks"), TERMINALS.table)
    snaps = read_table(store.spark, folder, "terminal_snap")
    marks[TERMINALS.table] = load_snapshots(store, snaps, after, keys_return=keys_return)[1]
    return marks


def all_versions(store: WarehouseStore) -> DataFrame:
    """Every version of the four histories in one layout."""
    cards, *others = [uniform_versions(stored_history(store, spec), spec)
                      for spec in (CARDS, ACCOUNTS, CLIENTS, TERMINALS)]
    for part in others:
        cards = cards.unionByName(part)
    return cards


def load_dims_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """All dimension loads, with deleted keys coming back to life when their source shows them again."""
    store = WarehouseStore(spark, new_run_dir(spark, "load-returning"), seed_folder=folder)
    record_marks(store, folder, load_dimensions(store, folder, keys_return=True))
    return all_versions(store)


def source_differences(hist: DataFrame, src: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Keys whose live versions and source rows disagree, with the problem.

    All rows of a key agree exactly when their least and greatest attributes are
    equal, so one partially aggregated pass finds every difference without
    pairing rows.
    """
    attrs = F.struct(*spec.tracked).alias("a")
    rows = (src.select(strip_key(spec.key).alias("key"), attrs, F.lit(True).alias("in_source"))
            .unionByName(hist.where(is_open_live())
                         .select(strip_key(spec.key).alias("key"), attrs, F.lit(False).alias("in_source"))))
    found = rows.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.max("in_source").alias("sourced"), F.min("in_source").alias("only_sourced"),
        F.min("a").alias("least"), F.max("a").alias("greatest"))
    problem = (F.when(F.col("only_sourced"), "missing").when(~F.col("sourced"), "surplus")
               .when(~F.col("least").eqNullSafe(F.col("greatest")), "different"))
    return (found.select(F.lit(spec.table).alias("table_name"), "key", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on which the loaded card, account and holder histories disagree with the bank's sources."""
    store = WarehouseStore(spark, new_run_dir(spark, "reconcile"), seed_folder=folder)
    marks, out = {}, None
    for spec in (CARDS, ACCOUNTS, CLIENTS):
        hist, marks[spec.table] = load_dimension(store, folder, spec)
        part = source_differences(hist, read_table(spark, folder, spec.source), spec)
        out = part if out is None else out.unionByName(part)
    record_marks(store, folder, marks)
    return out


# ------------------------------------------------------------ SCD2 parts

def _account_step(spark: SparkSession, folder: str):
    return history_step(spark, folder, ACCOUNTS)[3]


def scd2_new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """First versions for account keys never seen in the history."""
    return _account_step(spark, folder).new_keys


def scd2_new_versions(spark: SparkSession, folder: str) -> DataFrame:
    """New versions for accounts whose tracked attributes changed."""
    return _account_step(spark, folder).new_versions


def scd2_close_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Superseded account versions ended one second before the change."""
    return _account_step(spark, folder).closed_changed


def scd2_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Deletion markers for accounts that left the source."""
    return _account_step(spark, folder).tombstones


def scd2_close_deleted(spark: SparkSession, folder: str) -> DataFrame:
    """Live versions of vanished accounts ended one second before the deletion time."""
    return _account_step(spark, folder).closed_deleted


def join_current(spark: SparkSession, folder: str) -> DataFrame:
    """Changed account source rows paired with the account's open live version."""
    p = _account_step(spark, folder).pairs
    return p.select("account", "t", F.col("valid_to").alias("new_valid_to"),
                    F.col("client").alias("new_client"), F.col("o_valid_to").alias("old_valid_to"),
                    F.col("o_client").alias("old_client"), F.col("o_effective_from").alias("old_from"))


def changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Changed holder rows that differ from their open version, with the differing attributes."""
    wm = stored_mark(read_table(spark, folder, "load_marks"), CLIENTS.table)
    delta = delta_rows(read_table(spark, folder, CLIENTS.source), CLIENTS, wm)
    old = open_versions(read_table(spark, folder, CLIENTS.history))
    old = old.select(F.col("client_id").alias("o_id"), *[F.col(c).alias(f"o_{c}") for c in CLIENTS.tracked])
    pairs = delta.join(old, F.col("client_id") == F.col("o_id"))
    diff = changed_attributes(CLIENTS.tracked, [F.col(c) for c in CLIENTS.tracked],
                              [F.col(f"o_{c}") for c in CLIENTS.tracked])
    return pairs.select("client_id", diff.alias("changed")).where(F.size("changed") > 0)


def missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Live card versions whose card number has left the card source."""
    hist = with_key(open_versions(read_table(spark, folder, "card_hist")), "card_num")
    live = live_keys(read_table(spark, folder, "card_src"), "card_num")
    return hist.join(live, K, "left_anti").drop(K)


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The card dimension as it stands: open, undeleted versions."""
    return open_versions(read_table(spark, folder, "card_hist"))


def versions_as_of(spark: SparkSession, folder: str, ts: dt.datetime = VERSIONS_AS_OF_TS) -> DataFrame:
    """The terminal dimension as it stood at ``ts``."""
    return versions_at(read_table(spark, folder, "terminal_hist"), ts)


def history_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Ordering, gap, overlap, open-version and after-deletion problems of the four histories."""
    out = None
    for spec in (CARDS, ACCOUNTS, CLIENTS, TERMINALS):
        part = history_problems(read_table(spark, folder, spec.history), spec.key, spec.history)
        out = part if out is None else out.unionByName(part)
    return out


def scd1_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Type-1 card dimension: only the latest source row per card."""
    src = read_table(spark, folder, "card_src")
    order = [F.coalesce("update_dt", "create_dt"), F.col("account")]
    return latest_per_key(src, "card_num", order, ["card_num", "account", "create_dt", "update_dt"])


# ------------------------------- the results stated in SQL (DuckDB dialect)

def scd2_sql(spec: DimensionSpec, run_ts: dt.datetime, part: str = "history") -> str:
    """DuckDB SQL for one SCD2 load of ``spec`` from its source, or one of its parts."""
    key, tracked = spec.key, spec.tracked
    attrs = ", ".join(tracked)
    open_ts = f"TIMESTAMP '{OPEN_END:%Y-%m-%d %H:%M:%S}'"
    run = f"TIMESTAMP '{run_ts:%Y-%m-%d %H:%M:%S}'"
    key_out = f"rtrim({key})" if spec.trim_key_output else key
    differs = " OR ".join(f"d.{c} IS DISTINCT FROM h.{c}" for c in tracked)
    ctes = f"""
WITH m AS (SELECT coalesce(max(last_update_dt), TIMESTAMP '1899-01-01') AS wm
           FROM load_marks WHERE upper(table_name) = '{spec.table}'),
src AS (SELECT *, coalesce(update_dt, create_dt) AS t, rtrim({key}) AS k FROM {spec.source}),
delta0 AS (SELECT src.* FROM src, m WHERE src.t > m.wm),
delta AS (SELECT * FROM delta0 WHERE k IN (SELECT k FROM delta0 GROUP BY k HAVING count(*) = 1)),
live AS (SELECT DISTINCT k FROM src WHERE k IS NOT NULL),
h AS (SELECT *, rtrim({key}) AS k FROM {spec.history}),
op AS (
  SELECT h.*, d.t AS n_t, coalesce(d.k IS NOT NULL AND ({differs}), false) AS changed,
         live.k IS NULL AS not_live
  FROM h LEFT JOIN delta d ON d.k = h.k LEFT JOIN live ON live.k = h.k
  WHERE h.effective_to = {open_ts} AND h.deleted_flg = 'N'),
new_keys AS (
  SELECT {key_out} AS {key}, {attrs}, t AS effective_from, {open_ts} AS effective_to, 'N' AS deleted_flg
  FROM delta WHERE k NOT IN (SELECT k FROM h)),
new_versions AS (
  SELECT {key_out} AS {key}, {attrs}, t AS effective_from, {open_ts} AS effective_to, 'N' AS deleted_flg
  FROM delta WHERE k IN (SELECT k FROM op WHERE changed)),
closed_changed AS (
  SELECT {key_out} AS {key}, {attrs}, effective_from, n_t - INTERVAL 1 SECOND AS effective_to, deleted_flg
  FROM op WHERE changed),
tombstones AS (
  SELECT {key_out} AS {key}, {attrs}, {run} AS effective_from, {open_ts} AS effective_to, 'Y' AS deleted_flg
  FROM op WHERE NOT changed AND not_live),
closed_deleted AS (
  SELECT {key_out} AS {key}, {attrs}, effective_from, {run} - INTERVAL 1 SECOND AS effective_to, deleted_flg
  FROM op WHERE NOT changed AND not_live),
untouched AS (
  SELECT {key_out} AS {key}, {attrs}, effective_from, effective_to, deleted_flg
  FROM h WHERE NOT (effective_to = {open_ts} AND deleted_flg = 'N')
  UNION ALL
  SELECT {key_out} AS {key}, {attrs}, effective_from, effective_to, deleted_flg
  FROM op WHERE NOT changed AND NOT not_live)
"""
    if part == "history":
        return ctes + """SELECT * FROM untouched UNION ALL SELECT * FROM closed_changed
UNION ALL SELECT * FROM closed_deleted UNION ALL SELECT * FROM new_versions
UNION ALL SELECT * FROM tombstones UNION ALL SELECT * FROM new_keys"""
    if part == "pairs":
        return ctes + f"""SELECT d.{key}, d.t, d.valid_to AS new_valid_to, d.client AS new_client,
       h.valid_to AS old_valid_to, h.client AS old_client, h.effective_from AS old_from
FROM delta d JOIN h ON h.k = d.k
WHERE h.effective_to = {open_ts} AND h.deleted_flg = 'N'"""
    return ctes + f"SELECT * FROM {part}"


LOAD_DIM_CARDS_SQL = scd2_sql(CARDS, RUN_TS)
LOAD_DIM_ACCOUNTS_SQL = scd2_sql(ACCOUNTS, RUN_TS)
LOAD_DIM_CLIENTS_SQL = scd2_sql(CLIENTS, RUN_TS)
SCD2_NEW_KEYS_SQL = scd2_sql(ACCOUNTS, RUN_TS, "new_keys")
SCD2_NEW_VERSIONS_SQL = scd2_sql(ACCOUNTS, RUN_TS, "new_versions")
SCD2_CLOSE_CHANGED_SQL = scd2_sql(ACCOUNTS, RUN_TS, "closed_changed")
SCD2_TOMBSTONES_SQL = scd2_sql(ACCOUNTS, RUN_TS, "tombstones")
SCD2_CLOSE_DELETED_SQL = scd2_sql(ACCOUNTS, RUN_TS, "closed_deleted")
JOIN_CURRENT_SQL = scd2_sql(ACCOUNTS, RUN_TS, "pairs")



def _reconciliation_sql(spec: DimensionSpec) -> str:
    differs = " OR ".join(f"s.{c} IS DISTINCT FROM v.{c}" for c in spec.tracked)
    return f"""
SELECT DISTINCT '{spec.table}' AS table_name, coalesce(rtrim(s.{spec.key}), rtrim(v.{spec.key})) AS key,
       CASE WHEN v.deleted_flg IS NULL THEN 'missing' WHEN s.create_dt IS NULL THEN 'surplus' ELSE 'different' END
         AS problem
FROM {spec.source} s FULL JOIN (
  SELECT * FROM ({scd2_sql(spec, RUN_TS)})
  WHERE effective_to = TIMESTAMP '2999-12-31 23:59:59' AND deleted_flg = 'N') v
  ON rtrim(s.{spec.key}) = rtrim(v.{spec.key})
WHERE v.deleted_flg IS NULL OR s.create_dt IS NULL OR {differs}"""


SOURCE_RECONCILIATION_SQL = " UNION ALL ".join(map(_reconciliation_sql, (CARDS, ACCOUNTS, CLIENTS)))

CHANGED_KEYS_SQL = """
WITH m AS (SELECT coalesce(max(last_update_dt), TIMESTAMP '1899-01-01') AS wm
           FROM load_marks WHERE upper(table_name) = 'CLIENTS'),
d AS (SELECT s.* FROM holder_src s, m WHERE coalesce(s.update_dt, s.create_dt) > m.wm),
o AS (SELECT * FROM holder_hist
      WHERE effective_to = TIMESTAMP '2999-12-31 23:59:59' AND deleted_flg = 'N'),
p AS (
  SELECT d.client_id, list_filter([
    CASE WHEN d.last_name IS DISTINCT FROM o.last_name THEN 'last_name' END,
    CASE WHEN d.first_name IS DISTINCT FROM o.first_name THEN 'first_name' END,
    CASE WHEN d.patronymic IS DISTINCT FROM o.patronymic THEN 'patronymic' END,
    CASE WHEN d.date_of_birth IS DISTINCT FROM o.date_of_birth THEN 'date_of_birth' END,
    CASE WHEN d.passport_num IS DISTINCT FROM o.passport_num THEN 'passport_num' END,
    CASE WHEN d.passport_valid_to IS DISTINCT FROM o.passport_valid_to THEN 'passport_valid_to' END,
    CASE WHEN d.phone IS DISTINCT FROM o.phone THEN 'phone' END], lambda x: x IS NOT NULL) AS changed
  FROM d JOIN o ON o.client_id = d.client_id)
SELECT client_id, changed FROM p WHERE len(changed) > 0
"""

MISSING_KEYS_SQL = """
SELECT * FROM card_hist h
WHERE h.effective_to = TIMESTAMP '2999-12-31 23:59:59' AND h.deleted_flg = 'N'
  AND NOT EXISTS (SELECT 1 FROM card_src s WHERE rtrim(s.card_num) = rtrim(h.card_num))
"""

CURRENT_VERSIONS_SQL = """
SELECT * FROM card_hist
WHERE effective_to = TIMESTAMP '2999-12-31 23:59:59' AND deleted_flg = 'N'
"""

VERSIONS_AS_OF_SQL = """
SELECT * FROM terminal_hist
WHERE deleted_flg = 'N'
  AND TIMESTAMP '2024-02-15 12:00:00' BETWEEN effective_from AND effective_to
"""

LATEST_SNAPSHOT_DATE_SQL = "SELECT max(file_date) AS latest_dt FROM terminal_snap"

SCD1_UPSERT_SQL = """
SELECT card_num, account, create_dt, update_dt FROM (
  SELECT rtrim(card_num) AS card_num, account, create_dt, update_dt,
         row_number() OVER (PARTITION BY rtrim(card_num)
                            ORDER BY coalesce(update_dt, create_dt) DESC NULLS LAST,
                                     account DESC NULLS LAST) AS rn
  FROM card_src)
WHERE rn = 1
"""

_HISTORY_CHECK_SQL = """
SELECT '{table}' AS table_name, key, effective_from, problem FROM (
  SELECT key, effective_from, unnest([
    CASE WHEN effective_to < effective_from THEN 'order' END,
    CASE WHEN effective_from <= prev_to THEN 'overlap' END,
    CASE WHEN effective_from > prev_to + INTERVAL 1 SECOND THEN 'gap' END,
    CASE WHEN effective_to = TIMESTAMP '2999-12-31 23:59:59' AND opens > 1 THEN 'open' END,
    CASE WHEN seen_y > 0 THEN 'after_tombstone' END]) AS problem
  FROM (
    SELECT rtrim({key}) AS key, effective_from, effective_to,
           lag(effective_to) OVER w AS prev_to,
           coalesce(sum(CASE WHEN deleted_flg = 'Y' THEN 1 ELSE 0 END) OVER (
             w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seen_y,
           sum(CASE WHEN effective_to = TIMESTAMP '2999-12-31 23:59:59' THEN 1 ELSE 0 END)
             OVER (PARTITION BY rtrim({key})) AS opens
    FROM {table}
    WINDOW w AS (PARTITION BY rtrim({key}) ORDER BY effective_from, effective_to, deleted_flg)))
WHERE problem IS NOT NULL"""

HISTORY_CHECKS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    _HISTORY_CHECK_SQL.format(table=s.history, key=s.key) for s in (CARDS, ACCOUNTS, CLIENTS, TERMINALS)) + ")"
