"""Histories kept in hash buckets of their keys, of which a load rewrites only those with changes.

A daily load changes few keys of a large history.  Here it reads the keys of
all live versions to find the deleted ones, but reads and writes whole versions
only in the buckets of keys that changed or went.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import strip_key
from cardwatch.operators.history import K, delta_rows, is_open_live, live_keys, scd2_apply, split_repeated
from cardwatch.plans.dimensions import RUN_TS, record_marks, stored_history
from cardwatch.session import new_run_dir
from cardwatch.sources.store import WarehouseStore
from cardwatch.specs import CLIENTS, DimensionSpec
from cardwatch.tables import read_table, stored_mark

BUCKETS = 64


def bucket_of(key: str | Column, buckets: int) -> Column:
    """The bucket of a key, whatever blanks trail it."""
    return F.pmod(F.xxhash64(strip_key(key)), buckets).cast("int")


def write_buckets(store: WarehouseStore, name: str, history: DataFrame, key: str, buckets: int) -> None:
    """Write ``history`` with one file to a bucket; buckets without rows in it stay as they are."""
    store.write_batches(name, history.withColumn("bucket", bucket_of(key, buckets)).repartition("bucket"), "bucket")


def load_buckets(store: WarehouseStore, folder: str, spec: DimensionSpec, run_ts: dt.datetime = RUN_TS,
                 buckets: int = BUCKETS) -> tuple[DataFrame, dt.datetime, list[int]]:
    """One incremental load of a bucketed history; returns it, its new mark and the buckets rewritten.

    The first load deals the stored history into buckets.  If a load stops
    between two buckets, the next one from the same mark changes the others only.
    """
    # Another number of buckets is another table, as keys would lie elsewhere.
    name = f"{spec.history}_in_{buckets}"
    if store.read_files(name) is None:
        write_buckets(store, name, stored_history(store, spec), spec.key, buckets)
    history = store.read_files(name)
    mark = stored_mark(store.read("load_marks"), spec.table)
    source = read_table(store.spark, folder, spec.source)
    delta, live = delta_rows(source, spec, mark), live_keys(source, spec.key)
    gone = history.where(is_open_live()).select(strip_key(spec.key).alias(K)).join(live, K, "left_anti")
    touched = sorted(r[0] for r in delta.select(strip_key(spec.key).alias(K)).unionByName(gone)
                     .where(F.col(K).isNotNull()).select(bucket_of(K, buckets)).distinct().collect())
    if not touched:
        return history.drop("bucket"), mark, touched
    changes = scd2_apply(history.where(F.col("bucket").isin(touched)).drop("bucket"), split_repeated(delta, spec.key)[0],
                         live.where(bucket_of(K, buckets).isin(touched)), spec, run_ts)
    # Buckets can't be read and overwritten at once.
    write_buckets(store, name, store.replace(f"{name}_changed", changes.history), spec.key, buckets)
    newest = delta.agg(F.max("t")).first()[0]
    return store.read_files(name).drop("bucket"), max(mark, newest or mark), touched


def load_clients_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental load of the card holders' history in buckets; returns the whole new history."""
    store = WarehouseStore(spark, new_run_dir(spark, "buckets"), seed_folder=folder)
    history, mark, _ = load_buckets(store, folder, CLIENTS)
    record_marks(store, folder, {CLIENTS.table: mark})
    return history
