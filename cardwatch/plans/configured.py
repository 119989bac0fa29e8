"""Dimensions declared by configuration alone.

A configuration names the entity, its key and tracked attributes, and the table
of full deliveries it comes from, with one SQL expression per column.  The
load creates the entity's tables, applies every pending delivery in date order,
sets repeated and missing keys aside, and records the entity's mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import ts_lit
from cardwatch.plans.dimensions import key_snapshot_of, load_snapshots, record_marks
from cardwatch.session import new_run_dir
from cardwatch.sources.layers import SERVICE_DDL
from cardwatch.sources.store import WarehouseStore
from cardwatch.specs import MARK_SEED, DimensionSpec
from cardwatch.tables import read_table, stored_mark

# Blacklisted passports with the history of their block dates.
PASSPORTS = {
    "table": "PASSPORTS",
    "history": "passport_hist",
    "source": "blacklist_rows",
    "delivery_date": "file_date",
    "key": "passport_num",
    "tracked": ["block_date"],
    "columns": {"passport_num": "rtrim(passport)",
                "block_date": "cast(date_trunc('day', `date`) as timestamp_ntz)"},
}


def load_configured(store: WarehouseStore, folder: str, config: dict) -> DataFrame:
    """Load the pending deliveries of a configured dimension; returns its whole history."""
    spec = DimensionSpec(config["table"], config["history"], config["source"], config["key"], tuple(config["tracked"]),
                         change_cols=(config["delivery_date"],))
    rows = read_table(store.spark, folder, spec.source).select(
        F.col(config["delivery_date"]).alias("file_date"),
        *[F.expr(config["columns"][c]).alias(c) for c in spec.columns])
    declared = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in spec.columns)
    staging = f"stg_{spec.table.lower()}"
    for name, ddl in ((staging, f"file_date timestamp_ntz, {declared}"), (f"{staging}_keys", declared.split(", ")[0]),
                      (spec.history, f"{declared}, {SERVICE_DDL}")):
        if store.read(name) is None:
            store.replace(name, store.spark.createDataFrame([], ddl))
    after = max(stored_mark(store.read("load_marks"), spec.table), MARK_SEED)
    nameless = rows.where(F.col(spec.key).isNull())
    store.write_batches(f"{spec.history}_nameless",
                        nameless.withColumn("batch", F.date_format("file_date", "yyyyMMdd")), "batch")
    pending = store.replace(staging, rows.where(F.col("file_date") > ts_lit(after)))
    # A delivery whose rows all lack the key still counts: it lists nobody.
    hist, mark = load_snapshots(store, pending, after, spec)
    if mark > after:
        store.replace(f"{staging}_keys", key_snapshot_of(pending.where(F.col("file_date") == ts_lit(mark)), spec))
    record_marks(store, folder, {spec.table: mark})
    return hist


def configured_entity_load(spark: SparkSession, folder: str) -> DataFrame:
    """The history of blacklisted passports, a dimension that exists only as configuration."""
    return load_configured(WarehouseStore(spark, new_run_dir(spark, "configured"), seed_folder=folder), folder, PASSPORTS)
