"""All loads of the warehouse through tables of the catalog.

A load stages what its source has gained since the mark, replaces the key
snapshot, and brings the history or fact up to date from these two.  Marks move
last, so loads that were stopped are run again and leave what one run leaves.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import ts_lit
from cardwatch.operators.history import delta_rows, live_keys, scd2_apply, split_repeated
from cardwatch.plans.dimensions import RUN_TS, apply_snapshots, key_snapshot_of
from cardwatch.plans.facts import batch_label, blacklist_batches, transaction_batches
from cardwatch.plans.warehouse import seeded_marks
from cardwatch.session import new_run_dir
from cardwatch.sources.catalog import MARKS, CatalogWarehouse, catalog_layers
from cardwatch.sources.delimited import parsed_rows, with_file_date
from cardwatch.specs import ACCOUNTS, CARDS, CLIENTS, CONFIGURED_TABLES, DIMENSIONS, TERMINALS, DimensionSpec
from cardwatch.tables import read_table, stored_mark

# Batch of the fact rows that a warehouse starts with.
GIVEN = "given"


def names_of(table: str) -> dict[str, str]:
    return {layer: name for layer, (name, _) in catalog_layers(table).items()}


def fill_targets(warehouse: CatalogWarehouse, folder: str) -> None:
    """Start from the histories, operations and marks in ``folder``."""
    spark = warehouse.spark
    for spec in DIMENSIONS:
        warehouse.replace(names_of(spec.table)["target"], read_table(spark, folder, spec.history))
    fact = read_table(spark, folder, "card_txns").withColumn("batch", F.lit(GIVEN))
    warehouse.write_batches(names_of("TRANSACTIONS")["target"], fact)
    warehouse.replace(MARKS, seeded_marks(read_table(spark, folder, MARKS)))


def load_source_dimension(warehouse: CatalogWarehouse, folder: str, spec: DimensionSpec, mark: dt.datetime,
                          run_ts: dt.datetime) -> dt.datetime:
    """Load a dimension from its source table; returns the new mark."""
    names = names_of(spec.table)
    source = read_table(warehouse.spark, folder, spec.source)
    warehouse.replace(names["staging"], delta_rows(source, spec, mark).withColumn("stage_dt", ts_lit(run_ts)))
    warehouse.replace(names["keys"], key_snapshot_of(source, spec))
    staged = delta_rows(warehouse.read(names["staging"]), spec, mark)
    changed, _ = split_repeated(staged, spec.key)
    keys = live_keys(warehouse.read(names["keys"]), spec.key)
    changes = scd2_apply(warehouse.read(names["target"]), changed, keys, spec, run_ts)
    warehouse.replace(names["target"], changes.history)
    return staged.agg(F.max("t")).first()[0] or mark


def load_terminals(warehouse: CatalogWarehouse, folder: str, mark: dt.datetime) -> dt.datetime:
    """Load the terminal snapshots after the mark in date order; returns the new mark."""
    names = names_of(TERMINALS.table)
    snaps = read_table(warehouse.spark, folder, TERMINALS.source).where(F.col("file_date") > ts_lit(mark))
    warehouse.replace(names["staging"], snaps.withColumn("stage_dt", F.col("file_date")))
    staged = warehouse.read(names["staging"]).withColumnRenamed("stage_dt", "file_date")
    # A load that stopped before its mark may have applied some dates already.
    after = max(mark, warehouse.reached(names["target"]) or mark)
    history, _, last = apply_snapshots(warehouse.read(names["target"]), staged, after)
    if last > after:
        latest = staged.where(F.col("file_date") == ts_lit(last))
        warehouse.replace(names["keys"], key_snapshot_of(latest, TERMINALS))
        warehouse.replace(names["target"], history, reached=last)
    return last


def load_operations(warehouse: CatalogWarehouse, folder: str, mark: dt.datetime) -> dt.datetime:
    """Append delivered operations past the mark; returns the new mark."""
    names = names_of("TRANSACTIONS")
    rows = with_file_date(parsed_rows(read_table(warehouse.spark, folder, "txn_lines")))
    warehouse.replace(names["staging"], rows.withColumn("stage_dt", F.col("file_date")))
    staged = warehouse.read(names["staging"]).withColumnRenamed("stage_dt", "file_date")
    new, marks = transaction_batches(staged, mark)
    warehouse.write_batches(names["target"], new.withColumn("batch", batch_label("stage_dt")))
    return max(mark, marks.agg(F.max("mark_after")).first()[0] or mark)


def load_blocked_passports(warehouse: CatalogWarehouse, folder: str, mark: dt.datetime) -> dt.datetime:
    """Append blacklist entries past the mark; returns the new mark."""
    names = names_of("PASSPORT_BLACKLIST")
    deliveries = read_table(warehouse.spark, folder, "blacklist_rows")
    warehouse.replace(names["staging"], deliveries.select(
        F.col("passport").alias("passport_num"), F.col("date").alias("block_date"), F.col("file_date").alias("stage_dt")))
    staged = warehouse.read(names["staging"]).toDF("passport", "date", "file_date")
    new, marks = blacklist_batches(staged, mark)
    warehouse.write_batches(names["target"], new.withColumn("batch", batch_label("stage_dt")))
    return max(mark, marks.agg(F.max("mark_after")).first()[0] or mark)


def load_tables(warehouse: CatalogWarehouse, folder: str, run_ts: dt.datetime) -> dict[str, dt.datetime]:
    """Run every load once; returns the new marks, not yet recorded."""
    marks = warehouse.read(MARKS)
    new = {spec.table: load_source_dimension(warehouse, folder, spec, stored_mark(marks, spec.table), run_ts)
           for spec in (CARDS, ACCOUNTS, CLIENTS)}
    for table, load in ((TERMINALS.table, load_terminals), ("TRANSACTIONS", load_operations),
                        ("PASSPORT_BLACKLIST", load_blocked_passports)):
        new[table] = load(warehouse, folder, stored_mark(marks, table))
    return new


def record_new_marks(warehouse: CatalogWarehouse, marks: dict[str, dt.datetime]) -> None:
    """Raise the stored marks; none is lowered."""
    new = warehouse.spark.createDataFrame(list(marks.items()), "new_table string, reached timestamp_ntz")
    stored = warehouse.read(MARKS).join(new, F.upper("table_name") == F.col("new_table"), "left")
    warehouse.replace(MARKS, stored.withColumn("last_update_dt", F.greatest("last_update_dt", "reached")))


def stored_rows(warehouse: CatalogWarehouse) -> DataFrame:
    """(table_name, layer, row_count) of every layer table."""
    counts = [warehouse.read(name).agg(F.count("*").alias("row_count"))
              .select(F.lit(table).alias("table_name"), F.lit(layer).alias("layer"), "row_count")
              for table in CONFIGURED_TABLES for layer, name in names_of(table).items()]
    return reduce(DataFrame.unionByName, counts)


def layer_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Create every layer table in a new database, run all loads through them and count what they hold."""
    root = new_run_dir(spark, "catalog")
    warehouse = CatalogWarehouse(spark, root.rsplit("/", 1)[-1].replace("-", "_"), root)
    warehouse.create(CONFIGURED_TABLES)
    fill_targets(warehouse, folder)
    record_new_marks(warehouse, load_tables(warehouse, folder, RUN_TS))
    return stored_rows(warehouse)
