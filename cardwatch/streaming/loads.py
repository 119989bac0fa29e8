"""Continuous loads: transaction lines, blacklist deliveries, terminal snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import ts_lit
from cardwatch.operators.marks import rows_past_marks
from cardwatch.plans.dimensions import apply_snapshots
from cardwatch.plans.facts import blacklist_staging_rows
from cardwatch.sources.delimited import classify_lines, with_file_date
from cardwatch.sources.store import WarehouseStore
from cardwatch.specs import TXN_FIELDS
from cardwatch.streaming.source import (BLACKLIST_SCHEMA, LINES_SCHEMA, SNAPSHOT_SCHEMA,
                                        delivery_stream, run_available)
from cardwatch.tables import stored_mark


def _with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


# ------------------------------------------------------------ transactions

def ingest_transaction_lines(store: WarehouseStore, landing: str, checkpoint: str, mark: dt.datetime,
                             archive: str | None = None, max_files: int | None = None) -> None:
    """Load delivery lines as they arrive.

    Rows dated after ``mark`` go to ``stream_transactions`` with
    ``stage_dt`` = the file date; rows at or before it go to
    ``stream_late_rows``; unparsable lines to ``stream_line_rejects``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        c = with_file_date(classify_lines(batch)).persist()
        ok = c.where(F.col("status") == "ok")
        fresh = ok.where(F.col("transaction_date") > ts_lit(mark)).select(
            "file_name", "line_no", *TXN_FIELDS, F.col("file_date").alias("stage_dt"))
        late = ok.where(F.col("transaction_date") <= ts_lit(mark)).select(
            "file_name", "line_no", "transaction_id", "transaction_date", "card_num", "file_date")
        rejects = c.where(F.col("status").isin("fields", "value")).select(
            "file_name", "line_no", "line", F.col("status").alias("reason"))
        store.write_batches("stream_line_rejects", _with_batch(rejects, batch_id), "batch_id")
        store.write_batches("stream_late_rows", _with_batch(late, batch_id), "batch_id")
        store.write_batches("stream_transactions", _with_batch(fresh, batch_id), "batch_id")
        c.unpersist()

    stream = delivery_stream(store.spark, landing, LINES_SCHEMA, archive, max_files)
    run_available(stream, handle, checkpoint)


# --------------------------------------------------------------- blacklist

def ingest_blacklist(store: WarehouseStore, landing: str, checkpoint: str, start_mark: dt.datetime,
                     archive: str | None = None) -> None:
    """Load blacklist deliveries as they arrive, advancing the mark per delivery.

    Within a batch, deliveries apply in file_date order; the mark a batch
    starts from is the one recorded by the previous batch, so a replayed
    batch reproduces its rows exactly.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        prior = store.read_before("stream_blacklist_marks", batch_id)
        mark = start_mark
        if prior is not None:
            top = prior.agg(F.max("mark_after")).first()[0]
            mark = max(mark, top) if top is not None else mark
        rows = blacklist_staging_rows(batch).where(
            F.col("passport_num").isNotNull() & F.col("block_date").isNotNull())
        kept, th = rows_past_marks(rows, "stage_dt", "block_date", mark)
        store.write_batches("stream_blacklist", _with_batch(kept, batch_id), "batch_id")
        marks = th.select("stage_dt", "mark_after")
        if prior is not None:
            marks = marks.unionByName(prior.select("stage_dt", "mark_after"))
        store.replace_tagged("stream_blacklist_marks", marks.checkpoint(), batch_id)

    stream = delivery_stream(store.spark, landing, BLACKLIST_SCHEMA, archive)
    run_available(stream, handle, checkpoint)


# --------------------------------------------------------------- terminals

def maintain_terminal_history(store: WarehouseStore, landing: str, checkpoint: str,
                              start_mark: dt.datetime, archive: str | None = None) -> None:
    """Apply terminal snapshots as they arrive, in date order within each batch.

    A snapshot date no later than one already applied is late: it changes
    nothing and is written to ``stream_late_snapshots``.  The history after
    each batch is written as that batch's version of ``terminal_hist``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = store.spark
        hist = store.read_before("terminal_hist", batch_id)
        applied = store.read_before("terminal_marks", batch_id)
        mark = start_mark
        if applied is not None:
            top = applied.agg(F.max("last_date")).first()[0]
            mark = max(mark, top) if top is not None else mark
        late = batch.where(F.col("file_date") <= ts_lit(mark))
        store.write_batches("stream_late_snapshots", _with_batch(late, batch_id), "batch_id")
        new_hist, repeated, last = apply_snapshots(hist, batch, mark)
        store.write_batches("stream_snapshot_quarantine", _with_batch(repeated, batch_id), "batch_id")
        store.replace_tagged("terminal_hist", new_hist, batch_id)
        store.replace_tagged("terminal_marks",
                             spark.createDataFrame([(last,)], "last_date timestamp_ntz"), batch_id)

    stream = delivery_stream(store.spark, landing, SNAPSHOT_SCHEMA, archive)
    run_available(stream, handle, checkpoint)


def stored_start_mark(store: WarehouseStore, table: str) -> dt.datetime:
    return stored_mark(store.read("load_marks"), table)


def latest_tagged(store: WarehouseStore, name: str) -> DataFrame | None:
    """The newest batch version of a tagged table."""
    return store.read_before(name, 1 << 62)


def stream_output(store: WarehouseStore, name: str, like: DataFrame | None = None) -> DataFrame:
    got = store.read_files(name, like)
    return got.drop("batch_id") if got is not None else None


