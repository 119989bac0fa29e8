"""Loads from the delivered text and spreadsheet files themselves.

A landing folder receives transaction deliveries as text and terminal snapshots and
passport blacklists as workbooks.  A run loads every file that the delivery log does
not list yet, through the same loads that other sources use, and then logs one row per
file.  Data is written first, then the log together with the marks it reached,
then the mark table, and at last each file is copied to the archive.  So a run that
stops anywhere is simply run again: files without a log entry load once more over
what they left, and marks that a stopped run logged but did not record are recorded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import file_date_from_name, strip_key
from cardwatch.plans.dimensions import RUN_TS, load_snapshots, record_marks, stored_history
from cardwatch.plans.facts import load_blacklist, load_transactions
from cardwatch.sources.store import WarehouseStore
from cardwatch.sources.text_files import read_text_lines
from cardwatch.sources.xlsx import BLACKLIST_COLUMNS, TERMINAL_COLUMNS, read_workbooks
from cardwatch.specs import TERMINALS
from cardwatch.tables import stored_mark

# How the files of each table are named.
FILE_PATTERNS = {"TRANSACTIONS": r"(?i)^transactions_.*\.txt$", "TERMINALS": r"(?i)^terminals_.*\.xlsx$",
                 "PASSPORT_BLACKLIST": r"(?i)^passport_blacklist_.*\.xlsx$"}
LOG_COLUMNS = ["table_name", "file_name", "file_date", "rows_read", "rows_rejected", "rows_loaded"]
COPY_BYTES = 1 << 22


def landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """(table_name, path, file_name, file_date) of the delivery files in ``landing``; other files don't count."""
    name = F.element_at(F.split("path", "/"), -1)
    table = F.coalesce(*[F.when(name.rlike(pattern), F.lit(t)) for t, pattern in FILE_PATTERNS.items()])
    files = spark.read.format("binaryFile").load(landing).select(table.alias("table_name"), "path", name.alias("file_name"))
    return files.where("table_name is not null").withColumn(
        "file_date", file_date_from_name(F.regexp_replace("file_name", r"\.[^.]*$", "")))


def _per_file(rows: DataFrame, name: str, key: str = "file_name", count=None) -> DataFrame:
    return rows.groupBy(key).agg((F.count("*") if count is None else count).cast("long").alias(name))


def _transaction_files(store: WarehouseStore, landing: str, paths: Sequence[str], run_ts: dt.datetime):
    lines = store.replace("landed_transactions", read_text_lines(store.spark, paths))
    loaded, mark = load_transactions(store, landing, lines=lines, run_ts=run_ts, batch_per_file=True)
    return mark, [_per_file(lines, "rows_read", count=F.count_if(F.col("line_no") > 1)),
                  _per_file(store.read_files("txn_line_rejects", lines), "rows_rejected"), _per_file(loaded, "rows_loaded")]


def _terminal_files(store: WarehouseStore, landing: str, paths: Sequence[str], run_ts: dt.datetime):
    rows = store.replace("landed_terminals", read_workbooks(store.spark, paths, TERMINAL_COLUMNS))
    before = stored_history(store, TERMINALS)
    after, mark = load_snapshots(store, rows, stored_mark(store.read("load_marks"), TERMINALS.table))
    listed = rows.groupBy("file_date", strip_key(TERMINALS.key)).count().where("count > 1")
    opened = (after.select("effective_from", F.lit(1).alias("n"))
              .unionByName(before.select("effective_from", F.lit(-1).alias("n"))).withColumnRenamed("effective_from", "file_date"))
    return mark, [_per_file(rows, "rows_read", "file_date"), _per_file(listed, "rows_rejected", "file_date", F.sum("count")),
                  _per_file(opened, "rows_loaded", "file_date", F.sum("n"))]


def _blacklist_files(store: WarehouseStore, landing: str, paths: Sequence[str], run_ts: dt.datetime):
    rows = store.replace("landed_blacklist", read_workbooks(store.spark, paths, BLACKLIST_COLUMNS))
    loaded, mark = load_blacklist(store, landing, deliveries=rows)
    return mark, [_per_file(rows, "rows_read", "file_date"),
                  _per_file(rows.where("passport is null or date is null"), "rows_rejected", "file_date"),
                  _per_file(loaded.withColumnRenamed("stage_dt", "file_date"), "rows_loaded", "file_date")]


LOADS = {"TRANSACTIONS": _transaction_files, "TERMINALS": _terminal_files, "PASSPORT_BLACKLIST": _blacklist_files}


def archive_files(files: DataFrame, archive: str) -> int:
    """Copy ``files`` (path, file_name) into ``archive``, each by one task and in small pieces; returns how many."""
    def uri(path: str) -> str:
        return path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, name in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                (source, at), (target, folder) = fs.FileSystem.from_uri(uri(path)), fs.FileSystem.from_uri(uri(archive))
                target.create_dir(folder, recursive=True)
                with source.open_input_stream(at, compression=None) as old, \
                        target.open_output_stream(f"{folder}/{name}", compression=None) as new:
                    while piece := old.read(COPY_BYTES):
                        new.write(piece)
            yield pa.RecordBatch.from_pydict({"copied": [batch.num_rows]}, pa.schema([("copied", pa.int64())]))

    tasks = files.sparkSession.sparkContext.defaultParallelism
    done = files.select("path", "file_name").repartition(tasks, "file_name").mapInArrow(copy, "copied long")
    return done.agg(F.sum("copied")).first()[0] or 0


def load_landed_files(store: WarehouseStore, landing: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Load the files in ``landing`` that are not in the delivery log; returns their new log rows.

    Per file the log counts rows_read (lines or sheet rows after the header), rows_rejected
    (lines that don't parse, terminals listed more than once, blacklist rows without
    passport or date) and rows_loaded (fact rows, or terminal versions and deletion markers opened).
    """
    logged = store.read_files("delivery_log")
    files = landed_files(store.spark, landing)
    if logged is not None:
        reached = logged.groupBy("table_name").agg(F.max("mark_after")).collect()
        record_marks(store, landing, dict(map(tuple, reached)))
        files = files.join(logged, "file_name", "left_anti").select(files.columns)
    files = files.checkpoint()
    paths = {table: [] for table in LOADS}
    for table, path in files.select("table_name", "path").orderBy("path").collect():
        paths[table].append(path)

    marks, log = {}, None
    for table, load in LOADS.items():
        if not paths[table]:
            continue
        marks[table], counts = load(store, landing, paths[table], run_ts)
        part = files.where(F.col("table_name") == table).drop("path")
        for counted in counts:
            part = part.join(counted, counted.columns[0], "left")
        part = part.na.fill(0).select(*LOG_COLUMNS, F.lit(marks[table]).cast("timestamp_ntz").alias("mark_after"))
        log = part if log is None else log.unionByName(part)
    if log is None:
        return logged.limit(0).select(LOG_COLUMNS) if logged is not None else store.spark.createDataFrame(
            [], "table_name string, file_name string, file_date timestamp_ntz, rows_read long, rows_rejected long, rows_loaded long")
    # One small file, so that the log gains all rows of a run or none.
    added = log.checkpoint()
    store.append("delivery_log", added.coalesce(1))
    record_marks(store, landing, marks)
    archive_files(files, f"{store.root}/archive")
    return added.select(LOG_COLUMNS)
