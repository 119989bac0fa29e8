"""Fact jobs: transaction and blacklist loads, staging, marks and fact checks.

Transaction deliveries arrive as raw lines; they are parsed in parallel,
grouped into batches by delivery date, and each batch appends the rows dated
after the mark left by the earlier batches.  Fact rows are written
partitioned by batch with dynamic partition overwrite, so a retried batch
replaces its own partition and never duplicates rows; the per-batch marks
and the mark table are written only after the rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import change_time, strip_key, truncate_to_day, ts_lit
from cardwatch.operators.history import delta_rows
from cardwatch.operators.marks import rows_past_marks
from cardwatch.plans.dimensions import RUN_TS, key_snapshot_of, record_marks
from cardwatch.session import new_run_dir
from cardwatch.sources.delimited import classify_lines, parsed_rows, rejected_lines, with_file_date
from cardwatch.sources.deliveries import oldest_delivery, pending_deliveries
from cardwatch.sources.layers import layers_of
from cardwatch.sources.store import WarehouseStore
from cardwatch.specs import ACCOUNTS, CARDS, CLIENTS, MARK_SEED, TRANSACTIONS, TXN_FIELDS
from cardwatch.tables import read_table, stored_mark

FACT_COLUMNS = list(TRANSACTIONS.columns)
BLACKLIST_COLUMNS = ["passport_num", "block_date", "stage_dt"]


def batch_label(c: str, per_file: bool = False):
    """The batch of a row: its delivery date, or with ``per_file`` its delivery file."""
    day = F.date_format(c, "yyyyMMdd")
    return F.concat_ws("-", day, "file_name") if per_file else day


# ------------------------------------------------------------ transactions

def transaction_batches(rows: DataFrame, mark: dt.datetime, reached: dt.datetime | None = None):
    """(rows to append with stage_dt and file_name, per-batch marks) for parsed delivery rows.

    ``rows`` are parsed data lines with ``file_date``.  Fact rows past the
    mark belong to batches that a stopped load left behind; they don't count,
    so loading such batches again loses nothing.  ``reached`` is the mark that
    earlier files of the same date came to.
    """
    kept, th = rows_past_marks(rows, "file_date", "transaction_date", mark, reached)
    out = kept.select(*TXN_FIELDS, F.col("file_date").alias("stage_dt"), "file_name")
    return out, th


def load_transactions(store: WarehouseStore, folder: str,
                      after_write: Callable[[], None] | None = None,
                      lines: DataFrame | None = None, run_ts: dt.datetime = RUN_TS,
                      batch_per_file: bool = False, reached: dt.datetime | None = None) -> tuple[DataFrame, dt.datetime]:
    """Load the pending transaction lines into the fact; returns (appended rows, new mark).

    Lines are parsed once (kept in memory or on local disk for the run) and
    feed the quarantine of rejected lines, the fact rows by batch, the
    per-batch marks and the archive log, written in that order.
    ``after_write`` is called between the fact write and the mark writes.
    With ``batch_per_file`` a file's rows are replaced only by the same file,
    so files of one date can arrive in different runs; ``reached`` is then the
    mark that the date's earlier files came to.
    """
    spark = store.spark
    mark = stored_mark(store.read("load_marks"), TRANSACTIONS.table)
    lines = lines if lines is not None else read_table(spark, folder, "txn_lines")
    classified = with_file_date(classify_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    rejects = (classified.where(F.col("status").isin("fields", "value"))
               .select("file_name", "line_no", "line", F.col("status").alias("reason"),
                       batch_label("file_date", batch_per_file).alias("batch")))
    store.write_batches("txn_line_rejects", rejects, "batch")
    parsed = classified.where(F.col("status") == "ok").select("file_name", "line_no", *TXN_FIELDS, "file_date")
    out, th = transaction_batches(parsed, mark, reached)
    store.write_batches("fact_transactions", out.withColumn("batch", batch_label("stage_dt", batch_per_file)), "batch")
    if after_write is not None:
        after_write()
    th = th.checkpoint()
    store.write_batches("transactions_batch_marks", th.withColumn("batch", batch_label("file_date")), "batch")
    archived = (classified.select("file_name", "file_date").distinct()
                .withColumn("archived_at", ts_lit(run_ts)))
    store.write_batches("transactions_archive", archived.withColumn("batch", batch_label("file_date", batch_per_file)), "batch")
    classified.unpersist()
    top = th.agg(F.max("mark_after")).first()[0]
    new_mark = max(mark, top) if top is not None else mark
    written = store.read_files("fact_transactions", out.withColumn("batch", F.lit("")))
    appended = written.drop("batch").select(*FACT_COLUMNS)
    return appended, new_mark


def unseen_transactions(rows: DataFrame, fact: DataFrame) -> DataFrame:
    """The first delivered row of each transaction id that ``fact`` doesn't hold, however late it comes.

    The fact is first reduced to the delivered ids, so only those are shuffled.
    """
    order = F.struct("file_date", "file_name", "line_no", *[c for c in TXN_FIELDS if c != "transaction_id"])
    first = rows.groupBy("transaction_id").agg(F.min(order).alias("r")).select("transaction_id", "r.*")
    known = fact.select("transaction_id").join(first.select("transaction_id"), "transaction_id", "left_semi")
    return (first.join(known, "transaction_id", "left_anti")
            .select(*TXN_FIELDS, F.col("file_date").alias("stage_dt"), "file_name"))


def load_unseen_transactions(store: WarehouseStore, folder: str) -> tuple[DataFrame, dt.datetime]:
    """Append every delivered operation not yet in the fact; returns (appended rows, new mark).

    Rows are appended by id, so a load run again after a stop adds only what is missing.
    """
    mark = stored_mark(store.read("load_marks"), TRANSACTIONS.table)
    classified = with_file_date(classify_lines(read_table(store.spark, folder, "txn_lines")))
    nameless = F.col("transaction_id").isNull() | F.col("transaction_date").isNull()
    reason = (F.when(F.col("status").isin("fields", "value"), F.col("status"))
              .when((F.col("status") == "ok") & nameless, F.lit("no id or time")))
    rejects = (classified.select("file_name", "line_no", "line", reason.alias("reason"),
                                 batch_label("file_date").alias("batch")).where(F.col("reason").isNotNull()))
    store.write_batches("txn_line_rejects", rejects, "batch")
    rows = classified.where((F.col("status") == "ok") & ~nameless)
    fact = full_fact(store)
    appended = store.replace("fact_transactions_added", unseen_transactions(rows, fact))
    store.append("fact_transactions", appended.withColumn("batch", batch_label("stage_dt")), "batch")
    newest = (fact.select("transaction_date").unionByName(appended.select("transaction_date"))
              .where(F.col("transaction_date") > ts_lit(mark)).agg(F.max("transaction_date")).first()[0])
    return appended, newest or mark


def load_facts_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivered operation that the fact doesn't hold yet; returns the appended rows."""
    store = WarehouseStore(spark, new_run_dir(spark, "load-unseen"), seed_folder=folder)
    appended, mark = load_unseen_transactions(store, folder)
    record_marks(store, folder, {TRANSACTIONS.table: mark})
    return appended


def load_fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse pending deliveries and append the operations past the mark; returns the appended rows."""
    store = WarehouseStore(spark, new_run_dir(spark, "load-transactions"), seed_folder=folder)
    appended, mark = load_transactions(store, folder)
    record_marks(store, folder, {TRANSACTIONS.table: mark})
    return appended


def full_fact(store: WarehouseStore) -> DataFrame:
    """The whole transactions fact: the seed rows plus every loaded batch."""
    fact = store.read("card_txns")
    fact = fact if fact is not None else store.spark.createDataFrame([], layers_of(TRANSACTIONS.table)["target"][1])
    loaded = store.read_files("fact_transactions")
    fact = fact.select(*FACT_COLUMNS)
    return fact if loaded is None else fact.unionByName(loaded.select(*FACT_COLUMNS))


def delimited_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the pending transaction deliveries."""
    return parsed_rows(read_table(spark, folder, "txn_lines"))


def txn_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lines neither skipped nor parsable, written to a quarantine table."""
    store = WarehouseStore(spark, new_run_dir(spark, "line-rejects"))
    store.append("txn_line_rejects", rejected_lines(read_table(spark, folder, "txn_lines")))
    return store.read_files("txn_line_rejects", rejected_lines(read_table(spark, folder, "txn_lines")))


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery rows dated at or before the stored mark, which a mark load skips."""
    mark = stored_mark(read_table(spark, folder, "load_marks"), TRANSACTIONS.table)
    rows = with_file_date(parsed_rows(read_table(spark, folder, "txn_lines")))
    late = rows.where(F.col("transaction_date") <= ts_lit(mark)).select(
        "file_name", "line_no", "transaction_id", "transaction_date", "card_num", "file_date")
    store = WarehouseStore(spark, new_run_dir(spark, "late-rows"))
    store.append("late_rows", late)
    return store.read_files("late_rows", late)


def delivery_names(spark: SparkSession, folder: str) -> DataFrame:
    return (read_table(spark, folder, "card_txns", ["file_name"])
            .unionByName(read_table(spark, folder, "txn_lines", ["file_name"])))


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction deliveries dated after the stored mark."""
    mark = stored_mark(read_table(spark, folder, "load_marks"), TRANSACTIONS.table)
    return pending_deliveries(delivery_names(spark, folder), "transactions", mark)


def oldest_pending_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery a scheduled run would load next."""
    return oldest_delivery(pending_files(spark, folder))


def max_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """New TRANSACTIONS mark: the greater of the fact's newest operation and the stored mark."""
    mark = stored_mark(read_table(spark, folder, "load_marks"), TRANSACTIONS.table)
    fact = read_table(spark, folder, "card_txns", ["transaction_date"])
    return fact.agg(F.greatest(F.max("transaction_date"), ts_lit(mark)).alias("last_update_dt")) \
               .select(F.lit("TRANSACTIONS").alias("table_name"), "last_update_dt")


def source_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """Newest change each source holds, one row per configured table."""
    parts = [
        read_table(spark, folder, "card_src").agg(F.max(change_time()).alias("m"))
            .select(F.lit("CARDS").alias("t"), "m"),
        read_table(spark, folder, "account_src").agg(F.max(change_time()).alias("m"))
            .select(F.lit("ACCOUNTS").alias("t"), "m"),
        read_table(spark, folder, "holder_src").agg(F.max(change_time()).alias("m"))
            .select(F.lit("CLIENTS").alias("t"), "m"),
        read_table(spark, folder, "terminal_snap").agg(F.max("file_date").alias("m"))
            .select(F.lit("TERMINALS").alias("t"), "m"),
        parsed_rows(read_table(spark, folder, "txn_lines")).agg(F.max("transaction_date").alias("m"))
            .select(F.lit("TRANSACTIONS").alias("t"), "m"),
        read_table(spark, folder, "blacklist_rows").agg(F.max(truncate_to_day("date")).alias("m"))
            .select(F.lit("PASSPORT_BLACKLIST").alias("t"), "m"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def watermark_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored mark advanced to its source's newest change, never lowered or cleared."""
    marks = read_table(spark, folder, "load_marks")
    maxima = source_maxima(spark, folder)
    out = (marks.join(maxima, F.upper("table_name") == F.col("t"), "left")
                .select("schema_name", "table_name",
                        F.greatest("last_update_dt", "m").alias("last_update_dt")))
    store = WarehouseStore(spark, new_run_dir(spark, "marks"))
    return store.replace("load_marks", out)


def duplicate_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows present more than once (all nine columns equal, NULLs equal).

    Few rows have copies, so counting them before the shuffle would hold each task's whole input and merge next to nothing.
    """
    fact = read_table(spark, folder, "card_txns", FACT_COLUMNS).repartition(*FACT_COLUMNS)
    return (fact.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") >= 2))


# ------------------------------------------------------------- blacklist

def blacklist_staging_rows(blacklist_rows: DataFrame) -> DataFrame:
    """Spreadsheet rows renamed and typed: passport_num, block_date (midnight), stage_dt."""
    return blacklist_rows.select(strip_key("passport").alias("passport_num"),
                                 truncate_to_day("date").alias("block_date"),
                                 F.col("file_date").alias("stage_dt"))


def blacklist_batches(blacklist_rows: DataFrame, mark: dt.datetime):
    """(entries each delivery appends past the running mark, per-delivery marks)."""
    rows = blacklist_staging_rows(blacklist_rows).where(
        F.col("passport_num").isNotNull() & F.col("block_date").isNotNull())
    return rows_past_marks(rows, "stage_dt", "block_date", mark)


def load_blacklist(store: WarehouseStore, folder: str,
                   deliveries: DataFrame | None = None) -> tuple[DataFrame, dt.datetime]:
    """Append blacklist deliveries to the fact; returns (appended rows, new mark)."""
    spark = store.spark
    mark = stored_mark(store.read("load_marks"), "PASSPORT_BLACKLIST")
    deliveries = deliveries if deliveries is not None else read_table(spark, folder, "blacklist_rows")
    rows, th = blacklist_batches(deliveries, mark)
    store.write_batches("passport_blacklist", rows.withColumn("batch", batch_label("stage_dt")), "batch")
    th = th.checkpoint()
    store.write_batches("blacklist_batch_marks", th.withColumn("batch", batch_label("stage_dt")), "batch")
    top = th.agg(F.max("mark_after")).first()[0]
    new_mark = max(mark, top) if top is not None else mark
    written = store.read_files("passport_blacklist", rows.withColumn("batch", F.lit("")))
    return written.drop("batch").select(*BLACKLIST_COLUMNS), new_mark


def load_fact_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Blacklist deliveries loaded past the mark, so cumulative files load each entry once."""
    store = WarehouseStore(spark, new_run_dir(spark, "load-blacklist"), seed_folder=folder)
    rows, mark = load_blacklist(store, folder)
    record_marks(store, folder, {"PASSPORT_BLACKLIST": mark})
    return rows


def stage_append(spark: SparkSession, folder: str) -> DataFrame:
    """Each blacklist delivery staged as its own batch; a retried batch replaces its rows."""
    store = WarehouseStore(spark, new_run_dir(spark, "stage-blacklist"))
    staged = blacklist_staging_rows(read_table(spark, folder, "blacklist_rows"))
    store.write_batches("stg_passport_blacklist", staged.withColumn("batch", batch_label("stage_dt")), "batch")
    return store.read_files("stg_passport_blacklist",
                            staged.withColumn("batch", F.lit(""))).drop("batch")


def blacklist_first_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Each blacklisted passport with its first block day and the number of deliveries listing it."""
    rows = read_table(spark, folder, "blacklist_rows").where(
        F.col("passport").isNotNull() & F.col("date").isNotNull())
    return (rows.groupBy(strip_key("passport").alias("passport_num"))
                .agg(F.min(truncate_to_day("date")).alias("first_block"),
                     F.countDistinct("file_date").alias("deliveries")))


# ------------------------------------------------------ extracts and keys

def incremental_extract(spark: SparkSession, folder: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Holder source rows changed since the stored mark, written as a staging batch."""
    mark = stored_mark(read_table(spark, folder, "load_marks"), CLIENTS.table)
    src = read_table(spark, folder, CLIENTS.source)
    cols = [c for c in src.columns]
    delta = delta_rows(src, CLIENTS, mark).withColumn("update_dt", F.col("t")).select(*cols)
    staged = delta.withColumn("stage_dt", ts_lit(run_ts))
    store = WarehouseStore(spark, new_run_dir(spark, "stage-clients"))
    store.write_batches("stg_clients", staged.withColumn("batch", batch_label("stage_dt")), "batch")
    return store.read_files("stg_clients", staged.withColumn("batch", F.lit(""))).drop("batch")


def key_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The card numbers still present in the card source, replacing the stored snapshot."""
    store = WarehouseStore(spark, new_run_dir(spark, "card-keys"))
    return store.replace("card_hist_keys", key_snapshot_of(read_table(spark, folder, "card_src"), CARDS))


# ------------------------------- the results stated in SQL (DuckDB dialect)

PARSED_LINES_SQL = """
WITH l AS (
  SELECT file_name, line_no, line, string_split(line, ';') AS f FROM txn_lines),
c AS (
  SELECT file_name, line_no, line, len(f) AS n,
         nullif(f[1], '') AS r_id, nullif(f[2], '') AS r_dt, nullif(f[3], '') AS r_am,
         nullif(f[4], '') AS card_num, nullif(f[5], '') AS operation_type,
         nullif(f[6], '') AS operation_result, nullif(f[7], '') AS terminal_id,
         line_no = 1 OR regexp_matches(line, '^\\s*$') OR strpos(line, ';') = 0 AS skipped
  FROM l),
t AS (
  SELECT *, TRY_CAST(r_id AS BIGINT) AS transaction_id,
         try_strptime(r_dt, '%Y-%m-%d %H:%M:%S') AS transaction_date,
         TRY_CAST(replace(r_am, ',', '.') AS DECIMAL(18,2)) AS amount
  FROM c),
k AS (
  SELECT *, CASE WHEN skipped THEN 'skip' WHEN n <> 7 THEN 'fields'
                 WHEN (r_id IS NOT NULL AND transaction_id IS NULL)
                   OR (r_dt IS NOT NULL AND transaction_date IS NULL)
                   OR (r_am IS NOT NULL AND amount IS NULL) THEN 'value'
                 ELSE 'ok' END AS status,
         strptime(substr(split_part(file_name, '_', -1), 1, 8), '%d%m%Y') AS file_date
  FROM t)"""

DELIMITED_SCAN_SQL = PARSED_LINES_SQL + """
SELECT file_name, line_no, transaction_id, transaction_date, amount, card_num, operation_type,
       operation_result, terminal_id
FROM k WHERE status = 'ok'
"""

TXN_LINE_REJECTS_SQL = PARSED_LINES_SQL + """
SELECT file_name, line_no, line, status AS reason FROM k WHERE status IN ('fields', 'value')
"""

_TXN_MARK_SQL = "(SELECT max(last_update_dt) FROM load_marks WHERE upper(table_name) = 'TRANSACTIONS')"

LATE_ROWS_SQL = PARSED_LINES_SQL + """
SELECT file_name, line_no, transaction_id, transaction_date, card_num, file_date
FROM k WHERE status = 'ok' AND transaction_date <= """ + _TXN_MARK_SQL + "\n"

# Batches in delivery-date order; each appends rows past the current mark and
# the mark becomes the greatest time in the fact so far.
LOAD_FACT_TRANSACTIONS_SQL = ("WITH RECURSIVE" + PARSED_LINES_SQL[len("\nWITH"):] + """,
p AS (SELECT * FROM k WHERE status = 'ok'),
b AS (SELECT file_date, row_number() OVER (ORDER BY file_date) AS i
      FROM (SELECT DISTINCT file_date FROM p)),
st(i, mark) AS (
  SELECT 0, """ + _TXN_MARK_SQL + """
  UNION ALL
  SELECT st.i + 1, greatest(st.mark, (SELECT max(transaction_date) FROM card_txns),
         (SELECT max(p.transaction_date) FROM p JOIN b ON b.file_date = p.file_date
          WHERE b.i = st.i + 1 AND p.transaction_date > st.mark))
  FROM st WHERE st.i < (SELECT max(i) FROM b))
SELECT p.transaction_id, p.transaction_date, p.amount, p.card_num, p.operation_type,
       p.operation_result, p.terminal_id, p.file_date AS stage_dt, p.file_name
FROM p JOIN b ON b.file_date = p.file_date JOIN st ON st.i = b.i - 1
WHERE p.transaction_date > st.mark
""")

LOAD_FACTS_CORRECTED_SQL = PARSED_LINES_SQL + """
SELECT transaction_id, transaction_date, amount, card_num, operation_type, operation_result, terminal_id,
       file_date AS stage_dt, file_name
FROM k WHERE status = 'ok' AND transaction_date IS NOT NULL AND transaction_id IS NOT NULL
  AND transaction_id NOT IN (SELECT transaction_id FROM card_txns WHERE transaction_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_date, file_name, line_no) = 1
"""

FRESH_DELIVERY_ROWS_SQL = PARSED_LINES_SQL + """
SELECT file_name, line_no, transaction_id, transaction_date, amount, card_num, operation_type,
       operation_result, terminal_id, file_date AS stage_dt
FROM k WHERE status = 'ok' AND transaction_date > """ + _TXN_MARK_SQL + """
"""

PENDING_FILES_SQL = """
WITH n AS (SELECT file_name FROM card_txns UNION SELECT file_name FROM txn_lines),
d AS (SELECT file_name,
             try_strptime(substr(split_part(file_name, '_', -1), 1, 8), '%d%m%Y') AS file_date
      FROM n)
SELECT file_name, file_date FROM d
WHERE lower(file_name) LIKE '%transactions%'
  AND file_date > """ + _TXN_MARK_SQL + """ AND file_date < TIMESTAMP '2999-12-31'
"""

OLDEST_PENDING_BATCH_SQL = ("SELECT * FROM (" + PENDING_FILES_SQL
                            + ") ORDER BY file_date, file_name LIMIT 1")

MAX_WATERMARK_SQL = """
SELECT 'TRANSACTIONS' AS table_name,
       greatest((SELECT max(transaction_date) FROM card_txns), """ + _TXN_MARK_SQL + """) AS last_update_dt
"""

WATERMARK_TABLE_SQL = PARSED_LINES_SQL + """,
mx AS (
  SELECT 'CARDS' AS t, max(coalesce(update_dt, create_dt)) AS m FROM card_src
  UNION ALL SELECT 'ACCOUNTS', max(coalesce(update_dt, create_dt)) FROM account_src
  UNION ALL SELECT 'CLIENTS', max(coalesce(update_dt, create_dt)) FROM holder_src
  UNION ALL SELECT 'TERMINALS', max(file_date) FROM terminal_snap
  UNION ALL SELECT 'TRANSACTIONS', max(transaction_date) FROM k WHERE status = 'ok'
  UNION ALL SELECT 'PASSPORT_BLACKLIST', max(date_trunc('day', "date")::TIMESTAMP) FROM blacklist_rows)
SELECT schema_name, table_name, greatest(last_update_dt, mx.m) AS last_update_dt
FROM load_marks LEFT JOIN mx ON mx.t = upper(table_name)
"""

_SINGLE_CHANGE_SQL = """
  SELECT '{table}' AS t, max(t) AS m FROM (
    SELECT max(coalesce(update_dt, create_dt)) AS t FROM {source}
    WHERE coalesce(update_dt, create_dt) > (SELECT max(last_update_dt) FROM load_marks WHERE upper(table_name) = '{table}')
    GROUP BY rtrim({key}) HAVING count(*) = 1)"""

WAREHOUSE_INCREMENT_MARKS_SQL = (PARSED_LINES_SQL + ", mx AS (" + " UNION ALL ".join(
    _SINGLE_CHANGE_SQL.format(table=s.table, source=s.source, key=s.key) for s in (CARDS, ACCOUNTS, CLIENTS)) + """
  UNION ALL SELECT 'TERMINALS', max(file_date) FROM terminal_snap
  UNION ALL SELECT 'TRANSACTIONS', max(transaction_date) FROM k WHERE status = 'ok'
  UNION ALL SELECT 'PASSPORT_BLACKLIST', max(date_trunc('day', "date")::TIMESTAMP) FROM blacklist_rows
            WHERE passport IS NOT NULL)
SELECT schema_name, table_name, greatest(last_update_dt, mx.m) AS last_update_dt
FROM load_marks LEFT JOIN mx ON mx.t = upper(table_name)
""")

DUPLICATE_FACTS_SQL = """
SELECT transaction_id, transaction_date, amount, card_num, operation_type, operation_result,
       terminal_id, stage_dt, file_name, count(*) AS copies
FROM card_txns GROUP BY ALL HAVING count(*) >= 2
"""

_BLACKLIST_STAGED_SQL = """
SELECT rtrim(passport) AS passport_num, date_trunc('day', "date")::TIMESTAMP AS block_date,
       file_date AS stage_dt
FROM blacklist_rows"""

STAGE_APPEND_SQL = _BLACKLIST_STAGED_SQL + "\n"

LOAD_FACT_BLACKLIST_SQL = """
WITH RECURSIVE s AS (""" + _BLACKLIST_STAGED_SQL + """),
p AS (SELECT * FROM s WHERE passport_num IS NOT NULL AND block_date IS NOT NULL),
b AS (SELECT stage_dt, row_number() OVER (ORDER BY stage_dt) AS i FROM (SELECT DISTINCT stage_dt FROM p)),
st(i, mark) AS (
  SELECT 0, (SELECT max(last_update_dt) FROM load_marks WHERE upper(table_name) = 'PASSPORT_BLACKLIST')
  UNION ALL
  SELECT st.i + 1, greatest(st.mark, (SELECT max(p.block_date) FROM p JOIN b ON b.stage_dt = p.stage_dt
                                      WHERE b.i = st.i + 1 AND p.block_date > st.mark))
  FROM st WHERE st.i < (SELECT max(i) FROM b))
SELECT p.passport_num, p.block_date, p.stage_dt
FROM p JOIN b ON b.stage_dt = p.stage_dt JOIN st ON st.i = b.i - 1
WHERE p.block_date > st.mark
"""

BLACKLIST_LOAD_AFTER_RESET_SQL = LOAD_FACT_BLACKLIST_SQL.replace(
    "(SELECT max(last_update_dt) FROM load_marks WHERE upper(table_name) = 'PASSPORT_BLACKLIST')",
    f"TIMESTAMP '{MARK_SEED}'")

BLACKLIST_FIRST_ENTRY_SQL = """
SELECT rtrim(passport) AS passport_num, min(date_trunc('day', "date")::TIMESTAMP) AS first_block,
       count(DISTINCT file_date) AS deliveries
FROM blacklist_rows WHERE passport IS NOT NULL AND "date" IS NOT NULL
GROUP BY 1
"""

INCREMENTAL_EXTRACT_SQL = """
SELECT client_id, last_name, first_name, patronymic, date_of_birth, passport_num,
       passport_valid_to, phone, create_dt, coalesce(update_dt, create_dt) AS update_dt,
       TIMESTAMP '2024-04-01 00:00:00' AS stage_dt
FROM holder_src
WHERE coalesce(update_dt, create_dt) >
      (SELECT max(last_update_dt) FROM load_marks WHERE upper(table_name) = 'CLIENTS')
"""

KEY_SNAPSHOT_SQL = "SELECT DISTINCT rtrim(card_num) AS card_num FROM card_src WHERE card_num IS NOT NULL"
