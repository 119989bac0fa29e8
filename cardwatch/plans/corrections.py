"""Corrections of what was loaded: resent deliveries, undone loads, and a report audited after them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import ts_lit
from cardwatch.plans.dimensions import all_versions, stored_history
from cardwatch.plans.facts import FACT_COLUMNS, PARSED_LINES_SQL, full_fact
from cardwatch.plans.fraud import (FRAUD_REPORT_SQL, TXN_COLS, ReportInputs, all_alerts, append_report,
                                   new_report_rows)
from cardwatch.session import new_run_dir
from cardwatch.sources.delimited import classify_lines, with_file_date
from cardwatch.sources.store import WarehouseStore
from cardwatch.specs import DIMENSIONS, OPEN_END, TRANSACTIONS, TXN_FIELDS
from cardwatch.tables import read_table

UNDO_FROM = dt.datetime(2024, 3, 1)


# ------------------------------------------------------- resent deliveries

def corrected_fact(store: WarehouseStore) -> DataFrame:
    """The transaction fact with each resent delivery in its valid version.

    ``delivery_versions`` names the valid version of every resent delivery.  Rows from
    other versions, and those of the first delivery, are passed over when the fact is read.
    """
    fact, versions = full_fact(store), store.read("delivery_versions")
    if versions is None:
        return fact
    fact = fact.join(versions, "file_name", "left_anti").select(FACT_COLUMNS)
    resent = store.read_files("fact_resent")
    return fact if resent is None else fact.unionByName(
        resent.join(versions, ["file_name", "sent_dt"], "left_semi").select(FACT_COLUMNS))


def load_resent(store: WarehouseStore, resent: DataFrame) -> DataFrame:
    """Put the latest version of each resent delivery in the place of the delivery; returns the whole fact.

    ``resent`` has file_name, sent_dt, line_no and line.  The new rows are written beside the old
    ones first.  Then one write of the small version table makes them valid, all at once,
    so readers never find a delivery missing or doubled, and no other delivery is rewritten.
    Lines that don't parse or lack an id or time go to a quarantine.
    """
    versions = resent.groupBy("file_name").agg(F.max("sent_dt").alias("sent_dt"))
    before = store.read("delivery_versions")
    if before is not None:
        versions = versions.unionByName(before).groupBy("file_name").agg(F.max("sent_dt").alias("sent_dt"))
    versions = versions.checkpoint()
    valid = resent.join(versions, ["file_name", "sent_dt"], "left_semi")
    lines = with_file_date(classify_lines(valid)).join(versions, "file_name").withColumn(
        "batch", F.concat_ws("-", "file_name", F.date_format("sent_dt", "yyyyMMddHHmmss")))
    nameless = F.col("transaction_id").isNull() | F.col("transaction_date").isNull()
    reason = (F.when(F.col("status").isin("fields", "value"), F.col("status"))
              .when((F.col("status") == "ok") & nameless, F.lit("no id or time")))
    store.write_batches("resent_rejects", lines.select("file_name", "sent_dt", "line_no", "line", reason.alias("reason"), "batch")
                        .where("reason is not null"), "batch")
    store.write_batches("fact_resent", lines.where((F.col("status") == "ok") & ~nameless)
                        .select(*TXN_FIELDS, F.col("file_date").alias("stage_dt"), "file_name", "sent_dt", "batch"), "batch")
    store.replace("delivery_versions", versions)
    return corrected_fact(store)


def reload_resent_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The whole transaction fact after corrected deliveries took the place of the first ones."""
    store = WarehouseStore(spark, new_run_dir(spark, "resent"), seed_folder=folder)
    return load_resent(store, read_table(spark, folder, "txn_resent"))


def compare_reports(standing: DataFrame, corrected: DataFrame) -> DataFrame:
    """Alerts whose number of rows differs between two reports, with both numbers; NULLs are equal."""
    alert = ["event_dt", "passport", "fio", "phone", "event_type"]
    rows = (standing.select(*alert, F.lit(1).alias("standing"), F.lit(0).alias("corrected"))
            .unionByName(corrected.select(*alert, F.lit(0).alias("standing"), F.lit(1).alias("corrected"))))
    return (rows.groupBy(*alert).agg(F.sum("standing").alias("standing"), F.sum("corrected").alias("corrected"))
            .where("standing <> corrected"))


def report_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of the standing report that no longer hold, and missing ones, after deliveries were corrected."""
    store = WarehouseStore(spark, new_run_dir(spark, "audit"), seed_folder=folder)
    append_report(store, ReportInputs(spark, folder))
    fact = load_resent(store, read_table(spark, folder, "txn_resent"))
    alerts = store.replace("audit_candidates", all_alerts(ReportInputs(spark, folder, txns=fact.select(TXN_COLS))))
    return compare_reports(store.read_files("fraud_report"), new_report_rows(alerts, None))


# ------------------------------------------------------------ undone loads

def undo_since(store: WarehouseStore, day: dt.datetime) -> None:
    """Undo what the dimension and transaction loads recorded with a time at or after ``day``.

    Later versions go, versions that only they had ended are open again, later operations
    leave the fact, and the marks go back to the second before, written last.
    A run that was stopped is run again; a second run changes nothing.
    """
    last = day - dt.timedelta(seconds=1)
    for spec in DIMENSIONS:
        ended_later = F.col("effective_to") >= ts_lit(last)
        store.replace(spec.history, stored_history(store, spec).where(F.col("effective_from") < ts_lit(day)).withColumn(
            "effective_to", F.when(ended_later, ts_lit(OPEN_END)).otherwise(F.col("effective_to"))))
    earlier = F.col(TRANSACTIONS.event_col) < ts_lit(day)
    loaded = store.read_files("fact_transactions")
    store.replace(TRANSACTIONS.fact, store.read(TRANSACTIONS.fact).where(earlier))
    if loaded is not None:
        store.replace_files("fact_transactions", loaded.where(earlier), "batch")
    undone = F.upper("table_name").isin(*[spec.table for spec in DIMENSIONS], TRANSACTIONS.table)
    store.replace("load_marks", store.read("load_marks").withColumn(
        "last_update_dt", F.when(undone, F.least("last_update_dt", ts_lit(last))).otherwise(F.col("last_update_dt"))))


def undo_loads(spark: SparkSession, folder: str, day: dt.datetime = UNDO_FROM) -> DataFrame:
    """All versions of the four histories after the loads since ``day`` were undone."""
    store = WarehouseStore(spark, new_run_dir(spark, "undo"), seed_folder=folder)
    undo_since(store, day)
    return all_versions(store)


# ------------------------------- the results stated in SQL (DuckDB dialect)

RELOAD_RESENT_DELIVERIES_SQL = ("""
WITH valid AS (SELECT file_name, line_no, line FROM txn_resent
               QUALIFY sent_dt = max(sent_dt) OVER (PARTITION BY file_name)),""" + PARSED_LINES_SQL[len("\nWITH"):].replace(
    "txn_lines", "valid") + """
SELECT transaction_id, transaction_date, amount, card_num, operation_type, operation_result, terminal_id, stage_dt, file_name
FROM card_txns WHERE file_name NOT IN (SELECT file_name FROM txn_resent)
UNION ALL
SELECT transaction_id, transaction_date, amount, card_num, operation_type, operation_result, terminal_id, file_date, file_name
FROM k WHERE status = 'ok' AND transaction_id IS NOT NULL AND transaction_date IS NOT NULL
""")

REPORT_AUDIT_SQL = ("""
WITH corrected_txns AS (""" + RELOAD_RESENT_DELIVERIES_SQL + """),
rows AS (
  SELECT event_dt, passport, fio, phone, event_type, 1 AS s, 0 AS c FROM (""" + FRAUD_REPORT_SQL + """)
  UNION ALL
  SELECT event_dt, passport, fio, phone, event_type, 0, 1 FROM ("""
                    + FRAUD_REPORT_SQL.replace("card_txns", "corrected_txns") + """))
SELECT event_dt, passport, fio, phone, event_type, sum(s) AS standing, sum(c) AS corrected
FROM rows GROUP BY ALL HAVING sum(s) <> sum(c)
""")

UNDO_LOADS_SQL = " UNION ALL ".join(
    f"SELECT '{spec.table}' AS table_name, rtrim({spec.key}) AS key, [{', '.join(c + '::VARCHAR' for c in spec.tracked)}] AS attributes, "
    f"effective_from, CASE WHEN effective_to >= TIMESTAMP '{UNDO_FROM}' - INTERVAL 1 SECOND THEN TIMESTAMP '{OPEN_END}' "
    f"ELSE effective_to END AS effective_to, deleted_flg FROM {spec.history} WHERE effective_from < TIMESTAMP '{UNDO_FROM}'"
    for spec in DIMENSIONS)
