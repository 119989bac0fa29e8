"""User-written SQL reports over the warehouse tables.

A report is a SQL text with named parameters.  The warehouse tables are
exposed to it as temporary views, and Spark parses, optimizes and runs it
like any other query, so filters on parameters reach the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cardwatch.tables import read_table

WAREHOUSE_VIEWS = ("card_txns", "card_hist", "account_hist", "holder_hist", "terminal_hist",
                   "load_marks")


def run_sql_report(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame],
                   args: Mapping[str, object] | None = None) -> DataFrame:
    """Run ``sql`` with the given tables as views and ``args`` bound to its ``:name`` markers."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))


def warehouse_views(spark: SparkSession, folder: str, names=WAREHOUSE_VIEWS) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


# Daily operations per terminal city for the cards of live holders, with
# the share of rejected operations; the window of days is a parameter.
CITY_DAILY_ACTIVITY_SQL = """
SELECT date_trunc('DAY', t.transaction_date) AS day,
       term.terminal_city,
       count(*) AS operations,
       count(DISTINCT rtrim(t.card_num)) AS cards,
       sum(t.amount) AS amount,
       avg(CASE WHEN t.operation_result = 'REJECT' THEN 1.0 ELSE 0.0 END) AS reject_share,
       max(m.last_update_dt) AS report_dt
FROM card_txns t
LEFT JOIN terminal_hist term
  ON rtrim(term.terminal_id) = rtrim(t.terminal_id)
 AND t.transaction_date BETWEEN term.effective_from AND term.effective_to
CROSS JOIN (SELECT max(last_update_dt) AS last_update_dt FROM load_marks
            WHERE upper(table_name) = 'TRANSACTIONS') m
WHERE t.transaction_date >= :start AND t.transaction_date < :stop
GROUP BY 1, 2
"""


def custom_sql_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily city activity report over the whole loaded range."""
    args = {"start": dt.datetime(1900, 1, 1), "stop": dt.datetime(2999, 12, 31)}
    return run_sql_report(spark, CITY_DAILY_ACTIVITY_SQL, warehouse_views(spark, folder), args)
