"""Loads that a user writes in SQL: a configuration entry with columns and a script of several statements.

The script reads the warehouse through views and writes to tables of its own:

* ``transactions``  the whole transaction fact,
* ``loaded``        what the table holds so far,
* ``mark``          one row with the table's mark, ``last_update_dt``,
* ``new_rows``      the script inserts the rows to add here,
* ``new_mark``      and the mark they reach here.

All statements count as one load.  Only when the last has succeeded are the new rows
written to the table, and then the mark; a failed script leaves nothing behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import ts_lit
from cardwatch.plans.dimensions import record_marks
from cardwatch.plans.facts import LOAD_FACT_TRANSACTIONS_SQL, full_fact, load_transactions
from cardwatch.session import new_run_dir
from cardwatch.sources.store import WarehouseStore
from cardwatch.specs import MARK_SEED
from cardwatch.tables import stored_mark

# Rejected operations, as an example of such a table.
REJECTED = {
    "table": "REJECTED",
    "columns": ("transaction_id bigint, transaction_date timestamp_ntz, amount decimal(18,2), card_num string, "
                "terminal_id string"),
    "script": """
        INSERT INTO new_rows
        SELECT transaction_id, transaction_date, amount, rtrim(card_num), terminal_id
        FROM transactions
        WHERE operation_result = 'REJECT' AND transaction_date > (SELECT last_update_dt FROM mark);

        INSERT INTO new_mark SELECT max(transaction_date) FROM new_rows;
    """,
}


def run_user_load(store: WarehouseStore, config: dict) -> DataFrame:
    """Run the load that ``config`` declares once; returns all rows of its table.

    The table's mark starts at the seed date.  New rows are filed under the mark they were loaded
    from, so a load that stopped before its mark was recorded replaces them when it runs again.
    """
    spark, table = store.spark, config["table"]
    name, mark = table.lower(), stored_mark(store.read("load_marks"), table, MARK_SEED)
    nothing = spark.createDataFrame([], config["columns"])
    database, before = f"load_{uuid.uuid4().hex[:12]}", spark.catalog.currentDatabase()
    folder = new_run_dir(spark, f"script-{name}")
    views = {"transactions": full_fact(store), "loaded": store.read_files(name, nothing).select(nothing.columns),
             "mark": spark.range(1).select(ts_lit(mark).alias("last_update_dt"))}
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    try:
        spark.catalog.setCurrentDatabase(database)
        spark.sql(f"CREATE TABLE new_rows ({config['columns']}) USING parquet LOCATION '{folder}/new_rows'")
        spark.sql(f"CREATE TABLE new_mark (last_update_dt timestamp_ntz) USING parquet LOCATION '{folder}/new_mark'")
        for view, frame in views.items():
            frame.createOrReplaceTempView(view)
        spark.sql(f"BEGIN {config['script']} END").collect()
        reached = spark.table("new_mark").agg(F.max("last_update_dt")).first()[0]
        store.write_batches(name, spark.table("new_rows").withColumn("batch", F.lit(f"{mark:%Y%m%d%H%M%S}")), "batch")
    finally:
        for view in views:
            spark.catalog.dropTempView(view)
        spark.catalog.setCurrentDatabase(before)
        spark.sql(f"DROP DATABASE {database} CASCADE")
    record_marks(store, folder, {table: max(mark, reached or mark)})
    return store.read_files(name, nothing).select(nothing.columns)


def user_sql_load(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected operations, loaded before and after new deliveries and once more with nothing new."""
    store = WarehouseStore(spark, new_run_dir(spark, "user-load"), seed_folder=folder)
    run_user_load(store, REJECTED)
    _, mark = load_transactions(store, folder)
    record_marks(store, folder, {"TRANSACTIONS": mark})
    run_user_load(store, REJECTED)
    return run_user_load(store, REJECTED)


USER_SQL_LOAD_SQL = """
WITH first AS (SELECT * FROM card_txns WHERE operation_result = 'REJECT'),
later AS (SELECT * FROM (""" + LOAD_FACT_TRANSACTIONS_SQL + """) WHERE operation_result = 'REJECT'
          AND transaction_date > coalesce((SELECT max(transaction_date) FROM first), TIMESTAMP '1899-12-31 23:59:59'))
SELECT transaction_id, transaction_date, amount, rtrim(card_num) AS card_num, terminal_id
FROM (SELECT * FROM first UNION ALL BY NAME SELECT * FROM later)
"""
