"""Per-card activity sequences: previous operation, last three, visit numbers.

All three use the slice-and-carry operators, so a card with a large share
of all operations is split over many tasks by time slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import strip_key
from cardwatch.operators.sequences import previous_rows, running_number, time_slice
from cardwatch.plans.fraud import TXN_COLS, with_terminal_city
from cardwatch.tables import read_table

# Operations tied on (time, id) are ordered by the terminal version they joined.
CITY_SEQUENCE_ORDER = ["transaction_date", "transaction_id", "t_effective_from", "t_terminal_city"]


def operations_with_city(spark: SparkSession, folder: str) -> DataFrame:
    txns = read_table(spark, folder, "card_txns", ["transaction_id", "transaction_date", "card_num",
                                                    "terminal_id"])
    return with_terminal_city(txns, read_table(spark, folder, "terminal_hist"))


def previous_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each operation with the city and time of the card's previous operation."""
    rows = operations_with_city(spark, folder)
    seq = previous_rows(rows, strip_key("card_num"), CITY_SEQUENCE_ORDER,
                        {"city": F.col("t_terminal_city"), "time": F.col("transaction_date")},
                        depth=1, slice_by=time_slice("transaction_date"))
    return seq.select("transaction_id", strip_key("card_num").alias("card_num"), "transaction_date",
                      F.col("t_terminal_city").alias("terminal_city"),
                      F.col("city_1").alias("prev_city"), F.col("time_1").alias("prev_time"))


def last_three_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Each operation with the type, result and amount of the card's three previous ones."""
    txns = read_table(spark, folder, "card_txns", TXN_COLS)
    seq = previous_rows(txns, strip_key("card_num"), ["transaction_date", "transaction_id"],
                        {"type": F.col("operation_type"), "result": F.col("operation_result"),
                         "amount": F.col("amount"), "time": F.col("transaction_date")},
                        depth=3, slice_by=time_slice("transaction_date"))
    cols = []
    for i in (1, 2, 3):
        cols += [F.col(f"type_{i}"), F.col(f"result_{i}"), F.col(f"amount_{i}")]
    return seq.select("transaction_id", strip_key("card_num").alias("card_num"), "transaction_date",
                      *cols, "time_3")


def visit_number(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal of each operation among the card's operations in the same city."""
    rows = operations_with_city(spark, folder)
    out = running_number(rows, {"card": strip_key("card_num"), "city": F.col("t_terminal_city")},
                         ["transaction_date", "transaction_id"], time_slice("transaction_date"), "visit")
    return out.select("transaction_id", strip_key("card_num").alias("card_num"),
                      F.col("t_terminal_city").alias("terminal_city"), "visit")


# ------------------------------- the results stated in SQL (DuckDB dialect)

_CITY_ROWS_SQL = """
WITH r AS (
  SELECT t.transaction_id, rtrim(t.card_num) AS card_num, t.transaction_date,
         term.terminal_city, term.effective_from AS t_from
  FROM card_txns t
  LEFT JOIN terminal_hist term ON rtrim(term.terminal_id) = rtrim(t.terminal_id)
   AND t.transaction_date BETWEEN term.effective_from AND term.effective_to)"""

PREVIOUS_CITY_SQL = _CITY_ROWS_SQL + """
SELECT transaction_id, card_num, transaction_date, terminal_city,
       lag(terminal_city) OVER w AS prev_city, lag(transaction_date) OVER w AS prev_time
FROM r
WINDOW w AS (PARTITION BY card_num ORDER BY transaction_date, transaction_id,
             t_from NULLS FIRST, terminal_city NULLS FIRST)
"""

LAST_THREE_OPERATIONS_SQL = """
SELECT transaction_id, rtrim(card_num) AS card_num, transaction_date,
       lag(operation_type, 1) OVER w AS type_1, lag(operation_result, 1) OVER w AS result_1,
       lag(amount, 1) OVER w AS amount_1,
       lag(operation_type, 2) OVER w AS type_2, lag(operation_result, 2) OVER w AS result_2,
       lag(amount, 2) OVER w AS amount_2,
       lag(operation_type, 3) OVER w AS type_3, lag(operation_result, 3) OVER w AS result_3,
       lag(amount, 3) OVER w AS amount_3,
       lag(transaction_date, 3) OVER w AS time_3
FROM card_txns
WINDOW w AS (PARTITION BY rtrim(card_num) ORDER BY transaction_date, transaction_id)
"""

VISIT_NUMBER_SQL = _CITY_ROWS_SQL + """
SELECT transaction_id, card_num, terminal_city,
       CAST(row_number() OVER (PARTITION BY card_num, terminal_city
                               ORDER BY transaction_date, transaction_id) AS INTEGER) AS visit
FROM r
"""
