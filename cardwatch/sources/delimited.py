"""Delimited transaction deliveries: raw lines to typed rows.

Input is one row per delivered line (``file_name``, ``line_no``, ``line``),
so every line is parsed where it lies, in parallel, with built-in string
functions.  A line is

* skipped when it is the file's first (header) line, blank, or has no
  delimiter;
* rejected for ``fields`` when it does not split into the declared number of
  fields, or for ``value`` when a numeric or time field does not parse;
* returned as a typed row otherwise.

Fields are positional and unquoted; an empty field is NULL; amounts accept a
decimal comma or point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import decimal_amount, file_date_from_name, parse_time
from cardwatch.specs import TXN_FIELDS, TXN_TIME_FORMAT

SEPARATOR = ";"


def classify_lines(lines: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Every line with ``status`` (skip, fields, value or ok) and its typed fields."""
    line = F.col("line")
    parts = F.split(line, F.lit(sep), -1)
    raw = {name: F.nullif(F.get(parts, i), F.lit("")) for i, name in enumerate(TXN_FIELDS)}
    typed = {
        "transaction_id": raw["transaction_id"].try_cast("bigint"),
        "transaction_date": parse_time(raw["transaction_date"], TXN_TIME_FORMAT),
        "amount": decimal_amount(raw["amount"]),
        "card_num": raw["card_num"],
        "operation_type": raw["operation_type"],
        "operation_result": raw["operation_result"],
        "terminal_id": raw["terminal_id"],
    }
    bad_value = F.lit(False)
    for name in ("transaction_id", "transaction_date", "amount"):
        bad_value = bad_value | (raw[name].isNotNull() & typed[name].isNull())
    skip = (F.col("line_no") == 1) | line.rlike(r"^\s*$") | ~line.contains(sep)
    status = (F.when(skip, F.lit("skip"))
               .when(F.size(parts) != len(TXN_FIELDS), F.lit("fields"))
               .when(bad_value, F.lit("value"))
               .otherwise(F.lit("ok")))
    return lines.select("file_name", "line_no", "line", status.alias("status"),
                        *[c.alias(n) for n, c in typed.items()])


def parsed_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of the data lines: file_name, line_no and the seven fields."""
    c = classify_lines(lines)
    return c.where(F.col("status") == "ok").select("file_name", "line_no", *TXN_FIELDS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines neither skipped nor parsed, with the reason (fields or value)."""
    c = classify_lines(lines)
    return (c.where(F.col("status").isin("fields", "value"))
             .select("file_name", "line_no", "line", F.col("status").alias("reason")))


def with_file_date(df: DataFrame) -> DataFrame:
    """Adds ``file_date``: the DDMMYYYY date after the last underscore of the file name."""
    return df.withColumn("file_date", file_date_from_name("file_name"))
