"""Small warehouse folders built row by row for boundary tests.

All names, passports, phones and card numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from cardwatch.session import shared_dir

T = dt.datetime
OPEN = T(2999, 12, 31, 23, 59, 59)

DDL = {
    "card_txns": ("transaction_id bigint, transaction_date timestamp_ntz, amount decimal(18,2), "
                  "card_num string, operation_type string, operation_result string, terminal_id string, "
                  "stage_dt timestamp_ntz, file_name string"),
    "txn_lines": "file_name string, line_no bigint, line string",
    "card_src": "card_num string, account string, create_dt timestamp_ntz, update_dt timestamp_ntz",
    "account_src": ("account string, valid_to timestamp_ntz, client string, create_dt timestamp_ntz, "
                    "update_dt timestamp_ntz"),
    "holder_src": ("client_id string, last_name string, first_name string, patronymic string, "
                   "date_of_birth timestamp_ntz, passport_num string, passport_valid_to timestamp_ntz, "
                   "phone string, create_dt timestamp_ntz, update_dt timestamp_ntz"),
    "card_hist": ("card_num string, account string, effective_from timestamp_ntz, "
                  "effective_to timestamp_ntz, deleted_flg string"),
    "account_hist": ("account string, valid_to timestamp_ntz, client string, effective_from timestamp_ntz, "
                     "effective_to timestamp_ntz, deleted_flg string"),
    "holder_hist": ("client_id string, last_name string, first_name string, patronymic string, "
                    "date_of_birth timestamp_ntz, passport_num string, passport_valid_to timestamp_ntz, "
                    "phone string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"),
    "terminal_hist": ("terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
                      "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"),
    "terminal_snap": ("file_date timestamp_ntz, terminal_id string, terminal_type string, "
                      "terminal_city string, terminal_address string"),
    "blacklist_rows": "file_date timestamp_ntz, date timestamp_ntz, passport string",
    "load_marks": "schema_name string, table_name string, last_update_dt timestamp_ntz",
}

MARK = T(2024, 3, 24, 23, 59, 59)


def default_marks(mark: dt.datetime = MARK):
    return [("WAREHOUSE", t, mark) for t in ("CARDS", "ACCOUNTS", "CLIENTS", "TERMINALS", "TRANSACTIONS",
                                             "PASSPORT_BLACKLIST")]


def holder(cid="K1", passport="1111 000001", valid_to=T(2030, 1, 1), frm=T(2023, 1, 1), to=OPEN, flg="N",
           last="Testov", first="Ivan", middle="Petrovich", phone="+70000000001"):
    return (cid, last, first, middle, T(1980, 1, 1), passport, valid_to, phone, frm, to, flg)


def account(acc="A1", valid_to=T(2030, 1, 1), client="K1", frm=T(2023, 1, 2), to=OPEN, flg="N"):
    return (acc.ljust(20), valid_to, client, frm, to, flg)


def card(num="0000000000000001", acc="A1", frm=T(2023, 1, 3), to=OPEN, flg="N"):
    return (num.ljust(20), acc.ljust(20), frm, to, flg)


def terminal(tid="T0001", city="Alpha", frm=T(2024, 1, 1), to=OPEN, flg="N"):
    return (tid, "POS", city, f"{city}, Main st. 1", frm, to, flg)


def txn(tid, ts, amount=100.0, card_num="0000000000000001", kind="PAYMENT", result="SUCCESS", term="T0001"):
    from decimal import Decimal
    return (tid, ts, Decimal(f"{amount:.2f}"), card_num, kind, result, term, T(ts.year, ts.month, ts.day),
            f"transactions_b00_{ts:%d%m%Y}.txt")


def bank(spark, **tables) -> str:
    """Write a warehouse folder; tables not given are empty, marks default to ``MARK``."""
    root = f"{shared_dir(spark)}/tables-{uuid.uuid4().hex[:10]}"
    defaults = {
        "card_hist": [card()], "account_hist": [account()], "holder_hist": [holder()],
        "terminal_hist": [terminal()], "load_marks": default_marks(),
    }
    for name, ddl in DDL.items():
        rows = tables.get(name, defaults.get(name, []))
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
