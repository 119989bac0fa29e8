"""Loads from text files.  All operations in them are made up for the tests."""

import datetime as dt
import os

from cardwatch.plans.delivery_files import load_landed_files
from cardwatch.session import new_run_dir
from cardwatch.sources.store import WarehouseStore
from cardwatch.sources.text_files import read_text_lines
from tests.builders import bank

HEADER = "transaction_id;transaction_date;amount;card_num;operation_type;operation_result;terminal_id"


def put(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        out.write("".join(f"{line}\n" for line in lines))


def operation(number: int, time: str) -> str:
    return f"{number};{time};10,50;0000000000000001;PAYMENT;SUCCESS;T0001"


def test_lines_are_numbered_across_blocks(spark):
    folder = new_run_dir(spark, "text")
    texts = {"a.txt": [f"line {k} é" for k in range(2000)], "b.txt": ["", "x\r", "", ""], "c.txt": []}
    for name, lines in texts.items():
        put(folder, name, lines)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        frame = read_text_lines(spark, folder)
        got = sorted(map(tuple, frame.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(name, k, line) for name in texts for k, line in enumerate(texts[name], 1)]


def test_each_file_loads_once_and_late_files_of_a_day_add_to_it(spark):
    landing = new_run_dir(spark, "landing")
    store = WarehouseStore(spark, new_run_dir(spark, "landed"), seed_folder=bank(spark))
    put(landing, "transactions_b00_25032024.txt",
        [HEADER, operation(1, "2024-03-25 10:00:00"), "", "5;6", operation(2, "2024-03-24 10:00:00")])
    put(landing, "notes.txt", ["not a delivery"])
    day = dt.datetime(2024, 3, 25)
    assert [tuple(r) for r in load_landed_files(store, landing).collect()] == [
        ("TRANSACTIONS", "transactions_b00_25032024.txt", day, 4, 1, 1)]
    assert load_landed_files(store, landing).count() == 0

    put(landing, "transactions_b01_25032024.txt", [HEADER, operation(3, "2024-03-25 09:00:00"), operation(4, "2024-03-25 11:00:00")])
    assert [tuple(r) for r in load_landed_files(store, landing).collect()] == [
        ("TRANSACTIONS", "transactions_b01_25032024.txt", day, 2, 0, 1)]
    assert sorted(r["transaction_id"] for r in store.read_files("fact_transactions").collect()) == [1, 4]
    assert sorted(os.listdir(f"{store.root}/archive")) == ["transactions_b00_25032024.txt", "transactions_b01_25032024.txt"]
    marks = {r["table_name"]: r["last_update_dt"] for r in store.read("load_marks").collect()}
    assert marks["TRANSACTIONS"] == dt.datetime(2024, 3, 25, 11)
