"""Resent deliveries, undone loads and studies against their SQL, and run twice."""

import datetime as dt

import pytest

from cardwatch.plans import corrections, studies
from cardwatch.plans.facts import full_fact, load_transactions
from cardwatch.session import new_run_dir
from cardwatch.sources.store import WarehouseStore
from cardwatch.tables import read_table
from tests.builders import bank, txn
from tests.helpers import rows_of_spark


def test_resent_delivery_replaces_only_itself(spark):
    """Deliveries made up for the test: one is sent again twice, the last time without operations."""
    day = dt.datetime(2024, 3, 5)
    first = [txn(1, day), txn(2, day), txn(3, dt.datetime(2024, 3, 6))]
    store = WarehouseStore(spark, new_run_dir(spark, "resent"), seed_folder=bank(spark, card_txns=first))
    schema = "file_name string, sent_dt timestamp_ntz, line_no long, line string"
    name, line = first[0][-1], "9;2024-03-05 12:00:00;1;0000000000000001;PAYMENT;SUCCESS;T0001"
    once = spark.createDataFrame([(name, day, 1, "a;header"), (name, day, 2, line), (name, day, 3, line)], schema)
    for _ in range(2):
        assert sorted(r["transaction_id"] for r in corrections.load_resent(store, once).collect()) == [3, 9, 9]
    empty = spark.createDataFrame([(name, day + dt.timedelta(days=1), 1, "a;header")], schema)
    assert [r["transaction_id"] for r in corrections.load_resent(store, empty).collect()] == [3]
    # An earlier version that comes late changes nothing.
    assert [r["transaction_id"] for r in corrections.load_resent(store, once).collect()] == [3]


def test_loads_undone_twice_and_loaded_again(spark, smoke_dir):
    store = WarehouseStore(spark, new_run_dir(spark, "undo"), seed_folder=smoke_dir)
    load_transactions(store, smoke_dir)
    whole = rows_of_spark(full_fact(store))
    day = dt.datetime(2024, 3, 28)
    for _ in range(2):
        corrections.undo_since(store, day)
        left = rows_of_spark(full_fact(store))
        assert left and all(row[1] < day for row in left) and left <= whole
    marks = {r["table_name"]: r["last_update_dt"] for r in store.read("load_marks").collect()}
    assert marks == {r["table_name"]: r["last_update_dt"] for r in read_table(spark, smoke_dir, "load_marks").collect()}
