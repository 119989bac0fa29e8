"""Loads written in SQL by a user, and configured dimensions.  All rows are made up for the tests."""

import datetime as dt

import pytest

from cardwatch.plans.configured import PASSPORTS, load_configured
from cardwatch.plans.studies import IDLE_TERMINALS_SQL, idle_terminals
from cardwatch.plans.user_loads import REJECTED, USER_SQL_LOAD_SQL, run_user_load, user_sql_load
from cardwatch.session import new_run_dir
from cardwatch.sources.store import WarehouseStore
from tests.builders import OPEN, bank, txn
from tests.helpers import assert_same_rows

DAY = dt.datetime(2024, 3, 1)


def test_user_load_equals_its_sql(spark, smoke_dir):
    assert assert_same_rows(user_sql_load(spark, smoke_dir), USER_SQL_LOAD_SQL, smoke_dir) > 0


def test_failed_script_leaves_nothing(spark):
    store = WarehouseStore(spark, new_run_dir(spark, "script"), seed_folder=bank(spark, card_txns=[txn(1, DAY, result="REJECT")]))
    broken = REJECTED | {"script": REJECTED["script"] + "INSERT INTO new_mark SELECT raise_error('stop');"}
    with pytest.raises(Exception, match="stop"):
        run_user_load(store, broken)
    assert store.read_files("rejected") is None and spark.catalog.currentDatabase() == "default"
    assert [r["transaction_id"] for r in run_user_load(store, REJECTED).collect()] == [1]
    assert run_user_load(store, REJECTED).count() == 1


def test_delivery_without_keys_deletes_all(spark):
    later = DAY + dt.timedelta(days=7)
    folder = bank(spark, blacklist_rows=[(DAY, DAY, "1 "), (later, DAY, None)])
    store = WarehouseStore(spark, new_run_dir(spark, "passports"), seed_folder=folder)
    got = sorted(tuple(r) for r in load_configured(store, folder, PASSPORTS).collect())
    assert got == [("1", DAY, DAY, later - dt.timedelta(seconds=1), "N"), ("1", DAY, later, OPEN, "Y")]
    assert store.read("stg_passports_keys").count() == 0 and store.read("stg_passports").count() == 2


@pytest.mark.parametrize("tables", ["smoke_dir", "odd_dir"])
def test_idle_terminals(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same_rows(idle_terminals(spark, folder), IDLE_TERMINALS_SQL, folder)
