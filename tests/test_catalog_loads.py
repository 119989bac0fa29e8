"""Loads through catalog tables leave what the loads of a stored warehouse leave."""

import datetime as dt

from cardwatch.plans import catalog_loads
from cardwatch.plans.dimensions import RUN_TS
from cardwatch.session import new_run_dir
from cardwatch.sources.catalog import CatalogWarehouse
from cardwatch.specs import CONFIGURED_TABLES, OPEN_END


def listed(table):
    return sorted(map(str, table.select(sorted(set(table.columns) - {"batch"})).collect()))


def open_catalog(spark, folder):
    warehouse = CatalogWarehouse(spark, "loads_" + new_run_dir(spark, "x")[-12:], new_run_dir(spark, "catalog"))
    warehouse.create(CONFIGURED_TABLES)
    catalog_loads.fill_targets(warehouse, folder)
    return warehouse


def test_service_columns_have_defaults(spark, smoke_dir):
    warehouse = CatalogWarehouse(spark, "by_hand", new_run_dir(spark, "catalog"))
    warehouse.create(["CARDS"])
    # Made up for the test.
    spark.sql("INSERT INTO by_hand.card_hist (card_num, account) VALUES ('0000', 'A1')")
    row = warehouse.read("card_hist").first()
    assert (row["effective_to"], row["deleted_flg"]) == (OPEN_END, "N")
    assert row["effective_from"] > dt.datetime(2024, 1, 1)
