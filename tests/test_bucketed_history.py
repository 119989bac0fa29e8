"""Bucketed histories equal those of plain loads, and loads rewrite only buckets with changes."""

import os

import pytest
from pyspark.sql import functions as F

from cardwatch.plans.bucketed_history import load_buckets, load_clients_by_bucket
from cardwatch.plans.dimensions import LOAD_DIM_CLIENTS_SQL
from cardwatch.session import new_run_dir
from cardwatch.sources.store import WarehouseStore
from cardwatch.specs import CARDS
from tests.builders import OPEN, T, bank
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bucketed_load_equals_plain_load(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(load_clients_by_bucket(spark, path), LOAD_DIM_CLIENTS_SQL, path)


def test_one_changed_key_rewrites_one_bucket(spark):
    old, new = T(2024, 1, 1), T(2024, 3, 30)
    # Made-up cards, of which one moves to another account.
    source = [(f"{k:016d}", "A2" if k == 7 else "A1", old, new if k == 7 else None) for k in range(40)]
    history = [(f"{k:016d}", "A1", old, OPEN, "N") for k in range(40)]
    folder = bank(spark, card_src=source, card_hist=history)
    store = WarehouseStore(spark, new_run_dir(spark, "buckets"), seed_folder=folder)
    files = lambda: {r[0] for r in store.read_files("card_hist_in_16").select(F.input_file_name()).distinct().collect()}
    loaded, mark, touched = load_buckets(store, folder, CARDS, buckets=16)
    rows, before = sorted(loaded.collect()), files()
    assert (len(rows), mark, len(touched)) == (41, new, 1)
    # The load run again from the same mark writes that bucket once more, with the same rows.
    again, _, touched_again = load_buckets(store, folder, CARDS, buckets=16)
    assert (sorted(again.collect()), touched_again) == (rows, touched)
    assert len(before - files()) == 1
