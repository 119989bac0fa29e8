"""Loads of the corrected profile, first loads, configured dimensions and the source comparison.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import pytest

from cardwatch.plans import configured, dimensions
from cardwatch.session import new_run_dir
from cardwatch.sources.store import WarehouseStore
from tests.builders import OPEN, T, bank, card, terminal

RUN = dimensions.RUN_TS


def test_deleted_keys_return(spark):
    gone, back = T(2024, 2, 1), T(2024, 3, 26, 9)
    folder = bank(
        spark,
        card_hist=[card("C1", "A1", T(2024, 1, 1), T(2024, 1, 31, 23, 59, 59)), card("C1", "A1", gone, OPEN, "Y"),
                   card("C2", "A2", gone, OPEN, "Y")],
        card_src=[("C1".ljust(20), "A1".ljust(20), T(2023, 1, 1), back), ("C2", "A2", T(2023, 1, 1), None)],
        terminal_hist=[terminal("T1", "Alpha", T(2024, 1, 1), OPEN, "Y")],
        terminal_snap=[(T(2024, 3, 25), "T2", "POS", "Beta", None), (T(2024, 3, 26), "T1", "POS", "Beta", None)])
    rows = {(r.table_name, r.key, r.effective_from, r.effective_to, r.deleted_flg)
            for r in dimensions.load_dims_corrected(spark, folder).collect() if r.table_name in ("CARDS", "TERMINALS")}
    assert rows == {
        ("CARDS", "C1", T(2024, 1, 1), T(2024, 1, 31, 23, 59, 59), "N"),
        ("CARDS", "C1", gone, T(2024, 3, 26, 8, 59, 59), "Y"), ("CARDS", "C1", back, OPEN, "N"),
        ("CARDS", "C2", gone, OPEN, "Y"),
        ("TERMINALS", "T1", T(2024, 1, 1), T(2024, 3, 25, 23, 59, 59), "Y"),
        ("TERMINALS", "T1", T(2024, 3, 26), OPEN, "N"),
        ("TERMINALS", "T2", T(2024, 3, 25), T(2024, 3, 25, 23, 59, 59), "N"),
        ("TERMINALS", "T2", T(2024, 3, 26), OPEN, "Y")}


def test_loads_run_again_before_their_marks_change_nothing(spark, odd_dir):
    store = WarehouseStore(spark, new_run_dir(spark, "again"), seed_folder=odd_dir)
    dimensions.load_dimensions(store, odd_dir)
    once = sorted(map(str, dimensions.all_versions(store).collect()))
    set_aside = store.read_files("card_hist_quarantine")
    n_set_aside = set_aside.count() if set_aside else 0
    dimensions.load_dimensions(store, odd_dir)
    assert sorted(map(str, dimensions.all_versions(store).collect())) == once
    set_aside = store.read_files("card_hist_quarantine")
    assert (set_aside.count() if set_aside else 0) == n_set_aside


def test_configured_dimension(spark):
    d1, d2, d3 = T(2024, 1, 8), T(2024, 1, 15), T(2024, 1, 22)
    block, later = T(2024, 1, 5, 10), T(2024, 1, 12)
    folder = bank(spark, blacklist_rows=[
        (d1, block, "P1 "), (d1, block, "P2"), (d1, block, "P3"), (d1, block, None),
        (d2, later, "P1"), (d2, block, "P2"), (d2, block, "P2"),
        (d3, later, "P1"), (d3, None, "P2"), (d3, block, "P3")])
    rows = {tuple(r) for r in configured.configured_entity_load(spark, folder).collect()}
    day = T(2024, 1, 5)
    assert rows == {
        ("P1", day, d1, T(2024, 1, 14, 23, 59, 59), "N"), ("P1", later, d2, OPEN, "N"),
        ("P2", day, d1, T(2024, 1, 21, 23, 59, 59), "N"), ("P2", None, d3, OPEN, "N"),
        ("P3", day, d1, T(2024, 1, 14, 23, 59, 59), "N"), ("P3", day, d2, OPEN, "Y")}
