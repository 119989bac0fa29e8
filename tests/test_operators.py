"""The skew-safe sequence operators equal plain windows; plans have the intended shape."""

import datetime as dt
import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardwatch.operators import sequences, temporal
from cardwatch.operators.sequences import day_slice, first_in_group, previous_rows, running_number
from cardwatch.plans import facts, fraud, identity, studies
from tests.builders import bank, txn


def _events(spark, seed):
    # Made-up operations: one hot key with most rows spread over many days, a few light keys.
    rnd = random.Random(seed)
    rows = []
    for i in range(1500):
        key = "HOT" if rnd.random() < 0.7 else f"K{rnd.randint(1, 20)}"
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rnd.randint(0, 20 * 86400))
        city = rnd.choice(["A", "B", "C", None])
        rows.append((i, key, ts, city, rnd.randint(1, 100)))
    return spark.createDataFrame(rows, "id long, k string, ts timestamp_ntz, city string, v int")


def test_previous_rows_equals_lag(spark):
    for seed in (1, 2):
        df = _events(spark, seed)
        got = previous_rows(df, F.col("k"), ["ts", "id"], {"v": F.col("v"), "c": F.col("city")}, 3,
                            day_slice("ts"))
        w = Window.partitionBy("k").orderBy("ts", "id")
        want = df.select("id", *[F.lag("v", i).over(w).alias(f"v_{i}") for i in (1, 2, 3)],
                         *[F.lag("city", i).over(w).alias(f"c_{i}") for i in (1, 2, 3)])
        cols = ["id", "v_1", "v_2", "v_3", "c_1", "c_2", "c_3"]
        assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_previous_rows_slices_crowded_keys_only(spark, monkeypatch):
    df = _events(spark, 5)
    monkeypatch.setattr(sequences, "WHOLE_KEY_ROWS", 200)
    assert [r[0] for r in sequences.crowded_keys(df, F.col("k")).collect()] == ["HOT"]
    got = previous_rows(df, F.col("k"), ["ts", "id"], {"v": F.col("v")}, 3, day_slice("ts"))
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("id", *[F.lag("v", i).over(w).alias(f"v_{i}") for i in (1, 2, 3)])
    assert sorted(got.select("id", "v_1", "v_2", "v_3").collect()) == sorted(want.collect())


def test_running_number_equals_row_number(spark):
    df = _events(spark, 3)
    got = running_number(df, {"k": F.col("k"), "city": F.col("city")}, ["ts", "id"], day_slice("ts"), "n")
    w = Window.partitionBy("k", "city").orderBy("ts", "id")
    want = df.withColumn("n", F.row_number().over(w))
    assert sorted(got.select("id", "n").collect()) == sorted(want.select("id", "n").collect())


def test_first_of_a_group_holds_across_slices_without_a_shuffle_of_its_own(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    rows = [("a", at(1), 1, "X"), ("a", at(1), 2, "Y"), ("a", at(2), 3, "X"), ("a", at(3), 4, None), ("a", at(4), 5, None),
            ("b", at(2), 6, "X"), ("b", at(3), 7, "X"), ("b", at(3), 7, "Z"), ("b", at(3), 7, "Z")]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, id int, city string")
    for crowded in ([], [("a",)], [("a",), ("b",)]):
        keys = spark.createDataFrame(crowded, "_sq_crowded string")
        got = previous_rows(df, F.col("k"), ["ts", "id", "city"], {"city": F.col("city")}, 1, F.col("ts"), keys, F.col("city"))
        assert sorted((r["id"], r["city"] or "", r["is_first"]) for r in got.collect()) == [
            (1, "X", True), (2, "Y", True), (3, "X", False), (4, "", True), (5, "", False), (6, "X", True),
            (7, "X", False), (7, "Z", True), (7, "Z", True)]


def test_first_in_group(spark):
    df = _events(spark, 4)
    got = first_in_group(df, {"k": F.col("k"), "city": F.col("city")}, ["ts", "id"], "first")
    w = Window.partitionBy("k", "city").orderBy("ts", "id")
    want = df.withColumn("first", F.row_number().over(w) == 1)
    assert sorted(got.select("id", "first").collect()) == sorted(want.select("id", "first").collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_temporal_joins_use_key_equality(spark, smoke_dir):
    plan = _plan(identity.transaction_identity(spark, smoke_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_rule_scans_are_pruned(spark, smoke_dir):
    plan = _plan(fraud.fraud_amount_probing(spark, smoke_dir))
    scans = [line for line in plan.splitlines() if "card_txns" in line and "ReadSchema" in line]
    assert scans and all("stage_dt" not in s and "file_name" not in s for s in scans)


def test_mark_filter_reaches_scan(spark, smoke_dir):
    from cardwatch.operators.history import delta_rows
    from cardwatch.specs import CARDS
    src = spark.read.parquet(f"{smoke_dir}/card_src.parquet")
    plan = _plan(delta_rows(src, CARDS, dt.datetime(2024, 3, 24)))
    assert "PushedFilters: [Or(" in plan


def test_one_pass_snapshots_equal_stepwise(spark):
    # Made-up terminals: random presence, duplicates, NULL cities, and an existing history.
    from cardwatch.plans.dimensions import load_snapshots, load_snapshots_stepwise
    from cardwatch.session import new_run_dir
    from cardwatch.sources.store import WarehouseStore
    from tests.builders import OPEN, T, bank
    from tests.helpers import rows_of_spark
    rnd = random.Random(7)
    snaps = []
    for d in range(2, 12):
        for k in range(12):
            if rnd.random() < 0.75:
                city = rnd.choice(["A", "B", None])
                for _ in range(2 if rnd.random() < 0.1 else 1):
                    snaps.append((T(2024, 1, d), f"T{k:04d}", "POS", city, "addr"))
    hist = [("T0000", "POS", "A", "addr", T(2023, 5, 1), OPEN, "N"),
            ("T0001", "POS", "B", "addr", T(2023, 5, 1), T(2023, 6, 1), "N"),
            ("T0001", "POS", "B", "addr", T(2023, 6, 1, 0, 0, 1), OPEN, "Y"),
            ("T0002", "ATM", None, "addr", T(2023, 5, 1), OPEN, "N")]
    folder = bank(spark, terminal_snap=snaps, terminal_hist=hist,
                  load_marks=[("WAREHOUSE", "TERMINALS", T(2024, 1, 1))])
    snap_df = spark.read.parquet(f"{folder}/terminal_snap.parquet")
    a = WarehouseStore(spark, new_run_dir(spark, "one-pass"), seed_folder=folder)
    b = WarehouseStore(spark, new_run_dir(spark, "stepwise"), seed_folder=folder)
    got, mark_a = load_snapshots(a, snap_df, T(2024, 1, 1))
    want, mark_b = load_snapshots_stepwise(b, snap_df, T(2024, 1, 1))
    assert mark_a == mark_b == T(2024, 1, 11)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_rows_not_in_is_null_aware(spark):
    from cardwatch.operators.history import rows_not_in
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    keys = spark.createDataFrame([("a",)], "k string")
    assert [r.k for r in rows_not_in(df, F.col("k"), keys, "k").collect()] == ["b"]
    with_null = spark.createDataFrame([("a",), (None,)], "k string")
    assert rows_not_in(df, F.col("k"), with_null, "k").count() == 0
    plain = df.join(with_null, "k", "left_anti").count()
    assert plain == 2


def test_as_of_join_without_broadcast_is_sort_merge(spark, smoke_dir):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = identity.card_version_at_txn(spark, smoke_dir)
        plan = df._jdf.queryExecution().executedPlan().toString()
        df.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_as_of_join_by_slice_spreads_a_hot_key(spark):
    """One card with all operations and many, partly overlapping versions gets the same matches, day by day."""
    start = "TIMESTAMP_NTZ'2024-01-01 00:00:00'"
    ops = spark.range(600).selectExpr("id", "IF(id % 50 = 0, NULL, 'hot') AS card",
                                      f"{start} + make_interval(0, 0, 0, 0, id * 2) AS at")
    versions = spark.range(40).selectExpr("'hot' AS v_card", "id AS version",
                                          f"{start} + make_interval(0, 0, 0, id) AS v_from",
                                          f"{start} + make_interval(0, 0, 0, id + id % 3, 23, 59, 59) AS v_to")
    args = (ops, versions, F.col("card"), "v_card", F.col("at"), "v_from", "v_to")
    plain, sliced = temporal.as_of_join(*args), temporal.as_of_join_by_slice(*args)
    assert plain.count() > 600
    assert sorted(map(str, sliced.collect())) == sorted(map(str, plain.collect()))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert re.search(r"hashpartitioning\(_as_key#\d+, _as_slice#\d+", _plan(temporal.as_of_join_by_slice(*args)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_operations_are_grouped_after_their_shuffle(spark):
    # Operations made up for the test; the first one was loaded twice.
    first, other = txn(1, dt.datetime(2024, 3, 1)), txn(2, dt.datetime(2024, 3, 2))
    folder = bank(spark, card_txns=[first, other, first])
    for query, column, want in ((facts.duplicate_facts, "copies", 2), (studies.client_turnover, "operations", 2)):
        result = query(spark, folder)
        plan = result._jdf.queryExecution().executedPlan().toString()
        above, below = plan.split("hashpartitioning(transaction_id", 1)
        assert "Aggregate" in above and "Aggregate" not in below
        assert [r[column] for r in result.collect()] == [want]
