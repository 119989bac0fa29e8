"""The line-ingest stream loads each delivery once across restarts.

All delivery lines here are made up for the test.
"""

import datetime as dt

from cardwatch.session import new_run_dir
from cardwatch.sources.store import WarehouseStore
from cardwatch.streaming.loads import ingest_transaction_lines

HEADER = "transaction_id;transaction_date;amount;card_num;operation_type;operation_result;terminal_id"


def _deliver(spark, landing, name, rows):
    lines = [(name, 1, HEADER)] + [(name, i + 2, r) for i, r in enumerate(rows)]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string") \
        .coalesce(1).write.mode("append").parquet(landing)


def test_restarts_neither_skip_nor_repeat(spark):
    root = new_run_dir(spark, "stream-test")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    store = WarehouseStore(spark, f"{root}/warehouse")
    mark = dt.datetime(2024, 3, 24, 23, 59, 59)
    _deliver(spark, landing, "transactions_b00_25032024.txt",
             ["1;2024-03-25 10:00:00;10,00;0000000000000001;PAYMENT;SUCCESS;T0001",
              "2;2024-03-24 23:00:00;11.00;0000000000000001;PAYMENT;SUCCESS;T0001"])
    ingest_transaction_lines(store, landing, checkpoint, mark)
    ingest_transaction_lines(store, landing, checkpoint, mark)  # restart with nothing new
    _deliver(spark, landing, "transactions_b00_26032024.txt",
             ["3;2024-03-26 09:00:00;12,50;0000000000000002;WITHDRAW;REJECT;T0002", "n/a;x;y"])
    ingest_transaction_lines(store, landing, checkpoint, mark)
    rows = store.read_files("stream_transactions").collect()
    assert sorted((r["transaction_id"], r["stage_dt"]) for r in rows) == [
        (1, dt.datetime(2024, 3, 25)), (3, dt.datetime(2024, 3, 26))]
    assert [r["transaction_id"] for r in store.read_files("stream_late_rows").collect()] == [2]
    assert [r["reason"] for r in store.read_files("stream_line_rejects").collect()] == ["fields"]


def test_blacklist_stream_loads_cumulative_deliveries_once(spark):
    from cardwatch.streaming.loads import ingest_blacklist
    root = new_run_dir(spark, "blacklist-stream-test")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    store = WarehouseStore(spark, f"{root}/warehouse")
    ddl = "file_date timestamp_ntz, date timestamp_ntz, passport string"
    first = [(dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 3, 15, 30), "3333 000003 ")]
    second = [(dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 3, 15, 30), "3333 000003"),
              (dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 12), "5555 000005")]
    spark.createDataFrame(first, ddl).coalesce(1).write.mode("append").parquet(landing)
    ingest_blacklist(store, landing, checkpoint, dt.datetime(2024, 1, 1))
    spark.createDataFrame(second, ddl).coalesce(1).write.mode("append").parquet(landing)
    ingest_blacklist(store, landing, checkpoint, dt.datetime(2024, 1, 1))
    got = sorted((r["passport_num"], r["block_date"]) for r in store.read_files("stream_blacklist").collect())
    assert got == [("3333 000003", dt.datetime(2024, 1, 3)), ("5555 000005", dt.datetime(2024, 1, 12))]


def test_city_rule_carries_only_the_last_visit(spark, smoke_dir):
    from cardwatch.plans.fraud import ReportInputs
    from cardwatch.streaming.alerts import sequence_alerts_batch
    from cardwatch.streaming.source import TXN_SCHEMA
    at = lambda hour: dt.datetime(2024, 3, 1, hour)
    rows = [(i, at(i), None, card, "PAYMENT", "SUCCESS", "T-none", None, None) for i, card in ((1, "c1"), (2, "c1 "), (3, "c2"))]
    batch = spark.createDataFrame(rows, TXN_SCHEMA)
    store = WarehouseStore(spark, new_run_dir(spark, "sequence-test"))
    state = sequence_alerts_batch(store, batch, 0, ReportInputs(spark, smoke_dir, txns=batch))[3]
    assert state[1].columns == ["card_num", "transaction_date", "transaction_id", "t_effective_from", "t_terminal_city"]
    assert sorted(tuple(r)[:3] for r in state[1].collect()) == [("c1 ", at(2), 2), ("c2", at(3), 3)]


def test_streams_join_the_histories_once_a_run(spark):
    from cardwatch.streaming.alerts import stream_report
    from tests.builders import DDL, T, account, bank, terminal, txn
    folder = bank(spark, account_hist=[account(valid_to=T(2024, 1, 3))],
                  terminal_hist=[terminal(), terminal("T0002", "Beta")])
    root = new_run_dir(spark, "report-stream-test")
    store = WarehouseStore(spark, f"{root}/warehouse")
    runs = [[txn(1, T(2024, 1, 2, 10)), txn(2, T(2024, 1, 2, 10, 5), term="T0002")],
            [txn(3, T(2024, 1, 2, 10, 9)), txn(4, T(2024, 1, 8))]]
    for n, rows in enumerate(runs, 1):
        spark.createDataFrame(rows, DDL["card_txns"]).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream_report(store, folder, f"{root}/landing", f"{root}/checkpoint")
        assert store._next_version("report_identities") == n + 1
    got = sorted((r["event_dt"], r["rule"]) for r in store.read_files("stream_fraud_report").collect())
    assert got == [(T(2024, 1, 2, 10, 5), 3), (T(2024, 1, 8), 2)]
