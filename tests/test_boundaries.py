"""Boundary cases of the fraud rules, the loads and the delivery parser.

Every table here is made up for the test (see ``tests.builders``).
"""

import datetime as dt

from pyspark.sql import functions as F

from cardwatch.plans import dimensions, facts, fraud
from tests.builders import OPEN, T, account, bank, card, holder, terminal, txn


def _events(df):
    return sorted((r["event_dt"], r["event_type"]) for r in df.collect())


def test_grace_day_is_strict(spark):
    folder = bank(spark, account_hist=[account(valid_to=T(2024, 1, 10))],
                  card_txns=[txn(1, T(2024, 1, 11, 0, 0, 0)), txn(2, T(2024, 1, 11, 0, 0, 1))])
    got = _events(fraud.fraud_agreement(spark, folder))
    assert got == [(T(2024, 1, 11, 0, 0, 1), "INVALID AGREEMENT (2)")]


def test_null_expiry_never_alerts(spark):
    folder = bank(spark, holder_hist=[holder(valid_to=None)], card_txns=[txn(1, T(2024, 2, 1))])
    assert fraud.fraud_passport(spark, folder).count() == 0


def test_renewed_passport_profiles(spark):
    # The holder renews after the account opened: the default profile still sees the old version.
    holders = [holder(valid_to=T(2024, 1, 5), frm=T(2023, 1, 1), to=T(2024, 1, 9, 23, 59, 59)),
               holder(valid_to=T(2034, 1, 1), frm=T(2024, 1, 10))]
    folder = bank(spark, holder_hist=holders, card_txns=[txn(1, T(2024, 2, 1))])
    assert fraud.fraud_passport(spark, folder).count() == 1
    inp = fraud.ReportInputs(spark, folder)
    assert fraud.rule_alerts(inp, 1, corrected=True).count() == 0


def test_block_before_holder_version(spark):
    folder = bank(spark, holder_hist=[holder(frm=T(2023, 6, 1))],
                  blacklist_rows=[(T(2024, 1, 8), T(2022, 6, 1, 13, 0, 0), "1111 000001 ")],
                  card_txns=[txn(1, T(2024, 2, 1))])
    assert fraud.fraud_passport(spark, folder).count() == 0
    inp = fraud.ReportInputs(spark, folder)
    assert fraud.rule_alerts(inp, 1, corrected=True).count() == 1


def test_repeated_block_entries_repeat_alert(spark):
    rows = [(T(2024, 1, 8), T(2024, 1, 2), "1111 000001"), (T(2024, 1, 15), T(2024, 1, 2, 9), "1111 000001"),
            (T(2024, 1, 15), T(2024, 1, 3), "1111 000001")]
    folder = bank(spark, blacklist_rows=rows, card_txns=[txn(1, T(2024, 2, 1))])
    assert fraud.fraud_passport(spark, folder).count() == 2


def test_overdue_operations_hold_every_validity_alert(spark):
    # The second client has no live holder, and the first renews the passport while the account runs out.
    holders = [holder(valid_to=T(2024, 1, 5), to=T(2024, 1, 19, 23, 59, 59)), holder(valid_to=T(2034, 1, 1), frm=T(2024, 1, 20)),
               holder("K2", "2222 000002", flg="Y")]
    accounts = [account(valid_to=T(2024, 2, 1)), account("A2", valid_to=T(2024, 1, 8), client="K2")]
    cards = [card(), card("0000000000000002", "A2")]
    txns = [txn(10 * day + n, T(2024, month, day, 12), card_num=f"000000000000000{n}")
            for month, day in ((1, 4), (1, 7), (1, 21), (2, 3)) for n in (1, 2)]
    folder = bank(spark, holder_hist=holders, account_hist=accounts, card_hist=cards, card_txns=txns,
                  blacklist_rows=[(T(2024, 1, 8), T(2024, 1, 6), "1111 000001")])
    inp = fraud.ReportInputs(spark, folder)
    for corrected in (False, True):
        each = sorted(str(r) for rule in (1, 2) for r in fraud.rule_alerts(inp, rule, corrected).collect())
        together = fraud.all_alerts(inp, corrected).where("rule < 3").drop("rule")
        assert each and sorted(map(str, together.collect())) == each
    # Operations from before a date runs out never reach the alert test.
    assert inp.overdue().agg(F.min("transaction_date")).first()[0] == T(2024, 1, 7, 12)


def _city_bank(spark, txns, extra_terms=()):
    terms = [terminal("T0001", "Alpha"), terminal("T0002", "Beta"), *extra_terms]
    return bank(spark, terminal_hist=terms, card_txns=txns)


def test_city_gap_is_strict(spark):
    txns = [txn(1, T(2024, 1, 5, 10, 0, 0), term="T0001"), txn(2, T(2024, 1, 5, 10, 59, 59), term="T0002"),
            txn(3, T(2024, 1, 5, 10, 0, 0), card_num="0000000000000002", term="T0001"),
            txn(4, T(2024, 1, 5, 11, 0, 0), card_num="0000000000000002", term="T0002")]
    got = _events(fraud.fraud_city(spark, _city_bank(spark, txns)))
    assert got == [(T(2024, 1, 5, 10, 59, 59), "INVALID CITY (3)")]


def test_city_return_profiles(spark):
    txns = [txn(1, T(2024, 1, 5, 10, 0), term="T0001"), txn(2, T(2024, 1, 5, 10, 10), term="T0002"),
            txn(3, T(2024, 1, 5, 10, 20), term="T0001")]
    folder = _city_bank(spark, txns)
    assert fraud.fraud_city(spark, folder).count() == 1
    assert fraud.rule_alerts(fraud.ReportInputs(spark, folder), 3, corrected=True).count() == 2


def test_unknown_terminal_breaks_city_chain(spark):
    txns = [txn(1, T(2024, 1, 5, 10, 0), term="T0001"), txn(2, T(2024, 1, 5, 10, 10), term="T9999"),
            txn(3, T(2024, 1, 5, 10, 20), term="T0002")]
    assert fraud.fraud_city(spark, _city_bank(spark, txns)).count() == 0


def _probing(**changes):
    rows = [(1, T(2024, 1, 2, 10, 0), 900.0, "WITHDRAW", "REJECT"),
            (2, T(2024, 1, 2, 10, 5), 700.0, "PAYMENT", "REJECT"),
            (3, T(2024, 1, 2, 10, 10), 500.5, "WITHDRAW", "REJECT"),
            (4, T(2024, 1, 2, 10, 15), 300.25, "WITHDRAW", "SUCCESS")]
    for i, fields in changes.items():
        rows[int(i[1:]) - 1] = fields
    return [txn(i, ts, amount=a, kind=k, result=r) for i, ts, a, k, r in rows]


def test_probing_alerts_once(spark):
    got = _events(fraud.fraud_amount_probing(spark, bank(spark, card_txns=_probing())))
    assert got == [(T(2024, 1, 2, 10, 15), "AMOUNT BRUTE FORCE (4)")]


def test_probing_span_is_strict(spark):
    rows = _probing(r4=(4, T(2024, 1, 2, 10, 20), 300.25, "WITHDRAW", "SUCCESS"))
    assert fraud.fraud_amount_probing(spark, bank(spark, card_txns=rows)).count() == 0


def test_probing_needs_falling_amounts(spark):
    rows = _probing(r2=(2, T(2024, 1, 2, 10, 5), 500.5, "PAYMENT", "REJECT"))
    assert fraud.fraud_amount_probing(spark, bank(spark, card_txns=rows)).count() == 0


def test_deposit_breaks_probing_run(spark):
    rows = _probing() + [txn(5, T(2024, 1, 2, 10, 7), amount=50.0, kind="DEPOSIT", result="SUCCESS")]
    assert fraud.fraud_amount_probing(spark, bank(spark, card_txns=rows)).count() == 0


def test_short_run_does_not_alert(spark):
    assert fraud.fraud_amount_probing(spark, bank(spark, card_txns=_probing()[1:])).count() == 0


def test_unknown_card_alerts_without_identity(spark):
    out = fraud.fraud_amount_probing(spark, bank(spark, card_txns=_probing(), card_hist=[])).collect()
    assert len(out) == 1
    assert out[0]["passport"] is None and out[0]["phone"] is None and out[0]["fio"] == "  "


def test_same_second_tie_breaks_on_id(spark):
    # Two operations in one second: the id decides which one is the success after the rejects.
    rows = _probing(r4=(4, T(2024, 1, 2, 10, 10), 300.25, "WITHDRAW", "SUCCESS"))
    rows[2] = txn(3, T(2024, 1, 2, 10, 10), amount=500.5, kind="WITHDRAW", result="REJECT")
    assert fraud.fraud_amount_probing(spark, bank(spark, card_txns=rows)).count() == 1


def test_report_rule_priority_and_second_run(spark):
    # Client K1 trips rule 1 and client K2 trips rule 2 at the same second.
    holders = [holder(valid_to=T(2024, 1, 1)), holder(cid="K2", passport="2222 000002")]
    accounts = [account(), account(acc="A2", client="K2", valid_to=T(2024, 1, 1))]
    cards = [card(), card(num="0000000000000002", acc="A2")]
    ts = T(2024, 2, 1, 12, 0, 0)
    folder = bank(spark, holder_hist=holders, account_hist=accounts, card_hist=cards,
                  card_txns=[txn(1, ts), txn(2, ts, card_num="0000000000000002"),
                             txn(3, ts, card_num="0000000000000001")])
    report = fraud.fraud_report(spark, folder).collect()
    assert sorted(r["event_type"] for r in report) == ["INVALID PASSPORT (1)"] * 2
    corrected = fraud.fraud_report_corrected(spark, folder).collect()
    assert sorted(r["event_type"] for r in corrected) == ["INVALID AGREEMENT (2)"] + ["INVALID PASSPORT (1)"] * 2
    from cardwatch.sources.store import WarehouseStore
    from cardwatch.session import new_run_dir
    store = WarehouseStore(spark, new_run_dir(spark, "report-twice"), seed_folder=folder)
    inp = fraud.ReportInputs(spark, folder)
    assert fraud.append_report(store, inp).count() == 2
    assert fraud.append_report(store, inp).count() == 0
    assert store.read_files("fraud_report").count() == 2


def test_watermark_edge_and_junk_lines(spark):
    mark = T(2024, 3, 24, 23, 59, 59)
    lines = [("transactions_b00_25032024.txt", 1, "transaction_id;transaction_date;amount;card_num;"
              "operation_type;operation_result;terminal_id"),
             ("transactions_b00_25032024.txt", 2, "7;2024-03-24 23:59:59;10,00;0000000000000001;PAYMENT;SUCCESS;T0001"),
             ("transactions_b00_25032024.txt", 3, "8;2024-03-25 00:00:00;10.50;0000000000000001;PAYMENT;SUCCESS;T0001"),
             ("transactions_b00_25032024.txt", 4, "   "),
             ("transactions_b00_25032024.txt", 5, "end of file"),
             ("transactions_b00_25032024.txt", 6, "9;2024-03-25 00:00:01;n/a;0000000000000001;PAYMENT;SUCCESS;T0001"),
             ("transactions_b00_25032024.txt", 7, "10;2024-03-25"),
             ("transactions_b00_25032024.txt", 8, "11;2024-03-25 00:00:02;;0000000000000001;PAYMENT;;")]
    folder = bank(spark, txn_lines=lines, card_txns=[txn(1, mark)])
    loaded = facts.load_fact_transactions(spark, folder).collect()
    assert sorted(r["transaction_id"] for r in loaded) == [8, 11]
    assert [r for r in loaded if r["transaction_id"] == 11][0]["amount"] is None
    rejects = {r["line_no"]: r["reason"] for r in facts.txn_line_rejects(spark, folder).collect()}
    assert rejects == {6: "value", 7: "fields"}
    assert [r["transaction_id"] for r in facts.late_rows(spark, folder).collect()] == [7]


def test_empty_batch_keeps_mark(spark):
    folder = bank(spark)
    marks = {r["table_name"]: r["last_update_dt"] for r in facts.watermark_table(spark, folder).collect()}
    assert marks["TRANSACTIONS"] == T(2024, 3, 24, 23, 59, 59)
    assert facts.max_watermark(spark, folder).first()["last_update_dt"] == T(2024, 3, 24, 23, 59, 59)


def test_terminal_snapshot_sequence(spark):
    def day(d):
        return T(2024, 1, d)
    cities = {1: "A", 2: "A", 3: None, 4: None, 5: "B", 8: "C"}
    snaps = []
    for d in range(1, 9):
        snaps.append((day(d), "T0002", "ATM", "Z", "Z st."))
        if d in cities:
            snaps.append((day(d), "T0001", "POS", cities[d], "addr"))
    folder = bank(spark, terminal_snap=snaps, terminal_hist=[],
                  load_marks=[("WAREHOUSE", "TERMINALS", T(2023, 12, 31))])
    hist = dimensions.load_dim_terminals(spark, folder).where(F.col("terminal_id") == "T0001")
    got = sorted((r["terminal_city"] or "", r["effective_from"], r["effective_to"], r["deleted_flg"])
                 for r in hist.collect())
    assert got == sorted([
        ("A", day(1), T(2024, 1, 2, 23, 59, 59), "N"),
        ("", day(3), T(2024, 1, 4, 23, 59, 59), "N"),
        ("B", day(5), T(2024, 1, 5, 23, 59, 59), "N"),
        ("B", day(6), OPEN, "Y"),
    ])
    backfill = dimensions.scd2_backfill(spark, folder).where(F.col("terminal_id") == "T0001")
    assert sorted((r["terminal_city"] or "", r["effective_from"], r["effective_to"], r["deleted_flg"])
                  for r in backfill.collect()) == got


def test_deleted_card_never_returns(spark):
    hist = [card(frm=T(2023, 1, 3), to=T(2024, 1, 27, 23, 59, 59)),
            card(frm=T(2024, 1, 28), to=OPEN, flg="Y")]
    src = [("0000000000000001".ljust(20), "A2".ljust(20), T(2023, 1, 3), T(2024, 3, 26))]
    folder = bank(spark, card_hist=hist, card_src=src)
    out = dimensions.load_dim_cards(spark, folder).collect()
    assert len(out) == 2 and all(r["card_num"] == "0000000000000001" for r in out)


def test_repeated_delta_keys_are_quarantined(spark):
    src = [("0000000000000009".ljust(20), "A1".ljust(20), T(2024, 3, 26), None),
           ("0000000000000009".ljust(20), "A2".ljust(20), T(2024, 3, 27), None),
           ("0000000000000001".ljust(20), "A1".ljust(20), T(2023, 1, 3), None)]
    folder = bank(spark, card_src=src)
    keys = {r["card_num"] for r in dimensions.load_dim_cards(spark, folder).collect()}
    assert keys == {"0000000000000001"}


def test_vanished_card_gets_tombstone(spark):
    folder = bank(spark, card_src=[("0000000000000005".ljust(20), "A1".ljust(20), T(2023, 1, 3), None)])
    out = sorted((r["card_num"], r["effective_to"], r["deleted_flg"])
                 for r in dimensions.load_dim_cards(spark, folder).collect())
    assert ("0000000000000001", T(2024, 3, 31, 23, 59, 59), "N") in out
    assert ("0000000000000001", OPEN, "Y") in out
    assert ("0000000000000005", OPEN, "N") not in out  # created before the mark: not in the delta
    assert dt.datetime(2024, 4, 1) == [r for r in dimensions.load_dim_cards(spark, folder).collect()
                                       if r["deleted_flg"] == "Y"][0]["effective_from"]


def test_cumulative_blacklist_loads_each_entry_once(spark):
    # Weekly cumulative deliveries: each repeats every earlier entry, one with a time of day.
    first = [(T(2024, 1, 8), T(2024, 1, 3, 15, 30), "3333 000003 "), (T(2024, 1, 8), T(2024, 1, 5), "4444 000004")]
    second = [(T(2024, 1, 15), d, p) for _, d, p in first] + [(T(2024, 1, 15), T(2024, 1, 12), "5555 000005"),
                                                              (T(2024, 1, 15), T(2024, 1, 12), "5555 000005")]
    folder = bank(spark, blacklist_rows=first + second,
                  load_marks=[("WAREHOUSE", "PASSPORT_BLACKLIST", T(2024, 1, 1))])
    got = sorted((r["passport_num"], r["block_date"], r["stage_dt"])
                 for r in facts.load_fact_blacklist(spark, folder).collect())
    assert got == [("3333 000003", T(2024, 1, 3), T(2024, 1, 8)), ("4444 000004", T(2024, 1, 5), T(2024, 1, 8)),
                   ("5555 000005", T(2024, 1, 12), T(2024, 1, 15)), ("5555 000005", T(2024, 1, 12), T(2024, 1, 15))]
