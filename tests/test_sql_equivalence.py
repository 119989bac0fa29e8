"""Every query with a SQL statement of its result matches DuckDB on the same tables."""

import os

import pytest

from cardwatch.plans import activity, custom, dimensions, facts, fraud, identity
from tests.helpers import assert_same_rows

CASES = {
    "transaction_identity": (identity.transaction_identity, identity.TRANSACTION_IDENTITY_SQL),
    "card_version_at_txn": (identity.card_version_at_txn, identity.CARD_VERSION_AT_TXN_SQL),
    "card_version_by_day": (identity.card_version_by_day, identity.CARD_VERSION_AT_TXN_SQL),
    "blacklist_in_version": (identity.blacklist_in_version, identity.BLACKLIST_IN_VERSION_SQL),
    "card_owner_as_of": (identity.card_owner_as_of, identity.CARD_OWNER_AS_OF_SQL),
    "fraud_passport": (fraud.fraud_passport, fraud.FRAUD_PASSPORT_SQL),
    "fraud_agreement": (fraud.fraud_agreement, fraud.FRAUD_AGREEMENT_SQL),
    "fraud_city": (fraud.fraud_city, fraud.FRAUD_CITY_SQL),
    "fraud_amount_probing": (fraud.fraud_amount_probing, fraud.FRAUD_AMOUNT_PROBING_SQL),
    "fraud_report": (fraud.fraud_report, fraud.FRAUD_REPORT_SQL),
    "fraud_report_corrected": (fraud.fraud_report_corrected, fraud.FRAUD_REPORT_CORRECTED_SQL),
    "previous_city": (activity.previous_city, activity.PREVIOUS_CITY_SQL),
    "last_three_operations": (activity.last_three_operations, activity.LAST_THREE_OPERATIONS_SQL),
    "visit_number": (activity.visit_number, activity.VISIT_NUMBER_SQL),
    "current_versions": (dimensions.current_versions, dimensions.CURRENT_VERSIONS_SQL),
    "versions_as_of": (dimensions.versions_as_of, dimensions.VERSIONS_AS_OF_SQL),
    "changed_keys": (dimensions.changed_keys, dimensions.CHANGED_KEYS_SQL),
    "join_current": (dimensions.join_current, dimensions.JOIN_CURRENT_SQL),
    "missing_keys": (dimensions.missing_keys, dimensions.MISSING_KEYS_SQL),
    "scd2_new_keys": (dimensions.scd2_new_keys, dimensions.SCD2_NEW_KEYS_SQL),
    "scd2_new_versions": (dimensions.scd2_new_versions, dimensions.SCD2_NEW_VERSIONS_SQL),
    "scd2_close_changed": (dimensions.scd2_close_changed, dimensions.SCD2_CLOSE_CHANGED_SQL),
    "scd2_tombstones": (dimensions.scd2_tombstones, dimensions.SCD2_TOMBSTONES_SQL),
    "scd2_close_deleted": (dimensions.scd2_close_deleted, dimensions.SCD2_CLOSE_DELETED_SQL),
    "load_dim_cards": (dimensions.load_dim_cards, dimensions.LOAD_DIM_CARDS_SQL),
    "load_dim_accounts": (dimensions.load_dim_accounts, dimensions.LOAD_DIM_ACCOUNTS_SQL),
    "load_dim_clients": (dimensions.load_dim_clients, dimensions.LOAD_DIM_CLIENTS_SQL),
    "latest_snapshot_date": (dimensions.latest_snapshot_date, dimensions.LATEST_SNAPSHOT_DATE_SQL),
    "history_checks": (dimensions.history_checks, dimensions.HISTORY_CHECKS_SQL),
    "scd1_upsert": (dimensions.scd1_upsert, dimensions.SCD1_UPSERT_SQL),
    "incremental_extract": (facts.incremental_extract, facts.INCREMENTAL_EXTRACT_SQL),
    "key_snapshot": (facts.key_snapshot, facts.KEY_SNAPSHOT_SQL),
    "delimited_scan": (facts.delimited_scan, facts.DELIMITED_SCAN_SQL),
    "txn_line_rejects": (facts.txn_line_rejects, facts.TXN_LINE_REJECTS_SQL),
    "late_rows": (facts.late_rows, facts.LATE_ROWS_SQL),
    "pending_files": (facts.pending_files, facts.PENDING_FILES_SQL),
    "oldest_pending_batch": (facts.oldest_pending_batch, facts.OLDEST_PENDING_BATCH_SQL),
    "load_fact_transactions": (facts.load_fact_transactions, facts.LOAD_FACT_TRANSACTIONS_SQL),
    "load_fact_blacklist": (facts.load_fact_blacklist, facts.LOAD_FACT_BLACKLIST_SQL),
    "stage_append": (facts.stage_append, facts.STAGE_APPEND_SQL),
    "blacklist_first_entry": (facts.blacklist_first_entry, facts.BLACKLIST_FIRST_ENTRY_SQL),
    "max_watermark": (facts.max_watermark, facts.MAX_WATERMARK_SQL),
    "watermark_table": (facts.watermark_table, facts.WATERMARK_TABLE_SQL),
    "duplicate_facts": (facts.duplicate_facts, facts.DUPLICATE_FACTS_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, folder), sql, folder)


def test_rules_raise_alerts(spark, smoke_dir):
    inp = fraud.ReportInputs(spark, smoke_dir)
    for rule in (1, 2, 3, 4):
        assert fraud.rule_alerts(inp, rule).count() > 0, rule


def test_custom_report_totals(spark, smoke_dir):
    out = custom.custom_sql_report(spark, smoke_dir)
    total = out.agg({"operations": "sum"}).first()[0]
    assert total == spark.read.parquet(f"{smoke_dir}/card_txns.parquet").count()
