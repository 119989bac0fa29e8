"""The layer tables of each warehouse entity, with their service columns.

Every configured table has a staging layer (declared columns plus
``stage_dt``), a key snapshot (its key), and a target: a type-2 history
(declared columns plus ``effective_from``, ``effective_to``,
``deleted_flg``) or an append-only fact.  The report has its own table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardwatch.sources.store import WarehouseStore

DECLARED = {
    "CARDS": "card_num string, account string, create_dt timestamp_ntz, update_dt timestamp_ntz",
    "ACCOUNTS": "account string, valid_to timestamp_ntz, client string, create_dt timestamp_ntz, "
                "update_dt timestamp_ntz",
    "CLIENTS": "client_id string, last_name string, first_name string, patronymic string, "
               "date_of_birth timestamp_ntz, passport_num string, passport_valid_to timestamp_ntz, "
               "phone string, create_dt timestamp_ntz, update_dt timestamp_ntz",
    "TERMINALS": "terminal_id string, terminal_type string, terminal_city string, terminal_address string",
    "TRANSACTIONS": "transaction_id bigint, transaction_date timestamp_ntz, amount decimal(18,2), "
                    "card_num string, operation_type string, operation_result string, terminal_id string",
    "PASSPORT_BLACKLIST": "passport_num string, block_date timestamp_ntz",
}
HISTORY_NAMES = {"CARDS": "card_hist", "ACCOUNTS": "account_hist", "CLIENTS": "holder_hist",
                 "TERMINALS": "terminal_hist"}
FACT_NAMES = {"TRANSACTIONS": "card_txns", "PASSPORT_BLACKLIST": "passport_blacklist"}
KEYS = {"CARDS": "card_num string", "ACCOUNTS": "account string", "CLIENTS": "client_id string",
        "TERMINALS": "terminal_id string", "TRANSACTIONS": "transaction_id bigint",
        "PASSPORT_BLACKLIST": "passport_num string"}
# Further tables that the loads of an entity write.
LOAD_TABLES = {**{table: (f"{name}_keys", f"{name}_quarantine") for table, name in HISTORY_NAMES.items()},
               "TRANSACTIONS": ("fact_transactions", "txn_line_rejects", "transactions_batch_marks",
                                "transactions_archive"),
               "PASSPORT_BLACKLIST": ("blacklist_batch_marks",)}
REPORT_DDL = ("event_dt timestamp_ntz, passport string, fio string, phone string, "
              "event_type string, report_dt timestamp_ntz")
SERVICE_DDL = "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"


def history_columns(table: str) -> str:
    declared = [c for c in DECLARED[table].split(", ")
                if not c.startswith(("create_dt", "update_dt"))]
    return ", ".join(declared) + ", " + SERVICE_DDL


def layers_of(table: str) -> dict[str, str]:
    """Layer name -> (table name, DDL) for one configured table."""
    t = table.upper()
    low = t.lower()
    out = {"staging": (f"stg_{low}", DECLARED[t] + ", stage_dt timestamp_ntz"),
           "keys": (f"stg_{low}_keys", KEYS[t])}
    if t in HISTORY_NAMES:
        out["target"] = (HISTORY_NAMES[t], history_columns(t))
    else:
        extra = ", stage_dt timestamp_ntz, file_name string" if t == "TRANSACTIONS" else ", stage_dt timestamp_ntz"
        out["target"] = (FACT_NAMES[t], DECLARED[t] + extra)
    return {k: v for k, v in out.items()}


def create_layers(store: WarehouseStore, table: str) -> list[tuple[str, str, str]]:
    """Create the missing layer tables of ``table`` empty; existing ones stay untouched."""
    made = []
    for layer, (name, ddl) in layers_of(table).items():
        if store.read(name) is None:
            store.replace(name, store.spark.createDataFrame([], ddl))
        made.append((table.upper(), layer, name))
    return made


def create_report(store: WarehouseStore, name: str = "fraud_report") -> None:
    if store.read_files(name) is None:
        store.append(name, store.spark.createDataFrame([], REPORT_DDL))


def drop_layers(store: WarehouseStore, table: str) -> None:
    """Retire every layer table of ``table`` and all that its loads wrote."""
    for name in (*(name for name, _ in layers_of(table).values()), *LOAD_TABLES[table.upper()]):
        store.drop(name)


def layer_listing(store: WarehouseStore, tables: list[str]) -> DataFrame:
    """One row per layer table: entity, layer, table name and its column list."""
    rows = []
    for t in tables:
        for layer, (name, ddl) in layers_of(t).items():
            df = store.read(name)
            cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema) if df is not None else None
            rows.append((t.upper(), layer, name, cols))
    return store.spark.createDataFrame(rows, "entity string, layer string, table_name string, columns string")
