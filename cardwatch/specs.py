"""Table layouts and constants of the card warehouse.

Each dimension is described by its key, the attributes whose change opens a
new version, and the source columns that carry the change time.  Facts are
described by their event-time column.  The jobs take these specs as
parameters, so a new entity is a new spec rather than new code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# End of an open history version; validity intervals are closed at both ends.
OPEN_END = dt.datetime(2999, 12, 31, 23, 59, 59)
# Mark given to a configured table that has never been loaded.
MARK_SEED = dt.datetime(1899, 12, 31, 23, 59, 59)
# Mark assumed when a table has no row in the mark table at all.
MARK_MISSING = dt.datetime(1899, 1, 1)
# Upper bound on delivery dates read from file names.
FILE_DATE_LIMIT = dt.datetime(2999, 12, 31)

SERVICE_COLUMNS = ("effective_from", "effective_to", "deleted_flg")
WAREHOUSE_SCHEMA = "WAREHOUSE"


@dataclass(frozen=True)
class DimensionSpec:
    """A type-2 dimension: key, tracked attributes and where it comes from."""

    table: str                      # name in the mark table (CARDS, ...)
    history: str                    # history table name
    source: str                     # source table name
    key: str
    tracked: tuple[str, ...]
    trim_key_output: bool = False   # write the key without trailing blanks
    change_cols: tuple[str, ...] = ("update_dt", "create_dt")

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.tracked)

    @property
    def history_columns(self) -> tuple[str, ...]:
        return (*self.columns, *SERVICE_COLUMNS)


@dataclass(frozen=True)
class FactSpec:
    """An append-only fact loaded past a high-water mark on ``event_col``."""

    table: str
    fact: str
    event_col: str
    columns: tuple[str, ...] = field(default_factory=tuple)


CARDS = DimensionSpec("CARDS", "card_hist", "card_src", "card_num", ("account",),
                      trim_key_output=True)
ACCOUNTS = DimensionSpec("ACCOUNTS", "account_hist", "account_src", "account",
                         ("valid_to", "client"))
CLIENTS = DimensionSpec("CLIENTS", "holder_hist", "holder_src", "client_id",
                        ("last_name", "first_name", "patronymic", "date_of_birth",
                         "passport_num", "passport_valid_to", "phone"))
TERMINALS = DimensionSpec("TERMINALS", "terminal_hist", "terminal_snap", "terminal_id",
                          ("terminal_type", "terminal_city", "terminal_address"),
                          change_cols=("file_date",))

TRANSACTIONS = FactSpec("TRANSACTIONS", "card_txns", "transaction_date",
                        ("transaction_id", "transaction_date", "amount", "card_num",
                         "operation_type", "operation_result", "terminal_id",
                         "stage_dt", "file_name"))
PASSPORT_BLACKLIST = FactSpec("PASSPORT_BLACKLIST", "passport_blacklist", "block_date",
                              ("passport_num", "block_date", "stage_dt"))

DIMENSIONS = (CARDS, ACCOUNTS, CLIENTS, TERMINALS)
CONFIGURED_TABLES = ("CARDS", "ACCOUNTS", "CLIENTS", "TERMINALS", "TRANSACTIONS",
                     "PASSPORT_BLACKLIST")

# Header of a transaction delivery, in field order.
TXN_FIELDS = ("transaction_id", "transaction_date", "amount", "card_num",
              "operation_type", "operation_result", "terminal_id")
TXN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Alert labels of the fraud report, by rule number.
EVENT_TYPES = {
    1: "INVALID PASSPORT (1)",
    2: "INVALID AGREEMENT (2)",
    3: "INVALID CITY (3)",
    4: "AMOUNT BRUTE FORCE (4)",
}
REPORT_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_type", "report_dt")
