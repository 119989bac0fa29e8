"""Who stands behind a card operation: card, account and holder versions.

The report rules attach to each operation the card version valid at the
operation time, the account version valid when that card version began, and
the holder version valid when that account version began.  Only the first
hop depends on the operation; the other two depend on the card version
alone.  So the chain card -> account -> holder (plus the holder version's
blacklist entries) is joined once at dimension size, and the fact takes a
single point-in-time join to it instead of three fact-sized joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import full_name, strip_key, truncate_to_day
from cardwatch.operators.temporal import as_of_join, as_of_join_by_slice, prefixed, versions_at
from cardwatch.tables import read_table

CARD_COLS = ["card_num", "account", "effective_from", "effective_to", "deleted_flg"]
ACCOUNT_COLS = ["account", "valid_to", "client", "effective_from", "effective_to", "deleted_flg"]
HOLDER_COLS = ["client_id", "last_name", "first_name", "patronymic", "passport_num",
               "passport_valid_to", "phone", "effective_from", "effective_to", "deleted_flg"]

IDENTITY_COLUMNS = ["transaction_id", "transaction_date", "card_num", "account",
                    "account_valid_to", "client_id", "holder_from", "holder_to",
                    "passport_num", "passport_valid_to", "fio", "phone"]


def blacklist_entries(blacklist_rows: DataFrame) -> DataFrame:
    """Distinct (passport, block day) pairs of the blacklist deliveries."""
    return (blacklist_rows
            .select(strip_key("passport").alias("passport_num"),
                    truncate_to_day("date").alias("block_date"))
            .where(F.col("passport_num").isNotNull() & F.col("block_date").isNotNull())
            .distinct())


def holders_with_blocks(holders: DataFrame, entries: DataFrame) -> DataFrame:
    """Holder versions (prefixed ``h_``) with the sorted block days inside each version.

    Block days are gathered per distinct (passport, validity interval) and
    joined back, so repeated holder rows keep their multiplicity.
    """
    h = prefixed(holders, "client_id", "h", HOLDER_COLS, strip=False)
    spans = h.select("h_passport_num", "h_effective_from", "h_effective_to").distinct()
    e = entries.select(F.col("passport_num").alias("e_passport"), F.col("block_date").alias("e_block"))
    blocks = (spans.join(e, (F.col("h_passport_num") == F.col("e_passport"))
                         & (F.col("e_block") >= F.col("h_effective_from"))
                         & (F.col("e_block") <= F.col("h_effective_to")))
                   .groupBy("h_passport_num", "h_effective_from", "h_effective_to")
                   .agg(F.array_sort(F.collect_list("e_block")).alias("h_blocks")))
    return h.join(blocks, ["h_passport_num", "h_effective_from", "h_effective_to"], "left")


def identity_chain(cards: DataFrame, accounts: DataFrame, holders: DataFrame,
                   entries: DataFrame | None = None) -> DataFrame:
    """Card versions with the account and holder versions the report attaches.

    Account: the version of the card's account containing the card version's
    start.  Holder: the version of the account's client containing the
    account version's start.  Missing links leave NULLs (left joins).
    """
    c = prefixed(cards, "card_num", "c", CARD_COLS)
    a = prefixed(accounts, "account", "a", ACCOUNT_COLS)
    h = (holders_with_blocks(holders, entries) if entries is not None
         else prefixed(holders, "client_id", "h", HOLDER_COLS, strip=False))
    ca = as_of_join(c, a, strip_key("c_account"), "a_k", F.col("c_effective_from"),
                    "a_effective_from", "a_effective_to")
    return as_of_join(ca, h, F.col("a_client"), "h_k", F.col("a_effective_from"),
                      "h_effective_from", "h_effective_to")


def attach_identity(txns: DataFrame, chain: DataFrame, how: str = "left") -> DataFrame:
    """Each operation joined to the chain rows of the card version valid at its time."""
    return as_of_join(txns, chain, strip_key("card_num"), "c_k", F.col("transaction_date"),
                      "c_effective_from", "c_effective_to", how)


def identity_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "transaction_id", "transaction_date",
        strip_key("card_num").alias("card_num"),
        F.col("a_account").alias("account"),
        F.col("a_valid_to").alias("account_valid_to"),
        F.col("h_client_id").alias("client_id"),
        F.col("h_effective_from").alias("holder_from"),
        F.col("h_effective_to").alias("holder_to"),
        F.col("h_passport_num").alias("passport_num"),
        F.col("h_passport_valid_to").alias("passport_valid_to"),
        full_name("h_last_name", "h_first_name", "h_patronymic").alias("fio"),
        F.col("h_phone").alias("phone"))


def live_versions(cards: DataFrame, accounts: DataFrame, holders: DataFrame,
                  first_blocks: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Undeleted card, account and holder versions, prefixed ``c_``, ``a_`` and ``h_``.

    ``first_blocks`` (passport_num, first_block) adds ``h_first_block``.
    """
    c = prefixed(cards.where(F.col("deleted_flg") == "N"), "card_num", "c", CARD_COLS)
    a = prefixed(accounts.where(F.col("deleted_flg") == "N"), "account", "a", ACCOUNT_COLS)
    h = prefixed(holders.where(F.col("deleted_flg") == "N"), "client_id", "h", HOLDER_COLS,
                 strip=False)
    if first_blocks is not None:
        fb = first_blocks.select(F.col("passport_num").alias("fb_passport"),
                                 F.col("first_block").alias("h_first_block"))
        h = h.join(fb, F.col("h_passport_num") == F.col("fb_passport"), "left").drop("fb_passport")
    return c, a, h


def live_identity(txns: DataFrame, cards: DataFrame, accounts: DataFrame,
                  holders: DataFrame, first_blocks: DataFrame | None = None) -> DataFrame:
    """Every hop looked up at the operation time, deleted versions excluded.

    ``first_blocks`` (passport_num, first_block) adds ``h_first_block``.
    """
    c, a, h = live_versions(cards, accounts, holders, first_blocks)
    ts = F.col("transaction_date")
    t = as_of_join(txns, c, strip_key("card_num"), "c_k", ts, "c_effective_from", "c_effective_to")
    t = as_of_join(t, a, strip_key("c_account"), "a_k", ts, "a_effective_from", "a_effective_to")
    return as_of_join(t, h, F.col("a_client"), "h_k", ts, "h_effective_from", "h_effective_to")


# ---------------------------------------------------------------- jobs

def transaction_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Each operation with the card, account and holder versions the rules use."""
    txns = read_table(spark, folder, "card_txns", ["transaction_id", "transaction_date", "card_num"])
    chain = identity_chain(read_table(spark, folder, "card_hist"),
                           read_table(spark, folder, "account_hist"),
                           read_table(spark, folder, "holder_hist"))
    return identity_columns(attach_identity(txns, chain))


def _operations_with_versions(spark: SparkSession, folder: str, join: Callable[..., DataFrame]) -> DataFrame:
    txns = read_table(spark, folder, "card_txns", ["transaction_id", "transaction_date", "card_num"])
    c = prefixed(read_table(spark, folder, "card_hist"), "card_num", "c", CARD_COLS)
    j = join(txns, c, strip_key("card_num"), "c_k", F.col("transaction_date"), "c_effective_from", "c_effective_to")
    return j.select("transaction_id", "transaction_date", strip_key("card_num").alias("card_num"),
                    F.col("c_account").alias("account"),
                    F.col("c_effective_from").alias("effective_from"),
                    F.col("c_effective_to").alias("effective_to"),
                    F.col("c_deleted_flg").alias("deleted_flg"))


def card_version_at_txn(spark: SparkSession, folder: str) -> DataFrame:
    """Point-in-time join of every operation to the card version valid then."""
    return _operations_with_versions(spark, folder, as_of_join)


def card_version_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The same rows where few cards hold most operations and have many versions."""
    return _operations_with_versions(spark, folder, as_of_join_by_slice)


def blacklist_in_version(spark: SparkSession, folder: str) -> DataFrame:
    """Holder versions with the blacklist entries of their passport dated inside them."""
    entries = blacklist_entries(read_table(spark, folder, "blacklist_rows"))
    h = read_table(spark, folder, "holder_hist",
                   ["client_id", "passport_num", "effective_from", "effective_to"])
    e = entries.select(F.col("passport_num").alias("e_passport"), "block_date")
    j = h.join(e, (F.col("passport_num") == F.col("e_passport"))
               & (F.col("block_date") >= F.col("effective_from"))
               & (F.col("block_date") <= F.col("effective_to")), "left")
    return j.select("client_id", "effective_from", "passport_num", "block_date")


CARD_OWNER_TIME = dt.datetime(2024, 3, 1, 0, 0, 0)


def card_owner_as_of(spark: SparkSession, folder: str, ts: dt.datetime = CARD_OWNER_TIME) -> DataFrame:
    """Who held each card at ``ts``: live card, account and holder versions valid then."""
    c = prefixed(versions_at(read_table(spark, folder, "card_hist"), ts), "card_num", "c", CARD_COLS)
    a = prefixed(versions_at(read_table(spark, folder, "account_hist"), ts), "account", "a",
                 ACCOUNT_COLS)
    h = prefixed(versions_at(read_table(spark, folder, "holder_hist"), ts), "client_id", "h",
                 HOLDER_COLS)
    j = c.join(a, strip_key("c_account") == F.col("a_k"), "left")
    j = j.join(h, strip_key("a_client") == F.col("h_k"), "left")
    return j.select(F.col("c_k").alias("card_num"), F.col("a_account").alias("account"),
                    F.col("h_client_id").alias("client_id"),
                    F.col("h_passport_num").alias("passport_num"), F.col("h_phone").alias("phone"))


# ------------------------------- the results stated in SQL (DuckDB dialect)

TRANSACTION_IDENTITY_SQL = """
SELECT t.transaction_id, t.transaction_date, rtrim(t.card_num) AS card_num,
       a.account, a.valid_to AS account_valid_to, h.client_id,
       h.effective_from AS holder_from, h.effective_to AS holder_to,
       h.passport_num, h.passport_valid_to,
       coalesce(h.last_name, '') || ' ' || coalesce(h.first_name, '') || ' ' || coalesce(h.patronymic, '') AS fio,
       h.phone
FROM card_txns t
LEFT JOIN card_hist c
  ON rtrim(c.card_num) = rtrim(t.card_num)
 AND t.transaction_date BETWEEN c.effective_from AND c.effective_to
LEFT JOIN account_hist a
  ON rtrim(a.account) = rtrim(c.account)
 AND c.effective_from BETWEEN a.effective_from AND a.effective_to
LEFT JOIN holder_hist h
  ON h.client_id = a.client
 AND a.effective_from BETWEEN h.effective_from AND h.effective_to
"""

CARD_VERSION_AT_TXN_SQL = """
SELECT t.transaction_id, t.transaction_date, rtrim(t.card_num) AS card_num,
       c.account, c.effective_from, c.effective_to, c.deleted_flg
FROM card_txns t
LEFT JOIN card_hist c
  ON rtrim(c.card_num) = rtrim(t.card_num)
 AND t.transaction_date BETWEEN c.effective_from AND c.effective_to
"""

BLACKLIST_IN_VERSION_SQL = """
WITH bl AS (
  SELECT DISTINCT rtrim(passport) AS passport, date_trunc('day', "date")::TIMESTAMP AS block_date
  FROM blacklist_rows WHERE passport IS NOT NULL AND "date" IS NOT NULL
)
SELECT h.client_id, h.effective_from, h.passport_num, bl.block_date
FROM holder_hist h
LEFT JOIN bl ON bl.passport = h.passport_num
 AND bl.block_date BETWEEN h.effective_from AND h.effective_to
"""

CARD_OWNER_AS_OF_SQL = """
WITH c AS (SELECT * FROM card_hist WHERE deleted_flg = 'N'
             AND TIMESTAMP '2024-03-01 00:00:00' BETWEEN effective_from AND effective_to),
     a AS (SELECT * FROM account_hist WHERE deleted_flg = 'N'
             AND TIMESTAMP '2024-03-01 00:00:00' BETWEEN effective_from AND effective_to),
     h AS (SELECT * FROM holder_hist WHERE deleted_flg = 'N'
             AND TIMESTAMP '2024-03-01 00:00:00' BETWEEN effective_from AND effective_to)
SELECT rtrim(c.card_num) AS card_num, a.account, h.client_id, h.passport_num, h.phone
FROM c
LEFT JOIN a ON rtrim(a.account) = rtrim(c.account)
LEFT JOIN h ON rtrim(h.client_id) = rtrim(a.client)
"""
