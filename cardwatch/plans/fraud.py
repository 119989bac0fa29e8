"""The four fraud rules and the insert-only fraud report.

Rules 1 and 2 test validity dates on the identity of each operation.  Rules
3 and 4 look at a card's sequence of operations; they use the slice-and-carry
sequence operators so that a card with a huge share of all operations is
still spread over many tasks.  Rule 4 filters on the raw fact first and only
then attaches the identity, so the identity join touches the few alerting
operations only.

Two profiles exist.  The default keeps the report's established semantics
(account and holder looked up at the parent version's start, deleted
versions still joined, blacklist entries dated inside the holder version,
only first visits to a city, alerts matched on time alone).  The corrected
profile looks every hop up at the operation time over live versions, uses
each passport's earliest blacklisting, flags every quick city change and
matches alerts on time, passport and type.
"""

from __future__ import annotations

import copy
import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import expired, full_name, shift_seconds, strip_key, ts_lit
from cardwatch.operators.sequences import crowded_keys, previous_rows, time_slice
from cardwatch.operators.temporal import as_of_join, prefixed
from cardwatch.plans.identity import (attach_identity, blacklist_entries, identity_chain,
                                      live_identity, live_versions)
from cardwatch.session import new_run_dir
from cardwatch.sources.store import WarehouseStore
from cardwatch.specs import EVENT_TYPES, REPORT_COLUMNS
from cardwatch.tables import read_table, report_time

TXN_COLS = ["transaction_id", "transaction_date", "amount", "card_num", "operation_type",
            "operation_result", "terminal_id"]
# When an operation reached the warehouse, where a job needs it beside its time.
ARRIVAL = "arrived"
PROBING_TYPES = ("WITHDRAW", "PAYMENT")
CITY_WINDOW_SECONDS = 3600
PROBING_WINDOW_SECONDS = 20 * 60


def alert_rows(df: DataFrame, rule: int, report_dt: dt.datetime | None, *others: str) -> DataFrame:
    """Project identity rows to the six report columns of ``rule``, and their arrival if they carry one."""
    return df.select(
        F.col("transaction_date").alias("event_dt"),
        F.col("h_passport_num").alias("passport"),
        full_name("h_last_name", "h_first_name", "h_patronymic").alias("fio"),
        F.col("h_phone").alias("phone"),
        F.lit(EVENT_TYPES[rule]).alias("event_type"),
        ts_lit(report_dt).alias("report_dt"),
        *[c for c in (ARRIVAL,) if c in df.columns], *others)


# ------------------------------------------------------------ the rules

def passport_alerts(identity: DataFrame, report_dt, corrected: bool = False) -> DataFrame:
    """Rule 1: expired passport, or a blacklisting more than a day old."""
    ts = F.col("transaction_date")
    if corrected:
        hit = expired("h_passport_valid_to", ts) | expired("h_first_block", ts)
        return alert_rows(identity.where(hit), 1, report_dt)
    rows = identity.withColumn("block_date", F.explode_outer("h_blocks"))
    hit = expired("h_passport_valid_to", ts) | expired("block_date", ts)
    return alert_rows(rows.where(hit), 1, report_dt)


def agreement_alerts(identity: DataFrame, report_dt) -> DataFrame:
    """Rule 2: the account agreement ended more than a day before the operation."""
    return alert_rows(identity.where(expired("a_valid_to", F.col("transaction_date"))), 2, report_dt)


def validity_alerts(identity: DataFrame, report_dt, corrected: bool = False) -> DataFrame:
    """Rules 1 and 2 with their ``rule``, from one pass over operations and their identity.

    An expired passport alerts once for each of its holder version's block days, and once without any;
    in the corrected profile just once.
    """
    ts = F.col("transaction_date")
    agreement = F.coalesce(expired("a_valid_to", ts), F.lit(False)).cast("int")
    if corrected:
        passport = F.coalesce(expired(F.least("h_passport_valid_to", "h_first_block"), ts), F.lit(False)).cast("int")
        return _validity_rows(identity, passport, agreement, report_dt)
    blocks = F.coalesce("h_blocks", F.array().cast("array<timestamp_ntz>"))
    over = F.coalesce(expired("h_passport_valid_to", ts), F.lit(False))
    passport = F.when(over, F.greatest(F.size(blocks), F.lit(1))).otherwise(F.size(F.filter(blocks, lambda day: expired(day, ts))))
    return _validity_rows(identity, passport, agreement, report_dt)


def _validity_rows(identity: DataFrame, passport: Column, agreement: Column, report_dt) -> DataFrame:
    """As many alerts of rules 1 and 2 for each row as ``passport`` and ``agreement`` say."""
    hits = identity.withColumn("rule", F.explode(F.concat(F.array_repeat(F.lit(1), passport), F.array_repeat(F.lit(2), agreement))))
    label = F.when(F.col("rule") == 1, EVENT_TYPES[1]).otherwise(EVENT_TYPES[2])
    return alert_rows(hits, 1, report_dt, "rule").withColumn("event_type", label)


def attach_overdue(txns: DataFrame, chain: DataFrame) -> DataFrame:
    """Operations that rule 1 or 2 may alert on, with their chain rows as ``attach_identity`` gives them.

    Most versions end, or have their last operation, before any of their dates runs out.  Those
    versions are left out before the join, and so are earlier operations of the others.
    """
    return _overdue(txns, chain.withColumn("_soonest", F.least("h_passport_valid_to", F.array_min("h_blocks"), "a_valid_to")))


def _overdue(txns: DataFrame, versions: DataFrame) -> DataFrame:
    """Operations more than a day after ``_soonest`` of a card version valid at their time."""
    newest = txns.agg(F.max("transaction_date").alias("_newest"))
    versions = versions.join(F.broadcast(newest), expired("_soonest", F.least("c_effective_to", "_newest"))).drop("_newest")
    return attach_identity(txns, versions, "inner").where(expired("_soonest", "transaction_date")).drop("_soonest")


def attach_overdue_live(txns: DataFrame, cards: DataFrame, accounts: DataFrame, holders: DataFrame,
                        first_blocks: DataFrame) -> DataFrame:
    """Operations that rule 1 or 2 may alert on in the corrected profile, as ``live_identity`` gives them.

    Card and account versions are joined before they meet the operations, over the time that both
    are valid.  The operations are then joined once, and only the few overdue ones look up their holder.
    """
    c, a, h = live_versions(cards, accounts, holders, first_blocks)
    dates = h.groupBy(F.col("h_k").alias("_client")).agg(F.min(F.least("h_passport_valid_to", "h_first_block")).alias("_h_soonest"))
    both = (c.join(a, (strip_key("c_account") == F.col("a_k")) & (F.col("c_effective_from") <= F.col("a_effective_to"))
                   & (F.col("a_effective_from") <= F.col("c_effective_to")))
            .join(dates, F.col("a_client") == F.col("_client"), "left")
            .select("c_k", "a_client", "a_valid_to", F.greatest("c_effective_from", "a_effective_from").alias("c_effective_from"),
                    F.least("c_effective_to", "a_effective_to").alias("c_effective_to"),
                    F.least("a_valid_to", "_h_soonest").alias("_soonest")))
    return as_of_join(_overdue(txns, both), h, F.col("a_client"), "h_k", F.col("transaction_date"),
                      "h_effective_from", "h_effective_to")


def with_terminal_city(txns: DataFrame, terminals: DataFrame) -> DataFrame:
    """Operations with ``t_terminal_city`` of the terminal versions valid at their time.

    Any deletion flag counts; an operation without a valid version keeps a
    NULL city, and several valid versions give several rows.
    """
    t = prefixed(terminals, "terminal_id", "t", ["terminal_city", "effective_from", "effective_to"])
    return as_of_join(txns, t, strip_key("terminal_id"), "t_k", F.col("transaction_date"),
                      "t_effective_from", "t_effective_to")


# Rows tied on (time, id) are ordered by terminal version and city first, so
# the identity combinations of one terminal row stay adjacent.
CITY_ORDER = ["transaction_date", "transaction_id", "t_effective_from", "t_terminal_city",
              "c_effective_from", "a_effective_from", "h_effective_from", "h_passport_num",
              "h_phone"]


def city_hits(rows: DataFrame, first_visit_only: bool = True, order=None,
              first_visit: str | None = None, within_seconds: int = CITY_WINDOW_SECONDS,
              crowded: DataFrame | None = None) -> DataFrame:
    """Rows of rule 3: city differs from the card's previous row, which is under an hour older.

    By default only a card's first visit to a city counts.  ``order`` overrides
    the sequence order; ``first_visit`` names a boolean column that already
    holds the first-visit test.
    """
    order = order or CITY_ORDER
    card = strip_key("card_num")
    seq = previous_rows(rows, card, order,
                        {"city": F.col("t_terminal_city"), "time": F.col("transaction_date")},
                        depth=1, slice_by=time_slice("transaction_date"), crowded=crowded,
                        first_of=F.col("t_terminal_city") if first_visit_only and first_visit is None else None)
    hit = (F.col("t_terminal_city").isNotNull() & F.col("city_1").isNotNull()
           & (F.col("t_terminal_city") != F.col("city_1"))
           & (F.col("time_1") > shift_seconds("transaction_date", -within_seconds)))
    if first_visit_only:
        hit = hit & F.col(first_visit or "is_first")
    return seq.where(hit)


IDENTITY_ORDER = ["c_effective_from", "a_effective_from", "h_effective_from", "h_passport_num", "h_phone"]
TERMINAL_ROW_ORDER = ["transaction_date", "transaction_id", "t_effective_from", "t_terminal_city"]


def city_hits_narrow(txns: DataFrame, terminals: DataFrame, chain: DataFrame | None = None,
                     attach=None, first_visit_only: bool = True,
                     within_seconds: int = CITY_WINDOW_SECONDS) -> DataFrame:
    """Rule 3 hits with their identity, sequencing operation x terminal rows only.

    Each operation has one row per valid terminal version and, after the
    identity join, one per identity combination.  Combinations of one
    terminal row are adjacent in the sequence and repeat its city, so only
    the first of them can alert.  The sequence therefore runs on the narrow
    operation x terminal rows, and each hit takes its first identity
    combination (by version starts, then passport and phone).  This is the
    same result as sequencing the full identity rows, with a window over a
    fraction of the bytes.
    """
    rows = with_terminal_city(txns.select("transaction_id", "transaction_date", "card_num", "terminal_id"),
                              terminals)
    hits = city_hits(rows, first_visit_only, TERMINAL_ROW_ORDER, within_seconds=within_seconds,
                     crowded=crowded_keys(txns, strip_key("card_num")))
    return with_first_identity(hits, attach or (lambda df: attach_identity(df, chain)))


def with_first_identity(hits: DataFrame, attach: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rule 3 hits with the first identity combination that ``attach`` finds for each."""
    # A hit is identified by its own columns: two equal operation rows are
    # copies, and of adjacent copies only the first can alert.
    hit_cols = ["transaction_id", "transaction_date", "card_num", "t_terminal_city", "t_effective_from", "time_1",
                *[c for c in (ARRIVAL,) if c in hits.columns]]
    combos = attach(hits.select(*hit_cols))
    first = Window.partitionBy(*hit_cols).orderBy(*[F.col(c).asc_nulls_first() for c in IDENTITY_ORDER])
    return combos.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")


def city_alerts(rows: DataFrame, report_dt, first_visit_only: bool = True) -> DataFrame:
    """Rule 3 over operations that carry a city and an identity."""
    return alert_rows(city_hits(rows, first_visit_only), 3, report_dt)


def probing_hits(txns: DataFrame, order=None, within_seconds: int = PROBING_WINDOW_SECONDS,
                 crowded: DataFrame | None = None) -> DataFrame:
    """Rule 4 on the raw fact: the SUCCESS ending a run of three falling REJECTs."""
    probing = F.col("operation_type").isin(*PROBING_TYPES)
    # The rows are sequenced with two flags in place of their texts.
    flagged = txns.withColumns({"_reject": probing & (F.col("operation_result") == "REJECT"),
                                "_success": probing & (F.col("operation_result") == "SUCCESS")})
    seq = previous_rows(
        flagged, strip_key("card_num"), order or ["transaction_date", "transaction_id"],
        {"reject": F.col("_reject"), "amount": F.col("amount"), "time": F.col("transaction_date")},
        depth=3, slice_by=time_slice("transaction_date"), crowded=crowded)
    hit = F.col("_success") & F.col("reject_1") & F.col("reject_2") & F.col("reject_3")
    hit = hit & (F.col("amount") < F.col("amount_1")) & (F.col("amount_1") < F.col("amount_2"))
    hit = hit & (F.col("amount_2") < F.col("amount_3"))
    hit = hit & (F.col("time_3") > shift_seconds("transaction_date", -within_seconds))
    return seq.where(hit)


# ------------------------------------------------------------ inputs

class ReportInputs:
    """The tables the report reads, pruned to the columns it needs."""

    def __init__(self, spark: SparkSession, folder: str, txns: DataFrame | None = None,
                 report_dt: dt.datetime | None = None, hist: dict | None = None,
                 blacklist_rows: DataFrame | None = None):
        hist = hist or {}

        def table(name: str) -> DataFrame:
            given = hist.get(name)
            return given if given is not None else read_table(spark, folder, name)

        self.txns = txns if txns is not None else read_table(spark, folder, "card_txns", TXN_COLS)
        self.cards = table("card_hist")
        self.accounts = table("account_hist")
        self.holders = table("holder_hist")
        self.terminals = table("terminal_hist")
        self.blacklist_rows = blacklist_rows if blacklist_rows is not None else read_table(spark, folder, "blacklist_rows")
        self.report_dt = report_dt if report_dt is not None else report_time(spark, folder)

        self._chain = None
        self._identity = None
        self._live = None

    def over(self, txns: DataFrame) -> ReportInputs:
        """The same tables with other operations."""
        other = copy.copy(self)
        other.txns, other._identity, other._live = txns, None, None
        return other

    def chain(self) -> DataFrame:
        """The card -> account -> holder chain with each holder version's block days."""
        if self._chain is None:
            self._chain = identity_chain(self.cards, self.accounts, self.holders,
                                         blacklist_entries(self.blacklist_rows))
        return self._chain

    def live_identity(self) -> DataFrame:
        """Every operation with the live versions valid at its time; shared by corrected rules 1 and 2."""
        if self._live is None:
            self._live = live_identity(self.txns, self.cards, self.accounts, self.holders, self.first_blocks())
        return self._live

    def keep_chain(self, store: WarehouseStore) -> ReportInputs:
        """Write the chain to ``store``, so that the rules read it instead of each joining the histories again."""
        self._chain, self._identity = store.replace("report_identities", self.chain()), None
        return self

    def identity(self) -> DataFrame:
        """Every operation with its chain rows; shared by rules 1 to 3."""
        if self._identity is None:
            self._identity = attach_identity(self.txns, self.chain())
        return self._identity

    def overdue(self) -> DataFrame:
        """The operations with chain rows that rule 1 or 2 may alert on."""
        return attach_overdue(self.txns, self.chain())

    def first_blocks(self) -> DataFrame:
        return (blacklist_entries(self.blacklist_rows).groupBy("passport_num")
                .agg(F.min("block_date").alias("first_block")))


def rule_alerts(inp: ReportInputs, rule: int, corrected: bool = False) -> DataFrame:
    """Alerts of one rule under the chosen profile."""
    txns = inp.txns
    if corrected:
        if rule in (1, 2):
            ident = inp.live_identity()
            return (passport_alerts(ident, inp.report_dt, corrected=True) if rule == 1
                    else agreement_alerts(ident, inp.report_dt))
        if rule == 3:
            live_terms = inp.terminals.where(F.col("deleted_flg") == "N")
            hits = city_hits_narrow(
                txns, live_terms, attach=lambda df: live_identity(df, inp.cards, inp.accounts, inp.holders),
                first_visit_only=False)
            return alert_rows(hits, 3, inp.report_dt)
        hits = probing_hits(txns).select("transaction_date", "card_num")
        return alert_rows(live_identity(hits, inp.cards, inp.accounts, inp.holders), 4, inp.report_dt)
    if rule in (1, 2):
        ident = inp.identity()
        return (passport_alerts(ident, inp.report_dt) if rule == 1
                else agreement_alerts(ident, inp.report_dt))
    if rule == 3:
        return alert_rows(city_hits_narrow(txns, inp.terminals, inp.chain()), 3, inp.report_dt)
    hits = probing_hits(txns).select("transaction_date", "card_num")
    return alert_rows(attach_identity(hits, inp.chain()), 4, inp.report_dt)


def arrived_report_rows(alerts: DataFrame, report: DataFrame | None) -> DataFrame:
    """Alerts the report gains when each arrives with its operation and none is ever retracted.

    ``alerts`` have ``rule`` and ``arrived``; ``report`` holds what earlier parts added.  An alert is
    skipped when an earlier rule has one for the same time that arrived before or together with it.
    """
    rules = sorted(EVENT_TYPES)[:-1]
    first = alerts.groupBy("event_dt").agg(*[F.min(F.when(F.col("rule") == r, F.col(ARRIVAL))).alias(f"_r{r}") for r in rules])
    hidden = F.lit(False)
    for r in rules:
        hidden |= (F.col("rule") > r) & F.coalesce(F.col(f"_r{r}") <= F.col(ARRIVAL), F.lit(False))
    out = alerts.join(first, "event_dt")
    if report is not None:
        out = out.join(report.groupBy("event_dt").agg(F.min("rule").alias("_before")), "event_dt", "left")
        hidden |= F.coalesce(F.col("rule") > F.col("_before"), F.lit(False))
    return out.where(~hidden).select(*REPORT_COLUMNS, "rule")


def all_alerts(inp: ReportInputs, corrected: bool = False) -> DataFrame:
    """The four rules' alerts with their rule number in ``rule``."""
    if corrected:
        overdue = attach_overdue_live(inp.txns, inp.cards, inp.accounts, inp.holders, inp.first_blocks())
    else:
        overdue = inp.overdue()
    out = validity_alerts(overdue, inp.report_dt, corrected)
    for rule in (3, 4):
        out = out.unionByName(rule_alerts(inp, rule, corrected).withColumn("rule", F.lit(rule)))
    return out


def new_report_rows(alerts: DataFrame, report: DataFrame | None, corrected: bool = False,
                    by_rule: bool = False) -> DataFrame:
    """Alerts the report gains, given the rows it already holds.

    Default: per ``event_dt`` only the lowest-numbered rule with alerts counts
    (all of its rows, repeats included), and a time already in the report is
    skipped.  With ``by_rule``, alerts arrive in parts and ``report`` has a ``rule``: further alerts of the rule that reported a time still join it, and
    the result names the rule too.  Corrected: an alert is skipped only when the report holds the
    same time, passport and type (NULLs equal).
    """
    if corrected:
        out = alerts
        if report is not None:
            old = report.select(F.col("event_dt").alias("o_dt"), F.col("passport").alias("o_p"),
                                F.col("event_type").alias("o_t"))
            cond = (F.col("event_dt").eqNullSafe(F.col("o_dt")) & F.col("passport").eqNullSafe(F.col("o_p"))
                    & F.col("event_type").eqNullSafe(F.col("o_t")))
            out = out.join(old, cond, "left_anti")
        return out.select(*REPORT_COLUMNS)
    first = alerts.groupBy("event_dt").agg(F.min("rule").alias("first_rule"))
    out = alerts.join(first, "event_dt").where(F.col("rule") == F.col("first_rule"))
    if by_rule:
        if report is not None:
            old = report.select(F.col("event_dt").alias("o_dt"), F.col("rule").alias("o_rule")).distinct()
            out = out.join(old, (F.col("event_dt") == F.col("o_dt")) & (F.col("rule") != F.col("o_rule")), "left_anti")
        return out.select(*REPORT_COLUMNS, "rule")
    if report is not None:
        out = out.join(report.select("event_dt").distinct(), "event_dt", "left_anti")
    return out.select(*REPORT_COLUMNS)


# ---------------------------------------------------------------- jobs

def fraud_passport(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 1 alerts over the whole fact."""
    return rule_alerts(ReportInputs(spark, folder), 1)


def fraud_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 2 alerts over the whole fact."""
    return rule_alerts(ReportInputs(spark, folder), 2)


def fraud_city(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 3 alerts over the whole fact."""
    return rule_alerts(ReportInputs(spark, folder), 3)


def fraud_amount_probing(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 4 alerts over the whole fact."""
    return rule_alerts(ReportInputs(spark, folder), 4)


def append_report(store: WarehouseStore, inp: ReportInputs, corrected: bool = False,
                  name: str = "fraud_report") -> DataFrame:
    """One report run: add the new alerts to the insert-only report table.

    Earlier alerts are never retracted or rewritten; the rows added are
    returned (read back from what was written).
    """
    existing = store.read_files(name)
    if not corrected:
        inp.keep_chain(store)
    # The rules run once: their alerts (report-sized) are written, then merged.
    candidates = store.replace(f"{name}_candidates", all_alerts(inp, corrected))
    added = store.replace(f"{name}_added", new_report_rows(candidates, existing, corrected))
    store.append(name, added)
    return added


def fraud_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud report built from an empty report table: rules 1-4 in priority order."""
    store = WarehouseStore(spark, new_run_dir(spark, "fraud-report"), seed_folder=folder)
    append_report(store, ReportInputs(spark, folder))
    return store.read_files("fraud_report")


def fraud_report_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected-profile report built from an empty report table."""
    store = WarehouseStore(spark, new_run_dir(spark, "fraud-report-corrected"), seed_folder=folder)
    append_report(store, ReportInputs(spark, folder), corrected=True,
                  name="fraud_report_corrected")
    return store.read_files("fraud_report_corrected")


# ------------------------------- the results stated in SQL (DuckDB dialect)

_MARK_SQL = "(SELECT max(last_update_dt) FROM load_marks WHERE upper(table_name) = 'TRANSACTIONS')"
_FIO_SQL = "coalesce(h.last_name, '') || ' ' || coalesce(h.first_name, '') || ' ' || coalesce(h.patronymic, '')"
# Card at the operation time, account at the card version's start, holder at
# the account version's start; ``{src}`` is the operation relation.
_CHAIN_JOINS_SQL = """
LEFT JOIN card_hist c ON rtrim(c.card_num) = rtrim({src}.card_num)
 AND {src}.transaction_date BETWEEN c.effective_from AND c.effective_to
LEFT JOIN account_hist a ON rtrim(a.account) = rtrim(c.account)
 AND c.effective_from BETWEEN a.effective_from AND a.effective_to
LEFT JOIN holder_hist h ON h.client_id = a.client
 AND a.effective_from BETWEEN h.effective_from AND h.effective_to
"""
# Every hop at the operation time over undeleted versions.
_LIVE_JOINS_SQL = """
LEFT JOIN (SELECT * FROM card_hist WHERE deleted_flg = 'N') c ON rtrim(c.card_num) = rtrim({src}.card_num)
 AND {src}.transaction_date BETWEEN c.effective_from AND c.effective_to
LEFT JOIN (SELECT * FROM account_hist WHERE deleted_flg = 'N') a ON rtrim(a.account) = rtrim(c.account)
 AND {src}.transaction_date BETWEEN a.effective_from AND a.effective_to
LEFT JOIN (SELECT * FROM holder_hist WHERE deleted_flg = 'N') h ON h.client_id = a.client
 AND {src}.transaction_date BETWEEN h.effective_from AND h.effective_to
"""
_BLACKLIST_SQL = """bl AS (
  SELECT DISTINCT rtrim(passport) AS passport, date_trunc('day', "date")::TIMESTAMP AS block_date
  FROM blacklist_rows WHERE passport IS NOT NULL AND "date" IS NOT NULL)"""
_ALERT_COLS_SQL = """{src}.transaction_date AS event_dt, h.passport_num AS passport,
       """ + _FIO_SQL + """ AS fio, h.phone, '{label}' AS event_type, """ + _MARK_SQL + """ AS report_dt"""

FRAUD_PASSPORT_SQL = ("WITH " + _BLACKLIST_SQL + """
SELECT """ + _ALERT_COLS_SQL.format(src="t", label=EVENT_TYPES[1]) + """
FROM card_txns t""" + _CHAIN_JOINS_SQL.format(src="t") + """
LEFT JOIN bl ON bl.passport = h.passport_num AND bl.block_date BETWEEN h.effective_from AND h.effective_to
WHERE h.passport_valid_to + INTERVAL 1 DAY < t.transaction_date
   OR bl.block_date + INTERVAL 1 DAY < t.transaction_date
""")

FRAUD_AGREEMENT_SQL = ("""
SELECT """ + _ALERT_COLS_SQL.format(src="t", label=EVENT_TYPES[2]) + """
FROM card_txns t""" + _CHAIN_JOINS_SQL.format(src="t") + """
WHERE a.valid_to + INTERVAL 1 DAY < t.transaction_date
""")

_CITY_ROWS_SQL = """
SELECT t.transaction_id, t.transaction_date, rtrim(t.card_num) AS card, term.terminal_city AS city,
       h.passport_num, h.phone, """ + _FIO_SQL + """ AS fio,
       term.effective_from AS t_from, c.effective_from AS c_from, a.effective_from AS a_from,
       h.effective_from AS h_from
FROM card_txns t
LEFT JOIN {terms} term ON rtrim(term.terminal_id) = rtrim(t.terminal_id)
 AND t.transaction_date BETWEEN term.effective_from AND term.effective_to"""

# Rows of one operation tied on (time, id) are ordered by the versions they
# joined and then by city and identity, as the Spark job orders them.
_CITY_SQL = """
WITH r AS ({rows}),
s AS (
  SELECT r.*, lag(city) OVER w AS prev_city, lag(transaction_date) OVER w AS prev_time,
         row_number() OVER w AS pos
  FROM r
  WINDOW w AS (PARTITION BY card ORDER BY transaction_date, transaction_id, t_from NULLS FIRST,
               city NULLS FIRST, c_from NULLS FIRST, a_from NULLS FIRST, h_from NULLS FIRST,
               passport_num NULLS FIRST, phone NULLS FIRST)),
s2 AS (SELECT *, min(pos) OVER (PARTITION BY card, city) AS first_pos FROM s)
SELECT transaction_date AS event_dt, passport_num AS passport, fio, phone,
       '""" + EVENT_TYPES[3] + """' AS event_type, """ + _MARK_SQL + """ AS report_dt
FROM s2
WHERE city IS NOT NULL AND prev_city IS NOT NULL AND city <> prev_city
  AND prev_time > transaction_date - INTERVAL 1 HOUR {first}
"""

FRAUD_CITY_SQL = _CITY_SQL.format(
    rows=_CITY_ROWS_SQL.format(terms="terminal_hist") + _CHAIN_JOINS_SQL.format(src="t"),
    first="AND pos = first_pos")

_PROBING_SQL = """
WITH s AS (
  SELECT t.*,
    lag(operation_type, 1) OVER w AS ot1, lag(operation_type, 2) OVER w AS ot2,
    lag(operation_type, 3) OVER w AS ot3,
    lag(operation_result, 1) OVER w AS or1, lag(operation_result, 2) OVER w AS or2,
    lag(operation_result, 3) OVER w AS or3,
    lag(amount, 1) OVER w AS am1, lag(amount, 2) OVER w AS am2, lag(amount, 3) OVER w AS am3,
    lag(transaction_date, 3) OVER w AS td3
  FROM card_txns t
  WINDOW w AS (PARTITION BY rtrim(card_num) ORDER BY transaction_date, transaction_id)),
f AS (
  SELECT * FROM s
  WHERE operation_type IN ('WITHDRAW', 'PAYMENT') AND ot1 IN ('WITHDRAW', 'PAYMENT')
    AND ot2 IN ('WITHDRAW', 'PAYMENT') AND ot3 IN ('WITHDRAW', 'PAYMENT')
    AND operation_result = 'SUCCESS' AND or1 = 'REJECT' AND or2 = 'REJECT' AND or3 = 'REJECT'
    AND amount < am1 AND am1 < am2 AND am2 < am3
    AND td3 > transaction_date - INTERVAL 20 MINUTE)
SELECT """ + _ALERT_COLS_SQL.format(src="f", label=EVENT_TYPES[4]) + """
FROM f{joins}
"""

FRAUD_AMOUNT_PROBING_SQL = _PROBING_SQL.format(joins=_CHAIN_JOINS_SQL.format(src="f"))

_ALERTS_UNION_SQL = """
SELECT *, 1 AS rule FROM ({r1}) UNION ALL SELECT *, 2 FROM ({r2})
UNION ALL SELECT *, 3 FROM ({r3}) UNION ALL SELECT *, 4 FROM ({r4})"""

FRAUD_REPORT_SQL = ("""
WITH al AS (""" + _ALERTS_UNION_SQL.format(r1=FRAUD_PASSPORT_SQL, r2=FRAUD_AGREEMENT_SQL,
                                          r3=FRAUD_CITY_SQL, r4=FRAUD_AMOUNT_PROBING_SQL) + """)
SELECT event_dt, passport, fio, phone, event_type, report_dt
FROM (SELECT *, min(rule) OVER (PARTITION BY event_dt) AS first_rule FROM al)
WHERE rule = first_rule
""")

_PASSPORT_CORRECTED_SQL = ("WITH " + _BLACKLIST_SQL + """,
fb AS (SELECT passport, min(block_date) AS first_block FROM bl GROUP BY passport)
SELECT """ + _ALERT_COLS_SQL.format(src="t", label=EVENT_TYPES[1]) + """
FROM card_txns t""" + _LIVE_JOINS_SQL.format(src="t") + """
LEFT JOIN fb ON fb.passport = h.passport_num
WHERE h.passport_valid_to + INTERVAL 1 DAY < t.transaction_date
   OR fb.first_block + INTERVAL 1 DAY < t.transaction_date
""")
_AGREEMENT_CORRECTED_SQL = ("""
SELECT """ + _ALERT_COLS_SQL.format(src="t", label=EVENT_TYPES[2]) + """
FROM card_txns t""" + _LIVE_JOINS_SQL.format(src="t") + """
WHERE a.valid_to + INTERVAL 1 DAY < t.transaction_date
""")
_CITY_CORRECTED_SQL = _CITY_SQL.format(
    rows=_CITY_ROWS_SQL.format(terms="(SELECT * FROM terminal_hist WHERE deleted_flg = 'N')")
    + _LIVE_JOINS_SQL.format(src="t"),
    first="")
_PROBING_CORRECTED_SQL = _PROBING_SQL.format(joins=_LIVE_JOINS_SQL.format(src="f"))

FRAUD_REPORT_CORRECTED_SQL = ("""
SELECT event_dt, passport, fio, phone, event_type, report_dt FROM (""" + _ALERTS_UNION_SQL.format(
    r1=_PASSPORT_CORRECTED_SQL, r2=_AGREEMENT_CORRECTED_SQL, r3=_CITY_CORRECTED_SQL,
    r4=_PROBING_CORRECTED_SQL) + """)
""")
