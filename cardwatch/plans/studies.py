"""Studies over the warehouse: turnover by client, and the report's rules under other limits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import strip_key
from cardwatch.operators.history import rows_not_in
from cardwatch.operators.temporal import as_of_join, open_versions, prefixed
from cardwatch.plans.fraud import (FRAUD_AGREEMENT_SQL, FRAUD_AMOUNT_PROBING_SQL, FRAUD_CITY_SQL, FRAUD_PASSPORT_SQL,
                                   TXN_COLS, ReportInputs, city_hits_narrow, probing_hits)
from cardwatch.plans.identity import attach_identity
from cardwatch.session import new_run_dir
from cardwatch.sources.store import WarehouseStore
from cardwatch.specs import EVENT_TYPES
from cardwatch.tables import read_table

DAY_MINUTES = 24 * 60
# Minutes that each rule is tried with: days of grace for rules 1 and 2, time between operations for 3 and 4.
RULE_LIMITS = {1: (0, DAY_MINUTES, 3 * DAY_MINUTES, 7 * DAY_MINUTES), 2: (0, DAY_MINUTES, 3 * DAY_MINUTES, 7 * DAY_MINUTES),
               3: (15, 30, 60, 120), 4: (5, 10, 20, 40)}


# ---------------------------------------------------------------- turnover

def client_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Successful operations and amounts per client, month and operation type, by who held the card and account then.

    Card and account versions are joined first, over the time that both are valid, so the
    operations are joined once.  One aggregation per operation then drops its copies and
    gathers its distinct clients; an operation without a client counts under NULL.  It runs
    after the shuffle alone: few rows share an operation, so gathering them earlier would
    hold each task's whole input.
    """
    done = read_table(spark, folder, "card_txns", TXN_COLS).where("operation_result = 'SUCCESS'")
    live = {name: read_table(spark, folder, name).where("deleted_flg = 'N'") for name in ("card_hist", "account_hist")}
    cards = prefixed(live["card_hist"], "card_num", "c", ["account", "effective_from", "effective_to"])
    accounts = prefixed(live["account_hist"], "account", "a", ["client", "effective_from", "effective_to"])
    both = (F.col("c_effective_from") <= F.col("a_effective_to")) & (F.col("a_effective_from") <= F.col("c_effective_to"))
    holders = (cards.join(accounts, (strip_key("c_account") == F.col("a_k")) & both & F.col("a_client").isNotNull())
               .select("c_k", strip_key("a_client").alias("client"),
                       F.greatest("c_effective_from", "a_effective_from").alias("held_from"),
                       F.least("c_effective_to", "a_effective_to").alias("held_to")))
    held = as_of_join(done, holders, strip_key("card_num"), "c_k", F.col("transaction_date"), "held_from", "held_to")
    rows = held.select("transaction_id", "transaction_date", "operation_type", "amount", "client")
    once = rows.repartition("transaction_id").groupBy("transaction_id").agg(
        F.first(F.struct("transaction_date", "operation_type", "amount")).alias("o"),
        F.collect_set("client").alias("clients"))
    return (once.select(F.explode_outer("clients").alias("client_id"),
                        F.trunc("o.transaction_date", "month").alias("month"), "o.operation_type", "o.amount")
            .groupBy("client_id", "month", "operation_type")
            .agg(F.count("*").alias("operations"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount")))


CLIENT_TURNOVER_SQL = """
WITH done AS (SELECT DISTINCT transaction_id, transaction_date, amount, rtrim(card_num) AS card, operation_type
              FROM card_txns WHERE operation_result = 'SUCCESS'),
owned AS (
  SELECT DISTINCT d.transaction_id, rtrim(a.client) AS client_id
  FROM done d
  JOIN card_hist c ON rtrim(c.card_num) = d.card AND c.deleted_flg = 'N'
   AND d.transaction_date BETWEEN c.effective_from AND c.effective_to
  JOIN account_hist a ON rtrim(a.account) = rtrim(c.account) AND a.deleted_flg = 'N'
   AND d.transaction_date BETWEEN a.effective_from AND a.effective_to
  WHERE a.client IS NOT NULL)
SELECT o.client_id, date_trunc('month', d.transaction_date)::DATE AS month, d.operation_type, count(*) AS operations,
       coalesce(sum(d.amount), 0)::DECIMAL(28,2) AS amount
FROM done d LEFT JOIN owned o ON o.transaction_id = d.transaction_id
GROUP BY ALL
"""


# ---------------------------------------------------------- idle terminals

def idle_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Current terminals without operations, read in two ways.

    ``certain`` lists terminals that no operation can belong to: as SQL's NOT IN has it, none as
    long as any operation lacks its terminal.  ``known`` passes such operations over.
    """
    current = open_versions(read_table(spark, folder, "terminal_hist")).select(strip_key("terminal_id").alias("terminal_id"))
    used = read_table(spark, folder, "card_txns", ["terminal_id"]).select(strip_key("terminal_id").alias("used")).distinct()
    certain = rows_not_in(current, F.col("terminal_id"), used, "used")
    known = rows_not_in(current, F.col("terminal_id"), used.where("used is not null"), "used")
    return certain.withColumn("reading", F.lit("certain")).unionByName(known.withColumn("reading", F.lit("known")))


IDLE_TERMINALS_SQL = """
WITH now AS (SELECT rtrim(terminal_id) AS terminal_id FROM terminal_hist
             WHERE effective_to = TIMESTAMP '2999-12-31 23:59:59' AND deleted_flg = 'N')
SELECT terminal_id, 'certain' AS reading FROM now WHERE terminal_id NOT IN (SELECT rtrim(terminal_id) FROM card_txns)
UNION ALL
SELECT terminal_id, 'known' FROM now
WHERE terminal_id NOT IN (SELECT rtrim(terminal_id) FROM card_txns WHERE terminal_id IS NOT NULL)
"""


# ------------------------------------------------------------- rule limits

def minutes_between(earlier: Column | str, later: Column | str) -> Column:
    """Minutes from one time to another, with fractions."""
    a, b = (F.unix_micros(F.to_timestamp(F.col(c) if isinstance(c, str) else c)) for c in (earlier, later))
    return (b - a) / 60_000_000


def rule_gaps(inp: ReportInputs, widest: Mapping[int, int]) -> DataFrame:
    """(rule, passport, minutes) of every alert under the ``widest`` limits.

    ``minutes`` is how long the passport or agreement had been over, or how long the sequence of
    operations took.  So one run of each rule answers for all limits.
    """
    at = F.col("transaction_date")
    gap = lambda rule, minutes: F.struct(F.lit(rule).alias("rule"), minutes.alias("minutes"))
    # One pass over operations and their identity serves both rules; a passport without block days has one gap too.
    days = F.when(F.size("h_blocks") > 0, F.col("h_blocks")).otherwise(F.array(F.lit(None).cast("timestamp_ntz")))
    passports = F.transform(days, lambda day: gap(1, F.greatest(minutes_between("h_passport_valid_to", at), minutes_between(day, at))))
    gaps = F.concat(passports, F.array(gap(2, minutes_between("a_valid_to", at))))
    overdue = (inp.identity().select(F.col("h_passport_num").alias("passport"), F.explode(F.filter(gaps, lambda g: g["minutes"] > 0)).alias("gap"))
               .select("gap.rule", "passport", "gap.minutes"))
    cities = city_hits_narrow(inp.txns, inp.terminals, inp.chain(), within_seconds=60 * widest[3])
    amounts = attach_identity(probing_hits(inp.txns, within_seconds=60 * widest[4])
                              .select("transaction_date", "card_num", "time_3"), inp.chain())
    out = cities.select(F.lit(3).alias("rule"), F.col("h_passport_num").alias("passport"),
                        minutes_between("time_1", at).alias("minutes"))
    out = out.unionByName(amounts.select(F.lit(4).alias("rule"), F.col("h_passport_num").alias("passport"),
                                         minutes_between("time_3", at).alias("minutes")))
    return out.unionByName(overdue)


def alerts_by_limit(inp: ReportInputs, limits: Mapping[int, Sequence[int]]) -> DataFrame:
    """Alerts and distinct passports of each rule under each of its ``limits`` in minutes; 0 where there are none."""
    tried = inp.txns.sparkSession.createDataFrame(
        [(rule, EVENT_TYPES[rule], m) for rule, minutes in limits.items() for m in minutes],
        "rule int, event_type string, limit_minutes int")
    gaps = rule_gaps(inp, {rule: max(minutes) for rule, minutes in limits.items()})
    # The join's few limits are written out, so every alert meets them where it lies.
    allowed = F.map_from_arrays(F.array(*map(F.lit, limits)), F.array(*[F.array(*map(F.lit, m)) for m in limits.values()]))
    met = gaps.withColumn("limit_minutes", F.explode(F.element_at(allowed, F.col("rule")))).where(
        F.when(F.col("rule") <= 2, F.col("minutes") > F.col("limit_minutes")).otherwise(F.col("minutes") < F.col("limit_minutes")))
    counted = met.groupBy("rule", "limit_minutes").agg(F.count("*").alias("alerts"), F.countDistinct("passport").alias("passports"))
    return (tried.join(counted, ["rule", "limit_minutes"], "left").na.fill(0)
            .select("event_type", "limit_minutes", "alerts", "passports"))


def rule_limits_study(spark: SparkSession, folder: str, limits: Mapping[int, Sequence[int]] = RULE_LIMITS) -> DataFrame:
    """How many alerts each rule would raise under other time limits, no rule hiding another's."""
    store = WarehouseStore(spark, new_run_dir(spark, "rule-limits"))
    return alerts_by_limit(ReportInputs(spark, folder).keep_chain(store), limits)


_RULE_SQL = {1: (FRAUD_PASSPORT_SQL, "INTERVAL 1 DAY"), 2: (FRAUD_AGREEMENT_SQL, "INTERVAL 1 DAY"),
             3: (FRAUD_CITY_SQL, "INTERVAL 1 HOUR"), 4: (FRAUD_AMOUNT_PROBING_SQL, "INTERVAL 20 MINUTE")}
RULE_LIMITS_SQL = " UNION ALL ".join(
    f"SELECT '{EVENT_TYPES[rule]}' AS event_type, {minutes} AS limit_minutes, count(*) AS alerts, "
    f"count(DISTINCT passport) AS passports FROM ({sql.replace(limit, f'INTERVAL {minutes} MINUTE')})"
    for rule, (sql, limit) in _RULE_SQL.items() for minutes in RULE_LIMITS[rule])
