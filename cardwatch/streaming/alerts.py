"""Fraud alerts on a stream of card operations.

Rules 1 and 2 need nothing but the operation and the (static) dimensions,
so each micro-batch is joined to them directly.  Rules 3 and 4 look back
along a card's operations; their per-card state is kept in small tables
versioned by batch id:

* ``seq_tail``      the card's last three operations (rule 4),
* ``seq_last_city`` the card's last operation with its city (rule 3),
* ``seq_seen``      the (card, city) pairs seen so far (first visits, rule 3).

Each batch prepends its cards' state rows to its own rows and runs the same
skew-safe sequence operators as the batch report, then writes the new state
as the batch's version.  State never expires; it holds three operations
and one row per card plus one row per card and city.  A row older than its
card's state is routed to ``stream_out_of_order`` instead of alerting.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import strip_key
from cardwatch.operators.sequences import crowded_keys
from cardwatch.plans.fraud import (ARRIVAL, FRAUD_AGREEMENT_SQL, FRAUD_AMOUNT_PROBING_SQL, FRAUD_CITY_SQL,
                                   FRAUD_PASSPORT_SQL, TERMINAL_ROW_ORDER, TXN_COLS, ReportInputs, alert_rows,
                                   arrived_report_rows, city_hits, new_report_rows, probing_hits, validity_alerts,
                                   with_first_identity, with_terminal_city)
from cardwatch.plans.identity import attach_identity
from cardwatch.sources.store import WarehouseStore
from cardwatch.streaming.source import TXN_SCHEMA, delivery_stream, run_available

_EPOCH = "_epoch"
TAIL_ORDER = ["transaction_date", "transaction_id", _EPOCH]
CITY_STATE_ORDER = ["transaction_date", "transaction_id", _EPOCH, *TERMINAL_ROW_ORDER[2:]]
CITY_STATE_COLS = ["card_num", *TERMINAL_ROW_ORDER]


def _last_rows(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The last ``n`` rows per card along ``order``.

    Spark applies such a limit before it shuffles as well, so no card lands whole in one task.
    """
    latest = Window.partitionBy(strip_key("card_num")).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= n).drop("_r")


def _empty(store: WarehouseStore, ddl: str) -> DataFrame:
    return store.spark.createDataFrame([], ddl)


def newest_before(batch: DataFrame, tail: DataFrame) -> DataFrame:
    """(``_k``, ``_arrived``, ``_last``): each card's newest operation before each of its arrivals in ``batch``.

    One row per card and arrival enters the window, however many operations a card has.
    """
    card, at = strip_key("card_num").alias("_k"), F.struct("transaction_date", "transaction_id").alias("_at")
    rows = (tail.select(card, F.lit(None).cast("timestamp_ntz").alias("_arrived"), at)
            .unionByName(batch.select(card, F.col(ARRIVAL).alias("_arrived"), at)))
    earlier = Window.partitionBy("_k").orderBy(F.asc_nulls_first("_arrived")).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.groupBy("_k", "_arrived").agg(F.max("_at").alias("_at"))
            .select("_k", "_arrived", F.max("_at").over(earlier).alias("_last")).where("_arrived is not null"))


def sequence_alerts_batch(store: WarehouseStore, batch: DataFrame, batch_id: int, inp: ReportInputs):
    """Rule 3 and rule 4 alerts of one batch, given the state left by earlier batches.

    If ``batch`` says when its operations arrived, an operation is late when an earlier arrival
    brought a newer one of its card, even within the batch; else when an earlier batch did.
    """
    spark = store.spark
    card = strip_key("card_num")
    tail = store.read_before("seq_tail", batch_id)
    if tail is None:
        tail = _empty(store, TXN_SCHEMA).select(*TXN_COLS)
    last_city = store.read_before("seq_last_city", batch_id)
    seen = store.read_before("seq_seen", batch_id)
    if seen is None:
        seen = spark.createDataFrame([], "s_card string, s_city string")

    arrival = [c for c in (ARRIVAL,) if c in batch.columns]
    if arrival:
        b = batch.select(*TXN_COLS, *arrival).join(
            newest_before(batch, tail), (card == F.col("_k")) & (F.col(ARRIVAL) == F.col("_arrived")), "left").drop("_arrived")
    else:
        newest = tail.groupBy(card.alias("_k")).agg(F.max(F.struct("transaction_date", "transaction_id")).alias("_last"))
        b = batch.select(*TXN_COLS).join(newest, card == F.col("_k"), "left")
    in_order = F.col("_last").isNull() | (F.struct("transaction_date", "transaction_id") >= F.col("_last"))
    arrivals = b.withColumn("_late", ~in_order).drop("_k", "_last").persist()
    late, fresh = arrivals.where("_late").drop("_late"), arrivals.where("NOT _late").drop("_late")

    # Rule 4 over the card's carried last three operations plus the batch.
    crowded = crowded_keys(fresh, card)
    rows4 = tail.withColumn(_EPOCH, F.lit(0)).unionByName(fresh.withColumn(_EPOCH, F.lit(1)), allowMissingColumns=True)
    hits = (probing_hits(rows4, [*TAIL_ORDER, *arrival], crowded=crowded).where(F.col(_EPOCH) == 1)
            .select("transaction_date", "card_num", *arrival))
    alerts4 = alert_rows(attach_identity(hits, inp.chain()), 4, inp.report_dt)

    # Rule 3 over the card's carried last row plus the batch's rows with city; only hits need an identity.
    visits = with_terminal_city(fresh, inp.terminals).select(*CITY_STATE_COLS, *arrival).withColumn(_EPOCH, F.lit(1))
    rows3 = visits
    if last_city is not None:
        rows3 = last_city.select(*CITY_STATE_COLS).withColumn(_EPOCH, F.lit(0)).unionByName(visits, allowMissingColumns=True)
    hits3 = (city_hits(rows3, True, [*CITY_STATE_ORDER, *arrival], crowded=crowded).where(F.col(_EPOCH) == 1)
             .join(seen, (card == F.col("s_card")) & (F.col("t_terminal_city") == F.col("s_city")), "left_anti"))
    alerts3 = alert_rows(with_first_identity(hits3, lambda df: attach_identity(df, inp.chain())), 3, inp.report_dt)

    # A card's last row with its city is among its last operations, so few rows are ordered again.
    new_tail = _last_rows(rows4.select(*TXN_COLS, _EPOCH), TAIL_ORDER, 3).persist()
    newest = with_terminal_city(new_tail.where(F.col(_EPOCH) == 1), inp.terminals).select(*CITY_STATE_COLS, _EPOCH)
    if last_city is not None:
        newest = newest.unionByName(last_city.select(*CITY_STATE_COLS).withColumn(_EPOCH, F.lit(0)))
    new_last_city = _last_rows(newest, CITY_STATE_ORDER, 1).select(*CITY_STATE_COLS)
    new_seen = (visits.where(F.col("t_terminal_city").isNotNull())
                .select(card.alias("s_card"), F.col("t_terminal_city").alias("s_city"))
                .unionByName(seen).distinct())
    return alerts3, alerts4, late, (new_tail, new_last_city, new_seen), arrivals


def _write_state(store: WarehouseStore, batch_id: int, state) -> None:
    new_tail, new_last_city, new_seen = state
    store.replace_tagged("seq_tail", new_tail.select(*TXN_COLS), batch_id)
    store.replace_tagged("seq_last_city", new_last_city, batch_id)
    new_tail.unpersist()
    store.replace_tagged("seq_seen", new_seen, batch_id)


def _write_batch(store: WarehouseStore, *writes: Callable[[], object]) -> None:
    """Run writes that don't need each other side by side, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(len(writes)) as pool:
        for write in [pool.submit(inheritable_thread_target(store.spark)(w)) for w in writes]:
            write.result()


def _with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def stream_validity(store: WarehouseStore, folder: str, landing: str, checkpoint: str) -> None:
    """Rules 1 and 2 on arriving operations, appended per batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        inp = ReportInputs(store.spark, folder, txns=batch.select(*TXN_COLS))
        alerts = validity_alerts(inp.identity(), inp.report_dt).drop("rule")
        store.write_batches("stream_validity_alerts", _with_batch(alerts, batch_id), "batch_id")

    run_available(delivery_stream(store.spark, landing, TXN_SCHEMA), handle, checkpoint)


def stream_sequences(store: WarehouseStore, folder: str, landing: str, checkpoint: str) -> None:
    """Rules 3 and 4 on arriving operations, with per-card state across batches."""
    fixed = ReportInputs(store.spark, folder).keep_chain(store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        inp = fixed.over(batch.select(*TXN_COLS))
        alerts3, alerts4, late, state, arrivals = sequence_alerts_batch(store, batch, batch_id, inp)
        _write_batch(
            store,
            lambda: store.write_batches("stream_sequence_alerts", _with_batch(alerts3.unionByName(alerts4), batch_id), "batch_id"),
            lambda: store.write_batches("stream_out_of_order", _with_batch(late, batch_id), "batch_id"),
            lambda: _write_state(store, batch_id, state))
        arrivals.unpersist()

    run_available(delivery_stream(store.spark, landing, TXN_SCHEMA), handle, checkpoint)


def stream_report(store: WarehouseStore, folder: str, landing: str, checkpoint: str) -> None:
    """The fraud report kept up to date from arriving operations; alerts are never retracted."""
    fixed = ReportInputs(store.spark, folder).keep_chain(store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        inp = fixed.over(batch.select(*TXN_COLS))
        alerts3, alerts4, late, state, arrivals = sequence_alerts_batch(store, batch, batch_id, inp)
        alerts = (validity_alerts(inp.overdue(), inp.report_dt)
                  .unionByName(alerts3.withColumn("rule", F.lit(3)))
                  .unionByName(alerts4.withColumn("rule", F.lit(4))))
        earlier = store.read_files("stream_fraud_report")
        if earlier is not None:
            earlier = earlier.where(F.col("batch_id") < batch_id)

        def report() -> None:
            added = new_report_rows(store.replace_tagged("stream_report_candidates", alerts, batch_id), earlier, by_rule=True)
            store.write_batches("stream_fraud_report", _with_batch(added, batch_id), "batch_id")

        _write_batch(store, report, lambda: store.write_batches("stream_out_of_order", _with_batch(late, batch_id), "batch_id"),
                     lambda: _write_state(store, batch_id, state))
        arrivals.unpersist()

    run_available(delivery_stream(store.spark, landing, TXN_SCHEMA), handle, checkpoint)


def stream_report_by_arrival(store: WarehouseStore, folder: str, landing: str, checkpoint: str) -> None:
    """The fraud report from operations that arrive out of time order, by the day they were staged.

    Late operations go to ``stream_late_operations`` and count for rules 1 and 2 only.  An alert
    stands or falls with what had arrived by then, so where batches begin makes no difference, as
    long as the operations of one staging day come together and the days in order.
    """
    fixed = ReportInputs(store.spark, folder).keep_chain(store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select(*TXN_COLS, F.col("stage_dt").alias(ARRIVAL))
        inp = fixed.over(arrived)
        alerts3, alerts4, late, state, arrivals = sequence_alerts_batch(store, arrived, batch_id, inp)
        alerts = alerts3.withColumn("rule", F.lit(3)).unionByName(alerts4.withColumn("rule", F.lit(4)))
        alerts = alerts.unionByName(validity_alerts(inp.overdue(), inp.report_dt))
        earlier = store.read_files("stream_arrival_report")
        if earlier is not None:
            earlier = earlier.where(F.col("batch_id") < batch_id)

        def report() -> None:
            added = arrived_report_rows(store.replace_tagged("stream_arrival_candidates", alerts, batch_id), earlier)
            store.write_batches("stream_arrival_report", _with_batch(added, batch_id), "batch_id")

        _write_batch(store, report, lambda: store.write_batches("stream_late_operations", _with_batch(late, batch_id), "batch_id"),
                     lambda: _write_state(store, batch_id, state))
        arrivals.unpersist()

    run_available(delivery_stream(store.spark, landing, TXN_SCHEMA), handle, checkpoint)


# ------------------------------- the result stated in SQL (DuckDB dialect)

def _with_arrival(sql: str, source: str) -> str:
    """A rule's SQL that also returns when the operation arrived; of equal operations the first counts."""
    return (sql.replace("AS report_dt", f"AS report_dt, {source}stage_dt")
            .replace("t.transaction_date, rtrim", "t.transaction_date, t.stage_dt, rtrim")
            .replace("phone NULLS FIRST)", "phone NULLS FIRST, stage_dt)")
            .replace("ORDER BY transaction_date, transaction_id)", "ORDER BY transaction_date, transaction_id, stage_dt)"))


REPORT_BY_ARRIVAL_SQL = ("""
WITH stages AS (
  SELECT rtrim(card_num) AS card, stage_dt, max({'d': transaction_date, 'i': transaction_id}) AS newest
  FROM card_txns GROUP BY ALL),
known AS (
  SELECT card, stage_dt, max(newest) OVER (PARTITION BY card ORDER BY stage_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last
  FROM stages),
marked AS (
  SELECT t.*, coalesce(k.last > {'d': t.transaction_date, 'i': t.transaction_id}, false) AS late
  FROM card_txns t JOIN known k ON k.card = rtrim(t.card_num) AND k.stage_dt = t.stage_dt),
on_time AS (SELECT * FROM marked WHERE NOT late),
alerts AS (
  SELECT *, 1 AS rule FROM (""" + _with_arrival(FRAUD_PASSPORT_SQL, "t.") + """)
  UNION ALL SELECT *, 2 FROM (""" + _with_arrival(FRAUD_AGREEMENT_SQL, "t.") + """)
  UNION ALL SELECT *, 3 FROM (""" + _with_arrival(FRAUD_CITY_SQL, "").replace("card_txns", "on_time") + """)
  UNION ALL SELECT *, 4 FROM (""" + _with_arrival(FRAUD_AMOUNT_PROBING_SQL, "f.").replace("card_txns", "on_time") + """))
SELECT 'report' AS route, NULL::BIGINT AS transaction_id, event_dt, passport, fio, phone, event_type, report_dt
FROM alerts a
WHERE NOT EXISTS (SELECT 1 FROM alerts b WHERE b.event_dt = a.event_dt AND b.rule < a.rule AND b.stage_dt <= a.stage_dt)
UNION ALL
SELECT 'late', transaction_id, transaction_date, NULL, NULL, NULL, NULL, NULL FROM marked WHERE late
""")
