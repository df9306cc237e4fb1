"""Order payment watch and payment/receipt reconciliation.

``order_events`` holds creates and payments (``event_type`` exactly
``'create'`` or ``'pay'``); ``receipts`` holds the payment provider's
receipts.  Both jobs give their main output and side outputs, which
together account for every input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.running import Running, keyed_running
from eventlens.session import scratch_dir
from eventlens.sinks.outputs import write_split
from eventlens.sources import read_table

PAY_WINDOW_S = 900


def order_timeouts_from(events: DataFrame, limit_s: int = PAY_WINDOW_S) -> DataFrame:
    """For every create, whether the order's first later payment came within ``limit_s``.

    Per order, creates and payments are ordered by (event_time, seq).  Read
    backwards, the last payment seen before a create is the first one after
    it.  An order has a handful of events, so one window per order does.
    Several creates may share a payment; payments with no earlier create
    give nothing.
    """
    rows = events.where(F.col("event_type").isin("create", "pay")).select("seq", "order_id", "event_type", "event_time")
    later = Window.partitionBy("order_id").orderBy(F.desc("event_time"), F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    payment = F.when(F.col("event_type") == "pay", F.struct("seq", "event_time"))
    creates = rows.withColumn("next_pay", F.last(payment, ignorenulls=True).over(later)).where(F.col("event_type") == "create")
    paid = F.col("next_pay.event_time") - F.col("event_time") < limit_s
    return creates.select(
        "order_id", F.col("seq").alias("create_seq"), F.col("event_time").alias("create_time"),
        F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
        F.when(paid, F.col("next_pay.seq")).alias("pay_seq"), F.when(paid, F.col("next_pay.event_time")).alias("pay_time"),
    )


def order_timeouts_outputs(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Main output (paid orders) and side output (timed-out creates)."""
    out = order_timeouts_from(events)
    return out.where(F.col("status") == "paid"), out.where(F.col("status") == "timeout")


def write_order_timeouts(events: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write paid orders to ``<root>/output=paid`` and the timed-out creates (side output) to ``<root>/output=timeout``."""
    found = order_timeouts_from(events)
    return write_split(found.withColumn("output", F.col("status")), "output", dict.fromkeys(("paid", "timeout"), found.columns), root)


def order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order creation with its payment status: paid within 15 minutes or timed out."""
    outputs = write_order_timeouts(read_table(spark, data_dir, "order_events"), scratch_dir(spark, "order_timeouts"))
    return outputs["paid"].unionByName(outputs["timeout"])


ORDER_TIMEOUTS_SQL = """
WITH r AS (SELECT order_id, seq, event_type, event_time,
  first_value(CASE WHEN event_type = 'pay' THEN seq END IGNORE NULLS) OVER w AS p_seq,
  first_value(CASE WHEN event_type = 'pay' THEN event_time END IGNORE NULLS) OVER w AS p_time
  FROM order_events WHERE event_type IN ('create', 'pay')
  WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT order_id, seq AS create_seq, event_time AS create_time,
  CASE WHEN p_seq IS NOT NULL AND p_time - event_time < 900 THEN 'paid' ELSE 'timeout' END AS status,
  CASE WHEN p_seq IS NOT NULL AND p_time - event_time < 900 THEN p_seq END AS pay_seq,
  CASE WHEN p_seq IS NOT NULL AND p_time - event_time < 900 THEN p_time END AS pay_time
FROM r WHERE event_type = 'create'
"""


def payments_of(events: DataFrame) -> DataFrame:
    """Payments with a usable transaction id (not null, not empty)."""
    return events.where(
        (F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != "")
    ).select("seq", "order_id", "tx_id", "event_time")


RECONCILIATION = {
    "matched": ["order_id", "tx_id", "pay_seq", "pay_time", "receipt_seq", "receipt_time", "pay_channel"],
    "unmatched_payments": ["order_id", "tx_id", "pay_seq", "pay_time"],
    "unmatched_receipts": ["tx_id", "receipt_seq", "receipt_time", "pay_channel"],
}


PAYMENT = "order_id bigint, pay_seq bigint, pay_time bigint"
RECEIPT = "receipt_seq bigint, receipt_time bigint, pay_channel string"


def has_transaction(rows: DataFrame) -> Column:
    return F.coalesce(rows["tx_id"] != "", F.lit(False))


def receipt_struct() -> Column:
    return F.struct(F.col("seq").alias("receipt_seq"), F.col("event_time").alias("receipt_time"), "pay_channel")


def transaction_sides(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments and receipts with a transaction id as rows of one table, each with ``pay`` or ``receipt`` filled."""
    pay = F.struct("order_id", F.col("seq").alias("pay_seq"), F.col("event_time").alias("pay_time"))
    return payments_of(events).select("tx_id", "seq", pay.alias("pay")).unionByName(
        receipts.where(has_transaction(receipts)).select("tx_id", "seq", receipt_struct().alias("receipt")), allowMissingColumns=True
    )


def paired_sides(sides: DataFrame) -> DataFrame:
    """The k-th payment of a transaction id beside its k-th receipt, in seq order; null where there is none.

    Both sides are shuffled together by transaction id, once; ranks and pairs come from that partitioning.
    """
    rank = F.row_number().over(Window.partitionBy("tx_id", F.col("pay").isNull()).orderBy("seq"))
    return sides.repartition("tx_id").withColumn("k", rank).groupBy("tx_id", "k").agg(
        F.max("pay").alias("pay"), F.max("receipt").alias("receipt")
    ).drop("k")


def reconciled(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Matched pairs and rows without a partner, told apart by ``output``.

    Each row is used once.  Receipts without a transaction id match nothing and are not shuffled.
    """
    unnamed = receipts.where(~has_transaction(receipts)).select("tx_id", receipt_struct().alias("receipt"))
    both = paired_sides(transaction_sides(events, receipts)).unionByName(unnamed, allowMissingColumns=True)
    output = F.when(F.col("receipt").isNull(), "unmatched_payments").when(F.col("pay").isNull(), "unmatched_receipts").otherwise("matched")
    return both.select("tx_id", "pay.*", "receipt.*", output.alias("output"))


def reconcile_payments_outputs(events: DataFrame, receipts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Matched pairs, unmatched payments and unmatched receipts."""
    both = reconciled(events, receipts)
    matched, payments, others = (both.where(F.col("output") == name).select(*columns) for name, columns in RECONCILIATION.items())
    return matched, payments, others


def write_reconciliation(events: DataFrame, receipts: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write matched pairs and both kinds of unmatched rows under ``root``, in one pass."""
    return write_split(reconciled(events, receipts), "output", RECONCILIATION, root)


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments matched with provider receipts by transaction id, each row used once."""
    tables = (read_table(spark, data_dir, name) for name in ("order_events", "receipts"))
    return write_reconciliation(*tables, scratch_dir(spark, "reconcile_payments"))["matched"]


RECONCILE_PAYMENTS_SQL = """
WITH p AS (SELECT order_id, tx_id, seq, event_time, row_number() OVER (PARTITION BY tx_id ORDER BY seq) AS k
           FROM order_events WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''),
r AS (SELECT tx_id, seq, event_time, pay_channel, row_number() OVER (PARTITION BY tx_id ORDER BY seq) AS k FROM receipts)
SELECT p.order_id, p.tx_id, p.seq AS pay_seq, p.event_time AS pay_time, r.seq AS receipt_seq, r.event_time AS receipt_time,
       r.pay_channel
FROM p JOIN r USING (tx_id, k)
"""


def order_settlement_from(events: DataFrame, receipts: DataFrame, limit_s: int = PAY_WINDOW_S, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Where every order stands: paid in time, confirmed by the provider, or stuck before.

    Per order, a payment counts as the answer to the order's first create if
    any create precedes it, so one running count of creates and one
    aggregation find both; an order with very many events is spread over
    its time buckets.  The payment's transaction id then leads to the earliest
    receipt.  Orders without such an id are dealt by order id in that join,
    as they would all meet in one task otherwise.
    """
    rows = events.where(F.col("event_type").isin("create", "pay")).select("seq", "order_id", "event_type", "event_time", "tx_id")
    is_create = F.col("event_type") == "create"
    after = keyed_running(rows, ["order_id"], ["event_time", "seq"], [Running("creates", "count", F.when(is_create, 1))], rows_per_bucket)
    event = F.struct("event_time", "seq", "tx_id")
    orders = after.groupBy("order_id").agg(
        F.min(F.when(is_create, event)).alias("create"),
        F.min(F.when(~is_create & (F.col("creates") > 0), event)).alias("answer"),
        F.min(F.when(~is_create, event)).alias("first_pay"),
    )
    pay = F.when(F.col("create").isNull(), F.col("first_pay")).otherwise(F.col("answer"))
    orders = orders.withColumn("pay", pay).select(
        "order_id", F.col("create.event_time").alias("create_time"), F.col("pay.event_time").alias("pay_time"), F.col("pay.tx_id").alias("tx_id"),
        F.when(F.coalesce(F.col("pay.tx_id"), F.lit("")) == "", F.col("order_id")).alias("unnamed"),
    )
    first_receipts = receipts.where(F.col("tx_id") != "").groupBy(F.col("tx_id").alias("receipt_tx")).agg(F.min("event_time").alias("receipt_time"))
    named = F.coalesce(F.col("unnamed"), F.lit(-1)) == F.col("receipt_side")
    joined = orders.join(
        first_receipts.withColumn("receipt_side", F.lit(-1).cast("long")), (F.col("tx_id") == F.col("receipt_tx")) & named, "left"
    )
    unpaid = F.col("pay_time").isNull() | (F.col("pay_time") - F.col("create_time") >= limit_s)
    return joined.select(
        "order_id", "create_time", "pay_time", "tx_id", "receipt_time",
        F.when(F.col("create_time").isNull(), "no_create").when(unpaid, "timeout")
        .when(F.col("receipt_time").isNull(), "unconfirmed").otherwise("settled").alias("status"),
    )


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order from its creation through payment to the provider's receipt, with its status."""
    return order_settlement_from(read_table(spark, data_dir, "order_events"), read_table(spark, data_dir, "receipts"))


ORDER_SETTLEMENT_SQL = """
WITH e AS (SELECT * FROM order_events WHERE event_type IN ('create', 'pay')),
c AS (SELECT order_id, event_time, seq FROM e WHERE event_type = 'create'
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, seq) = 1),
p AS (SELECT e.order_id, e.event_time, e.tx_id FROM e LEFT JOIN c USING (order_id)
      WHERE event_type = 'pay' AND (c.seq IS NULL OR (e.event_time, e.seq) > (c.event_time, c.seq))
      QUALIFY row_number() OVER (PARTITION BY e.order_id ORDER BY e.event_time, e.seq) = 1),
r AS (SELECT tx_id, min(event_time) AS receipt_time FROM receipts WHERE tx_id <> '' GROUP BY tx_id)
SELECT o.order_id, c.event_time AS create_time, p.event_time AS pay_time, p.tx_id, r.receipt_time,
  CASE WHEN c.order_id IS NULL THEN 'no_create'
       WHEN p.order_id IS NULL OR p.event_time - c.event_time >= 900 THEN 'timeout'
       WHEN r.tx_id IS NULL THEN 'unconfirmed' ELSE 'settled' END AS status
FROM (SELECT DISTINCT order_id FROM e) o LEFT JOIN c USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN r ON r.tx_id = p.tx_id
"""
