"""Payment reconciliation over two live streams.

A transaction has a handful of rows, and there are as many transactions as
payments, so the rows that wait for a partner are kept as a table and not
as one piece of state per transaction.  Every micro-batch joins its new
rows with that table and writes matches and waiting rows together, in a
folder named by its epoch; a repeated micro-batch replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.orders import PAYMENT, RECEIPT, RECONCILIATION, paired_sides, transaction_sides
from eventlens.streaming.epochs import EpochState, folder_names, path_exists

PAIRS = f"tx_id string, pay struct<{PAYMENT}>, receipt struct<{RECEIPT}>"


def _waiting(state: EpochState, epoch: int) -> DataFrame:
    """Rows that had no partner after the micro-batch before ``epoch``."""
    epochs = [int(name.removeprefix("epoch=")) for name in folder_names(state.spark, state.path("pairs"))
              if name.startswith("epoch=")]
    last = max((e for e in epochs if e < epoch), default=None)
    folder = f"{state.path('pairs', last)}/matched=false"
    if last is None or not path_exists(state.spark, folder):
        return state.spark.createDataFrame([], PAIRS)
    return state.spark.read.schema(PAIRS).parquet(folder)


def run_reconcile_payments(order_events: DataFrame, receipts: DataFrame, work_dir: str) -> None:
    """Pair what has arrived since the last run, each match written once, when its second row arrives.

    Unmatched rows wait without a time bound, as in the batch job; a payment
    and a receipt are used at most once each.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        state = EpochState(batch.sparkSession, work_dir)
        waiting = _waiting(state, epoch).withColumn("seq", F.coalesce("pay.pay_seq", "receipt.receipt_seq"))
        pairs = paired_sides(batch.unionByName(waiting))
        matched = F.col("pay").isNotNull() & F.col("receipt").isNotNull()
        state.write(pairs.withColumn("matched", matched), "pairs", epoch, partition_by="matched")

    query = transaction_sides(order_events, receipts).writeStream.foreachBatch(handle)
    query.option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def matched_payments(spark: SparkSession, work_dir: str) -> DataFrame:
    """All matches so far."""
    path = EpochState(spark, work_dir).path("pairs")
    schema = f"{PAIRS}, epoch bigint, matched boolean"
    pairs = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return pairs.where("matched").select("tx_id", "pay.*", "receipt.*").select(*RECONCILIATION["matched"])
