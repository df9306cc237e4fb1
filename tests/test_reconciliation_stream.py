"""Payment reconciliation as a stream over arriving files (all rows are made up for the test)."""

from __future__ import annotations

from eventlens.sources.schemas import ORDER_EVENTS, RECEIPTS
from eventlens.streaming.reconciliation import matched_payments, run_reconcile_payments


def test_matches_are_written_once_across_runs(spark, tmp_path):
    def arrive(name, events, receipts):
        spark.createDataFrame(events, ORDER_EVENTS).coalesce(1).write.parquet(f"{tmp_path}/events/{name}")
        spark.createDataFrame(receipts, RECEIPTS).coalesce(1).write.parquet(f"{tmp_path}/receipts/{name}")
        streams = (spark.readStream.schema(s).parquet(f"{tmp_path}/{d}/*") for d, s in (("events", ORDER_EVENTS), ("receipts", RECEIPTS)))
        run_reconcile_payments(*streams, f"{tmp_path}/job")
        return sorted((r.tx_id, r.pay_seq, r.receipt_seq) for r in matched_payments(spark, f"{tmp_path}/job").collect())

    pay = lambda seq, tx: (seq, seq * 10, "pay", tx, 100 + seq)
    receipt = lambda seq, tx: (seq, tx, "card", 200 + seq)
    assert arrive("a", [pay(1, "t"), pay(2, "t"), pay(3, "u"), pay(4, "")], [receipt(1, "v"), receipt(2, "")]) == []
    assert arrive("b", [pay(5, "v")], [receipt(3, "t")]) == [("t", 1, 3), ("v", 5, 1)]
    assert arrive("c", [pay(6, "t")], [receipt(4, "t"), receipt(5, "t"), receipt(6, "t")]) == [("t", 1, 3), ("t", 2, 4), ("t", 6, 5), ("v", 5, 1)]
