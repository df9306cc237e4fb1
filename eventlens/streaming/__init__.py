"""Structured Streaming forms of the analyses.

Two kinds of streaming jobs live here:

* Per-key state (``stateful``): native ``applyInPandasWithState`` with
  checkpointed state, written to a file sink (exactly once).
* Per-event watermarks (``watermarked``): lateness decided row by row
  against the highest event time of all earlier arrivals.  Spark moves
  its own watermark only between micro-batches, so these jobs carry the
  frontier themselves in ``foreachBatch`` and emit each result once, in
  the micro-batch where it becomes final.
"""
