"""Structured Streaming forms of the sale, adjustment, audit, revenue and
validation jobs.

Every job reads its input table as a file stream, keeps a checkpoint, and
can be stopped and restarted without losing or repeating input.  Re-sent
input is dropped with streaming de-duplication (Spark-managed state, no
watermark: late rows still count).  Keyed balances live in
``applyInPandasWithState`` state; jobs that rewrite whole tables per
micro-batch do it in ``foreachBatch`` under a folder per batch id, recorded
in a commit log once complete, so a replayed batch rewrites only its own
folder.
"""
