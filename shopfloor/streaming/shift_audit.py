"""Shift audit log kept as operates rows arrive: one log folder per
micro-batch, ids continuing from the last issued across restarts.

Each batch folder also records the last id it issued, so a batch reads one
row of its predecessor rather than the whole log so far.  A replayed batch
(after a crash before its commit) rewrites only its own folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.shifts import started_log
from shopfloor.streaming.common import BatchLog, run_available, stream_table

LOG_SCHEMA = "log_id long, person_id long, cash_register_id long, action string, log_time timestamp_ntz"
# The last log id issued up to and including a batch, read by the next one.
_LAST = "last_log_id long"


def stream_shift_audit(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    log = BatchLog(spark, f"{out}/log")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        prev = log.previous(batch_id)
        last = 0
        if prev is not None:
            last = spark.read.schema(_LAST).parquet(f"{log.folder(prev)}/last_id").first()[0]
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        here = log.folder(batch_id)
        started_log(batch, last, now).write.mode("overwrite").parquet(f"{here}/rows")
        top = spark.read.schema(LOG_SCHEMA).parquet(f"{here}/rows").agg(F.max("log_id")).first()[0]
        spark.createDataFrame([(max(last, top or 0),)], _LAST).coalesce(1).write.mode("overwrite").parquet(f"{here}/last_id")
        log.commit(batch_id)

    shifts = stream_table(spark, source, "operates", max_files_per_trigger).dropDuplicates()
    run_available(shifts.writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")
    return log.read_all("rows", LOG_SCHEMA)
