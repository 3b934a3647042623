"""Stock adjustments applied continuously.

Each request is judged alone and accepted subtractions commute, so the
result after all input has arrived does not depend on batch boundaries.  A
re-sent seq is dropped by streaming de-duplication; each micro-batch
subtracts its accepted requests from the inventories the last completed
batch wrote and writes both new inventories under its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators.adjustments import OUTCOME_SCHEMA, apply_stock_adjustments
from shopfloor.sources.tables import Tables
from shopfloor.streaming.common import BatchLog, run_available, stream_table

_STORE = "store_id long, product_id long, quantity long"
_STOCK = "stock_id long, product_id long, quantity long"


def stream_stock_adjustments(spark: SparkSession, tables: Tables, source: str, out: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    log = BatchLog(spark, f"{out}/batches")

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = log.previous(batch_id)
        state = tables
        if prev is not None:
            folder = log.folder(prev)
            state = tables.with_tables(
                store_contains=spark.read.schema(_STORE).parquet(f"{folder}/store_contains"),
                stock_contains=spark.read.schema(_STOCK).parquet(f"{folder}/stock_contains"),
            )
        apply_stock_adjustments(state, log.folder(batch_id), requests=batch)
        log.commit(batch_id)

    requests = stream_table(spark, source, "stock_adjustment", max_files_per_trigger).dropDuplicates(["seq"])
    run_available(requests.writeStream.foreachBatch(process), f"{out}/_checkpoint")
    return log.read_all("outcomes", OUTCOME_SCHEMA)


def final_inventories(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    log = BatchLog(spark, f"{out}/batches")
    last = log.folder(log.committed()[-1])
    return (
        spark.read.schema(_STORE).parquet(f"{last}/store_contains"),
        spark.read.schema(_STOCK).parquet(f"{last}/stock_contains"),
    )
