"""Sale baskets processed continuously.

Re-sent seqs are dropped by streaming de-duplication.  Each micro-batch runs
the batch sale procedure on its requests, starting from the state the last
completed batch left: store balances, shift finish times, and a one-row
counters file with the last invoice id and the last log id.  Only the first
batch takes its invoice ids from the invoice table, so ids stay consecutive
even if the stream's own invoices are added to that table between runs.  The
batch writes its outcomes, new invoices, lines and log rows, and the new
balances and shifts, under its own folder and is then recorded as complete, so
a replay after a crash recomputes the same folder from the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.reports import opening_stock
from shopfloor.operators.sales import OUTCOME_SCHEMA, last_id, process_sale_requests
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.tables import Tables
from shopfloor.streaming.common import BatchLog, run_available, stream_table

_OPERATES = "person_id long, cash_register_id long, start_time string, finish_time string"
_STOCK = "store_id long, product_id long, quantity long"
_LOG = "log_id long, person_id long, cash_register_id long, action string, log_time timestamp_ntz"
# Last ids issued up to and including a batch, so the next batch reads one row
# instead of every earlier output.
_COUNTERS = "last_invoice_id long, last_log_id long"


def stream_sale_requests(spark: SparkSession, tables: Tables, source: str, out: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    log = BatchLog(spark, f"{out}/batches")

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = log.previous(batch_id)
        if prev is None:
            opening = opening_stock(tables["store_contains"])
            state = tables
            last_invoice, last_log = last_id(tables["invoice"], "id"), 0
            carried = False
        else:
            folder = log.folder(prev)
            opening = spark.read.schema(_STOCK).parquet(f"{folder}/store_contains").withColumnRenamed("quantity", "opening")
            state = tables.with_tables(operates=spark.read.schema(_OPERATES).parquet(f"{folder}/operates"))
            last_invoice, last_log = spark.read.schema(_COUNTERS).parquet(f"{folder}/counters").first()
            carried = True
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        process_sale_requests(
            state, log.folder(batch_id), requests=batch, now=now,
            first_invoice_id=last_invoice, first_log_id=last_log, opening=opening,
            operates_distinct=carried,
        )
        here = log.folder(batch_id)
        done = spark.read.schema(OUTCOME_SCHEMA).parquet(f"{here}/outcomes").count()
        top = spark.read.schema(_LOG).parquet(f"{here}/operation_log").agg(F.max("log_id")).first()[0]
        spark.createDataFrame([(last_invoice + done, max(last_log, top or 0))], _COUNTERS).coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{here}/counters")
        log.commit(batch_id)

    requests = stream_table(spark, source, "sale_request", max_files_per_trigger).dropDuplicates(["seq"])
    run_available(requests.writeStream.foreachBatch(process), f"{out}/_checkpoint")
    return log.read_all("outcomes", OUTCOME_SCHEMA)


def final_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The tables as they stand after the last completed batch."""
    log = BatchLog(spark, f"{out}/batches")
    done = log.committed()
    last = log.folder(done[-1])
    return {
        "invoice": log.read_all("invoice", _schema("invoice")),
        "invoice_contains": log.read_all("invoice_contains", _schema("invoice_contains")),
        "operation_log": log.read_all("operation_log", _LOG),
        "store_contains": spark.read.schema(_STOCK).parquet(f"{last}/store_contains"),
        "operates": spark.read.schema(_OPERATES).parquet(f"{last}/operates"),
    }


def _schema(name: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
