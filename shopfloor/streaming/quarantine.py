"""Invoices validated as they arrive and routed to admitted or quarantined
outputs with the names of the rules they break.  Each row is checked alone
(keys are not compared across rows), against the static person and register
tables for its references."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.exprs import fails, is_missing
from shopfloor.operators.integrity import invoice_checks
from shopfloor.session import checkpointed
from shopfloor.sources.schemas import DEFAULT_WIDTH, ENUMS, NARROW_WIDTHS, REQUIRED, SCHEMAS
from shopfloor.sources.tables import Tables
from shopfloor.streaming.common import BatchLog, run_available, stream_table

RESULT_SCHEMA = "id long, admitted boolean, failed_rules array<string>"


def invoice_rule_failures(invoices: DataFrame, person_ids: DataFrame, register_ids: DataFrame) -> DataFrame:
    """Each invoice row with ``failed_rules``: the sorted distinct names of
    the row-level rules it breaks."""
    people = person_ids.select(F.col("id").alias("_pid"), F.lit(True).alias("_person_ok")).distinct()
    regs = register_ids.select(F.col("id").alias("_rid"), F.lit(True).alias("_reg_ok")).distinct()
    joined = invoices.join(people, invoices["person_id"] == people["_pid"], "left").join(
        regs, invoices["cash_register_id"] == regs["_rid"], "left"
    )
    rules: list[Column] = []
    for table, col in REQUIRED:
        if table == "invoice":
            rules.append(F.when(is_missing(F.col(col)), F.lit(f"not_null:{col}")))
    for table, col, allowed in ENUMS:
        if table == "invoice":
            rules.append(F.when(~is_missing(F.col(col)) & ~F.col(col).isin(*allowed), F.lit(f"enum:{col}")))
    for name, check in invoice_checks().items():
        rules.append(F.when(fails(check), F.lit(name)))
    rules.append(F.when(F.col("person_id").isNotNull() & F.col("_person_ok").isNull(), F.lit("foreign_key:person_id")))
    rules.append(F.when(F.col("cash_register_id").isNotNull() & F.col("_reg_ok").isNull(), F.lit("foreign_key:cash_register_id")))
    for field in SCHEMAS["invoice"].fields:
        if isinstance(field.dataType, T.StringType):
            width = NARROW_WIDTHS.get(("invoice", field.name), DEFAULT_WIDTH)
            rules.append(F.when(F.char_length(F.col(field.name)) > width, F.lit(f"width:{field.name}")))
    failed = F.array_sort(F.array_distinct(F.array_compact(F.array(*rules))))
    return joined.select(*[F.col(c) for c in invoices.columns], failed.alias("failed_rules"))


def stream_quarantine_invoices(spark: SparkSession, tables: Tables, source: str, out: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    log = BatchLog(spark, f"{out}/batches")
    people = tables["person"].select("id")
    regs = tables["cash_register"].select("id")

    def route(batch: DataFrame, batch_id: int) -> None:
        folder = log.folder(batch_id)
        checked = invoice_rule_failures(batch, people, regs).withColumn("admitted", F.size("failed_rules") == 0)
        checked = checked.transform(checkpointed)
        checked.filter("admitted").drop("admitted", "failed_rules").write.mode("overwrite").parquet(f"{folder}/admitted")
        checked.filter(~F.col("admitted")).drop("admitted").write.mode("overwrite").parquet(f"{folder}/quarantined")
        checked.select("id", "admitted", "failed_rules").write.mode("overwrite").parquet(f"{folder}/results")
        log.commit(batch_id)

    invoices = stream_table(spark, source, "invoice", max_files_per_trigger)
    run_available(invoices.writeStream.foreachBatch(route), f"{out}/_checkpoint")
    return log.read_all("results", RESULT_SCHEMA)
