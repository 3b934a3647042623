"""Store sale revenue kept current as invoice lines arrive.

Lines are joined to the static sale invoices, registers, stores and prices,
de-duplicated (a line already received adds nothing), and summed per store
by a streaming aggregation whose state holds the running totals.  Each
micro-batch publishes the updated store rows under its own batch folder; the
current result is the latest row per store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.exprs import money_product, performance_class
from shopfloor.operators.reports import products, register_stores, sale_invoices
from shopfloor.sources.schemas import TOTAL
from shopfloor.sources.tables import Tables
from shopfloor.streaming.common import run_available, stream_table

RESULT_SCHEMA = "store_id long, location string, total_sales decimal(38,2), performance_category string"


def revenue_stream(t: Tables, lines: DataFrame) -> DataFrame:
    sales = sale_invoices(t, "cash_register_id").withColumnRenamed("id", "invoice_id").join(register_stores(t), "cash_register_id")
    prices = products(t, "price").withColumnRenamed("id", "product_id")
    sale_lines = lines.join(sales, "invoice_id").join(prices, "product_id")
    return (
        sale_lines.dropDuplicates(["invoice_id", "product_id", "quantity"])
        .groupBy("store_id", "location")
        .agg(F.sum(money_product(F.col("price"), F.col("quantity"))).cast(TOTAL).alias("total_sales"))
    )


def stream_store_revenue(spark: SparkSession, tables: Tables, source: str, out: str, low=500, high=1000,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    updates = f"{out}/updates"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("performance_category", performance_class(F.col("total_sales"), low, high)).write.mode(
            "overwrite"
        ).parquet(f"{updates}/batch_id={batch_id}")

    lines = stream_table(spark, source, "invoice_contains", max_files_per_trigger)
    run_available(revenue_stream(tables, lines).writeStream.outputMode("update").foreachBatch(publish), f"{out}/_checkpoint")
    return current_revenue(spark, updates)


def current_revenue(spark: SparkSession, updates: str) -> DataFrame:
    """Latest published row per store."""
    rows = spark.read.parquet(updates)
    latest = Window.partitionBy("store_id").orderBy(F.col("batch_id").desc())
    return (
        rows.withColumn("_rank", F.row_number().over(latest))
        .filter(F.col("_rank") == 1)
        .select("store_id", "location", "total_sales", "performance_category")
    )
