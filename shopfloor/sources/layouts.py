"""Physical layouts that make common access paths cheap.

* By name: the catalog is range-partitioned on ``name`` and sorted within
  each file, so every file covers a contiguous name range and Parquet min/max
  statistics let a prefix filter (pushed down as ``StringStartsWith``) skip
  most files and row groups.
* By product then store: the store inventory is saved as a bucketed table
  (buckets on ``product_id``, sorted by product then store), so a join with
  products on ``product_id`` reads it without a shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.tables import Tables


def layout_by_name(t: Tables, out: str, files: int | None = None) -> DataFrame:
    spark = t.spark
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col("name").asc_nulls_first()
    t["product"].distinct().repartitionByRange(n, order).sortWithinPartitions(order).write.mode("overwrite").parquet(out)
    return spark.read.schema(SCHEMAS["product"]).parquet(out)


def layout_by_product_store(t: Tables, location: str, buckets: int = 16, table: str | None = None) -> DataFrame:
    """Save ``store_contains`` bucketed by product at ``location`` and return
    the saved table.  ``table`` names the catalog entry (a fresh name by
    default, so concurrent runs do not collide)."""
    spark = t.spark
    name = table or f"store_contains_by_product_{uuid.uuid4().hex[:12]}"
    (
        t["store_contains"].write.mode("overwrite")
        .bucketBy(buckets, "product_id")
        .sortBy("product_id", "store_id")
        .option("path", location)
        .saveAsTable(name)
    )
    return spark.table(name).select("store_id", "product_id", "quantity")
