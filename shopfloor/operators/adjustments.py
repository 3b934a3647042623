"""Warehouse and store rows that name their product: adjustments and inserts.

Stock adjustments subtract a named product from a store and a warehouse.

Each request is judged alone (its outcome does not depend on other
requests), and accepted subtractions commute, so the whole batch is applied
with one aggregation per inventory and one join: no ordering is needed.
Names resolve over distinct product ids by exact comparison; a name shared
by several products is ambiguous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import checkpointed
from shopfloor.sources.tables import Tables

ACCEPTED = "accepted"
UNKNOWN = "unknown_product"
AMBIGUOUS = "ambiguous_product"
CONSTRAINT = "constraint_violation"

INSERTED = "inserted"

OUTCOME_SCHEMA = "seq long, product_id long, status string, store_rows_changed long, stock_rows_changed long"


def name_index(product: DataFrame) -> DataFrame:
    """(name, matches, only_id): distinct ids per exact name.  A category name
    shared by many products is one skewed group; the partial aggregation
    collapses it before the shuffle."""
    return (
        product.select("id", "name").filter(F.col("name").isNotNull()).distinct()
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("matches"), F.min("id").alias("only_id"))
    )


def resolve_names(requests: DataFrame, product: DataFrame, name_col: str = "product_name") -> DataFrame:
    """Requests with ``matches`` and ``resolved_id`` (the id when exactly one)."""
    idx = name_index(product).withColumnRenamed("name", name_col)
    return requests.join(idx, name_col, "left").select(
        requests.columns
        + [
            F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches"),
            F.when(F.col("matches") == 1, F.col("only_id")).alias("resolved_id"),
        ]
    )


def resolve_product_names(t: Tables) -> DataFrame:
    resolved = resolve_names(t["stock_adjustment"], t["product"])
    return resolved.select(
        "seq", "product_name", "matches",
        F.col("resolved_id").alias("product_id"),
        F.when(F.col("matches") == 1, F.lit("resolved"))
        .when(F.col("matches") == 0, F.lit("unknown"))
        .otherwise(F.lit("ambiguous"))
        .alias("status"),
    )


def judge_adjustments(requests: DataFrame, product: DataFrame) -> DataFrame:
    """seq, store_id, stock_id, quantity, product_id, status."""
    resolved = resolve_names(requests, product)
    status = (
        F.when(F.col("matches") == 0, F.lit(UNKNOWN))
        .when(F.col("matches") >= 2, F.lit(AMBIGUOUS))
        .when(F.col("quantity").isNull(), F.lit(CONSTRAINT))
        .otherwise(F.lit(ACCEPTED))
    )
    return resolved.select(
        "seq", "store_id", "stock_id", "quantity", F.col("resolved_id").alias("product_id"), status.alias("status")
    )


def _apply(rows: DataFrame, accepted: DataFrame, place: str) -> tuple[DataFrame, DataFrame]:
    """Subtract accepted amounts from the distinct inventory rows of
    ``place`` (store_id or stock_id).  Returns (new rows, rows changed per
    seq)."""
    distinct_rows = rows.distinct()
    by_pair = accepted.filter(F.col(place).isNotNull()).groupBy(place, "product_id").agg(F.sum("quantity").alias("_minus"))
    updated = distinct_rows.join(by_pair, [place, "product_id"], "left").select(
        place, "product_id",
        F.when(F.col("_minus").isNull(), F.col("quantity")).otherwise(F.col("quantity") - F.col("_minus")).cast("long").alias("quantity"),
    )
    row_counts = distinct_rows.groupBy(place, "product_id").agg(F.count(F.lit(1)).alias("_rows"))
    changed = accepted.join(row_counts, [place, "product_id"]).select("seq", F.col("_rows").alias("_changed"))
    return updated, changed


def apply_stock_adjustments(t: Tables, out: str, requests: DataFrame | None = None) -> DataFrame:
    """Apply the accepted adjustments to both inventories, write
    ``store_contains`` and ``stock_contains`` under ``out`` and return one
    outcome row per seq."""
    judged = judge_adjustments(t["stock_adjustment"] if requests is None else requests, t["product"]).transform(checkpointed)
    accepted = judged.filter(F.col("status") == ACCEPTED)
    stores, store_changed = _apply(t["store_contains"], accepted, "store_id")
    stocks, stock_changed = _apply(t["stock_contains"], accepted, "stock_id")
    outcomes = (
        judged.join(store_changed.withColumnRenamed("_changed", "store_rows_changed"), "seq", "left")
        .join(stock_changed.withColumnRenamed("_changed", "stock_rows_changed"), "seq", "left")
        .select(
            "seq", "product_id", "status",
            F.coalesce("store_rows_changed", F.lit(0)).cast("long").alias("store_rows_changed"),
            F.coalesce("stock_rows_changed", F.lit(0)).cast("long").alias("stock_rows_changed"),
        )
    )
    outcomes.write.mode("overwrite").parquet(f"{out}/outcomes")
    stores.select("store_id", "product_id", "quantity").write.mode("overwrite").parquet(f"{out}/store_contains")
    stocks.select("stock_id", "product_id", "quantity").write.mode("overwrite").parquet(f"{out}/stock_contains")
    return t.spark.read.schema(OUTCOME_SCHEMA).parquet(f"{out}/outcomes")


def insert_stock_by_name(t: Tables, rows: DataFrame, out: str) -> DataFrame:
    """Insert rows (seq, product_name, stock_id, quantity) into the warehouse
    inventory, one after the other in ``seq`` order, and return one outcome per seq.

    A row needs a name that exactly one product carries, a quantity, a known
    warehouse, and a (warehouse, product) pair that neither the inventory nor an
    earlier inserted row holds.  As a rejected row changes nothing, the first row of
    a pair that meets the other rules is inserted and all later ones are not; this
    takes an aggregation, not a replay.  Writes ``stock_contains`` with the inserted
    rows, and ``rejected`` rows with their status, under ``out``."""
    pair = ["stock_id", "product_id"]
    known = t["stock"].select(F.col("id").alias("stock_id"), F.lit(True).alias("_known")).dropDuplicates(["stock_id"])
    held = t["stock_contains"].select(*pair).distinct().withColumn("_held", F.lit(True))
    named = resolve_names(rows, t["product"]).withColumnRenamed("resolved_id", "product_id")
    checked = named.join(known, "stock_id", "left").join(held, pair, "left")
    fits = F.col("quantity").isNotNull() & F.col("_known").isNotNull() & F.col("_held").isNull()
    ready = checked.select("seq", "product_name", "matches", *pair, "quantity", fits.alias("_fits")).transform(checkpointed)
    first = ready.where("_fits AND product_id IS NOT NULL").groupBy(*pair).agg(F.min("seq").alias("_first"))
    status = (
        F.when(F.col("matches") == 0, F.lit(UNKNOWN))
        .when(F.col("matches") > 1, F.lit(AMBIGUOUS))
        .when(F.col("_fits") & (F.col("seq") == F.col("_first")), F.lit(INSERTED))
        .otherwise(F.lit(CONSTRAINT))
    )
    columns = ["seq", "product_name", *pair, "quantity", "status"]
    ready.join(first, pair, "left").withColumn("status", status).select(columns).write.mode("overwrite").parquet(f"{out}/outcomes")
    outcomes = t.spark.read.schema("seq long, product_name string, stock_id long, product_id long, quantity long, status string").parquet(f"{out}/outcomes")
    inserted = outcomes.where(F.col("status") == INSERTED).select(*pair, "quantity")
    t["stock_contains"].select(*pair, "quantity").unionByName(inserted).write.mode("overwrite").parquet(f"{out}/stock_contains")
    outcomes.where(F.col("status") != INSERTED).write.mode("overwrite").parquet(f"{out}/rejected")
    return outcomes.select("seq", "product_id", "status")
