"""Read-only reports over the retail tables.

Conventions shared by every report:

* "exact copies kept once": tables are de-duplicated before joining.  For
  keyed dimension tables ``dropDuplicates([key])`` is used, which leaves the
  rows hash-partitioned on the key the following join needs, so the
  de-duplication costs no extra shuffle.
* Sale revenue is ``price * quantity`` at today's price.  Lines get their price
  first (:func:`priced_lines`) and are then dealt by invoice, so all that follows
  per invoice needs no further shuffle of the lines.
* No broadcast is forced: adaptive execution broadcasts a side only when its
  measured size is below the threshold and otherwise shuffles both,
  splitting skewed partitions (the flagship store, the carrier bag).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.exprs import (
    money_product,
    performance_class,
    poisoned_sum,
    sum_non_null_or_zero,
)
from shopfloor.functions.partitions import dealt_by
from shopfloor.sources.schemas import TOTAL
from shopfloor.sources.tables import Tables

# ---------------------------------------------------------------- building blocks


def distinct_lines(t: Tables, table: str = "invoice_contains") -> DataFrame:
    """Invoice lines with exact copies once, hash-partitioned by invoice so the
    join with invoices that follows needs no second shuffle of the lines."""
    return dealt_by(t[table], "invoice_id").distinct()


def products(t: Tables, *cols: str) -> DataFrame:
    """Product rows, one per id (rows sharing an id are copies)."""
    wanted = ["id", *[c for c in cols if c != "id"]]
    return t["product"].select(*wanted).dropDuplicates(["id"])


def sale_invoices(t: Tables, *cols: str) -> DataFrame:
    wanted = ["id", *[c for c in cols if c != "id"]]
    return t["invoice"].filter(F.col("type") == "sale").select(*wanted).dropDuplicates(["id"])


def priced_lines(t: Tables) -> DataFrame:
    """Lines of known products with their ``price``, exact copies once, dealt by invoice.

    Only the products of a task are held in memory for the join, and lines pass by
    unsorted: a product on a tenth of all lines takes no more than any other."""
    prices = products(t, "price").withColumnRenamed("id", "product_id").hint("shuffle_hash")
    lines = t["invoice_contains"]
    return dealt_by(lines.join(prices, "product_id"), "invoice_id", beside=lines).distinct()


def register_stores(t: Tables) -> DataFrame:
    """cash_register_id -> store_id, location for registers of existing stores."""
    regs = t["cash_register"].select(F.col("id").alias("cash_register_id"), "store_id").dropDuplicates(["cash_register_id"])
    stores = t["store"].select(F.col("id").alias("store_id"), "location").dropDuplicates(["store_id"])
    return regs.join(stores, "store_id")


# ---------------------------------------------------------------- reports


def warehouse_products(t: Tables, stock_id: int = 1) -> DataFrame:
    held = t["stock_contains"].filter(F.col("stock_id") == stock_id).distinct()
    return held.join(products(t, "name").withColumnRenamed("id", "product_id"), "product_id").select("name", "quantity")


def employee_registers(t: Tables) -> DataFrame:
    employees = t["person"].filter(F.col("type") == "employee").select(F.col("id").alias("person_id"), "name")
    shifts = t["operates"].distinct()
    regs = t["cash_register"].select(F.col("id").alias("cash_register_id")).distinct()
    return shifts.join(employees, "person_id").join(regs, "cash_register_id").select("name", "cash_register_id")


def sale_locations(t: Tables) -> DataFrame:
    sales = sale_invoices(t, "cash_register_id").withColumnRenamed("id", "invoice_id")
    return sales.join(register_stores(t), "cash_register_id").select(
        "invoice_id", "cash_register_id", F.col("location").alias("store_location")
    )


def location_inventory(t: Tables) -> DataFrame:
    stores = t["store"].select(F.col("id").alias("store_id"), "location")
    held = t["store_contains"].distinct()
    per_store = held.groupBy("store_id").agg(F.sum("quantity").alias("q"))
    return per_store.join(stores, "store_id").groupBy("location").agg(F.sum("q").cast("long").alias("total_quantity"))


def invoice_item_counts(t: Tables) -> DataFrame:
    return distinct_lines(t).groupBy("invoice_id").agg(F.count("product_id").alias("item_count"))


def customers_with_orders(t: Tables) -> DataFrame:
    orders = t["invoice"].filter(F.col("type") == "order").select(F.col("person_id").alias("id"))
    return t["person"].filter(F.col("type") == "customer").join(orders, "id", "left_semi").select("name", "email")


def sellable_products(t: Tables) -> DataFrame:
    stores_with_registers = (
        t["store"].select(F.col("id").alias("store_id"))
        .join(t["cash_register"].select("store_id"), "store_id", "left_semi")
    )
    listed = t["store_contains"].select("store_id", F.col("product_id").alias("id")).join(
        stores_with_registers, "store_id", "left_semi"
    )
    return t["product"].distinct().join(listed, "id", "left_semi").select("name", "price")


def _prefix_matches(t: Tables, prefix: str) -> DataFrame:
    # Rows sharing a product id are copies, so the prefix filter may run
    # before de-duplication, where it reaches the Parquet scan.
    named = (
        t["product"].filter(F.col("name").startswith(prefix))
        .select(F.col("id").alias("product_id")).distinct()
    )
    held = t["store_contains"].distinct().join(named, "product_id", "left_semi")
    stores = t["store"].select(F.col("id").alias("store_id"), "location")
    return held.join(stores, "store_id")


def inventory_by_name_prefix(t: Tables, prefix: str = "Laptop") -> DataFrame:
    # Exact distinct count in two explicit phases: (location, product) first,
    # then location, so each phase is an ordinary partial aggregation.
    per_product = _prefix_matches(t, prefix).groupBy("location", "product_id").agg(F.sum("quantity").alias("q"))
    return per_product.groupBy("location").agg(
        F.sum("q").cast("long").alias("total_quantity"),
        F.count(F.lit(1)).alias("product_types"),
    )


def approx_inventory_by_name_prefix(t: Tables, prefix: str = "Laptop", rsd: float = 0.01) -> DataFrame:
    """As :func:`inventory_by_name_prefix` with a HyperLogLog++ estimate of the
    distinct products: one aggregation and one shuffle instead of two."""
    return _prefix_matches(t, prefix).groupBy("location").agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.approx_count_distinct("product_id", rsd).cast("long").alias("product_types"),
    )


def store_sales(t: Tables) -> DataFrame:
    """store_id, location, total_sales for stores reached by a sale line."""
    sales = sale_invoices(t, "cash_register_id").withColumnRenamed("id", "invoice_id")
    per_register = priced_lines(t).join(sales, "invoice_id").groupBy("cash_register_id").agg(
        F.sum(money_product(F.col("price"), F.col("quantity"))).alias("value")
    )
    return (
        per_register.join(register_stores(t), "cash_register_id")
        .groupBy("store_id", "location")
        .agg(F.sum("value").cast(TOTAL).alias("total_sales"))
    )


def store_performance(t: Tables, low=500, high=1000) -> DataFrame:
    return (
        store_sales(t)
        .withColumn("performance_category", performance_class(F.col("total_sales"), low, high))
        .orderBy(F.col("total_sales").desc_nulls_first(), F.col("store_id"))
    )


def stock_report_lines(t: Tables, stock_id: int = 1) -> DataFrame:
    held = t["stock_contains"].filter(F.col("stock_id") == stock_id).distinct()
    return held.join(products(t, "name", "price").withColumnRenamed("id", "product_id"), "product_id").select(
        "stock_id", "product_id", "name", "quantity",
        money_product(F.col("price"), F.col("quantity")).alias("value"),
    )


def stock_report_total(t: Tables, stock_id: int = 1) -> DataFrame:
    return stock_report_lines(t, stock_id).agg(poisoned_sum(F.col("value")).alias("total_value")).select(
        F.lit(stock_id).cast("long").alias("stock_id"), "total_value"
    )


def stock_value_by_warehouse(t: Tables) -> DataFrame:
    held = t["stock_contains"].distinct()
    valued = held.join(products(t, "price").withColumnRenamed("id", "product_id"), "product_id").select(
        "stock_id", money_product(F.col("price"), F.col("quantity")).alias("value")
    )
    per_stock = valued.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("lines"), poisoned_sum(F.col("value")).alias("total_value")
    )
    stocks = t["stock"].select(F.col("id").alias("stock_id"), "location")
    return stocks.join(per_stock, "stock_id", "left").select(
        "stock_id", "location",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.when(F.col("lines").isNull(), F.lit(0).cast(TOTAL)).otherwise(F.col("total_value")).cast(TOTAL).alias("total_value"),
    )


def store_product_quantity(t: Tables, store_id: int = 1, name: str = "Laptop") -> DataFrame:
    """On-hand quantity of a named product in a store.  A name carried by two
    or more products is an error, whichever store is asked for."""
    ids = t["product"].filter(F.col("name") == name).select(F.col("id").alias("product_id")).distinct()
    if ids.limit(2).count() > 1:
        raise ValueError(f"product name {name!r} is ambiguous: several products carry it")
    held = t["store_contains"].filter(F.col("store_id") == store_id).distinct()
    return held.join(ids, "product_id", "left_semi").select(F.col("quantity").cast("long").alias("quantity"))


def well_stocked_inventory(snapshot: DataFrame, above: int = 50) -> DataFrame:
    return snapshot.filter(F.col("quantity") > above)


def order_status_counts(t: Tables) -> DataFrame:
    return (
        t["invoice"].filter(F.col("type") == "order")
        .groupBy("status")
        .agg(F.count_distinct("id").alias("orders"))
    )


def product_availability(t: Tables) -> DataFrame:
    def per_product(table: str, place: str) -> DataFrame:
        rows = t[table].distinct()
        return rows.groupBy("product_id").agg(
            F.count_distinct(place).alias("places"),
            F.sum("quantity").alias("units"),
        )

    stores = per_product("store_contains", "store_id").withColumnRenamed("places", "stores").withColumnRenamed("units", "store_units")
    stocks = per_product("stock_contains", "stock_id").withColumnRenamed("places", "warehouses").withColumnRenamed("units", "warehouse_units")
    base = products(t, "name").withColumnRenamed("id", "product_id")
    return base.join(stores, "product_id", "left").join(stocks, "product_id", "left").select(
        "product_id", "name",
        F.coalesce("stores", F.lit(0)).cast("long").alias("stores"),
        F.coalesce("store_units", F.lit(0)).cast("long").alias("store_units"),
        F.coalesce("warehouses", F.lit(0)).cast("long").alias("warehouses"),
        F.coalesce("warehouse_units", F.lit(0)).cast("long").alias("warehouse_units"),
    )


def customer_order_counts(t: Tables) -> DataFrame:
    orders = t["invoice"].filter(F.col("type") == "order").select("id", "person_id").distinct()
    line_counts = t["invoice_contains"].distinct().groupBy(F.col("invoice_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    per_person = (
        orders.join(line_counts, "id", "left")
        .groupBy("person_id")
        .agg(F.count_distinct("id").alias("orders"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines"))
    )
    customers = t["person"].filter(F.col("type") == "customer").select(F.col("id").alias("person_id"), "name")
    return customers.join(per_person, "person_id").select("person_id", "name", "orders", "lines")


def invoice_totals(t: Tables) -> DataFrame:
    per_invoice = priced_lines(t).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"),
        poisoned_sum(money_product(F.col("price"), F.col("quantity"))).alias("total"),
    )
    invoices = t["invoice"].select(F.col("id").alias("invoice_id"), "type")
    return invoices.join(per_invoice, "invoice_id").select("invoice_id", "type", "lines", "total")


def register_sales_summary(t: Tables) -> DataFrame:
    sales = sale_invoices(t, "cash_register_id").withColumnRenamed("id", "invoice_id")
    regs = t["cash_register"].select(F.col("id").alias("cash_register_id"), "store_id")
    per_invoice = priced_lines(t).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(money_product(F.col("price"), F.col("quantity"))).alias("v"),
    )
    return (
        dealt_by(sales.join(per_invoice, "invoice_id", "left"), "cash_register_id", beside=t["invoice_contains"])
        .join(regs, "cash_register_id")
        .groupBy("cash_register_id", "store_id")
        .agg(
            F.count_distinct("invoice_id").alias("sales"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines"),
            F.sum("v").cast(TOTAL).alias("total_sales"),
        )
    )


def employee_shift_counts(t: Tables) -> DataFrame:
    employees = t["person"].filter(F.col("type") == "employee").select(F.col("id").alias("person_id"), "name")
    shifts = t["operates"].distinct()
    per_person = shifts.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("shifts"),
        F.count_distinct("cash_register_id").alias("registers"),
        F.count(F.when(F.col("finish_time").isNull(), F.lit(1))).alias("open_shifts"),
    )
    return employees.join(per_person, "person_id").select("person_id", "name", "shifts", "registers", "open_shifts")


def units_sold_by_product(t: Tables) -> DataFrame:
    sales = sale_invoices(t).withColumnRenamed("id", "invoice_id")
    lines = distinct_lines(t).join(sales, "invoice_id", "left_semi")
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units_sold"),
    )
    return per_product.join(products(t, "name", "price").withColumnRenamed("id", "product_id"), "product_id").select(
        "product_id", "name", "lines",
        F.col("units_sold").cast("long").alias("units_sold"),
        money_product(F.col("price"), F.col("units_sold")).alias("revenue"),
    )


def daily_store_sales(t: Tables) -> DataFrame:
    # Per invoice first (its lines share one register and one date), then per
    # (register, date), and only then the small join to stores.  A NULL or
    # malformed date is just another grouping value.
    sales = sale_invoices(t, "cash_register_id", "date").withColumnRenamed("id", "invoice_id")
    per_invoice = priced_lines(t).join(sales, "invoice_id").groupBy("invoice_id", "cash_register_id", "date").agg(
        F.sum(money_product(F.col("price"), F.col("quantity"))).alias("v")
    )
    per_register_day = dealt_by(per_invoice, "cash_register_id", beside=t["invoice_contains"]).groupBy("cash_register_id", "date").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("v").alias("v")
    )
    return (
        per_register_day.join(register_stores(t), "cash_register_id")
        .groupBy("store_id", "date")
        .agg(F.sum("sales").cast("long").alias("sales"), F.sum("v").cast(TOTAL).alias("total_sales"))
    )


def location_sales(t: Tables) -> DataFrame:
    return store_sales(t).groupBy("location").agg(
        F.count(F.lit(1)).alias("stores"),
        F.sum("total_sales").cast(TOTAL).alias("total_sales"),
    )


def stores_without_sales(t: Tables) -> DataFrame:
    reached = store_sales(t).select("store_id")
    registers = t["cash_register"].groupBy("store_id").agg(F.count(F.lit(1)).alias("registers"))
    stores = t["store"].select(F.col("id").alias("store_id"), "location")
    return stores.join(reached, "store_id", "left_anti").join(registers, "store_id", "left").select(
        "store_id", "location", F.coalesce("registers", F.lit(0)).cast("long").alias("registers")
    )


def store_inventory_value(t: Tables) -> DataFrame:
    held = t["store_contains"].distinct()
    priced = held.join(products(t, "price").withColumnRenamed("id", "product_id"), "product_id")
    per_store = priced.groupBy("store_id").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum(money_product(F.col("price"), F.col("quantity"))).cast(TOTAL).alias("value"),
    )
    stores = t["store"].select(F.col("id").alias("store_id"), "location")
    return stores.join(per_store, "store_id").select("store_id", "location", "units", "value")


def out_of_stock_products(t: Tables) -> DataFrame:
    return (
        t["store_contains"].distinct()
        .groupBy("store_id", "product_id")
        .agg(F.sum("quantity").alias("on_hand"))
        .filter(F.col("on_hand") <= 0)
        .select("store_id", "product_id", F.col("on_hand").cast("long").alias("on_hand"))
    )


def duplicate_product_names(t: Tables) -> DataFrame:
    named = t["product"].select("id", "name").filter(F.col("name").isNotNull() & (F.col("name") != "")).distinct()
    return (
        named.groupBy("name")
        .agg(F.count_distinct("id").alias("product_count"), F.min("id").alias("lowest_id"))
        .filter(F.col("product_count") >= 2)
    )


def opening_stock(store_contains: DataFrame) -> DataFrame:
    """(store_id, product_id, opening): sum of non-NULL quantities of the
    pair's distinct rows, 0 when all are NULL."""
    return store_contains.distinct().groupBy("store_id", "product_id").agg(
        sum_non_null_or_zero(F.col("quantity")).alias("opening")
    )

