"""Monthly demand per product and its forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.tables import Tables


def counted_lines(t: Tables) -> DataFrame:
    """(product_id, month, quantity) of all lines that show demand.  Months are numbered
    from year 0."""
    day = F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("date", "yyyy-MM-dd"))
    invoices = t["invoice"].where("type IN ('sale', 'order')").select(F.col("id").alias("invoice_id"), (F.year(day) * 12 + F.month(day) - 1).alias("month"))
    known = t["product"].select(F.col("id").alias("product_id")).distinct()
    lines = t["invoice_contains"].where("quantity > 0").distinct()
    return lines.join(invoices.where("month IS NOT NULL"), "invoice_id").join(known, "product_id", "left_semi").select("product_id", "month", "quantity")


def forecast_product_demand(t: Tables, month: str = "2025-12", window: int = 12) -> DataFrame:
    """Units of each product in ``month`` and the month before, the forecast for ``month``
    made from earlier lines only, and the forecast for the month after.

    A forecast is the mean of the last ``window`` months, or of as many as there are since
    the first line of all.  Most products sell in few months.  For them a median would
    come closer on average but would forecast nothing, and no stock would be ordered;
    the means of all products add up to the demand."""
    year, number = map(int, month.split("-"))
    now = year * 12 + number - 1
    lines = counted_lines(t).groupBy("product_id", "month").agg(F.sum("quantity").alias("units"))
    first = lines.select(F.min("month")).scalar()

    def units(start: int, end: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("month").between(start, end), F.col("units"))), F.lit(0))

    def forecast(target: int) -> Column:
        months = F.greatest(F.lit(1), F.least(F.lit(window), F.lit(target) - F.col("first")))
        return F.col(f"before_{target}") / months.cast("double")

    totals = lines.where(F.col("month") <= now).groupBy("product_id").agg(
        units(now - 1, now - 1).alias("units_previous"), units(now, now).alias("units_actual"),
        *[units(target - window, target - 1).alias(f"before_{target}") for target in (now, now + 1)],
    )
    return totals.withColumn("first", first).select("product_id", "units_previous", "units_actual", forecast(now).alias("forecast_check"), forecast(now + 1).alias("forecast_next"))
