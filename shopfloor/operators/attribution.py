"""Who was at the register: sales matched to the shifts that cover them.

Sales carry no employee, so the shift times decide.  An open shift may cover months
of sales, and comparing each sale with each shift of its register would make the
busiest registers quadratic.  Instead, shifts are first laid over the days on which
their register sold something.  A shift that spans a whole day is summed up with its
likes per register and day; only shifts that start or end on the day are compared
with its sales one by one.  Times are compared as text, which sorts like time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.schemas import FORMAT_PATTERNS
from shopfloor.sources.tables import Tables

_INSTANT = next(p for table, column, p in FORMAT_PATTERNS if (table, column) == ("operates", "start_time"))
#: Sorts after every instant.
_OPEN = "~"


def _day(time: Column) -> Column:
    return F.substring(time, 1, 10)


def _best() -> Column:
    """The latest start, then the lowest person."""
    return F.max(F.struct("start_time", (-F.col("person_id")).alias("order"), "person_id"))


def attribute_sales_to_shifts(t: Tables) -> DataFrame:
    """One row per sale: the person and start of the latest shift that covers it (of
    those who started then, the lowest person id), and how many people had one."""
    sales = t["invoice"].where("type = 'sale'").select(F.col("id").alias("invoice_id"), "cash_register_id", "time").dropDuplicates(["invoice_id"])
    timed = sales.where(F.col("time").rlike(_INSTANT) & F.col("cash_register_id").isNotNull()).withColumn("day", _day(F.col("time")))
    shifts = t["operates"].where(F.col("start_time").rlike(_INSTANT) & (F.col("finish_time").isNull() | F.col("finish_time").rlike(_INSTANT)))
    # Of shifts that one person started at once, the longest covers what the others do.
    longest = shifts.groupBy("cash_register_id", "person_id", "start_time").agg(F.max(F.coalesce("finish_time", F.lit(_OPEN))).alias("finish_time"))

    slot = ["cash_register_id", "day"]
    days = timed.select(*slot).distinct()
    laid = longest.join(days, "cash_register_id").where((F.col("day") >= _day(F.col("start_time"))) & (F.col("day") <= _day(F.col("finish_time"))))
    inside = (F.col("day") > _day(F.col("start_time"))) & (F.col("day") < _day(F.col("finish_time")))
    whole = laid.where(inside).groupBy(*slot).agg(_best().alias("day_best"), F.collect_set("person_id").alias("day_people"))
    partly = laid.where(~inside)

    covers = F.col("time").between(F.col("start_time"), F.col("finish_time"))
    found = timed.join(partly, slot).where(covers).groupBy("invoice_id").agg(_best().alias("best"), F.collect_set("person_id").alias("people"))
    matched = timed.select("invoice_id", *slot).join(whole, slot, "left").join(found, "invoice_id", "left")
    none = F.array().cast("array<bigint>")
    matched = matched.select(
        "invoice_id",
        F.greatest("best", "day_best").alias("best"),
        F.size(F.array_union(F.coalesce("people", none), F.coalesce("day_people", none))).cast("long").alias("people"),
    )
    return sales.join(matched, "invoice_id", "left").select(
        "invoice_id", "cash_register_id", "best.person_id", F.col("best.start_time").alias("shift_start"), F.coalesce("people", F.lit(0)).cast("long").alias("people")
    )
