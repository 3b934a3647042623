"""Column expressions shared by the jobs.

Each helper exists because the retail rules mean something slightly
different from Spark's default behaviour (empty strings as missing values,
CHECK semantics where NULL passes, totals that a single unknown term poisons).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.sources.schemas import TOTAL

ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
ISO_DATE = "yyyy-MM-dd"


def blank_to_null(c: Column) -> Column:
    """'' (no characters) becomes NULL; strings of spaces stay."""
    return F.when(c == F.lit(""), F.lit(None).cast(T.StringType())).otherwise(c)


def is_missing(c: Column) -> Column:
    """NULL, or the empty string for text."""
    return c.isNull() | (c.cast(T.StringType()) == F.lit(""))


def fails(predicate: Column) -> Column:
    """A CHECK fails only when its predicate is FALSE; NULL passes."""
    return ~F.coalesce(predicate, F.lit(True))


def key_text(cols: Iterable[Column]) -> Column:
    """Key values as text joined by '|', with NULL written as ''."""
    return F.concat_ws("|", *[F.coalesce(c.cast(T.StringType()), F.lit("")) for c in cols])


def money_product(price: Column, quantity: Column) -> Column:
    """price * quantity as an exact decimal(38,2)."""
    return (price.cast(T.DecimalType(10, 2)) * quantity.cast(T.DecimalType(20, 0))).cast(TOTAL)


def poisoned_sum(value: Column) -> Column:
    """Sum where any NULL term makes the result NULL; 0 over no rows.

    This is the accumulator of the stock report and sale procedures: a loop
    that adds each term to a running total starting at 0.
    """
    return F.when(
        F.count(F.lit(1)) == F.count(value), F.coalesce(F.sum(value), F.lit(0).cast(TOTAL))
    ).cast(TOTAL)


def performance_class(total: Column, low, high) -> Column:
    """'High' above ``high``, 'Medium' from ``low`` to ``high`` inclusive,
    else 'Low' (NULL included)."""
    return (
        F.when(total > F.lit(high), F.lit("High"))
        .when(total.between(F.lit(low), F.lit(high)), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def iso_instant(ts: Column) -> Column:
    """A timestamp as 'YYYY-MM-DDTHH:MM:SSZ', fraction of a second dropped."""
    return F.date_format(ts, ISO_INSTANT)


def iso_date(ts: Column) -> Column:
    return F.date_format(ts, ISO_DATE)


def sum_non_null_or_zero(c: Column) -> Column:
    """Sum of non-NULL values, 0 when all are NULL."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(T.LongType())


def violations(df: DataFrame, table: str, rule: Column | str, row_key: Column) -> DataFrame:
    """Rows in the (table_name, rule, row_key) shape of the integrity checks."""
    rule_col = rule if isinstance(rule, Column) else F.lit(rule)
    return df.select(
        F.lit(table).alias("table_name"),
        rule_col.cast(T.StringType()).alias("rule"),
        row_key.alias("row_key"),
    )
