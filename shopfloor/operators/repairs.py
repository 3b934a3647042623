"""Repair of values that break a format or type rule only by their spelling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.exprs import is_missing
from shopfloor.operators.integrity import row_key
from shopfloor.session import join_path
from shopfloor.sources.schemas import ENUMS, FORMAT_PATTERNS
from shopfloor.sources.tables import Tables

REPAIRED_TABLES = ("product", "person", "invoice", "operates")
SPACE = r"\p{IsWhite_Space}"


def respelled(column: str) -> Column:
    """The value of ``column`` in the usual spelling of its kind."""
    value = F.col(column)
    if column in ("start_time", "finish_time"):
        value = F.regexp_replace(value, rf"^{SPACE}+|{SPACE}+\z", "")
        value = F.when(F.regexp_count(value, F.lit(SPACE)) == 1, F.regexp_replace(value, SPACE, "T")).otherwise(value)
        return F.when(value.endswith("Z"), value).otherwise(F.concat(value, F.lit("Z")))
    value = F.translate(F.regexp_replace(value, SPACE, ""), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    if column == "contact":
        return F.regexp_replace(value, "^00", "+")
    if column == "salary":
        value = F.regexp_replace(F.replace(value, F.lit(","), F.lit(".")), r"eur\z", "€")
        return F.when(value.contains("."), value).otherwise(F.regexp_replace(value, r"€\z", ".00€"))
    return value


def _rules(table: str) -> dict[str, tuple[Column, Column]]:
    """For each checked column of a table: whether its value breaks the rule, and the
    mended value, null if the new spelling breaks it too."""
    checks = {c: lambda v, p=p: v.rlike(p) for name, c, p in FORMAT_PATTERNS if name == table}
    checks |= {c: lambda v, a=a: v.isin(*a) for name, c, a in ENUMS if name == table}
    found = {}
    for column, fits in checks.items():
        new = respelled(column)
        found[column] = ~is_missing(F.col(column)) & ~fits(F.col(column)), F.when(fits(new), new)
    return found


def repair_text_values(t: Tables, out: str) -> DataFrame:
    """One row for each value that breaks a format or type rule, with the mended value or
    null.  Writes the four checked tables with the mended values below ``out``."""
    reports = []
    for table in REPAIRED_TABLES:
        rows, rules = t[table], _rules(table)
        mended = {c: F.when(broken, F.coalesce(new, F.col(c))).otherwise(F.col(c)).alias(c) for c, (broken, new) in rules.items()}
        rows.select(*[mended.get(c, F.col(c)) for c in rows.columns]).write.mode("overwrite").parquet(join_path(out, f"{table}.parquet"))
        # One scan reports all columns of the table.
        found = F.array(*[F.when(broken, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), new.alias("new_value"))) for c, (broken, new) in rules.items()])
        listed = rows.select(F.lit(table).alias("table_name"), row_key(table).alias("row_key"), F.explode(F.array_compact(found)).alias("found"))
        reports.append(listed.select("table_name", "found.column_name", "row_key", "found.old_value", "found.new_value"))
    return reduce(DataFrame.unionByName, reports).distinct()
