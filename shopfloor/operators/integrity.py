"""Table-wide integrity rules.

Every check returns violation rows ``(table_name, rule, row_key)`` where
``row_key`` is the offending row's primary key as text ('|'-joined, NULL
written as '').  A CHECK-style rule fails only when its predicate is FALSE;
NULL passes.  Each single check is a set of scans and anti joins; the full
validation evaluates all row-level rules of a table in one scan, so a table
is read once for its row rules, once for its key and once per reference,
and nothing is collected.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.exprs import blank_to_null, fails, is_missing, key_text, violations
from shopfloor.functions.partitions import dealt_by
from shopfloor.session import checkpointed
from shopfloor.sources.schemas import (
    DEFAULT_WIDTH,
    ENUMS,
    FOREIGN_KEYS,
    FORMAT_PATTERNS,
    NARROW_WIDTHS,
    PRIMARY_KEYS,
    REFERENCE_TABLES,
    REQUIRED,
    SCHEMAS,
    WIDTH_TABLES,
)
from shopfloor.sources.tables import Tables

Piece = tuple[str, DataFrame]


def row_key(table: str) -> Column:
    return key_text([F.col(c) for c in PRIMARY_KEYS[table]])


def _union(pieces: list[Piece]) -> DataFrame:
    frames = [df for _, df in pieces]
    return reduce(lambda a, b: a.unionByName(b), frames).distinct()


def _merge(pieces: list[Piece], spark) -> DataFrame:
    if not pieces:
        return spark.createDataFrame([], "table_name string, rule string, row_key string")
    return _union(pieces)


# ---------------------------------------------------------------- rule pieces


def primary_key_pieces(t: Tables, tables: list[str] | None = None) -> list[Piece]:
    out = []
    for table in tables or REFERENCE_TABLES:
        key = PRIMARY_KEYS[table]
        grouped = t[table].groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
        any_missing = reduce(lambda a, b: a | b, [is_missing(F.col(c)) for c in key])
        bad = grouped.filter((F.col("_n") > 1) | any_missing)
        out.append((table, violations(bad, table, "primary_key", row_key(table))))
    return out


def not_null_pieces(t: Tables, tables: list[str] | None = None) -> list[Piece]:
    out = []
    for table, col in REQUIRED:
        if tables and table not in tables:
            continue
        bad = t[table].filter(is_missing(F.col(col)))
        out.append((table, violations(bad, table, f"not_null:{col}", row_key(table))))
    return out


def foreign_key_pieces(t: Tables, tables: list[str] | None = None) -> list[Piece]:
    out = []
    for table, col, target in FOREIGN_KEYS:
        if tables and table not in tables:
            continue
        ids = dealt_by(t[target].select(F.col("id").alias(col)), col, beside=t[table]).distinct()
        bad = t[table].filter(F.col(col).isNotNull()).join(ids, col, "left_anti")
        out.append((table, violations(bad, table, f"foreign_key:{col}", row_key(table))))
    return out


def non_negative_pieces(t: Tables, tables: list[str] | None = None) -> list[Piece]:
    if tables and "product" not in tables:
        return []
    product = t["product"]
    return [
        ("product", violations(product.filter(F.col(c) < 0), "product", f"non_negative:{c}", row_key("product")))
        for c in ("price", "weight")
    ]


def format_pieces(t: Tables, tables: list[str] | None = None) -> list[Piece]:
    out = []
    for table, col, pattern in FORMAT_PATTERNS:
        if tables and table not in tables:
            continue
        value = F.col(col)
        bad = t[table].filter(~is_missing(value) & ~value.rlike(pattern))
        out.append((table, violations(bad, table, f"format:{col}", row_key(table))))
    return out


def enum_pieces(t: Tables, tables: list[str] | None = None) -> list[Piece]:
    out = []
    for table, col, allowed in ENUMS:
        if tables and table not in tables:
            continue
        value = F.col(col)
        bad = t[table].filter(~is_missing(value) & ~value.isin(*allowed))
        out.append((table, violations(bad, table, f"enum:{col}", row_key(table))))
    return out


def person_checks() -> dict[str, Column]:
    ty, email, pw, role, salary = (blank_to_null(F.col(c)) for c in ("type", "email", "password", "role", "salary"))
    return {
        "person_customer_check": ((ty == "customer") & email.isNotNull() & pw.isNotNull())
        | ((ty == "employee") & email.isNull() & pw.isNull()),
        "person_employee_check": ((ty == "employee") & role.isNotNull() & salary.isNotNull())
        | ((ty == "customer") & role.isNull() & salary.isNull()),
    }


def invoice_checks(person_id: Column | None = None, register: Column | None = None) -> dict[str, Column]:
    ty, status, address = (blank_to_null(F.col(c)) for c in ("type", "status", "address"))
    pid = F.col("person_id") if person_id is None else person_id
    reg = F.col("cash_register_id") if register is None else register
    return {
        "invoice_order_check": ((ty == "order") & pid.isNotNull() & status.isNotNull() & address.isNotNull())
        | ((ty == "sale") & pid.isNull() & status.isNull() & address.isNull()),
        "invoice_sale_check": ((ty == "sale") & reg.isNotNull()) | ((ty == "order") & reg.isNull()),
    }


def person_subtype_pieces(t: Tables, tables: list[str] | None = None) -> list[Piece]:
    if tables and "person" not in tables:
        return []
    person = t["person"]
    return [
        ("person", violations(person.filter(fails(check)), "person", name, row_key("person")))
        for name, check in person_checks().items()
    ]


def invoice_subtype_pieces(t: Tables, tables: list[str] | None = None) -> list[Piece]:
    if tables and "invoice" not in tables:
        return []
    invoice = t["invoice"]
    return [
        ("invoice", violations(invoice.filter(fails(check)), "invoice", name, row_key("invoice")))
        for name, check in invoice_checks().items()
    ]


def width_pieces(t: Tables, tables: list[str] | None = None) -> list[Piece]:
    out = []
    for table in WIDTH_TABLES:
        if tables and table not in tables:
            continue
        df = t[table]
        for field in SCHEMAS[table].fields:
            if not isinstance(field.dataType, T.StringType):
                continue
            width = NARROW_WIDTHS.get((table, field.name), DEFAULT_WIDTH)
            bad = df.filter(F.char_length(F.col(field.name)) > width)
            out.append((table, violations(bad, table, f"width:{field.name}", row_key(table))))
    return out




# ---------------------------------------------------------------- checks


def check_primary_keys(t: Tables) -> DataFrame:
    return _merge(primary_key_pieces(t), t.spark)


def check_not_null(t: Tables) -> DataFrame:
    return _merge(not_null_pieces(t), t.spark)


def check_foreign_keys(t: Tables) -> DataFrame:
    return _merge(foreign_key_pieces(t), t.spark)


def check_non_negative(t: Tables) -> DataFrame:
    return _merge(non_negative_pieces(t), t.spark)


def check_formats(t: Tables) -> DataFrame:
    return _merge(format_pieces(t), t.spark)


def check_enums(t: Tables) -> DataFrame:
    return _merge(enum_pieces(t), t.spark)


def check_person_subtype(t: Tables) -> DataFrame:
    return _merge(person_subtype_pieces(t), t.spark)


def check_invoice_subtype(t: Tables) -> DataFrame:
    return _merge(invoice_subtype_pieces(t), t.spark)


def check_column_domains(t: Tables) -> DataFrame:
    return _merge(width_pieces(t), t.spark)


def row_rules(table: str) -> list[tuple[str, Column]]:
    """(rule name, failing condition) of every rule that looks at one row of
    ``table`` alone: required columns, signs, formats, allowed values,
    subtype rules and text widths."""
    rules: list[tuple[str, Column]] = []
    for tab, col in REQUIRED:
        if tab == table:
            rules.append((f"not_null:{col}", is_missing(F.col(col))))
    if table == "product":
        rules += [(f"non_negative:{c}", F.col(c) < 0) for c in ("price", "weight")]
    for tab, col, pattern in FORMAT_PATTERNS:
        if tab == table:
            rules.append((f"format:{col}", ~is_missing(F.col(col)) & ~F.col(col).rlike(pattern)))
    for tab, col, allowed in ENUMS:
        if tab == table:
            rules.append((f"enum:{col}", ~is_missing(F.col(col)) & ~F.col(col).isin(*allowed)))
    if table == "person":
        rules += [(name, fails(check)) for name, check in person_checks().items()]
    if table == "invoice":
        rules += [(name, fails(check)) for name, check in invoice_checks().items()]
    if table in WIDTH_TABLES:
        for field in SCHEMAS[table].fields:
            if isinstance(field.dataType, T.StringType):
                width = NARROW_WIDTHS.get((table, field.name), DEFAULT_WIDTH)
                rules.append((f"width:{field.name}", F.char_length(F.col(field.name)) > width))
    return rules


def row_rule_pieces(t: Tables, tables: list[str] | None = None) -> list[Piece]:
    """All row-level rules of a table in one scan: each row yields the names
    of the rules it fails (NULL conditions pass), exploded to violations."""
    out = []
    for table in tables or REFERENCE_TABLES:
        rules = row_rules(table)
        if not rules:
            continue
        failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
        rows = t[table].select(row_key(table).alias("_key"), F.explode(failed).alias("_rule"))
        out.append((table, violations(rows, table, F.col("_rule"), F.col("_key"))))
    return out


def validate(t: Tables, tables: list[str] | None = None) -> DataFrame:
    """Every rule at once, repeated rows removed.  Each table is read once
    for its row-level rules, once for its key and once per reference."""
    pieces = [
        p
        for rule in (row_rule_pieces, primary_key_pieces, foreign_key_pieces)
        for p in rule(t, tables)
    ]
    return _merge(pieces, t.spark)


def validate_retail_tables(t: Tables, out_path: str) -> DataFrame:
    """Write the violation list as a table and return it as read back."""
    validate(t).write.mode("overwrite").parquet(out_path)
    return t.spark.read.parquet(out_path)


def quarantine_invalid_rows(t: Tables, out_path: str) -> DataFrame:
    """Split each reference table into admitted and quarantined rows.

    Copies are dropped first and the de-duplicated tables are checkpointed,
    so the rules (which check references against every de-duplicated target
    row) and the split read them without recomputing.  Each table is written
    once to ``<out>/<table>/``, partitioned by ``outcome``: ``admitted`` rows
    and ``quarantined`` rows with ``failed_rules`` (NULL for admitted rows).
    Returns one count row per table; copies dropped are the rows read less
    the rows written.
    """
    spark = t.spark
    with ThreadPoolExecutor(max_workers=len(REFERENCE_TABLES)) as pool:
        copies_once = dict(zip(REFERENCE_TABLES, pool.map(lambda n: t[n].distinct().transform(checkpointed), REFERENCE_TABLES)))
    deduped = t.with_tables(**copies_once)
    found = (
        validate(deduped)
        .groupBy("table_name", "row_key")
        .agg(F.array_sort(F.collect_set("rule")).alias("failed_rules"))
        .transform(checkpointed)
    )
    def split(table: str) -> tuple:
        rules = found.filter(F.col("table_name") == table).select(F.col("row_key").alias("_row_key"), "failed_rules")
        rows = deduped[table].withColumn("_row_key", row_key(table)).join(rules, "_row_key", "left").drop("_row_key")
        outcome = F.when(F.col("failed_rules").isNull(), F.lit("admitted")).otherwise(F.lit("quarantined"))
        path = f"{out_path}/{table}"
        rows.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)
        counts = dict(spark.read.parquet(path).groupBy("outcome").count().collect())
        rows_read = t[table].count()
        admitted, quarantined = counts.get("admitted", 0), counts.get("quarantined", 0)
        return (table, rows_read, rows_read - admitted - quarantined, admitted, quarantined)

    # The ten splits are independent jobs; submitting them together lets
    # the scheduler fill idle executors with the small tables' tasks.
    with ThreadPoolExecutor(max_workers=len(REFERENCE_TABLES)) as pool:
        summaries = list(pool.map(split, REFERENCE_TABLES))
    return spark.createDataFrame(
        summaries, "table_name string, rows_read long, copies_dropped long, admitted long, quarantined long"
    )


# ---------------------------------------------------------------- validated inserts


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` by column name; columns they omit become NULL and
    columns the table lacks are refused."""
    extra = set(rows.columns) - set(table.columns)
    if extra:
        raise ValueError(f"columns not in the table: {sorted(extra)}")
    return table.unionByName(rows, allowMissingColumns=True).select(*table.columns)


def judge_inserts(t: Tables, table: str, rows: DataFrame, also: dict[str, DataFrame] | None = None) -> DataFrame:
    """New ``rows`` of ``table`` with ``failed_rules`` (sorted names, empty
    when admitted), judged against the current tables of ``t``.

    Row rules are the same as the table checks.  The key must have no NULL
    part, occur once among the new rows and not exist in the table.  A
    non-NULL reference must resolve to a current row or to a row of ``also``
    (new rows of the referenced table admitted in the same batch)."""
    schema_cols = [f.name for f in SCHEMAS[table].fields]
    new = insert_rows(t.spark.createDataFrame([], SCHEMAS[table]), rows).transform(checkpointed)
    key = PRIMARY_KEYS[table]
    checks = [F.when(cond, F.lit(name)) for name, cond in row_rules(table)]
    any_missing = reduce(lambda a, b: a | b, [is_missing(F.col(c)) for c in key])
    checks.append(F.when(any_missing, F.lit("primary_key")))
    repeated = new.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies"))
    existing = t[table].select(*key).distinct().withColumn("_exists", F.lit(True))
    judged = new.join(repeated, key, "left").join(existing, key, "left")
    checks.append(F.when((F.col("_copies") > 1) | F.col("_exists").isNotNull(), F.lit("primary_key")))
    for tab, col, target in FOREIGN_KEYS:
        if tab != table:
            continue
        ids = t[target].select("id")
        if also and target in also:
            ids = ids.unionByName(also[target].select("id"))
        flag = f"_ok_{col}"
        judged = judged.join(ids.distinct().select(F.col("id").alias(col), F.lit(True).alias(flag)), col, "left")
        checks.append(F.when(F.col(col).isNotNull() & F.col(flag).isNull(), F.lit(f"foreign_key:{col}")))
    failed = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    return judged.select(*schema_cols, failed.alias("failed_rules"))


def insert_validated(
    t: Tables, table: str, rows: DataFrame, out: str, also: dict[str, DataFrame] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write ``<out>/<table>``, the table with the admitted new rows appended,
    and ``<out>/<table>_rejected``, the refused rows with their failed rules;
    return both as read back.  The current table is read, never
    overwritten."""
    judged = judge_inserts(t, table, rows, also).transform(checkpointed)
    admitted = judged.filter(F.size("failed_rules") == 0).drop("failed_rules")
    insert_rows(t[table], admitted).write.mode("overwrite").parquet(f"{out}/{table}")
    judged.filter(F.size("failed_rules") > 0).write.mode("overwrite").parquet(f"{out}/{table}_rejected")
    spark = t.spark
    return spark.read.schema(SCHEMAS[table]).parquet(f"{out}/{table}"), spark.read.parquet(f"{out}/{table}_rejected")
