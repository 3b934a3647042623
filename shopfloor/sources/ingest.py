"""Ingestion of the raw tables into typed tables.

Every table is read with its declared schema (nothing inferred), empty
strings become NULL and the typed table is written under the output folder
by the same name, replacing earlier output.  Rows are never dropped or
merged, so repeated runs leave identical tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.exprs import blank_to_null
from shopfloor.sources.schemas import RAW_TABLES, SCHEMAS
from shopfloor.sources.tables import Tables, table_path


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(
        *[
            (blank_to_null(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
            for f in schema.fields
        ]
    )


def empty_string_count(schema: T.StructType) -> F.Column:
    terms = [F.when(F.col(f.name) == "", 1).otherwise(0) for f in schema.fields if isinstance(f.dataType, T.StringType)]
    if not terms:
        return F.lit(0).cast("long")
    return F.sum(reduce(lambda a, b: a + b, terms)).cast("long")


def ingest_retail_tables(t: Tables, out: str, tables: list[str] | None = None) -> DataFrame:
    spark = t.spark
    names = list(tables or RAW_TABLES)

    def write(name: str) -> None:
        typed(t[name], SCHEMAS[name]).write.mode("overwrite").parquet(table_path(out, name))

    # The tables are independent: write them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        list(pool.map(write, names))
    rows = []
    for name in names:
        schema = SCHEMAS[name]
        raw = t[name]
        target = table_path(out, name)
        stats = raw.agg(F.count(F.lit(1)).alias("rows_read"), empty_string_count(schema).alias("empty_strings_nulled"))
        written = spark.read.schema(schema).parquet(target).select(F.count(F.lit(1))).scalar()
        rows.append(
            stats.select(
                F.lit(name).alias("table_name"),
                "rows_read",
                written.cast("long").alias("rows_written"),
                F.coalesce("empty_strings_nulled", F.lit(0)).cast("long").alias("empty_strings_nulled"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), rows)
