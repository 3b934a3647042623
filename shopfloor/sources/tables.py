"""Reading the retail tables with their declared schemas.

A :class:`Tables` bundle reads lazily: each property builds a fresh scan, so
Catalyst prunes columns and pushes filters into the Parquet reader for every
query separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (nothing inferred)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """The retail tables of one folder, with optional replacements.

    ``overrides`` swaps in DataFrames for some tables (for example the store
    inventory after a batch of sales) while the rest still come from files.
    """

    def __init__(self, spark: SparkSession, base: str | None = None, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self.overrides = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.base is None:
            raise KeyError(f"table {name} has no source")
        return read_table(self.spark, self.base, name)

    def with_tables(self, **replacements: DataFrame) -> "Tables":
        merged = dict(self.overrides)
        merged.update(replacements)
        return Tables(self.spark, self.base, merged)

    def distinct(self, name: str) -> DataFrame:
        """The table with exact copies kept once."""
        return self[name].distinct()

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)


def open_tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)
