"""Register shifts: merging re-sent rows and the audit log of inserted shifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.ids import number_rows
from shopfloor.session import path_exists

AUDIT_ORDER = ("start_time", "person_id", "cash_register_id", "finish_time")


def dedupe_shifts(operates: DataFrame) -> DataFrame:
    """One row per (person, register, start): the greatest finish time (text
    order by code point, NULLs skipped) and the number of distinct versions."""
    return (
        operates.distinct()
        .groupBy("person_id", "cash_register_id", "start_time")
        .agg(F.max("finish_time").alias("finish_time"), F.count(F.lit(1)).alias("versions"))
    )


def started_log(shifts: DataFrame, first_log_id: int, now: dt.datetime) -> DataFrame:
    """'Started operating at <start_time>' for each distinct shift row,
    numbered after ``first_log_id`` in (start, person, register, finish)
    order with NULLs first."""
    numbered = number_rows(shifts.distinct(), [F.col(c).asc_nulls_first() for c in AUDIT_ORDER], "log_id", start=first_log_id)
    return numbered.select(
        "log_id", "person_id", "cash_register_id",
        F.concat(F.lit("Started operating at "), F.coalesce(F.col("start_time"), F.lit(""))).alias("action"),
        F.lit(now).cast(T.TimestampNTZType()).alias("log_time"),
    )


def last_log_id(spark: SparkSession, log: str) -> int:
    """The highest id in the operation log at ``log``, 0 if there is none yet."""
    if not path_exists(spark, log):
        return 0
    return spark.read.schema("log_id long").parquet(log).agg(F.max("log_id")).first()[0] or 0


def audit_shift_changes(operates: DataFrame, log: str, now: dt.datetime) -> DataFrame:
    """Append a row for every inserted shift to the operation log at ``log`` and
    return these rows.  Ids continue after the highest one in the log."""
    spark = operates.sparkSession
    last = last_log_id(spark, log)
    rows = started_log(operates, last, now)
    rows.write.mode("append").parquet(log)
    return spark.read.schema(rows.schema).parquet(log).filter(F.col("log_id") > last)
