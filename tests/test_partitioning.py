"""Results do not depend on how the work is partitioned."""

import os
import re

import pytest

from shopfloor import jobs
from shopfloor.functions import partitions as dealing
from shopfloor.operators import baskets, integrity, reports, stock_guard
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.tables import Tables
from shopfloor.streaming.sale_lines import judged_line_stream
from tests.conftest import sf_dir
from tests.helpers import spark_rows


@pytest.fixture()
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")

    def use(n: int) -> None:
        spark.conf.set("spark.sql.shuffle.partitions", str(n))

    yield use
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_folds_and_numbering_ignore_partitioning(spark, scratch, partitions):
    tables = sf_dir("odd")
    results = []
    for n in (1, 3, 16):
        partitions(n)
        results.append((
            spark_rows(jobs.guard_sale_lines(spark, tables)),
            spark_rows(jobs.process_sale_requests(spark, tables, os.path.join(scratch, f"sales{n}"))),
            spark_rows(jobs.assign_invoice_ids(spark, tables)),
            spark_rows(jobs.audit_shift_changes(spark, tables, os.path.join(scratch, f"log{n}")).drop("log_time")),
        ))
    assert results[0] == results[1] == results[2]


def test_more_rows_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)
    lines = spark.range(3000).selectExpr("id AS invoice_id", "id % 7 AS product_id", "1L AS quantity")
    empty = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    t = Tables(spark, None, empty | {"invoice_contains": lines})
    assert reports.distinct_lines(t).rdd.getNumPartitions() == 30
    assert reports.invoice_item_counts(t).rdd.getNumPartitions() == 30
    pieces = integrity.foreign_key_pieces(t, ["invoice_contains"])
    assert [found.count() for _, found in pieces] == [3000, 3000]
    assert all("REPARTITION_BY_NUM" in found._jdf.queryExecution().toString() for _, found in pieces)


PRICED_REPORTS = [reports.invoice_totals, reports.daily_store_sales, reports.register_sales_summary, reports.location_sales]


@pytest.mark.parametrize("report", PRICED_REPORTS)
def test_lines_get_their_price_unsorted_in_tasks_of_bounded_rows(spark, monkeypatch, report):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)
    lines = spark.range(3000).selectExpr("id AS invoice_id", "id % 7 AS product_id", "1L AS quantity")
    empty = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    plan = report(Tables(spark, None, empty | {"invoice_contains": lines}))._jdf.queryExecution().toString()
    assert "ShuffledHashJoin [product_id" in plan
    assert re.search(r"hashpartitioning\(invoice_id#\d+L, 30\), REPARTITION_BY_NUM", plan)


def test_joined_lines_keep_their_tasks(spark, partitions):
    """A join would shuffle them again if they had fewer tasks than the session's shuffles."""
    partitions(40)
    lines = spark.range(30).selectExpr("id AS invoice_id", "id % 7 AS product_id", "1L AS quantity")
    assert dealing.dealt_by(lines, "invoice_id").rdd.getNumPartitions() == 40


def test_streamed_pairs_share_one_state_in_groups(spark, scratch):
    """Neither a call for every pair, nor a second record of the received lines."""
    empty = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    lines = spark.readStream.schema(SCHEMAS["invoice_contains"]).parquet(scratch)
    plan = judged_line_stream(Tables(spark, None, empty), lines)._jdf.queryExecution().analyzed().toString()
    assert plan.count("StreamingRelation") == 1
    assert "pmod(" in plan


@pytest.mark.parametrize("query", [stock_guard.guard_sale_lines])
def test_lines_are_looked_up_once(spark, query):
    """What follows reads the written lines, not invoices and registers again."""
    empty = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    lines = spark.range(20).selectExpr("id AS invoice_id", "id % 7 AS product_id", "1L AS quantity")
    plan = query(Tables(spark, None, empty | {"invoice_contains": lines}))._jdf.queryExecution().toString()
    assert "cash_register_id" not in plan


def test_pairs_are_counted_from_lines_gathered_once(spark):
    """Neither are lines shuffled again to be paired, nor looked up again to be counted."""
    empty = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    lines = spark.range(20).selectExpr("id AS invoice_id", "id % 7 AS product_id", "1L AS quantity")
    plan = baskets.products_bought_together(Tables(spark, None, empty | {"invoice_contains": lines}))._jdf.queryExecution().toString()
    assert "quantity" not in plan
