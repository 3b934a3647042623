"""Concurrent till and back-office sessions equal one serial replay in
commit order, and lose no update."""

import os

import pytest
from pyspark.sql import functions as F

from shopfloor import jobs
from tests import brute
from tests.conftest import sf_dir
from tests.helpers import normalize, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sessions_equal_serial_replay(spark, scratch, folder):
    tables = sf_dir(folder)
    out = os.path.join(scratch, "sessions")
    got = jobs.concurrent_sale_sessions(spark, tables, out)
    outcomes, on_hand = brute.sessions_from_folder(tables)
    assert spark_rows(got.select("session", "seq", "status")) == normalize(outcomes)
    stock = spark_rows(spark.read.parquet(f"{out}/store_contains"))
    assert stock == normalize((s, p, q) for (s, p), q in on_hand.items())


def test_adjustments_change_later_sales(spark, scratch):
    tables = sf_dir("sf0.01")
    out = os.path.join(scratch, "sessions")
    got = jobs.concurrent_sale_sessions(spark, tables, out)
    sales_alone = jobs.process_sale_requests(spark, tables, os.path.join(scratch, "sales"))
    together = got.filter(F.col("session") == "sale").select("seq", "status")
    alone = sales_alone.select("seq", "status")
    # The back office took stock the tills would otherwise have sold.
    assert together.subtract(alone).count() > 0
