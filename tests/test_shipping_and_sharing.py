"""Order shipping against a serial replay, and the laws of repairs, forecasts and masking."""

import hashlib
import hmac
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopfloor import jobs
from shopfloor.operators import order_shipping
from shopfloor.operators.masking import keyed_token
from shopfloor.sources.tables import Tables
from tests.conftest import sf_dir

FOLDERS = ["sf0.001", "odd"]


def replay(pending, lines, stocks, held):
    """Orders one after the other: rows, shipments and what is left."""
    left = defaultdict(int)
    for stock, product, quantity in set(held):
        left[product, stock] += quantity or 0
    needs = defaultdict(lambda: defaultdict(int))
    for order, product, quantity in set(lines):
        if quantity is not None and quantity > 0:
            needs[order][product] += quantity
    usable = defaultdict(dict)
    for (product, stock), quantity in sorted(left.items()):
        if stock in stocks and quantity > 0:
            usable[product][stock] = quantity
    rows, shipments = [], []
    for order in sorted(pending):
        short = [p for p, n in needs[order].items() if sum(usable[p].values()) < n]
        if short or not needs[order]:
            rows.append((order, "insufficient_stock" if short else "nothing_to_ship", min(short, default=None), 0, 0))
            continue
        own = []
        for product, n in needs[order].items():
            for stock in sorted(usable[product]):
                units = min(n, usable[product][stock])
                if units:
                    own.append((order, product, stock, units))
                    usable[product][stock] -= units
                    left[product, stock] -= units
                    n -= units
        shipments += own
        rows.append((order, "shipped", None, sum(x[3] for x in own), len({x[2] for x in own})))
    return rows, shipments, left


def check_shipping(t, out):
    got = order_shipping.ship_pending_orders(t, out).collect()
    pending = [r["id"] for r in t["invoice"].where("type = 'order' AND status = 'Pending'").collect()]
    lines = [(r["invoice_id"], r["product_id"], r["quantity"]) for r in t["invoice_contains"].collect()]
    held = [(r["stock_id"], r["product_id"], r["quantity"]) for r in t["stock_contains"].collect()]
    rows, shipments, left = replay(pending, lines, {r["id"] for r in t["stock"].collect()}, held)
    assert sorted(map(tuple, got)) == rows
    assert sorted(map(tuple, t.spark.read.parquet(f"{out}/shipments").collect())) == sorted(shipments)
    after = t.spark.read.parquet(f"{out}/stock_contains").collect()
    assert {(r["product_id"], r["stock_id"]): r["quantity"] or 0 for r in after} == left and len(after) == len(left)
    sent = {r[0] for r in rows if r[1] == "shipped"}
    want = Counter(tuple(r.asDict().values()) for r in t["invoice"].withColumn("status", F.when(F.col("id").isin(*sent), "Shipped").otherwise(F.col("status"))).collect())
    assert Counter(map(tuple, t.spark.read.parquet(f"{out}/invoice").collect())) == want
    return Counter(r[1] for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_shipping_equals_serial_replay(spark, scratch, folder):
    check_shipping(Tables(spark, sf_dir(folder)), scratch)


def test_shipping_of_scarce_products(spark, scratch):
    rng = random.Random(8)
    base = Tables(spark, sf_dir("sf0.001"))
    orders = [(k, None, None, "order", 1, "Pending" if k % 9 else "pending", None, None) for k in range(200)]
    lines = [(rng.randrange(200), rng.randrange(6), rng.choice([1, 2, 3, 9, 0, -4, None, 500])) for _ in range(500)]
    held = [(rng.randrange(5), p, rng.choice([40, 25, 0, -3, None])) for p in range(5) for _ in range(8)]
    made = {"invoice": orders, "invoice_contains": lines, "stock_contains": held, "stock": [(k, "x") for k in range(4)]}
    t = base.with_tables(**{name: spark.createDataFrame(rows, base[name].schema) for name, rows in made.items()})
    assert len(check_shipping(t, scratch)) == 3
    empty = t.with_tables(invoice=t["invoice"].limit(0), stock_contains=t["stock_contains"].limit(0))
    assert order_shipping.ship_pending_orders(empty, os.path.join(scratch, "empty")).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_second_repair_mends_nothing(spark, scratch, folder):
    tables = sf_dir(folder)
    first = jobs.repair_text_values(spark, tables, scratch)
    assert first.where("new_value IS NOT NULL").count()
    for name in ("product", "person", "invoice", "operates"):
        assert spark.read.parquet(f"{scratch}/{name}.parquet").count() == spark.read.parquet(f"{tables}/{name}.parquet").count()
    assert jobs.repair_text_values(spark, scratch, os.path.join(scratch, "again")).where("new_value IS NOT NULL").count() == 0


def test_forecasts_beat_the_last_month_and_continue(spark):
    tables = sf_dir("sf0.01")
    error = jobs.forecast_product_demand(spark, tables).agg(F.sum(F.abs(F.col("forecast_check") - F.col("units_actual"))), F.sum(F.abs(F.col("units_previous") - F.col("units_actual")))).first()
    assert error[0] <= 0.9 * error[1]
    before = {r["product_id"]: r["forecast_next"] for r in jobs.forecast_product_demand(spark, tables, "2025-11").collect()}
    after = {r["product_id"]: r["forecast_check"] for r in jobs.forecast_product_demand(spark, tables).collect()}
    assert before == pytest.approx({k: after[k] for k in before})


@pytest.mark.parametrize("folder", FOLDERS)
def test_masked_tables_join_alike(spark, scratch, folder):
    t = Tables(spark, sf_dir(folder))
    # The secret is made up for the test.
    got = jobs.share_masked_tables(spark, sf_dir(folder), scratch, "made-up secret").collect()

    def token(value):
        return hmac.new(b"made-up secret", str(value).encode(), hashlib.sha256).hexdigest()

    orders = Counter(r["person_id"] for r in t["invoice"].where("type = 'order'").collect())
    shifts = Counter(r["person_id"] for r in t["operates"].distinct().collect())
    people = t["person"].collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((token(p["id"]), p["type"], p["role"], orders[p["id"]], shifts[p["id"]])) for p in people)
    assert spark.read.parquet(f"{scratch}/person.parquet").columns == ["id", "type", "role"]
    written = Counter(r["person_id"] for r in spark.read.parquet(f"{scratch}/invoice.parquet").collect())
    assert written == Counter(r["person_id"] and token(r["person_id"]) for r in t["invoice"].collect())


def test_other_secrets_give_other_tokens(spark):
    row = spark.range(1).select(*[keyed_token(F.lit(7), s) for s in ("a", "b")], keyed_token(F.lit(None), "a")).first()
    assert row[0] != row[1] and row[2] is None
