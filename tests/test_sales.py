"""The stock guard and the sale procedure equal their serial replays."""

import datetime as dt
import decimal
import os
import random

import pytest
from pyspark.sql import functions as F

from shopfloor import jobs
from shopfloor.operators import sales, stock_guard
from shopfloor.session import checkpointed
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.tables import Tables
from tests import brute
from tests.conftest import sf_dir
from tests.helpers import normalize, spark_rows

FOLDERS = ["sf0.001", "odd"]


def built(spark, **tables) -> Tables:
    return Tables(spark, None, {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in tables.items()})


def test_guard_is_a_fold_not_a_running_sum(spark):
    # 10 on hand, requests of 6, 7 and 3: the 7 is refused and consumes
    # nothing, so the 3 still fits.  Plus the odd rows: a NULL quantity, a
    # repeated pair, an order invoice, an unknown product, a return.
    t = built(
        spark,
        product=[(1, "a", decimal.Decimal("1.00"), None, None), (2, "b", None, None, None)],
        store=[(10, "X")],
        cash_register=[(100, 10), (101, None)],
        invoice=[
            (1, None, None, "sale", None, None, None, 100),
            (2, None, None, "sale", None, None, None, 100),
            (3, None, None, "sale", None, None, None, 100),
            (4, None, None, "order", 7, "Pending", "x", None),
            (5, None, None, "sale", None, None, None, 101),
            (6, None, None, "sale", None, None, None, 100),
        ],
        store_contains=[(10, 1, 10), (10, 1, 10), (10, 2, None)],
        invoice_contains=[
            (1, 1, 6), (2, 1, 7), (3, 1, 3), (3, 1, 1), (1, 2, None), (4, 1, 1),
            (5, 1, 1), (6, 9, 1), (6, 1, -2), (6, 2, 0),
        ],
    )
    want = normalize([
        (1, 1, 6, 10, "accepted", 4),
        (1, 2, None, 10, "constraint_violation", None),
        (2, 1, 7, 10, "insufficient_stock", None),
        (3, 1, 1, 10, "accepted", 3),
        (3, 1, 3, 10, "constraint_violation", None),
        (4, 1, 1, None, "not_a_sale", None),
        (5, 1, 1, None, "not_stocked", None),
        (6, 1, -2, 10, "accepted", 5),
        (6, 2, 0, 10, "accepted", 0),
        (6, 9, 1, 10, "constraint_violation", None),
    ])
    for hot_lines in (None, 0):
        assert spark_rows(stock_guard.guard_sale_lines(t, hot_lines)) == want


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("hot_lines", [None, 0])
def test_guard_equals_serial_replay(spark, folder, hot_lines):
    # hot_lines=0 sends every key through the hot-key scan.
    tables = sf_dir(folder)
    got = spark_rows(stock_guard.guard_sale_lines(Tables(spark, tables), hot_lines))
    assert got == normalize(brute.guard_from_folder(tables))


@pytest.mark.parametrize("folder", FOLDERS)
def test_deducted_stock_falls_by_accepted_units(spark, folder):
    tables = sf_dir(folder)
    after = jobs.deduct_sold_stock(spark, tables)
    opening = brute.opening_stock(brute.rows(brute.read(tables, "store_contains"), ["store_id", "product_id", "quantity"]))
    lines = brute.guard_from_folder(tables)
    sold = {}
    for _, p, q, s, status, _ in lines:
        if status == "accepted":
            sold[(s, p)] = sold.get((s, p), 0) + q
    want = normalize((s, p, q - sold.get((s, p), 0)) for (s, p), q in opening.items())
    assert spark_rows(after) == want


def test_sale_baskets_on_built_rows(spark, scratch):
    ts = dt.datetime(2026, 1, 2, 10, 0, 0, 500000)
    t = built(
        spark,
        product=[
            (1, "a", decimal.Decimal("2.50"), None, None),
            (2, "b", decimal.Decimal("1.00"), None, None),
            (3, "c", None, None, None),
        ],
        store=[(10, "X")],
        cash_register=[(100, 10), (101, 99)],
        invoice=[(41, None, None, "sale", None, None, None, 100)],
        store_contains=[(10, 1, 1), (10, 2, 5), (10, 3, 5)],
        operates=[(7, 100, "2025-01-01T08:00:00Z", None), (7, 100, "2025-01-02T08:00:00Z", "2025-01-02T16:00:00Z")],
        sale_request=[
            (1, 100, 7, [1, 2, 2, None, 555], ts),       # accepted, repeated and unknown ids ignored
            (2, 100, 7, [2, 1], ts),                     # product 1 is gone: whole basket fails
            (3, 100, 8, [2], ts + dt.timedelta(hours=1)),  # accepted: the failed basket left product 2
            (4, None, 7, [2], ts),                       # no register
            (5, 101, 7, [2], ts),                        # register of an unknown store
            (6, 100, 7, None, None),                     # no clock
            (7, 100, 7, [], ts + dt.timedelta(hours=2)),  # empty basket: an invoice with total 0
            (8, 100, 7, [3], ts),                        # unknown price poisons the total
            (1, 100, 7, [1, 2, 2, None, 555], ts),       # re-delivered copy of seq 1
        ],
    )
    now = dt.datetime(2026, 3, 1, 0, 0, 0)
    out = os.path.join(scratch, "sales")
    got = spark_rows(sales.process_sale_requests(t, out, now=now))
    assert got == normalize([
        (1, 42, "accepted", decimal.Decimal("3.50")),
        (2, 43, "insufficient_stock", None),
        (3, 44, "accepted", decimal.Decimal("1.00")),
        (4, 45, "constraint_violation", None),
        (5, 46, "not_stocked", None),
        (6, 47, "constraint_violation", None),
        (7, 48, "accepted", decimal.Decimal("0.00")),
        (8, 49, "accepted", None),
    ])
    stock = spark_rows(spark.read.parquet(f"{out}/store_contains"))
    assert stock == normalize([(10, 1, 0), (10, 2, 3), (10, 3, 4)])
    invoices = spark_rows(spark.read.parquet(f"{out}/invoice").select("id", "time", "date", "type"))
    assert invoices == normalize([
        (42, "2026-01-02T10:00:00Z", "2026-01-02", "sale"),
        (44, "2026-01-02T11:00:00Z", "2026-01-02", "sale"),
        (48, "2026-01-02T12:00:00Z", "2026-01-02", "sale"),
        (49, "2026-01-02T10:00:00Z", "2026-01-02", "sale"),
    ])
    lines = spark_rows(spark.read.parquet(f"{out}/invoice_contains"))
    assert lines == normalize([(42, 1, 1), (42, 2, 1), (44, 2, 1), (49, 3, 1)])
    # Employee 7 at register 100: latest accepted sale is seq 8 (ts), both
    # shifts close at it, old ones included; each closing is logged.
    shifts = spark_rows(spark.read.parquet(f"{out}/operates"))
    assert shifts == normalize([
        (7, 100, "2025-01-01T08:00:00Z", "2026-01-02T10:00:00Z"),
        (7, 100, "2025-01-02T08:00:00Z", "2026-01-02T10:00:00Z"),
    ])
    log = spark.read.parquet(f"{out}/operation_log")
    assert sorted(r[0] for r in log.select("log_id").collect()) == list(range(1, 7))
    assert {r[0] for r in log.select("action").collect()} == {
        "Updated operation at 2025-01-01T08:00:00Z", "Updated operation at 2025-01-02T08:00:00Z"
    }
    assert log.filter(F.col("log_time") != F.lit(now)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_sales_equal_serial_replay(spark, scratch, folder):
    tables = sf_dir(folder)
    out = os.path.join(scratch, "sales")
    got = spark_rows(jobs.process_sale_requests(spark, tables, out))
    outcomes, on_hand, accepted = brute.sales_from_folder(tables)
    assert got == normalize(outcomes)
    stock = spark_rows(spark.read.parquet(f"{out}/store_contains"))
    assert stock == normalize((s, p, q) for (s, p), q in on_hand.items())
    lines = spark.read.parquet(f"{out}/invoice_contains")
    assert lines.count() == sum(len(a[5]) for a in accepted)
    assert spark.read.parquet(f"{out}/invoice").count() == len(accepted)


@pytest.mark.parametrize("folder", FOLDERS)
def test_invoice_ids_are_consecutive_in_seq_order(spark, folder):
    tables = sf_dir(folder)
    got = jobs.assign_invoice_ids(spark, tables).orderBy("seq").collect()
    last = int(brute.read(tables, "invoice")["id"].max())
    seqs = sorted(set(brute.read(tables, "sale_request")["seq"].tolist()))
    assert [(r["seq"], r["invoice_id"]) for r in got] == [(s, last + k) for k, s in enumerate(seqs, start=1)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_close_shifts_use_latest_accepted_sale(spark, scratch, folder):
    tables = sf_dir(folder)
    got = spark_rows(jobs.close_shifts(spark, tables, os.path.join(scratch, "shifts")))
    _, _, accepted = brute.sales_from_folder(tables)
    latest = {}
    for seq, _, reg, emp, ts, _ in accepted:
        if (emp, reg) not in latest or seq > latest[(emp, reg)][0]:
            latest[(emp, reg)] = (seq, ts)
    ops = set(brute.rows(brute.read(tables, "operates"), ["person_id", "cash_register_id", "start_time", "finish_time"]))
    want = []
    for p, r, start, finish in ops:
        hit = latest.get((p, r))
        new = hit[1].strftime("%Y-%m-%dT%H:%M:%SZ") if hit else finish
        want.append((p, r, start, finish, new))
    assert got == normalize(want)


def test_guard_after_the_stock_runs_short(spark):
    # Positive quantities only: 9 on hand, requests 4, 4, 2, 1, 3, 1 (and a
    # repeated pair after a refusal).  The prefix 4, 4 fits; 1 is left, so
    # the 2 and the 3 are refused, the first 1 takes the last unit and the
    # second 1 finds nothing.
    t = built(
        spark,
        product=[(1, "a", decimal.Decimal("1.00"), None, None)],
        store=[(10, "X")],
        cash_register=[(100, 10)],
        invoice=[(i, None, None, "sale", None, None, None, 100) for i in range(1, 8)],
        store_contains=[(10, 1, 9)],
        invoice_contains=[(1, 1, 4), (2, 1, 4), (3, 1, 2), (3, 1, 5), (4, 1, 1), (4, 1, 2), (5, 1, 3), (6, 1, 1)],
    )
    got = spark_rows(stock_guard.guard_sale_lines(t, hot_lines=0))
    assert got == normalize([
        (1, 1, 4, 10, "accepted", 5),
        (2, 1, 4, 10, "accepted", 1),
        (3, 1, 2, 10, "insufficient_stock", None),
        (3, 1, 5, 10, "insufficient_stock", None),
        (4, 1, 1, 10, "accepted", 0),
        (4, 1, 2, 10, "constraint_violation", None),
        (5, 1, 3, 10, "insufficient_stock", None),
        (6, 1, 1, 10, "insufficient_stock", None),
    ])


@pytest.mark.parametrize("folder", FOLDERS)
def test_failure_reasons_equal_serial_replay(spark, folder):
    tables = sf_dir(folder)
    got = jobs.basket_failure_reasons(spark, tables)
    brute.sales_from_folder(tables)
    counts = {}
    for _, store, product, status in brute.failures:
        counts[(store, product, status)] = counts.get((store, product, status), 0) + 1
    assert spark_rows(got.select("store_id", "product_id", "status", "failed_baskets")) == normalize(
        (s, p, st, n) for (s, p, st), n in counts.items()
    )
    for r in got.collect():
        if r["status"] == "insufficient_stock":
            assert r["message"] == f"Insufficient stock for product ID {r['product_id']} in store ID {r['store_id']}"
        else:
            assert r["message"] == "Invalid product or cash register ID"


@pytest.mark.parametrize("seed, stock", [(1, 40), (2, 0), (3, -6), (4, 5000)])
def test_one_hot_key_with_returns_is_cut_into_pieces(spark, seed, stock):
    rng = random.Random(seed)
    lines = [(i, 1, rng.choice([1, 1, 1, 2, 3, 7, 0, -1, -2, -9, 10**6])) for i in range(1, 1500) for _ in range(rng.choice([1, 1, 2]))]
    invoices = [(i, None, None, "sale", None, None, None, 100) for i in range(1, 1500)]
    data = {"product": [(1, "a", None, None, None)], "store": [(10, "X")], "cash_register": [(100, 10)], "store_contains": [(10, 1, stock)]}
    t = built(spark, invoice=invoices, invoice_contains=lines, **data)
    want = brute.guard_lines(lines, [(i, "sale", 100) for i in range(1, 1500)], [(100, 10)], [(10,)], [(10, 1, stock)], [(1,)])
    assert spark_rows(stock_guard.guard_sale_lines(t, hot_lines=100)) == normalize(want)
    hot = spark.createDataFrame([(i, p, q, 10, stock) for i, p, q in set(lines)], "invoice_id long, product_id long, quantity long, store_id long, opening long")
    sizes = [r["count"] for r in stock_guard.cut_hot_keys(hot).groupBy("piece").count().collect()]
    assert max(sizes) < len(set(lines)) / 4 or stock < 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_baskets_decided_by_bounds_equal_serial_replay(spark, folder):
    tables = sf_dir(folder)
    t = Tables(spark, tables)
    resolved = sales.resolve_requests(t, t["sale_request"]).transform(checkpointed)
    decisions, _ = sales.decide_baskets(t, resolved, hot_lines=5)
    outcomes, _, _ = brute.sales_from_folder(tables)
    failed = {seq: product for seq, _, product, _ in brute.failures}
    got = {r["seq"]: (r["status"], r["failed_product_id"]) for r in decisions.collect()}
    want = {seq: (status, failed.get(seq)) for seq, _, status, _ in outcomes}
    assert got == want and decisions.count() == len(want)
