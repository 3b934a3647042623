"""Jobs that build on each other: the lasting log, inserts by name, catalog changes,
restocking and the whole day, against serial replays."""

import decimal
import os
import random

import pytest
from pyspark.sql import functions as F

from shopfloor import jobs
from shopfloor.operators import adjustments, baskets, reference_sql, restocking
from shopfloor.plans import changes, snapshots
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.tables import Tables
from tests import brute
from tests.conftest import sf_dir
from tests.helpers import duck, duck_rows, normalize, spark_rows

FOLDERS = ["sf0.001", "odd"]
OPERATES = ["person_id", "cash_register_id", "start_time", "finish_time"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_one_log_over_two_runs(spark, scratch, folder):
    tables = sf_dir(folder)
    log = os.path.join(scratch, "log")
    first = jobs.build_operation_log(spark, tables, log).orderBy("log_id").collect()

    def text(value):
        return value is not None, value or ""

    shifts = set(brute.rows(brute.read(tables, "operates"), OPERATES))
    want = [(p, r, f"Started operating at {s or ''}") for p, r, s, f in sorted(shifts, key=lambda x: (text(x[2]), x[0], x[1], text(x[3])))]
    _, _, accepted = brute.sales_from_folder(tables)
    for _, _, register, person, _, _ in accepted:
        own = sorted((x for x in shifts if x[:2] == (person, register)), key=lambda x: (text(x[2]), text(x[3])))
        want += [(p, r, f"Updated operation at {s or ''}") for p, r, s, _ in own]
    assert [(r["log_id"], *r[1:4]) for r in first] == [(k, *row) for k, row in enumerate(want, 1)]
    second = jobs.build_operation_log(spark, tables, log).orderBy("log_id").collect()
    assert second[: len(first)] == first
    assert [(r["log_id"], *r[1:4]) for r in second[len(first) :]] == [(k, *row) for k, row in enumerate(want, len(want) + 1)]


def test_inserts_equal_serial_replay(spark, scratch):
    rng = random.Random(4)
    names = {"a": {1}, "b": {2}, "c": {3, 4}, "d": {5}}
    product = [(k, n, None, None, None) for n, ids in names.items() for k in ids]
    held = [(10, 1, 5), (10, 1, 5), (11, 2, None)]
    rows = [(k, rng.choice([*names, "A", None]), rng.choice([10, 11, 12, None]), rng.choice([0, -1, 7, None])) for k in range(60)]
    seen, want, added = {h[:2] for h in held}, [], []
    for seq, name, stock, quantity in rows:
        ids = names.get(name, set())
        only = next(iter(ids)) if len(ids) == 1 else None
        if only is None:
            status = "ambiguous_product" if ids else "unknown_product"
        elif quantity is None or stock not in (10, 11) or (stock, only) in seen:
            status = "constraint_violation"
        else:
            status = "inserted"
            seen.add((stock, only))
            added.append((stock, only, quantity))
        want.append((seq, only, status))
    data = {"product": product, "stock": [(10, "X"), (11, "Y")], "stock_contains": held}
    t = Tables(spark, None, {n: spark.createDataFrame(d, SCHEMAS[n]) for n, d in data.items()})
    given = spark.createDataFrame(rows, "seq long, product_name string, stock_id long, quantity long").repartition(5)
    assert spark_rows(adjustments.insert_stock_by_name(t, given, scratch + "/i")) == normalize(want)
    assert spark_rows(spark.read.parquet(scratch + "/i/stock_contains")) == normalize(held + added)
    assert spark.read.parquet(scratch + "/i/rejected").count() == len(rows) - len(added)


def test_catalog_changes_refresh_the_snapshot(spark, scratch):
    old = Tables(spark, sf_dir("odd"))
    name = F.when(F.col("id") % 3 == 0, F.lit(None)).when(F.col("id") % 3 == 1, F.upper("name")).otherwise(F.col("name"))
    new = old.with_tables(product=old["product"].withColumn("name", name), store=old["store"].withColumn("location", F.concat("location", F.lit("!"))))
    snapshots.inventory_snapshot(old, scratch + "/s")
    found = changes.capture_catalog_changes(old, new, scratch + "/log")
    values = {(r["table_name"], r["id"]): (r["old_value"], r["new_value"]) for r in found.collect()}
    want = {}
    for table, column in (("product", "name"), ("store", "location")):
        before, after = (dict(t[table].select("id", column).distinct().collect()) for t in (old, new))
        want |= {(table, k): (v, after[k]) for k, v in before.items() if v != after[k]}
    assert values == want and found.count() == len(want)
    assert spark_rows(changes.refresh_catalog_columns(spark, scratch + "/s", found)) == spark_rows(snapshots.inventory_rows(new))
    assert changes.capture_catalog_changes(new, new, scratch + "/log").count() == 0
    assert spark.read.schema(changes.CATALOG_CHANGE_SCHEMA).parquet(scratch + "/log").count() == len(want)


def shipped(needs, supplies):
    left = {(p, w): u for p, w, u in supplies}
    out = []
    for product, store, need in sorted(needs, key=lambda n: (n[0], -n[2], n[1])):
        for _, stock, _ in sorted((s for s in supplies if s[0] == product), key=lambda s: (-s[2], s[1])):
            units = min(need, left[product, stock])
            if units:
                out.append((product, stock, store, units))
                left[product, stock] -= units
                need -= units
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_restocking_equals_serial_replay(spark, seed):
    rng = random.Random(seed)
    needs = [(p, s, rng.randint(1, 6)) for p in range(4) for s in rng.sample(range(50), rng.choice([0, 3, 40]))]
    supplies = [(p, w, rng.choice([1, 9, 30, 200])) for p in range(4) for w in rng.sample(range(8), rng.choice([1, 4]))]
    got = restocking.match_needs(spark.createDataFrame(needs, "product_id long, store_id long, units long"), spark.createDataFrame(supplies, "product_id long, stock_id long, units long"))
    assert spark_rows(got) == normalize(shipped(needs, supplies))


@pytest.mark.parametrize("folder", FOLDERS)
def test_restocking_plan_of_a_folder(spark, folder):
    tables = sf_dir(folder)
    needs, supplies = {}, {}
    for _, product, quantity, store, status, _ in brute.guard_from_folder(tables):
        if status == "insufficient_stock":
            needs[product, store] = needs.get((product, store), 0) + quantity
    known = set(brute.read(tables, "stock")["id"])
    for stock, product, quantity in set(brute.rows(brute.read(tables, "stock_contains"), ["stock_id", "product_id", "quantity"])):
        if stock in known:
            supplies[product, stock] = supplies.get((product, stock), 0) + (quantity or 0)
    want = shipped([(*k, u) for k, u in needs.items() if u > 0], [(*k, u) for k, u in supplies.items() if u > 0])
    assert spark_rows(jobs.plan_store_restocking(spark, tables)) == normalize(want)


def test_large_invoices_are_paired_in_parts(spark):
    t = Tables(spark, sf_dir("sf0.001"))
    assert spark_rows(baskets.products_bought_together(t, part=2)) == spark_rows(baskets.products_bought_together(t))


@pytest.mark.parametrize("folder", FOLDERS)
def test_day_equals_serial_replay(spark, scratch, folder):
    tables = sf_dir(folder)
    out = os.path.join(scratch, "day")
    report = jobs.run_retail_day(spark, tables, out)
    _, on_hand, accepted = brute.sales_from_folder(tables)
    opening = brute.opening_stock(brute.rows(brute.read(tables, "store_contains"), ["store_id", "product_id", "quantity"]))
    names = {}
    for key, name in set(brute.rows(brute.read(tables, "product"), ["id", "name"])):
        names.setdefault(name or None, set()).add(key)
    closing = dict(on_hand)
    for _, name, store, _, quantity in brute.rows(brute.read(tables, "stock_adjustment"), ["seq", "product_name", "store_id", "stock_id", "quantity"]):
        ids = names.get(name, set()) if name else set()
        if len(ids) == 1 and quantity is not None and (store, min(ids)) in closing:
            closing[store, min(ids)] -= quantity
    prices = dict(brute.rows(brute.read(tables, "product"), ["id", "price"]))
    registers = dict(brute.rows(brute.read(tables, "cash_register"), ["id", "store_id"]))
    sales = {r[0]: r[1] for r in duck_rows(duck(tables), "SELECT store_id, total_sales FROM (%s)" % reference_sql("store_performance").strip().rstrip(";"))}
    sales = {k: v if v is None else decimal.Decimal(v) for k, v in sales.items()}
    for *_, register, _, _, ids in accepted:
        for price in (prices[p] for p in ids):
            store = registers[register]
            total = sales.get(store)
            sales[store] = total if price is None else (total or 0) + price
    units = [{}, {}, {}]
    for sums, stock in zip(units, (opening, on_hand, closing)):
        for (store, _), quantity in stock.items():
            sums[store] = sums.get(store, 0) + quantity
    want = []
    for store, location in set(brute.rows(brute.read(tables, "store"), ["id", "location"])):
        start, sold, end = (u.get(store, 0) for u in units)
        total = sales.get(store)
        kind = "Low" if total is None or total < 500 else "High" if total > 1000 else "Medium"
        want.append((store, location or None, start, start - sold, sold - end, end, total, kind))
    assert spark_rows(report) == normalize(want)
    ids = [r[0] for r in spark.read.parquet(f"{out}/operation_log").select("log_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    stored = snapshots.SnapshotStore(spark, f"{out}/snapshot").read().agg(F.sum("quantity")).first()[0]
    assert stored == snapshots.inventory_rows(Tables(spark, tables), spark.read.parquet(f"{out}/adjusted/store_contains")).agg(F.sum("quantity")).first()[0]

