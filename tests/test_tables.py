"""Jobs that rewrite tables: deletes, snapshots, change capture, layouts,
ingest, quarantine and the shift audit log."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopfloor import jobs
from shopfloor.plans.changes import capture_changes
from shopfloor.operators import deletes
from shopfloor.plans import snapshots
from shopfloor.sources.schemas import RAW_TABLES, REFERENCE_TABLES, SCHEMAS
from shopfloor.sources.tables import Tables
from tests import brute
from tests.conftest import sf_dir
from tests.helpers import normalize, spark_rows

FOLDERS = ["sf0.001", "odd"]

# ------------------------------------------------------------------ deletes


def _and(*xs):
    if any(x is False for x in xs):
        return False
    return None if any(x is None for x in xs) else True


def _or(*xs):
    if any(x is True for x in xs):
        return True
    return None if any(x is None for x in xs) else False


def _eq(a, b):
    return None if a is None or b is None else a == b


def invoice_ok(typ, pid, status, address, reg):
    """Both invoice subtype checks in three-valued logic; only FALSE fails."""
    typ, status, address = (None if v == "" else v for v in (typ, status, address))
    order_check = _or(
        _and(_eq(typ, "order"), pid is not None, status is not None, address is not None),
        _and(_eq(typ, "sale"), pid is None, status is None, address is None),
    )
    sale_check = _or(_and(_eq(typ, "sale"), reg is not None), _and(_eq(typ, "order"), reg is None))
    return order_check is not False and sale_check is not False


def delete_replay(tables_dir, target, ids):
    """Rows removed and invoices nulled per table, computed row by row."""
    cols = {name: [f.name for f in SCHEMAS[name].fields] for name in REFERENCE_TABLES}
    data = {name: set(brute.rows(brute.read(tables_dir, name), cols[name])) for name in REFERENCE_TABLES}
    pos = {name: {c: i for i, c in enumerate(cols[name])} for name in REFERENCE_TABLES}
    target_ids = {r[0] for r in data[target]}
    known = set(ids) & target_ids
    inv = pos["invoice"]

    def registers_of(store_id):
        return {r[0] for r in data["cash_register"] if r[1] == store_id}

    def blocked(i):
        for r in data["invoice"]:
            pid, reg = r[inv["person_id"]], r[inv["cash_register_id"]]
            if target == "person" and pid == i:
                pid = None
            elif target == "cash_register" and reg == i:
                reg = None
            elif target == "store" and reg is not None and reg in registers_of(i):
                reg = None
            else:
                continue
            if not invoice_ok(r[inv["type"]], pid, r[inv["status"]], r[inv["address"]], reg):
                return True
        return False

    doomed = {i for i in known if target not in ("person", "cash_register", "store") or not blocked(i)}
    gone = {target: doomed}
    if target == "store":
        gone["cash_register"] = {r[0] for r in data["cash_register"] if r[1] in doomed}
    after = {name: set(rows) for name, rows in data.items()}
    for parent, ids_gone in gone.items():
        after[parent] = {r for r in after[parent] if r[0] not in ids_gone}
        for child, col in deletes.CASCADES[parent]:
            after[child] = {r for r in after[child] if r[pos[child][col]] not in ids_gone}
    nulled = 0
    for r in after["invoice"]:
        if r[inv["person_id"]] in gone.get("person", set()) or r[inv["cash_register_id"]] in gone.get("cash_register", set()):
            nulled += 1
    return [
        (name, len(data[name]) - len(after[name]), nulled if name == "invoice" else 0) for name in REFERENCE_TABLES
    ]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("target", ["store", "person", "cash_register", "product"])
def test_delete_cascade_equals_replay(spark, scratch, folder, target):
    tables = sf_dir(folder)
    ids = sorted({int(i) for i in brute.read(tables, target)["id"].dropna()})
    # Every id of the table plus one that matches nothing.
    requested = ids + [10**15]
    frame = spark.createDataFrame([(i,) for i in requested], "id long")
    got = jobs.delete_cascade(spark, tables, target=target, ids=frame, out=os.path.join(scratch, "del"))
    assert spark_rows(got) == normalize(delete_replay(tables, target, requested))


def test_blocked_store_changes_nothing(spark, scratch):
    tables = sf_dir("odd")
    blocked = jobs.delete_blocked(spark, tables, target="store").select("id").limit(1).collect()
    assert blocked, "the odd tables hold a store whose sales would break"
    frame = spark.createDataFrame([(blocked[0][0],)], "id long")
    got = jobs.delete_cascade(spark, tables, target="store", ids=frame, out=os.path.join(scratch, "del"))
    assert got.filter((F.col("rows_removed") != 0) | (F.col("rows_nulled") != 0)).count() == 0


# ------------------------------------------------------------------ snapshots and change capture


def test_snapshot_is_stale_until_refreshed(spark, scratch):
    tables = sf_dir("sf0.001")
    t = Tables(spark, tables)
    root = os.path.join(scratch, "snap")
    first = spark_rows(snapshots.inventory_snapshot(t, root))
    # Every quantity grows by 1000: the stored rows must not follow until a refresh.
    grown = t.with_tables(store_contains=t["store_contains"].withColumn("quantity", F.col("quantity") + 1000))
    assert spark_rows(snapshots.SnapshotStore(spark, root).read()) == first
    refreshed = spark_rows(snapshots.refresh_snapshot(grown, root))
    shifted = normalize((s, loc, p, n, None if q is None else q + 1000) for s, loc, p, n, q in first)
    assert refreshed == shifted
    assert spark_rows(snapshots.refresh_snapshot(grown, root)) == refreshed
    above = spark_rows(jobs.well_stocked_inventory(spark, tables, 1050, root))
    assert above == [r for r in refreshed if r[4] is not None and r[4] > 1050]


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_log_replays_before_into_after(spark, folder):
    tables = sf_dir(folder)
    changes = spark_rows(jobs.capture_inventory_changes(spark, tables))
    state = brute.opening_stock(brute.rows(brute.read(tables, "store_contains"), ["store_id", "product_id", "quantity"]))
    after = {(s, p): q for s, p, q in spark_rows(jobs.deduct_sold_stock(spark, tables))}
    for s, p, op, old, new in changes:
        assert op == "update" and state[(s, p)] == old and old != new
        state[(s, p)] = new
    assert state == after


@pytest.mark.parametrize("folder", FOLDERS)
def test_incremental_refresh_equals_full_refresh(spark, scratch, folder):
    tables = sf_dir(folder)
    got = jobs.incremental_snapshot_refresh(spark, tables, os.path.join(scratch, "inc"))
    t = Tables(spark, tables)
    full = snapshots.inventory_rows(t.with_tables(store_contains=jobs.deduct_sold_stock(spark, tables)))
    assert spark_rows(got) == spark_rows(full)


# ------------------------------------------------------------------ layouts and ingest


def test_layout_by_name_keeps_rows_and_orders_files(spark, scratch):
    tables = sf_dir("odd")
    out = os.path.join(scratch, "by_name")
    got = jobs.layout_by_name(spark, tables, out)
    assert spark_rows(got) == spark_rows(Tables(spark, tables)["product"].distinct())
    ranges = (
        spark.read.parquet(out).groupBy(F.spark_partition_id().alias("p"), F.input_file_name().alias("f"))
        .agg(F.min("name").alias("lo"), F.max("name").alias("hi"))
        .filter(F.col("lo").isNotNull()).orderBy("lo").collect()
    )
    for a, b in zip(ranges, ranges[1:]):
        assert a["hi"] <= b["lo"]
    plan = got.filter(F.col("name").startswith("Laptop"))._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(name,Laptop)" in plan


def test_layout_by_product_store_joins_without_reshuffle(spark, scratch):
    tables = sf_dir("odd")
    saved = jobs.layout_by_product_store(spark, tables, os.path.join(scratch, "by_product"))
    assert spark_rows(saved) == spark_rows(Tables(spark, tables)["store_contains"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        other = saved.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
        plan = saved.join(other, "product_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan


def test_ingest_is_typed_and_repeatable(spark, scratch):
    tables = sf_dir("odd")
    out = os.path.join(scratch, "typed")
    first = {r["table_name"]: r for r in jobs.ingest_retail_tables(spark, tables, out).collect()}
    assert set(first) == set(RAW_TABLES)
    for name in RAW_TABLES:
        raw = brute.read(tables, name)
        strings = [f.name for f in SCHEMAS[name].fields if f.dataType.simpleString() == "string"]
        empties = int(sum((raw[c] == "").sum() for c in strings))
        assert (first[name]["rows_read"], first[name]["rows_written"], first[name]["empty_strings_nulled"]) == (
            len(raw), len(raw), empties
        ), name
        typed = spark.read.parquet(os.path.join(out, f"{name}.parquet"))
        assert typed.schema == SCHEMAS[name], name
    snapshot = {name: spark_rows(spark.read.parquet(os.path.join(out, f"{name}.parquet"))) for name in ("person", "product")}
    jobs.ingest_retail_tables(spark, tables, out)
    for name, rows in snapshot.items():
        assert spark_rows(spark.read.parquet(os.path.join(out, f"{name}.parquet"))) == rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_counts_add_up(spark, scratch, folder):
    tables = sf_dir(folder)
    out = os.path.join(scratch, "q")
    counts = {r["table_name"]: r for r in jobs.quarantine_invalid_rows(spark, tables, out).collect()}
    assert set(counts) == set(REFERENCE_TABLES)
    for name, r in counts.items():
        assert r["rows_read"] == r["copies_dropped"] + r["admitted"] + r["quarantined"], name
        assert r["rows_read"] == len(brute.read(tables, name)), name
        assert r["copies_dropped"] == len(brute.read(tables, name)) - len(brute.read(tables, name).drop_duplicates()), name


# ------------------------------------------------------------------ shift audit


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_numbers_distinct_shifts_in_order(spark, scratch, folder):
    tables = sf_dir(folder)
    now = dt.datetime(2026, 2, 3, 4, 5, 6)
    got = jobs.audit_shift_changes(spark, tables, os.path.join(scratch, "log"), now=now)
    shifts = set(brute.rows(brute.read(tables, "operates"), ["person_id", "cash_register_id", "start_time", "finish_time"]))

    def nulls_first(v):
        return (v is not None, v if v is not None else "")

    ordered = sorted(shifts, key=lambda r: (nulls_first(r[2]), nulls_first(r[0]), nulls_first(r[1]), nulls_first(r[3])))
    want = [
        (i, p, r, "Started operating at " + (start or ""), now) for i, (p, r, start, _) in enumerate(ordered, start=1)
    ]
    assert spark_rows(got) == normalize(want)


# ------------------------------------------------------------------ validated inserts


def test_insert_validated_refuses_bad_rows(spark, scratch):
    from shopfloor.operators import integrity

    t = Tables(spark, sf_dir("sf0.001"))
    first = t["invoice"].agg(F.max("id")).first()[0]
    register = t["cash_register"].select("id").first()[0]
    customer = t["person"].filter(F.col("type") == "customer").select("id").first()[0]
    # Made-up new invoices: one good sale, one good order, and one fault each.
    rows = spark.createDataFrame(
        [
            (first + 1, "2026-01-02T10:00:00Z", "2026-01-02", "sale", None, None, None, register),
            (first + 2, "2026-01-02T10:00:00Z", "2026-01-02", "order", customer, "Pending", "Main St 1", None),
            (first + 3, "2026-01-02T10:00:00Z", "2026-01-02", "sale", None, None, None, 10**15),
            (first + 4, None, "2026-01-02", "sale", None, None, None, register),
            (first + 5, "2026-01-02T10:00:00Z", "2026-01-02", "refund", None, None, None, register),
            (first + 6, "2026-01-02T10:00:00Z", "2026-01-02", "sale", customer, None, None, register),
            (first, "2026-01-02T10:00:00Z", "2026-01-02", "sale", None, None, None, register),
            (first + 7, "2026-01-02T10:00:00Z", "2026-01-02", "sale", None, None, None, register),
            (first + 7, "2026-01-03T10:00:00Z", "2026-01-03", "sale", None, None, None, register),
        ],
        SCHEMAS["invoice"],
    )
    table, rejected = integrity.insert_validated(t, "invoice", rows, os.path.join(scratch, "ins"))
    got = {r["id"]: r["failed_rules"] for r in rejected.collect()}
    assert got[first + 3] == ["foreign_key:cash_register_id"]
    assert got[first + 4] == ["not_null:time"]
    assert "enum:type" in got[first + 5]
    assert got[first + 6] == ["invoice_order_check"]
    assert got[first] == ["primary_key"]
    assert got[first + 7] == ["primary_key"]
    assert set(got) == {first, first + 3, first + 4, first + 5, first + 6, first + 7}
    assert table.count() == t["invoice"].count() + 2
    assert table.filter(F.col("id").isin(first + 1, first + 2)).count() == 2


def test_insert_validated_admits_the_sale_procedure_output(spark, scratch):
    got = {r["table_name"]: r for r in jobs.insert_validated(spark, sf_dir("sf0.001"), os.path.join(scratch, "i")).collect()}
    for name in ("invoice", "invoice_contains"):
        assert got[name]["rows_offered"] > 0
        assert got[name]["rejected"] == 0, name


def test_a_second_audit_continues_the_log(spark, scratch):
    log = os.path.join(scratch, "log")
    first = jobs.audit_shift_changes(spark, sf_dir("odd"), log).count()
    ids = sorted(r["log_id"] for r in jobs.audit_shift_changes(spark, sf_dir("odd"), log).select("log_id").collect())
    assert ids == list(range(first + 1, 2 * first + 1))


def test_a_second_capture_returns_only_its_own_changes(spark, scratch):
    log = os.path.join(scratch, "changes")
    runs = [spark_rows(jobs.capture_inventory_changes(spark, sf_dir("odd"), log)) for _ in range(2)]
    assert runs[0] == runs[1]
    assert spark.read.parquet(log).count() == 2 * len(runs[0])


def test_changes_of_every_kind_are_captured(spark):
    old = spark.createDataFrame([(1, 5), (2, 6), (3, None), (4, 7), (6, None)], "id long, q long")
    new = spark.createDataFrame([(1, 5), (2, 8), (3, None), (5, 9), (6, 1)], "id long, q long")
    got = {tuple(r) for r in capture_changes(old, new, ["id"], "q").collect()}
    assert got == {(2, "update", 6, 8), (4, "delete", 7, None), (5, "insert", None, 9), (6, "update", None, 1)}


def test_reports_run_on_ingested_tables(spark, scratch):
    out = os.path.join(scratch, "typed")
    jobs.ingest_retail_tables(spark, sf_dir("odd"), out)
    assert spark_rows(jobs.store_performance(spark, out)) == spark_rows(jobs.store_performance(spark, sf_dir("odd")))
