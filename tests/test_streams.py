"""Each stream equals its batch job when its input arrives in several files,
with a stop and a restart from the checkpoint in between."""

import os
import time

import pandas as pd
from pyspark.sql import functions as F

from shopfloor import jobs
from shopfloor.sources.schemas import RAW_TABLES, SCHEMAS
from shopfloor.sources.tables import Tables
from shopfloor.streaming.adjustments import final_inventories, stream_stock_adjustments
from shopfloor.streaming.sale_lines import stream_sale_lines
from shopfloor.streaming.sale_requests import final_tables, stream_sale_requests
from shopfloor.streaming.shift_audit import stream_shift_audit
from tests import brute
from tests.conftest import sf_dir
from tests.helpers import spark_rows

FOLDER = "odd"


def split_source(tables: str, table: str, order: str, parts: int, target: str) -> list[pd.DataFrame]:
    """The table cut into ``parts`` ranges of ``order``, ascending; rows with
    a NULL ``order`` go last."""
    os.makedirs(target, exist_ok=True)
    df = brute.read(tables, table).sort_values(order, kind="stable").reset_index(drop=True)
    bounds = sorted(df[order].dropna().drop_duplicates().tolist())
    cuts = [bounds[len(bounds) * i // parts] for i in range(1, parts)]
    chunks, lo = [], None
    for hi in cuts + [None]:
        mask = pd.Series(True, index=df.index)
        if lo is not None:
            mask &= df[order] >= lo
        if hi is not None:
            mask &= df[order] < hi
        else:
            mask |= df[order].isna()
        chunks.append(df[mask])
        lo = hi
    return chunks


def drop_file(chunk: pd.DataFrame, target: str, i: int, schema) -> None:
    import pyarrow as pa
    import pyarrow.parquet as pq

    path = os.path.join(target, f"part-{i:03d}.parquet")
    pq.write_table(pa.Table.from_pandas(chunk, schema=schema, preserve_index=False), path)
    stamp = time.time() + i
    os.utime(path, (stamp, stamp))


def arrow_schema(tables: str, table: str):
    import pyarrow.parquet as pq

    return pq.read_schema(os.path.join(tables, f"{table}.parquet"))


def run_in_two_sittings(tables, table, order, scratch, run):
    """Deliver the first two thirds, run, deliver the rest and run again
    from the same checkpoint; returns the result of the second run."""
    src = os.path.join(scratch, "src")
    chunks = split_source(tables, table, order, 3, src)
    schema = arrow_schema(tables, table)
    drop_file(chunks[0], src, 0, schema)
    drop_file(chunks[1], src, 1, schema)
    run(src)
    drop_file(chunks[2], src, 2, schema)
    return run(src)


def test_stream_sale_lines_equals_guard(spark, scratch):
    tables = sf_dir(FOLDER)
    out = os.path.join(scratch, "out")
    got = run_in_two_sittings(
        tables, "invoice_contains", "invoice_id", scratch,
        lambda src: stream_sale_lines(spark, Tables(spark, tables), src, out, max_files_per_trigger=1),
    )
    assert spark_rows(got) == spark_rows(jobs.guard_sale_lines(spark, tables))


def test_stream_sale_requests_equals_batch(spark, scratch):
    tables = sf_dir(FOLDER)
    out = os.path.join(scratch, "out")

    def run(src):
        t = Tables(spark, tables)
        if os.path.exists(out):
            # By the second sitting, the invoice table holds the stream's own invoices.
            t = t.with_tables(invoice=t["invoice"].unionByName(final_tables(spark, out)["invoice"]))
        return stream_sale_requests(spark, t, src, out, max_files_per_trigger=1)

    got = run_in_two_sittings(tables, "sale_request", "seq", scratch, run)
    batch_out = os.path.join(scratch, "batch")
    want = jobs.process_sale_requests(spark, tables, batch_out)
    assert spark_rows(got) == spark_rows(want)
    final = final_tables(spark, out)
    for name in ("invoice", "invoice_contains", "store_contains", "operates"):
        assert spark_rows(final[name]) == spark_rows(spark.read.parquet(f"{batch_out}/{name}")), name
    log = final["operation_log"]
    assert sorted(r[0] for r in log.select("log_id").collect()) == list(range(1, log.count() + 1))
    want_log = spark.read.parquet(f"{batch_out}/operation_log")
    assert spark_rows(log.select("person_id", "cash_register_id", "action")) == spark_rows(
        want_log.select("person_id", "cash_register_id", "action")
    )


def test_stream_shift_audit_equals_batch(spark, scratch):
    tables = sf_dir(FOLDER)
    out = os.path.join(scratch, "out")
    got = run_in_two_sittings(
        tables, "operates", "person_id", scratch,
        lambda src: stream_shift_audit(spark, src, out, max_files_per_trigger=1),
    )
    ids = sorted(r[0] for r in got.select("log_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    want = jobs.audit_shift_changes(spark, tables, os.path.join(scratch, "batch"))
    cols = ["person_id", "cash_register_id", "action"]
    assert spark_rows(got.select(*cols)) == spark_rows(want.select(*cols))
    assert len(os.listdir(os.path.join(out, "log"))) >= 3


def test_stream_stock_adjustments_equals_batch(spark, scratch):
    tables = sf_dir(FOLDER)
    out = os.path.join(scratch, "out")
    # Arrival order does not matter: deliver by store, not by seq.
    got = run_in_two_sittings(
        tables, "stock_adjustment", "store_id", scratch,
        lambda src: stream_stock_adjustments(spark, Tables(spark, tables), src, out, max_files_per_trigger=1),
    )
    batch_out = os.path.join(scratch, "batch")
    want = jobs.apply_stock_adjustments(spark, tables, batch_out)
    assert spark_rows(got) == spark_rows(want)
    stores, stocks = final_inventories(spark, out)
    assert spark_rows(stores) == spark_rows(spark.read.parquet(f"{batch_out}/store_contains"))
    assert spark_rows(stocks) == spark_rows(spark.read.parquet(f"{batch_out}/stock_contains"))


def test_stream_store_revenue_matches_report(spark, scratch):
    tables = sf_dir(FOLDER)
    out = os.path.join(scratch, "out")
    got = jobs.stream_store_revenue(spark, tables, out=out)
    want = jobs.store_performance(spark, tables)
    assert spark_rows(got) == spark_rows(want)
    assert got.filter(F.col("store_id").isNull()).count() == 0


def test_stream_quarantine_reports_the_batch_rules(spark, scratch):
    from shopfloor.streaming.quarantine import stream_quarantine_invoices

    tables = sf_dir(FOLDER)
    out = os.path.join(scratch, "out")
    got = run_in_two_sittings(
        tables, "invoice", "id", scratch,
        lambda src: stream_quarantine_invoices(spark, Tables(spark, tables), src, out, max_files_per_trigger=1),
    )
    checks = [jobs.check_not_null, jobs.check_enums, jobs.check_invoice_subtype, jobs.check_foreign_keys,
              jobs.check_column_domains]
    want: dict = {}
    for check in checks:
        for r in check(spark, tables).filter(F.col("table_name") == "invoice").collect():
            want.setdefault(int(r["row_key"]), set()).add(r["rule"])
    rows = got.collect()
    assert len(rows) == len(brute.read(tables, "invoice"))
    for r in rows:
        rules = want.get(r["id"], set())
        assert r["failed_rules"] == sorted(rules), r["id"]
        assert r["admitted"] == (not rules)


def test_streams_read_tables_stored_as_folders(spark, scratch):
    """Part files as Spark writes them, beside the other tables."""
    tables = os.path.join(scratch, "tables")
    for name in RAW_TABLES:
        rows = spark.read.schema(SCHEMAS[name]).parquet(f"{sf_dir(FOLDER)}/{name}.parquet")
        rows.repartition(2).write.parquet(f"{tables}/{name}.parquet")
    audit = jobs.stream_shift_audit(spark, tables, out=os.path.join(scratch, "audit")).drop("log_time")
    assert spark_rows(audit) == spark_rows(jobs.audit_shift_changes(spark, tables, os.path.join(scratch, "log")).drop("log_time"))
    revenue = jobs.stream_store_revenue(spark, tables, out=os.path.join(scratch, "revenue"))
    assert revenue.count() == jobs.store_performance(spark, tables).count() > 0

