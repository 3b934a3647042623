"""Reports whose result is not stated by SQL alone."""

import pytest

from shopfloor import jobs
from tests.conftest import sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("prefix", ["Laptop", "Reusable", "M"])
def test_approximate_product_types_within_bound(spark, folder, prefix):
    tables = sf_dir(folder)
    exact = {r["location"]: r for r in jobs.inventory_by_name_prefix(spark, tables, prefix).collect()}
    approx = {r["location"]: r for r in jobs.approx_inventory_by_name_prefix(spark, tables, prefix).collect()}
    assert set(approx) == set(exact)
    for loc, r in approx.items():
        assert r["total_quantity"] == exact[loc]["total_quantity"]
        bound = max(1, 0.05 * exact[loc]["product_types"])
        assert abs(r["product_types"] - exact[loc]["product_types"]) <= bound, loc


def test_store_performance_is_ordered_highest_first(spark):
    rows = jobs.store_performance(spark, sf_dir("sf0.01")).collect()
    totals = [r["total_sales"] for r in rows]
    assert all((a is None) or (b is not None and a >= b) for a, b in zip(totals, totals[1:]))
    for r in rows:
        t = r["total_sales"]
        want = "High" if t is not None and t > 1000 else "Medium" if t is not None and t >= 500 else "Low"
        assert r["performance_category"] == want


def test_ambiguous_product_name_is_an_error(spark):
    with pytest.raises(Exception, match="ambiguous"):
        jobs.store_product_quantity(spark, sf_dir("odd"), 1, "Laptop").collect()


def _pushed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filters_reach_the_scan(spark):
    tables = sf_dir("sf0.001")
    assert "StringStartsWith(name,Laptop)" in _pushed(jobs.inventory_by_name_prefix(spark, tables))
    assert "StringStartsWith(name,Laptop)" in _pushed(jobs.approx_inventory_by_name_prefix(spark, tables))
    assert "EqualTo(stock_id,1)" in _pushed(jobs.warehouse_products(spark, tables))
    assert "EqualTo(type,sale)" in _pushed(jobs.store_performance(spark, tables))
    assert "EqualTo(type,order)" in _pushed(jobs.order_status_counts(spark, tables))


def test_product_quantity_by_name(spark, scratch):
    spark.createDataFrame([(1, "pen"), (2, "cup"), (3, "cup")], "id long, name string").write.parquet(f"{scratch}/product.parquet")
    spark.createDataFrame([(1, 1, 7), (1, 1, 7), (1, 1, None), (2, 1, 9)], "store_id long, product_id long, quantity long").write.parquet(f"{scratch}/store_contains.parquet")
    assert sorted(jobs.store_product_quantity(spark, scratch, 1, "pen").collect(), key=str) == [(7,), (None,)]
    assert jobs.store_product_quantity(spark, scratch, 1, "hat").count() == 0
    with pytest.raises(ValueError, match="ambiguous"):
        jobs.store_product_quantity(spark, scratch, 1, "cup")
