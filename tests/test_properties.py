"""Random inputs: the stock guard and the sale procedure equal their serial
replays, whichever route (hot-key scan or plain fold) the work takes."""

import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopfloor.operators import stock_guard
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.tables import Tables
from tests import brute
from tests.helpers import normalize, spark_rows

PRODUCTS = [1, 2, 3]
STORES = [10, 20]

lines_strategy = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=30),  # invoice
        st.sampled_from(PRODUCTS),
        st.one_of(st.integers(min_value=1, max_value=6), st.integers(min_value=-3, max_value=0), st.none()),
    ),
    min_size=1,
    max_size=60,
)
stock_strategy = st.lists(
    st.tuples(st.sampled_from(STORES), st.sampled_from(PRODUCTS), st.integers(min_value=-2, max_value=25)),
    min_size=1,
    max_size=6,
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=lines_strategy, stock=stock_strategy, positive_only=st.booleans())
def test_guard_matches_replay_on_random_lines(spark, lines, stock, positive_only):
    if positive_only:
        lines = [(i, p, None if q is None else abs(q) + 1) for i, p, q in lines]
    invoices = [(i, None, None, "sale", None, None, None, 100 if i % 2 else 200) for i in range(1, 31)]
    data = {
        "product": [(p, f"p{p}", decimal.Decimal("1.00"), None, None) for p in PRODUCTS],
        "store": [(s, "X") for s in STORES],
        "cash_register": [(100, 10), (200, 20)],
        "invoice": invoices,
        "store_contains": stock,
        "invoice_contains": lines,
    }
    t = Tables(spark, None, {n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in data.items()})
    want = normalize(brute.guard_lines(
        lines,
        [(i, typ, reg) for i, _, _, typ, _, _, _, reg in invoices],
        data["cash_register"],
        [(s,) for s, _ in data["store"]],
        stock,
        [(p,) for p in PRODUCTS],
    ))
    assert spark_rows(stock_guard.guard_sale_lines(t, hot_lines=0)) == want
    assert spark_rows(stock_guard.guard_sale_lines(t)) == want


baskets_strategy = st.lists(
    st.tuples(
        st.sampled_from([100, 200, 300, None]),  # register; 300 belongs to no known store
        st.one_of(st.none(), st.lists(st.one_of(st.sampled_from(PRODUCTS + [9]), st.none()), max_size=4)),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(baskets=baskets_strategy, stock=stock_strategy)
def test_baskets_match_replay_on_random_requests(spark, tmp_path, baskets, stock):
    import datetime as dt

    from shopfloor.operators import sales

    ts = dt.datetime(2026, 1, 5, 9, 0, 0)
    requests = [(seq, reg, 7, basket, ts) for seq, (reg, basket) in enumerate(baskets, start=1)]
    data = {
        "product": [(p, f"p{p}", decimal.Decimal(f"{p}.50"), None, None) for p in PRODUCTS],
        "store": [(s, "X") for s in STORES],
        "cash_register": [(100, 10), (200, 20), (300, 99)],
        "invoice": [(5, None, None, "sale", None, None, None, 100)],
        "store_contains": stock,
        "operates": [(7, 100, "2025-01-01T08:00:00Z", None)],
        "sale_request": requests,
    }
    t = Tables(spark, None, {n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in data.items()})
    outcomes, on_hand, _ = brute.process_sales(
        requests, [(p, decimal.Decimal(f"{p}.50")) for p in PRODUCTS], data["cash_register"],
        [(s,) for s in STORES], stock, 5,
    )
    out = str(tmp_path / f"run{abs(hash((tuple(map(str, baskets)), tuple(stock))))}")
    got = spark_rows(sales.process_sale_requests(t, out, now=ts))
    assert got == normalize(outcomes)
    assert spark_rows(spark.read.parquet(f"{out}/store_contains")) == normalize(
        (s, p, q) for (s, p), q in on_hand.items()
    )


adjustments_strategy = st.lists(
    st.tuples(
        st.sampled_from(["p1", "p2", "p3", "nope", None]),
        st.sampled_from(STORES + [None]),
        st.one_of(st.integers(min_value=-4, max_value=6), st.none()),
    ),
    max_size=12,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(baskets=baskets_strategy, stock=stock_strategy, adjustments=adjustments_strategy)
def test_sessions_match_replay_on_random_requests(spark, tmp_path_factory, baskets, stock, adjustments):
    import datetime as dt

    from shopfloor import jobs

    folder = tmp_path_factory.mktemp("tables")
    ts = dt.datetime(2026, 1, 5, 9, 0, 0)
    # Sale seqs are odd and adjustment seqs even, so the two feeds interleave.
    data = {
        "product": [(p, f"p{p}", decimal.Decimal(f"{p}.50"), None, None) for p in PRODUCTS],
        "store": [(s, "X") for s in STORES],
        "cash_register": [(100, 10), (200, 20), (300, 99)],
        "store_contains": stock,
        "stock_contains": [(1, p, 5) for p in PRODUCTS],
        "sale_request": [(2 * i + 1, reg, 7, basket, ts) for i, (reg, basket) in enumerate(baskets)],
        "stock_adjustment": [(2 * i + 2, name, store, 1, q) for i, (name, store, q) in enumerate(adjustments)],
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    outcomes, on_hand = brute.sessions_from_folder(str(folder))
    out = str(folder / "out")
    got = jobs.concurrent_sale_sessions(spark, str(folder), out)
    assert spark_rows(got.select("session", "seq", "status")) == normalize(outcomes)
    assert spark_rows(spark.read.parquet(f"{out}/store_contains")) == normalize(
        (s, p, q) for (s, p), q in on_hand.items()
    )
