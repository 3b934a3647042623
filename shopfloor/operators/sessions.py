"""Sale baskets and stock adjustments from concurrent sessions against one
shared inventory, without lost updates.

Two sessions write the same store balances: the till session sells baskets
(a basket succeeds whole or not at all and never takes a balance below 0) and
the back-office session subtracts adjustments (no floor).  Run naively, each
would read the opening balance, apply its own requests and write back, and
the later write would erase the earlier one.  Here every request gets one
commit position, ``(seq, session)``, and each store's balances are owned by
exactly one ordered fold that applies both kinds of request in that order:

* adjustments are judged alone (name resolution, NULL quantity), exactly as
  the batch adjustment job does, so their outcome is fixed before the fold;
  accepted ones enter the fold as plain balance changes of their store;
* baskets are judged in the fold against balances that include every
  earlier adjustment and accepted basket; only baskets holding a product in
  short supply (wanted by more baskets than stock minus adjustments covers)
  need it, the rest are decided by aggregation;
* warehouse subtractions come only from adjustments and commute, so they
  are one aggregation with no ordering at all.

Law: for every (store, product) the final balance equals the opening one
minus the accepted basket units minus the accepted adjustment quantities.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.exprs import poisoned_sum
from shopfloor.operators.adjustments import ACCEPTED as ADJ_ACCEPTED
from shopfloor.operators.adjustments import _apply, judge_adjustments
from shopfloor.operators.reports import opening_stock
from shopfloor.operators.sales import basket_lines, distinct_requests
from shopfloor.operators.stock_guard import ACCEPTED, CONSTRAINT, INSUFFICIENT, NOT_STOCKED
from shopfloor.session import checkpointed, ship_package
from shopfloor.sources.schemas import TOTAL
from shopfloor.sources.tables import Tables

SALE = "sale"
ADJUSTMENT = "adjustment"
OUTCOME_SCHEMA = "session string, seq long, product_id long, status string, total decimal(38,2)"
_FOLD_OUT = "seq long, status string"


def _fold_store_events(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk events sorted by (store, position, session, seq, product).

    A basket is the run of sale lines sharing (store, seq); an adjustment is
    one row that moves a balance by ``amount``.  Only basket decisions are
    emitted."""
    store = None
    balance: dict = {}
    current = None
    pending: list = []
    out_seq: list = []
    out_status: list = []

    def have(product, opening):
        value = balance.get(product)
        return int(opening) if value is None else value

    def decide(lines):
        for product, stocked, opening in lines:
            if not stocked:
                return NOT_STOCKED
            if have(product, opening) < 1:
                return INSUFFICIENT
        for product, _, opening in lines:
            balance[product] = have(product, opening) - 1
        return ACCEPTED

    def flush():
        if current is not None and current[0] == SALE:
            out_seq.append(current[1])
            out_status.append(decide(pending))

    for pdf in batches:
        for s, kind, q, p, st, op, amount in zip(
            pdf["store_id"].tolist(), pdf["kind"].tolist(), pdf["seq"].tolist(), pdf["product_id"].tolist(),
            pdf["stocked"].tolist(), pdf["opening"].tolist(), pdf["amount"].tolist(),
        ):
            if s != store:
                flush()
                store, balance, current, pending = s, {}, None, []
            if kind == ADJUSTMENT:
                flush()
                current, pending = None, []
                if st:
                    balance[p] = have(p, op) - int(amount)
                continue
            if current != (SALE, q):
                flush()
                current, pending = (SALE, q), []
            pending.append((p, bool(st), op))
        if out_seq:
            yield pd.DataFrame({"seq": out_seq, "status": out_status})
            out_seq, out_status = [], []
    flush()
    if out_seq:
        yield pd.DataFrame({"seq": out_seq, "status": out_status})


def run_sessions(t: Tables, out: str, sales_first_on_tie: bool = True) -> DataFrame:
    """Apply the sale baskets and stock adjustments of ``t`` in one commit
    order and write ``outcomes``, ``store_contains`` and ``stock_contains``
    under ``out``; returns the outcomes (one row per distinct request of
    each session)."""
    spark = t.spark
    ship_package(spark)
    sale_rank, adj_rank = (0, 1) if sales_first_on_tie else (1, 0)
    opening = opening_stock(t["store_contains"])

    # Till session: baskets resolved to their register's store.
    regs = (
        t["cash_register"].select(F.col("id").alias("cash_register_id"), F.col("store_id").alias("_reg_store"),
                                  F.lit(True).alias("_reg_ok"))
        .dropDuplicates(["cash_register_id"])
    )
    stores = t["store"].select(F.col("id").alias("_reg_store"), F.lit(True).alias("_store_ok")).dropDuplicates(["_reg_store"])
    reqs = (
        distinct_requests(t["sale_request"])
        .join(regs, "cash_register_id", "left")
        .join(stores, "_reg_store", "left")
        .select(
            "seq", "product_ids",
            F.when(F.col("_store_ok"), F.col("_reg_store")).alias("store_id"),
            F.when(F.col("ts").isNull() | F.col("_reg_ok").isNull(), F.lit(CONSTRAINT)).alias("pre_status"),
        )
        .transform(checkpointed)
    )
    live = reqs.filter(F.col("pre_status").isNull())
    lines = basket_lines(t, live)
    has_lines = lines.select("seq").distinct().withColumn("_has", F.lit(True))
    shaped = live.join(has_lines, "seq", "left")
    fixed = reqs.filter(F.col("pre_status").isNotNull()).select("seq", F.col("pre_status").alias("status"))
    empty = shaped.filter(F.col("_has").isNull()).select("seq", F.lit(ACCEPTED).alias("status"))
    storeless = shaped.filter(F.col("_has").isNotNull() & F.col("store_id").isNull()).select(
        "seq", F.lit(NOT_STOCKED).alias("status")
    )

    # Back-office session: adjustments judged alone.
    judged = judge_adjustments(t["stock_adjustment"], t["product"]).transform(checkpointed)
    accepted_adj = judged.filter(F.col("status") == ADJ_ACCEPTED)

    sale_events = lines.filter(F.col("store_id").isNotNull()).select(
        "store_id", F.lit(SALE).alias("kind"), F.col("seq").alias("position"), F.lit(sale_rank).alias("rank"),
        "seq", "product_id", F.lit(1).cast("long").alias("amount"),
    )
    adj_events = accepted_adj.filter(F.col("store_id").isNotNull()).select(
        "store_id", F.lit(ADJUSTMENT).alias("kind"), F.col("seq").alias("position"), F.lit(adj_rank).alias("rank"),
        "seq", "product_id", F.col("quantity").alias("amount"),
    )
    events = (
        sale_events.unionByName(adj_events)
        .join(opening, ["store_id", "product_id"], "left")
        .withColumn("stocked", F.col("opening").isNotNull())
        .transform(checkpointed)
    )
    # A stocked (store, product) is safe when even every basket that wants it
    # succeeding, after every positive adjustment, leaves a unit for each:
    # its lines can never fail, so baskets made only of safe lines (and no
    # unstocked ones) are accepted without the fold, and adjustments of safe
    # pairs cannot change any decision.
    is_sale = F.col("kind") == SALE
    demand = (
        events.filter(F.col("stocked"))
        .groupBy("store_id", "product_id")
        .agg(
            (
                F.sum(F.when(is_sale, 1).otherwise(0))
                > F.max("opening") - F.sum(F.when(~is_sale, F.greatest(F.col("amount"), F.lit(0))).otherwise(0))
            ).alias("_unsafe")
        )
    )
    marked = events.join(demand, ["store_id", "product_id"], "left").withColumn(
        "_unsafe", F.coalesce(F.col("_unsafe"), F.lit(False))
    )
    per_basket = marked.filter(is_sale).groupBy("seq").agg(
        F.max(F.col("_unsafe").cast("int")).alias("_any_unsafe"),
        F.max((~F.col("stocked")).cast("int")).alias("_any_unstocked"),
    )
    settled = per_basket.filter(F.col("_any_unsafe") == 0).select(
        "seq", F.when(F.col("_any_unstocked") == 1, F.lit(NOT_STOCKED)).otherwise(F.lit(ACCEPTED)).alias("status")
    )
    fold_input = (
        marked.filter(is_sale & (F.col("_unsafe") | ~F.col("stocked")))
        .join(per_basket.filter(F.col("_any_unsafe") == 1).select("seq"), "seq", "left_semi")
        .unionByName(marked.filter(~is_sale & F.col("_unsafe")))
    )
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folded = (
        fold_input.repartition(n, "store_id")
        .sortWithinPartitions("store_id", "position", "rank", "seq", "product_id")
        .select("store_id", "kind", "seq", "product_id", "stocked", "opening", "amount")
        .mapInPandas(_fold_store_events, _FOLD_OUT)
    )
    decisions = (
        fixed.unionByName(empty).unionByName(storeless).unionByName(settled).unionByName(folded)
        .transform(checkpointed)
    )

    totals = lines.groupBy("seq").agg(poisoned_sum(F.col("price")).alias("_total"), F.lit(True).alias("_has_lines"))
    sale_outcomes = decisions.join(totals, "seq", "left").select(
        F.lit(SALE).alias("session"), "seq", F.lit(None).cast("long").alias("product_id"), "status",
        F.when(
            F.col("status") == ACCEPTED,
            F.when(F.col("_has_lines").isNull(), F.lit(0).cast(TOTAL)).otherwise(F.col("_total")),
        ).cast(TOTAL).alias("total"),
    )
    adj_outcomes = judged.select(
        F.lit(ADJUSTMENT).alias("session"), "seq", "product_id", "status", F.lit(None).cast(TOTAL).alias("total")
    )

    sold = (
        decisions.filter(F.col("status") == ACCEPTED).join(lines, "seq")
        .groupBy("store_id", "product_id").agg(F.count(F.lit(1)).alias("_sold"))
    )
    adjusted = accepted_adj.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("_adjusted"))
    store_after = (
        opening.join(sold, ["store_id", "product_id"], "left")
        .join(adjusted, ["store_id", "product_id"], "left")
        .select(
            "store_id", "product_id",
            (F.col("opening") - F.coalesce("_sold", F.lit(0)) - F.coalesce("_adjusted", F.lit(0))).cast("long").alias("quantity"),
        )
    )
    stock_after, _ = _apply(t["stock_contains"], accepted_adj, "stock_id")

    sale_outcomes.unionByName(adj_outcomes).write.mode("overwrite").parquet(f"{out}/outcomes")
    store_after.write.mode("overwrite").parquet(f"{out}/store_contains")
    stock_after.select("stock_id", "product_id", "quantity").write.mode("overwrite").parquet(f"{out}/stock_contains")
    return spark.read.schema(OUTCOME_SCHEMA).parquet(f"{out}/outcomes")
