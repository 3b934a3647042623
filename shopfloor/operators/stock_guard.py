"""The stock guard: accept a sale line only when the selling store holds enough.

A rejected line consumes nothing, so the decision for a line depends on every
earlier decision for the same (store, product): this is a fold, not a
running sum.  The plan keeps everything that does not need the fold in the
JVM: unknown ids, order invoices and unstocked products are decided by joins.
For the rest, lines are hash-partitioned by (store_id, product_id, piece) and
sorted, and ``mapInPandas`` walks the sorted Arrow batches carrying the balance
across batch boundaries, so memory stays at one batch.

An ordinary key is one piece.  A key holding more than one task's share of the
lines is hot and is cut into pieces of consecutive invoices, each of which is
folded by itself once its opening balance is known (see :func:`cut_hot_keys`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.partitions import dealt_by
from shopfloor.operators.reports import opening_stock
from shopfloor.session import checkpointed, saved, ship_package
from shopfloor.sources.tables import Tables

ACCEPTED = "accepted"
CONSTRAINT = "constraint_violation"
NOT_A_SALE = "not_a_sale"
NOT_STOCKED = "not_stocked"
INSUFFICIENT = "insufficient_stock"

LINE_OUTCOME_SCHEMA = (
    "invoice_id long, product_id long, quantity long, store_id long, status string, on_hand_after long"
)
_KEY = ["store_id", "product_id"]
_PIECE = [*_KEY, "piece"]
_LINE = ["invoice_id", "product_id", "quantity", "store_id"]
_FOLD_SCHEMA = "invoice_id long, product_id long, quantity long, store_id long, status string, on_hand_after long"


def line_context(t: Tables, lines: DataFrame) -> DataFrame:
    """Attach to each line everything the stateless rules need: whether its
    invoice and product exist, the invoice type, the resolved store and the
    opening stock of (store, product) when that pair is listed."""
    invoices = t["invoice"].select(
        F.col("id").alias("invoice_id"), F.col("type").alias("_type"), "cash_register_id"
    ).dropDuplicates(["invoice_id"])
    regs = t["cash_register"].select(F.col("id").alias("cash_register_id"), F.col("store_id").alias("_reg_store")).dropDuplicates(["cash_register_id"])
    stores = t["store"].select(F.col("id").alias("_reg_store")).distinct().withColumn("_store_ok", F.lit(True))
    products = t["product"].select(F.col("id").alias("product_id")).distinct().withColumn("_product_ok", F.lit(True))
    invoice_store = (
        invoices.join(regs, "cash_register_id", "left")
        .join(stores, "_reg_store", "left")
        .select(
            "invoice_id", "_type",
            F.when(F.col("_store_ok"), F.col("_reg_store")).alias("store_id"),
            F.lit(True).alias("_invoice_ok"),
        )
    )
    opening = opening_stock(t["store_contains"])
    return (
        lines.join(invoice_store, "invoice_id", "left")
        .join(products, "product_id", "left")
        .join(opening, ["store_id", "product_id"], "left")
    )


def _stateless_status(ctx: DataFrame) -> DataFrame:
    status = (
        F.when(
            F.col("quantity").isNull() | F.col("_invoice_ok").isNull() | F.col("_product_ok").isNull(),
            F.lit(CONSTRAINT),
        )
        .when(F.coalesce(F.col("_type") != "sale", F.lit(True)), F.lit(NOT_A_SALE))
        .when(F.col("opening").isNull(), F.lit(NOT_STOCKED))
    )
    return ctx.withColumn("status", status)


def _fold_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk candidate lines sorted by (store, product, piece, invoice, quantity)."""
    key = None
    on_hand = 0
    last_accepted_invoice = None
    for pdf in batches:
        if pdf.empty:
            continue
        stores = pdf["store_id"].tolist()
        prods = pdf["product_id"].tolist()
        pieces = pdf["piece"].tolist()
        invs = pdf["invoice_id"].tolist()
        qtys = pdf["quantity"].tolist()
        opens = pdf["opening"].tolist()
        status = [None] * len(pdf)
        after = [None] * len(pdf)
        for i in range(len(pdf)):
            k = (stores[i], prods[i], pieces[i])
            if k != key:
                key = k
                on_hand = int(opens[i])
                last_accepted_invoice = None
            q = int(qtys[i])
            if invs[i] == last_accepted_invoice:
                status[i] = CONSTRAINT
            elif on_hand < q:
                status[i] = INSUFFICIENT
            else:
                on_hand -= q
                last_accepted_invoice = invs[i]
                status[i] = ACCEPTED
                after[i] = on_hand
        yield pd.DataFrame(
            {
                "invoice_id": pdf["invoice_id"],
                "product_id": pdf["product_id"],
                "quantity": pdf["quantity"],
                "store_id": pdf["store_id"],
                "status": status,
                "on_hand_after": pd.array(after, dtype="Int64"),
            }
        )


def fold_candidates(candidates: DataFrame, partitions: int | None = None) -> DataFrame:
    """Run the ordered fold over lines that passed every stateless rule.

    ``candidates`` has invoice_id, product_id, quantity, store_id, piece and the
    balance that the piece opens with.
    """
    spark = candidates.sparkSession
    ship_package(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = candidates.repartition(n, *_PIECE).sortWithinPartitions(*_PIECE, "invoice_id", "quantity")
    return ordered.mapInPandas(_fold_lines, _FOLD_SCHEMA)


def hot_keys(candidates: DataFrame, hot_lines: int) -> DataFrame:
    """(store_id, product_id) keys holding more than ``hot_lines`` candidate
    lines."""
    return (
        candidates.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > hot_lines).select(*_KEY)
    )


def fair_share(lines: DataFrame) -> int:
    """One task's fair share of ``lines``: their count over the shuffle
    partitions.  Candidates are a subset of the lines, so at most as many
    keys as partitions can exceed it."""
    spark = lines.sparkSession
    return max(lines.count() // int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def _closing_balances(lines: pd.DataFrame) -> pd.DataFrame:
    """What a piece leaves for each balance it may open with, given its first lines."""
    lines = lines.sort_values("invoice_id")
    first = lines.iloc[0]
    balance = int(first["lowest"]) + np.arange(max(int(first["largest"]), 1))
    quantities = lines["quantity"].tolist()
    for at, quantity in enumerate(quantities):
        if at % 64 == 0 and (balance == balance[0]).all():
            # All openings have led to the same balance: go on with one.
            one = int(balance[0])
            for rest in quantities[at:]:
                one -= rest if one >= rest else 0
            balance = np.full(len(balance), one)
            break
        balance = np.where(balance >= quantity, balance - quantity, balance)
    return pd.DataFrame({**{c: [first[c]] for c in (*_PIECE, "opening", "lowest")}, "closing": [balance.tolist()]})


def _opening_balances(pieces: pd.DataFrame) -> pd.DataFrame:
    """The balance each piece of one key opens with."""
    pieces = pieces.sort_values("piece")
    balance, opened = int(pieces["opening"].iloc[0]), []
    for lowest, closing in zip(pieces["lowest"].tolist(), pieces["closing"].tolist()):
        opened.append(balance)
        balance = int(closing[balance - int(lowest)])
    return pieces[_PIECE].assign(opening=opened)


def cut_hot_keys(hot: DataFrame) -> DataFrame:
    """Candidate lines of hot keys in pieces, with the balance each opens with.

    If a refused line took what is left instead of nothing, the balance would follow
    from running sums alone.  The true balance is never below that one, and less than
    the largest quantity above it.  So each piece has few balances to open with; it
    works out, beside the others, where each of them leads, and a walk over the pieces
    then finds the true ones.  Lines that ask for more than there ever was are refused
    in any case and are left out of this.  Of an invoice's lines only the smallest
    counts: the others repeat it, or ask for more than it was refused.

    A key that opens below 0 stays in one piece."""
    spark = hot.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = F.when(F.col("opening") >= 0, F.col("invoice_id")).otherwise(0)
    piece = F.when(F.col("opening") >= 0, F.spark_partition_id()).otherwise(0)
    placed = hot.withColumn("_spread", spread).repartitionByRange(n, *_KEY, "_spread").withColumn("piece", piece).drop("_spread").transform(checkpointed)

    firsts = placed.where("opening >= 0").groupBy(*_PIECE, "invoice_id").agg(F.min("quantity").alias("quantity"), F.first("opening").alias("opening"))
    most = firsts.groupBy(*_KEY).agg((F.first("opening") - F.sum(F.least("quantity", F.lit(0)))).alias("most"))
    able = firsts.join(most, _KEY).where("quantity <= most")
    order = Window.partitionBy(*_PIECE).orderBy("invoice_id")
    sums = able.withColumn("used", F.sum("quantity").over(order)).groupBy(*_PIECE).agg(
        F.first("opening").alias("opening"), F.sum("quantity").alias("used"), F.max("used").alias("peak"), F.max("quantity").alias("largest")
    )
    earlier = Window.partitionBy(*_KEY).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("used").over(earlier), F.lit(0))
    bounds = sums.withColumn("before", before).withColumn("peak", F.max(F.col("before") + F.col("peak")).over(earlier))
    # What refused lines would have taken beyond the stock has not left it.
    short = F.greatest(F.coalesce("peak", F.lit(0)) - F.col("opening"), F.lit(0))
    bounds = bounds.select(*_PIECE, (F.col("opening") - F.col("before") + short).alias("lowest"), F.max("largest").over(Window.partitionBy(*_KEY)).alias("largest"))

    schema = "store_id long, product_id long, piece int, opening long"
    closing = able.join(bounds, _PIECE).groupBy(*_PIECE).applyInPandas(_closing_balances, schema + ", lowest long, closing array<long>")
    opened = closing.groupBy(*_KEY).applyInPandas(_opening_balances, schema).withColumnRenamed("opening", "_opened")
    # Pieces that no line of could ever be met need no balance beyond one that refuses them all.
    found = placed.join(opened, _PIECE, "left")
    return found.select(*_LINE, "piece", F.coalesce("_opened", F.when(F.col("opening") >= 0, 0).otherwise(F.col("opening"))).alias("opening"))


def judge_lines(t: Tables, lines: DataFrame, hot_lines: int | None = None) -> DataFrame:
    """Status of each distinct line of ``lines`` (invoice_id, product_id,
    quantity), replayed in (invoice_id, product_id, quantity) order against
    the opening store stock of ``t``.

    Lines are folded key by key, keys spread over all tasks.  Hot keys (more than
    ``hot_lines`` lines, by default one task's :func:`fair_share` of the input)
    are first cut into pieces by :func:`cut_hot_keys`.

    Lines are looked up once and written with what was found, since the count of
    each key's lines and both kinds of keys need them."""
    ctx = _stateless_status(line_context(t, dealt_by(lines, "invoice_id").distinct()))
    ctx = saved(ctx.select(*_LINE, "opening", "status"), "sale_line_context")
    decided = ctx.filter(F.col("status").isNotNull()).select(
        *_LINE, "status", F.lit(None).cast("long").alias("on_hand_after")
    )
    candidates = ctx.filter(F.col("status").isNull()).select(*_LINE, "opening")
    hot = hot_keys(candidates, fair_share(lines) if hot_lines is None else hot_lines).withColumn("_hot", F.lit(True))
    # Under the default fair-share rule there are at most as many hot keys as
    # partitions, so broadcasting them is bounded; a caller's own threshold
    # may select more, and then the join is left to adaptive execution.
    routed = candidates.join(F.broadcast(hot) if hot_lines is None else hot, _KEY, "left")
    pieces = cut_hot_keys(routed.filter(F.col("_hot").isNotNull()).drop("_hot"))
    whole = routed.filter(F.col("_hot").isNull()).drop("_hot").withColumn("piece", F.lit(0))
    return decided.unionByName(fold_candidates(whole.unionByName(pieces)))


def guard_sale_lines(t: Tables, hot_lines: int | None = None) -> DataFrame:
    """Judge every distinct invoice line against the store stock."""
    return judge_lines(t, t["invoice_contains"], hot_lines)


def stock_after(store_contains: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Store inventory after subtracting accepted lines: one row per distinct
    (store_id, product_id) of ``store_contains``; no pair added or removed."""
    sold = (
        outcomes.filter(F.col("status") == ACCEPTED)
        .groupBy("store_id", "product_id")
        .agg(F.sum("quantity").alias("_sold"))
    )
    return (
        opening_stock(store_contains)
        .join(sold, ["store_id", "product_id"], "left")
        .select(
            "store_id", "product_id",
            (F.col("opening") - F.coalesce(F.col("_sold"), F.lit(0))).cast("long").alias("quantity"),
        )
    )


def deduct_sold_stock(t: Tables) -> DataFrame:
    return stock_after(t["store_contains"], guard_sale_lines(t))
