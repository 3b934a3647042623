"""Sale processing: baskets become sale invoices that consume store stock.

Semantics are those of applying the requests one at a time in ``seq`` order:

* every distinct request is numbered first and takes the next invoice id,
  whether or not it later succeeds;
* a NULL clock or a NULL/unknown register is a ``constraint_violation``;
* a basket's lines are its distinct non-NULL product ids that exist, one
  unit each; a line fails ``not_stocked`` when its store has no inventory
  row for it and ``insufficient_stock`` when nothing is left; the lowest
  failing product id decides the status and a failed basket changes nothing;
* an accepted basket consumes one unit per line, closes every shift of its
  (employee, register) pair at the sale time and logs each closed shift.

Baskets couple the products of one store, so the store is the unit of the
ordered fold.  A (store, product) wanted by no more baskets than its stock
covers can never fail, so baskets made only of such lines are decided by
aggregation, and the fold sees only the lines that can fail: those of
products in short supply, and unstocked ones.  In a store with more such lines
than one task should get, most baskets are decided by bounds on the balances
first (:func:`settle_by_bounds`), and only the rest is folded.  The fold input is
hash-partitioned by store and sorted by (store, seq, product);
``mapInPandas`` walks it and keeps what the store's baskets have taken so far
from the stock each line carries.  All other steps (numbering,
pricing, shift closing, log numbering) are joins and aggregations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.exprs import iso_date, iso_instant, poisoned_sum
from shopfloor.functions.ids import number_rows, running_sum
from shopfloor.operators.reports import opening_stock
from shopfloor.operators.shifts import last_log_id
from shopfloor.operators.stock_guard import ACCEPTED, CONSTRAINT, INSUFFICIENT, NOT_STOCKED, fair_share
from shopfloor.session import checkpointed, ship_package
from shopfloor.sources.schemas import TOTAL
from shopfloor.sources.tables import Tables

OUTCOME_SCHEMA = "seq long, invoice_id long, status string, total decimal(38,2)"


def last_id(df: DataFrame, col: str) -> int:
    """Largest issued id of a table, 0 when it is empty (one scalar)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Re-delivered copies of a request share its seq and count once."""
    return requests.dropDuplicates(["seq"])


def assign_invoice_ids(t: Tables, requests: DataFrame | None = None, start: int | None = None) -> DataFrame:
    """(seq, invoice_id): consecutive ids after the last issued, in seq order."""
    reqs = distinct_requests(t["sale_request"] if requests is None else requests).select("seq")
    first = last_id(t["invoice"], "id") if start is None else start
    return number_rows(reqs, [F.col("seq").asc()], "invoice_id", start=first)


def _fold_baskets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk basket lines sorted by (store, seq, product) and decide each
    basket against the stock its lines carry, less what baskets took here."""
    store = None
    taken: dict = {}
    pending_seq = None
    pending: list = []

    def decide(lines):
        """(status, product that decided a failure or None)."""
        for product, stocked, opening in lines:
            if not stocked:
                return NOT_STOCKED, product
            if opening - taken.get(product, 0) < 1:
                return INSUFFICIENT, product
        for product, _, _ in lines:
            taken[product] = taken.get(product, 0) + 1
        return ACCEPTED, None

    out_seq: list = []
    out_status: list = []
    out_product: list = []

    def emit(seq, lines):
        status, product = decide(lines)
        out_seq.append(seq)
        out_status.append(status)
        out_product.append(product)

    def frame():
        return pd.DataFrame(
            {"seq": out_seq, "status": out_status, "failed_product_id": pd.array(out_product, dtype="Int64")}
        )
    for pdf in batches:
        for s, q, p, st, op in zip(
            pdf["store_id"].tolist(), pdf["seq"].tolist(), pdf["product_id"].tolist(),
            pdf["stocked"].tolist(), pdf["opening"].tolist(),
        ):
            if s != store or q != pending_seq:
                if pending_seq is not None:
                    emit(pending_seq, pending)
                if s != store:
                    store = s
                    taken = {}
                pending_seq = q
                pending = []
            pending.append((p, bool(st), op))
        if out_seq:
            yield frame()
            out_seq.clear()
            out_status.clear()
            out_product.clear()
    if pending_seq is not None:
        emit(pending_seq, pending)
        yield frame()


def basket_lines(t: Tables, requests: DataFrame) -> DataFrame:
    """(seq, store_id, product_id, price): distinct existing product ids."""
    items = requests.select("seq", "store_id", F.explode(F.array_distinct("product_ids")).alias("product_id")).filter(
        F.col("product_id").isNotNull()
    )
    prices = t["product"].select(F.col("id").alias("product_id"), "price").dropDuplicates(["product_id"])
    return items.join(prices, "product_id")


def resolve_requests(t: Tables, requests: DataFrame, first_invoice_id: int | None = None) -> DataFrame:
    """Distinct requests with invoice ids, resolved store and the statuses
    that need no stock: seq, cash_register_id, employee_id, product_ids, ts,
    invoice_id, store_id, pre_status."""
    reqs = distinct_requests(requests)
    ids = assign_invoice_ids(t, reqs, first_invoice_id)
    regs = t["cash_register"].select(F.col("id").alias("cash_register_id"), F.col("store_id").alias("_reg_store"), F.lit(True).alias("_reg_ok")).dropDuplicates(["cash_register_id"])
    stores = t["store"].select(F.col("id").alias("_reg_store"), F.lit(True).alias("_store_ok")).dropDuplicates(["_reg_store"])
    resolved = (
        reqs.join(ids, "seq")
        .join(regs, "cash_register_id", "left")
        .join(stores, "_reg_store", "left")
        .withColumn("store_id", F.when(F.col("_store_ok"), F.col("_reg_store")))
        .withColumn(
            "pre_status",
            F.when(F.col("ts").isNull() | F.col("_reg_ok").isNull(), F.lit(CONSTRAINT)),
        )
    )
    return resolved.drop("_reg_store", "_reg_ok", "_store_ok")


def mark_unsafe_lines(lines: DataFrame) -> DataFrame:
    """Add ``_unsafe`` to stocked basket lines (store_id, seq, product_id,
    stocked, opening): the (store, product) is wanted by more baskets than
    its opening stock covers.  A safe line can never fail, whatever the
    order, since even if every basket that wants it succeeded the stock
    would last; so only unsafe and unstocked lines can decide a basket."""
    demand = (
        lines.filter(F.col("stocked"))
        .groupBy("store_id", "product_id")
        .agg((F.count(F.lit(1)) > F.max("opening")).alias("_unsafe"))
    )
    return lines.join(demand, ["store_id", "product_id"], "left").withColumn(
        "_unsafe", F.coalesce(F.col("_unsafe"), F.lit(False))
    )


_LINE = ["store_id", "seq", "product_id", "stocked", "opening"]
_DECISION = "seq long, status string, failed_product_id long"


def _fold(lines: DataFrame) -> DataFrame:
    ship_package(lines.sparkSession)
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = lines.select(*_LINE).repartition(n, "store_id").sortWithinPartitions("store_id", "seq", "product_id")
    return ordered.mapInPandas(_fold_baskets, _DECISION)


def _with_demand(lines: DataFrame) -> DataFrame:
    """Add to lines, whose ``accepted`` is null while open, how many earlier baskets
    ``took`` the product for sure and how many ``may`` have taken it."""
    half = F.lit(1 << 32)
    # Both counts in one number, so one running sum gives both.
    weight = F.when(F.col("accepted"), half + 1).when(F.col("accepted").isNull(), 1).otherwise(0).cast("long")
    summed = running_sum(lines.withColumn("_own", weight), ["store_id", "product_id"], ["seq"], "_own", "_sum")
    before = F.col("_sum") - F.col("_own")
    return summed.select(*_LINE, "accepted", F.shiftright(before, 32).alias("took"), (before % half).alias("may"))


def settle_by_bounds(lines: DataFrame, enough: int, rounds: int = 8) -> DataFrame:
    """``lines`` with ``accepted``: true or false for baskets that bounds decide, null
    for the open ones.

    A line is met for sure if the stock covers all earlier baskets that may have taken
    the product, and refused for sure if those that did have used it up.  A basket
    succeeds if all its lines are met and fails if one is refused, which tightens the
    bounds of others.  Stops once no store has more than ``enough`` open lines."""
    lines = lines.select(*_LINE, F.lit(None).cast("boolean").alias("accepted"))
    for _ in range(rounds):
        seen = _with_demand(lines)
        met = F.coalesce(F.col("opening") - F.col("may") >= 1, F.lit(False))
        refused = ~F.col("stocked") | F.coalesce(F.col("opening") - F.col("took") < 1, F.lit(False))
        baskets = seen.where("accepted IS NULL").groupBy("seq").agg(F.every(met).alias("met"), F.some(refused).alias("refused"))
        verdict = F.when(F.col("refused"), False).when(F.col("met"), True)
        lines = seen.join(baskets, "seq", "left").select(*_LINE, F.coalesce("accepted", verdict).alias("accepted")).transform(checkpointed)
        if not lines.where("accepted IS NULL").groupBy("store_id").count().where(F.col("count") > enough).limit(1).count():
            break
    return lines


def _decide_hot_stores(lines: DataFrame, enough: int) -> DataFrame:
    """Decisions on the baskets of stores with very many contested lines."""
    settled = settle_by_bounds(lines, enough)
    open_ = _with_demand(settled).where("accepted IS NULL").withColumn("opening", F.col("opening") - F.col("took"))
    folded = _fold(open_).select("seq", (F.col("status") == ACCEPTED).alias("_folded"))
    known = settled.join(folded, "seq", "left").select(*_LINE, F.coalesce("accepted", "_folded").alias("accepted"))
    # Every basket's fate is known now, hence every balance, and which product failed first.
    short = F.when(~F.col("stocked"), NOT_STOCKED).when(F.col("opening") - F.col("took") < 1, INSUFFICIENT)
    failed = F.min(F.when(short.isNotNull(), F.struct(F.col("product_id"), short.alias("status"))))
    decided = _with_demand(known).groupBy("seq").agg(F.first("accepted").alias("accepted"), failed.alias("failed"))
    return decided.select(
        "seq",
        F.when(F.col("accepted"), ACCEPTED).otherwise(F.col("failed.status")).alias("status"),
        F.when(~F.col("accepted"), F.col("failed.product_id")).alias("failed_product_id"),
    )


def decide_baskets(t: Tables, resolved: DataFrame, opening: DataFrame | None = None, hot_lines: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Statuses of resolved requests and their priced lines.

    ``opening`` is (store_id, product_id, opening); by default the opening
    stock of ``t``.  Returns (decisions: seq, status; lines: seq, store_id,
    product_id, price).  Decisions also carry ``failed_product_id``, the
    product whose line decided a failure (the lowest failing product id).

    Stores with more than ``hot_lines`` contested lines, by default one task's share
    of all basket lines, are mostly decided by bounds.
    """
    opening = opening_stock(t["store_contains"]) if opening is None else opening
    live = resolved.filter(F.col("pre_status").isNull())
    lines = basket_lines(t, live)
    counted = lines.groupBy("seq").agg(F.count(F.lit(1)).alias("_lines"), F.min("product_id").alias("_first_product"))
    shaped = live.join(counted, "seq", "left")
    # Decided without stock: constraint failures, empty baskets (accepted) and
    # baskets whose register belongs to no known store (every line unstocked).
    none = F.lit(None).cast("long").alias("failed_product_id")
    fixed = resolved.filter(F.col("pre_status").isNotNull()).select("seq", F.col("pre_status").alias("status"), none)
    empty = shaped.filter(F.col("_lines").isNull()).select("seq", F.lit(ACCEPTED).alias("status"), none)
    storeless = shaped.filter(F.col("_lines").isNotNull() & F.col("store_id").isNull()).select(
        "seq", F.lit(NOT_STOCKED).alias("status"), F.col("_first_product").alias("failed_product_id")
    )
    marked = mark_unsafe_lines(
        lines.filter(F.col("store_id").isNotNull())
        .join(opening, ["store_id", "product_id"], "left")
        .select("store_id", "seq", "product_id", F.col("opening").isNotNull().alias("stocked"), "opening")
    ).transform(checkpointed)
    per_basket = marked.groupBy("seq").agg(
        F.max(F.col("_unsafe").cast("int")).alias("_any_unsafe"),
        F.max((~F.col("stocked")).cast("int")).alias("_any_unstocked"),
        F.min(F.when(~F.col("stocked"), F.col("product_id"))).alias("_first_unstocked"),
    )
    # Without an unsafe line a basket is decided now: its safe lines cannot
    # fail, so it fails exactly when it has an unstocked line.
    settled = per_basket.filter(F.col("_any_unsafe") == 0).select(
        "seq",
        F.when(F.col("_any_unstocked") == 1, F.lit(NOT_STOCKED)).otherwise(F.lit(ACCEPTED)).alias("status"),
        F.col("_first_unstocked").alias("failed_product_id"),
    )
    fold_input = marked.filter(F.col("_unsafe") | ~F.col("stocked")).join(
        per_basket.filter(F.col("_any_unsafe") == 1).select("seq"), "seq", "left_semi"
    )
    hot_lines = fair_share(marked) if hot_lines is None else hot_lines
    hot = fold_input.groupBy("store_id").count().where(F.col("count") > hot_lines).select("store_id").transform(checkpointed)
    if hot.limit(1).count():
        large = _decide_hot_stores(fold_input.join(hot, "store_id", "left_semi"), hot_lines)
        folded = _fold(fold_input.join(hot, "store_id", "left_anti")).unionByName(large)
    else:
        folded = _fold(fold_input)
    decisions = fixed.unionByName(empty).unionByName(storeless).unionByName(settled).unionByName(folded)
    return decisions, lines


def close_shift_rows(operates: DataFrame, accepted: DataFrame, already_distinct: bool = False) -> DataFrame:
    """Every distinct shift row with its finish time after the sales.

    ``accepted`` has seq, employee_id, cash_register_id, ts.  The finish time
    of all shifts of a pair becomes the ts of the pair's highest-seq sale.
    ``already_distinct`` says ``operates`` is a table these jobs wrote (one
    row per original shift row, where closing may have made two rows equal)
    and must not be de-duplicated again."""
    closing = accepted.groupBy(F.col("employee_id").alias("person_id"), "cash_register_id").agg(
        F.max_by("ts", "seq").alias("_ts")
    )
    shifts = operates if already_distinct else operates.distinct()
    return (
        shifts
        .join(closing, ["person_id", "cash_register_id"], "left")
        .select(
            "person_id", "cash_register_id", "start_time",
            F.col("finish_time").alias("old_finish_time"),
            F.when(F.col("_ts").isNotNull(), iso_instant(F.col("_ts"))).otherwise(F.col("finish_time")).alias("finish_time"),
        )
    )


def shift_update_log(operates: DataFrame, accepted: DataFrame, first_log_id: int, now: dt.datetime,
                     already_distinct: bool = False) -> DataFrame:
    """One log row per accepted sale per shift of its pair, numbered after
    ``first_log_id`` in (seq, start_time, person, register, finish) order."""
    shifts = operates if already_distinct else operates.distinct()
    hits = accepted.select("seq", F.col("employee_id").alias("person_id"), "cash_register_id").join(
        shifts, ["person_id", "cash_register_id"]
    )
    order = [F.col(c).asc_nulls_first() for c in ("seq", "start_time", "person_id", "cash_register_id", "finish_time")]
    numbered = number_rows(hits, order, "log_id", start=first_log_id)
    return numbered.select(
        "log_id", "person_id", "cash_register_id",
        F.concat(F.lit("Updated operation at "), F.coalesce(F.col("start_time"), F.lit(""))).alias("action"),
        F.lit(now).cast(T.TimestampNTZType()).alias("log_time"),
    )


def process_sale_requests(
    t: Tables,
    out: str,
    requests: DataFrame | None = None,
    now: dt.datetime | None = None,
    first_invoice_id: int | None = None,
    first_log_id: int = 0,
    opening: DataFrame | None = None,
    operates_distinct: bool = False,
    log: str | None = None,
) -> DataFrame:
    """Process sale baskets and write the five changed tables under ``out``:
    ``invoice`` and ``invoice_contains`` (new rows), ``store_contains``
    (after the sales), ``operates`` (with closed shifts) and
    ``operation_log`` (new rows).  Returns one outcome row per seq.

    ``opening`` and ``operates_distinct`` let a caller continue from tables
    an earlier run wrote: the balances it left, and its shift table, whose
    rows stand for distinct original shifts even where they now look alike.

    ``log`` names a lasting operation log that other jobs write too: the new
    rows are then appended there, numbered after its highest id."""
    spark = t.spark
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    resolved = resolve_requests(t, t["sale_request"] if requests is None else requests, first_invoice_id)
    resolved = resolved.transform(checkpointed)
    decisions, lines = decide_baskets(t, resolved, opening)
    decisions = decisions.transform(checkpointed)

    totals = lines.groupBy("seq").agg(poisoned_sum(F.col("price")).alias("_total"), F.lit(True).alias("_has_lines"))
    outcomes = (
        resolved.select("seq", "invoice_id")
        .join(decisions, "seq")
        .join(totals, "seq", "left")
        .select(
            "seq", "invoice_id", "status",
            F.when(
                F.col("status") == ACCEPTED,
                F.when(F.col("_has_lines").isNull(), F.lit(0).cast(TOTAL)).otherwise(F.col("_total")),
            ).cast(TOTAL).alias("total"),
        )
    )
    accepted = resolved.join(decisions.filter(F.col("status") == ACCEPTED), "seq")
    sold = accepted.select("seq", "invoice_id").join(lines, "seq")

    new_invoices = accepted.select(
        F.col("invoice_id").alias("id"),
        iso_instant(F.col("ts")).alias("time"),
        iso_date(F.col("ts")).alias("date"),
        F.lit("sale").alias("type"),
        F.lit(None).cast("long").alias("person_id"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("address"),
        "cash_register_id",
    )
    new_lines = sold.select("invoice_id", "product_id", F.lit(1).cast("long").alias("quantity"))
    start = opening_stock(t["store_contains"]) if opening is None else opening
    used = sold.groupBy("store_id", "product_id").agg(F.count(F.lit(1)).alias("_used"))
    stock = start.join(used, ["store_id", "product_id"], "left").select(
        "store_id", "product_id",
        (F.col("opening") - F.coalesce(F.col("_used"), F.lit(0))).cast("long").alias("quantity"),
    )
    shifts = close_shift_rows(t["operates"], accepted, operates_distinct).select(
        "person_id", "cash_register_id", "start_time", "finish_time"
    )
    first_log_id = last_log_id(spark, log) if log else first_log_id
    updates = shift_update_log(t["operates"], accepted, first_log_id, now, operates_distinct)

    outcomes.write.mode("overwrite").parquet(f"{out}/outcomes")
    new_invoices.write.mode("overwrite").parquet(f"{out}/invoice")
    new_lines.write.mode("overwrite").parquet(f"{out}/invoice_contains")
    stock.write.mode("overwrite").parquet(f"{out}/store_contains")
    shifts.write.mode("overwrite").parquet(f"{out}/operates")
    updates.write.mode("append" if log else "overwrite").parquet(log or f"{out}/operation_log")
    return spark.read.schema(OUTCOME_SCHEMA).parquet(f"{out}/outcomes")


def close_shifts(t: Tables, out: str) -> DataFrame:
    """Shifts closed by the accepted sales: one row per distinct shift with
    its old and new finish time; writes the new operates table to ``out``."""
    resolved = resolve_requests(t, t["sale_request"]).transform(checkpointed)
    decisions, _ = decide_baskets(t, resolved)
    accepted = resolved.join(decisions.filter(F.col("status") == ACCEPTED), "seq")
    close_shift_rows(t["operates"], accepted).write.mode("overwrite").parquet(f"{out}/closed_shifts")
    written = t.spark.read.parquet(f"{out}/closed_shifts")
    written.select("person_id", "cash_register_id", "start_time", "finish_time").write.mode("overwrite").parquet(f"{out}/operates")
    return written



# Error text of the sale procedure for a line whose store does not carry the
# product (reported as an invalid product or register).  A line whose store
# lacks stock reads "Insufficient stock for product ID <p> in store ID <s>".
NOT_STOCKED_MESSAGE = "Invalid product or cash register ID"


def basket_failure_reasons(t: Tables) -> DataFrame:
    """Per store and deciding product: how many sale baskets failed, by
    status, with the procedure's error text.  The deciding product is the
    lowest product id whose line failed; a basket refused for its register
    (constraint_violation) has none and is not counted here."""
    resolved = resolve_requests(t, t["sale_request"]).transform(checkpointed)
    decisions, _ = decide_baskets(t, resolved)
    failed = decisions.filter(F.col("status").isin(NOT_STOCKED, INSUFFICIENT)).join(
        resolved.select("seq", "store_id"), "seq"
    )
    message = F.when(
        F.col("status") == INSUFFICIENT,
        F.concat_ws(
            "", F.lit("Insufficient stock for product ID "), F.col("product_id").cast("string"),
            F.lit(" in store ID "), F.col("store_id").cast("string"),
        ),
    ).otherwise(F.lit(NOT_STOCKED_MESSAGE))
    return (
        failed.groupBy("store_id", F.col("failed_product_id").alias("product_id"), "status")
        .agg(F.count(F.lit(1)).alias("failed_baskets"))
        .withColumn("message", message)
    )
