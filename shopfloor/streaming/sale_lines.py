"""Sale lines judged continuously against store stock.

Stateless rules (unknown ids, order invoices, unstocked products) are
stream-static joins.  Candidate lines are folded with
``applyInPandasWithState``: the state holds the balance of each (store,
product), seeded from the opening stock when the pair is first seen, plus the
invoices already accepted for it (bounded by the units it can hold).  Within
a micro-batch a pair's lines are taken in (invoice, product, quantity) order,
exactly as the batch guard replays them.

A call of the state function costs milliseconds, however few its lines, so
pairs are not called for one by one: their hash puts them in one of
``BUCKETS`` groups, and the state of a group lists its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopfloor.operators.stock_guard import (
    ACCEPTED,
    CONSTRAINT,
    LINE_OUTCOME_SCHEMA,
    _fold_lines,
    _stateless_status,
    line_context,
)
from shopfloor.session import ship_package
from shopfloor.sources.tables import Tables
from shopfloor.streaming.common import STATE_ON_DISK, run_available, stream_table

#: Groups of (store, product) pairs.  A checkpoint holds its state by group, so
#: this can't change under it.
BUCKETS = 1024

#: The pairs of a group with their balances, and the accepted invoices, each with
#: the position of its pair.
STATE_SCHEMA = "store_id array<long>, product_id array<long>, on_hand array<long>, pair array<long>, invoice_id array<long>"


_LINE = ["invoice_id", "product_id", "quantity", "store_id"]
_JUDGED = [*_LINE, "status", "on_hand_after", "unknown"]


def _fold_bucket(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Outcomes of a group's lines; those that have a status already keep it."""
    lines = pd.concat(list(batches), ignore_index=True)
    decided = lines["status"].notna()
    if decided.any():
        yield lines[decided].assign(on_hand_after=pd.array([None] * int(decided.sum()), dtype="Int64"))[_JUDGED]
    lines = lines[~decided]
    if lines.empty:
        return
    lines = lines.sort_values(["store_id", "product_id", "invoice_id", "quantity"], ignore_index=True)
    held = [np.asarray(part, dtype="int64") for part in (state.get if state.exists else [[]] * 5)]
    stores, products, on_hand, taken_pair, taken_invoice = held

    # Pairs seen for the first time go behind the known ones.
    asked = pd.MultiIndex.from_frame(lines[["store_id", "product_id"]])
    known = pd.MultiIndex.from_arrays([stores, products])
    first = lines[(known.get_indexer(asked) < 0) & ~asked.duplicated()]
    stores = np.concatenate([stores, first["store_id"]])
    products = np.concatenate([products, first["product_id"]])
    on_hand = np.concatenate([on_hand, first["opening"]])
    pair = pd.MultiIndex.from_arrays([stores, products]).get_indexer(asked)

    taken = pd.MultiIndex.from_arrays([taken_pair, taken_invoice])
    repeated = pd.MultiIndex.from_arrays([pair, lines["invoice_id"]]).isin(taken)
    if repeated.any():
        again = lines[repeated]
        yield again.assign(status=CONSTRAINT, on_hand_after=pd.array([None] * len(again), dtype="Int64"))[_JUDGED]
    lines, pair = lines[~repeated], pair[~repeated]
    for outcome in _fold_lines([lines.assign(piece=0, opening=on_hand[pair])]):
        accepted = (outcome["status"] == ACCEPTED).to_numpy()
        np.subtract.at(on_hand, pair[accepted], outcome["quantity"].to_numpy()[accepted])
        taken_pair = np.concatenate([taken_pair, pair[accepted]])
        taken_invoice = np.concatenate([taken_invoice, outcome["invoice_id"].to_numpy()[accepted]])
        yield outcome.assign(unknown=0)[_JUDGED]
    state.update(tuple(part.tolist() for part in (stores, products, on_hand, taken_pair, taken_invoice)))


def judged_line_stream(t: Tables, lines: DataFrame) -> DataFrame:
    """All lines take one way, since each branch of a stream would keep the received
    lines in a state of its own."""
    ship_package(t.spark)
    fresh = lines.dropDuplicates(["invoice_id", "product_id", "quantity"])
    ctx = _stateless_status(line_context(t, fresh))
    # pandas turns whole numbers beside a NULL into inexact ones, so NULLs travel as bits.
    bits = {name: 1 << at for at, name in enumerate(_LINE)}
    unknown = sum((F.when(F.col(name).isNull(), bit).otherwise(0) for name, bit in bits.items()), F.lit(0))
    place = F.when(F.col("status").isNull(), F.xxhash64("store_id", "product_id")).otherwise(F.xxhash64("invoice_id"))
    folded = (
        ctx.select(*_LINE, "opening", "status", unknown.alias("unknown"), F.pmod(place, F.lit(BUCKETS)).alias("bucket"))
        .fillna(0, [*_LINE, "opening"])
        .groupBy("bucket")
        .applyInPandasWithState(_fold_bucket, LINE_OUTCOME_SCHEMA + ", unknown int", STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    )
    known = [F.when(F.col("unknown").bitwiseAND(F.lit(bit)) == 0, F.col(name)).alias(name) for name, bit in bits.items()]
    return folded.select(*known, "status", "on_hand_after")


def stream_sale_lines(spark: SparkSession, tables: Tables, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run until the source is caught up; outcomes are appended to
    ``out/lines`` (exactly once, by the file sink's log)."""
    lines = stream_table(spark, source, "invoice_contains", max_files_per_trigger)
    writer = judged_line_stream(tables, lines).writeStream.format("parquet").option("path", f"{out}/lines").outputMode("append")
    run_available(writer, f"{out}/_checkpoint", STATE_ON_DISK)
    return spark.read.schema(LINE_OUTCOME_SCHEMA).parquet(f"{out}/lines")
