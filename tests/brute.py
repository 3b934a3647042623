"""Serial, one-row-at-a-time replays of the stateful jobs.

They read the same Parquet tables with pandas and apply the rules in the
plainest possible way (a Python loop in processing order), so the Spark
plans can be checked against them on small inputs.
"""

from __future__ import annotations

import decimal
import os

import pandas as pd


def read(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_none(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]


def opening_stock(store_contains: list[tuple]) -> dict:
    """(store, product) -> sum of non-NULL quantities over distinct rows."""
    out: dict = {}
    for s, p, q in set(store_contains):
        out[(s, p)] = out.get((s, p), 0) + (q or 0)
    return out


def register_store(cash_register: list[tuple], store_ids: set) -> dict:
    """register id -> store id when the store exists, else None."""
    out = {}
    for rid, sid in cash_register:
        out[rid] = sid if sid in store_ids else None
    return out


def guard_lines(invoice_contains, invoice, cash_register, store, store_contains, product):
    """Status of each distinct invoice line, replayed in (invoice, product,
    quantity) order with NULL quantity first."""
    invoices = {i: (typ, reg) for i, typ, reg in invoice}
    stores = {s for (s,) in store}
    regs = register_store(cash_register, stores)
    products = {p for (p,) in product}
    on_hand = opening_stock(store_contains)
    accepted_pairs = set()
    out = []
    lines = sorted(set(invoice_contains), key=lambda r: (r[0], r[1], r[2] is not None, r[2] or 0))
    for inv, prod, q in lines:
        known = inv in invoices
        store_id = regs.get(invoices[inv][1]) if known else None
        after = None
        if q is None or not known or prod not in products or (inv, prod) in accepted_pairs:
            status = "constraint_violation"
        elif invoices[inv][0] != "sale":
            status = "not_a_sale"
        elif store_id is None or (store_id, prod) not in on_hand:
            status = "not_stocked"
        elif on_hand[(store_id, prod)] < q:
            status = "insufficient_stock"
        else:
            on_hand[(store_id, prod)] -= q
            accepted_pairs.add((inv, prod))
            status = "accepted"
            after = on_hand[(store_id, prod)]
        out.append((inv, prod, q, store_id, status, after))
    return out


def guard_from_folder(tables_dir: str):
    return guard_lines(
        rows(read(tables_dir, "invoice_contains"), ["invoice_id", "product_id", "quantity"]),
        rows(read(tables_dir, "invoice"), ["id", "type", "cash_register_id"]),
        rows(read(tables_dir, "cash_register"), ["id", "store_id"]),
        rows(read(tables_dir, "store"), ["id"]),
        rows(read(tables_dir, "store_contains"), ["store_id", "product_id", "quantity"]),
        rows(read(tables_dir, "product"), ["id"]),
    )


# (seq, store_id, deciding product, status) of the failed baskets of the
# last process_sales call.
failures: list = []


def process_sales(sale_request, product, cash_register, store, store_contains, last_invoice_id):
    """Outcomes (seq, invoice_id, status, total) of the sale baskets applied
    one at a time in seq order, plus the stock left and the accepted
    requests."""
    prices = {}
    for pid, price in product:
        prices[pid] = price
    stores = {s for (s,) in store}
    regs = register_store(cash_register, stores)
    on_hand = opening_stock(store_contains)
    seen = {}
    for r in sale_request:
        seen.setdefault(r[0], r)
    outcomes = []
    accepted = []
    failures.clear()
    for k, seq in enumerate(sorted(seen), start=1):
        _, reg, emp, basket, ts = seen[seq]
        invoice_id = last_invoice_id + k
        if ts is None or reg is None or reg not in regs:
            outcomes.append((seq, invoice_id, "constraint_violation", None))
            continue
        store_id = regs[reg]
        ids = sorted({p for p in (basket if basket is not None else []) if p is not None and p in prices})
        failure = None
        for p in ids:
            if (store_id, p) not in on_hand:
                failure = "not_stocked"
                break
            if on_hand[(store_id, p)] < 1:
                failure = "insufficient_stock"
                break
        if failure:
            outcomes.append((seq, invoice_id, failure, None))
            failures.append((seq, store_id, p, failure))
            continue
        total = decimal.Decimal("0.00")
        for p in ids:
            on_hand[(store_id, p)] -= 1
            total = None if total is None or prices[p] is None else total + prices[p]
        outcomes.append((seq, invoice_id, "accepted", total))
        accepted.append((seq, invoice_id, reg, emp, ts, ids))
    return outcomes, on_hand, accepted


def sales_from_folder(tables_dir: str):
    req = read(tables_dir, "sale_request")
    reqs = [
        (int(s), _none(r), _none(e), (None if b is None else [None if pd.isna(x) else int(x) for x in b]), _none(ts))
        for s, r, e, b, ts in req[["seq", "cash_register_id", "employee_id", "product_ids", "ts"]].itertuples(index=False, name=None)
    ]
    product = read(tables_dir, "product")
    invoice = read(tables_dir, "invoice")
    return process_sales(
        reqs,
        rows(product, ["id", "price"]),
        rows(read(tables_dir, "cash_register"), ["id", "store_id"]),
        rows(read(tables_dir, "store"), ["id"]),
        rows(read(tables_dir, "store_contains"), ["store_id", "product_id", "quantity"]),
        int(invoice["id"].max()) if len(invoice) else 0,
    )


def sessions_from_folder(tables_dir: str):
    """Baskets and adjustments applied one at a time in (seq, session)
    order, tills before the back office on a tie.  Returns the outcomes
    (session, seq, status) and the final store balances."""
    req = read(tables_dir, "sale_request")
    sales = {}
    for s, r, e, b, ts in req[["seq", "cash_register_id", "employee_id", "product_ids", "ts"]].itertuples(index=False, name=None):
        sales.setdefault(int(s), (_none(r), (None if b is None else [None if pd.isna(x) else int(x) for x in b]), _none(ts)))
    products = read(tables_dir, "product")
    prices = dict(rows(products, ["id", "price"]))
    names: dict = {}
    for pid, name in set(rows(products, ["id", "name"])):
        if name is not None:
            names.setdefault(name, set()).add(pid)
    stores = {s for (s,) in rows(read(tables_dir, "store"), ["id"])}
    regs = register_store(rows(read(tables_dir, "cash_register"), ["id", "store_id"]), stores)
    on_hand = opening_stock(rows(read(tables_dir, "store_contains"), ["store_id", "product_id", "quantity"]))
    adjs = rows(read(tables_dir, "stock_adjustment"), ["seq", "product_name", "store_id", "stock_id", "quantity"])
    events = [(seq, 0, "sale") for seq in sales] + [(a[0], 1, "adjustment", a) for a in adjs]
    outcomes = []
    for ev in sorted(events, key=lambda e: (e[0], e[1])):
        seq = ev[0]
        if ev[2] == "adjustment":
            _, name, store_id, _, q = ev[3]
            ids = names.get(name, set())
            if not ids:
                status = "unknown_product"
            elif len(ids) > 1:
                status = "ambiguous_product"
            elif q is None:
                status = "constraint_violation"
            else:
                status = "accepted"
                key = (store_id, next(iter(ids)))
                if key in on_hand:
                    on_hand[key] -= q
            outcomes.append(("adjustment", seq, status))
            continue
        reg, basket, ts = sales[seq]
        if ts is None or reg is None or reg not in regs:
            outcomes.append(("sale", seq, "constraint_violation"))
            continue
        store_id = regs[reg]
        ids = sorted({p for p in (basket or []) if p is not None and p in prices})
        status = "accepted"
        for p in ids:
            if (store_id, p) not in on_hand:
                status = "not_stocked"
                break
            if on_hand[(store_id, p)] < 1:
                status = "insufficient_stock"
                break
        if status == "accepted":
            for p in ids:
                on_hand[(store_id, p)] -= 1
        outcomes.append(("sale", seq, status))
    return outcomes, on_hand
