"""Removal of repeated passages against a search of all strings, on texts made up
for the test."""

import random

import numpy as np
import pytest

from shopfloor.llm import repeated_passages as rp

SCHEMA = "doc_id long, text string, kept string"


def plainly(rows, length):
    """What is left of each row, in the order of id and text, and the runs removed."""
    seen, out = set(), []
    for doc, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, int)
        for k in range(len(data) - length + 1):
            piece = data[k : k + length]
            if piece in seen:
                gone[k : k + length] = 1
            seen.add(piece)
        out.append((doc, bytes(b for b, g in zip(data, gone) if not g), int((np.diff(gone, prepend=0) == 1).sum())))
    return sorted(out, key=repr)


def made_up_rows(seed, count=60):
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcé \n", k=rng.choice([25, 30, 45, 80, 300]))) for _ in range(8)]
    rows = []
    for k in range(count):
        parts = [rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choices("abcdefgh ", k=rng.randint(1, 60))) for _ in range(rng.randint(1, 8))]
        rows.append((k * 37 % 1009, "".join(parts), "old"))
    notice = "this common notice stands in every third text"
    rows += [(2000 + k, f"{rng.random()}{notice}{rng.random()}", None) for k in range(count // 2)]
    return [*rows, (3000, None, None), (3001, "", None), (3002, "-" * 500, None), (3003, "ab" * 200, None), (3004, rows[0][1], None)]


@pytest.mark.parametrize("seed, full", [(1, 1), (2, 1), (3, 20), (4, 20)])
def test_equals_search_of_all_strings(spark, monkeypatch, seed, full):
    # Small buckets, so that common tokens are dealt to several.
    monkeypatch.setattr(rp, "BUCKET_BYTES", rp.BUCKET_BYTES if full == 1 else 500)
    monkeypatch.setattr(rp, "BUCKET_BLOCKS", rp.BUCKET_BLOCKS if full == 1 else 10)
    rows = made_up_rows(seed)
    found = rp.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5), length=30)
    assert found.columns == ["doc_id", "text", "kept"]
    assert sorted([(r["doc_id"], bytes(r["kept"]["data"]), r["kept"]["spans"]) for r in found.collect()], key=repr) == plainly(rows, 30)


def test_missing_and_shared_ids(spark):
    rows = made_up_rows(4, 10)
    rows += [rows[0], (None, rows[1][1], None), (None, None, None), (rows[2][0], rows[3][1] + "x", None)]
    found = rp.remove_repeats(spark.createDataFrame(rows, SCHEMA), length=30)
    assert sorted([(r["doc_id"], bytes(r["kept"]["data"]), r["kept"]["spans"]) for r in found.collect()], key=repr) == plainly(rows, 30)


def test_empty_table_and_long_text(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert rp.remove_repeats(docs).count() == 0
    rng = random.Random(6)
    text = "".join(rng.choices("abcdefghijklmnop ", k=700_000))
    rows = [(1, text, None), (2, "y" + text[5:], None)]
    found = {r["doc_id"]: r["kept"] for r in rp.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert bytes(found[1]["data"]).decode() == text and bytes(found[2]["data"]) == b"y"


def test_multikey_quicksort():
    rng = np.random.default_rng(1)
    keys = [rng.integers(0, n, 5000) for n in (3, 40, 5000)]
    order = rp.multikey_quicksort(keys, small=10)
    rows = np.stack(keys, 1)
    assert rows[order].tolist() == sorted(rows.tolist())
