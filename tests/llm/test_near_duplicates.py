"""The near-duplicate join against all pairs of sets."""

import random

import numpy as np
import pytest

from shopfloor.llm import near_duplicates as nd


def all_pairs(rows, shingle, percent):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        size = min(shingle, len(words))
        sets.append({tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set())
    group, links = list(range(len(rows))), [0] * len(rows)
    for a in range(len(rows)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                links[a] += 1
                links[b] += 1
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in set(group)}
    return sorted((rows[k][0], len(sets[k]), least[group[k]], links[k]) for k in range(len(rows)))


def made_up_rows(seed):
    """Texts with copies that differ in a few words, made up for the test."""
    rng, rows = random.Random(seed), []
    for _ in range(25):
        base = [rng.choice("abcdefgh") + str(rng.randint(0, 30)) for _ in range(rng.choice([1, 3, 10, 11, 30, 90, 300]))]
        for _ in range(rng.choice([1, 2, 12])):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                own[rng.randrange(len(own))] = str(rng.random())
            rows.append((len(rows) * 7 % 1009, " ".join(own)))
    return [*rows, (2001, ""), (2002, " \n"), (2003, None), (2004, rows[0][1].upper())]


@pytest.mark.parametrize(("shingle", "percent", "task_tokens"), [(3, 90, 2_000_000), (5, 80, 300)])
def test_equals_all_pairs(spark, scratch, monkeypatch, shingle, percent, task_tokens):
    monkeypatch.setattr(nd, "TASK_TOKENS", task_tokens)
    rows = made_up_rows(shingle)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    found = nd.near_duplicates(docs, shingle=shingle, percent=percent).drop("row", "stays")
    want = all_pairs(rows, shingle, percent)
    assert sorted(map(tuple, found.collect())) == want
    kept = sorted(r["doc_id"] for r in nd.drop_near_duplicates(docs, shingle=shingle, percent=percent).collect())
    assert kept == sorted({component for _, _, component, _ in want})


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_rarest_token(percent):
    rng = np.random.default_rng(percent)
    levels = rng.integers(0, 5, 1 << nd.PAGE_BITS).astype(np.uint8)
    for size in [1, 2, 9, 10, 19, 70, 400, 5000] * 30:
        lost = size * (100 - percent) // (100 + percent)
        tokens = rng.integers(0, 1 << 63, size + lost, dtype=np.uint64) * np.uint64(2)
        a, b = (nd.rarest_tokens(np.sort(x), levels, percent) for x in (tokens[:size], tokens[lost:]))
        assert len(np.intersect1d(a, b))


def test_levels_follow_the_number_of_sets(spark):
    # Texts of one word each, made up for the test.
    texts = ["often"] * 40 + ["twice"] * 2 + ["once", "", None]
    rows = spark.createDataFrame(list(enumerate([*texts, "left out"])), "row long, text string").repartition(3)
    spots, held = nd.key_filter(rows.where("row < 45"), "row")
    levels = nd.token_levels(rows.select("text", spots("row").alias("spots")), held, 5, 20)
    often, twice, once = (levels[nd.counter_spots(nd.token_set(w, 5), 20)[0]] for w in ("often", "twice", "once"))
    assert often > twice > once > 0
    assert np.count_nonzero(levels) == 3


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/docs")
    assert nd.near_duplicates(spark.read.parquet(f"{scratch}/docs")).count() == 0


def test_results_do_not_depend_on_file_splits(spark, tmp_path, monkeypatch):
    # The stored rows are read in other splits each time they are scanned.
    path = str(tmp_path / "docs")
    rows = made_up_rows(9)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(6).write.parquet(path)
    docs = spark.read.parquet(path)
    want = sorted(r["doc_id"] for r in nd.drop_near_duplicates(docs).collect())
    keep, sizes = nd.saved, iter(range(1, 99))

    def resplit(df, name):
        out = keep(df, name)
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(2000 * next(sizes)))
        return out

    monkeypatch.setattr(nd, "saved", resplit)
    try:
        got = sorted(r["doc_id"] for r in nd.drop_near_duplicates(docs).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == want and len(got) < len(rows)


@pytest.mark.parametrize("meeting", [3, 50_000])
def test_crowded_meetings(spark, monkeypatch, meeting):
    monkeypatch.setattr(nd, "MEETING", meeting)
    rows = made_up_rows(11)
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=3, percent=90)
    assert sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id", "n_links").collect())) == all_pairs(rows, 3, 90)


@pytest.mark.parametrize("tokens", [10**6, 10**8, 15 * 10**8])
def test_counters_keep_up_with_the_corpus(tokens):
    assert tokens / 2 ** nd.counter_bits(tokens) < 7
