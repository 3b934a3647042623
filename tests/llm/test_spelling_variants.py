"""Spelling variants against a search of all pairs, on words made up for the test."""

import random
from collections import Counter

import pytest

from shopfloor.llm import spelling_variants as sv


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def plainly(words, times=10):
    form, out = {}, []
    for w, n in words.items():
        best = min(((-words[o], o) for o in words if near(w, o)), default=(0, None))
        form[w] = best[1] if -best[0] >= times * n else None
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, sum(near(w, o) for o in words), words.get(form[w])))
    return sorted(out, key=repr)


def made_up_words(seed):
    rng = random.Random(seed)
    words = Counter()
    for _ in range(40):
        word = "".join(rng.choices("abéÿÀ", k=rng.choice([3, 4, 5, 9, 14])))
        words[word] += rng.choice([2, 5, 30, 300])
        for _ in range(rng.choice([0, 3, 12])):
            k = rng.randrange(len(word) or 1)
            word = rng.choice([word[:k] + word[k + 1 :], word[:k] + rng.choice("abc") + word[k:], word[:k] + "x" + word[k + 1 :]])
            words[word] += rng.choice([1, 2, 3, 40])
    return Counter({w: n for w, n in words.items() if len(w) >= 3})


@pytest.mark.parametrize("seed, tile", [(1, 512), (2, 512), (3, 4)])
def test_equals_search_of_all_pairs(spark, monkeypatch, seed, tile):
    monkeypatch.setattr(sv, "TILE", tile)  # with a tile of 4, most groups are split
    words = made_up_words(seed)
    runs = list(words.elements())
    random.Random(seed).shuffle(runs)
    texts = [" 1".join(w.replace("a", "A") for w in runs[k::7]) for k in range(7)]
    docs = spark.createDataFrame([(None,), ("",), ("ab, 12",), *((t,) for t in texts)], "text string")
    found = sv.group_spellings(docs, least_letters=3)
    assert sorted(map(tuple, found.collect()), key=repr) == plainly({w: n for w, n in words.items() if n >= 2})


def test_empty_table_and_long_words(spark):
    assert sv.group_spellings(spark.createDataFrame([], "text string")).count() == 0
    long = "ab" * 10_000
    docs = spark.createDataFrame([(" ".join([long] * 20 + [long[:500] + long[501:]] * 2),)], "text string")
    found = {r["n"]: r for r in sv.group_spellings(docs).collect()}
    assert found[2]["form"] == found[2]["root"] == long and found[20]["n_near"] == 1
