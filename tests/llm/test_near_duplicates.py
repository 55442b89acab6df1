"""Near-duplicate components equal those of comparing all pairs."""

from __future__ import annotations

import os
import random
import re

import pytest

from adlens.llm.near_duplicates import keep_one_of_each, near_duplicate_documents, near_duplicates


def shingle_set(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def expected(docs, k, percent=80):
    sets = [(d, shingle_set(t, k)) for d, t in docs]
    parent = {d: d for d, _ in docs}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and len(x) * 100 >= percent * len(y) and len(y) * 100 >= percent * len(x) \
                    and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return sorted((d, len(s), root(d), root(d) == d) for d, s in sets)


def made_up_documents(seed):
    r = random.Random(seed)
    vocabulary = ["of", "the", "in", "The"] + [f"w{i}" for i in range(40)]
    docs = []
    for _ in range(12):
        base = [r.choice(vocabulary) for _ in range(r.choice([1, 3, 6, 30, 120]))]
        for _ in range(r.choice([1, 2, 9])):
            copy = [w if r.random() > 0.03 else r.choice(vocabulary) for w in base]
            docs.append((r.randrange(10**6), r.choice([" ", "\n ", "\t"]).join(copy)))
    return docs + [(-1, None), (-2, ""), (-3, " \n"), (-4, "of the"), (-5, "OF\tthe")]


@pytest.mark.parametrize("seed,words", [(1, 2), (2, 5)])
def test_equals_all_pairs(spark, seed, words):
    docs = made_up_documents(seed)
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), shingle_words=words)
    assert sorted(map(tuple, got.collect())) == expected(docs, words)


def test_large_loose_group(spark, monkeypatch):
    """Copies that differ from the first and often only resemble a few others."""
    monkeypatch.setattr("adlens.llm.near_duplicates.BLOCK_DOCUMENTS", 20)
    r = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    docs = []
    for i in range(150):
        copy = [w if r.random() > r.choice([0.02, 0.06, 0.09]) else f"x{r.randrange(10**6)}" for w in base]
        docs.append((i, " ".join(copy)))
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), shingle_words=2)
    want = expected(docs, 2)
    assert sorted(map(tuple, got.collect())) == want and 5 < len({c for _, _, c, _ in want}) < 140


def test_job_on_tables(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()]
    want = expected(docs, 2)
    assert sorted(map(tuple, near_duplicate_documents(spark, sf001).collect())) == want
    assert sum(not kept for *_, kept in want) > 50


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(20_000))
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (None, "a b c d e f", "y"), (None, None, None),
            (3, "A b c d e f", "z"), (4, None, "z"), (5, long, "z"), (6, long + " more", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], rows[3], rows[5], rows[6]], key=str)
    assert keep_one_of_each(docs.limit(0)).count() == 0
