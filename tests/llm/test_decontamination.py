"""Benchmark windows found by suffix arrays equal a plain search."""

from __future__ import annotations

import os
import random
import re

import pytest

from adlens.llm import decontamination
from adlens.llm.decontamination import benchmark_hits, contaminated_documents, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, n=10):
    windows = {}
    for i, text in items:
        w = words(text)
        for k in range(max(1, len(w) - n + 1) if w else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).add(str(i))
    sizes = {len(w) for w in windows}
    out = []
    for d, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                if (at := windows.get(tuple(w[k:k + size]))):
                    hit |= set(range(k, k + size))
                    found |= at
        out.append((d, len(w), len(hit), sorted(found)))
    return out


def made_up_texts(seed):
    r = random.Random(seed)
    vocabulary = ["the", "The", "of", "été", "x1", "a", "ÉTÉ", "b"]
    say = lambda n: r.choice([" ", "\n", ", "]).join(r.choice(vocabulary) for _ in range(n))
    items = [(i, say(r.choice([1, 2, 5, 9, 10, 11, 30]))) for i in range(12)] + [(90, None), (91, ""), (92, "!?")]
    docs = [(i, " ".join(r.choice([say(r.randint(0, 30)), r.choice(items)[1] or ""]) for _ in range(r.randint(0, 9))))
            for i in range(60)] + [(100, None), (101, ""), (5, "again"), (None, items[0][1])]
    return docs, items


@pytest.mark.parametrize("seed,block_bytes", [(1, 1 << 20), (2, 1 << 20), (3, 200)])
def test_equals_plain_search(spark, seed, block_bytes):
    docs, items = made_up_texts(seed)
    got = benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    rows = [(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got.collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(rows, key=order) == sorted(expected(docs, items), key=order)


def test_longest_match(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = [(1, "zero " + item + " more"), (2, item.replace("eleven", "x")), (3, "one two")]
    got = benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {r.doc_id: (r.longest_match, r.longest_item, r.longest_start) for r in got.collect()} == {
        1: (12, "7", 1), 2: (10, "7", 0), 3: (0, None, None)}


def test_removal_keeps_columns_and_clean_rows(spark):
    item = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, "clean", "a"), (2, "x " + item, "b"), (None, "clean", None), (3, None, "c")],
                                 "doc_id long, text string, n_hit string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted((r for r in docs.collect() if r.doc_id != 2), key=str)
    assert remove_contaminated(docs.limit(0), items).count() == 0
    assert remove_contaminated(docs, items.limit(0)).count() == 4


def test_job_on_tables(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(os.path.join(sf0001, "benchmark.parquet")).collect()]
    want = {d: (n, h, len(i), h > 0) for d, n, h, i in expected(docs, items)}
    got = contaminated_documents(spark, sf0001).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in got} == want
    assert any(r.contaminated for r in got)


def test_blocks_are_collected_one_after_the_other(spark, monkeypatch):
    steps, collect, write = [], decontamination._items_in_blocks, decontamination.materialize

    def collected(*args):
        for block in collect(*args):
            steps.append("collect")
            yield block

    monkeypatch.setattr(decontamination, "_items_in_blocks", collected)
    monkeypatch.setattr(decontamination, "materialize", lambda df: steps.append("write") or write(df))
    items = [(str(i), " ".join(f"w{i}x{k}" for k in range(20))) for i in range(9)]
    docs = spark.createDataFrame([(i, f"a {t} b") for i, (_, t) in enumerate(items)], "doc_id long, text string")
    hits = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string"), block_bytes=400)
    assert {r.doc_id: r.item_ids for r in hits.collect()} == {i: [str(i)] for i in range(9)}
    assert len(steps) > 3 and steps == ["collect", "write"] * (len(steps) // 2) + ["collect"]
