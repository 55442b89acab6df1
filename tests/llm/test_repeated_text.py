"""Repeated strings equal those found by listing every string."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from adlens.llm.repeated_text import documents_without_repeats, remove_repeats, without_repeats


def expected(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(hash(t[i:i + length]) for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[hash(t[i:i + length])] > 1:
                gone[i:i + length] = b"\1" * length
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        out.append((len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def made_up_texts(seed):
    r = random.Random(seed)
    say = lambda n: "".join(r.choice("abcdefgh é\n") for _ in range(n))
    passages = [say(n) for n in (300, 399, 400, 401, 430, 900, 2500)] + ["ab " * 300, "z" * 1000]
    texts = []
    for _ in range(40):
        parts = [say(r.randrange(300))]
        for _ in range(r.randrange(4)):
            p = r.choice(passages)
            if r.random() < 0.5:  # a slip somewhere in the copy
                i = r.randrange(len(p))
                p = p[:i] + r.choice("xy") + p[i + 1:]
            if r.random() < 0.3:
                i = r.randrange(len(p))
                p = p[i:i + 800]
            parts += [p, say(r.randrange(60))]
        texts.append("".join(parts))
    return texts + [None, "", "short", texts[3], texts[3], passages[2]]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_listing_all_strings(spark, seed):
    texts = made_up_texts(seed)
    got = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got}
    assert [found[i] for i in range(len(texts))] == expected(texts, 400)


def test_job_on_tables(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()
    want = {d.doc_id: (*w[:3], hashlib.sha256(w[3]).hexdigest()) for d, w in zip(docs, expected([d.text for d in docs], 400))}
    assert {r.doc_id: tuple(r)[1:] for r in documents_without_repeats(spark, sf001).collect()} == want


def test_removal_keeps_columns(spark):
    once, twice = "é" * 3 + "".join(map(str, range(300))), "".join(map(str, range(1000, 1200)))
    rows = [(1, once + twice, "a"), (1, "x" + twice, None), (None, None, "b"), (2, "", "c"), (3, once[:200], "c")]
    docs = spark.createDataFrame(rows, "kept long, text string, n_bytes string")
    got = remove_repeats(docs)
    assert got.columns == docs.columns
    want = [(1, once, "a"), (1, "x", None), *rows[2:]]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert remove_repeats(docs.limit(0)).count() == 0
