"""The quality discriminant: statistics, densities and held-out accuracy."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from adlens.llm.quality import (
    FEATURES, Discriminant, document_quality, keep_good_documents, text_statistics,
)


def test_score_is_the_gaussian_posterior():
    r = np.random.default_rng(1)
    x = [r.normal(0, 2, (500, 3)) @ r.normal(0, 1, (3, 3)), r.normal(1, 1, (300, 3))]
    model = Discriminant.fit(np.array([500, 300]), np.array([a.sum(0) for a in x]), np.array([a.T @ a for a in x]), 0.0)

    def density(row, rows):
        c, d = np.cov(rows.T, bias=True), row - rows.mean(0)
        return len(rows) * np.exp(-d @ np.linalg.solve(c, d) / 2) / np.sqrt(np.linalg.det(c))

    for row in x[0][:20]:
        bad, good = density(row, x[0]), density(row, x[1])
        assert model.score(row[None])[0] == pytest.approx(good / (good + bad), rel=1e-5, abs=1e-12)


def test_statistics_do_not_depend_on_neighbours():
    texts = ["", None, "One two.\nThree", "A" * 9000, "é é é", "\n\n", "|%$ |%$"]
    together = text_statistics(pa.array(texts, pa.string()))
    alone = np.concatenate([text_statistics(pa.array([t], pa.string())) for t in texts])
    assert together.shape == (7, len(FEATURES)) and np.isfinite(together).all()
    np.testing.assert_allclose(together, alone)


def test_held_out_accuracy(spark, sf001):
    got = {r.doc_id: r for r in document_quality(spark, sf001).collect()}
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()
    held = [r for r in labels if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert len(got) == 1000 and all(got[r.doc_id].held_out for r in held)
    assert sum(r.held_out for r in got.values()) < 300
    assert np.mean([got[r.doc_id].predicted == r.quality for r in held]) > 0.95


def test_odd_rows(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).selectExpr("doc_id", "text", "'a' as x")
    odd = spark.createDataFrame([(None, None, "b"), (None, "", "b"), (1, "x " * 50_000, None)],
                                "doc_id long, text string, x string")
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    kept = keep_good_documents(docs.union(odd).union(odd), labels)
    assert kept.columns == docs.columns
    assert 700 < kept.count() < 1000 and kept.where("x is null or x = 'b'").count() == 0
    assert keep_good_documents(docs, labels.where("quality = 1")).count() == docs.count()
    assert keep_good_documents(docs.limit(0), labels).count() == 0
