"""The stages in a row: what goes, what stays, and odd rows."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_on_tables(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    got = corpus_pipeline.run(spark, sf001)
    assert got.columns == [*docs.columns, "ids"]
    kept = {r.doc_id for r in got.select("doc_id").collect()}
    assert 500 < len(kept) < docs.count() and got.count() == len(kept)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()
    bad = [r.doc_id for r in labels if r.quality == 0]
    assert sum(d in kept for d in bad) < 0.1 * len(bad)
    assert got.where("size(ids) = 0 and text <> ''").count() == 0


def test_odd_rows(spark, sf001, scratch_dir):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("doc_id < 300")
    odd = spark.createDataFrame([(None, None, None, None, None), (None, "A text without an id. It stays.", "en", None, 3),
                                 (7_000_000, "", None, "s", 0)], docs.schema)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    items = spark.read.parquet(os.path.join(sf001, "benchmark.parquet"))
    for name, rows in (("odd", docs.union(odd).union(odd)), ("none", docs.limit(0))):
        rows.write.parquet(f"{scratch_dir}/{name}/documents.parquet")
        labels.write.parquet(f"{scratch_dir}/{name}/labels.parquet")
        items.write.parquet(f"{scratch_dir}/{name}/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/odd").where("source is null and doc_id is null").count() == 2
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").count() == 0
