"""Raw log files: compressed text reads and text streams match the table ingest."""

from __future__ import annotations

import bz2
import gzip
import os

from adlens.operators import reports as R
from adlens.sources.raw_log import ingest_lines, read_raw_log
from adlens.streaming import log_stream as S
from tests.frames import assert_same_rows, spark_rows


def _lines_by_file(spark, sf_dir):
    lines = spark.read.parquet(os.path.join(sf_dir, "log_lines.parquet"))
    grouped: dict[str, list[tuple[int, str]]] = {}
    for r in lines.collect():
        grouped.setdefault(r["source_file"], []).append((r["line_no"], r["value"]))
    return lines, {k: [v for _, v in sorted(rows)] for k, rows in grouped.items()}


def test_compressed_files_read_like_the_table(spark, sf0001, scratch_dir):
    lines, files = _lines_by_file(spark, sf0001)
    folder = os.path.join(scratch_dir, "raw")
    os.makedirs(folder)
    for i, (_, values) in enumerate(sorted(files.items())):
        data = ("\n".join(values) + "\n").encode("utf-8")
        opener, ext = (bz2.open, "bz2") if i % 2 == 0 else (gzip.open, "gz")
        with opener(os.path.join(folder, f"part{i:03d}.log.{ext}"), "wb") as fh:
            fh.write(data)
    from_files = ingest_lines(read_raw_log(spark, folder))
    from_table = ingest_lines(lines)
    assert_same_rows(spark_rows(R.region_funnel(from_files)), spark_rows(R.region_funnel(from_table)))
    assert from_files.count() == from_table.count()


def test_text_stream_matches_batch(spark, sf0001, scratch_dir):
    lines, files = _lines_by_file(spark, sf0001)
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    for i, (_, values) in enumerate(sorted(files.items())):
        with open(os.path.join(folder, f"hour{i:03d}.log"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(values) + "\n")
    stream = S.read_text_stream(spark, folder, max_files_per_trigger=3)
    final = S.run_stream(spark, stream, S.region_counts, os.path.join(scratch_dir, "out"),
                         os.path.join(scratch_dir, "ckpt"))
    expected = R.region_counts(ingest_lines(lines))
    assert_same_rows(spark_rows(final), spark_rows(expected))
