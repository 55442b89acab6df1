"""Streaming totals equal the batch result, across batches and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adlens.operators import reports as R
from adlens.sources.raw_log import ingest_lines
from adlens.streaming import log_stream as S
from tests.frames import assert_same_rows, spark_rows


def stage_files(spark, sf_dir, target, files):
    lines = spark.read.parquet(os.path.join(sf_dir, "log_lines.parquet"))
    for i, name in enumerate(files):
        (lines.where(F.col("source_file") == name).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(target, f"part={i:04d}")))


def test_stream_with_restart_equals_batch(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(os.path.join(sf0001, "log_lines.parquet"))
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    incoming = os.path.join(scratch_dir, "incoming")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    half = len(files) // 2
    stage_files(spark, sf0001, incoming, files[:half])
    stream = S.read_line_stream(spark, os.path.join(incoming, "*"), max_files_per_trigger=1)
    S.run_stream(spark, stream, S.region_funnel, out, ckpt)
    stage_files(spark, sf0001, incoming + "2", files[half:])
    for i, name in enumerate(sorted(os.listdir(incoming + "2"))):
        os.rename(os.path.join(incoming + "2", name), os.path.join(incoming, f"part={half + i:04d}"))
    stream = S.read_line_stream(spark, os.path.join(incoming, "*"), max_files_per_trigger=2)
    final = S.run_stream(spark, stream, S.region_funnel, out, ckpt)
    expected = R.region_funnel(ingest_lines(lines))
    assert_same_rows(spark_rows(final), spark_rows(expected))


def test_streams_equal_their_batch_results(spark, sf0001, scratch_dir):
    from adlens.operators import tags as TG
    from adlens.plans import streaming as SP
    from adlens.plans.tags import Dictionaries
    lines = spark.read.parquet(os.path.join(sf0001, "log_lines.parquet"))
    typed = ingest_lines(lines)

    profiles = SP.streaming_user_profiles(spark, sf0001, state_dir=os.path.join(scratch_dir, "p"))
    d = Dictionaries(spark, sf0001)
    batch = TG.tag_events(typed, TG.ALL_FAMILIES, d.stop_words, d.app_dict, d.district_cells)
    assert_same_rows(spark_rows(profiles), spark_rows(batch))

    hourly = SP.streaming_hourly_volume(spark, sf0001, state_dir=os.path.join(scratch_dir, "h"))
    expected = R.hourly_funnel(typed).select("hour", "events", "bids")
    assert_same_rows(spark_rows(hourly), spark_rows(expected))

    first = SP.streaming_device_first_seen(spark, sf0001, state_dir=os.path.join(scratch_dir, "f"))
    ids = TG.events_with_ids(typed)
    well_formed = F.col("requestdate").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z")
    expected = ids.groupBy("user_id").agg(F.min(F.when(well_formed, F.col("requestdate"))).alias("first_seen"),
                                          F.count(F.lit(1)).alias("events"))
    assert_same_rows(spark_rows(first), spark_rows(expected))

    apps = SP.streaming_app_funnel(spark, sf0001, state_dir=os.path.join(scratch_dir, "a"))
    assert_same_rows(spark_rows(apps), spark_rows(R.app_funnel(typed)))


def test_compacted_state_reads_the_same(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(os.path.join(sf0001, "log_lines.parquet"))
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    incoming = os.path.join(scratch_dir, "incoming")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    keys, values = ["provincename", "cityname"], ["ct"]
    stage_files(spark, sf0001, incoming, files[:2])
    S.run_stream(spark, S.read_line_stream(spark, os.path.join(incoming, "*"), 1), S.region_counts, out, ckpt)
    base = os.path.join(scratch_dir, "base")
    mark = S.compact_upserts(spark, out, keys, values, base)
    stage_files(spark, sf0001, incoming + "2", files[2:])
    for i, name in enumerate(sorted(os.listdir(incoming + "2"))):
        os.rename(os.path.join(incoming + "2", name), os.path.join(incoming, f"part={2 + i:04d}"))
    full = S.run_stream(spark, S.read_line_stream(spark, os.path.join(incoming, "*"), 1), S.region_counts, out, ckpt)
    compacted = S.latest_state(spark, out, keys, values, base=base, base_batch=mark)
    assert_same_rows(spark_rows(compacted), spark_rows(full))
    assert_same_rows(spark_rows(full), spark_rows(R.region_counts(ingest_lines(lines))))
