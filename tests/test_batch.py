"""The whole daily batch over the smallest tables."""

from __future__ import annotations

import glob
import os

from adlens.plans import batch
from adlens.plans.batch import daily_batch_run
from adlens.plans.reports import region_count_report_raw


def test_daily_batch_writes_every_output(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "run")
    summary = {r["output"]: r["rows"] for r in daily_batch_run(spark, sf0001, out=out).collect()}
    assert set(summary) == {"ad_log", "app_store", "district_store", "region_counts", "region_funnel",
                            "app_funnel", "user_profiles", "profile_store"}
    raw_counts = region_count_report_raw(spark, sf0001, out=os.path.join(scratch_dir, "raw"))
    assert summary["region_counts"] == raw_counts.count() == summary["region_funnel"]
    assert summary["ad_log"] == sum(r["ct"] for r in raw_counts.collect())
    assert summary["profile_store"] >= summary["user_profiles"] > 0


def test_steps_do_not_open_a_file_for_every_city(spark, sf0001, scratch_dir, monkeypatch):
    read, opened = batch.read_ad_log, []

    def counting(spark, path, *rest):
        opened.append(len(glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True)))
        return read(spark, path, *rest)

    monkeypatch.setattr(batch, "read_ad_log", counting)
    daily_batch_run(spark, sf0001, out=os.path.join(scratch_dir, "run"))
    cities = glob.glob(os.path.join(scratch_dir, "run", "ad_log", "*", "*", ""))
    assert len(cities) > 20 and max(opened) <= 4
