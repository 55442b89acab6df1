"""Streaming jobs over the raw-line table: each runs the stream over every
line available now (resuming from its checkpoint) and returns the final
running totals.

``state_dir`` holds the checkpoint and the upsert log of one deployment;
reusing it resumes the stream, and a new folder under the session's
checkpoint folder is taken when it is not given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adlens.plans.tags import Dictionaries
from adlens.session import work_path
from adlens.sources.ad_log import read_ad_log
from adlens.sources.tables import table_path
from adlens.streaming import log_stream as S
from adlens.streaming.distinct_events import read_log_stream, start_distinct_events


def _run(spark: SparkSession, tables_dir: str, name: str, aggregation,
         state_dir: str | None, max_files_per_trigger: int | None) -> DataFrame:
    state = state_dir or work_path(spark, name)
    lines = S.read_line_stream(spark, table_path(tables_dir, "log_lines"), max_files_per_trigger)
    return S.run_stream(spark, lines, aggregation, os.path.join(state, "out"), os.path.join(state, "checkpoint"))


def streaming_region_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running events per province and city."""
    return _run(spark, tables_dir, "streaming_region_counts", S.region_counts, state_dir, max_files_per_trigger)


def streaming_region_funnel(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running request and bid funnel per province and city."""
    return _run(spark, tables_dir, "streaming_region_funnel", S.region_funnel, state_dir, max_files_per_trigger)


def streaming_app_funnel(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running funnel per logged app name."""
    return _run(spark, tables_dir, "streaming_app_funnel", S.app_funnel, state_dir, max_files_per_trigger)


def streaming_hourly_volume(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running events and bids per request hour; late lines update their hour."""
    return _run(spark, tables_dir, "streaming_hourly_volume", S.hourly_volume, state_dir, max_files_per_trigger)


def streaming_device_first_seen(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """First well-formed request time and event count per primary device ID."""
    return _run(spark, tables_dir, "streaming_device_first_seen", S.device_first_seen, state_dir,
                max_files_per_trigger)


def streaming_user_profiles(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running user tag profiles; dictionaries are loaded once per run."""
    d = Dictionaries(spark, tables_dir)
    build = S.user_profiles(d.stop_words, d.app_dict, d.district_cells)
    return _run(spark, tables_dir, "streaming_user_profiles", build, state_dir, max_files_per_trigger)


def streaming_distinct_events(spark: SparkSession, tables_dir: str, max_delay: str = "7 days", state_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """The log's events without re-delivered copies; all columns are written to ``state_dir``/out."""
    state = state_dir or work_path(spark, "streaming_distinct_events")
    log = read_log_stream(spark, table_path(tables_dir, "ad_log"), max_files_per_trigger)
    out = os.path.join(state, "out")
    start_distinct_events(log, out, os.path.join(state, "checkpoint"), max_delay).awaitTermination()
    return read_ad_log(spark, out).select("sessionid", "requestdate", "requestmode", "appid")
