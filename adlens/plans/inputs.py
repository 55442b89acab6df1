"""Input tables of a run, read with their fixed layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.sources.ad_log import read_ad_log
from adlens.sources.raw_log import ingest_lines
from adlens.sources.tables import read_table, table_path


def ad_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ad_log(spark, table_path(tables_dir, "ad_log"))


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def ingested_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed log parsed from the raw lines, with their file and line number."""
    return ingest_lines(log_lines(spark, tables_dir), keep=["source_file", "line_no"])
