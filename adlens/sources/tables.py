"""Locating the input tables of a run.

A run reads its inputs from one folder holding ``<name>.parquet`` for each
table (ad_log, log_lines, app_catalog, app_store, stop_words,
district_cells, geo_responses, merge_lines, graph_nodes, graph_edges,
profile_store).  Readers pass explicit schemas where the layout is fixed, so
no schema inference pass runs over large inputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
