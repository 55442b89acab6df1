"""Ingest quality: how many raw numbers the ingest had to repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.number_parsing import double_parse_state, int_parse_state
from adlens.schema import AD_LOG_LAYOUT
from adlens.sources.raw_log import FIELDS, filter_complete_records


def number_repairs(lines: DataFrame) -> DataFrame:
    """(column_name, column_type, empty_values, bad_values) for the 37 numeric columns.

    One pass: every numeric field of a kept line is classified, and all 74
    counts come out of a single aggregation (no unpivot shuffle).
    """
    records = filter_complete_records(lines)
    checks = []
    numeric = [(i, name, kind) for i, (name, kind) in enumerate(AD_LOG_LAYOUT) if kind != "string"]
    for i, name, kind in numeric:
        raw = F.get(F.col(FIELDS), i)
        state = int_parse_state(raw) if kind == "int" else double_parse_state(raw)
        checks.append(F.count_if(state == "empty").alias(f"{name}__empty"))
        checks.append(F.count_if(state == "bad").alias(f"{name}__bad"))
    totals = records.agg(*checks)
    rows = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("column_type"),
                 F.col(f"{name}__empty").alias("empty_values"), F.col(f"{name}__bad").alias("bad_values"))
        for _, name, kind in numeric
    ])
    return totals.select(F.inline(rows))
