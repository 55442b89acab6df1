"""Ingest of raw comma-separated log lines into the typed ad log.

A raw line holds the 85 fields of :data:`adlens.schema.AD_LOG_LAYOUT`
joined by commas, with no header, quoting or escaping.  Ingest splits at
every comma keeping empty fields, drops lines of fewer than 85 fields,
ignores extra fields, and turns an empty or bad number into 0.  A comma
inside a value shifts the later fields; the format cannot tell, so neither
can the reader.  Everything runs as one narrow projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.number_parsing import java_double, java_int
from adlens.schema import AD_LOG_LAYOUT, N_FIELDS

FIELDS = "_fields"


def read_raw_log(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of plain or compressed (bzip2, gzip) text files as ``value``.

    Not ``read.csv``: a quote is data in this format.
    """
    return spark.read.text(path)


def split_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the array of comma-separated fields, empty fields kept."""
    return lines.withColumn(FIELDS, F.split(F.col(value_col), ",", -1))


def complete_record() -> Column:
    """True for a split line with at least the 85 fields of the layout."""
    return F.size(F.col(FIELDS)) >= N_FIELDS


def filter_complete_records(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Split lines and keep those with at least 85 fields."""
    return split_fields(lines, value_col).where(complete_record())


def typed_columns(fields: Column) -> list[Column]:
    """The 85 typed ad-log columns from an array of raw fields."""
    out = []
    for i, (name, kind) in enumerate(AD_LOG_LAYOUT):
        raw = F.get(fields, i)
        if kind == "int":
            value = java_int(raw)
        elif kind == "double":
            value = java_double(raw)
        else:
            value = raw
        out.append(value.alias(name))
    return out


def type_ad_log(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed ad log from split records; ``keep`` names extra columns to carry."""
    carry = [F.col(c) for c in (keep or [])]
    return records.select(*carry, *typed_columns(F.col(FIELDS)))


def ingest_lines(lines: DataFrame, value_col: str = "value",
                 keep: list[str] | None = None) -> DataFrame:
    """Raw lines -> typed ad log (split, drop short lines, type)."""
    return type_ad_log(filter_complete_records(lines, value_col), keep)


def rejected_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines the ingest drops, with their field count, for inspection."""
    return (split_fields(lines, value_col)
            .where(~complete_record())
            .withColumn("fields", F.size(F.col(FIELDS)))
            .drop(FIELDS))
