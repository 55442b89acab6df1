"""Identity-merge records: tab-separated names and ``tag:weight`` tokens.

A token containing ':' is a tag, split at its first ':'; it is kept when the
tag is non-empty and the weight is an ASCII signed integer within 32-bit
range.  Other non-empty tokens are names.  No trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.number_parsing import INT_SYNTAX


def read_identity_records(lines: DataFrame, value_col: str = "value",
                          key_col: str = "line_no") -> DataFrame:
    """(line_no, names array<string>, tags array<struct<tag, weight bigint>>)."""
    tokens = F.split(F.col(value_col), "\t", -1)
    names = F.filter(tokens, lambda t: ~t.contains(":") & (t != ""))
    parsed = F.transform(
        F.filter(tokens, lambda t: t.contains(":")),
        lambda t: F.struct(
            F.substring_index(t, ":", 1).alias("tag"),
            F.substr(t, F.instr(t, ":") + 1).alias("_w")))
    good = F.filter(parsed, lambda s: (s["tag"] != "") & s["_w"].rlike(INT_SYNTAX)
                    & s["_w"].try_cast("int").isNotNull())
    tags = F.transform(good, lambda s: F.struct(
        s["tag"].alias("tag"), s["_w"].try_cast("int").cast("bigint").alias("weight")))
    return lines.select(F.col(key_col).alias("line_no"), names.alias("names"), tags.alias("tags"))
