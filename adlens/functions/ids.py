"""Device identifiers of an event.

Each filled ID column contributes ``prefix + upper(value)``, untrimmed, in the
priority order of :data:`adlens.schema.ID_COLUMNS`.  The first one is the
event's ``user_id``; the others are its aliases.  A raw ID is never hashed to
meet its MD5 or SHA-1 form: IDs link only by sharing an event.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.schema import ID_COLUMNS


def _filled(name: str) -> Column:
    c = F.col(name)
    return c.isNotNull() & (c != "")


def has_device_id() -> Column:
    """An OR of plain comparisons, so Parquet can skip row groups with it."""
    return reduce(lambda a, b: a | b, [_filled(name) for name, _ in ID_COLUMNS])


def device_ids() -> Column:
    """Array of the event's prefixed, upper-cased IDs in priority order.

    Prefixes differ per column, so the IDs of one event are distinct and
    removing the NULL slots with ``array_except`` keeps them all, in order.
    """
    slots = F.array(*[
        F.when(_filled(name), F.concat(F.lit(prefix), F.upper(F.col(name))))
        for name, prefix in ID_COLUMNS
    ])
    return F.array_except(slots, F.array(F.lit(None).cast("string")))


def primary_id(ids: Column) -> Column:
    """The first ID, or NULL for an event without any."""
    return F.get(ids, 0)


def alias_ids(ids: Column) -> Column:
    """Every ID after the first."""
    return F.slice(ids, 2, len(ID_COLUMNS))


def filter_has_user_id(df: DataFrame) -> DataFrame:
    """Events carrying at least one device ID."""
    return df.where(has_device_id())


def with_user_ids(df: DataFrame, out: str = "user_ids") -> DataFrame:
    """Add the event's prefixed, upper-cased IDs in priority order."""
    return df.withColumn(out, device_ids())


def with_primary_id(df: DataFrame, ids_col: str = "user_ids") -> DataFrame:
    """Add ``user_id`` (the first ID) and ``alias_ids`` (the others)."""
    return df.withColumns({"user_id": primary_id(F.col(ids_col)), "alias_ids": alias_ids(F.col(ids_col))})
