"""Column expressions shared by the operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
the work stays inside whole-stage code generation; there are no Python UDFs.
"""

from adlens.functions.text import is_blank, not_blank, java_trim, utf16_length, split_keep_inner
from adlens.functions.number_parsing import java_int, java_double, int_parse_state, double_parse_state
from adlens.functions.geohash import geohash, with_geohash
from adlens.functions.coords import parse_coordinate, in_service_box, coordinate_status, with_cell, with_coordinates
from adlens.functions.ids import device_ids, primary_id, alias_ids, has_device_id
from adlens.functions.funnel import (
    raw_request, valid_request, ad_request, kpi_valid_request, bid, win, num,
)

__all__ = [
    "is_blank", "not_blank", "java_trim", "utf16_length", "split_keep_inner",
    "java_int", "java_double", "int_parse_state", "double_parse_state",
    "geohash", "with_geohash", "with_cell", "with_coordinates", "parse_coordinate", "in_service_box", "coordinate_status",
    "device_ids", "primary_id", "alias_ids", "has_device_id",
    "raw_request", "valid_request", "ad_request", "kpi_valid_request", "bid", "win", "num",
]
