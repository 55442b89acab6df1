"""Standard base-32 geohash with built-in Spark expressions.

A geohash of ``n`` characters splits longitude and latitude into
``ceil(5n/2)`` and ``floor(5n/2)`` bits by repeated halving, interleaves them
with the longitude bit first and writes each 5-bit group with the alphabet
below.  Halving is exact in binary floating point, so the cell index along an
axis is ``floor((v - min) / range * 2**bits)``; a point on a cell edge falls
in the upper cell.

:func:`with_geohash` adds the cell in three projections (axis indexes, the
interleaved code, the text) so every intermediate value is computed once per
row; Catalyst keeps the projections apart because each value is used many
times by the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _bits(precision: int) -> tuple[int, int, int]:
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    total = 5 * precision
    return total, (total + 1) // 2, total // 2


def axis_index(v: Column, low: float, span: float, bits: int) -> Column:
    """Cell index of ``v`` on an axis split into ``2**bits`` equal cells."""
    idx = F.floor((v - F.lit(low)) / F.lit(span) * F.lit(float(1 << bits))).cast("long")
    return F.least(F.greatest(idx, F.lit(0).cast("long")), F.lit((1 << bits) - 1).cast("long"))


def interleave(x: Column, y: Column, precision: int) -> Column:
    """Interleave longitude index ``x`` and latitude index ``y``, longitude first."""
    total, lon_bits, lat_bits = _bits(precision)
    terms = []
    for j in range(lon_bits):  # longitude bit j (from the top) sits at position total-1-2j
        terms.append(F.shiftleft(F.shiftright(x, lon_bits - 1 - j).bitwiseAND(F.lit(1)).cast("long"),
                                 total - 1 - 2 * j))
    for j in range(lat_bits):  # latitude bit j sits at position total-2-2j
        terms.append(F.shiftleft(F.shiftright(y, lat_bits - 1 - j).bitwiseAND(F.lit(1)).cast("long"),
                                 total - 2 - 2 * j))
    code = terms[0]
    for t in terms[1:]:
        code = code.bitwiseOR(t)
    return code


def code_to_text(code: Column, precision: int) -> Column:
    total, _, _ = _bits(precision)
    alphabet = F.lit(GEOHASH_ALPHABET)
    return F.concat(*[
        F.substr(alphabet, F.shiftright(code, total - 5 * (i + 1)).bitwiseAND(F.lit(31)).cast("int") + 1,
                 F.lit(1))
        for i in range(precision)
    ])


def geohash(lat: Column, lon: Column, precision: int = 8) -> Column:
    """Geohash cell text of numeric ``lat``/``lon`` as a single expression.

    Pass plain column references: the inputs are used once per bit.  Inside
    a DataFrame pipeline prefer :func:`with_geohash`.
    """
    _, lon_bits, lat_bits = _bits(precision)
    return code_to_text(interleave(axis_index(lon, -180.0, 360.0, lon_bits),
                                   axis_index(lat, -90.0, 180.0, lat_bits), precision), precision)


def with_geohash(df: DataFrame, lat: str, lon: str, out: str = "geohash",
                 precision: int = 8, when: Column | None = None) -> DataFrame:
    """Add column ``out``: the geohash of numeric columns ``lat``/``lon``.

    Rows where ``when`` is false (or the inputs are NULL) get NULL.
    """
    _, lon_bits, lat_bits = _bits(precision)
    gx, gy, gc = f"_{out}_x", f"_{out}_y", f"_{out}_code"
    staged = df.withColumns({
        gx: axis_index(F.col(lon), -180.0, 360.0, lon_bits),
        gy: axis_index(F.col(lat), -90.0, 180.0, lat_bits),
    })
    staged = staged.withColumn(gc, interleave(F.col(gx), F.col(gy), precision))
    text = code_to_text(F.col(gc), precision)
    if when is not None:
        text = F.when(when, text)
    return staged.withColumn(out, text).drop(gx, gy, gc)


def with_cell_centre(df: DataFrame, cell: str, precision: int = 8,
                     lat: str = "cell_lat", lon: str = "cell_lon") -> DataFrame:
    """Add the centre of geohash cells of ``precision`` characters."""
    total, lon_bits, lat_bits = _bits(precision)
    code = None
    for i in range(precision):
        digit = F.shiftleft((F.instr(F.lit(GEOHASH_ALPHABET), F.substring(cell, i + 1, 1)) - 1).cast("long"), total - 5 * (i + 1))
        code = digit if code is None else code.bitwiseOR(digit)

    def centre(low: float, span: float, bits: int, top: int) -> Column:
        index = None
        for j in range(bits):  # from the highest bit
            bit = F.shiftleft(F.shiftright("_code", top - 2 * j).bitwiseAND(F.lit(1)).cast("long"), bits - 1 - j)
            index = bit if index is None else index.bitwiseOR(bit)
        return F.lit(low) + (index + 0.5) * (span / (1 << bits))

    return (df.withColumn("_code", code)
            .withColumns({lon: centre(-180.0, 360.0, lon_bits, total - 1), lat: centre(-90.0, 180.0, lat_bits, total - 2)})
            .drop("_code"))
