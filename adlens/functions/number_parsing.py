"""Lenient number parsing with the rules of the log ingest.

A field that is empty or does not parse becomes 0, as the log's writers
expect.  Parsing follows Java:

* integers: ASCII digits with an optional sign, within 32-bit range; no
  white space, decimal point or exponent (``" 1"``, ``1.5``, ``1e2`` -> 0);
* doubles: Java decimal syntax with white space (up to U+0020) around it,
  an optional exponent and ``d``/``f`` suffix, and the words ``NaN`` and
  ``Infinity``; ``nan`` and ``inf`` are not numbers.

Spark's ``try_cast`` is more lenient than Java for integers and accepts
``nan``/``inf`` for doubles, so a regular-expression guard decides what is
a number and ``try_cast`` only converts it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_SYNTAX = r"^[+-]?[0-9]+\z"
DOUBLE_SYNTAX = (
    r"^[\x00-\x20]*[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))"
    r"[\x00-\x20]*\z"
)


def java_int(c: Column) -> Column:
    """Parse text as a Java ``int``; anything else, NULL included, gives 0."""
    return F.coalesce(F.when(c.rlike(INT_SYNTAX), c.try_cast("int")), F.lit(0))


def parse_double_or_null(c: Column) -> Column:
    """Java ``double`` parse that yields NULL instead of 0 for bad text.

    Spark's ``try_cast`` to double calls Java's own parser, but also accepts
    the spellings ``nan``/``inf``/``infinity`` in any case, and Java itself
    accepts hexadecimal floats.  The cast is the fast path; hexadecimal text
    is refused, and the rare NaN or infinite results are confirmed against
    Java's decimal syntax.
    """
    v = c.try_cast("double")
    special = F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    return (F.when(v.isNull() | c.contains("x") | c.contains("X"), F.lit(None).cast("double"))
            .when(special, F.when(c.rlike(DOUBLE_SYNTAX), v))
            .otherwise(v))


def java_double(c: Column) -> Column:
    """Parse text as a Java ``double``; anything else, NULL included, gives 0.0."""
    return F.coalesce(parse_double_or_null(c), F.lit(0.0))


def int_parse_state(c: Column) -> Column:
    """'empty', 'bad' or 'ok' for a raw integer field."""
    return (
        F.when(c == "", F.lit("empty"))
        .when(c.rlike(INT_SYNTAX) & c.try_cast("int").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )


def double_parse_state(c: Column) -> Column:
    """'empty', 'bad' or 'ok' for a raw double field."""
    return (
        F.when(c == "", F.lit("empty"))
        .when(parse_double_or_null(c).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )
