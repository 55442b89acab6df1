"""String predicates with the semantics of the log's producers.

* "Blank" is NULL, empty, or only Java white space (``Character.isWhitespace``:
  tab, line breaks, U+3000 and the other space separators except the
  non-breaking ones).
* Java's ``String.trim`` strips every character up to U+0020 at both ends,
  which Spark's ``trim`` (spaces only) does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters for which Java's Character.isWhitespace is true: tab, line feed,
# vertical tab, form feed, carriage return, the four information separators,
# and the Unicode space, line and paragraph separators except the no-break
# spaces U+00A0, U+2007 and U+202F.
JAVA_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2008\u2009\u200a"
    "\u2028\u2029\u205f\u3000"
)
# Characters Java's String.trim removes: U+0000 to U+0020.
TRIM_CHARS = "".join(chr(i) for i in range(0x21))


def is_blank(c: Column) -> Column:
    """True for NULL, '' or a string of Java white space only."""
    return c.isNull() | (F.translate(c, JAVA_WHITESPACE, "") == "")


def not_blank(c: Column) -> Column:
    return ~is_blank(c)


def java_trim(c: Column) -> Column:
    """Remove characters U+0000..U+0020 at both ends, like ``String.trim``."""
    return F.btrim(c, F.lit(TRIM_CHARS))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length`` counts it."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def split_keep_inner(c: Column, sep: str) -> Column:
    """Split like Java's ``String.split(sep)``: inner empty parts are kept,
    trailing empty parts are dropped, and a string of separators only gives
    no parts.  ``sep`` is a literal single character."""
    quoted = "\\" + sep if sep in r".|*+?()[]{}^$\\" else sep
    stripped = F.regexp_replace(c, quoted + "+\\z", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when((stripped == "") & (c != ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )
