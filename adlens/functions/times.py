"""Request and call times, which the log keeps as text ``YYYY-MM-DD HH:MM:SS``.

Text of this form sorts by time.  It may still name no time at all (month 13);
such text counts as valid only where no arithmetic is done on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_SYNTAX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DAY_CHARS, HOUR_CHARS = 10, 13  # prefixes that name the day and the hour


def has_time_syntax(text: Column) -> Column:
    return text.rlike(TIME_SYNTAX)


def parse_time(text: Column) -> Column:
    """The time without a zone (every day has 24 hours), or NULL if there is no such time."""
    return F.when(has_time_syntax(text), text.try_cast("timestamp_ntz"))
