"""Column expressions that turn feed text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The expressions are written as SQL text and built with one call each: a
# job's plan holds many of them, and each Column call is a round trip to the JVM.

WHITE_SPACE = " \t\n\v\f\r"
# Feed times look like '2026-03-05 08:01:02.39 UTC': a date, a time, an optional
# fraction (digits beyond the sixth are cut), and a 'UTC' marker that is not always present.
TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$"
TO_MICROSECONDS = len("2026-03-05 08:01:02.123456")
NUMBER = "+-.0123456789eE"


def trimmed_sql(sql: str) -> str:
    return f"trim(BOTH '{WHITE_SPACE}' FROM {sql})"


def clean_timestamp_sql(name: str) -> str:
    return trimmed_sql(f"replace(`{name}`, 'UTC', '')")


def parse_time_sql(name: str) -> str:
    text = clean_timestamp_sql(name)
    return f"CASE WHEN {text} RLIKE '{TIME}' THEN try_cast(concat(left({text}, {TO_MICROSECONDS}), 'Z') AS TIMESTAMP) END"


def parse_double_sql(name: str) -> str:
    # The cast alone would also read names such as 'NaN' and suffixes such as '1d'.
    text = trimmed_sql(f"`{name}`")
    return f"CASE WHEN translate({text}, '{NUMBER}', '') = '' THEN try_cast({text} AS DOUBLE) END"


def clean_timestamp(name: str) -> Column:
    """Remove every 'UTC' (case-sensitive) and trim surrounding white space."""
    return F.expr(clean_timestamp_sql(name))


def parse_time(name: str) -> Column:
    """Read feed time text as a UTC instant; anything unreadable gives NULL.

    The zone is part of the text, so the session time zone plays no part.
    Invalid dates such as 30 February give NULL rather than an error.
    """
    return F.expr(parse_time_sql(name))


def parse_double(name: str) -> Column:
    """Read trimmed decimal text as a double; anything else gives NULL."""
    return F.expr(parse_double_sql(name))
