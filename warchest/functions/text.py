"""Strict text parsing as column expressions.

Spark's casts are lenient (``' 5 '`` casts to 5, a bare date casts to a
timestamp). Manifest rows must be parsed strictly, so every parse here is a
regular-expression gate followed by a ``try_`` cast, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest unsigned 64-bit value, the upper bound of a file size.
U64_MAX = "18446744073709551615"

# RFC 3339 date-time: full date, 'T', time, optional fraction, 'Z' or a numeric offset.
RFC3339_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """'' becomes null; other text is kept as is (no trimming)."""
    c = col_of(c)
    return F.when(c != "", c)


def is_blank(c: Column | str) -> Column:
    """True for null or ''."""
    c = col_of(c)
    return c.isNull() | (c == "")


def is_ascii_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(col_of(c).rlike(r"^[0-9]+\z"), F.lit(False))


UNSIGNED_PATTERN = r"^\+?[0-9]+\z"


def parse_u64(c: Column | str) -> Column:
    """Exact DECIMAL(20,0) of an optional '+' and ASCII digits within an unsigned 64-bit integer, else null."""
    c = col_of(c)
    value = c.try_cast("decimal(20,0)")
    return F.when(c.rlike(UNSIGNED_PATTERN) & (value <= F.lit(U64_MAX).cast("decimal(20,0)")), value)


def parse_id(c: Column | str) -> Column:
    """BIGINT of an id written as an optional '+' and ASCII digits; null for other text and larger ids.

    Leading zeros don't matter: '007', '+7' and '7' are one id.
    """
    c = col_of(c)
    return F.when(c.rlike(UNSIGNED_PATTERN), c.try_cast("bigint"))


def is_rfc3339(c: Column | str) -> Column:
    """True when the text is an RFC 3339 date-time naming a real instant."""
    return parse_rfc3339(c).isNotNull()


def parse_rfc3339(c: Column | str) -> Column:
    """The UTC instant of an RFC 3339 text, null when the text is anything else.

    Spark's own cast reads all ordinary times. It refuses leap seconds (60) and offsets beyond 18
    hours; for them only the minute is read as a timestamp and the rest is added to it.
    """
    c = col_of(c)
    return F.when(c.rlike(RFC3339_PATTERN), F.coalesce(c.try_cast("timestamp"), _parse_by_minute(c)))


def _parse_by_minute(c: Column) -> Column:
    part = lambda pattern: F.regexp_extract(c, pattern, 1)
    number = lambda text: F.coalesce(text.try_cast("bigint"), F.lit(0))
    second = number(F.substring(c, 18, 2))
    micros = number(F.rpad(F.substring(part(r"\.([0-9]+)"), 1, 6), 6, "0"))
    hours, minutes = number(part(r"[+-]([0-9]{2}):[0-9]{2}\z")), number(part(r"[+-][0-9]{2}:([0-9]{2})\z"))
    offset = (hours * 60 + minutes) * F.when(c.rlike(r"-[0-9]{2}:[0-9]{2}\z"), -60).otherwise(60)
    minute = F.unix_micros(F.try_to_timestamp(F.concat(F.substring(c, 1, 16), F.lit(":00Z"))))
    good = (second <= 60) & (hours <= 23) & (minutes <= 59)
    return F.when(good, F.timestamp_micros(minute + (second - offset) * 1_000_000 + micros))


def exact_sum(c: Column | str, precision: int = 38) -> Column:
    """Sum without overflow: values are widened to an exact decimal first."""
    return F.sum(col_of(c).cast(f"decimal({precision},0)"))
