"""Column rules of the byte mover: progress, retries, part sizes, range headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from warchest.functions.text import col_of, is_ascii_digits

# Smallest multipart part and most parts one upload may have.
MIN_PART_SIZE = 8 * 1024 * 1024
MAX_PARTS = 10_000

# Gap between two reported progress events of one transfer.
PROGRESS_GAP_MS = 500

# Retry defaults: attempts in all and the first backoff, doubled per attempt.
MAX_ATTEMPTS = 3
BASE_BACKOFF_MS = 250

# Outcome kinds that end one file's transfer.
TERMINAL_KINDS = ("downloaded", "skipped", "failed")
EVENT_KINDS = ("progress", "downloaded", "skipped", "failed", "stream_failed")

# Error kinds that are worth another try whatever the status.
RETRYABLE_ERROR_KINDS = ("timeout", "connect")


def percent(received: Column | str, total: Column | str) -> Column:
    """Percent done: 100.0 for an empty total, null when a side is unknown."""
    received, total = col_of(received), col_of(total)
    return (
        F.when(total == 0, F.lit(100.0))
        .when(total.isNull() | received.isNull(), F.lit(None).cast("double"))
        .otherwise(received.cast("double") / total.cast("double") * 100.0)
    )


def is_retryable(status: Column | str, error_kind: Column | str) -> Column:
    """Server errors, 429 and timeouts or failed connects are retried; 404 never is."""
    status, error_kind = col_of(status), col_of(error_kind)
    retried = (status == 429) | status.between(500, 599)
    by_kind = F.coalesce(error_kind.isin(*RETRYABLE_ERROR_KINDS), F.lit(False))
    return F.when(status == 404, F.lit(False)).otherwise(F.coalesce(retried, F.lit(False)) | by_kind)


def backoff_due(ts: Column | str, attempts: Column | str, base_ms: int = BASE_BACKOFF_MS) -> Column:
    """Time of the next try: base * 2^(attempts - 1) after ``ts``, in exact microseconds."""
    delay_us = F.lit(base_ms * 1000).cast("bigint") * F.call_function("shiftleft", F.lit(1).cast("bigint"), (col_of(attempts) - 1).cast("int"))
    return F.timestamp_micros(F.unix_micros(col_of(ts)) + delay_us)


def part_size(size: Column | str) -> Column:
    """Part size of a multipart upload: ceil(size / 10000), at least 8 MiB, exact integers."""
    return F.greatest(F.lit(MIN_PART_SIZE).cast("bigint"), ceil_div(size, F.lit(MAX_PARTS)))


def part_count(size: Column | str, part: Column | str) -> Column:
    """Number of parts of ``size`` bytes cut into parts of ``part`` bytes."""
    return ceil_div(size, part)


def ceil_div(a: Column | str, b: Column | str) -> Column:
    """ceil(a / b) for non-negative integers, by integral division.

    Integral division stays exact above 2^53, where a double ceil would not, and takes every
    unsigned 64-bit size.
    """
    a, b = col_of(a).cast("decimal(20,0)"), col_of(b).cast("decimal(20,0)")
    return F.call_function("div", a, b) + (a % b > 0).cast("bigint")


def range_check(status: Column | str, content_range: Column | str,
                expected_start: Column | str, expected_total: Column | str) -> Column:
    """Outcome of one ranged response, first failing check wins.

    restart (server ignored the range), bad_status, missing, bad_format,
    bad_start, bad_total, wrong_start, wrong_total, ok. The end bound is not read.
    """
    status, header = col_of(status), col_of(content_range)
    rest = F.substring(header, 7, 1 << 30)
    slash = F.instr(rest, "/")
    bounds = F.substring_index(rest, "/", 1)
    total_txt = F.substring(rest, slash + 1, 1 << 30)
    dash = F.instr(bounds, "-")
    start_txt = F.substring_index(bounds, "-", 1)
    start_ok, total_ok = is_ascii_digits(start_txt), is_ascii_digits(total_txt)
    # compared as digits without leading zeros, so no run of them is too long
    differs = lambda text, number: F.regexp_replace(text, "^0+(?=[0-9])", "") != col_of(number).cast("string")
    return (
        F.when(status == 200, "restart")
        .when(status != 206, "bad_status")
        .when(header.isNull(), "missing")
        .when(~header.startswith("bytes "), "bad_format")
        .when(slash == 0, "bad_format")
        .when(dash == 0, "bad_format")
        .when(~start_ok, "bad_start")
        .when(~total_ok, "bad_total")
        .when(differs(start_txt, expected_start), "wrong_start")
        .when(differs(total_txt, expected_total), "wrong_total")
        .otherwise("ok")
    )
