"""Consecutive row numbers against a plain sort of the same rows."""

from __future__ import annotations

import numpy as np

from warchest.operators.numbering import number_rows


def test_numbers_follow_order_with_payload_nulls_and_a_hot_key(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in rng.permutation(3000):
        # most rows share one leading key; some have a null leading key
        lead = None if i % 97 == 0 else ("hot" if i % 5 else f"k{i % 3}")
        rows.append((lead, int(i), "p" * int(i % 11), float(i) / 7))
    df = spark.createDataFrame(rows, "lead string, i bigint, pad string, f double")
    want = [(r[0], r[1]) for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))]
    for parts in (1, 4, 9):
        got = number_rows(df, ["lead", "i"], partitions=parts, total_name="count").collect()
        assert sorted(r.row_number for r in got) == list(range(1, len(rows) + 1))
        assert {r["count"] for r in got} == {len(rows)}
        by_number = sorted(got, key=lambda r: r.row_number)
        assert [(r.lead, r.i) for r in by_number] == want, parts
        assert {r.row_number: r.pad for r in got} == {n + 1: "p" * (i % 11) for n, (_, i) in enumerate(want)}


def test_numbers_follow_a_timestamp_and_decimal_order(spark):
    import datetime as dt
    from decimal import Decimal

    base = dt.datetime(2026, 3, 29, 0, 59, 59, 999_999)
    # several rows per microsecond, with decimals breaking ties before the id
    rows = [(base + dt.timedelta(microseconds=int(i) // 3), Decimal(int(i) % 13) / 7, int(i))
            for i in np.random.default_rng(9).permutation(2000)]
    df = spark.createDataFrame(rows, "ts timestamp, d decimal(20,6), i bigint")
    want = [r[2] for r in sorted(rows, key=lambda r: (r[0], r[1], r[2]))]
    got = number_rows(df, ["ts", "d", "i"], partitions=7).collect()
    assert [r.i for r in sorted(got, key=lambda r: r.row_number)] == want
