"""Gap thinning against a plain Python fold over the same events."""

from __future__ import annotations

import datetime as dt

import numpy as np

from pyspark.sql import functions as F

from warchest import jobs
from warchest.sources.tables import read_table


def fold(rows, gap_us):
    """Plain fold: per key, events by (ts, seq), copies once, keep the first and each one >= gap after the last kept."""
    by_key = {}
    for r in rows:
        by_key.setdefault((r["run_id"], r["name"]), {})[r["seq"]] = r
    kept = set()
    for events in by_key.values():
        last = None
        for r in sorted(events.values(), key=lambda e: (e["ts"], e["seq"])):
            us = int(r["ts"].timestamp() * 1_000_000)
            if last is None or us >= last + gap_us:
                kept.add(r["seq"])
                last = us
    return kept


def test_thin_matches_fold_on_landed_log(spark, sf0001, odd):
    for folder in (sf0001, odd):
        events = read_table(spark, folder, "transfer_events").filter(F.col("kind") == "progress")
        rows = [r.asDict() for r in events.select("seq", "run_id", "name", "ts").collect()]
        got = [r.seq for r in jobs.thin_progress(spark, folder).collect()]
        assert len(got) == len(set(got))
        assert set(got) == fold(rows, 500_000)
