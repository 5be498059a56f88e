"""Running sums per key against the plain window they replace."""

from __future__ import annotations

import numpy as np

from warchest import jobs


def _rows(seed: int):
    rng = np.random.default_rng(seed)
    rows = []
    # one key holds most rows, so it spans many range partitions; a null key and a single-row key too
    for key, count in (("hot", 900), ("warm", 60), (None, 25), ("lone", 1)):
        for step in rng.permutation(count):
            value = None if step % 17 == 0 else int(rng.integers(-5, 50))
            rows.append((key, int(step), value))
    return rows


def test_page_progress_running_total_by_hand(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = jobs.page_progress(spark, folder).collect()
        by_collection = {}
        for r in rows:
            by_collection.setdefault(r.collection_id, []).append(r)
        assert len({(r.collection_id, r.page) for r in rows}) == len(rows)
        for pages in by_collection.values():
            done = 0
            for r in sorted(pages, key=lambda r: r.page):
                done += r.new_files + r.cached_files
                assert r.processed == done


def test_early_stop_new_before_by_hand(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = jobs.early_stop_pages(spark, folder).collect()
        by_collection = {}
        for r in rows:
            by_collection.setdefault(r.collection_id, []).append(r)
        progress = {(r.collection_id, r.page): r.new_files for r in jobs.page_progress(spark, folder).collect()}
        for cid, pages in by_collection.items():
            before = 0
            for r in sorted(pages, key=lambda r: r.page):
                assert r.new_before == before
                assert r.read == (r.expected_new == 0 or before < r.expected_new)
                before += progress[(cid, r.page)]
