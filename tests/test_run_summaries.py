"""Summaries and estimates checked against the jobs they summarize or exact counts by hand."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from warchest import jobs
from warchest.operators.records import first_per_key
from warchest.plans.inventory import LISTING_ORDER
from warchest.sources import listing


def test_merge_summary_agrees_with_the_run_it_summarizes(spark, sf001, odd):
    for folder in (sf001, odd):
        summary = jobs.merge_summary(spark, folder).first()
        plan = jobs.resync_plan(spark, folder).collect()
        assert summary.collections_read == sum(r.decision != "skip" for r in plan)
        assert summary.collections_skipped == sum(r.decision == "skip" for r in plan)
        assert summary.rows_written == jobs.build_inventory(spark, folder).count()


def test_reconcile_counts_every_merged_row_once(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = jobs.reconcile_end_to_end(spark, folder).collect()
        outcomes = ("matched_sha1", "matched_size", "unmatched", "not_found", "expired", "errored", "skipped")
        for r in rows:
            assert r.rows == sum(r[c] for c in outcomes)
        merged = jobs.inventory_rows(spark, folder).count() + jobs.build_inventory(spark, folder).count()
        assert sum(r.rows for r in rows) == merged


def test_approx_files_per_collection_is_within_its_error(spark, sf001, odd):
    for folder in (sf001, odd):
        files = listing.land_files(spark, folder).filter("valid")
        exact = {r.page_collection_id: r.n for r in files.groupBy("page_collection_id").agg(
            F.count_distinct("filename").alias("n")).collect()}
        approx = {r.collection_id: r.approx_files for r in jobs.approx_files_per_collection(spark, folder).collect()}
        assert set(approx) == set(exact)
        for cid, n in exact.items():
            # 1% standard error; five of them is far outside chance
            assert abs(approx[cid] - n) <= max(2, 0.05 * n), (cid, n, approx[cid])


def test_size_quantiles_fall_at_their_ranks(spark, sf001, odd):
    for folder in (sf001, odd):
        files = listing.land_files(spark, folder).filter("valid").withColumnRenamed("page_collection_id", "cid")
        firsts = first_per_key(files.select("cid", "filename", "filetype", "size", "fetched_at", "page", "pos",
                                            "page_url"),
                               ["cid", "filename"], ["fetched_at", "page", "pos", "page_url"])
        sizes = {}
        for r in firsts.collect():
            sizes.setdefault(r.filetype, []).append(r.size)
        for r in jobs.size_quantiles(spark, folder).collect():
            data = np.sort(np.asarray([s for s in sizes[r.filetype] if s is not None], dtype=np.int64))
            n = len(data)
            assert r.files == len(sizes[r.filetype])
            for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
                lo, hi = np.searchsorted(data, value, "left"), np.searchsorted(data, value, "right")
                # the value is a data point whose rank is within the sketch's error of q * n
                assert hi > lo
                assert lo - 1 - n / 10_000 <= q * n <= hi + 1 + n / 10_000, (r.filetype, q, value)


def test_download_plan_takes_the_first_rule_that_applies(spark, sf001, odd):
    for folder in (sf001, odd):
        plan = {r.filename: r for r in jobs.download_plan(spark, folder).collect()}
        safe = {r.filename: r.safe for r in jobs.safe_local_names(spark, folder).collect()}
        skip = {r.filename: r.skip for r in jobs.local_skip_plan(spark, folder).collect()}
        resume = {r.filename: (r.state, r.offset) for r in jobs.resume_plan(spark, folder).collect()}
        assert plan or folder != sf001
        for name, r in plan.items():
            if not safe[name]:
                assert (r.action, r.reason) == ("failed", "unsafe_name")
            elif r.source_url is None:
                assert (r.action, r.reason) == ("failed", "no_primary_location")
            elif skip.get(name):
                assert r.action == "skip" and r.reason is None
            else:
                assert (r.action, r.offset) == resume[name] and r.reason is None


def test_mirror_rows_are_each_collections_download_plan(spark, sf001, odd):
    from collections import Counter

    for folder in (sf001, odd):
        mirror = {r.collection_id: r for r in jobs.mirror_plan(spark, folder).collect()}
        mirror_files = {}
        for r in jobs.mirror_files(spark, folder).collect():
            mirror_files.setdefault(r.collection_id, set()).add((r.filename, r.source_url, r.action, r.reason, r.offset))
        assert mirror
        # first valid warc listing of each (page collection, filename), by the listing order
        first = {}
        rows = listing.land_files(spark, folder).filter("valid").filter(F.col("filetype") == "warc")
        for r in rows.select("page_collection_id", "filename", "size", *LISTING_ORDER).collect():
            key, order = (r.page_collection_id, r.filename), tuple(r[c] for c in LISTING_ORDER)
            if key not in first or order < first[key][0]:
                first[key] = (order, r.size)
        listed = Counter(c for c, _ in first)
        assert {c: r.files for c, r in mirror.items()} == dict(listed)
        # every collection's row is the sum of that collection's own download plan
        for collection, row in mirror.items():
            plan = jobs.download_plan(spark, folder, collection).collect()
            assert mirror_files[collection] == {tuple(r) for r in plan}
            assert len(plan) == row.files
            sizes = {name: size for (c, name), (_, size) in first.items() if c == collection}
            actions = Counter(r.action for r in plan)
            for action in ("failed", "skip", "fresh", "resume", "restart", "done", "stuck"):
                assert row[action] == actions[action], (collection, action)
            fetched = [r for r in plan if r.action in ("fresh", "resume", "restart")]
            assert row.to_fetch == len(fetched)
            assert row.bytes_to_move == sum(sizes[r.filename] - r.offset for r in fetched)
            assert row.listed_bytes == sum(sizes.values())


def test_checksum_conflicts_by_hand(spark, sf001, odd):
    from decimal import Decimal

    from warchest.plans import audit as audit_plan

    for folder in (sf001, odd):
        listed = {(r.collection_id, r.filename): (r.size, r.sha1)
                  for r in jobs.first_seen_files(spark, folder).filter(F.col("filetype") == "warc").collect()}
        inventory = {}
        for r in audit_plan.parse_rows(jobs.inventory_rows(spark, folder)).filter("ok").collect():
            cid = r.collection_id
            if cid and cid.isascii() and cid.isdigit() and int(cid) < 2**63:
                inventory.setdefault((int(cid), r.filename), []).append((r.size, r.sha1))
        want = {}
        for pair, rows in inventory.items():
            if pair not in listed:
                continue
            size, sha1 = listed[pair]
            bad = [(s, h) for s, h in rows if Decimal(size) != s or (sha1 is not None and h is not None and sha1 != h)]
            if bad:
                s, h = min(bad, key=lambda x: (x[0], x[1] is not None, x[1] or ""))
                want[pair] = (size, s, sha1, h, Decimal(size) != s, sha1 is not None and h is not None and sha1 != h)
        got = {(r.collection_id, r.filename): (r.listed_size, r.inventory_size, r.listed_sha1, r.inventory_sha1,
                                                r.size_differs, r.sha1_differs)
               for r in jobs.checksum_conflicts(spark, folder).collect()}
        assert got == want


# required account fields, in the order reasons name them
ACCOUNT_FIELDS = [
    "organization_name", "partner_url", "custom_crawl_schedules_visible", "created_by", "created_date",
    "last_updated_by", "last_updated_date", "member_since_date", "account_type", "partner_type", "active",
    "deleted", "hidden", "public_registry_enabled", "invoice_data_budget_in_gbs", "max_concurrent_test_crawls",
    "annual_subscription_cost", "subscription_currency", "oclc_api_key",
]


def test_land_accounts_reasons_by_hand(spark, sf001, odd):
    from warchest.sources.tables import read_table

    for folder in (sf001, odd):
        want = {}
        for r in read_table(spark, folder, "accounts").collect():
            reasons = [f for f in ACCOUNT_FIELDS if r[f] is None]
            for f in ("invoice_data_budget_in_gbs", "max_concurrent_test_crawls"):
                if r[f] is not None and r[f] < 0:
                    reasons.append(f"{f}_range")
            want[(r.id, r.fetched_at)] = reasons
        got = jobs.land_accounts(spark, folder).collect()
        assert len(got) == len(want)
        assert {(r.id, r.fetched_at): list(r.reasons) for r in got} == want
        assert all(r.valid == (not r.reasons) for r in got)


def test_public_collections_are_current_records_without_private_columns(spark, sf001, odd):
    from warchest.sources.tables import read_table

    for folder in (sf001, odd):
        raw = read_table(spark, folder, "collections").collect()
        latest = {}
        for r in raw:
            if r.id not in latest or r.fetched_at > latest[r.id].fetched_at:
                latest[r.id] = r
        view = jobs.public_collections(spark, folder)
        hidden = {"created_by", "last_updated_by", "custom_user_agent", "private_access_token", "fetched_at"}
        assert not hidden & set(view.columns)
        rows = view.collect()
        assert sorted(r.id for r in rows) == sorted(latest)
        for r in rows:
            for c in view.columns:
                assert r[c] == latest[r.id][c], (r.id, c)


# required collection fields, in the order reasons name them, then the fields that must not be negative
COLLECTION_FIELDS = [
    "account", "name", "state", "publicly_visible", "deleted", "oai_exported", "created_by", "created_date",
    "last_updated_by", "last_updated_date", "num_active_seeds", "num_inactive_seeds", "total_warc_bytes",
    "private_access_token",
]
COLLECTION_UNSIGNED = ["account", "num_active_seeds", "num_inactive_seeds", "total_warc_bytes"]


def test_land_collections_reasons_by_hand(spark, sf001, odd):
    from warchest.sources.tables import read_table

    for folder in (sf001, odd):
        want = {}
        for r in read_table(spark, folder, "collections").collect():
            reasons = [f for f in COLLECTION_FIELDS if r[f] is None]
            reasons += [f"{f}_range" for f in COLLECTION_UNSIGNED if r[f] is not None and r[f] < 0]
            want[(r.id, r.fetched_at)] = reasons
        got = jobs.land_collections(spark, folder).collect()
        assert len(got) == len(want)
        assert {(r.id, r.fetched_at): list(r.reasons) for r in got} == want
        assert all(r.valid == (not r.reasons) for r in got)


def test_bucket_growth_by_hand(spark):
    import datetime as dt

    from warchest.plans.audit import bucket_growth

    day1, day2 = dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 2, 0, 1)
    schema = ("key string, content_length bigint, metadata map<string,string>, lookup_error string, "
              "last_modified timestamp, storage_class string")
    rows = [
        ("warcs/a", 10, None, None, day1, "STANDARD"),
        ("warcs/b", 5, {}, None, day1.replace(hour=1), "STANDARD"),
        ("warcs/c", 7, None, None, day2, "STANDARD"),
        ("warcs/d", None, None, "timeout", day2, "STANDARD"),  # lookup failed: not counted
        ("warcs/e", -1, None, None, day2, "STANDARD"),  # negative length: not counted
        ("", 3, None, None, day2, "STANDARD"),  # no key: not counted
        ("warcs/f", 4, None, None, None, "STANDARD"),  # no day: its own group, first in the running total
        ("warcs/g", 2, None, None, day2, None),  # no class: its own group
        ("warcs/h", 0, None, None, day2, "GLACIER"),
    ]
    got = {(r.day, r.storage_class): (r.objects, r.bytes, r.stored_bytes)
           for r in bucket_growth(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        (None, "STANDARD"): (1, 4, 4),
        (day1.date(), "STANDARD"): (2, 15, 19),
        (day2.date(), "STANDARD"): (1, 7, 26),
        (day2.date(), None): (1, 2, 2),
        (day2.date(), "GLACIER"): (1, 0, 0),
    }
