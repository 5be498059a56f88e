"""Account growth, gaps in crawls and shared-out uploads against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from warchest import jobs
from warchest.plans.crawls import crawl_gaps
from warchest.plans.history import account_growth, last_of_day
from warchest.plans.transfer import read_work_lists, split_uploads
from warchest.sources.listing import land_files
from warchest.sources.responses import read_records
from warchest.sources.tables import read_table

NAME = re.compile(r"(.*)-[0-9]{14,17}-([0-9]{5})-.*", re.S)


def growth_by_hand(collections, accounts):
    """Every day anew: the last record of each id up to its end."""
    days = sorted({r.fetched_at.date() for r in collections})
    rows, previous = {}, {}
    for day in days:
        def in_force(records):
            found = {}
            for r in sorted(records, key=lambda r: (r.fetched_at, r.response_id, r.pos)):
                if r.fetched_at.date() <= day:
                    found[r.id] = r
            return found
        totals = {}
        for r in in_force(collections).values():
            count, size = totals.get(r.account, (0, 0))
            totals[r.account] = (count + 1, size + r.total_warc_bytes)
        budgets = in_force(accounts)
        for account, (count, size) in totals.items():
            budget = budgets[account].invoice_data_budget_in_gbs if account in budgets else None
            growth = size - previous[account] if account in previous else None
            rows[day, account] = (count, size, growth, budget)
            previous[account] = size
    return rows


def as_dict(growth):
    return {(r.day, r.account_id): (r.collections, r.stored_bytes, r.growth, r.budget_gbs) for r in growth.collect()}


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_account_growth(spark, tables, request):
    folder = request.getfixturevalue(tables)
    responses = read_table(spark, folder, "api_responses")
    collections, accounts = (read_records(responses, e).filter("reason is null").collect()
                             for e in ("collection", "account"))
    want = growth_by_hand(collections, accounts)
    assert want and as_dict(jobs.account_growth(spark, folder)) == want


def test_account_growth_of_a_collection_that_moves(spark):
    at = lambda day, hour=0: dt.datetime(2026, 1, day, hour)
    schema = "id long, fetched_at timestamp, response_id long, pos int, account long, total_warc_bytes long"
    big = 2**63 - 1
    collections = spark.createDataFrame([
        (1, at(1), 1, 0, 7, big), (2, at(1), 1, 1, 7, big), (1, at(2), 2, 0, 7, 5), (1, at(2), 2, 1, 8, 6),
        (2, at(4), 3, 0, 8, 1), (3, at(6), 4, 0, 7, 3)], schema)
    accounts = spark.createDataFrame([(7, at(3), 5, 0, 50), (7, at(5, 23), 6, 0, 60)],
                                     "id long, fetched_at timestamp, response_id long, pos int, "
                                     "invoice_data_budget_in_gbs long")
    day = lambda n: dt.date(2026, 1, n)
    growth = account_growth(last_of_day(collections, "account", "total_warc_bytes"),
                            last_of_day(accounts, "invoice_data_budget_in_gbs"))
    assert as_dict(growth) == {
        (day(1), 7): (2, 2 * big, None, None),
        (day(2), 7): (1, big, -big, None), (day(2), 8): (1, 6, None, None),
        (day(4), 8): (2, 7, 1, None),
        (day(6), 7): (1, 3, 3 - big, 60), (day(6), 8): (2, 7, 0, None),
    }


def crawl_file(name):
    found = NAME.fullmatch((name or "").strip(" /").rsplit("/", 1)[-1])
    return found and (found[1], int(found[2]))


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_crawl_gaps(spark, tables, request):
    folder = request.getfixturevalue(tables)
    names = lambda df, column: {crawl_file(r[0]) for r in df.select(column).distinct().collect()} - {None}
    listed = names(land_files(spark, folder).filter("valid"), "filename")
    inventory = names(read_table(spark, folder, "inventory_rows"), "filename")
    objects = names(read_table(spark, folder, "bucket_objects"), "key")
    last = {}
    for crawl, serial in listed:
        last[crawl] = max(serial, last.get(crawl, 0))
    want = {(c, s, (c, s) in inventory, (c, s) in objects)
            for c, top in last.items() for s in range(top) if (c, s) not in listed}
    got = [tuple(r) for r in jobs.crawl_gaps(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_crawl_names(spark):
    time = "20260101000000"
    listed = [f"a-{time}-00003-x.warc.gz", f"/ dir/a-{time}-00001-x /", f"b-{time}-00001-{time}-00002-x",
              f"c\nd-{time}-00001-", f"e-{time}1234-00009-x", "f-2026-00001-x", None]
    files = spark.createDataFrame([(n, True) for n in listed] + [(f"a-{time}-00009-x", False)],
                                  "filename string, valid boolean")
    inventory = spark.createDataFrame([(f"a-{time}9-00000-y",), (None,)], "filename string")
    objects = spark.createDataFrame([(f"warcs/a-{time}-00000-z",), (f"warcs/a-{time}-00002-",), (f"A-{time}-00000-",)],
                                    "key string")
    assert {tuple(r) for r in crawl_gaps(files, inventory, objects).collect()} == {
        ("a", 0, True, True), ("a", 2, False, True),
        (f"b-{time}-00001", 0, False, False), (f"b-{time}-00001", 1, False, False), ("c\nd", 0, False, False)}


def check_split(rows, workers):
    total = sum(r.size for r in rows)
    for worker in range(1, workers + 1):
        own = [r.size for r in rows if r.worker == worker]
        assert sum(own) * workers <= total + workers * max(own, default=0)
    assert all(1 <= r.worker <= workers for r in rows)


def test_split_uploads(spark, sf001, scratch):
    uploads = jobs.store_skip_plan(spark, sf001).filter("action = 'upload'")
    for workers in (1, 16):
        folder = os.path.join(scratch, str(workers))
        rows = jobs.split_uploads(spark, sf001, workers, folder).collect()
        assert sorted(r[:3] for r in rows) == sorted(r[:3] for r in uploads.collect())
        check_split(rows, workers)
    for worker in range(1, 17):
        assert read_work_lists(spark, folder, worker).count() == sum(r.worker == worker for r in rows)


def test_split_of_huge_files_in_any_order(spark):
    files = [(f"f{i}", f"k{i}", 2**63 - 1 - i, "upload") for i in range(50)] + [("s", "k", 1, "skip")]
    schema = "filename string, dest_key string, size long, action string"
    one = split_uploads(spark.createDataFrame(files, schema), 7).collect()
    other = split_uploads(spark.createDataFrame(files[::-1], schema).repartition(5), 7).collect()
    check_split(one, 7)
    assert len(one) == 50 and sorted(one) == sorted(other)
    assert split_uploads(spark.createDataFrame([], schema), 7).count() == 0
    with pytest.raises(ValueError):
        split_uploads(spark.createDataFrame(files, schema), 0)
