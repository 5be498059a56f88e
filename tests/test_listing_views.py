"""Paging, numbering, lookups and masking over the landed records."""

from __future__ import annotations

import pytest

from warchest import jobs
from warchest.operators.numbering import number_rows
from warchest.plans import catalog


def test_number_rows_is_consecutive_under_a_hot_key(spark):
    # most rows share one leading key, as a hot collection would
    rows = [(1 if i % 3 else i, f"f{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "c bigint, f string")
    got = [(r.c, r.f, r.n) for r in number_rows(df, ["c", "f"], "n", partitions=5, total_name="t").collect()]
    want = [(c, f, i + 1) for i, (c, f) in enumerate(sorted(rows))]
    assert sorted(got, key=lambda x: x[2]) == want


def test_paged_listing_covers_every_row_once(spark, sf0001):
    pages = jobs.paged_listing(spark, sf0001, page_size=7)
    firsts = jobs.first_seen_files(spark, sf0001)
    rows = pages.collect()
    n = firsts.count()
    assert sorted(r.row_number for r in rows) == list(range(1, n + 1))
    assert {r["count"] for r in rows} == {n}
    last = max(r.page for r in rows)
    assert all((r.next_page is None) == (r.page == last) for r in rows)
    assert all((r.previous_page is None) == (r.page == 1) for r in rows)


def test_page_opts_and_first_n(spark, sf0001):
    ids = sorted(r.id for r in jobs.page_opts(spark, sf0001).collect())
    assert [r.id for r in jobs.page_opts(spark, sf0001, limit=5, offset=3).collect()] == ids[3:8]
    assert sorted(r.id for r in jobs.page_opts(spark, sf0001, offset=4).collect()) == ids[4:]
    assert [r.id for r in jobs.first_n(spark, sf0001, n=2).collect()] == sorted(
        r.id for r in jobs.public_accounts(spark, sf0001).collect())[:2]


def test_lookups_raise_when_required(spark, sf0001):
    assert jobs.collection_by_id(spark, sf0001, collection_id=-1).count() == 0
    with pytest.raises(Exception, match="no record with id -1"):
        jobs.collection_by_id(spark, sf0001, collection_id=-1, required=True).collect()
    empty = spark.createDataFrame([], "id bigint, organization_name string")
    with pytest.raises(Exception, match="account listing is empty"):
        catalog.first_record(empty).collect()
    assert jobs.own_account(spark, sf0001).count() == 1


def test_webdata_filter_bounds(spark, sf0001):
    everything = jobs.webdata_filter(spark, sf0001).count()
    assert everything == jobs.land_listing_pages(spark, sf0001).filter("valid").count()
    some = jobs.webdata_filter(spark, sf0001, filetype="warc", crawl_time_after="2015-01-01T00:00:00Z",
                               crawl_time_before="2020-01-01T00:00:00Z").collect()
    assert some and all(r.filetype == "warc" and "2015" <= r.crawl_time[:4] < "2020" for r in some)
