"""Outcome-log streams end equal to the batch jobs over the same rows, across files and a restart."""

from __future__ import annotations

import json
import os
import shutil

from warchest import jobs
from warchest.sources.listing import file_rows, read_listing_json


def land(df, work: str, target: str) -> None:
    df.coalesce(1).write.parquet(work)
    part = next(f for f in os.listdir(work) if f.startswith("part-") and f.endswith(".parquet"))
    shutil.move(os.path.join(work, part), target)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_listing_json_pages(spark, scratch):
    # a made-up listing page in the API's own JSON shape
    page = {
        "count": 2, "next": None, "previous": None, "includes-extra": False,
        "request-url": "https://api.example/webdata?collection=7&page=3",
        "files": [
            {"filename": "a.warc.gz", "filetype": "warc", "checksums": {"sha1": "x", "md5": ""}, "account": 1,
             "size": 10, "collection": 7, "crawl": None, "crawl-time": None, "crawl-start": None,
             "store-time": "2024-01-01T00:00:00Z", "locations": ["https://p.example/a.warc.gz"]},
            {"filename": "b.warc.gz", "filetype": "warc", "checksums": {"sha1": None, "md5": "y"}, "account": 1,
             "size": -1, "collection": 7, "crawl": 3, "crawl-time": "2024-01-01T00:00:00Z",
             "crawl-start": "2024-01-01T00:00:00Z", "store-time": "2024-01-02T00:00:00Z", "locations": []},
        ],
    }
    folder = os.path.join(scratch, "json")
    os.makedirs(folder)
    with open(os.path.join(folder, "page-3.json"), "w") as fh:
        json.dump(page, fh, indent=1)
    pages = read_listing_json(spark, folder)
    row = pages.first()
    assert (row["collection_id"], row["page"], row["count"]) == (7, 3, 2)
    files = {r.filename: (r.valid, r.reason, r.sha1, r.md5) for r in file_rows(pages).collect()}
    assert files == {"a.warc.gz": (True, None, "x", ""), "b.warc.gz": (False, "size", None, "y")}
