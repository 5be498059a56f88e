"""Stored API responses: every reason by hand, versions and samples against plain versions."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from warchest import jobs
from warchest.operators.samples import mask_json, sample_leaks
from warchest.plans.history import COLLECTION_FIELDS, record_versions
from warchest.schemas import ACCOUNTS, API_RESPONSES, COLLECTIONS
from warchest.sources.records import ACCOUNT_REQUIRED, ACCOUNT_UNSIGNED, COLLECTION_REQUIRED, COLLECTION_UNSIGNED
from warchest.sources.responses import read_records, response_report

SAMPLES = {"bigint": 5, "string": "text", "boolean": True}


def record(schema, **changes):
    """A made-up valid record with some fields changed; a field set to ... is left out."""
    full = {f.name: SAMPLES.get(f.dataType.simpleString()) for f in schema.fields if f.name != "fetched_at"}
    return {k: v for k, v in (full | changes).items() if v is not ...}


def responses_of(spark, rows):
    when = dt.datetime(2026, 10, 1)
    return spark.createDataFrame([(k, when, endpoint, status, body) for k, (endpoint, status, body) in enumerate(rows)],
                                 API_RESPONSES)


def test_reasons_of_responses(spark):
    good = json.dumps(record(COLLECTIONS))
    cases = [("Collection", 500, None, "bad_endpoint"), ("", 200, good, "bad_endpoint"),
             ("account", 404, good, "bad_status"), ("collection", 199, good, "bad_status"),
             ("collection", 300, None, "bad_status")]
    cases += [("collection", 200, body, "bad_body") for body in (
        None, "", "<html>", "5", "null", '"x"', good[:-1], good + "]", good + good, good + " x", f"[{good}, 5]", f"[{good}, null]",
        f"[[{good}]]", "[{'id': 1}]", '{"id": 01}', '{"id": NaN}')]
    df = responses_of(spark, [case[:3] for case in cases] + [("collection", 299, "[]"), ("collection", 200, f" \n{good}\t")])
    got = {r.response_id: (r.endpoint, r.pos, r.id, r.reason) for r in response_report(df).collect()}
    assert got == {k: (case[0], None, None, case[3]) for k, case in enumerate(cases)} | {
        len(cases) + 1: ("collection", 0, 5, None)}


def test_reasons_of_records(spark):
    bad_values = {"bigint": ["5", 5.0, 5.5, 2**63, True, [], {}], "string": [5, False, [], {}], "boolean": ["true", 0, []]}
    cases = []
    for endpoint, schema, required, unsigned in (("account", ACCOUNTS, ACCOUNT_REQUIRED, ACCOUNT_UNSIGNED),
                                                 ("collection", COLLECTIONS, COLLECTION_REQUIRED, COLLECTION_UNSIGNED)):
        def case(reason, known=5, **changes):
            cases.append((endpoint, record(schema, **changes), reason, known))

        case(None)
        case(None, unknown={"id": "x"}, ID="5")
        for field in schema.fields:
            for value in bad_values.get(field.dataType.simpleString(), []):
                if field.name != "public_site_settings":
                    case("bad_type", None, **{field.name: value})
        case("bad_id", None, id=None)
        case("bad_id", None, id=...)
        case("bad_id", -1, id=-1)
        for name in required:
            case(name, **{name: None})
            case(name, **{name: ...})
        for name in unsigned:
            case(f"{name}_range", **{name: -1})
        case(required[0], **{required[0]: None, required[1]: None})
        case("bad_type", None, id=-1, **{required[0]: 5.5})
    for settings in (None, 5, "x", [1, {"a": None}], {}):
        cases.append(("account", record(ACCOUNTS, public_site_settings=settings), None, 5))
    for metadata, reason in (({}, None), ({"k": []}, None), ({"k": None}, None), ({"k": [{"id": 1, "value": "v", "x": 2}]}, None),
                             ({"k": [{"id": None}, None]}, None), ({"k": [{"id": "1"}]}, "bad_type"), ([], "bad_type"),
                             ({"k": {"id": 1}}, "bad_type"), ({"k": [{"value": 1}]}, "bad_type"), ("x", "bad_type")):
        cases.append(("collection", record(COLLECTIONS, metadata=metadata), reason, None if reason else 5))
    rows = [(endpoint, 200, json.dumps([r for e, r, _, _ in cases if e == endpoint])) for endpoint in ("account", "collection")]
    got = {(r.endpoint, r.pos): (r.reason, r.id, r.name) for r in response_report(responses_of(spark, rows)).collect()}
    assert len(got) == len(cases)
    for endpoint in ("account", "collection"):
        for pos, (_, values, reason, known) in enumerate(c for c in cases if c[0] == endpoint):
            name = None if reason == "bad_type" else values.get("name" if endpoint == "collection" else "organization_name")
            assert got[endpoint, pos] == (reason, known, name), values


def test_fields_are_typed(spark):
    body = json.dumps(record(COLLECTIONS, metadata={"K": [{"id": 7, "value": "é"}]}, name="Ünïcode", deleted=False))
    row = read_records(responses_of(spark, [("collection", 200, body)]), "collection").first()
    assert (row.name, row.deleted, row.metadata["K"][0].value, row.total_warc_bytes) == ("Ünïcode", False, "é", 5)
    body = json.dumps(record(ACCOUNTS, public_site_settings={"b": [1, "x"]}))
    row = read_records(responses_of(spark, [("account", 200, body)]), "account").first()
    assert json.loads(row.public_site_settings) == {"b": [1, "x"]}


def test_versions_against_a_walk(spark, sf0001, sf001, odd):
    for folder in (sf0001, sf001, odd):
        records = read_records(spark.read.schema(API_RESPONSES).parquet(os.path.join(folder, "api_responses.parquet")),
                               "collection").filter("reason is null").collect()
        want, last = [], {}
        for r in sorted(records, key=lambda r: (r.id, r.fetched_at, r.response_id, r.pos)):
            values = tuple(r[c] for c in COLLECTION_FIELDS)
            before = last.get(r.id)
            if before is None or before[4:] != list(values):
                if before is not None:
                    before[3] = r.fetched_at
                last[r.id] = [r.id, before[1] + 1 if before else 1, r.fetched_at, None, *values]
                want.append(last[r.id])
        got = [list(r) for r in jobs.collection_history(spark, folder).orderBy("id", "version").collect()]
        assert got == want and got


def test_returning_value_opens_a_version(spark):
    states = ["A", "B", "B", None, None, "A"]
    df = spark.createDataFrame([(1, dt.datetime(2026, 1, k + 1), s) for k, s in enumerate(states)] +
                               [(2, dt.datetime(2026, 1, 1), "A")], "id long, at timestamp, state string")
    got = record_versions(df, ["state"], order=["at"]).orderBy("id", "version").collect()
    assert [(r.id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.state) for r in got] == [
        (1, 1, 1, 2, "A"), (1, 2, 2, 4, "B"), (1, 3, 4, 6, None), (1, 4, 6, None, "A"), (2, 1, 1, None, "A")]
    assert record_versions(df.limit(0), ["state"], order=["at"]).count() == 0


def test_masked_json():
    text = """ {"name": "N", "count": 7, "counts": 7.5, "own": [{"b": true, "sha1": "x", "a": null}, 2], "e": [],
              "metadata": {"Z": [{"id": 9, "value": "v"}], "A": 1}, "more": {"metadata": {}, "site_url": ["u", "w"]}}"""
    assert mask_json(text, "f.gz") == (
        '{"name":"Fake Name","count":1,"counts":0,"own":[{"b":false,"sha1":"FAKE_SHA1","a":null}],"e":[],'
        '"metadata":{"fake_metadata":[{"id":0,"value":"FAKE"}]},"more":{"metadata":{},"site_url":'
        '["https://example.invalid/fake"]}}')
    assert [mask_json(t) for t in ("5", '"x"', "[]", "null", "1" * 5000)] == ["0", '"FAKE"', "[]", "null", "0"]
    assert [mask_json(t) for t in (None, "", "{", "NaN", "{} x", "[" * 100_000)] == [None] * 6


def test_samples_hold_no_leak(spark, sf001, scratch):
    got = jobs.share_samples(spark, sf001).collect()
    stored = spark.read.parquet(os.path.join(sf001, "api_responses.parquet")).filter("status between 200 and 299").collect()
    want = {r.response_id: mask_json(r.body) for r in stored}
    assert {r.response_id: r.sample for r in got} == {k: v for k, v in want.items() if v is not None}
    # a made-up field name that looks like an e-mail address is kept, so the run must fail
    responses_of(spark, [("account", 200, '{"someone@mail.example": 1}')]).write.parquet(
        os.path.join(scratch, "api_responses.parquet"))
    with pytest.raises(ValueError, match="someone@mail.example"):
        jobs.share_samples(spark, scratch)
    clean = spark.createDataFrame([('{"a":"fake@example.invalid","b":"https://example.invalid/fake"}',)], "s string")
    assert sample_leaks(clean, "s", "t").count() == 0
