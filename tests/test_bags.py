"""BagIt bags of collections, and audits of a stored bucket report."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import MEMORY_COMMAND_NAME

from warchest import jobs
from warchest.plans.bags import bag_lines, write_bags
from warchest.sources.listing import land_files

PREFIX = "https://files.example/"
SHA1 = "0123456789abcdef0123456789ABCDEF01234567"
SCHEMA = "page_collection_id long, filename string, size long, sha1 string, locations array<string>"


def read(*path):
    with open(os.path.join(*path), newline="") as file:
        return file.read()


def test_more_bags_need_no_more_calls_of_the_driver(spark, scratch, monkeypatch):
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command

    def counted(command, *args, **kwargs):
        if not command.startswith(MEMORY_COMMAND_NAME):  # sent whenever Python lets go of objects, also of earlier tests
            calls.append(command)
        return send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", counted)
    needed = []
    for bags in (2, 200):
        files = spark.range(bags).selectExpr(
            "id as page_collection_id", "'x' as filename", "id as size", f"'{SHA1}' as sha1", f"array('{PREFIX}x') as locations")
        calls.clear()
        run = write_bags(bag_lines(files, PREFIX), scratch)
        needed.append(len(calls))
        assert len(os.listdir(os.path.join(run, "bags"))) == bags
    assert needed[1] < needed[0] + 198, needed


def test_audit_joins_a_stored_report_in_place(spark, odd, capsys):
    table = f"report_{uuid.uuid4().hex[:8]}"
    jobs.store_bucket_report(spark, odd, table, buckets=8)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored, landed = jobs.audit_inventory(spark, odd, report=table), jobs.audit_inventory(spark, odd)
        exchanges = []
        for audit in (landed, stored):
            capsys.readouterr()
            audit.explain()
            exchanges.append(capsys.readouterr().out.count("Exchange hashpartitioning"))
        assert exchanges == [2, 1]
        assert sorted(map(str, stored.collect())) == sorted(map(str, landed.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.sql(f"drop table {table}")
