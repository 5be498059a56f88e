"""Shards keep their limit, split only where needed and lose no row."""

from collections import defaultdict

from pyspark.sql import functions as F

from warchest.llm.sharding import assign_shards


def test_limits_and_prefixes(spark):
    rows = [(i, i % 97) for i in range(3000)] + [(5, 40)] * 2000 + [(None, None), (9999, 5000)]
    df = spark.createDataFrame(rows, "doc_id long, n long").repartition(6)
    out = assign_shards(df, ["doc_id"], F.col("n"), 1000).collect()
    assert sorted((r.doc_id or -1, r.n or 0) for r in out) == sorted((a or -1, b or 0) for a, b in rows)
    shards = defaultdict(list)
    for r in out:
        shards[r.shard.prefix].append(r)
    for prefix, members in shards.items():
        total = sum(r.n or 0 for r in members)
        assert members[0].shard.bytes == total and members[0].shard.rows == len(members)
        assert total <= 1000 or len(members) == 1
        for length in range(len(prefix)):  # no bucket inside another
            assert prefix[:length] not in shards
    # a bucket is split only if it was too large
    for prefix in shards:
        if prefix:
            both = [r for p, m in shards.items() if p.startswith(prefix[:-1]) for r in m]
            assert sum(r.n or 0 for r in both) > 1000


def test_one_shard_and_empty_table(spark):
    df = spark.createDataFrame([(1, 5), (2, 6)], "doc_id long, shard long")
    out = assign_shards(df, ["doc_id"], F.col("shard"), 100).collect()
    assert {r.shard.prefix for r in out} == {""}
    assert assign_shards(df.limit(0), ["doc_id"], F.lit(1), 100).count() == 0
