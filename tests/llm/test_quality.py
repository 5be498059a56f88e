"""Quality scores on held-out labels, isotonic steps, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from warchest.llm.quality import describe_texts, isotonic, score_quality, train_quality


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = describe_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").repartition(4))
    model = train_quality(docs.where("doc_id % 5 <> 0"), labels)
    found = score_quality(docs.where("doc_id % 5 = 0"), model).join(labels, "doc_id").select("good", "quality").toPandas()
    good = found["quality"] == 1
    rank = found["good"].rank()
    area = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area >= 0.95
    assert ((found["good"] >= 0.5) == good).mean() >= 0.95
    assert (found["good"][good] >= 0.3).mean() >= 0.98


def test_isotonic_is_the_nearest_rising_sequence():
    rng = np.random.default_rng(2)
    for size in (1, 2, 7, 40):
        values, weights = rng.normal(size=size), rng.uniform(0.5, 3, size)
        got = isotonic(values, weights)
        # the greatest lower mean over all spans around each place
        want = [max(min(np.average(values[a : b + 1], weights=weights[a : b + 1]) for b in range(k, size))
                    for a in range(k + 1)) for k in range(size)]
        assert np.allclose(got, want)


def test_odd_rows(spark):
    texts = [(f"A calm sentence about the {'long ' * (k % 9)}river, and {'one ' * (k % 7)}more.", 1) for k in range(60)]
    texts += [("@@# $$ ~~ || @@ " + "## " * (k % 9) + "$" * (k % 7), 0) for k in range(60)]
    rows = [(k, *row) for k, row in enumerate(texts)] + [(190, None, 1), (191, "unlabelled", None), (None, "no id", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs = describe_texts(df.withColumn("good", F.lit("kept out")))
    model = train_quality(docs, df)
    odd = spark.createDataFrame(
        [("Another calm sentence about a road, and its end.", 1), ("$$ @@ || ~~ ##", 2), (None, 3), ("", 4),
         ("words " * 200_000, 5), ("\x00" * 9, 6)], "text string, quality int")
    got = {r.quality: r.good for r in score_quality(describe_texts(odd), model).collect()}
    assert got[1] > 0.7 > 0.3 > got[2] and got[3] == got[4] and all(0 <= v <= 1 for v in got.values())
    assert score_quality(describe_texts(odd.limit(0)), model).count() == 0
    assert train_quality(docs, df.where("quality is null")) is None
    assert {r.good for r in score_quality(docs, None).collect()} == {0.5}
    one_class = train_quality(docs, df.where("quality = 1"))
    assert {round(r.good, 6) for r in score_quality(docs, one_class).collect()} == {1.0}
