"""Language prediction on held-out documents and on odd rows."""

import os

from pyspark.sql import functions as F

from warchest.llm.language_id import identify_languages, train_languages


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).where(
        "text is not null and lang is not null")
    model = train_languages(docs.where("doc_id % 4 <> 2"))
    assert set(model.families.names) == {"germanic", "romance"}
    found = identify_languages(docs.where("doc_id % 4 = 2"), model)
    right = found.agg(F.avg((F.col("language.lang") == F.col("lang")).cast("int"))).first()[0]
    assert right >= 0.97


def test_odd_rows(spark):
    # made-up words of two made-up languages and one listed one
    rows = [("bobo bubu obo " * 5, "x1"), ("kiki ikik kik " * 5, "x2"), ("the of and " * 5, "en"), (None, "en"),
            ("abc", None)] * 4
    model = train_languages(spark.createDataFrame(rows, "text string, lang string"))
    odd = spark.createDataFrame([("BOBO bubu", 1), (None, 2), ("", 3), ("123 !?", 4), ("kik " * 100000, 5)],
                                "text string, _found int")
    got = [(r.language.lang, r._found) for r in identify_languages(odd, model).orderBy("_found").collect()]
    assert got == [("x1", 1), ("und", 2), ("und", 3), ("und", 4), ("x2", 5)]
    assert identify_languages(odd.limit(0), model).count() == 0
    none = train_languages(spark.createDataFrame([], "text string, lang string"))
    assert none is None and identify_languages(odd, None).first().language.lang == "und"
