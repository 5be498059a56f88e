"""Clean a document table for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` writes it as
Parquet below the checkpoint folder and hands the table to the next stage. All but the last return
the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warchest.llm.bpe import encode_column
from warchest.llm.decontamination import find_leaks
from warchest.llm.frames import free_name
from warchest.llm.language_id import has_letter, identify_languages, train_languages
from warchest.llm.ngram_join import keep_one_per_group
from warchest.llm.queries import tokenizer_file
from warchest.llm.suffix_dedup import remove_repeats
from warchest.session import run_folder
from warchest.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    Where a document names no language, the predicted one is filled in. If none names one, there
    is nothing to learn from, and ``lang`` stays null or absent.
    """
    model = train_languages(docs) if "lang" in docs.columns else None
    docs = docs.where(has_letter(F.col("text")))
    if model is None:
        return docs
    language = free_name(docs, "language")
    return identify_languages(docs, model, output=language).withColumn(
        "lang", F.coalesce("lang", F.col(language)["lang"])).drop(language)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs."""
    return keep_one_per_group(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document holds; drop texts left empty.

    A character of which a cut leaves only a part goes as a whole, and with it any replacement
    characters (U+FFFD) of that text.
    """
    dedup = free_name(docs, "dedup")
    cut = remove_repeats(docs, output=dedup)
    rest = F.replace(F.make_valid_utf8(F.col(dedup)["kept"].cast("string")), F.lit("\ufffd"), F.lit(""))
    changed = F.size(F.col(dedup)["removed"]) > 0
    new = {"text": F.when(changed, rest).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length(rest).cast("long")).otherwise(F.col("n_chars"))
    return cut.where(~changed | (F.octet_length(F.col(dedup)["kept"]) > 0)).withColumns(new).drop(dedup)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    leaks = free_name(docs, "leaks")
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return find_leaks(docs, benchmark, output=leaks).where(F.col(leaks)["n_hit"] == 0).drop(leaks)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, ready for training."""
    kept = docs.select("text", *[name for name in ("doc_id", "lang", "source") if name in docs.columns])
    encoded = encode_column(kept, tokenizer_file("word_bpe_49k.json"), parts=("n_tokens", "ids"), keep_text=False)
    return encoded.select("bpe.*", *kept.columns[1:]).select(*kept.columns[1:], "n_tokens", "ids")


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_near_copies),
    ("repeated_passages", without_repeats),
    ("benchmark_leaks", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; returns the last stage's table."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
