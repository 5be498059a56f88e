"""Ready-to-run corpus jobs: each takes (spark, tables_dir) and returns one row per document, page or vector.

They apply the operators of this package to whole tables and reduce texts and id lists to
digests, so that results can be compared without moving the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warchest.llm.bpe import encode_column
from warchest.llm.decontamination import find_leaks
from warchest.llm.embedding_dedup import similar_vectors
from warchest.llm.importance_resampling import resample
from warchest.llm.language_id import identify_languages, train_languages
from warchest.llm.lattice_lm import score_texts
from warchest.llm.ngram_join import similar_documents
from warchest.llm.quality import describe_texts, score_quality, train_quality
from warchest.llm.sharding import assign_shards
from warchest.llm.suffix_dedup import remove_repeats
from warchest.llm.toxicity import score_toxicity, train_toxicity
from warchest.llm.url_filter import judge_urls
from warchest.llm.whitening import whiten

#: Bytes of text in a shard of the sharding job.
SHARD_BYTES = 64 << 20
TOXIC_FROM = 0.3
GOOD_FROM = 0.3
#: (verdict, domain/path) of the URL job.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _fold(id_column: str, folds: int) -> Column:
    """A stable fold number per id; null for a null id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def _is_fold(id_column: str, folds: int, fold: int) -> Column:
    return F.coalesce(_fold(id_column, folds) == fold, F.lit(False))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every text and the text decoded from them, as counts and hashes."""
    parts = ("n_tokens", "ids_sha256", "decoded_sha256")
    docs = encode_column(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                         tokenizer_file("word_bpe_49k.json"), parts=parts, keep_text=False)
    return docs.select("doc_id", *[f"bpe.{part}" for part in parts])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each text repeats 100 bytes or more of an earlier one, and a hash of the rest."""
    docs = remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"),
                       (size - F.octet_length("dedup.kept")).alias("n_removed"),
                       F.size("dedup.removed").cast("long").alias("n_spans"),
                       F.sha2("dedup.kept", 256).alias("kept_sha256"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, none of more than ``SHARD_BYTES`` of text."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return assign_shards(docs, ["doc_id"], F.col("n_bytes"), SHARD_BYTES).select(
        "doc_id", "n_bytes", F.col("shard.prefix").alias("shard"),
        F.col("shard.bytes").alias("shard_bytes"), F.col("shard.rows").alias("shard_rows"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand inside a ten-word window of a benchmark item."""
    docs = find_leaks(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                      _table(spark, tables_dir, "benchmark").select("item_id", "text"))
    return docs.select("doc_id", "leaks.n_words", "leaks.n_hit",
                       F.size("leaks.items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
                       (F.col("leaks.n_hit") > 0).alias("contaminated"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every text under a subword lattice model; a fifth of them is held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _is_fold("doc_id", 5, 1)
    return score_texts(docs, ~held_out, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between vectors of cosine 0.9 or more, and the group that each vector belongs to."""
    return similar_vectors(_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each text is toxic, learnt from the labels of three quarters of the ids."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _is_fold("doc_id", 4, 2)
    model = train_toxicity(docs.where(~held_out), _table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share four fifths of their five-word runs: links, class and group of each."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return similar_documents(docs).select(
        F.col("doc").alias("doc_id"), "class_id", "n_links", "group_id", "kept")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL by the rules, or by how its characters run where none fits."""
    pages = judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return pages.select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict",
                        F.col("judged.score").alias("score"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text, learnt from the labels of three quarters of the ids."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _is_fold("doc_id", 4, 2)
    model = train_languages(docs.where(~held_out).select("text", "lang"))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"))


def target_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twentieth of the longer documents, drawn by how much they read like the benchmark texts."""
    return resample(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                    _table(spark, tables_dir, "benchmark").select("text"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each text is of good quality, learnt from the labels of four fifths of the ids."""
    docs = describe_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    held_out = _is_fold("doc_id", 5, 0)
    model = train_quality(docs.where(~held_out), _table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("good").alias("score"),
        (F.col("good") >= GOOD_FROM).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the four leading components of all distinct ones, each of unit variance."""
    return whiten(_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
