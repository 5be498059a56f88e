"""Find benchmark passages in documents with a prefix-filtered join.

Words are runs of letters, digits and non-ASCII characters, A-Z folded. A benchmark item is
a set of windows of ``width`` consecutive words (one window if the item is shorter), and a
document holds an item's window if its words occur there in the same order. A window can
only occur where its rarest word does, so

1. the windows' words are counted over all documents,
2. each window gets its rarest word, with that word's place in it, as the token to join on,
3. documents keep only the places from which a window with such a word could start, within
   the bounds of the text,
4. the words at those places are compared with the windows themselves.

Built from DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warchest.llm.frames import MOST_SENT, free_name, join_table, stored
from warchest.session import checkpoint_root

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text in order; null has none."""
    folded = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(folded, _NOT_WORD), "")


def _windows(benchmark: DataFrame, item_column: str, text_column: str, width: int) -> DataFrame:
    """The windows of each item: ``key`` is a window's words joined by spaces."""
    words = benchmark.select(
        F.coalesce(F.col(f"`{item_column}`").cast("string"), F.lit("")).alias("item"),
        words_of(F.col(f"`{text_column}`")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    return words.withColumn("start", F.explode(starts)).select(
        "item", F.array_join(F.slice("words", F.col("start") + 1, width), " ").alias("key")).distinct()


def _tokens(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """The words to join on: the rarest one of each window.

    ``shapes`` lists where in a window the word stands and how long the window is.
    """
    places = windows.select("key").distinct().select(
        "key", F.posexplode(F.split("key", " ")).alias("at", "word"))
    vocabulary = places.select("word").distinct().transform(stored)
    spoken = texts.select(F.explode(words_of(F.col("text"))).alias("word"))
    if vocabulary.limit(MOST_SENT + 1).count() <= MOST_SENT:
        spoken = spoken.join(F.broadcast(vocabulary), "word")
    # words are counted before they meet a larger vocabulary, so that a frequent one is not moved
    counts = spoken.groupBy("word").agg(F.count("*").alias("n"))
    ranked = places.join(counts, "word", "left").groupBy("key").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "at")).alias("rarest"),
        F.count("*").cast("int").alias("size"))
    return ranked.where("rarest.n > 0").groupBy(F.col("rarest.word").alias("word")).agg(
        F.collect_set(F.struct(F.col("rarest.at").alias("at"), "size")).alias("shapes"))


def _passages(words: DataFrame, tokens: DataFrame) -> DataFrame:
    """The places where a window could start (``start``, ``size``), with the words there as ``key``.

    Where the tokens are sent to every task, a passage is cut out of its text on the spot and no
    text is moved. Otherwise each word is shuffled alone, and the texts once afterwards.
    """
    sent = tokens.limit(MOST_SENT + 1).count() <= MOST_SENT
    text = ["doc", "mark", "words"] if sent else ["doc", "mark"]
    spoken = words.select(*text, F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    starts = (spoken.join(F.broadcast(tokens) if sent else tokens, "word")
              .select(*text, "n", "at", F.explode("shapes").alias("shape"))
              .select(*text, "n", (F.col("at") - F.col("shape.at")).alias("start"),
                      F.col("shape.size").alias("size"))
              .where((F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.col("n"))))
    if not sent:
        places = starts.groupBy("doc", "mark").agg(F.collect_set(F.struct("start", "size")).alias("places"))
        starts = words.join(places, ["doc", "mark"]).select("doc", "mark", "words", F.inline("places"))
    key = F.array_join(F.slice("words", F.col("start") + 1, F.col("size")), " ")
    return starts.select("doc", "mark", "start", "size", key.alias("key"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
               text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text", width: int = 10, output: str = "leaks") -> DataFrame:
    """``docs`` with a struct ``output``: n_words, n_hit (words inside windows) and items found.

    A null or wordless text has no words and no hits; a null or wordless item has no
    window. Item ids are compared as strings; repeated ones count once and a null one as ''.
    A document that occurs twice is judged twice alike. An existing column named ``output``
    is replaced; all others are returned as they are.
    """
    checkpoint_root(docs.sparkSession)
    doc, mark, size, hits, items = (free_name(docs, name) for name in ("doc", "mark", "size", "hits", "items"))
    text = F.col(f"`{text_column}`")
    keyed = docs.withColumns({
        doc: F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit("")), mark: F.xxhash64(text)})
    texts = keyed.select(F.col(doc).alias("doc"), F.col(mark).alias("mark"), text.alias("text"))

    windows = _windows(benchmark, item_column, item_text_column, width).transform(stored)
    tokens = _tokens(texts, windows).transform(stored)

    words = texts.select("doc", "mark", words_of(F.col("text")).alias("words"))
    found = join_table(_passages(words, tokens), windows.select("key"), "key", "left_semi").distinct().transform(stored)

    # words covered by overlapping windows count once: add what reaches past the ones before
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("stop"))))
    reach = F.aggregate(
        spans, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["stop"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), span["stop"] - F.greatest(done["end"], span["start"])))
            .alias("n")),
        lambda done: done["n"])
    hit = found.groupBy("doc", "mark").agg(reach.alias(hits))
    leaked = (found.select("doc", "mark", "key").distinct().join(windows, "key")
              .groupBy("doc", "mark").agg(F.sort_array(F.collect_set("item")).alias(items)))
    leaks = hit.join(leaked, ["doc", "mark"]).withColumnsRenamed({"doc": doc, "mark": mark})
    # words are counted before the join, so that texts the caller has no use for are not moved
    return (keyed.withColumn(size, F.size(words_of(text)).cast("long")).join(leaks, [doc, mark], "left")
            .withColumn(output, F.struct(
                F.col(size).alias("n_words"),
                F.coalesce(hits, F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce(items, F.array().cast("array<string>")).alias("items")))
            .drop(doc, mark, size, hits, items))
