"""Join documents whose word n-grams overlap, found by the prefixes of their MinHash signatures.

Documents are sets of ``SHINGLE`` consecutive words. Each of ``TREES`` trees files a set
under a sequence of least hashes; two sets share the first d of them with probability J**d
for a Jaccard similarity J. The prefix is as long as it may be for a pair at the threshold to
meet in at least one tree with the wanted recall; this depends on the threshold alone, so it is
one length for all sets. Sets under one prefix are then compared exactly.

Nothing here grows with the square of a group's copies: equal sets are one class from the
start. A prefix that many classes share is compared in blocks, block against block, and
yields per class a count of links and one link to the block's group. A pair that meets in
several trees is compared in the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warchest.llm.components import connected_components
from warchest.llm.frames import free_name, stored
from warchest.llm.rolling import mix
from warchest.llm.words import LOWER, TEXT_WORD, slices, text_buffer, tidy, words_of
from warchest.session import checkpoint_root

SHINGLE = 5
TREES = 16
LONGEST = 8
RECALL = 0.998
#: Classes, and shingles of them together, that are compared at once.
BLOCK = 512
BLOCK_SHINGLES = 4 << 20
_FACTORS = np.random.default_rng(77).integers(1, 1 << 63, (TREES, LONGEST), dtype=np.uint64) | np.uint64(1)

#: Weight of the k-th word of a shingle.
_ORDER = np.array([pow(0x9FB21C651E98DF25, k, 1 << 64) for k in range(SHINGLE)], np.uint64)
_LAST_ID = (1 << 63) - 1


def prefix_length(threshold: float, trees: int = TREES, longest: int = LONGEST,
                  recall: float = RECALL) -> int:
    """The longest prefix by which a pair at the threshold meets in some tree often enough."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all rows, sorted within each, and the rows' bounds.

    A text of fewer words than a shingle has one shingle of all its words, or none without words.
    """
    words = words_of(LOWER[data], bounds, TEXT_WORD)
    edges = np.searchsorted(words.row, np.arange(len(bounds)))
    rolled = words.key.copy()
    for k in range(1, SHINGLE):
        rolled[:-k] += words.key[k:] * _ORDER[k]
    rolled = mix(rolled)
    sets = []
    for low, high in zip(edges[:-1], edges[1:]):
        if high - low >= SHINGLE:
            sets.append(np.unique(rolled[low : high - SHINGLE + 1]))
        elif high > low:
            sets.append(mix((words.key[low:high] * _ORDER[: high - low]).sum(keepdims=True)))
        else:
            sets.append(np.empty(0, np.uint64))
    limits = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate(sets or [np.empty(0, np.uint64)]), limits


def _signer(depth: int):
    schema = pa.schema([("doc", pa.int64()), ("mark", pa.int64()), ("set_id", pa.int64()),
                        ("size", pa.int32()), ("trees", pa.list_(pa.int32()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, limits = shingle_sets(*text_buffer(part.column("text")))
                size = np.diff(limits)
                full = np.flatnonzero(size)
                at = limits[:-1][full]
                set_id = np.zeros(len(size), np.uint64)
                trees = np.zeros((len(size), TREES), np.uint32)
                if len(full):
                    set_id[full] = mix(np.add.reduceat(mix(shingles), at) + size[full].astype(np.uint64))
                    for tree in range(TREES):
                        path = np.zeros(len(full), np.uint64)
                        for factor in _FACTORS[tree, :depth]:
                            hashes = shingles * factor
                            hashes ^= hashes >> np.uint64(29)
                            path = mix(path + np.minimum.reduceat(hashes, at))
                        trees[full, tree] = path >> np.uint64(32)
                flat = pa.array(trees.view(np.int32).ravel())
                offsets = pa.array(np.arange(len(size) + 1, dtype=np.int32) * TREES)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), part.column("mark"), pa.array(set_id.view(np.int64)),
                     pa.array(size.astype(np.int32)), pa.ListArray.from_arrays(offsets, flat)],
                    schema=schema)

    return sign


_MEMBER = pa.schema([("tree", pa.int32()), ("prefix", pa.int32()), ("low", pa.int32()),
                     ("high", pa.int32()), ("set_id", pa.int64()), ("copies", pa.int64()),
                     ("block", pa.int32()), ("trees", pa.list_(pa.int32())),
                     ("shingles", pa.binary())])


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A class's shingles for every pair of blocks that it takes part in."""
    for batch in batches:
        for part in slices(batch, "text"):
            shingles, limits = shingle_sets(*text_buffer(part.column("text")))
            rows = []
            for k, row in enumerate(part.select(["set_id", "copies", "trees", "met"]).to_pylist()):
                own = shingles[limits[k] : limits[k + 1]].tobytes()
                for met in row["met"]:
                    blocks = max(-(-met["members"] // BLOCK), -(-met["shingles"] // BLOCK_SHINGLES))
                    block = row["set_id"] % blocks
                    for other in range(blocks):
                        rows.append({**row, "tree": met["tree"], "prefix": met["prefix"],
                                     "low": min(block, other), "high": max(block, other),
                                     "block": block, "shingles": own})
                        if len(rows) >= 2000:
                            yield pa.RecordBatch.from_pylist(rows, schema=_MEMBER)
                            rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_MEMBER)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets, as products of slabs of a 0/1 matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        slab = np.zeros((len(sets), 4096), np.float32)
        slab[owner[a:b], column[a:b] - low] = 1
        common += slab @ slab.T
    return common


def _compare(group: dict, threshold: float) -> list[tuple[int, int, int]]:
    """(class, documents linked to it, least class of its local group) for one pair of blocks."""
    _, first = np.unique(np.array(group["set_id"]), return_index=True)
    ids, copies, block = (np.array(group[name])[first] for name in ("set_id", "copies", "block"))
    sets = [np.frombuffer(group["shingles"][k], np.uint64) for k in first]
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    common = _overlaps(sets)
    linked = common / (sizes[:, None] + sizes[None, :] - common) >= threshold
    if group["low"][0] != group["high"][0]:
        linked &= block[:, None] != block[None, :]
    np.fill_diagonal(linked, False)
    trees = np.array([group["trees"][k] for k in first])
    for tree in range(group["tree"][0]):  # counted there
        linked &= trees[:, tree, None] != trees[None, :, tree]
    least = np.arange(len(ids))
    while True:
        lower = np.minimum(least, np.where(linked, least[None, :], len(ids)).min(axis=1))
        if (lower == least).all():
            break
        least = lower
    links = linked @ copies
    return [(int(ids[k]), int(links[k]), int(ids[least[k]])) for k in np.flatnonzero(linked.any(axis=1))]


def _comparer(threshold: float):
    key_names = ("tree", "prefix", "low", "high")
    names = [f.name for f in _MEMBER]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, {name: [] for name in names}
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(name).to_numpy() for name in key_names])
            edges = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True])
            found = []
            for low, high in zip(edges[:-1], edges[1:]):
                now = tuple(keys[:, low])
                if now != key:
                    found += _compare(group, threshold) if key else []
                    key, group = now, {name: [] for name in names}
                part = batch.slice(low, high - low)
                for name in names:
                    group[name] += part.column(name).to_pylist()
            yield _links(found)
        if key:
            yield _links(_compare(group, threshold))

    return compare


def _links(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "n", "b"])


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      threshold: float = 0.8) -> DataFrame:
    """One row per document: doc, mark, class_id, n_links, group_id, kept.

    ``class_id`` is the smallest id among documents of the same shingles, ``n_links`` the
    number of other documents of at least the threshold's similarity, ``group_id`` the
    smallest id that can be reached over links, and ``kept`` marks the documents of that id.
    ``doc`` is the id as a long (a null one is the largest long) and ``mark`` a hash of the text.
    Texts without words are like no other. A row that occurs twice counts as two documents.
    """
    checkpoint_root(docs.sparkSession)
    doc, mark = free_name(docs, "doc"), free_name(docs, "mark")
    texts = _keyed(docs, id_column, text_column, doc, mark).select(
        F.col(doc).alias("doc"), F.col(mark).alias("mark"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    signed = texts.mapInArrow(
        tidy(_signer(prefix_length(threshold))),
        "doc long, mark long, set_id long, size int, trees array<int>").transform(stored)
    classes = signed.where("size > 0").groupBy("set_id").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "mark")).alias("first"),
        F.first("trees").alias("trees"), F.first("size").alias("size")).transform(stored)

    filed = classes.select("set_id", "size", "trees", F.posexplode("trees").alias("tree", "prefix"))
    tree_keys = [F.col("trees")[k] for k in range(TREES)]
    spread = F.array(*[F.min(key) != F.max(key) for key in tree_keys])
    # a prefix whose classes all meet in an earlier tree has nothing left to compare
    shared = (filed.groupBy("tree", "prefix").agg(F.count("*").alias("members"), F.sum("size").alias("shingles"),
                                                 spread.alias("spread"))
              .where("members > 1 and forall(slice(spread, 1, tree), apart -> apart)"))
    met = filed.join(shared, ["tree", "prefix"]).groupBy("set_id").agg(
        F.collect_list(F.struct("tree", "prefix", "members", "shingles")).alias("met"))
    open_classes = classes.join(met, "set_id").select(
        F.col("first.doc").alias("doc"), F.col("first.mark").alias("mark"),
        "set_id", "copies", "trees", "met")
    cell = ["tree", "prefix", "low", "high"]
    members = texts.join(open_classes.hint("shuffle_hash"), ["doc", "mark"]).mapInArrow(
        tidy(_deal), "tree int, prefix int, low int, high int, set_id long, copies long, block int, "
               "trees array<int>, shingles binary")
    links = (members.repartition(*cell).sortWithinPartitions(*cell)
             .mapInArrow(tidy(_comparer(threshold)), "a long, n long, b long").transform(stored))

    counts = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("n").alias("others"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "set_id")
    judged = (classes.join(counts, "set_id", "left").join(groups, "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    least = judged.groupBy("component").agg(F.min("first.doc").alias("group_id"))
    judged = judged.join(least, "component").select(
        "set_id", F.col("first.doc").alias("class_id"), "group_id",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    worded = F.when(F.col("size") > 0, F.col("set_id"))
    return signed.withColumn("set_id", worded).join(judged, "set_id", "left").select(
        "doc", "mark", F.coalesce("class_id", "doc").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("group_id", "doc").alias("group_id"),
        (F.coalesce("group_id", "doc") == F.col("doc")).alias("kept"))


def _keyed(docs: DataFrame, id_column: str, text_column: str, doc: str, mark: str) -> DataFrame:
    return docs.select(
        "*", F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(_LAST_ID)).alias(doc),
        F.xxhash64(F.col(f"`{text_column}`")).alias(mark))


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       threshold: float = 0.8) -> DataFrame:
    """The documents of ``docs`` without near duplicates: of each group the one of smallest id.

    Rows that share id and text are one document; of rows that share only the id, each
    that belongs to a group's smallest id stays. All columns are returned as they are.
    """
    doc, mark = free_name(docs, "doc"), free_name(docs, "mark")
    kept = similar_documents(docs, id_column, text_column, threshold).where("kept").select(
        F.col("doc").alias(doc), F.col("mark").alias(mark)).distinct()
    return (_keyed(docs, id_column, text_column, doc, mark)
            .join(kept.hint("shuffle_hash"), [doc, mark], "left_semi")
            .dropDuplicates([doc, mark]).drop(doc, mark))
