"""Link vectors of high cosine similarity with an inverted index of product-quantised codes.

Every vector lies in the coarse list of its nearest centroid as a short code: what the
centroid leaves over is cut into parts, each replaced by the nearest entry of a small codebook.
A vector searches every list that can hold one within the threshold, by the triangle inequality:
the border between the list's centroid and its own, and the list's farthest member, must be near enough.
There the distance of its exact self to the codes comes from one table look-up per part, and pairs that
can reach the threshold are compared exactly. Since the error of each code is stored with it, no pair is missed.

Centroids and codebooks are fitted on a bounded sample, but every vector is indexed and searches.
Equal vectors are one class from the start. Lists are packed into shelves of bounded size. A vector is sent
to each shelf with a list that it must search, and one task compares the members of a shelf with the
vectors of some other shelves, so that a dense region is shared among many tasks. A task yields a count and
one group link per vector, never its pairs. Where lists cannot be told apart by the threshold, the
comparisons grow with the square of the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warchest.llm.components import connected_components
from warchest.llm.frames import short_lived_shuffles, stored
from warchest.session import checkpoint_root, run_folder

PARTS = 8
CODES = 64
LIST_SIZE = 1000
MOST_LISTS = 4096
BLOCK = 2048
QUERIES = 512
SHELF_BYTES = 32 << 20
#: A small table is cut into about so many shelves, so that several tasks share it.
LEAST_SHELVES = 16
#: The vectors of so many shelves are compared with one shelf by one task.
GROUP = 16
MOST_TASKS = 100_000
_LINKS = "a long, n long, b long"


def _centroids(x: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Centres of ``count`` groups of the rows of ``x`` by k-means."""
    centres = x[rng.choice(len(x), min(count, len(x)), replace=False)].copy()
    for _ in range(rounds):
        nearest = (x @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        groups, at = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(x[order], at, axis=0)
        centres[groups] = sums / np.diff(np.r_[at, len(x)])[:, None]
    return centres


@dataclass
class Quantiser:
    """Coarse centroids and, for each part of what they leave over, a codebook."""

    centres: np.ndarray
    books: list[np.ndarray]
    cuts: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, lists: int) -> Quantiser:
        rng = np.random.default_rng(5)
        centres = _centroids(x, lists, rng)
        rest = x - centres[(x @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)]
        cuts = np.linspace(0, x.shape[1], min(PARTS, x.shape[1]) + 1).astype(int)
        books = [_centroids(rest[:, a:b], CODES, rng) for a, b in zip(cuts[:-1], cuts[1:])]
        return Quantiser(centres, books, cuts)

    def list_of(self, x: np.ndarray) -> np.ndarray:
        """The list nearest to each row."""
        half = (self.centres**2).sum(axis=1) / 2
        return np.concatenate([(x[at : at + QUERIES] @ self.centres.T - half).argmax(axis=1)
                               for at in range(0, len(x), QUERIES)])

    def open_lists(self, lists: np.ndarray, reach: np.ndarray, threshold: float, x: np.ndarray,
                   own: np.ndarray) -> np.ndarray:
        """Whether each of ``lists`` (column) can hold a vector within the threshold of each row of ``x``.

        ``own`` is the list of each row, ``reach`` the distance of each list's farthest member from its centre.
        """
        centres, mine = self.centres[lists], self.centres[own]
        square, own_square = (centres**2).sum(axis=1), (mine**2).sum(axis=1)
        near = x @ centres.T - square / 2
        behind = ((x * mine).sum(axis=1) - own_square / 2)[:, None] - near
        between = np.sqrt(np.maximum(own_square[:, None] + square - 2 * mine @ centres.T, 0))
        away = np.sqrt(np.maximum(1 - 2 * near, 0))
        apart = _apart(threshold)
        return (behind <= apart * between + 1e-6) & (away <= reach + apart + 1e-6)

    def encode(self, x: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the rows of list ``own``, and the vectors that the codes stand for."""
        rest = x - self.centres[own]
        codes = np.empty((len(x), len(self.books)), np.uint8)
        stands = np.repeat(self.centres[own][None], len(x), axis=0)
        for k, book in enumerate(self.books):
            part = slice(self.cuts[k], self.cuts[k + 1])
            codes[:, k] = (rest[:, part] @ book.T - (book**2).sum(axis=1) / 2).argmax(axis=1)
            stands[:, part] += book[codes[:, k]]
        return codes, stands

    def looked_up(self, queries: np.ndarray, codes: np.ndarray, own: int) -> np.ndarray:
        """Product of what each code stands for with each query, from one table per part."""
        total = np.repeat((queries @ self.centres[own]).astype(np.float32)[None], len(codes), axis=0)
        for k, book in enumerate(self.books):
            table = book @ queries[:, self.cuts[k] : self.cuts[k + 1]].T
            total += table.astype(np.float32)[codes[:, k]]
        return total


def _units(column: pa.Array) -> np.ndarray:
    size = len(column[0]) if len(column) else 0
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class Shelf:
    """Members of some lists with their codes, sorted by list."""

    quantiser: Quantiser
    threshold: float
    ids: np.ndarray
    copies: np.ndarray
    x: np.ndarray
    codes: np.ndarray
    slack: np.ndarray
    lists: np.ndarray
    bounds: np.ndarray
    reach: np.ndarray

    @staticmethod
    def fill(rows: pa.Table, quantiser: Quantiser, threshold: float) -> Shelf:
        rows = rows.sort_by("list")
        x = _matrix(rows["unit"])
        lists, at = np.unique(rows["list"].to_numpy(), return_index=True)
        bounds = np.r_[at, len(x)]
        codes, slack, reach = [], [], []
        for own, low, high in zip(lists, bounds[:-1], bounds[1:]):
            part = x[low:high]
            code, stands = quantiser.encode(part, own)
            # a pair at the threshold differs by at most `apart`, so its product can exceed the looked-up
            # one only by what the code lost of the vector itself and by `apart` times the code's error
            error = part - stands
            codes.append(code)
            slack.append((error * part).sum(axis=1) + _apart(threshold) * np.linalg.norm(error, axis=1) + 1e-5)
            reach.append(np.linalg.norm(part - quantiser.centres[own], axis=1).max())
        return Shelf(quantiser, threshold, rows["id"].to_numpy(), rows["copies"].to_numpy(), x,
                     np.concatenate(codes), np.concatenate(slack), lists, bounds, np.array(reach))

    def partners(self, x: np.ndarray, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs (row of ``x``, member) of at least the threshold's cosine, in bounded parts."""
        for at in range(0, len(x), QUERIES):
            allowed = self.quantiser.open_lists(self.lists, self.reach, self.threshold, x[at : at + QUERIES],
                                                own[at : at + QUERIES])
            for k in np.flatnonzero(allowed.any(axis=0)):
                asks = at + np.flatnonzero(allowed[:, k])
                for low in range(self.bounds[k], self.bounds[k + 1], BLOCK):
                    part = slice(low, min(low + BLOCK, self.bounds[k + 1]))
                    q, h = self._compare(x[asks], part, self.lists[k])
                    if len(q):
                        yield asks[q], low + h

    def _compare(self, x: np.ndarray, part: slice, own: int) -> tuple[np.ndarray, np.ndarray]:
        members = self.x[part]
        close = self.quantiser.looked_up(x, self.codes[part], own) >= (
            self.threshold - self.slack[part]).astype(np.float32)[:, None]
        h, q = np.nonzero(close)
        if len(h) > close.size >> 7:
            product = (members @ x.T)[h, q]
            # summed in one order for both directions of a pair, so that they agree at the threshold
            edge = np.flatnonzero(np.abs(product - self.threshold) < 1e-12)
            product[edge] = (members[h[edge]] * x[q[edge]]).sum(axis=1)
        else:
            product = (members[h] * x[q]).sum(axis=1)
        good = product >= self.threshold
        return q[good], h[good]


def _apart(threshold: float) -> float:
    """The largest distance of two unit vectors of at least this cosine."""
    return float(np.sqrt(2 - 2 * threshold))


def _matrix(units: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist()), np.float64).reshape(len(units), -1)


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the least node of each node's group, after the nodes ``a`` are linked to ``b``."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


class _Search:
    """The links of one shelf with the vectors that are sent past it."""

    def __init__(self, shelf: Shelf) -> None:
        self.shelf = shelf
        self.root, self.links = np.arange(len(shelf.ids)), np.zeros(len(shelf.ids), np.int64)

    def compare(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Vectors of the batch that have links: vector, links, one of its group."""
        shelf, size = self.shelf, len(self.shelf.ids)
        x, ids = _matrix(batch.column("unit")), batch.column("id").to_numpy()
        copies = batch.column("copies").to_numpy()
        # the shelf's own vectors come past it too and count their own side of a link
        guest = batch.column("guest").to_numpy(zero_copy_only=False)
        found = np.zeros(len(x), np.int64)
        # members come first, so that the least node of a group is always one of them
        root = np.r_[self.root, size + np.arange(len(x))]
        for q, h in shelf.partners(x, batch.column("list").to_numpy()):
            other = ids[q] != shelf.ids[h]
            q, h = q[other], h[other]
            np.add.at(found, q, shelf.copies[h])
            np.add.at(self.links, h[guest[q]], copies[q[guest[q]]])
            root = _join(root, size + q, h)
        linked = np.flatnonzero(found)
        self.root = root[:size]
        return _links(ids[linked], found[linked], shelf.ids[root[size + linked]])

    def members(self) -> pa.RecordBatch:
        linked = np.flatnonzero((self.links > 0) | (self.root != np.arange(len(self.root))))
        return _links(self.shelf.ids[linked], self.links[linked], self.shelf.ids[self.root[linked]])


def _links(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "n", "b"])


def _searcher(shared, threshold: float):
    """Compare each shelf's members, which come first, with the vectors that follow them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, members, at_work = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column(name).to_numpy(zero_copy_only=False) for name in
                                    ("shelf", "party", "visits")]).astype(np.int64)
            cuts = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if low == high:
                    continue
                part, key = batch.slice(low, high - low), tuple(keys[low, :2])
                if key != unit:
                    if at_work:
                        yield at_work.members()
                    unit, members, at_work = key, [], None
                if not keys[low, 2]:
                    members.append(part)
                    continue
                if at_work is None and not members:
                    continue  # a shelf that no vector has fallen into
                if at_work is None:
                    at_work = _Search(Shelf.fill(pa.Table.from_batches(members), shared.value, threshold))
                    members = []
                for start in range(0, part.num_rows, BLOCK):
                    yield at_work.compare(part.slice(start, BLOCK))
        if at_work:
            yield at_work.members()

    return search


def _visits(shared, lists: np.ndarray, reach: np.ndarray, first: np.ndarray, last: np.ndarray, threshold: float):
    """Each vector once per shelf that it visits. Two shelves meet at one of them, so that each hosts half of the others."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.zeros((len(lists), last.max() + 2), np.int32)  # list by shelf: where the list lies
        edges[np.arange(len(lists)), first] += 1
        edges[np.arange(len(lists)), last + 1] -= 1
        lies = np.cumsum(edges, axis=1)[:, :-1].astype(np.float32)
        for batch in batches:
            for at in range(0, batch.num_rows, QUERIES):
                part = batch.slice(at, QUERIES)
                own = part.column("shelf").to_numpy()
                allowed = shared.value.open_lists(lists, reach, threshold, _matrix(part.column("unit")),
                                                  part.column("list").to_numpy())
                row, shelf = np.nonzero(allowed.astype(np.float32) @ lies > 0)
                mine = own[row]
                host = np.where((mine + shelf) % 2 == 0, np.minimum(mine, shelf), np.maximum(mine, shelf)) == shelf
                row, shelf, mine = row[host], shelf[host], mine[host]
                visitors = part.select(["list", "id", "copies", "unit"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*visitors.columns, pa.array(shelf, pa.int32()), pa.array(mine // GROUP, pa.int32()),
                     pa.array(mine != shelf)], ["list", "id", "copies", "unit", "shelf", "party", "guest"])

    return route


def _write_links(classes: DataFrame, size: int, threshold: float, sample: int, folder: str) -> None:
    """Append the links between ``classes`` (class, copies, x), vectors of ``size`` numbers, to ``folder``."""
    spark = classes.sparkSession
    total = classes.count()
    drawn = classes.where(F.rand(9) < sample / total).select("x").limit(2 * sample).toArrow()
    if not drawn.num_rows:
        drawn = classes.select("x").limit(sample).toArrow()
    count = min(MOST_LISTS, max(1, total // LIST_SIZE))
    quantiser = Quantiser.fit(_units(drawn["x"].combine_chunks()), count)
    shared = spark.sparkContext.broadcast(quantiser)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _units(batch.column("x"))
                own = shared.value.list_of(x)
                away = np.linalg.norm(x - shared.value.centres[own], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, pa.int32()), pa.array(away), batch.column("class"), batch.column("copies"),
                     pa.array([row.tobytes() for row in x], pa.binary())], ["list", "away", "id", "copies", "unit"])

    placed = stored(classes.select("class", "copies", "x").mapInArrow(
        place, "list int, away double, id long, copies long, unit binary"))
    room = max(1, min(SHELF_BYTES // (8 * size), max(LIST_SIZE, total // LEAST_SHELVES)))
    found = placed.groupBy("list").agg(F.count("*").alias("members"), F.max("away").alias("reach")).orderBy("list")
    lists, members, reach = (np.array(column) for column in zip(*found.collect()))  # at most MOST_LISTS rows
    start = np.cumsum(members) - members
    starts = spark.createDataFrame(list(zip(lists.tolist(), start.tolist(), members.tolist())),
                                   "list int, start long, members long")
    shelved = placed.join(F.broadcast(starts), "list").select(
        "list", "id", "copies", "unit",
        F.floor((F.col("start") + F.pmod("id", "members")) / room).cast("int").alias("shelf"))
    visits = shelved.mapInArrow(
        _visits(shared, lists, reach, start // room, (start + members - 1) // room, threshold),
        "list int, id long, copies long, unit binary, shelf int, party int, guest boolean")
    # which parties visit which shelf: each of them meets the members of that shelf
    parties = stored(visits.select("shelf", "party").distinct())
    hosts = shelved.join(parties, "shelf").select(*shelved.columns, "party", F.lit(False).alias("guest"),
                                                  F.lit(False).alias("visits"))
    meetings = hosts.unionByName(visits.withColumn("visits", F.lit(True))).repartition(
        min(parties.count(), MOST_TASKS), "shelf", "party").sortWithinPartitions("shelf", "party", "visits")
    with short_lived_shuffles(spark):
        meetings.mapInArrow(_searcher(shared, threshold), _LINKS).write.mode("append").parquet(folder)


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    threshold: float = 0.9, sample: int = 20_000) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    that can be reached over links. Null, empty or zero vectors, and those with null or
    non-finite components, link with nothing. Only vectors of equal length are compared, with one index per
    length. Rows that share an id are vectors of their own. Null ids stay null and are never a component's smallest.
    ``sample`` bounds the vectors that centroids and codebooks are fitted on.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    value = F.col(f"`{vector_column}`").cast("array<double>")
    finite = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists(value, lambda v: v != 0), F.lit(False))
    rows = vectors.select(F.col(f"`{id_column}`").cast("long").alias("vec_id"),
                          F.when(usable, value).alias("x")).withColumn("length", F.size("x"))
    rows = rows.withColumn("class", F.when(F.col("x").isNotNull(), F.xxhash64("x")))
    classes = rows.where("class is not null").groupBy("length", "class").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first"), F.first("x").alias("x")).transform(stored)

    folder = run_folder(spark, "vector-links")
    spark.createDataFrame([], _LINKS).write.parquet(folder)
    for found in classes.groupBy("length").count().where("count > 1").orderBy("length").collect():
        _write_links(classes.where(F.col("length") == found["length"]), found["length"], threshold, sample, folder)
    links = spark.read.schema(_LINKS).parquet(folder)

    counts = links.groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("others"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "class")
    judged = classes.select("class", "copies", "first").join(counts, "class", "left").join(
        groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = judged.groupBy("component").agg(F.min("first").alias("component_id"))
    judged = judged.join(least, "component").select(
        "class", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "class").join(judged, "class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
