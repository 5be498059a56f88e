"""Remove passages that already occur earlier in a corpus, byte for byte.

Every string of ``LENGTH`` bytes keeps its earliest occurrence (smallest document
id, then smallest start); the bytes of all later occurrences go. The search uses a
family of sparse suffix arrays:

* Out of each text, suffixes are sampled by content: of all ``GRAM``-byte strings in
  a window of ``LENGTH`` bytes, the one with the least hash marks the window. Equal
  windows have equal marks, so no match is missed, while only one suffix in about 35
  is kept. An entry stands for the run of windows that share a mark.
* A new batch of documents gets its own array, sorted by what the entries hold, and
  is merged with the arrays of earlier batches in one scan. An entry that equals an
  earlier one is a repeat as a whole; entries that share only their mark are open.
* Arrays of equal size merge into one twice as large, so that after n batches there
  are at most log2(n) + 1 of them.
* Open entries are cut into blocks of windows and then into single windows, which are
  scanned in the same way; this settles where a repeated passage begins and ends.

Scans read sorted rows as a stream and keep one row in memory, however often a passage
repeats. Each task drops its own repeats first, so a passage that stands in a third of
all documents sends one row per task. Equality is judged on hashes: 64 bits of the
content beside 32 or more of the mark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warchest.llm.frames import free_name, short_lived_shuffles
from warchest.llm.rolling import mix, sliding_least, substring_hashes
from warchest.llm.words import text_buffer, tidy
from warchest.session import run_folder

LENGTH = 100
GRAM = 24
BLOCK = 8
#: Bytes of text hashed at a time, so few that their hashes (eight bytes for each) stay in a core's cache.
_PIECE = 1 << 16
_LAST_ID = (1 << 63) - 1

#: core: hash that all windows of the entry share; whole: hash of all its bytes; the entry
#: stands for the windows that start in [start, start + n); pivot: place of the mark.
_ROW = "core long, whole long, doc long, mark long, start int, n int, pivot int, state byte"
_ARROW = pa.schema([("core", pa.int64()), ("whole", pa.int64()), ("doc", pa.int64()),
                    ("mark", pa.int64()), ("start", pa.int32()), ("n", pa.int32()),
                    ("pivot", pa.int32()), ("state", pa.int8())])
#: State of an entry; the fourth bit marks entries of an array that stays as it is.
FIRST, REPEAT, OPEN, STAYS = 0, 1, 2, 4


def _batch(columns: dict[str, np.ndarray], state: np.ndarray) -> pa.RecordBatch:
    values = [columns[f.name] if f.name != "state" else state for f in _ARROW]
    return pa.RecordBatch.from_arrays(
        [pa.array(v.view(np.int64) if v.dtype == np.uint64 else v.astype(f.type.to_pandas_dtype()),
                  type=f.type) for v, f in zip(values, _ARROW)], schema=_ARROW)


def _pieces(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of (row, first byte, last byte + 1) of about ``_PIECE`` bytes.

    A long text is cut into pieces that overlap by one window less a byte, so that
    every window lies in exactly one piece.
    """
    rows, lows, highs, held = [], [], [], 0
    for row, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
        for at in range(int(low), max(int(high) - LENGTH + 1, int(low)), _PIECE):
            end = min(at + _PIECE + LENGTH - 1, int(high))
            rows.append(row)
            lows.append(at)
            highs.append(end)
            held += end - at
            if held >= _PIECE:
                yield np.array(rows), np.array(lows), np.array(highs)
                rows, lows, highs, held = [], [], [], 0
    if rows:
        yield np.array(rows), np.array(lows), np.array(highs)


def _sampled(data: np.ndarray, bounds: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    """Entries of all texts of one buffer; start and pivot count from the text's first byte."""
    for rows, lows, highs in _pieces(bounds):
        sizes = highs - lows
        edges = np.concatenate([[0], np.cumsum(sizes)])
        text = np.concatenate([data[low:high] for low, high in zip(lows, highs)])
        grams, windows = substring_hashes(text, [GRAM, LENGTH])
        if not len(windows):
            continue
        grams = mix(grams)
        pivots = sliding_least(grams, LENGTH - GRAM + 1)
        piece = np.repeat(np.arange(len(rows)), sizes)[: len(pivots)]
        valid = np.arange(len(pivots)) + LENGTH <= edges[1:][piece]
        edge = np.ones(len(pivots) + 1, bool)
        edge[1:-1] = ((pivots[1:] != pivots[:-1]) | (valid[1:] != valid[:-1])
                      | (piece[1:] != piece[:-1]))
        at = np.flatnonzero(edge)
        first, end = at[:-1], at[1:]
        first, end = first[valid[first]], end[valid[first]]
        if not len(first):
            continue
        owner = piece[first]
        shift = lows[owner] - edges[owner] - bounds[rows[owner]]
        yield {
            # the upper half alone keeps rows small; a chance match only opens an entry
            "core": grams[pivots[first]] >> np.uint64(32),
            "whole": _joined(windows, first, end),
            "row": rows[owner], "start": first + shift, "n": end - first,
            "pivot": pivots[first] + shift,
        }


def _joined(windows: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes that the windows starting in [first, end) cover, fewer than LENGTH of them."""
    return mix(windows[first] * np.uint64(0x9E3779B97F4A7C15)
               + mix(windows[end - 1] + (end - first).astype(np.uint64)))


def _own_repeats(entries: list[dict[str, np.ndarray]], docs: np.ndarray, marks: np.ndarray
                 ) -> Iterator[pa.RecordBatch]:
    """Entries of one batch of texts; all but the first of equal ones are repeats already."""
    if not entries:
        return
    columns = {name: np.concatenate([e[name] for e in entries]) for name in entries[0]}
    row = columns.pop("row")
    columns["doc"], columns["mark"] = docs[row], marks[row]
    # most hashes occur once, so only the entries that share theirs are put in order
    order = np.argsort(columns["whole"])
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = columns["whole"][order[1:]] == columns["whole"][order[:-1]]
    order = order[same[1:] | same[:-1]]
    core, whole, doc, start = (columns[name][order] for name in ("core", "whole", "doc", "start"))
    by = np.lexsort((start, doc, whole, core))
    order, core, whole, doc, start = order[by], core[by], whole[by], doc[by], start[by]
    new = np.ones(len(order), bool)
    new[1:] = (core[1:] != core[:-1]) | (whole[1:] != whole[:-1])
    head = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    later = np.zeros(len(row), bool)
    later[order] = (doc != doc[head]) | (start != start[head])
    # the same row twice: both stay first
    yield _batch({k: v[~later] for k, v in columns.items()}, np.zeros((~later).sum(), np.int8))
    yield _merged({k: v[later] for k, v in columns.items()})


def _merged(repeats: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Repeats that a task has settled, adjacent ones as one row, under cores that spread evenly."""
    order = np.lexsort((repeats["start"], repeats["mark"], repeats["doc"]))
    columns = {name: values[order] for name, values in repeats.items()}
    new = np.ones(len(order), bool)
    new[1:] = ((columns["doc"][1:] != columns["doc"][:-1])
               | (columns["mark"][1:] != columns["mark"][:-1])
               | (columns["start"][1:] != columns["start"][:-1] + columns["n"][:-1]))
    at = np.flatnonzero(new)
    merged = {name: values[at] for name, values in columns.items()}
    merged["n"] = np.add.reduceat(columns["n"], at) if len(at) else columns["n"]
    merged["core"] = mix(merged["whole"] + merged["start"].astype(np.uint64)) >> np.uint64(32)
    return _batch(merged, np.full(len(at), REPEAT, np.int8))


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, bounds = text_buffer(batch.column("text"))
    return (data, bounds, batch.column("doc").to_numpy(), batch.column("mark").to_numpy())


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds, doc, mark = _texts(batch)
        yield from _own_repeats(list(_sampled(data, bounds)), doc, mark)


def _cut(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Entries for blocks of ``width`` windows out of each text's open entries."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds, doc, mark = _texts(batch)
            opened = batch.column("opened")
            row = np.repeat(np.arange(batch.num_rows), np.diff(opened.offsets.to_numpy()))
            runs = opened.flatten()
            start, n, pivot = (runs.field(k).to_numpy().astype(np.int64) for k in ("start", "n", "pivot"))
            yield from _own_repeats(list(_blocks(data, bounds, row, start, n, pivot, width)), doc, mark)

    return cut


def _blocks(data: np.ndarray, bounds: np.ndarray, row: np.ndarray, start: np.ndarray, n: np.ndarray,
            pivot: np.ndarray, width: int) -> Iterator[dict[str, np.ndarray]]:
    """Cut the window runs of a buffer's texts at multiples of ``width`` from their marks.

    The runs of many texts are hashed together, and only the bytes that they cover.
    """
    order = np.lexsort((start, row))
    row, n = row[order], n[order]
    start, pivot = start[order] + bounds[row], pivot[order] + bounds[row]
    at = 0
    while at < len(start):
        until = int(np.searchsorted(start, start[at] + _PIECE))
        s, size, p, rows = start[at:until], n[at:until], pivot[at:until], row[at:until]
        reach = np.maximum.accumulate(s + size + LENGTH - 1)
        head = np.flatnonzero(np.concatenate([[True], s[1:] > reach[:-1]]))  # the others overlap or touch
        after = np.append(head[1:], len(s))
        low, high = s[head], reach[after - 1]
        text = np.concatenate([data[first:last] for first, last in zip(low, high)])
        shift = np.repeat(np.cumsum(high - low) - high, after - head)
        cores, windows = substring_hashes(text, [LENGTH - width + 1, LENGTH])
        s, p = s + shift, p + shift
        e = s + size
        first_block, last_block = (s - p) // width, (e - 1 - p) // width
        many = last_block - first_block + 1
        owner = np.repeat(np.arange(len(s)), many)
        block = first_block[owner] + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        begin = np.maximum(s[owner], p[owner] + block * width)
        end = np.minimum(e[owner], p[owner] + (block + 1) * width)
        whole = _joined(windows, begin, end)
        back = (shift + bounds[rows])[owner]
        # a single window is its own core: a few bits of it only deal the rows out
        yield {"core": mix(cores[p[owner] + block * width + width - 1]) if width > 1 else whole & np.uint64(0xFFFF),
               "whole": whole, "row": rows[owner],
               "start": begin - back, "n": end - begin, "pivot": p[owner] - back}
        at = until


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge rows sorted by (core, whole, doc, start); one entry is carried between batches.

    Of equal entries all but the earliest are repeats. The earliest ones of a core that
    has several kinds of entries are open. The last first entry is held back until the
    next row shows whether its core has another kind.
    """
    names = [f.name for f in _ARROW if f.name != "state"]
    held: dict[str, np.ndarray] | None = None
    held_state = np.empty(0, np.int8)
    several = False  # the held entries' core has other kinds before them
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = {name: batch.column(name).to_numpy() for name in names}
        state = batch.column("state").to_numpy()
        if held is not None:
            columns = {name: np.concatenate([held[name], columns[name]]) for name in names}
            state = np.concatenate([held_state, state])
        core, whole = columns["core"], columns["whole"]
        size = len(core)
        new_core = np.ones(size, bool)
        new_core[1:] = core[1:] != core[:-1]
        new = new_core.copy()
        new[1:] |= whole[1:] != whole[:-1]
        head = np.maximum.accumulate(np.where(new, np.arange(size), 0))
        later = (columns["doc"] != columns["doc"][head]) | (columns["start"] != columns["start"][head])
        group = np.cumsum(new_core) - 1
        kinds = np.bincount(group, weights=new)
        kinds[0] += several
        result = np.where(later, REPEAT, np.where(kinds[group] > 1, OPEN, FIRST)).astype(np.int8)
        result = np.where(state & 3 == REPEAT, REPEAT, result) | (state & STAYS)
        last = int(head[-1])
        keep = np.arange(size) < last
        yield _batch({k: v[keep] for k, v in columns.items()}, result[keep])
        tail = np.arange(last, size)
        done = tail[later[tail]]
        if len(done):
            yield _batch({k: v[done] for k, v in columns.items()}, result[done])
        stay = tail[~later[tail]]
        # copies of one row (same document id and start) are held as one
        if len(stay) > 1:
            yield _batch({k: v[stay[1:]] for k, v in columns.items()}, result[stay[1:]])
            stay = stay[:1]
        several = bool(kinds[-1] > 1)
        held = {k: v[stay] for k, v in columns.items()}
        held_state = state[stay]
    if held is not None:
        result = np.where(held_state & 3 == REPEAT, REPEAT, OPEN if several else FIRST)
        yield _batch(held, (result | (held_state & STAYS)).astype(np.int8))


def _scanned(entries: DataFrame) -> DataFrame:
    """Bring entries of one core together, sort them and judge each."""
    return (entries.repartition("core").sortWithinPartitions("core", "whole", "doc", "start")
            .mapInArrow(tidy(_scan), _ROW))


class SuffixArrays:
    """Sorted arrays of sampled suffixes; the n-th holds as many batches as a power of two.

    ``folder`` is a fresh folder that every executor reaches; arrays are Parquet tables in it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.levels: list[tuple[int, str]] = []
        self._written = 0

    def add(self, texts: DataFrame, last: bool = False) -> DataFrame:
        """Scan a batch (doc, mark, text) against all arrays and take it into the family.

        Ids of a batch are to be no less than those of earlier ones. Returns the
        entries found to be repeats or open, of this batch or, if open, of earlier ones.
        With ``last`` the batch is scanned but not kept.
        """
        size, merging = 1, []
        while self.levels and self.levels[-1][0] == size:
            merging.append(self.levels.pop()[1])
            size *= 2
        entries = texts.mapInArrow(tidy(_sample), _ROW)
        for path in merging:
            entries = entries.unionByName(self._level(path))
        for _, path in self.levels:
            entries = entries.unionByName(
                self._level(path).withColumn("state", F.col("state").bitwiseOR(F.lit(STAYS)).cast("byte")))
        path = f"{self.folder}/array-{self._written}"
        self._written += 1
        kind = F.col("state").bitwiseAND(F.lit(3))
        scanned = _scanned(entries)
        kept = kind.isin(REPEAT, OPEN)
        if not last:
            kept = kept | (F.col("state") < STAYS)
            self.levels.append((size, path))
        with short_lived_shuffles(self.spark):
            scanned.where(kept).write.parquet(path)
        return self.spark.read.schema(_ROW).parquet(path).where(kind.isin(REPEAT, OPEN)).select(
            "doc", "mark", "start", "n", "pivot", (kind == OPEN).alias("open"))

    def _level(self, path: str) -> DataFrame:
        rows = self.spark.read.schema(_ROW).parquet(path)
        return rows.where((F.col("state") < STAYS) & (F.col("state") != REPEAT)).withColumn(
            "state", F.lit(FIRST).cast("byte"))


def repeated_bytes(texts: DataFrame, batches: int = 2) -> DataFrame:
    """Per (doc, mark): the runs of windows that have an earlier occurrence.

    ``texts`` has doc (long), mark (long) and text. The documents are taken in
    ``batches`` of ascending ids, about equal in number.
    """
    spark = texts.sparkSession
    arrays = SuffixArrays(spark, run_folder(spark, "suffix-arrays"))
    cuts = [k / batches for k in range(1, batches)]
    bounds = texts.select(F.percentile_approx("doc", cuts)).first()[0] if cuts else []
    bounds = sorted(set(bounds or []))
    found = []
    for low, high in zip([None, *bounds], [*bounds, None]):
        batch = texts
        if low is not None:
            batch = batch.where(F.col("doc") > low)
        if high is not None:
            batch = batch.where(F.col("doc") <= high)
        found.append(arrays.add(batch, last=high is None))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    repeats = rows.where(~F.col("open")).select("doc", "mark", "start", "n")
    for width in (BLOCK, 1):
        opened = rows.where("open").groupBy("doc", "mark").agg(
            F.collect_list(F.struct("start", "n", "pivot")).alias("opened"))
        entries = texts.join(opened.hint("shuffle_hash"), ["doc", "mark"]).select(
            "doc", "mark", "text", "opened").mapInArrow(tidy(_cut(width)), _ROW)
        kind = F.col("state").bitwiseAND(F.lit(3))
        path = f"{arrays.folder}/blocks-of-{width}"
        with short_lived_shuffles(spark):
            _scanned(entries).where(kind != FIRST if width > 1 else kind == REPEAT).select(
                "doc", "mark", "start", "n", "pivot", (kind == OPEN).alias("open")).write.parquet(path)
        rows = spark.read.parquet(path)
        repeats = repeats.unionByName(rows.where(~F.col("open")).select("doc", "mark", "start", "n"))
    return repeats.groupBy("doc", "mark").agg(
        F.collect_list(F.struct("start", "n")).alias("repeats"))


_CUT = "struct<kept: binary, removed: array<struct<start: int, stop: int>>>"


def _without(text: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    kept, removed = [], []
    for value, runs in zip(text, repeats):
        data = (value or "").encode()
        if runs is None or not len(runs):
            kept.append(data)
            removed.append([])
            continue
        runs = sorted((run["start"], run["start"] + run["n"] + LENGTH - 1) for run in runs)
        parts, spans, at = [], [], 0
        for start, stop in runs:
            if spans and start <= spans[-1]["stop"]:
                spans[-1]["stop"] = max(spans[-1]["stop"], stop)
            else:
                spans.append({"start": start, "stop": stop})
        for span in spans:
            parts.append(data[at : span["start"]])
            at = span["stop"]
        parts.append(data[at:])
        kept.append(b"".join(parts))
        removed.append(spans)
    return pd.DataFrame({"kept": kept, "removed": removed})


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   output: str = "dedup", batches: int = 2) -> DataFrame:
    """``docs`` with a struct column ``output``: the bytes kept and the spans removed.

    ``kept`` (binary) is the text without every byte that lies in a string of 100 bytes
    which starts earlier, in a document of smaller id or before in the same one;
    ``removed`` lists the maximal removed runs as byte offsets of the input.

    A null text is empty. Texts under 100 bytes stay whole. A row that occurs twice (same
    id and text) is one document and loses nothing to its copy; rows that share an id but
    not the text are ordered by where a string starts. A null id counts as the largest.
    An existing column named ``output`` is replaced; all others are returned as they are.
    """
    doc, mark, runs = (free_name(docs, name) for name in ("doc", "mark", "repeats"))
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    keyed = docs.withColumns({
        doc: F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(_LAST_ID)),
        mark: F.crc32(text.cast("binary"))})
    texts = keyed.select(F.col(doc).alias("doc"), F.col(mark).alias("mark"), text.alias("text"))
    found = repeated_bytes(texts, batches).withColumnsRenamed(
        {"doc": doc, "mark": mark, "repeats": runs})
    return (keyed.join(found.hint("shuffle_hash"), [doc, mark], "left")
            .withColumn(output, F.pandas_udf(_without, _CUT)(
                F.col(f"`{text_column}`"), F.col(runs)))
            .drop(doc, mark, runs))
