"""Byte-pair encoding and decoding of text columns with an existing tokenizer file.

Reads the JSON of a byte-level BPE tokenizer (vocabulary, merges, added tokens, word-end
suffix, split pattern) and gives the ids that the file's own library gives. The words
of a batch are merged together: all symbols of all distinct words lie in one flat array,
each round finds the rank of every adjacent pair by binary search over the sorted pair
keys, and merges in each word the pair of lowest rank.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warchest.llm.frames import free_name
from warchest.llm.words import slices, tidy

_PARTS = {"ids": T.ArrayType(T.IntegerType()), "decoded": T.StringType(), "n_tokens": T.LongType(),
          "ids_sha256": T.StringType(), "decoded_sha256": T.StringType()}
_SPACES = r"[\t-\r \x85\xa0  -     　]"
_NO_RANK = np.int64(1) << 40
#: Chunks whose ids a task remembers before it starts anew, so that its memory stays bounded.
_MOST_KNOWN = 200_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in ascending
    order for the characters from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


class Tokenizer:
    """One tokenizer file, as arrays that merge rounds can search."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        vocab = model["vocab"]
        steps = (spec.get("normalizer") or {}).get("normalizers", [])
        kinds = [step["type"] for step in steps]
        splits = [step for step in spec["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split"]
        if kinds != ["NFC", "Replace", "Lowercase"] or len(splits) != 1 or not splits[0]["invert"]:
            raise ValueError("only lower-casing byte-level BPE files with one split pattern are read")
        self.words = regex.compile(splits[0]["pattern"]["Regex"].replace(r"\s", _SPACES[1:-1]))
        self.spaces = regex.compile(f"{_SPACES}+")
        self.separators = regex.compile("[\x1c-\x1f]")
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.added = added
        self.marks = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.tokens = np.full(max([*vocab.values(), *added.values()]) + 1, "", object)
        for token, at in chain(vocab.items(), added.items()):
            self.tokens[at] = token
        end = model["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.inner = np.array([vocab[letter] for letter in letters])
        self.final = np.array([vocab[letter + end] for letter in letters])
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.size = len(self.tokens)
        keys = left * self.size + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        # A merge can take all its places in a word at once if no pair with the new
        # symbol ranks before it; else only the first place, as pairs may change.
        earliest = np.full(self.size, len(pairs), np.int64)
        np.minimum.at(earliest, left, np.arange(len(pairs)))
        np.minimum.at(earliest, right, np.arange(len(pairs)))
        self.at_once = earliest[self.merged] > np.arange(len(pairs))
        self._forget()

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the n + 1 bounds of the words in it."""
        data = [word.encode() for word in words]
        sizes = np.array([len(word) for word in data], np.int64)
        text = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.inner[text]
        last = np.cumsum(sizes) - 1
        symbols[last] = self.final[text[last]]
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        while len(symbols):
            ranks = self._ranks(symbols, word)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            least = np.minimum.reduceat(ranks, starts)
            counts = np.diff(np.r_[starts, len(word)])
            rank = np.repeat(least, counts)
            open_ = rank < _NO_RANK
            done_symbols.append(symbols[~open_])
            done_words.append(word[~open_])
            symbols, word, ranks, rank = symbols[open_], word[open_], ranks[open_], rank[open_]
            if not len(symbols):
                break
            at = self._places(ranks == rank, word, rank)
            symbols[at] = self.merged[rank[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            symbols, word = symbols[stay], word[stay]
        word = np.concatenate(done_words or [np.empty(0, np.int64)])
        order = np.argsort(word, kind="stable")
        ids = np.concatenate(done_symbols or [np.empty(0, np.int64)])[order]
        return ids, np.searchsorted(word[order], np.arange(len(words) + 1))

    def _ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Merge rank of each symbol with its right neighbour in the same word."""
        ranks = np.full(len(symbols), _NO_RANK)
        keys = symbols[:-1] * self.size + symbols[1:]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        good = (self.keys[found] == keys) & (word[1:] == word[:-1])
        ranks[:-1][good] = self.ranks[found[good]]
        return ranks

    def _places(self, hit: np.ndarray, word: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Places to merge in this round: from the left, none overlapping the one before."""
        at = np.flatnonzero(hit)
        run = np.r_[True, (at[1:] != at[:-1] + 1) | (word[at[1:]] != word[at[:-1]])]
        head = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - head) % 2 == 0]
        first = np.r_[True, word[at[1:]] != word[at[:-1]]]
        return at[first | self.at_once[rank[at]]]

    def _chunks(self, text: str) -> list[str]:
        """The text cut at white space; no word reaches over it. Added tokens follow a space."""
        if self.marks is None or not self.marks.search(text):
            return self._spaced(text)
        parts = self.marks.split(text)
        return list(chain.from_iterable(
            [" " + part] if k % 2 else self._spaced(part) for k, part in enumerate(parts)))

    def _spaced(self, text: str) -> list[str]:
        # lower case letter by letter: the sigma at a word's end has no form of its own
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if self.separators.search(text):  # str.split takes these for spaces, the pattern does not
            return [part for part in self.spaces.split(text) if part]
        return text.split()

    def _learn(self, chunks: list[str]) -> None:
        """Add the ids of new chunks to those known; words that several share are merged once."""
        words = [[chunk] if chunk[0] == " " else self.words.findall(chunk) for chunk in chunks]
        place = dict.fromkeys(chain.from_iterable(words))
        marks = [word for word in place if word[0] == " "]
        for mark in marks:
            del place[mark]
        ids, bounds = self.encode_words(list(place))
        place = dict(zip(chain(place, marks), range(len(place) + len(marks))))
        ids = np.concatenate([ids, np.array([self.added[mark[1:]] for mark in marks], np.int64)])
        bounds = np.concatenate([bounds, bounds[-1] + 1 + np.arange(len(marks))])
        flat = np.fromiter(map(place.__getitem__, chain.from_iterable(words)), np.int64)
        counts = np.concatenate([[0], np.cumsum([len(row) for row in words])]).astype(np.int64)
        new, ends = _gather(ids, bounds, flat)
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks))))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + ends[counts[1:]]])
        self.ids = np.concatenate([self.ids, new.astype(np.int32)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        chunks = [self._chunks(text) for text in texts]
        if len(self.known) > _MOST_KNOWN:
            self._forget()
        new = [chunk for chunk in dict.fromkeys(chain.from_iterable(chunks))
               if chunk not in self.known]
        if new:
            self._learn(new)
        known = self.known.__getitem__
        return [_gather(self.ids, self.bounds, np.fromiter(map(known, row), np.int64, len(row)))[0]
                for row in chunks]

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.bounds = np.empty(0, np.int32), np.zeros(1, np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """Tokens joined by spaces, as the file names no decoder."""
        return " ".join(self.tokens[ids].tolist())


def _gather(ids: np.ndarray, bounds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of items ``at`` one after another, and the bounds of the items in them."""
    begin = bounds[at]
    ends = np.concatenate([[0], np.cumsum(bounds[at + 1] - begin)])
    index = np.repeat(begin - ends[:-1], np.diff(ends)) + np.arange(ends[-1])
    return ids[index], ends


def _results(tokenizer: Tokenizer, texts: list[str | None], parts: tuple[str, ...]) -> pa.StructArray:
    ids = tokenizer.encode([text or "" for text in texts])
    sizes = np.array([len(row) for row in ids], np.int64)
    columns = {}
    if "ids" in parts:
        bounds = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        columns["ids"] = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(ids)))
    if "n_tokens" in parts:
        columns["n_tokens"] = pa.array(sizes)
    if "ids_sha256" in parts:
        columns["ids_sha256"] = pa.array([hashlib.sha256(row.astype("<u4").tobytes()).hexdigest() for row in ids])
    if "decoded" in parts or "decoded_sha256" in parts:
        decoded = [tokenizer.decode(row) for row in ids]
        columns["decoded"] = pa.array(decoded, pa.string())
        columns["decoded_sha256"] = pa.array([hashlib.sha256(text.encode()).hexdigest() for text in decoded])
    return pa.StructArray.from_arrays([columns[part] for part in parts], list(parts))


def encode_column(docs: DataFrame, tokenizer_file: str, text_column: str = "text", output: str = "bpe",
                  parts: tuple[str, ...] = ("ids", "decoded"), keep_text: bool = True) -> DataFrame:
    """``docs`` with a struct column ``output`` behind the others, which holds the ``parts`` named:

    ``ids``, the text ``decoded`` from them, ``n_tokens``, and SHA-256 hashes in hex, ``ids_sha256`` (of
    ids as little-endian 32-bit integers) and ``decoded_sha256`` (of UTF-8), by which large results can
    be compared without moving them.

    The tokenizer file is read by the caller's process, so it need not lie where executors
    run. A null or empty text has no ids and decodes to an empty text. An existing column
    named ``output`` is replaced; the others are returned as they are, without the text if it is not to
    be kept. Tasks hold the tokens of a few megabytes of text at a time.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    # the text comes last under a name of its own, whatever the other columns are called
    text = free_name(docs, "text")
    kept = [name for name in docs.columns if name != output and (keep_text or name != text_column)]
    rows = docs.select(*[F.col(f"`{name}`") for name in kept], F.col(f"`{text_column}`").alias(text))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(source.value)
        for batch in batches:
            for part in slices(batch, text, limit=2 << 20):
                found = _results(tokenizer, part.column(text).to_pylist(), parts)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], found], [*kept, output])

    schema = T.StructType([*rows.schema.fields[:-1], T.StructField(output, T.StructType(
        [T.StructField(part, _PARTS[part]) for part in parts]))])
    return rows.mapInArrow(tidy(encode), schema)
