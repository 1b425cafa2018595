"""Byte-level byte-pair encoding and decoding of text columns.

A text is cut into pieces by the vocabulary's split pattern and every piece is
merged on its own.  Distinct pieces of a slice of texts are merged together as
padded matrices, one matrix per piece length class: in each round every row
merges its leftmost pair of lowest rank, found through a hash table of pairs,
and the matrix closes the gap, so it narrows by one column.  Rows without a
pair left are done.  Very long pieces use a heap instead, whose cost does not
grow with the square of the length.

Null and empty texts have no tokens.  Rows, repeated ones too, keep their
place; other columns are not touched.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from boardlens.llm.arrays import list_array, row_slices, spans

# Split pattern of the byte-level vocabularies: contractions, letters, numbers,
# other marks (each with one leading space) and white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# The same cuts for texts of Latin letters (to U+024F), ASCII marks and ASCII white
# space, with explicit classes that the faster standard matcher understands.
_LETTERS, _SPACES = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", "\t-\r "
LATIN_PATTERN = (rf" ?[{_LETTERS}]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^{_SPACES}{_LETTERS}0-9]+"
                 rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
BEYOND_LATIN = rf"[^\x00-\x1b\x20-\x7f{_LETTERS}]"

WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 16, 24, 32, 64, 128])
CELLS = 500_000            # matrix cells handled at once
KEPT_PIECES = 200_000      # distinct pieces a task remembers before it starts afresh
NO_PAIR = np.int32(2**31 - 1)
_FREE = np.uint64(2**64 - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 token, blank, rank on each line."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """A function that cuts a text into the matches of ``pattern``."""
    general = regex.compile(pattern).findall
    if pattern != SPLIT_PATTERN:
        return general
    latin, beyond = re.compile(LATIN_PATTERN).findall, re.compile(BEYOND_LATIN).search
    return lambda text: general(text) if beyond(text) else latin(text)


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, base: int):
        bits = max(4, int(len(merged) * 4).bit_length())
        self.base, self.shift = np.uint64(base), np.uint64(64 - bits)
        self.mask = np.uint64(2**bits - 1)
        self.keys = np.full(2**bits, _FREE, np.uint64)
        self.values = np.full(2**bits, NO_PAIR, np.int32)
        keys = self._key(left, right)
        slots, todo = (keys * _SPREAD) >> self.shift, np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[slots[todo]] == _FREE]
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], merged[placed]
            todo = todo[self.keys[slots[todo]] != keys[todo]]
            slots[todo] = (slots[todo] + np.uint64(1)) & self.mask

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.uint64) * self.base + right.astype(np.uint64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id of each pair, or NO_PAIR."""
        keys = self._key(left, right).ravel()
        slots = (keys * _SPREAD) >> self.shift
        seen = self.keys[slots]
        found = np.where(seen == keys, self.values[slots], NO_PAIR)
        todo = np.flatnonzero((seen != keys) & (seen != _FREE))
        while len(todo):
            slots[todo] = (slots[todo] + np.uint64(1)) & self.mask
            seen = self.keys[slots[todo]]
            hit = seen == keys[todo]
            found[todo[hit]] = self.values[slots[todo[hit]]]
            todo = todo[~hit & (seen != _FREE)]
        return found.reshape(left.shape)


class ByteBpe:
    """A vocabulary prepared for encoding and decoding columns."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
        self.pattern = pattern
        self.pad = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # Any two tokens whose bytes together form a token can merge, however
        # that token came about.
        pairs = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        self.pairs = PairTable(left, right, merged, self.pad + 1)
        tokens = [b""] * self.pad
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def merge_rows(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fully merged rows of a padded matrix: row numbers, lengths, flat tokens."""
        rows, out = np.arange(len(tokens)), []
        ranks = self.pairs.find(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            if tokens.shape[1] == 1:
                out.append((rows, tokens))
                break
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            live = best != NO_PAIR
            if not live.all():
                out.append((rows[~live], tokens[~live]))
                rows, tokens, ranks, at, best = (
                    x[live] for x in (rows, tokens, ranks, at, best))
            n, width = tokens.shape
            each = np.arange(n)
            tokens[each, at] = best
            keep = np.ones((n, width), bool)
            keep[each, at + 1] = False
            tokens = tokens[keep].reshape(n, width - 1)
            keep = np.ones((n, width - 1), bool)
            keep[each, at] = False
            ranks = ranks[keep].reshape(n, width - 2)
            for side in (at - 1, at):    # the two pairs that the new token is part of
                there = np.flatnonzero((side >= 0) & (side < width - 2))
                i, j = each[there], side[there]
                ranks[i, j] = self.pairs.find(tokens[i, j], tokens[i, j + 1])
        lengths = [(t != self.pad).sum(axis=1) for _, t in out]
        return (np.concatenate([r for r, _ in out]), np.concatenate(lengths),
                np.concatenate([t[t != self.pad] for _, t in out]))

    def merge_long(self, piece: bytes) -> np.ndarray:
        """One long piece by a heap of pairs: the same merges in the same order."""
        tokens = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        n = len(tokens)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self.pairs.find(np.array(tokens[:-1]), np.array(tokens[1:])).tolist()
        heap = [(rank, i, tokens[i], tokens[i + 1]) for i, rank in enumerate(first)
                if rank != NO_PAIR]
        heapq.heapify(heap)
        known: dict[tuple[int, int], int] = {}
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != left or j >= n or tokens[j] != right:
                continue                  # one of the two has merged meanwhile
            tokens[i], tokens[j] = rank, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    pair = tokens[a], tokens[b]
                    if pair not in known:
                        known[pair] = int(self.pairs.find(*(np.array([x]) for x in pair))[0])
                    if known[pair] != NO_PAIR:
                        heapq.heappush(heap, (known[pair], a, *pair))
        return np.array([t for t in tokens if t >= 0], np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and length of every piece's tokens, and the tokens."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        data = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        offsets = np.cumsum(lengths) - lengths
        starts, sizes = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        flat, filled = [], 0
        width_class = np.searchsorted(WIDTHS, lengths)
        for k, width in enumerate(WIDTHS):
            of_class = np.flatnonzero(width_class == k)
            step = max(1, CELLS // width)
            for rows in (of_class[i:i + step] for i in range(0, len(of_class), step)):
                cells = np.arange(width)
                inside = cells < lengths[rows, None]
                matrix = np.full(inside.shape, self.pad, np.int32)
                matrix[inside] = data[spans(offsets[rows], lengths[rows])]
                order, counts, tokens = self.merge_rows(matrix)
                starts[rows[order]] = filled + np.cumsum(counts) - counts
                sizes[rows[order]] = counts
                flat.append(tokens)
                filled += len(tokens)
        for row in np.flatnonzero(width_class == len(WIDTHS)):
            tokens = self.merge_long(pieces[row])
            starts[row], sizes[row] = filled, len(tokens)
            flat.append(tokens)
            filled += len(tokens)
        return starts, sizes, np.concatenate(flat) if flat else np.zeros(0, np.int32)

    def encoder(self):
        """A function from a text array to its array of token lists, with its own memory."""
        split = splitter(self.pattern)
        memory = PieceMemory(self)

        def encode(texts: pa.Array) -> pa.Array:
            texts = texts.fill_null("")
            sizes = np.asarray(pc.binary_length(texts), np.int64)
            values, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
            for first, last in row_slices(np.concatenate([[0], np.cumsum(sizes)])):
                pieces = [split(t) for t in texts[first:last].to_pylist()]
                tokens, per_row = memory.tokens(pieces)
                values.append(tokens)
                lengths.append(per_row)
            return list_array(np.concatenate(values), np.concatenate(lengths), pa.int32())

        return encode

    def decode(self, ids: pa.Array) -> pa.Array:
        """Bytes of every list of token ids; null gives no bytes."""
        lists = ids.fill_null([])
        tokens = np.asarray(lists.flatten(), np.int64)
        counts = np.asarray(pc.list_value_length(lists), np.int64)
        sizes = self.token_lengths[tokens]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        out = np.empty(int(ends[-1]), np.uint8)
        done = 0
        for first in range(0, len(tokens), CELLS):
            part = slice(first, first + CELLS)
            data = self.token_bytes[spans(self.token_starts[tokens[part]], sizes[part])]
            out[done:done + len(data)] = data
            done += len(data)
        return pa.Array.from_buffers(pa.binary(), len(ids), [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out)])


class PieceMemory(dict):
    """Numbers pieces as they turn up and keeps the tokens of each."""

    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.bpe, self.fresh = bpe, []
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    def __missing__(self, piece: str) -> int:
        self.fresh.append(piece)
        self[piece] = number = len(self)
        return number

    def tokens(self, rows: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all rows back to back, and how many each row has."""
        if len(self) > KEPT_PIECES:
            self.clear()
            self.starts = self.sizes = np.zeros(0, np.int64)
            self.flat = np.zeros(0, np.int32)
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(rows)), np.int64)
        if self.fresh:
            starts, sizes, flat = self.bpe.encode_pieces([p.encode() for p in self.fresh])
            self.starts = np.concatenate([self.starts, starts + len(self.flat)])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.flat = np.concatenate([self.flat, flat])
            self.fresh = []
        sizes = self.sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        bounds = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int64)
        return self.flat[spans(self.starts[numbers], sizes)], np.diff(ends[bounds])


class TokenColumns:
    """Column functions of one vocabulary, which goes to the executors once.

    ``path`` is a rank file that only the machine running the program must see.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN):
        shared = spark.sparkContext.broadcast(ByteBpe(read_ranks(path), pattern))
        kept = {}

        def encode(texts: pa.Array) -> pa.Array:
            if "encode" not in kept:
                kept["encode"] = shared.value.encoder()
            return kept["encode"](texts)

        def decode(ids: pa.Array) -> pa.Array:
            return shared.value.decode(ids)

        self._encode = F.arrow_udf(encode, "array<int>")
        self._decode = F.arrow_udf(decode, "binary")

    def encode(self, text: Column | str) -> Column:
        """Token ids of a text column."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """UTF-8 bytes that token ids stand for."""
        return self._decode(ids)


def default_vocabulary() -> str:
    """Rank file of the multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
