"""Benchmark passages in training texts, found through a broadcast set of word windows.

Words are runs of digits, letters and characters beyond ASCII; the letters A to Z count as
lower case and everything between words as one blank.  Each run of ``WINDOW`` words of a
benchmark item is a window; an item of fewer words is one window as a whole.  The windows'
hashes go to all tasks, each task slides over its texts, and what the hashes find is compared
word by word.  So no document travels, and no hash collision counts as a passage.

A set holds at most about ``BLOCK_BYTES`` of benchmark text.  A larger benchmark is searched
block by block, and only texts with passages travel to be put together.

A null or empty text, or one without words, has no words and no passages; items like that have
no windows.  Items are told apart by their id: rows that repeat an id are one item, and rows
without an id are found but not named.  An empty benchmark finds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.llm.arrays import (HASH_BASE, mixed, row_slices, span_hashes, spans, text_bytes,
                                  word_spans)
from boardlens.session import ensure_checkpoint_dir

WINDOW = 10
BLOCK_BYTES = 8_000_000
PASSAGES = "passages"
_PASSAGE = "struct<first_word: bigint, last_word: bigint, start: bigint, end: bigint>"
_FOUND = f"n_words bigint, spans array<{_PASSAGE}>, items array<string>"

_WORD_BYTES = np.array([chr(b).isdigit() or chr(b).islower() or b >= 128 for b in range(128)]
                       + [True] * 128)


class Words:
    """Words of several texts, each followed by one blank in ``data``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.begins, self.ends = word_spans(data, starts, _WORD_BYTES)
        self.hashes = span_hashes(data, self.begins, self.ends)
        self.text = np.searchsorted(starts, self.begins, side="right") - 1
        sizes = self.ends - self.begins + 1
        self.at = np.concatenate([[0], np.cumsum(sizes)])
        self.data = np.append(data, np.uint8(0))[spans(self.begins, sizes)]
        self.data[self.at[1:] - 1] = ord(" ")

    def __len__(self) -> int:
        return len(self.begins)

    def runs(self, lengths: set[int], salt: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length the first words and hashes of all runs that stay within a text."""
        hashes = np.full(len(self), salt, np.uint64)
        for k in range(1, min(max(lengths, default=0), len(self)) + 1):
            last = self.hashes[k - 1:]
            hashes = hashes[:len(last)] * HASH_BASE + last
            if k in lengths:
                first = np.flatnonzero(self.text[:len(last)] == self.text[k - 1:])
                yield k, first, mixed(hashes[first])


def same_words(a: Words, first_a: np.ndarray, b: Words, first_b: np.ndarray, k: np.ndarray
               ) -> np.ndarray:
    """Whether each run of ``k`` words of ``a`` equals that of ``b``."""
    size = a.at[first_a + k] - a.at[first_a]
    equal = size == b.at[first_b + k] - b.at[first_b]
    some = np.flatnonzero(equal)
    if len(some):
        size = size[some]
        bytes_equal = (a.data[spans(a.at[first_a[some]], size)]
                       == b.data[spans(b.at[first_b[some]], size)])
        equal[some] = np.logical_and.reduceat(bytes_equal, np.cumsum(size) - size)
    return equal


@dataclass
class WindowSet:
    """Distinct windows of benchmark items by ascending hash, each with the items that hold it."""

    words: Words
    salt: int
    lengths: set[int]
    hashes: np.ndarray
    first: np.ndarray            # a window's first word in ``words``
    length: np.ndarray
    item_ends: np.ndarray        # ends of the windows' parts of ``items``
    items: np.ndarray
    names: pa.Array              # ids in ascending order; ``items`` are places in it

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> "WindowSet":
        words = Words(*text_bytes(pc.ascii_lower(texts)))
        names = sorted(set(ids.drop_null().to_pylist()))
        place = {name: i for i, name in enumerate(names)}
        item = np.array([place.get(i, -1) for i in ids.to_pylist()], np.int64)[words.text]
        n_words = np.bincount(words.text, minlength=len(texts))
        lengths = set(np.minimum(n_words[n_words > 0], WINDOW).tolist())
        for salt in count():
            first, length, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [
                np.zeros(0, np.uint64)]
            for k, start, code in words.runs(lengths, salt):
                own = np.minimum(n_words[words.text[start]], WINDOW) == k
                first.append(start[own])
                length.append(np.full(own.sum(), k))
                hashes.append(code[own])
            first, length, hashes = map(np.concatenate, (first, length, hashes))
            order = np.argsort(hashes, kind="stable")
            first, length, hashes = first[order], length[order], hashes[order]
            hashes, at, which = np.unique(hashes, return_index=True, return_inverse=True)
            # Another salt parts different windows that happen to share a hash.
            if (length == length[at][which]).all() and same_words(
                    words, first, words, first[at][which], length).all():
                break
        held = np.unique(np.stack([which, item[first]]), axis=1)
        held = held[:, held[1] >= 0]
        ends = np.cumsum(np.bincount(held[0], minlength=len(hashes)))
        return cls(words, salt, lengths, hashes, first[at], length[at], ends, held[1],
                   pa.array(names, pa.string()))

    def __post_init__(self):
        bits = max(10, int(8 * len(self.hashes)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(2**bits, bool)
        self.seen[self.hashes >> self.shift] = True

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and window of every occurrence."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for k, first, codes in words.runs(self.lengths, self.salt):
            likely = self.seen[codes >> self.shift]
            first, codes = first[likely], codes[likely]
            window = np.minimum(np.searchsorted(self.hashes, codes), len(self.hashes) - 1)
            hit = (self.hashes[window] == codes) & (self.length[window] == k)
            first, window = first[hit], window[hit]
            same = same_words(words, first, self.words, self.first[window], self.length[window])
            found.append((first[same], window[same]))
        first, window = zip(*found)
        return np.concatenate(first), np.concatenate(window)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Number of words, passages and item ids of each text."""
        data, starts = text_bytes(pc.ascii_lower(texts))
        parts = [self._scan(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a])
                 for a, b in row_slices(starts)]
        return pa.concat_arrays(parts or [self._scan(data, starts)])

    def _scan(self, data: np.ndarray, starts: np.ndarray) -> pa.Array:
        n, words = len(starts) - 1, Words(data, starts)
        first, window = self.search(words)
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, first, 1)
        np.add.at(steps, first + self.length[window], -1)
        hit = np.cumsum(steps)[:-1] > 0
        new_text = np.diff(words.text, prepend=-1) > 0
        begin = np.flatnonzero(hit & (new_text | ~np.append(False, hit[:-1])[:len(hit)]))
        end = np.flatnonzero(hit & np.append(new_text[1:] | ~hit[1:], True)[:len(hit)])
        text = words.text[begin]
        n_words = np.bincount(words.text, minlength=n)
        before = np.cumsum(n_words) - n_words
        # Places count characters, so bytes that continue one don't.
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        passages = pa.StructArray.from_arrays(
            [pa.array(x) for x in (begin - before[text], end - before[text],
                                   chars[words.begins[begin]] - chars[starts[text]],
                                   chars[words.ends[end]] - chars[starts[text]])],
            ["first_word", "last_word", "start", "end"])

        pairs = np.unique(np.stack([words.text[first], window]), axis=1)
        sizes = np.diff(self.item_ends, prepend=0)[pairs[1]]
        items = self.items[spans(self.item_ends[pairs[1]] - sizes, sizes)]
        held = np.unique(np.stack([np.repeat(pairs[0], sizes), items]), axis=1)
        bounds = lambda rows: pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(bounds(text), passages),
             pa.ListArray.from_arrays(bounds(held[0]), self.names.take(pa.array(held[1])))],
            ["n_words", "spans", "items"])


def window_sets(benchmark: DataFrame, item: str, text: str, block_bytes: int
                ) -> Iterator[WindowSet]:
    """The benchmark's windows in blocks of about ``block_bytes`` of text, at least one."""
    rows = benchmark.select(F.col(item).cast("string").alias("item"),
                            F.coalesce(text, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    for block in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        yield WindowSet.of(part["item"].combine_chunks(), part["text"].combine_chunks())


def passages(spark: SparkSession, windows: WindowSet, text: Column | str) -> Column:
    """Struct of a text's number of words, its passages and the ids of the items they are from."""
    shared = spark.sparkContext.broadcast(windows)
    return F.arrow_udf(lambda texts: shared.value.scan(texts), _FOUND)(text)


def joined(spans: Column) -> Column:
    """Passages in order, those that overlap or touch made one."""
    def add(done: Column, new: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["first_word"].alias("first_word"),
                          F.greatest(last["last_word"], new["last_word"]).alias("last_word"),
                          last["start"].alias("start"),
                          F.greatest(last["end"], new["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (new["first_word"] <= F.try_element_at(
            done, F.lit(-1))["last_word"] + 1), F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))
            ).otherwise(F.concat(done, F.array(new)))
    return F.aggregate(F.array_sort(spans), F.array().cast(f"array<{_PASSAGE}>"), add)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  item: str = "item_id", item_text: str = "text",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents with a struct ``passages``: ``n_words``; ``spans``, the passages' first and
    last words and their characters from ``start`` up to ``end``; and ``items``, sorted ids.

    A column of that name in the input gives way to the new one.
    """
    spark = docs.sparkSession
    blocks = window_sets(benchmark, item, item_text, block_bytes)
    found = docs.withColumn(PASSAGES, F.explode(F.array(passages(spark, next(blocks), text))))
    more = None
    for windows in blocks:
        # One row for each text with passages, however many copies it has.
        ensure_checkpoint_dir(spark)
        hits = (docs.select(F.sha2(text, 256).alias("_text_id"),
                            F.explode(F.array(passages(spark, windows, text))).alias("more"))
                .filter(F.size("more.spans") > 0).groupBy("_text_id")
                .agg(F.first("more").alias("more")).checkpoint())
        more = hits if more is None else more.union(hits)
    if more is None:
        return found
    of_text = more.groupBy("_text_id").agg(F.collect_list("more").alias("_more"))
    own = F.struct(PASSAGES + ".*")
    every = F.concat(F.array(own), F.coalesce("_more", F.array().cast(f"array<struct<{_FOUND}>>")))
    return (found.withColumn("_text_id", F.sha2(text, 256)).join(of_text, "_text_id", "left")
            .withColumn(PASSAGES, F.struct(
                F.col(PASSAGES + ".n_words").alias("n_words"),
                joined(F.flatten(F.transform(every, lambda x: x["spans"]))).alias("spans"),
                F.array_sort(F.array_distinct(F.flatten(F.transform(
                    every, lambda x: x["items"])))).alias("items")))
            .select(*found.columns))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      **options) -> DataFrame:
    """The documents without a benchmark passage, with their columns."""
    found = find_passages(docs, benchmark, text, **options)
    return found.filter(F.size(PASSAGES + ".spans") == 0).select(
        *[c for c in docs.columns if c != PASSAGES])


def cut_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                 **options) -> DataFrame:
    """All documents, with every benchmark passage cut out of the text."""
    found = find_passages(docs, benchmark, text, **options)
    cuts = F.col(PASSAGES + ".spans")
    start = lambda i: F.when(i == 0, 0).otherwise(F.try_element_at(cuts, i)["end"]).cast("int")
    end = lambda i: F.coalesce(F.try_element_at(cuts, i + 1)["start"], F.length(text)).cast("int")
    between = F.transform(F.sequence(F.lit(0), F.size(cuts)), lambda i: F.substring(
        F.col(text), start(i) + 1, end(i) - start(i)))
    return found.withColumn(text, F.when(F.size(cuts) > 0, F.array_join(between, "")).otherwise(
        F.col(text))).select(*[c for c in docs.columns if c != PASSAGES])
