"""How the tokens of two tokenizers meet in each text, and which pairs meet most in a corpus.

The first tokenizer is a byte-level one given by a rank file, the second a sentence-piece model,
which puts a blank before the text; the first therefore encodes the text with a blank before it.
Token bytes are the vocabularies' own.  Where a token of either side ends at the same byte, the
text is cut, so that every group holds the fewest tokens of both sides that cover the same bytes.
The two tokens that end a group are linked.

The common ends are found by galloping: the shorter list of ends drives, and each end is sought
in the longer list by growing steps and then halving ones, from where its forerunner was found.

Linked tokens end alike, so the shorter one is an ending of the longer one.  A vocabulary thus
bounds the number of different links, whatever the size of the corpus: at most the sum of all
tokens' lengths.  So their counts fit a broadcast.

Null and empty texts have no tokens, and neither have texts that one of the tokenizers does not
give back byte for byte.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from boardlens.llm.arrays import row_slices, spans, text_bytes
from boardlens.llm.byte_bpe import ByteBpe, read_ranks

STRIDE = 4                   # every so many ends one is sought first, as a start for the others
SLICE_BYTES = 200_000        # text handled at once, so that its arrays stay in the cache
_ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links binary"
_RANGES = "array<struct<first: int, last: int>>"


def gallop(drive: np.ndarray, into: np.ndarray) -> np.ndarray:
    """How many values of ``into`` are below each value of ``drive``; both ascend."""
    low = np.zeros(len(drive), np.int64)
    if len(drive) > 1:
        low = np.repeat(gallop(drive[::STRIDE], into), STRIDE)[:len(drive)]
    high, todo, step = low.copy(), np.arange(len(drive)), 1
    while len(todo):
        todo = todo[high[todo] < len(into)]
        todo = todo[into[high[todo]] < drive[todo]]
        low[todo] = high[todo] + 1
        high[todo] += step
        step *= 2
    high = np.minimum(high, len(into))
    todo = np.flatnonzero(low < high)
    while len(todo):
        middle = (low[todo] + high[todo]) // 2
        below = into[middle] < drive[todo]
        low[todo[below]] = middle[below] + 1
        high[todo[~below]] = middle[~below]
        todo = todo[low[todo] < high[todo]]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both lists of the ends that they share."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    rank = gallop(a, b)
    inside = np.flatnonzero(rank < len(b))
    shared = inside[b[rank[inside]] == a[inside]]
    return shared, rank[shared]


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last token of ``b`` that shares bytes with each token of ``a``, given both ends.

    The ranks of a token's own end and of the one before it are the two ends of its range.
    """
    last = gallop(a, b)
    before = np.append(0, a[:-1])
    first = np.append(0, last[:-1])[:len(a)]
    return first + (b[np.minimum(first, len(b) - 1)] == before) if len(a) else first, last


class Tokens:
    """The bytes that token ids stand for."""

    def __init__(self, sizes: np.ndarray, data: np.ndarray):
        self.sizes, self.starts, self.data = sizes, np.cumsum(sizes) - sizes, data

    @classmethod
    def of(cls, vocabulary: list[bytes]) -> "Tokens":
        return cls(np.array([len(t) for t in vocabulary], np.int64),
                   np.frombuffer(b"".join(vocabulary), np.uint8))

    def faithful(self, ids: np.ndarray, text: np.ndarray, data: np.ndarray, starts: np.ndarray
                 ) -> np.ndarray:
        """Whether each text's tokens give back its bytes; ``text`` is each token's text."""
        length = np.bincount(text, self.sizes[ids], minlength=len(starts) - 1).astype(np.int64)
        same = length == np.diff(starts)
        if not same.all():
            ids, data = ids[same[text]], data[spans(starts[:-1][same], length[same])]
        wrong = np.flatnonzero(self.data[spans(self.starts[ids], self.sizes[ids])] != data)
        same[np.flatnonzero(same)[np.searchsorted(np.cumsum(length[same]), wrong, side="right")]] = False
        return same


def code_type(n_a: int, n_b: int) -> type:
    """Smallest number type for the codes of all pairs of tokens."""
    return np.uint32 if n_a * n_b <= 2**32 else np.uint64


def in_slices(do: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    texts = texts.fill_null("")
    _, starts = text_bytes(texts)
    return pa.concat_arrays([do(texts[a:b]) for a, b in row_slices(starts, SLICE_BYTES)]
                            or [do(texts)])


class Aligner:
    """Two tokenizers side by side."""

    def __init__(self, bpe: ByteBpe, model: bytes):
        self.encode_a = bpe.encoder()
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.tokens_a = Tokens(bpe.token_lengths, bpe.token_bytes)
        self.tokens_b = Tokens.of([bytes([int(p[3:5], 16)]) if self.b.is_byte(i)
                                else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        # Every id as text with a mark after it, padded with zeros.
        written = np.char.add(np.arange(max(bpe.pad, len(pieces))).astype(bytes), b",")
        self.written = written.view(np.uint8).reshape(len(written), -1)
        self.written_sizes = np.count_nonzero(self.written, axis=1)

    def align(self, texts: pa.Array) -> pa.Array:
        """Numbers of tokens and groups, the digest of the groups' text, and the links' codes."""
        return in_slices(self._align, texts)

    def groups(self, texts: pa.Array) -> pa.Array:
        """The groups of each text, such as ``a1,a2|b1;a3|b2``."""
        return in_slices(lambda part: pa.array([str(g, "ascii") for g in self._groups(part)[0]], pa.string()),
                         texts)

    def overlap(self, texts: pa.Array) -> pa.Array:
        """For each token of the first tokenizer the numbers of the first and last one of the
        second that it shares bytes with."""
        return in_slices(self._overlap, texts)

    def _tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Both sides' ids back to back, and the number of each one's text."""
        n, blank = len(texts), pa.scalar(" ", texts.type)
        spaced = pc.binary_join_element_wise(blank, texts, pa.scalar("", texts.type))
        data, starts = text_bytes(spaced)
        lists = self.encode_a(spaced)
        a, text_a = np.asarray(lists.flatten(), np.int64), np.repeat(
            np.arange(n), np.asarray(pc.list_value_length(lists), np.int64))
        pieces = self.b.encode(texts.to_pylist(), num_threads=1)
        b = np.array([i for row in pieces for i in row], np.int64)
        text_b = np.repeat(np.arange(n), [len(row) for row in pieces])
        good = (np.diff(starts) > 1) & self.tokens_a.faithful(a, text_a, data, starts) & (
            self.tokens_b.faithful(b, text_b, data, starts))
        return a[good[text_a]], text_a[good[text_a]], b[good[text_b]], text_b[good[text_b]]

    def _overlap(self, texts: pa.Array) -> pa.Array:
        a, text_a, b, text_b = self._tokens(texts)
        ranges = overlaps(np.cumsum(self.tokens_a.sizes[a]), np.cumsum(self.tokens_b.sizes[b]))
        before = np.searchsorted(text_b, text_a)
        flat = pa.StructArray.from_arrays([pa.array(x - before, pa.int32()) for x in ranges],
                                          ["first", "last"])
        ends = np.concatenate([[0], np.cumsum(np.bincount(text_a, minlength=len(texts)))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)

    def _align(self, texts: pa.Array) -> pa.Array:
        groups, counts, links = self._groups(texts)
        links = links.astype(code_type(len(self.tokens_a.sizes), len(self.tokens_b.sizes)))
        offsets = np.concatenate([[0], np.cumsum(counts[2])]) * links.itemsize
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()) for n in counts]
            + [pa.array([sha256(g).hexdigest() for g in groups], pa.string()),
               pa.Array.from_buffers(pa.binary(), len(texts), [
                   None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(links)])],
            ["n_a", "n_b", "n_groups", "groups_sha256", "links"])

    def _groups(self, texts: pa.Array) -> tuple[list[memoryview], list[np.ndarray], np.ndarray]:
        """Each text's groups as text, its numbers of tokens and groups, and all links' codes."""
        a, text_a, b, text_b = self._tokens(texts)
        # All texts count their bytes on, so that one search serves them; each text's end is common.
        last_a, last_b = common_ends(np.cumsum(self.tokens_a.sizes[a]), np.cumsum(self.tokens_b.sizes[b]))
        counts = [np.bincount(x, minlength=len(texts)) for x in (text_a, text_b, text_a[last_a])]
        links = a[last_a] * len(self.tokens_b.sizes) + b[last_b]

        n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        ids = np.zeros(len(a) + len(b), np.int64)
        ids[np.arange(len(a)) + np.repeat(np.cumsum(n_b) - n_b, n_a)] = a
        ids[np.arange(len(b)) + np.repeat(np.cumsum(n_a), n_b)] = b
        written = self.written[ids]
        ends = np.concatenate([[0], np.cumsum(self.written_sizes[ids])])
        written = written[written != 0]
        closing = np.cumsum(n_a + n_b)
        written[ends[closing - n_b] - 1] = ord("|")
        written[ends[closing] - 1] = ord(";")
        bounds, out = ends[np.cumsum(np.append(0, counts[0] + counts[1]))].tolist(), memoryview(written)
        return [out[x:max(x, y - 1)] for x, y in zip(bounds, bounds[1:])], counts, links


class Alignment:
    """Column functions for two tokenizers, which go to the executors once.

    Both paths are files that only the machine running the program must see.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, model_path: str):
        self.spark = spark
        with open(model_path, "rb") as file:
            model = file.read()
        bpe = ByteBpe(read_ranks(ranks_path))
        self.n_b = SentencePieceProcessor(model_proto=model).get_piece_size()
        self.codes = code_type(bpe.pad, self.n_b)
        shared, kept = spark.sparkContext.broadcast((bpe, model)), {}

        def aligner() -> Aligner:
            if "aligner" not in kept:
                kept["aligner"] = Aligner(*shared.value)
            return kept["aligner"]

        self._align = F.arrow_udf(lambda texts: aligner().align(texts), _ALIGNED)
        self._groups = F.arrow_udf(lambda texts: aligner().groups(texts), "string")
        self._overlap = F.arrow_udf(lambda texts: aligner().overlap(texts), _RANGES)

    def align(self, text: Column | str) -> Column:
        """Struct of ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and the codes of ``links``."""
        return self._align(text)

    def groups(self, text: Column | str) -> Column:
        """Token ids of each text's groups, as text such as ``a1,a2|b1;a3|b2``."""
        return self._groups(text)

    def overlap(self, text: Column | str) -> Column:
        """For each token of the first tokenizer the range of the second one's that it overlaps."""
        return self._overlap(text)

    def count_links(self, links: DataFrame) -> DataFrame:
        """How often every pair is linked in a column of links, and whether no other token is
        linked more often to its second one."""
        codes = self.codes

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs, n = np.unique(text_bytes(batch.column(0))[0].view(codes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n, pa.int64())],
                                                 ["link", "n"])

        pairs = links.mapInArrow(count, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n"))
        token_b = F.col("link") % self.n_b
        return pairs.select("link", F.floor(F.col("link") / self.n_b).alias("a"), token_b.alias("b"), "n",
                            (F.col("n") == F.max("n").over(Window.partitionBy(token_b))).alias("best"))

    def weigh(self, counts: DataFrame, links: Column | str) -> Column:
        """Struct of ``n_best``, how many of a text's links are best ones, and ``count_sum``."""
        table = counts.select("link", "n", "best").orderBy("link").toArrow()
        own_codes = self.codes
        shared = self.spark.sparkContext.broadcast(tuple(
            np.asarray(table[name].combine_chunks().to_numpy(zero_copy_only=False))
            for name in ("link", "n", "best")))

        def weigh(links: pa.Array) -> pa.Array:
            codes, n, best = shared.value
            own, ends = text_bytes(links)
            own = own.view(own_codes)
            at, ends = np.searchsorted(codes, own.astype(np.int64)), ends // own.itemsize
            total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends])
            return pa.StructArray.from_arrays([pa.array(total(best[at])), pa.array(total(n[at]))],
                                              ["n_best", "count_sum"])

        return F.arrow_udf(weigh, "n_best bigint, count_sum bigint")(links)


def default_vocabularies() -> tuple[str, str]:
    """Rank file and sentence-piece model in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
