"""Probability of texts under a word n-gram model with deleted interpolation.

A text is a row of words and an end.  A token's probability mixes maximum-likelihood estimates
after the last two tokens, after the last one, and of the word alone.  The weights depend on how
often the context was seen.  They are learned by expectation-maximisation: estimates come from
one part of the training texts, the counts that judge them from the other, the held-out part.
The final estimates use both parts.

A word alone mixes its share of all training words with the probability of its spelling, an
n-gram model of bytes of the same kind.  Words that training did not see are one kind, the
unknown word; it has what the spelling leaves.

Counts cover every word, pair and triple of all training texts.  Texts are handled in blocks.  A
block sends its distinct n-grams as sorted hashes, packed as the gaps between them, to the tasks
that count a range of hashes, and gets their counts back in the same order.  So no n-gram
travels as a row of its own, and none is sent twice from a block.  Hashes of pairs and triples are
just long enough for the corpus: fewer than one in a thousand shares its count with another.
Byte contexts of two bytes and more are filed in 2 ** 14 classes.

Words are separated by ASCII white space; A-Z count as a-z.  Null is the empty text: an end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from boardlens.llm.arrays import (HASH_BASE, mixed, row_slices, span_hashes, spans, text_bytes,
                                  word_spans)
from boardlens.session import scratch_path

CONTEXTS = (0, 1, 2, 3, 5)
CLASS_BITS = 14
ADDED = 0.1                  # added to every count in the simple estimate
ORDERS = 3                   # words, pairs and triples
BLOCK_BYTES = 8_000_000     # text of a block to aim at
SPELLED_WORDS = 20_000       # words spelled at once inside a task
EM_STEPS = 40
ROUGH, MIDDLE, FINE = 4, 5, 8    # bits of a rounded probability: 16 to 256 steps down to 2 ** -32
END = b""                    # the end of a text, spelled as a word of no bytes

_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)
                                                ).astype(np.uint8)
_SIZES = np.array([2 ** min(8 * k, CLASS_BITS) * 256 for k in CONTEXTS])
_OFFSETS = np.cumsum(_SIZES) - _SIZES
END_HASH = int(span_hashes(np.zeros(0, np.uint8), np.zeros(1, int), np.zeros(1, int))
               .view(np.int64)[0])


def text_words(texts: pa.Array):
    """Slices of texts: lower-case bytes, word begins and ends, and each text's word count."""
    data, starts = text_bytes(texts)
    for first, last in row_slices(starts):
        part, edges = _LOWER[data[starts[first]:starts[last]]], starts[first:last + 1] - starts[first]
        begins, ends = word_spans(part, edges, ~_SPACES)
        yield part, begins, ends, np.diff(np.searchsorted(begins, edges))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each slice of texts with their counts in parts 0, 1 and 2."""
    for batch in batches:
        part_of, done = np.asarray(batch["part"]), 0
        for data, begins, ends, counts in text_words(batch["text"]):
            rows = np.repeat(part_of[done:done + len(counts)], counts)
            done += len(counts)
            hashes = span_hashes(data, begins, ends)
            distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
            words = binary_array(data, begins[at], ends[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.view(np.int64)), words]
                + [pa.array(np.bincount(which[rows == k], minlength=len(at))) for k in range(3)],
                ["hash", "word", "unseen", "fit", "tune"])


def spell(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each word and its closing mark, the cell in the table of every
    context length, and the number of its word."""
    data, starts = text_bytes(words.cast(pa.binary()).view(pa.string()))
    lengths = np.diff(starts)
    symbols = np.zeros(len(data) + len(words), np.int64)
    word = np.repeat(np.arange(len(words)), lengths + 1)
    place = np.arange(len(symbols)) - np.repeat(starts[:-1] + np.arange(len(words)), lengths + 1)
    symbols[place < lengths[word]] = data        # the mark is 0
    cells, context = np.empty((len(CONTEXTS), len(symbols)), np.int64), np.zeros(len(symbols), np.uint64)
    for k in range(max(CONTEXTS) + 1):
        if k:    # the byte k places back, or 0 before the word
            back = np.where(place >= k, np.concatenate([np.zeros(k, np.int64), symbols])[:len(symbols)], 0)
            context = context * np.uint64(257) + back.astype(np.uint64)
        if k in CONTEXTS:
            classes = context if k < 2 else mixed(context) >> np.uint64(64 - CLASS_BITS)
            i = CONTEXTS.index(k)
            cells[i] = _OFFSETS[i] + classes.astype(np.int64) * 256 + symbols
    return cells, word


def count_spelling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the cells over all words of a task, for the fitting part and for all."""
    total = np.zeros((2, _SIZES.sum()), np.int64)
    for batch in batches:
        cells, word = spell(batch["word"])
        fit, tune = (np.asarray(batch[c])[word] for c in ("fit", "tune"))
        for of_context in cells:
            np.add.at(total[0], of_context, fit)
            np.add.at(total[1], of_context, fit + tune)
    used = np.flatnonzero(total[1])
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *map(pa.array, total[:, used])],
                                     ["cell", "fit", "both"])


class Spelling:
    """Estimates of every cell, and the mixture weights by how often a context was seen."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray, weights: np.ndarray | None = None):
        self.used = cells.astype(np.int32), counts.astype(np.int64)
        even = np.full((32, len(CONTEXTS) + 1), 1 / (len(CONTEXTS) + 1))
        self.weights = even if weights is None else weights

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Share of each byte after its context, and how often the context was seen.

        Only tasks lay these out in full; the cells in use are what travels.
        """
        table = np.zeros(_SIZES.sum(), np.float32)
        table[self.used[0]] = self.used[1]
        seen = table.reshape(-1, 256).sum(axis=1)
        with np.errstate(invalid="ignore"):
            table.reshape(-1, 256)[:] /= seen[:, None]
        return table, seen

    def estimates(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each model's probability (uniform first), and the frequency class of the context."""
        shares, seen = self.tables
        found = np.empty((len(CONTEXTS) + 1, cells.shape[1]))
        found[0] = 1 / 256
        for i, of_context in enumerate(cells):     # an unseen context leaves it to the shorter one
            share = shares[of_context]
            found[i + 1] = np.where(np.isnan(share), found[i], share)
        return found, np.log2(1 + seen[cells[-1] // 256]).astype(int)

    def log10(self, words: pa.Array) -> np.ndarray:
        """Log probability of each word's bytes and closing mark."""
        out = [np.zeros(0)]
        for first in range(0, len(words), SPELLED_WORDS):
            part = words.slice(first, SPELLED_WORDS)
            cells, word = spell(part)
            mix = mixture(self.weights, *self.estimates(cells))
            out.append(np.bincount(word, np.log10(mix), minlength=len(part)))
        return np.concatenate(out)


def mixture(weights: np.ndarray, estimates: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Estimates mixed by the weights of their group."""
    total = np.zeros(len(group))
    for of_model, estimate in zip(weights.T, estimates):
        total += of_model[group] * estimate
    return total


def judged(estimates: np.ndarray, group: np.ndarray, count: np.ndarray, bits: int
           ) -> pa.RecordBatch:
    """Held-out counts by group and estimates, rounded to ``bits`` each."""
    steps = np.rint(np.minimum(-np.log2(np.maximum(estimates, 2.0**-40)) * 2 ** (bits - 5),
                               2**bits - 1)).astype(np.int64)
    code = group.astype(np.int64)
    for of_model in steps:
        code = (code << bits) | of_model
    codes, which = np.unique(code, return_inverse=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(codes), pa.array(np.bincount(which, count, minlength=len(codes)))], ["code", "n"])


def mixture_weights(held_out: DataFrame, models: int, groups: int, bits: int) -> np.ndarray:
    """Weights of the models in each group, by expectation-maximisation.

    The rounding bounds the number of rows that come back.
    """
    rows = held_out.groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    code, n = rows["code"].to_numpy(np.int64), rows["n"].to_numpy(float)
    steps = np.stack([(code >> bits * (models - 1 - i)) & (2**bits - 1) for i in range(models)], 1)
    chance, group = 2.0 ** (-steps / 2 ** (bits - 5)), code >> (bits * models)
    weights = np.full((groups, models), 1 / models)
    for _ in range(EM_STEPS):
        part = weights[group] * chance
        part *= (n / part.sum(axis=1))[:, None]
        counts = np.stack([np.bincount(group, p, minlength=groups) for p in part.T], 1) + 0.1
        weights = counts / counts.sum(axis=1, keepdims=True)
    return weights


@dataclass
class WordChances:
    """Probabilities of single words: shares of the training words, mixed with the spelling."""

    spelling: Spelling
    known: float             # weight of the shares
    left: float              # what the spelling leaves to the unknown word
    tokens: int
    texts: int

    def of(self, words: pa.Array, seen: np.ndarray) -> np.ndarray:
        spelled = np.full(len(words), self.left)
        at = np.flatnonzero(seen)
        spelled[at] = 10 ** self.spelling.log10(words.take(pa.array(at)))
        return self.known * seen / max(1, self.tokens) + (1 - self.known) * spelled


@dataclass
class TextModel:
    """Totals of the training texts, and the word probabilities without and with the held-out part."""

    tokens: int
    distinct: int
    drafted: Broadcast
    final: Broadcast


def learn(texts: DataFrame) -> TextModel:
    """Word probabilities from texts given by columns text and part: 1 and 2 train, the latter
    held out while weights are learned; part 0 teaches nothing."""
    spark = texts.sparkSession
    ends = texts.groupBy().agg(F.count_if(F.expr("part = 1")), F.count_if(F.expr("part = 2"))).first()
    end = spark.createDataFrame([(END_HASH, bytearray(END), 0, *ends)],
                                "hash long, word binary, unseen long, fit long, tune long")
    path = scratch_path(spark, "words")
    (texts.filter("part > 0").select("text", "part").mapInArrow(count_words, end.schema).union(end)
     .groupBy("hash", "word").agg(*[F.sum(c).alias(c) for c in ("fit", "tune")])
     .filter("fit + tune > 0").write.parquet(path))
    words = spark.read.parquet(path)
    total = words.select(F.sum("fit"), F.sum(F.col("fit") + F.col("tune")), F.count(F.lit(1))).first()
    fitted, tokens, distinct = (int(x or 0) for x in total)

    cells = (words.mapInArrow(count_spelling, "cell int, fit long, both long")
             .groupBy("cell").agg(F.sum("fit").alias("fit"), F.sum("both").alias("both")).toPandas())
    at = cells["cell"].to_numpy(np.int64)
    draft = spark.sparkContext.broadcast(Spelling(at, cells["fit"].to_numpy()))

    def judge_spelling(batches):
        for batch in batches:
            of_word, word = spell(batch["word"])
            yield judged(*draft.value.estimates(of_word), np.asarray(batch["tune"])[word],
                         ROUGH)

    held_out = words.filter("tune > 0")
    weights = mixture_weights(held_out.mapInArrow(judge_spelling, "code long, n double"),
                              len(CONTEXTS) + 1, 32, ROUGH)
    drafted, final = (spark.sparkContext.broadcast(Spelling(at, cells[c].to_numpy(), weights))
                      for c in ("fit", "both"))

    def left(by, seen: str) -> float:
        """What the spelling leaves to words that are not among the seen ones."""
        spelled = F.arrow_udf(lambda w: pa.array(10 ** by.value.log10(w)), "double")("word")
        return 1 - float(words.filter(seen).select(F.sum(spelled)).first()[0] or 0)

    draft_left = left(drafted, "fit > 0")

    def judge_words(batches):
        for batch in batches:
            seen = np.asarray(batch["fit"])
            spelling = np.where(seen > 0, 10 ** drafted.value.log10(batch["word"]), draft_left)
            yield judged(np.stack([seen / max(1, fitted), spelling]), np.zeros(len(seen)),
                         np.asarray(batch["tune"]), FINE)

    known = float(mixture_weights(held_out.mapInArrow(judge_words, "code long, n double"),
                                  2, 1, FINE)[0, 0])
    share = spark.sparkContext.broadcast
    return TextModel(
        tokens, distinct, share(WordChances(drafted.value, known, draft_left, fitted, ends[0])),
        share(WordChances(final.value, known, left(final, "true"), tokens, sum(ends))))


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in few bytes: equal places of all numbers stand together, then zstd."""
    places = np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(places.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    places = np.frombuffer(pa.decompress(data, 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(places.reshape(8, n).T).view(np.uint64).ravel()


class Block:
    """Tokens of some texts, as hashes of the n-grams of each order that end there."""

    def __init__(self, texts: pa.Array, bits: int):
        tokens, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        end = np.int64(END_HASH).astype(np.uint64)
        hashes, words = [np.array([end])], [pa.array([END], pa.binary())]
        for data, begins, ends, counts in text_words(texts):
            found = span_hashes(data, begins, ends)
            distinct, at = np.unique(found, return_index=True)
            hashes.append(distinct)
            words.append(binary_array(data, begins[at], ends[at]))
            tokens.append(np.insert(found, np.cumsum(counts), end))
            sizes.append(counts + 1)
        token, self.sizes = np.concatenate(tokens), np.concatenate(sizes)
        self.first = np.cumsum(self.sizes) - self.sizes
        _, at = np.unique(np.concatenate(hashes), return_index=True)
        self.words = pa.concat_arrays(words).take(pa.array(at))
        self.grams, gram, before = [], token, token
        for order in range(ORDERS):
            if order:    # the token ``order`` places back, or 0 before the text
                before = self.shifted(before, 0)
                gram = mixed(gram * HASH_BASE + before + np.uint64(order))
            self.grams.append(gram >> np.uint64(64 - bits) if order else gram)

    @cached_property
    def which(self) -> list[np.ndarray]:
        """Each token's number among the distinct n-grams, order by order."""
        return [np.unique(g, return_inverse=True)[1].astype(np.int32) for g in self.grams]

    def shifted(self, values: np.ndarray, start) -> np.ndarray:
        """Each token's value moved to the next token; ``start`` for the first of a text."""
        moved = np.roll(values, 1)
        moved[self.first] = start
        return moved

    def estimates(self, seen: list[np.ndarray], words: WordChances) -> tuple[np.ndarray, np.ndarray]:
        """Each token's probability by every order, and the frequency class of its context.

        ``seen`` has the training count of every distinct n-gram.  A context that training did
        not see leaves it to the shorter one.
        """
        found = [words.of(self.words, seen[0])[self.which[0]]]
        frequency = np.zeros(len(self.which[0]), np.int64)
        for order in range(1, ORDERS):
            context = self.shifted(seen[order - 1][self.which[order - 1]], words.texts)
            known = context > 0
            share = seen[order][self.which[order]] / np.maximum(context, 1)
            found.append(np.where(known, np.minimum(share, 1), found[-1]))
            frequency[known] = 32 * (order - 1) + np.minimum(np.log2(context[known]), 30).astype(int) + 1
        return np.stack(found), frequency

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Total of each text's tokens."""
        return np.add.reduceat(values, self.first) if len(self.first) else np.zeros(0)


def binary_array(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(ends - begins)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(begins), [
        None, pa.py_buffer(offsets), pa.py_buffer(data[spans(begins, ends - begins)])])


ASKED = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("order", pa.int32()),
                   ("range", pa.int32()), ("n", pa.int64()), ("grams", pa.binary()),
                   ("times", pa.binary())])
ANSWERED = pa.schema([("block", pa.int64()), ("order", pa.int32()), ("range", pa.int32()),
                      ("n", pa.int64()), ("fit", pa.binary()), ("both", pa.binary())])


def ask(bits: int, ranges: int):
    """A function on a block's texts: its distinct n-grams and their counts by ranges of hashes."""
    def of_block(rows: pa.Table) -> pa.Table:
        block, out = Block(rows["text"].combine_chunks(), bits), []
        number, part = rows["block"][0].as_py(), rows["part"][0].as_py()
        for order, tokens in enumerate(block.grams):
            grams, times = np.unique(tokens, return_counts=True)
            width = 2 ** (bits if order else 64) // ranges + 1
            edges = np.searchsorted(grams, np.array([i * width for i in range(1, ranges)], np.uint64))
            for i, (a, b) in enumerate(zip([0, *edges], [*edges, len(grams)])):
                if a < b:
                    gaps = np.diff(grams[a:b], prepend=np.uint64(0))
                    out.append((number, part, order, i, b - a, packed(gaps), packed(times[a:b])))
        return pa.table(list(map(list, zip(*out))), schema=ASKED)
    return of_block


def answer(rows: pa.Table) -> pa.Table:
    """Training counts of all n-grams in a range of hashes, for each block that asked for them."""
    sizes, parts = np.asarray(rows["n"]), np.asarray(rows["part"])
    grams, times = (np.concatenate([f(unpacked(x.as_py(), n)) for x, n in zip(rows[c], sizes)])
                    for c, f in (("grams", np.cumsum), ("times", np.asarray)))
    distinct, which = np.unique(grams, return_inverse=True)
    part = np.repeat(parts, sizes)
    fit, tune = (np.bincount(which, times * (part == p), minlength=len(distinct)) for p in (1, 2))
    ends = np.cumsum(sizes)
    asked = [which[b - n:b] for b, n in zip(ends, sizes)]
    # Only held-out texts are judged without their own counts.
    return pa.table([rows["block"], rows["order"], rows["range"], rows["n"],
                     pa.array([packed(fit[w]) if p == 2 else None for w, p in zip(asked, parts)], pa.binary()),
                     pa.array([packed((fit + tune)[w]) for w in asked], pa.binary())], schema=ANSWERED)


def counts_of(answers: pa.Table, column: str) -> list[np.ndarray]:
    """Training counts of a block's distinct n-grams, order by order."""
    found = [[np.zeros(0)] for _ in range(ORDERS)]
    for row in answers.select(["order", "range", "n", column]).sort_by(
            [("order", "ascending"), ("range", "ascending")]).to_pylist():
        found[row["order"]].append(unpacked(row[column], row["n"]).astype(float))
    return [np.concatenate(f) for f in found]


def score_texts(docs: DataFrame, model: TextModel, text: str = "text", part: str = "part"
                ) -> DataFrame:
    """All columns of ``docs`` but the text in the struct ``doc``, with n_tokens, n_known, base_score
    (of smoothed word counts) and score (of the model), both log10 probabilities.

    ``docs`` holds the texts that the model learned from, told by ``part`` as there, and those to be
    scored only.
    """
    spark = docs.sparkSession
    parts = F.coalesce(F.col(part), F.lit(0)).cast("int")
    sizes = dict(docs.groupBy(parts).agg(F.sum(F.octet_length(text))).collect())
    blocks = {p: 1 + int(n or 0) // BLOCK_BYTES for p, n in sizes.items()}
    ranges = max(1, sum(blocks.values()))
    bits = min(64, 10 + max(model.tokens, sum(int(n or 0) for n in sizes.values()) // 4).bit_length())
    # Rows are told apart by all their columns, so that copies of a text spread over blocks.
    in_part = F.lit(1)
    for p, n in blocks.items():
        in_part = F.when(parts == p, n).otherwise(in_part)
    number = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]), in_part) * 3 + parts
    rows = docs.select(F.struct(*_rest(docs, text)).alias("doc"), F.col(text).alias("text"),
                       parts.alias("part"), number.cast("long").alias("block"))

    path = scratch_path(spark, "counts")
    (rows.select("block", "part", "text").groupBy("block").applyInArrow(
        ask(bits, ranges), "block long, part int, order int, range int, n long, grams binary, times binary")
     .groupBy("order", "range").applyInArrow(
        answer, "block long, order int, range int, n long, fit binary, both binary").write.parquet(path))
    answers = spark.read.parquet(path)

    def judge(texts: pa.Table, counts: pa.Table) -> pa.Table:
        block = Block(texts["text"].combine_chunks(), bits)
        found, frequency = block.estimates(counts_of(counts, "fit"), model.drafted.value)
        return pa.Table.from_batches([judged(found, frequency, np.ones(len(frequency)), MIDDLE)])

    held_out = (rows.filter("part = 2").select("block", "text").groupBy("block")
                .cogroup(answers.filter("fit is not null").groupBy("block")))
    weights = mixture_weights(held_out.applyInArrow(judge, "code long, n double"), ORDERS,
                              32 * (ORDERS - 1), MIDDLE)
    whole = float(np.log10(model.tokens + ADDED * (model.distinct + 1)))

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        block, seen = Block(texts["text"].combine_chunks(), bits), counts_of(counts, "both")
        found, frequency = block.estimates(seen, model.final.value)
        mix = mixture(weights, found, frequency)
        simple = block.sums(np.log10(seen[0] + ADDED)[block.which[0]]) - block.sizes * whole
        known = block.sums((seen[0] > 0).astype(np.int64)[block.which[0]])
        return pa.table([texts["doc"], pa.array(block.sizes), pa.array(known), pa.array(simple),
                         pa.array(block.sums(np.log10(mix)))],
                        ["doc", "n_tokens", "n_known", "base_score", "score"])

    kind = StructType([rows.schema["doc"], *[StructField(c, LongType()) for c in ("n_tokens", "n_known")],
                       *[StructField(c, DoubleType()) for c in ("base_score", "score")]])
    return (rows.select("block", "doc", "text").groupBy("block")
            .cogroup(answers.select("block", "order", "range", "n", "both").groupBy("block"))
            .applyInArrow(score, kind))


def _rest(docs: DataFrame, text: str) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns if c != text]
