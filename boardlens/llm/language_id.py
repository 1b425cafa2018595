"""Language identification by multinomial naive Bayes over hashed character n-grams.

Learning counts the n-grams of 1 to 3 lower-case characters of every labelled text
by language; tasks add up their own texts first, so only counts are shuffled.  The
matrix of log probabilities, one column of ``BUCKETS`` cells per language, goes to
all executors, and texts are scored in batches.

Texts that are null or hold no letter are ``und`` with score 0, as is every text if
nothing was learned.  Languages that score alike give the one first in order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.llm.arrays import row_slices

BUCKETS = 2**15
SMOOTHING = 0.5              # added to every count
SLICE_CHARS = 500_000
UNKNOWN = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def gram_buckets(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For n = 1, 2, 3 the bucket of the n-gram at each character, and the texts' bounds.

    A blank stands before each text and two after it; n-grams that start at the last
    two would reach into the next text, so the bounds (start, end, start, ...) end before.
    """
    padded = [f" {t.lower()}  " for t in texts]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) for t in padded])
    mixed, grams = np.zeros(len(chars), np.uint32), []
    for n, factor in enumerate(_FACTORS):
        mixed = mixed[:len(chars) - n] * np.uint32(31) + (chars[n:] + np.uint32(n)) * factor
        grams.append(((mixed ^ (mixed >> np.uint32(15))) * _FACTORS[0]) >> np.uint32(17))
    bounds = np.empty(2 * len(padded), np.int64)
    bounds[0::2] = np.concatenate([[0], ends[:-1]])
    bounds[1::2] = ends - 2
    return grams, bounds


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    sizes = np.asarray(pc.binary_length(texts), np.int64)
    for first, last in row_slices(np.concatenate([[0], np.cumsum(sizes)]), SLICE_CHARS):
        yield texts[first:last].to_pylist()


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-gram buckets by language over all texts of a task."""
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            own = batch["text"].filter(pc.equal(batch["lang"], lang))
            for texts in _slices(own):
                for grams in gram_buckets(texts)[0]:
                    counts[lang] += np.bincount(grams, minlength=BUCKETS)
    for lang, of_lang in counts.items():
        used = np.flatnonzero(of_lang)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()),
             pa.array(of_lang[used], pa.int64())], ["lang", "bucket", "n"])


@dataclass
class LanguageModel:
    """Languages in order and their log probabilities, one row per language."""

    languages: list[str]
    log_probs: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Log likelihood of each text (rows) in each language (columns)."""
        grams, bounds = gram_buckets(texts)
        out = np.zeros((len(texts), len(self.languages)))
        for k, log_prob in enumerate(self.log_probs):
            for n, of_n in enumerate(grams):
                # A cell more, since the last bound may lie at the end.
                values = np.append(log_prob[of_n], np.zeros(n + 1, np.float32))
                out[:, k] += np.add.reduceat(values, bounds, dtype=np.float64)[0::2]
        return out

    def predict(self, texts: pa.Array) -> pa.Array:
        best, sure = [np.zeros(0, int)], [np.zeros(0)]
        for part in _slices(texts.fill_null("")):
            scores = self.scores(part)
            odds = np.exp(scores - scores.max(axis=1, keepdims=True))
            best.append(scores.argmax(axis=1))
            sure.append(1 / odds.sum(axis=1))
        names = pa.array(self.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(sure))],
                                          ["lang", "score"])


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Counts all labelled texts; rows without text or language teach nothing."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = (rows.mapInArrow(count_grams, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    # At most BUCKETS rows per language come back.
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    matrix = np.full((len(languages), BUCKETS), SMOOTHING)
    row = {name: i for i, name in enumerate(languages)}
    matrix[[row[x] for x in counts["lang"].to_pylist()], counts["bucket"]] += counts["n"]
    return LanguageModel(languages, np.log(
        matrix / matrix.sum(axis=1, keepdims=True)).astype(np.float32))


def language(spark: SparkSession, model: LanguageModel, text: Column | str) -> Column:
    """Struct of ``lang`` and ``score``, its share of the likelihood of all languages."""
    text = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    shared = spark.sparkContext.broadcast(model)
    predict = F.arrow_udf(lambda texts: shared.value.predict(texts), "lang string, score double")
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)
