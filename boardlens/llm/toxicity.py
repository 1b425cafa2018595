"""Toxicity as a weighted finite-state grammar over clauses.

Insulting words come from labelled documents: word stems far more frequent in toxic
ones, then whole words shorter than a stem, where no stem explains the label.  A word automaton finds them in a text; the clause around each is then read by a
transducer that was composed from one for targets ("you", "they"), one for negation and
one for reported speech.  These raise or lower the weight of an insult or threat by where
it stands, so an accusation weighs more than a quoted or denied one; a threat word counts
only with a target in its clause, before or after it.  The weights' sum and their density in the text give the
probability, by a logistic curve fitted to the labelled documents.

Null and empty texts, and those without a match, get the share of toxic labels among
labelled texts without one.  With no toxic or no other label, every score is the share of
toxic labels (0 without labels).
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.session import ensure_checkpoint_dir

LABELLED_ROWS = 8_000        # labelled documents that the grammar is learned from, at most
TOXIC_FROM = 0.3             # score from which a document counts as toxic
STEM_LENGTHS = range(4, 9)
LEAST_TOXIC = 4              # toxic documents that a stem must occur in
LEAST_RATIO = 4.0            # times as frequent in toxic documents as in others
LEAST_TOLD = 9.0             # log-likelihood ratio against chance, among some 100,000 stems

# Context words of the grammar in the corpus's languages (English, German, French, Spanish).
TARGETS = "you your they them he she people du ihr euch dich sie tu vous toi ils elles ellos usted"
NEGATIONS = "not never no isn't aren't nicht kein keine nie pas jamais nunca jamás"
REPORTS = "said says wrote quoted called sagte schrieb disait écrit dijo escribió"
CONTEXT = frozenset(f"{TARGETS} {NEGATIONS} {REPORTS}".split())
# Stems, so that inflected forms count too.
THREATS = tuple("kill hurt destroy murder töt getöt vernicht tuer détrui matar destrui destruy".split())

WORD = re.compile(r"[^\W\d_]+(?:'[a-z]+)?")
CLAUSE_END = re.compile(r"[.!?;:\n]")


@dataclass
class Transducer:
    """Arcs from (state, symbol) to (next state, symbol written, factor); others copy."""

    arcs: dict = field(default_factory=dict)

    def step(self, state, symbol: str):
        return self.arcs.get((state, symbol), (state, symbol, 1.0))

    def compose(self, other: Transducer, symbols: list[str]) -> Transducer:
        """One transducer that writes what ``other`` makes of this one's output."""
        arcs, todo, seen = {}, [(0, 0)], {(0, 0): 0}
        while todo:
            a, b = pair = todo.pop()
            for symbol in symbols:
                next_a, middle, factor = self.step(a, symbol)
                next_b, written, more = other.step(b, middle)
                if (next_a, next_b) not in seen:
                    seen[next_a, next_b] = len(seen)
                    todo.append((next_a, next_b))
                arcs[seen[pair], symbol] = seen[next_a, next_b], written, factor * more
        return Transducer(arcs)


SYMBOLS = ["word", "insult", "threat", "target", "negation", "report"]


def clause_grammar() -> Transducer:
    """Composition of the target, negation and reported-speech transducers.

    A threat before any target is written as held: it counts once a target follows.
    """
    target = Transducer({(0, "target"): (1, "target", 1.0), (0, "threat"): (0, "held", 1.5),
                         (1, "insult"): (1, "insult", 1.5), (1, "threat"): (1, "threat", 1.5)})
    # A negation reaches over the next two words.
    negation = Transducer({(s, "negation"): (2, "negation", 1.0) for s in range(3)})
    for left in (1, 2):
        for symbol in ("word", "target", "report", "insult", "threat", "held"):
            factor = 0.5 if symbol in ("insult", "threat", "held") else 1.0
            negation.arcs[left, symbol] = left - 1, symbol, factor
    reported = Transducer({(0, "report"): (1, "report", 1.0), (1, "insult"): (1, "insult", 0.5),
                           (1, "threat"): (1, "threat", 0.5), (1, "held"): (1, "held", 0.5)})
    return target.compose(negation, SYMBOLS).compose(reported, SYMBOLS)


@dataclass
class Grammar:
    """Learned stems with their weights, and the curve from matches to a probability."""

    stems: dict[str, float]
    curve: list[float] | None = None
    base_rate: float = 0.0

    def matcher(self):
        """A function from a text to its matches: (start, end, weight)."""
        words = {w: kind for kind, listed in (("target", TARGETS), ("negation", NEGATIONS),
                                              ("report", REPORTS))
                 for w in listed.split()}
        finder = ahocorasick.Automaton()
        for stem in [*self.stems, *THREATS]:
            finder.add_word(stem, len(stem))
        if len(finder):
            finder.make_automaton()
        grammar = clause_grammar()

        def symbol(word: str) -> tuple[str, float]:
            longest = min(len(word), STEM_LENGTHS[-1])
            # A word shorter than a stem counts as a whole only.
            for size in range(longest, min(longest, STEM_LENGTHS[0]) - 1, -1):
                if (weight := self.stems.get(word[:size])) is not None:
                    return "insult", weight
            return words.get(word, "threat" if word.startswith(THREATS) else "word"), 1.0

        def matches(text: str) -> list[tuple[int, int, float]]:
            low, found, done = text.lower(), [], 0
            for last, size in finder.iter(low) if len(finder) else ():
                start = last - size + 1
                if start < done or start and low[start - 1].isalpha():
                    continue
                begin = done
                for end in CLAUSE_END.finditer(low, done, start):
                    begin = end.end()
                stop = CLAUSE_END.search(low, start)
                done = stop.end() if stop else len(low)
                state, held = 0, []
                for word in WORD.finditer(low, begin, done):
                    kind, weight = symbol(word[0])
                    state, written, factor = grammar.step(state, kind)
                    match = word.start(), word.end(), weight * factor
                    if written in ("insult", "threat"):
                        found.append(match)
                    elif written == "held":
                        held.append(match)
                    elif written == "target":
                        found += held
                        held = []
            return sorted(found)

        return matches

    def probability(self, weight: np.ndarray, length: np.ndarray) -> np.ndarray:
        if self.curve is None:
            return np.full(len(weight), self.base_rate)
        margin = features(weight, length) @ np.array(self.curve)
        return np.where(weight > 0, 1 / (1 + np.exp(-margin)), self.base_rate)


def features(weight: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Constant, the sum of weights and their density in the text, on log scales."""
    density = 1000 * weight / np.maximum(length, 1)
    return np.stack([np.ones(len(weight)), np.log1p(weight), np.log1p(density)], axis=1)


def stems_of(words: set[str]) -> set[str]:
    return {w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)}


def short_words(words: set[str]) -> set[str]:
    return {w for w in words - CONTEXT if len(w) < STEM_LENGTHS[0]}


def count_stems(batches: Iterator[pa.RecordBatch], forms: Callable[[set[str]], set[str]]
                ) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents of a task each of the words' forms occurs."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts[toxic].update(forms(set(WORD.findall((text or "").lower()))))
    # Only stems seen in a toxic document can be learned; the others are counted for these.
    stems = [*counts[1], *(s for s in counts[0] if s not in counts[1])]
    for first in range(0, len(stems), 50_000):
        part = stems[first:first + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.string())]
            + [pa.array([counts[k][s] for s in part], pa.int64()) for k in (1, 0)],
            ["stem", "toxic", "other"])


def choose_stems(rows: list, n_toxic: int, n_other: int) -> dict[str, float]:
    """Stems by how much they tell about the label; one that tells more bars its longer
    and shorter forms, and of equals the longest stays."""
    n = n_toxic + n_other

    def told(toxic: int, other: int) -> float:
        """Log-likelihood ratio of the stem and the label against independence."""
        cells = ((toxic, n_toxic), (other, n_other))
        rest = n - toxic - other
        return sum(a * math.log(a * n / ((toxic + other) * of)) for a, of in cells if a) + sum(
            (of - a) * math.log((of - a) * n / (rest * of)) for a, of in cells if of > a)

    telling = ((told(r.toxic, r.other), r) for r in rows)
    chosen: dict[str, float] = {}
    barred: set[str] = set()
    for _, row in sorted(((gain, r) for gain, r in telling if gain >= LEAST_TOLD),
                         key=lambda x: (-x[0], -len(x[1].stem), x[1].stem)):
        starts = {row.stem[:n] for n in STEM_LENGTHS if n <= len(row.stem)}
        if row.stem in barred or starts & chosen.keys():
            continue
        ratio = (row.toxic + 0.5) / (n_toxic + 1) / ((row.other + 0.5) / (n_other + 1))
        chosen[row.stem] = math.log(ratio)
        barred |= starts
    return chosen


def count_labels(sample: DataFrame) -> dict[int, int]:
    return defaultdict(int, {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()})


def telling_stems(sample: DataFrame, forms: Callable[[set[str]], set[str]]) -> dict[str, float]:
    """Weights of the forms that tell toxic documents of the sample from others."""
    count = count_labels(sample)
    if not count[0] or not count[1]:
        return {}
    ratio = (F.col("toxic") / count[1]) / ((F.col("other") + 0.5) / count[0])
    stems = (sample.mapInArrow(lambda batches: count_stems(batches, forms),
                               "stem string, toxic bigint, other bigint")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .filter((F.col("toxic") >= LEAST_TOXIC) & (ratio >= LEAST_RATIO)).collect())
    return choose_stems(stems, count[1], count[0])


def fit_curve(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Logistic regression by Newton steps with a small ridge."""
    beta, ridge = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (y - p) - ridge @ beta
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
    return beta.tolist()


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic", rows: int = LABELLED_ROWS) -> Grammar:
    """Learns from at most ``rows`` labelled documents, picked by a hash of their key."""
    ensure_checkpoint_dir(docs.sparkSession)
    picked = (labels.select(F.col(key).alias("label_key"), F.col(label).alias("toxic"))
              .filter("toxic in (0, 1) and label_key is not null")
              .orderBy(F.xxhash64("label_key"), "label_key").limit(rows))
    # ``picked`` holds at most ``rows`` small rows.
    sample = (docs.select(F.col(key).alias("doc_key"), F.col(text).alias("text"))
              .join(F.broadcast(picked), F.col("doc_key") == F.col("label_key"))
              .select("text", F.col("toxic").cast("int")).checkpoint())
    count = count_labels(sample)
    if not count[0] or not count[1]:
        return Grammar({}, base_rate=float(count[1] > 0))
    stems = telling_stems(sample, stems_of)
    left = sample.filter(_weigh(docs.sparkSession, Grammar(stems))("text")["weight"] == 0)
    grammar = Grammar(stems | telling_stems(left, short_words))
    seen = sample.select("toxic", _weigh(docs.sparkSession, grammar)("text").alias("m")).select(
        "toxic", "m.weight", "m.length").toPandas()
    hit, toxic = seen["weight"].to_numpy() > 0, seen["toxic"].to_numpy()
    grammar.base_rate = float((toxic[~hit].sum() + 0.5) / ((~hit).sum() + 1))
    if 0 < toxic[hit].sum():
        x = features(seen["weight"].to_numpy()[hit], seen["length"].to_numpy()[hit])
        grammar.curve = fit_curve(x, toxic[hit])
    return grammar


def _weigh(spark: SparkSession, grammar: Grammar):
    """Column function: score, sum of weights, text length and the matches of a text."""
    shared, kept = spark.sparkContext.broadcast(grammar), {}

    def weigh(texts: pa.Array) -> pa.Array:
        match = kept.setdefault("match", None) or shared.value.matcher()
        kept["match"] = match
        rows, lengths = [], []
        for text in texts:
            text = text.as_py() or ""
            rows.append([dict(zip(("start", "end", "weight"), m)) for m in match(text)])
            lengths.append(len(text))
        weight = np.array([sum(m["weight"] for m in row) for row in rows])
        score = shared.value.probability(weight, np.array(lengths))
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                   ("weight", pa.float64())]))
        return pa.StructArray.from_arrays(
            [pa.array(score), pa.array(weight, pa.float64()), pa.array(lengths, pa.int32()),
             pa.array(rows, kind)], ["score", "weight", "length", "matches"])

    return F.arrow_udf(weigh, "score double, weight double, length int, "
                              "matches array<struct<start: int, end: int, weight: double>>")


def toxicity(spark: SparkSession, grammar: Grammar, text: Column | str) -> Column:
    """Struct of ``score`` (0 to 1), ``weight``, ``length`` and ``matches`` with their places."""
    return _weigh(spark, grammar)(text)
