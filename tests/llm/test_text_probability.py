"""Counts and simple scores against a plain version; the model on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from boardlens.llm import text_probability as tp


def corpus():
    rng = random.Random(4)
    syllables = "ka lo mi ren sta tor ül ê".split()
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.choice([1, 1, 2, 3, 4, 5])))
    texts = [" ".join(word() for _ in range(rng.randrange(1, 60))) for _ in range(400)]
    return texts + [None, "", "  \t\n ", "KA ka Ka\x0bka", "new\xa0word", "ka " * 50_000, "ka lo", "ka lo"]


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low)


@pytest.mark.parametrize("size", [16_000_000, 3_000])
def test_counts_and_scores(spark, monkeypatch, size):
    monkeypatch.setattr(tp, "BLOCK_BYTES", size)    # one block, or many
    texts = corpus()
    rows = [(i, t, i % 5 and 1 + (i % 5 == 1), "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int, score string")
    model = tp.learn(docs)
    found = {r.doc.doc_id: r for r in tp.score_texts(docs, model).collect()}
    assert len(found) == len(texts)
    counts = Counter(w for _, t, part, _ in rows if part for w in [*words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    gain = 0
    for i, text, part, _ in rows:
        tokens = [*words(text), None]
        simple = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert found[i].n_tokens == len(tokens)
        assert found[i].n_known == sum(counts[w] > 0 for w in tokens)
        assert found[i].base_score == pytest.approx(simple, rel=1e-9)
        assert found[i].score < 0 and math.isfinite(found[i].score)
        gain += (found[i].score - simple) * (part == 0 and len(tokens) < 1000)
    assert gain > 0
    # Probabilities of all words that were seen, and of the unknown word, add up to 1.
    known = [((w or "").encode(), n) for w, n in counts.items()] + [(b"never seen", 0)]
    chances = model.final.value.of(pa.array([w for w, _ in known]), np.array([n for _, n in known]))
    assert chances.sum() == pytest.approx(1, abs=1e-3)


def test_word_order_counts(spark):
    """Texts of a made-up language in which each word mostly tells the next one."""
    rng = random.Random(8)
    after = {f"w{i}": [f"w{(i * 7 + k) % 50}" for k in (1, 2)] for i in range(50)}

    def text():
        words = [f"w{rng.randrange(50)}"]
        while len(words) < 30:
            words.append(rng.choice(after[words[-1]]))
        return words

    rows = [(i, " ".join(text()), 1 + (i % 5 == 0)) for i in range(400)]
    new = [text() for _ in range(20)]
    rows += [(1000 + i, " ".join(t), 0) for i, t in enumerate(new)]
    rows += [(2000 + i, " ".join(rng.sample(t, len(t))), 0) for i, t in enumerate(new)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int")
    found = {r.doc.doc_id: r for r in tp.score_texts(docs, tp.learn(docs)).collect()}
    for i in range(20):
        right, shuffled = found[1000 + i], found[2000 + i]
        assert right.base_score == pytest.approx(shuffled.base_score)
        assert right.score > shuffled.score + 5
        assert right.score > right.base_score + 20


def test_orders_are_distributions():
    """After any context, the estimates of all words that may follow add up to 1."""
    texts = pa.array(["a b a c", "a b", "b a", None, "a b a b"])
    block = tp.Block(texts, 40)
    seen = [np.bincount(w).astype(float) for w in block.which]
    spelling = tp.Spelling(np.zeros(0, int), np.zeros(0, int))
    found, _ = block.estimates(seen, tp.WordChances(spelling, 1.0, 0.0, len(block.which[0]), len(texts)))
    tokens = [t for text in texts.to_pylist() for t in [*words(text), None]]
    history = []
    for text in texts.to_pylist():
        before = ["<", "<"]
        for t in [*words(text), None]:
            history.append((tuple(before[-2:]), t))
            before.append(t)
    assert len(tokens) == found.shape[1]
    for order in (1, 2):
        totals = Counter()
        for (context, t), p in dict(zip(((h[-order:], t) for h, t in history), found[order])).items():
            totals[context] += p
        assert all(total == pytest.approx(1) for total in totals.values())


def test_spelling_is_a_distribution():
    cells, _ = tp.spell(pa.array([b"kalo", b"kami", b"k", b""]))
    used, counts = np.unique(cells, return_counts=True)
    model = tp.Spelling(used, counts)
    after_k = pa.array([b"k" + bytes([b]) for b in range(1, 256)] + [b"k"])
    of_all, word = tp.spell(after_k)
    found, frequency = model.estimates(of_all)
    second = np.flatnonzero(np.concatenate([[False], word[1:] == word[:-1]])
                            & ~np.concatenate([[False, False], word[2:] == word[:-2]]))
    assert (found[:, second].sum(axis=1)) == pytest.approx(1, abs=1e-4)


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, part int")
    assert tp.score_texts(empty, tp.learn(empty)).count() == 0
