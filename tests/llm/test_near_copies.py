"""Groups of near copies against a comparison of all pairs, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from boardlens.llm import near_copies
from boardlens.llm.arrays import text_bytes


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)) if words)


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    shared = sum((a & b).values())
    return shared / max(1, sum(a.values()) + sum(b.values()) - shared)


def corpus(seed=1):
    """Originals with copies in which some words changed; one original has very many."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    texts = []
    for copies in [60, 3, 3, 2, 2, 1, 1, 1, *[0] * 20]:
        original = [word() for _ in range(rng.randrange(60, 300))]
        texts.append(" ".join(original))
        for _ in range(copies):
            changed = list(original)
            for _ in range(rng.randrange(0, 1 + len(original) // 45)):
                changed[rng.randrange(len(changed))] = word()
            texts.append(" ".join(changed))
    return texts + [texts[0], texts[0].upper(), None, "", "!!!", "???", "short text", "Short, text",
                    "a a a a a a a a a a", "a a a a a a a a a a a a a a a a a a a a a a", "x " * 30_000]


def expected_groups(texts):
    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if (a or "") == (texts[j] or "") or jaccard(a, texts[j]) >= near_copies.SIMILARITY:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("cell", [8000, 20])
def test_groups(spark, monkeypatch, cell):
    monkeypatch.setattr(near_copies, "CELL_ROWS", cell)
    texts = corpus()
    df = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)],
                               "doc_id long, text string, id string, n int")
    rows = {r.doc_id: r for r in near_copies.near_copy_groups(df).collect()}
    groups = expected_groups(texts)
    assert [rows[i].group_id for i in range(len(texts))] == groups
    sizes = Counter(groups)
    assert all(rows[i].group_size == sizes[g] and rows[i].kept == (i == g)
               for i, g in enumerate(groups))
    if cell == 8000:
        kept = near_copies.drop_near_copies(df)
        assert kept.columns == df.columns
        assert {r.doc_id for r in kept.collect()} == set(groups)


def test_links_inside_a_crowd_of_related_texts(spark, monkeypatch):
    """Forms that are filled in differently are no copies, but some came again with corrections."""
    monkeypatch.setattr(near_copies, "CELL_ROWS", 60)
    rng = random.Random(4)
    form, texts = [f"f{i}" for i in range(182)], []
    for i in range(150):
        filled = form + [f"w{rng.randrange(9000)}" for _ in range(28)]
        corrected = [f"c{i}" if at in (20, 70, 120, 190) else w for at, w in enumerate(filled)]
        texts += [" ".join(filled), " ".join(corrected)][:1 + i % 2]
    rng.shuffle(texts)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(df).collect()}
    assert [rows[i] for i in range(len(texts))] == expected_groups(texts)


def test_each_copy_is_found_among_hundreds_of_lookalikes(spark, monkeypatch):
    """Pages of one template are 0.79 alike and no copies; a corrected page is 0.82 like its own."""
    monkeypatch.setattr(near_copies, "CELL_ROWS", 100)
    rng = random.Random(6)
    template, texts = [f"t{i}" for i in range(186)], {}
    for i in range(400):
        page = template + [f"w{rng.randrange(90_000)}" for _ in range(24)]
        texts[i] = " ".join(page)
        if i < 100:
            texts[1000 + i] = " ".join(f"c{i}" if at in (190, 195, 200, 205) else w
                                       for at, w in enumerate(page))
    assert jaccard(texts[0], texts[1]) < near_copies.SIMILARITY < jaccard(texts[0], texts[1000])
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(df).collect()}
    assert rows == {i: i % 1000 for i in texts}


@pytest.fixture
def verified_pairs(monkeypatch):
    """Numbers of pairs whose whole texts are compared."""
    seen, verified = [], near_copies.verified

    def counted(pairs, *args):
        seen.append(pairs.count())
        return verified(pairs, *args)

    monkeypatch.setattr(near_copies, "verified", counted)
    return seen


def test_pairs_grow_with_the_texts_of_a_large_group(spark, verified_pairs):
    rng = random.Random(8)
    original, texts = [f"w{i}" for i in range(120)], []
    for i in range(3000):
        changed = list(original)
        changed[rng.randrange(120)] = f"c{i}"
        texts.append(" ".join(changed))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.group_id for r in near_copies.near_copy_groups(df).collect()} == {0}
    assert sum(verified_pairs) < 2 * len(texts)


def test_long_pages_of_one_template_are_not_compared_pair_by_pair(spark, verified_pairs):
    """Pages of 6,000 words that are 0.74 alike share buckets but are no copies."""
    rng = random.Random(9)
    template, texts = [f"t{i}" for i in range(5100)], []
    for i in range(150):
        texts.append(" ".join(template + [f"w{rng.randrange(10**9)}" for _ in range(900)]))
    assert 0.73 < jaccard(texts[0], texts[1]) < 0.76
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    assert len({r.group_id for r in near_copies.near_copy_groups(df).collect()}) == len(texts)
    assert sum(verified_pairs) < 4 * len(texts)


def test_parities_never_rule_out_a_link():
    texts = corpus(4)
    odd = [np.frombuffer(x, np.uint64) for x in near_copies.sign(pa.array(texts)).field("odd").to_pylist()]
    for a, b, x, y in zip(texts, texts[1:], odd, odd[1:]):
        while len(x) != len(y):
            x, y = sorted((x, y), key=len)
            y = y[:len(y) // 2] ^ y[len(y) // 2:]
        a, b = shingles(a), shingles(b)
        assert np.bitwise_count(x ^ y).sum() <= sum((a - b).values()) + sum((b - a).values())


def test_similarity_is_exact():
    texts = corpus(2)
    right = texts[1:] + texts[:1]
    got = near_copies.similarity(pa.array(texts), pa.array(right)).to_pylist()
    assert got == pytest.approx([jaccard(a, b) for a, b in zip(texts, right)])


def test_signatures_estimate_similarity():
    texts = [t for t in corpus(3)[:61]]
    data, starts = text_bytes(pa.array(texts))
    sketches = near_copies.signatures(*near_copies.multisets(*near_copies.shingles(data, starts)), len(texts))
    alike = lambda a, b: (a == b).mean()
    off = [alike(sketches[0], s) - jaccard(texts[0], t) for s, t in zip(sketches, texts)]
    assert abs(sum(off) / len(off)) < 0.08 and max(map(abs, off)) < 0.2


def test_repeated_rows_and_empty_table(spark):
    kind = "doc_id long, text string"
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "c")], kind)
    found = sorted((str(r.doc_id), r.group_size, r.kept)
                   for r in near_copies.near_copy_groups(rows).collect())
    assert found == [("1", 3, True), ("1", 3, True), ("2", 1, True), ("None", 3, False)]
    assert near_copies.near_copy_groups(rows.limit(0)).count() == 0
