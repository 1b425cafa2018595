"""Benchmark passages against a plain search for windows, on texts made up for the test."""

import random
import re

import pytest

from boardlens.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_TO_Z = {i: i + 32 for i in range(65, 91)}
ITEMS = "item_id string, text string"


def words(text):
    return WORD.findall((text or "").translate(A_TO_Z))


def expected(text, items):
    own, hit, held = words(text), set(), set()
    for item, question in items:
        asked = words(question)
        size = min(dc.WINDOW, len(asked))
        for i in range(len(asked) - size + 1 if asked else 0):
            for at in range(len(own) - size + 1):
                if own[at:at + size] == asked[i:i + size]:
                    hit.update(range(at, at + size))
                    held |= {item} - {None}
    return len(own), sorted(hit), sorted(held)


def corpus():
    rng = random.Random(3)
    line = lambda n: " ".join(rng.choice(["Ä", "b", "C3", "dé", "e", "日本", "f"]) + str(rng.randrange(9))
                              for _ in range(n))
    items = [(f"i{k}", line(rng.randrange(1, 30) if k % 4 else 3 + k)) for k in range(24)]
    items += [("i1", "same id but another text of its own"), (None, "an item that has no id at all"),
              ("i30", None), ("i31", ""), ("i32", "?!"), items[5], ("twin", items[5][1])]
    texts = [None, "", "...", "Short", line(400)]
    for k in range(40):
        asked = [t for _, t in rng.sample(items, 3) if t]
        texts.append(" -- ".join([line(rng.randrange(20)), *[t.upper().replace(" ", ",  ") for t in asked],
                                  line(rng.randrange(20))]))
        cut = words(asked[0] if asked else "x")
        texts.append(line(4) + " " + " ".join(cut[1:12]) + " " + line(3))
    texts += [texts[7]] * 3 + [" ".join(filter(None, texts)) + " z" * 30_000]
    return texts, items


@pytest.mark.parametrize("block_bytes", [dc.BLOCK_BYTES, 300])
def test_passages(spark, block_bytes):
    texts, items = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, passages string, item_id int")
    found = dc.find_passages(docs, spark.createDataFrame(items, ITEMS), block_bytes=block_bytes)
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts[:-1]):
        got = rows[i].passages
        hit = [w for s in got.spans for w in range(s.first_word, s.last_word + 1)]
        assert (got.n_words, hit, got["items"]) == expected(text, items)
        for s in got.spans:
            assert words(text[s.start:s.end]) == words(text)[s.first_word:s.last_word + 1]
    assert rows[len(texts) - 1].passages.n_words > 30_000


@pytest.mark.parametrize("block_bytes", [dc.BLOCK_BYTES, 60])
def test_documents_and_passages_removed(spark, block_bytes):
    asked = "one two three four five six seven eight nine ten eleven"
    other = "what is the capital of the land of cakes and ale"
    items = spark.createDataFrame([("a", asked), ("b", other)], ITEMS)
    docs = spark.createDataFrame(
        [(1, f"Intro é: {asked.title()}! Then {other}? End."), (2, "clean text"), (3, None), (4, asked)],
        "doc_id long, text string")
    cut = {r.doc_id: r.text for r in dc.cut_passages(docs, items, block_bytes=block_bytes).collect()}
    assert cut == {1: "Intro é: ! Then ? End.", 2: "clean text", 3: None, 4: ""}
    kept = dc.drop_contaminated(docs, items, block_bytes=block_bytes)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "a b c")], ITEMS)
    assert dc.find_passages(docs.limit(0), items).count() == 0
    assert dc.drop_contaminated(docs, items.limit(0)).count() == 1
