"""Alignment against the tokenizer libraries and a plain search for common ends."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from boardlens.llm import token_alignment as ta
from boardlens.llm.byte_bpe import ByteBpe, read_ranks

TEXTS = [None, "", " ", "a", "Hello  world, it's 2024!\n\n  done ", "äöü ß été", "日本語の文章。" * 40,
         "a" * 3000, "\x00\x1c \x85 \xa0x", "é \U0001f600\U0001f600", "a▁b is not given back",
         "repeated words", "repeated words", "<|endoftext|> <s> </s> <unk> <0x41>", "the cat, the dog " * 3000]


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def aligner():
    ranks, model = ta.default_vocabularies()
    with open(model, "rb") as file:
        return ta.Aligner(ByteBpe(read_ranks(ranks)), file.read())


def plain(text, libraries):
    """Groups of token ids, cut where the bytes of both sides' tokens end together."""
    a, b = libraries
    # The byte-level vocabulary writes each byte as one character: printable ones as they are.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in shown}
    byte |= {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}
    if not text:
        return []
    sides = [[(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
             [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
               else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
        return []
    ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in sides]
    groups, start = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        stop = [e.index(end, s) + 1 for e, s in zip(ends, start)]
        groups.append([[i for i, _ in side[x:y]] for side, x, y in zip(sides, start, stop)])
        start = stop
    return groups


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def test_columns(spark, libraries):
    alignment = ta.Alignment(spark, *ta.default_vocabularies())
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, links string")
    aligned = df.select("doc_id", alignment.align("text").alias("s"),
                        alignment.groups("text").alias("groups")).select("doc_id", "groups", "s.*").cache()
    counts = alignment.count_links(aligned.select("links"))
    rows = aligned.select("*", alignment.weigh(counts, "links").alias("w")).orderBy("doc_id").collect()
    expected = [plain(t, libraries) for t in TEXTS]
    assert [r.groups for r in rows] == [written(g) for g in expected]
    assert [r.groups_sha256 for r in rows] == [sha256(r.groups.encode()).hexdigest() for r in rows]
    assert not expected[10] and expected[13]
    links = [[(a[-1], b[-1]) for a, b in groups] for groups in expected]
    total, best = Counter(x for row in links for x in row), defaultdict(int)
    for (_, b), n in total.items():
        best[b] = max(best[b], n)
    assert {(r.a, r.b): (r.n, r.best) for r in counts.collect()} == {
        x: (n, n == best[x[1]]) for x, n in total.items()}
    for row, groups, own in zip(rows, expected, links):
        assert (row.n_a, row.n_b, row.n_groups) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert (row.w.n_best, row.w.count_sum) == (
            sum(total[x] == best[x[1]] for x in own), sum(total[x] for x in own))


def test_overlap_ranges(spark, aligner):
    alignment = ta.Alignment(spark, *ta.default_vocabularies())
    texts = [None, "", "Hello  wörld, it's 2024!", "日本 unbelievable", "a▁b", "abc"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").orderBy("n").select(
        alignment.overlap("text").alias("o")).collect()
    for text, row in zip(texts, rows):
        a, _, b, _ = aligner._tokens(pa.array([text or ""]))
        begins = [[0, *np.cumsum(v.sizes[ids]).tolist()] for v, ids in ((aligner.tokens_a, a), (aligner.tokens_b, b))]
        spans = [list(zip(x, x[1:])) for x in begins]
        expected = [[j for j, (s, e) in enumerate(spans[1]) if s < end and start < e] for start, end in spans[0]]
        assert [(r.first, r.last) for r in row.o] == [(x[0], x[-1]) for x in expected]


def test_empty_table(spark):
    alignment = ta.Alignment(spark, *ta.default_vocabularies())
    none = spark.createDataFrame([], "text string").select(alignment.align("text").alias("s"))
    links = none.select("s.links")
    assert links.select(alignment.weigh(alignment.count_links(links), "links")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=200), min_size=1, max_size=5))
def test_any_text(aligner, libraries, texts):
    assert aligner.groups(pa.array(texts)).to_pylist() == [
        written(plain(t, libraries)) for t in texts]


ASCENDING = st.sets(st.integers(1, 300)).map(lambda s: np.array(sorted(s), np.int64))


@given(ASCENDING, ASCENDING)
def test_galloping(a, b):
    assert ta.gallop(a, b).tolist() == np.searchsorted(b, a).tolist()
    i, j = ta.common_ends(a, b)
    assert a[i].tolist() == b[j].tolist() == sorted({*a.tolist()} & {*b.tolist()})


@given(ASCENDING, ASCENDING)
def test_overlapping_tokens(a, b):
    end = 301
    a, b = np.append(a, end), np.append(b, end)
    first, last = ta.overlaps(a, b)
    begin_a, begin_b = np.append(0, a[:-1]), np.append(0, b[:-1])
    for i in range(len(a)):
        shared = [j for j in range(len(b)) if begin_b[j] < a[i] and begin_a[i] < b[j]]
        assert (first[i], last[i]) == (shared[0], shared[-1])
