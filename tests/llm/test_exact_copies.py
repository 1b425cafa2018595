"""Groups of equal texts against a dictionary of texts."""

from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest

from boardlens.llm import exact_copies

LONG = "".join(f"sentence {i * i} of a long text. " for i in range(9000))
DOCS = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (6, LONG), (7, LONG), (8, LONG + "x"),
        (9, "x" + LONG), (10, "a" * 70_000), (11, "a" * 70_000), (12, "A"), (13, "a "),
        (14, "twice"), (14, "twice"), (14, "other"), (None, "a"), (None, "alone")]


def expected(docs):
    groups = defaultdict(list)
    for key, text in docs:
        groups[text or ""].append(key)
    rows = []
    for key, text in docs:
        group = groups[text or ""]
        keep = max((k for k in group if k is not None), default=None)
        rows.append((key, keep, len(group), key == keep, sha256((text or "").encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("clash", [False, True])
def test_groups(spark, monkeypatch, clash):
    if clash:     # identifiers that are not unique must give way to the digests
        real = exact_copies.F.xxhash64
        monkeypatch.setattr(exact_copies.F, "xxhash64", lambda *c: real(*c) % 2)
    df = spark.createDataFrame(DOCS, "doc_id long, text string")
    rows = [tuple(r) for r in exact_copies.copy_groups(df).collect()]
    assert sorted(rows, key=str) == sorted(expected(DOCS), key=str)


def test_drop_copies_keeps_columns(spark):
    rows = [(k, t, i, "r") for i, (k, t) in enumerate(DOCS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept int, recipe string")
    out = exact_copies.drop_copies(df)
    assert out.columns == df.columns
    keep = {i for i, row in enumerate(expected(DOCS)) if row[3]}
    assert {r.kept for r in out.collect()} == keep


def test_equal_passages_are_cut_alike():
    first, second = exact_copies.chunk_digests(pa.array([LONG, "an inserted start " + LONG])).to_pylist()
    assert len(set(first) & set(second)) > 0.9 * len(first)


def test_empty_table(spark):
    assert exact_copies.copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
