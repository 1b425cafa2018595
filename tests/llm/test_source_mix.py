"""Shares, limits and reruns of the source mix, on documents made up for the tests."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from boardlens.llm import source_mix


def expected_targets(sizes):
    """Shares by weight; what exceeds three times a size goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_sources, left = {}, set(names), sum(sizes.values())
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if left * weight[s] / total > 3 * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_sources}
        target |= {s: 3 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_sources -= full
    return target


def documents(spark):
    rows = [(i, "w " * (1 + i * 37 % 40), ["hot", "hot", "mid", "rare", None, "b"][i % 6]
             if i % 50 else "tiny", "x") for i in range(1800)]
    rows += [(5000, None, "empty", "x"), (5001, "long " * 3000, "mid", "x"), (7, "w w", "hot", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, block string")


@pytest.fixture(scope="module")
def planned(spark):
    sized = documents(spark).select("doc_id", "source", source_mix.word_count("text").alias("size"))
    run = lambda: source_mix.assign(sized, source_mix.plan_mix(sized)).collect()
    return run(), run()


def test_targets_and_limits(planned):
    rows, again = planned
    assert sorted(map(str, rows)) == sorted(map(str, again))
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert len(r.mix.shards) <= 3 or r.size == 0
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * len(r.mix.shards)
        largest[r.source] = max(largest[r.source], r["size"])
    target = expected_targets(sizes)
    for r in rows:
        assert r.mix.source_size == sizes[r.source]
        assert r.mix.target == pytest.approx(target[r.source])
    for s in sizes:
        assert abs(taken[s] - target[s]) <= largest[s], s


def test_shards_share_the_blocks(planned):
    shards = defaultdict(int)
    for r in planned[0]:
        for s in r.mix.shards:
            shards[s] += r["size"]
    assert len(shards) == 2**source_mix.SHARD_BITS
    assert min(shards.values()) > 0.3 * max(shards.values())


def test_mixed_rows(spark, planned):
    docs = documents(spark)
    out = source_mix.mix(docs)
    assert out.columns == docs.columns
    copies = {(r.doc_id, r.source, r.words): r.n for r in out.groupBy(
        "doc_id", "source", source_mix.word_count("text").alias("words"))
        .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert copies == {(r.doc_id, r.source, r["size"]): len(r.mix.shards)
                      for r in planned[0] if r.mix.shards}


def test_empty_table(spark):
    assert source_mix.mix(documents(spark).limit(0)).count() == 0
