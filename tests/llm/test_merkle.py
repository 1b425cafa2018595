"""Manifests against a tree built plainly in one place, on rows made up for the test."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from boardlens.llm import merkle

ROWS = "doc_id long, text string, source string, tree string"


def joined(digests):
    return sha256("".join(digests).encode()).hexdigest()


def leaf(row):
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    return joined(part(v) for v in (row[0], row[1]))


def tree(leaves):
    """Root, and each leaf's siblings before and after it at every level."""
    proofs, nodes, under = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        for i, members in enumerate(under):
            run = i // 16 * 16
            for k in members:
                proofs[k].append((tuple(nodes[run:i]), tuple(nodes[i + 1:run + 16])))
        nodes = [joined(nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        under = [sum(under[i:i + 16], []) for i in range(0, len(under), 16)]
    return nodes[0], proofs


def expected(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups[row[2]].append(leaf(row))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree(groups[s]) for s in order}
    root, tops = tree([trees[s][0] for s in order])
    return {(s, digest): (trees[s][0], root, own + above)
            for s, above in zip(order, tops) for digest, own in zip(groups[s], trees[s][1])}


def found(df):
    chunks = lambda text: tuple(text[i:i + 64] for i in range(0, len(text), 64))
    return {(r.source, r.leaf): (r.subroot, r.root, [(chunks(s.before), chunks(s.after)) for s in r.proof])
            for r in df.collect()}


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16}, {"a": 17, None: 1}, {"hot": 4096 + 17, "b": 4096, "": 300, None: 257, "é": 1, "z": 2},
    {f"s{i}": 1 for i in range(40)}])
def test_every_proof(spark, sizes):
    rows, ids = [], iter(random.Random(5).sample(range(100_000), sum(sizes.values())))
    for source, n in sizes.items():
        rows += [(next(ids), "Ünï text" if k % 3 else None, source, "x") for k in range(n)]
    df = spark.createDataFrame(rows, ROWS).repartition(7)
    manifest = merkle.write_manifest(df, merkle.digest("doc_id", "text"), keep=("source", "tree"))
    proofs = manifest.proofs()
    assert proofs.columns == ["doc_id", "source", "tree", "leaf", "subroot", "root", "proof"]
    assert found(proofs) == expected(rows)
    assert merkle.Manifest(spark, manifest.path).root() == next(iter(expected(rows).values()))[1]
    back = proofs.select((merkle.folded("leaf", "proof") == F.col("root")).alias("ok"),
                         (merkle.folded(F.sha2("leaf", 256), "proof") == F.col("root")).alias("forged"))
    assert back.distinct().collect() == [(True, False)]


def test_repeated_and_null_keys_do_not_depend_on_layout(spark):
    rows = [(1, "b", "s", ""), (1, "a", "s", ""), (1, "a", "s", ""), (None, "c", "s", ""), (2, None, None, "")]
    roots = {merkle.write_manifest(spark.createDataFrame(order, ROWS).repartition(n),
                                   merkle.digest("doc_id", "text")).root()
             for n, order in [(1, rows), (4, rows[::-1])]}
    assert roots == {next(iter(expected(rows).values()))[1]}


def test_no_two_rows_read_alike(spark):
    rows = [("1", "23"), ("12", "3"), (None, "23"), ("", "23"), ("-", "23"), ("1:1", None)]
    df = spark.createDataFrame(rows, "a string, b string").select(merkle.digest("a", "b"))
    assert df.distinct().count() == len(rows)


def test_empty_table(spark):
    manifest = merkle.write_manifest(spark.createDataFrame([], ROWS), merkle.digest("doc_id", "text"))
    assert manifest.root() is None and manifest.proofs().count() == 0


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 256, 300, 4096])
def test_positions_are_those_of_the_log(leaves):
    names = [f"{i:064x}" for i in range(leaves)]
    log = merkle.build(names, merkle.height(leaves))
    nodes = names
    for level in range(merkle.height(leaves) + 1):
        assert [log[merkle.position(level, i, leaves)] for i in range(len(nodes))] == nodes
        nodes = [joined(nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    assert merkle.position(merkle.height(leaves), 0, leaves) == len(log) - 1
