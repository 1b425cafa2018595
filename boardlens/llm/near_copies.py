"""Near-duplicate texts: BagMinHash signatures of word shingles, banded and verified.

A text is the multiset of its runs of ``SHINGLE`` lower-case words; two texts are linked
if the multisets' weighted Jaccard similarity is at least ``SIMILARITY``.

Signatures.  A shingle that occurs w times spans the weights 0 to w, which are laid out in
levels [0, 1), [1, 2), [2, 4), [4, 8) and so on.  On each level a Poisson process, drawn from
the shingle's hash, strikes the signature's components at rising values; strikes above w do
not count.  A component's lowest value is then shared by two texts with a chance equal to
their similarity.  Only strikes low enough to matter are drawn.

Links.  Texts that agree on all components of a band are candidates.  In small buckets all
pairs are.  In a crowded one the text that shares most crowded buckets is the hub, and each text is
compared with the greatest hub of its buckets, so the pairs grow with the texts, not with the
square of a group.  Candidates are verified on their whole texts, and linked texts form groups.

That leaves the links between groups.  In each crowded bucket the texts outside its largest
group are therefore compared with all others of the bucket, in cells of a bounded size.  They are
compared by parities: bit i tells whether the text has an odd number of shingles of class i.  Two
texts differ in at least as many shingles as bits, which rules out most pairs for certain, forms
filled in differently among them.  Longer texts have more classes, so this holds at any length.
First each text meets the likeliest one of every other group, which joins most groups that belong
together; then all other pairs of different groups are verified too.

Equal texts are one before all this.  Null counts as the empty text; texts without a word
are like equal texts only.  Texts shorter than a shingle are one shingle.  Rows that repeat a
key with the same text share their group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardlens.llm.arrays import (HASH_BASE, HASH_INVERSE, mixed, row_slices, span_hashes, text_bytes,
                                  word_spans)
from boardlens.operators.joins import broadcast_if_small
from boardlens.session import ensure_checkpoint_dir

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 5
COMPONENTS = BANDS * BAND_ROWS
SMALL_BUCKET = 8             # texts up to which a bucket gives all its pairs
CLASSES = 4                  # parities of a text for each of its shingles, at least
CELL_ROWS = 8_000            # texts on either side of a cell of comparisons between groups
CELL_SHINGLES = 50_000_000   # and their shingles, as parities take up to a byte for each
BROADCAST_ROWS = 200_000     # ids and labels that go to all tasks; more of them are shuffled

# Bytes of words: digits, lower-case letters and everything beyond ASCII.
_WORD_BYTES = np.array([chr(b).isdigit() or chr(b).islower() or b >= 128 for b in range(128)]
                       + [True] * 128)


def shingles(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle of lower-case texts given as bytes."""
    begins, ends = word_spans(data, starts, _WORD_BYTES)
    words = span_hashes(data, begins, ends)
    text = np.searchsorted(starts, begins, side="right") - 1
    count = np.bincount(text, minlength=len(starts) - 1)
    place = np.arange(len(words)) - (np.cumsum(count) - count)[text]
    first = place <= np.maximum(count[text] - SHINGLE, 0)
    hashes = np.zeros(len(words), np.uint64)
    padded = np.append(words, np.zeros(SHINGLE, np.uint64))
    for k in range(SHINGLE):
        there = place + k < count[text]
        hashes = np.where(there, hashes * HASH_BASE + padded[k:k + len(words)], hashes)
    return text[first], mixed(hashes[first])


def multisets(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text and how often they occur."""
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])])[:len(text)]
    at = np.flatnonzero(new)
    return text[at], hashes[at], np.diff(np.append(at, len(text)))


def signatures(text: np.ndarray, item: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """BagMinHash values of ``n`` texts, infinite for those without a shingle."""
    lowest = np.full(n * COMPONENTS, np.inf)
    total = np.bincount(text, weight, minlength=n)
    levels = []
    low, high = 0, 1
    while len(text) and low < weight.max():
        reach = np.flatnonzero(weight > low)
        levels.append((reach, np.full(len(reach), low), np.full(len(reach), high)))
        low, high = high, 2 * high
    todo, limit = total > 0, np.log(COMPONENTS) + 3
    while todo.any():
        for level, (reach, low, high) in enumerate(levels):
            keep = todo[text[reach]]
            reach, low, high = reach[keep], low[keep], high[keep]
            seed = mixed(item[reach] ^ np.uint64(level))
            value, bound = np.zeros(len(reach)), limit / total[text[reach]]
            rate = COMPONENTS * (high - low)
            while len(reach):
                seed = mixed(seed + HASH_BASE)
                value = value - np.log((seed >> np.uint64(11)).astype(float) * 2.0**-53
                                       + 2.0**-54) / rate
                live = value <= bound
                reach, low, high, seed, value, bound, rate = (
                    x[live] for x in (reach, low, high, seed, value, bound, rate))
                draw = mixed(seed ^ HASH_INVERSE)
                struck = (draw % np.uint64(COMPONENTS)).astype(np.int64)
                height = low + (draw >> np.uint64(32)).astype(float) * 2.0**-32 * (high - low)
                counts = height < weight[reach]
                np.minimum.at(lowest, text[reach][counts] * COMPONENTS + struck[counts],
                              value[counts])
        # Values over the limit were not drawn: texts with a component left go on.
        todo &= np.isinf(lowest.reshape(n, COMPONENTS)).any(axis=1)
        limit *= 2
    return lowest.reshape(n, COMPONENTS)


def parities(text: np.ndarray, item: np.ndarray, weight: np.ndarray, n: int) -> list[np.ndarray]:
    """For ``n`` texts, whether the number of shingles in each class is odd, as bits.

    Repeated shingles count as different ones, so differing bits never outnumber the shingles
    that one of two texts has more often than the other.  The number of 64-bit words is a power of
    two, and the halves of a text's bits, one laid over the other, are its bits for half the classes.
    """
    size = np.bincount(text, weight, minlength=n)
    words = 1 << np.ceil(np.log2(np.maximum(size * CLASSES / 64, 1))).astype(np.int64)
    starts = np.cumsum(words) - words
    nth = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    code = mixed(np.repeat(item, weight) + nth.astype(np.uint64) * HASH_BASE)
    text = np.repeat(text, weight)
    bits = np.zeros(words.sum(), np.uint64)
    place = starts[text] + ((code >> np.uint64(6)).astype(np.int64) & (words[text] - 1))
    np.bitwise_xor.at(bits, place, np.uint64(1) << (code & np.uint64(63)))
    return np.split(bits, starts[1:])


def sign(texts: pa.Array) -> pa.Array:
    """Band keys, the number of shingles and their parities of every text."""
    data, starts = text_bytes(pc.utf8_lower(texts))
    bands, sizes, odd = [], [], []
    for first, last in row_slices(starts):
        part = data[starts[first]:starts[last]]
        sets = multisets(*shingles(part, starts[first:last + 1] - starts[first]))
        found = signatures(*sets, last - first)
        codes = mixed(found.view(np.uint64))
        keys = np.zeros((last - first, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(BAND_ROWS):
            keys = mixed(keys * HASH_BASE + codes[:, k::BAND_ROWS])
        some = np.isfinite(found[:, 0])
        bands += [row if ok else [] for row, ok in zip(keys.view(np.int64).tolist(), some)]
        sizes += np.bincount(sets[0], sets[2], minlength=last - first).astype(np.int64).tolist()
        odd += [row.tobytes() for row in parities(*sets, last - first)]
    return pa.StructArray.from_arrays(
        [pa.array(bands, pa.list_(pa.int64())), pa.array(sizes, pa.int64()), pa.array(odd, pa.binary())],
        ["bands", "size", "odd"])


def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of the texts of each pair."""
    out = []
    for pair in zip(*(row_sets(side) for side in (left, right))):
        (a, n), (b, m) = pair
        _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        shared = np.minimum(n[i], m[j]).sum()
        out.append(shared / max(1, n.sum() + m.sum() - shared))
    return pa.array(out, pa.float64())


def row_sets(texts: pa.Array):
    """Distinct shingle hashes and counts of each text."""
    data, starts = text_bytes(pc.utf8_lower(texts))
    for first, last in row_slices(starts):
        part = data[starts[first]:starts[last]]
        text, item, count = multisets(*shingles(part, starts[first:last + 1] - starts[first]))
        ends = np.searchsorted(text, np.arange(last - first + 1))
        for a, b in zip(ends[:-1], ends[1:]):
            yield item[a:b], count[a:b]


def match_up(rows: pa.Table, every: bool) -> pa.Table:
    """Pairs of a cell's seeking texts and its other ones that may be links between groups.

    Unless ``every`` pair is wanted, a text meets the likeliest one of each other group.
    """
    rows = rows.sort_by("size")
    odd = [np.frombuffer(bits, np.uint64) for bits in rows["odd"].to_pylist()]
    label = np.unique(np.array(rows["label"].to_pylist(), object), return_inverse=True)[1]
    size, seeks = np.asarray(rows["size"]), np.asarray(rows["seeks"])
    # Texts with equally many parities lie side by side: their bits as they are, and in half.
    words, classes = np.array([len(bits) for bits in odd]), []
    for width in np.unique(words[~seeks]).tolist():
        others = np.flatnonzero(~seeks & (words == width))
        whole = np.stack([odd[j] for j in others])
        half = whole[:, :width // 2] ^ whole[:, width // 2:]
        classes.append((width, others, size[others], whole, half))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in np.flatnonzero(seeks):
        for width, others, sizes, whole, half in classes:
            # Similar texts have similar sizes and differ in few shingles.
            a = np.searchsorted(sizes, np.floor(size[i] * SIMILARITY))
            b = np.searchsorted(sizes, np.ceil(size[i] / SIMILARITY), side="right")
            if a >= b:
                continue
            own, its = odd[i], whole
            if width > len(own):
                its = half
            elif width < len(own):
                own = own[:width] ^ own[width:]
            differ = np.bitwise_count(its[a:b] ^ own).sum(axis=1, dtype=np.int64)
            most = (1 - SIMILARITY) / (1 + SIMILARITY) * (sizes[a:b] + size[i]) + 1e-6
            near = np.flatnonzero((differ <= most) & (label[others[a:b]] != label[i]))
            if not every:
                near = near[np.argsort(differ[near] / most[near], kind="stable")]
                near = near[np.unique(label[others[a:b][near]], return_index=True)[1]]
            left.append(np.full(len(near), i))
            right.append(others[a:b][near])
    return pa.table({"a": rows["id"].take(pa.array(np.concatenate(left))),
                     "b": rows["id"].take(pa.array(np.concatenate(right)))})


def in_order(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def shared_buckets(texts: DataFrame) -> DataFrame:
    """Each text's buckets that hold others too, with their number of texts ``n``."""
    filed = texts.select("id", "size", F.explode("bands").alias("bucket"))
    shared = filed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return filed.join(shared, "bucket")


def candidates(placed: DataFrame) -> DataFrame:
    """Pairs of text ids worth comparing first."""
    small = placed.filter(F.col("n") <= SMALL_BUCKET)
    pairs = (small.groupBy("bucket").agg(F.array_sort(F.collect_list("id")).alias("ids"))
             .select("ids", F.posexplode("ids").alias("i", "a"))
             .select("a", F.explode(F.slice("ids", F.lit(1), F.col("i"))).alias("b")))

    # A text has at most one bucket for each band, so its buckets fit a row.
    crowded = placed.filter(F.col("n") > SMALL_BUCKET).groupBy("id").agg(
        F.sum(F.log2("n")).alias("central"), F.collect_list("bucket").alias("buckets"))
    filed = crowded.select("id", F.explode("buckets").alias("bucket"),
                           F.struct("central", "id").alias("rank"))
    hubs = filed.groupBy("bucket").agg(F.max("rank").alias("hub"))
    to_hub = (filed.join(hubs, "bucket").groupBy("id").agg(F.max("hub").alias("hub"))
              .select(F.col("id").alias("a"), F.col("hub.id").alias("b")).filter("a <> b"))
    return in_order(pairs.union(to_hub)).distinct()


def candidates_between(placed: DataFrame, texts: DataFrame, labels: DataFrame, every: bool) -> DataFrame:
    """Likely pairs of different groups in crowded buckets; ``labels`` has the linked texts' groups."""
    crowded = (placed.filter(F.col("n") > SMALL_BUCKET)
               .join(broadcast_if_small(labels, BROADCAST_ROWS), "id", "left")
               .withColumn("label", F.coalesce("label", "id")))
    blocks = lambda n, size: F.greatest(F.ceil(n / CELL_ROWS), F.ceil(size / CELL_SHINGLES))
    n, size = F.sum("n"), F.sum("size")
    largest = (crowded.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"), size.alias("size"))
               .groupBy("bucket").agg(
                   F.max(F.struct("n", "label", "size")).alias("main"), n.alias("n"), size.alias("size"))
               .filter("n > main.n").select(
                   "bucket", F.col("main.label").alias("main"), blocks(F.col("n"), F.col("size")).alias("rows"),
                   blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("columns")))
    # A grid of cells: its rows are blocks of the bucket, its columns blocks of those outside.
    every_one = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id", "bucket"), F.col(n))
    members = crowded.select("bucket", "id", "label").join(largest, "bucket").join(
        texts.select("id", "size", "odd"), "id")
    kept = ["bucket", "id", "label", "size", "odd"]
    cells = (members.select(*kept, F.lit(False).alias("seeks"), own("rows").alias("row"),
                            every_one("columns").alias("column"))
             .union(members.filter("label <> main").select(
                 *kept, F.lit(True), every_one("rows").alias("row"), own("columns"))))
    return in_order(cells.groupBy("bucket", "row", "column").applyInArrow(
        lambda rows: match_up(rows, every), "a binary, b binary")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked id and the smallest id of its group, by label passing and jumps."""
    both = links.select("a", "b").union(links.select("b", "a")).checkpoint()
    labels = both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).checkpoint()
    while True:
        known = broadcast_if_small(labels, BROADCAST_ROWS)
        heard = both.join(known.select(F.col("a").alias("b"), "label"), "b").select(
            "a", "label", F.lit(None).cast("binary").alias("old"))
        lower = (heard.union(labels.select("a", "label", F.col("label").alias("old")))
                 .groupBy("a").agg(F.min("label").alias("lower"), F.max("old").alias("old")))
        # A label's own label is at least as low.
        jump = known.select(F.col("a").alias("lower"), F.col("label").alias("jump"))
        step = lower.join(jump, "lower", "left").select(
            "a", F.least("lower", F.coalesce("jump", "lower")).alias("label"), "old").checkpoint()
        labels = step.select("a", "label")
        if step.filter("label <> old").isEmpty():
            return labels.select(F.col("a").alias("id"), "label")


def text_id(text: Column | str) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def verified(pairs: DataFrame, whole: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts are similar; only texts of pairs travel, one copy of each."""
    needed = (pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
              .join(texts.select("id", F.col("key").alias("of_key")), "id")).checkpoint()
    bodies = (whole.withColumn("id", text_id("text"))
              .join(broadcast_if_small(needed, BROADCAST_ROWS), "id")
              .filter(F.col("key").eqNullSafe(F.col("of_key"))).select("id", "text"))
    left = bodies.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = bodies.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    alike = F.arrow_udf(similarity, "double")("text_a", "text_b")
    return (pairs.join(left, "a").join(right, "b").select("a", "b", alike.alias("similarity"))
            .filter(F.col("similarity") >= SIMILARITY).select("a", "b"))


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its group of near copies: the group's smallest key as ``group_id``, the
    number of its rows, and whether the row is the one that stays.

    Columns: the key under its name, group_id, group_size, kept, and ``text_id``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    whole = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    signed = whole.select("key", text_id("text").alias("id"), F.arrow_udf(
        sign, "bands array<bigint>, size bigint, odd binary")("text").alias("s")).select(
        "key", "id", "s.*").checkpoint()
    first = F.row_number().over(Window.partitionBy("id").orderBy("key"))
    texts = signed.withColumn("n", first).filter("n = 1").drop("n").checkpoint()
    placed = shared_buckets(texts).checkpoint()
    tried = candidates(placed).checkpoint()
    links = verified(tried, whole, texts).checkpoint()
    labels = components(links)
    for every in (False, True):
        pairs = candidates_between(placed, texts, labels, every).join(
            tried, ["a", "b"], "left_anti").checkpoint()
        more = verified(pairs, whole, texts).checkpoint()
        tried = tried.union(pairs)
        if not more.isEmpty():
            links = links.union(more)
            labels = components(links)

    labelled = signed.select("key", "id").join(labels, "id", "left").withColumn(
        "label", F.coalesce("label", "id"))
    groups = labelled.groupBy("label").agg(F.min("key").alias("group_id"),
                                           F.count(F.lit(1)).alias("group_size"))
    several = groups.filter("group_size > 1")
    found = labelled.join(several, "label", "left")
    group_id = F.when(F.col("group_size").isNull(), F.col("key")).otherwise(F.col("group_id"))
    return found.select(F.col("key").alias(key), group_id.alias("group_id"),
                        F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        F.col("key").eqNullSafe(group_id).alias("kept"),
                        F.col("id").alias("text_id"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, with all columns."""
    gone = near_copy_groups(docs, key, text).filter("not kept").select(
        F.col(key).alias("_gone_key"), F.col("text_id").alias("_gone_text")).distinct()
    same = docs[key].eqNullSafe(gone["_gone_key"]) & (text_id(docs[text]) == gone["_gone_text"])
    return docs.join(gone, same, "left_anti")
