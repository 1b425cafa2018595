"""Licence blocks against a comparison of every block with every template."""

import math
import re

from pyspark.sql import functions as F

from boardlens.llm import licences

FILLER = "lorem ipsum dolor sit amet the of in under this work "
TEXTS = [None, "", "Released under the MIT License.", "MIT\nLICENSE mit-license", "permit license",
         FILLER * 9 + "Licensed under the Apache License, Version 2.0 " + FILLER * 9,
         FILLER * 3 + licences.TEMPLATES[1][1].upper() + FILLER * 5,
         "licensed x under y cc by nc 4 0", "licensed under cc", "général public license",
         "the GNU General\n * Public License, version 3, licensed under this work is",
         FILLER * 4000 + "Licensed under CC BY-NC 4.0.", "MIT license", "MIT license"]


def listed(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain(text):
    words, size = listed(text), licences.HALF_BLOCK
    labels = set()
    for label, notice in licences.TEMPLATES:
        wanted = set(listed(notice))
        need = math.ceil(licences.CONTAINMENT * len(wanted))
        for first in range(0, len(words), size):
            if len(wanted & set(words[first:first + 2 * size])) >= need:
                labels.add(label)
    places = {label: [i for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
              for p, label in licences.PHRASES.items()}
    return len(words), sorted(places.items()), sorted(labels)


def scan(spark, texts):
    df = spark.createDataFrame([(7, t, 1) for t in texts], "doc_id long, text string, row int")
    return [(r.n_words, sorted((p.label, p.places) for p in r.phrases),
             sorted({n.label for n in r.notices or []})) for r in licences.scan(df).collect()]


def test_every_block(spark):
    assert sorted(scan(spark, TEXTS)) == sorted(map(plain, TEXTS))
    assert {label for *_, labels in map(plain, TEXTS) for label in labels} >= {
        "mit", "apache", "bsd", "gpl", "cc-by-nc"}


def test_empty_table(spark):
    assert scan(spark, []) == []


def test_templates_longer_than_a_block(spark):
    """A made-up licence of 600 different words, in full and without its second half."""
    terms = [f"term{i}" for i in range(600)]
    texts = [FILLER * 70 + " ".join(terms), FILLER + " ".join(terms[:300]), " ".join(terms[::-1])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.scan(df, templates=[("long", " ".join(terms)), ("short", "term7 term8")])
    labels = {r.key: {n.label for n in r.notices or []} for r in found.collect()}
    assert labels == {0: {"long", "short"}, 1: {"short"}, 2: {"long", "short"}}


def test_positional_filter_drops_pairs_but_no_match(spark):
    """Both blocks have a rare word of the template and words enough, but only the second
    has enough of them from that word on."""
    texts = spark.createDataFrame([(list("abbcdefcdefcdef"),)],
                                  "words array<string>")
    templates = spark.createDataFrame(
        [(0, "x", 40, list("cdef")), (1, "y", 40, list("ab"))],
        "template int, label string, half int, words array<string>")
    ordered = licences.ordered_templates(texts, templates, 0.75)
    spots = spark.createDataFrame([(row, i, w) for row, block in enumerate(["abd", "cde"])
                                   for i, w in enumerate(block)], "row long, at int, word string")
    blocks = licences.text_blocks(spots, ordered)
    pairs = licences.possible_matches(blocks, ordered).filter("label = 'x'")
    unfiltered = (blocks.select("row", F.explode("has").alias("rank"))
                  .join(ordered.filter("label = 'x'")
                        .select(F.explode(licences.prefix("ranks")).alias("rank")), "rank"))
    assert {r.row for r in unfiltered.collect()} == {0, 1}
    assert {r.row for r in pairs.collect()} == {1}
