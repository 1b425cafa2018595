"""Licence notices in texts: an exact set-similarity join of text blocks and templates.

A text is laid out in blocks that overlap by half.  Half a block is ``HALF_BLOCK`` words, or
the next of its doubles that a longer template fits in, so each copy of a template lies
whole in one block.  A block matches a template if it holds at least ``CONTAINMENT`` of the
template's distinct words.  The words of templates and blocks are ordered by their frequency
in the whole corpus, rarest first.  A match must hold one of a template's first few words,
which only few texts do (prefix filter).  From that word on, the block must have as many
template words left as a match needs (positional filter), and so as many at all (length
filter).  What passes is compared exactly.

Phrases that name a licence outright are found besides, word by word.

Null counts as the empty text.  Each input row gives one row, repeated keys included.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardlens.session import ensure_checkpoint_dir

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAINMENT = 0.9
HALF_BLOCK = 40

# Phrases that name a licence, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Customary notices of well-known licences, and their labels.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International "
              "License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]


def words(text: Column | str) -> Column:
    """Words of a text with A-Z in lower case; none for null."""
    low = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(low, F.lit(WORD), F.lit(0))


def template_words(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """One row per template: its label, distinct words and half the length of its blocks."""
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)],
                                 "template int, label string, notice string")
    listed = rows.select("template", "label", words("notice").alias("words"))
    doublings = F.ceil(F.log2(F.size("words") / F.lit(HALF_BLOCK)))
    half = F.lit(HALF_BLOCK) * F.pow(F.lit(2), F.greatest(doublings, F.lit(0)))
    return listed.select("template", "label", half.cast("int").alias("half"),
                         F.array_distinct("words").alias("words"))


def ordered_templates(texts: DataFrame, templates: DataFrame, containment: float) -> DataFrame:
    """Templates with their words in order of frequency in ``texts.words``, rarest first.

    ``ranks`` numbers the words by that order over all templates, and ``needed`` is the
    number of words that a match has.
    """
    terms = templates.select(F.explode("words").alias("word")).distinct()
    # The templates are a fixed list of a few hundred words.
    counts = (texts.select(F.explode("words").alias("word")).join(F.broadcast(terms), "word")
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    order = Window.orderBy(F.coalesce("n", F.lit(0)), "word")
    ranks = terms.join(counts, "word", "left").select("word", F.row_number().over(order).alias("rank"))
    listed = F.array_sort(F.collect_list(F.struct("rank", "word")))
    return (templates.select("template", "label", "half", F.explode("words").alias("word"))
            .join(F.broadcast(ranks), "word").groupBy("template", "label", "half")
            .agg(listed.alias("listed"))
            .select("template", "label", "half", F.col("listed.rank").alias("ranks"),
                    F.col("listed.word").alias("words"))
            .withColumn("needed", F.ceil(F.size("words") * F.lit(containment)).cast("int")))


def prefix(words: str) -> Column:
    """The template words that a match must have one of."""
    return F.slice(words, F.lit(1), F.size(words) - F.col("needed") + 1)


def text_blocks(spots: DataFrame, templates: DataFrame) -> DataFrame:
    """Blocks of texts with ``has``, the ranks of their template words, rarest first.

    ``spots`` has one row per template word in a text: row, at, word.
    """
    terms = templates.select("half", F.inline(F.arrays_zip(
        F.col("ranks").alias("rank"), F.col("words").alias("word")))).distinct()
    number = F.floor(F.col("at") / F.col("half"))
    return (spots.join(F.broadcast(terms), "word")
            .select("row", "half", F.explode(F.array(number - 1, number)).alias("block"), "rank")
            .filter("block >= 0").groupBy("row", "half", "block")
            .agg(F.sort_array(F.collect_set("rank")).alias("has")))


def possible_matches(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Pairs of blocks and templates that pass the filters, once per shared prefix word."""
    index = templates.select("*", F.explode(prefix("ranks")).alias("rank"))
    return (blocks.select("*", F.posexplode("has").alias("before", "rank"))
            .join(F.broadcast(index), ["half", "rank"])
            .filter(F.size("has") - F.col("before") >= F.col("needed")))


def phrase_places(listed: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after the other, as word numbers from 0."""
    parts = phrase.split()
    starts = F.sequence(F.lit(0), F.size(listed) - len(parts))
    here = lambda i: F.slice(listed, i + 1, len(parts)) == F.array(*map(F.lit, parts))
    possible = F.arrays_overlap(listed, F.array(F.lit(parts[0]))) & (F.size(listed) >= len(parts))
    return F.when(possible, F.filter(starts, here)).otherwise(F.array().cast("array<int>"))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text",
         templates: list[tuple[str, str]] | None = None,
         containment: float = CONTAINMENT) -> DataFrame:
    """For each row: key, n_words, ``phrases`` (places by label) and ``notices``.

    ``notices`` lists the matched templates' labels with the block's first word and the
    share of the template that it holds.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(key).alias("key"), words(text).alias("words"))
    ordered = ordered_templates(texts, template_words(spark, templates or TEMPLATES),
                                containment).checkpoint()
    # Words that a matching block must have one of, and all words of the templates: a
    # few, as the templates are.
    rare, known = ([r[0] for r in ordered.select(F.explode(c)).distinct().collect()]
                   for c in (prefix("words"), F.col("words")))

    listed = F.col("words")
    places = F.filter(F.transform(listed, lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
                      lambda p: p["word"].isin(known))
    suspect = F.arrays_overlap(listed, F.array(*map(F.lit, rare)))
    rows = texts.select(
        # Stored with the rows below, so the numbers stay as they are.
        F.monotonically_increasing_id().alias("row"), "key",
        F.size(listed).cast("long").alias("n_words"),
        F.array(*[F.struct(F.lit(label).alias("label"), phrase_places(listed, phrase)
                           .alias("places")) for phrase, label in PHRASES.items()])
        .alias("phrases"),
        F.when(suspect, places).alias("places")).checkpoint()

    spots = rows.select("row", F.inline("places"))
    shared = F.size(F.array_intersect("has", "ranks"))
    notices = (possible_matches(text_blocks(spots, ordered), ordered)
               .withColumn("shared", shared).filter("shared >= needed")
               .groupBy("row").agg(F.collect_set(F.struct(
                   "label", (F.col("block") * F.col("half")).alias("first_word"),
                   (F.col("shared") / F.size("words")).alias("share"))).alias("notices")))
    return rows.join(notices, "row", "left").select("key", "n_words", "phrases", "notices")
