"""Find licence notices in texts: an exact set-similarity join against notice templates.

A text is cut into overlapping blocks, and a block matches a template if it holds at least
``min_share`` of the template's different words.  Words are ordered by how many documents
hold them, rarest first.  A block that matches must hold one of the template's first words
in that order, as too few would be left otherwise, so only those words are joined
(prefix filter).  Blocks with too few known words (length filter), or too few after the
shared one (positional filter), are dropped before the words are compared.  No match is
missed, and all that is broadcast comes from the templates.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import documents

#: Everything in ASCII that is no letter or digit.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_SHARE = 0.9

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening words of common licences and of the notices that refer to them.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "apache": (
        "licensed under the apache license version 2.0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",),
    "cc-by": ("licensed under a creative commons attribution 4.0 international license",),
    "cc-by-nc": ("licensed under cc by nc 4.0",),
    "gpl": (
        "licensed under the gnu general public license version 3",
        "free software you can redistribute it and or modify it under the terms of the gnu general public license",
    ),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",),
    "mit": (
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    "mpl": ("this source code form is subject to the terms of the mozilla public license",),
    "unlicense": ("this is free and unencumbered software released into the public domain",),
}


def words_in(text: Column) -> Column:
    """The words of a text in lower case; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), SEPARATORS), "")


def _split(text: str) -> list[str]:
    return [word for word in re.split(SEPARATORS, text.lower()) if word]


def rarest_first(docs: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """``vocabulary`` by the number of documents that hold each word, counted over all of ``docs``."""
    held = docs.select(F.explode(F.array_intersect(words_in(F.col("text")), F.lit(sorted(vocabulary)))).alias("word"))
    counts = {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}  # one row for each known word
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def matching_blocks(
    docs: DataFrame, keys: Sequence[str], templates: Mapping[str, Sequence[str]] = TEMPLATES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Blocks that match a template: the ``keys`` columns, ``block``, ``label``, and ``share`` of the template's words.

    Block n begins n times the longest template's length into the text and has twice that
    length, so a passage as long as a template always lies whole in one block.
    """
    split = [(label, _split(text)) for label, texts in templates.items() for text in texts]
    step = max(len(words) for _, words in split)
    order = rarest_first(docs, {word for _, words in split for word in words})
    rank = {word: i for i, word in enumerate(order)}
    seeds = []
    for label, words in split:
        ranks = sorted({rank[word] for word in words})
        needed = math.ceil(round(min_share * len(ranks), 9))
        seeds += [(order[first], first, label, ranks, needed) for first in ranks[: len(ranks) - needed + 1]]
    known = docs.sparkSession.createDataFrame(seeds, "word string, rank int, label string, template array<int>, needed int")

    worded = docs.select(*keys, words_in(F.col("text")).alias("words"))
    near = worded.filter(F.arrays_overlap("words", F.lit(sorted({seed[0] for seed in seeds}))))
    hits = near.select("*", F.posexplode("words").alias("at", "word")).join(F.broadcast(known), "word")
    own = F.floor(F.col("at") / step).cast("int")
    blocks = hits.select("*", F.explode(F.array(own, own - 1)).alias("block")).filter("block >= 0")

    rank_of = F.create_map(*(F.lit(x) for pair in rank.items() for x in pair))
    inside = F.array_intersect(F.slice("words", F.col("block") * step + 1, 2 * step), F.lit(order))
    ranked = blocks.select(
        *keys, "block", "label", "template", "needed", "rank", F.array_sort(F.transform(inside, lambda word: rank_of[word])).alias("held")
    )
    enough = F.size("held") - F.array_position("held", F.col("rank")) + 1 >= F.col("needed")
    shared = F.size(F.array_intersect("held", "template"))
    return (
        ranked.filter((F.size("held") >= F.col("needed")) & enough)
        .filter(shared >= F.col("needed"))
        .groupBy(*keys, "block", "label")
        .agg(F.max(shared / F.size("template")).alias("share"))
    )


def _places(words: Column, phrases: Mapping[str, str]) -> Column:
    """Where a phrase begins, with its label, in order."""

    def found(i: Column) -> Column:
        label = F.lit(None).cast("string")
        for phrase, name in phrases.items():
            same = [F.get(words, i + k) == word for k, word in enumerate(_split(phrase))]
            label = F.when(F.coalesce(F.get(words, i) == _split(phrase)[0], F.lit(False)) & F.array_min(F.array(*same)), name).otherwise(label)
        return F.struct(i.cast("long").alias("at"), label.alias("label"))

    last = {_split(phrase)[-1] for phrase in phrases}
    none = F.array().cast("array<struct<at: bigint, label: string>>")
    every = F.filter(F.transform(F.sequence(F.lit(0), F.size(words) - 1), found), lambda place: place["label"].isNotNull())
    return F.when(F.arrays_overlap(words, F.lit(sorted(last))), every).otherwise(none)


def scan(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """The licences that each document names or quotes.

    ``n_words`` counts the words, ``n_base`` the places where a phrase stands; ``first_word``
    and ``last_word`` are the first and last such place, null if there is none.
    ``base_labels`` are the phrases' labels, ``labels`` those of matching templates too,
    ``score`` the best share of a template's words, 1 where a phrase stands.  Null and empty
    texts hold nothing.  Every row gives one result row, repeated ones and null ids
    included; an empty table gives none.  Columns other than ``doc_id`` and ``text`` are not
    looked at.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    blocks = matching_blocks(rows, ["doc_id", "text_hash"], templates, min_share)
    quoted = blocks.groupBy("doc_id", "text_hash").agg(F.collect_set("label").alias("quoted"), F.max("share").alias("share"))
    words = F.col("words")
    named = rows.select("doc_id", "text_hash", words_in(F.col("text")).alias("words")).select(
        "doc_id", "text_hash", F.size(words).cast("long").alias("n_words"), _places(words, phrases).alias("places")
    )
    same = named["doc_id"].eqNullSafe(quoted["doc_id"]) & (named["text_hash"] == quoted["text_hash"])
    none = F.array().cast("array<string>")
    text_of = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    labels = F.col("places.label")
    return named.join(quoted, same, "left").select(
        named["doc_id"],
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").alias("first_word"),
        F.array_max("places.at").alias("last_word"),
        text_of(labels).alias("base_labels"),
        text_of(F.concat(labels, F.coalesce("quoted", none))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def licences_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences named or quoted in every document."""
    return scan(documents(spark, tables_dir))
