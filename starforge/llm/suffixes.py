"""Passages that occur more than once, found by looking up their windows of words.

A passage of ``MIN_WORDS`` words or more is repeated if and only if each of its windows of
``MIN_WORDS`` words is.  Only few windows need to be looked up: each has one place, chosen
by the words around it, and the ``PREFIX`` words from there on belong to the window.  If no
other place has these words, the window has no copy.  All others are grouped by their words
across all texts, so that the result depends neither on the order of rows nor on partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import documents, minimisers, places_of_windows, small_batches, sorted_groups, starts_of, window_codes, word_codes

MIN_WORDS = 50
WINDOW = 24
PREFIX = MIN_WORDS - WINDOW + 1
SEED = 8


def _starts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``at`` and ``key``, the code of the words from there on, for each chosen place."""

    def mark(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts):
            rows = [(np.empty(0, np.int64),) * 3]
            for doc_id, codes in zip(part.column(0).to_pylist(), word_codes(part.column(1).to_pylist()), strict=True):
                keys = window_codes(codes, PREFIX)
                at = minimisers(window_codes(codes, SEED), WINDOW)
                at = at[at < len(keys)]
                rows.append((np.full(len(at), doc_id), at, keys[at].view(np.int64)))
            ids, at, keys = map(np.concatenate, zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(at.astype(np.int32)), pa.array(keys)], ["doc_id", "at", "key"])

    return docs.mapInArrow(mark, "doc_id long, at int, key long")


def _windows(placed: DataFrame) -> DataFrame:
    """``doc_id``, ``at`` and ``words``, the code of all its words, for each window that has its place among ``places``."""

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(parts):
            rows = [(np.empty(0, np.int64),) * 3]
            for doc_id, codes, places in zip(part.column(0).to_pylist(), word_codes(part.column(1).to_pylist()), part.column(2), strict=True):
                words = window_codes(codes, MIN_WORDS).view(np.int64)
                if len(words):
                    asked = np.zeros(len(codes), bool)
                    asked[places.values.to_numpy()] = True
                    at = np.flatnonzero(asked[places_of_windows(window_codes(codes, SEED), WINDOW)[: len(words)]])
                    rows.append((np.full(len(at), doc_id), at, words[at]))
            ids, at, words = map(np.concatenate, zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(at.astype(np.int32)), pa.array(words)], ["doc_id", "at", "words"])

    return placed.mapInArrow(cut, "doc_id long, at int, words long")


def _joined(found: DataFrame) -> DataFrame:
    """The repeated windows of each text, with those that touch or overlap made one span."""

    def join(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(parts, ["doc_id"]):
            ids, at, others = (table.column(name).to_numpy() for name in ("doc_id", "at", "other_id"))
            texts = starts_of(table, ["doc_id"])[:-1]
            first = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (at[1:] > at[:-1] + MIN_WORDS)])
            start, end = at[first], at[np.r_[first[1:], len(at)] - 1] + np.int32(MIN_WORDS)
            offsets = np.searchsorted(first, texts)
            spans = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"])
            columns = [
                pa.array(ids[texts]),
                pa.array(np.add.reduceat(end - start, offsets).astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(np.r_[offsets, len(first)].astype(np.int32)), spans),
                pa.array(np.minimum.reduceat(others, texts)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_repeated", "spans", "other_id"])

    schema = "doc_id long, n_repeated int, spans array<struct<start:int,end:int>>, other_id long"
    return found.repartition("doc_id").sortWithinPartitions("doc_id", "at").mapInArrow(join, schema)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_repeated`` words, ``spans`` of words and one ``other_id`` for each text with a repeated passage.

    A passage is repeated if it occurs word for word at another place, in another text or
    in the same one.  Spans count words from 0, the end exclusive, and don't overlap.
    Texts that are null, empty or without repeated passages have no row.  Rows that
    repeat an id count as one text if they are equal.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    starts = _starts(texts)
    shared = starts.groupBy("key").count().filter("count > 1").select("key")
    places = starts.join(shared, "key").groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("places"))
    windows = _windows(texts.join(places, "doc_id")).repartition("words")  # dealt out once, for both uses below
    ends = [f(name).alias(f"{end}_{name}") for name in ("doc_id", "at") for end, f in (("first", F.min), ("last", F.max))]
    copies = windows.groupBy("words").agg(*ends).filter("first_doc_id < last_doc_id OR first_at < last_at")
    other = F.when(F.col("first_doc_id") != F.col("doc_id"), F.col("first_doc_id")).otherwise(F.col("last_doc_id"))
    return _joined(windows.join(copies, "words").select("doc_id", "at", other.alias("other_id")))


def repeats_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that the documents repeat word for word."""
    return repeated_passages(documents(spark, tables_dir))
