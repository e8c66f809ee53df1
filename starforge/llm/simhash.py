"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the text's word shingles.
Two texts are linked if their fingerprints differ in at most ``max_bits`` bits.
With the fingerprint cut into eight blocks, such a pair agrees in at least
``8 - max_bits`` whole blocks, so every choice of that many blocks is a join key and
no pair is missed.  Fingerprints that meet in a bucket are compared there, and only
a tree that connects the close ones leaves it, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import ROW, by_row, documents, keyed, sorted_groups, starts_of, stored
from starforge.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 8
_VOTES_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text; zero for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else iter([words])
    total = max(1, len(words) - shingle_words + 1)
    hashes = map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, runs))
    votes = np.zeros(64, np.int64)
    for start in range(0, total, _VOTES_AT_ONCE):
        some = np.fromiter(hashes, np.uint64, min(_VOTES_AT_ONCE, total - start))
        votes += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64).ravel()
    return int(np.packbits(votes * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long holding the 64 bits) of every row."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in part.column(1)), np.uint64, part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(batches, "doc_id long, fingerprint long")


def _connect(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """A tree over each group of values that reach one another in steps of at most ``max_bits`` bits."""
    rest = values
    while len(rest):
        root, rest = rest[0], rest[1:]
        front = [root]
        while front and len(rest):
            near = np.bitwise_count(rest ^ front.pop()) <= max_bits
            if near.any():
                front.extend(found := rest[near])
                yield from ((root, value) for value in found)
                rest = rest[~near]


def close_links(values: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` bits of each other.

    With eight blocks and three bits a bucket's members agree in 40 bits, so that no
    bucket can hold more than 2^24 distinct values, whatever the data.
    """
    cuts = [round(i * 64 / blocks) for i in range(blocks + 1)]
    kept = [
        sum(((1 << (cuts[i + 1] - cuts[i])) - 1) << cuts[i] for i in chosen)
        for chosen in combinations(range(blocks), blocks - max_bits)
    ]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in kept]

    def link(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(parts, ["choice", "bucket"]):
            at = starts_of(table, ["choice", "bucket"])
            found = table.column("fingerprint").to_numpy().view(np.uint64)
            sizes = np.diff(at)
            two = at[:-1][sizes == 2]
            two = two[np.bitwise_count(found[two] ^ found[two + 1]) <= max_bits]
            a, b = [found[two]], [found[two + 1]]
            for start, size in zip(at[:-1][sizes > 2], sizes[sizes > 2], strict=True):
                if pairs := list(_connect(found[start : start + size], max_bits)):
                    both = np.array(pairs, np.uint64)
                    a.append(both[:, 0])
                    b.append(both[:, 1])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    keys = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bucket")) for i, m in enumerate(signed)))
    return (
        values.select("fingerprint", F.inline(keys))
        .repartition("choice", "bucket")
        .sortWithinPartitions("choice", "bucket")
        .mapInArrow(link, "a long, b long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` and ``component_id``, the least id it is linked to, itself included.

    Texts that are null, empty or all white space have the fingerprint zero and are
    linked like any other.  Repeated rows give repeated result rows; an empty table
    gives none.  Columns other than ``doc_id`` and ``text`` are not looked at.
    """
    marked = stored(fingerprints(docs, shingle_words))
    firsts = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = components(close_links(firsts.select("fingerprint"), max_bits))
    rooted = firsts.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_value = rooted.join(least, "root").select("fingerprint", "component_id")
    return marked.join(by_value, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near-duplicates, that with the least id, all columns kept; null ids come last."""
    rows = keyed(docs)
    groups = near_duplicates(by_row(rows), shingle_words, max_bits).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", ROW)
    kept = rows.select("doc_id", ROW).join(groups, ROW).groupBy("component_id").agg(F.min(order).alias("least"))
    return rows.join(kept.select(F.col("least")[ROW].alias(ROW)), ROW, "left_semi").select(docs.columns)


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint in hexadecimal and the near-duplicate group of every document."""
    found = near_duplicates(documents(spark, tables_dir))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
