"""Find documents that hold passages of a benchmark, even with some words replaced.

Each mask selects some of the words in a short window and ignores the others.  Windows
of documents and of benchmark items with equal selected words are hits, whatever stands
at the ignored places.  Around each hit the document is then laid against the item, word
on word, and the agreement decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import documents, stored

#: 1 selects a word, 0 ignores it.  With at most one word in five changed, some five words in
#: a row have at most one changed, and one of these masks fits the other four.
MASKS = ("1111", "10111", "11011", "11101")
MIN_SHARE = 0.8
MIN_ITEM = 10
MIN_RUN = 13
#: Benchmark windows that one broadcast may hold; more are searched in several passes.
WINDOWS_AT_ONCE = 200_000
_SPAN = min(map(len, MASKS))


def _codes(text: Column) -> Column:
    """One code for each word, a word being letters and digits, in lower case."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _windows(coded: DataFrame) -> DataFrame:
    """Add ``at`` and ``window`` for each place and mask."""
    places = F.when(F.size("codes") >= _SPAN, F.sequence(F.lit(0), F.size("codes") - _SPAN))
    placed = coded.select("*", F.explode(places).alias("at"))
    chosen = [[i for i, used in enumerate(mask) if used == "1"] for mask in MASKS]
    hashed = (F.xxhash64(F.lit(k), *(F.get("codes", F.col("at") + i) for i in kept)) for k, kept in enumerate(chosen))
    return placed.select("*", F.explode(F.array(*hashed)).alias("window"))


def _agreement(document: Column, item: Column, shift: Column) -> Column:
    """How many of the item's words the document has at their places, and the best run.

    In a run each equal word counts one and each other word takes four away, so that a
    long run has at least four equal words in five.
    """
    start = F.struct(F.lit(0).alias("same"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(state: Column, i: Column) -> Column:
        place = i + shift
        same = (place >= 0) & F.get(document, place).eqNullSafe(F.get(item, i))
        run = F.when(same, state["run"] + 1).otherwise(F.greatest(state["run"] - 4, F.lit(0)))
        return F.struct(
            (state["same"] + same.cast("int")).alias("same"), run.alias("run"), F.greatest(state["best"], run).alias("best")
        )

    return F.aggregate(F.sequence(F.lit(0), F.size(item) - 1), start, step)


def overlaps(
    docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE, min_run: int = MIN_RUN, windows_at_once: int = WINDOWS_AT_ONCE
) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``start``, ``n_same`` and ``n_item`` words.

    An item is found where a document has at least ``min_share`` of its words in place, or
    a run of it worth ``min_run`` equal words.  ``start`` is the word where the item would
    begin, below zero if its beginning is cut off.  Each document and item give one row,
    with the best place.  Null and empty texts hold nothing; an item of fewer than ten words
    can't be told from chance and is never found.  Repeated rows are searched each but
    reported once.
    """
    items = benchmark.select("item_id", _codes(F.col("text")).alias("codes")).filter(F.size("codes") >= MIN_ITEM).distinct()
    items = stored(items.withColumn("item", F.monotonically_increasing_id()))
    seeds = _windows(items).select("window", "item", F.size("codes").alias("n_item"), F.col("at").alias("item_at")).distinct()
    passes = seeds.count() // windows_at_once + 1
    texts = _windows(docs.select("doc_id", _codes(F.col("text")).alias("codes")))

    def search(k: int) -> DataFrame:
        some = seeds.filter(F.pmod(F.hash("window"), F.lit(passes)) == k)
        hits = texts.join(F.broadcast(some), "window")  # about windows_at_once short rows, by the count above
        start = F.col("at") - F.col("item_at")
        beside = F.slice("codes", F.greatest(start, F.lit(0)) + 1, F.col("n_item"))
        return hits.select("doc_id", "item", start.alias("start"), beside.alias("beside")).distinct()

    places = stored(reduce(DataFrame.unionAll, map(search, range(passes))))  # before the comparison, which would slow the search
    agreed = _agreement(F.col("beside"), F.col("codes"), F.least("start", F.lit(0)))
    found = places.join(items, "item").select("doc_id", "item_id", "start", F.size("codes").alias("n_item"), agreed.alias("found")).filter(
        (F.col("found.same") >= min_share * F.col("n_item")) | (F.col("found.best") >= min_run)
    )
    best = F.max(F.struct("found.same", -F.col("start"), "n_item"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.col2")).alias("start"), F.col("best.same").alias("n_same"), F.col("best.n_item").alias("n_item")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept; equal texts share one decision."""
    digest = F.unhex(F.md5(docs["text"].cast("string")))
    found = overlaps(docs.select(digest.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("digest")).distinct()
    return docs.join(found, digest == found["digest"], "left_anti")


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return overlaps(documents(spark, tables_dir), documents(spark, tables_dir, "benchmark"))
