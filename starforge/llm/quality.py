"""Text quality rules as a cascade of SQL expressions, cheap and selective rules first.

Each rule is timed on a sample, which also shows the share of texts it rejects.  Rules
then run in the order of texts rejected per second, and a text that one rule rejects is
not looked at by the next.  The order changes the time a run takes, never its result.
"""

from __future__ import annotations

from collections.abc import Mapping
from time import perf_counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import documents, let, words_of

SAMPLE_DOCUMENTS = 2_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def rules() -> dict[str, Column]:
    """For each rule, when it rejects a text, by the measures that ``with_measures`` adds."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    letters = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    worded = F.size(F.filter("words", lambda w: w.rlike(r"\p{L}")))
    return {
        "symbols": _share(F.col("n_symbols"), F.col("n_words")) > 0.1,
        "word_length": ~_share(F.col("word_chars"), F.col("n_words")).between(3, 12),
        "repeated_lines": _share(F.col("n_dup_lines"), F.col("n_lines")) > 0.34,
        "repeated_words": _share(F.col("n_repeat_words"), F.col("n_words")) > 0.3,
        "capitals": _share(letters(r"[^\p{Lu}]+"), letters(r"[^\p{L}]+")) > 0.5,
        "wordless": _share(worded, F.col("n_words")) < 0.8,
    }


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a run of three words found more than once."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])
    )

    def covered(codes: Column) -> Column:
        placed = F.array_sort(F.transform(codes, lambda code, i: F.struct(code.alias("code"), i.alias("i"))))
        twice = lambda ordered: F.filter(
            ordered,
            lambda run, j: F.get(ordered, j - 1)["code"].eqNullSafe(run["code"]) | F.get(ordered, j + 1)["code"].eqNullSafe(run["code"]),
        )
        inside = F.flatten(F.transform(let(placed, twice), lambda run: F.array(run["i"], run["i"] + 1, run["i"] + 2)))
        return F.when(F.size(F.array_distinct(codes)) < F.size(codes), F.size(F.array_distinct(inside))).otherwise(0)

    return F.when(F.size(words) < 4, 0).otherwise(let(runs, covered))


def with_measures(docs: DataFrame) -> DataFrame:
    """Add ``words`` and the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``, ``n_repeat_words``.

    Lines without a word don't count; a line is a duplicate if an equal one came before.
    All counts of a null or empty text are zero.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumns({"words": words_of(F.col("text").cast("string")), "lines": lines})
    return counted.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_repeat_words": _repeated_words(F.col("words")).cast("long"),
        }
    ).drop("lines")


def order_by_yield(measured: DataFrame, rejects: Mapping[str, Column], size: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Names of the rules by texts rejected per second, the best first, timed on about ``size`` rows."""
    share = min(1.0, size / max(1, measured.select("doc_id").count()))
    sample = measured.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).persist()
    total = sample.count()
    gains = {}
    for name, rejected in rejects.items():
        began = perf_counter()
        found = sample.agg(F.count_if(rejected)).first()[0]
        gains[name] = found / max(total, 1) / max(perf_counter() - began, 1e-6)
    sample.unpersist()
    return sorted(gains, key=lambda name: -gains[name])


def cascade(rejects: Mapping[str, Column], order: list[str]) -> Column:
    """Whether all rules let a row pass; a rule is only evaluated where all before it did."""
    passed = F.lit(True)
    for name in reversed(order):
        passed = F.when(F.coalesce(rejects[name], F.lit(False)), F.lit(False)).otherwise(passed)
    return passed


def quality_of(docs: DataFrame) -> DataFrame:
    """Measures of every row's text, ``base_failed`` for short or repetitive texts, and ``kept``.

    A null or empty text has no words, so that it fails.  Repeated rows are judged each.
    """
    rows = docs.select("doc_id", "text")
    measured = with_measures(rows)
    rejects = rules()
    order = order_by_yield(measured, rejects)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    return judged.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(cascade(rejects, order)))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measures of every document and whether it is worth keeping."""
    return quality_of(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
