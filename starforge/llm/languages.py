"""Predict the language of texts with one Bloom filter whose rows are language bitmasks.

Each language has a filter of its characteristic letter sequences.  The filters lie
side by side: row ``r`` of the table holds, as one bitmask, bit ``r`` of all of them,
so that a sequence's few rows, combined with AND, name all languages that contain it.
The languages' counts over a text, less what their filters report by chance, decide.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import documents, mix

LETTERS = 4
SAMPLE_DOCUMENTS = 3_000
MIN_RATE = 2e-5
LEAD = 0.4
HASHES = 3
ROWS = 1 << 20
#: Least share of a text's letter sequences that its language should have.
MIN_SCORE = 0.1
UNKNOWN = "und"
_AT_ONCE = 1 << 20
#: The eight bits of every byte, the lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """``masks[i, row]`` holds the bits of eight languages; ``chance`` is each filter's false-positive rate."""

    names: tuple[str, ...]
    masks: np.ndarray
    chance: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Every code point as itself if it is a letter, else as a blank."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(sys.maxunicode + 1)], np.uint32)


def _grams(text: str, letters: int = LETTERS) -> np.ndarray:
    """Codes of all runs of letters in lower case, words set apart by a blank on each side."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    plain = _letters()[points]
    blank = plain == 32
    plain = plain[1:][~(blank[1:] & blank[:-1])].astype(np.uint64)
    n = len(plain) - letters + 1
    if n < 1:
        plain, n = np.r_[plain, np.full(letters - len(plain), 32, np.uint64)], 1
    out = np.zeros(n, np.uint64)
    for i in range(letters):
        out = (out << np.uint64(16)) ^ (out >> np.uint64(48)) ^ plain[i : i + n]
    return out


def _rows(grams: np.ndarray) -> list[np.ndarray]:
    spread = mix(grams)
    return [((spread >> np.uint64(20 * i)) & np.uint64(ROWS - 1)).view(np.int64) for i in range(HASHES)]


def train(samples: DataFrame, size: int = SAMPLE_DOCUMENTS, min_rate: float = MIN_RATE, lead: float = LEAD) -> LanguageFilters:
    """Learn the filters from ``text`` and ``lang`` of about ``size`` documents per language.

    Rows without a text or a language teach nothing.  A language's filter takes the
    sequences that make up at least ``min_rate`` of its own and come at least ``lead``
    times as often as in the language where they are most frequent; ``min_rate`` bounds
    how many there can be.
    """
    known = samples.filter("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    names = tuple(sorted(sizes))
    if not names:
        return LanguageFilters((), np.zeros((0, ROWS), np.uint8), np.zeros(0))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / F.lit(1_000_000.0)
    share = F.create_map(*(F.lit(x) for name in names for x in (name, min(1.0, size / sizes[name]))))

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                grams, found = np.unique(_grams(text), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(found)],
                    ["lang", "gram", "found"],
                )

    counts = known.filter(draw < share[F.col("lang")]).mapInArrow(count, "lang string, gram long, found long")
    summed = counts.groupBy("gram").pivot("lang", list(names)).agg(F.sum("found")).fillna(0)
    totals = summed.agg(*(F.sum(F.col(f"`{name}`")).alias(str(i)) for i, name in enumerate(names))).first()
    rates = [F.col(f"`{name}`") / F.lit(float(totals[i] or 1)) for i, name in enumerate(names)]
    most = F.greatest(*rates, F.lit(0.0))
    bits = F.array(*((rate >= min_rate) & (rate >= lead * most) for rate in rates))
    chosen = summed.filter(most >= min_rate).select("gram", bits.alias("bits")).toArrow()  # at most 1 / min_rate per language
    grams = chosen.column("gram").to_numpy().view(np.uint64)
    bits = np.array(chosen.column("bits").to_pylist(), bool).reshape(len(grams), len(names))
    masks = np.zeros(((len(names) + 7) // 8, ROWS), np.uint8)
    for i in range(len(names)):
        for at in _rows(grams[bits[:, i]]):
            masks[i // 8, at] |= np.uint8(1 << i % 8)
    full = np.array([np.count_nonzero(masks[i // 8] & np.uint8(1 << i % 8)) / ROWS for i in range(len(names))])
    return LanguageFilters(names, masks, full**HASHES)


def judge(text: str | None, filters: LanguageFilters) -> tuple[str, float]:
    """The language with the most of the text's sequences, and their share; ``und`` without letters."""
    if not text or not filters.names or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    total, counts = 0, np.zeros(len(filters.names))
    for start in range(0, len(text), _AT_ONCE):
        grams = _grams(text[start : start + _AT_ONCE + LETTERS - 1])
        rows = _rows(grams)
        total += len(grams)
        for first, masks in zip(range(0, len(counts), 8), filters.masks, strict=True):
            named = np.bincount(reduce(np.bitwise_and, (masks[at] for at in rows)), minlength=256)
            counts[first : first + 8] += (named @ _BITS)[: len(counts) - first]
    true = np.clip((counts - total * filters.chance) / (1 - filters.chance), 0, total)
    best = int(true.argmax())
    return filters.names[best], float(true[best] / total)


def predict(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the share of the text's sequences that the language has, of every row.

    A text that is null or has no letter is ``und`` with score 0, as is every text when
    nothing was learned; equal scores go to the first language by name.  Only ``text``
    decides; repeated rows are judged each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # ROWS rows, whatever the corpus

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [judge(text.as_py(), shared.value) for text in part.column(1)]
            columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(batches, "doc_id long, lang_pred string, score double")


def keep_known(docs: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows whose text has a learned language with at least ``min_score``, all columns kept."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    at = docs.columns.index("text")

    def known(text: str | None) -> bool:
        name, score = judge(text, shared.value)
        return name != UNKNOWN and score >= min_score

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield part.filter(pa.array([known(text.as_py()) for text in part.column(at)], pa.bool_()))

    return docs.mapInArrow(batches, docs.schema)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones; the rest is marked ``held_out``."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = predict(docs, train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
