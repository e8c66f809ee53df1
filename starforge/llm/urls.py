"""Allow or block web addresses, by rules first and else by the words in their names.

Names such as ``cheappills`` are cut into words by the likeliest sequence under word
frequencies (Viterbi); a multinomial naive Bayes model scores the words of host and path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import exp, inf, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import documents, stored

ALLOW, BLOCK = "allow", "block"
#: (host, path prefix, verdict)
RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
#: Words that mark an address as unwanted in the training sample.
UNWANTED = (
    "ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "pills", "poker", "porn",
    "sex", "spam", "torrent", "tracker", "viagra", "warez", "xxx",
)
SAMPLE_URLS = 50_000
MIN_RATE = 5e-6
LONGEST = 24
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for a null address or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url.cast("string"), r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matched_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits ``host`` or a domain above it and ``path``, as ``rule`` and ``verdict``; else null."""
    fits = lambda host, path: ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
    ordered = sorted(rules, key=lambda rule: -len(rule[0] + rule[1]))
    named = lambda host, path, verdict: F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))
    return F.coalesce(*(F.when(fits(host, path), named(host, path, verdict)) for host, path, verdict in ordered))


@dataclass(frozen=True)
class Segmenter:
    """Cuts names into words, given the words' costs: the negative logarithms of their frequencies."""

    costs: dict[str, float]
    unknown: float

    def split(self, name: str) -> tuple[str, ...]:
        """The cheapest words that make up ``name``; each further letter of an unknown word costs ten times its chance."""
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            cheapest = (inf, 0)
            for start in range(max(0, end - LONGEST), end):
                cost = self.costs.get(name[start:end])
                if cost is None:
                    cost = self.unknown + (end - start) * log(10)
                cheapest = min(cheapest, (best[start][0] + cost, start))
            best.append(cheapest)
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return tuple(reversed(words))


def learn_words(texts: DataFrame, extra: Sequence[str] = UNWANTED, min_rate: float = MIN_RATE) -> Segmenter:
    """Word frequencies over all rows of ``text``; those below ``min_rate`` are left out, which bounds their number.

    ``extra`` words count as seen at ``min_rate`` at least.
    """
    words = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).filter("word != ''")
    counts = stored(words.groupBy("word").count())
    total = counts.agg(F.sum("count")).first()[0] or 1
    often = counts.filter(F.col("count") >= min_rate * total).collect()  # at most 1 / min_rate rows
    costs = {word: -log(min_rate) for word in extra}
    costs.update((row["word"], -log(max(row["count"] / total, min_rate if row["word"] in costs else 0))) for row in often)
    return Segmenter(costs, log(total))


def _words(addresses: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Add ``words`` to rows with ``host`` and ``path``: the words of their names, except the top-level domain."""
    shared = addresses.sparkSession.sparkContext.broadcast(segmenter)

    def split(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = lru_cache(100_000)(shared.value.split)
        names = re.compile(r"[^\W\d_]+")
        for part in parts:
            hosts, paths = part.column("host").to_pylist(), part.column("path").to_pylist()
            found = [
                [word for name in names.findall(f"{host.rpartition('.')[0]} {path}".lower()) for word in cut(name)]
                for host, path in zip(hosts, paths, strict=True)
            ]
            yield part.append_column("words", pa.array(found, pa.list_(pa.string())))

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in addresses.schema)
    return addresses.mapInArrow(split, f"{schema}, words array<string>")


def train(worded: DataFrame, label: Column) -> tuple[dict[str, float], float]:
    """Naive Bayes weights of ``words``: each word's log-odds of being blocked, and the log-odds of the classes.

    Every word counts once more in either class than seen.  Rows must be a bounded sample.
    """
    rows = worded.select(label.cast("int").alias("bad"), "words")
    sizes = rows.agg(F.count("*").alias("all"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).first()
    counts = rows.select("bad", F.explode("words").alias("word")).groupBy("word").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()
    bad, good = (sum(row[name] for row in counts) + len(counts) for name in ("bad", "good"))
    weights = {row["word"]: log((row["bad"] + 1) / bad) - log((row["good"] + 1) / good) for row in counts}
    return weights, log((sizes["bad"] + 1) / (sizes["all"] - sizes["bad"] + 1))


def judge(pages: DataFrame, segmenter: Segmenter, rules: Sequence[tuple[str, str, str]] = RULES, sample: int = SAMPLE_URLS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row.

    ``score`` is the model's chance that the address is unwanted, and ``verdict`` the
    rule's or else whether that chance is over one half.  The model learns from about
    ``sample`` addresses, of which those with an unwanted word are the bad examples.
    A null or broken address has an empty host and path and is scored without words.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    worded = stored(_words(parsed, segmenter))
    share = min(1.0, sample / max(1, worded.count()))
    some = worded.filter(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < share * 1_000_000)
    unwanted = F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED)))
    shared = pages.sparkSession.sparkContext.broadcast(train(some, unwanted))  # words of the sample only

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, prior = shared.value
        for part in parts:
            odds = [prior + sum(weights.get(word, 0.0) for word in words) for words in part.column("words").to_pylist()]
            chances = [1 / (1 + exp(-max(-500.0, min(500.0, x)))) for x in odds]
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), pa.array(chances, pa.float64())], [*kept, "score"])

    kept = ["page_id", "host", "path"]
    kind = parsed.schema["page_id"].dataType.simpleString()
    scored = worded.mapInArrow(score, f"page_id {kind}, host string, path string, score double")
    by_model = F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW)
    found = matched_rule(rules)
    return scored.select(*kept, found["rule"].alias("rule"), F.coalesce(found["verdict"], by_model).alias("verdict"), "score")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block every page's address, with word frequencies from all pages' texts."""
    pages = documents(spark, tables_dir, "pages")
    visible = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    return judge(pages, learn_words(pages.select(visible.alias("text"))))
