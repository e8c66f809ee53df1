"""Find credentials in texts with SQL functions: known forms by pattern, unknown ones by their characters.

Known forms are an assignment to a telling name, an access key id and a long
hexadecimal run.  Other long tokens are judged by two character-pair models, one of
random strings and one of ordinary words, by the mean log-likelihood ratio per pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import documents, let

#: name: pattern, group that holds the value, least length of that group
KNOWN_FORMS: dict[str, tuple[str, int, int]] = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
#: Characters of tokens that the models judge, and the least length of such a token.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
SAMPLE_DOCUMENTS = 4_000
MIN_RATIO = 0.5
PRIOR = 5
REPLACEMENT = "[secret]"
_KINDS = [*KNOWN_FORMS, RANDOM]
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, pattern: str, group: int, kind: int, keep) -> Column:
    """Spans of the pattern's matches for whose ``group`` ``keep`` holds, in order, in code points."""

    def place(found: Column) -> Column:
        between = F.transform(F.split(text, pattern, -1), F.length)
        steps = F.arrays_zip(
            between.alias("gap"),
            F.transform(found, F.length).alias("length"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        )
        first = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

        def add(state: Column, step: Column) -> Column:
            begin = state["at"] + step["gap"]
            end = begin + step["length"]
            span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
            more = F.when(keep(step["value"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            return F.struct(end.alias("at"), more.alias("spans"))

        return F.aggregate(F.filter(steps, lambda s: s["length"].isNotNull()), first, add)["spans"]

    none = F.array().cast(_SPANS)
    return F.when(text.rlike(pattern), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)).otherwise(none)


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, learned from ``token`` and ``is_random``.

    Position ``128 * first + second`` holds the logarithm of how much likelier the second
    character follows the first in random strings than in ordinary words.  Where few pairs
    were seen, the second character's own frequency counts as ``PRIOR`` more.  Only ASCII pairs count; without samples all ratios
    are zero.  The result has 16,384 numbers whatever the input.
    """
    paired = lambda chars: F.transform(F.sequence(F.lit(0), F.size(chars) - 2), lambda i: F.concat(chars[i], chars[i + 1]))
    pairs = samples.filter("length(token) > 1").select(
        F.col("is_random").cast("int").alias("random"), F.explode(let(F.split("token", ""), paired)).alias("pair")
    )
    counts = pairs.filter(F.col("pair").rlike(r"^[\x21-\x7E]{2}$")).groupBy("pair").agg(
        F.sum("random").alias("random"), F.sum(1 - F.col("random")).alias("ordinary")
    )
    seen = {row["pair"]: (row["random"], row["ordinary"]) for row in counts.collect()}  # at most 94 * 94 pairs
    symbols = sorted({c for pair in seen for c in pair})
    chances = []
    for k in (0, 1):
        after = {a: {b: seen.get(a + b, (0, 0))[k] for b in symbols} for a in symbols}
        often = {b: sum(after[a][b] for a in symbols) + 1 for b in symbols}
        total = sum(often.values())
        chances.append(
            lambda a, b, after=after, often=often, total=total: (after[a][b] + PRIOR * often[b] / total)
            / (sum(after[a].values()) + PRIOR)
        )
    ratios = [0.0] * (128 * 128)
    for a in symbols:
        for b in symbols:
            ratios[128 * ord(a) + ord(b)] = log(chances[0](a, b)) - log(chances[1](a, b))
    return ratios


def labelled_samples(docs: DataFrame, size: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Random strings and ordinary words as labelled tokens, from about ``size`` documents.

    The words are those of the sampled texts outside the known forms.  The random
    strings are the values of the known forms there, and digests of the texts in
    hexadecimal, base 64 and capital letters, so that each style of key is learned.
    """
    rows = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.xxhash64("doc_id").alias("draw"))
    share = min(1.0, size / max(1, rows.count()))
    some = rows.filter((F.pmod("draw", F.lit(1_000_000)) < share * 1_000_000))
    known = "|".join(pattern for pattern, _, _ in KNOWN_FORMS.values())
    plain = F.split(F.regexp_replace("text", known, " "), "[^A-Za-z0-9+/_=-]+")
    digest = F.sha2(F.concat("text", F.col("draw").cast("string")), 256)
    coded = F.base64(F.unhex(digest))
    values = F.concat(*(F.regexp_extract_all("text", F.lit(p), F.lit(g)) for p, g, _ in KNOWN_FORMS.values()))
    random = F.concat(values, F.array(F.substring(digest, 1, 40), F.regexp_replace(coded, "=", ""), F.upper(F.substring(coded, 1, 20))))
    return some.select(F.lit(False).alias("is_random"), F.explode(plain).alias("token")).union(
        some.select(F.lit(True), F.explode(random))
    )


def _ratio(token: Column, table: Column) -> Column:
    """Mean ratio over the token's character pairs; the token is split once, so a long one takes time in proportion."""

    def mean(codes: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.size(codes) - 2)
        return F.aggregate(pairs, F.lit(0.0), lambda total, i: total + table[codes[i] * 128 + codes[i + 1]]) / (F.size(codes) - 1)

    return let(F.transform(F.split(token, ""), F.ascii), mean)


def with_spans(docs: DataFrame, ratios: Sequence[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """Add ``secret_spans``: start, kind (its name) and end of every secret, by start and then by kind.

    Positions count code points, the end is exclusive.  A null or empty text has no
    spans.  A token judged by its characters is left out where a known form covers part of it.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    known = F.concat(
        *(
            _matches(text, pattern, group, kind, lambda value, n=least: F.length(value) >= n)
            for kind, (pattern, group, least) in enumerate(KNOWN_FORMS.values())
        )
    )
    judged = _matches(text, TOKEN, 0, len(KNOWN_FORMS), lambda token: _ratio(token, table) >= min_ratio)

    def together(spans: Column) -> Column:
        fresh = F.filter(judged, lambda s: ~F.exists(spans, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
        return F.array_sort(F.concat(spans, fresh))

    names = F.array(*map(F.lit, _KINDS))
    named = F.transform(let(known, together), lambda s: F.struct(s["start"], names[s["kind"]].alias("kind"), s["end"]))
    return docs.withColumn("secret_spans", named)


def redacted(docs: DataFrame, ratios: Sequence[float]) -> DataFrame:
    """The documents with every secret in ``text`` replaced; a text without one stays as it is, null too.

    ``n_chars``, where there is such a column, counts the new text's characters.
    """

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        piece = F.substr("text", state["at"] + 1, span["start"] - state["at"])
        out = F.when(fresh, F.concat(state["out"], piece, F.lit(REPLACEMENT))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("secret_spans", start, cut, lambda s: F.concat(s["out"], F.substr("text", s["at"] + 1, F.length("text"))))
    found = with_spans(docs, ratios).withColumn("text", F.when(F.size("secret_spans") > 0, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        found = found.withColumn("n_chars", F.when(F.size("secret_spans") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return found.select(docs.columns)


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document, with a digest of the known forms."""
    docs = documents(spark, tables_dir)
    found = with_spans(docs.select("doc_id", "text"), train(labelled_samples(docs))).select("doc_id", "secret_spans")
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secret_spans", lambda s: s["kind"] != RANDOM)
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KNOWN_FORMS),
        F.sha2(shown(known), 256).alias("base_sha256"),
        shown(F.col("secret_spans")).alias("spans"),
    )
