"""Each corpus operator against a brute-force version on small made-up rows, odd ones included."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import contamination, languages, pieces, quality, secrets, shards, simhash, suffixes, urls
from starforge.llm.common import tokenizer_path
from starforge.llm.components import components

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "é"), (5, "word"), (5, "word"), (6, "x" * 5000), (7, "ab " * 3000)]


def prose(seed, n, size=400):
    """Made-up words, few enough to repeat."""
    draw = random.Random(seed)
    return [f"w{draw.randrange(size)}" for _ in range(n)]


def by_id(df, *columns):
    return {row["doc_id"]: tuple(row[c] for c in columns) for row in df.collect()}


def test_pieces_equal_the_library(docs):
    model = tokenizer_path(pieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = [*ODD, (8, "  two  spaces\n\n▁ \0 梦 𝒳 <s> "), (9, " " * 70 + "a" * 300), (10, " ".join(prose(1, 500)))]
    frame = docs(*texts)
    got = by_id(pieces.encode(frame, model), "ids")
    assert got == {i: (library.encode(t or "", add_eos=True),) for i, t in texts}
    back = by_id(pieces.decode(pieces.encode(frame, model), model), "text")
    assert back == {i: ((t or "").replace("▁", " "),) for i, t in texts}
    assert [row["doc_id"] for row in pieces.round_trip(frame, model).collect() if not row["restored"]] == [8]
    assert pieces.encode(frame.limit(0), model).count() == 0


def test_languages_on_held_out_texts(docs):
    vocabulary = {"aa": ["the", "and", "house"], "bb": ["der", "und", "haus"]}
    draw = random.Random(3)
    text = lambda lang: " ".join(draw.choice(vocabulary[lang]) for _ in range(30))
    learned = languages.train(docs(*((i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)), (99, None, "aa"), (98, "x", None)))
    found = by_id(languages.predict(docs(*ODD, (20, text("aa")), (21, text("bb")), (22, "12 34")), learned), "lang_pred", "score")
    assert found[20][0] == "aa" and found[21][0] == "bb" and found[20][1] > 0.9
    assert all(found[i] == ("und", 0.0) for i in (1, 2, 3, 22)) and len(found) == 10
    nothing = languages.train(docs((1, "text")))
    assert by_id(languages.predict(docs((1, "text")), nothing), "lang_pred") == {1: ("und",)}


def test_url_rules_and_words(spark):
    addresses = ["http://www.Example.com/en/1?q", "https://a.example.com/en/", "x://b.com/", "x://b.com", "y://a.net/fr/x#t", None, "no host",
                 "http://cheappills.example.org/1", "http://gardentools.example.org/1"]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    words = spark.createDataFrame([("cheap garden tools cheap garden tools",), (None,), ("",)], "text string")
    segmenter = urls.learn_words(words)
    assert segmenter.split("cheapgardentools") == ("cheap", "garden", "tools")
    found = {row["page_id"]: row for row in urls.judge(pages, segmenter).collect()}
    assert [found[i]["rule"] for i in range(9)] == ["www.example.com/en/", "example.com/en/", "com/", None, "net/fr/", None, None, None, None]
    assert [found[i]["verdict"] for i in (0, 1, 2, 4, 7, 8)] == ["allow", "block", "allow", "block", "block", "allow"]
    assert (found[0]["host"], found[0]["path"]) == ("www.example.com", "/en/1") and found[5]["host"] == found[6]["path"] == ""


def test_quality_measures_and_cascade(docs):
    texts = [*ODD, (8, " ".join(prose(2, 300, 12))), (9, "same line\nsame line\n\nother # $ line"), (10, " ".join(prose(4, 200, 5000)))]
    found = by_id(quality.quality_of(docs(*texts)), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        inside = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        failed = len(words) < 50 or 2 * len(inside) > len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside), failed)
        assert found[i][:6] == expected
        assert not (failed and found[i][6])
    assert found[10][6]
    rejects = {"a": F.col("x") > 2, "b": F.col("x") < 1}
    frame = docs((1, "")).sparkSession.range(5).withColumnRenamed("id", "x")
    assert [frame.filter(quality.cascade(rejects, order)).count() for order in (["a", "b"], ["b", "a"])] == [2, 2]


def test_shards_are_even_and_whole(docs):
    texts = [*ODD, *((100 + i, " ".join(prose(i % 150, 20 + i % 90))) for i in range(300))]
    rows = shards.assign(docs(*texts), bucket_groups=40).collect()
    assert len(rows) == len(texts)
    loads, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    text_of = dict(texts)
    for row in rows:
        text = text_of[row["doc_id"]] or ""
        assert (row["size"], row["text_crc32"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        loads[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
        homes[text].add(row["shard"])
    assert all(len(home) == 1 for home in homes.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    small = [loads[i] for i in range(8)]
    assert sum(small) == sum(len((t or "").encode()) + 1 for _, t in texts)
    assert max(small) - min(small) <= 9001  # the longest text alone is larger than an even share
    assert shards.assign(docs((1, "")).limit(0)).count() == 0
    levels = shards.assign(docs(*texts), bucket_groups=10, buckets_joined=3).groupBy("shard").agg(F.sum("size").alias("load")).collect()
    assert sum(row["load"] for row in levels) == sum(small)
    assert max(row["load"] for row in levels) - min(row["load"] for row in levels) <= 9001


def test_levels_of_buckets_place_every_part_once(spark):
    draw = random.Random(8)
    loads = {(bucket, place): draw.randrange(1, 1000) for bucket in range(40) for place in range(4) if bucket != 7 and (bucket + place) % 5}
    divided = spark.createDataFrame([(*part, load) for part, load in loads.items()], "bucket long, place int, load long")
    shard = {(row["bucket"], row["place"]): row["shard"] for row in shards.join_buckets(divided, 40, 4, 3).collect()}
    assert shard.keys() == loads.keys()
    assert all(len({shard[part] for part in loads if part[0] == b}) == sum(part[0] == b for part in loads) for b in range(40))
    sums = [sum(load for part, load in loads.items() if shard[part] == s) for s in range(4)]
    assert max(sums) - min(sums) < 1000


def test_contamination_tolerates_changed_words(spark, docs):
    item = prose(5, 30, 9999)
    changed = list(item)
    changed[7] = changed[19] = "other"
    around = lambda words: " ".join([*prose(6, 50, 9999), *words, *prose(7, 50, 9999)])
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (1, " ".join(item))], "item_id long, text string")
    frame = docs(*ODD, (20, around(item)), (21, around(changed).upper()), (22, around(item[:8])), (23, " ".join(item[10:])), (24, around([])))
    found = by_id(contamination.overlaps(frame, benchmark, windows_at_once=20), "item_id", "start", "n_same")
    assert found == {20: (1, 50, 30), 21: (1, 50, 28), 23: (1, -10, 20)}
    assert contamination.without_benchmark(frame, benchmark).count() == frame.count() - 3
    assert contamination.overlaps(frame, benchmark.limit(0)).count() == 0


def test_contamination_by_a_very_long_item(spark, docs):
    item = prose(8, 20_000, 50_000)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    frame = docs((1, " ".join(item[5_000:5_040])), (2, " ".join(prose(9, 2_000, 50_000))), (3, " ".join(item)))
    assert by_id(contamination.overlaps(frame, benchmark), "start", "n_same", "n_item") == {1: (-5_000, 40, 20_000), 3: (0, 20_000, 20_000)}


def test_components(spark):
    links = [(i, i + 1) for i in range(40) if i % 10] + [(50, 50), (7, 3), (100, 31)]
    got = {row["node"]: row["root"] for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 1 + 10 * ((n - 1) // 10) for n in range(1, 41)} | {100: 31}


def test_simhash_groups(docs):
    base = prose(8, 400, 9999)
    near = [*base[:200], "other", *base[201:]]
    texts = [*ODD, (30, " ".join(base)), (31, " ".join(near)), (32, " ".join(base).upper()), (33, " ".join(prose(9, 400, 9999))), (29, "WORD")]
    found = by_id(simhash.near_duplicates(docs(*texts)), "fingerprint", "component_id")
    assert found[5][0] % 2**64 == sum(1 << i for i in range(64) if xxhash.xxh64_intdigest(b"word", seed=42) >> i & 1)
    parent = {i: i for i, _ in texts}
    for _ in texts:
        for i in parent:
            for j in parent:
                if ((found[i][0] ^ found[j][0]) % 2**64).bit_count() <= 3:
                    parent[i] = parent[j] = min(parent[i], parent[j])
    assert {i: found[i][1] for i in parent} == parent
    assert found[1][1] == found[2][1] == found[3][1] == 1 and found[32][1] == 30 and found[33][1] == 33
    assert simhash.one_of_each(docs(*texts)).filter("doc_id = 32").count() == 0


def test_secrets(docs):
    # invented credentials
    digest = hashlib.sha256(b"made up").hexdigest()
    key = "Zk3vQ9xT7LpW2sYb8RfHc4NdM6"
    texts = [*ODD, (20, f'é Token = "{digest[:30]}" and AKIA{"Q7" * 9}'), (21, "password: short secret: longenough1"), (22, f"a {key} b"), (23, "token: key: abcdefgh")]
    ratios = secrets.train(secrets.labelled_samples(docs(*((i, " ".join(["ordinary", "Words", "andlongerwordsofprose"] * 9) + str(i)) for i in range(80)))))
    found = by_id(secrets.with_spans(docs(*texts), ratios), "secret_spans")
    spans = {i: [tuple(s) for s in found[i][0]] for i in found}
    assert spans[20] == [(2, "assign", 41), (11, "hex", 41), (47, "access", 69)]
    assert spans[21] == [(16, "assign", 35)] and spans[22] == [(2, "random", 28)] and spans[23] == [] == spans[1] == spans[2]
    clean = by_id(secrets.redacted(docs(*texts), ratios), "text")
    assert clean[22] == ("a [secret] b",) and clean[1] == (None,) and clean[20] == ('é [secret]" and [secret]',)


def test_repeats_inside_a_common_notice(spark, docs):
    """Two texts also share the words before a notice that many hold, whatever partition their rows fall into."""
    notice, before = prose(1, 40, 9999), prose(2, 10, 9999)
    many = [(i, " ".join([*prose(100 + i, 30, 9999), *notice, *prose(300 + i, 30, 9999)])) for i in range(60)]
    two = [(i, " ".join([*prose(500 + i, 20, 9999), *before, *notice, *prose(600 + i, 30, 9999)])) for i in (90, 91, 92)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = by_id(suffixes.repeated_passages(docs(*many, *two)), "n_repeated", "spans")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {i: (n, [tuple(s) for s in spans]) for i, (n, spans) in found.items()} == dict.fromkeys((90, 91, 92), (50, [(20, 70)]))


def test_contamination_with_any_three_of_fifteen_words_changed(spark, docs):
    item = [f"item{i}" for i in range(15)]
    changed = list(combinations(range(15), 3))
    texts = [(i, " ".join(["before", *("other" if k in places else w for k, w in enumerate(item)), "after"])) for i, places in enumerate(changed)]
    cut = (len(changed), " ".join(item[3:]))
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = by_id(contamination.overlaps(docs(*texts, cut), benchmark), "start", "n_same")
    assert found == dict.fromkeys(range(len(changed)), (1, 12)) | {len(changed): (-3, 12)}


def test_stages_keep_null_and_repeated_ids(spark, docs):
    text, other, item = (" ".join(prose(seed, 80, 9999)) for seed in (1, 2, 3))
    frame = docs((1, text, "en"), (1, text, "en"), (None, other, "en"), (None, item, "en"))
    assert corpus_pipeline.keep_known_languages(spark, frame, "").count() == 4
    kept = simhash.one_of_each(frame)
    assert sorted(row["text"] for row in kept.collect()) == sorted([text, other, item])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {row["text"] for row in contamination.without_benchmark(kept, benchmark).collect()} == {text, other}


def test_a_very_long_token_takes_seconds(docs):
    ratios = [0.0] * (128 * 128)
    ratios[128 * ord("q") + ord("Z")] = 9.0
    long = "qZ" * 500_000  # made up; a quadratic scan would take hours
    found = by_id(secrets.with_spans(docs((1, f"see {long} here")), ratios), "secret_spans")
    assert [tuple(span) for span in found[1][0]] == [(4, "random", 4 + len(long))]
