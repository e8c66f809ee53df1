"""Conversation repair, the prefix trie and the licence scan against plain Python; all rows are made up."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from starforge.llm import dialogues, licences, prefixes

TURNS = "conv_id long, turn long, role string, text string, part int, digest string, cost int"
WHITE = " \t\n\v\f\r"


@pytest.fixture()
def turns(spark):
    """Makes turns from (conv_id, turn, role, text); the other columns have names that the operators use inside."""
    return lambda rows: spark.createDataFrame([(*row, 1, "x", 2) for row in rows], TURNS)


def broken_conversations(n=60):
    draw = random.Random(5)
    texts = ["Hello.", "Yes!", "cut off", " ", "", "Why? \n", None, "ä." * 100]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    rows = [(c, draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for c in range(n) for _ in range(draw.randrange(8))]
    return [*rows, *rows[:40], *((1000, i, "user" if i % 3 else "assistant", f"{i % 50}.") for i in range(300)), (None, 1, "user", "lost")]


def cheapest_repair(rows):
    """All edits of one conversation tried out from the left: (cost, audit) and the lines that result."""
    seen, faults = set(), []
    for _, role, text in rows:
        kept = text.strip(WHITE)
        faults.append("blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else None)
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    @lru_cache(maxsize=None)
    def best(i, last, inserted):
        options = [((0, ""), ())] if i == len(rows) and last in ("", "a") else []

        def then(cost, letter, line, state):
            if rest := best(*state):
                options.append(((cost + rest[0][0], letter + rest[0][1]), line + rest[1]))

        for new in names:
            if new in follows[last] and inserted < 2:
                then(3, "I", (names[new] + ":",), (i, new, inserted + 1))
        if i < len(rows):
            _, role, text = rows[i]
            then(4, "D", (), (i + 1, last, 0))
            if faults[i] in (None, "truncated"):
                extra = 3 if faults[i] else 0
                if role[:1] and role[:1] in follows[last]:
                    then(extra, "K", (f"{role}:{text}",), (i + 1, role[:1], 0))
                for new in names:
                    if new in follows[last]:
                        then(3 + extra, "R", (f"{names[new]}:{text}",), (i + 1, new, 0))
        return min(options, default=None)

    for i in range(len(rows), -1, -1):  # from the end, so that long conversations don't recurse deeply
        for last in ("a", "u", "s", ""):
            best(i, last, 0)
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    counts = tuple(faults.count(name) for name in ("blank", "duplicate", "truncated"))
    (cost, audit), lines = best(0, "", 0)
    known = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    return gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, "\n".join(lines)


def test_repairs_are_the_cheapest(turns):
    rows = broken_conversations()
    frame = turns(rows).repartition(7)
    found = dialogues.diagnose(frame)
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    got = {row["conv_id"]: tuple(row[name] for name in names) for row in found.collect()}
    digests = {row["conv_id"]: row["sha256"] for row in dialogues.digests(frame, found).collect()}
    by_conversation = {}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            by_conversation.setdefault(conv_id, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert set(got) == set(by_conversation)
    for conv_id, own in by_conversation.items():
        own.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        *figures, text = cheapest_repair(own)
        assert got[conv_id] == tuple(figures), conv_id
        assert digests.get(conv_id, prefixes.EMPTY_SHA256) == hashlib.sha256(text.encode()).hexdigest()


def test_repaired_turns(turns):
    rows = turns([(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (1, 5, "user", "")])
    found = dialogues.diagnose(rows)
    assert found.first()["audit"] == "KIKDD"
    got = [(row["role"], row["text"]) for row in dialogues.repaired(rows, found).orderBy("position").collect()]
    assert got == [("system", "Be kind."), ("user", ""), ("assistant", "Hi.")]
    nothing = rows.limit(0)
    assert dialogues.diagnose(nothing).isEmpty() and dialogues.digests(nothing, dialogues.diagnose(nothing)).isEmpty()


def trie_by_hand(rows, conversations):
    paths = {c: [] for c in conversations}
    for row in sorted(rows, key=lambda row: (row[1] is not None, row[1] or 0, row[2] or "", row[3] or "")):
        paths[row[0]].append((row[2] or "", row[3] or ""))
    members, children = {}, {}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv_id)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    figures, out = {}, []
    for node in sorted(members, key=len, reverse=True):
        own, below = members[node], children.get(node, [])
        saved = (len(own) - 1) * len(node[-1][1].encode()) if node else 0
        figures[node] = (sum(figures[b][0] for b in below) or 1, saved + sum(figures[b][1] for b in below))
        ends = ",".join(str(c) for c in sorted(own) if tuple(paths[c]) == node)
        parent = min(members[node[:-1]]) if node else -1
        out.append((min(own), len(node), parent, len(own), len(below), *figures[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("partitions", [1, 23])
def test_trie_has_every_shared_beginning(spark, turns, partitions):
    draw = random.Random(8)
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["a", "ä", None])) for c in range(150) for t in range(draw.randrange(6))]
    rows += [(c, t, "user", f"{min(t, 30)}") for c in range(200, 260) for t in range(c % 4 + 28)]  # a long beginning in many partitions
    conversations = spark.createDataFrame([(c,) for c in [*range(150), *range(200, 260), 7, None]], "conv_id long")
    kept = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        got = prefixes.prefix_trie(turns([*rows, (None, 0, "user", "lost")]), conversations).collect()
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert sorted(tuple(-1 if value is None else value for value in row) for row in got) == trie_by_hand(rows, {*range(150), *range(200, 260)})
    assert prefixes.prefix_trie(turns([]), conversations.limit(0)).isEmpty()


def test_licences_equal_a_scan_of_every_block(docs):
    draw = random.Random(2)
    every = [text for texts in licences.TEMPLATES.values() for text in texts]
    step = max(len(licences._split(text)) for text in every)

    def made_up(i):
        words = [draw.choice(["the", "of", "use", "license", "terms", "w", "é", "4"]) for _ in range(draw.randrange(150))]
        notice = [word for word in licences._split(draw.choice(every)) if draw.random() > 0.06]
        at = draw.randrange(len(words) + 1)
        return i, draw.choice([" ", "\n", ", "]).join([*words[:at], *(notice if i % 2 else []), *words[at:]])

    texts = [*map(made_up, range(200)), (300, None), (301, ""), (302, "MIT-License; General PUBLIC license, mit license"), (302, "x"), (None, "mit license"),
             (303, "license " * 5000)]
    got = sorted((row[:1] + row[1:] for row in map(tuple, licences.scan(docs(*texts)).collect())), key=repr)
    expected = []
    for doc_id, text in texts:
        words = [word for word in re.split(licences.SEPARATORS, (text or "").lower()) if word]
        places = [(i, name) for i in range(len(words)) for phrase, name in licences.PHRASES.items() if words[i : i + len(phrase.split())] == phrase.split()]
        base, score = {name for _, name in places}, float(bool(places))
        labels = set(base)
        for start in range(0, len(words), step):
            block = set(words[start : start + 2 * step])
            for name, notices in licences.TEMPLATES.items():
                for notice in map(set, map(licences._split, notices)):
                    if len(block & notice) >= licences.MIN_SHARE * len(notice) - 1e-9:
                        labels.add(name)
                        score = max(score, len(block & notice) / len(notice))
        ends = (places[0][0], places[-1][0]) if places else (None, None)
        expected.append((doc_id, len(words), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), score))
    assert got == sorted(expected, key=repr)
    assert sum(row[6] != row[5] for row in got) > 20
    assert licences.scan(docs()).isEmpty()
