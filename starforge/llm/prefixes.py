"""A trie over the shared beginnings of conversations, built from sorted neighbours.

Each conversation becomes a path, one digest for each turn.  In sorted order two paths share
no more turns than any neighbours between them do, so the neighbours alone tell the trie:
taken from the longest shared beginning to the shortest, each pair joins two components of
a union-find, and the join is the node where they branch.

Every partition of the sorted paths builds its own forest.  Nodes on its borders may go on
in the next partition; only these few are put together afterwards, by the digest of their
path.  Their figures are sums over the paths, each node counted where it first occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.common import stored
from starforge.llm.dialogues import ORDER, ordered_turns

#: Bytes of one turn's digest in a path.
_STEP = 16
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from their beginning."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // _STEP
    differs = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differs.argmax()) // _STEP


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``path`` and ``sizes``, the UTF-8 bytes of each turn's text, for every conversation."""
    digest = F.md5(F.concat(F.md5("role"), F.col("digest")))
    marked = ordered_turns(turns, "").select("conv_id", F.struct(*ORDER, digest.alias("step"), F.octet_length("text").alias("size")).alias("at"))
    known = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))
    placed = marked.unionByName(known, allowMissingColumns=True).groupBy("conv_id").agg(F.array_sort(F.collect_list("at")).alias("at"))
    return placed.select("conv_id", F.unhex(F.array_join("at.step", "")).alias("path"), F.col("at.size").alias("sizes"))


_ENDS = pa.schema(
    [("path", pa.binary()), ("sizes", pa.list_(pa.int32())), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())]
)


def _ending_here(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path, with the digest of the ids that have it; ids arrive in order and are not kept."""
    row, sha = None, None
    for batch in parts:
        done = []
        for conv_id, path, sizes in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if row and row["path"] == path:
                row["n_convs"] += 1
                sha.update(b",%d" % conv_id)
                continue
            if row:
                done.append(row | {"ends_sha256": sha.hexdigest()})
            row, sha = {"path": path, "sizes": sizes, "conv_id": conv_id, "n_convs": 1}, hashlib.sha256(b"%d" % conv_id)
        yield pa.RecordBatch.from_pylist(done, _ENDS)
    if row:
        yield pa.RecordBatch.from_pylist([row | {"ends_sha256": sha.hexdigest()}], _ENDS)


@F.pandas_udf(T.IntegerType())
def _shared(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([-1 if x is None or y is None else shared_turns(x, y) for x, y in zip(a, b, strict=True)], dtype="int32")


def _borders(paths: DataFrame) -> DataFrame:
    """For each partition how many turns its first and last path share with the partitions beside it, -1 if there is none."""
    ends = paths.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("part")  # one row for each partition
    beside = ends.withColumns({"previous": F.lag("last").over(order), "next": F.lead("first").over(order)})
    return beside.select("part", _shared("previous", "first").alias("before"), _shared("last", "next").alias("after"))


@dataclass(slots=True)
class _Node:
    """A node of one partition's forest; ``low`` and ``high`` are its first and last path there."""

    depth: int
    low: int
    high: int
    conv_id: int
    n_convs: int = 0
    ends_sha256: str | None = None
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    parent: _Node | None = None


class _Forest:
    """The trie of one partition's sorted paths, from the root down."""

    def __init__(self, rows: list[dict]):
        self.rows, self.before, self.after = rows, rows[0]["before"], rows[0]["after"]
        self.nodes: list[_Node] = []
        tops = [_Node(len(row["sizes"]), i, i, row["conv_id"], row["n_convs"], row["ends_sha256"]) for i, row in enumerate(rows)]
        left_of = list(range(len(rows)))

        def find(i: int) -> int:
            while left_of[i] != i:
                left_of[i] = i = left_of[left_of[i]]
            return i

        shared = [shared_turns(a["path"], b["path"]) for a, b in zip(rows, rows[1:])]
        for i in sorted(range(len(shared)), key=lambda i: -shared[i]):
            left, right = find(i), find(i + 1)
            tops[left] = self._raised(tops[left], shared[i])
            self._add(tops[left], self._raised(tops[right], shared[i] + 1))
            left_of[right] = left
        self._close(self._raised(tops[0], 0))

    def _raised(self, node: _Node, depth: int) -> _Node:
        """The ancestor at ``depth``, with all nodes on the way."""
        while node.depth > depth:
            above = _Node(node.depth - 1, node.low, node.high, node.conv_id)
            self._add(above, node)
            node = above
        return node

    def _add(self, parent: _Node, child: _Node) -> None:
        self._close(child)
        child.parent = parent
        parent.high = max(parent.high, child.high)
        parent.conv_id = min(parent.conv_id, child.conv_id)
        parent.n_convs += child.n_convs
        parent.n_children += not self._began_before(child)
        parent.n_leaves += child.n_leaves
        parent.saved_tokens += child.saved_tokens

    def _close(self, node: _Node) -> None:
        """All paths below the node are known."""
        if node.ends_sha256 and node.low == node.high and not self._goes_on(node):
            node.n_leaves = 1
        size = self.rows[node.low]["sizes"][node.depth - 1] if node.depth else 0
        node.saved_tokens += size * (node.n_convs - (not self._began_before(node)))
        self.nodes.append(node)

    def _began_before(self, node: _Node) -> bool:
        return node.low == 0 and node.depth <= self.before

    def _goes_on(self, node: _Node) -> bool:
        return node.high == len(self.rows) - 1 and node.depth <= self.after

    def _digests(self, path: bytes, upto: int) -> list[str]:
        digest, out = hashlib.md5(), []
        for depth in range(upto + 1):
            out.append(digest.hexdigest())
            digest.update(path[depth * _STEP : (depth + 1) * _STEP])
        return out

    def table(self) -> Iterator[dict]:
        """The nodes, with a ``key`` for those that neighbours may hold too."""
        first, last = self._digests(self.rows[0]["path"], self.before), self._digests(self.rows[-1]["path"], self.after)

        def key(node: _Node | None) -> str | None:
            if node is None:
                return None
            return first[node.depth] if self._began_before(node) else last[node.depth] if self._goes_on(node) else None

        for node in self.nodes:
            above = key(node.parent)
            yield {name: getattr(node, name) for name in _FIGURES} | {
                "key": key(node), "parent_key": above, "parent_conv_id": node.parent.conv_id if node.parent and not above else None
            }


_FIGURES = ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
_NODES = pa.schema(
    [(name, pa.int64()) for name in _FIGURES[:-1]]
    + [("ends_sha256", pa.string()), ("key", pa.string()), ("parent_key", pa.string()), ("parent_conv_id", pa.int64())]
)
_NODE_COLUMNS = ", ".join(f"{field.name} {'string' if field.type == pa.string() else 'long'}" for field in _NODES)


def _forest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if rows := [row for part in parts for row in part.to_pylist()]:
        nodes = _Forest(rows).table()
        while some := list(islice(nodes, 10_000)):
            yield pa.RecordBatch.from_pylist(some, _NODES)


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each different beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; they stand by turn, null turns
    first, equal ones by role and text.  Null roles and texts count as empty, rows without
    ``conv_id`` are left out.  ``conversations`` names every ``conv_id`` once or more, so
    that those without turns are seen too.  The members of a node are the conversations
    that begin with its ``depth`` turns; ``conv_id`` and ``parent_conv_id`` name it and its
    parent by their least members.  ``saved_tokens`` is what storing each text once saves
    in the node and below it, in UTF-8 bytes, and ``ends_sha256`` the digest of the ids that
    end here, in order.  Without conversations the result is empty.
    """
    ranged = _paths(turns, conversations).repartitionByRange("path").sortWithinPartitions("path", "conv_id")
    columns = "path binary, sizes array<int>, conv_id long, n_convs long, ends_sha256 string"
    ended = ranged.select("conv_id", "path", "sizes").mapInArrow(_ending_here, columns)
    paths = stored(ended.withColumn("part", F.spark_partition_id()))  # the next steps need the same partitions again
    nodes = stored(paths.join(F.broadcast(_borders(paths)), "part").mapInArrow(_forest, _NODE_COLUMNS))
    sums = [F.sum(name).alias(name) for name in _FIGURES[2:-1]]
    met = nodes.filter("key IS NOT NULL").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *sums,
        F.max("ends_sha256").alias("ends_sha256"), F.min("parent_key").alias("parent_key"),
    )
    met = stored(met)
    above = met.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    inside = nodes.filter("key IS NULL AND parent_key IS NULL").select(*_FIGURES, "parent_conv_id")
    below = nodes.filter("key IS NULL AND parent_key IS NOT NULL").select(*_FIGURES, "parent_key")
    rest = below.unionByName(met.select(*_FIGURES, "parent_key")).join(above, "parent_key", "left").select(*_FIGURES, "parent_conv_id")
    counts = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    return inside.unionByName(rest).select(
        "conv_id", "depth", "parent_conv_id", *counts, F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")
    )
