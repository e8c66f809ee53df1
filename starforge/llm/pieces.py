"""Encode and decode texts with a merge-type SentencePiece vocabulary.

Every adjacent pair of symbols that forms a piece waits in an agenda ordered by the
piece's score and then by place; the best pair is merged and its new neighbours join
the agenda, until none is left.  No piece of a suitable vocabulary goes on after a
word, so a text is merged word by word and each distinct word only once while it is
remembered.  In every Arrow batch the newly merged words are encoded by the
sentencepiece library as well, and a difference stops the job.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import documents, small_batches, tokenizer_path

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
#: Words remembered by each Python worker, and the longest of them; a rank that no pair has.
REMEMBERED_WORDS = 300_000
SHORT = 40
NEVER = 1 << 30
_CHECKED_AT_ONCE = 500
_TEXTS_AT_ONCE = 1_000
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PieceCodec:
    """The vocabulary of a model file's bytes, ready to encode and decode."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        pieces = {self.library.id_to_piece(i): i for i in ids if i not in special}
        if any(self.library.is_unused(i) for i in ids) or any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
            raise ValueError("the vocabulary has unused pieces or pieces that span words")
        self.end = self.library.eos_id()
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.known: dict[str, bytes] = {}
        self.names = list(map(str, ids))
        # A symbol is a piece's id, or for a single character without one the vocabulary's size plus its code point.
        self.size = len(ids)
        self.characters = np.arange(sys.maxunicode + 1, dtype=np.int64) + self.size
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        symbol = lambda part: pieces.get(part, self.size + ord(part) if len(part) == 1 else None)
        order = {cost: rank for rank, cost in enumerate(sorted({-self.library.get_score(i) for i in pieces.values()}))}
        pairs = sorted(
            (left << 32 | right, order[-self.library.get_score(i)], i)
            for piece, i in pieces.items()
            for cut in range(1, len(piece))
            if (left := symbol(piece[:cut])) is not None and (right := symbol(piece[cut:])) is not None
        )
        self.pairs, self.ranks, self.merged = (np.array(column, np.int64) for column in zip(*pairs, strict=True))
        self.by_pair = {pair: (rank, i) for pair, rank, i in pairs}

    def agenda(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, the best first, and the piece it makes; NEVER where it makes none."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], NEVER), self.merged[at]

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Ids of many short words, whose agendas advance together: each round merges the best pair of every word."""
        symbols = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
        last = np.r_[owner[1:] != owner[:-1], True]
        ranks, makes = self.agenda(symbols, np.r_[symbols[1:], 0])
        ranks[last] = NEVER
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            place = np.arange(len(symbols))
            best = np.minimum.reduceat(ranks << 32 | place, starts)
            over = best >> 32 == NEVER
            at = (best & 0xFFFFFFFF)[~over]
            symbols[at] = makes[at]
            last[at] = last[at + 1]
            stay = np.repeat(~over, np.diff(np.r_[starts, len(symbols)]))
            if over.any():
                done.append((owner[~stay], symbols[~stay]))
            stay[at + 1] = False
            at = np.cumsum(stay)[at] - 1
            symbols, owner, last, ranks, makes = (x[stay] for x in (symbols, owner, last, ranks, makes))
            changed = np.concatenate([at, at[at > 0] - 1])
            follow = np.minimum(changed + 1, len(symbols) - 1)
            ranks[changed], makes[changed] = self.agenda(symbols[changed], symbols[follow])
            ranks[last] = NEVER
        owner, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        counts = np.bincount(owner, minlength=len(words))
        symbols = symbols[order].astype(np.int32)
        flat, ends = symbols.tobytes(), np.cumsum(counts)
        merged = [flat[4 * start : 4 * end] for start, end in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
        for i in np.unique(owner[order][symbols >= self.size]).tolist():
            merged[i] = self.spell(np.frombuffer(merged[i], np.int32).tolist())
        return merged

    def merge_long(self, word: str) -> bytes:
        """Ids of one word of any length, with its agenda in a heap."""
        symbols = self.characters[np.frombuffer(word.encode("utf-32-le"), np.uint32)].tolist()
        last = len(symbols)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        agenda: list[tuple[int, int, int, int]] = []

        def add(i: int, j: int) -> None:
            if found := self.by_pair.get(pair := symbols[i] << 32 | symbols[j]):
                heappush(agenda, (found[0], i, j, pair))

        for i in range(last - 1):
            add(i, i + 1)
        while agenda:
            _, i, j, pair = heappop(agenda)
            if symbols[i] < 0 or symbols[j] < 0 or after[i] != j or symbols[i] << 32 | symbols[j] != pair:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = self.by_pair[pair][1], -1
            after[i] = k = after[j]
            if k < last:
                before[k] = i
                add(i, k)
            if before[i] >= 0:
                add(before[i], i)
        return self.spell([symbol for symbol in symbols if symbol >= 0])

    def spell(self, symbols: list[int]) -> bytes:
        """The ids as 32-bit numbers, with characters that are no piece written as their bytes."""
        spelled = ([s] if s < self.size else [self.bytes[b] for b in chr(s - self.size).encode()] for s in symbols)
        return np.fromiter(chain.from_iterable(spelled), np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """All ids of each text, without begin or end id; none for a null text."""
        split = [_WORD.findall(self.library.normalize(text)) if text else [] for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        fresh = list(set().union(*split).difference(self.known))
        short = [word for word in fresh if len(word) <= SHORT]
        merged = dict(zip(short, self.merge_words(short), strict=True)) if short else {}
        merged.update((word, self.merge_long(word)) for word in fresh if len(word) > SHORT)
        self.check(merged)
        self.known.update(merged)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
        for word in fresh:
            if len(word) > SHORT:
                del self.known[word]
        return ids

    def check(self, merged: dict[str, bytes]) -> None:
        """Compare merged words with the library, which itself puts a space in front of a text."""
        words = [word for word in merged if word.strip(SPACE)]
        for start in range(0, len(words), _CHECKED_AT_ONCE):
            some = words[start : start + _CHECKED_AT_ONCE]
            text = "".join(some)[1:].replace(SPACE, " ")
            if np.array(self.library.encode(text), np.int32).tobytes() != b"".join(map(merged.__getitem__, some)):
                raise ValueError(f"merged pieces differ from the library's in one of {some[:3]} and {len(some) - 3} more words")


def _model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model_path: str, end_id: bool = True) -> DataFrame:
    """``doc_id`` and ``ids``, the piece ids of the whole text, for every row.

    A null or empty text has no ids but the end id.  Repeated rows are encoded each,
    other columns are not looked at.  ``model_path`` is read once, by the driver.
    """
    model = _model(model_path)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        tail = np.array([codec.end] if end_id else [], np.int32)
        for part in small_batches(parts, _TEXTS_AT_ONCE):
            ids = pa.array([np.append(x, tail) for x in codec.encode(part.column(1).to_pylist())], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return _texts(docs).mapInArrow(batches, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``doc_id`` and ``ids``; null ids give an empty text."""
    model = _model(model_path)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for part in parts:
            texts = [library.decode(ids.as_py() or []) or "" for ids in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(batches, "doc_id long, text string")


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Length and SHA-256 of every text's ids and of what they decode to, without moving the ids out of the task.

    Returns ``doc_id``, ``n_tokens`` with the end id, ``ids_sha256`` over the decimal
    ids with single spaces, ``decoded_sha256`` over the decoded text in UTF-8, and
    ``restored``: whether that is the text itself.
    """
    model = _model(model_path)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for part in parts:
            for start in range(0, part.num_rows, _TEXTS_AT_ONCE):
                some = part.slice(start, _TEXTS_AT_ONCE)
                texts = some.column(1).to_pylist()
                rows = []
                for text, ids in zip(texts, codec.encode(texts), strict=True):
                    ids = [*ids.tolist(), codec.end]
                    back = codec.library.decode(ids)
                    joined = " ".join(map(codec.names.__getitem__, ids))
                    digests = (sha256(x.encode()).hexdigest() for x in (joined, back))
                    rows.append((len(ids), *digests, back == (text or "")))
                columns = [pa.array(column) for column in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([some.column(0), *columns], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "restored"]
    return _texts(docs).mapInArrow(batches, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, restored boolean")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece counts and digests of every document, encoded and decoded with the 32,000-piece vocabulary."""
    return round_trip(documents(spark, tables_dir), tokenizer_path(MODEL))
