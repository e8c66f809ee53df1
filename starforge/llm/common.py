"""Small helpers the corpus operators share: columns by role, shared-storage checkpoints, word codes."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import checkpoint_root, new_work_dir

#: The white space that separates words: space and the five control characters from tab to return.
SPACES = r"[\x20\x09-\x0D]+"
ROW = "__row"


def documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written as Parquet to a new shared folder and read back."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a lasting number of their own, ``ROW``, as ids may be null or repeated."""
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def by_row(rows: DataFrame) -> DataFrame:
    """The texts of ``keyed`` rows, with the row's number as ``doc_id``."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, in ``folder`` or else where TOKENIZER_DIR points."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def word_codes(texts: Iterable[str | None], lower: bool = False) -> list[np.ndarray]:
    """For each text its words as 64-bit codes; equal words have equal codes on every machine."""
    split = [(t.lower() if lower else t).encode("utf-8", "surrogatepass").split() if t else [] for t in texts]
    flat = np.empty(sum(map(len, split)), dtype=object)
    flat[:] = [word for words in split for word in words]
    codes = pd.util.hash_array(flat, categorize=True) if len(flat) else np.empty(0, np.uint64)
    return np.split(codes, np.cumsum([len(words) for words in split])[:-1]) if split else []


def small_batches(parts: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, so that only few texts are held as separate words at a time."""
    for part in parts:
        for start in range(0, part.num_rows, rows):
            yield part.slice(start, rows)


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """One code for each run of ``width`` consecutive words."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * np.uint64(0x100000001B3) + codes[i : i + n]
    return mix(out)


def places_of_windows(codes: np.ndarray, window: int) -> np.ndarray:
    """For every ``window`` consecutive codes the position of the least one."""
    if not len(codes):
        return np.empty(0, np.int64)
    view = np.lib.stride_tricks.sliding_window_view(codes, min(window, len(codes)))
    return view.argmin(axis=1) + np.arange(len(view))


def minimisers(codes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the least code of every ``window`` consecutive ones.

    The choice depends on content alone, so a passage found in two texts gets the
    same positions in both.
    """
    at = places_of_windows(codes, window)
    return at[np.r_[True, at[1:] != at[:-1]][: len(at)]]


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup a partition sorted by ``keys`` so that no group of equal keys is torn between two tables."""
    kept: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        last = [table.column(k)[-1].as_py() for k in keys]
        if kept and [kept[-1].column(k)[-1].as_py() for k in keys] == last and [table.column(k)[0].as_py() for k in keys] == last:
            kept.append(table)
            continue
        same = np.ones(table.num_rows, bool)
        for k, value in zip(keys, last, strict=True):
            same &= table.column(k).to_numpy() == value
        cut = int(np.argmin(same[::-1]))
        cut = table.num_rows - cut if not same.all() else 0
        if cut:
            yield pa.concat_tables([*kept, table.slice(0, cut)]).combine_chunks()
            kept = [table.slice(cut)]
        else:
            if kept:
                yield pa.concat_tables(kept).combine_chunks()
            kept = [table]
    if kept:
        yield pa.concat_tables(kept).combine_chunks()


def starts_of(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which a new group begins, and the number of rows at the end."""
    new = np.ones(table.num_rows, bool)
    new[1:] = False
    for k in keys:
        values = table.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.r_[np.flatnonzero(new), table.num_rows]
