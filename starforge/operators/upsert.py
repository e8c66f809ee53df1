"""Type 1 upserts (overwrite in place).

A match takes every source value, nulls included; other source rows are inserted; target
rows with no match stay.  A source that holds a merge key twice is refused: it would leave
two rows for one key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.sieve import sifted
from starforge.sources.parts import PART, PartedTable


def each_key_once(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``source`` itself; computing it fails if two rows have equal keys, nulls being equal."""
    others = [F.col(c) for c in source.columns if c not in keys]
    counted = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.first(F.struct(*others, F.lit(0).alias("_"))).alias("_row"))
    refusal = F.raise_error(F.concat(F.lit("several source rows for merge key "), F.to_json(F.struct(*keys))))
    checked = counted.withColumn("_row", F.when(F.col("_rows") == 1, F.col("_row")).otherwise(refusal))
    return checked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in source.columns])


def _without(target: DataFrame, source: DataFrame, keys: Sequence[str], how: str = "left_anti") -> DataFrame:
    """Target rows that have no match in the source (or with ``left_semi`` only those that have one)."""
    wanted = source.select(*[F.col(k).alias(f"_src_{k}") for k in keys])
    condition = F.lit(True)
    for k in keys:
        condition = condition & target[k].eqNullSafe(wanted[f"_src_{k}"])
    return target.join(wanted, condition, how)


def upsert_null_safe(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target after the upsert, matching null-safely on all of ``keys`` (two nulls match), so a replay adds nothing."""
    source = each_key_once(source.select(*target.columns), keys)
    return _without(target, source, keys).unionByName(source)


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """The target after the upsert on one key."""
    return upsert_null_safe(target, source, [key])


def upsert_into(table: PartedTable, source: DataFrame, keys: Sequence[str], part: Callable[[], Column], unique: bool = False) -> None:
    """Upsert into a stored table, rewriting only parts that hold a match; other new rows are added in new files.

    ``part`` tells the part by the merge keys, so a match lies in the part of its source row.
    ``unique`` says that the source was grouped by its keys, which spares the check for repeated ones.
    Stored rows are only shuffled if the source may hold their key.
    """
    source = source.select(*[F.col(field.name).cast(field.dataType) for field in table.schema])
    source = source if unique else each_key_once(source, keys)
    if not table.exists():
        table.write(source, part())
        return
    source = source.persist()
    try:
        near = {str(row[0]) for row in source.select(part()).distinct().collect()}  # at most one for each part
        held = sifted(table.read(near, with_part=True), source, keys)[0]
        matched = {row[PART] for row in _without(held, source, keys, "left_semi").select(PART).distinct().collect()}
        likely, others = sifted(table.read(matched), source, keys)
        kept = _without(likely, source, keys).unionByName(others)
        table.write(kept.unionByName(source), part(), replaces=matched)
    finally:
        source.unpersist()
