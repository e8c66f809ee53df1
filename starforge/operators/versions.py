"""Reduce repeated copies of a record to one version per key.

Bronze can hold a sale several times: exact re-copies, rows left by failed
copy runs, and later corrections.  The current version is the copy with the
latest ``Ingested_At``, ties going to the highest ``Copy_Run_ID``.

The reduction is a grouped ``max_by`` rather than a ranking window: the
aggregate is combined map-side, so even a key repeated on a third of all rows
reaches the shuffle as one row per map task instead of landing whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.sieve import repeated_keys, sifted
from starforge.schema import BRONZE_COLUMNS

VERSION_ORDER = ("Ingested_At", "Copy_Run_ID")


def latest_by(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest.  Returns ``columns`` (default: all)."""
    keys = [key] if isinstance(key, str) else list(key)
    columns = list(columns) if columns is not None else df.columns
    carried = [c for c in columns if c not in keys]
    if not carried:
        return df.select(*keys).distinct()
    chosen = F.max_by(F.struct(*carried), F.struct(*order)).alias("_v")
    return df.groupBy(*keys).agg(chosen).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in carried]).select(*columns)


def current_sales(bronze: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``Transaction_ID`` (compared exactly): its latest version.

    Pass only the columns a job needs; the scan then reads only those.
    """
    columns = list(columns) if columns is not None else list(BRONZE_COLUMNS)
    if "Transaction_ID" not in columns:
        columns = ["Transaction_ID", *columns]
    needed = list(dict.fromkeys([*columns, *VERSION_ORDER]))
    return latest_by(bronze.select(*needed), "Transaction_ID", VERSION_ORDER, columns)


def current_whole_sales(bronze: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The rows of ``current_sales``, for jobs that need most columns of a stored table.

    Most sales are held once, so only those held several times are shuffled; the
    others pass straight from the scan.  That reads the table more than once, which
    costs less than moving whole rows.
    """
    several, single = sifted(bronze, repeated_keys(bronze, "Transaction_ID"), "Transaction_ID")
    current = current_sales(several, columns)
    return current.unionByName(single.select(*current.columns))
