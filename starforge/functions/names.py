"""Name normalisation for store and vendor names.

Spark has no Unicode normalisation function, so these are vectorised pandas
UDFs.  Jobs apply them to the distinct names of a table (a few per store or
vendor), never to every sale, so the Python cost does not grow with the sales.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalise_text(value: str | None) -> str | None:
    """Unicode NFC, white space trimmed at both ends and inner runs collapsed to one space."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split())


def match_key_text(value: str | None) -> str | None:
    """``normalise_text`` in full Unicode lower case."""
    normalised = normalise_text(value)
    return None if normalised is None else normalised.lower()


def coded_value_key_text(value: str | None) -> str | None:
    """Unicode NFC, trimmed, lower-cased, with spaces and hyphens removed."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower().replace(" ", "").replace("-", "")


def _vectorised(fn):
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: fn(v) if isinstance(v, str) else None)

    apply.__name__ = fn.__name__
    return F.pandas_udf(apply, T.StringType())


normalise_name = _vectorised(normalise_text)
name_match_key = _vectorised(match_key_text)
coded_value_key = _vectorised(coded_value_key_text)
