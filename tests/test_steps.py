"""Write obligations: outputs that must add up, atomic replacement, and failures that keep old state."""

import os

import pytest
from pyspark.sql import functions as F

from starforge.plans import landing, quality
from starforge.schema import BRONZE_COLUMNS
from starforge.sources.tables import read_bronze


def _bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_valid_and_quarantine_add_up_to_input(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "checked")
    valid, quarantine = quality.split_valid(quality.checked_bronze(read_bronze(spark, odd)), out)
    bronze = read_bronze(spark, odd)
    assert _bag(valid.unionByName(quarantine.drop("rules")), BRONZE_COLUMNS) == _bag(bronze, BRONZE_COLUMNS)
    assert quarantine.where(F.size("rules") == 0).count() == 0
    assert valid.groupBy("Transaction_ID").count().where("count > 1").count() == 0
    assert {"_SUCCESS", "status=quarantine", "status=valid"} <= set(os.listdir(out))


def test_landing_quarantine_keeps_failing_column(spark, odd, scratch_dir):
    parsed, rejected = landing.ingest_landing(landing.read_landing(spark, odd), os.path.join(scratch_dir, "landing"))
    lines = landing.distinct_lines(landing.read_landing(spark, odd))
    headers = lines.where(landing.is_header()).count()
    assert parsed.count() + rejected.count() + headers == lines.count()
    assert rejected.where(F.col("failed_column").isNull()).count() == 0
    assert set(r.failed_column for r in rejected.select("failed_column").distinct().collect()) <= {
        "Revenue", "Units_Sold", "Day", "Month", "Year", "Quarter", "Discount_Applied"}
