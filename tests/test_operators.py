"""Surrogate keys and upserts on small hand-made frames."""

import pytest
from pyspark.sql import functions as F

from starforge.operators import keys, upsert
from starforge.sources.parts import PartedTable


def test_highest_key_of_an_empty_dimension(spark):
    empty = spark.createDataFrame([], "k long")
    assert spark.range(1).select(keys.max_key(empty, "k").alias("m")).first().m == 0


def test_upserts(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    assert sorted(map(tuple, upsert.upsert(target, source, "k").collect()), key=repr) == sorted(
        [(1, "a"), (2, None), (3, "c")], key=repr)
    facts = spark.createDataFrame([(None, 1, 10), (2, 2, 20)], "a int, b int, m int")
    again = spark.createDataFrame([(None, 1, 11)], "a int, b int, m int")
    merged = sorted(map(tuple, upsert.upsert_null_safe(facts, again, ["a", "b"]).collect()), key=repr)
    assert merged == sorted([(None, 1, 11), (2, 2, 20)], key=repr)


def test_repeated_source_keys_are_refused(spark, scratch_dir):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    twice = spark.createDataFrame([(2, "c"), (2, "d")], "k int, v string")
    with pytest.raises(Exception, match="several source rows for merge key"):
        upsert.upsert(target, twice, "k").collect()
    table = PartedTable(spark, scratch_dir, target.schema)
    with pytest.raises(Exception, match="several source rows for merge key"):
        upsert.upsert_into(table, twice, ["k"], lambda: F.lit("all"))
    assert not table.exists()
