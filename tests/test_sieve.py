"""Rows whose key is surely on no list stay out of the shuffle, and none that has a match is lost."""

from pyspark.sql import functions as F

from starforge.operators.sieve import having, lacking, repeated_keys, sifted
from starforge.operators.versions import current_sales, current_whole_sales
from starforge.sources.tables import read_bronze
from starforge.streaming.jobs import first_copies_of


def test_sifted_keeps_every_match_and_few_other_rows(spark):
    rows = spark.range(50_000).select(F.concat(F.lit("T"), "id").alias("key"), "id")
    keys = rows.where("id % 50 = 0").select("key")
    likely, others = sifted(rows, keys, "key")
    assert likely.columns == others.columns == rows.columns
    assert others.where("id % 50 = 0").count() == 0
    assert likely.where("id % 50 = 0").count() == 1000
    assert likely.count() < 1100
    assert likely.count() + others.count() == 50_000


def test_sifted_takes_nulls_for_equal(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "key string, n int")
    likely, others = sifted(rows, repeated_keys(rows, "key"), "key")
    assert sorted(r.n for r in likely.collect()) == [1, 2]
    assert [r.n for r in others.collect()] == [3]


def test_current_whole_sales_are_the_current_sales(spark, odd):
    bronze = read_bronze(spark, odd)
    whole, plain = current_whole_sales(bronze), current_sales(bronze)
    assert whole.columns == plain.columns
    assert whole.exceptAll(plain).count() == plain.exceptAll(whole).count() == 0


def test_first_copy_of_each_new_sale(spark, odd):
    bronze = read_bronze(spark, odd)
    seen = bronze.select("Transaction_ID").distinct().limit(10).localCheckpoint()
    got = first_copies_of(bronze, seen)
    order = F.struct("Ingested_At", "Copy_Run_ID")
    expected = bronze.join(seen, "Transaction_ID", "left_anti").groupBy("Transaction_ID").agg(F.min(order).alias("first"))
    got = got.groupBy("Transaction_ID").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n"))
    assert got.where("n > 1").count() == 0
    assert got.drop("n").exceptAll(expected).count() == expected.exceptAll(got.drop("n")).count() == 0


def test_rows_with_and_without_given_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)], "key string, n int")
    keys = spark.createDataFrame([("a",), ("a",), ("d",), (None,)], "key string")
    assert sorted(row["n"] for row in having(rows, keys, "key").collect()) == [1, 2]
    assert sorted(row["n"] for row in lacking(rows, keys, "key").collect()) == [3, 4, 5]
