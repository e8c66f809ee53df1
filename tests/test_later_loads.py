"""What later loads change in the warehouse and what they leave alone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from starforge.functions.scalars import sale_date
from starforge.operators.versions import current_sales
from starforge.plans import dates, names
from starforge.plans.silver import silver_sales
from starforge.plans.warehouse import DIM_DATE, DIM_TRANSACTION, StarSchema, build_star, fact_rows
from starforge.schema import SILVER_COLUMNS
from starforge.sources.tables import read_bronze


def test_sale_moved_to_another_store_keeps_one_fact_row(spark, sf0001, scratch_dir):
    silver = silver_sales(read_bronze(spark, sf0001))
    star = build_star(spark, silver, scratch_dir)
    before = star.fact.read().count()
    moved = silver.where("Store_ID = 'ST0001'").withColumn("Store_ID", F.lit("ST9999"))
    star.load_dimensions(moved)
    star.load_fact(moved)
    assert star.fact.read().count() == before
    assert star.enriched().where("Store_ID = 'ST9999'").count() == moved.select("Transaction_ID").distinct().count()


def test_every_sale_has_the_key_of_its_date(spark, odd, scratch_dir):
    dates.dim_date_load(spark, odd, scratch_dir)
    star = StarSchema(spark, scratch_dir)
    ids = star.dimension(DIM_TRANSACTION)
    dated = star.fact.read().join(ids, "dim_transaction_key").join(star.dimension(DIM_DATE), "dim_date_key", "left")
    sales = current_sales(read_bronze(spark, odd), ["Year", "Month", "Day"]).select("Transaction_ID", sale_date().alias("Sale_Date"))
    assert_same_rows(dated.select("Transaction_ID", "Sale_Date"), sales.toPandas())


def test_older_dates_of_a_later_load_are_numbered_last(spark, scratch_dir):
    star = StarSchema(spark, scratch_dir)
    parts = "Year smallint, Month tinyint, Day tinyint"
    star.load_dimension(DIM_DATE, spark.createDataFrame([(2024, 2, 29), (2024, 1, 5), (2023, 2, 29), (0, 1, 1), (None, 1, 1)], parts))
    for _ in range(2):
        after = star.load_dimension(DIM_DATE, spark.createDataFrame([(2022, 7, 1), (2024, 1, 5)], parts))
    keys = {row["Sale_Date"]: row["dim_date_key"] for row in after.collect()}
    assert keys == {dt.date(2024, 1, 5): 1, dt.date(2024, 2, 29): 2, dt.date(2022, 7, 1): 3}


def test_names_show_each_complete_load(spark, odd, scratch_dir):
    seen = names.gold_tables_by_name(spark, odd, scratch_dir, "gold_of_test").collect()
    rows = {(row["load"], row["table_name"]): row["rows"] for row in seen}
    assert len(rows) == 18 and all(count == 0 for (load, _), count in rows.items() if load == 0)
    assert all(rows[load, "factsales"] == rows[load, "dim_transaction"] for load in range(3))
    assert 0 < rows[1, "factsales"] < rows[2, "factsales"]
    assert rows[2, "silver"] == read_bronze(spark, odd).count()
    assert {tuple(row["columns"]) for row in seen if row["table_name"] == "silver"} == {tuple(SILVER_COLUMNS)}
    assert spark.sql("SELECT * FROM gold_of_test.factsales").count() == rows[2, "factsales"]


FACT_BY_NAME = ["Transaction_ID", "Store_ID", "Vendor_ID", "Product_SKU", "Revenue", "Units_Sold"]


def test_small_load_leaves_other_parts_alone(spark, sf0001, scratch_dir):
    silver = silver_sales(read_bronze(spark, sf0001))
    star = StarSchema(spark, scratch_dir, sales_per_part=500)
    star.load_dimensions(silver)
    star.load_fact(silver)
    before = {name: set(table.folders()) for name, table in (("ids", star.dims["dim_transaction"]), ("fact", star.fact))}
    sale = star.enriched().orderBy("Transaction_ID").first()["Transaction_ID"]
    corrected = silver.where(F.col("Transaction_ID") == sale).withColumn("Revenue", F.lit(7).cast("decimal(10,2)"))
    batch = corrected.unionByName(corrected.withColumn("Transaction_ID", F.lit("TXN999999999999")))
    count = star.fact.read().count()
    rewritten = []
    for _ in range(2):  # the second load repeats the first and changes nothing
        star.load_dimensions(batch)
        star.load_fact(batch)
        assert star.fact.read().count() == count + 1
        assert star.enriched().where("Revenue = 7").select("Transaction_ID").distinct().count() == 2
        rewritten.append({part for part, _ in before["fact"] - set(star.fact.folders())})
    assert before["ids"] < set(star.dims["dim_transaction"].folders()) and len(before["fact"]) > 2
    assert rewritten[0] == {"0"}


def test_a_sale_that_stands_twice_in_a_batch_is_refused(spark, sf0001, scratch_dir):
    """The lookup of the transaction's key brings a sale's rows together; a sale that stands twice is refused there."""
    silver = silver_sales(read_bronze(spark, sf0001)).dropDuplicates(["Transaction_ID"]).checkpoint()
    star = StarSchema(spark, scratch_dir)
    star.load_dimensions(silver)
    rows = fact_rows(silver, star.dimensions(), one_row_per_sale=True)
    assert rows.count() == silver.count()
    with pytest.raises(Exception, match="several source rows for merge key"):
        fact_rows(silver.unionByName(silver.limit(1)), star.dimensions(), one_row_per_sale=True).collect()
