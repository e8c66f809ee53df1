"""Loads that go through the whole star schema: quarters of bronze, name periods of stores, uploaded files."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duckdb_rows
from starforge.plans import name_periods
from starforge.plans import sql as oracle
from starforge.plans.dates import by_quarter, dated_star_load, load_quarter
from starforge.plans.landing import read_landing
from starforge.plans.silver import silver_sales
from starforge.plans.warehouse import DIM_STORE, StarSchema
from starforge.schema import BRONZE_SCHEMA, SALE_COLUMNS, SILVER_SCHEMA
from starforge.sources.snapshots import BatchFolderTable
from starforge.sources.tables import read_bronze


def test_quarters_give_the_dated_fact(spark, odd, scratch_dir):
    fact = dated_star_load(spark, odd, scratch_dir)
    assert_same_rows(fact, duckdb_rows(odd, oracle.statement("dated_star_load")))
    star, silver = StarSchema(spark, f"{scratch_dir}/gold"), BatchFolderTable(spark, f"{scratch_dir}/silver", SILVER_SCHEMA)
    before = fact.toPandas()
    last = silver.batches()[-1]
    again = spark.read.parquet(f"{silver.root}/batch={last}")
    load_quarter(star, silver, last, again)
    assert_same_rows(star.fact.read(), before)
    assert silver.read().count() == read_bronze(spark, odd).count()


def test_name_periods_match_sql(spark, odd):
    assert_same_rows(name_periods.store_dimension_history(spark, odd), duckdb_rows(odd, oracle.statement("store_dimension_history")))


def test_late_sales_split_move_and_join_periods(spark, scratch_dir):
    """Made-up sales of one store; after every load the periods are those of all sales so far."""
    star = StarSchema(spark, f"{scratch_dir}/gold")
    history = name_periods.NamePeriods(star, f"{scratch_dir}/names", block_characters=2)

    def load(at, *sales):
        rows = [{"Transaction_ID": i, "Store_ID": "S1", "StoreName": n, "Copy_Run_ID": at} for i, n in sales]
        frame = spark.createDataFrame([[row.get(c) for c in BRONZE_SCHEMA.names] for row in rows], BRONZE_SCHEMA)
        frame = frame.withColumn("Ingested_At", F.timestamp_seconds(F.lit(at)))
        star.load_dimension(DIM_STORE, frame)
        return [(r["StoreName"], r["valid_from"], r["valid_to"]) for r in history.load(frame).orderBy("valid_from").collect()]

    assert load(1, ("T10", "East"), ("T15", "EAST "), ("T30", "Harbour"), ("T41", None)) == [("EAST ", "T10", "T30"), ("Harbour", "T30", None)]
    assert load(2, ("T12", "West"), ("T05", "East")) == [("East", "T05", "T12"), ("West", "T12", "T15"), ("EAST ", "T15", "T30"), ("Harbour", "T30", None)]
    joined = [("EAST ", "T05", "T30"), ("Harbour", "T30", None)]
    assert load(3, ("T12", "East")) == joined  # a correction takes the name in between away again
    assert load(2, ("T12", "West")) == joined  # an older version that comes late changes nothing
    sales = spark.createDataFrame([("S1", "T29"), ("S1", "T30"), ("S1", "T01"), ("S2", "T30")], "Store_ID string, Transaction_ID string")
    named = name_periods.with_name_at_sale(sales, history.periods.read()).collect()
    assert sorted((r["Store_ID"], r["Transaction_ID"], r["name_at_sale"]) for r in named if r["name_at_sale"]) == [
        ("S1", "T29", "EAST "), ("S1", "T30", "Harbour")]
    assert len(named) == 4


@pytest.fixture()
def uploaded(tmp_path):
    """Two made-up files; the second has a line with a field too many and one without its last fields."""
    header = ",".join(SALE_COLUMNS)
    good = 'S1,V1,AB-1,{},1,{},5,6,2024,2,"East, old",Vendor,Audio,Brand,0.1,Regular,Online'
    (tmp_path / "a.csv").write_text("\n".join([header, good.format("10.00", "T1"), good.format("$1", "T2")]) + "\n")
    (tmp_path / "b.csv").write_text("\n".join([header, good.format("11.00", "T1"), good.format("1", "T3") + ",more", "S1,V1", header]) + "\n")
    return str(tmp_path)


def test_each_quarter_reads_only_its_own_files(spark, odd):
    files = [{row[0] for row in rows.select(F.input_file_name()).distinct().collect()} for _, rows in by_quarter(read_bronze(spark, odd))]
    assert len(files) > 1 and sum(map(len, files)) == len(set().union(*files))
