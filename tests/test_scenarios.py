"""Hand-sized scenarios with expected values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from starforge.operators.keys import assign_surrogate_keys
from starforge.schema import BRONZE_SCHEMA

# made-up sales: two batches that exercise a repeated store, zero units, new members and a rename
SCENARIO = [
    (1, "T001", "S2", "North", "V1", "AB-1", "100.00", 4),
    (1, "T002", "S2", "North", "V2", "CD-1-X", "10.00", 3),
    (1, "T003", "S3", "South", "V1", "AB-1", "50.00", 0),
    (2, "T004", "S1", "East", "V3", "AA", "9.00", 2),
    (2, "T005", "S2", "Harbour", "V1", "AB-1", "30.00", 1),
]


def _sale(run, txn, store, name, vendor, sku, revenue, units):
    return {
        "Store_ID": store, "Vendor_ID": vendor, "Product_SKU": sku, "Revenue": Decimal(revenue),
        "Units_Sold": units, "Transaction_ID": txn, "Day": 15, "Month": 6, "Year": 2024, "Quarter": 2,
        "StoreName": name, "VendorName": "Vendor", "Category": "Audio", "Product_Brand": "Brand",
        "Discount_Applied": Decimal("0.100"), "Customer_Segment": "Regular", "Sales_Channel": "Online",
        "Copy_Run_ID": run, "Ingested_At": dt.datetime(2024, 6, 15, 10, run),
    }


def _bronze(spark, batches):
    rows = [_sale(*r) for r in SCENARIO if r[0] in batches]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _check_two_batches(wh):
    star = wh.star
    dims = {spec.name: star.dimension(spec) for spec in star_specs()}
    assert _rows(dims["dim_store"], "Store_ID", "StoreName", "dim_store_key") == [
        ("S1", "East", 3), ("S2", "Harbour", 1), ("S3", "South", 2)]
    assert _rows(dims["dim_product"], "Product_SKU", "Product_Category_Code", "dim_product_key") == [
        ("AA", "AA", 3), ("AB-1", "AB", 1), ("CD-1-X", "CD", 2)]
    assert _rows(dims["dim_vendor"], "Vendor_ID", "dim_vendor_key") == [("V1", 1), ("V2", 2), ("V3", 3)]
    assert _rows(dims["dim_transaction"], "Transaction_ID", "dim_transaction_key") == [
        (f"T00{i}", i) for i in range(1, 6)]
    fact = star.fact.read()
    assert _rows(fact, "dim_product_key", "dim_store_key", "dim_transaction_key", "dim_vendor_key") == sorted(
        [(1, 1, 1, 1), (2, 1, 2, 2), (1, 2, 3, 1), (3, 3, 4, 3), (1, 1, 5, 1)])
    totals = fact.agg(F.sum("Revenue"), F.sum("Units_Sold")).first()
    assert totals[0] == Decimal("199.00") and totals[1] == 10
    per_unit = {r.Transaction_ID: r.revenue_per_unit for r in wh.silver.read().collect()}
    assert {k: (str(v) if v is not None else None) for k, v in per_unit.items()} == {
        "T001": "25.0000000000000", "T002": "3.3333333333333", "T003": None,
        "T004": "4.5000000000000", "T005": "30.0000000000000"}
    assert wh.cursor.read().first()["last_load"] == "T005"


def star_specs():
    from starforge.plans.warehouse import DIMENSIONS

    return DIMENSIONS


# ---------------------------------------------------------------- contract cases


def _text_row(**changes):
    # made-up sale as it would arrive from a CSV, every field as text
    row = {
        "Store_ID": "ST0412", "Vendor_ID": "VND0388", "Product_SKU": "QRT-9Z", "Revenue": "612.50",
        "Units_Sold": "3", "Transaction_ID": "TXN700000101", "Day": "5", "Month": "11", "Year": "2023",
        "Quarter": "4", "StoreName": "Harbour Arcade", "VendorName": "Lumen Supply", "Category": "Audio",
        "Product_Brand": "Quarto", "Discount_Applied": "0.125", "Customer_Segment": "Student",
        "Sales_Channel": "Online",
    }
    row.update(changes)
    return row


CASES = [
    ({"Store_ID": None}, ["check_not_null"]),
    ({"Revenue": None}, ["check_not_null"]),
    ({"Store_ID": "ST00000001X"}, ["check_type_fit"]),
    ({"Revenue": "100000000.00"}, ["check_type_fit"]),
    ({"Units_Sold": "abc"}, ["check_type_fit"]),
    ({"Day": "0"}, ["check_range"]),
    ({"Day": "32"}, ["check_range"]),
    ({"Month": "13"}, ["check_range"]),
    ({"Quarter": "5"}, ["check_range"]),
    ({"Discount_Applied": "-0.001"}, ["check_range"]),
    ({"Discount_Applied": "1.001"}, ["check_range"]),
    ({"Sales_Channel": "Phone"}, ["check_domain"]),
    ({"Sales_Channel": "online"}, ["check_domain"]),
    ({"Discount_Applied": "0"}, []),
    ({"Discount_Applied": "1"}, []),
    ({"Units_Sold": "0"}, []),
    ({"Revenue": "-5.00"}, []),
    ({"Day": "31", "Month": "2"}, []),
    ({"Month": "1", "Quarter": "4"}, []),
]


def _typed(spark, rows):
    text = spark.createDataFrame(rows, "Store_ID string, Vendor_ID string, Product_SKU string, Revenue string, "
                                 "Units_Sold string, Transaction_ID string, Day string, Month string, Year string, "
                                 "Quarter string, StoreName string, VendorName string, Category string, "
                                 "Product_Brand string, Discount_Applied string, Customer_Segment string, "
                                 "Sales_Channel string")
    return text


# ---------------------------------------------------------------- keys


@settings(max_examples=12, deadline=None)
@given(
    keys=st.sets(st.text(alphabet="ABCabc-_ 0123456789é", min_size=0, max_size=6), min_size=0, max_size=60),
    partitions=st.integers(min_value=1, max_value=9),
    after=st.integers(min_value=0, max_value=1000),
)
def test_surrogate_keys_dense_ordered_and_partition_independent(spark, keys, partitions, after):
    df = spark.createDataFrame([(k,) for k in keys], "nk string").repartition(partitions)
    got = sorted((r.nk, r.k) for r in assign_surrogate_keys(df, "nk", "k", after).collect())
    expected = sorted(zip(sorted(keys, key=lambda s: s.encode("utf-8")), range(after + 1, after + 1 + len(keys))))
    assert got == expected


# ---------------------------------------------------------------- loads that start from a cursor used before


def _quarantined(wh):
    return sorted(row["Transaction_ID"] for row in wh.quarantine().collect())
