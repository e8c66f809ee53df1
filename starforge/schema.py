"""The sales data model: column names, types and the source table's rules.

The source table declares 17 sale columns, all required, with length limits on
text and range or domain checks on some numbers.  Bronze adds two lineage columns
written by the copy job, and silver adds two derived columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 sale columns in the source table's declared order, with their types.
SALE_FIELDS: list[tuple[str, T.DataType]] = [
    ("Store_ID", T.StringType()),
    ("Vendor_ID", T.StringType()),
    ("Product_SKU", T.StringType()),
    ("Revenue", T.DecimalType(10, 2)),
    ("Units_Sold", T.IntegerType()),
    ("Transaction_ID", T.StringType()),
    ("Day", T.ByteType()),
    ("Month", T.ByteType()),
    ("Year", T.ShortType()),
    ("Quarter", T.ByteType()),
    ("StoreName", T.StringType()),
    ("VendorName", T.StringType()),
    ("Category", T.StringType()),
    ("Product_Brand", T.StringType()),
    ("Discount_Applied", T.DecimalType(4, 3)),
    ("Customer_Segment", T.StringType()),
    ("Sales_Channel", T.StringType()),
]
SALE_COLUMNS: list[str] = [name for name, _ in SALE_FIELDS]

# Lineage columns the copy job adds to every bronze row.
LINEAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("Copy_Run_ID", T.LongType()),
    ("Ingested_At", T.TimestampType()),
]
BRONZE_COLUMNS: list[str] = SALE_COLUMNS + [name for name, _ in LINEAGE_FIELDS]

# Columns that silver derives from each bronze row.
DERIVED_FIELDS: list[tuple[str, T.DataType]] = [
    ("Product_Category_Code", T.StringType()),
    ("revenue_per_unit", T.DecimalType(21, 13)),
]
SILVER_COLUMNS: list[str] = BRONZE_COLUMNS + [name for name, _ in DERIVED_FIELDS]


def struct_of(fields: list[tuple[str, T.DataType]], nullable: bool = True) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t in fields])


SALE_SCHEMA = struct_of(SALE_FIELDS)
BRONZE_SCHEMA = struct_of(SALE_FIELDS + LINEAGE_FIELDS)
SILVER_SCHEMA = struct_of(SALE_FIELDS + LINEAGE_FIELDS + DERIVED_FIELDS)

# Maximum text length of each VARCHAR column of the source table, in code points.
TEXT_LIMITS: dict[str, int] = {
    "Store_ID": 10,
    "Vendor_ID": 10,
    "Product_SKU": 15,
    "Transaction_ID": 15,
    "StoreName": 30,
    "VendorName": 25,
    "Category": 20,
    "Product_Brand": 20,
    "Customer_Segment": 15,
    "Sales_Channel": 10,
}

# Inclusive bounds of the source table's CHECK constraints.
RANGE_RULES: dict[str, tuple[object, object]] = {
    "Day": (1, 31),
    "Month": (1, 12),
    "Quarter": (1, 4),
    "Discount_Applied": (0, 1),
}

# The only values the source table accepts for the sales channel.
CHANNELS: tuple[str, str] = ("Online", "In-Store")

# Rule names of the sales contract, in the order they are reported.
RULES: list[str] = [
    "check_not_null",
    "check_type_fit",
    "check_range",
    "check_domain",
    "check_primary_key",
]

# Schema of the warehouse cursor table.
WATERMARK_SCHEMA = T.StructType([T.StructField("last_load", T.StringType(), True)])

# Schema of the copy-run log.
COPY_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("source_system", T.StringType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("finished_at", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("last_load_before", T.StringType(), True),
        T.StructField("last_load_after", T.StringType(), True),
        T.StructField("rows_copied", T.LongType(), True),
        T.StructField("error_message", T.StringType(), True),
    ]
)
