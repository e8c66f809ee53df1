"""Table I/O round trips: CSV ingest, path SQL, catalog tables, snapshots and batch folders."""

import os
from decimal import Decimal

import pytest

from starforge.schema import BRONZE_SCHEMA, SALE_COLUMNS, SALE_SCHEMA, WATERMARK_SCHEMA
from starforge.sources import tables
from starforge.sources.snapshots import BatchFolderTable, SnapshotTable

# made-up increment file in the source's CSV layout: header, revenue without decimals, no final newline
CSV = (
    ",".join(SALE_COLUMNS) + "\n"
    "ST0412,VND0388,QRT-9Z,612.5,3,TXN700000101,5,11,2023,4,Harbour Arcade,Lumen Supply,Audio,Quarto,0.125,Student,Online\n"
    "ST0077,VND0214,MOS-T4,80,2,TXN700000102,9,2,2023,1,Station Mall,Orchard Trade,Cameras,Mosaic,0,Regular,In-Store"
)


def test_ingest_csv_keeps_types(spark, scratch_dir):
    path = os.path.join(scratch_dir, "increment.csv")
    with open(path, "w") as f:
        f.write(CSV)
    df = tables.ingest_csv(spark, path)
    assert df.schema == SALE_SCHEMA
    rows = df.orderBy("Transaction_ID").collect()
    assert rows[0].Revenue == Decimal("612.50") and rows[0].Discount_Applied == Decimal("0.125")
    assert rows[1].Units_Sold == 2 and rows[1].Sales_Channel == "In-Store"


def test_ingest_csv_rejects_malformed(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.csv")
    with open(path, "w") as f:
        f.write(CSV.replace(",2,TXN700000102", ",abc,TXN700000102"))
    with pytest.raises(Exception):
        tables.ingest_csv(spark, path).collect()


def test_path_sql_catalog_and_empty(spark, scratch_dir, odd):
    path = os.path.join(scratch_dir, "bronze")
    tables.sink_append(tables.read_bronze(spark, odd), path)
    by_sql = tables.scan_path_sql(spark, path, ["Transaction_ID", "Revenue"])
    assert by_sql.columns == ["Transaction_ID", "Revenue"] and by_sql.count() > 0
    name = "bronze_round_trip"
    tables.sink_overwrite_table(tables.read_bronze(spark, odd), name, os.path.join(scratch_dir, "tbl"))
    assert tables.scan_table(spark, name, ["Transaction_ID"]).count() == by_sql.count()
    empty = tables.scan_or_empty(spark, "no_such_table", WATERMARK_SCHEMA)
    assert empty.count() == 0 and empty.schema == WATERMARK_SCHEMA
    created = tables.create_table(spark, "declared_sales", SALE_SCHEMA, os.path.join(scratch_dir, "declared"))
    assert created.count() == 0 and [f.name for f in created.schema.fields] == SALE_COLUMNS


def test_snapshot_table_ignores_incomplete_writes(spark, scratch_dir):
    table = SnapshotTable(spark, os.path.join(scratch_dir, "t"), WATERMARK_SCHEMA)
    assert table.read() is None
    table.publish(spark.createDataFrame([("A",)], WATERMARK_SCHEMA))
    os.makedirs(os.path.join(scratch_dir, "t", "snapshot-000002"))  # an interrupted write: no _SUCCESS
    assert table.read().first()["last_load"] == "A"
    table.publish(spark.createDataFrame([("B",)], WATERMARK_SCHEMA))
    assert table.read().first()["last_load"] == "B"
    assert sorted(os.listdir(os.path.join(scratch_dir, "t"))) == ["snapshot-000001", "snapshot-000002", "snapshot-000003"]


def test_batch_folder_table(spark, scratch_dir, odd):
    table = BatchFolderTable(spark, os.path.join(scratch_dir, "silver"), BRONZE_SCHEMA)
    assert table.read().count() == 0
    bronze = tables.read_bronze(spark, odd)
    table.append(bronze.limit(5), "first")
    table.append(bronze.limit(3), "second")
    assert table.batches() == ["first", "second"] and table.read().count() == 8
    with pytest.raises(Exception):
        table.append(bronze.limit(1), "first")
