"""Quality checks on the raw feed: the sales contract, profiles, duplicates, names and formats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.names import coded_value_key, name_match_key, normalise_name
from starforge.functions.scalars import expected_quarter, sale_date, sku_prefix, utc_text
from starforge.operators.contract import with_rules
from starforge.operators.sieve import repeated_keys, sifted
from starforge.operators.versions import current_sales, current_whole_sales
from starforge.schema import BRONZE_COLUMNS, SALE_COLUMNS, SALE_FIELDS
from starforge.session import checkpoint_root, new_work_dir
from starforge.sources.tables import read_bronze, read_table

# ---------------------------------------------------------------- the sales contract


def checked_bronze(bronze: DataFrame) -> DataFrame:
    """Every bronze row with ``rules``; the primary key is checked over the whole table."""
    return with_rules(bronze.select(*BRONZE_COLUMNS))


def enforce_sales_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (Transaction_ID, Copy_Run_ID) that breaks a rule, with the rules it breaks.

    Rows equal in both ids are copies of one another, so they break the same rules.
    """
    checked = checked_bronze(read_bronze(spark, tables_dir))
    return (
        checked.where(F.size("rules") > 0)
        .select("Transaction_ID", "Copy_Run_ID", "rules")
        .dropDuplicates(["Transaction_ID", "Copy_Run_ID"])
    )


def split_valid(checked: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Write checked rows once, partitioned into ``status=valid`` and ``status=quarantine``.

    One pass over the input writes both outputs; each is then read back by
    partition, so the checks are not computed twice.
    """
    status = F.when(F.size("rules") == 0, F.lit("valid")).otherwise(F.lit("quarantine"))
    checked.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(out_path)
    written = checked.sparkSession.read.parquet(out_path)
    valid = written.where(F.col("status") == "valid").select(*BRONZE_COLUMNS)
    quarantine = written.where(F.col("status") == "quarantine").select(*BRONZE_COLUMNS, "rules")
    return valid, quarantine


def load_valid_sales(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Split bronze into valid rows and a quarantine with rule names; return the valid rows."""
    out_path = out_path or new_work_dir(spark, "checked_sales")
    valid, _ = split_valid(checked_bronze(read_bronze(spark, tables_dir)), out_path)
    return valid


def contract_violation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct transactions breaking each rule, per copy run."""
    checked = checked_bronze(read_bronze(spark, tables_dir))
    per_txn = (
        checked.where(F.size("rules") > 0)
        .select(F.explode("rules").alias("rule"), "Copy_Run_ID", "Transaction_ID")
        .groupBy("rule", "Copy_Run_ID", "Transaction_ID")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_txn.groupBy("rule", "Copy_Run_ID").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("transactions")
    )


# ---------------------------------------------------------------- schema and profile

def _sql_type(dt: T.DataType) -> str:
    """A type in lower-case SQL spelling, such as decimal(10,2), tinyint or string."""
    return dt.simpleString()


def schema_conformance(found: T.StructType) -> list[tuple[str, str | None, str | None, str]]:
    """Compare a stored schema with the declared sale columns."""
    expected = {name: _sql_type(dt) for name, dt in SALE_FIELDS}
    actual = {f.name: _sql_type(f.dataType) for f in found.fields}
    rows = []
    for name in list(expected) + [n for n in actual if n not in expected]:
        e, a = expected.get(name), actual.get(name)
        status = "missing" if a is None else "extra" if e is None else "ok" if e == a else "type_mismatch"
        rows.append((name, e, a, status))
    return rows


def bronze_schema_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze's stored column types against the declared sale columns, before a load."""
    found = read_table(spark, tables_dir, "bronze_sales").schema
    schema = "column_name string, expected_type string, found_type string, status string"
    return spark.createDataFrame(schema_conformance(found), schema)


def _as_text(c: Column, dt: T.DataType) -> Column:
    """A value as text: decimals with all scale digits, timestamps as UTC yyyy-MM-dd HH:mm:ss.SSSSSS."""
    if isinstance(dt, T.TimestampType):
        return utc_text(c)
    return c.cast("string")


def column_profile_of(df: DataFrame) -> DataFrame:
    """Rows, nulls, exact distinct values, least and greatest value (as text) of every column.

    Counts, least and greatest come from one aggregate in each column's own type.
    Distinct values are counted column by column, so that a task holds those of one
    column only; as the table is stored by column, nothing is read more than once for it.
    """
    fields = df.schema.fields
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_n{i}") for i, f in enumerate(fields)],
        *[_as_text(F.min(f.name), f.dataType).alias(f"_lo{i}") for i, f in enumerate(fields)],
        *[_as_text(F.max(f.name), f.dataType).alias(f"_hi{i}") for i, f in enumerate(fields)],
    )
    per_column = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col("_rows").alias("rows"),
                        (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
                        F.col(f"_lo{i}").alias("min_value"),
                        F.col(f"_hi{i}").alias("max_value"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("s")
    ).select("s.*")
    distinct = reduce(lambda one, more: one.unionByName(more), [
        df.select(F.col(f.name).alias("value")).where("value IS NOT NULL").distinct()
        .agg(F.count(F.lit(1)).alias("distinct_values")).withColumn("column_name", F.lit(f.name))
        for f in fields
    ])
    return (
        per_column.join(distinct, "column_name", "left")
        .select(
            "column_name",
            "rows",
            "nulls",
            F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
            "min_value",
            "max_value",
        )
    )


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every bronze column."""
    return column_profile_of(read_bronze(spark, tables_dir))


# ---------------------------------------------------------------- duplicates and versions


def duplicate_transactions_of(bronze: DataFrame) -> DataFrame:
    """Transaction ids held more than once, with copies, versions, runs and changed columns.

    Most ids occur once, so the ids held more than once are found first with a
    one-column count (combined map-side); only their rows are then shuffled and summarised.
    A column changed when its values differ or when some copies hold a null and
    others a value.
    """
    others = [c for c in SALE_COLUMNS if c != "Transaction_ID"]
    copies, _ = sifted(bronze, repeated_keys(bronze, "Transaction_ID"), "Transaction_ID")
    n = F.count(F.lit(1))
    changed = {c: ((F.count(c) > 0) & (F.count(c) < n)) | (F.min(c) != F.max(c)) for c in others}
    summary = copies.groupBy("Transaction_ID").agg(
        n.alias("copies"),
        F.count_distinct(F.struct(*others)).alias("versions"),
        F.count_distinct("Copy_Run_ID").alias("runs"),
        F.min("Ingested_At").alias("first_ingested_at"),
        F.max("Ingested_At").alias("last_ingested_at"),
        *[F.coalesce(cond, F.lit(False)).alias(f"_changed_{c}") for c, cond in changed.items()],
    )
    changed_columns = F.array_compact(F.array(*[F.when(F.col(f"_changed_{c}"), F.lit(c)) for c in others]))
    return summary.where((F.col("copies") > 1) & F.col("Transaction_ID").isNotNull()).select(
        "Transaction_ID",
        "copies",
        "versions",
        "runs",
        "first_ingested_at",
        "last_ingested_at",
        changed_columns.alias("changed_columns"),
    )


def duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_transactions_of(read_bronze(spark, tables_dir))


def sales_current_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct Transaction_ID: its latest version (latest ingest, then highest run)."""
    return current_whole_sales(read_bronze(spark, tables_dir))


# ---------------------------------------------------------------- coded values and names

STANDARDISED_COLUMNS = ("Sales_Channel", "Customer_Segment", "Category")


def standardize_values_of(bronze: DataFrame) -> DataFrame:
    """Canonical value for every raw spelling of channel, segment and category.

    Values are counted per (column, raw value) first, so the match key (a Python
    UDF) runs only on distinct spellings.
    """
    counted = (
        bronze.select(
            F.explode(
                F.array(
                    *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in STANDARDISED_COLUMNS]
                )
            ).alias("v")
        )
        .select("v.*")
        .where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("_key", coded_value_key("raw_value"))
    )
    by_frequency = Window.partitionBy("column_name", "_key").orderBy(F.col("rows").desc(), F.col("raw_value").asc())
    whole_group = by_frequency.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    most_frequent = F.first("raw_value").over(whole_group)
    channel = (
        F.when(F.col("_key") == "online", F.lit("Online")).when(F.col("_key") == "instore", F.lit("In-Store"))
    )
    canonical = F.when(F.col("column_name") == "Sales_Channel", channel).otherwise(most_frequent)
    return counted.select("column_name", "raw_value", canonical.alias("canonical"), F.col("rows").cast("long"))


def standardize_sales_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardize_values_of(read_bronze(spark, tables_dir))


def store_name_normalized_of(bronze: DataFrame) -> DataFrame:
    """Normalised form and match key of every distinct raw store name, with its row count."""
    names = bronze.where(F.col("StoreName").isNotNull()).groupBy("StoreName").agg(F.count(F.lit(1)).alias("rows"))
    return names.select(
        F.col("StoreName").alias("raw_name"),
        normalise_name("StoreName").alias("normalised"),
        name_match_key("StoreName").alias("match_key"),
        F.col("rows").cast("long"),
    )


def store_name_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_name_normalized_of(read_bronze(spark, tables_dir))


def store_name_conflicts_of(cur: DataFrame) -> DataFrame:
    """Normalised names used by several stores, and stores seen under several normalised names."""
    pairs = (
        cur.where(F.col("Store_ID").isNotNull() & F.col("StoreName").isNotNull())
        .groupBy("Store_ID", "StoreName")
        .agg(F.count(F.lit(1)).alias("_sales"))
        .withColumn("_norm", name_match_key("StoreName"))
        .groupBy("Store_ID", "_norm")
        .agg(F.sum("_sales").alias("_sales"))
    )
    shared = (
        pairs.groupBy("_norm")
        .agg(F.array_sort(F.collect_set("Store_ID")).alias("members"), F.sum("_sales").cast("long").alias("sales"))
        .where(F.size("members") > 1)
        .select(F.lit("shared_name").alias("kind"), F.col("_norm").alias("subject"), "members", "sales")
    )
    renamed = (
        pairs.groupBy("Store_ID")
        .agg(F.array_sort(F.collect_set("_norm")).alias("members"), F.sum("_sales").cast("long").alias("sales"))
        .where(F.size("members") > 1)
        .select(F.lit("renamed").alias("kind"), F.col("Store_ID").alias("subject"), "members", "sales")
    )
    return shared.unionByName(renamed)


def store_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_sales(read_bronze(spark, tables_dir), ["Store_ID", "StoreName"])
    return store_name_conflicts_of(cur)


def vendor_name_variants_of(bronze: DataFrame) -> DataFrame:
    """Vendors seen under several exact names: the names, rows, most frequent name and normalised count."""
    per_name = (
        bronze.where(F.col("Vendor_ID").isNotNull() & F.col("VendorName").isNotNull())
        .groupBy("Vendor_ID", "VendorName")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_norm", name_match_key("VendorName"))
    )
    return (
        per_name.groupBy("Vendor_ID")
        .agg(
            F.array_sort(F.collect_list("VendorName")).alias("variants"),
            F.sum("_rows").cast("long").alias("rows"),
            F.sort_array(F.collect_list(F.struct(-F.col("_rows"), F.col("VendorName")))).getItem(0).alias("_top"),
            F.count_distinct("_norm").alias("normalised_variants"),
        )
        .where(F.size("variants") > 1)
        .select("Vendor_ID", "variants", "rows", F.col("_top.VendorName").alias("top_name"), "normalised_variants")
    )


def vendor_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_name_variants_of(read_bronze(spark, tables_dir))


# ---------------------------------------------------------------- format anomalies

SKU_MAX_LENGTH = 15


def sku_format_anomalies_of(bronze: DataFrame) -> DataFrame:
    """SKUs breaking the brand-hyphen-model pattern, with their issues and row counts."""
    skus = bronze.where(F.col("Product_SKU").isNotNull()).groupBy("Product_SKU").agg(F.count(F.lit(1)).alias("rows"))
    sku = F.col("Product_SKU")
    hyphens = F.size(F.split(sku, "-", -1)) - 1
    issues = F.array_compact(
        F.array(
            F.when(hyphens == 0, F.lit("no_hyphen")),
            F.when(hyphens > 1, F.lit("extra_hyphen")),
            F.when(sku.startswith("-"), F.lit("leading_hyphen")),
            F.when(F.char_length(sku) > SKU_MAX_LENGTH, F.lit("too_long")),
            F.when(sku.rlike(r"\p{Ll}"), F.lit("lower_case")),
        )
    )
    return (
        skus.withColumn("issues", issues)
        .where(F.size("issues") > 0)
        .select("Product_SKU", "issues", sku_prefix(sku).alias("category_code"), F.col("rows").cast("long"))
    )


def sku_format_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sku_format_anomalies_of(read_bronze(spark, tables_dir))


def calendar_anomalies_of(cur: DataFrame) -> DataFrame:
    """Current sales whose date parts name no real date, are out of range, or contradict the quarter."""
    y, m, d, q = (F.col(c) for c in ("Year", "Month", "Day", "Quarter"))
    month_ok = m.between(1, 12)
    bad_range = ~d.between(1, 31) | ~month_ok | ~q.between(1, 4)
    not_a_date = d.between(1, 31) & month_ok & sale_date().isNull()
    mismatch = month_ok & (q.cast("int") != expected_quarter())
    issues = F.array_compact(
        F.array(
            F.when(bad_range, F.lit("bad_range")),
            F.when(not_a_date, F.lit("not_a_date")),
            F.when(mismatch, F.lit("quarter_mismatch")),
        )
    )
    return (
        cur.where(y.isNotNull() & m.isNotNull() & d.isNotNull() & q.isNotNull())
        .withColumn("issues", issues)
        .where(F.size("issues") > 0)
        .select("Transaction_ID", "Year", "Month", "Day", "Quarter", "issues")
    )


def calendar_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_sales(read_bronze(spark, tables_dir), ["Year", "Month", "Day", "Quarter"])
    return calendar_anomalies_of(cur)


# ---------------------------------------------------------------- name history (type 2)


def _name_changed(prev_name: Column) -> Column:
    """A run starts at the first row, or where the name differs from the previous row's (nulls equal)."""
    return prev_name.isNull() | ~prev_name.getField("StoreName").eqNullSafe(F.col("StoreName"))


#: Sales in one chunk of the name history at most, on average: a task sorts some hundred MB.
SALES_PER_CHUNK = 500_000


def store_name_history_of(cur: DataFrame, n_sales: int = 0) -> DataFrame:
    """One row per maximal run of consecutive sales (by Transaction_ID) under one store name.

    A store can hold a large share of all sales, so runs are not found with one
    window over each whole store.  Sales are range-partitioned by (Store_ID,
    Transaction_ID), which splits a large store into chunks of bounded size; runs
    are found within each chunk, and one summary row per store and chunk tells how
    many runs lie before it and whether its first run goes on from the chunk before.
    ``n_sales`` is about how many sales there are; with more of them there are more chunks,
    not larger ones.
    """
    usual = int(cur.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needed = -(-n_sales // SALES_PER_CHUNK)
    more = [needed] if needed > usual else []
    sales = (
        cur.where(F.col("Store_ID").isNotNull())
        .select("Store_ID", "Transaction_ID", "StoreName")
        .repartitionByRange(*more, "Store_ID", "Transaction_ID")
        .withColumn("_chunk", F.spark_partition_id())
    )
    in_chunk = Window.partitionBy("Store_ID", "_chunk").orderBy("Transaction_ID")
    prev = F.lag(F.struct("StoreName")).over(in_chunk)
    runs = (
        sales.withColumn("_start", _name_changed(prev).cast("int"))
        .withColumn("_run", F.sum("_start").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("Store_ID", "_chunk", "_run")
        .agg(
            F.first("StoreName").alias("StoreName"),
            F.min("Transaction_ID").alias("first_transaction_id"),
            F.max("Transaction_ID").alias("last_transaction_id"),
            F.count(F.lit(1)).alias("sales"),
        )
    )
    checkpoint_root(cur.sparkSession)
    runs = runs.checkpoint()  # both uses below must see the same chunks
    chunks = runs.groupBy("Store_ID", "_chunk").agg(
        F.min("first_transaction_id").alias("_from"),
        F.min_by(F.struct("StoreName"), "_run").alias("_first"),
        F.max_by(F.struct("StoreName"), "_run").alias("_last"),
        F.count(F.lit(1)).alias("_runs"),
    )
    by_store = Window.partitionBy("Store_ID").orderBy("_from")
    goes_on = F.coalesce(F.lag("_last").over(by_store) == F.col("_first"), F.lit(False)).cast("int")
    numbered = (
        chunks.withColumn("_goes_on", goes_on)
        .withColumn("_new", F.col("_runs") - F.col("_goes_on"))
        .select(
            "Store_ID",
            "_chunk",
            (F.sum("_new").over(by_store) - F.col("_new") - F.col("_goes_on")).alias("_before"),
            F.sum("_new").over(Window.partitionBy("Store_ID")).alias("_latest"),
        )
    )
    return (
        runs.join(numbered, ["Store_ID", "_chunk"])
        .groupBy("Store_ID", (F.col("_before") + F.col("_run")).cast("int").alias("version"))
        .agg(
            F.first("StoreName").alias("StoreName"),
            F.min("first_transaction_id").alias("first_transaction_id"),
            F.max("last_transaction_id").alias("last_transaction_id"),
            F.sum("sales").cast("long").alias("sales"),
            F.first("_latest").alias("_latest"),
        )
        .withColumn("is_current", F.col("version") == F.col("_latest"))
        .drop("_latest")
    )


def store_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's name periods as type 2 rows, over the current sales."""
    bronze = read_bronze(spark, tables_dir)
    return store_name_history_of(current_sales(bronze, ["Store_ID", "StoreName"]), bronze.count())
