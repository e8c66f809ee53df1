"""The gold star schema: five dimensions with dense surrogate keys and one sales fact.

Dimensions are type 1: a member keeps its key forever and its attributes are
overwritten by the latest batch.  New members are numbered densely above the
stored maximum, in natural-key order within a batch, so keys do not depend on
partitioning.

The small dimensions are rewritten by every load.  The transaction dimension and the fact,
which grow with the sales, are kept in parts of their key (``PartedTable``): a load adds
files for new sales and rewrites only the parts that hold sales it corrects.  Every
table changes all at once, so a load that stops half way can simply be run again.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.scalars import sale_date, sku_prefix
from starforge.operators.keys import assign_surrogate_keys, max_key
from starforge.operators.sieve import having
from starforge.operators.upsert import each_key_once, upsert_into
from starforge.operators.versions import current_sales, latest_by
from starforge.plans.silver import silver_sales
from starforge.session import checkpoint_root, new_work_dir
from starforge.sources.parts import PartedTable
from starforge.sources.snapshots import SnapshotTable
from starforge.sources.tables import read_bronze


def _product_members(silver: DataFrame) -> DataFrame:
    skus = silver.where(F.col("Product_SKU").isNotNull()).select("Product_SKU").distinct()
    return skus.withColumn("Product_Category_Code", sku_prefix("Product_SKU"))


def _store_members(silver: DataFrame) -> DataFrame:
    """One row per store with the name on its row of highest Transaction_ID (then latest ingest, run)."""
    latest = F.struct("Transaction_ID", "Ingested_At", "Copy_Run_ID")
    return (
        silver.where(F.col("Store_ID").isNotNull())
        .groupBy("Store_ID")
        .agg(F.max_by(F.struct("StoreName"), latest).alias("_chosen"))
        .select("Store_ID", F.col("_chosen.StoreName").alias("StoreName"))
    )


def _vendor_members(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("Vendor_ID").isNotNull()).select("Vendor_ID").distinct()


def _transaction_members(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("Transaction_ID").isNotNull()).select("Transaction_ID").distinct()


def _date_members(silver: DataFrame) -> DataFrame:
    """The distinct real dates of the sales; all other columns follow from the date, not from the sale."""
    dates = silver.select(sale_date().alias("Sale_Date")).where("Sale_Date IS NOT NULL").distinct()
    return dates.select(
        "Sale_Date",
        F.year("Sale_Date").cast("smallint").alias("Year"),
        F.quarter("Sale_Date").cast("tinyint").alias("Quarter"),
        F.month("Sale_Date").cast("tinyint").alias("Month"),
        F.day("Sale_Date").cast("tinyint").alias("Day"),
    )


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is keyed and where its members come from; columns are text unless ``types`` says otherwise."""

    name: str
    natural_key: str
    key: str
    attributes: tuple[str, ...]
    members: Callable[[DataFrame], DataFrame]
    types: tuple[T.DataType, ...] = ()

    @property
    def schema(self) -> T.StructType:
        names = [self.natural_key, *self.attributes]
        types = self.types or [T.StringType()] * len(names)
        fields = [T.StructField(name, kind) for name, kind in zip(names, types, strict=True)]
        return T.StructType([*fields, T.StructField(self.key, T.LongType())])

    @property
    def columns(self) -> list[str]:
        return [self.natural_key, *self.attributes, self.key]


DIM_PRODUCT = DimensionSpec(
    "dim_product", "Product_SKU", "dim_product_key", ("Product_Category_Code",), _product_members
)
DIM_STORE = DimensionSpec("dim_store", "Store_ID", "dim_store_key", ("StoreName",), _store_members)
DIM_VENDOR = DimensionSpec("dim_vendor", "Vendor_ID", "dim_vendor_key", (), _vendor_members)
DIM_TRANSACTION = DimensionSpec("dim_transaction", "Transaction_ID", "dim_transaction_key", (), _transaction_members)
DIM_DATE = DimensionSpec(
    "dim_date", "Sale_Date", "dim_date_key", ("Year", "Quarter", "Month", "Day"), _date_members,
    (T.DateType(), T.ShortType(), T.ByteType(), T.ByteType(), T.ByteType()),
)
#: The dimensions whose natural keys stand in the sale itself; the date is put together from its parts.
DIMENSIONS: tuple[DimensionSpec, ...] = (DIM_PRODUCT, DIM_STORE, DIM_VENDOR, DIM_TRANSACTION)
ALL_DIMENSIONS = (*DIMENSIONS, DIM_DATE)

FACT_KEYS = ("dim_product_key", "dim_store_key", "dim_transaction_key", "dim_vendor_key")
FACT_COLUMNS = ("Revenue", "Units_Sold", *FACT_KEYS)
FACT_SCHEMA = T.StructType(
    [T.StructField("Revenue", T.DecimalType(10, 2)), T.StructField("Units_Sold", T.IntegerType())]
    + [T.StructField(k, T.LongType()) for k in (*FACT_KEYS, DIM_DATE.key)]
)
FACT_NAME = "factsales"

#: Sales in one part of the fact and the transaction dimension: a few hundred MB.
SALES_PER_PART = 10_000_000


def part_of_key(sales_per_part: int) -> Column:
    """The part of a transaction key; a fact row without one has a part of its own."""
    return F.coalesce(F.floor(F.col(DIM_TRANSACTION.key) / sales_per_part).cast("string"), F.lit("none"))


def classify_members(spec: DimensionSpec, members: DataFrame, current: DataFrame) -> DataFrame:
    """Stored and incoming members side by side, from one full outer join on the natural key.

    A stored member keeps its key and takes the batch's attributes when the batch
    holds it; an incoming member without a stored key has a null key.
    """
    nk, key = spec.natural_key, spec.key
    incoming = members.select(nk, *[F.col(a).alias(f"_new_{a}") for a in spec.attributes]).withColumn(
        "_in_batch", F.lit(True)
    )
    merged = current.join(incoming, nk, "full_outer")
    return merged.select(
        nk,
        *[F.when(F.col("_in_batch"), F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a) for a in spec.attributes],
        key,
    )


def upsert_dimension(spec: DimensionSpec, members: DataFrame, current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The dimension after upserting ``members`` (one row per natural key) into ``current``.

    Stored members keep their keys and take the batch's attributes when the batch
    holds them; members not yet stored are numbered from the stored maximum + 1.
    The classification is persisted so the stored dimension is shuffled once: the
    numbering of new members and the final write both read it.  Returns the result
    and the persisted frame, to release once the result is written.
    """
    classified = classify_members(spec, members, current).persist()
    stored = classified.where(F.col(spec.key).isNotNull()).select(*spec.columns)
    new = classified.where(F.col(spec.key).isNull()).drop(spec.key)
    if new.isEmpty():
        # most loads bring no new members to the small dimensions: nothing to number
        return stored, classified
    keyed_new = assign_surrogate_keys(new, spec.natural_key, spec.key, after=max_key(current, spec.key))
    return stored.unionByName(keyed_new.select(*spec.columns)), classified


def fact_rows(sales: DataFrame, dims: dict[str, DataFrame], one_row_per_sale: bool = False) -> DataFrame:
    """One fact row per current sale: its measures and the five looked-up surrogate keys.

    Each lookup is a left join, so a sale whose natural key is null or unknown keeps
    a null key.  Dimensions small enough by the planner's size check are
    broadcast; the transaction dimension, as large as the fact, is joined by
    shuffle.  ``one_row_per_sale`` skips the reduction to current versions when
    the input already holds one row per Transaction_ID (a validated batch); computing
    the rows fails if it doesn't.  That is checked where the last lookup has brought the
    rows together by their id, which spares a shuffle.
    """
    needed = ["Transaction_ID", "Product_SKU", "Store_ID", "Vendor_ID", "Revenue", "Units_Sold", "Year", "Month", "Day"]
    cur = sales.select(*needed) if one_row_per_sale else current_sales(sales, needed[1:])
    joined = cur.withColumn(DIM_DATE.natural_key, sale_date())
    for spec in (DIM_DATE, DIM_PRODUCT, DIM_STORE, DIM_VENDOR, DIM_TRANSACTION):
        joined = joined.join(dims[spec.name].select(spec.natural_key, spec.key), spec.natural_key, "left")
    if one_row_per_sale:
        joined = each_key_once(joined.select("Transaction_ID", *FACT_SCHEMA.fieldNames()), ["Transaction_ID"])
    return joined.select(*FACT_SCHEMA.fieldNames())


class StarSchema:
    """The gold tables under one root folder; each of them changes all at once."""

    def __init__(self, spark: SparkSession, root: str, sales_per_part: int = SALES_PER_PART):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sales_per_part = sales_per_part
        self.dims: dict[str, SnapshotTable | PartedTable] = {
            spec.name: SnapshotTable(spark, f"{self.root}/{spec.name}", spec.schema) for spec in ALL_DIMENSIONS if spec is not DIM_TRANSACTION
        }
        ids, key = DIM_TRANSACTION, DIM_TRANSACTION.key
        self.dims[ids.name] = PartedTable(spark, f"{self.root}/{ids.name}", ids.schema, sort_by=[ids.natural_key])
        self.fact = PartedTable(spark, f"{self.root}/{FACT_NAME}", FACT_SCHEMA, sort_by=[key])

    def dimension(self, spec: DimensionSpec) -> DataFrame:
        table = self.dims[spec.name]
        return table.read() if isinstance(table, PartedTable) else table.read_or_empty()

    def dimensions(self, sales: DataFrame | None = None) -> dict[str, DataFrame]:
        """All dimensions by name; given some ``sales``, of the transactions only theirs.

        The stored transactions are then read, but hardly any others are shuffled.
        """
        dims = {spec.name: self.dimension(spec) for spec in ALL_DIMENSIONS}
        if sales is not None:
            dims[DIM_TRANSACTION.name] = having(dims[DIM_TRANSACTION.name], sales, DIM_TRANSACTION.natural_key)
        return dims

    def load_members(self, spec: DimensionSpec, members: DataFrame) -> DataFrame:
        """Upsert ``members`` (one row per natural key, with attributes) and publish the result."""
        table = self.dims[spec.name]
        if isinstance(table, PartedTable):
            self._add_transactions(table, members)
            return table.read()
        result, classified = upsert_dimension(spec, members, table.read_or_empty())
        try:
            table.publish(result)
        finally:
            classified.unpersist()
        return table.read()

    def load_batches(self, spec: DimensionSpec, members: DataFrame, batch: str) -> DataFrame:
        """Upsert many batches in the order of column ``batch``, with the result of ``load_members`` for one after the other.

        ``members`` has one row per batch and natural key.  The upserts of all batches are worked
        out side by side, so their number costs no extra jobs: a member gets its key in the first
        batch that holds it, every later one overwrites its attributes, and the last of them stays.
        """
        table, nk, key = self.dims[spec.name], spec.natural_key, spec.key
        current = table.read_or_empty()
        first = members.groupBy(nk).agg(F.min(batch).alias(batch)).join(current, nk, "left_anti")
        new = assign_surrogate_keys(first, [batch, nk], key, after=max_key(current, key))
        upserts = members.join(current.select(nk, key).unionByName(new.select(nk, key)), nk)
        last = latest_by(upserts, nk, [batch], spec.columns)
        table.publish(current.join(members, nk, "left_anti").unionByName(last))
        return table.read()

    def _add_transactions(self, table: PartedTable, members: DataFrame) -> None:
        """Add the transactions not yet stored; having no attributes, stored ones never change."""
        spec, newest = DIM_TRANSACTION, max((int(part) for part in table.parts()), default=None)
        new, last = members, 0
        if newest is not None:
            known = having(table.read(), members, spec.natural_key)
            new = members.join(known, spec.natural_key, "left_anti")
            last = table.read([str(newest)]).agg(F.max(spec.key)).first()[0]
        numbered = assign_surrogate_keys(new, spec.natural_key, spec.key, after=last)
        table.write(numbered, part_of_key(self.sales_per_part), in_place=True)  # in the order of their keys already

    def add_members(self, sales: DataFrame) -> None:
        """Add the members that ``sales`` need and the dimensions lack; stored ones keep their keys and attributes."""
        for spec in ALL_DIMENSIONS:
            members = spec.members(sales)
            if spec is not DIM_TRANSACTION:  # without attributes, a stored transaction can't change
                members = members.join(self.dimension(spec), spec.natural_key, "left_anti")
            self.load_members(spec, members)

    def load_dimension(self, spec: DimensionSpec, silver: DataFrame) -> DataFrame:
        """Create the dimension on the first load, upsert into it afterwards; return it read back."""
        return self.load_members(spec, spec.members(silver))

    def load_dimensions(self, silver: DataFrame) -> None:
        """Upsert all dimensions; they are independent, so their jobs are submitted together.

        Small dimensions then finish while the transaction dimension, as large as
        the fact, is still running, instead of each waiting for the one before.
        """
        checkpoint_root(self.spark)
        with ThreadPoolExecutor(max_workers=len(ALL_DIMENSIONS)) as pool:
            for future in [pool.submit(self.load_dimension, spec, silver) for spec in ALL_DIMENSIONS]:
                future.result()

    def load_fact(self, silver: DataFrame, one_row_per_sale: bool = False) -> DataFrame:
        """Create the fact on the first load; upsert on the transaction key afterwards, so a corrected sale keeps one row."""
        dims = self.dimensions(silver if self.fact.exists() else None)
        rows, part = fact_rows(silver, dims, one_row_per_sale), lambda: part_of_key(self.sales_per_part)
        upsert_into(self.fact, rows, [DIM_TRANSACTION.key], part, unique=True)
        return self.fact.read()

    def enriched(self) -> DataFrame:
        return fact_sales_enriched_of(self.fact.read(), {s.name: self.dimension(s) for s in DIMENSIONS})


def build_star(spark: SparkSession, silver: DataFrame, root: str | None = None) -> StarSchema:
    """Load all dimensions and the fact from ``silver`` into a star schema at ``root``."""
    star = StarSchema(spark, root or new_work_dir(spark, "gold"))
    star.load_dimensions(silver)
    star.load_fact(silver)
    return star


def _silver_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver derived from all of bronze."""
    return silver_sales(read_bronze(spark, tables_dir))


def _dimension_job(spec: DimensionSpec):
    def job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
        star = StarSchema(spark, root or new_work_dir(spark, "gold"))
        return star.load_dimension(spec, _silver_of(spark, tables_dir))

    job.__name__ = f"{spec.name}_load"
    job.__doc__ = f"Build {spec.name} from silver (derived from bronze) and return it read back."
    return job


dim_product_load = _dimension_job(DIM_PRODUCT)
dim_store_load = _dimension_job(DIM_STORE)
dim_vendor_load = _dimension_job(DIM_VENDOR)
dim_transaction_load = _dimension_job(DIM_TRANSACTION)


def fact_sales_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build the dimensions and the sales fact from silver; return the fact read back, without its date key."""
    return build_star(spark, _silver_of(spark, tables_dir), root).fact.read().select(*FACT_COLUMNS)


# ---------------------------------------------------------------- reports over the star


def fact_sales_enriched_of(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact joined back to its dimensions: natural keys and attributes per fact row."""
    joined = fact
    for spec in (DIM_TRANSACTION, DIM_STORE, DIM_VENDOR, DIM_PRODUCT):
        joined = joined.join(dims[spec.name], spec.key, "left")
    return joined.select(
        "Transaction_ID", "Store_ID", "StoreName", "Vendor_ID", "Product_SKU", "Product_Category_Code",
        "Revenue", "Units_Sold",
    )


def fact_sales_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_star(spark, _silver_of(spark, tables_dir)).enriched()


def gold_star_report_of(fact: DataFrame, dim_store: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    """Revenue by store name and vendor over the star: sales, distinct stores, revenue, units."""
    return (
        fact.join(dim_store, "dim_store_key")
        .join(dim_vendor, "dim_vendor_key")
        .groupBy("StoreName", "Vendor_ID")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count_distinct("dim_store_key").alias("stores"),
            F.sum("Revenue").cast("decimal(20,2)").alias("revenue"),
            F.sum("Units_Sold").cast("long").alias("units"),
        )
    )


def gold_star_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = build_star(spark, _silver_of(spark, tables_dir))
    return gold_star_report_of(star.fact.read(), star.dimension(DIM_STORE), star.dimension(DIM_VENDOR))


def fact_orphan_keys_of(fact: DataFrame, dim_transaction: DataFrame) -> DataFrame:
    """Fact rows with a null surrogate key, naming the dimensions that lack one."""
    labels = {
        "dim_product_key": "product",
        "dim_store_key": "store",
        "dim_transaction_key": "transaction",
        "dim_vendor_key": "vendor",
    }
    missing = F.array_compact(F.array(*[F.when(F.col(k).isNull(), F.lit(v)) for k, v in labels.items()]))
    return (
        fact.withColumn("missing", missing)
        .where(F.size("missing") > 0)
        .join(dim_transaction, "dim_transaction_key", "left")
        .select("Transaction_ID", "missing", "Revenue")
    )


def fact_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = build_star(spark, _silver_of(spark, tables_dir))
    return fact_orphan_keys_of(star.fact.read(), star.dimension(DIM_TRANSACTION))


def fact_silver_reconciliation_of(enriched: DataFrame, current: DataFrame) -> DataFrame:
    """Per sale year: counts, revenue and units of the current sales against the fact's."""
    source = current.groupBy("Year").agg(
        F.count(F.lit(1)).alias("source_sales"),
        F.sum("Revenue").cast("decimal(20,2)").alias("source_revenue"),
        F.sum("Units_Sold").cast("long").alias("source_units"),
    )
    years = current.select("Transaction_ID", "Year")
    fact = (
        enriched.join(years, "Transaction_ID", "left")
        .groupBy(F.col("Year").alias("_fact_year"))
        .agg(
            F.count(F.lit(1)).alias("fact_sales"),
            F.sum("Revenue").cast("decimal(20,2)").alias("fact_revenue"),
            F.sum("Units_Sold").cast("long").alias("fact_units"),
        )
    )
    joined = source.join(fact, F.col("Year").eqNullSafe(F.col("_fact_year")), "full_outer").select(
        F.coalesce("Year", "_fact_year").alias("Year"),
        F.coalesce("source_sales", F.lit(0)).cast("long").alias("source_sales"),
        F.coalesce("fact_sales", F.lit(0)).cast("long").alias("fact_sales"),
        "source_revenue",
        "fact_revenue",
        "source_units",
        "fact_units",
    )
    ok = (
        (F.col("source_sales") == F.col("fact_sales"))
        & F.col("source_revenue").eqNullSafe(F.col("fact_revenue"))
        & F.col("source_units").eqNullSafe(F.col("fact_units"))
    )
    return joined.select(
        "Year", "source_sales", "fact_sales", "source_revenue", "fact_revenue", "source_units", "fact_units",
        ok.alias("ok"),
    )


def fact_silver_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = _silver_of(spark, tables_dir)
    star = build_star(spark, silver)
    current = current_sales(silver, ["Year", "Revenue", "Units_Sold"])
    return fact_silver_reconciliation_of(star.enriched(), current)
