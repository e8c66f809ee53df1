"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression that runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sku_prefix(sku: str | Column = "Product_SKU") -> Column:
    """Text before the first hyphen: the whole SKU without one, '' with a leading one, null for null."""
    return F.substring_index(col_of(sku), "-", 1)


def revenue_per_unit(revenue: str | Column = "Revenue", units: str | Column = "Units_Sold") -> Column:
    """Revenue divided by units as decimal(21,13), rounded half away from zero; null for zero units."""
    return F.try_divide(col_of(revenue), col_of(units))


def with_silver_columns(df: DataFrame) -> DataFrame:
    """Add the two columns silver derives from each bronze row; no row is removed."""
    return df.withColumn("Product_Category_Code", sku_prefix("Product_SKU")).withColumn(
        "revenue_per_unit", revenue_per_unit("Revenue", "Units_Sold")
    )


def sale_date(year: str | Column = "Year", month: str | Column = "Month", day: str | Column = "Day") -> Column:
    """The sale's calendar date, or null when a part is null or the parts name no real Gregorian day."""
    y, m, d = (col_of(c).cast("int") for c in (year, month, day))
    month_ok = y.between(1, 9999) & m.between(1, 12)
    days_in_month = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(month_ok, F.when(d.between(F.lit(1), days_in_month), F.make_date(y, m, d)))


def utc_wall_clock(ts: str | Column, session_time_zone: str) -> Column:
    """The timestamp shifted so that formatting it in the session's zone shows its UTC wall-clock time."""
    if session_time_zone in ("UTC", "Etc/UTC", "Z", "+00:00"):
        return col_of(ts)
    return F.to_utc_timestamp(col_of(ts), session_time_zone)


def utc_text(ts: str | Column) -> Column:
    """The timestamp's UTC date and time as yyyy-MM-dd HH:mm:ss.SSSSSS, in any session time zone."""
    micros = F.unix_micros(col_of(ts))
    second = F.floor(micros / F.lit(1_000_000))
    day = F.floor(second / F.lit(86_400)).cast("int")
    within = F.pmod(second, F.lit(86_400))
    hour, minute = F.floor(within / 3600), F.floor(F.pmod(within, F.lit(3600)) / 60)
    parts = (F.date_from_unix_date(day).cast("string"), hour, minute, F.pmod(within, F.lit(60)), F.pmod(micros, F.lit(1_000_000)))
    return F.when(micros.isNotNull(), F.format_string("%s %02d:%02d:%02d.%06d", *parts))


def expected_quarter(month: str | Column = "Month") -> Column:
    """Quarter implied by a month in 1-12: (month + 2) div 3."""
    return F.floor((col_of(month).cast("int") + F.lit(2)) / F.lit(3)).cast("int")


# An integer literal: an optional minus sign and digits, nothing else.
INTEGER_LITERAL = r"\A-?[0-9]+\z"


def decimal_literal(scale: int) -> str:
    """A decimal literal: optional minus, digits, optionally a point and 1..scale digits."""
    if scale == 0:
        return INTEGER_LITERAL
    return rf"\A-?[0-9]+(\.[0-9]{{1,{scale}}})?\z"


def parse_exact(text: str | Column, data_type: T.DataType) -> Column:
    """Parse text that is exactly a literal of ``data_type``; null when it is not one or does not fit."""
    c = col_of(text)
    pattern = decimal_literal(data_type.scale) if isinstance(data_type, T.DecimalType) else INTEGER_LITERAL
    return F.when(c.rlike(pattern), c.try_cast(data_type))


def text_length(c: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col_of(c))
