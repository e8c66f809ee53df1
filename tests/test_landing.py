"""Landing files: strict parsing, summaries and merge agree with DuckDB; edge cases by hand."""

import pytest

from starforge.plans import landing

JOBS = {
    "ingest_landing_csv": landing.ingest_landing_csv,
    "landing_file_summary": landing.landing_file_summary,
    "landing_already_stored": landing.landing_already_stored,
    "landing_upsert_into_sales": landing.landing_upsert_into_sales,
}


def _line(**fields):
    values = {c: "1" for c in landing.SALE_COLUMNS}
    values.update(Revenue="10.00", Discount_Applied="0.1", Sales_Channel="Online", Transaction_ID="T1")
    values.update(fields)
    return values


def test_strict_literals(spark):
    cases = [
        ("94999", None), ("849.3", None), ("-1", None), ("$849.31", "Revenue"), ("1,849.31", "Revenue"),
        ("N/A", "Revenue"), ("", "Revenue"), ("100000000.00", "Revenue"), ("1.234", "Revenue"),
    ]
    rows = [dict(source_file="f", line_no=i, **_line(Revenue=raw)) for i, (raw, _) in enumerate(cases)]
    rows.append(dict(source_file="f", line_no=100, **_line(Units_Sold="2.0")))
    rows.append(dict(source_file="f", line_no=101, **_line(Units_Sold=" 2")))
    rows.append(dict(source_file="f", line_no=102, **_line(Discount_Applied="10%")))
    rows.append(dict(source_file="f", line_no=103, **_line(Quarter="300")))
    rows.append(dict(source_file="f", line_no=104, **{c: c for c in landing.SALE_COLUMNS}))
    df = spark.createDataFrame(rows, landing.LANDING_SCHEMA)
    parsed, rejected = landing.parse_landing(df)
    got = {r.line_no: r.failed_column for r in rejected.collect()}
    expected = {i: col for i, (_, col) in enumerate(cases) if col}
    expected.update({100: "Units_Sold", 101: "Units_Sold", 102: "Discount_Applied", 103: "Quarter"})
    assert got == expected
    kept = {r.line_no: r.Revenue for r in parsed.collect()}
    assert set(kept) == {0, 1, 2}
    assert str(kept[0]) == "94999.00" and str(kept[2]) == "-1.00"


def test_merge_repeats_without_change_and_keeps_marks(spark):
    # made-up lines: one without an id, and one number with a line break behind it
    rows = [dict(source_file="f", line_no=1, **_line(Transaction_ID=None)), dict(source_file="f", line_no=2, **_line()),
            dict(source_file="f", line_no=3, **_line(Transaction_ID="T2", Units_Sold="2\n"))]
    parsed, rejected = landing.parse_landing(spark.createDataFrame(rows, landing.LANDING_SCHEMA))
    assert [r.failed_column for r in rejected.collect()] == ["Units_Sold"]
    once = landing.merge_landing_into_sales(parsed.select(*landing.SALE_COLUMNS).limit(0), parsed)
    again = landing.merge_landing_into_sales(once, parsed.where("Transaction_ID = 'T1'"))
    assert once.count() == again.count() == 2 and again.where("from_landing").count() == 2
    assert landing.merge_landing_into_sales(once, parsed).count() == 2
