"""Raw CSV lines: parsing, malformed-line reasons, and the split-by-day round trip."""

import csv
import datetime as dt
import re
from pathlib import Path

from compare import rows_match

from shelfwatch.sources import csv as salescsv

TEXT_SCHEMA = "file_name string, line_no int, line string"
HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"

# Made-up file lines covering the dirty shapes of the feed.
LINES = [
    HEADER,
    '1,84997c,"HEART, RED",6,2023-01-05 10:00:00,2.95,123,United Kingdom',
    '2, 84997C ,"7"" FRAME, RED",1,2023-01-05 10:01:00,0.85,,France',
    "3,X1,ITEM,12x,2023-01-05 10:02:00,1.5,,France",
    "4,X2,ITEM,3,05/01/2023 10:03,1.5,,France",
    "5,X3,ITEM,3,2023-01-05 10:04:00,1,25,,France",
    "6,X4,ITEM,3,2023-01-05 10:05:00,6e-05,9,Ireland",
    "7,X5,CAFÉ crème,-2,2023-01-05 10:06:00,abc,9,Ireland",
    "8,X6,SHORT",
    "9,X7,ITEM,99999999999,2023-01-05 10:07:00,1,9,Ireland",
    "",
]


def reference_parse(line):
    fields = next(csv.reader([line]))
    f8 = [None if x == "" else x for x in (fields + [None] * 8)[:8]]

    def integer(x):
        return int(x) if x and re.fullmatch(r"-?[0-9]+", x) and -(2**31) <= int(x) < 2**31 else None

    def number(x):
        return float(x) if x and re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?", x) else None

    def stamp(x):
        if not x or not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", x):
            return None
        return dt.datetime.strptime(x, "%Y-%m-%d %H:%M:%S")

    return (f8[0], f8[1], f8[2], integer(f8[3]), stamp(f8[4]), number(f8[5]), f8[6], f8[7]), len(fields)


def test_parse_matches_csv_module(spark):
    text = spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(LINES)], TEXT_SCHEMA)
    got = salescsv.parse_sales_lines(text).drop("file_name", "line_no").collect()
    expected = [reference_parse(s)[0] for s in LINES[1:] if s]
    ok, msg = rows_match(got, expected)
    assert ok, msg


def test_malformed_reasons(spark):
    text = spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(LINES)], TEXT_SCHEMA)
    got = {(r.line_no, r.n_fields, r.reason) for r in salescsv.malformed_csv_lines(text).collect()}
    assert got == {
        (4, 8, "bad_quantity"),
        (5, 8, "bad_timestamp"),
        (6, 9, "field_count"),
        (8, 8, "bad_price"),
        (9, 3, "field_count"),
        (10, 8, "bad_quantity"),
    }


def test_landing_feed_matches_csv_module(spark, data_root):
    text = spark.read.parquet(f"{data_root}/odd/landing_text.parquet")
    got = salescsv.parse_sales_lines(text).drop("file_name", "line_no").collect()
    expected = [reference_parse(r.line)[0] for r in text.collect() if r.line_no > 1 and r.line != ""]
    ok, msg = rows_match(got, expected)
    assert ok, msg


def test_split_by_date_round_trip(spark, data_root, scratch):
    from shelfwatch.functions import utc_date
    from shelfwatch.operators.history import SALES_FIELDS

    lines = spark.read.parquet(f"{data_root}/odd/invoice_lines.parquet")
    n_days = salescsv.split_by_date(lines, f"{scratch}/split")
    back = salescsv.read_split_files(spark, f"{scratch}/split")
    expected = lines.withColumn("sale_date", utc_date("InvoiceDate")).filter("sale_date IS NOT NULL")
    assert n_days == expected.select("sale_date").distinct().count()

    def blank_as_null(rows):
        return [tuple(None if v == "" else v for v in r) for r in rows]

    ok, msg = rows_match(blank_as_null(back.collect()), blank_as_null(expected.select("sale_date", *SALES_FIELDS).collect()))
    assert ok, msg


def test_split_files_take_less_space_than_plain_text(spark, scratch):
    rows = spark.range(5000).selectExpr(
        "cast(id as string) AS InvoiceNo", "'A1' AS StockCode", "'WHITE METAL LANTERN' AS Description", "1 AS Quantity",
        "timestamp'2023-01-05 10:00:00' AS InvoiceDate", "2.5D AS UnitPrice", "'17850' AS CustomerID", "'France' AS Country",
    )
    size = {}
    for name, options in (("small", {}), ("plain", {"compression": "none"})):
        assert salescsv.split_by_date(rows, f"{scratch}/{name}", **options) == 1
        (size[name],) = [f.stat().st_size for f in Path(scratch, name).rglob("part-*")]
        ok, msg = rows_match(salescsv.read_split_files(spark, f"{scratch}/{name}").drop("sale_date").collect(), rows.collect())
        assert ok, msg
    assert size["small"] * 3 < size["plain"]


def test_read_sales_csv_folder(spark, scratch):
    import os

    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "online_retail_2023-01-05_f000.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES) + "\n")
    got = salescsv.read_sales_csv(spark, folder).drop("source_file").collect()
    expected = [reference_parse(s)[0] for s in LINES[1:] if s]
    ok, msg = rows_match(got, expected)
    assert ok, msg
