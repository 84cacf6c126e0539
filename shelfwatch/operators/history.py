"""Cleaning raw invoice lines into the daily sales history.

The history has one row per normalized product code and UTC sale day with at
least one valid line; every later step reads it. A line is valid when its
quantity and unit price are both positive (NULL fails), so returns are dropped
rather than netted and the cancellation prefix of the invoice number plays no
part. Lines with a NULL sale time are kept as a NULL-day row of their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import exact_sum, file_date, normalize_code, utc_date

# The eight fields of a daily sales file, in file order.
SALES_FIELDS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]


def is_valid_line() -> Column:
    """Quantity > 0 and UnitPrice > 0, as a filter: a NULL in either fails.

    Kept as a plain conjunction of comparisons so the filter is pushed into
    the Parquet scan.
    """
    return (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)


def has_code(code: Column) -> Column:
    return code.isNotNull() & (code != F.lit(""))


def valid_sales(lines: DataFrame) -> DataFrame:
    """Lines with Quantity > 0 and UnitPrice > 0 (NULL fails); returns are dropped."""
    return lines.filter(is_valid_line())


def normalize_key(lines: DataFrame) -> DataFrame:
    """StockCode trimmed of spaces and upper-cased; NULL and empty codes dropped."""
    return lines.withColumn("StockCode", normalize_code("StockCode")).filter(has_code(F.col("StockCode")))


def clean_sales_lines(lines: DataFrame) -> DataFrame:
    """Invoice lines that count as sales, with normalized code, sale day and revenue.

    Keeps every input column (StockCode replaced by its normalized form) and adds
    ``tbl_dt`` (UTC date of InvoiceDate) and ``line_revenue`` (Quantity x UnitPrice).
    Repeated lines are kept: each one is a sale.
    """
    code = normalize_code("StockCode")
    return (
        lines.filter(is_valid_line())
        .withColumn("StockCode", code)
        .filter(has_code(F.col("StockCode")))
        .withColumn("tbl_dt", utc_date("InvoiceDate"))
        .withColumn("line_revenue", (F.col("Quantity") * F.col("UnitPrice")).cast("double"))
    )


def daily_history(lines: DataFrame) -> DataFrame:
    """Daily sales per product: (StockCode, tbl_dt, daily_sales).

    Only the four needed columns reach the scan, the positivity filters are
    pushed into it, and the sum is aggregated map-side before the shuffle, so a
    product that carries a large share of all lines still leaves each task one
    partial row per day.
    """
    return (
        clean_sales_lines(lines)
        .groupBy("StockCode", "tbl_dt")
        .agg(exact_sum("line_revenue").alias("daily_sales"))
    )


# Reasons a raw line is not counted by the history, in the order they are tested.
QUARANTINE_REASONS = [
    "null_quantity",
    "non_positive_quantity",
    "null_price",
    "non_positive_price",
    "null_code",
    "empty_code",
]


def quarantine_invalid_lines(lines: DataFrame) -> DataFrame:
    """Raw lines the history does not count, each with the first reason that applies.

    Together with :func:`clean_sales_lines` it partitions the input lines.
    """
    code = normalize_code("StockCode")
    reason = (
        F.when(F.col("Quantity").isNull(), F.lit("null_quantity"))
        .when(F.col("Quantity") <= 0, F.lit("non_positive_quantity"))
        .when(F.col("UnitPrice").isNull(), F.lit("null_price"))
        .when(F.col("UnitPrice") <= 0, F.lit("non_positive_price"))
        .when(F.col("StockCode").isNull(), F.lit("null_code"))
        .when(code == F.lit(""), F.lit("empty_code"))
    )
    return lines.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def latest_country(lines: DataFrame) -> DataFrame:
    """Each product's most recent non-null shipping country.

    Reads every line, returns and invalid prices included. The latest line is
    the greatest by (InvoiceDate, InvoiceNo, Country), a NULL time lowest; the
    country is returned as stored. ``max`` over a struct is an ordinary
    partial/final aggregate, so no product's lines are gathered in one place.
    """
    code = normalize_code("StockCode")
    latest = F.max(F.struct("InvoiceDate", "InvoiceNo", "Country"))
    return (
        lines.filter(F.col("Country").isNotNull())
        .select(code.alias("StockCode"), "InvoiceDate", "InvoiceNo", "Country")
        .filter(has_code(F.col("StockCode")))
        .groupBy("StockCode")
        .agg(latest.getField("Country").alias("country"))
    )


def late_lines(lines: DataFrame) -> DataFrame:
    """Lines that arrived in a file dated after their own sale day.

    One row per (file_name, tbl_dt) with the file's date, the number of such
    lines and how many days late they are: the old history days a late file
    changes.
    """
    return (
        lines.select("file_name", utc_date("InvoiceDate").alias("tbl_dt"), file_date("file_name").alias("file_date"))
        .filter(F.col("tbl_dt").isNotNull() & F.col("file_date").isNotNull() & (F.col("tbl_dt") < F.col("file_date")))
        .groupBy("file_name", "tbl_dt", "file_date")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select(
            "file_name",
            "tbl_dt",
            "file_date",
            "n_lines",
            F.datediff("file_date", "tbl_dt").alias("days_late"),
        )
    )


def daily_facts(lines: DataFrame) -> DataFrame:
    """One pass over raw lines giving, per (StockCode, tbl_dt), what the chain needs.

    Columns: daily_sales (sum over valid lines, NULL if the day has none),
    n_valid (valid lines) and latest (the greatest (InvoiceDate, InvoiceNo,
    Country) among the day's lines with a country, valid or not). Lines with a
    NULL or empty code are dropped. The history is the rows with n_valid > 0
    (:func:`history_from_facts`) and the latest country a max over days
    (:func:`country_from_facts`), so the raw table is scanned once for both.
    All three aggregates combine map-side, so a hot product is reduced before
    the shuffle.
    """
    valid = is_valid_line()
    revenue = F.when(valid, (F.col("Quantity") * F.col("UnitPrice")).cast("double"))
    candidate = F.when(F.col("Country").isNotNull(), F.struct("InvoiceDate", "InvoiceNo", "Country"))
    return (
        lines.select(
            normalize_code("StockCode").alias("StockCode"),
            utc_date("InvoiceDate").alias("tbl_dt"),
            revenue.alias("_revenue"),
            F.coalesce(valid, F.lit(False)).alias("_valid"),
            candidate.alias("_candidate"),
        )
        .filter(has_code(F.col("StockCode")))
        .groupBy("StockCode", "tbl_dt")
        .agg(
            exact_sum("_revenue").alias("daily_sales"),
            F.count_if("_valid").alias("n_valid"),
            F.max("_candidate").alias("latest"),
        )
    )


def history_from_facts(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("n_valid") > 0).select("StockCode", "tbl_dt", "daily_sales")


def country_from_facts(facts: DataFrame) -> DataFrame:
    return (
        facts.filter(F.col("latest").isNotNull())
        .groupBy("StockCode")
        .agg(F.max("latest").getField("Country").alias("country"))
    )


def combined_daily_history(typed_lines: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Daily history over two feeds whose lines share the eight sales fields."""
    both = typed_lines.select(*SALES_FIELDS).unionByName(parsed_lines.select(*SALES_FIELDS))
    return daily_history(both)


# Reference SQL (DuckDB dialect) over a view named invoice_lines; tests compare
# the operators above with these statements.

CODE_SQL = "upper(trim(StockCode, ' '))"
UTC_DAY_SQL = "CAST(timezone('UTC', InvoiceDate) AS DATE)"


def exact_money_sql(x: str) -> str:
    """SQL of an amount as a decimal with 12 places; by way of text, as only that keeps every digit."""
    return f"CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(28, 12))"


def exact_sum_sql(x: str) -> str:
    """SQL of :func:`shelfwatch.functions.exact_sum` for amounts below 10^16."""
    return f"CAST(SUM({exact_money_sql(x)}) AS DOUBLE)"


VALID_LINE_SQL = f"Quantity > 0 AND UnitPrice > 0 AND StockCode IS NOT NULL AND trim(StockCode, ' ') <> ''"

CLEAN_SALES_LINES_SQL = f"""
SELECT InvoiceNo, {CODE_SQL} AS StockCode, Description, Quantity, InvoiceDate, UnitPrice,
       CustomerID, Country, file_name, {UTC_DAY_SQL} AS tbl_dt,
       CAST(Quantity * UnitPrice AS DOUBLE) AS line_revenue
FROM invoice_lines
WHERE {VALID_LINE_SQL}
"""

DAILY_HISTORY_SQL = f"""
SELECT {CODE_SQL} AS StockCode, {UTC_DAY_SQL} AS tbl_dt,
       {exact_sum_sql("CAST(Quantity AS DOUBLE) * UnitPrice")} AS daily_sales
FROM invoice_lines
WHERE {VALID_LINE_SQL}
GROUP BY 1, 2
"""

QUARANTINE_INVALID_LINES_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
      WHEN Quantity IS NULL THEN 'null_quantity'
      WHEN Quantity <= 0 THEN 'non_positive_quantity'
      WHEN UnitPrice IS NULL THEN 'null_price'
      WHEN UnitPrice <= 0 THEN 'non_positive_price'
      WHEN StockCode IS NULL THEN 'null_code'
      WHEN trim(StockCode, ' ') = '' THEN 'empty_code'
    END AS reason
  FROM invoice_lines
) WHERE reason IS NOT NULL
"""

LATEST_COUNTRY_SQL = f"""
SELECT StockCode, Country AS country FROM (
  SELECT {CODE_SQL} AS StockCode, Country,
         ROW_NUMBER() OVER (PARTITION BY {CODE_SQL}
                            ORDER BY InvoiceDate DESC NULLS LAST, InvoiceNo DESC NULLS LAST, Country DESC) AS rn
  FROM invoice_lines
  WHERE Country IS NOT NULL AND StockCode IS NOT NULL AND trim(StockCode, ' ') <> ''
) WHERE rn = 1
"""

LATE_LINES_SQL = f"""
SELECT file_name, tbl_dt, file_date, COUNT(*) AS n_lines, CAST(file_date - tbl_dt AS INTEGER) AS days_late
FROM (
  SELECT file_name, {UTC_DAY_SQL} AS tbl_dt,
         TRY_CAST(regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS file_date
  FROM invoice_lines
) WHERE tbl_dt IS NOT NULL AND file_date IS NOT NULL AND tbl_dt < file_date
GROUP BY file_name, tbl_dt, file_date
"""
