"""Sales lines that distort demand: prices keyed in the wrong unit, and sales cancelled later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import exact_sum
from shelfwatch.operators.history import CLEAN_SALES_LINES_SQL, clean_sales_lines, normalize_key


def mispriced_lines(lines: DataFrame, factor: float = 100.0) -> DataFrame:
    """Sales lines priced at ``factor`` times the product's usual price or more, or at a ``factor``-th or less.

    The usual price is the lower median over the product's lines. Lines are first
    counted by product and price, so a product with a large share of all lines
    leaves only its distinct prices, and only prices that are out of range are
    looked up in the lines again.
    """
    sales = clean_sales_lines(lines)
    product = Window.partitionBy("StockCode")
    price, ratio = F.col("UnitPrice"), F.col("price_ratio")
    counted = (
        sales.groupBy("StockCode", "UnitPrice")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_upto", F.sum("n").over(product.orderBy("UnitPrice")))
        .withColumn("_all", F.sum("n").over(product))
    )
    wrong = (
        counted.withColumn("usual_price", F.min(F.when(2 * F.col("_upto") >= F.col("_all"), price)).over(product))
        .withColumn("price_ratio", price / F.col("usual_price"))
        .filter((ratio >= factor) | (ratio <= 1 / factor))
        .select("StockCode", "UnitPrice", "usual_price", "price_ratio")
    )
    return sales.join(wrong, ["StockCode", "UnitPrice"]).select(
        "InvoiceNo", "StockCode", "tbl_dt", "Quantity", "UnitPrice", "file_name", "usual_price", "price_ratio",
        "line_revenue", (F.col("Quantity") * F.col("usual_price")).alias("usual_revenue"),
    )


def return_lines(lines: DataFrame) -> DataFrame:
    """Lines with a negative quantity and a product code, which is normalized."""
    return normalize_key(lines.filter(F.col("Quantity") < 0))


def cancelled_sales(lines: DataFrame) -> DataFrame:
    """Sales lines that a later return cancels: StockCode, tbl_dt and line_revenue.

    A return cancels the customer's latest earlier sale of the same product and
    quantity that is not cancelled yet, the dearest of those at one time. Sales
    and returns therefore pair like brackets: with the running number of sales
    less returns as level, a sale is cancelled if the next event on its level is
    a return. Both steps are window functions over one customer's lines of one
    product and quantity, and only where there is a return at all.
    """
    keys = ["StockCode", "CustomerID", "_size"]
    can_match = F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull()
    size = F.abs(F.col("Quantity").cast("bigint")).alias("_size")
    returns = return_lines(lines).filter(can_match).select("StockCode", "CustomerID", size, "InvoiceDate")
    sales = (
        clean_sales_lines(lines)
        .filter(can_match)
        .select("StockCode", "CustomerID", size, "InvoiceDate", "UnitPrice", "tbl_dt", "line_revenue")
        .join(returns.select(*keys).distinct(), keys, "left_semi")
    )
    events = sales.withColumn("_step", F.lit(1)).unionByName(returns.withColumn("_step", F.lit(-1)), allowMissingColumns=True)
    # At one time returns come first, as they only cancel earlier sales.
    in_time = Window.partitionBy(*keys).orderBy("InvoiceDate", "_step", "UnitPrice").rowsBetween(Window.unboundedPreceding, 0)
    levels = (
        events.withColumn("_nth", F.count(F.lit(1)).over(in_time))
        .withColumn("_level", F.sum("_step").over(in_time) + F.when(F.col("_step") < 0, 1).otherwise(0))
    )
    following = F.lead("_step").over(Window.partitionBy(*keys, "_level").orderBy("_nth"))
    return (
        levels.withColumn("_next", following)
        .filter((F.col("_step") > 0) & (F.col("_next") < 0))
        .select("StockCode", "tbl_dt", "line_revenue")
    )


def net_daily_history(lines: DataFrame) -> DataFrame:
    """The daily history with the number of cancelled lines and the sales without them.

    Cancelled lines are added once more with the opposite sign; the sums are
    exact, so what remains does not depend on row order.
    """
    sales = clean_sales_lines(lines).select("StockCode", "tbl_dt", "line_revenue", F.lit(False).alias("_off"))
    off = cancelled_sales(lines).withColumn("_off", F.lit(True))
    revenue = F.col("line_revenue")
    return (
        sales.unionByName(off)
        .groupBy("StockCode", "tbl_dt")
        .agg(
            exact_sum(F.when(~F.col("_off"), revenue)).alias("daily_sales"),
            F.count_if("_off").alias("cancelled_lines"),
            exact_sum(F.when(F.col("_off"), -revenue).otherwise(revenue)).alias("_net"),
            F.count_if(~F.col("_off")).alias("_lines"),
        )
        .select(
            "StockCode", "tbl_dt", "daily_sales", "cancelled_lines",
            F.when(F.col("_lines") == F.col("cancelled_lines"), 0.0).otherwise(F.col("_net")).alias("net_sales"),
        )
    )


def return_totals(lines: DataFrame, net_history: DataFrame) -> DataFrame:
    """One row: returns that cancel a sale (matched) and those that do not (unmatched)."""
    matched = net_history.agg(F.coalesce(F.sum("cancelled_lines"), F.lit(0)).alias("matched"))
    return return_lines(lines).agg(F.count(F.lit(1)).alias("_n")).crossJoin(matched).select("matched", (F.col("_n") - F.col("matched")).alias("unmatched"))


# Reference SQL (DuckDB dialect) over a view named invoice_lines.

MISPRICED_LINES_SQL = f"""
WITH sales AS ({CLEAN_SALES_LINES_SQL}),
usual AS (SELECT StockCode, quantile_disc(UnitPrice, 0.5) AS usual_price FROM sales GROUP BY 1)
SELECT InvoiceNo, StockCode, tbl_dt, Quantity, UnitPrice, file_name, usual_price, UnitPrice / usual_price AS price_ratio,
       line_revenue, Quantity * usual_price AS usual_revenue
FROM sales JOIN usual USING (StockCode)
WHERE UnitPrice / usual_price >= 100 OR UnitPrice / usual_price <= 0.01
"""
