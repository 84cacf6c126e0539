"""Stock-outs that show in the sales alone: products that usually sell and stopped.

Days are counted in open days, days on which any product sold, so that closed
shops and holidays neither make nor break a gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import bounded_broadcast, exact_sum
from shelfwatch.operators.history import DAILY_HISTORY_SQL, exact_sum_sql

# Most open days broadcast to the history (about 270 years of days).
MAX_BROADCAST_DAYS = 100_000


def open_days(history: DataFrame) -> DataFrame:
    """Days with a sale, numbered from 1, each with the open day before and after it.

    Also carries the number of open days and the last of them. The frame has one
    row per calendar day at most, so its window over all rows stays small.
    """
    in_order, whole = Window.orderBy("tbl_dt"), Window.partitionBy()
    return history.filter(F.col("tbl_dt").isNotNull()).select("tbl_dt").distinct().select(
        "tbl_dt",
        F.row_number().over(in_order).cast("bigint").alias("nth"),
        F.lag("tbl_dt").over(in_order).alias("day_before"),
        F.lead("tbl_dt").over(in_order).alias("day_after"),
        F.count(F.lit(1)).over(whole).alias("n_open"),
        F.max("tbl_dt").over(whole).alias("last_day"),
    )


def suspected_stockouts(history: DataFrame, least_missed: int = 5) -> DataFrame:
    """Gaps in which a product would usually have sold on ``least_missed`` days or more.

    A product sells on n of the a open days since its first one. A gap of g open
    days without a sale is suspected if g x n >= least_missed x a; the sales lost
    are g average days. A gap that reaches the last open day is current, which
    delisted products show too.
    """
    days = bounded_broadcast(open_days(history), MAX_BROADCAST_DAYS)
    product = Window.partitionBy("StockCode")
    along = product.orderBy("nth")
    gap, n, a = F.col("open_days"), F.col("_n"), F.col("_a")
    return (
        history.join(days, "tbl_dt")
        .select(
            "StockCode",
            F.col("day_after").alias("gap_start"),
            F.coalesce(F.lead("day_before").over(along), F.col("last_day")).alias("gap_end"),
            (F.coalesce(F.lead("nth").over(along), F.col("n_open") + 1) - F.col("nth") - 1).alias("open_days"),
            "last_day",
            F.count(F.lit(1)).over(product).alias("_n"),
            (F.col("n_open") - F.min("nth").over(product) + 1).alias("_a"),
            exact_sum("daily_sales", product).alias("_total"),
        )
        .filter((gap > 0) & (gap * n >= least_missed * a))
        .select(
            "StockCode", "gap_start", "gap_end", "open_days",
            (gap * F.col("_total") / a).alias("lost_sales"),
            (F.col("gap_end") == F.col("last_day")).alias("is_current"),
        )
    )


# Reference SQL (DuckDB dialect) over a view named invoice_lines. It lists every
# missed day and joins neighbours, where the code above looks only at sale days.

SUSPECTED_STOCKOUTS_SQL = f"""
WITH history AS (SELECT * FROM ({DAILY_HISTORY_SQL}) WHERE tbl_dt IS NOT NULL),
days AS (SELECT tbl_dt AS day, ROW_NUMBER() OVER (ORDER BY tbl_dt) AS nth FROM (SELECT DISTINCT tbl_dt FROM history)),
products AS (
  SELECT StockCode, COUNT(*) AS n, MIN(tbl_dt) AS first_day, {exact_sum_sql("daily_sales")} AS total FROM history GROUP BY 1
),
spans AS (SELECT p.*, COUNT(*) OVER (PARTITION BY StockCode) AS a, day, nth FROM products p JOIN days ON day >= first_day),
missed AS (
  SELECT s.*, nth - ROW_NUMBER() OVER (PARTITION BY StockCode ORDER BY day) AS run
  FROM spans s ANTI JOIN history h ON h.StockCode = s.StockCode AND h.tbl_dt = s.day
)
SELECT StockCode, MIN(day) AS gap_start, MAX(day) AS gap_end, COUNT(*) AS open_days,
       COUNT(*) * total / a AS lost_sales, MAX(day) = (SELECT MAX(day) FROM days) AS is_current
FROM missed GROUP BY StockCode, run, n, a, total HAVING COUNT(*) * n >= 5 * a
"""
