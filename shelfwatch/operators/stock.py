"""Supplied stock counts set against sales: movements between counts, and the assumed cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_CONFIG, OosConfig
from shelfwatch.functions import exact_sum
from shelfwatch.operators.history import DAILY_HISTORY_SQL, exact_sum_sql
from shelfwatch.operators.inventory import BALANCE_FROM_COUNTS_SQL, COVER_SQL, keyed_cover


def stock_movements(balances: DataFrame, history: DataFrame) -> DataFrame:
    """What each product received (or lost, if negative) between two consecutive counts.

    ``balances`` has one row per product and count date. Counts hold at the
    close of their day, so the sales of an interval run from the day after the
    previous count to the day of this one. Counts and sales are laid on one
    line of days per product and sales are summed along it; a product has at
    most one row per calendar day there, and no count is joined with a range
    of days. Days without a date belong to no interval.
    """
    counted = balances.filter(F.col("current_balance").isNotNull()).select(
        "StockCode", F.col("observation_date").alias("day"), F.col("current_balance").alias("balance")
    )
    sold = history.filter(F.col("tbl_dt").isNotNull()).select(
        "StockCode", F.col("tbl_dt").alias("day"), F.col("daily_sales").alias("sold")
    )
    along = Window.partitionBy("StockCode").orderBy("day")
    days = (
        counted.unionByName(sold, allowMissingColumns=True)
        .groupBy("StockCode", "day")
        .agg(F.max("balance").alias("balance"), exact_sum("sold").alias("sold"))
        .withColumn("sold", exact_sum(F.coalesce("sold", F.lit(0)), along))
        .filter(F.col("balance").isNotNull())
    )
    sales = F.col("sold") - F.lag("sold").over(along)
    return (
        days.select(
            "StockCode",
            F.col("day").alias("observation_date"),
            F.lag("day").over(along).alias("previous_date"),
            F.lag("balance").over(along).alias("previous_balance"),
            F.col("balance").alias("counted_balance"),
            sales.alias("sales"),
        )
        .filter(F.col("previous_date").isNotNull())
        .withColumn("implied_receipts", F.col("counted_balance") - F.col("previous_balance") + F.col("sales"))
    )


def count_vs_standin(balances: DataFrame, history: DataFrame, cfg: OosConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each supplied count beside the stand-in balance the chain would have used on that date.

    The stand-in of a count date rests on the last sale days known by then.
    Those days are worked out from calendars alone (distinct sale days and
    count dates), so the history is joined on equal days. A product without
    sales in them has no stand-in and no cover.
    """
    dates = balances.select("observation_date").distinct()
    days = history.filter(F.col("tbl_dt").isNotNull()).select("tbl_dt").distinct()
    latest = days.join(dates, F.col("tbl_dt") <= F.col("observation_date")).groupBy("observation_date").agg(F.max("tbl_dt").alias("m"))
    lookback = F.sequence(F.date_sub("m", cfg.balance_lookback_days - 1), F.col("m"))
    recent = (
        history.join(latest.select("observation_date", F.explode(lookback).alias("tbl_dt")), "tbl_dt")
        .groupBy("StockCode", "observation_date")
        .agg(exact_sum("daily_sales").alias("recent_sum"))
    )
    counted, cover = F.col("current_balance"), F.col("counted_cover")
    return (
        balances.join(recent, ["StockCode", "observation_date"], "left")
        .withColumn("standin_balance", F.col("recent_sum") * keyed_cover(F.col("StockCode"), cfg))
        .withColumn("counted_cover", F.try_divide(counted, F.col("recent_sum")))
        .select(
            "StockCode",
            "observation_date",
            counted.alias("counted_balance"),
            "recent_sum",
            "standin_balance",
            "counted_cover",
            ((cover >= cfg.cover_low) & (cover < cfg.cover_high)).alias("in_assumed_range"),
            (counted - F.col("standin_balance")).alias("difference"),
        )
    )


def run_out_dates(balances: DataFrame, forecast: DataFrame, accuracy: DataFrame, m: Column) -> DataFrame:
    """The date on which each product counted on day ``m`` runs out, if nothing is delivered.

    Demand repeats weekly: the weekday forecast times the bias correction, and 0
    for products that never sold. A product runs out on the first day after m on
    which the demand added up exceeds its balance; a negative balance has run
    out at once. All but the last weeks are skipped by division, so years of
    cover cost no more than days. The date is NULL if there is none up to the
    year 9999.
    """
    nth = F.pmod(F.col("dow") - F.dayofweek(F.date_add(m, 1)), F.lit(7)).alias("nth")
    demand = F.col("forecast") * F.coalesce(F.col("bias_correction"), F.lit(1.0))
    weeks = (
        forecast.join(accuracy.select("StockCode", "bias_correction"), "StockCode", "left")
        .groupBy("StockCode")
        .agg(F.sort_array(F.collect_list(F.struct(nth, demand.alias("demand")))).getField("demand").alias("_week"))
    )
    balance, weekly, skipped = F.col("current_balance"), F.col("weekly_demand"), F.col("_skipped")
    add_up = lambda days: F.aggregate(days, F.lit(0.0), lambda total, day: total + day)
    # Three weeks from the last one skipped hold the day, however the division rounds.
    later = F.transform(F.sequence(F.lit(1), F.lit(21)), lambda i: (
        (skipped + F.floor((i - 1) / 7)) * weekly + add_up(F.slice("_week", 1, (i - 1) % 7 + 1)) > balance
    ))
    day = F.nullif(F.array_position(later, True), F.lit(0)) + skipped * 7
    last = F.datediff(F.lit("9999-12-31").cast("date"), m)
    return (
        balances.filter((F.col("observation_date") == m) & balance.isNotNull())
        .join(weeks, "StockCode", "left")
        .withColumn("_week", F.coalesce("_week", F.array_repeat(F.lit(0.0), 7)))
        .withColumn("weekly_demand", add_up(F.col("_week")))
        .withColumn("_skipped", F.greatest(F.lit(0), F.floor(F.least(F.coalesce(F.try_divide(balance, weekly), F.lit(0.0)), F.lit(1e9))) - 1))
        .withColumn("_day", day)
        .withColumn("_day", F.when(F.col("_day") <= last, F.col("_day")))
        .select(
            "StockCode", "observation_date", "current_balance", "weekly_demand",
            (F.col("_day") - 1).alias("days_of_cover"), F.date_add(m, F.col("_day").cast("int")).alias("run_out_date"),
        )
    )


# Reference SQL (DuckDB dialect) over views named invoice_lines and stock_counts.

STOCK_MOVEMENTS_SQL = f"""
WITH history AS ({DAILY_HISTORY_SQL}),
counts AS (
  SELECT StockCode, observation_date, current_balance,
         LAG(observation_date) OVER w AS previous_date, LAG(current_balance) OVER w AS previous_balance
  FROM ({BALANCE_FROM_COUNTS_SQL}) WHERE current_balance IS NOT NULL
  WINDOW w AS (PARTITION BY StockCode ORDER BY observation_date)
),
moves AS (
  SELECT c.StockCode, c.observation_date, c.previous_date, c.previous_balance, c.current_balance AS counted_balance,
         COALESCE({exact_sum_sql("h.daily_sales")}, 0.0) AS sales
  FROM counts c LEFT JOIN history h
    ON h.StockCode = c.StockCode AND h.tbl_dt > c.previous_date AND h.tbl_dt <= c.observation_date
  WHERE c.previous_date IS NOT NULL GROUP BY ALL
)
SELECT *, counted_balance - previous_balance + sales AS implied_receipts FROM moves
"""

COUNT_VS_STANDIN_SQL = f"""
WITH history AS ({DAILY_HISTORY_SQL}), counts AS ({BALANCE_FROM_COUNTS_SQL}),
latest AS (
  SELECT d.observation_date, MAX(h.tbl_dt) AS m
  FROM (SELECT DISTINCT observation_date FROM counts) d JOIN history h ON h.tbl_dt <= d.observation_date GROUP BY 1
),
recent AS (
  SELECT h.StockCode, l.observation_date, {exact_sum_sql("h.daily_sales")} AS recent_sum
  FROM history h JOIN latest l ON h.tbl_dt BETWEEN l.m - 2 AND l.m GROUP BY 1, 2
),
both_sides AS (
  SELECT StockCode, observation_date, current_balance AS counted_balance, recent_sum,
         recent_sum * {COVER_SQL} AS standin_balance, current_balance / recent_sum AS counted_cover
  FROM counts LEFT JOIN recent USING (StockCode, observation_date)
)
SELECT *, counted_cover >= 0.3 AND counted_cover < 1.5 AS in_assumed_range,
       counted_balance - standin_balance AS difference
FROM both_sides
"""
