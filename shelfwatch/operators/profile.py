"""Per-product profile of the daily history: statistics, tiers and quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_CONFIG, OosConfig
from shelfwatch.functions import exact_mean, from_parts, lower_quantile
from shelfwatch.operators.history import DAILY_HISTORY_SQL, exact_sum_sql
from shelfwatch.operators.ranking import order_statistics
from shelfwatch.operators.series import is_series


def tier_of(mean_sales: Column, cfg: OosConfig = DEFAULT_CONFIG) -> Column:
    """'T1' at or above the first cut, 'T2' at or above the second, else 'T3'."""
    return (
        F.when(mean_sales >= F.lit(cfg.tier1_min), F.lit("T1"))
        .when(mean_sales >= F.lit(cfg.tier2_min), F.lit("T2"))
        .otherwise(F.lit("T3"))
    )


def product_stats(history: DataFrame, cfg: OosConfig = DEFAULT_CONFIG, scope: tuple[str, ...] = ()) -> DataFrame:
    """Mean, lower median, sample deviation, first/last day, active days and tier.

    Computed on uncapped sales; a product's NULL-day row counts as one of its
    values. The standard deviation is NULL for a single day. ``history`` may hold
    its days in series (see :mod:`shelfwatch.operators.series`).
    """
    if is_series(history):
        n = F.col("n")
        return history.select(
            *scope,
            "StockCode",
            (from_parts(F.col("high"), F.col("low"), F.col("rest")) / n).alias("avg_daily_sales"),
            F.col("median").alias("median_daily_sales"),
            F.when(n > 1, F.sqrt(F.col("squares") / (n - 1))).alias("stddev_daily_sales"),
            F.col("first_day").alias("first_seen_dt"),
            F.col("last_day").alias("last_seen_dt"),
            n.alias("active_days"),
        ).withColumn("tier", tier_of(F.col("avg_daily_sales"), cfg))
    return (
        history.groupBy(*scope, "StockCode")
        .agg(
            exact_mean("daily_sales").alias("avg_daily_sales"),
            lower_quantile("daily_sales", 0.5).alias("median_daily_sales"),
            F.stddev_samp("daily_sales").alias("stddev_daily_sales"),
            F.min("tbl_dt").alias("first_seen_dt"),
            F.max("tbl_dt").alias("last_seen_dt"),
            F.count(F.lit(1)).alias("active_days"),
        )
        .withColumn("tier", tier_of(F.col("avg_daily_sales"), cfg))
    )


def tier_counts(stats: DataFrame) -> DataFrame:
    """Products per tier present, ordered by tier."""
    return stats.groupBy("tier").agg(F.count(F.lit(1)).alias("count")).orderBy("tier")


# Percentiles of daily sales that thresholds are calibrated from.
CALIBRATION_PERCENTILES = {"p25": 25, "median": 50, "p75": 75, "p95": 95}


def calibration_anchors(history: DataFrame) -> DataFrame:
    """One row: products, sale days and exact quantiles of daily sales over all products.

    A quantile is the ceil(q x n)-th smallest value, so always an observed one.
    """
    picks = {name: F.expr(f"({percent} * _n + 99) div 100") for name, percent in CALIBRATION_PERCENTILES.items()}
    size = history.agg(F.count_distinct("StockCode").alias("n_products"), F.count_distinct("tbl_dt").alias("n_days"))
    return size.crossJoin(order_statistics(history, "daily_sales", [], picks).drop("_n"))


def approx_product_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of each product's daily sales.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not
    grow with the number of days; its rank error is at most n / accuracy.
    """
    qs = F.percentile_approx("daily_sales", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (
        history.groupBy("StockCode")
        .agg(F.count(F.lit(1)).alias("active_days"), qs.alias("_q"))
        .select(
            "StockCode",
            "active_days",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            F.col("_q")[3].alias("p95"),
        )
    )


def stale_products(stats: DataFrame, recent: DataFrame, anchor: Column) -> DataFrame:
    """Products without a sale in the balance lookback, with days since their last sale.

    These never reach the KPI table; together with the balance rows they
    partition the products.
    """
    return stats.join(recent.select("StockCode"), "StockCode", "left_anti").select(
        "StockCode",
        "tier",
        "last_seen_dt",
        F.datediff(anchor, F.col("last_seen_dt")).alias("days_since_last"),
    )


# Reference SQL (DuckDB dialect) over a view named invoice_lines.

MEAN_SQL = f"({exact_sum_sql('daily_sales')} / COUNT(daily_sales))"

PRODUCT_STATS_SQL = f"""
WITH history AS ({DAILY_HISTORY_SQL})
SELECT StockCode,
       {MEAN_SQL} AS avg_daily_sales,
       quantile_disc(daily_sales, 0.5) AS median_daily_sales,
       STDDEV_SAMP(daily_sales) AS stddev_daily_sales,
       MIN(tbl_dt) AS first_seen_dt,
       MAX(tbl_dt) AS last_seen_dt,
       COUNT(*) AS active_days,
       CASE WHEN {MEAN_SQL} >= 30 THEN 'T1' WHEN {MEAN_SQL} >= 8 THEN 'T2' ELSE 'T3' END AS tier
FROM history
GROUP BY StockCode
"""

TIER_COUNTS_SQL = f"""
WITH stats AS ({PRODUCT_STATS_SQL})
SELECT tier, COUNT(*) AS count FROM stats GROUP BY tier ORDER BY tier
"""

STALE_PRODUCTS_SQL = f"""
WITH history AS ({DAILY_HISTORY_SQL}),
stats AS ({PRODUCT_STATS_SQL}),
m AS (SELECT MAX(tbl_dt) AS m FROM history),
recent AS (SELECT DISTINCT StockCode FROM history, m WHERE tbl_dt >= m.m - 2)
SELECT s.StockCode, s.tier, s.last_seen_dt, CAST(m.m - s.last_seen_dt AS INTEGER) AS days_since_last
FROM stats s, m
WHERE s.StockCode NOT IN (SELECT StockCode FROM recent)
"""

CALIBRATION_ANCHORS_SQL = f"""
WITH history AS ({DAILY_HISTORY_SQL}),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY daily_sales) AS nth, COUNT(*) OVER () AS n FROM history)
SELECT COUNT(DISTINCT StockCode) AS n_products, COUNT(DISTINCT tbl_dt) AS n_days,
       {", ".join(f"MAX(daily_sales) FILTER (nth = ({q} * n + 99) // 100) AS {name}" for name, q in CALIBRATION_PERCENTILES.items())}
FROM ranked
"""
