"""Choosing the forecast's settings by backtest instead of by hand."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_CONFIG, OosConfig
from shelfwatch.functions import exact_sum, round_half_up
from shelfwatch.operators.forecast import anchor, weekday_forecast
from shelfwatch.operators.profile import product_stats
from shelfwatch.operators.series import product_series, seen_by
from shelfwatch.plans.chain import stored_by_product

TREND_DAYS = (14, 30, 45, 90)
CAP_SHARES = (0.9, 0.95, 1.0)


def weekly_origins(history: DataFrame, n: int, cfg: OosConfig = DEFAULT_CONFIG) -> DataFrame:
    """(origin): the latest sale day and the n - 1 days that lie whole holdouts before it."""
    day = F.date_sub(anchor(history), (F.col("id") * cfg.holdout_days).cast("int"))
    return history.sparkSession.range(n).select(day.alias("origin"))


def forecast_settings_search(
    history: DataFrame,
    trend_days: Sequence[int] = TREND_DAYS,
    cap_shares: Sequence[float] = CAP_SHARES,
    n_origins: int = 4,
    cfg: OosConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Pooled error of every trend window and outlier cap per tier, with the best pair of each tier marked.

    For each weekly origin, the whole forecast is made from the days before its
    holdout and scored on the holdout. A product's days are stored in one row, from
    which the forecasts of all settings take those that an origin knows, so days are
    shuffled once. ``history`` is best a stored table.
    """
    origins = weekly_origins(history, n_origins, cfg)
    days = F.datediff("origin", "tbl_dt")
    dated = history.filter(F.col("tbl_dt").isNotNull()).crossJoin(F.broadcast(origins))
    scope = ("origin",)
    products = stored_by_product(product_series(history), "search_series")
    settings = {share: replace(cfg, trend_window_days=max(trend_days), winsor_pct=share) for share in cap_shares}
    known = {share: seen_by(products, history, origins, F.date_sub("origin", cfg.holdout_days), setting) for share, setting in settings.items()}
    stats = stored_by_product(product_stats(known[cap_shares[0]], cfg, scope), "search_stats")
    tiers = product_stats(history, cfg).select("StockCode", F.col("tier").alias("_tier"))
    held_out = stored_by_product(
        dated.filter(days.between(0, cfg.holdout_days - 1))
        .select("origin", "StockCode", F.dayofweek("tbl_dt").cast("bigint").alias("dow"), F.col("daily_sales").alias("actual"))
        .join(tiers, "StockCode"),
        "search_holdout",
    )

    def scored(window: int, share: float) -> DataFrame:
        forecast = weekday_forecast(known[share], stats, replace(cfg, trend_window_days=window, winsor_pct=share), scope)
        error = F.abs(F.col("actual") - F.coalesce("forecast", F.lit(0.0)))
        return (
            held_out.join(forecast.select("origin", "StockCode", "dow", "forecast"), ["origin", "StockCode", "dow"], "left")
            .groupBy(F.col("_tier").alias("tier"))
            .agg(F.count(F.lit(1)).alias("test_rows"), exact_sum(error).alias("_error"), exact_sum("actual").alias("_actual"))
            .select("tier", F.lit(window).alias("trend_days"), F.lit(share).alias("cap_share"), "test_rows", F.try_divide("_error", "_actual").alias("pooled_wape"))
        )

    rows = reduce(DataFrame.unionByName, [scored(window, share) for window in trend_days for share in cap_shares])
    best = Window.partitionBy("tier").orderBy(round_half_up("pooled_wape", 4).asc_nulls_last(), "trend_days", "cap_share")
    return rows.withColumn("chosen", F.row_number().over(best) == 1)
