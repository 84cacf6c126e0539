"""Weekday forecast: weekday medians scaled by a recent trend and a month effect.

All time windows are anchored on M, the latest non-null sale day of the whole
history (never the wall clock). M is passed around as a scalar-subquery column,
so plans stay lazy and Spark evaluates the one-row aggregate once per query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_CONFIG, OosConfig
from shelfwatch.functions import clip, exact_sum, lower_quantile
from shelfwatch.operators.history import DAILY_HISTORY_SQL
from shelfwatch.operators.profile import PRODUCT_STATS_SQL
from shelfwatch.operators.series import days_since, is_series


def anchor_date(history: DataFrame) -> DataFrame:
    """One row: max_dt, the latest non-null day (NULL for an empty history)."""
    return history.agg(F.max("tbl_dt").alias("max_dt"))


def anchor(history: DataFrame) -> Column:
    """M as a scalar-subquery column, usable in any expression over another frame."""
    return anchor_date(history).scalar()


ANCHOR_COLUMN = "_m"


def with_scope_anchor(history: DataFrame, scope: tuple[str, ...]) -> DataFrame:
    """Attach each scope's M (latest non-null day) to its rows as column ``_m``.

    One scope is, for example, one run date of a backfill; the per-scope
    maxima form a frame with one row per scope.
    """
    per_scope = history.groupBy(*scope).agg(F.max("tbl_dt").alias(ANCHOR_COLUMN))
    return history.join(per_scope, list(scope))


def anchor_for(history: DataFrame, scope: tuple[str, ...]) -> Column:
    """M for rows of ``history``: the scalar subquery, or the carried column when scoped."""
    return F.col(ANCHOR_COLUMN) if scope else anchor(history)


def winsorize(history: DataFrame, pct: float = DEFAULT_CONFIG.winsor_pct, scope: tuple[str, ...] = ()) -> DataFrame:
    """Cap each product's days at its own pct quantile (the ceil(pct x n)-th smallest).

    Only the upper tail changes. With pct = 0.95 a product of fewer than 20 days
    is unchanged, since its cap is then its largest value. Days in series stay as
    they are: their cap lies beside them.
    """
    if is_series(history):
        return history
    cap = lower_quantile("daily_sales", pct).over(Window.partitionBy(*scope, "StockCode"))
    return history.withColumn("daily_sales", F.least(F.col("daily_sales"), cap))


def overall_medians(capped: DataFrame) -> DataFrame:
    """(StockCode, overall_median): lower median over all of a product's rows."""
    return capped.groupBy("StockCode").agg(lower_quantile("daily_sales", 0.5).alias("overall_median"))


def weekday_medians(capped: DataFrame) -> DataFrame:
    """Lower median per product and weekday (1 = Sunday), with the overall median.

    A NULL day forms its own NULL weekday row; weekdays without sales have none.
    """
    per_dow = (
        capped.withColumn("dow", F.dayofweek("tbl_dt"))
        .groupBy("StockCode", "dow")
        .agg(lower_quantile("daily_sales", 0.5).alias("dow_median"))
    )
    return per_dow.join(overall_medians(capped), "StockCode")


def trend_projection(
    capped: DataFrame, m: Column, cfg: OosConfig = DEFAULT_CONFIG, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Least-squares intercept of sales against days before M, over the trend window.

    The window holds days on or after M - trend_window_days. With x = days
    before M and y = capped sales, the intercept is
    (Sy Sxx - Sx Sxy) / (n Sxx - Sx^2). Products with fewer than two window days
    get no row; the plain sums aggregate map-side.
    """
    if is_series(capped):
        recent = days_since(capped, F.date_sub(m, cfg.trend_window_days))
        capped = recent.withColumn("daily_sales", F.least("daily_sales", "cap"))
    x = F.datediff(m, F.col("tbl_dt")).cast("bigint")
    y = F.col("daily_sales")
    window_rows = capped.filter(
        F.col("tbl_dt").isNotNull() & (F.col("tbl_dt") >= F.date_sub(m, cfg.trend_window_days))
    ).select(*scope, "StockCode", x.alias("x"), y.alias("y"))
    # These sums are exact, so the fit does not depend on the
    # order rows are added in.
    sums = window_rows.groupBy(*scope, "StockCode").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("x").alias("sx"),
        exact_sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        exact_sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    numerator = F.col("sy") * F.col("sxx") - F.col("sx") * F.col("sxy")
    denominator = F.col("n_days") * F.col("sxx") - F.col("sx") * F.col("sx")
    return sums.filter(F.col("n_days") >= 2).select(
        *scope, "StockCode", "n_days", F.try_divide(numerator, denominator).alias("projected_today")
    )


def month_factors(capped: DataFrame, m: Column, scope: tuple[str, ...] = ()) -> DataFrame:
    """Median of the days in M's calendar month (any year) over the overall median.

    NULL when the product has no such day; 1.0 when the overall median is not
    positive. Not clipped. For days in series, ``dow_medians`` holds the medians of
    Sunday to Saturday too.
    """
    if is_series(capped):
        # Capping keeps the order, so a capped median is the median or the cap.
        per_product = capped.select(*scope, "StockCode", "month_median", F.least("median", "cap").alias("overall_median"), "dow_medians")
    else:
        in_month = F.when(F.month("tbl_dt") == F.month(m), F.col("daily_sales"))
        per_product = (
            capped.withColumn("_month_sales", in_month)
            .groupBy(*scope, "StockCode")
            .agg(
                lower_quantile("_month_sales", 0.5).alias("month_median"),
                lower_quantile("daily_sales", 0.5).alias("overall_median"),
            )
        )
    factor = F.when(F.col("overall_median") > 0, F.col("month_median") / F.col("overall_median")).otherwise(
        F.lit(1.0)
    )
    return per_product.withColumn("month_factor", factor)


def trend_factor(projected: Column, overall_median: Column, tier: Column, cfg: OosConfig = DEFAULT_CONFIG) -> Column:
    """projected / overall median (1.0 if unavailable), clipped to the tier's range."""
    raw = F.when((overall_median > 0) & projected.isNotNull(), projected / overall_median).otherwise(F.lit(1.0))
    t1, t2, t3 = cfg.trend_clip_t1, cfg.trend_clip_t2, cfg.trend_clip_t3
    return (
        F.when(tier == "T1", clip(raw, *t1))
        .when(tier == "T2", clip(raw, *t2))
        .otherwise(clip(raw, *t3))
    )


def _each_weekday() -> Column:
    return F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(7).cast("bigint")))


def weekday_grid(stats: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Seven rows per product, dow 1 (Sunday) to 7 (Saturday), with its tier.

    Generated per row with ``explode(sequence(1, 7))``: no join is needed.
    """
    return stats.select(*scope, "StockCode", "tier", _each_weekday().alias("dow"))


def weekday_forecast(
    history: DataFrame,
    stats: DataFrame,
    cfg: OosConfig = DEFAULT_CONFIG,
    scope: tuple[str, ...] = (),
    m: Column | None = None,
) -> DataFrame:
    """Seven forecast rows per product, dow 1 (Sunday) to 7 (Saturday).

    forecast = max(0, coalesce(dow_median, overall_median, 0) x trend_factor x
    coalesce(month_factor, 1)). The factors read the winsorized history; the
    tier comes from the uncapped profile. With a ``scope`` the history carries
    the scope columns and each scope's M (see :func:`with_scope_anchor`).
    ``m`` may pass M in as a column already known; by default it is a scalar
    subquery over the history.
    """
    m = anchor_for(history, scope) if m is None else m
    keys = [*scope, "StockCode"]
    capped = winsorize(history, cfg.winsor_pct, scope)
    months = month_factors(capped, m, scope)
    trend = trend_projection(capped, m, cfg, scope)
    if is_series(history):
        # One row per product until all is joined.
        factors = stats.select(*keys, "tier").join(months, keys, "left").join(trend, keys, "left")
        rows = factors.withColumn("dow", _each_weekday()).withColumn("dow_median", F.get("dow_medians", (F.col("dow") - 1).cast("int")))
    else:
        dow_medians = (
            capped.withColumn("dow", F.dayofweek("tbl_dt"))
            .filter(F.col("dow").isNotNull())
            .groupBy(*keys, "dow")
            .agg(lower_quantile("daily_sales", 0.5).alias("dow_median"))
            .withColumn("dow", F.col("dow").cast("bigint"))
        )
        grid = weekday_grid(stats, scope)
        rows = grid.join(dow_medians, [*keys, "dow"], "left").join(months, keys, "left").join(trend, keys, "left")
    factor = trend_factor(F.col("projected_today"), F.col("overall_median"), F.col("tier"), cfg)
    base = F.coalesce(F.col("dow_median"), F.col("overall_median"), F.lit(0.0))
    return (
        rows.withColumn("trend_factor", factor)
        .withColumn(
            "forecast",
            F.greatest(F.lit(0.0), base * F.col("trend_factor") * F.coalesce(F.col("month_factor"), F.lit(1.0))),
        )
        .select(*keys, "tier", "dow", "dow_median", "trend_factor", "month_factor", "forecast")
    )


def forecast_for_date(forecast: DataFrame, day: Column, scope: tuple[str, ...] = ()) -> DataFrame:
    """Every product's forecast for the weekday of ``day``."""
    return forecast.filter(F.col("dow") == F.dayofweek(day)).select(*scope, "StockCode", "forecast")


# Reference SQL (DuckDB dialect) over a view named invoice_lines.

ANCHOR_DATE_SQL = f"""
WITH history AS ({DAILY_HISTORY_SQL})
SELECT MAX(tbl_dt) AS max_dt FROM history
"""

# Shared CTEs: history, M and the winsorized history.
CAPPED_CTES_SQL = f"""
history AS ({DAILY_HISTORY_SQL}),
m AS (SELECT MAX(tbl_dt) AS m FROM history),
caps AS (SELECT StockCode, quantile_disc(daily_sales, 0.95) AS cap FROM history GROUP BY StockCode),
capped AS (
  SELECT h.StockCode, h.tbl_dt, LEAST(h.daily_sales, c.cap) AS daily_sales
  FROM history h JOIN caps c ON h.StockCode = c.StockCode
)
"""

WINSORIZED_HISTORY_SQL = f"""
WITH {CAPPED_CTES_SQL}
SELECT StockCode, tbl_dt, daily_sales FROM capped
"""

WEEKDAY_MEDIANS_SQL = f"""
WITH {CAPPED_CTES_SQL},
overall AS (SELECT StockCode, quantile_disc(daily_sales, 0.5) AS overall_median FROM capped GROUP BY StockCode),
per_dow AS (
  SELECT StockCode, CAST(dayofweek(tbl_dt) + 1 AS INTEGER) AS dow, quantile_disc(daily_sales, 0.5) AS dow_median
  FROM capped GROUP BY 1, 2
)
SELECT p.StockCode, p.dow, p.dow_median, o.overall_median
FROM per_dow p JOIN overall o ON p.StockCode = o.StockCode
"""

TREND_CTE_SQL = """
trend AS (
  SELECT StockCode, n AS n_days, (sy * sxx - sx * sxy) / (n * sxx - sx * sx) AS projected_today
  FROM (
    SELECT StockCode, COUNT(*) AS n, SUM(x) AS sx, CAST(SUM(y) AS DOUBLE) AS sy, SUM(x * x) AS sxx,
           CAST(SUM(CAST(x AS DECIMAL(6, 0)) * y) AS DOUBLE) AS sxy
    FROM (
      SELECT StockCode, CAST(m.m - tbl_dt AS BIGINT) AS x,
             CAST(CAST(daily_sales AS VARCHAR) AS DECIMAL(28, 12)) AS y
      FROM capped, m WHERE tbl_dt IS NOT NULL AND tbl_dt >= m.m - 45
    ) GROUP BY StockCode
  ) WHERE n >= 2
)
"""

TREND_PROJECTION_SQL = f"""
WITH {CAPPED_CTES_SQL}, {TREND_CTE_SQL}
SELECT StockCode, n_days, projected_today FROM trend
"""

MONTHS_CTE_SQL = """
months AS (
  SELECT StockCode, month_median, overall_median,
         CASE WHEN overall_median > 0 THEN month_median / overall_median ELSE 1.0 END AS month_factor
  FROM (
    SELECT StockCode,
           quantile_disc(CASE WHEN month(tbl_dt) = month(m.m) THEN daily_sales END, 0.5) AS month_median,
           quantile_disc(daily_sales, 0.5) AS overall_median
    FROM capped, m GROUP BY StockCode
  )
)
"""

MONTH_FACTORS_SQL = f"""
WITH {CAPPED_CTES_SQL}, {MONTHS_CTE_SQL}
SELECT StockCode, month_median, overall_median, month_factor FROM months
"""

FORECAST_CTES_SQL = f"""
{CAPPED_CTES_SQL}, {TREND_CTE_SQL}, {MONTHS_CTE_SQL},
stats AS ({PRODUCT_STATS_SQL}),
dows AS (
  SELECT StockCode, CAST(dayofweek(tbl_dt) + 1 AS BIGINT) AS dow, quantile_disc(daily_sales, 0.5) AS dow_median
  FROM capped WHERE tbl_dt IS NOT NULL GROUP BY 1, 2
),
grid AS (SELECT s.StockCode, s.tier, g.dow FROM stats s, (SELECT CAST(range AS BIGINT) AS dow FROM range(1, 8)) g),
joined AS (
  SELECT g.StockCode, g.tier, g.dow, d.dow_median, mo.month_factor, mo.overall_median,
         CASE WHEN mo.overall_median > 0 AND t.projected_today IS NOT NULL
              THEN t.projected_today / mo.overall_median ELSE 1.0 END AS trend_raw
  FROM grid g
  LEFT JOIN dows d ON g.StockCode = d.StockCode AND g.dow = d.dow
  LEFT JOIN months mo ON g.StockCode = mo.StockCode
  LEFT JOIN trend t ON g.StockCode = t.StockCode
),
forecast AS (
  SELECT StockCode, tier, dow, dow_median, trend_factor, month_factor,
         GREATEST(0.0, COALESCE(dow_median, overall_median, 0.0) * trend_factor * COALESCE(month_factor, 1.0)) AS forecast
  FROM (
    SELECT *, CASE WHEN tier = 'T1' THEN GREATEST(0.5, LEAST(5.0, trend_raw))
                   WHEN tier = 'T2' THEN GREATEST(0.5, LEAST(3.0, trend_raw))
                   ELSE GREATEST(0.5, LEAST(1.5, trend_raw)) END AS trend_factor
    FROM joined
  )
)
"""

WEEKDAY_FORECAST_SQL = f"""
WITH {FORECAST_CTES_SQL}
SELECT StockCode, tier, dow, dow_median, trend_factor, month_factor, forecast FROM forecast
"""

FORECAST_FOR_DATE_SQL = f"""
WITH {FORECAST_CTES_SQL}
SELECT f.StockCode, f.forecast FROM forecast f, m WHERE f.dow = dayofweek(m.m) + 1
"""
