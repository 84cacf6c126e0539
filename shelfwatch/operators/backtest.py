"""Holdout scoring of the weekday-median forecast and the bias correction.

The holdout reads the uncapped history. For an origin o, test rows are the
days o - 6 .. o (holdout_days dates) and train rows the days before; each test
row is predicted by the lower median of its product's train values on the
same weekday, or 0 when there are none. NULL-day rows are neither.

Walk-forward scoring repeats this at origins M, M - 7, M - 14, ... Because
the test windows of consecutive origins are disjoint, each history row is a
test row of at most one origin, found by arithmetic instead of a join; only
the train side is replicated, once per origin (a fixed, small factor).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_CONFIG, OosConfig
from shelfwatch.functions import clip, exact_sum, lower_quantile
from shelfwatch.operators.forecast import anchor
from shelfwatch.operators.ranking import order_statistics
from shelfwatch.operators.series import days_since, is_series
from shelfwatch.operators.history import DAILY_HISTORY_SQL, exact_sum_sql


def _scored_rows(
    history: DataFrame, m: Column, n_origins: int, cfg: OosConfig, scope: tuple[str, ...] = ()
) -> DataFrame:
    days = cfg.holdout_days
    keys = [*scope, "StockCode"]
    dated = history.filter(F.col("tbl_dt").isNotNull()).withColumn("dow", F.dayofweek("tbl_dt"))
    spark = history.sparkSession

    # Test rows: origin index k = (M - day) div holdout_days, kept when 0 <= k < n_origins.
    k = F.floor(F.datediff(m, F.col("tbl_dt")) / F.lit(days)).cast("int")
    test = (
        dated.withColumn("_k", k)
        .filter((F.col("_k") >= 0) & (F.col("_k") < n_origins))
        .withColumn("origin", F.date_sub(m, F.col("_k") * days))
        .select("origin", *keys, "tbl_dt", "dow", F.col("daily_sales").alias("actual"))
    )

    # Train rows: replicated once per origin index (n_origins rows, a fixed
    # bound), then reduced to one median per (origin, product, weekday).
    origin_index = spark.range(n_origins).withColumnRenamed("id", "_origin_k")
    train = (
        dated.crossJoin(F.broadcast(origin_index))
        .withColumn("origin", F.date_sub(m, (F.col("_origin_k") * days).cast("int")))
        .filter(F.col("tbl_dt") < F.date_sub(F.col("origin"), days - 1))
        .groupBy("origin", *keys, "dow")
        .agg(lower_quantile("daily_sales", 0.5).alias("_train_median"))
    )
    return (
        test.join(train, ["origin", *keys, "dow"], "left")
        .withColumn("forecast", F.coalesce(F.col("_train_median"), F.lit(0.0)))
        .withColumn("abs_err", F.abs(F.col("actual") - F.col("forecast")))
        .drop("_train_median")
    )


def _scored_series(history: DataFrame, cfg: OosConfig, scope: tuple[str, ...]) -> DataFrame:
    """Test rows of the latest origin from days in series, which hold each weekday's train median."""
    return (
        days_since(history, F.date_sub("_m", cfg.holdout_days - 1))
        .select(
            *scope,
            "StockCode",
            F.col("daily_sales").alias("actual"),
            F.coalesce(F.get("train_medians", F.dayofweek("tbl_dt") - 1), F.lit(0.0)).alias("forecast"),
        )
        .withColumn("abs_err", F.abs(F.col("actual") - F.col("forecast")))
    )


def holdout_split(history: DataFrame, cfg: OosConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """(train, test): days before M - (holdout_days - 1), and the holdout days up to M.

    NULL-day rows belong to neither.
    """
    m = anchor(history)
    start = F.date_sub(m, cfg.holdout_days - 1)
    dated = history.filter(F.col("tbl_dt").isNotNull())
    return dated.filter(F.col("tbl_dt") < start), dated.filter(F.col("tbl_dt") >= start)


def holdout_predictions(history: DataFrame, cfg: OosConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each held-out product-day with actual, weekday-median prediction and error."""
    return _scored_rows(history, anchor(history), 1, cfg).select(
        "StockCode", "tbl_dt", "dow", "actual", "forecast", "abs_err"
    )


def _accuracy(scored: DataFrame, keys: list[str], cfg: OosConfig) -> DataFrame:
    lo, hi = cfg.bias_clip
    sums = scored.groupBy(*keys).agg(
        exact_sum("abs_err").alias("sum_abs_err"),
        exact_sum("actual").alias("sum_actual"),
        exact_sum("forecast").alias("sum_forecast"),
        F.count(F.lit(1)).alias("test_days"),
    )
    wape = F.when(F.col("sum_actual") > 0, F.col("sum_abs_err") / F.col("sum_actual"))
    bias_raw = F.when(F.col("sum_forecast") > 0, F.col("sum_actual") / F.col("sum_forecast")).otherwise(F.lit(1.0))
    return (
        sums.withColumn("wape", wape)
        .withColumn("bias_raw", bias_raw)
        .withColumn("bias_correction", clip(F.col("bias_raw"), lo, hi))
    )


def holdout_accuracy(
    history: DataFrame, cfg: OosConfig = DEFAULT_CONFIG, scope: tuple[str, ...] = (), m: Column | None = None
) -> DataFrame:
    """Per product with a test row: error sums, test days, WAPE and clipped bias correction.

    ``m`` may pass M in as a known column; by default it is derived from the history.
    """
    if m is None:
        m = F.col("_m") if scope else anchor(history)
    scored = _scored_series(history, cfg, scope) if is_series(history) else _scored_rows(history, m, 1, cfg, scope)
    return _accuracy(scored, [*scope, "StockCode"], cfg).select(
        *scope, "StockCode", "sum_abs_err", "sum_actual", "sum_forecast", "test_days", "wape", "bias_raw", "bias_correction"
    )


def rolling_holdout_backtest(history: DataFrame, n_origins: int = 8, cfg: OosConfig = DEFAULT_CONFIG) -> DataFrame:
    """The holdout repeated at weekly origins M - 7k, k = 0 .. n_origins - 1."""
    scored = _scored_rows(history, anchor(history), n_origins, cfg)
    return _accuracy(scored, ["origin", "StockCode"], cfg).select(
        "origin",
        "StockCode",
        "sum_abs_err",
        "sum_actual",
        "sum_forecast",
        "test_days",
        "wape",
        "bias_raw",
        "bias_correction",
    )


def backtest_headline(accuracy: DataFrame) -> DataFrame:
    """One row: lower median of non-null WAPE, share strictly below 0.5, products scored.

    The median is the ceil(k/2)-th smallest WAPE, found as an order statistic
    over range partitions rather than by merging every value in one task.
    """
    scored = F.col("wape").isNotNull()
    median = order_statistics(accuracy, "wape", [], {"median_wape": F.ceil(F.col("_n") / 2)}).select("median_wape")
    totals = accuracy.agg(
        F.avg(F.when(scored, (F.col("wape") < 0.5).cast("double"))).alias("pct_wape_under_50"),
        F.count(F.lit(1)).alias("n_products"),
    )
    # Both sides hold at most one row; with no scored product the median is NULL.
    return totals.join(F.broadcast(median), how="left", on=F.lit(True)).select(
        "median_wape", "pct_wape_under_50", "n_products"
    )


# Reference SQL (DuckDB dialect) over a view named invoice_lines. The scored
# rows are written for any number of weekly origins.


def scored_rows_sql(n_origins: int, with_base: bool = True) -> str:
    """CTEs (history, m,) origins and scored for the holdout at n_origins weekly origins."""
    base = f"history AS ({DAILY_HISTORY_SQL}), m AS (SELECT MAX(tbl_dt) AS m FROM history)," if with_base else ""
    return f"""
{base}
origins AS (SELECT CAST(m.m - CAST(7 * range AS INTEGER) AS DATE) AS origin FROM m, range(0, {n_origins})),
dated AS (SELECT StockCode, tbl_dt, CAST(dayofweek(tbl_dt) + 1 AS INTEGER) AS dow, daily_sales
          FROM history WHERE tbl_dt IS NOT NULL),
test AS (SELECT o.origin, d.* FROM dated d JOIN origins o ON d.tbl_dt BETWEEN o.origin - 6 AND o.origin),
train AS (SELECT o.origin, d.StockCode, d.dow, quantile_disc(d.daily_sales, 0.5) AS med
          FROM dated d JOIN origins o ON d.tbl_dt < o.origin - 6 GROUP BY 1, 2, 3),
scored AS (
  SELECT t.origin, t.StockCode, t.tbl_dt, t.dow, t.daily_sales AS actual,
         COALESCE(r.med, 0.0) AS forecast, ABS(t.daily_sales - COALESCE(r.med, 0.0)) AS abs_err
  FROM test t LEFT JOIN train r ON t.origin = r.origin AND t.StockCode = r.StockCode AND t.dow = r.dow
)
"""


_ERR, _ACT, _FC = exact_sum_sql("abs_err"), exact_sum_sql("actual"), exact_sum_sql("forecast")
ACCURACY_SELECT_SQL = f"""
  {_ERR} AS sum_abs_err, {_ACT} AS sum_actual, {_FC} AS sum_forecast,
  COUNT(*) AS test_days,
  CASE WHEN {_ACT} > 0 THEN ({_ERR}) / ({_ACT}) END AS wape,
  CASE WHEN {_FC} > 0 THEN ({_ACT}) / ({_FC}) ELSE 1.0 END AS bias_raw,
  GREATEST(0.5, LEAST(3.0, CASE WHEN {_FC} > 0 THEN ({_ACT}) / ({_FC}) ELSE 1.0 END)) AS bias_correction
"""

HOLDOUT_PREDICTIONS_SQL = f"""
WITH {scored_rows_sql(1)}
SELECT StockCode, tbl_dt, dow, actual, forecast, abs_err FROM scored
"""

def accuracy_ctes_sql(with_base: bool = True) -> str:
    """CTEs ending in accuracy, the per-product holdout scores."""
    return f"""
{scored_rows_sql(1, with_base)},
accuracy AS (SELECT StockCode, {ACCURACY_SELECT_SQL} FROM scored GROUP BY StockCode)
"""


ACCURACY_CTE_SQL = accuracy_ctes_sql()

HOLDOUT_ACCURACY_SQL = f"""
WITH {ACCURACY_CTE_SQL}
SELECT * FROM accuracy
"""

ROLLING_HOLDOUT_BACKTEST_SQL = f"""
WITH {scored_rows_sql(8)}
SELECT origin, StockCode, {ACCURACY_SELECT_SQL} FROM scored GROUP BY origin, StockCode
"""

BACKTEST_HEADLINE_SQL = f"""
WITH {ACCURACY_CTE_SQL}
SELECT quantile_disc(wape, 0.5) AS median_wape,
       AVG(CASE WHEN wape IS NOT NULL THEN CAST(wape < 0.5 AS DOUBLE) END) AS pct_wape_under_50,
       COUNT(*) AS n_products
FROM accuracy
"""
