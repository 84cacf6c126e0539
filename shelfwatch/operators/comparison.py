"""Do the trend, month and bias factors forecast better than the plain weekday median?

The last week of sales is held out. Everything a forecast needs is derived again
from the days before it, so no forecast has seen the sales it is judged on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_CONFIG, OosConfig
from shelfwatch.functions import exact_sum
from shelfwatch.operators.backtest import accuracy_ctes_sql, holdout_accuracy, holdout_predictions, holdout_split
from shelfwatch.operators.forecast import FORECAST_CTES_SQL, weekday_forecast
from shelfwatch.operators.history import DAILY_HISTORY_SQL, UTC_DAY_SQL, exact_sum_sql
from shelfwatch.operators.profile import product_stats

# The plain weekday median, the forecast with trend and month factors, and that one times the bias correction.
FORECASTS = ("median", "full", "corrected")


def forecast_model_comparison(history: DataFrame, cfg: OosConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per product sold in the last week: test_days, sum_actual and the WAPE of each forecast.

    A product without earlier sales is forecast as 0. ``history`` is read
    several times and should be a stored table.
    """
    earlier, _ = holdout_split(history, cfg)
    full = weekday_forecast(earlier, product_stats(earlier, cfg), cfg).select("StockCode", "dow", F.col("forecast").alias("full"))
    bias = holdout_accuracy(earlier, cfg).select("StockCode", "bias_correction")
    rows = (
        holdout_predictions(history, cfg)
        .withColumnRenamed("forecast", "median")
        .join(full, ["StockCode", "dow"], "left")
        .join(bias, "StockCode", "left")
        .withColumn("full", F.coalesce("full", F.lit(0.0)))
        .withColumn("corrected", F.col("full") * F.coalesce("bias_correction", F.lit(1.0)))
    )
    sums = rows.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("test_days"),
        exact_sum("actual").alias("sum_actual"),
        *[exact_sum(F.abs(F.col("actual") - F.col(f))).alias(f) for f in FORECASTS],
    )
    wapes = [F.when(F.col("sum_actual") != 0, F.col(f) / F.col("sum_actual")).alias(f"wape_{f}") for f in FORECASTS]
    return sums.select("StockCode", "test_days", "sum_actual", *wapes)


def pooled_errors(comparison: DataFrame) -> DataFrame:
    """One row: each forecast's error over all products, as a share of their sales."""
    return comparison.agg(*[F.try_divide(F.sum(F.col(f"wape_{f}") * F.col("sum_actual")), F.sum("sum_actual")).alias(f"pooled_{f}") for f in FORECASTS])


# Reference SQL (DuckDB dialect) over a view named invoice_lines. The inner
# statements see only the lines before the held-out week under that name.

_EARLIER_SQL = f"""
invoice_lines AS (
  SELECT * FROM main.invoice_lines
  WHERE {UTC_DAY_SQL} < (SELECT MAX(tbl_dt) - 6 FROM ({DAILY_HISTORY_SQL.replace("FROM invoice_lines", "FROM main.invoice_lines")}))
)
"""

FORECAST_MODEL_COMPARISON_SQL = f"""
WITH full_forecast AS (WITH {_EARLIER_SQL}, {FORECAST_CTES_SQL} SELECT StockCode, dow, forecast FROM forecast),
bias AS (WITH {_EARLIER_SQL}, {accuracy_ctes_sql()} SELECT StockCode, bias_correction FROM accuracy),
tested AS (WITH {accuracy_ctes_sql()} SELECT StockCode, dow, actual, forecast FROM scored),
rows AS (
  SELECT t.StockCode, t.actual, t.forecast AS median, COALESCE(f.forecast, 0.0) AS full_value,
         COALESCE(f.forecast, 0.0) * COALESCE(b.bias_correction, 1.0) AS corrected
  FROM tested t LEFT JOIN full_forecast f ON t.StockCode = f.StockCode AND t.dow = f.dow LEFT JOIN bias b ON t.StockCode = b.StockCode
),
sums AS (
  SELECT StockCode, COUNT(*) AS test_days, {exact_sum_sql("actual")} AS sum_actual, {exact_sum_sql("ABS(actual - median)")} AS e1,
         {exact_sum_sql("ABS(actual - full_value)")} AS e2, {exact_sum_sql("ABS(actual - corrected)")} AS e3
  FROM rows GROUP BY StockCode
)
SELECT StockCode, test_days, sum_actual, CASE WHEN sum_actual <> 0 THEN e1 / sum_actual END AS wape_median,
       CASE WHEN sum_actual <> 0 THEN e2 / sum_actual END AS wape_full, CASE WHEN sum_actual <> 0 THEN e3 / sum_actual END AS wape_corrected
FROM sums
"""
