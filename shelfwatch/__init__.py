"""shelfwatch: daily retail demand forecasting and stock-out analytics on Spark.

The library turns raw invoice lines into a daily sales history per product,
profiles and tiers the products, forecasts demand per weekday, scores the
forecast on a holdout, derives stock balances and publishes one stock-out KPI
row per product. Every operator is a function from DataFrames to a DataFrame,
built from Spark's own DataFrame, SQL and Structured Streaming APIs.
"""

from shelfwatch.config import OosConfig

__all__ = ["OosConfig"]
