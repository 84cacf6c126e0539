"""One demand model learned over all products, which also covers products without a past.

The forecast of a product and day is a weighted sum of typical sales: the
product's median on that weekday, over all days and over the last four weeks,
and the median of all products where it has no past. The weights minimize the
absolute error over the weeks before the holdout, each forecast from the days
before it, as the holdout itself is. They are found by reweighted least
squares: every step is one aggregation of the examples, however many there are,
and only its few sums reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_CONFIG, OosConfig
from shelfwatch.functions import exact_sum
from shelfwatch.operators.forecast import anchor
from shelfwatch.operators.series import product_series, quantile_of, with_weekdays
from shelfwatch.sources.paths import work_root

RECENT_DAYS = 28
# What each weight applies to, and the weights that give the plain weekday median.
START = {"weekday": 1.0, "overall": 0.0, "recent": 0.0, "no_weekday": 1.0, "no_past": 1.0}


def known_by_week(history: DataFrame, weeks: int, cfg: OosConfig = DEFAULT_CONFIG) -> DataFrame:
    """For every product and each of the last ``weeks`` + 1 weeks, its median sales before the week and its days in it.

    ``week`` is 0 for the holdout. A day in ``in_week`` also has the median of its
    weekday before the week. Medians are NULL without earlier days. Days are
    brought together by product once and reduced there for all weeks.
    """
    length = cfg.holdout_days
    since = F.date_sub(anchor(history), ((F.col("id") + 1) * length - 1).cast("int"))
    number = history.sparkSession.range(weeks + 1).select(F.col("id").cast("int").alias("week"), since.alias("_since"))
    before = lambda days: F.filter(days, lambda day: day["tbl_dt"] < F.col("_since"))
    recent = F.filter("days", lambda day: (day["tbl_dt"] < F.col("_since")) & (day["tbl_dt"] >= F.date_sub("_since", RECENT_DAYS)))
    in_week = F.filter("days", lambda day: (day["tbl_dt"] >= F.col("_since")) & (day["tbl_dt"] < F.date_add("_since", length)))

    def with_median(day: Column) -> Column:
        weekday = quantile_of(before(F.get("weekdays", day["dow"] - 1)), 0.5)
        return F.struct(day["tbl_dt"].alias("tbl_dt"), day["daily_sales"].alias("actual"), weekday.alias("_weekday"))

    return with_weekdays(product_series(history)).crossJoin(F.broadcast(number)).select(
        "week",
        "StockCode",
        quantile_of(before("days"), 0.5).alias("_overall"),
        quantile_of(recent, 0.5).alias("_recent"),
        F.transform(in_week, with_median).alias("in_week"),
    )


def demand_examples(history: DataFrame, weeks: int, cfg: OosConfig = DEFAULT_CONFIG) -> DataFrame:
    """Product-days of the last ``weeks`` + 1 weeks with what was known before each week; ``week`` is 0 for the holdout."""
    work_root(history.sparkSession)
    known = known_by_week(history, weeks, cfg).checkpoint()
    typical = known.groupBy("week").agg(F.percentile_approx("_overall", 0.5).alias("_typical"))
    zero = F.lit(0.0)
    has_weekday = F.col("_weekday").isNotNull()
    return (
        known.select("week", "StockCode", "_overall", "_recent", F.inline("in_week"))
        .join(F.broadcast(typical), "week", "left")
        .select(
            "week", "StockCode", "tbl_dt", "actual",
            F.col("_overall").isNull().alias("is_new"),
            F.coalesce("_weekday", zero).alias("weekday"),
            F.when(has_weekday, F.col("_overall")).otherwise(zero).alias("overall"),
            F.when(has_weekday, F.coalesce("_recent", "_overall")).otherwise(zero).alias("recent"),
            F.when(has_weekday, zero).otherwise(F.coalesce("_overall", zero)).alias("no_weekday"),
            F.when(F.col("_overall").isNull(), F.coalesce("_typical", zero)).otherwise(zero).alias("no_past"),
        )
    )


def fit_weights(examples: DataFrame, steps: int = 12) -> dict[str, float]:
    """Weights with the least absolute error over examples, drawn slightly towards START.

    An example's square counts by one over its last error, so that the squares
    add up to absolute errors in the end.
    """
    names = list(START)
    weights = start = np.array(list(START.values()))
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    for _ in range(steps):
        error = F.abs(F.col("actual") - sum(F.col(name) * F.lit(float(w)) for name, w in zip(names, weights)))
        by = examples.withColumn("_by", 1 / F.greatest(error, F.lit(0.01)))
        sums = [F.sum(F.col("_by") * F.col(names[i]) * F.col(names[j])) for i, j in pairs]
        row = by.agg(*sums, *[F.sum(F.col("_by") * F.col(name) * F.col("actual")) for name in names]).first()
        if row[0] is None or not np.isfinite(np.array(row, dtype=float)).all():
            break
        squares = np.zeros((len(names), len(names)))
        for (i, j), value in zip(pairs, row):
            squares[i, j] = squares[j, i] = value
        pull = np.diag(1e-3 * squares.diagonal() + 1e-6)
        weights = np.linalg.solve(squares + pull, np.array(row[len(pairs) :]) + pull @ start)
    return dict(zip(names, weights.tolist()))


def learned_demand_forecast(history: DataFrame, weeks: int = 8, cfg: OosConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sales of the held-out product-days, forecast by the model learned from the days before.

    Products without a past are marked as new and get a forecast above 0, unless
    nothing at all was sold before. ``history`` is best a stored table.
    """
    examples = demand_examples(history, weeks, cfg).checkpoint()
    weights = fit_weights(examples.filter("week > 0"))
    forecast = F.greatest(F.lit(0.0), sum(F.col(name) * F.lit(w) for name, w in weights.items()))
    return examples.filter("week = 0").select(
        "StockCode", "tbl_dt", "actual", "is_new",
        F.when(F.col("is_new") & (forecast <= 0), F.col("no_past")).otherwise(forecast).alias("forecast"),
    )


def error_beside_median(forecasts: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row: pooled error of the learned model and of the weekday median over the same product-days."""
    total = exact_sum("actual")
    learned = forecasts.agg(F.try_divide(exact_sum(F.abs(F.col("actual") - F.col("forecast"))), total).alias("learned"))
    return learned.crossJoin(predictions.agg(F.try_divide(exact_sum("abs_err"), total).alias("weekday_median")))
