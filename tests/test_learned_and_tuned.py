"""The settings search against single forecasts, and the learned model against the weekday median."""

import datetime as dt
from dataclasses import replace

from compare import close
from pyspark.sql import functions as F

from shelfwatch import jobs
from shelfwatch.config import DEFAULT_CONFIG
from shelfwatch.operators import backtest, learned
from shelfwatch.operators.forecast import weekday_forecast
from shelfwatch.operators.profile import product_stats
from shelfwatch.plans import tuning
from shelfwatch.plans.chain import WORK_DATABASE


def test_settings_search_equals_one_forecast_per_setting(spark, data_root):
    history = jobs.daily_history(spark, f"{data_root}/sf0.001").cache()
    got = tuning.forecast_settings_search(history, (14, 90), (0.9,), n_origins=2).collect()
    tier = {r.StockCode: r.tier for r in product_stats(history).collect()}
    days = [r for r in history.collect() if r.tbl_dt]
    last = max(r.tbl_dt for r in days)
    for window in (14, 90):
        totals = {}
        for origin in (last, last - dt.timedelta(7)):
            known = history.filter(F.col("tbl_dt") < F.lit(origin - dt.timedelta(6)))
            cfg = replace(DEFAULT_CONFIG, trend_window_days=window, winsor_pct=0.9)
            forecast = {(r.StockCode, r.dow): r.forecast for r in weekday_forecast(known, product_stats(known), cfg).collect()}
            for r in days:
                if origin - dt.timedelta(6) <= r.tbl_dt <= origin:
                    n, error, actual = totals.get(tier[r.StockCode], (0, 0.0, 0.0))
                    guess = forecast.get((r.StockCode, r.tbl_dt.isoweekday() % 7 + 1), 0.0)
                    totals[tier[r.StockCode]] = n + 1, error + abs(r.daily_sales - guess), actual + r.daily_sales
        rows = {r.tier: r for r in got if r.trend_days == window}
        assert rows.keys() == totals.keys()
        assert all(r.test_rows == totals[t][0] and close(r.pooled_wape, totals[t][1] / totals[t][2]) for t, r in rows.items())
    for t in set(tier.values()) & {r.tier for r in got}:
        best = min((round(r.pooled_wape, 4), r.trend_days) for r in got if r.tier == t)
        assert [r.trend_days for r in got if r.tier == t and r.chosen] == [best[1]]


def test_learned_forecast_beats_the_median_and_ignores_held_out_amounts(spark, data_root):
    history = jobs.daily_history(spark, f"{data_root}/odd").cache()
    last = history.agg(F.max("tbl_dt")).first()[0]
    since = F.lit(last - dt.timedelta(6))
    first = learned.learned_demand_forecast(history)
    error = learned.error_beside_median(first, backtest.holdout_predictions(history)).first()
    assert 0 < error.learned <= error.weekday_median
    changed = history.withColumn("daily_sales", F.when(F.col("tbl_dt") >= since, F.col("daily_sales") * 7 + 1).otherwise(F.col("daily_sales")))
    again = {(r.StockCode, r.tbl_dt): r.forecast for r in learned.learned_demand_forecast(changed).collect()}
    rows = first.collect()
    assert len(rows) == history.filter(F.col("tbl_dt") >= since).count() == len(again)
    assert all(close(again[r.StockCode, r.tbl_dt], r.forecast) for r in rows)
    assert all(r.forecast > 0 for r in rows if r.is_new) and any(r.is_new for r in rows)


def test_learned_forecast_without_a_past(spark):
    rows = [("a", dt.date(2024, 1, 1), 5.0), ("b", dt.date(2024, 1, 2), 7.0), ("b", None, 1.0)]
    history = spark.createDataFrame(rows, "StockCode string, tbl_dt date, daily_sales double")
    assert [(r.is_new, r.forecast) for r in learned.learned_demand_forecast(history).collect()] == [(True, 0.0)] * 2
    assert learned.learned_demand_forecast(history.limit(0)).count() == 0


def test_days_known_before_each_week_are_brought_together_once(spark):
    day = lambda age: dt.date(2024, 3, 31) - dt.timedelta(age)
    sales = {"A": {0: 9.0, 7: 5.0, 8: 1.0, 14: 3.0, 21: 4.0, 40: 8.0}, "B": {1: 2.0}, "C": {30: 6.0}}
    rows = [(code, day(age), value) for code, days in sales.items() for age, value in days.items()]
    known = learned.known_by_week(spark.createDataFrame(rows, "StockCode string, tbl_dt date, daily_sales double"), 1)
    assert known._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = {(r.StockCode, r.week): (r._overall, r._recent, sorted(tuple(d) for d in r.in_week)) for r in known.collect()}
    assert got == {
        ("A", 0): (4.0, 3.0, [(day(0), 9.0, 4.0)]),
        ("A", 1): (4.0, 4.0, [(day(8), 1.0, None), (day(7), 5.0, 3.0)]),
        ("B", 0): (None, None, [(day(1), 2.0, None)]),
        ("B", 1): (None, None, []),
        ("C", 0): (6.0, 6.0, []),
        ("C", 1): (6.0, 6.0, []),
    }


def test_settings_search_does_not_copy_days_to_origins(spark):
    rows = [(code, dt.date(2024, 3, 31) - dt.timedelta(age), 10.0 + age) for code in "AB" for age in range(40)]
    history = spark.createDataFrame(rows, "StockCode string, tbl_dt date, daily_sales double")
    stored = lambda: {t.tableName for t in spark.sql(f"SHOW TABLES IN {WORK_DATABASE}").collect()} if spark.catalog.databaseExists(WORK_DATABASE) else set()
    before = stored()
    tuning.forecast_settings_search(history, (14,), (1.0,), n_origins=3)
    written = [spark.table(f"{WORK_DATABASE}.{name}") for name in stored() - before]
    assert written and not any("tbl_dt" in table.columns for table in written)
    assert [table.count() for table in written if "days" in table.columns] == [2]
