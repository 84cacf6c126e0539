"""Ready-made jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input Parquet
tables (``invoice_lines.parquet``, ``landing_text.parquet``, ...) and returns
the job's result as a lazy DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import backtest, companions, comparison, corrections, forecast, gaps, history, inventory, learned, profile, reports, stock
from shelfwatch.plans import backfill, chain, restatements, schedule, shape, tuning
from shelfwatch.sources import csv, jdbc, paths
from shelfwatch.sources.tables import read_table

log = logging.getLogger("shelfwatch.jobs")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.daily_history(_lines(spark, data_dir))


def _stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily history written once, for jobs that read it several times."""
    paths.work_root(spark)
    return _history(spark, data_dir).checkpoint()


def _chain(spark: SparkSession, data_dir: str) -> chain.ChainFrames:
    return chain.build_chain(_lines(spark, data_dir))


# History and cleaning


def daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir)


def clean_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.clean_sales_lines(_lines(spark, data_dir))


def quarantine_invalid_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantined lines to a table of their own and return it."""
    target = out_dir or paths.new_work_dir(spark, "quarantine")
    lines = history.quarantine_invalid_lines(_lines(spark, data_dir))
    lines.write.parquet(target)
    return spark.read.schema(lines.schema).parquet(target)


def latest_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.latest_country(_lines(spark, data_dir))


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.late_lines(_lines(spark, data_dir))


def mispriced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrections.mispriced_lines(_lines(spark, data_dir))


def net_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales without cancelled lines; how many returns were matched goes to the log."""
    lines = _lines(spark, data_dir)
    paths.work_root(spark)
    net = corrections.net_daily_history(lines).checkpoint()
    log.info("returns: %s", corrections.return_totals(lines, net).first().asDict())
    return net


def suspected_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.suspected_stockouts(_stored_history(spark, data_dir))


# Product profile


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.product_stats(_history(spark, data_dir))


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.tier_counts(profile.product_stats(_history(spark, data_dir)))


def calibration_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.calibration_anchors(_stored_history(spark, data_dir))


def approx_product_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_product_quantiles(_history(spark, data_dir))


def stale_products(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = _stored_history(spark, data_dir)
    m = forecast.anchor(hist)
    return profile.stale_products(profile.product_stats(hist), inventory.recent_sales(hist, m), m)


# Forecast


def anchor_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.anchor_date(_history(spark, data_dir))


def winsorized_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.winsorize(_history(spark, data_dir))


def weekday_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.weekday_medians(forecast.winsorize(_history(spark, data_dir)))


def trend_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = _stored_history(spark, data_dir)
    return forecast.trend_projection(forecast.winsorize(hist), forecast.anchor(hist))


def month_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = _stored_history(spark, data_dir)
    return forecast.month_factors(forecast.winsorize(hist), forecast.anchor(hist))


def weekday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir).forecast


def forecast_for_date(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = _chain(spark, data_dir)
    return forecast.forecast_for_date(frames.forecast, forecast.anchor(frames.history))


# Backtest


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.holdout_predictions(_stored_history(spark, data_dir))


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.holdout_accuracy(_stored_history(spark, data_dir))


def backtest_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.backtest_headline(backtest.holdout_accuracy(_stored_history(spark, data_dir)))


def rolling_holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.rolling_holdout_backtest(_stored_history(spark, data_dir))


def forecast_settings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.forecast_settings_search(_stored_history(spark, data_dir))


def learned_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the learned model; its pooled error beside the weekday median's goes to the log."""
    hist = _stored_history(spark, data_dir)
    forecasts = learned.learned_demand_forecast(hist)
    log.info("pooled errors: %s", learned.error_beside_median(forecasts, backtest.holdout_predictions(hist)).first().asDict())
    return forecasts


# Balance and KPIs


def recent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = _stored_history(spark, data_dir)
    return inventory.recent_sales(hist, forecast.anchor(hist))


def balance_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.balance_snapshot(_stored_history(spark, data_dir))


def balance_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.balance_from_counts(read_table(spark, data_dir, "stock_counts"))


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stock_movements(balance_from_counts(spark, data_dir), _history(spark, data_dir))


def count_vs_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.count_vs_standin(balance_from_counts(spark, data_dir), _stored_history(spark, data_dir))


def run_out_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = _chain(spark, data_dir)
    return stock.run_out_dates(balance_from_counts(spark, data_dir), frames.forecast, frames.accuracy, chain.anchor_literal(frames.history))


def oos_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    paths.work_root(spark)
    lines = _lines(spark, data_dir)
    return companions.oos_companions(companions.basket_items(lines).checkpoint(), chain.build_chain(lines).kpis)


def oos_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir).kpis


def supplied_balance_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain.supplied_balance_kpis(_lines(spark, data_dir), read_table(spark, data_dir, "stock_counts"))


def kpi_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.kpi_headline(_chain(spark, data_dir).kpis)


# Reports


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dataset_shape(_lines(spark, data_dir))


def approx_dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_dataset_shape(_lines(spark, data_dir))


def stored_dataset_shape(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Add files that ``store`` does not hold yet and return the shape of all its files."""
    store = store or f"{paths.new_work_dir(spark, 'shape')}/files"
    shape.add_files(spark, store, _lines(spark, data_dir))
    return shape.stored_dataset_shape(spark, store)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_revenue(_history(spark, data_dir))


def tier_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = _stored_history(spark, data_dir)
    return reports.tier_pareto(hist, profile.product_stats(hist))


def dow_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dow_revenue(_history(spark, data_dir))


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of three forecasts per product; their pooled errors go to the log."""
    compared = comparison.forecast_model_comparison(_stored_history(spark, data_dir)).checkpoint()
    log.info("forecast errors over all products: %s", comparison.pooled_errors(compared).first().asDict())
    return compared


def trend_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trend_histogram(_chain(spark, data_dir).forecast)


def wape_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.wape_histogram(backtest.holdout_accuracy(_stored_history(spark, data_dir)))


def wape_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.wape_summary(backtest.holdout_accuracy(_stored_history(spark, data_dir)))


def wape_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = _stored_history(spark, data_dir)
    return reports.wape_by_tier(backtest.holdout_accuracy(hist), profile.product_stats(hist))


def worst_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = _stored_history(spark, data_dir)
    return reports.worst_forecasts(backtest.holdout_accuracy(hist), profile.product_stats(hist))


def oos_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.oos_by_country(_chain(spark, data_dir).kpis)


def color_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.color_breakdown(_chain(spark, data_dir).kpis)


def reorder_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reorder_pareto(_chain(spark, data_dir).kpis)


def pareto_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pareto_cutoff(reports.reorder_pareto(_chain(spark, data_dir).kpis))


# Raw CSV feed


def read_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows of the raw CSV feed, parsed from its lines."""
    text = read_table(spark, data_dir, "landing_text")
    return csv.parse_sales_lines(text).select(*history.SALES_FIELDS)


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv.malformed_csv_lines(read_table(spark, data_dir, "landing_text"))


def combined_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = csv.parse_sales_lines(read_table(spark, data_dir, "landing_text"))
    return history.combined_daily_history(_lines(spark, data_dir), parsed)


def split_by_date(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one CSV per sale day and return the files read back."""
    target = out_dir or paths.new_work_dir(spark, "split")
    csv.split_by_date(_lines(spark, data_dir), target)
    return csv.read_split_files(spark, target)


# Serving


def serving_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return jdbc.serving_rejects(_chain(spark, data_dir).kpis)


def publish_kpis(
    spark: SparkSession, data_dir: str, url: str | None = None, table: str = "stockout_kpis"
) -> DataFrame:
    """Publish the KPI table over JDBC and return what the serving table holds.

    Without a URL the rows go to a new in-process Derby database private to
    this Spark application, with the serving table created first.
    """
    if url is None:
        url = f"jdbc:derby:memory:{paths.new_work_dir(spark, 'serving').rsplit('/', 1)[1].replace('-', '_')};create=true"
        jdbc.create_serving_table(spark, url, table)
    jdbc.publish_kpis(_chain(spark, data_dir).kpis, url, table)
    return jdbc.read_serving_table(spark, url, table)


def ingest_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.ingest_run_files(read_table(spark, data_dir, "landing_log"), read_table(spark, data_dir, "run_dates"))


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [read_table(spark, data_dir, name) for name in ("landing_log", "invoice_lines", "landing_text")]
    return schedule.landing_reconciliation(*tables)


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return reports.analysis_report(lines, chain.build_chain(lines))


# Backfill over run dates


def kpi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill.kpi_backfill(_lines(spark, data_dir), read_table(spark, data_dir, "run_dates"))


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatements.kpi_restatements(_lines(spark, data_dir), read_table(spark, data_dir, "landing_log"), read_table(spark, data_dir, "run_dates"))


def oos_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill.oos_rate_trend(kpi_backfill(spark, data_dir))


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill.run_summaries(_lines(spark, data_dir), read_table(spark, data_dir, "run_dates"))


def oos_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    kpis = kpi_backfill(spark, data_dir).select("run_date", "stock_code", "is_oos")
    return backfill.oos_transitions(kpis.checkpoint())


def kpi_serving_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the KPI rows of all production runs into the table at ``store`` (a new one by default) and return it."""
    target = store or paths.new_work_dir(spark, "kpi-store")
    rows = backfill.kpi_serving_upsert(_lines(spark, data_dir), read_table(spark, data_dir, "run_dates"))
    backfill.upsert_by_key(spark, target, rows, ["stock_code", "observation_date"], "observation_date")
    return spark.read.schema(rows.schema).parquet(target)
