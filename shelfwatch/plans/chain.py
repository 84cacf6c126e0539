"""The daily job chain, composed from the operators.

Dependencies follow the data, not a schedule::

    lines -> history -> stats -> forecast (also reads history)
                     -> accuracy
                     -> balance
    lines -> country
    balance + forecast + accuracy + stats + country -> kpis

Each step is a lazy DataFrame; Spark runs a step only when its table is
written or its rows are asked for, and reuses identical shuffles inside one
query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_CONFIG, OosConfig
from shelfwatch.operators.backtest import holdout_accuracy
from shelfwatch.operators.forecast import weekday_forecast
from shelfwatch.operators.history import country_from_facts, daily_facts, history_from_facts, latest_country
from shelfwatch.sources.paths import new_work_dir
from shelfwatch.operators.inventory import assemble_kpis, balance_from_counts, balance_snapshot
from shelfwatch.operators.profile import product_stats


@dataclass(frozen=True)
class ChainFrames:
    """The derived tables of one run, as lazy DataFrames."""

    history: DataFrame
    stats: DataFrame
    forecast: DataFrame
    accuracy: DataFrame
    balance: DataFrame
    country: DataFrame
    kpis: DataFrame


WORK_DATABASE = "shelfwatch_work"


def stored_by_product(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows once as an external table bucketed on StockCode, and return it.

    The table lies under the session's checkpoint directory. Reads know its
    product partitioning, so per-product windows and aggregates need no further
    shuffle. Writing it also cuts the lineage: a lost executor never sends later
    steps back to the raw files.
    """
    spark = rows.sparkSession
    location = new_work_dir(spark, purpose)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"{WORK_DATABASE}.{purpose}_{location.rsplit('-', 1)[1]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {WORK_DATABASE}")
    (
        rows
        # Rows of one bucket in one task: one file per bucket.
        .repartition(n, "StockCode")
        .write.bucketBy(n, "StockCode")
        .option("path", location)
        .format("parquet")
        .saveAsTable(name)
    )
    return spark.table(name)


def product_facts(lines: DataFrame) -> DataFrame:
    """The per (product, day) facts of the raw lines, stored by product, so that the raw table is read once."""
    return stored_by_product(daily_facts(lines), "facts")


def anchor_literal(history: DataFrame) -> Column:
    """M of a stored history as a literal date (NULL for an empty history).

    One tiny aggregate over the stored table, run once per chain, instead of a
    scalar subquery in every step; as a literal it also lets the date filters
    of the windows reach the scan.
    """
    value = history.agg(F.max("tbl_dt")).first()[0]
    return F.lit(value).cast("date")


def build_chain(
    lines: DataFrame,
    cfg: OosConfig = DEFAULT_CONFIG,
    forecast_day: Column | None = None,
    history: DataFrame | None = None,
) -> ChainFrames:
    """All derived tables from raw invoice lines.

    ``forecast_day`` picks the forecast weekday (default M, the latest sale day).
    ``history`` may be a stored history table to start from instead of the lines.
    """
    if history is None:
        facts = product_facts(lines)
        hist = history_from_facts(facts)
        country = country_from_facts(facts)
    else:
        hist = history
        country = latest_country(lines)
    m = anchor_literal(hist)
    stats = product_stats(hist, cfg)
    forecast = weekday_forecast(hist, stats, cfg, m=m)
    accuracy = holdout_accuracy(hist, cfg, m=m)
    balance = balance_snapshot(hist, cfg, m=m)
    day = m if forecast_day is None else forecast_day
    kpis = assemble_kpis(balance, forecast, accuracy, stats, country, day, cfg)
    return ChainFrames(hist, stats, forecast, accuracy, balance, country, kpis)


def oos_kpis(lines: DataFrame, cfg: OosConfig = DEFAULT_CONFIG, forecast_day: Column | None = None) -> DataFrame:
    """One stock-out KPI row per product sold in the balance lookback."""
    return build_chain(lines, cfg, forecast_day).kpis


def supplied_balance_kpis(
    lines: DataFrame,
    counts: DataFrame,
    cfg: OosConfig = DEFAULT_CONFIG,
    forecast_day: Column | None = None,
) -> DataFrame:
    """KPIs over supplied inventory counts dated D (default M) instead of the stand-in balance.

    The counted products set the population; codes that never sold get forecast
    0, bias 1 and NULL tier, WAPE and country.
    """
    chain = build_chain(lines, cfg, forecast_day)
    day = anchor_literal(chain.history) if forecast_day is None else forecast_day
    counted = balance_from_counts(counts)
    balance = counted.filter(counted["observation_date"] == day).select(
        "StockCode", "current_balance", "observation_date"
    )
    return assemble_kpis(balance, chain.forecast, chain.accuracy, chain.stats, chain.country, day, cfg)
