"""KPIs as of past run dates, their headline over time, and the keyed KPI store.

A backfill recomputes the whole chain for every requested run date using only
the sales known by that date. Instead of one Spark job per date, the chain runs
once with ``run_date`` as an extra key. A product's days stay together in one row
(see :mod:`shelfwatch.operators.series`), from which every run date takes those it
can see; only results are kept per run date. Each run date's M is its own latest
sale day, and its forecast weekday is the run date's.

The run schedule holds at most a few runs per calendar day, so its distinct
run dates are broadcast once their count is checked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_CONFIG, OosConfig
from shelfwatch.functions import bounded_broadcast, round_half_up
from shelfwatch.operators.backtest import holdout_accuracy
from shelfwatch.operators.forecast import weekday_forecast
from shelfwatch.operators.history import history_from_facts
from shelfwatch.operators.inventory import KPI_COLUMNS, assemble_kpis, balance_snapshot
from shelfwatch.operators.profile import product_stats
from shelfwatch.operators.ranking import order_statistics
from shelfwatch.operators.series import product_series, seen_by
from shelfwatch.plans.chain import product_facts, stored_by_product
from shelfwatch.sources.paths import work_root

SCOPE = ("run_date",)
# Most distinct run dates broadcast to the history (about 270 years of days).
MAX_BROADCAST_RUN_DATES = 100_000


def history_as_of(history: DataFrame, run_dates: DataFrame, cfg: OosConfig = DEFAULT_CONFIG) -> DataFrame:
    """The days of each product up to each run date, in series."""
    products = stored_by_product(product_series(history), "series")
    return seen_by(products, history, run_dates.select("run_date"), F.col("run_date"), cfg)


def latest_country_as_of(facts: DataFrame, run_dates: DataFrame) -> DataFrame:
    """(run_date, StockCode, country): the latest non-null country among lines dated on or
    before each run date, from the per-day candidates of :func:`daily_facts`.

    Only the days on which a product's country changed are kept, in one row."""
    in_order = Window.partitionBy("StockCode").orderBy("tbl_dt")
    country = F.col("latest.Country")
    changes = (
        facts.filter(F.col("latest").isNotNull() & F.col("tbl_dt").isNotNull())
        .select("StockCode", "tbl_dt", country.alias("country"), F.lag(country).over(in_order).alias("_before"))
        .filter(~F.col("country").eqNullSafe(F.col("_before")))
        .groupBy("StockCode")
        .agg(F.collect_list(F.struct("tbl_dt", "country")).alias("_changes"))
    )
    runs = bounded_broadcast(run_dates.select("run_date").distinct(), MAX_BROADCAST_RUN_DATES)
    known = lambda change: change["tbl_dt"] <= F.col("run_date")
    return changes.join(runs, F.exists("_changes", known)).select(
        "run_date", "StockCode", F.array_max(F.filter("_changes", known))["country"].alias("country")
    )


class BackfillFrames(NamedTuple):
    """Derived tables with a run_date column."""

    stats: DataFrame
    accuracy: DataFrame
    kpis: DataFrame


def chain_by_scope(history: DataFrame, country: DataFrame, cfg: OosConfig, scope: tuple[str, ...]) -> BackfillFrames:
    """The chain for every value of the scope columns (run_date among them) at once, from days in series."""
    stats = product_stats(history, cfg, scope)
    forecast = weekday_forecast(history, stats, cfg, scope)
    accuracy = holdout_accuracy(history, cfg, scope)
    balance = balance_snapshot(history, cfg, scope=scope)
    return BackfillFrames(stats, accuracy, assemble_kpis(balance, forecast, accuracy, stats, country, F.col("run_date"), cfg, scope))


def build_backfill(lines: DataFrame, run_dates: DataFrame, cfg: OosConfig = DEFAULT_CONFIG) -> BackfillFrames:
    """The chain as of every run date, each seeing only its own past.

    The raw lines are read once, into the per-day facts shared with the chain.
    """
    facts = product_facts(lines)
    return chain_by_scope(history_as_of(history_from_facts(facts), run_dates, cfg), latest_country_as_of(facts, run_dates), cfg, SCOPE)


def kpi_backfill(lines: DataFrame, run_dates: DataFrame, cfg: OosConfig = DEFAULT_CONFIG) -> DataFrame:
    """One KPI row per (run_date, stock_code)."""
    return build_backfill(lines, run_dates, cfg).kpis


def run_summaries(lines: DataFrame, run_dates: DataFrame, cfg: OosConfig = DEFAULT_CONFIG) -> DataFrame:
    """What every requested run reports: KPI totals, products per tier and the backtest headline.

    A run before the first sale day keeps its row, with counts of 0.
    """
    frames = build_backfill(lines, run_dates, cfg)
    wape = F.col("wape")
    tiers = frames.stats.groupBy("run_date").agg(
        *[F.count_if(F.col("tier") == tier).alias(f"{tier.lower()}_products") for tier in ("T1", "T2", "T3")]
    )
    median = order_statistics(frames.accuracy, "wape", ["run_date"], {"median_wape": F.ceil(F.col("_n") / 2)}).drop("_n")
    scored = frames.accuracy.groupBy("run_date").agg(
        F.avg(F.when(wape.isNotNull(), (wape < 0.5).cast("double"))).alias("pct_wape_under_50"),
        F.count(F.lit(1)).alias("backtest_products"),
    )
    out = run_dates.select("run_id", "run_date", "env")
    for part in (oos_rate_trend(frames.kpis).drop("observation_date"), tiers, median, scored):
        out = out.join(part, "run_date", "left")
    counts = ["n_products", "n_oos", "t1_products", "t2_products", "t3_products", "backtest_products"]
    return out.fillna(0, counts).select(
        "run_id", "run_date", "env", "n_products", "n_oos", "oos_rate", "total_reorder_qty",
        "t1_products", "t2_products", "t3_products", "median_wape", "pct_wape_under_50", "backtest_products",
    )


def oos_rate_trend(backfill: DataFrame) -> DataFrame:
    """The KPI headline per run date: products, out of stock, rate (3 places), reorder total."""
    n = F.count(F.lit(1))
    n_oos = F.count_if(F.coalesce(F.col("is_oos"), F.lit(False)))
    return (
        backfill.groupBy("run_date", "observation_date")
        .agg(
            n.alias("n_products"),
            n_oos.alias("n_oos"),
            round_half_up(n_oos / n, 3).alias("oos_rate"),
            F.sum("reorder_qty").alias("total_reorder_qty"),
        )
        .orderBy("run_date")
    )


def oos_transitions(backfill: DataFrame) -> DataFrame:
    """How each product's stock-out flag changed since the run date before.

    Run dates without KPI rows are skipped. Every row is counted at its own run
    date and, as the earlier state, at the next one, so one aggregation finds
    both. ``backfill`` is read three times and should be a stored table.
    """
    in_order = Window.orderBy("run_date")  # one row per run date
    runs = backfill.select("run_date").distinct().select(
        "run_date", F.lag("run_date").over(in_order).alias("previous_run_date"), F.lead("run_date").over(in_order).alias("next_run_date")
    )
    now = backfill.select("run_date", "stock_code", F.lit(None).cast("boolean").alias("was_oos"), "is_oos", F.lit(1).alias("is_here"), F.lit(0).alias("was_here"))
    before = backfill.join(runs.filter("next_run_date IS NOT NULL"), "run_date").select(
        F.col("next_run_date").alias("run_date"), "stock_code", F.col("is_oos").alias("was_oos"), F.lit(None).cast("boolean").alias("is_oos"), F.lit(0).alias("is_here"), F.lit(1).alias("was_here")
    )
    transition = (
        F.when(F.col("was_here") == 0, "entered")
        .when(F.col("is_here") == 0, "left")
        .when(~F.col("was_oos") & F.col("is_oos"), "turned_oos")
        .when(F.col("was_oos") & ~F.col("is_oos"), "recovered")
        .when(F.col("is_oos"), "stayed_oos")
        .otherwise("stayed_in_stock")
    )
    return (
        now.unionByName(before)
        .groupBy("run_date", "stock_code")
        .agg(*[F.max(c).alias(c) for c in ("was_oos", "is_oos", "is_here", "was_here")])
        .join(runs, "run_date")
        .select("run_date", "stock_code", "previous_run_date", "was_oos", "is_oos", transition.alias("transition"))
    )


def production_runs(run_dates: DataFrame, env: str = "prod") -> DataFrame:
    return run_dates.filter(F.col("env") == env)


def kpi_serving_upsert(lines: DataFrame, run_dates: DataFrame, cfg: OosConfig = DEFAULT_CONFIG) -> DataFrame:
    """The keyed KPI store after upserting every production run in request order.

    Upserting runs in order leaves, for each (stock_code, observation_date),
    the row of the last run that produced the key, and no key is ever deleted.
    The rows of a run depend only on its run date, so all runs are computed in
    one backfill and each key keeps the row of its latest run, ordered by
    (requested_at, run_id).
    """
    runs = production_runs(run_dates)
    rows = kpi_backfill(lines, runs, cfg)
    order = runs.groupBy("run_date").agg(F.max(F.struct("requested_at", "run_id")).alias("_order"))
    ranked = rows.join(bounded_broadcast(order, MAX_BROADCAST_RUN_DATES), "run_date")
    latest = F.max(F.struct(F.col("_order"), F.struct(*KPI_COLUMNS).alias("_row")))
    return (
        ranked.groupBy("stock_code", "observation_date")
        .agg(latest.getField("_row").alias("_r"))
        .select("_r.*")
    )


def upsert_by_key(spark: SparkSession, path: str, rows: DataFrame, keys: list[str], partition: str) -> None:
    """Upsert ``rows`` into the Parquet table at ``path``, partitioned by ``partition``.

    Only the partitions the new rows touch are rewritten: their stored rows
    whose key is not among the new rows are kept, the rest replaced, and no
    key is deleted. The merged partitions are checkpointed to shared storage
    before the overwrite, so the table is never read while it is written and a
    rerun of the same rows leaves it unchanged.
    """
    work_root(spark)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    exists = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
    merged = rows
    if exists:
        stored = spark.read.schema(rows.schema).parquet(path)
        touched = rows.select(partition).distinct()
        stored = stored.join(F.broadcast(touched), partition, "left_semi")
        merged = rows.unionByName(stored.join(rows.select(*keys), keys, "left_anti"))
    merged = merged.checkpoint(eager=True)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)
