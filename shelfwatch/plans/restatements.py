"""KPI rows that a production run would report differently today.

A run sees only the files that had landed when it was requested. Files that
land later, mostly with late lines, change the past: the KPIs of a run are
therefore computed twice, from what it saw ('published') and from all lines
('restated'), and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_CONFIG, OosConfig
from shelfwatch.functions import exact_sum
from shelfwatch.operators.history import clean_sales_lines
from shelfwatch.operators.series import product_series, seen_by
from shelfwatch.plans.backfill import chain_by_scope, production_runs
from shelfwatch.plans.chain import stored_by_product
from shelfwatch.plans.schedule import first_uploads

SCOPE = ("run_id", "run_date", "version")
# A moment after every request, in microseconds.
TODAY = 2**62


def landed_history(lines: DataFrame, landing_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Daily sales as they stood over time, stored by product.

    A day has one row for each run whose request first saw more of its sales:
    ``daily_sales`` held for requests from ``since`` on and before ``until``, in
    microseconds. What no request saw, files never logged included, came at
    ``TODAY``, so the sales of all lines are those that hold then.
    """
    requests = runs.agg(F.collect_set("requested_at").alias("_requests"))
    # The first request after a file landed; files that no run saw have none.
    seen = F.array_min(F.filter("_requests", lambda at: at >= F.col("first_landed_at")))
    files = first_uploads(landing_log).crossJoin(F.broadcast(requests)).select("file_name", F.unix_micros(seen).alias("since"))
    landed = (
        clean_sales_lines(lines)
        .filter(F.col("tbl_dt").isNotNull())
        .groupBy("StockCode", "tbl_dt", "file_name")
        .agg(exact_sum("line_revenue").alias("total"))
        .join(files, "file_name", "left")
        .groupBy("StockCode", "tbl_dt", F.coalesce("since", F.lit(TODAY)).alias("since"))
        .agg(exact_sum("total").alias("total"))
    )
    in_order = Window.partitionBy("StockCode", "tbl_dt").orderBy("since")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return stored_by_product(
        landed.select(
            "StockCode",
            "tbl_dt",
            exact_sum("total", so_far).alias("daily_sales"),
            "since",
            F.lead("since", 1, TODAY + 1).over(in_order).alias("until"),
        ),
        "landed_history",
    )


def history_by_version(lines: DataFrame, landing_log: DataFrame, runs: DataFrame, cfg: OosConfig = DEFAULT_CONFIG) -> DataFrame:
    """The days of each product up to each run's date, by run and version, in series."""
    at = F.when(F.col("version") == "restated", F.lit(TODAY)).otherwise(F.unix_micros("requested_at"))
    versions = runs.withColumn("version", F.explode(F.array(F.lit("restated"), F.lit("published"))))
    history = landed_history(lines, landing_log, runs)
    return seen_by(stored_by_product(product_series(history), "series"), history, versions, F.col("run_date"), cfg, at).drop("requested_at")


def kpi_restatements(lines: DataFrame, landing_log: DataFrame, run_dates: DataFrame, cfg: OosConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per production run and product whose flag or reorder amount differs between the versions.

    change is 'added' (only restated), 'removed' (only published), 'flag' or
    'quantity'. A run requested after all files had landed has no rows.
    """
    runs = production_runs(run_dates).select("run_id", "run_date", "requested_at")
    history = history_by_version(lines, landing_log, runs, cfg)
    # The country of a KPI row is not compared, so none is looked up.
    no_country = runs.sparkSession.createDataFrame([], "run_id bigint, run_date date, version string, StockCode string, country string")
    kpis = chain_by_scope(history, no_country, cfg, SCOPE).kpis
    of = lambda version, column: F.max(F.when(F.col("version") == version, F.col(column))).alias(f"{column}_{version}")
    sides = kpis.withColumn("here", F.lit(True)).groupBy("run_id", "stock_code", "run_date").agg(
        *[of(version, column) for column in ("here", "is_oos", "reorder_qty") for version in ("published", "restated")]
    )
    change = (
        F.when(F.col("here_published").isNull(), "added")
        .when(F.col("here_restated").isNull(), "removed")
        .when(~F.col("is_oos_published").eqNullSafe(F.col("is_oos_restated")), "flag")
        .when(~F.col("reorder_qty_published").eqNullSafe(F.col("reorder_qty_restated")), "quantity")
    )
    return sides.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "run_id", "stock_code", "run_date", "change", "is_oos_published", "is_oos_restated", "reorder_qty_published", "reorder_qty_restated"
    )
