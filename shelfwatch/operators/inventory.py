"""Stock balances and the out-of-stock KPI table.

Balance, threshold and reorder amount are money in the unit of daily sales,
not item counts. The flag, the reorder amount and the colour are independent
rules, so a GREEN product can still be out of stock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.config import DEFAULT_CONFIG, OosConfig
from shelfwatch.functions import exact_sum, keyed_unit, normalize_code, round_half_up
from shelfwatch.operators.backtest import accuracy_ctes_sql
from shelfwatch.operators.forecast import FORECAST_CTES_SQL, anchor, forecast_for_date
from shelfwatch.operators.history import DAILY_HISTORY_SQL, LATEST_COUNTRY_SQL, exact_sum_sql
from shelfwatch.operators.series import days_since, is_series

KPI_COLUMNS = [
    "stock_code",
    "country",
    "tier",
    "current_balance",
    "corrected_forecast",
    "oos_threshold",
    "is_oos",
    "reorder_qty",
    "balance_color",
    "wape",
    "observation_date",
]


def recent_sales(
    history: DataFrame, m: Column, cfg: OosConfig = DEFAULT_CONFIG, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Sum of each product's sales on the lookback days M - (days - 1) .. M."""
    since = F.date_sub(m, cfg.balance_lookback_days - 1)
    return (
        history.filter(F.col("tbl_dt") >= since)
        .groupBy(*scope, "StockCode")
        .agg(exact_sum("daily_sales").alias("recent_sum"))
    )


def keyed_cover(code: Column, cfg: OosConfig = DEFAULT_CONFIG) -> Column:
    """Days of cover in [cover_low, cover_high), a function of the product code only."""
    return F.lit(cfg.cover_low) + F.lit(cfg.cover_high - cfg.cover_low) * keyed_unit(code, cfg.cover_seed)


def balance_snapshot(
    history: DataFrame,
    cfg: OosConfig = DEFAULT_CONFIG,
    cover: Column | None = None,
    scope: tuple[str, ...] = (),
    m: Column | None = None,
) -> DataFrame:
    """Stand-in balance per recently sold product: recent sales x cover, dated M.

    ``cover`` may be any column over (StockCode, recent_sum); by default it is
    the keyed value from :func:`keyed_cover`, so the result does not depend on
    partitioning or row order.
    """
    cover_col = keyed_cover(F.col("StockCode"), cfg) if cover is None else cover
    if scope:
        # Each scope's M travels as a grouping key so it survives the aggregate.
        m = F.col("_m")
        if is_series(history):
            history = days_since(history, F.date_sub(m, cfg.balance_lookback_days - 1))
        recent = recent_sales(history, m, cfg, (*scope, "_m"))
    else:
        m = anchor(history) if m is None else m
        recent = recent_sales(history, m, cfg)
    return recent.select(
        *scope,
        "StockCode",
        (F.col("recent_sum") * cover_col).alias("current_balance"),
        m.alias("observation_date"),
    )


def balance_from_counts(counts: DataFrame) -> DataFrame:
    """One supplied balance per (product, count date); the latest recount wins.

    Ties on counted_at go to the larger count_id. The winner is picked with a
    ``max`` over a struct, an ordinary partial/final aggregate, so repeated
    counts of one product never meet in a single sort.
    """
    code = normalize_code("stock_code")
    latest = F.max(F.struct("counted_at", "count_id", "current_balance"))
    return (
        counts.select(code.alias("StockCode"), "observation_date", "counted_at", "count_id", "current_balance")
        .filter(F.col("StockCode").isNotNull() & (F.col("StockCode") != ""))
        .groupBy("StockCode", "observation_date")
        .agg(latest.alias("_w"))
        .select(
            "StockCode",
            "observation_date",
            F.col("_w.current_balance").alias("current_balance"),
            F.col("_w.counted_at").alias("counted_at"),
        )
    )


def kpi_rules(rows: DataFrame, cfg: OosConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add threshold, flag, reorder amount and colour to rows with balance and forecast.

    Expects current_balance and corrected_forecast. A NULL balance gives a NULL
    flag, a reorder amount of 0 and the colour RED.
    """
    balance = F.col("current_balance")
    corrected = F.col("corrected_forecast")
    threshold = F.greatest(F.lit(cfg.threshold_floor), corrected * F.lit(cfg.threshold_days))
    reorder = F.ceil(F.greatest(F.lit(0.0), corrected * F.lit(cfg.buffer_days) - balance)).cast("bigint")
    color = (
        F.when(balance >= F.lit(cfg.green_min), F.lit("GREEN"))
        .when(balance >= F.lit(cfg.amber_min), F.lit("AMBER"))
        .otherwise(F.lit("RED"))
    )
    return (
        rows.withColumn("oos_threshold", threshold)
        .withColumn("is_oos", balance < F.col("oos_threshold"))
        .withColumn("reorder_qty", reorder)
        .withColumn("balance_color", color)
    )


def assemble_kpis(
    balance: DataFrame,
    forecast: DataFrame,
    accuracy: DataFrame,
    stats: DataFrame,
    country: DataFrame,
    day: Column,
    cfg: OosConfig = DEFAULT_CONFIG,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """Left-join forecast for ``day``, bias, tier and country onto the balance rows.

    The balance rows set the population; products absent from the other tables
    get forecast 0, bias 1 and NULL tier, WAPE and country. All inputs are keyed
    by StockCode, so the joins are co-partitioned equi-joins.
    """
    keys = [*scope, "StockCode"]
    day_forecast = forecast_for_date(forecast, day, scope)
    rows = (
        balance.join(day_forecast, keys, "left")
        .join(accuracy.select(*keys, "wape", "bias_correction"), keys, "left")
        .join(stats.select(*keys, "tier"), keys, "left")
        .join(country.select(*keys, "country"), keys, "left")
        .withColumn(
            "corrected_forecast",
            F.coalesce(F.col("forecast"), F.lit(0.0)) * F.coalesce(F.col("bias_correction"), F.lit(1.0)),
        )
    )
    return kpi_rules(rows, cfg).select(*scope, F.col("StockCode").alias("stock_code"), *KPI_COLUMNS[1:])


def kpi_headline(kpis: DataFrame) -> DataFrame:
    """One row: products, products out of stock, their rate (3 places) and total reorder."""
    n = F.count(F.lit(1))
    n_oos = F.count_if(F.coalesce(F.col("is_oos"), F.lit(False)))
    return kpis.agg(
        n.alias("n_products"),
        n_oos.alias("n_oos"),
        round_half_up(F.try_divide(n_oos, n), 3).alias("oos_rate"),
        F.sum("reorder_qty").alias("total_reorder_qty"),
    )


# Reference SQL (DuckDB dialect) over views named invoice_lines and stock_counts.

COVER_SQL = "(0.3 + 1.2 * (CAST(('0x' || substr(md5('42:' || StockCode), 1, 8)) AS UBIGINT) / 4294967296.0))"

RECENT_SALES_SQL = f"""
WITH history AS ({DAILY_HISTORY_SQL}), m AS (SELECT MAX(tbl_dt) AS m FROM history)
SELECT StockCode, {exact_sum_sql("daily_sales")} AS recent_sum FROM history, m WHERE tbl_dt >= m.m - 2
GROUP BY StockCode
"""

BALANCE_CTE_SQL = f"""
balance AS (
  SELECT StockCode, recent_sum * {COVER_SQL} AS current_balance, m.m AS observation_date
  FROM (SELECT StockCode, {exact_sum_sql("daily_sales")} AS recent_sum FROM history, m
        WHERE tbl_dt >= m.m - 2 GROUP BY 1), m
)
"""

BALANCE_SNAPSHOT_SQL = f"""
WITH history AS ({DAILY_HISTORY_SQL}), m AS (SELECT MAX(tbl_dt) AS m FROM history), {BALANCE_CTE_SQL}
SELECT StockCode, current_balance, observation_date FROM balance
"""

BALANCE_FROM_COUNTS_SQL = """
SELECT StockCode, observation_date, current_balance, counted_at FROM (
  SELECT upper(trim(stock_code, ' ')) AS StockCode, observation_date, current_balance, counted_at,
         ROW_NUMBER() OVER (PARTITION BY upper(trim(stock_code, ' ')), observation_date
                            ORDER BY counted_at DESC, count_id DESC) AS rn
  FROM stock_counts WHERE stock_code IS NOT NULL AND trim(stock_code, ' ') <> ''
) WHERE rn = 1
"""


def kpi_ctes_sql(balance_cte: str) -> str:
    """All CTEs of the chain ending in kpis, over the given balance CTE."""
    return f"""
{FORECAST_CTES_SQL},
{accuracy_ctes_sql(with_base=False)},
{balance_cte},
country AS ({LATEST_COUNTRY_SQL}),
day_forecast AS (SELECT f.StockCode, f.forecast FROM forecast f, m WHERE f.dow = dayofweek(m.m) + 1),
kpi_rows AS (
  SELECT b.StockCode AS stock_code, c.country, s.tier, b.current_balance,
         COALESCE(d.forecast, 0.0) * COALESCE(a.bias_correction, 1.0) AS corrected_forecast,
         a.wape, b.observation_date
  FROM balance b
  LEFT JOIN day_forecast d ON b.StockCode = d.StockCode
  LEFT JOIN accuracy a ON b.StockCode = a.StockCode
  LEFT JOIN stats s ON b.StockCode = s.StockCode
  LEFT JOIN country c ON b.StockCode = c.StockCode
),
kpis AS (
  SELECT stock_code, country, tier, current_balance, corrected_forecast,
         GREATEST(5.0, corrected_forecast * 1.0) AS oos_threshold,
         current_balance < GREATEST(5.0, corrected_forecast * 1.0) AS is_oos,
         CAST(CEIL(GREATEST(0.0, COALESCE(corrected_forecast * 2.0 - current_balance, 0.0))) AS BIGINT) AS reorder_qty,
         CASE WHEN current_balance >= 80 THEN 'GREEN' WHEN current_balance >= 25 THEN 'AMBER' ELSE 'RED' END
           AS balance_color,
         wape, observation_date
  FROM kpi_rows
)
"""


KPI_CTES_SQL = kpi_ctes_sql(BALANCE_CTE_SQL)

OOS_KPIS_SQL = f"""
WITH {KPI_CTES_SQL}
SELECT * FROM kpis
"""

SUPPLIED_BALANCE_KPIS_SQL = f"""
WITH {kpi_ctes_sql(f"counted AS ({BALANCE_FROM_COUNTS_SQL}), balance AS (SELECT c.StockCode, c.current_balance, c.observation_date FROM counted c, m WHERE c.observation_date = m.m)")}
SELECT * FROM kpis
"""

KPI_HEADLINE_SQL = f"""
WITH {KPI_CTES_SQL}
SELECT COUNT(*) AS n_products,
       COUNT(*) FILTER (WHERE is_oos) AS n_oos,
       CASE WHEN COUNT(*) > 0
            THEN CAST(ROUND(CAST(CAST(CAST(COUNT(*) FILTER (WHERE is_oos) AS DOUBLE) / COUNT(*) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END
         AS oos_rate,
       CAST(SUM(reorder_qty) AS BIGINT) AS total_reorder_qty
FROM kpis
"""
