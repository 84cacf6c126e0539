"""Sales histories with one row per product, for results as of many dates.

A product's days form an array in order of sales. What a run date could see of
them is a mask over the array, so days are not copied to run dates in a shuffle
or on disk, and a quantile is the value at its place among the seen ones. Each
task masks the days of its products for all run dates at once.

The operators that take a ``scope`` accept such a history, made by
:func:`seen_by`, in place of rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfwatch.config import DEFAULT_CONFIG, OosConfig
from shelfwatch.functions import bounded_broadcast, exact_parts
from shelfwatch.sources.paths import work_root

# Most scopes, such as run dates, broadcast to the products (about 270 years of days).
MAX_BROADCAST_SCOPES = 100_000

# What a scope knows of a product: exact sums, quantiles and the days of its latest windows.
# Medians by month and weekday are capped; weekdays run from Sunday to Saturday.
SEEN = {
    "_scope": pa.int32(),
    "n": pa.int64(),
    "high": pa.float64(),
    "low": pa.int64(),
    "rest": pa.int64(),
    "squares": pa.float64(),
    "first_day": pa.date32(),
    "last_day": pa.date32(),
    "median": pa.float64(),
    "cap": pa.float64(),
    "month_median": pa.float64(),
    "dow_medians": pa.list_(pa.float64()),
    "train_medians": pa.list_(pa.float64()),
    "recent": pa.list_(pa.struct({"tbl_dt": pa.date32(), "daily_sales": pa.float64()})),
}
SEEN_TYPE = (
    "array<struct<_scope: int, n: bigint, high: double, low: bigint, rest: bigint, squares: double, first_day: date, last_day: date, "
    "median: double, cap: double, month_median: double, dow_medians: array<double>, train_medians: array<double>, "
    "recent: array<struct<tbl_dt: date, daily_sales: double>>>>"
)


def is_series(history: DataFrame) -> bool:
    return "recent" in history.columns


def product_series(history: DataFrame) -> DataFrame:
    """One row per product with ``days``, its dated rows in order of sales.

    A day keeps all columns of its row, and its sales in parts that add up exactly.
    """
    high, low, rest = exact_parts("daily_sales")
    others = [c for c in history.columns if c not in ("StockCode", "daily_sales")]
    day = F.struct("daily_sales", *others, high.alias("high"), low.alias("low"), rest.alias("rest"), F.dayofweek("tbl_dt").alias("dow"))
    dated = history.filter(F.col("tbl_dt").isNotNull()).select("StockCode", day.alias("_day"))
    return dated.groupBy("StockCode").agg(F.sort_array(F.collect_list("_day")).alias("days"))


def with_weekdays(products: DataFrame) -> DataFrame:
    """Add ``weekdays``: the days of Sunday to Saturday, each in order of sales."""
    of_weekday = lambda dow: F.filter("days", lambda day: day["dow"] == dow)
    return products.withColumn("weekdays", F.array(*[of_weekday(dow) for dow in range(1, 8)]))


def _month(days: np.ndarray) -> np.ndarray:
    return days.astype("datetime64[D]").astype("datetime64[M]").astype("int64") % 12


def quantiles_seen(sales: np.ndarray, seen: np.ndarray, q: float, bounds: np.ndarray | None = None) -> np.ma.MaskedArray:
    """For each row of ``seen``, the ceil(q x n)-th of the n seen sales, which are in order; masked if n is 0.

    ``bounds`` cuts the sales into parts with an order and a result of their own.
    """
    width = seen.shape[1]
    bounds = np.array([0, width]) if bounds is None else bounds
    counted = np.concatenate(([0], np.cumsum(seen)))
    edges = counted[np.arange(len(seen))[:, None] * width + bounds]
    before, n = edges[:, :-1], np.diff(edges)
    place = np.searchsorted(counted, before + np.maximum(np.ceil(q * n).astype("int64"), 1)) - 1
    return np.ma.array(sales[place % width], mask=n == 0)


def _seen_days(upto: np.ndarray, at: np.ndarray, m: np.ndarray, cfg: OosConfig):
    """A function from arrays of days to what each scope knows of them; days are numbered from 1970."""
    train_end = m - (cfg.holdout_days - 1)
    months = _month(m)
    recent_start = m - max(cfg.trend_window_days, cfg.holdout_days - 1, cfg.balance_lookback_days - 1)

    def of_product(day: dict[str, np.ndarray]) -> dict[str, np.ndarray] | None:
        sales, date = day["daily_sales"], day["tbl_dt"]
        seen = date <= upto[:, None]
        if "since" in day:
            seen &= (day["since"] <= at[:, None]) & (day["until"] > at[:, None])
        scope = np.flatnonzero(seen.any(axis=1))
        if not len(scope):
            return None
        seen = seen[scope]
        n = seen.sum(axis=1)
        high, low, rest = [np.where(seen, day[part], 0).sum(axis=1) for part in ("high", "low", "rest")]
        mean = ((high + low) / 1e6 + rest / 1e12) / n
        cap = quantiles_seen(sales, seen, cfg.winsor_pct)
        capped = lambda medians: np.ma.array(np.fmin(medians.data, cap.data), mask=medians.mask)
        by_dow = np.argsort(day["dow"], kind="stable")
        bounds = np.searchsorted(day["dow"][by_dow], np.arange(1, 9))
        weekday = lambda days: quantiles_seen(sales[by_dow], days[:, by_dow], 0.5, bounds)
        row, recent = np.nonzero(seen & (date >= recent_start[scope, None]))
        return {
            "_scope": scope,
            "n": n,
            "high": high,
            "low": low,
            "rest": rest,
            "squares": np.where(seen, (sales - mean[:, None]) ** 2, 0).sum(axis=1),
            "first_day": np.where(seen, date, date.max()).min(axis=1),
            "last_day": np.where(seen, date, date.min()).max(axis=1),
            "median": quantiles_seen(sales, seen, 0.5)[:, 0],
            "cap": cap[:, 0],
            "month_median": capped(quantiles_seen(sales, seen & (day["month"] == months[scope, None]), 0.5))[:, 0],
            "dow_medians": capped(weekday(seen)),
            "train_medians": weekday(seen & (date < train_end[scope, None])),
            "n_recent": np.bincount(row, minlength=len(scope)),
            "tbl_dt": date[recent],
            "daily_sales": sales[recent],
        }

    def of_products(days: pa.Array) -> pa.Array:
        ends = np.concatenate(([0], np.cumsum(days.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
        each = days.flatten()
        column = lambda name: each.field(name).cast(pa.int32()) if name == "tbl_dt" else each.field(name)
        columns = {f.name: column(f.name).fill_null(0).to_numpy(zero_copy_only=False) for f in each.type}
        columns["month"] = _month(columns["tbl_dt"])
        with np.errstate(all="ignore"):
            found = [of_product({name: values[a:b] for name, values in columns.items()}) for a, b in zip(ends[:-1], ends[1:])]
        offsets = lambda lengths: pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32())
        some = [x for x in found if x]
        if not some:
            return pa.array([[]] * len(days), pa.list_(pa.struct(SEEN)))
        joined = {name: np.ma.concatenate([x[name] for x in some]) for name in some[0]}

        def arrow(name: str, kind: pa.DataType) -> pa.Array:
            values = joined[name]
            if kind == pa.date32():
                return pa.array(values.data, pa.int32()).cast(kind)
            return pa.array(values.data.ravel(), kind, mask=np.ma.getmaskarray(values).ravel())

        def field(name: str, kind: pa.DataType) -> pa.Array:
            if name == "recent":
                days_ = pa.StructArray.from_arrays([arrow(f.name, f.type) for f in kind.value_type], fields=list(kind.value_type))
                return pa.ListArray.from_arrays(offsets(joined["n_recent"].data), days_)
            if pa.types.is_list(kind):
                return pa.ListArray.from_arrays(offsets(np.full(len(joined[name]), 7)), arrow(name, kind.value_type))
            return arrow(name, kind)

        rows = pa.StructArray.from_arrays([field(name, kind) for name, kind in SEEN.items()], names=list(SEEN))
        return pa.ListArray.from_arrays(offsets([len(x["n"]) if x else 0 for x in found]), rows)

    return of_products


def seen_by(
    products: DataFrame, history: DataFrame, scopes: DataFrame, upto: Column, cfg: OosConfig = DEFAULT_CONFIG, at: Column | None = None
) -> DataFrame:
    """For every scope and product with a day that the scope sees: what it knows of these days, and its latest day ``_m``.

    A scope sees the days up to ``upto``. Where a history tells from ``since`` on and
    before ``until`` when a row held, it sees the rows that held ``at`` its moment.
    ``products`` are the product_series of ``history``, best stored, as every step
    reads them. ``cfg`` sets the cap and the windows.
    """
    spark = history.sparkSession
    work_root(spark)
    versions = [] if at is None else ["since", "until"]
    calendar = history.select("tbl_dt", *versions).filter(F.col("tbl_dt").isNotNull()).distinct()
    asked = scopes.distinct().select("*", upto.alias("_upto"), (F.lit(0) if at is None else at).cast("bigint").alias("_at"))
    sees = F.col("tbl_dt") <= F.col("_upto")
    if versions:
        sees &= (F.col("since") <= F.col("_at")) & (F.col("until") > F.col("_at"))
    anchored = calendar.join(bounded_broadcast(asked, MAX_BROADCAST_SCOPES), sees).groupBy(*asked.columns).agg(F.max("tbl_dt").alias("_m"))
    rows = anchored.select(*scopes.columns, "_m", F.unix_date("_upto"), "_at", F.unix_date("_m")).collect()  # one row per scope
    numbers = np.array([row[-3:] for row in rows], dtype="int64").reshape(-1, 3)
    schema = StructType([StructField("_scope", IntegerType()), *scopes.schema, anchored.schema["_m"]])
    numbered = spark.createDataFrame([(i, *row[:-3]) for i, row in enumerate(rows)], schema)
    known = F.arrow_udf(_seen_days(*numbers.T, cfg), SEEN_TYPE)
    return (
        products.select("StockCode", F.explode(known("days")).alias("_seen"))
        .select("StockCode", "_seen.*")
        .join(bounded_broadcast(numbered, MAX_BROADCAST_SCOPES), "_scope")
        .drop("_scope")
    )


def quantile_of(days: Column | str, q: float) -> Column:
    """Sales of the ceil(q x n)-th of n days, as :func:`shelfwatch.functions.lower_quantile` finds it among rows."""
    return F.get(days, (F.ceil(F.lit(float(q)) * F.size(days)) - 1).cast("int"))["daily_sales"]


def days_since(history: DataFrame, since: Column) -> DataFrame:
    """The days from ``since`` on, within the latest windows, as rows with tbl_dt and daily_sales."""
    kept = [c for c in history.columns if c != "recent"]
    return history.select(*kept, F.explode("recent").alias("_day")).select(*kept, "_day.*").filter(F.col("tbl_dt") >= since)
