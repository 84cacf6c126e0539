"""Hand-worked cases: small histories whose results are computed by hand."""

import datetime as dt

import pytest
from compare import rows_match
from pyspark.sql import functions as F

from shelfwatch.operators import backtest, forecast, inventory, profile
from shelfwatch.operators.inventory import kpi_rules
from shelfwatch.plans.chain import build_chain

HISTORY_SCHEMA = "StockCode string, tbl_dt date, daily_sales double"
LINE_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate timestamp, "
    "UnitPrice double, CustomerID string, Country string, file_name string"
)
D = dt.date


def history(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def line(code, day, qty=1, price=1.0, invoice="1", country="UK", hour=10):
    stamp = None if day is None else dt.datetime.combine(day, dt.time(hour, 0))
    return (invoice, code, "item", qty, stamp, price, None, country, "online_retail_2024-01-15_f000.csv")


def by_key(df, key="StockCode"):
    return {r[key]: r for r in df.collect()}


@pytest.fixture()
def example(spark):
    # All on Mondays: A sells 10, 20, 30 a week apart; B sells 4 on the last day,
    # C sells 100 two months earlier. M is 2024-01-15.
    return history(
        spark,
        [
            ("A", D(2024, 1, 1), 10.0),
            ("A", D(2024, 1, 8), 20.0),
            ("A", D(2024, 1, 15), 30.0),
            ("B", D(2024, 1, 15), 4.0),
            ("C", D(2023, 11, 6), 100.0),
        ],
    )


def test_profile_and_tiers(spark, example):
    stats = by_key(profile.product_stats(example))
    assert (stats["A"].avg_daily_sales, stats["A"].tier) == (20.0, "T2")
    assert (stats["B"].avg_daily_sales, stats["B"].tier) == (4.0, "T3")
    assert (stats["C"].avg_daily_sales, stats["C"].tier) == (100.0, "T1")
    assert stats["B"].stddev_daily_sales is None


def test_forecast_factors(spark, example):
    m = forecast.anchor(example)
    capped = forecast.winsorize(example)
    trend = by_key(forecast.trend_projection(capped, m))
    assert trend["A"].projected_today == pytest.approx(30.0)
    assert "B" not in trend and "C" not in trend
    months = by_key(forecast.month_factors(capped, m))
    assert months["A"].month_factor == 1.0 and months["B"].month_factor == 1.0
    assert months["C"].month_factor is None
    fc = forecast.weekday_forecast(example, profile.product_stats(example)).collect()
    assert len(fc) == 21
    got = {(r.StockCode, r.dow): r for r in fc}
    for dow in range(1, 8):
        assert got[("A", dow)].forecast == pytest.approx(30.0)
        assert got[("B", dow)].forecast == pytest.approx(4.0)
        assert got[("C", dow)].forecast == pytest.approx(100.0)
    assert got[("A", 1)].trend_factor == pytest.approx(1.5)
    assert got[("A", 2)].dow_median == 20.0 and got[("A", 3)].dow_median is None


def test_holdout(spark, example):
    acc = by_key(backtest.holdout_accuracy(example))
    assert set(acc) == {"A", "B"}
    assert acc["A"].wape == pytest.approx(2 / 3) and acc["A"].bias_correction == 3.0
    assert acc["B"].wape == 1.0 and acc["B"].bias_correction == 1.0
    preds = by_key(backtest.holdout_predictions(example))
    assert preds["A"].forecast == 10.0 and preds["B"].forecast == 0.0


def test_kpis(spark, example):
    lines = spark.createDataFrame([line("A", D(2024, 1, 15)), line("B", D(2024, 1, 15))], LINE_SCHEMA)
    chain = build_chain(lines, history=example)
    kpis = by_key(chain.kpis, "stock_code")
    assert set(kpis) == {"A", "B"}
    a, b = kpis["A"], kpis["B"]
    assert a.corrected_forecast == pytest.approx(90.0) and a.oos_threshold == pytest.approx(90.0)
    assert b.corrected_forecast == pytest.approx(4.0) and b.oos_threshold == 5.0
    assert a.current_balance == pytest.approx(18.105355, abs=1e-6)
    assert b.current_balance == pytest.approx(3.186162, abs=1e-6)
    assert (a.is_oos, a.reorder_qty, a.balance_color) == (True, 162, "RED")
    assert (b.is_oos, b.reorder_qty, b.balance_color) == (True, 5, "RED")
    assert a.observation_date == D(2024, 1, 15)


def test_weekday_median_is_lower_median(spark):
    h = history(
        spark,
        [("A", D(2024, 1, 1), 10.0), ("A", D(2024, 1, 8), 20.0), ("A", D(2024, 1, 2), 5.0), ("B", D(2024, 1, 1), 100.0)],
    )
    med = {(r.StockCode, r.dow): r.dow_median for r in forecast.weekday_medians(h).collect()}
    assert med == {("A", 2): 10.0, ("A", 3): 5.0, ("B", 2): 100.0}


def test_threshold_floor_and_bias_clip(spark):
    rows = spark.createDataFrame([(f, 100.0) for f in [0.0, 3.0, 8.0, 10.0]], "corrected_forecast double, current_balance double")
    thresholds = sorted(r.oos_threshold for r in kpi_rules(rows).collect())
    assert thresholds == [5.0, 5.0, 8.0, 10.0]
    acc = spark.createDataFrame(
        [(str(i), 1.0, x, 1.0, 1) for i, x in enumerate([0.1, 0.5, 1.0, 3.0, 10.0])],
        "StockCode string, abs_err double, actual double, forecast double, k int",
    )
    clipped = backtest._accuracy(acc, ["StockCode"], inventory.DEFAULT_CONFIG)
    assert sorted(r.bias_correction for r in clipped.collect()) == [0.5, 0.5, 1.0, 3.0, 3.0]


def test_colour_and_flag_boundaries(spark):
    rows = spark.createDataFrame(
        [(5.0, 0.0), (80.0, 0.0), (25.0, 0.0), (24.99, 0.0), (None, 0.0)],
        "current_balance double, corrected_forecast double",
    )
    got = [(r.current_balance, r.is_oos, r.balance_color, r.reorder_qty) for r in kpi_rules(rows).collect()]
    assert got == [
        (5.0, False, "RED", 0),
        (80.0, False, "GREEN", 0),
        (25.0, False, "AMBER", 0),
        (24.99, False, "RED", 0),
        (None, None, "RED", 0),
    ]


def test_tier_cut_boundaries(spark):
    h = history(spark, [("X", D(2024, 1, 1), 30.0), ("Y", D(2024, 1, 1), 8.0), ("Z", D(2024, 1, 1), 7.99)])
    assert {r.StockCode: r.tier for r in profile.product_stats(h).collect()} == {"X": "T1", "Y": "T2", "Z": "T3"}


@pytest.mark.parametrize("n_days,capped", [(19, False), (20, True)])
def test_winsorize_needs_twenty_days(spark, n_days, capped):
    start = D(2024, 1, 1)
    rows = [("P", start + dt.timedelta(days=i), float(i + 1)) for i in range(n_days - 1)]
    rows.append(("P", start + dt.timedelta(days=n_days - 1), 1000.0))
    top = max(r.daily_sales for r in forecast.winsorize(history(spark, rows)).collect())
    assert top == (float(n_days - 1) if capped else 1000.0)


def test_window_edges(spark):
    m = D(2024, 3, 1)
    h = history(
        spark,
        [
            ("P", m, 1.0),
            ("P", m - dt.timedelta(days=45), 2.0),
            ("P", m - dt.timedelta(days=46), 3.0),
            ("Q", m - dt.timedelta(days=6), 5.0),
            ("Q", m - dt.timedelta(days=7), 7.0),
        ],
    )
    trend = by_key(forecast.trend_projection(forecast.winsorize(h), forecast.anchor(h)))
    assert trend["P"].n_days == 2
    preds = {(r.StockCode, r.tbl_dt) for r in backtest.holdout_predictions(h).collect()}
    assert ("Q", m - dt.timedelta(days=6)) in preds and ("Q", m - dt.timedelta(days=7)) not in preds


def test_trend_clips(spark):
    m = D(2024, 3, 1)
    falling = [("F", m - dt.timedelta(days=i), float(10 + 10 * i)) for i in range(10)]
    rising = [("R", m, 100.0)] + [("R", m - dt.timedelta(days=i), 1.0) for i in range(1, 10)]
    h = history(spark, falling + rising)
    fc = {r.StockCode: r for r in forecast.weekday_forecast(h, profile.product_stats(h)).collect()}
    assert fc["F"].trend_factor == 0.5
    assert fc["R"].trend_factor == {"T1": 5.0, "T2": 3.0, "T3": 1.5}[fc["R"].tier]


def test_history_cleaning(spark):
    from shelfwatch.operators.history import daily_history, latest_country

    day = D(2024, 1, 15)
    lines = spark.createDataFrame(
        [
            line("a1", day),
            line("A1 ", day),
            line(" ", day),
            line(None, day),
            line("A1\t", day),
            line("A1", day, qty=2, invoice="C9"),
            line("A1", None, qty=3),
            line("A1", day, qty=-1),
            line("A1", day, price=0.0),
        ],
        LINE_SCHEMA,
    )
    got = {(r.StockCode, r.tbl_dt): r.daily_sales for r in daily_history(lines).collect()}
    assert got == {("A1", day): 4.0, ("A1\t", day): 1.0, ("A1", None): 3.0}
    countries = spark.createDataFrame(
        [line("K", day, country="France", hour=9), line("K", day, country=None, hour=11)], LINE_SCHEMA
    )
    assert by_key(latest_country(countries))["K"].country == "France"


def test_result_does_not_depend_on_partitioning(spark, data_root):
    from shelfwatch import jobs

    lines = spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet")
    one = build_chain(lines.coalesce(1)).kpis.collect()
    many = build_chain(lines.repartition(13)).kpis.collect()
    # Double sums may differ in the last bit with the order of addition.
    ok, msg = rows_match(one, many, rel=1e-12)
    assert ok, msg
    assert len(jobs.oos_kpis(spark, f"{data_root}/sf0.001").collect()) == len(one)


def test_holdout_split(spark, example):
    train, test = backtest.holdout_split(example)
    assert sorted((r.StockCode, str(r.tbl_dt)) for r in test.collect()) == [("A", "2024-01-15"), ("B", "2024-01-15")]
    assert train.count() == 3


def test_batch_append_with_lineage(spark, scratch):
    from shelfwatch.streaming.ingest import add_lineage, append_partitioned

    day = D(2024, 1, 15)
    rows = spark.createDataFrame([line("A1", day), line("B2", None)], LINE_SCHEMA).drop("file_name")
    staged = add_lineage(rows, F.lit("online_retail_2024-01-15_f000.csv"))
    append_partitioned(staged, f"{scratch}/sales")
    append_partitioned(staged, f"{scratch}/sales")
    back = spark.read.option("mergeSchema", "true").parquet(f"{scratch}/sales")
    assert back.count() == 4
    assert {str(r.tbl_dt) for r in back.select("tbl_dt").collect()} == {"2024-01-15", "None"}
