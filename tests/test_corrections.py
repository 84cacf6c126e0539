"""Cancelled sales, wrong prices, run-out dates and gaps against versions that look at every row in turn."""

import datetime as dt
import random
from collections import defaultdict

from compare import close
from pyspark.sql import functions as F

from shelfwatch import jobs
from shelfwatch.operators import corrections, gaps, stock

LINE = "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate timestamp, UnitPrice double, CustomerID string, Country string, file_name string"


def net_one_by_one(lines):
    """Each return looks for its sale among all earlier ones."""
    code = lambda r: r["StockCode"] and r["StockCode"].strip(" ").upper()
    sales = [r for r in lines if (r["Quantity"] or 0) > 0 and (r["UnitPrice"] or 0) > 0 and code(r)]
    returns = [r for r in lines if (r["Quantity"] or 0) < 0 and code(r)]
    waiting = defaultdict(list)
    for i, s in enumerate(sales):
        if s["CustomerID"] is not None and s["InvoiceDate"] is not None:
            waiting[code(s), s["CustomerID"], s["Quantity"]].append((s["InvoiceDate"], s["UnitPrice"], i))
    gone = set()
    for r in sorted((r for r in returns if r["CustomerID"] is not None and r["InvoiceDate"] is not None), key=lambda r: r["InvoiceDate"]):
        found = [s for s in waiting[code(r), r["CustomerID"], -r["Quantity"]] if s[0] < r["InvoiceDate"] and s[2] not in gone]
        if found:
            gone.add(max(found)[2])
    days = defaultdict(lambda: [0.0, 0, 0.0])
    for i, s in enumerate(sales):
        row = days[code(s), s["InvoiceDate"] and s["InvoiceDate"].date()]
        worth = s["Quantity"] * s["UnitPrice"]
        row[0] += worth
        row[1] += i in gone
        row[2] += 0.0 if i in gone else worth
    return dict(days), len(gone), len(returns) - len(gone)


def check_net(spark, frame):
    net = corrections.net_daily_history(frame)
    expected, matched, unmatched = net_one_by_one([r.asDict() for r in frame.collect()])
    got = {(r.StockCode, r.tbl_dt): (r.daily_sales, r.cancelled_lines, r.net_sales) for r in net.collect()}
    assert got.keys() == expected.keys()
    assert all(close(a, b) for key in got for a, b in zip(got[key], expected[key]))
    assert tuple(corrections.return_totals(frame, net).first()) == (matched, unmatched)
    return matched, unmatched


def test_returns_cancel_the_latest_earlier_sale(spark):
    draw = random.Random(3)
    rows = []
    for i in range(1500):
        time = draw.choice([None] + [dt.datetime(2024, 1, 1 + k // 4, k % 4) for k in range(40)])
        quantity = draw.choice([None, 0, 1, 1, 2, 2, -1, -1, -2])
        rows.append((str(i), draw.choice(["a", " A", "b", "", None]), "", quantity, time, draw.choice([1.5, 2.0, 0.1, 0.0, None]), draw.choice(["1", "2", "1 ", None]), "", "f"))
    matched, unmatched = check_net(spark, spark.createDataFrame(rows + rows[:200], LINE))
    assert matched > 100 and unmatched > 100


def test_net_sales_of_all_lines(spark, data_root):
    matched, _ = check_net(spark, spark.read.parquet(f"{data_root}/odd/invoice_lines.parquet"))
    check_net(spark, spark.createDataFrame([], LINE))


def test_prices_in_the_wrong_unit(spark):
    at = dt.datetime(2024, 1, 1)
    line = lambda no, code, price, quantity=2: (no, code, "", quantity, at, price, None, None, "f")
    rows = [line("1", "a", 2.5), line("2", "A ", 2.5), line("3", "a", 250.0), line("3", "a", 250.0), line("4", "a", 0.025), line("5", "a", 2.5), line("6", "a", 249.0), line("7", "b", 900.0), line("8", "a", 2.5), line("9", "a", 2.5)]
    got = corrections.mispriced_lines(spark.createDataFrame(rows, LINE)).orderBy("InvoiceNo").collect()
    assert [(r.InvoiceNo, r.usual_price, r.price_ratio, r.usual_revenue) for r in got] == [("3", 2.5, 100.0, 5.0), ("3", 2.5, 100.0, 5.0), ("4", 2.5, 0.01, 5.0)]


def test_run_out_dates_day_by_day(spark):
    m = dt.date(2024, 5, 3)
    week = {"steady": [4.0] * 7, "weekend": [8.0, 0, 0, 0, 0, 0, 16.0], "idle": [0.0] * 7, "slow": [1e-9] * 7}
    forecast = spark.createDataFrame([(code, dow + 1, float(x)) for code, days in week.items() for dow, x in enumerate(days)], "StockCode string, dow bigint, forecast double")
    bias = {"steady": 0.5, "weekend": 1.0, "idle": 1.0, "slow": 1.0, "unsold": 1.0}
    accuracy = spark.createDataFrame([("steady", 0.5)], "StockCode string, bias_correction double")
    for balance in (-1.0, 0.0, 1.0, 14.0, 24.0, 25.0, 28.0, 240.0, 1000.0):
        counts = spark.createDataFrame([(code, m, balance) for code in bias] + [("steady", m - dt.timedelta(1), 5.0), ("weekend", m, None)], "StockCode string, observation_date date, current_balance double")
        got = {r.StockCode: r for r in stock.run_out_dates(counts, forecast, accuracy, F.lit(m)).collect()}
        assert got.keys() == bias.keys()
        for code, row in got.items():
            total, days = 0.0, None
            for k in range(1, 5000):
                day = m + dt.timedelta(k)
                total += week.get(code, [0.0] * 7)[day.isoweekday() % 7] * bias[code]
                if total > balance:
                    days = k
                    break
            expected = (None, None) if days is None else (days - 1, m + dt.timedelta(days))
            if code == "slow" and balance > 0:
                expected = (None, None)
            assert (row.days_of_cover, row.run_out_date) == expected, (code, balance)


def test_run_out_dates_of_the_chain(spark, data_root):
    rows = jobs.run_out_dates(spark, f"{data_root}/sf0.001").collect()
    assert rows and len({r.StockCode for r in rows}) == len(rows)
    assert all(r.run_out_date > r.observation_date for r in rows if r.run_out_date)


def test_gaps_skip_days_without_any_sale(spark):
    day = lambda n: dt.date(2024, 1, n)
    # "b" sells on days 1 to 20 but for day 10, on which nothing sells; "a" stops after day 8.
    rows = [("b", day(n), 1.0) for n in range(1, 21) if n != 10] + [("a", day(n), 3.0) for n in range(1, 9)] + [("a", None, 9.0)]
    got = gaps.suspected_stockouts(spark.createDataFrame(rows, "StockCode string, tbl_dt date, daily_sales double"), least_missed=4).collect()
    assert [tuple(r) for r in got] == [("a", day(9), day(20), 11, 11 * 24.0 / 19, True)]
