"""Values written by hand for money sums, rounding, CSV field counts and empty histograms."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from shelfwatch.functions import exact_sum, round_half_up
from shelfwatch.operators.history import daily_history
from shelfwatch.plans.chain import oos_kpis
from shelfwatch.sources.csv import field_count

LINE = "InvoiceNo string, StockCode string, Quantity int, InvoiceDate timestamp, UnitPrice double, Country string"


def test_sums_keep_tiny_and_huge_amounts(spark):
    at = dt.datetime(2023, 1, 2, 12)
    rows = [("1", "tiny", 1, at, 4e-7, None)] + [("2", "huge", 2_000_000, at, 3_000_000.5, None)] * 2
    got = {r.StockCode: r.daily_sales for r in daily_history(spark.createDataFrame(rows, LINE)).collect()}
    assert got == {"TINY": 4e-7, "HUGE": 12_000_002_000_000.0}


def test_no_amount_stops_a_sum_and_order_does_not_matter(spark):
    rng = np.random.default_rng(4)
    cents = [round(float(x), 2) for x in rng.uniform(0.01, 90_000, 400)]
    amounts = [*cents, 1e17, 3e16, 0.1, 0.2, 4e-7, 123_456.789012, -5.55, 2.55 * 3]
    expected = float(sum(Decimal(repr(x)) for x in amounts))
    table = lambda xs: spark.createDataFrame([(x,) for x in xs], "x double").repartition(5)
    total = lambda xs: table(xs).select(exact_sum("x").alias("s")).first().s
    sums = {total(rng.permutation(amounts).tolist()) for _ in range(4)}
    assert len(sums) == 1 and math.isclose(sums.pop(), expected, rel_tol=1e-15)
    # Everyday amounts add up to the digit.
    assert total(cents) == float(sum(Decimal(repr(x)) for x in cents)) and total([0.1, 0.2]) == 0.3
    assert total([None, None]) is None and total([None, 2.5]) == 2.5
    assert math.isclose(total([1e299, 1.0]), 1e299) and total([1e305, 1.0]) == math.inf and math.isnan(total([float("nan"), 1.0]))


def test_one_absurd_price_leaves_the_other_products_alone(spark):
    # Made-up lines: a price typed with too many zeros, and one of a fraction of a penny.
    days = [dt.datetime(2023, 1, d, 12) for d in range(1, 29)]
    rows = [(f"{i}", code, 2, at, price, "UK") for i, at in enumerate(days) for code, price in (("A", 5.0), ("B", 2.5), ("C", 4e-7))]
    plain = {r.stock_code: r for r in oos_kpis(spark.createDataFrame(rows, LINE)).collect()}
    odd = {r.stock_code: r for r in oos_kpis(spark.createDataFrame([*rows, ("x", "B", 3, days[-1], 1e17, "UK")], LINE)).collect()}
    assert len(plain) == 3 and odd.keys() == plain.keys() and odd["A"] == plain["A"] and odd["C"] == plain["C"]


def test_halves_round_up(spark):
    row = spark.sql("SELECT 201 / 400 AS a, CAST(1.005 AS DOUBLE) AS b").select(round_half_up("a", 3), round_half_up("b", 2)).first()
    assert tuple(row) == (0.503, 1.01)


def test_field_count_of_unusual_lines(spark):
    lines = {",a,b,c,d,e,f,g": 8, "": 1, 'a,"x ""y"", z",c': 3, "1,2,3,4,5,6,7,8,9": 9, f'a,"{"x," * 10_000}",c': 3}
    df = spark.createDataFrame([(k,) for k in lines], "line string")
    assert {r.line: r.n for r in df.select("line", field_count(F.col("line")).alias("n")).collect()} == lines
