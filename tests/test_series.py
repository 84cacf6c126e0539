"""What run dates know of product histories that keep their days in one row."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwatch.operators.series import product_series, seen_by

JUNE = [dt.date(2024, 6, d) for d in range(1, 30)]


def test_each_run_date_knows_its_own_days(spark):
    sales = [("A", JUNE[0], 5.0), ("A", JUNE[7], 1.0), ("A", JUNE[14], 3.0), ("A", JUNE[15], 9.0), ("B", JUNE[15], 2.0)]
    history = spark.createDataFrame(sales, "StockCode string, tbl_dt date, daily_sales double")
    runs = spark.createDataFrame([(JUNE[8],), (JUNE[20],), (dt.date(2024, 5, 1),)], "run_date date")
    got = {(r.StockCode, r.run_date): r for r in seen_by(product_series(history), history, runs, F.col("run_date")).collect()}
    assert set(got) == {("A", JUNE[8]), ("A", JUNE[20]), ("B", JUNE[20])}
    early, late = got["A", JUNE[8]], got["A", JUNE[20]]
    assert (early.n, early.median, early.cap, early._m, early.last_day) == (2, 1.0, 5.0, JUNE[7], JUNE[7])
    assert (late.n, late.median, late.cap, late._m, late.last_day) == (4, 3.0, 9.0, JUNE[15], JUNE[15])
    # 1, 8 and 15 June 2024 are Saturdays, 16 June is a Sunday; the holdout begins on 10 June.
    assert late.dow_medians == [9.0, None, None, None, None, None, 3.0]
    assert late.train_medians == [None] * 6 + [1.0]


def test_only_rows_that_held_at_the_moment_are_seen(spark):
    rows = [("A", JUNE[0], 5.0, 0, 10), ("A", JUNE[0], 8.0, 10, 99)]
    history = spark.createDataFrame(rows, "StockCode string, tbl_dt date, daily_sales double, since long, until long")
    runs = spark.createDataFrame([(JUNE[1], 9), (JUNE[1], 10)], "run_date date, moment long")
    got = seen_by(product_series(history), history, runs, F.col("run_date"), at=F.col("moment")).collect()
    assert {r.moment: (r.n, r.median) for r in got} == {9: (1, 5.0), 10: (1, 8.0)}
