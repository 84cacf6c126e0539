"""Approximate queries stay within their allowed error of the exact answers."""

import math
from collections import defaultdict

from shelfwatch import jobs
from shelfwatch.plans import shape


def test_approx_product_quantiles(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    values = defaultdict(list)
    for r in jobs.daily_history(spark, data_dir).collect():
        values[r.StockCode].append(r.daily_sales)
    got = jobs.approx_product_quantiles(spark, data_dir).collect()
    assert len(got) == len(values)
    for row in got:
        xs = sorted(values[row.StockCode])
        n = len(xs)
        assert row.active_days == n
        slack = math.ceil(0.01 * n)
        for q, v in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)]:
            target = math.ceil(q * n)
            allowed = {xs[r - 1] for r in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert v in allowed, (row.StockCode, q, v)
        assert row.p25 <= row.p50 <= row.p75 <= row.p95


def test_approx_dataset_shape(spark, data_root):
    data_dir = f"{data_root}/odd"
    exact = jobs.dataset_shape(spark, data_dir).first()
    approx = jobs.approx_dataset_shape(spark, data_dir).first()
    for name in ["rows", "first_date", "last_date", "return_lines", "returns_pct"]:
        assert approx[name] == exact[name]
    for name in ["products", "distinct_days", "countries"]:
        assert abs(approx[name] - exact[name]) <= math.ceil(0.05 * exact[name])
