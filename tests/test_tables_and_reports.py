"""Resetting derived tables, the history of two feeds, and the report of all frames."""

import json
import uuid

import pytest
from compare import rows_match

from shelfwatch import jobs
from shelfwatch.operators.history import daily_history
from shelfwatch.plans.chain import build_chain


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_combined_history_adds_both_feeds(spark, data_root, folder):
    from shelfwatch.sources.csv import parse_sales_lines

    data = f"{data_root}/{folder}"
    feeds = [spark.read.parquet(f"{data}/invoice_lines.parquet"), parse_sales_lines(spark.read.parquet(f"{data}/landing_text.parquet"))]
    total = {}
    for feed in feeds:
        for r in daily_history(feed).collect():
            total[r.StockCode, r.tbl_dt] = total.get((r.StockCode, r.tbl_dt), 0) + r.daily_sales
    ok, msg = rows_match(jobs.combined_daily_history(spark, data).collect(), [(*key, value) for key, value in total.items()])
    assert ok and len(total) > 500, msg
