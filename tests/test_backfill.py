"""Backfill over run dates against the plain chain run once per date."""

import datetime as dt

from compare import rows_match
from pyspark.sql import functions as F

from shelfwatch.functions import utc_date
from shelfwatch.operators.backtest import backtest_headline
from shelfwatch.operators.inventory import KPI_COLUMNS, kpi_headline
from shelfwatch.operators.profile import tier_counts
from shelfwatch.plans import backfill, restatements
from shelfwatch.plans.chain import WORK_DATABASE, build_chain

RUN_SCHEMA = "run_id bigint, run_date date, env string, requested_at timestamp"


def runs(spark, rows):
    return spark.createDataFrame(rows, RUN_SCHEMA)


def test_backfill_equals_chain_per_date(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet")
    last = lines.agg(F.max(utc_date("InvoiceDate"))).first()[0]
    dates = [dt.date(2020, 1, 1), last - dt.timedelta(days=20), last - dt.timedelta(days=20), last, last + dt.timedelta(days=3)]
    schedule = runs(spark, [(i, d, "prod", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)) for i, d in enumerate(dates)])
    got = backfill.kpi_backfill(lines, schedule).collect()
    assert not [r for r in got if r.run_date == dates[0]]
    for day in sorted(set(dates[1:])):
        expected = build_chain(lines.filter(utc_date("InvoiceDate") <= F.lit(day)), forecast_day=F.lit(day)).kpis
        ok, msg = rows_match([tuple(r)[1:] for r in got if r.run_date == day], expected.collect())
        assert ok, f"{day}: {msg}"
    trend = {r.run_date: r for r in backfill.oos_rate_trend(backfill.kpi_backfill(lines, schedule)).collect()}
    assert set(trend) == set(dates[1:])
    assert trend[last].n_products == sum(1 for r in got if r.run_date == last)


def test_days_are_stored_once_for_all_run_dates(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet")
    last = lines.agg(F.max(utc_date("InvoiceDate"))).first()[0]
    tables = lambda: {t.name for t in spark.catalog.listTables(WORK_DATABASE)}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {WORK_DATABASE}")

    def rows_stored(n_dates):
        before = tables()
        schedule = runs(spark, [(i, last - dt.timedelta(days=i), "prod", dt.datetime(2024, 1, 1)) for i in range(n_dates)])
        backfill.build_backfill(lines, schedule)
        return sum(spark.table(f"{WORK_DATABASE}.{name}").count() for name in tables() - before)

    assert rows_stored(20) == rows_stored(1)


def test_bulk_upsert_equals_runs_in_order(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet")
    last = lines.agg(F.max(utc_date("InvoiceDate"))).first()[0]
    # Two runs for the same date (the later request wins) and a dev run that is ignored.
    schedule = runs(
        spark,
        [
            (1, last - dt.timedelta(days=1), "prod", dt.datetime(2024, 1, 1, 1)),
            (2, last, "prod", dt.datetime(2024, 1, 2, 1)),
            (3, last - dt.timedelta(days=1), "prod", dt.datetime(2024, 1, 3, 1)),
            (4, last, "dev", dt.datetime(2024, 1, 4, 1)),
        ],
    )
    bulk = backfill.kpi_serving_upsert(lines, schedule).collect()
    path = f"{scratch}/kpi_store"
    for row in sorted(schedule.filter("env = 'prod'").collect(), key=lambda r: (r.requested_at, r.run_id)):
        one = schedule.filter(F.col("run_id") == row.run_id)
        rows = backfill.kpi_backfill(lines, one).select(*KPI_COLUMNS)
        backfill.upsert_by_key(spark, path, rows, ["stock_code", "observation_date"], "observation_date")
    stored = spark.read.parquet(path).select(*KPI_COLUMNS).collect()
    ok, msg = rows_match(stored, bulk)
    assert ok, msg
    # Upserting the last run again changes nothing.
    again = backfill.kpi_backfill(lines, schedule.filter("run_id = 3")).select(*KPI_COLUMNS)
    backfill.upsert_by_key(spark, path, again, ["stock_code", "observation_date"], "observation_date")
    ok, msg = rows_match(spark.read.parquet(path).select(*KPI_COLUMNS).collect(), bulk)
    assert ok, msg


def test_transitions_between_runs(spark):
    day = [dt.date(2024, 1, d) for d in (1, 3, 4)]
    rows = [(day[0], "A", False), (day[0], "B", True), (day[1], "A", True), (day[1], "C", False), (day[2], "A", True), (day[2], "B", False), (day[2], "C", False)]
    got = backfill.oos_transitions(spark.createDataFrame(rows, "run_date date, stock_code string, is_oos boolean")).collect()
    assert sorted(((r.run_date, r.stock_code, r.previous_run_date, r.was_oos, r.is_oos, r.transition) for r in got), key=repr) == sorted([
        (day[0], "A", None, None, False, "entered"),
        (day[0], "B", None, None, True, "entered"),
        (day[1], "A", day[0], False, True, "turned_oos"),
        (day[1], "B", day[0], True, None, "left"),
        (day[1], "C", day[0], None, False, "entered"),
        (day[2], "A", day[1], True, True, "stayed_oos"),
        (day[2], "B", day[1], None, False, "entered"),
        (day[2], "C", day[1], False, False, "stayed_in_stock"),
    ], key=repr)


def test_run_summaries_equal_the_headlines(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet")
    last = lines.agg(F.max(utc_date("InvoiceDate"))).first()[0]
    at = dt.datetime(2024, 1, 1)
    schedule = runs(spark, [(1, dt.date(2020, 1, 1), "prod", at), (2, last, "prod", at), (3, last, "dev", at)])
    got = {r.run_id: r for r in backfill.run_summaries(lines, schedule).collect()}
    assert tuple(got[1])[3:] == (0, 0, None, None, 0, 0, 0, None, None, 0)
    chain = build_chain(lines.filter(utc_date("InvoiceDate").isNotNull()), forecast_day=F.lit(last))
    tiers = {r.tier: r["count"] for r in tier_counts(chain.stats).collect()}
    median, under, scored = backtest_headline(chain.accuracy).first()
    expected = (*kpi_headline(chain.kpis).first(), *[tiers.get(t, 0) for t in ("T1", "T2", "T3")], median, under, scored)
    for run_id in (2, 3):
        ok, msg = rows_match([tuple(got[run_id])[3:]], [expected])
        assert ok, msg


def test_restatements_equal_two_backfills_per_run(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet")
    log = spark.read.parquet(f"{data_root}/sf0.001/landing_log.parquet")
    last = lines.agg(F.max(utc_date("InvoiceDate"))).first()[0]
    noon = lambda days: dt.datetime.combine(last, dt.time(12)) + dt.timedelta(days=days)
    schedule = runs(spark, [(1, last, "prod", noon(0)), (2, last - dt.timedelta(days=9), "prod", noon(-8)), (3, last, "prod", noon(3000)), (4, last, "dev", noon(0))])
    got = {(r.run_id, r.stock_code): r for r in restatements.kpi_restatements(lines, log, schedule).collect()}
    first = log.groupBy("file_name").agg(F.min("landed_at").alias("at"))
    expected = {}
    for run in schedule.filter("run_id < 3").collect():
        one = schedule.filter(F.col("run_id") == run.run_id)
        seen = lines.join(first.filter(F.col("at") <= F.lit(run.requested_at)), "file_name", "left_semi")
        published, restated = [{r.stock_code: (r.is_oos, r.reorder_qty) for r in backfill.kpi_backfill(x, one).collect()} for x in (seen, lines)]
        for code in published.keys() | restated.keys():
            a, b = published.get(code), restated.get(code)
            if a != b:
                change = "added" if a is None else "removed" if b is None else "flag" if a[0] != b[0] else "quantity"
                expected[run.run_id, code] = (change, *(a or (None, None)), *(b or (None, None)))
    assert expected
    assert {k: (r.change, r.is_oos_published, r.reorder_qty_published, r.is_oos_restated, r.reorder_qty_restated) for k, r in got.items()} == expected
