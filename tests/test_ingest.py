"""Incremental ingest of landed files, the streaming history and the incremental merge."""

import datetime as dt
import os
import uuid

import pytest
from compare import rows_match
from pyspark.sql import functions as F

from shelfwatch.operators.history import daily_history
from shelfwatch.plans import merge
from shelfwatch.streaming import ingest

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def write_file(folder, name, lines, header=HEADER):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join([header, *lines]) + "\n")


# Made-up daily files; the second day also carries a late line of the first.
DAY1 = ['1,A1,"MUG, RED",2,2024-01-01 10:00:00,1.5,,UK', "2,a1 ,MUG,1,2024-01-01 11:00:00,1.5,,UK", "3,B2,X,-1,2024-01-01 12:00:00,2,,UK"]
DAY2 = ["4,A1,MUG,1,2024-01-02 10:00:00,1.5,,UK", "5,B2,X,3,2024-01-01 23:00:00,2,,France", "6,B2,X,3x,2024-01-02 09:00:00,2,,France"]
DAY3 = ["7,C3,Y,1,2024-01-03 10:00:00,4,,UK", "7,C3,Y,1,2024-01-03 10:00:00,4,,UK"]


def test_ingest_is_incremental_and_exactly_once(spark, scratch):
    landing = f"{scratch}/landing"
    table = ingest.RawTable(f"{scratch}/raw")
    write_file(landing, "online_retail_2024-01-01_f000.csv", DAY1)
    ingest.ingest_new_files(spark, landing, table)
    assert ingest.read_raw_table(spark, table).count() == 3
    ingest.ingest_new_files(spark, landing, table)
    assert ingest.read_raw_table(spark, table).count() == 3
    write_file(landing, "online_retail_2024-01-02_f000.csv", DAY2)
    write_file(landing, "online_retail_2024-01-01_f000.csv", DAY1)  # re-upload, same content
    ingest.ingest_new_files(spark, landing, table)
    raw = ingest.read_raw_table(spark, table)
    assert raw.count() == 6
    late = raw.filter(F.col("InvoiceNo") == "5").first()
    assert str(late.tbl_dt) == "2024-01-01" and late.source_file == "online_retail_2024-01-02_f000.csv"
    assert raw.filter(F.col("InvoiceNo") == "6").first().Quantity is None
    assert raw.filter(F.col("InvoiceNo") == "2").first().StockCode == "a1 "


def test_many_small_files_take_few_tasks(spark, scratch):
    for i in range(400):
        write_file(f"{scratch}/landing", f"online_retail_2023-01-05_f{i:03}.csv", [])
    settings = (ingest.LISTING_TASKS, ingest.OPEN_COST)
    before = [spark.conf.get(name) for name in settings]
    headers = ingest.landed_headers(spark, f"{scratch}/landing").writeStream.format("parquet").option("checkpointLocation", f"{scratch}/progress")
    query = ingest.run_to_end(spark, headers, f"{scratch}/headers")
    assert spark.read.parquet(f"{scratch}/headers").count() == 400
    assert [spark.conf.get(name) for name in settings] == before
    tracker, cores = spark.sparkContext.statusTracker(), spark.sparkContext.defaultParallelism
    stages = [stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    tasks = [tracker.getStageInfo(stage).numTasks for stage in sorted(stages)]
    assert max(tasks) <= ingest.LISTING_TASKS_PER_CORE * cores  # looking the files up
    assert tasks[-1] <= cores + 1  # reading them


def test_rebuild_gives_one_copy(spark, scratch):
    landing = f"{scratch}/landing"
    write_file(landing, "online_retail_2024-01-01_f000.csv", DAY1)
    write_file(landing, "online_retail_2024-01-03_f000.csv", DAY3)
    root = f"{scratch}/raw"
    ingest.ingest_new_files(spark, landing, ingest.RawTable(root))
    status = ingest.rebuild_raw_table(spark, landing, root, dry_run=True)[0].first()
    assert status.n_rows == 5 and status.progress_present
    for _ in range(2):
        _, table = ingest.rebuild_raw_table(spark, landing, root, dry_run=False)
        assert ingest.read_raw_table(spark, table).count() == 5


def test_incremental_merge_matches_full_history(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/invoice_lines.parquet")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    store = merge.HistoryStore(f"{scratch}/store")
    half = len(names) // 2
    for chosen in [names[:half], names[half:], names[half:]]:
        batch = lines.join(spark.createDataFrame([(n,) for n in chosen], "file_name string"), "file_name", "left_semi")
        merge.apply_batch(spark, store, batch)
    ok, msg = rows_match(merge.read_history(spark, store).collect(), daily_history(lines).collect())
    assert ok, msg


def test_merge_after_a_stop_counts_each_file_once(spark, scratch):
    schema = "file_name string, StockCode string, Quantity int, UnitPrice double, InvoiceDate timestamp"
    day = dt.datetime(2024, 1, 1, 10)
    first = [("f1.csv", "A", 2, 5.0, day), ("f1.csv", "N", 1, 1.0, None)]
    second = [("f2.csv", "A", 1, 5.0, day), ("f2.csv", "B", 1, 3.0, day)]
    store = merge.HistoryStore(f"{scratch}/store")
    history = lambda: {(r.StockCode, r.tbl_dt): r.daily_sales for r in merge.read_history(spark, store).collect()}
    # The run stops after writing its totals and before its commit.
    merge.write_batch(spark, store, spark.createDataFrame(first, schema))
    assert history() == {}
    for _ in range(2):
        merge.apply_batch(spark, store, spark.createDataFrame(first + second, schema))
        assert history() == {("A", day.date()): 15.0, ("B", day.date()): 3.0, ("N", None): 1.0}
    merge.apply_batch(spark, store, spark.createDataFrame([("f3.csv", "N", 1, 2.0, None)], schema))
    assert history() == {("A", day.date()): 15.0, ("B", day.date()): 3.0, ("N", None): 3.0}


def test_every_kind_of_malformed_line_is_reported(spark, scratch):
    # Made-up faults: too few fields, and a quantity, a price and a time that do not parse.
    faults = ["1,A", "1,A,X,3x,2024-01-01 10:00:00,1,,UK", "1,A,X,3,2024-01-01 10:00:00,one,,UK", "1,A,X,3,01/01/2024 10:00,1,,UK"]
    write_file(f"{scratch}/landing", "a.csv", [*DAY1, *faults])
    table = ingest.RawTable(f"{scratch}/raw")
    ingest.ingest_new_files(spark, f"{scratch}/landing", table, report_malformed=True)
    found = {r.line: r.reason for r in spark.read.parquet(table.rejects_path).collect()}
    assert found == dict(zip(faults, ["field_count", "bad_quantity", "bad_price", "bad_timestamp"]))


def test_a_ninth_column_and_a_restart_after_a_stop(spark, scratch):
    landing, table = f"{scratch}/landing", ingest.RawTable(f"{scratch}/raw")
    write_file(landing, "a.csv", DAY1)
    ingest.ingest_new_files(spark, landing, table, report_malformed=True)
    # Made-up lines of a file with a ninth column; its last line repeats the old header.
    write_file(landing, "b.csv", [f"{DAY3[0]},guest", f'{DAY3[1]},"a, b"', HEADER], header=f"{HEADER},CustomerType")
    write_file(landing, "c.csv", ["8,D4,Z,1,2024-01-03 10:00:00,4,,UK"], header="some,other,header")
    ingest.ingest_new_files(spark, landing, table, report_malformed=True, added=["CustomerType"])
    # The run stops before it records its last batch as finished; the next run takes that batch again.
    commits = f"{table.progress}/sales/commits"
    for name in [f for f in os.listdir(commits) if f.lstrip(".").startswith("1")]:
        os.remove(f"{commits}/{name}")
    write_file(landing, "d.csv", DAY2)
    ingest.ingest_new_files(spark, landing, table, added=["CustomerType"])
    rows = ingest.read_raw_table(spark, table)
    assert rows.columns == [*ingest.SALES_FIELDS, "CustomerType", "tbl_dt", "source_file", "ingested_at"]
    assert sorted((r.InvoiceNo, r.CustomerType or "") for r in rows.collect()) == [
        ("1", ""), ("2", ""), ("3", ""), ("4", ""), ("5", ""), ("6", ""), ("7", "a, b"), ("7", "guest"), ("8", ""), ("InvoiceNo", ""),
    ]
    assert [r.line for r in spark.read.parquet(table.rejects_path).collect()] == [HEADER]


def test_moved_columns_are_found_by_name(spark, scratch):
    # Made-up files: one in the usual order, one with the country first and a column in between, with a faulty quantity.
    landing, table = f"{scratch}/landing", ingest.RawTable(f"{scratch}/raw")
    write_file(landing, "a.csv", DAY1)
    fault = "FR,21,A,web,X,two,2024-01-05 10:00:00,1.5,9"
    write_file(landing, "b.csv", ["FR,20,A,web,\"X, y\",2,2024-01-05 10:00:00,1.5,9", fault], header='country,InvoiceNo,"StockCode",Channel,Description,Quantity,InvoiceDate,UnitPrice,CustomerID')
    ingest.ingest_new_files(spark, landing, table, report_malformed=True)
    rows = {r.InvoiceNo: r for r in ingest.read_raw_table(spark, table).collect()}
    assert len(rows) == len(DAY1) + 2 and rows["1"].Channel is None
    assert tuple(rows["20"])[:4] == ("20", "A", "X, y", 2) and tuple(rows["20"])[5:9] == (1.5, "9", "FR", "web")
    assert [(r.line, r.reason) for r in spark.read.parquet(table.rejects_path).collect()] == [(fault, "bad_quantity")]


def test_folded_batches_are_read_no_more(spark, scratch):
    schema = "file_name string, StockCode string, Quantity int, UnitPrice double, InvoiceDate timestamp"
    store, rows = merge.HistoryStore(f"{scratch}/store"), []
    history = lambda: {(r.StockCode, r.tbl_dt): r.daily_sales for r in merge.read_history(spark, store).collect()}
    for k in range(8):
        day = None if k == 3 else dt.datetime(2024, 1, 1 + k % 3, 10)
        rows.append((f"f{k}.csv", f"P{k % 2}", k + 1, 1.5, day))
        merge.apply_batch(spark, store, spark.createDataFrame(rows, schema), fold_after=3)
    lines = spark.createDataFrame(rows, schema)
    assert history() == {(r.StockCode, r.tbl_dt): r.daily_sales for r in daily_history(lines).collect()}
    batches = merge.finished_batches(spark, store)
    assert len(batches) <= 3 and batches.stop > 9
    assert all(int(f.split("batch=")[1].split("/")[0]) in batches for f in merge.read_history(spark, store).inputFiles())
    # Files of folded batches are still known, and a fold that stopped before its commit does no harm.
    merge.apply_batch(spark, store, lines)
    merge._write(store, batches.stop, spark.createDataFrame([], merge.TOTALS_SCHEMA).drop("batch"), lines.select("file_name"))
    assert merge.finished_batches(spark, store) == batches
    merge.apply_batch(spark, store, spark.createDataFrame([("new.csv", "P0", 1, 2.0, None)], schema))
    assert history()["P0", None] == 2.0 and len(history()) == len({(r[1], r[4]) for r in rows}) + 1
