"""Keeping a stored daily history current from batches of newly landed files.

Layout under ``root``:

* ``totals/batch=<n>/tbl_dt=<d>``: the product-days that batch n changed, each
  with its total over all valid lines received up to then;
* ``files/batch=<n>``: names of the files in batch n;
* ``commits/``: one row per finished batch, and whether it holds the whole store.

The history holds each product-day's total from the latest finished batch that
changed it. Every so many batches, one is written that holds all totals and file
names; nothing before it is listed or read again, so reading costs the same after
a thousand batches as after one. The folders before it are left to the owner of
the store. A batch counts only once its commit row is written, as the last
step, so a run that stopped half way leaves nothing behind: the next run takes
the same number and overwrites what was left. Batches are applied by one run at
a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions import exact_sum
from shelfwatch.operators.history import clean_sales_lines
from shelfwatch.sources.paths import work_root

TOTALS_SCHEMA = "StockCode string, total double, batch bigint, tbl_dt date"


@dataclass(frozen=True)
class HistoryStore:
    root: str

    @property
    def totals(self) -> str:
        return f"{self.root}/totals"

    @property
    def files(self) -> str:
        return f"{self.root}/files"

    @property
    def commits(self) -> str:
        return f"{self.root}/commits"


# A batch with the whole store follows after so many others.
FOLD_AFTER = 20


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def finished_batches(spark: SparkSession, store: HistoryStore) -> range:
    """Numbers of the batches that make up the store: the latest whole one and those after it."""
    if not _exists(spark, store.commits):
        return range(1, 1)
    commits = spark.read.schema("batch bigint, whole boolean").parquet(store.commits)
    last, whole = commits.agg(F.max("batch"), F.max(F.when(F.col("whole"), F.col("batch")))).first()
    return range(whole or 1, (last or 0) + 1)


def _read(spark: SparkSession, path: str, schema: str, batches: range) -> DataFrame:
    """The rows that these batches wrote under path."""
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/batch={n}" for n in batches])


def processed_files(spark: SparkSession, store: HistoryStore, batches: range | None = None) -> DataFrame:
    """Names of the files in finished batches."""
    batches = finished_batches(spark, store) if batches is None else batches
    return _read(spark, store.files, "file_name string, batch bigint", batches).select("file_name")


def _current(totals: DataFrame) -> DataFrame:
    return totals.groupBy("StockCode", "tbl_dt").agg(F.max_by("total", "batch").alias("total"))


def write_batch(spark: SparkSession, store: HistoryStore, batch_lines: DataFrame) -> int | None:
    """Write the totals and file names of a batch; return its number, or None if no file is new."""
    batches = finished_batches(spark, store)
    fresh = batch_lines.join(processed_files(spark, store, batches), "file_name", "left_anti")
    if fresh.isEmpty():
        return None
    work_root(spark)
    received = (
        clean_sales_lines(fresh)
        .groupBy("StockCode", "tbl_dt")
        .agg(exact_sum("line_revenue").alias("total"))
        .checkpoint(eager=True)
    )
    # The days touched, at most one value per calendar day, prune the stored totals to their folders.
    days = [r.tbl_dt for r in received.select("tbl_dt").distinct().collect()]
    stored = _read(spark, store.totals, TOTALS_SCHEMA, batches).filter(F.col("tbl_dt").isin([d for d in days if d is not None]) | F.col("tbl_dt").isNull())
    both = _current(stored).withColumn("new", F.lit(False)).unionByName(received.withColumn("new", F.lit(True)))
    changed = (
        both.groupBy("StockCode", "tbl_dt")
        .agg(exact_sum("total").alias("total"), F.max("new").alias("new"))
        .filter("new")
        .drop("new")
    )
    _write(store, batches.stop, changed, fresh.select("file_name").distinct())
    return batches.stop


def _write(store: HistoryStore, batch: int, totals: DataFrame, files: DataFrame) -> None:
    whole = {"partitionOverwriteMode": "static"}
    # One file per day, however many tasks the sums came from.
    totals.repartition("tbl_dt").write.mode("overwrite").options(**whole).partitionBy("tbl_dt").parquet(f"{store.totals}/batch={batch}")
    files.write.mode("overwrite").options(**whole).parquet(f"{store.files}/batch={batch}")


def commit_batch(spark: SparkSession, store: HistoryStore, batch: int, whole: bool = False) -> None:
    """Make a written batch count; ``whole`` if it holds the whole store."""
    spark.range(batch, batch + 1, 1, 1).select(F.col("id").alias("batch"), F.lit(whole).alias("whole")).write.mode("append").parquet(store.commits)


def fold_batches(spark: SparkSession, store: HistoryStore) -> None:
    """Write the whole store as one more batch, with which all reading starts from then on."""
    batches = finished_batches(spark, store)
    if len(batches) > 1:
        _write(store, batches.stop, _current(_read(spark, store.totals, TOTALS_SCHEMA, batches)), processed_files(spark, store, batches))
        commit_batch(spark, store, batches.stop, whole=True)


def apply_batch(spark: SparkSession, store: HistoryStore, batch_lines: DataFrame, fold_after: int = FOLD_AFTER) -> None:
    """Upsert the product-days touched by a batch of raw lines (with file_name); known files are skipped."""
    batch = write_batch(spark, store, batch_lines)
    if batch is not None:
        commit_batch(spark, store, batch)
        if len(finished_batches(spark, store)) > fold_after:
            fold_batches(spark, store)


def read_history(spark: SparkSession, store: HistoryStore) -> DataFrame:
    totals = _read(spark, store.totals, TOTALS_SCHEMA, finished_batches(spark, store))
    return _current(totals).select("StockCode", "tbl_dt", F.col("total").alias("daily_sales"))
