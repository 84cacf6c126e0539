"""The shape of the raw table kept current from new files alone.

Counts of distinct values cannot be added up, but their sketches can be merged.
One row per file holds its sketches and plain counts, so a new file costs one
look at its own lines, and the shape of the whole table one look at the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions import round_half_up, utc_date

SHAPES_SCHEMA = (
    "file_name string, rows bigint, return_lines bigint, first_date date, last_date date, products binary, distinct_days binary, countries binary"
)
# Sketches of 2^14 registers estimate within 1% two times out of three.
REGISTER_BITS = 14


def file_shapes(lines: DataFrame) -> DataFrame:
    """One row per file: lines, returns, first and last day, and sketches of codes, days and countries."""
    day = utc_date("InvoiceDate")
    sketch = lambda value: F.hll_sketch_agg(value, F.lit(REGISTER_BITS))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Quantity") < 0).alias("return_lines"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        sketch(F.col("StockCode")).alias("products"),
        sketch(F.unix_date(day)).alias("distinct_days"),
        sketch(F.col("Country")).alias("countries"),
    )


def add_files(spark: SparkSession, path: str, lines: DataFrame) -> None:
    """Add the files of ``lines`` that the table at ``path`` does not hold yet; a file comes with all its lines."""
    new = lines
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        new = lines.join(spark.read.schema(SHAPES_SCHEMA).parquet(path).select("file_name"), "file_name", "left_anti")
    file_shapes(new).write.mode("append").parquet(path)


def stored_dataset_shape(spark: SparkSession, path: str) -> DataFrame:
    """One row describing all files added so far, with estimated distinct counts."""
    distinct = lambda name: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name)), F.lit(0)).alias(name)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return spark.read.schema(SHAPES_SCHEMA).parquet(path).agg(
        total("rows").alias("rows"),
        distinct("products"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        distinct("distinct_days"),
        distinct("countries"),
        total("return_lines").alias("return_lines"),
        round_half_up(F.try_divide(total("return_lines"), total("rows")), 4).alias("returns_pct"),
    )
