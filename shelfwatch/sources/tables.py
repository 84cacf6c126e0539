"""Reading input tables and writing derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def overwrite_table(
    df: DataFrame,
    name: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    bucket_by: tuple[int, str] | None = None,
) -> DataFrame:
    """Replace a catalog table's rows and schema, creating its database if needed.

    ``name`` may be qualified as ``db.table``. ``bucket_by`` = (buckets, column)
    stores the rows hash-bucketed on that column, so later aggregates and joins
    on it read co-partitioned data without a shuffle. Returns the table as a
    DataFrame.
    """
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    writer = df.write.mode("overwrite").format(fmt).option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(bucket_by[0], bucket_by[1]).sortBy(bucket_by[1])
    writer.saveAsTable(name)
    return spark.table(name)


def table_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per distinct name: whether the table exists and its row count (NULL if absent).

    The counts of all present tables run as one Spark job over a union of
    one-row aggregates.
    """
    seen: list[str] = []
    for n in names:
        if n not in seen:
            seen.append(n)
    parts = []
    for n in seen:
        if spark.catalog.tableExists(n):
            part = spark.table(n).agg(F.count(F.lit(1)).alias("n_rows"))
            parts.append(part.select(F.lit(n).alias("table_name"), F.lit(True).alias("present"), "n_rows"))
        else:
            parts.append(
                spark.range(1).select(
                    F.lit(n).alias("table_name"), F.lit(False).alias("present"), F.lit(None).cast("bigint").alias("n_rows")
                )
            )
    if not parts:
        return spark.createDataFrame([], "table_name string, present boolean, n_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
