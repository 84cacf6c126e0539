"""Incremental loading of landed daily sales files into the raw sales table.

A landing folder receives one headed CSV file per day and feed. The loader is a
Structured Streaming query over that folder with ``trigger(availableNow=True)``:
each run takes every file not seen before, appends its lines to the raw table
partitioned by sale day, and stops. The file source's checkpoint remembers the
files taken, so a rerun with nothing new adds no row, a late file is appended
when it lands, a re-uploaded name is skipped, and a restart after a stop at any
point neither loses nor repeats a file (the Parquet file sink commits each
micro-batch exactly once through its metadata log).

Files are read as whole lines, without the first one of each file, and split
with the same CSV rules as :mod:`shelfwatch.sources.csv`, so both feeds share one
parser and malformed lines can be reported.

Feeds gain columns, and some move them. Each run first notes the headers of
new files, and every line is then read by the header of its own file. The table
and its progress stay as they are: rows of files without a column have NULL there.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from shelfwatch.functions import bounded_broadcast, utc_date
from shelfwatch.operators.history import SALES_FIELDS
from shelfwatch.sources.csv import faulty_lines, split_fields, type_sales_fields

# The eight fields as headers are compared with them, whatever their case.
FIELD_KEYS = [name.lower() for name in SALES_FIELDS]
RAW_COLUMNS = [*SALES_FIELDS, "tbl_dt", "source_file", "ingested_at"]
RAW_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate timestamp, "
    "UnitPrice double, CustomerID string, Country string, source_file string, ingested_at timestamp, tbl_dt date"
)

# A re-uploaded name must be skipped however late it comes back, so the file
# source keeps every name it has taken instead of forgetting them after a week.
SEEN_FILES_AGE = "36500d"
# Most file names sent to all tasks with the layout of their files.
MAX_BROADCAST_FILES = 100_000
# Tasks for each core that look up newly landed files; Spark's default is a task for each file.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4
# What opening a file counts for when files are dealt out to tasks. Each task writes a file for
# every sale day it meets, so with Spark's 4 MB many small files would give many more of them.
OPEN_COST = "spark.sql.files.openCostInBytes"
OPEN_COST_BYTES = 256 * 1024


# A separator and quote that never occur in text, so each line is read as one field.
WHOLE_LINES = {
    "header": "true",
    "sep": "\u0001",
    "quote": "\u0000",
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def landed_lines(reader: DataFrameReader | DataStreamReader, landing_dir: str) -> DataFrame:
    """(source_file, line) of every line but the first, whatever it says, of each file in a landing folder."""
    return (
        reader.schema("line string")
        .options(**WHOLE_LINES)
        .format("csv")
        .load(landing_dir)
        .select(F.col("_metadata.file_name").alias("source_file"), "line")
    )


def landed_lines_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The same as a stream of newly landed files."""
    return landed_lines(spark.readStream.option("maxFileAge", SEEN_FILES_AGE), landing_dir)


def run_to_end(spark: SparkSession, writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Run a query over everything landed so far and wait until it has finished.

    Landing folders gather many small files. They are looked up by a few tasks for
    every core instead of one for each file, and read by as few tasks as their size allows.
    """
    settings = {LISTING_TASKS: LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism, OPEN_COST: OPEN_COST_BYTES}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        query = writer.trigger(availableNow=True).start(path)
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return query


def add_lineage(rows: DataFrame, source_file=None) -> DataFrame:
    """Add tbl_dt (UTC sale day), ingested_at (load time) and source_file.

    ``source_file`` defaults to the name of the file each row was read from.
    """
    source = F.col("_metadata.file_name") if source_file is None else source_file
    return (
        rows.withColumn("tbl_dt", utc_date("InvoiceDate"))
        .withColumn("ingested_at", F.current_timestamp())
        .withColumn("source_file", source)
    )


def append_partitioned(sales: DataFrame, path: str) -> None:
    """Batch append to a Parquet table partitioned by tbl_dt.

    Readers of such a table should set ``mergeSchema`` so files written with
    added columns are read together. Keep batch appends and streaming ingest
    in separate tables: a streaming sink's log hides files written beside it.
    """
    sales.write.mode("append").partitionBy("tbl_dt").parquet(path)


def landed_headers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A stream of (source_file, extra, columns): what the header of each newly landed file says.

    ``extra`` names the columns beside the eight fields, in file order. ``columns``
    names all columns of a file whose header has each of the eight fields once, but
    not in their usual order; it is NULL for other files, which hold the eight fields
    first whatever their header says. A column without a name, or with the name of
    another column of the table, is called after its position. One task holds one
    file at a time.
    """
    files = spark.readStream.option("maxFileAge", SEEN_FILES_AGE).text(landing_dir, wholetext=True)
    header = F.regexp_replace(F.substring_index("value", "\n", 1), "[\r\ufeff]", "")
    taken = [c.lower() for c in RAW_COLUMNS]
    is_field = lambda name: F.lower(name).isin(FIELD_KEYS)

    def named(name: Column, at: Column) -> Column:
        return F.when((name == "") | F.lower(name).isin(taken), F.concat(F.lit("column_"), at.cast("string"))).otherwise(name)

    names, fields = F.col("_names"), F.transform(F.filter("_names", is_field), F.lower)
    complete = (F.size(fields) == len(SALES_FIELDS)) & (F.size(F.array_distinct(fields)) == len(SALES_FIELDS))
    usual = F.transform(F.slice(names, 1, len(SALES_FIELDS)), F.lower) == F.array(*[F.lit(key) for key in FIELD_KEYS])
    by_name = F.transform(names, lambda name, i: F.when(is_field(name), name).otherwise(named(name, i + 1)))
    after = F.transform(F.slice(names, len(SALES_FIELDS) + 1, 10_000), lambda name, i: named(name, i + len(SALES_FIELDS) + 1))
    return (
        files.select(
            F.col("_metadata.file_name").alias("source_file"),
            F.transform(F.split(header, ","), lambda name: F.btrim(name, F.lit('" '))).alias("_names"),
        )
        .withColumn("columns", F.when(complete & ~usual, by_name))
        .select("source_file", F.coalesce(F.filter("columns", lambda name: ~is_field(name)), after).alias("extra"), "columns")
    )


def feed_columns(headers: DataFrame) -> list[str]:
    """All column names after the eight fields, in the order files introduced them; case does not tell names apart."""
    each = headers.select("source_file", F.posexplode("extra").alias("at", "name"))
    first = each.groupBy(F.lower("name").alias("key")).agg(F.min(F.struct("source_file", "at", "name")).alias("first"))
    return [row.name for row in first.orderBy("first").select("first.name").collect()]


def _raw_columns(added: Sequence[str]) -> list[str]:
    """The eight fields, then added columns, then lineage."""
    return [*SALES_FIELDS, *added, *RAW_COLUMNS[len(SALES_FIELDS) :]]


def fields_by_header(lines: DataFrame, added: Sequence[str] = (), headers: DataFrame | None = None) -> DataFrame:
    """source_file, line and its fields as a struct of text, found by the header of the line's file; empty lines dropped.

    The struct has the eight fields and those in ``added``. ``headers`` are
    landed_headers; files it does not list have their columns in that order.
    """
    data = lines.filter(F.col("line") != "")
    widest = moved = None
    if headers is not None:
        widest, moved = headers.agg(F.max(F.size("extra")), F.count("columns")).first()
    if not moved and not (widest and added):
        return data.select("source_file", "line", split_fields(F.col("line"), added).alias("_f"))
    usual = F.array(*[F.lit(key) for key in FIELD_KEYS])
    in_order = F.concat(usual, F.array(*[F.lit(name.lower()) for name in added]).cast("array<string>"))
    names = F.coalesce(F.transform("columns", F.lower), F.concat(usual, F.transform("extra", F.lower)))
    by_file = bounded_broadcast(headers.select("source_file", names.alias("_names")), MAX_BROADCAST_FILES)
    # The line is split by position, then each column is taken from where its file has it.
    places = [f"_extra{i}" for i in range(max(len(added), widest or 0))]
    values = F.array(*[F.col(f"_values.`{place}`") for place in [*SALES_FIELDS, *places]])
    value = lambda name: F.get(values, (F.array_position("_names", name.lower()) - 1).cast("int"))
    return (
        data.join(by_file, "source_file", "left")
        .select("source_file", "line", F.coalesce("_names", in_order).alias("_names"), split_fields(F.col("line"), places).alias("_values"))
        .select("source_file", "line", F.struct(*[value(name).alias(name) for name in [*SALES_FIELDS, *added]]).alias("_f"))
    )


def sales_rows_from_lines(lines: DataFrame, added: Sequence[str] = (), headers: DataFrame | None = None) -> DataFrame:
    """Typed sales rows with lineage from (source_file, line), each read by the header of its file."""
    fields = fields_by_header(lines, added, headers).select("source_file", "_f.*")
    return add_lineage(type_sales_fields(fields), F.col("source_file")).select(*_raw_columns(added))


def malformed_from_lines(lines: DataFrame, added: Sequence[str] = (), headers: DataFrame | None = None) -> DataFrame:
    """(source_file, line, n_fields, reason) of data lines that fit neither the eight fields nor those with ``added``."""
    return faulty_lines(fields_by_header(lines, added, headers), added, F.col("_f"))


@dataclass(frozen=True)
class RawTable:
    """Where a raw sales table and its ingest progress live.

    ``root`` holds generations ``gen=<n>``, each with its data folder and the
    checkpoints of the queries that fill it. Rebuilding starts a new
    generation, so the table and its progress are replaced together; nothing is
    deleted by the library.
    """

    root: str
    generation: int = 0

    @property
    def path(self) -> str:
        return f"{self.root}/gen={self.generation}/data"

    @property
    def progress(self) -> str:
        return f"{self.root}/gen={self.generation}/progress"

    @property
    def headers_path(self) -> str:
        return f"{self.root}/gen={self.generation}/headers"

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/gen={self.generation}/malformed"

    def next_generation(self) -> "RawTable":
        return RawTable(self.root, self.generation + 1)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def current_table(spark: SparkSession, root: str) -> RawTable:
    """The latest generation present under ``root`` (generation 0 if none)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return RawTable(root, 0)
    gens = [
        int(s.getPath().getName().split("=", 1)[1])
        for s in fs.listStatus(hpath)
        if s.isDirectory() and s.getPath().getName().startswith("gen=")
    ]
    return RawTable(root, max(gens) if gens else 0)


def ingest_new_files(
    spark: SparkSession, landing_dir: str, table: RawTable, report_malformed: bool = False, added: Sequence[str] = ()
) -> None:
    """Append every file of ``landing_dir`` not taken before, then stop.

    Blocks until the run has finished, so later steps never read a half
    loaded table. Columns that files have beside the eight fields are kept under
    the names of their headers. With ``report_malformed`` the lines that do not fit the
    eight-field schema are appended to the table's malformed-lines folder by a second
    query with its own progress. ``added`` names further columns, for files that
    land between the look at the headers and the load.
    """
    seen = landed_headers(spark, landing_dir).writeStream.format("parquet").option("checkpointLocation", f"{table.progress}/headers")
    run_to_end(spark, seen, table.headers_path)
    headers = spark.read.schema("source_file string, extra array<string>, columns array<string>").parquet(table.headers_path)
    known = feed_columns(headers)
    added = [*known, *[c for c in added if c.lower() not in {k.lower() for k in known}]]
    lines = landed_lines_stream(spark, landing_dir)
    sales = (
        sales_rows_from_lines(lines, added, headers)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{table.progress}/sales")
        .partitionBy("tbl_dt")
    )
    run_to_end(spark, sales, table.path)
    if report_malformed:
        bad = (
            malformed_from_lines(landed_lines_stream(spark, landing_dir), added, headers)
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{table.progress}/malformed")
        )
        run_to_end(spark, bad, table.rejects_path)


def read_raw_table(spark: SparkSession, table: RawTable) -> DataFrame:
    """The raw sales table: the eight fields, columns added later, tbl_dt, source_file and ingested_at.

    Only files committed by the streaming sink are read.
    """
    if not _path_exists(spark, table.path):
        return spark.createDataFrame([], RAW_SCHEMA).select(*RAW_COLUMNS)
    rows = spark.read.option("mergeSchema", "true").parquet(table.path)
    return rows.select(*_raw_columns([c for c in rows.columns if c not in RAW_COLUMNS]))


def raw_table_status(spark: SparkSession, table: RawTable) -> DataFrame:
    """One row: the table's row count (NULL if absent) and whether ingest progress exists."""
    present = _path_exists(spark, table.path)
    progress = _path_exists(spark, table.progress)
    if present:
        counted = read_raw_table(spark, table).agg(F.count(F.lit(1)).alias("n_rows"))
    else:
        counted = spark.range(1).select(F.lit(None).cast("bigint").alias("n_rows"))
    return counted.select(
        F.lit(table.path).alias("table_path"),
        F.lit(present).alias("table_present"),
        "n_rows",
        F.lit(progress).alias("progress_present"),
    )


def rebuild_raw_table(spark: SparkSession, landing_dir: str, root: str, dry_run: bool = True) -> tuple[DataFrame, RawTable]:
    """Reset the raw table and its progress, then re-ingest every landed file once.

    The dry run only reports (row count, progress present) of the current
    generation. Otherwise a new generation is started, so the old table and
    its progress are set aside together, and the landing folder is ingested
    into it from scratch.
    """
    current = current_table(spark, root)
    report = raw_table_status(spark, current)
    if dry_run:
        return report, current
    fresh = current.next_generation()
    report = spark.createDataFrame(report.collect(), report.schema)  # one row
    ingest_new_files(spark, landing_dir, fresh)
    return report, fresh
