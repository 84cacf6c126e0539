"""Headed daily sales CSV files: reading, parsing raw lines, validation and splitting.

The eight fields are read as text with a declared schema (never inferred) and
then typed with strict patterns, so a value that does not parse becomes NULL
instead of failing the job or being guessed at:

* Quantity: an optional minus sign and digits within the 32-bit range;
* UnitPrice: a decimal numeral with optional minus sign, fraction and exponent;
* InvoiceDate: ``yyyy-MM-dd HH:mm:ss``, read as UTC.

Quoting follows the usual CSV rule: a field that starts with a double quote
runs to the closing quote, and a doubled quote inside it is one quote. An
unquoted empty field is NULL; a quoted empty field (``""``) is the empty
string, which is how the writer here keeps NULL and empty text apart.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions import utc_date
from shelfwatch.operators.history import SALES_FIELDS

log = logging.getLogger("shelfwatch.files")

TEXT_SCHEMA = ", ".join(f"{name} string" for name in SALES_FIELDS)
SALES_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity int, "
    "InvoiceDate timestamp, UnitPrice double, CustomerID string, Country string"
)

INTEGER_PATTERN = r"^-?[0-9]+$"
NUMBER_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Options shared by every CSV read and write: comma separated, double-quoted,
# inner quotes doubled, white space kept as it is, an unquoted empty field NULL.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
# Reading: the parser itself reports an unquoted empty field as NULL and a
# quoted one as emptyValue; a nullValue that never occurs in text (the NUL
# character) keeps the quoted empty string from being turned into NULL too.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}

# One field of a CSV line and the comma before it. Possessive quantifiers keep
# long quoted fields from exhausting the stack.
_FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def parse_integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a UTC instant, independent of the session time zone."""
    with_zone = F.concat(text, F.lit(" +0000"))
    return F.when(text.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(with_zone, F.lit(TIMESTAMP_FORMAT + " Z")))


def type_sales_fields(text_fields: DataFrame) -> DataFrame:
    """Type the three typed fields of the eight; a value that does not parse becomes NULL."""
    typed = {
        "Quantity": parse_integer(F.col("Quantity")),
        "UnitPrice": parse_number(F.col("UnitPrice")),
        "InvoiceDate": parse_timestamp(F.col("InvoiceDate")),
    }
    return text_fields.withColumns(typed)


def field_count(line: Column) -> Column:
    """Number of comma-separated fields of a CSV line, quoted commas not counted."""
    return F.regexp_count(F.concat(F.lit(","), line), F.lit(_FIELD))


def split_fields(line: Column, added: Sequence[str] = ()) -> Column:
    """The first eight fields of a line, and those named in ``added`` after them, as a struct of text (missing ones NULL)."""
    return F.from_csv(line, ", ".join([TEXT_SCHEMA, *[f"`{name}` string" for name in added]]), CSV_READ_OPTIONS)


def data_lines(text: DataFrame) -> DataFrame:
    """Data lines of raw files held as (file_name, line_no, line): no header, no empty line."""
    return text.filter((F.col("line_no") > 1) & (F.col("line") != ""))


def parse_sales_lines(text: DataFrame) -> DataFrame:
    """Sales rows from raw file lines (file_name, line_no, line).

    Each data line gives one row of the eight typed fields plus file_name and
    line_no. A line with more than eight fields keeps the first eight; one with
    fewer gets NULL for the missing ones.
    """
    fields = data_lines(text).select("file_name", "line_no", split_fields(F.col("line")).alias("_f"))
    return type_sales_fields(fields.select("file_name", "line_no", "_f.*")).select(
        *SALES_FIELDS, "file_name", "line_no"
    )


def faulty_lines(lines: DataFrame, added: Sequence[str] = (), fields: Column | None = None) -> DataFrame:
    """The rows whose ``line`` does not fit the eight-field schema, with n_fields and the first failing reason.

    Reasons, tested in order: 'field_count' (other than eight fields, or eight and those ``added``),
    'bad_quantity', 'bad_price', 'bad_timestamp' (a non-empty value that does
    not parse). ``fields`` is the struct of the line's fields, if it is known already.
    """

    def bad(raw: Column, parsed: Column) -> Column:
        value = F.nullif(raw, F.lit(""))
        return value.isNotNull() & parsed.isNull()

    quantity, price, stamp = F.col("_f.Quantity"), F.col("_f.UnitPrice"), F.col("_f.InvoiceDate")
    reason = (
        F.when(~F.col("n_fields").isin(len(SALES_FIELDS), len(SALES_FIELDS) + len(added)), F.lit("field_count"))
        .when(bad(quantity, parse_integer(quantity)), F.lit("bad_quantity"))
        .when(bad(price, parse_number(price)), F.lit("bad_price"))
        .when(bad(stamp, parse_timestamp(stamp)), F.lit("bad_timestamp"))
    )
    fields = split_fields(F.col("line")) if fields is None else fields
    return lines.withColumns({"n_fields": field_count(F.col("line")).cast("int"), "_f": fields}).withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("_f")


def malformed_csv_lines(text: DataFrame) -> DataFrame:
    """Faulty data lines of raw files held as (file_name, line_no, line)."""
    return faulty_lines(data_lines(text)).select("file_name", "line_no", "n_fields", "reason")


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of headed daily sales CSV files with the fixed eight-field schema.

    Adds ``source_file``, the name of the file each row came from.
    """
    raw = (
        spark.read.schema(TEXT_SCHEMA)
        .options(**CSV_READ_OPTIONS, header="true")
        .csv(path)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )
    return type_sales_fields(raw)


def split_by_date(lines: DataFrame, out_dir: str, compression: str = "gzip") -> int:
    """Write one headed CSV per sale day (UTC) with the eight sales fields.

    Lines without a sale time are dropped. Each day's lines go to one file in
    ``<out_dir>/sale_date=<day>/``; shuffling on the day keeps a day in a single
    task, and values are quoted so commas, quotes, tabs and surrounding spaces
    survive. Files are compressed, as plain text takes several times the space;
    ``compression="none"`` leaves them plain. Returns and logs the number of days written.
    """
    dated = lines.select(*SALES_FIELDS).withColumn("sale_date", utc_date("InvoiceDate")).filter(
        F.col("sale_date").isNotNull()
    )
    (
        dated.repartition("sale_date")
        .write.mode("errorifexists")
        .partitionBy("sale_date")
        .options(**CSV_OPTIONS, header="true", timestampFormat=TIMESTAMP_FORMAT, timeZone="UTC", emptyValue='""')
        .csv(out_dir, compression=compression)
    )
    # Count the day folders from the file listing; no data is read back.
    written = lines.sparkSession.read.text(out_dir).inputFiles()
    days = len({path.split("sale_date=", 1)[1].split("/", 1)[0] for path in written})
    log.info("days_written=%d folder=%s", days, out_dir)
    return days


def read_split_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read back files written by :func:`split_by_date`: sale_date plus the eight fields."""
    raw = (
        spark.read.schema(TEXT_SCHEMA + ", sale_date date")
        .options(**CSV_READ_OPTIONS, header="true")
        .csv(out_dir)
    )
    return type_sales_fields(raw).select("sale_date", *SALES_FIELDS)
