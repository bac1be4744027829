"""Readers for delivered files: currency and stock CSV files and semicolon extract files.

They produce the same row shapes as the landed tables (``currency_seed``,
``stock_files``, ``extract_lines``), so the loads run unchanged on either.
Every read names its schema; nothing is inferred.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kantor import schemas
from kantor.sources.quoted import read_quoted_records
from kantor.sources.tables import conform

CURRENCY_CSV = StructType([StructField("CurrencyName", StringType()), StructField("CurrencyCode", StringType())])
STOCK_CSV = ", ".join(f"{c} string" for c in schemas.STOCK_FILE_COLUMNS)
# Values between semicolons, each quoted as a whole (a quote inside is doubled) or free of quotes.
STOCK_RECORD = r'''\A(?:"[^"]*+(?:""[^"]*+)*+"|[^";\r\n]*+)(?:;(?:"[^"]*+(?:""[^"]*+)*+"|[^";\r\n]*+))*+\z'''


def _numbered(df: DataFrame, first_line: int) -> DataFrame:
    """Number rows of each file in read order, starting at ``first_line``.

    A delivered file is read in order; rows are numbered per file, which keeps
    each file's lines in one window partition (a file, not a table).
    """
    order = F.monotonically_increasing_id()
    return df.withColumn("_order", order).withColumn(
        "line_no", (F.row_number().over(Window.partitionBy("file_name").orderBy("_order")) + first_line - 1).cast("int")
    ).drop("_order")


def read_currency_csv(spark: SparkSession, path: str, batch_id: int, encoding: str = "UTF-8") -> DataFrame:
    """A comma-separated currency file with a header and no quoting, in the ``currency_seed`` shape; a malformed line is an error."""
    raw = (spark.read.schema(CURRENCY_CSV).option("header", True).option("quote", "").option("encoding", encoding)
           .option("mode", "FAILFAST").csv(path).withColumn("file_name", F.element_at(
               F.split(F.input_file_name(), "/"), -1)))
    rows = _numbered(raw, 2).withColumn("batch_id", F.lit(batch_id).cast("long"))
    return conform(rows, schemas.CURRENCY_SEED)


def read_stock_csv(spark: SparkSession, path: str, batch_id: int, loaded_at: dt.datetime) -> DataFrame:
    """A semicolon-separated, double-quoted stock file with nine columns, in the ``stock_files`` shape; a malformed record is an error.

    Values may hold line feeds; a large file is still read by many tasks.
    """
    record = F.when(F.col("record").rlike(STOCK_RECORD), F.col("record")).otherwise(
        F.raise_error(F.concat(F.lit("malformed record in "), "file_name")))
    options = {"sep": ";", "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST"}
    raw = read_quoted_records(spark, path).select("file_name", F.from_csv(record, STOCK_CSV, options).alias("row")).select("file_name", "row.*")
    rows = raw.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn(
        "file_ts", F.lit(loaded_at).cast("timestamp_ntz"))
    return conform(rows, schemas.STOCK_FILES)


def read_extract_files(spark: SparkSession, path: str, layout: str, first_file_id: int) -> DataFrame:
    """Raw lines of extract files (header included, line 1), in the ``extract_lines`` shape.

    Each file under ``path`` gets its own id, from ``first_file_id`` in file-name order.
    """
    raw = spark.read.text(path).withColumnRenamed("value", "line").withColumn(
        "file_name", F.element_at(F.split(F.input_file_name(), "/"), -1))
    # One row per file: bounded by the number of delivered files.
    ids = raw.select("file_name").distinct().withColumn(
        "file_id", (F.row_number().over(Window.orderBy("file_name")) + first_file_id - 1).cast("long"))
    rows = _numbered(raw, 1).join(F.broadcast(ids), "file_name").withColumn("layout", F.lit(layout))
    return conform(rows, schemas.EXTRACT_LINES)


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Register warehouse tables as temporary views so reports can be written in SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
