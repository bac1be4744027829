"""Reading landed inputs with fixed schemas, and writing warehouse tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kantor import schemas


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed input table (``<root>/<name>.parquet``) with its fixed schema."""
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


class RawInputs:
    """The six landed inputs under one folder, read lazily with fixed schemas.

    With ``fetched_before`` the vendor feeds hold only rows fetched before that moment, and with
    ``files_before`` the stock files only those loaded before it.
    """

    def __init__(self, spark: SparkSession, root: str, fetched_before: str | None = None, files_before: str | None = None):
        self.spark = spark
        self.root = root
        self.before = {"fetched_at": fetched_before, "file_ts": files_before}

    def table(self, name: str) -> DataFrame:
        rows = read_raw(self.spark, self.root, name)
        for landed, moment in self.before.items():
            if moment is not None and landed in rows.columns:
                rows = rows.where(F.col(landed) < F.lit(moment).cast("timestamp_ntz"))
        return rows

    @property
    def currency_seed(self) -> DataFrame:
        return self.table("currency_seed")

    @property
    def stock_files(self) -> DataFrame:
        return self.table("stock_files")

    @property
    def price_bars(self) -> DataFrame:
        return self.table("price_bars")

    @property
    def indicator_values(self) -> DataFrame:
        return self.table("indicator_values")

    @property
    def rate_responses(self) -> DataFrame:
        return self.table("rate_responses")

    @property
    def extract_lines(self) -> DataFrame:
        return self.table("extract_lines")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to a table's schema, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty frame that still has all of the table's columns.

    The limit tells Spark that it is empty, so joins with it cost nothing.
    """
    return spark.createDataFrame([], schema).limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType, years: list[int] | None = None) -> DataFrame:
    """A written table (its schema's columns), or an empty one with the schema when nothing was written yet.

    ``years`` limits a table partitioned by year to those partitions.
    """
    try:
        rows = spark.read.parquet(path)
        if years is not None:
            rows = rows.where(F.col(PARTITION_COLUMN).isin(years))
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    except AnalysisException as exc:
        # Nothing written yet, or only empty appends so far.
        if any(tag in str(exc) for tag in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return empty_table(spark, schema)
        raise


# Fact tables are partitioned by the year of their date key, so readers filtering on
# dates (watermarks, the latest dates of a report) prune whole years.
PARTITION_COLUMN = "year"


def publish_unseen(spark: SparkSession, staged: DataFrame, fact_path: str, grain: list[str],
                   schema: StructType) -> DataFrame:
    """Append the staged rows whose grain the fact table does not hold yet.

    The staged frame must already be written (a staging table), so the anti join
    reads a stable input.  Re-running the publish after a failure appends only
    what is still missing, so no grain is ever published twice.  The table is
    partitioned by the year of its first date-key column in ``grain``; only the
    staged years are read, and large years are written by several tasks.
    """
    date_col = [c for c in grain if c.endswith("DateKey")][0]
    year = F.expr(f"{date_col} div 10000").cast("int")
    years = [r[0] for r in staged.select(year).distinct().collect()]  # a few dozen at most
    existing = read_table(spark, fact_path, schema, years).select(*grain)
    unseen = staged.join(existing, on=grain, how="left_anti")
    out = conform(unseen, schema).withColumn(PARTITION_COLUMN, year).hint("rebalance", PARTITION_COLUMN)
    out.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(fact_path)
    return read_table(spark, fact_path, schema)
