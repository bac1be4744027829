"""Currency dimension load.

Currency files are applied in file order.  A code is trimmed and upper-cased
and must be three letters; a code already in the dimension, or repeated in a
file, is not inserted again, and its first row gives the name.  The new codes
of a file get keys continuing from the largest key so far, in ascending code
order, so running the load again on the same files changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kantor import schemas
from kantor.functions import clean_text, norm_key
from kantor.sources.tables import conform, read_table

CODE_PATTERN = "^[A-Z]{3}$"


def split_currency_rows(seed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid currency rows (code normalised) and rejected rows with a reason."""
    rows = seed.dropDuplicates(["batch_id", "file_name", "line_no"]).withColumn("_code", norm_key("CurrencyCode"))
    ok = F.coalesce(F.col("_code").rlike(CODE_PATTERN), F.lit(False))
    good = rows.where(ok).select(
        "batch_id", "line_no", F.col("_code").alias("CurrencyCode"),
        clean_text("CurrencyName").alias("CurrencyName"),
    )
    bad = rows.where(~ok).select(
        "batch_id", "file_name", "line_no", "CurrencyName", "CurrencyCode",
        F.lit("invalid_code").alias("reason"),
    )
    return good, bad


def load_currencies(seed: DataFrame, existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Return (dimension after the load, rejected rows).

    The dimension holds at most one row per three-letter code (at most 26^3
    rows), so ranking the new codes in one window is bounded.
    """
    good, bad = split_currency_rows(seed)
    first = good.groupBy("CurrencyCode").agg(
        F.min(F.struct("batch_id", "line_no", "CurrencyName")).alias("_first")
    ).select("CurrencyCode", F.col("_first.batch_id").alias("_batch"),
             F.col("_first.CurrencyName").alias("CurrencyName"), F.lit(None).cast("int").alias("CurrencyKey"))
    if existing is not None:
        first = first.join(existing.select("CurrencyCode"), "CurrencyCode", "left_anti")
        first = first.unionByName(
            conform(existing, schemas.DIM_CURRENCY).withColumn("_batch", F.lit(None).cast("long"))
        )
    base = F.coalesce(F.max("CurrencyKey").over(Window.partitionBy()), F.lit(0))
    rank = F.row_number().over(Window.partitionBy(F.col("CurrencyKey").isNull()).orderBy("_batch", "CurrencyCode"))
    dim = first.withColumn("CurrencyKey", F.coalesce(F.col("CurrencyKey"), base + rank).cast("int"))
    dim = conform(dim, schemas.DIM_CURRENCY)
    return dim, bad


def run_currency_load(spark: SparkSession, seed: DataFrame, dim_path: str, reject_path: str) -> DataFrame:
    """Append unseen codes to the currency table at ``dim_path`` and log rejected rows."""
    existing = read_table(spark, dim_path, schemas.DIM_CURRENCY)
    dim, bad = load_currencies(seed, existing)
    new = dim.join(existing.select("CurrencyCode"), "CurrencyCode", "left_anti")
    bad.write.option("header", True).option("quoteAll", True).csv(reject_path)
    conform(new, schemas.DIM_CURRENCY).write.mode("append").parquet(dim_path)
    return spark.read.schema(schemas.DIM_CURRENCY).parquet(dim_path)
