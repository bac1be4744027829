"""Type-2 slowly changing stock dimension.

Stock files apply in ``file_ts`` order.  Instead of replaying files one by
one, the merge is computed for all files at once: within a symbol, the
tracked attributes of the active version always equal those of the symbol's
previous accepted row (a row that matches the active version changes nothing,
so afterwards the two still agree).  A row therefore starts a new version
exactly when its IndustryName, SectorName or BusinessSummary differs from the
previous accepted row of the same symbol, which is a ``lag`` over each
symbol's rows.  A symbol's rows are bounded by the number of files.

Keys are consecutive in (file order, symbol) order, continuing from the
largest existing key; see ``kantor.operators.keys``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kantor import schemas
from kantor.functions import VALID_FROM_FIRST, VALID_TO_OPEN, clean_text, norm_key, ts_literal
from kantor.operators.keys import number_rows
from kantor.sources.tables import conform, read_table

TRACKED = ["IndustryName", "SectorName", "BusinessSummary"]
KEY_COLUMNS = ["StockSymbol", "BloombergTicker", "YahooTicker", "StockCurrency"]
TEXT_COLUMNS = ["StockName", "CountryName", "IndustryName", "SectorName", "BusinessSummary"]
# Widths checked before a row may enter the dimension (characters).
MERGE_WIDTHS = {"StockSymbol": 50, "BloombergTicker": 50, "YahooTicker": 50, "StockName": 100,
                "BusinessSummary": 4000}
# A stock file is identified by its number, name and load time, applied in load-time order.
FILE = ["batch_id", "file_name", "file_ts"]
FILE_ORDER = ["file_ts", "batch_id", "file_name"]


def normalized_stock_rows(files: DataFrame) -> DataFrame:
    """Stock file rows with identifiers trimmed and upper-cased, other text trimmed, null as ''."""
    return files.select(
        "batch_id", "file_name", "file_ts",
        *[F.coalesce(norm_key(c), F.lit("")).alias(c) for c in KEY_COLUMNS],
        *[clean_text(c).alias(c) for c in TEXT_COLUMNS],
    )


def split_stock_rows(files: DataFrame, currencies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): one accepted row per file and symbol; rejected rows carry a reason.

    A symbol is rejected for a file when its distinct rows differ, when its
    currency is not in the dimension, or when a text exceeds its width.
    """
    # Every later step groups or orders rows within a symbol: one shuffle by symbol serves them all.
    rows = normalized_stock_rows(files).repartition("StockSymbol").dropDuplicates(
        [*FILE, *schemas.STOCK_FILE_COLUMNS])
    per_symbol = Window.partitionBy(*FILE, "StockSymbol")
    rows = rows.withColumn("_variants", F.count(F.lit(1)).over(per_symbol))
    cur = F.broadcast(currencies.select(F.col("CurrencyCode").alias("StockCurrency"),
                                        F.col("CurrencyKey").alias("StockCurrencyKey")))
    rows = rows.join(cur, "StockCurrency", "left")
    too_long = [F.when(F.length(c) > w, F.lit(c)) for c, w in MERGE_WIDTHS.items()]
    rows = rows.withColumn("_long_column", F.coalesce(*too_long))
    reason = (
        F.when(F.col("_variants") > 1, F.lit("conflicting_rows"))
        .when(F.col("StockCurrencyKey").isNull(), F.lit("unknown_currency"))
        .when(F.col("_long_column").isNotNull(), F.lit("too_long"))
    )
    rows = rows.withColumn("reason", reason)
    accepted = rows.where(F.col("reason").isNull()).drop("reason", "_variants", "_long_column")
    rejected = rows.where(F.col("reason").isNotNull()).select(
        "batch_id", "file_name", "file_ts", *schemas.STOCK_FILE_COLUMNS, "reason",
        F.when(F.col("reason") == "too_long", F.col("_long_column")).alias("column"),
    )
    return accepted, rejected


def merge_stock_dimension(files: DataFrame, currencies: DataFrame, existing: DataFrame | None = None,
                          last_key: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply stock files to the dimension; return (all versions, rejected rows).

    With ``existing`` the files are applied on top of a stored dimension: its
    active versions seed the comparison and new keys continue after its largest
    key.  Files must then be newer than those already applied.  ``existing`` may hold only the
    symbols that the files name, if ``last_key`` gives the largest key of all.
    """
    accepted, rejected = split_stock_rows(files, currencies)
    rows = accepted.select(
        "StockSymbol", "BloombergTicker", "YahooTicker", "StockName", "StockCurrencyKey", "CountryName",
        *TRACKED, *FILE,
        F.lit(False).alias("_seed"), F.lit(None).cast("int").alias("StockKey"),
        F.lit(None).cast("timestamp_ntz").alias("_seed_from"),
    )
    start_key = 1
    if existing is not None:
        seeds = existing.where("ActiveFlag").select(
            "StockSymbol", "BloombergTicker", "YahooTicker", "StockName", "StockCurrencyKey", "CountryName",
            *TRACKED, F.lit(None).cast("long").alias("batch_id"), F.lit(None).cast("string").alias("file_name"),
            F.lit("0001-01-01 00:00:00").cast("timestamp_ntz").alias("file_ts"),
            F.lit(True).alias("_seed"), "StockKey", F.col("ValidFromDate").alias("_seed_from"),
        )
        rows = seeds.unionByName(rows)
        top = last_key if last_key is not None else existing.agg(F.max("StockKey")).first()[0]
        start_key = (top or 0) + 1

    by_symbol = Window.partitionBy("StockSymbol").orderBy(*FILE_ORDER)
    prev = F.lag(F.struct(*TRACKED)).over(by_symbol)
    starts = rows.withColumn("_prev", prev).where(
        F.col("_seed") | F.col("_prev").isNull() | (F.col("_prev") != F.struct(*TRACKED))
    ).drop("_prev")

    new_versions = number_rows(
        starts.where(~F.col("_seed")).drop("StockKey"), [*FILE_ORDER, "StockSymbol"], "StockKey",
        start=start_key,
    )
    versions = starts.where(F.col("_seed")).unionByName(new_versions)
    by_symbol = Window.partitionBy("StockSymbol").orderBy(*FILE_ORDER)
    next_start = F.lead("file_ts").over(by_symbol)
    is_first = F.lag("file_ts").over(by_symbol).isNull()
    valid_from = (
        F.when(F.col("_seed"), F.col("_seed_from"))
        .when(is_first, ts_literal(VALID_FROM_FIRST))
        .otherwise(F.col("file_ts"))
    )
    versions = versions.select(
        "*",
        valid_from.alias("ValidFromDate"),
        F.coalesce(next_start - F.expr("INTERVAL 1 SECOND"), ts_literal(VALID_TO_OPEN)).alias("ValidToDate"),
        next_start.isNull().alias("ActiveFlag"),
    )
    dim = conform(versions, schemas.DIM_STOCK)
    if existing is not None:
        dim = conform(existing.where(~F.col("ActiveFlag")), schemas.DIM_STOCK).unionByName(dim)
    return dim, rejected


def stock_dimension(files: DataFrame, currencies: DataFrame) -> DataFrame:
    """All versions built from the given stock files (a convenience for reports)."""
    return merge_stock_dimension(files, currencies)[0]


def dimension_problems(dim: DataFrame) -> DataFrame:
    """Symbols breaking the SCD2 rules: not exactly one active version, or overlapping validity."""
    by_symbol = Window.partitionBy("StockSymbol").orderBy("ValidFromDate")
    overlaps = dim.withColumn("_next_from", F.lead("ValidFromDate").over(by_symbol)).where(
        F.col("_next_from") <= F.col("ValidToDate")
    ).select("StockSymbol", F.lit("overlapping_validity").alias("problem"))
    actives = dim.groupBy("StockSymbol").agg(F.sum(F.col("ActiveFlag").cast("int")).alias("_active")).where(
        "_active <> 1"
    ).select("StockSymbol", F.lit("active_versions").alias("problem"))
    return overlaps.unionByName(actives).distinct()


def run_stock_merge(spark: SparkSession, files: DataFrame, currencies: DataFrame, out_path: str,
                    reject_path: str, existing_path: str | None = None, applied_path: str | None = None) -> DataFrame:
    """Write the whole new dimension to ``out_path`` (never the path it reads) and the rejects.

    ``applied_path`` keeps the list of files that have been applied; those are skipped, so
    delivering an old file again changes nothing.
    """
    if applied_path is not None:
        files = files.join(read_table(spark, applied_path, StructType([schemas.STOCK_FILES[c] for c in FILE])), FILE, "left_anti")
    existing = spark.read.schema(schemas.DIM_STOCK).parquet(existing_path) if existing_path else None
    if existing_path is not None and existing_path.rstrip("/") == out_path.rstrip("/"):
        raise ValueError("the new dimension must be written to a new path")
    dim, rejected = merge_stock_dimension(files, currencies, existing)
    dim.write.parquet(out_path)
    written = spark.read.schema(schemas.DIM_STOCK).parquet(out_path)
    bad = dimension_problems(written)
    if bad.limit(1).count():
        raise ValueError(f"stock dimension breaks its rules: {bad.limit(5).collect()}")
    rejected.write.parquet(reject_path)
    if applied_path is not None:
        files.select(*FILE).distinct().write.mode("append").parquet(applied_path)
    return written
