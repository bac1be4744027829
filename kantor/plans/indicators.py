"""Quarterly indicator load: long vendor rows to the indicator fact.

Per ticker, quarter date and field only the rows of the latest request count;
their non-null, non-NaN values are averaged.  The seven fields are pivoted to
one wide row, incomplete quarters are dropped, the stock version valid on the
quarter date is resolved and the three amounts are converted to PLN at the
rate of the quarter date.  The four ratios pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kantor import schemas
from kantor.functions import convert_money, date_key, norm_key, round_exact_half_even
from kantor.operators.asof import lookup_as_of
from kantor.sources.tables import conform, publish_unseen

# The seven indicator fields the vendor delivers, by their vendor names.
FIELDS = ["NET_INCOME", "CUR_RATIO", "EBITDA", "OPER_MARGIN", "PROF_MARGIN", "RETURN_ON_ASSET", "SALES_REV_TURN"]
# Warehouse column of each vendor field; the first three are amounts converted to PLN.
AMOUNTS = {"NET_INCOME": "NetIncome", "EBITDA": "EBITDA", "SALES_REV_TURN": "Revenue"}
RATIOS = {"PROF_MARGIN": "ProfitMargin", "OPER_MARGIN": "OperatingMargin", "RETURN_ON_ASSET": "ReturnOnAsset",
          "CUR_RATIO": "CurrentRatio"}


@dataclass
class IndicatorLoad:
    facts: DataFrame
    rejected: DataFrame
    no_match: DataFrame


def _clean_value() -> F.Column:
    return F.when(~F.isnan("value"), F.col("value"))


def _pivot(long: DataFrame, keys: list[str]) -> DataFrame:
    """One wide row per key with each field's mean; rows lacking any field are dropped.

    Conditional aggregates instead of ``pivot`` keep this a single partial
    aggregation with the field list fixed.
    """
    wide = long.groupBy(*keys).agg(*[F.avg(F.when(F.col("field") == f, F.col("_v"))).alias(f) for f in FIELDS])
    return wide.dropna(how="any", subset=FIELDS)


def pivot_indicators(values: DataFrame) -> DataFrame:
    """Per request, ticker and date: the seven fields averaged; incomplete groups dropped."""
    long = values.where(F.col("field").isin(FIELDS)).select(
        "request_id", norm_key("BloombergTicker").alias("BloombergTicker"), "date", "field",
        _clean_value().alias("_v"),
    )
    return _pivot(long, ["request_id", "BloombergTicker", "date"])


def unpivot_indicators(wide: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Melt one column per field into long (ids..., field, value) rows, the vendor's long layout."""
    ids = ids or ["BloombergTicker", "date"]
    present = [f for f in FIELDS if f in wide.columns]
    return wide.unpivot(ids, present, "field", "value")


def latest_indicator_values(values: DataFrame) -> DataFrame:
    """Per ticker and quarter: each field from its latest request only, averaged; complete quarters only."""
    long = values.where(F.col("field").isin(FIELDS)).select(
        norm_key("BloombergTicker").alias("BloombergTicker"), "date", "field", "fetched_at", "request_id",
        _clean_value().alias("_v"),
    )
    per_request = long.groupBy("BloombergTicker", "date", "field", "fetched_at", "request_id").agg(
        F.avg("_v").alias("_v")
    )
    latest = per_request.groupBy("BloombergTicker", "date", "field").agg(
        F.max_by("_v", F.struct("fetched_at", "request_id")).alias("_v")
    )
    return _pivot(latest, ["BloombergTicker", "date"])


def load_indicators(values: DataFrame, versions: DataFrame, rate_fact: DataFrame) -> IndicatorLoad:
    """Split complete quarters into facts, rejected quarters (no version) and quarters without a rate."""
    wide = latest_indicator_values(values)
    rounded = wide.select(
        "BloombergTicker", "date", date_key("date").alias("QuarterDateKey"),
        *[round_exact_half_even(f, 2, "decimal(19,4)").alias(f"{name}_LocalCurrency") for f, name in AMOUNTS.items()],
        *[round_exact_half_even(f, 2, "decimal(18,4)").alias(name) for f, name in RATIOS.items()],
    )
    matched = lookup_as_of(rounded, versions, "BloombergTicker", "date", "BloombergTicker")
    rejected = matched.where(F.col("StockKey").isNull()).select(
        "BloombergTicker", "date", F.lit("unmatched").alias("reason")
    )
    rates = F.broadcast(rate_fact.select(
        F.col("ConversionDateKey").alias("QuarterDateKey"), F.col("SourceCurrencyKey").alias("StockCurrencyKey"),
        F.col("SourceCurrencyToPLN_ExchangeRate").alias("_rate"),
    ))
    priced = matched.where(F.col("StockKey").isNotNull()).join(rates, ["QuarterDateKey", "StockCurrencyKey"], "left")
    facts = priced.where(F.col("_rate").isNotNull()).select(
        "StockKey", "QuarterDateKey", F.col("StockCurrencyKey").alias("LocalCurrencyKey"),
        *[c for name in AMOUNTS.values() for c in (
            F.col(f"{name}_LocalCurrency"), convert_money(f"{name}_LocalCurrency", "_rate").alias(f"{name}_PLN"))],
        *RATIOS.values(),
    )
    no_match = priced.where(F.col("_rate").isNull()).select(
        "BloombergTicker", *[f"{name}_LocalCurrency" for name in AMOUNTS.values()], *RATIOS.values(),
        "QuarterDateKey", "StockKey", "StockCurrencyKey",
    )
    return IndicatorLoad(conform(facts, schemas.FACT_INDICATOR), rejected, no_match)


def run_indicator_load(spark: SparkSession, load: IndicatorLoad, fact_path: str, staging_path: str,
                       reject_path: str, no_match_path: str) -> DataFrame:
    """Write rejects, the no-match log and staging, then publish unseen (StockKey, QuarterDateKey) rows."""
    load.rejected.write.option("header", True).option("quoteAll", True).csv(reject_path)
    load.no_match.write.option("header", True).option("quoteAll", True).csv(no_match_path)
    load.facts.write.parquet(staging_path)
    staged = spark.read.schema(schemas.FACT_INDICATOR).parquet(staging_path)
    return publish_unseen(spark, staged, fact_path, ["StockKey", "QuarterDateKey"], schemas.FACT_INDICATOR)
