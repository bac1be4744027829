"""Daily price load: current bars to the PLN price fact.

Per ticker and day the current bar is taken (see
``kantor.operators.current``).  Conflicting bars and bars with a missing
price or volume are rejected, as are bars no stock version carries on their
day.  Local prices are the doubles' exact values rounded half to even to two
places; PLN prices are local times the rate of (day, stock currency), rounded
half away from zero.  Bars without that rate go to the no-match output.
Facts, rejects and no-match rows together are exactly the current bars.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kantor import schemas
from kantor.functions import convert_money, date_key, is_missing, round_exact_half_even
from kantor.operators.asof import lookup_as_of
from kantor.operators.checks import check_references, check_unique, write_counted
from kantor.sources.tables import conform, publish_unseen

LOCAL = [f"{p}Price_LocalCurrency" for p in schemas.PRICE_COLUMNS]
PLN = [f"{p}Price_PLN" for p in schemas.PRICE_COLUMNS]
# Holds exactly the money values, decimal(19,4), that have two places, but as a plain 64-bit integer,
# which is far cheaper to compute, store and read.
CENTS = "decimal(17,2)"


@dataclass
class PriceLoad:
    facts: DataFrame
    rejected: DataFrame
    no_match: DataFrame


def resolve_bars(current: DataFrame, versions: DataFrame) -> DataFrame:
    """Current bars with a reject reason (or null), the matched version and local prices."""
    missing = F.coalesce(*[F.when(is_missing(c), F.lit(c)) for c in schemas.PRICE_COLUMNS],
                         F.when(F.col("Volume").isNull(), F.lit("Volume")))
    checked = current.select(
        "*",
        F.when(F.col("conflict"), F.lit("conflict"))
        .when(missing.isNotNull(), F.lit("missing")).alias("reason"),
        F.when(~F.col("conflict"), missing).alias("column"),
    )
    matched = lookup_as_of(checked, versions, "YahooTicker", "Date", "YahooTicker")
    unmatched = F.col("reason").isNull() & F.col("StockKey").isNull()
    return matched.withColumns({
        "reason": F.when(unmatched, F.lit("unmatched")).otherwise(F.col("reason")),
        "column": F.when(unmatched, F.lit("YahooTicker")).otherwise(F.col("column")),
    }).select(
        # One expression for all prices keeps the generated code small enough for the JVM to compile it.
        "*", F.transform(F.array(*schemas.PRICE_COLUMNS), lambda p: round_exact_half_even(p, 2, CENTS)).alias("_local"),
    ).select("*", date_key("Date").alias("DateKey"), *[F.col("_local")[i].alias(local) for i, local in enumerate(LOCAL)])


def first_overflow(local: list[Column], pln: list[Column], rate: Column) -> Column:
    """The first price without an exact value in money, before or after conversion (infinite or too large); else null."""
    return F.coalesce(*[F.when(amount.isNull() | (rate.isNotNull() & converted.isNull()), F.lit(price))
                        for price, amount, converted in zip(schemas.PRICE_COLUMNS, local, pln)])


def classify_bars(current: DataFrame, versions: DataFrame, rate_fact: DataFrame,
                  identity_rate: bool = False) -> DataFrame:
    """Every current bar with its reject reason, matched version, rate (null if none), local and PLN prices in cents.

    Only rejected bars keep the prices as delivered.
    """
    resolved = resolve_bars(current, versions)
    rates = F.broadcast(rate_fact.select(
        F.col("ConversionDateKey").alias("DateKey"), F.col("SourceCurrencyKey").alias("StockCurrencyKey"),
        F.col("SourceCurrencyToPLN_ExchangeRate").alias("_rate"),
    ))
    priced = resolved.join(rates, ["DateKey", "StockCurrencyKey"], "left")
    if identity_rate:
        priced = priced.withColumn("_rate", F.when(F.col("StockKey").isNotNull(),
                                                   F.coalesce("_rate", F.lit(1).cast(schemas.RATE))))
    priced = priced.withColumn("_pln", F.transform("_local", lambda amount: convert_money(amount, "_rate", CENTS)))
    priced = priced.withColumns({pln: F.col("_pln")[i] for i, pln in enumerate(PLN)})
    too_large = first_overflow([F.col(local) for local in LOCAL], [F.col(pln) for pln in PLN], F.col("_rate"))
    overflows = F.col("reason").isNull() & too_large.isNotNull()
    classified = priced.withColumns({
        "reason": F.when(overflows, F.lit("overflow")).otherwise(F.col("reason")),
        "column": F.when(overflows, too_large).otherwise(F.col("column")),
    })
    return classified.select(
        "YahooTicker", "Date", "fetch_id", "reason", "column", "StockKey", "DateKey", "StockCurrencyKey", "_rate", *LOCAL, *PLN,
        *[F.when(F.col("reason").isNotNull(), F.col(p)).alias(p) for p in schemas.PRICE_COLUMNS], "Volume",
    )


def split_bars(priced: DataFrame) -> PriceLoad:
    """Facts, rejected bars and bars without a rate from classified bars."""
    ok = F.col("reason").isNull()
    facts = priced.where(ok & F.col("_rate").isNotNull()).select(
        "StockKey", "DateKey", F.col("StockCurrencyKey").alias("LocalCurrencyKey"), *LOCAL, *PLN,
        F.col("Volume").alias("VolumeAmount"),
    )
    no_match = priced.where(ok & F.col("_rate").isNull()).select(
        "StockKey", "DateKey", "YahooTicker", F.col("StockCurrencyKey").alias("LocalCurrencyKey"),
        *[F.col(c).cast(schemas.MONEY).alias(c) for c in LOCAL],
        F.col("Volume").alias("VolumeAmount"),
    )
    rejected = priced.where(~ok).select(
        "YahooTicker", "Date", "fetch_id", "reason", "column", "Open", "High", "Low", "Close", "Volume",
    )
    return PriceLoad(conform(facts, schemas.FACT_PRICE), rejected, no_match)


def load_prices(current: DataFrame, versions: DataFrame, rate_fact: DataFrame,
                identity_rate: bool = False) -> PriceLoad:
    """Split current bars into price facts, rejected bars and bars without a rate."""
    return split_bars(classify_bars(current, versions, rate_fact, identity_rate))


def run_price_load(spark: SparkSession, load: PriceLoad, fact_path: str, staging_path: str, reject_path: str,
                   no_match_path: str, versions: DataFrame, currencies: DataFrame) -> DataFrame:
    """Write rejects, the quoted no-match log and staging; check staging; publish unseen grains."""
    load.rejected.write.parquet(reject_path)
    load.no_match.write.option("header", True).option("quoteAll", True).csv(no_match_path)
    staged, counts = write_counted(load.facts, staging_path)
    grain = ["StockKey", "DateKey"]
    problems = (
        check_unique(staged, grain)
        .unionByName(check_references(staged, versions, ["StockKey"]))
        .unionByName(check_references(staged.withColumnRenamed("LocalCurrencyKey", "CurrencyKey"), currencies,
                                      ["CurrencyKey"]))
    ).where("violations > 0")
    found = problems.collect()
    if found or counts["nulls"]:
        raise ValueError(f"price staging fails its checks: {counts['nulls']} null cells, {found}")
    return publish_unseen(spark, staged, fact_path, grain, schemas.FACT_PRICE)


def price_rejects(load: PriceLoad) -> DataFrame:
    """Current bars that the load rejects, with the first reason that applies and its column."""
    return load.rejected.withColumnRenamed("column", "error_column")


def unconverted_prices(load: PriceLoad) -> DataFrame:
    """Bars tied to a stock version that found no rate (the no-match log)."""
    return load.no_match
