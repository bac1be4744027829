"""The warehouse built from the landed inputs, as lazily composed DataFrames.

``Warehouse`` wires the loads together the way a nightly run does: currencies,
then the stock dimension, then rates, prices and indicators.  Tables that
several later steps read (the stock versions, the rate fact, the classified
price bars and the indicator fact) are materialized once in the shared
checkpoint folder, the way a warehouse stores a table once and lets every
report read it, instead of recomputing the whole chain in every branch of a
plan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kantor.operators.asof import BROADCAST_MAX_ROWS
from kantor.operators.current import current_bars
from kantor.plans.currencies import load_currencies
from kantor.plans.indicators import IndicatorLoad, load_indicators
from kantor.plans.prices import PriceLoad, classify_bars, split_bars
from kantor.plans.rates import load_rates
from kantor.plans.stocks import merge_stock_dimension
from kantor.session import materialize, store
from kantor.sources.tables import RawInputs


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, identity_rate: bool = False, fetched_before: str | None = None,
                 files_before: str | None = None):
        self.spark = spark
        self.raw = RawInputs(spark, root, fetched_before, files_before)
        self.identity_rate = identity_rate
        self.bars_seen = Observation()

    @cached_property
    def currencies(self) -> DataFrame:
        return load_currencies(self.raw.currency_seed)[0]

    @cached_property
    def stock_merge(self) -> tuple[DataFrame, DataFrame]:
        return merge_stock_dimension(self.raw.stock_files, self.currencies)

    @cached_property
    def versions(self) -> DataFrame:
        return materialize(self.stock_merge[0])

    @cached_property
    def rate_load(self) -> tuple[DataFrame, DataFrame]:
        return load_rates(self.raw.rate_responses, self.currencies)

    @cached_property
    def rate_fact(self) -> DataFrame:
        """The rate fact, materialized once (bounded by currencies x calendar days)."""
        return materialize(self.rate_load[0])

    def dimensions_ready(self) -> None:
        """Build the stock versions and the rate fact concurrently.

        Both are small and independent; submitting their jobs from two threads
        lets Spark run them side by side instead of one after the other.
        """
        with ThreadPoolExecutor(max_workers=2) as pool:
            for done in [pool.submit(lambda: self.versions), pool.submit(lambda: self.rate_fact)]:
                done.result()

    @cached_property
    def current_bars(self) -> DataFrame:
        return current_bars(self.raw.price_bars)

    @cached_property
    def price_load(self) -> PriceLoad:
        """Every current bar classified once, then split into facts, rejects and no-match rows."""
        return split_bars(self.classified_bars)

    @cached_property
    def classified_bars(self) -> DataFrame:
        """The stored result of classifying every current bar; ``bars_seen`` counts those that went in, in the same pass."""
        self.dimensions_ready()
        seen = self.current_bars.observe(self.bars_seen, F.count(F.lit(1)).alias("rows"))
        return store(classify_bars(seen, self.versions, self.rate_fact, self.identity_rate), "bars")

    @property
    def price_fact(self) -> DataFrame:
        """The price fact: a filter over the bars classified (and materialized) once."""
        return self.price_load.facts

    def latest_prices(self, days: int = 31) -> DataFrame:
        """The last weeks of the price fact, for reports on its two latest dates; all of it if those lie further back.

        A fact row depends only on the bars of its own day, so only the last days are read and loaded.
        """
        self.dimensions_ready()
        last = self.raw.price_bars.agg(F.max("Date")).first()[0]
        if last is not None:
            bars = self.raw.price_bars.where(F.col("Date") > last - timedelta(days=days))
            facts = store(split_bars(classify_bars(current_bars(bars), self.versions, self.rate_fact, self.identity_rate)).facts, "latest-prices")
            if facts.select("DateKey").distinct().count() > 1:
                return facts
        return self.price_fact

    @cached_property
    def indicator_load(self) -> IndicatorLoad:
        self.dimensions_ready()
        return load_indicators(self.raw.indicator_values, self.versions, self.rate_fact)

    @cached_property
    def indicator_fact(self) -> DataFrame:
        return store(self.indicator_load.facts, "indicators")

    def with_symbol(self, fact: DataFrame) -> DataFrame:
        """Fact rows labelled with the StockSymbol of their version."""
        symbols = self.versions.select("StockKey", "StockSymbol")
        # Sent to the facts while it is small, so that these are not shuffled.
        return fact.join(F.broadcast(symbols) if symbols.count() <= BROADCAST_MAX_ROWS else symbols, "StockKey")
