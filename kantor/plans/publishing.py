"""Publishing the whole warehouse as releases, and the reports and marks that read them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kantor.operators import movers
from kantor.operators.checks import check_columns, check_references, check_unique
from kantor.plans import watermarks
from kantor.plans.warehouse import Warehouse
from kantor.sources.releases import TABLES, last_dates, publish, read_latest_dates, read_published, releases

# The moments whose state is published by default: go-live, a mid-term state and the latest.
RELEASE_MOMENTS = ["2016-02-01", "2020-01-01", "2024-07-01"]
# Which table the keys of a column come from.
REFERENCES = {"StockCurrencyKey": "DimCurrency", "SourceCurrencyKey": "DimCurrency", "LocalCurrencyKey": "DimCurrency", "StockKey": "DimStock"}


def problems(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, check_name, violations) of repeated keys, broken references and nulls, where there are any."""
    checks = []
    for name, rows in tables.items():
        found = [check_unique(rows, TABLES[name].key), check_columns(rows, {})]
        for column, parent in REFERENCES.items():
            if column in rows.columns and parent != name:
                key = TABLES[parent].key[0]
                found.append(check_references(rows.select(F.col(column).alias(key)), tables[parent], [key], column))
        checks += [check.select(F.lit(name).alias("table_name"), "*") for check in found]
    return reduce(DataFrame.unionByName, checks).where("violations > 0")


def warehouse_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """All tables under the names they are published by."""
    return {"DimCurrency": wh.currencies, "DimStock": wh.versions, "FactCurrencyConversion": wh.rate_fact,
            "FactStockDailyPrice": wh.price_fact, "FactFinancialIndicator": wh.indicator_fact}


def publish_releases(spark: SparkSession, root: str, place: str, moments: list[str]) -> DataFrame:
    """Publishes the warehouse as it stood at each moment; those already published are left alone.

    Returns one row per release and table with its rows and what the release added, changed and removed.
    """
    wanted = [dt.datetime.fromisoformat(moment) for moment in sorted(moments)]
    done = {row.released_at for row in releases(spark, place).select("released_at").distinct().collect()}
    for moment in wanted:
        if moment in done:
            continue
        tables = warehouse_tables(Warehouse(spark, root, fetched_before=str(moment), files_before=str(moment)))
        found = problems(tables).collect()
        if found:
            raise ValueError(f"the warehouse of {moment} fails its checks: {found}")
        publish(spark, place, tables, moment, stored=("FactStockDailyPrice", "FactFinancialIndicator"))
    return releases(spark, place).where(F.col("released_at").isin(wanted)).select(
        "released_at", "table_name", "rows", "added", "changed", "removed")


def published_price_movers(spark: SparkSession, place: str) -> DataFrame:
    """The 100 largest moves in local close between the two latest dates of the published price fact."""
    return movers.price_movers(read_latest_dates(spark, place, "FactStockDailyPrice"))


def published_volume_movers(spark: SparkSession, place: str) -> DataFrame:
    """The 100 largest moves in traded volume between the two latest dates of the published price fact."""
    return movers.volume_movers(read_latest_dates(spark, place, "FactStockDailyPrice"))


def published_watermarks(spark: SparkSession, place: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The marks of the rate, price and indicator feeds, from the last dates kept with the published facts."""
    versions = read_published(spark, place, "DimStock")
    return (watermarks.rate_watermarks(read_published(spark, place, "DimCurrency"), last_dates(spark, place, "FactCurrencyConversion")),
            watermarks.price_watermarks(versions, last_dates(spark, place, "FactStockDailyPrice")),
            watermarks.indicator_watermarks(versions, last_dates(spark, place, "FactFinancialIndicator")))
