"""Audit of the built warehouse: duplicate grains, broken references, nulls and over-wide strings.

One row per table and check; on a correctly built warehouse every count is 0.
All checks of all tables form one union, so Spark runs them as one job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kantor.operators.checks import check_columns, check_unique

# Widths of the string columns of each warehouse table (characters).
CURRENCY_WIDTHS = {"CurrencyName": 50, "CurrencyCode": 3}
STOCK_WIDTHS = {"StockSymbol": 50, "BloombergTicker": 50, "YahooTicker": 50, "StockName": 100,
                "IndustryName": 50, "SectorName": 50, "CountryName": 50, "BusinessSummary": 4000}
DATE_WIDTHS = {"WeekDayName": 10, "WeekendFlag": 3, "MonthName": 10, "QuarterName": 6}


def _broken_references(child: DataFrame, refs: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows of ``child`` with at least one key (child column -> parent column) that has no parent row."""
    flagged = child
    flags = []
    for i, (col, parent, parent_col) in enumerate(refs):
        marker = f"_ok{i}"
        keys = parent.select(F.col(parent_col).alias(col)).distinct().withColumn(marker, F.lit(True))
        flagged = flagged.join(keys, col, "left")
        flags.append(F.col(marker).isNull())
    broken = reduce(lambda a, b: a | b, flags)
    return flagged.agg(F.count_if(broken).cast("long").alias("violations")).select(
        F.lit("reference").alias("check_name"), "violations")


def _table_checks(name: str, df: DataFrame, grain: list[str], refs, widths) -> DataFrame:
    parts = [check_unique(df, grain)]
    if refs:
        parts.append(_broken_references(df, refs))
    else:
        parts.append(df.sparkSession.createDataFrame([("reference", 0)], "check_name string, violations long"))
    parts.append(check_columns(df, widths))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(F.lit(name).alias("table_name"), "check_name", "violations")


def warehouse_integrity(currencies: DataFrame, stocks: DataFrame, dates: DataFrame, rates: DataFrame,
                        prices: DataFrame, indicators: DataFrame) -> DataFrame:
    """(table_name, check_name, violations) for the six warehouse tables."""
    cur = (currencies, "CurrencyKey")
    stock = (stocks, "StockKey")
    day = (dates, "DateKey")
    tables = [
        ("load_currencies", currencies, ["CurrencyKey"], [], CURRENCY_WIDTHS),
        ("merge_stock_dimension", stocks, ["StockKey"], [("StockCurrencyKey", *cur)], STOCK_WIDTHS),
        ("build_date_dimension", dates, ["DateKey"], [], DATE_WIDTHS),
        ("load_rates", rates, ["ConversionDateKey", "SourceCurrencyKey"],
         [("ConversionDateKey", *day), ("SourceCurrencyKey", *cur)], {}),
        ("load_prices", prices, ["StockKey", "DateKey"],
         [("StockKey", *stock), ("DateKey", *day), ("LocalCurrencyKey", *cur)], {}),
        ("load_indicators", indicators, ["StockKey", "QuarterDateKey"],
         [("StockKey", *stock), ("QuarterDateKey", *day), ("LocalCurrencyKey", *cur)], {}),
    ]
    return reduce(DataFrame.unionByName, [_table_checks(*t) for t in tables])
