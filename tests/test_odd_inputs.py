"""Loads on inputs with nulls, repeated keys and values beyond their types."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kantor import jobs
from kantor.plans.stocks import run_stock_merge
from kantor.sources.files import read_currency_csv


def test_price_rejects_complete_the_load(spark, odd_dir):
    rejects = jobs.price_rejects(spark, odd_dir)
    assert rejects.columns == ["YahooTicker", "Date", "fetch_id", "reason", "error_column", "Open", "High", "Low", "Close", "Volume"]
    reasons = {r.reason for r in rejects.select("reason").distinct().collect()}
    assert reasons <= {"conflict", "missing", "unmatched", "overflow"} and "missing" in reasons
    assert not rejects.where((F.col("reason") == "conflict") != F.col("error_column").isNull()).count()


def test_applied_stock_files_are_skipped(spark, small_dir, scratch):
    files, currencies = spark.read.parquet(f"{small_dir}/stock_files.parquet"), jobs.load_currencies(spark, small_dir)
    early, late = files.where("batch_id <= 3"), files.where("batch_id between 4 and 9")
    first = run_stock_merge(spark, early, currencies, f"{scratch}/1", f"{scratch}/r1", None, f"{scratch}/applied")
    second = run_stock_merge(spark, late, currencies, f"{scratch}/2", f"{scratch}/r2", f"{scratch}/1", f"{scratch}/applied")
    again = run_stock_merge(spark, early, currencies, f"{scratch}/3", f"{scratch}/r3", f"{scratch}/2", f"{scratch}/applied")
    assert first.count() <= second.count() == again.count()
    assert not again.exceptAll(second).count()


def test_malformed_currency_line_is_an_error(spark, scratch):
    with open(f"{scratch}/c.csv", "w", encoding="utf-8") as file:
        file.write("CurrencyName,CurrencyCode\nEuro,EUR,one too many\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_currency_csv(spark, f"{scratch}/c.csv", 1).collect()
