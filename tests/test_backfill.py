"""Delivered files, waiting bars and corrections against hand-worked rows and whole-table checks."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from kantor import jobs


def _versions(spark, tickers):
    first, last = dt.datetime(1900, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59)
    return spark.createDataFrame(
        [(k, t, t, 2, sector, first, last) for k, t, sector in tickers],
        "StockKey int, StockSymbol string, YahooTicker string, StockCurrencyKey int, SectorName string, "
        "ValidFromDate timestamp_ntz, ValidToDate timestamp_ntz")


def test_incremental_extracts_hold_only_pending_days(spark, odd_dir):
    everything = jobs.write_incremental_extracts(spark, odd_dir)
    rows = everything.collect()
    assert len({(r.feed, r.key, r.date_key) for r in rows}) == len(rows)
    full = {(r.YahooTicker, r.DateKey) for r in jobs.write_price_extract(spark, odd_dir).collect()}
    prices = {(r.key, r.date_key) for r in rows if r.feed == "prices"}
    assert prices and prices <= full and {r.feed for r in rows} == {"rates", "prices", "indicators"}
    assert all(r.date_key < 20240701 for r in rows if r.feed == "prices") and not any(r.key == "PLN" for r in rows)
