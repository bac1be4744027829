"""The set-based jobs against literal row-by-row replays of the same rules (tests/brute.py)."""

from __future__ import annotations

import duckdb
import pytest
from kantor.plans.rates_sql import CURRENCY_DIMENSION_SQL, RATE_FACT_SQL
from kantor.plans.audits_sql import CURRENT_BARS_SQL
from kantor.plans.warehouse import Warehouse
from tests import brute
from tests.oracle import INPUT_TABLES


def _duck(root):
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _dicts(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _brute_inputs(root):
    con = _duck(root)
    currency_keys = {r["CurrencyCode"]: r["CurrencyKey"] for r in _dicts(con, CURRENCY_DIMENSION_SQL)}
    files = _dicts(con, "SELECT * FROM stock_files")
    versions = brute.stock_dimension(files, currency_keys)
    rates = {(r["ConversionDateKey"], r["SourceCurrencyKey"]): r["SourceCurrencyToPLN_ExchangeRate"]
             for r in _dicts(con, RATE_FACT_SQL)}
    current = _dicts(con, CURRENT_BARS_SQL)
    return versions, rates, current


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, Warehouse(spark, root), _brute_inputs(root)


def test_stock_dimension_matches_file_by_file_replay(case):
    _, wh, (versions, _, _) = case
    cols = ["StockKey", "StockCurrencyKey", "StockSymbol", "BloombergTicker", "YahooTicker", "StockName",
            "IndustryName", "SectorName", "CountryName", "BusinessSummary", "ValidFromDate", "ValidToDate",
            "ActiveFlag"]
    got = sorted(tuple(r[c] for c in cols) for r in wh.versions.collect())
    want = sorted(tuple(v[c] for c in cols) for v in versions)
    assert got == want


def test_price_fact_matches_bar_by_bar_load(case):
    _, wh, (versions, rates, current) = case
    want = brute.price_fact(current, versions, rates)
    got = {(r["StockKey"], r["DateKey"]): r.asDict() for r in wh.price_fact.collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        for col, value in row.items():
            assert got[key][col] == value, (key, col, got[key][col], value)


def test_load_partitions_current_bars(case):
    _, wh, _ = case
    load = wh.price_load
    total = load.facts.count() + load.rejected.count() + load.no_match.count()
    assert total == wh.current_bars.count()


def _indicator_inputs(root, versions, rates):
    con = _duck(root)
    values = _dicts(con, "SELECT * FROM indicator_values")
    return brute.indicator_fact(values, versions, rates)


def test_indicator_fact_matches_replay(case):
    root, wh, (versions, rates, _) = case
    want = _indicator_inputs(root, versions, rates)
    got = {(r["StockKey"], r["QuarterDateKey"]): r.asDict() for r in wh.indicator_fact.collect()}
    assert set(got) == set(want) and len(want) > 0
    for key, row in want.items():
        for col, value in row.items():
            assert got[key][col] == value, (key, col, got[key][col], value)
