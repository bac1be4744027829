"""The price history of all sources, the index and the risk report against plain versions of their rules."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from kantor import jobs
from kantor.plans.prices import LOCAL, PLN


def test_history_takes_each_day_from_the_first_source(spark, odd_dir):
    currencies = {r.CurrencyCode: r.CurrencyKey for r in jobs.load_currencies(spark, odd_dir).collect()}
    found = {(r.StockKey, r.DateKey): r for r in jobs.complete_price_history(spark, odd_dir).collect()}
    expected = {}
    sources = {"feed": jobs.load_prices, "reloaded": jobs.reload_unconverted_prices, "file": jobs.load_price_extracts}
    for source, job in sources.items():
        for row in job(spark, odd_dir).collect():
            expected.setdefault((row.StockKey, row.DateKey), (source, row))
    for key, (source, row) in expected.items():
        mine = found[key]
        if source == "file" and row.LocalCurrencyKey == currencies["PLN"]:
            assert [mine[p] for p in PLN] == [row[p].quantize(Decimal("0.01"), ROUND_HALF_UP) for p in LOCAL]
        else:
            assert tuple(mine)[:-1] == tuple(row)[:len(mine) - 1]
        assert mine.source == source
    extra = [row for key, row in found.items() if key not in expected]  # delivered in PLN, which has no rate of its own
    assert all(row.source == "file" and row.LocalCurrencyKey == currencies["PLN"] for row in extra)
    assert {row.source for row in found.values()} == set(sources) and len(found) == len(expected) + len(extra)


def _plain_index(series, size):
    def quarter(day):
        return day // 10000 * 4 + (day // 100 % 100 - 1) // 3

    turnover, returns = {}, {}
    for symbol, rows in series.items():
        for i, (day, close, volume) in enumerate(rows):
            traded = turnover.setdefault(quarter(day), {})
            traded[symbol] = traded.get(symbol, 0) + close * volume
            if i:
                returns.setdefault(day, {})[symbol] = float(close) / float(rows[i - 1][1]) - 1
    level, index = 1000.0, {}
    for day in sorted(returns):
        traded = turnover.get(quarter(day) - 1, {})
        members = sorted(traded, key=lambda s: (-traded[s], s))[:size]
        mine = [returns[day][s] for s in members if s in returns[day]]
        if mine:
            level *= 1 + sum(mine) / len(members)
            index[day] = (len(members), sum(mine) / len(members), level)
    return index, returns


def _plain_risk(symbol, rows, index, returns):
    closes, worst, top, peak = [float(c) for _, c, _ in rows], (0.0, None, None, None), 0.0, None
    for (day, _, _), close in zip(rows, closes):
        if close >= top:
            top, peak = close, day
        elif close / top - 1 < worst[0]:
            worst = (close / top - 1, peak, day, top)
    back = next((day for (day, _, _), close in zip(rows, closes) if worst[2] and day > worst[2] and close >= worst[3]), None)
    both = [(returns[day][symbol], index[day][1]) for day in index if symbol in returns[day]]
    beta = None
    if len(both) > 1:
        a, b = (sum(x) / len(both) for x in zip(*both))
        variance = sum((y - b) ** 2 for _, y in both)
        beta = sum((x - a) * (y - b) for x, y in both) / variance if variance else None
    return len(rows), closes[-1] / closes[0] - 1, worst[0], worst[1], worst[2], back, beta
