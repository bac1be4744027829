"""Small hand-built cases for the warehouse rules: movers, SCD2, gap filling, conversion, windows, extracts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kantor import schemas
from kantor.functions import convert_money, round_exact_half_even, shortest_decimal_comma
from kantor.operators.asof import lookup_as_of
from kantor.operators.fill import fill_forward_daily
from kantor.plans.indicators import latest_indicator_values, pivot_indicators
from kantor.plans.stocks import merge_stock_dimension

D = Decimal


def _fact(spark, rows):
    """Price fact rows (StockKey, DateKey, close, volume); other prices equal the close."""
    data = []
    for key, day, close, volume in rows:
        c = D(close).quantize(D("0.0001"))
        data.append((key, day, 1, c, c, c, c, c, c, c, c, volume))
    return spark.createDataFrame(data, schemas.FACT_PRICE)


MOVER_ROWS = [
    (1, 20230608, 100, 100), (1, 20230609, 110, 110),
    (2, 20230608, 3, 3), (2, 20230609, 2, 2),
    (3, 20230608, 3, 3), (3, 20230609, 5, 5),
    (4, 20230608, 100, 100), (4, 20230609, 90, 90),
    (5, 20230608, 0, 0), (5, 20230609, 7, 7),
    (6, 20230607, 7, 7), (6, 20230609, 7, 7),
    (7, 20230608, 7, 7),
    (8, 20230608, 7, 7), (8, 20230609, 0, 0),
]


def _stock_row(batch, ts, symbol, sector="Finance", name=None, currency="EUR", summary="Holding company."):
    return (batch, f"stocks_{batch}.csv", ts, symbol, f"{symbol} GY EQUITY", f"{symbol}.DE", name or f"{symbol} AG",
            currency, "Germany", "Banking", sector, summary)


def _currencies(spark):
    return spark.createDataFrame([(1, "Euro", "EUR"), (2, "Zloty", "PLN")], schemas.DIM_CURRENCY)


def test_scd2_merge_expires_inserts_and_ignores(spark):
    first = dt.datetime(2023, 1, 2, 7, 30)
    load = dt.datetime(2023, 6, 7, 10, 0)
    files = spark.createDataFrame([
        _stock_row(1, first, "A"), _stock_row(1, first, "B"), _stock_row(1, first, "C"), _stock_row(1, first, "D"),
        _stock_row(2, load, "A", sector="Health", name="A renamed"),
        _stock_row(2, load, "B", name="B renamed"),
        _stock_row(2, load, "C"),
        _stock_row(2, load, "E"),
    ], schemas.STOCK_FILES)
    dim, rejected = merge_stock_dimension(files, _currencies(spark))
    rows = {r.StockKey: r for r in dim.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert rows[1].StockSymbol == "A" and not rows[1].ActiveFlag
    assert rows[1].ValidToDate == dt.datetime(2023, 6, 7, 9, 59, 59)
    assert rows[5].StockSymbol == "A" and rows[5].ActiveFlag and rows[5].ValidFromDate == load
    assert rows[5].SectorName == "Health" and rows[5].StockName == "A renamed"
    assert rows[2].StockName == "B AG" and rows[2].ActiveFlag
    assert rows[6].StockSymbol == "E" and rows[6].ValidFromDate == dt.datetime(1900, 1, 1)
    assert rows[6].ValidToDate == dt.datetime(9999, 12, 31, 23, 59, 59, 997000)
    assert rejected.count() == 0

    again = files.where("batch_id = 2").withColumn("batch_id", F.lit(3)).withColumn(
        "file_ts", F.lit("2023-07-01 07:30:00").cast("timestamp_ntz"))
    dim2, _ = merge_stock_dimension(again, _currencies(spark), existing=dim)
    assert sorted(map(tuple, dim2.collect())) == sorted(map(tuple, dim.collect()))

    facts = spark.createDataFrame([("A.DE", dt.date(2023, 6, 7)), ("A.DE", dt.date(2023, 6, 8)),
                                   ("Z.DE", dt.date(2023, 6, 8))], "t string, d date")
    keys = {(r.t, r.d): r.StockKey for r in lookup_as_of(facts, dim, "t", "d", "YahooTicker").collect()}
    assert keys == {("A.DE", dt.date(2023, 6, 7)): 1, ("A.DE", dt.date(2023, 6, 8)): 5,
                    ("Z.DE", dt.date(2023, 6, 8)): None}


def test_scd2_rejects_conflicts_unknown_currency_and_long_text(spark):
    ts = dt.datetime(2023, 1, 2, 7, 30)
    files = spark.createDataFrame([
        _stock_row(1, ts, "A"), _stock_row(1, ts, "A", sector="Other"),
        _stock_row(1, ts, "B", currency="HUF"),
        _stock_row(1, ts, "C", summary="x" * 4001),
        _stock_row(1, ts, "D"),
        (1, "stocks_1.csv", ts, " d ", "d gy equity ", " D.DE", "D AG ", "eur", " Germany", "Banking ", "Finance",
         " Holding company.\n"),
    ], schemas.STOCK_FILES)
    dim, rejected = merge_stock_dimension(files, _currencies(spark))
    assert [r.StockSymbol for r in dim.collect()] == ["D"]
    reasons = {r.StockSymbol: r.reason for r in rejected.collect()}
    assert reasons == {"A": "conflicting_rows", "B": "unknown_currency", "C": "too_long"}


def test_gap_fill_carries_forward_to_last_quote(spark):
    quotes = spark.createDataFrame([("CHF", dt.date(2023, 6, 2), D("4.5000")), ("CHF", dt.date(2023, 6, 5), D("4.6000"))],
                                   "code string, day date, mid decimal(10,4)")
    out = fill_forward_daily(quotes, ["code"], "day", ["mid"]).orderBy("day").collect()
    assert [(r.day.day, r.mid, r.filled) for r in out] == [
        (2, D("4.5000"), False), (3, D("4.5000"), True), (4, D("4.5000"), True), (5, D("4.6000"), False)]


def test_money_conversion_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(D("100.00"), D("4.5678")), (D("10.01"), D("4.5000")), (D("-10.01"), D("4.5000")),
                                (D("0.01"), D("0.1890"))], "a decimal(19,4), r decimal(10,4)")
    out = [r[0] for r in df.select(convert_money("a", "r")).collect()]
    assert out == [D("456.7800"), D("45.0500"), D("-45.0500"), D("0.0000")]


def test_exact_double_rounding_half_even(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (0.375,), (1.005,), (float("nan"),), (None,)], "x double")
    out = [r[0] for r in df.select(round_exact_half_even("x", 2, "decimal(18,2)")).collect()]
    assert out == [D("2.67"), D("0.12"), D("0.38"), D("1.00"), None, None]


def test_shortest_rate_text(spark):
    df = spark.createDataFrame([(D("4.5000"),), (D("4.0000"),), (D("0.1234"),)], "r decimal(10,4)")
    assert [r[0] for r in df.select(shortest_decimal_comma("r")).collect()] == ["4,5", "4,0", "0,1234"]


def _indicator_rows(request, fetched, fields, ticker="ABC GY EQUITY", day=dt.date(2023, 3, 31)):
    return [(request, fetched, ticker, day, f, v) for f, v in fields]


ALL_FIELDS = ["NET_INCOME", "CUR_RATIO", "EBITDA", "OPER_MARGIN", "PROF_MARGIN", "RETURN_ON_ASSET", "SALES_REV_TURN"]


def test_indicator_pivot_averages_and_drops_incomplete(spark):
    t = dt.datetime(2023, 4, 10)
    rows = _indicator_rows(1, t, [(f, 1.0) for f in ALL_FIELDS if f != "EBITDA"] + [("EBITDA", 10.0), ("EBITDA", 20.0)])
    rows += _indicator_rows(2, t, [(f, 1.0) for f in ALL_FIELDS[:6]], day=dt.date(2023, 6, 30))
    rows += _indicator_rows(1, t, [("BS_TOT_ASSET", 5.0)])
    df = spark.createDataFrame(rows, schemas.INDICATOR_VALUES)
    wide = pivot_indicators(df).collect()
    assert len(wide) == 1 and wide[0].EBITDA == 15.0 and wide[0].date == dt.date(2023, 3, 31)


def test_latest_request_wins_per_field(spark):
    rows = _indicator_rows(1, dt.datetime(2023, 4, 10), [(f, 1.0) for f in ALL_FIELDS])
    rows += _indicator_rows(2, dt.datetime(2023, 5, 10), [("SALES_REV_TURN", 7.0), ("SALES_REV_TURN", float("nan"))])
    df = spark.createDataFrame(rows, schemas.INDICATOR_VALUES)
    out = latest_indicator_values(df).collect()
    assert len(out) == 1 and out[0].SALES_REV_TURN == 7.0 and out[0].NET_INCOME == 1.0
