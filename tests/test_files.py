"""Delivered-file readers and writers: round trips through new folders."""

from __future__ import annotations

import csv
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from kantor import schemas
from kantor.plans.currencies import load_currencies
from kantor.plans.indicators import pivot_indicators, unpivot_indicators
from kantor.sources.files import read_currency_csv, read_stock_csv, register_tables


def test_currency_csv_reads_into_the_seed_shape(spark, scratch):
    path = os.path.join(scratch, "currencies.csv")
    with open(path, "w") as out:
        out.write("CurrencyName,CurrencyCode\nEuro,EUR\nZloty,PLN\nEuro again,EUR\nBroken,EURO\n")
    seed = read_currency_csv(spark, path, batch_id=1)
    assert [(f.name, f.dataType) for f in seed.schema] == [(f.name, f.dataType) for f in schemas.CURRENCY_SEED]
    assert [r.line_no for r in seed.orderBy("line_no").collect()] == [2, 3, 4, 5]
    dim, rejected = load_currencies(seed)
    assert sorted((r.CurrencyKey, r.CurrencyCode, r.CurrencyName) for r in dim.collect()) == [
        (1, "EUR", "Euro"), (2, "PLN", "Zloty")]
    assert rejected.count() == 1


def test_stock_csv_keeps_quoted_semicolons(spark, scratch):
    path = os.path.join(scratch, "stocks.csv")
    with open(path, "w") as out:
        out.write(";".join(schemas.STOCK_FILE_COLUMNS) + "\n")
        out.write('ABC.PL;ABC PW EQUITY;ABC.WA;"ABC; the company";PLN;Poland;Banks;Finance;"Lends; saves"\n')
    rows = read_stock_csv(spark, path, batch_id=7, loaded_at=dt.datetime(2024, 1, 1, 7, 30)).collect()
    assert len(rows) == 1 and rows[0].StockName == "ABC; the company" and rows[0].BusinessSummary == "Lends; saves"
    assert rows[0].batch_id == 7 and rows[0].file_ts == dt.datetime(2024, 1, 1, 7, 30)


def test_large_quoted_stock_file_is_read_in_parts(spark, scratch):
    """Values with line feeds, quotes and semicolons, cut at any byte, against Python's own reader."""
    pieces = ["a", "\n", "\r\n", '"', ";", "\n\n", "é", "long text " * 8]
    choose = random.Random(5)
    expected = []
    for name, line_end in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        rows = [[f"{name}{i}"] + ["x" + "".join(choose.choices(pieces, k=choose.randrange(5))) + "y" for _ in range(8)] for i in range(40)]
        with open(os.path.join(scratch, name), "w", newline="") as out:
            csv.writer(out, delimiter=";", lineterminator=line_end).writerows([schemas.STOCK_FILE_COLUMNS, *rows])
        expected += [(name, *row) for row in rows]
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        assert spark.read.text(scratch).select(F.spark_partition_id()).distinct().count() > 8
        found = read_stock_csv(spark, scratch, 1, dt.datetime(2024, 1, 1)).select("file_name", *schemas.STOCK_FILE_COLUMNS).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert sorted(map(tuple, found)) == sorted(expected)


def test_stock_csv_refuses_a_stray_quote(spark, scratch):
    path = os.path.join(scratch, "stray.csv")
    with open(path, "w") as out:
        out.write(";".join(schemas.STOCK_FILE_COLUMNS) + '\na;b;c;12" pipes;e;f;g;h;i\nj;k;l;m;n;o;p;q;r\n')
    with pytest.raises(Exception, match="malformed record in stray.csv"):
        read_stock_csv(spark, path, 1, dt.datetime(2024, 1, 1)).collect()


def test_unpivot_then_pivot_is_identity(spark):
    rows = [(1, dt.datetime(2023, 4, 1), "X GY EQUITY", dt.date(2023, 3, 31), f, float(i))
            for i, f in enumerate(["NET_INCOME", "CUR_RATIO", "EBITDA", "OPER_MARGIN", "PROF_MARGIN",
                                   "RETURN_ON_ASSET", "SALES_REV_TURN"])]
    wide = pivot_indicators(spark.createDataFrame(rows, schemas.INDICATOR_VALUES))
    long = unpivot_indicators(wide, ["request_id", "BloombergTicker", "date"])
    assert sorted((r.field, r.value) for r in long.collect()) == sorted((r[4], r[5]) for r in rows)


def test_register_tables_for_sql(spark):
    register_tables(spark, {"dim_currency": spark.createDataFrame([(1, "Euro", "EUR")], schemas.DIM_CURRENCY)})
    assert spark.sql("SELECT CurrencyCode FROM dim_currency").first()[0] == "EUR"
