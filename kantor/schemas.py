"""Fixed schemas of the landed inputs and of the warehouse tables.

Every read names its schema; nothing is inferred.  All fields are nullable on
purpose: the warehouse's non-null rule is checked explicitly before publishing
(see ``kantor.operators.checks``), so a bad row is reported instead of failing
the read.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, ByteType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(19, 4)
RATE = DecimalType(10, 4)
RATIO = DecimalType(18, 4)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Landed inputs.
CURRENCY_SEED = _struct(
    ("batch_id", LongType()), ("file_name", StringType()), ("line_no", IntegerType()),
    ("CurrencyName", StringType()), ("CurrencyCode", StringType()),
)

STOCK_FILE_COLUMNS = [
    "StockSymbol", "BloombergTicker", "YahooTicker", "StockName", "StockCurrency", "CountryName",
    "IndustryName", "SectorName", "BusinessSummary",
]

STOCK_FILES = _struct(
    ("batch_id", LongType()), ("file_name", StringType()), ("file_ts", TimestampNTZType()),
    *[(name, StringType()) for name in STOCK_FILE_COLUMNS],
)

PRICE_BARS = _struct(
    ("fetch_id", LongType()), ("fetched_at", TimestampNTZType()), ("YahooTicker", StringType()),
    ("Date", DateType()), ("Open", DoubleType()), ("High", DoubleType()), ("Low", DoubleType()),
    ("Close", DoubleType()), ("AdjClose", DoubleType()), ("Volume", LongType()),
)

INDICATOR_VALUES = _struct(
    ("request_id", LongType()), ("fetched_at", TimestampNTZType()), ("BloombergTicker", StringType()),
    ("date", DateType()), ("field", StringType()), ("value", DoubleType()),
)

RATE_RESPONSES = _struct(
    ("response_id", LongType()), ("fetched_at", TimestampNTZType()), ("code", StringType()),
    ("window_start", DateType()), ("window_end", DateType()), ("status", IntegerType()),
    ("body", StringType()),
)

EXTRACT_LINES = _struct(
    ("file_id", LongType()), ("file_name", StringType()), ("layout", StringType()),
    ("line_no", IntegerType()), ("line", StringType()),
)

RAW_TABLES = {
    "currency_seed": CURRENCY_SEED,
    "stock_files": STOCK_FILES,
    "price_bars": PRICE_BARS,
    "indicator_values": INDICATOR_VALUES,
    "rate_responses": RATE_RESPONSES,
    "extract_lines": EXTRACT_LINES,
}

# Body of a rate-service response.
RATE_PAYLOAD = StructType([
    StructField("table", StringType()),
    StructField("currency", StringType()),
    StructField("code", StringType()),
    StructField("rates", ArrayType(StructType([
        StructField("no", StringType()),
        StructField("effectiveDate", StringType()),
        StructField("mid", DoubleType()),
    ]))),
    StructField("_corrupt_record", StringType()),
])

# Warehouse tables.
DIM_CURRENCY = _struct(("CurrencyKey", IntegerType()), ("CurrencyName", StringType()), ("CurrencyCode", StringType()))

DIM_DATE = _struct(
    ("DateKey", IntegerType()), ("Date", DateType()), ("DayNumber", ByteType()),
    ("WeekDayNumber", ByteType()), ("WeekDayName", StringType()), ("WeekendFlag", StringType()),
    ("MonthNumber", ByteType()), ("MonthName", StringType()), ("QuarterNumber", ByteType()),
    ("QuarterName", StringType()), ("YearNumber", IntegerType()),
)

DIM_STOCK = _struct(
    ("StockKey", IntegerType()), ("StockCurrencyKey", IntegerType()), ("StockSymbol", StringType()),
    ("BloombergTicker", StringType()), ("YahooTicker", StringType()), ("StockName", StringType()),
    ("IndustryName", StringType()), ("SectorName", StringType()), ("CountryName", StringType()),
    ("BusinessSummary", StringType()), ("ValidFromDate", TimestampNTZType()),
    ("ValidToDate", TimestampNTZType()), ("ActiveFlag", BooleanType()),
)

FACT_RATE = _struct(
    ("ConversionDateKey", IntegerType()), ("SourceCurrencyKey", IntegerType()),
    ("SourceCurrencyToPLN_ExchangeRate", RATE),
)

PRICE_COLUMNS = ["Open", "High", "Low", "Close"]

FACT_PRICE = _struct(
    ("StockKey", IntegerType()), ("DateKey", IntegerType()), ("LocalCurrencyKey", IntegerType()),
    *[(f"{p}Price_LocalCurrency", MONEY) for p in PRICE_COLUMNS],
    *[(f"{p}Price_PLN", MONEY) for p in PRICE_COLUMNS],
    ("VolumeAmount", LongType()),
)

PRICE_HISTORY = StructType([*FACT_PRICE.fields, StructField("source", StringType())])

# Price bars tied to a stock that found no exchange rate yet.
WAITING_PRICES = _struct(
    ("StockKey", IntegerType()), ("DateKey", IntegerType()), ("YahooTicker", StringType()), ("LocalCurrencyKey", IntegerType()),
    *[(f"{p}Price_LocalCurrency", MONEY) for p in PRICE_COLUMNS], ("VolumeAmount", LongType()),
)

FACT_INDICATOR = _struct(
    ("StockKey", IntegerType()), ("QuarterDateKey", IntegerType()), ("LocalCurrencyKey", IntegerType()),
    ("NetIncome_LocalCurrency", MONEY), ("NetIncome_PLN", MONEY),
    ("EBITDA_LocalCurrency", MONEY), ("EBITDA_PLN", MONEY),
    ("Revenue_LocalCurrency", MONEY), ("Revenue_PLN", MONEY),
    ("ProfitMargin", RATIO), ("OperatingMargin", RATIO), ("ReturnOnAsset", RATIO), ("CurrentRatio", RATIO),
)

# Tables that the streaming jobs keep: current bars, rejected bars, and how far each stream has come.
CURRENT_BARS = _struct(
    ("YahooTicker", StringType()), ("DateKey", IntegerType()), ("Date", DateType()), ("fetch_id", LongType()),
    ("fetched_at", TimestampNTZType()), *[(p, DoubleType()) for p in [*PRICE_COLUMNS, "AdjClose"]], ("Volume", LongType()),
    ("copies", IntegerType()), ("superseded", IntegerType()), ("conflict", BooleanType()),
)
REJECTED_BARS = _struct(
    ("YahooTicker", StringType()), ("DateKey", IntegerType()), ("Date", DateType()), ("fetch_id", LongType()), ("reason", StringType()),
    ("column", StringType()), *[(p, DoubleType()) for p in PRICE_COLUMNS], ("Volume", LongType()),
)
APPLIED_BATCHES = _struct(("stream", StringType()), ("microbatch", LongType()))

# One row per release and table: what the release did to it, and the folders that hold its parts.
RELEASES = _struct(
    ("version", LongType()), ("released_at", TimestampNTZType()), ("table_name", StringType()), ("rows", LongType()),
    ("added", LongType()), ("changed", LongType()), ("removed", LongType()),
    ("parts", ArrayType(_struct(
        ("part", IntegerType()), ("folder", StringType()), ("rows", LongType()), ("digest", ArrayType(LongType())),
        ("latest", ArrayType(IntegerType()))))),
)

# Column widths of the warehouse's string columns (characters).
STOCK_WIDTHS = {
    "StockSymbol": 50, "BloombergTicker": 50, "YahooTicker": 50, "StockName": 100,
    "StockCurrency": 3, "CountryName": 50, "IndustryName": 50, "SectorName": 50,
    "BusinessSummary": 4000,
}
