"""Audits of the landed inputs: repeats, conflicts, broken references, widths and bar quality.

All audits are aggregations keyed on the entity they report (ticker-day,
file-symbol, reference value), so each is a partial aggregate followed by one
shuffle; none gathers a whole table or key in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kantor import schemas
from kantor.functions import is_missing, month_key, norm_key, strip_blanks
from kantor.operators.current import BAR_VALUES, normalized_bars
from kantor.plans.stocks import normalized_stock_rows

GO_LIVE = "2016-01-04"
LATE_AFTER_DAYS = 4


def duplicate_bar_audit(bars: DataFrame) -> DataFrame:
    """Ticker-days delivered more than once: rows, downloads, distinct value tuples, close spread."""
    keys = ["YahooTicker", "Date"]
    keyed = normalized_bars(bars).repartition(*keys)
    per_tuple = keyed.groupBy(*keys, "fetch_id", *BAR_VALUES).agg(F.count(F.lit(1)).alias("_n"))
    good_close = F.when(~F.isnan("Close"), F.col("Close"))
    return per_tuple.groupBy(*keys).agg(
        F.sum("_n").alias("rows"),
        F.count_distinct("fetch_id").alias("downloads"),
        F.count_distinct(F.struct(*BAR_VALUES)).alias("distinct_values"),
        (F.max(good_close) - F.min(good_close)).alias("close_spread"),
    ).where(F.col("rows") > 1)


def revision_report(bars: DataFrame) -> DataFrame:
    """Ticker-days whose close changed between downloads: first and current close and the change."""
    keys = ["YahooTicker", "Date"]
    rows = normalized_bars(bars).where(~is_missing("Close"))
    per_download = rows.groupBy(*keys, "fetched_at", "fetch_id").agg(
        F.min("Close").alias("_min"), F.max("Close").alias("_max")
    )
    order = F.struct("fetched_at", "fetch_id")
    per_key = per_download.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("downloads"),
        F.min_by("_min", order).alias("first_close"),
        F.max_by("_min", order).alias("last_close"),
        F.min("_min").alias("_lo"), F.max("_max").alias("_hi"),
    )
    return per_key.where((F.col("downloads") >= 2) & (F.col("_lo") != F.col("_hi"))).select(
        *keys, "downloads", "first_close", "last_close",
        F.when(F.col("first_close") != 0, F.col("last_close") / F.col("first_close") - 1).alias("change"),
    )


def ohlc_consistency_audit(current: DataFrame) -> DataFrame:
    """Current bars (without conflict) whose open, high, low, close and volume cannot all be true."""
    bars = current.where(~F.col("conflict"))
    o, h, lo, c = (F.col(x) for x in ["Open", "High", "Low", "Close"])
    missing = is_missing(o) | is_missing(h) | is_missing(lo) | is_missing(c)
    flags = bars.select(
        "YahooTicker", "Date",
        missing.alias("missing_price"),
        (~missing & ((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0))).alias("nonpositive_price"),
        (~missing & (h < lo)).alias("high_below_low"),
        (~missing & ((h < o) | (h < c) | (lo > o) | (lo > c))).alias("outside_range"),
        (F.col("Volume").isNull() | (F.col("Volume") < 0)).alias("bad_volume"),
    )
    rules = ["missing_price", "nonpositive_price", "high_below_low", "outside_range", "bad_volume"]
    return flags.where(" OR ".join(rules))


def late_arrival_report(bars: DataFrame, go_live: str = GO_LIVE, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per landing month after go-live: rows, rows landing more than ``late_after`` days late, largest lag."""
    rows = bars.where(F.col("Date") >= F.lit(go_live).cast("date")).select(
        month_key("fetched_at").alias("month_key"),
        F.datediff(F.to_date("fetched_at"), F.col("Date")).alias("_lag"),
    )
    return rows.groupBy("month_key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_lag") > late_after).alias("late_rows"),
        F.max("_lag").cast("int").alias("max_lag"),
    )


def feed_calendar(current: DataFrame) -> DataFrame:
    """Distinct feed dates numbered in order (bounded by the calendar, so one window suffices)."""
    dates = current.select("Date").distinct()
    return dates.withColumn("_pos", F.row_number().over(Window.orderBy("Date"))).withColumn(
        "_total", F.count(F.lit(1)).over(Window.partitionBy())
    )


def _ticker_spans(current: DataFrame) -> DataFrame:
    return current.groupBy("YahooTicker").agg(
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"),
        F.count_distinct("Date").alias("bars"),
    )


def stale_ticker_report(current: DataFrame, max_behind: int = 5) -> DataFrame:
    """Tickers whose latest bar lags the feed's latest trading day by more than ``max_behind`` days."""
    cal = F.broadcast(feed_calendar(current))
    spans = _ticker_spans(current).join(cal.withColumnRenamed("Date", "last_date"), "last_date")
    return spans.select(
        "YahooTicker", "last_date", (F.col("_total") - F.col("_pos")).cast("long").alias("behind")
    ).where(F.col("behind") > max_behind)


def bar_coverage_report(current: DataFrame) -> DataFrame:
    """Per ticker: feed trading days expected between its first and last bar, and how many are missing."""
    cal = F.broadcast(feed_calendar(current))
    spans = _ticker_spans(current)
    spans = spans.join(cal.select(F.col("Date").alias("first_date"), F.col("_pos").alias("_p0")), "first_date")
    spans = spans.join(cal.select(F.col("Date").alias("last_date"), F.col("_pos").alias("_p1")), "last_date")
    expected = (F.col("_p1") - F.col("_p0") + 1).cast("long")
    return spans.select(
        "YahooTicker", "first_date", "last_date", F.col("bars").cast("long"), expected.alias("expected"),
        (expected - F.col("bars")).cast("long").alias("missing"),
    )


def stock_file_conflicts(files: DataFrame) -> DataFrame:
    """Symbols appearing more than once in one stock file: rows, distinct normalised rows, conflicting."""
    rows = normalized_stock_rows(files)
    per_row = rows.groupBy("batch_id", "StockSymbol", *schemas.STOCK_FILE_COLUMNS[1:]).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_row.groupBy("batch_id", "StockSymbol").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
    ).where(F.col("rows") > 1).withColumn("conflicting", F.col("distinct_rows") > 1)


def column_constraint_audit(files: DataFrame, widths: dict[str, int] | None = None) -> DataFrame:
    """Per stock-file column: nulls, blank values, values over the width, and the largest trimmed length."""
    widths = widths or schemas.STOCK_WIDTHS
    aggs = []
    for c, w in widths.items():
        t = strip_blanks(c)
        aggs.append(F.struct(
            F.lit(c).alias("column_name"), F.lit(w).alias("width"),
            F.count_if(F.col(c).isNull()).alias("nulls"),
            F.count_if(t == "").alias("empties"),
            F.count_if(F.length(t) > w).alias("over_width"),
            F.coalesce(F.max(F.length(t)), F.lit(0)).cast("int").alias("max_length"),
        ))
    return files.agg(F.array(*aggs).alias("_a")).select(F.inline("_a"))


def orphan_reference_audit(bars: DataFrame, indicators: DataFrame, files: DataFrame, seed: DataFrame,
                           responses: DataFrame) -> DataFrame:
    """Child values (trimmed, upper-cased) of four references that no parent value matches."""
    def orphans(name, child, child_col, parent, parent_col):
        values = child.select(F.coalesce(norm_key(child_col), F.lit("")).alias("value")).groupBy("value").agg(
            F.count(F.lit(1)).alias("rows")
        )
        parents = parent.select(norm_key(parent_col).alias("value")).where(F.col("value").isNotNull()).distinct()
        return values.join(parents, "value", "left_anti").select(F.lit(name).alias("reference"), "value", "rows")

    return (
        orphans("price_bars.YahooTicker", bars, "YahooTicker", files, "YahooTicker")
        .unionByName(orphans("indicator_values.BloombergTicker", indicators, "BloombergTicker", files,
                             "BloombergTicker"))
        .unionByName(orphans("stock_files.StockCurrency", files, "StockCurrency", seed, "CurrencyCode"))
        .unionByName(orphans("rate_responses.code", responses, "code", seed, "CurrencyCode"))
    )


def unknown_currency_report(files: DataFrame, currencies: DataFrame) -> DataFrame:
    """Quote currencies named in stock files that the currency dimension lacks."""
    rows = files.select(
        F.coalesce(norm_key("StockCurrency"), F.lit("")).alias("StockCurrency"),
        norm_key("StockSymbol").alias("_symbol"), "batch_id",
    )
    known = F.broadcast(currencies.select(F.col("CurrencyCode").alias("StockCurrency")))
    return rows.join(known, "StockCurrency", "left_anti").groupBy("StockCurrency").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_symbol").alias("symbols"),
        F.min("batch_id").alias("first_batch"),
    )


def approx_distinct_tickers_per_day(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct tickers per Date (HyperLogLog++, mergeable map-side)."""
    return normalized_bars(bars).groupBy("Date").agg(
        F.approx_count_distinct("YahooTicker", rsd).alias("tickers")
    )


def sample_bars_for_review(current: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each current bar independently with probability ``fraction``, repeatable for a seed.

    The draw hashes the bar's key with the seed, so it does not depend on how
    rows are partitioned or ordered.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64("YahooTicker", "Date", F.lit(seed)), F.lit(scale)) < F.lit(int(fraction * scale))
    return current.where(draw).select("YahooTicker", "Date", "fetch_id", "Open", "High", "Low", "Close", "Volume")
