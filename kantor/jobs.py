"""Runnable jobs: each takes a SparkSession and the folder holding the landed inputs.

Every job reads the six landed input tables under ``root`` (one Parquet file
each: currency_seed, stock_files, price_bars, indicator_values,
rate_responses, extract_lines) and returns a DataFrame.  Jobs whose purpose is
to load or hand over data also write their tables and files under the
session's shared checkpoint folder (``spark.checkpoint.dir``), always to new
paths, and return what they published.  Jobs that take a ``place`` keep their
tables in that folder, where later runs and reports find and extend them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kantor.operators import movers
from kantor.operators.calendar import build_date_dimension as calendar_dimension
from kantor.operators.current import current_bars as reduce_bars
from kantor.plans import audits, backfill, portfolio, publishing, reports, stock_reports, watermarks
from kantor.plans.corrections import fact_corrections
from kantor.plans.currencies import run_currency_load
from kantor.plans.indicators import (
    latest_indicator_values,
    pivot_indicators as pivot_indicator_rows,
    run_indicator_load,
)
from kantor.plans.integrity import warehouse_integrity
from kantor.plans.prices import price_rejects as rejected_bars
from kantor.plans.prices import run_price_load
from kantor.plans.refresh import publish_refresh, replay_refresh, weekly_runs
from kantor.plans.rates import (
    fill_rate_gaps as fill_rate_gap_rows,
    flatten_rate_payloads as flatten_rows,
    fx_monthly_average as fx_monthly_rows,
    rate_gap_report as rate_gap_rows,
    rate_revision_report as rate_revision_rows,
    rates_from_quotes,
    rates_with_codes,
    rejected_responses,
    run_rate_load,
)
from kantor.plans.stocks import run_stock_merge
from kantor.plans.warehouse import Warehouse
from kantor.session import scratch_path, store
from kantor.sources import extracts, releases
from kantor.sources.tables import RawInputs

# Lasting tables, as published.
RATES, PRICES, INDICATORS, WAITING = "FactCurrencyConversion", "FactStockDailyPrice", "FactFinancialIndicator", "WaitingPrices"

# ---------------------------------------------------------------- dimension loads


def load_currencies(spark: SparkSession, root: str) -> DataFrame:
    """Fill the currency dimension from the currency files, each code once, with stable keys."""
    raw = RawInputs(spark, root)
    return run_currency_load(spark, raw.currency_seed, scratch_path(spark, "dim_currency"),
                             scratch_path(spark, "currency_rejects"))


def merge_stock_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stock files in order to the type-2 stock dimension and write it."""
    wh = Warehouse(spark, root)
    dim = run_stock_merge(spark, wh.raw.stock_files, wh.currencies, scratch_path(spark, "dim_stock"),
                          scratch_path(spark, "stock_rejects"))
    return dim


def dimension_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every stock version change with the tracked attributes that triggered it."""
    return stock_reports.dimension_change_log(Warehouse(spark, root).versions)


def stock_dimension_as_of(spark: SparkSession, root: str, as_of: str = stock_reports.AS_OF) -> DataFrame:
    """The stock dimension as it stood at ``as_of``."""
    return stock_reports.stock_dimension_as_of(Warehouse(spark, root).versions, as_of)


def stock_version_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each stock version expanded into the calendar days it covers."""
    return stock_reports.stock_version_calendar(Warehouse(spark, root).versions)


def stock_as_of_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker-day of the price feed resolved to the stock version valid that day."""
    wh = Warehouse(spark, root)
    return stock_reports.stock_as_of_lookup(wh.raw.price_bars, wh.versions)


def unmatched_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Feed tickers with days that no stock version carries."""
    wh = Warehouse(spark, root)
    return stock_reports.unmatched_tickers(wh.raw.price_bars, wh.raw.indicator_values, wh.versions)


def ticker_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Connected lineages of symbols and vendor tickers that shared a stock-file row."""
    return stock_reports.ticker_lineage(RawInputs(spark, root).stock_files)


# ---------------------------------------------------------------- rates


def load_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rate-service responses to the gap-filled daily PLN rate fact (staged, then published)."""
    wh = Warehouse(spark, root)
    return run_rate_load(spark, wh.raw.rate_responses, wh.currencies, scratch_path(spark, "fact_rate"),
                         scratch_path(spark, "stage_rate"), scratch_path(spark, "rate_rejects"))


def flatten_rate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One row per quote of every usable rate-service response."""
    return flatten_rows(RawInputs(spark, root).rate_responses)


def fill_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each fetch run's rates filled forward over weekends and holidays within that run."""
    return fill_rate_gap_rows(RawInputs(spark, root).rate_responses)


def rejected_response_report(spark: SparkSession, root: str) -> DataFrame:
    """Rate-service responses the rate load cannot use, with the reason."""
    return rejected_responses(RawInputs(spark, root).rate_responses)


def rate_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of more than three days without a quote for a currency."""
    return rate_gap_rows(RawInputs(spark, root).rate_responses)


def rate_revision_report(spark: SparkSession, root: str) -> DataFrame:
    """Quote dates whose mid was revised by a later rate-service response."""
    return rate_revision_rows(RawInputs(spark, root).rate_responses)


def fx_monthly_average(spark: SparkSession, root: str) -> DataFrame:
    """Each currency's PLN rate per month: mean, extremes and days covered."""
    wh = Warehouse(spark, root)
    return fx_monthly_rows(wh.rate_fact, wh.currencies)


# ---------------------------------------------------------------- prices


def current_bars(spark: SparkSession, root: str) -> DataFrame:
    """One current bar per ticker and day with repeat, supersede and conflict counts."""
    return Warehouse(spark, root).current_bars


def load_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars to the PLN price fact: rejects and no-match logged, staging checked, unseen grains published."""
    wh = Warehouse(spark, root)
    return run_price_load(spark, wh.price_load, scratch_path(spark, "fact_price"), scratch_path(spark, "stage_price"),
                          scratch_path(spark, "price_rejects"), scratch_path(spark, "price_no_match"),
                          wh.versions, wh.currencies)


def price_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Current bars that the price load rejects; fails unless facts, rejects and no-match rows are all current bars."""
    wh = Warehouse(spark, root)
    load = wh.price_load
    written = Observation()
    rejects = store(rejected_bars(load).observe(written, F.count(F.lit(1)).alias("rows")), "price-rejects")
    if load.facts.count() + load.no_match.count() + written.get["rows"] != wh.bars_seen.get["rows"]:
        raise ValueError("facts, rejects and no-match rows do not add up to the current bars")
    return rejects


def unconverted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Bars tied to a stock that found no exchange rate; also written as a quoted CSV log."""
    no_match = Warehouse(spark, root).price_load.no_match
    path = scratch_path(spark, "price_no_match")
    no_match.write.option("header", True).option("quoteAll", True).csv(path)
    return no_match


# ---------------------------------------------------------------- indicators


def pivot_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Each indicator request pivoted to one wide row per ticker and quarter."""
    return pivot_indicator_rows(RawInputs(spark, root).indicator_values)


def load_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly indicators to the indicator fact (staged, then unseen grains published)."""
    wh = Warehouse(spark, root)
    return run_indicator_load(spark, wh.indicator_load, scratch_path(spark, "fact_indicator"),
                              scratch_path(spark, "stage_indicator"), scratch_path(spark, "indicator_rejects"),
                              scratch_path(spark, "indicator_no_match"))


def latest_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Each active stock's most recent quarterly indicators in PLN."""
    wh = Warehouse(spark, root)
    return reports.latest_indicators(wh.indicator_fact, wh.versions)


def indicator_growth(spark: SparkSession, root: str) -> DataFrame:
    """Quarter-over-quarter and year-over-year revenue growth per stock."""
    wh = Warehouse(spark, root)
    return reports.indicator_growth(wh.with_symbol(wh.indicator_fact))


def sector_quarterly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and net income in PLN per sector and quarter, by each stock's sector at the time."""
    wh = Warehouse(spark, root)
    return reports.sector_quarterly_summary(wh.indicator_fact, wh.versions)


# ---------------------------------------------------------------- movers and analytics


def price_movers(spark: SparkSession, root: str) -> DataFrame:
    """The 100 largest day-over-day moves in local close between the two latest dates."""
    return movers.price_movers(Warehouse(spark, root).latest_prices())


def volume_movers(spark: SparkSession, root: str) -> DataFrame:
    """The 100 largest day-over-day moves in traded volume between the two latest dates."""
    return movers.volume_movers(Warehouse(spark, root).latest_prices())


def price_movers_history(spark: SparkSession, root: str) -> DataFrame:
    """The daily top-100 price movers for every date of the price fact."""
    return movers.price_movers_history(Warehouse(spark, root).price_fact)


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close returns per stock symbol and day, local and PLN."""
    wh = Warehouse(spark, root)
    return reports.daily_returns(wh.with_symbol(wh.price_fact))


def sector_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How closely the daily PLN returns of every two sectors move together."""
    wh = Warehouse(spark, root)
    return reports.sector_return_correlation(wh.with_symbol(wh.price_fact), wh.versions)


def quarterly_stock_report(spark: SparkSession, root: str) -> DataFrame:
    """Each stock's quarterly results beside its share price and turnover in the same quarter."""
    wh = Warehouse(spark, root)
    return reports.quarterly_stock_report(wh.indicator_fact, wh.price_fact, wh.versions)


def rolling_volatility_20d(spark: SparkSession, root: str) -> DataFrame:
    """Standard deviation of each symbol's last 20 daily local returns."""
    return reports.rolling_volatility(daily_returns(spark, root))


def market_breadth_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per trading day: stocks that rose, fell or stayed flat."""
    return reports.market_breadth(daily_returns(spark, root))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate return percentiles (1, 5, 50, 95, 99) per symbol."""
    return reports.return_quantiles(daily_returns(spark, root))


def monthly_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Monthly open, high, low, close and volume per symbol."""
    wh = Warehouse(spark, root)
    return reports.monthly_ohlc(wh.with_symbol(wh.price_fact))


def pln_turnover_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Monthly traded value in PLN per quote currency."""
    wh = Warehouse(spark, root)
    return reports.pln_turnover_by_currency(wh.price_fact, wh.currencies)


# ---------------------------------------------------------------- input audits


def duplicate_bar_audit(spark: SparkSession, root: str) -> DataFrame:
    """Ticker-days delivered more than once and whether the deliveries agree."""
    return audits.duplicate_bar_audit(RawInputs(spark, root).price_bars)


def revision_report(spark: SparkSession, root: str) -> DataFrame:
    """Ticker-days whose close was revised between downloads."""
    return audits.revision_report(RawInputs(spark, root).price_bars)


def ohlc_consistency_audit(spark: SparkSession, root: str) -> DataFrame:
    """Current bars whose prices and volume cannot all be true."""
    return audits.ohlc_consistency_audit(Warehouse(spark, root).current_bars)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing month: bars that arrived late after go-live."""
    return audits.late_arrival_report(RawInputs(spark, root).price_bars)


def stale_ticker_report(spark: SparkSession, root: str) -> DataFrame:
    """Tickers lagging the feed's latest trading day by more than five trading days."""
    return audits.stale_ticker_report(Warehouse(spark, root).current_bars)


def bar_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: feed trading days missing between its first and last bar."""
    return audits.bar_coverage_report(Warehouse(spark, root).current_bars)


def stock_file_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Symbols repeated within one stock file: harmless repeats versus conflicting rows."""
    return audits.stock_file_conflicts(RawInputs(spark, root).stock_files)


def column_constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stock-file columns against the non-null rule and string widths."""
    return audits.column_constraint_audit(RawInputs(spark, root).stock_files)


def orphan_reference_audit(spark: SparkSession, root: str) -> DataFrame:
    """Values in the raw inputs that reference nothing."""
    raw = RawInputs(spark, root)
    return audits.orphan_reference_audit(raw.price_bars, raw.indicator_values, raw.stock_files, raw.currency_seed,
                                         raw.rate_responses)


def unknown_currency_report(spark: SparkSession, root: str) -> DataFrame:
    """Quote currencies in stock files that the currency dimension lacks."""
    wh = Warehouse(spark, root)
    return audits.unknown_currency_report(wh.raw.stock_files, wh.currencies)


def approx_distinct_tickers_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct tickers with a bar per trading day."""
    return audits.approx_distinct_tickers_per_day(RawInputs(spark, root).price_bars)


def sample_bars_for_review(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of about one percent of current bars."""
    return audits.sample_bars_for_review(Warehouse(spark, root).current_bars, fraction, seed)


# ---------------------------------------------------------------- watermarks and hand-over files


def rate_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Per currency needing rates: last loaded date, the start of the next fetch."""
    wh = Warehouse(spark, root)
    return watermarks.rate_watermarks(wh.currencies, wh.rate_fact)


def price_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Per price ticker: last loaded trading day across all versions carrying it."""
    wh = Warehouse(spark, root)
    return watermarks.price_watermarks(wh.versions, wh.price_fact)


def indicator_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Per indicator ticker: last loaded quarter date across all versions carrying it."""
    wh = Warehouse(spark, root)
    return watermarks.indicator_watermarks(wh.versions, wh.indicator_fact)


def _all_watermarks(wh: Warehouse):
    return (watermarks.rate_watermarks(wh.currencies, wh.rate_fact),
            watermarks.price_watermarks(wh.versions, wh.price_fact),
            watermarks.indicator_watermarks(wh.versions, wh.indicator_fact))


def pending_fetch_ranges(spark: SparkSession, root: str, as_of: str = watermarks.RUN_DATE) -> DataFrame:
    """Date ranges each feed still has to fetch up to ``as_of``."""
    return watermarks.pending_fetch_ranges(*_all_watermarks(Warehouse(spark, root)), as_of=as_of)


def rate_request_windows(spark: SparkSession, root: str, as_of: str = watermarks.RUN_DATE) -> DataFrame:
    """Pending rate ranges cut into request windows of at most 94 days."""
    ranges = pending_fetch_ranges(spark, root, as_of)
    return watermarks.rate_request_windows(ranges, as_of)


def export_watermark_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the three watermark hand-over files and return what reading them back gives."""
    return watermarks.export_watermark_files(spark, *_all_watermarks(Warehouse(spark, root)),
                                             scratch_path(spark, "watermarks"))


def write_price_extract(spark: SparkSession, root: str) -> DataFrame:
    """Current bars in the price extract layout; also written with the layout's header."""
    lines = store(extracts.price_extract_lines(Warehouse(spark, root).current_bars), "price-lines")
    extracts.write_extract(lines, extracts.PRICE_HEADER, scratch_path(spark, "price_extract"))
    return lines


def write_rate_extract(spark: SparkSession, root: str) -> DataFrame:
    """Daily filled rates in the rate extract layout; also written with the layout's header."""
    wh = Warehouse(spark, root)
    lines = extracts.rate_extract_lines(rates_with_codes(wh.rate_fact, wh.currencies))
    extracts.write_extract(lines, extracts.RATE_HEADER, scratch_path(spark, "rate_extract"))
    return lines


def write_indicator_extract(spark: SparkSession, root: str) -> DataFrame:
    """Complete quarterly indicators in the indicator extract layout; also written with its header."""
    lines = extracts.indicator_extract_lines(latest_indicator_values(RawInputs(spark, root).indicator_values))
    extracts.write_extract(lines, extracts.INDICATOR_HEADER, scratch_path(spark, "indicator_extract"))
    return lines


def _parsed_lines(wh: Warehouse) -> DataFrame:
    """The delivered lines, parsed once and stored for the steps that read them."""
    return store(extracts.load_extract_files(wh.raw.extract_lines), "extract-lines")


def load_extract_files(spark: SparkSession, root: str) -> DataFrame:
    """Parse hand-delivered extract files; log malformed lines and stage accepted rows."""
    parsed = _parsed_lines(Warehouse(spark, root))
    extracts.run_extract_load(parsed, scratch_path(spark, "extract_errors"), scratch_path(spark, "stage_extract"))
    return parsed.drop("line")


def backfill_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Accepted price backfill lines compared with the feed's current bars."""
    wh = Warehouse(spark, root)
    parsed = extracts.load_extract_files(wh.raw.extract_lines)
    return extracts.backfill_reconciliation(parsed, wh.current_bars)


def _place(spark: SparkSession, place: str | None) -> str:
    """The folder of lasting tables that the caller names, else a new one."""
    return place or scratch_path(spark, "warehouse")


def _lasting(spark: SparkSession, place: str, name: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """A published table of the place; loads and publishes it first if the place has none."""
    if releases.releases(spark, place).where(F.col("table_name") == name).isEmpty():
        releases.publish(spark, place, {name: rows()})
    return releases.read_published(spark, place, name)


def _load_delivered(spark: SparkSession, place: str, name: str, load: backfill.Backfill) -> DataFrame:
    """Logs and stages delivered rows and adds those that the published fact lacks; returns the staged ones."""
    staged = backfill.stage_backfill(spark, load, scratch_path(spark, f"delivered-{name}"), releases.TABLES[name].schema)
    releases.add_unseen(spark, place, name, staged.where("is_new").drop("is_new"))
    return staged


def _delivered_rates(spark: SparkSession, wh: Warehouse, parsed: DataFrame, place: str) -> DataFrame:
    """Adds the delivered rates that the published rate fact lacks; returns the delivered ones."""
    fact = _lasting(spark, place, RATES, lambda: wh.rate_fact)
    return _load_delivered(spark, place, RATES, backfill.backfill_rates(parsed, wh.currencies, fact))


def load_rate_extracts(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Delivered exchange-rate files loaded into the rate fact; ``is_new`` marks the rows it lacked.

    With the ``place`` of an earlier run the fact stored there is extended; the same files again add nothing.
    """
    wh = Warehouse(spark, root)
    return _delivered_rates(spark, wh, _parsed_lines(wh), _place(spark, place))


def load_price_extracts(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Delivered price files loaded into the price fact of ``place``; ``is_new`` marks the rows it lacked."""
    wh, place = Warehouse(spark, root), _place(spark, place)
    parsed = _parsed_lines(wh)
    _delivered_rates(spark, wh, parsed, place)
    fact = _lasting(spark, place, PRICES, lambda: wh.price_fact)
    rates = releases.read_published(spark, place, RATES)
    return _load_delivered(spark, place, PRICES, backfill.backfill_prices(parsed, wh.versions, rates, fact))


def load_indicator_extracts(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Delivered indicator files loaded into the indicator fact of ``place``; ``is_new`` marks the rows it lacked."""
    wh, place = Warehouse(spark, root), _place(spark, place)
    parsed = _parsed_lines(wh)
    _delivered_rates(spark, wh, parsed, place)
    fact = _lasting(spark, place, INDICATORS, lambda: wh.indicator_fact)
    rates = releases.read_published(spark, place, RATES)
    return _load_delivered(spark, place, INDICATORS, backfill.backfill_indicators(parsed, wh.versions, rates, fact))


def reload_unconverted_prices(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Bars that found no rate when loaded and have one now, added to the price fact of ``place``.

    The bars still without a rate replace the published log of waiting bars, in the same release.
    """
    wh, place = Warehouse(spark, root), _place(spark, place)
    delivered = _delivered_rates(spark, wh, _parsed_lines(wh), place)
    fact = _lasting(spark, place, PRICES, lambda: wh.price_fact)
    log = _lasting(spark, place, WAITING, lambda: wh.price_load.no_match)
    ready, waiting = backfill.convert_waiting_bars(log, wh.currencies, delivered)
    ready = store(ready, "reloaded-prices")
    releases.publish(spark, place, {PRICES: releases.unseen_rows(ready, fact, backfill.PRICE_GRAIN), WAITING: waiting}, added=(PRICES,))
    return ready


def complete_price_history(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Every usable price of the feed and of delivered files, PLN-quoted stocks included, published as one table."""
    return _price_history(spark, Warehouse(spark, root), _place(spark, place))


def _price_history(spark: SparkSession, wh: Warehouse, place: str) -> DataFrame:
    parsed = _parsed_lines(wh)
    delivered = store(backfill.backfill_rates(parsed, wh.currencies, wh.rate_fact).facts, "delivered-rates")
    reloaded, bars = backfill.convert_waiting_bars(wh.price_load.no_match, wh.currencies, delivered)
    files, lines = portfolio.delivered_prices(
        backfill.backfill_prices(parsed, wh.versions, backfill.with_new_rates(wh.rate_fact, delivered), wh.price_fact), wh.currencies)
    for name, rows in (("waiting-bars", bars), ("waiting-lines", lines)):
        rows.write.option("header", True).option("quoteAll", True).csv(scratch_path(spark, name))
    releases.publish(spark, place, {"PriceHistory": portfolio.complete_history(wh.price_fact, reloaded, files)})
    return releases.read_published(spark, place, "PriceHistory")


def blue_chip_index(spark: SparkSession, root: str, size: int = portfolio.INDEX_SIZE) -> DataFrame:
    """A daily PLN index of the most traded stocks, renewed every quarter."""
    wh = Warehouse(spark, root)
    return portfolio.blue_chip_index(wh.with_symbol(_price_history(spark, wh, _place(spark, None))), size)


def stock_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """What holding each stock earned and risked in PLN: return, deepest fall, recovery and beta against the index."""
    wh = Warehouse(spark, root)
    history = wh.with_symbol(_price_history(spark, wh, _place(spark, None)))
    return portfolio.stock_risk(history, portfolio.blue_chip_index(history))


def write_incremental_extracts(spark: SparkSession, root: str, loaded_until: str = "2024-01-01",
                               as_of: str = watermarks.RUN_DATE) -> DataFrame:
    """The three extracts of one incremental run: feed rows dated within what each key still has to fetch.

    The warehouse as it stood at ``loaded_until`` gives the ranges; rows fetched before ``as_of`` count.
    """
    wh = Warehouse(spark, root, fetched_before=loaded_until)
    out = scratch_path(spark, "incremental")
    marks = _all_watermarks(wh)
    watermarks.export_watermark_files(spark, *marks, f"{out}/watermarks")
    ranges = store(watermarks.pending_fetch_ranges(*marks, as_of=as_of), "pending-ranges")
    raw = RawInputs(spark, root, fetched_before=as_of)
    quotes = watermarks.rows_in_ranges(flatten_rows(raw.rate_responses), ranges, "rates", "code", "effective_date")
    bars = watermarks.rows_in_ranges(raw.price_bars, ranges, "prices", "YahooTicker", "Date")
    values = watermarks.rows_in_ranges(raw.indicator_values, ranges, "indicators", "BloombergTicker", "date")
    feeds = {
        "rates": (extracts.RATE_HEADER, extracts.rate_extract_lines(
            rates_with_codes(rates_from_quotes(quotes, wh.currencies)[0], wh.currencies))),
        "prices": (extracts.PRICE_HEADER, extracts.price_extract_lines(reduce_bars(bars))),
        "indicators": (extracts.INDICATOR_HEADER, extracts.indicator_extract_lines(latest_indicator_values(values))),
    }
    written = []
    for feed, (header, lines) in feeds.items():
        rows = store(lines.toDF("key", "date_key", "line"), f"{feed}-lines")
        extracts.write_extract(rows, header, f"{out}/{feed}")
        written.append(rows.select(F.lit(feed).alias("feed"), "*"))
    return written[0].unionByName(written[1]).unionByName(written[2])


# ---------------------------------------------------------------- warehouse audit


def publish_warehouse(spark: SparkSession, root: str, place: str | None = None, moments: list[str] | None = None) -> DataFrame:
    """Publish the warehouse as it stood at some moments into ``place`` and show what each release changed.

    Reports read the published tables: see ``kantor.plans.publishing`` and ``kantor.sources.releases``.
    """
    return publishing.publish_releases(spark, root, _place(spark, place), moments or publishing.RELEASE_MOMENTS)


def warehouse_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate grains, broken references, nulls and over-wide strings in the built warehouse."""
    wh = Warehouse(spark, root)
    return warehouse_integrity(wh.currencies, wh.versions, calendar_dimension(spark), wh.rate_fact, wh.price_fact,
                               wh.indicator_fact)


# ---------------------------------------------------------------- incremental refresh


def _replayed(spark: SparkSession, wh: Warehouse, runs: list[str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The price, rate and indicator facts that the incremental runs leave."""
    return replay_refresh(spark, wh.raw.rate_responses, wh.raw.price_bars, wh.versions, wh.currencies, runs or weekly_runs(),
                          wh.raw.indicator_values)


def refresh_facts(spark: SparkSession, root: str, runs: list[str] | None = None, tables: str | None = None) -> DataFrame:
    """The price fact left by the weekly incremental runs (every Monday 2016-01-04 to 2024-07-01 by default).

    Publishes the rate, price and indicator facts and their watermark files under ``tables``; give
    the folder of a stopped run to finish it.
    """
    wh = Warehouse(spark, root)
    prices, rates, indicators = _replayed(spark, wh, runs)
    return publish_refresh(spark, prices, rates, indicators, wh.versions, wh.currencies, tables or scratch_path(spark, "refresh"))


def restate_price_facts(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Corrections that make the incrementally loaded price fact equal a full load, applied to the fact in ``place``.

    Readers see the fact before or after all corrections, and running the job again finds none.
    """
    wh, place = Warehouse(spark, root), _place(spark, place)
    stored = _lasting(spark, place, PRICES, lambda: _replayed(spark, wh)[0])
    corrections = store(fact_corrections(stored, wh.price_fact), "corrections")
    releases.apply_changes(spark, place, PRICES, corrections)
    return corrections


def refresh_indicator_facts(spark: SparkSession, root: str, runs: list[str] | None = None) -> DataFrame:
    """The indicator fact left by the weekly incremental runs, by the same watermark rule as prices."""
    return _replayed(spark, Warehouse(spark, root), runs)[2]
