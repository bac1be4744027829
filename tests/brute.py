"""Plain-Python versions of the warehouse rules, applied row by row to small inputs.

They replay the documented rules literally (file by file, bar by bar) and serve
as an independent check of the set-based Spark jobs.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

FIRST_FROM = dt.datetime(1900, 1, 1)
OPEN_TO = dt.datetime(9999, 12, 31, 23, 59, 59, 997000)
WIDTHS = {"StockSymbol": 50, "BloombergTicker": 50, "YahooTicker": 50, "StockName": 100, "BusinessSummary": 4000}
TRACKED = ("IndustryName", "SectorName", "BusinessSummary")
KEYS = ("StockSymbol", "BloombergTicker", "YahooTicker", "StockCurrency")
TEXT = ("StockName", "CountryName", "IndustryName", "SectorName", "BusinessSummary")
COLS = ("StockSymbol", "BloombergTicker", "YahooTicker", "StockName", "StockCurrency", "CountryName",
        "IndustryName", "SectorName", "BusinessSummary")


BLANKS = " \t\n\r\x0b\x0c"


def _trim(v):
    return None if v is None else v.strip(BLANKS)


def normalize_stock_row(r: dict) -> dict:
    out = {}
    for c in KEYS:
        v = _trim(r[c])
        out[c] = "" if v is None else v.upper()
    for c in TEXT:
        v = _trim(r[c])
        out[c] = "" if v is None else v
    return out


def stock_dimension(rows: list[dict], currency_keys: dict[str, int]) -> list[dict]:
    """Apply stock files one at a time, in load-time order."""
    files: dict[tuple, list[dict]] = {}
    for r in rows:
        files.setdefault((r["file_ts"], r["batch_id"], r["file_name"]), []).append(r)
    versions: list[dict] = []
    active: dict[str, dict] = {}
    next_key = 1
    for (file_ts, _, _), file_rows in sorted(files.items()):
        by_symbol: dict[str, set] = {}
        for r in file_rows:
            n = normalize_stock_row(r)
            by_symbol.setdefault(n["StockSymbol"], set()).add(tuple(n[c] for c in COLS))
        new = []
        for symbol, variants in by_symbol.items():
            if len(variants) > 1:
                continue
            n = dict(zip(COLS, next(iter(variants))))
            if n["StockCurrency"] not in currency_keys:
                continue
            if any(len(n[c]) > w for c, w in WIDTHS.items()):
                continue
            current = active.get(symbol)
            if current is None:
                new.append((symbol, n, FIRST_FROM))
            elif any(current[c] != n[c] for c in TRACKED):
                current["ValidToDate"] = file_ts - dt.timedelta(seconds=1)
                current["ActiveFlag"] = False
                new.append((symbol, n, file_ts))
        for symbol, n, valid_from in sorted(new, key=lambda x: x[0]):
            v = {c: n[c] for c in COLS if c != "StockCurrency"}
            v.update(StockKey=next_key, StockCurrencyKey=currency_keys[n["StockCurrency"]],
                     ValidFromDate=valid_from, ValidToDate=OPEN_TO, ActiveFlag=True)
            next_key += 1
            versions.append(v)
            active[symbol] = v
    return versions


def exact_half_even(x: float, places: int = 2) -> Decimal | None:
    if x is None or x != x or x in (float("inf"), float("-inf")):
        return None
    return Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN)


def half_up(x: Decimal, places: int = 2) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def version_on(versions: list[dict], ticker_col: str, ticker: str, day: dt.date) -> dict | None:
    """The smallest-key version carrying ``ticker`` whose validity contains ``day`` at 00:00."""
    moment = dt.datetime.combine(day, dt.time())
    hits = [v for v in versions if v[ticker_col] == ticker and v["ValidFromDate"] <= moment <= v["ValidToDate"]]
    return min(hits, key=lambda v: v["StockKey"]) if hits else None


def date_key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def price_fact(current: list[dict], versions: list[dict], rates: dict[tuple, Decimal]) -> dict[tuple, dict]:
    """Price facts keyed by (StockKey, DateKey) from current bars, versions and (DateKey, CurrencyKey) rates."""
    out = {}
    for b in current:
        if b["conflict"]:
            continue
        prices = [b[c] for c in ("Open", "High", "Low", "Close")]
        if any(p is None or p != p for p in prices) or b["Volume"] is None:
            continue
        v = version_on(versions, "YahooTicker", b["YahooTicker"], b["Date"])
        if v is None:
            continue
        key = date_key(b["Date"])
        rate = rates.get((key, v["StockCurrencyKey"]))
        if rate is None:
            continue
        local = [exact_half_even(p) for p in prices]
        row = {"StockKey": v["StockKey"], "DateKey": key, "LocalCurrencyKey": v["StockCurrencyKey"],
               "VolumeAmount": b["Volume"]}
        for name, value in zip(("Open", "High", "Low", "Close"), local):
            row[f"{name}Price_LocalCurrency"] = value
            row[f"{name}Price_PLN"] = half_up(value * rate)
        out[(row["StockKey"], key)] = row
    return out


def price_movers(facts: dict[tuple, dict], k: int = 100) -> list[dict]:
    """The view over the latest two dates: truncated local-close change, top k by magnitude."""
    dates = sorted({key[1] for key in facts}, reverse=True)[:2]
    if len(dates) < 2:
        return []
    latest, prev = dates
    out = []
    for (stock, day), row in facts.items():
        if day != latest or (stock, prev) not in facts:
            continue
        before = facts[(stock, prev)]["ClosePrice_LocalCurrency"]
        if before <= 0:
            continue
        ratio = (row["ClosePrice_LocalCurrency"] / before)
        cut = ratio.quantize(Decimal("0.0001"), rounding="ROUND_DOWN")
        out.append({"StockKey": stock, "DateKey": day, "ClosePrice_LocalCurrency": row["ClosePrice_LocalCurrency"],
                    "ClosePrice_PLN": row["ClosePrice_PLN"], "PctChange": cut - 1})
    out.sort(key=lambda r: (-abs(r["PctChange"]), r["StockKey"]))
    return out[:k]


INDICATOR_FIELDS = ("NET_INCOME", "CUR_RATIO", "EBITDA", "OPER_MARGIN", "PROF_MARGIN", "RETURN_ON_ASSET",
                    "SALES_REV_TURN")


def indicator_fact(values: list[dict], versions: list[dict], rates: dict[tuple, Decimal]) -> dict[tuple, dict]:
    """Indicator facts keyed by (StockKey, QuarterDateKey): latest request per field, averaged, then converted."""
    latest: dict[tuple, tuple] = {}
    groups: dict[tuple, list] = {}
    for r in values:
        if r["field"] not in INDICATOR_FIELDS:
            continue
        ticker = _trim(r["BloombergTicker"]).upper()
        key = (ticker, r["date"], r["field"])
        order = (r["fetched_at"], r["request_id"])
        if key not in latest or order > latest[key]:
            latest[key] = order
        groups.setdefault((key, order), []).append(r["value"])
    wide: dict[tuple, dict] = {}
    for (ticker, day, field), order in latest.items():
        vals = [v for v in groups[((ticker, day, field), order)] if v is not None and v == v]
        if vals:
            wide.setdefault((ticker, day), {})[field] = sum(vals) / len(vals)
    out = {}
    for (ticker, day), fields in wide.items():
        if len(fields) < len(INDICATOR_FIELDS):
            continue
        v = version_on(versions, "BloombergTicker", ticker, day)
        if v is None:
            continue
        key = date_key(day)
        rate = rates.get((key, v["StockCurrencyKey"]))
        if rate is None:
            continue
        row = {"StockKey": v["StockKey"], "QuarterDateKey": key, "LocalCurrencyKey": v["StockCurrencyKey"]}
        for field, name in (("NET_INCOME", "NetIncome"), ("EBITDA", "EBITDA"), ("SALES_REV_TURN", "Revenue")):
            local = exact_half_even(fields[field])
            row[f"{name}_LocalCurrency"] = local
            row[f"{name}_PLN"] = half_up(local * rate)
        for field, name in (("PROF_MARGIN", "ProfitMargin"), ("OPER_MARGIN", "OperatingMargin"),
                            ("RETURN_ON_ASSET", "ReturnOnAsset"), ("CUR_RATIO", "CurrentRatio")):
            row[name] = exact_half_even(fields[field])
        out[(row["StockKey"], key)] = row
    return out


def daily_returns(facts: dict[tuple, dict], versions: list[dict]) -> dict[tuple, tuple]:
    """(symbol, DateKey) -> (PreviousDateKey, return_local, return_pln) over each symbol's rows."""
    symbol_of = {v["StockKey"]: v["StockSymbol"] for v in versions}
    series: dict[str, list] = {}
    for (stock, day), row in facts.items():
        series.setdefault(symbol_of[stock], []).append((day, row))
    out = {}
    for symbol, rows in series.items():
        rows.sort(key=lambda x: x[0])
        for (prev_day, prev), (day, row) in zip(rows, rows[1:]):
            def ret(col):
                before = prev[col]
                return None if before == 0 else float(row[col]) / float(before) - 1
            out[(symbol, day)] = (prev_day, ret("ClosePrice_LocalCurrency"), ret("ClosePrice_PLN"))
    return out


def monthly_ohlc(facts: dict[tuple, dict], versions: list[dict]) -> dict[tuple, tuple]:
    symbol_of = {v["StockKey"]: v["StockSymbol"] for v in versions}
    months: dict[tuple, list] = {}
    for (stock, day), row in facts.items():
        months.setdefault((symbol_of[stock], day // 100), []).append((day, row))
    out = {}
    for key, rows in months.items():
        rows.sort(key=lambda x: x[0])
        out[key] = (rows[0][1]["OpenPrice_LocalCurrency"], max(r["HighPrice_LocalCurrency"] for _, r in rows),
                    min(r["LowPrice_LocalCurrency"] for _, r in rows), rows[-1][1]["ClosePrice_LocalCurrency"],
                    sum(r["VolumeAmount"] for _, r in rows), len(rows))
    return out


def volume_movers(facts: dict[tuple, dict], k: int = 100) -> list[tuple]:
    from fractions import Fraction

    dates = sorted({key[1] for key in facts}, reverse=True)[:2]
    if len(dates) < 2:
        return []
    latest, prev = dates
    scored = []
    for (stock, day), row in facts.items():
        if day != latest or (stock, prev) not in facts or facts[(stock, prev)]["VolumeAmount"] <= 0:
            continue
        change = Fraction(row["VolumeAmount"], facts[(stock, prev)]["VolumeAmount"]) - 1
        shown = Decimal(change.numerator) / Decimal(change.denominator)
        scored.append((-abs(change), stock, half_up(shown, 4), row["VolumeAmount"]))
    scored.sort()
    return [(stock, latest, volume, pct) for _, stock, pct, volume in scored[:k]]
