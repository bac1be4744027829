"""DuckDB statements of what the input audits return, over the input tables registered as views.

They restate each audit's definition independently of the Spark plan and
serve as its test oracle.  NaN is recognised by its text form, which holds for
every NaN payload a Parquet file may carry.
"""

import re

# Trimming removes space, tab, line feed, carriage return, vertical tab and form feed from both ends.
_BLANKS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def _trimmed(sql: str) -> str:
    """Rewrite every ``trim(x)`` to trim all white space, not only spaces."""
    return re.sub(r"\btrim\(([^()]+)\)", lambda m: f"trim({m.group(1)}, {_BLANKS})", sql)




def _nan(column: str) -> str:
    return f"(lower(CAST({column} AS VARCHAR)) LIKE '%nan%')"


DUPLICATE_BAR_AUDIT_SQL = _trimmed(f"""
WITH b AS (
  SELECT upper(trim(YahooTicker)) AS YahooTicker, Date, fetch_id, Open, High, Low, Close, AdjClose, Volume
  FROM price_bars
)
SELECT YahooTicker, Date, count(*)::BIGINT AS rows, count(DISTINCT fetch_id)::BIGINT AS downloads,
       count(DISTINCT (Open, High, Low, Close, AdjClose, Volume))::BIGINT AS distinct_values,
       max(CASE WHEN NOT {_nan('Close')} THEN Close END) - min(CASE WHEN NOT {_nan('Close')} THEN Close END) AS close_spread
FROM b GROUP BY YahooTicker, Date HAVING count(*) > 1
""")

CURRENT_BARS_SQL = _trimmed("""
WITH b AS (
  SELECT upper(trim(YahooTicker)) AS YahooTicker, Date, fetch_id, fetched_at, Open, High, Low, Close, AdjClose, Volume
  FROM price_bars
),
win AS (
  SELECT YahooTicker, Date, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id,
         max(fetched_at) AS fetched_at, count(*) AS all_rows
  FROM b GROUP BY YahooTicker, Date
),
w AS (
  SELECT b.YahooTicker, b.Date, b.fetch_id, count(*) AS copies,
         count(DISTINCT (Open, High, Low, Close, AdjClose, Volume)) AS tuples,
         any_value(Open) AS Open, any_value(High) AS High, any_value(Low) AS Low, any_value(Close) AS Close,
         any_value(AdjClose) AS AdjClose, any_value(Volume) AS Volume
  FROM b JOIN win USING (YahooTicker, Date, fetch_id)
  GROUP BY b.YahooTicker, b.Date, b.fetch_id
)
SELECT w.YahooTicker, w.Date, w.fetch_id, win.fetched_at,
       CASE WHEN tuples = 1 THEN Open END AS Open, CASE WHEN tuples = 1 THEN High END AS High,
       CASE WHEN tuples = 1 THEN Low END AS Low, CASE WHEN tuples = 1 THEN Close END AS Close,
       CASE WHEN tuples = 1 THEN AdjClose END AS AdjClose, CASE WHEN tuples = 1 THEN Volume END AS Volume,
       copies::INTEGER AS copies, (all_rows - copies)::INTEGER AS superseded, tuples > 1 AS conflict
FROM w JOIN win USING (YahooTicker, Date)
""")

REVISION_REPORT_SQL = _trimmed(f"""
WITH b AS (
  SELECT upper(trim(YahooTicker)) AS YahooTicker, Date, fetch_id, fetched_at, Close
  FROM price_bars WHERE Close IS NOT NULL AND NOT {_nan('Close')}
),
d AS (
  SELECT YahooTicker, Date, fetch_id, fetched_at, min(Close) AS c FROM b GROUP BY ALL
),
k AS (
  SELECT YahooTicker, Date, count(*) AS downloads,
         arg_min(c, (fetched_at, fetch_id)) AS first_close, arg_max(c, (fetched_at, fetch_id)) AS last_close
  FROM d GROUP BY YahooTicker, Date
),
v AS (SELECT YahooTicker, Date, count(DISTINCT Close) AS closes FROM b GROUP BY ALL)
SELECT YahooTicker, Date, downloads::BIGINT AS downloads, first_close, last_close,
       CASE WHEN first_close <> 0 THEN last_close / first_close - 1 END AS change
FROM k JOIN v USING (YahooTicker, Date) WHERE downloads >= 2 AND closes >= 2
""")

LATE_ARRIVAL_REPORT_SQL = _trimmed("""
SELECT (year(fetched_at) * 100 + month(fetched_at))::INTEGER AS month_key, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE (fetched_at::DATE - Date) > 4)::BIGINT AS late_rows,
       max(fetched_at::DATE - Date)::INTEGER AS max_lag
FROM price_bars WHERE Date >= DATE '2016-01-04' GROUP BY 1
""")

STOCK_FILE_CONFLICTS_SQL = _trimmed("""
WITH r AS (
  SELECT batch_id, coalesce(upper(trim(StockSymbol)), '') AS StockSymbol,
         coalesce(upper(trim(BloombergTicker)), '') AS bt, coalesce(upper(trim(YahooTicker)), '') AS yt,
         coalesce(trim(StockName), '') AS sn, coalesce(upper(trim(StockCurrency)), '') AS sc,
         coalesce(trim(CountryName), '') AS cn, coalesce(trim(IndustryName), '') AS inn,
         coalesce(trim(SectorName), '') AS se, coalesce(trim(BusinessSummary), '') AS bs
  FROM stock_files
)
SELECT batch_id, StockSymbol, count(*)::BIGINT AS rows,
       count(DISTINCT (bt, yt, sn, sc, cn, inn, se, bs))::BIGINT AS distinct_rows,
       count(DISTINCT (bt, yt, sn, sc, cn, inn, se, bs)) > 1 AS conflicting
FROM r GROUP BY batch_id, StockSymbol HAVING count(*) > 1
""")

COLUMN_CONSTRAINT_AUDIT_SQL = _trimmed("""
WITH w(column_name, width) AS (VALUES ('StockSymbol', 50), ('BloombergTicker', 50), ('YahooTicker', 50),
  ('StockName', 100), ('StockCurrency', 3), ('CountryName', 50), ('IndustryName', 50), ('SectorName', 50),
  ('BusinessSummary', 4000)),
v AS (
  SELECT 'StockSymbol' AS column_name, StockSymbol AS v FROM stock_files
  UNION ALL SELECT 'BloombergTicker', BloombergTicker FROM stock_files
  UNION ALL SELECT 'YahooTicker', YahooTicker FROM stock_files
  UNION ALL SELECT 'StockName', StockName FROM stock_files
  UNION ALL SELECT 'StockCurrency', StockCurrency FROM stock_files
  UNION ALL SELECT 'CountryName', CountryName FROM stock_files
  UNION ALL SELECT 'IndustryName', IndustryName FROM stock_files
  UNION ALL SELECT 'SectorName', SectorName FROM stock_files
  UNION ALL SELECT 'BusinessSummary', BusinessSummary FROM stock_files
)
SELECT column_name, width::INTEGER AS width, count(*) FILTER (WHERE v IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE trim(v) = '')::BIGINT AS empties,
       count(*) FILTER (WHERE length(trim(v)) > width)::BIGINT AS over_width,
       coalesce(max(length(trim(v))), 0)::INTEGER AS max_length
FROM v JOIN w USING (column_name) GROUP BY column_name, width
""")

ORPHAN_REFERENCE_AUDIT_SQL = _trimmed("""
WITH refs AS (
  SELECT 'price_bars.YahooTicker' AS reference, coalesce(upper(trim(YahooTicker)), '') AS value FROM price_bars
  WHERE coalesce(upper(trim(YahooTicker)), '') NOT IN
        (SELECT upper(trim(YahooTicker)) FROM stock_files WHERE YahooTicker IS NOT NULL)
  UNION ALL
  SELECT 'indicator_values.BloombergTicker', coalesce(upper(trim(BloombergTicker)), '') FROM indicator_values
  WHERE coalesce(upper(trim(BloombergTicker)), '') NOT IN
        (SELECT upper(trim(BloombergTicker)) FROM stock_files WHERE BloombergTicker IS NOT NULL)
  UNION ALL
  SELECT 'stock_files.StockCurrency', coalesce(upper(trim(StockCurrency)), '') FROM stock_files
  WHERE coalesce(upper(trim(StockCurrency)), '') NOT IN
        (SELECT upper(trim(CurrencyCode)) FROM currency_seed WHERE CurrencyCode IS NOT NULL)
  UNION ALL
  SELECT 'rate_responses.code', coalesce(upper(trim(code)), '') FROM rate_responses
  WHERE coalesce(upper(trim(code)), '') NOT IN
        (SELECT upper(trim(CurrencyCode)) FROM currency_seed WHERE CurrencyCode IS NOT NULL)
)
SELECT reference, value, count(*)::BIGINT AS rows FROM refs GROUP BY reference, value
""")

STALE_TICKER_REPORT_SQL = _trimmed("""
WITH cb AS (SELECT DISTINCT upper(trim(YahooTicker)) AS YahooTicker, Date FROM price_bars),
cal AS (SELECT DISTINCT Date FROM cb),
t AS (SELECT YahooTicker, max(Date) AS last_date FROM cb GROUP BY YahooTicker)
SELECT YahooTicker, last_date, (SELECT count(*) FROM cal WHERE cal.Date > t.last_date)::BIGINT AS behind
FROM t WHERE (SELECT count(*) FROM cal WHERE cal.Date > t.last_date) > 5
""")

BAR_COVERAGE_REPORT_SQL = _trimmed("""
WITH cb AS (SELECT DISTINCT upper(trim(YahooTicker)) AS YahooTicker, Date FROM price_bars),
cal AS (SELECT DISTINCT Date FROM cb),
t AS (SELECT YahooTicker, min(Date) AS first_date, max(Date) AS last_date, count(*) AS bars
      FROM cb GROUP BY YahooTicker)
SELECT YahooTicker, first_date, last_date, bars::BIGINT AS bars,
       (SELECT count(*) FROM cal WHERE cal.Date BETWEEN t.first_date AND t.last_date)::BIGINT AS expected,
       ((SELECT count(*) FROM cal WHERE cal.Date BETWEEN t.first_date AND t.last_date) - bars)::BIGINT AS missing
FROM t
""")

OHLC_CONSISTENCY_AUDIT_SQL = _trimmed(f"""
WITH c AS ({{current}}),
f AS (
  SELECT YahooTicker, Date,
    (Open IS NULL OR {_nan('Open')} OR High IS NULL OR {_nan('High')} OR Low IS NULL OR {_nan('Low')}
     OR Close IS NULL OR {_nan('Close')}) AS missing_price, Open, High, Low, Close, Volume
  FROM c WHERE NOT conflict
)
SELECT YahooTicker, Date, missing_price,
  (NOT missing_price AND (Open <= 0 OR High <= 0 OR Low <= 0 OR Close <= 0)) AS nonpositive_price,
  (NOT missing_price AND High < Low) AS high_below_low,
  (NOT missing_price AND (High < Open OR High < Close OR Low > Open OR Low > Close)) AS outside_range,
  (Volume IS NULL OR Volume < 0) AS bad_volume
FROM f
WHERE missing_price OR (NOT missing_price AND (Open <= 0 OR High <= 0 OR Low <= 0 OR Close <= 0))
   OR (NOT missing_price AND High < Low)
   OR (NOT missing_price AND (High < Open OR High < Close OR Low > Open OR Low > Close))
   OR Volume IS NULL OR Volume < 0
""").replace("{current}", CURRENT_BARS_SQL)
