"""DuckDB statements of what the currency and rate jobs return, over the input tables as views.

They restate each job's definition independently of the Spark plan and serve
as its test oracle.  Mid rates are read from the JSON text as decimals, which
is the value the service published.
"""

import re

# Trimming removes space, tab, line feed, carriage return, vertical tab and form feed from both ends.
_BLANKS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def _trimmed(sql: str) -> str:
    """Rewrite every ``trim(x)`` to trim all white space, not only spaces."""
    return re.sub(r"\btrim\(([^()]+)\)", lambda m: f"trim({m.group(1)}, {_BLANKS})", sql)



CURRENCY_DIMENSION_SQL = _trimmed("""
WITH valid AS (
  SELECT DISTINCT batch_id, file_name, line_no, upper(trim(CurrencyCode)) AS code,
         coalesce(trim(CurrencyName), '') AS name
  FROM currency_seed WHERE regexp_full_match(coalesce(upper(trim(CurrencyCode)), ''), '[A-Z]{3}')
),
first AS (
  SELECT code, arg_min(name, (batch_id, line_no)) AS name, min(batch_id) AS b FROM valid GROUP BY code
)
SELECT row_number() OVER (ORDER BY b, code)::INTEGER AS CurrencyKey, name AS CurrencyName, code AS CurrencyCode
FROM first
""")

UNKNOWN_CURRENCY_REPORT_SQL = _trimmed(f"""
WITH dim AS ({CURRENCY_DIMENSION_SQL}),
r AS (SELECT coalesce(upper(trim(StockCurrency)), '') AS StockCurrency, upper(trim(StockSymbol)) AS s, batch_id
      FROM stock_files)
SELECT StockCurrency, count(*)::BIGINT AS rows, count(DISTINCT s)::BIGINT AS symbols, min(batch_id) AS first_batch
FROM r WHERE StockCurrency NOT IN (SELECT CurrencyCode FROM dim) GROUP BY StockCurrency
""")

REJECTED_RESPONSE_REPORT_SQL = _trimmed("""
WITH r AS (
  SELECT response_id, code, status, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS j
  FROM rate_responses
)
SELECT response_id, code, status,
  CASE WHEN status IS DISTINCT FROM 200 THEN 'status'
       WHEN j IS NULL THEN 'invalid_json'
       WHEN coalesce(json_type(j, '$.rates'), '') <> 'ARRAY' THEN 'no_rates'
       WHEN upper(trim(json_extract_string(j, '$.code'))) IS DISTINCT FROM upper(trim(code)) THEN 'code_mismatch'
  END AS reason
FROM r
WHERE status IS DISTINCT FROM 200 OR j IS NULL OR coalesce(json_type(j, '$.rates'), '') <> 'ARRAY'
   OR upper(trim(json_extract_string(j, '$.code'))) IS DISTINCT FROM upper(trim(code))
""")

FLATTEN_RATE_PAYLOADS_SQL = _trimmed("""
WITH ok AS (
  SELECT response_id, fetched_at, body AS j, CAST(json_extract(body, '$.rates') AS JSON[]) AS rates
  FROM rate_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, '$.rates') = 'ARRAY'
),
q AS (
  SELECT response_id, fetched_at, json_extract_string(j, '$.code') AS code,
         unnest(rates) AS quote, unnest(generate_series(0, len(rates) - 1)) AS position
  FROM ok
)
SELECT response_id, position::INTEGER AS position, fetched_at, code,
       try_strptime(json_extract_string(quote, '$.effectiveDate'), '%Y-%m-%d')::DATE AS effective_date,
       CAST(json_extract(quote, '$.mid') AS DOUBLE) AS mid,
       CAST(json_extract_string(quote, '$.mid') AS DECIMAL(38, 10)) AS mid_text
FROM q
""")

FLATTEN_RATE_PAYLOADS_OUTPUT_SQL = _trimmed(f"""
SELECT response_id, position, fetched_at, code, effective_date, mid FROM ({FLATTEN_RATE_PAYLOADS_SQL})
""")

WINNING_QUOTES_SQL = _trimmed(f"""
WITH f AS ({FLATTEN_RATE_PAYLOADS_SQL}),
n AS (SELECT *, upper(trim(code)) AS c FROM f WHERE effective_date IS NOT NULL AND code IS NOT NULL AND mid_text IS NOT NULL)
SELECT c AS code, effective_date,
       round(arg_max(mid_text, (fetched_at, response_id, position)), 4)::DECIMAL(10, 4) AS mid
FROM n GROUP BY c, effective_date
""")

RATE_FACT_SQL = _trimmed(f"""
WITH w AS ({WINNING_QUOTES_SQL}),
g AS (SELECT code, effective_date, mid,
             lead(effective_date) OVER (PARTITION BY code ORDER BY effective_date) AS nxt
      FROM w WHERE mid IS NOT NULL AND code <> 'PLN'),
d AS (SELECT code, mid, unnest(generate_series(effective_date, coalesce(nxt - 1, effective_date),
                                               INTERVAL 1 DAY))::DATE AS day FROM g),
dim AS ({CURRENCY_DIMENSION_SQL})
SELECT (year(day) * 10000 + month(day) * 100 + day(day))::INTEGER AS ConversionDateKey,
       CurrencyKey AS SourceCurrencyKey, mid AS SourceCurrencyToPLN_ExchangeRate
FROM d JOIN dim ON d.code = dim.CurrencyCode
""")

RATE_GAP_REPORT_SQL = _trimmed(f"""
WITH f AS ({FLATTEN_RATE_PAYLOADS_SQL}),
d AS (SELECT DISTINCT upper(trim(code)) AS code, effective_date FROM f
      WHERE effective_date IS NOT NULL AND code IS NOT NULL),
n AS (SELECT code, effective_date, lead(effective_date) OVER (PARTITION BY code ORDER BY effective_date) AS nxt
      FROM d)
SELECT code, (effective_date + 1)::DATE AS gap_start, (nxt - 1)::DATE AS gap_end,
       (nxt - effective_date - 1)::INTEGER AS days
FROM n WHERE nxt - effective_date - 1 > 3
""")

FILL_RATE_GAPS_SQL = _trimmed(f"""
WITH f AS ({FLATTEN_RATE_PAYLOADS_SQL}),
n AS (SELECT *, upper(trim(code)) AS c, fetched_at::DATE AS run_date FROM f
      WHERE effective_date IS NOT NULL AND code IS NOT NULL AND mid_text IS NOT NULL),
w AS (SELECT run_date, c AS code, effective_date,
             round(arg_max(mid_text, (fetched_at, response_id, position)), 4)::DECIMAL(10, 4) AS mid
      FROM n GROUP BY run_date, c, effective_date),
g AS (SELECT *, lead(effective_date) OVER (PARTITION BY run_date, code ORDER BY effective_date) AS nxt
      FROM w WHERE mid IS NOT NULL),
d AS (SELECT run_date, code, mid, effective_date,
             unnest(generate_series(effective_date, coalesce(nxt - 1, effective_date), INTERVAL 1 DAY))::DATE AS day
      FROM g)
SELECT run_date, code AS SourceCurrency, (year(day) * 10000 + month(day) * 100 + day(day))::INTEGER AS ConversionDateKey,
       mid AS SourceCurrencyToPLN_ExchangeRate, day <> effective_date AS filled
FROM d
""")

FX_MONTHLY_AVERAGE_SQL = _trimmed(f"""
WITH r AS ({RATE_FACT_SQL}), dim AS ({CURRENCY_DIMENSION_SQL})
SELECT CurrencyCode, (ConversionDateKey // 100)::INTEGER AS month_key,
       sum(SourceCurrencyToPLN_ExchangeRate)::DOUBLE / count(*) AS avg_rate,
       min(SourceCurrencyToPLN_ExchangeRate) AS min_rate, max(SourceCurrencyToPLN_ExchangeRate) AS max_rate,
       count(*)::INTEGER AS days
FROM r JOIN dim ON r.SourceCurrencyKey = dim.CurrencyKey GROUP BY ALL
""")

RATE_WATERMARKS_SQL = _trimmed(f"""
WITH r AS ({RATE_FACT_SQL}), dim AS ({CURRENCY_DIMENSION_SQL}),
m AS (SELECT SourceCurrencyKey, max(ConversionDateKey) AS k FROM r GROUP BY ALL)
SELECT CurrencyCode,
       coalesce(strptime(k::VARCHAR, '%Y%m%d')::DATE, DATE '2002-01-01') AS Date
FROM dim LEFT JOIN m ON m.SourceCurrencyKey = dim.CurrencyKey WHERE CurrencyCode <> 'PLN'
""")

WRITE_RATE_EXTRACT_SQL = _trimmed(f"""
WITH r AS ({RATE_FACT_SQL}), dim AS ({CURRENCY_DIMENSION_SQL}),
t AS (SELECT CurrencyCode, ConversionDateKey,
             regexp_replace(CAST(SourceCurrencyToPLN_ExchangeRate AS VARCHAR), '0+$', '') AS s
      FROM r JOIN dim ON r.SourceCurrencyKey = dim.CurrencyKey)
SELECT CurrencyCode AS SourceCurrency, ConversionDateKey,
       CAST(ConversionDateKey AS VARCHAR) || ';' ||
       replace(CASE WHEN s LIKE '%.' THEN s || '0' ELSE s END, '.', ',') || ';' || CurrencyCode AS line
FROM t
""")

RATE_REQUEST_WINDOWS_SQL = _trimmed(f"""
WITH w AS ({RATE_WATERMARKS_SQL}),
s AS (SELECT CurrencyCode, (Date + 1)::DATE AS start_date FROM w WHERE Date + 1 < DATE '2024-07-01'),
x AS (SELECT CurrencyCode,
             unnest(generate_series(start_date, DATE '2024-06-30', INTERVAL 94 DAY))::DATE AS window_start FROM s)
SELECT CurrencyCode, window_start, least(DATE '2024-07-01', (window_start + 93)::DATE) AS window_end FROM x
""")

RATE_REVISION_REPORT_SQL = _trimmed(f"""
WITH f AS ({FLATTEN_RATE_PAYLOADS_SQL}),
q AS (SELECT upper(trim(code)) AS code, effective_date, response_id, fetched_at, position, mid FROM f
      WHERE effective_date IS NOT NULL AND code IS NOT NULL AND mid IS NOT NULL)
SELECT code, effective_date, count(DISTINCT response_id)::BIGINT AS responses,
       arg_min(mid, (fetched_at, response_id, position)) AS first_mid,
       arg_max(mid, (fetched_at, response_id, position)) AS last_mid,
       CASE WHEN arg_min(mid, (fetched_at, response_id, position)) <> 0
            THEN arg_max(mid, (fetched_at, response_id, position))
                 / arg_min(mid, (fetched_at, response_id, position)) - 1 END AS change
FROM q GROUP BY code, effective_date HAVING min(mid) <> max(mid)
""")
