"""DuckDB statement of what the indicator pivot returns, over the input tables as views.

It restates the pivot's definition independently of the Spark plan and serves
as its test oracle.
"""

from kantor.plans.audits_sql import _nan, _trimmed

PIVOT_INDICATORS_SQL = _trimmed(f"""
WITH l AS (
  SELECT request_id, upper(trim(BloombergTicker)) AS BloombergTicker, date, field,
         CASE WHEN {_nan('value')} THEN NULL ELSE value END AS v
  FROM indicator_values
  WHERE field IN ('NET_INCOME', 'CUR_RATIO', 'EBITDA', 'OPER_MARGIN', 'PROF_MARGIN', 'RETURN_ON_ASSET',
                  'SALES_REV_TURN')
),
w AS (
  SELECT request_id, BloombergTicker, date,
         avg(v) FILTER (WHERE field = 'NET_INCOME') AS NET_INCOME,
         avg(v) FILTER (WHERE field = 'CUR_RATIO') AS CUR_RATIO,
         avg(v) FILTER (WHERE field = 'EBITDA') AS EBITDA,
         avg(v) FILTER (WHERE field = 'OPER_MARGIN') AS OPER_MARGIN,
         avg(v) FILTER (WHERE field = 'PROF_MARGIN') AS PROF_MARGIN,
         avg(v) FILTER (WHERE field = 'RETURN_ON_ASSET') AS RETURN_ON_ASSET,
         avg(v) FILTER (WHERE field = 'SALES_REV_TURN') AS SALES_REV_TURN
  FROM l GROUP BY request_id, BloombergTicker, date
)
SELECT * FROM w
WHERE NET_INCOME IS NOT NULL AND CUR_RATIO IS NOT NULL AND EBITDA IS NOT NULL AND OPER_MARGIN IS NOT NULL
  AND PROF_MARGIN IS NOT NULL AND RETURN_ON_ASSET IS NOT NULL AND SALES_REV_TURN IS NOT NULL
""")
