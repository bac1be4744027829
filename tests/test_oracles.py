"""Jobs against independent DuckDB statements of what they return, on the odd and sf0.01 inputs."""

from __future__ import annotations

import pytest

from kantor import jobs
from kantor.plans import audits_sql, indicators_sql, rates_sql
from kantor.plans.warehouse import Warehouse
from tests.oracle import assert_same

CASES = [
    ("duplicate_bar_audit", audits_sql.DUPLICATE_BAR_AUDIT_SQL),
    ("current_bars", audits_sql.CURRENT_BARS_SQL),
    ("revision_report", audits_sql.REVISION_REPORT_SQL),
    ("late_arrival_report", audits_sql.LATE_ARRIVAL_REPORT_SQL),
    ("stock_file_conflicts", audits_sql.STOCK_FILE_CONFLICTS_SQL),
    ("column_constraint_audit", audits_sql.COLUMN_CONSTRAINT_AUDIT_SQL),
    ("orphan_reference_audit", audits_sql.ORPHAN_REFERENCE_AUDIT_SQL),
    ("stale_ticker_report", audits_sql.STALE_TICKER_REPORT_SQL),
    ("bar_coverage_report", audits_sql.BAR_COVERAGE_REPORT_SQL),
    ("ohlc_consistency_audit", audits_sql.OHLC_CONSISTENCY_AUDIT_SQL),
    ("unknown_currency_report", rates_sql.UNKNOWN_CURRENCY_REPORT_SQL),
    ("rejected_response_report", rates_sql.REJECTED_RESPONSE_REPORT_SQL),
    ("flatten_rate_payloads", rates_sql.FLATTEN_RATE_PAYLOADS_OUTPUT_SQL),
    ("rate_gap_report", rates_sql.RATE_GAP_REPORT_SQL),
    ("fill_rate_gaps", rates_sql.FILL_RATE_GAPS_SQL),
    ("fx_monthly_average", rates_sql.FX_MONTHLY_AVERAGE_SQL),
    ("rate_watermarks", rates_sql.RATE_WATERMARKS_SQL),
    ("pivot_indicators", indicators_sql.PIVOT_INDICATORS_SQL),
    ("write_rate_extract", rates_sql.WRITE_RATE_EXTRACT_SQL),
    ("rate_request_windows", rates_sql.RATE_REQUEST_WINDOWS_SQL),
    ("rate_revision_report", rates_sql.RATE_REVISION_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_statement(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    assert_same(getattr(jobs, name)(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_dimension_and_rate_fact_match_statements(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    wh = Warehouse(spark, root)
    assert_same(wh.currencies, root, rates_sql.CURRENCY_DIMENSION_SQL)
    assert_same(wh.rate_fact, root, rates_sql.RATE_FACT_SQL)
