"""Each analytics job equals its SQL statement of the same result."""

from __future__ import annotations

import pytest

from mercato.plans import analytics as A
from tests.oracle import assert_same

CASES = [
    (A.star_join, A.STAR_JOIN_SQL),
    (A.sales_product_join, A.SALES_PRODUCT_JOIN_SQL),
    (A.sales_detail, A.SALES_DETAIL_SQL),
    (A.line_total, A.LINE_TOTAL_SQL),
    (A.amount_vs_list_price, A.AMOUNT_VS_LIST_PRICE_SQL),
    (A.date_range, A.DATE_RANGE_SQL),
    (A.date_range_filter, A.DATE_RANGE_FILTER_SQL),
    (A.auto_period_filter, A.AUTO_PERIOD_FILTER_SQL),
    (A.empty_period_guard, A.EMPTY_PERIOD_GUARD_SQL),
    (A.sales_report_compact, A.SALES_REPORT_COMPACT_SQL),
    (A.sales_report_detailed, A.SALES_REPORT_DETAILED_SQL),
    (A.total_revenue, A.TOTAL_REVENUE_SQL),
    (A.sales_count, A.SALES_COUNT_SQL),
    (A.revenue_by_product, A.REVENUE_BY_PRODUCT_SQL),
    (A.revenue_by_customer, A.REVENUE_BY_CUSTOMER_SQL),
    (A.top_product, A.TOP_PRODUCT_SQL),
    (A.top_customer, A.TOP_CUSTOMER_SQL),
    (A.sales_metrics, A.SALES_METRICS_SQL),
    (A.period_sales_metrics, A.PERIOD_SALES_METRICS_SQL),
    (A.sales_metrics_by_month, A.SALES_METRICS_BY_MONTH_SQL),
    (A.category_summary, A.CATEGORY_SUMMARY_SQL),
    (A.category_summary_by_month, A.CATEGORY_SUMMARY_BY_MONTH_SQL),
    (A.sort_categories_by_revenue, A.SORT_CATEGORIES_BY_REVENUE_SQL),
    (A.rounded_average, A.ROUNDED_AVERAGE_SQL),
    (A.format_dates, A.FORMAT_DATES_SQL),
    (A.format_currency, A.FORMAT_CURRENCY_SQL),
    (A.report_names, A.REPORT_NAMES_SQL),
    (A.summary_text, A.SUMMARY_TEXT_SQL),
    (A.orphan_sales_impact, A.ORPHAN_SALES_IMPACT_SQL),
    (A.discount_by_category, A.DISCOUNT_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)
