"""Each report against an independent DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from touchline.operators import audit, coverage, credit, funnel, lag, mart, spend, touch, traffic
from touchline.plans import jobs, load

from .conftest import assert_same, reference_rows, rows_of

# (job, reference SQL, whether the report order is part of the result)
CASES = {
    "last_paid_touch": (jobs.last_paid_touch, touch.LAST_PAID_TOUCH_SQL, False),
    "last_paid_click": (jobs.last_paid_click, touch.LAST_PAID_CLICK_SQL, True),
    "campaign_daily_mart": (jobs.campaign_daily_mart, mart.CAMPAIGN_DAILY_MART_SQL, True),
    "csv_round_trip": (jobs.csv_round_trip, mart.CAMPAIGN_DAILY_MART_SQL, False),
    "campaign_period_mart": (jobs.campaign_period_mart, mart.CAMPAIGN_PERIOD_MART_SQL, True),
    "channel_payback": (jobs.channel_payback, mart.CHANNEL_PAYBACK_SQL, True),
    "campaign_unit_costs": (jobs.campaign_unit_costs, mart.CAMPAIGN_UNIT_COSTS_SQL, True),
    "channel_payback_roi": (jobs.channel_payback_roi, mart.CHANNEL_PAYBACK_ROI_SQL, True),
    "channel_payback_totals": (jobs.channel_payback_totals, mart.CHANNEL_PAYBACK_TOTALS_SQL, False),
    "mart_reconciliation": (jobs.mart_reconciliation, mart.MART_RECONCILIATION_SQL, False),
    "spend_by_platform": (jobs.spend_by_platform, spend.SPEND_BY_PLATFORM_SQL, False),
    "spend_daily": (jobs.spend_daily, spend.SPEND_DAILY_SQL, False),
    "spend_daily_by_platform": (jobs.spend_daily_by_platform, spend.SPEND_DAILY_BY_PLATFORM_SQL, False),
    "visit_total": (jobs.visit_total, traffic.VISIT_TOTAL_SQL, False),
    "visitor_distinct_total": (jobs.visitor_distinct_total, traffic.VISITOR_DISTINCT_TOTAL_SQL, False),
    "channel_traffic": (jobs.channel_traffic, traffic.CHANNEL_TRAFFIC_SQL, False),
    "channel_traffic_weekly": (jobs.channel_traffic_weekly, traffic.CHANNEL_TRAFFIC_WEEKLY_SQL, False),
    "channel_traffic_monthly": (jobs.channel_traffic_monthly, traffic.CHANNEL_TRAFFIC_MONTHLY_SQL, False),
    "source_channel_map": (jobs.source_channel_map, traffic.SOURCE_CHANNEL_MAP_SQL, False),
    "attributed_visitors_daily": (jobs.attributed_visitors_daily, traffic.ATTRIBUTED_VISITORS_DAILY_SQL, True),
    "attributed_visitors_weekly": (jobs.attributed_visitors_weekly, traffic.ATTRIBUTED_VISITORS_WEEKLY_SQL, False),
    "attributed_visitors_monthly": (jobs.attributed_visitors_monthly, traffic.ATTRIBUTED_VISITORS_MONTHLY_SQL, False),
    "source_last_touch_daily": (jobs.source_last_touch_daily, traffic.SOURCE_LAST_TOUCH_DAILY_SQL, True),
    "paid_vs_organic_daily": (jobs.paid_vs_organic_daily, traffic.PAID_VS_ORGANIC_DAILY_SQL, True),
    "ads_organic_daily": (jobs.ads_organic_daily, traffic.ADS_ORGANIC_DAILY_SQL, False),
    "ads_organic_correlation": (jobs.ads_organic_correlation, traffic.ADS_ORGANIC_CORRELATION_SQL, False),
    "lead_total": (jobs.lead_total, funnel.LEAD_TOTAL_SQL, False),
    "funnel_conversion": (jobs.funnel_conversion, funnel.FUNNEL_CONVERSION_SQL, False),
    "channel_funnel": (jobs.channel_funnel, funnel.CHANNEL_FUNNEL_SQL, True),
    "lead_lag_deciles": (jobs.lead_lag_deciles, lag.LEAD_LAG_DECILES_SQL, True),
    "lead_lag_decile_bounds": (jobs.lead_lag_decile_bounds, lag.LEAD_LAG_DECILE_BOUNDS_SQL, True),
    "lead_lag_p90": (jobs.lead_lag_p90, lag.LEAD_LAG_P90_SQL, False),
    "lead_lag_by_channel": (jobs.lead_lag_by_channel, lag.LEAD_LAG_BY_CHANNEL_SQL, True),
    "attribution_coverage": (jobs.attribution_coverage, coverage.ATTRIBUTION_COVERAGE_SQL, False),
    "unattributed_leads": (jobs.unattributed_leads, coverage.UNATTRIBUTED_LEADS_SQL, False),
    "unmatched_spend": (jobs.unmatched_spend, audit.UNMATCHED_SPEND_SQL, False),
    "tag_variants_unicode": (jobs.tag_variants_unicode, audit.TAG_VARIANTS_UNICODE_SQL, False),
    "attribution_input_load": (load.attribution_input_load, load.ATTRIBUTION_INPUT_LOAD_SQL, False),
    "attribution_model_comparison": (jobs.attribution_model_comparison, credit.ATTRIBUTION_MODEL_COMPARISON_SQL, False),
    "conversion_paths": (jobs.conversion_paths, credit.CONVERSION_PATHS_SQL, False),
    "app_attribution_shift": (jobs.app_attribution_shift, credit.APP_ATTRIBUTION_SHIFT_SQL, False),
    "repeat_click_cost": (jobs.repeat_click_cost, spend.REPEAT_CLICK_COST_SQL, False),
    "click_to_close_deciles": (jobs.click_to_close_deciles, lag.CLICK_TO_CLOSE_DECILES_SQL, True),
    "payback_curve": (jobs.payback_curve, mart.PAYBACK_CURVE_SQL, False),
    "tag_variants": (jobs.tag_variants, audit.TAG_VARIANTS_SQL, False),
    "purchase_reason_variants": (jobs.purchase_reason_variants, audit.PURCHASE_REASON_VARIANTS_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    job, sql, ordered = CASES[name]
    assert_same(rows_of(job(spark, tables_dir)), reference_rows(tables_dir, sql), ordered=ordered)
