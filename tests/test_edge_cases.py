"""Exact rows, in report order, on the hand-made edge-case data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.operators import funnel, lag, mart, spend, touch, traffic
from touchline.operators.coverage import attribution_coverage, unattributed_leads

from .edge_rows import LEADS, SESSIONS, YA_ADS, edge_tables, ts


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def _attributed(t):
    return touch.last_paid_click(t.sessions, t.leads)


def test_last_paid_click_rows_and_order(t):
    rows = touch.last_paid_click_report(t.sessions, t.leads).collect()
    got = [(r.visitor_id, r.utm_source, r.lead_id, r.amount) for r in rows]
    assert got == [("v1", "yandex", "L1", 1000), ("v4", "vk", "L5", 300), ("v3", "yandex", "L3", 200),
                   ("v5", "tg-channel", "L6", None), ("v2", "vk", None, None)]


def test_campaign_daily_mart(t):
    daily = mart.campaign_daily(_attributed(t), t.ads)
    rows = [tuple(r) for r in mart.campaign_daily_mart(daily).orderBy(*mart.campaign_daily_mart_order()).collect()]
    assert rows == [
        ("2023-06-01", "yandex", "cpc", "a", 2, 125, 2, 1, 1200),
        ("2023-06-02", "vk", "cpc", None, 1, 40, 1, 1, 300),
        ("2023-06-02", "tg-channel", "tg", "b", 1, None, 1, 1, None),
        ("2023-06-03", "vk", "cpc", "a", None, 70, None, None, None),
        ("2023-06-05", "vk", "social", "b", 1, None, 0, 0, None),
    ]


def test_channel_payback_puts_null_visitors_first(t):
    daily = mart.campaign_daily(_attributed(t), t.ads)
    rows = [tuple(r) for r in mart.channel_payback(daily).orderBy(*mart.channel_payback_order())
            .drop("day").collect()]
    assert rows == [
        ("01-06-2023", "yandex", "cpc", "a", 2, 125, 2, 1, 1200, 62.5),
        ("02-06-2023", "vk", "cpc", None, 1, 40, 1, 1, 300, 40.0),
        ("03-06-2023", "vk", "cpc", "a", None, 70, None, None, 0, 0.0),
        ("05-06-2023", "vk", "social", "b", 1, 0, 0, 0, 0, 0.0),
    ]


def test_roi_and_totals(t):
    payback = mart.channel_payback(mart.campaign_daily(_attributed(t), t.ads))
    roi = {(r.visit_date, r.utm_source): r.roi for r in mart.with_roi(payback).collect()}
    assert roi[("01-06-2023", "yandex")] == pytest.approx((1200 - 125) / 125)
    assert roi[("05-06-2023", "vk")] is None
    totals = {r.utm_source: tuple(r) for r in mart.channel_payback_totals(payback).collect()}
    assert totals["vk"] == ("vk", 2, 110, 1, 1, 300, 55.0, pytest.approx((300 - 110) / 110))
    assert totals["yandex"] == ("yandex", 2, 125, 2, 1, 1200, 62.5, pytest.approx(1075 / 125))


def test_tiles(t):
    visits = traffic.visit_total(t.sessions).collect()[0][0]
    assert visits == 11
    assert funnel.lead_total(t.leads).collect()[0][0] == 7
    assert tuple(funnel.funnel_conversion(t.sessions, t.leads).collect()[0]) == (7, 4, 63.64, 57.14)
    assert tuple(spend.spend_by_platform(t.ads).collect()[0]) == (110, 125, 235)


def test_spend_daily_keeps_each_platform(t):
    rows = sorted(r.total_cost for r in spend.spend_daily(t.ads).collect())
    assert rows == [40, 70, 125]


def test_channel_traffic(t):
    rows = {(r.utm_source, r.utm_medium, r.utm_campaign, r.visit_date): (r.visit_week, r.visit_month, r.count_visitor)
            for r in traffic.channel_traffic(t.sessions).collect()}
    assert len(rows) == 9
    assert rows[("yandex", "cpc", "a", "01-06-2023")] == (22, 6, 3)
    assert rows[("vk", "cpa", "b", "02-06-2023")] == (22, 6, 1)
    assert rows[("yandex", "organic", "organic", "02-06-2023")] == (22, 6, 1)
    assert sum(c for _, _, c in rows.values()) == 11


def test_attributed_visitors_daily(t):
    rows = [tuple(r) for r in traffic.attributed_visitors_daily_report(touch.last_paid_touch(t.sessions)).collect()]
    assert rows == [("yandex", "cpc", "01-06-2023", 2), ("tg-channel", "tg", "02-06-2023", 1),
                    ("vk", "cpc", "02-06-2023", 1), ("vk", "social", "05-06-2023", 1)]


def test_source_last_touch_orders_day_text(t):
    rows = [tuple(r) for r in traffic.source_touch_daily_report(traffic.source_touch(t.sessions, ["vk"])).collect()]
    assert rows == [("vk", "01-06-2023", 1), ("vk", "01-07-2023", 1), ("vk", "02-06-2023", 1),
                    ("vk", "05-06-2023", 1)]


def test_paid_vs_organic_sources_compete(t):
    touches = traffic.source_touch(t.sessions, ["organic", "yandex", "vk"])
    rows = [tuple(r) for r in traffic.source_touch_daily_report(touches).collect()]
    assert rows == [("yandex", "01-06-2023", 2), ("vk", "01-07-2023", 1), ("vk", "02-06-2023", 1),
                    ("organic", "03-06-2023", 1), ("vk", "05-06-2023", 1)]


def test_lag_tiles(t):
    rows = lag.lead_lag_deciles(_attributed(t)).orderBy(*lag.lag_order()).collect()
    got = [(r.lead_id, r.days_d, r.amount, r.group_ntile) for r in rows]
    assert got == [("L6", dt.timedelta(hours=6), 0, 1), ("L1", dt.timedelta(days=2), 1000, 2)]
    p90 = lag.lead_lag_p90(_attributed(t)).collect()[0]
    assert (p90.n_leads, p90.p90_days_d, p90.p90_days) == (2, dt.timedelta(days=2), 2.0)


def test_coverage_profile(t):
    row = attribution_coverage(t.sessions, t.leads).collect()[0]
    assert row.asDict() == {"paid_visitors": 5, "with_lead": 4, "several_candidates": 1,
                            "only_earlier_leads": 1, "won": 2, "purchase_by_reason_only": 1,
                            "paid_not_purchase": 1}


def test_unattributed_reasons(t):
    rows = {r.lead_id: r.reason for r in unattributed_leads(t.sessions, t.leads).collect()}
    assert rows == {"L2": "click_after_lead", "L4": "not_first_after_click", "L7": "no_paid_visit"}


def test_empty_leads(spark):
    t = edge_tables(spark, leads=[])
    assert tuple(funnel.funnel_conversion(t.sessions, t.leads).collect()[0]) == (0, 0, 0.0, None)
    rows = touch.last_paid_click(t.sessions, t.leads).collect()
    assert len(rows) == 5 and all(r.lead_id is None for r in rows)
    assert lag.lead_lag_p90(touch.last_paid_click(t.sessions, t.leads)).collect()[0].asDict() == {
        "n_leads": 0, "p90_days_d": None, "p90_days": None}


def test_empty_ya_ads(spark):
    t = edge_tables(spark, ya_ads=[])
    assert tuple(spend.spend_by_platform(t.ads).collect()[0]) == (110, None, None)


def test_visits_without_visitor_form_one_visitor(spark):
    extra = [(None, ts("2023-06-01", "13:00"), None, "yandex", "cpc", "a"),
             (None, ts("2023-06-01", "14:00"), None, "yandex", "cpc", "a")]
    t = edge_tables(spark, sessions=SESSIONS + extra)
    assert touch.last_paid_click(t.sessions, t.leads).count() == 6
    assert traffic.visit_total(t.sessions).collect()[0][0] == 11
    daily = mart.campaign_daily(touch.last_paid_click(t.sessions, t.leads), t.ads)
    assert daily.agg(F.sum("visitors_count")).collect()[0][0] == 5


def test_week_labels_across_years(spark):
    extra = [("v8", ts("2023-01-01", "10:00"), None, "organic", "organic", None)]
    t = edge_tables(spark, sessions=SESSIONS + extra)
    row = [r for r in traffic.channel_traffic(t.sessions).collect() if r.visit_date == "01-01-2023"][0]
    assert (row.visit_week, row.visit_month) == (52, 1)
    weekly = [r for r in traffic.channel_traffic_weekly(t.sessions).collect() if r.visit_week == 52]
    assert [(r.iso_year, r.count_visitor) for r in weekly] == [(2022, 1)]


def test_repeated_rows_do_not_change_attribution(spark):
    t = edge_tables(spark, sessions=SESSIONS + SESSIONS, leads=LEADS + LEADS, ya_ads=YA_ADS)
    rows = [(r.visitor_id, r.lead_id) for r in touch.last_paid_click_report(t.sessions, t.leads).collect()]
    assert rows == [("v1", "L1"), ("v4", "L5"), ("v3", "L3"), ("v5", "L6"), ("v2", None)]


def test_mismatching_mart_is_not_published(spark, sf0001, monkeypatch):
    import uuid

    from touchline.plans import jobs
    from touchline.session import checkpoint_dir
    from touchline.sources.versioned import VersionedTable

    real = mart.campaign_daily

    def losing_one_key(attributed, ads, rules):
        daily = real(attributed, ads, rules)
        first = daily.orderBy("day", "utm_source", "utm_medium", "utm_campaign").limit(1)
        return daily.exceptAll(first)

    monkeypatch.setattr(jobs.mart, "campaign_daily", losing_one_key)
    root = f"{checkpoint_dir(spark)}/mart-test-{uuid.uuid4().hex}"
    with pytest.raises(mart.MartMismatchError):
        jobs.publish_campaign_daily_mart(spark, sf0001, root)
    assert VersionedTable(spark, root, None, []).committed() == {}
    monkeypatch.setattr(jobs, "work_dir", lambda spark, job: f"{root}/{uuid.uuid4().hex}/{job}")
    assert jobs.mart_reconciliation(spark, sf0001).first().all_match is False
    monkeypatch.setattr(jobs.mart, "campaign_daily", real)
    row = jobs.publish_campaign_daily_mart(spark, sf0001, root).collect()[0]
    assert row.all_match and list(VersionedTable(spark, root, None, []).committed()) == [0]


def test_purchase_reason_variants_fold_spacing_case_and_composition(spark):
    import unicodedata
    from dataclasses import replace

    from touchline.config import DEFAULT_RULES
    from touchline.operators.audit import purchase_reason_variants
    from touchline.sources.tables import LEADS_SCHEMA

    # Made-up lead rows: one reason written composed, decomposed, padded, upper-cased
    # and with a doubled inner space, next to an unrelated reason and a NULL one.
    composed = "Выбрал курс й"
    decomposed = unicodedata.normalize("NFD", composed)
    assert decomposed != composed
    when = dt.datetime(2024, 1, 1)
    rows = [
        ("1", "v", when, 10, composed, 142),
        ("2", "v", when, 5, decomposed, 143),
        ("3", "v", when, None, "  " + composed.upper() + " ", 143),
        ("4", "v", when, 7, composed.replace(" ", "  ", 1), None),
        ("5", "v", when, 1, "Дорого", 143),
        ("6", "v", when, 1, None, 143),
    ]
    leads = spark.createDataFrame(rows, LEADS_SCHEMA)
    got = {(r.reason, r.status_id): (r.leads, r.amount, r.exact_match, r.counted_as_purchase)
           for r in purchase_reason_variants(leads, replace(DEFAULT_RULES, purchase_reason=composed)).collect()}
    assert got == {
        (composed, 142): (1, 10, True, True),
        (decomposed, 143): (1, 5, False, False),
        ("  " + composed.upper() + " ", 143): (1, None, False, False),
        (composed.replace(" ", "  ", 1), None): (1, 7, False, False),
    }


def test_campaign_unit_costs_leave_undefined_ratios_null(t):
    period = mart.campaign_period_mart(mart.campaign_daily(_attributed(t), t.ads))
    rows = {(r.utm_source, r.utm_medium, r.utm_campaign): r for r in mart.campaign_unit_costs(period).collect()}
    no_leads = rows[("vk", "social", "b")]
    assert (no_leads.visitors_count, no_leads.total_cost, no_leads.cpu, no_leads.cpl, no_leads.cppu,
            no_leads.roi) == (1, 0, 0.0, None, None, None)
    spend_only = rows[("vk", "cpc", "a")]
    assert (spend_only.visitors_count, spend_only.total_cost, spend_only.revenue, spend_only.cpu,
            spend_only.roi) == (None, 70, 0, None, -1.0)
