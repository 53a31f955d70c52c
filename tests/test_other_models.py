"""Other attribution models and the input load, on made-up rows and against plain restatements."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.config import DEFAULT_RULES
from touchline.operators import audit, blocks, credit, lag, mart
from touchline.plans import jobs, load
from touchline.sources.tables import APP_VISITS_SCHEMA, LEAD_CLOSINGS_SCHEMA, read_leads, read_sessions
from touchline.sources.versioned import VersionedTable

from .conftest import rows_of
from .edge_rows import d, edge_tables, ts


def visit(visitor, day, hour, source, medium="cpc"):
    return (visitor, ts(day, hour), None, source, medium, None)


def won(lead, visitor, day, amount, status=142):
    return (lead, visitor, ts(day), amount, None, status)


def channel_of(source):
    for patterns, name in DEFAULT_RULES.channel_rules:
        if source is not None and any(p in source for p in patterns):
            return name
    return source


def brute_markov(sessions, leads):
    """Removal effects by stepping through the chain until nothing moves, once per removed channel."""
    won_at, journeys = {}, {}
    for row in leads:
        if row.status_id == 142 and row.visitor_id is not None:
            won_at[row.visitor_id] = min(row.created_at, won_at.get(row.visitor_id, row.created_at))
    for row in sessions:
        if row.visitor_id is not None and row.visit_date <= won_at.get(row.visitor_id, dt.datetime.max):
            name = channel_of(row.source)
            journeys.setdefault(row.visitor_id, set()).add((row.visit_date, name is None, name or ""))
    steps, wins = Counter(), 0
    for visitor, visits in journeys.items():
        path = ["start", *[("channel", x[1], x[2]) for x in sorted(visits)], "won" if visitor in won_at else "lost"]
        wins += visitor in won_at
        steps.update(zip(path, path[1:]))
    left = Counter()
    for (origin, _), n in steps.items():
        left[origin] += n

    def chance(removed=None):
        here, total = {"start": 1.0}, 0.0
        while sum(here.values()) > 1e-13:
            there = Counter()
            for (origin, target), n in steps.items():
                part = here.get(origin, 0.0) * n / left[origin]
                if target == "won":
                    total += part
                elif target not in ("lost", removed):
                    there[target] += part
            here = there
        return total

    channels = [c for c in left if c != "start"]
    effects = {c: 1 - chance(c) / chance() if wins else 0.0 for c in channels}
    whole = sum(effects.values())
    return {(None if c[1] else c[2]): (e, wins * e / whole if wins else 0.0) for c, e in effects.items()}


@pytest.mark.parametrize("which, side", [("sf0001", 512), ("sf0001", 4), ("odd_dir", 512)])
def test_markov_credit_equals_the_chain_stepped_through(spark, request, which, side):
    tables_dir = request.getfixturevalue(which)
    sessions, leads = read_sessions(spark, tables_dir), read_leads(spark, tables_dir)
    found = {r[0]: r[1:] for r in credit.markov_channel_credit(sessions, leads, side=side).collect()}
    expected = brute_markov(sessions.collect(), leads.collect())
    assert found.keys() == expected.keys()
    for name, values in expected.items():
        assert found[name] == pytest.approx(values, rel=1e-6, abs=1e-9), name


def test_markov_credit_without_wins_is_zero(spark):
    t = edge_tables(spark, sessions=[visit("v1", "2024-01-01", "10:00", None)], leads=[])
    assert rows_of(credit.markov_channel_credit(t.sessions, t.leads)) == [(None, 0.0, 0.0)]


def test_markov_credit_without_journeys_is_empty(spark):
    t = edge_tables(spark, sessions=[], leads=[won("1", "v1", "2024-01-05", 100)])
    assert rows_of(credit.markov_channel_credit(t.sessions, t.leads)) == []


def test_inverse_in_blocks_equals_the_whole_one(spark):
    rng = np.random.default_rng(3)
    whole = np.eye(11) * 3 - rng.random((11, 11)) * (rng.random((11, 11)) < 0.2)
    cuts = [0, 2, 7, 11]
    cells = [(i, j, cuts[i + 1] - cuts[i], cuts[j + 1] - cuts[j], r - cuts[i], c - cuts[j], float(whole[r, c]))
             for i in range(3) for j in range(3) for r in range(cuts[i], cuts[i + 1])
             for c in range(cuts[j], cuts[j + 1]) if whole[r, c]]
    df = spark.createDataFrame(cells, "i int, j int, height int, width int, row int, col int, value double")
    found = np.zeros((11, 11))
    for b in blocks.inverse(blocks.from_cells(df), 3).collect():
        found[cuts[b.i]:cuts[b.i + 1], cuts[b.j]:cuts[b.j + 1]] = blocks.as_matrix(b.height, b.width, bytes(b.cells))
    assert found == pytest.approx(np.linalg.inv(whole), abs=1e-12)


def test_models_share_one_lead_between_its_clicks(spark):
    clicks = [visit("v1", "2024-01-01", "10:00", "vk"), visit("v1", "2024-01-01", "10:00", "vk"),
              visit("v1", "2024-01-02", "10:00", None), visit("v1", "2024-01-03", "10:00", "yandex"),
              visit("v1", "2024-01-03", "10:00", "vc"), visit("v1", "2024-02-03", "10:00", "late")]
    t = edge_tables(spark, sessions=clicks, leads=[won("1", "v1", "2024-01-05", 100), won("1", "v1", "2024-01-06", 7),
                                                   won("2", "v2", "2024-01-06", 7)])
    found = {r[0]: r[2:] for r in rows_of(credit.attribution_model_comparison(t.sessions, t.leads))}
    assert found == {"vk": (1, 0, 0.25, 100, 0, 25.0), None: (0, 0, 0.25, 0, 0, 25.0),
                     "yandex": (0, 0, 0.25, 0, 0, 25.0), "vc": (0, 1, 0.25, 0, 100, 25.0)}


def test_last_closing_counts_and_leads_without_one_come_last(spark):
    attributed = spark.createDataFrame(
        [(v, ts("2024-01-01"), lead, ts("2024-01-03"), amount, 142) for v, lead, amount in
         (("a", "1", 5), ("b", "2", None), ("c", "3", 1))],
        "visitor_id string, visit_date timestamp_ntz, lead_id string, created_at timestamp_ntz, amount bigint, status_id int")
    closings = spark.createDataFrame(
        [("1", ts("2024-01-04")), ("1", ts("2024-01-09")), ("1", ts("2024-01-09")), ("2", ts("2024-01-02")),
         ("3", ts("2024-01-03"))], LEAD_CLOSINGS_SCHEMA)
    rows = lag.click_to_close_deciles(attributed, closings).orderBy(*lag.close_order()).collect()
    assert [(r.lead_id, r.days_to_close, r.amount, r.group_ntile) for r in rows] == [
        ("3", dt.timedelta(days=2), 1, 1), ("1", dt.timedelta(days=8), 5, 2), ("2", None, 0, None)]


def test_payback_adds_up_by_week_after_the_click(spark):
    clicks = [visit("v1", "2024-01-01", "10:00", "vk"), visit("v2", "2024-01-07", "10:00", "vk"),
              visit("v3", "2024-01-08", "10:00", "vk")]
    leads = [won("1", "v1", "2024-01-02", 100), won("2", "v2", "2024-01-30", 60)]
    t = edge_tables(spark, sessions=clicks, leads=leads, vk_ads=[(d("2024-01-03"), "vk", "cpc", None, 80, 1)],
                    ya_ads=[(d("2024-01-03"), "yandex", "cpc", None, 10, 1)])
    attributed = jobs.touch.last_paid_click(t.sessions, t.leads)
    assert sorted(rows_of(mart.payback_curve(attributed, t.ads))) == [
        ("vk", d("2024-01-01"), 0, 2, 80, 100, 0.25), ("vk", d("2024-01-01"), 3, 2, 80, 160, 1.0),
        ("vk", d("2024-01-08"), 0, 1, 0, 0, None), ("yandex", d("2024-01-01"), 0, 0, 10, 0, -1.0)]


def test_tags_fold_composition_case_and_outer_space(spark):
    composed, apart = "партн\u0451рка", "партн\u0435\u0308рка"
    t = edge_tables(spark, sessions=[visit("v", "2024-01-01", "10:00", s, m) for s, m in
                                     ((composed, "cpc"), ("VK", None), ("a b", "a  b"))])
    app = spark.createDataFrame([("v", ts("2024-01-01"), s, None, None) for s in (apart, apart, "vk\u00a0", "a  b")],
                                APP_VISITS_SCHEMA)
    assert sorted(rows_of(audit.tag_variants_unicode(t.sessions, app))) == sorted([
        ("source", composed, composed, 1), ("source", apart, composed, 2),
        ("source", "VK", "vk", 1), ("source", "vk\u00a0", "vk", 1)])


def test_loading_twice_leaves_the_same_tables_and_attribution(spark, odd_dir, tmp_path):
    store = str(tmp_path / "store")
    first, second = (rows_of(load.attribution_input_load(spark, odd_dir, store)) for _ in range(2))
    assert first == second and all(read == again + aside + kept for _, read, again, aside, kept in first)
    clean = {}
    for feed, _, _, aside, kept in first:
        schema = jobs.tables.SCHEMAS[feed]
        clean[feed] = VersionedTable(spark, f"{store}/{feed}", schema, []).read()
        assert clean[feed].count() == clean[feed].distinct().count() == kept
        assert VersionedTable(spark, f"{store}/{load.QUARANTINE}/{feed}", schema, []).read().count() == aside
    raw = jobs.touch.last_paid_click(read_sessions(spark, odd_dir), read_leads(spark, odd_dir))
    again = jobs.touch.last_paid_click(clean["sessions"], clean["leads"])
    assert sorted(rows_of(raw.where("visitor_id IS NOT NULL")), key=repr) == sorted(rows_of(again), key=repr)


def test_models_follow_a_busy_visitor_over_many_days(spark):
    """Every hour of ten days has a click, from one of three channels in turn, and a lead half an hour later."""
    start = dt.datetime(2024, 1, 1)
    names = ["vk", "yandex", None]
    hours = [start + dt.timedelta(hours=h) for h in range(240)]
    clicks = [("v1", at, None, names[i % 3], "cpc", None) for i, at in enumerate(hours)]
    leads = [(str(i), "v1", at + dt.timedelta(minutes=30), i, None, 142) for i, at in enumerate(hours)]
    t = edge_tables(spark, sessions=clicks, leads=leads)
    found = {r[0]: r[2:] for r in credit.attribution_model_comparison(t.sessions, t.leads).collect()}
    for place, name in enumerate(names):
        seen = [len(range(place, i + 1, 3)) / (i + 1) for i in range(240)]
        own = range(place, 240, 3)
        assert found[name] == pytest.approx((
            240 if place == 0 else 0, len(own), sum(seen), sum(range(240)) if place == 0 else 0, sum(own),
            sum(i * share for i, share in enumerate(seen))))


def test_a_crawlers_journey_is_spread_over_tasks(spark):
    # Made-up visits: one visitor id every hour of a month, and no won lead that would end its journey.
    visits = edge_tables(spark, leads=[], sessions=[
        visit("crawler", f"2024-01-{day:02}", f"{hour:02}:00", "vk") for day in range(1, 31) for hour in range(24)]).sessions
    leads = edge_tables(spark).leads
    narrow = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in narrow}
    for key, value in narrow.items():
        spark.conf.set(key, value)
    try:
        rows = credit.journeys(visits, leads).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(r["count"] for r in rows) == 30 * 24
    assert max(r["count"] for r in rows) < 30 * 24 / 2
