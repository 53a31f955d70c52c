"""Streams and incremental refreshes end equal to the batch reports, across restarts and reruns."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from touchline.operators import mart, touch
from touchline.plans.upsert import AttributionStore, MartRefresh
from touchline.session import checkpoint_dir
from touchline.sources import batches
from touchline.sources.tables import Tables
from touchline.streaming.attribution import attribution_store, start_attribution_stream
from touchline.streaming.traffic import start_traffic_stream, traffic_counts, traffic_table

from .conftest import assert_same, rows_of
from .edge_rows import d, edge_tables, ts


def _fresh(spark, name: str) -> str:
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _halves(t: Tables, cut: str) -> tuple[Tables, Tables]:
    """Rows from ``cut`` on first, earlier rows second: later clicks arrive before earlier ones."""
    def part(df, col, late):
        cond = F.col(col) >= F.lit(cut).cast(df.schema[col].dataType)
        return df.where(cond if late else ~cond)
    return tuple(Tables(sessions=part(t.sessions, "visit_date", late),
                        leads=part(t.leads, "created_at", late),
                        ads={p: part(df, "campaign_date", late) for p, df in t.ads.items()})
                 for late in (True, False))


def test_attribution_stream_survives_restart(spark):
    t = edge_tables(spark)
    root = _fresh(spark, "stream")
    first, second = _halves(t, "2023-06-02")
    for wave in (first, second, None):
        if wave is not None:
            wave.sessions.write.mode("append").parquet(f"{root}/in/sessions")
            wave.leads.write.mode("append").parquet(f"{root}/in/leads")
        start_attribution_stream(spark, f"{root}/in/sessions", f"{root}/in/leads",
                                 f"{root}/store").awaitTermination()
    expected = touch.last_paid_click(t.sessions, t.leads)
    assert_same(rows_of(attribution_store(spark, f"{root}/store").current()), rows_of(expected))


def test_traffic_stream_counts_late_rows_once(spark):
    t = edge_tables(spark)
    root = _fresh(spark, "traffic")
    first, second = _halves(t, "2023-06-02")
    for wave in (first, second, None):
        if wave is not None:
            wave.sessions.write.mode("append").parquet(f"{root}/in/sessions")
        start_traffic_stream(spark, f"{root}/in/sessions", f"{root}/table").awaitTermination()
    assert_same(rows_of(traffic_table(spark, f"{root}/table").read()),
                rows_of(traffic_counts(t.sessions)))


def test_mart_refresh_merges_reruns_and_resumes(spark):
    t = edge_tables(spark)
    first, second = _halves(t, "2023-06-02")
    expected = rows_of(mart.campaign_daily_mart(mart.campaign_daily(
        touch.last_paid_click(t.sessions, t.leads), t.ads)))

    refresh = MartRefresh(spark, _fresh(spark, "mart"))
    assert refresh.apply(1, first) and refresh.apply(2, second)
    assert not refresh.apply(2, second)
    assert_same(rows_of(refresh.current()), expected)

    # A batch interrupted after its attribution step resumes to the same mart.
    resumed = MartRefresh(spark, _fresh(spark, "mart"))
    resumed.apply(1, first)
    resumed.attribution.apply(2, second.sessions, second.leads)
    assert resumed.apply(2, second)
    assert_same(rows_of(resumed.current()), expected)


def test_key_that_loses_its_traffic_disappears(spark):
    # Made-up visitor v8: its only key (06-03, yandex, cpm, solo) has no spend.
    first_click = [("v8", ts("2023-06-03", "09:00"), None, "yandex", "cpm", "solo")]
    later_click = [("v8", ts("2023-06-06", "09:00"), None, "vk", "cpc", "a")]
    batch_one = edge_tables(spark, sessions=first_click, leads=[], vk_ads=[], ya_ads=[])
    batch_two = edge_tables(spark, sessions=later_click, leads=[], vk_ads=[], ya_ads=[])
    refresh = MartRefresh(spark, _fresh(spark, "mart"))
    refresh.apply(1, batch_one)
    assert [tuple(r)[:5] for r in refresh.current().collect()] == [("2023-06-03", "yandex", "cpm", "solo", 1)]
    refresh.apply(2, batch_two)
    assert [tuple(r)[:5] for r in refresh.current().collect()] == [("2023-06-06", "vk", "cpc", "a", 1)]


def test_attribution_store_rerun_is_a_no_op(spark):
    t = edge_tables(spark)
    store = AttributionStore(spark, _fresh(spark, "store"))
    store.apply(0, t.sessions, t.leads)
    files = sorted(store.attribution.rows().inputFiles())
    store.apply(0, t.sessions, t.leads)
    assert sorted(store.attribution.rows().inputFiles()) == files
    assert_same(rows_of(store.current()), rows_of(touch.last_paid_click(t.sessions, t.leads)))


def test_a_batch_writes_only_its_own_visitors(spark):
    t = edge_tables(spark)
    store = AttributionStore(spark, _fresh(spark, "store"))
    store.apply(0, t.sessions, t.leads)
    later = edge_tables(spark, sessions=[("v1", ts("2030-01-01", "09:00"), None, "vk", "cpc", "late")],
                        leads=[("L77", "v2", ts("2030-01-01", "10:00"), 5, None, 1)], vk_ads=[], ya_ads=[])
    before, after = store.apply(1, later.sessions, later.leads)
    written = store.attribution.batch(1).collect()
    assert {r.visitor_id for r in written} <= {"v1", "v2"} and len(written) == after.count() >= before.count()
    assert_same(rows_of(store.current()), rows_of(touch.last_paid_click(
        t.sessions.union(later.sessions), t.leads.union(later.leads))))


def test_whole_states_stand_for_the_batches_before_them(spark, monkeypatch):
    monkeypatch.setattr(batches, "WHOLE_EVERY", 2)
    t = edge_tables(spark)
    cuts = ["2023-06-04", "2023-06-02"]
    refresh, left = MartRefresh(spark, _fresh(spark, "mart")), t
    for number, cut in enumerate(cuts, 1):
        late, left = _halves(left, cut)
        refresh.apply(number, late)
    refresh.apply(3, left)
    assert {r[batches.BATCH] for r in refresh.changes.rows().collect()} <= {2, 3}
    assert_same(rows_of(refresh.current()), rows_of(mart.campaign_daily_mart(mart.campaign_daily(
        touch.last_paid_click(t.sessions, t.leads), t.ads))))


def test_key_that_loses_its_traffic_keeps_its_spend(spark):
    # Made-up visitor v9: a won lead follows its first click, whose key has spend;
    # a later click moves v9 to a key without spend and drops that lead.
    first = edge_tables(
        spark,
        sessions=[("v9", ts("2023-06-03", "09:00"), None, "yandex", "cpc", "x")],
        leads=[("L9", "v9", ts("2023-06-03", "10:00"), 700, "Успешная продажа", 142)],
        vk_ads=[], ya_ads=[(d("2023-06-03"), "yandex", "cpc", "x", 50, 1)])
    second = edge_tables(
        spark, sessions=[("v9", ts("2023-06-04", "09:00"), None, "vk", "cpc", "y")],
        leads=[], vk_ads=[], ya_ads=[])
    refresh = MartRefresh(spark, _fresh(spark, "mart"))
    refresh.apply(1, first)
    assert [tuple(r) for r in refresh.current().collect()] == [
        ("2023-06-03", "yandex", "cpc", "x", 1, 50, 1, 1, 700)]
    refresh.apply(2, second)
    got = sorted(tuple(r) for r in refresh.current().collect())
    assert got == [("2023-06-03", "yandex", "cpc", "x", None, 50, None, None, None),
                   ("2023-06-04", "vk", "cpc", "y", 1, None, 0, 0, None)]
    everything = edge_tables(
        spark, sessions=[("v9", ts("2023-06-03", "09:00"), None, "yandex", "cpc", "x"),
                         ("v9", ts("2023-06-04", "09:00"), None, "vk", "cpc", "y")],
        leads=[("L9", "v9", ts("2023-06-03", "10:00"), 700, "Успешная продажа", 142)],
        vk_ads=[], ya_ads=[(d("2023-06-03"), "yandex", "cpc", "x", 50, 1)])
    assert_same(rows_of(refresh.current()), rows_of(mart.campaign_daily_mart(mart.campaign_daily(
        touch.last_paid_click(everything.sessions, everything.leads), everything.ads))))


def test_a_batch_ranks_its_visits_once(spark):
    t = edge_tables(spark)
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(visitor):
        read.add(1)
        return visitor

    store = AttributionStore(spark, _fresh(spark, "store"))
    store.apply(0, t.sessions.withColumn("visitor_id", counted("visitor_id")), t.leads)
    assert 0 < read.value <= t.sessions.count()
    assert_same(rows_of(store.current()), rows_of(touch.last_paid_click(t.sessions, t.leads)))


def test_replaced_rows_are_looked_up_once(spark):
    t = edge_tables(spark)
    store = AttributionStore(spark, _fresh(spark, "store"))
    store.apply(0, t.sessions, t.leads)
    earlier = rows_of(store.current())
    before, _ = store.apply(1, t.sessions, t.leads)
    # The rows come from the store as they are: no join or grouping is left to be done by their readers.
    assert "Exchange" not in before._jdf.queryExecution().executedPlan().toString()
    assert_same(rows_of(before), earlier)
