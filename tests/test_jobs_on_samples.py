"""Jobs on the sample tables: invariants and brute-force cross-checks."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from boardpulse.operators import filters, metrics, reports
from boardpulse.plans.workspace import BoardWorkspace


def rows(df, order=None):
    return sorted(tuple(r) for r in df.collect()) if order is None else [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def ws(spark, sample_dir):
    return BoardWorkspace(spark, sample_dir, snapshot_root=tempfile.mkdtemp(prefix="snapshots-"))


def test_snapshots_and_manifest(spark, ws):
    run = ws.refresh()
    wo, deals, manifest = ws.work_orders(), ws.deals(), ws.manifest()
    assert wo.groupBy("page_id", "item_id").count().filter("count > 1").count() == 0
    assert deals.filter(F.col("value").isNull() | F.col("status").isNull()).count() == 0
    written = manifest.groupBy("role").agg(F.sum("rows").alias("rows"))
    counts = {r.role: r.rows for r in written.collect()}
    assert counts.get("work_orders", 0) == wo.count() and counts.get("deals", 0) == deals.count()
    assert manifest.filter(~F.col("loaded") & (F.col("rows") > 0)).count() == 0
    # A second refresh writes the same rows under a new run.
    ws.refresh()
    assert ws.run_id() != run
    assert rows(ws.deals()) == rows(ws.store.read("deals", run).select(ws.deals().columns))


def test_saved_filters_match_one_filter_at_a_time(spark, ws):
    deals, wo = ws.deals().cache(), ws.work_orders().cache()
    sets = ws.table("filter_sets")
    got = {r.filter_id: r for r in reports.saved_filter_reports(sets, deals, wo).collect()}
    for fs in sets.collect():
        f = fs.asDict()
        d = metrics.deal_funnel_summary(filters.filter_deals(deals, f)).first()
        w = metrics.work_order_summary(filters.filter_work_orders(wo, f)).first()
        r = got[fs.filter_id]
        assert (r.total_deals, r.won_deals, r.total_pipeline_value, r.avg_deal_size) == (
            d.total_deals, d.won_deals, d.total_pipeline_value, d.avg_deal_size), f
        assert (r.total_work_orders, r.work_order_value, r.avg_work_order_value) == (
            w.total_work_orders, w.total_value, w.avg_value), f


def test_question_metrics_match_direct_slices(spark, ws):
    from boardpulse.operators import questions

    deals, wo = ws.deals().cache(), ws.work_orders().cache()
    qs = ws.table("question_log")
    got = {r.question_id: r for r in questions.question_metrics(qs, deals, wo).collect()}
    seen = {}
    for t in questions.tagged_questions(qs).select("question_id", "topic", "sector", "status", "quarter").collect():
        key = (t.topic, t.sector, t.status, t.quarter)
        if key not in seen:
            f = {"sector": t.sector, "status": t.status, "quarter": t.quarter}
            d = metrics.deal_funnel_summary(filters.filter_deals(deals, f)).first()
            w = metrics.work_order_summary(filters.filter_work_orders(wo, f)).first()
            seen[key] = (d, w)
        d, w = seen[key]
        r = got[t.question_id]
        if t.topic in ("pipeline", "cross"):
            assert (r.total_deals, r.won_deals, r.win_rate_pct, r.total_pipeline_value) == (
                d.total_deals, d.won_deals, d.win_rate_pct, d.total_pipeline_value)
        else:
            assert r.total_deals is None
        if t.topic in ("work_orders", "cross"):
            assert (r.total_work_orders, r.work_order_value) == (w.total_work_orders, w.total_value)


def test_results_do_not_depend_on_partitioning(spark, ws):
    deals = ws.deals()
    a = rows(metrics.funnel_by(deals, "owner"))
    b = rows(metrics.funnel_by(deals.repartition(7, "item_id"), "owner"))
    assert a == b
    assert sum(r[1] for r in rows(metrics.funnel_by(deals, "quarter"))) == deals.filter(F.col("quarter").isNotNull()).count()


def test_question_coverage_matches_brute_force(spark, ws):
    import datetime as dt

    from boardpulse.operators import questions

    log = ws.table("question_log")
    got = {(r.week, r.topic): tuple(r)[2:] for r in questions.question_answer_coverage(log, ws.deals(), ws.work_orders()).collect()}
    answered = questions.question_metrics(log, ws.deals(), ws.work_orders(), carry=("asked_at",)).collect()
    expected = {}
    for r in answered:
        week = (r.asked_at - dt.timedelta(days=r.asked_at.weekday())).date()
        if r.topic == "pipeline":
            empty = r.total_deals == 0
        elif r.topic == "work_orders":
            empty = r.total_work_orders == 0
        else:
            empty = r.total_deals == 0 and r.total_work_orders == 0
        n, e = expected.get((week, r.topic), (0, 0))
        expected[(week, r.topic)] = (n + 1, e + int(empty))
    assert {k: v[:2] for k, v in got.items()} == expected
    for (n, e, pct) in got.values():
        assert pct == round(100 * e / n, 1) or abs(pct - 100 * e / n) < 0.051
