"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io

import pytest

from boardpulse import jobs
from boardpulse.plans.workspace import workspace
from boardpulse.session import METHOD_LIMIT, compact_code
from boardpulse.sources import landed

# Report jobs that only read (no writes happen while they are planned).
READ_ONLY_JOBS = (
    "deals_by_sector", "deals_by_status", "deals_by_owner", "work_orders_by_sector", "top_customers",
    "deal_funnel_summary", "work_order_summary", "headline_kpis", "win_rate", "top_k_groups",
    "deal_funnel_report", "work_order_report", "cross_summary", "cross_sector", "leadership_pack",
    "quality_report", "null_profile", "slice_missing_counts", "question_tags", "question_topics",
    "question_metrics", "conversation_context", "landing_health", "export_item_churn", "column_catalog",
    "item_flatten", "clean_text", "standardize_amounts", "normalize_status", "alias_coalesce",
    "work_orders_clean", "deals_clean", "funnel_by_quarter", "owner_scorecard", "refused_board_history",
    "alias_title_drift", "question_answer_coverage",
)


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, sample_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sample_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, name


def test_top_lists_limit_before_the_shuffle(spark, sample_dir):
    plan = _plan(jobs.top_k_groups(spark, sample_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_breakdown_reads_only_its_columns(spark, sample_dir):
    plan = _plan(jobs.deals_by_sector(spark, sample_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<name:string,sector:string,value:double>" in scan
    assert "TakeOrderedAndProject(limit=10" in plan


def _shuffles(df) -> str:
    """What was shuffled when ``df`` was computed."""
    df.collect()
    done = _plan(df).split("== Initial Plan ==")[0]
    return "\n".join(line for line in done.splitlines() if "Exchange hashpartitioning" in line)


CELLS = "array<struct<id:string,column:struct<title:string>,text:string>>"


def test_items_that_landed_once_are_not_shuffled(spark):
    items = spark.sql(f"SELECT id page_id, id board_id, id item_id, 'a' item_name, cast(array() AS {CELLS}) column_values FROM range(20)")
    assert not _shuffles(landed.flatten_items(items))


def test_repeated_items_are_dropped_on_pages_without_an_id_too(spark):
    rows = "(1, 1), (1, 1), (1, 2), (2, 1), (null, 1), (null, 1), (3, null), (3, null)"
    found = landed.distinct_items(spark.sql(f"SELECT * FROM VALUES {rows} AS t(page_id, item_id)"))
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 1), (1, 2), (2, 1), (3, None), (None, 1)]


def test_pages_join_items_without_a_shuffle(spark):
    items = spark.sql(f"SELECT id page_id, id board_id, id item_id, 'a' item_name, cast(array() AS {CELLS}) column_values FROM range(20)")
    pages = spark.sql("SELECT id page_id, 1L export_id, 1 page_no, current_timestamp() fetched_at FROM range(20)")
    scan = landed.export_scan(pages.hint("broadcast"), items)
    assert not _shuffles(scan) and scan.filter("export_id = 1").count() == 20


def test_methods_stay_small_only_while_a_table_is_written(spark):
    before = spark.conf.get(METHOD_LIMIT, None)
    with compact_code(spark):
        assert spark.conf.get(METHOD_LIMIT) == "8000"
    assert spark.conf.get(METHOD_LIMIT, None) == before


def test_texts_are_converted_after_the_shuffle(spark, sample_dir):
    plan = _plan(workspace(spark, sample_dir).clean_all_exports("deals"))
    assert "partial_first(__pick_value" in plan


def test_newest_exports_load_without_shuffling_cells(spark):
    items = spark.sql(f"SELECT id page_id, 1L board_id, id item_id, 'a' item_name, cast(array() AS {CELLS}) column_values FROM range(20)")
    pages = spark.sql("SELECT id page_id, 1L board_id, 1L export_id, 200 http_status, cast(null AS string) errors FROM range(20)")
    loaded = landed.load_newest_exports(pages, items)
    assert loaded.count() == 20 and "page_id" not in _shuffles(loaded)


def test_items_stay_in_place_however_large_spark_takes_the_pages_for(spark):
    items = spark.sql(f"SELECT id page_id, 1L board_id, id item_id, 'a' item_name, cast(array() AS {CELLS}) column_values FROM range(20)")
    pages = spark.sql("SELECT id page_id, 1L board_id, 1L export_id, 1 page_no, current_timestamp() fetched_at, 200 http_status, cast(null AS string) errors FROM range(20)")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1")
    try:
        for made in (landed.export_scan, landed.load_newest_exports, landed.good_page_items):
            found = made(pages, items)
            assert found.count() == 20 and "hashpartitioning(page_id" not in _shuffles(found)
    finally:
        spark.conf.set(limit, before)
