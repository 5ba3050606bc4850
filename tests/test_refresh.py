"""Reports follow the landed files, and odd cells or patterns stay local."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from boardpulse import jobs
from boardpulse.operators import filters, metrics, reports
from boardpulse.plans import snapshots
from boardpulse.plans.workspace import BoardWorkspace

TABLES = ("boards", "board_columns", "board_pages", "board_items", "filter_sets", "question_log")
AFFECTED = ("page_error_check", "column_catalog", "export_item_churn", "refused_board_history", "saved_filter_reports", "question_metrics", "deals_by_sector")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def landing(sample_dir, tmp_path):
    for t in TABLES:
        (tmp_path / f"{t}.parquet").mkdir()
        shutil.copyfile(f"{sample_dir}/{t}.parquet", tmp_path / f"{t}.parquet" / "first.parquet")
    return tmp_path


def land(spark, folder, table, df):
    """Another file in a table's folder, as a later export run adds one."""
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_reports_see_what_landed_later(spark, landing):
    for name in AFFECTED:
        getattr(jobs, name)(spark, str(landing)).collect()
    pages = spark.read.parquet(f"{landing}/board_pages.parquet")
    last = pages.agg(F.max("export_id")).first()[0]
    newest = pages.filter(F.col("export_id") == last)
    failed = newest.withColumn("export_id", F.lit(last + 1).cast("long")).withColumn("page_id", F.col("page_id") + 10**9).withColumn("http_status", F.lit(500))
    land(spark, landing, "board_pages", failed.select(*[F.col(f.name).cast(f.dataType) for f in pages.schema]))
    questions = spark.read.parquet(f"{landing}/question_log.parquet")
    land(spark, landing, "question_log", questions.limit(3).withColumn("question_id", F.col("question_id") + 10**9))
    fresh = landing.parent / f"{landing.name}-fresh"
    shutil.copytree(landing, fresh)
    for name in AFFECTED:
        assert rows(getattr(jobs, name)(spark, str(landing))) == rows(getattr(jobs, name)(spark, str(fresh))), name
    assert jobs.page_error_check(spark, str(landing)).filter((F.col("export_id") == last + 1) & ~F.col("blocks_load")).count() == 0


def test_another_session_reuses_the_snapshot_of_unchanged_files(spark, landing):
    ws = BoardWorkspace(spark, str(landing))
    ws.update()
    assert ws.run_id() and BoardWorkspace(spark, str(landing)).run_id() == ws.run_id()
    land(spark, landing, "boards", spark.read.parquet(f"{landing}/boards.parquet").limit(1).withColumn("board_id", F.lit(10**9).cast("long")))
    assert BoardWorkspace(spark, str(landing)).run_id() is None


def test_a_file_rewritten_with_the_same_length_is_seen(spark, landing):
    file = landing / "boards.parquet" / "first.parquet"
    before = BoardWorkspace(spark, str(landing)).inputs()
    assert BoardWorkspace(spark, str(landing)).inputs() == before
    folder = os.stat(file.parent)
    file.write_bytes(file.read_bytes())
    os.utime(file, (folder.st_atime + 5, folder.st_mtime + 5))
    os.utime(file.parent, (folder.st_atime, folder.st_mtime))
    assert BoardWorkspace(spark, str(landing)).inputs() != before


def next_export(spark, folder, boards):
    """Land another export of these boards, with every item renamed."""
    pages, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("board_pages", "board_items"))
    last = pages.agg(F.max("export_id")).first()[0]
    newest = pages.filter(F.col("board_id").isin(boards)).join(pages.groupBy("board_id").agg(F.max("export_id").alias("export_id")), ["board_id", "export_id"], "left_semi")
    fresh = newest.withColumns({"export_id": F.lit(last + 1).cast("long"), "errors": F.lit(None).cast("string"), "http_status": F.lit(200)})
    land(spark, folder, "board_items", items.join(newest, "page_id", "left_semi").withColumns({"page_id": F.col("page_id") + 10**9, "item_name": F.lit("renamed")}).select(items.columns))
    land(spark, folder, "board_pages", fresh.withColumn("page_id", F.col("page_id") + 10**9).select(pages.columns))


def test_update_cleans_only_changed_boards(spark, landing, monkeypatch):
    ws = BoardWorkspace(spark, str(landing), str(landing / "stored"))
    ws.refresh()
    loaded = [r[0] for r in ws.manifest().filter("loaded and role = 'deals'").orderBy("board_id").collect()]
    old, changed = ws.deals(), loaded[:1]
    next_export(spark, landing, changed)
    ws.look_again()
    ws.update()
    assert {r[0] for r in ws.manifest().filter("not carried and export_id is not null").collect()} == set(changed)
    written = spark.read.parquet(f"{ws.store.root}/deals/run={ws.run_id()}")
    assert {r[0] for r in written.select("board_id").distinct().collect()} == set(changed)
    assert {r[0] for r in ws.deals().filter(F.col("board_id").isin(changed)).select("name").distinct().collect()} == {"renamed"}
    fresh = BoardWorkspace(spark, str(landing), str(landing / "fresh"))
    for table in ("deals", "work_orders"):
        assert rows(getattr(ws, table)()) == rows(getattr(fresh, table)())
    assert rows(ws.manifest().drop("carried")) == rows(fresh.manifest().drop("carried"))
    assert old.count() > 0  # readers of the earlier run aren't disturbed
    run = ws.run_id()
    ws.look_again()
    ws.update()
    assert ws.run_id() == run
    # rows that lie in too many runs are brought together again
    monkeypatch.setattr(snapshots, "MOST_RUNS", 1)
    next_export(spark, landing, changed)
    ws.look_again()
    ws.update()
    assert ws.store.sources("deals", ws.run_id()) == [ws.run_id()]


def test_a_board_with_a_bad_page_loses_its_rows(spark, landing):
    ws = BoardWorkspace(spark, str(landing), str(landing / "stored"))
    ws.refresh()
    board = ws.manifest().filter("loaded and role = 'deals' and rows > 0").orderBy("board_id").first().board_id
    pages = spark.read.parquet(f"{landing}/board_pages.parquet")
    bad = pages.filter(F.col("board_id") == board).orderBy(F.desc("export_id")).limit(1)
    land(spark, landing, "board_pages", bad.withColumns({"page_id": F.col("page_id") + 10**9, "http_status": F.lit(500)}).select(pages.columns))
    ws.look_again()
    assert ws.deals().filter(F.col("board_id") == board).count() == 0
    assert [(r.loaded, r.rows) for r in ws.manifest().filter(F.col("board_id") == board).collect()] == [(False, 0)]


def test_huge_amounts_do_not_stop_reports(spark):
    # made-up deals; the digits of a long note can give such an amount
    deals = spark.createDataFrame(
        [("a", "Open", "x", 1e33), ("b", "Open", "x", 0.1), ("c", "Won", "y", 0.2), ("d", "Won", "y", None)], "name string, status string, sector string, value double"
    )
    summary = metrics.deal_funnel_summary(deals).first()
    assert summary.open_pipeline_value == 1e33 and summary.won_revenue == 0.2
    assert [(r.sector, r.total_value) for r in metrics.breakdown(deals, "sector").collect()] == [("x", 1e33), ("y", 0.2)]


def test_breakdown_keeps_the_ten_largest_with_ties_by_key(spark):
    deals = spark.createDataFrame([(f"n{i}", f"k{i:02d}", float(i // 2)) for i in range(14)] + [("n", None, 99.0)], "name string, owner string, value double")
    assert [r.owner for r in metrics.breakdown(deals, "owner").collect()] == ["k12", "k13", "k10", "k11", "k08", "k09", "k06", "k07", "k04", "k05"]


def test_invalid_pattern_affects_only_its_own_row(spark, sample_dir):
    ws = BoardWorkspace(spark, sample_dir)
    sets = spark.createDataFrame([(1, 7, "energy"), (2, 7, "solar("), (3, 7, None)], "filter_id long, created_by long, sector string")
    sets = sets.selectExpr("*", *[f"cast(null as string) {c}" for c in ("status", "quarter", "owner", "customer")])
    found = {r.filter_id: r.total_deals for r in reports.saved_filter_reports(sets, ws.deals(), ws.work_orders()).collect()}
    assert found[1] > 0 and found[2] == 0 and found[3] == ws.deals().count()
    assert rows(filters.rejected_patterns(sets)) == [(2, 7, "sector", "solar(")]


def test_slice_summary_of_empty_and_filtered_tables(spark, sample_dir):
    ws = BoardWorkspace(spark, sample_dir)
    asked = {"sector": "no such sector", "customer": "x", "owner": ""}
    found = {r.table_name: r for r in reports.slice_report_summary(ws.deals(), ws.work_orders().limit(0), asked).collect()}
    deals, orders = found["Deals"], found["Work Orders"]
    assert (deals.records, deals.total_value, deals.error) == (0, 0.0, None)
    assert deals.filters_applied == '{"customer":"x","sector":"no such sector"}'
    assert orders.error and orders.records is None and orders.filters_applied is None


def test_only_the_export_scan_reads_raw_cell_values(spark, sample_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")

    def scans(name):
        return getattr(jobs, name)(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()

    assert "text:string,value:string" in scans("board_export_scan")
    for name in ("item_flatten", "clean_text", "work_orders_clean", "alias_coalesce"):
        assert "value:string" not in scans(name), name
