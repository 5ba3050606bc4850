"""Reports on two small made-up boards, with values worked out by hand."""

import datetime as dt
import json

import pytest

from boardpulse import jobs
from boardpulse.operators import quality, reports
from boardpulse.plans.specs import TableSpec
from boardpulse.plans.workspace import workspace

DAY = dt.datetime(2025, 7, 1)
DEALS = [  # name, owner, status, sector, value, priority
    ("d1", "Ann", "open", "Solar Energy", "1,000,000", None), ("d2", "Ann", "Won", "Energy", "3M", None),
    ("d3", "Ben", "LOST", "Retail", "500000", None), ("d4", "Ben", "won", None, "TBD", "High"),
]
ORDERS = [("w1", "X", "Open", "Energy", "200000"), ("w2", "X", "Completed", "Energy", "₹1,00,000"), ("w3", "Y", "Open", "Retail", None)]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    def items(page, board, rows, titles):
        return [(page, board, page * 10 + i, row[0], [(t, (t,), v) for t, v in zip(titles, row[1:])]) for i, row in enumerate(rows)]

    write("boards", [(1, 1, "Deals", None, "public", "active", DAY), (2, 2, "Work Orders", None, "public", "active", DAY)],
          "board_id long, position int, name string, workspace string, board_kind string, state string, created_at timestamp_ntz")
    write("board_pages", [(p, p, 20250701, 1, DAY, DAY, 200, None, None) for p in (1, 2)],
          "page_id long, board_id long, export_id long, page_no int, fetched_at timestamp_ntz, landed_at timestamp_ntz, http_status int, cursor string, errors string")
    cells = items(1, 1, DEALS, ("Owner", "Status", "Sector", "Value", "Priority")) + items(2, 2, ORDERS, ("Customer", "Status", "Sector", "Value"))
    write("board_items", cells, "page_id long, board_id long, item_id long, item_name string, column_values array<struct<id:string,column:struct<title:string>,text:string>>")
    return folder


def rows(spark, folder, job):
    return sorted((tuple(r) for r in getattr(jobs, job)(spark, folder).collect()), key=repr)


FIGURES = {
    "headline_kpis": [(3, 4, "₹3.00L", "₹50.00L", 1, "50.0%")],
    "work_order_summary": [(3, 300_000.0, 150_000.0, "none")],
    "deal_funnel_summary": [(4, 1, 2, 1, 50.0, 5_000_000.0, 1_000_000.0, 3_500_000.0, 1_250_000.0, "none")],
    "top_k_groups": [("Lost", 1, "Ben", 1, 500_000.0), ("Open", 1, "Ann", 1, 1_000_000.0), ("Won", 1, "Ann", 1, 3_000_000.0), ("Won", 2, "Ben", 1, 500_000.0)],
    "status_buckets": [(1, 10, "Open", "open"), (1, 11, "Won", "won"), (1, 12, "Lost", "lost"), (1, 13, "Won", "won")],
    "table_listing": [("Deals", 4), ("Work Orders", 3)],
}


@pytest.mark.parametrize("job", FIGURES)
def test_figures(spark, landed, job):
    assert rows(spark, landed, job) == FIGURES[job]


def test_both_tables_side_by_side(spark, landed):
    ws = workspace(spark, landed)
    energy = {"sector": "energy"}
    total = reports.cross_summary(ws.deals(), ws.work_orders(), energy).first()
    assert (total.total_deals, total.total_pipeline_value, total.work_order_value, total.avg_work_order_value, total.combined_value) == (2, 4e6, 3e5, 1.5e5, 4.3e6)
    sides = {tuple(r) for r in reports.cross_sector(ws.deals(), ws.work_orders(), {"status": "open"}).collect()}
    assert sides == {("deals", 1, "Energy", 1, 1e6), ("work_orders", 1, "Energy", 1, 2e5), ("work_orders", 2, "Retail", 1, 0.0)}


def test_leadership_pack_holds_every_figure(spark, landed):
    pack = {(r.section, r.label): (r["rank"], r["count"], r.value) for r in jobs.leadership_pack(spark, landed).collect()}
    assert len(pack) == 26
    assert pack["cross", "combined_value"] == (None, None, 5_300_000.0)
    assert pack["deals_by_owner", "Ben"] == (2, 2, 1_000_000.0)
    assert pack["deals_by_status", "Won"] == (1, 2, 3_500_000.0)
    assert pack["top_customers", "X"] == (1, 2, 300_000.0)
    assert pack["work_orders_summary", "avg_value"] == (None, None, 150_000.0)


def test_complete_records_and_their_documents(spark, landed):
    spec = TableSpec("Small", (("name", "name", ()), ("due", "date", ("Due",)), ("owner", "text", ("Owner",))))
    table = spark.createDataFrame([("a", DAY.date(), "x"), ("b", None, "y"), ("c", DAY.date(), None), (None, None, None)], "name string, due date, owner string")
    # a missing date is shown as Unknown, so it doesn't make a record incomplete
    assert [tuple(r) for r in quality.complete_records(table, spec).collect()] == [("Small", 4, 2)]
    documents = {r.table_name: json.loads(r.doc) for r in jobs.report_json(spark, landed).collect()}
    assert documents["Deals"] == {
        "table_name": "Deals", "total": 4, "complete_records": 0,
        "issues": ["company is 100% missing", "stage is 100% missing", "priority is 75% missing", "quarter is 100% missing"],
    }
