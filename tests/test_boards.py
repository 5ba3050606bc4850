"""Landed pages and items: cell maps, roles, loadability, conform."""

import datetime as dt

from pyspark.sql import functions as F

from boardpulse.operators import filters, metrics, quality
from boardpulse.plans.conform import conform
from boardpulse.plans.specs import DEALS, WORK_ORDERS
from boardpulse.sources import boards, landed

CELL = "struct<id:string,column:struct<title:string>,text:string,value:string>"
ITEMS_SCHEMA = f"page_id long, board_id long, item_id long, item_name string, column_values array<{CELL}>"
PAGES_SCHEMA = ("page_id long, board_id long, export_id long, page_no int, fetched_at timestamp_ntz, "
                "landed_at timestamp_ntz, http_status int, cursor string, errors string")


def cell(title, text, cid="c"):
    return (cid, None if title is None else (title,), text, None)


def items_df(spark, rows):
    return spark.createDataFrame(rows, ITEMS_SCHEMA)


def test_cell_map_last_wins_and_id_fallback(spark):
    rows = [
        (1, 10, 100, "a", [cell("T", "x"), cell("T", None), cell("U", "  y\t")]),
        (1, 10, 101, "b", [cell(None, "v", cid="c9"), cell("W", " ")]),
        (1, 10, 102, "c", []),
        (1, 10, 103, "d", [cell("A", "1"), cell("a", "2"), cell("B", "")]),
    ]
    out = {r.item_id: r.cells for r in landed.flatten_items(items_df(spark, rows)).collect()}
    assert out[100] == {"T": None, "U": "y"}
    assert out[101] == {"c9": "v", "W": ""}
    assert out[102] == {}
    assert out[103] == {"A": "1", "a": "2", "B": None}


def test_flatten_collapses_repeated_landings(spark):
    row = (1, 10, 100, "a", [cell("T", "x")])
    assert landed.flatten_items(items_df(spark, [row, row])).count() == 1


def test_board_roles(spark):
    df = spark.createDataFrame(
        [(1, 0, "Deal Funnel"), (2, 1, "Work Orders"), (3, 2, "Sales Projects"), (4, 3, "HR")],
        "board_id long, position int, name string",
    )
    out = {r.board_id: (r.role, r.chosen) for r in boards.discover_roles(df).collect()}
    assert out == {1: ("deals", True), 2: ("work_orders", False), 3: ("work_orders", True), 4: (None, None)}


def _pages(spark, rows):
    t = dt.datetime(2025, 7, 1)
    full = [(p, b, e, n, t, t, s, None, err) for p, b, e, n, s, err in rows]
    return spark.createDataFrame(full, PAGES_SCHEMA)


def test_newest_export_with_bad_page_refuses_board(spark):
    pages = _pages(spark, [
        (1, 10, 20250701, 0, 200, None), (2, 10, 20250715, 0, 200, None),
        (3, 20, 20250701, 0, 200, None), (4, 20, 20250715, 0, 429, None), (5, 20, 20250715, 1, 200, None),
        (6, 30, 20250701, 0, 200, "[]"), (7, 30, 20250715, 0, 200, None),
    ])
    items = items_df(spark, [
        (1, 10, 100, "old", [cell("T", "x")]), (2, 10, 101, "new", [cell("T", "y")]),
        (2, 10, 101, "new", [cell("T", "y")]), (5, 20, 200, "refused", []), (7, 30, 300, "ok", []),
        (99, 10, 999, "orphan", []),
    ])
    loaded = landed.load_newest_exports(pages, items).collect()
    assert sorted((r.board_id, r.item_id) for r in loaded) == [(10, 101), (30, 300)]
    errors = {r.page_id: r.blocks_load for r in landed.page_errors(pages).collect()}
    assert errors == {4: True, 6: False}
    scan = landed.export_scan(pages, items)
    assert scan.count() == 5
    assert scan.filter(F.col("item_id") == 999).first().export_id is None


def _generic_deals(spark):
    # The five-row deals board under generic titles.
    header = ["Status", "Sector", "Owner", "Value", "Priority", "Close Date"]
    rows = [
        ("A", ["active", "oil", "O1", "$1.2M", "Low", "2025-06-12"]),
        ("B", ["closed won", "Fintech", "O1", "TBD", "High", "03/04/2025"]),
        ("N/A", ["dead", "gas", "O2", "50K", None, None]),
        ("D", ["paused", None, None, None, "Medium", "04/13/2025"]),
        ("E", [None, "Mining", "O2", "0", None, "2025-01-05"]),
    ]
    data = []
    for i, (name, values) in enumerate(rows):
        cells = [cell(t, v) for t, v in zip(header, values)]
        data.append((1, 5, i, name, cells))
    flat = landed.flatten_items(items_df(spark, data))
    return conform(flat, DEALS)


def test_deals_board_end_to_end(spark):
    deals = _generic_deals(spark).cache()
    values = [r.value for r in deals.orderBy("item_id").collect()]
    assert values == [1200000.0, 500000.0, 50000.0, 250000.0, 0.0]
    s = metrics.deal_funnel_summary(deals).first()
    assert (s.total_deals, s.open_deals, s.won_deals, s.lost_deals, s.win_rate_pct) == (5, 1, 1, 1, 20.0)
    assert (s.total_pipeline_value, s.open_pipeline_value, s.won_revenue, s.avg_deal_size) == (2000000.0, 1200000.0, 500000.0, 400000.0)
    by_sector = [tuple(r) for r in metrics.breakdown(deals, "sector").collect()]
    assert by_sector == [(1, "Energy", 1, 1250000.0), (2, "Technology", 1, 500000.0), (3, "Mining", 1, 0.0)]
    by_owner = [tuple(r) for r in metrics.breakdown(deals, "owner").collect()]
    assert by_owner == [(1, "O1", 2, 1700000.0), (2, "O2", 1, 50000.0)]
    no_work_orders = conform(landed.flatten_items(items_df(spark, [])), WORK_ORDERS)
    missing = {r.table_name: r for r in quality.slice_missing_counts(deals, no_work_orders, DEALS, WORK_ORDERS).collect()}
    assert (missing["Work Orders"].missing_dates, missing["Work Orders"].total_records) == (None, 0)
    assert (missing["Deals"].missing_values, missing["Deals"].missing_dates, missing["Deals"].total_records) == (0, 0, 5)
    report = quality.table_quality(deals, DEALS).first()
    assert (report.total, report.complete_records) == (5, 0)
    assert report.issues == ["company is 100% missing", "stage is 100% missing", "priority is 40% missing"]
    q2 = metrics.deal_funnel_summary(filters.filter_deals(deals, {"quarter": "Q2 2025"})).first()
    assert (q2.total_deals, q2.win_rate_pct) == (3, 33.3)
    mining = metrics.deal_funnel_summary(filters.filter_deals(deals, {"sector": "mining"})).first()
    assert (mining.total_deals, mining.total_pipeline_value, mining.avg_deal_size) == (1, 0.0, None)
    retail = filters.filter_deals(deals, {"sector": "retail"})
    r = metrics.deal_funnel_summary(retail).first()
    assert (r.total_deals, r.win_rate_pct, r.total_pipeline_value, r.avg_deal_size) == (0, 0.0, 0.0, None)
    assert metrics.breakdown(retail, "sector").count() == 0


def test_structural_picks(spark):
    data = [
        (1, 5, 1, "x", [cell("Value", "N/A"), cell("Amount", "10")]),
        (1, 5, 2, "y", [cell("Value", "TBD"), cell("Amount", "10")]),
        (1, 5, 3, "z", [cell("Date of PO/LOI", "2025-02-01")]),
    ]
    wo = {r.item_id: r for r in conform(landed.flatten_items(items_df(spark, data)), WORK_ORDERS).collect()}
    assert wo[1].value == 10.0 and wo[2].value is None
    assert wo[3].start_date is None and wo[3].quarter == "Q1 2025"
    deal = conform(landed.flatten_items(items_df(spark, [(1, 5, 4, "w", [cell("Expected Close", "2025-02-01")])])), DEALS).first()
    assert str(deal.close_date) == "2025-02-01" and deal.quarter is None


def test_status_filter_is_unanchored(spark):
    df = spark.createDataFrame([("Open",), ("Re-Open",), ("Pending",), (None,)], "status string")
    got = sorted(r.status for r in filters.filter_contains(df, "status", "Open").collect())
    assert got == ["Open", "Re-Open"]
    anchored = [r.status for r in filters.filter_contains(df, "status", "^Open$").collect()]
    assert anchored == ["Open"]


def test_sparse_threshold(spark):
    from boardpulse.plans.specs import TableSpec

    spec = TableSpec("T", (("a", "text", ()), ("b", "text", ())))
    rows = [(None if i < 3 else "v", None if i < 5 else "v") for i in range(10)]
    df = spark.createDataFrame(rows, "a string, b string")
    issues = [r.issue for r in quality.sparse_columns(quality.null_profile(df, spec)).collect()]
    assert issues == ["b is 50% missing"]
    rows8 = [(None if i < 5 else "v", "v") for i in range(8)]
    issues8 = [r.issue for r in quality.sparse_columns(quality.null_profile(spark.createDataFrame(rows8, "a string, b string"), spec)).collect()]
    assert issues8 == ["a is 62% missing"]
    empty = quality.table_quality(spark.createDataFrame([], "a string, b string"), spec).first()
    assert (empty.total, empty.complete_records, empty.issues) == (0, None, ["No data loaded"])


def _page(page_id, board_id, export_id, status=200, errors=None):
    t = dt.datetime(2025, 7, 1)
    return (page_id, board_id, export_id, 1, t, t, status, None, errors)


def test_refused_board_history(spark):
    pages = spark.createDataFrame([
        _page(1, 10, 20250701), _page(2, 10, 20250715, status=429), _page(3, 10, 20250729, errors="[]"),
        _page(4, 10, 20250729),
        _page(5, 11, 20250701), _page(6, 11, 20250715, status=500), _page(7, 11, 20250729),
        _page(8, 12, 20250701, status=503),
        _page(9, 13, 20250715), _page(9, 13, 20250715),  # landed twice
    ], PAGES_SCHEMA)
    got = {r.board_id: tuple(r)[1:] for r in landed.refused_board_history(pages).collect()}
    # newest, newest_refused, run length, run start, last loadable, refused overall
    assert got[10] == (20250729, True, 2, 20250715, 20250701, 2)
    assert got[11] == (20250729, False, 0, None, 20250729, 1)
    assert got[12] == (20250701, True, 1, 20250701, None, 1)
    assert got[13] == (20250715, False, 0, None, 20250715, 0)


def test_alias_title_drift_matches_brute_force(spark):
    from boardpulse.operators import audits

    # Made-up boards: board 10 renames "Status" to "State" in its third
    # export; board 11 has one export only; a cell without a column object.
    exports = {10: [20250701, 20250715, 20250729], 11: [20250701]}
    titles = {
        (10, 20250701): ["Status", "Deal Value", "Notes"],
        (10, 20250715): ["Status", "Deal Value", "Notes", "Notes"],
        (10, 20250729): ["State", "Deal Value", None],
        (11, 20250701): ["Sector"],
    }
    pages, items, page_id = [], [], 0
    for board, runs in exports.items():
        for export in runs:
            page_id += 1
            pages.append(_page(page_id, board, export))
            cells = [cell(t, "x", cid=f"c{i}") for i, t in enumerate(titles[(board, export)])]
            items.append((page_id, board, 1, "item", cells))
            items.append((page_id, board, 2, "other", cells[:1]))
    got = sorted(tuple(r) for r in audits.alias_title_drift(
        spark.createDataFrame(pages, PAGES_SCHEMA), items_df(spark, items)
    ).collect())
    feeds = audits.alias_feeds()
    expected = []
    for board, runs in exports.items():
        for prev, cur in zip(runs, runs[1:]):
            a = {t for t in titles[(board, prev)] if t}
            b = {t for t in titles[(board, cur)] if t}
            expected += [(board, cur, prev, t, "appeared", feeds.get(t)) for t in b - a]
            expected += [(board, cur, prev, t, "disappeared", feeds.get(t)) for t in a - b]
    assert got == sorted(expected)
    assert ("Work Orders.status" in feeds["Status"]) and "State" not in feeds
