"""Deals over time, against versions worked out in plain Python.

Boards, exports and deals are made up for the tests.
"""

import datetime
import math
import random
from collections import defaultdict

import pytest

from boardpulse.operators import history
from boardpulse.plans.specs import DEALS

COLUMNS = DEALS.data_columns
DAYS = (20250701, 20250715, 20250729, 20250812, 20250826)
KINDS = {"value": "double", "close_date": "date", "created_date": "date"}
BUCKETS = {"Open": "open", "Won": "won", "Lost": "lost"}


def deal(**given):
    return tuple(given.get(c) for c in COLUMNS)


@pytest.fixture(scope="module")
def made_up(spark):
    """Two boards with five exports each; the third of board 1 has a bad page."""
    rng = random.Random(9)
    pages, deals = [], []
    for board in (1, 2):
        for at, export in enumerate(DAYS):
            bad = (board, export) == (1, DAYS[2])
            pages += [(board * 100 + at * 2 + half, board, export, 500 if bad and half else 200, None) for half in (0, 1)]
            for item in range(30):
                for half in (0, 1):
                    if rng.random() < 0.45:
                        status, stage = rng.choice(["Open", "Open", "Won", "Lost", "Odd"]), rng.choice(["Demo", "Demo", None])
                        deals.append((board, export, board * 100 + at * 2 + half, item, *deal(name="n", status=status, stage=stage, value=rng.choice([1.5, 2.25]))))
    pages.append((900, 3, 20250931, 200, None))  # no such day
    deals.append((3, 20250931, 900, 1, *deal(name="x", status="Open", value=3.0)))
    schema = "board_id long, export_id long, page_id long, item_id long, " + ", ".join(f"{c} {KINDS.get(c, 'string')}" for c in COLUMNS)
    page_table = spark.createDataFrame(pages, "page_id long, board_id long, export_id long, http_status int, errors string")
    return spark.createDataFrame(deals, schema).repartition(3).cache(), page_table, deals


def states_of(deals):
    """Per board its usable exports, and per deal its last page's row in each."""
    usable = {1: [d for d in DAYS if d != DAYS[2]], 2: list(DAYS), 3: [20250931]}
    held = defaultdict(dict)
    for board, export, page, item, *data in sorted(deals, key=lambda r: r[2]):
        if export in usable[board]:
            held[board, item][usable[board].index(export)] = tuple(data)
    return usable, held


def runs(found, same):
    """Unbroken runs of places in which ``same`` keeps its value."""
    out = []
    for place in sorted(found):
        if out and out[-1][-1] == place - 1 and same(found[place - 1]) == same(found[place]):
            out[-1].append(place)
        else:
            out.append([place])
    return out


def bucket(data):
    return BUCKETS.get(data[COLUMNS.index("status")])


def test_versions_of_every_deal(made_up):
    table, pages, deals = made_up
    usable, held = states_of(deals)
    expected = set()
    for (board, item), found in held.items():
        for run in runs(found, lambda data: data):
            exports = usable[board]
            expected.add((board, item, exports[run[0]], exports[run[-1]], len(run), run[-1] == len(exports) - 1, *found[run[0]]))
    got = [tuple(r) for r in history.deal_history(table, pages).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_movements_add_up(made_up, spark):
    table, pages, deals = made_up
    usable, held = states_of(deals)
    boards = spark.createDataFrame([(1,), (2,), (3,)], "board_id long")
    got = {(r.board_id, r.from_export): r for r in history.funnel_movement(table, pages, boards).collect()}
    assert set(got) == {(b, e) for b in (1, 2) for e in usable[b][:-1]}
    for (board, export), r in got.items():
        assert r.closing_value == pytest.approx(r.opening_value + r.added + r.reopened + r.revalued - r.won - r.lost - r.parked - r.gone)
        place = usable[board].index(export)
        assert r.to_export == usable[board][place + 1]
        if place:
            assert r.opening_value == got[board, usable[board][place - 1]].closing_value
        sums = defaultdict(float)
        for (b, _), found in held.items():
            old, new = found.get(place), found.get(place + 1)
            value = lambda data: data[COLUMNS.index("value")]
            if b == board and old and bucket(old) == "open":
                went = "gone" if not new else bucket(new) or "parked"
                sums["revalued" if went == "open" else went] += value(new) - value(old) if went == "open" else value(old)
            elif b == board and new and bucket(new) == "open":
                sums["reopened" if old else "added"] += value(new)
        for name in ("added", "reopened", "revalued", "won", "lost", "parked", "gone"):
            assert r[name] == pytest.approx(sums[name]), (board, export, name)


def test_stage_durations_are_a_survival_estimate(made_up):
    table, pages, deals = made_up
    usable, held = states_of(deals)
    day = lambda export: datetime.datetime.strptime(str(export), "%Y%m%d")
    stays = defaultdict(list)
    for (board, _), found in held.items():
        if board == 3:
            continue
        stage = lambda data: data[COLUMNS.index("stage")] if bucket(data) == "open" else ("not open",)
        for run in runs(found, stage):
            if bucket(found[run[0]]) == "open":
                ended = run[-1] + 1 in found
                stays[stage(found[run[0]])].append(((day(usable[board][run[-1] + ended]) - day(usable[board][run[0]])).days, ended))
    expected = {}
    for stage, lengths in stays.items():
        share = 1.0
        for days in sorted({d for d, ended in lengths if ended}):
            at_risk, ended = sum(d >= days for d, _ in lengths), lengths.count((days, True))
            share *= 1 - ended / at_risk
            expected[stage, days] = (at_risk, ended, share)
    got = {(r.stage, r.days): (r.at_risk, r.ended, r.share_staying) for r in history.stage_durations(table, pages).collect()}
    assert set(got) == set(expected) and len(got) > 4
    assert all(got[k][:2] == expected[k][:2] and math.isclose(got[k][2], expected[k][2], abs_tol=1e-12) for k in got)


def test_watchlist_ranks_all_open_deals(spark, made_up):
    table, pages, deals = made_up
    newest = {1: DAYS[-1], 2: DAYS[-1], 3: 20250931}
    snapshot = table.join(spark.createDataFrame(list(newest.items()), "board_id long, export_id long"), ["board_id", "export_id"])
    snapshot = snapshot.selectExpr("*", "if(item_id % 2 = 0, cast(value as string), 'soon') as pick_value").withColumn("close_date", history.F.lit("2025-08-01").cast("date"))
    got = sorted(history.open_deal_watchlist(snapshot, table, pages).collect(), key=lambda r: r.value_rank)
    expected = sorted((-r[4 + COLUMNS.index("value")], r[2], r[3]) for r in deals if r[1] == newest[r[0]] and r[4 + COLUMNS.index("status")] == "Open")
    assert [(-r.value, r.page_id, r.item_id) for r in got] == expected
    assert [r.value_rank for r in got] == list(range(1, len(got) + 1))
    usable, _ = states_of(deals)
    for r in got:
        exports, since = usable[r.board_id], r.export_id
        holds = {e for b, e, _, i, *data in deals if (b, i, data[COLUMNS.index("status")]) == (r.board_id, r.item_id, "Open")}
        for export in reversed(exports):
            if export not in holds:
                break
            since = export
        assert r.status_since == since and r.estimated == (r.item_id % 2 == 1)
        assert r.overdue_days == (None if r.board_id == 3 else 25)


def test_empty_tables_have_no_history(made_up, spark):
    table, pages, _ = made_up
    none = table.limit(0)
    assert history.deal_history(none, pages).count() == history.stage_durations(none, pages).count() == 0
    assert history.funnel_movement(none, pages.limit(0), pages.select("board_id")).count() == 0
    assert {r.closing_value for r in history.funnel_movement(none, pages, pages.select("board_id")).collect()} == {0.0}


def test_end_dates_that_keep_moving(spark):
    day = lambda d: datetime.date(2025, 1, d)
    ends = {1: [day(3), None, day(5), day(4), day(9)], 2: [None, None, None, None, day(7)], 3: [day(2), day(8), None, None, "absent"], 4: [day(9), day(9), day(9), day(9), None]}
    rows = [(1, export, export, item, "c", "s", "a", 1.0, end) for item, found in ends.items() for export, end in zip(DAYS, found) if end != "absent"]
    table = spark.createDataFrame(rows, "board_id long, export_id long, page_id long, item_id long, customer string, status string, assigned_to string, value double, end_date date")
    pages = spark.createDataFrame([(d, 1, d, 200, None) for d in DAYS], "page_id long, board_id long, export_id long, http_status int, errors string")
    got = {r.item_id: (r.first_end_date, r.end_date, r.slipped_days, r.postponements) for r in history.delivery_slippage(table, pages).collect()}
    assert got == {1: (day(3), day(9), 6, 2), 2: (day(7), day(7), 0, 0), 4: (day(9), None, None, 0)}


def test_forecast_weights_open_deals_by_stage(spark):
    versions = [  # item, export, status, stage: two deals won and one lost after Demo, one lost after Talk
        (1, 1, "Open", "Demo"), (1, 2, "Won", None), (2, 1, "Open", "Demo"), (2, 2, "Open", "Talk"), (2, 3, "Won", "Demo"),
        (3, 1, "Open", "Demo"), (3, 2, "Lost", None), (4, 1, "Open", "Talk"), (4, 2, "Lost", None), (5, 1, "Open", "Demo"), (6, 1, "Won", "Demo"),
    ]
    history_table = spark.createDataFrame([(1, *v) for v in versions], "board_id long, item_id long, from_export long, status string, stage string")
    current = [("Open", "Demo", "Q1 2025", 30.0), ("New", "Talk", "Q1 2025", 8.0), ("Open", "Else", None, 9.0), ("Won", "Demo", None, 100.0)]
    snapshot = spark.createDataFrame(current, "status string, stage string, quarter string, value double")
    got = {r.quarter: (r.deals, r.open_value, round(r.expected_value, 9)) for r in history.revenue_forecast(snapshot, history_table).collect()}
    assert got == {"Q1 2025": (2, 38.0, 24.0), None: (1, 9.0, 4.5)}
    assert [r.expected_value for r in history.revenue_forecast(snapshot, history_table.limit(0)).collect()] == [0.0, 0.0]
