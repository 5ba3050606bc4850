"""Accounts, titles, periods and suspect amounts on small made-up tables."""

import random
import re
from collections import Counter
from datetime import date as date_of
from datetime import datetime

from boardpulse.operators import accounts, audits, metrics, periods, titles
from boardpulse.plans.specs import DEALS, TableSpec


def test_accounts_match_in_lower_case(spark):
    deals = spark.createDataFrame(
        [("Acme", "Open", 1.5), ("ACME", "Won", 2.0), ("acme", "Lost", 9.0), ("Solo", "New", None), (None, "Open", 7.0)],
        "company string, status string, value double",
    )
    orders = spark.createDataFrame(
        [("aCME", 10.0, 4.0, None, 1.0, 3.0), ("aCME", None, 0.25, 1.0, None, None), ("A cme", 1e30, None, None, None, None), (None, 5.0, 5.0, 5.0, 5.0, 5.0)],
        "customer string, value double, billed_value double, collected_amount double, amount_to_bill double, amount_receivable double",
    )
    found = {tuple(r) for r in metrics.account_statement(deals, orders).collect()}
    assert found == {
        ("acme", 3, 1.5, 2.0, 2, 10.0, 4.25, 1.0, 1.0, 3.0),
        ("solo", 1, 0.0, 0.0, 0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("a cme", 0, 0.0, 0.0, 1, 1e30, 0.0, 0.0, 0.0, 0.0),
    }


def test_suspect_amounts_are_numbers_not_plainly_written(spark):
    plain = ["\u20b94,50,000", "-750", "2.5k", "$1.2M", "\uff11\uff12", "1," * 5000 + "1"]
    suspect = ["Rs. 500", "1.2 Cr", "(500)", "5-10K", "-5K", "1,,2", "5."]
    no_number = ["TBD", "none", None]
    rows = [(1, i, 2, 0.0, raw) for i, raw in enumerate(plain + suspect + no_number)]
    clean = spark.createDataFrame(rows, "page_id long, item_id long, board_id long, value double, pick_value string")
    found = audits.suspect_amounts(clean, TableSpec("Deals", (("value", "deal_value", ()),))).collect()
    assert sorted(r.raw for r in found) == sorted(suspect)
    assert {r.raw: r.amount for r in found}["1.2 Cr"] == 1.2


def linked(a, b):
    """Whether two spellings mean one customer, straight from the rule."""
    x, y = (re.findall(r"[^\W\d_]+|\d+", text.lower()) for text in (a, b))
    if not x or not y or len(x) != len(y):
        return False
    other = [(p, q) for p, q in zip(x, y) if p != q]
    if len(other) > 1:
        return False
    return all(
        min(len(p), len(q)) >= 5 and p[0] == q[0] and p.isalpha() and q.isalpha()
        and (any(p[:i] + p[i + 1 :] == q for i in range(len(p))) or any(q[:i] + q[i + 1 :] == p for i in range(len(q)))
             or len(p) == len(q) and sum(c != d for c, d in zip(p, q)) == 1)
        for p, q in other
    )


def test_spellings_of_one_customer_are_joined(spark):
    """Made-up names with made-up slips, against comparing all pairs."""
    rng = random.Random(2)
    names = ["Northwind Power", "ACCT-0042", "ACCT-0043", "Solar Fields 7", "Élan Vital", "Acme", "--", "??", "a b", "b a"]
    for name in names[:5] * 12:
        at = rng.randrange(len(name))
        slip = rng.choice([name[:at] + rng.choice("aeiou") + name[at + 1 :], name[:at] + name[at + 1 :], name[:at] + rng.choice("xyz") + name[at:], name.upper(), name.replace(" ", "  - ")])
        names.append(slip)
    deals = spark.createDataFrame([(n,) for n in names] + [(None,)], "company string")
    orders = spark.createDataFrame([(n,) for n in names[::3]], "customer string")
    deal_rows, order_rows = Counter(names), Counter(names[::3])
    account = {n: n for n in deal_rows}
    for _ in account:
        for a in account:
            for b in account:
                if linked(a, b):
                    account[a] = account[b] = min(account[a], account[b])
    best = {}
    for name in sorted(account, key=lambda n: (-(deal_rows[n] + order_rows[n]), n)):
        best.setdefault(account[name], name)
    expected = {(n, best[account[n]], deal_rows[n], order_rows[n]) for n in account}
    got = [tuple(r) for r in accounts.account_matches(deals, orders).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert len({r[1] for r in got}) < 0.7 * len(got)


def test_chains_of_links_have_one_label(spark):
    nodes = spark.range(300).selectExpr("id as node")
    links = spark.createDataFrame([(i, i + 1) for i in range(199)] + [(250, 251)], "a long, b long")
    got = {r.node: r.label for r in accounts.connected(nodes, links).collect()}
    assert got == {i: 0 if i < 200 else 250 if i == 251 else i for i in range(300)}


def test_titles_are_suggested_by_their_values(spark):
    """Known titles hidden under new names are found again by what they hold."""
    cells = lambda i: {"Status": ["Open", "Won"][i % 2], "Close Date": f"2025-0{i % 9 + 1}-11", "Deal Value": f"{i * 37},000", "Owner": f"KAM_{i}"}
    hidden = {"State": "Status", "Finish": "Close Date", "Worth": "Deal Value", "Seller": "Owner"}
    rows = [(1, cells(i)) for i in range(40)] + [(2, {new: cells(i)[old] for new, old in hidden.items()} | {"Blank": "N/A", "Odd": "~~"}) for i in range(20)]
    loaded = spark.createDataFrame(rows, "board_id long, cells map<string,string>")
    roles = spark.createDataFrame([(1, "deals"), (2, "deals")], "board_id long, role string")
    columns = spark.createDataFrame([(2, t) for t in [*hidden, "Blank", "Odd", "Odd", "Status"]], "board_id long, title string")
    got = {r.title: (r.cells, r.column_name, round(r.overlap, 6)) for r in titles.title_suggestions(loaded, roles, columns, {"deals": DEALS}).collect()}
    assert got.pop("Odd") == (20, None, 0.0)
    assert {t: c for t, (_, c, _) in got.items()} == {"State": "status", "Finish": "close_date", "Worth": "value", "Seller": "owner"}


def test_relative_periods_at_year_ends(spark):
    date, at = date_of, datetime
    asked = [
        (1, "Last  QUARTER and ytd, last quarter?", at(2025, 1, 2, 23)), (2, "this month, last month", at(2024, 12, 31)), (3, "last year energy", at(2025, 6, 1)),
        (4, "last yearly outlast month", at(2025, 6, 1)), (5, None, at(2025, 6, 1)), (6, "this year", at(2025, 3, 5)),
    ]
    log = spark.createDataFrame(asked, "question_id long, text string, asked_at timestamp_ntz")
    rows = [("d", "Energy", "Open", date(2024, 12, 31), 1.25), ("d", "Retail", "Open", date(2025, 1, 2), 2.0), ("d", "Energy", "Won", date(2025, 3, 6), 4.0), ("d", None, "Won", None, 8.0)]
    deals = spark.createDataFrame(rows, "name string, sector string, status string, close_date date, value double")
    got = {(r.question_id, r.period): tuple(r)[2:7] + (r.work_orders,) for r in periods.question_periods(log, deals, deals.limit(0).withColumnRenamed("close_date", "start_date")).collect()}
    assert got == {
        (1, "last quarter"): (date(2024, 10, 1), date(2024, 12, 31), 1, 1.25, 1.25, 0), (1, "ytd"): (date(2025, 1, 1), date(2025, 1, 2), 1, 2.0, 2.0, 0),
        (2, "this month"): (date(2024, 12, 1), date(2024, 12, 31), 1, 1.25, 1.25, 0), (2, "last month"): (date(2024, 11, 1), date(2024, 11, 30), 0, 0.0, 0.0, 0),
        (3, "last year"): (date(2024, 1, 1), date(2024, 12, 31), 1, 1.25, 1.25, 0), (6, "this year"): (date(2025, 1, 1), date(2025, 12, 31), 2, 6.0, 2.0, 0),
    }


def test_won_deals_take_work_orders_in_turn(spark):
    """Against handing them out one by one; all rows are made up."""
    rng = random.Random(8)
    day = lambda: rng.choice([None, *[date_of(2025, 1, d) for d in range(1, 29)]])
    deals = [(1, i, rng.choice(["Acme", "ACME", "Bolt", None]), rng.choice(["Won", "Won", "Open"]), 1.0 * i, day()) for i in range(120)]
    orders = [(2, i, rng.choice(["acme", "Bolt", None]), day(), day(), 2.0 * i) for i in range(90)]
    left = sorted((start or po, page, item, customer.lower(), value) for page, item, customer, start, po, value in orders if customer and (start or po))
    expected = {}
    for page, item, company, status, value, close in sorted(deals, key=lambda d: (d[5] or date_of(1, 1, 1), d[0], d[1])):
        if status == "Won":
            found = next((o for o in left if company and close and o[3] == company.lower() and o[0] >= close), None)
            expected[page, item] = (company, value, close, *((found[1], found[2], found[0], found[4], (found[0] - close).days) if found else (None,) * 5))
            left = [o for o in left if o is not found]
    deal_table = spark.createDataFrame(deals, "page_id long, item_id long, company string, status string, value double, close_date date")
    order_table = spark.createDataFrame(orders, "page_id long, item_id long, customer string, start_date date, po_date date, value double")
    got = {(r.page_id, r.item_id): tuple(r)[2:] for r in accounts.won_deal_orders(deal_table, order_table).collect()}
    assert got == expected and sum(v[3] is not None for v in got.values()) > 20
