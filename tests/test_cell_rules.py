"""Golden cases for the single-column cleaning rules."""

import pytest
from pyspark.sql import functions as F

from boardpulse.functions import amounts, dates, labels, text


def evaluate(spark, values, expr, schema="raw string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("raw"))).collect()]


@pytest.mark.parametrize("raw,expected", [
    ("n/a", None), ("NONE", None), ("none", "none"), ("TBD", "TBD"), ("  padded\t", "padded"),
    (" x y　", "x y"), ("-", None), ("", None), (None, None), ("null", None),
])
def test_clean_text(spark, raw, expected):
    assert evaluate(spark, [raw], text.clean_text) == [expected]


def test_clean_text_is_idempotent(spark):
    values = ["  a ", "N/A", " \t", "x ", "None "]
    once = evaluate(spark, values, text.clean_text)
    twice = evaluate(spark, once, text.clean_text)
    assert once == twice


DATE_CASES = [
    ("2025-6-2", "2025-06-02"), ("03/04/2025", "2025-04-03"), ("04/13/2025", "2025-04-13"),
    ("03-04-2025", "2025-04-03"), ("june 5, 2025", "2025-06-05"), ("Jun 5, 2025", "2025-06-05"),
    ("5 June 2025", "2025-06-05"), ("5 JUN 2025", "2025-06-05"), ("2025/06/05", "2025-06-05"),
    ("05.06.2025", "2025-06-05"), ("04-13-2025", "2025-04-13"), ("31/02/2025", "Unknown"),
    ("N/A", "Unknown"), ("2025-06-12 10:30", "2025-06-12"), ("2025-06-12T23:30:00-05:00", "2025-06-12"),
    ("June 2025", "2025-06-01"), ("20250612", "2025-06-12"), ("3/4/25", "2025-03-04"),
    ("13/4/25", "2025-04-13"), ("7/28/99", "1999-07-28"), ("45001", "Unknown"), ("Q2 FY23", "Unknown"),
    (" 2026-04-26 ", "2026-04-26"), ("february  21,  2024", "2024-02-21"), ("May 20 2023", "2023-05-20"),
    ("03-Jun-2026", "2026-06-03"), ("2025-06", "2025-06-01"), ("0000-01-01", "Unknown"),
    ("２０２５-０６-１２", "2025-06-12"), ("29/02/2023", "Unknown"), ("005/06/2025", "Unknown"),
    ("6/ 5/2025", "Unknown"), ("6- 5-2025", "Unknown"), ("2025-13", "Unknown"), (None, "Unknown"), ("TBD", "Unknown"),
]


def test_dates_render(spark):
    raws = [r for r, _ in DATE_CASES]
    got = evaluate(spark, raws, lambda c: dates.format_date(dates.parse_date(c)))
    assert dict(zip(raws, got)) == dict(DATE_CASES)


def test_staged_dates_match_single_expression(spark):
    raws = [r for r, _ in DATE_CASES]
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    staged = dates.with_parsed_dates(df, {"d": "raw"}).select("raw", dates.format_date(F.col("d")).alias("r"))
    assert {r.raw: r.r for r in staged.collect()} == dict(DATE_CASES)


def test_primary_and_recovery_split(spark):
    df = spark.createDataFrame([("2025-06-12 10:30",), ("03/04/2025",)], "raw string")
    out = {r.raw: (r.p, r.q) for r in df.select(
        "raw", dates.standardize_date(F.col("raw")).alias("p"), dates.recover_date(F.col("raw")).alias("q")
    ).collect()}
    assert out["2025-06-12 10:30"][0] is None and str(out["2025-06-12 10:30"][1]) == "2025-06-12"
    assert str(out["03/04/2025"][0]) == "2025-04-03" and out["03/04/2025"][1] is None


@pytest.mark.parametrize("raw,expected", [("2025-03-31", "Q1 2025"), ("01/04/2025", "Q2 2025"), ("-", None)])
def test_quarter_labels(spark, raw, expected):
    assert evaluate(spark, [raw], lambda c: dates.quarter_label(dates.parse_date(c))) == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("$1.2M", 1200000.0), ("1,234.56", 1234.56), ("₹12,34,567", 1234567.0), ("2.5k", 2500.0),
    ("3B", 3e9), ("-750", -750.0), ("-5K", 5000.0), ("(500)", 500.0), ("Rs. 500", 0.5),
    ("Rs. 1,200.50", None), ("1.2 Cr", 1.2), ("5 km", 5000000.0), ("1e5", 15.0), ("10-20", None),
    ("10-20K", 1020000.0), ("K", None), ("TBD", None), ("１２３", 123.0), ("  722200 ", 722200.0),
])
def test_amounts(spark, raw, expected):
    assert evaluate(spark, [raw], amounts.parse_amount) == [expected]


@pytest.mark.parametrize("value,expected", [
    (12000000.0, "₹1.20 Cr"), (9999999.0, "₹100.00L"), (100000.0, "₹1.00L"), (1250.0, "₹1.2K"),
    (999.0, "₹999.00"), (-2500000.0, "₹-2500000.00"), (None, "N/A"),
])
def test_format_inr(spark, value, expected):
    assert evaluate(spark, [value], amounts.format_inr, "raw double") == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("ACTIVE", "Open"), ("complete", "Closed"), ("completed", "Completed"), ("Closed Won", "Won"),
    ("M. Projects On Hold", "On Hold"), ("re-open", "Re-Open"), ("n/a", "N/A"), (None, "Unknown"),
    ("partial completed", "Partial Completed"), ("3rd stage", "3Rd Stage"),
])
def test_status(spark, raw, expected):
    assert evaluate(spark, [raw], labels.normalize_status) == [expected]


@pytest.mark.parametrize("raw,expected", [
    ("oil", "Energy"), ("saas", "Technology"), ("Solar Energy", "Energy"), ("solar", "Renewables"),
    ("Fintech", "Technology"), ("Security", "Technology"), ("Soil testing", "Energy"),
    ("power-line", "Power-Line"), (None, None), ("Railways", "Railways"),
])
def test_sector(spark, raw, expected):
    assert evaluate(spark, [raw], labels.normalize_sector) == [expected]


def test_imputation(spark):
    df = spark.createDataFrame(
        [(None, "HIGH"), (None, "medium"), (None, None), (None, "low"), (0.0, "High"), (7.5, None)],
        "v double, p string",
    )
    got = [r[0] for r in df.select(labels.impute_by_priority(F.col("v"), F.col("p"))).collect()]
    assert got == [500000.0, 250000.0, 100000.0, 100000.0, 0.0, 7.5]


def test_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (0.375,)], "x double")
    got = [r[0] for r in df.select(amounts.round_half_even(F.col("x"), 2)).collect()]
    assert got == [round(0.125, 2), round(2.675, 2), round(0.375, 2)]
