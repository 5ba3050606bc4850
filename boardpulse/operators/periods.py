"""Questions about relative periods, such as 'last quarter' or 'YTD'.

The clean tables are summed once per slice and day.  Periods then add up days, so
the work depends on the calendar and the number of slices, not on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WS_CLASS
from .metrics import money_sum, money_total, resum_parts
from .questions import tagged_questions
from .slices import LIST_GROUP, SLICE_KEY, slice_key, slice_parts

PERIOD_MENTION = rf"(?<![\p{{L}}\p{{M}}\p{{N}}_])((?:this|last){WS_CLASS}+(?:month|quarter|year)|ytd)(?![\p{{L}}\p{{M}}\p{{N}}_])"

# Questions don't filter these sums by quarter; the period takes its place.
DIMS = ("sector", "status")
PARTS = ("p_rows", "p_value")


def period_bounds(period: Column, day: Column) -> tuple[Column, Column]:
    """First and last day of a period as meant on ``day``."""
    unit = F.regexp_extract(period, "[a-z]+$", 0)
    first = F.coalesce(*[F.when(unit == u, F.trunc(day, u)) for u in ("month", "quarter", "year")], F.trunc(day, "year"))
    months = F.when(unit == "month", 1).when(unit == "quarter", 3).otherwise(12)
    start = F.when(period.startswith("last"), F.add_months(first, -months)).otherwise(first)
    return start, F.when(period == "ytd", day).otherwise(F.date_sub(F.add_months(start, months), 1))


def question_periods(questions: DataFrame, deals: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Every question and period it mentions, with the deals that close and the
    work orders that start in it, of the sector and status asked about."""
    mentions = F.regexp_extract_all(F.lower("text"), F.lit(PERIOD_MENTION), 1)
    named = F.array_distinct(F.transform(mentions, lambda m: F.regexp_replace(m, WS_CLASS + "+", " ")))
    asked = tagged_questions(questions).select("question_id", *DIMS, F.to_date("asked_at").alias("day"), F.explode(named).alias("period"))
    start, end = period_bounds(F.col("period"), F.col("day"))
    asked = asked.select("*", start.alias("from_date"), end.alias("to_date"), slice_key(DIMS).alias(SLICE_KEY))
    spans = asked.select(SLICE_KEY, "day", "from_date", "to_date").distinct()

    def sums(facts: DataFrame, date: str, count: str, value: str) -> DataFrame:
        parts = [F.count("*").alias(PARTS[0]), money_sum(F.col("value")).alias(PARTS[1])]
        days = slice_parts(asked, facts, DIMS, parts, PARTS, exact_dims=(), lists={date: date})
        on = F.col(LIST_GROUP[1])
        inside = spans.join(days, SLICE_KEY).filter(on.between(F.col("from_date"), F.col("to_date")))
        inside = inside.withColumn("past_value", F.when(on <= F.col("day"), F.col(PARTS[1])))
        totals = inside.groupBy(*spans.columns).agg(*resum_parts([*PARTS, "past_value"]))
        whole, past = (money_total(F.col(c)) for c in (PARTS[1], "past_value"))
        return totals.select(*spans.columns, F.col(PARTS[0]).alias(count), whole.alias(value), past.alias(f"{value}_to_date"))

    found = asked.join(sums(deals, "close_date", "deals", "deal_value"), spans.columns, "left")
    found = found.join(sums(work_orders, "start_date", "work_orders", "work_order_value"), spans.columns, "left")
    figures = ("deals", "deal_value", "deal_value_to_date", "work_orders", "work_order_value", "work_order_value_to_date")
    return found.select("question_id", "period", "from_date", "to_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in figures])
