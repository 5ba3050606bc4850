"""Funnel and work-order scorecards, top-10 breakdowns and headline KPIs.

Every scorecard is built from additive parts -- row counts and exact
decimal sums -- so the same definitions serve a whole table, one slice, one
row per key (``groupBy``) and pre-aggregated cubes that are summed again
later.  Money is summed as ``decimal(38,6)``: distributed double sums depend
on the order of addition, exact ones do not.  Amounts too large for that,
such as the digits of a long note, are summed beside them as doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.amounts import format_decimals, format_inr, round_half_even
from ..functions.labels import LOST_STATUS, OPEN_STATUSES, WON_STATUS

MONEY = "decimal(38,6)"
TOP_K = 10

DEAL_SUMMARY_COLUMNS = (
    "total_deals", "open_deals", "won_deals", "lost_deals", "win_rate_pct",
    "total_pipeline_value", "open_pipeline_value", "won_revenue", "avg_deal_size",
)
WORK_ORDER_SUMMARY_COLUMNS = ("total_work_orders", "total_value", "avg_value")


# Amounts from here on are summed as doubles; a million million smaller ones still fit a decimal.
EXACT_BELOW = 1e20


def money_sum(value: Column) -> Column:
    """Sum of amounts in two parts: ``exact`` and ``large``."""
    fits = F.abs(value) < EXACT_BELOW
    return F.struct(F.sum(F.when(fits, value).cast(MONEY)).alias("exact"), F.sum(F.when(~fits, value)).alias("large"))


def money_total(total: Column) -> Column:
    """Both parts of a money sum as one number; 0 for no rows."""
    return F.coalesce(total["exact"], F.lit(0).cast(MONEY)).cast("double") + F.coalesce(total["large"], F.lit(0.0))


# ---------------------------------------------------------------- additive parts

def deal_parts(status: Column | None = None, value: Column | None = None) -> list[Column]:
    """Additive aggregate parts of the deal funnel, over raw deal rows."""
    status = F.col("status") if status is None else status
    value = F.col("value") if value is None else value
    is_open = status.isin(*OPEN_STATUSES)
    is_won = status == WON_STATUS
    return [
        F.count(F.lit(1)).alias("p_rows"),
        F.count_if(is_open).alias("p_open"),
        F.count_if(is_won).alias("p_won"),
        F.count_if(status == LOST_STATUS).alias("p_lost"),
        money_sum(value).alias("p_value"),
        F.count(value).alias("p_valued"),
        money_sum(F.when(is_open, value)).alias("p_open_value"),
        money_sum(F.when(is_won, value)).alias("p_won_value"),
    ]


def work_order_parts(value: Column | None = None) -> list[Column]:
    """Additive aggregate parts of the work-order scorecard."""
    value = F.col("value") if value is None else value
    return [
        F.count(F.lit(1)).alias("p_rows"),
        money_sum(value).alias("p_value"),
        F.count(value).alias("p_valued"),
    ]


DEAL_PART_NAMES = ("p_rows", "p_open", "p_won", "p_lost", "p_value", "p_valued", "p_open_value", "p_won_value")
WORK_ORDER_PART_NAMES = ("p_rows", "p_value", "p_valued")


def resum_parts(names: Sequence[str]) -> list[Column]:
    """Aggregate parts that were already aggregated (sums of sums)."""
    def again(n: str) -> Column:
        if not n.endswith("value"):
            return F.sum(n)
        return F.struct(F.sum(F.col(n)["exact"]).cast(MONEY).alias("exact"), F.sum(F.col(n)["large"]).alias("large"))

    return [again(n).alias(n) for n in names]


# ---------------------------------------------------------------- derived figures

def rounded_money(total: Column) -> Column:
    """Money sum rounded half-to-even to two decimals; 0 for no rows."""
    exact = F.coalesce(F.bround(total["exact"], 2), F.lit(0).cast(MONEY)).cast("double")
    return F.when(total["large"].isNull(), exact).otherwise(money_total(total))


def rounded_mean(total: Column, n: Column) -> Column:
    """Mean rounded to two decimals; NULL without values or when exactly 0."""
    exact = F.bround(total["exact"].try_cast("decimal(38,12)") / n, 2).cast("double")
    mean = F.when(total["large"].isNull() & exact.isNotNull(), exact).otherwise(F.round(money_total(total) / n, 2))
    return F.when((n > 0) & (mean != 0), mean)


def win_rate_pct(won: Column, total: Column) -> Column:
    """Won over all deals x 100, one decimal (half-even on the binary value); 0 without deals."""
    return F.when(total > 0, round_half_even(won / total * 100, 1)).otherwise(F.lit(0.0))


def deal_summary_columns(prefix: str = "") -> list[Column]:
    """Funnel scorecard columns from deal parts named ``p_*``."""
    def p(n: str) -> Column:
        return F.col(prefix + n)

    rows = F.coalesce(p("p_rows"), F.lit(0)).cast("long")
    return [
        rows.alias("total_deals"),
        F.coalesce(p("p_open"), F.lit(0)).cast("long").alias("open_deals"),
        F.coalesce(p("p_won"), F.lit(0)).cast("long").alias("won_deals"),
        F.coalesce(p("p_lost"), F.lit(0)).cast("long").alias("lost_deals"),
        win_rate_pct(F.coalesce(p("p_won"), F.lit(0)), rows).alias("win_rate_pct"),
        rounded_money(p("p_value")).alias("total_pipeline_value"),
        rounded_money(p("p_open_value")).alias("open_pipeline_value"),
        rounded_money(p("p_won_value")).alias("won_revenue"),
        rounded_mean(p("p_value"), F.coalesce(p("p_valued"), F.lit(0))).alias("avg_deal_size"),
    ]


def work_order_summary_columns(prefix: str = "") -> list[Column]:
    """Work-order scorecard columns from work-order parts named ``p_*``."""
    def p(n: str) -> Column:
        return F.col(prefix + n)

    return [
        F.coalesce(p("p_rows"), F.lit(0)).cast("long").alias("total_work_orders"),
        rounded_money(p("p_value")).alias("total_value"),
        rounded_mean(p("p_value"), F.coalesce(p("p_valued"), F.lit(0))).alias("avg_value"),
    ]


# ---------------------------------------------------------------- scorecards

def deal_funnel_summary(deals: DataFrame, filters_applied: str = "none") -> DataFrame:
    """One-row funnel scorecard (one row even for an empty table)."""
    return deals.agg(*deal_parts()).select(*deal_summary_columns(), F.lit(filters_applied).alias("filters_applied"))


def work_order_summary(work_orders: DataFrame, filters_applied: str = "none") -> DataFrame:
    """One-row work-order scorecard (one row even for an empty table)."""
    return work_orders.agg(*work_order_parts()).select(
        *work_order_summary_columns(), F.lit(filters_applied).alias("filters_applied")
    )


def funnel_by(deals: DataFrame, key: str) -> DataFrame:
    """Funnel scorecard per non-null value of ``key`` (no top-k cut)."""
    return deals.filter(F.col(key).isNotNull()).groupBy(key).agg(*deal_parts()).select(key, *deal_summary_columns())


def win_rate(deals: DataFrame) -> DataFrame:
    """Won deals, all deals and the win rate."""
    agg = deals.agg(F.count_if(F.col("status") == WON_STATUS).alias("won_deals"), F.count(F.lit(1)).alias("total_deals"))
    return agg.select(
        "won_deals", "total_deals", win_rate_pct(F.col("won_deals"), F.col("total_deals")).alias("win_rate_pct")
    )


# ---------------------------------------------------------------- breakdowns

def group_totals(df: DataFrame, key: str, count_name: str = "count") -> DataFrame:
    """Per non-null ``key``: named-row count and exact total value (0 when none)."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("name").alias(count_name), money_sum(F.col("value")).alias("_total"))
        .select(key, count_name, money_total(F.col("_total")).alias("total_value"))
    )


def top_groups(totals: DataFrame, key: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` groups with the largest total value, ties by key ascending,
    numbered from 1.  The cut happens before the numbering, so only ``k``
    rows ever meet in one task."""
    order = [F.col("total_value").desc(), F.col(key).asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *totals.columns)


def breakdown(df: DataFrame, key: str, count_name: str = "count", k: int = TOP_K) -> DataFrame:
    """Top-``k`` breakdown ``(rank, key, count, total_value)``."""
    return top_groups(group_totals(df, key, count_name), key, k)


def top_groups_per_list(totals: DataFrame, list_col: str | list[str], key: str, k: int = TOP_K) -> DataFrame:
    """Top-``k`` groups within each list: a ranked window with a limit, which
    Spark turns into a per-partition group limit before the shuffle."""
    w = Window.partitionBy(list_col).orderBy(F.col("total_value").desc(), F.col(key).asc())
    return totals.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def multi_breakdown(df: DataFrame, keys: Sequence[str], count_name: str = "count", k: int = TOP_K) -> DataFrame:
    """Several top-``k`` breakdowns of one table in one scan (grouping sets):
    ``(breakdown, rank, key, count, total_value)`` with ``breakdown`` the key name."""
    keys = list(keys)
    gid = F.grouping_id(*keys)
    # Bit i (from the left) of grouping_id is 1 when keys[i] is rolled up.
    grouped = df.groupingSets([[k_] for k_ in keys], *keys).agg(
        F.count("name").alias("count"), money_sum(F.col("value")).alias("_total"), gid.alias("_gid")
    )
    n = len(keys)
    which = None
    key_value = None
    for i, k_ in enumerate(keys):
        only_this = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("_gid") == only_this
        which = F.when(cond, F.lit(k_)) if which is None else which.when(cond, F.lit(k_))
        key_value = F.when(cond, F.col(k_)) if key_value is None else key_value.when(cond, F.col(k_))
    totals = grouped.select(
        which.alias("breakdown"),
        key_value.cast("string").alias("key"),
        F.col("count"),
        money_total(F.col("_total")).alias("total_value"),
    ).filter(F.col("key").isNotNull())
    ranked = top_groups_per_list(totals, "breakdown", "key", k)
    return ranked.select("breakdown", "rank", "key", F.col("count").alias(count_name), "total_value")


# ---------------------------------------------------------------- headline

def headline_kpis(work_orders: DataFrame, deals: DataFrame) -> DataFrame:
    """Unfiltered scorecard: row counts, value totals in rupee units, open
    deals and win rate; a total or rate not above 0 shows ``N/A``."""
    wo = work_orders.agg(F.count(F.lit(1)).alias("work_order_count"), money_sum(F.col("value")).alias("wo_total"))
    dl = deals.agg(
        F.count(F.lit(1)).alias("deal_count"),
        money_sum(F.col("value")).alias("deal_total"),
        F.count_if(F.col("status").isin(*OPEN_STATUSES)).alias("open_deals"),
        F.count_if(F.col("status") == WON_STATUS).alias("won"),
    )

    def rupees(total: Column) -> Column:
        t = money_total(total)
        return F.when(t > 0, format_inr(t)).otherwise(F.lit("N/A"))

    rate = F.when(F.col("deal_count") > 0, F.col("won") / F.col("deal_count") * 100)
    # Both sides are single-row aggregates, so the cross product is one row.
    return wo.crossJoin(dl).select(
        F.col("work_order_count").cast("long"),
        F.col("deal_count").cast("long"),
        rupees(F.col("wo_total")).alias("work_order_value"),
        rupees(F.col("deal_total")).alias("deal_value"),
        F.col("open_deals").cast("long"),
        F.when(rate > 0, F.concat(format_decimals(rate, 1), F.lit("%"))).otherwise(F.lit("N/A")).alias("win_rate"),
    )


def sector_comparison(deals: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Deal and work-order totals matched by sector label (full outer join
    of two per-sector aggregates; no top-k cut, no rounding)."""
    d = group_totals(deals, "sector", "deal_count").withColumnRenamed("total_value", "deal_value")
    w = group_totals(work_orders, "sector", "work_order_count").withColumnRenamed("total_value", "work_order_value")
    return d.join(w, "sector", "full").select(
        "sector",
        F.coalesce("deal_count", F.lit(0)).cast("long").alias("deal_count"),
        F.coalesce("deal_value", F.lit(0.0)).alias("deal_value"),
        F.coalesce("work_order_count", F.lit(0)).cast("long").alias("work_order_count"),
        F.coalesce("work_order_value", F.lit(0.0)).alias("work_order_value"),
    )


def account_statement(deals: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Per account, in lower case: its deals (by company) with their open and
    won value, and its work orders (by customer) with what was ordered, billed
    and collected and is still due.  Rows without an account are left out."""
    def totals(df: DataFrame, account: str, count_name: str, sums: dict[str, Column]) -> DataFrame:
        named = df.filter(F.col(account).isNotNull()).groupBy(F.lower(account).alias("account"))
        return named.agg(F.count(F.lit(1)).alias(count_name), *[money_sum(value).alias(name) for name, value in sums.items()])

    value = F.col("value")
    deal_sums = {"open_value": F.when(F.col("status").isin(*OPEN_STATUSES), value), "won_value": F.when(F.col("status") == WON_STATUS, value)}
    order_sums = {
        "ordered": value, "billed": F.col("billed_value"), "collected": F.col("collected_amount"),
        "to_bill": F.col("amount_to_bill"), "receivable": F.col("amount_receivable"),
    }
    both = totals(deals, "company", "deals", deal_sums).join(totals(work_orders, "customer", "work_orders", order_sums), "account", "full")

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return both.select(
        "account", count("deals"), *[money_total(F.col(n)).alias(n) for n in deal_sums],
        count("work_orders"), *[money_total(F.col(n)).alias(n) for n in order_sums],
    )
