"""Report bundles: one slice's analyses, cross-table summaries, the
leadership pack and scorecards for every saved filter set."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.specs import DEALS, WORK_ORDERS
from . import metrics
from .filters import filter_deals, filter_work_orders, filters_applied
from .quality import slice_missing_counts
from .slices import attach, slice_parts

DEAL_BREAKDOWNS = ("status", "sector", "owner")
WORK_ORDER_BREAKDOWNS = ("status", "sector", "customer")
DEAL_BREAKDOWN_NAMES = {"status": "deals_by_status", "sector": "deals_by_sector", "owner": "deals_by_owner"}
WORK_ORDER_BREAKDOWN_NAMES = {"status": "work_orders_by_status", "sector": "work_orders_by_sector", "customer": "top_customers"}


def _named(breakdowns: DataFrame, names: Mapping[str, str]) -> DataFrame:
    label = None
    for key, name in names.items():
        c = F.col("breakdown") == key
        label = F.when(c, F.lit(name)) if label is None else label.when(c, F.lit(name))
    return breakdowns.withColumn("breakdown", label)


def deal_funnel_breakdowns(deals: DataFrame, filters: Mapping | None = None) -> DataFrame:
    """Status, sector and owner top-10 lists of one slice, from one scan."""
    sliced = filter_deals(deals, filters)
    return _named(metrics.multi_breakdown(sliced, DEAL_BREAKDOWNS), DEAL_BREAKDOWN_NAMES)


def work_order_breakdowns(work_orders: DataFrame, filters: Mapping | None = None) -> DataFrame:
    """Status, sector and customer top-10 lists of one slice, from one scan."""
    sliced = filter_work_orders(work_orders, filters)
    return _named(metrics.multi_breakdown(sliced, WORK_ORDER_BREAKDOWNS), WORK_ORDER_BREAKDOWN_NAMES)


def slice_report_summary(deals: DataFrame, work_orders: DataFrame, filters: Mapping | None = None) -> DataFrame:
    """One row per table: the slice's figures and missing counts, all filters
    asked for, and an ``error`` instead when the whole table is empty.  A
    table that the filters leave nothing of is no error."""
    d, w = filter_deals(deals, filters), filter_work_orders(work_orders, filters)
    missing = slice_missing_counts(d, w, DEALS, WORK_ORDERS)
    funnel = d.agg(*metrics.deal_parts()).select(
        F.lit(DEALS.table_name).alias("table_name"), *metrics.deal_summary_columns()
    ).withColumnsRenamed({"total_pipeline_value": "total_value", "avg_deal_size": "avg_value"})
    orders = w.agg(*metrics.work_order_parts()).select(F.lit(WORK_ORDERS.table_name).alias("table_name"), *metrics.work_order_summary_columns())
    sizes = deals.agg(F.count("*").alias("rows")).select(F.lit(DEALS.table_name).alias("table_name"), "rows").unionByName(
        work_orders.agg(F.count("*").alias("rows")).select(F.lit(WORK_ORDERS.table_name).alias("table_name"), "rows")
    )
    figures = funnel.unionByName(orders, allowMissingColumns=True).join(missing, "table_name").join(sizes, "table_name")
    figures = figures.withColumn("filters_applied", F.lit(filters_applied(filters))).withColumnRenamed("total_records", "records")
    return figures.select(
        "table_name",
        *(F.when(F.col("rows") > 0, F.col(c)).alias(c) for c in SLICE_FIGURES),
        F.when(F.col("rows") == 0, F.concat(F.col("table_name"), F.lit(": the snapshot has no rows"))).alias("error"),
    )


SLICE_FIGURES = (
    "records", "total_value", "avg_value", "open_deals", "won_deals", "lost_deals", "win_rate_pct", "open_pipeline_value",
    "won_revenue", "missing_values", "missing_dates", "filters_applied",
)


def cross_summary(deals: DataFrame, work_orders: DataFrame, filters: Mapping | None = None) -> DataFrame:
    """Both scorecards of one slice side by side with their combined value.
    An owner filter narrows deals only, a customer filter work orders only."""
    d = filter_deals(deals, filters).agg(*metrics.deal_parts())
    w = filter_work_orders(work_orders, filters).agg(
        *[c.alias("w_" + n) for c, n in zip(metrics.work_order_parts(), metrics.WORK_ORDER_PART_NAMES)]
    )
    # Two one-row aggregates: the product is a single row.
    joined = d.crossJoin(w)
    wo = metrics.work_order_summary_columns(prefix="w_")
    return joined.select(
        *metrics.deal_summary_columns(),
        wo[0],
        wo[1].alias("work_order_value"),
        wo[2].alias("avg_work_order_value"),
    ).withColumn("combined_value", F.col("total_pipeline_value") + F.col("work_order_value"))


def cross_sector(deals: DataFrame, work_orders: DataFrame, filters: Mapping | None = None) -> DataFrame:
    """The two top-10 sector lists of one slice, each cut on its own."""
    d = metrics.breakdown(filter_deals(deals, filters), "sector").withColumn("side", F.lit("deals"))
    w = metrics.breakdown(filter_work_orders(work_orders, filters), "sector").withColumn("side", F.lit("work_orders"))
    return d.unionByName(w).select("side", "rank", "sector", "count", "total_value")


def leadership_pack(deals: DataFrame, work_orders: DataFrame) -> DataFrame:
    """All unfiltered numbers behind the executive brief as one long table
    ``(section, label, rank, count, value)``."""
    cross = cross_summary(deals, work_orders)

    def measures(section: str, names) -> DataFrame:
        return cross.select(F.inline(F.array(*[
            F.struct(F.lit(section).alias("section"), F.lit(label).alias("label"),
                     F.lit(None).cast("int").alias("rank"), F.lit(None).cast("long").alias("count"),
                     F.col(col).cast("double").alias("value"))
            for label, col in names
        ])))

    deal_measures = measures("deals_summary", [(c, c) for c in metrics.DEAL_SUMMARY_COLUMNS])
    wo_measures = measures("work_orders_summary", [
        ("total_work_orders", "total_work_orders"), ("total_value", "work_order_value"), ("avg_value", "avg_work_order_value"),
    ])
    combined = measures("cross", [("combined_value", "combined_value")])
    lists = deal_funnel_breakdowns(deals).unionByName(work_order_breakdowns(work_orders)).select(
        F.col("breakdown").alias("section"), F.col("key").alias("label"), "rank",
        F.col("count").cast("long"), F.col("total_value").alias("value"),
    )
    return deal_measures.unionByName(wo_measures).unionByName(combined).unionByName(lists)


def saved_filter_reports(filter_sets: DataFrame, deals: DataFrame, work_orders: DataFrame,
                         id_col: str = "filter_id") -> DataFrame:
    """Deal-funnel and work-order scorecards for every saved filter set,
    evaluated once per distinct filter set over pre-aggregated cubes."""
    deal_dims = ["sector", "status", "owner", "quarter"]
    wo_dims = ["sector", "status", "customer", "quarter"]
    d_parts = slice_parts(filter_sets, deals, ["sector", "status", "owner"], metrics.deal_parts(), metrics.DEAL_PART_NAMES)
    w_parts = slice_parts(
        filter_sets, work_orders, ["sector", "status", "customer"], metrics.work_order_parts(), metrics.WORK_ORDER_PART_NAMES
    ).select("_slice_key", *[F.col(n).alias("w_" + n) for n in metrics.WORK_ORDER_PART_NAMES])
    with_deals = attach(filter_sets.select(id_col, *FILTER_COLUMNS), d_parts, deal_dims).drop("_slice_key")
    both = attach(with_deals, w_parts, wo_dims).drop("_slice_key")
    wo = metrics.work_order_summary_columns(prefix="w_")
    return both.select(
        id_col,
        *metrics.deal_summary_columns(),
        wo[0],
        wo[1].alias("work_order_value"),
        wo[2].alias("avg_work_order_value"),
    ).withColumn("combined_value", F.col("total_pipeline_value") + F.col("work_order_value"))


FILTER_COLUMNS = ("sector", "status", "quarter", "owner", "customer")


def leadership_document(pack: DataFrame) -> DataFrame:
    """The leadership pack as one JSON document (single row, column ``doc``):
    summaries as objects of measure -> value, breakdowns as ranked lists."""
    sections = pack.groupBy("section").agg(
        F.max(F.col("rank").isNotNull()).alias("is_list"),
        F.to_json(F.map_from_entries(F.collect_list(F.struct("label", "value")))).alias("as_object"),
        F.to_json(F.sort_array(F.collect_list(F.struct(
            "rank", F.col("label").alias("key"), "count", F.col("value").alias("total_value")
        )))).alias("as_list"),
    )
    member = F.concat(
        F.to_json(F.array(F.col("section"))).substr(F.lit(2), F.length(F.to_json(F.array(F.col("section")))) - 2),
        F.lit(":"),
        F.when(F.col("is_list"), F.col("as_list")).otherwise(F.col("as_object")),
    )
    # One row per section (a fixed, small set), gathered into one object.
    return sections.agg(
        F.concat(F.lit("{"), F.array_join(F.sort_array(F.collect_list(member)), ","), F.lit("}")).alias("doc")
    )
