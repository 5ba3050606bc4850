"""Data-quality profiles of the clean snapshots.

Tables are profiled as reports see them (:func:`report_view`): data columns
only, with dates rendered as ISO text or ``Unknown``.  So a missing date or
status never counts as null and imputed deal values count as present -- the
profile measures what downstream readers get.  Each table is profiled in a
single aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.amounts import format_decimals
from ..plans.conform import report_view
from ..plans.specs import TableSpec

# A column is sparse when strictly more than this fraction of rows is null.
SPARSE_THRESHOLD = 0.3
NO_DATA_ISSUE = "No data loaded"


def _null_counts(view: DataFrame, columns: list[str]) -> DataFrame:
    """One row: total rows, complete rows and the null count of each column."""
    complete = None
    for c in columns:
        ok = F.col(c).isNotNull()
        complete = ok if complete is None else complete & ok
    return view.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(complete).alias("complete_records"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(columns)],
    )


def null_profile(clean: DataFrame, spec: TableSpec) -> DataFrame:
    """``(table_name, column_name, position, null_fraction)`` per data column;
    no rows for an empty table."""
    columns = spec.data_columns
    counts = _null_counts(report_view(clean, spec), columns)
    stacked = counts.select(
        "total",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.col(f"n_{i}").alias("nulls"))
            for i, c in enumerate(columns)
        ])),
    )
    return stacked.filter(F.col("total") > 0).select(
        F.lit(spec.table_name).alias("table_name"),
        "column_name",
        F.col("position").cast("int"),
        (F.col("nulls") / F.col("total")).alias("null_fraction"),
    )


def issue_text(column_name: Column, fraction: Column) -> Column:
    """``<column> is <n>% missing``, n rounded half-to-even on the binary value."""
    return F.concat(column_name, F.lit(" is "), format_decimals(fraction * 100, 0), F.lit("% missing"))


def sparse_columns(profile: DataFrame) -> DataFrame:
    """Columns more than 30% null, with a readable issue text."""
    return profile.filter(F.col("null_fraction") > SPARSE_THRESHOLD).select(
        "table_name", "column_name", "position", issue_text(F.col("column_name"), F.col("null_fraction")).alias("issue")
    )


def complete_records(clean: DataFrame, spec: TableSpec) -> DataFrame:
    """``(table_name, total, complete_records)`` for a non-empty table."""
    counts = _null_counts(report_view(clean, spec), spec.data_columns)
    return counts.filter(F.col("total") > 0).select(
        F.lit(spec.table_name).alias("table_name"), F.col("total").cast("long"), F.col("complete_records").cast("long")
    )


def table_quality(clean: DataFrame, spec: TableSpec) -> DataFrame:
    """One quality row: total, complete records and the sparse-column issues
    in column order; an empty table reports ``No data loaded``."""
    columns = spec.data_columns
    counts = _null_counts(report_view(clean, spec), columns)
    total = F.col("total")
    issues = F.array_compact(F.array(*[
        F.when(F.col(f"n_{i}") / total > SPARSE_THRESHOLD, issue_text(F.lit(c), F.col(f"n_{i}") / total))
        for i, c in enumerate(columns)
    ]))
    return counts.select(
        F.lit(spec.table_name).alias("table_name"),
        total.cast("long").alias("total"),
        F.when(total > 0, F.col("complete_records")).cast("long").alias("complete_records"),
        F.when(total > 0, issues).otherwise(F.array(F.lit(NO_DATA_ISSUE))).alias("issues"),
    )


def quality_report(work_orders: DataFrame, deals: DataFrame, wo_spec: TableSpec, deal_spec: TableSpec) -> DataFrame:
    """Exactly two rows, ``Work Orders`` then ``Deals``, always unfiltered."""
    return table_quality(work_orders, wo_spec).unionByName(table_quality(deals, deal_spec))


def slice_missing_counts(deals: DataFrame, work_orders: DataFrame, deal_spec: TableSpec, wo_spec: TableSpec) -> DataFrame:
    """Missing values and missing close dates of a slice, with its size.
    Dates are counted as reports render them, so a missing close date is the
    text ``Unknown`` and is present."""
    d = report_view(deals, deal_spec).agg(
        F.count_if(F.col("value").isNull()).alias("missing_values"),
        F.count_if(F.col("close_date").isNull()).alias("missing_dates"),
        F.count(F.lit(1)).alias("total_records"),
    ).select(F.lit(deal_spec.table_name).alias("table_name"), "missing_values", "missing_dates", "total_records")
    w = report_view(work_orders, wo_spec).agg(
        F.count_if(F.col("value").isNull()).alias("missing_values"),
        F.count(F.lit(1)).alias("total_records"),
    ).select(
        F.lit(wo_spec.table_name).alias("table_name"), "missing_values",
        F.lit(None).cast("long").alias("missing_dates"), "total_records",
    )
    return d.unionByName(w).select(
        "table_name", F.col("missing_values").cast("long"), F.col("missing_dates").cast("long"),
        F.col("total_records").cast("long"),
    )
