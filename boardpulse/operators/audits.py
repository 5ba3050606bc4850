"""Audits of the cleaning: which titles fed each column, which cells could
not be converted, which status texts passed through unmapped, how the
funnel moved from export to export, and which titles a board gained or lost
between exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.amounts import parse_amount
from ..functions.labels import CANONICAL_STATUSES
from ..functions.text import AMOUNT_NULL_TOKENS, DATE_NULL_TOKENS
from ..plans.conform import picked_title_columns
from ..plans.specs import DEALS, WORK_ORDERS, TableSpec
from ..sources.landed import bad_page
from . import metrics


def alias_resolution_profile(loaded: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows per board, clean column and alias title that fed it (NULL when no
    alias held a usable value).  Input: loaded items with ``cells``."""
    aliased = [n for n, r, _ in spec.columns if r != "name"]
    titles = loaded.select("board_id", *picked_title_columns(spec, F.col("cells")))
    stacked = titles.select(
        "board_id",
        F.inline_outer(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("picked_title")) for c in aliased])),
    )
    return stacked.groupBy("board_id", "column_name", "picked_title").agg(F.count(F.lit(1)).alias("rows")).select(
        "board_id", F.lit(spec.table_name).alias("table_name"), "column_name", "picked_title", F.col("rows").cast("long")
    )


def conversion_failures(clean_with_picks: DataFrame, spec: TableSpec) -> DataFrame:
    """Date and amount cells whose picked text is not a null token of its
    rule yet converts to NULL.  Input: :func:`conform` output with picks and
    lineage (board_id, page_id, item_id)."""
    checks = []
    for name, rule, _ in spec.columns:
        if rule in ("amount", "deal_value"):
            tokens, converted = AMOUNT_NULL_TOKENS, F.col(name) if rule == "amount" else None
        elif rule == "date":
            tokens, converted = DATE_NULL_TOKENS, F.col(name)
        else:
            continue
        pick = F.col("pick_" + name)
        if converted is None:
            # Deal values are imputed after conversion; re-read the pick.
            converted = parse_amount(pick)
        failed = pick.isNotNull() & ~pick.isin(*tokens) & converted.isNull()
        checks.append(F.when(failed, F.struct(F.lit(name).alias("column_name"), pick.alias("raw"))))
    # The outer form keeps Spark from pushing an inferred non-empty filter,
    # with its own copy of every conversion, below the staged projections.
    exploded = clean_with_picks.select(
        "page_id", "item_id", "board_id", F.explode_outer(F.array_compact(F.array(*checks))).alias("f")
    ).filter(F.col("f").isNotNull())
    return exploded.select(
        F.lit(spec.table_name).alias("table_name"), "page_id", "item_id", F.col("f.column_name").alias("column_name"),
        "board_id", F.col("f.raw").alias("raw"),
    )


# Plainly written amounts: sign, currency, digits with single commas, decimals, and K, M or B where there is no sign.
_DIGITS = r"[₹$]?\p{Nd}++(?:,\p{Nd}++)*+(?:\.\p{Nd}++)?"
PLAIN_AMOUNT = rf"\A(?:-{_DIGITS}|{_DIGITS}[KMBkmb]?)\z"


def suspect_amounts(clean_with_picks: DataFrame, spec: TableSpec) -> DataFrame:
    """Amount cells that were read as a number although they aren't plainly
    written, such as ``1.2 Cr`` read as 1.2.  Input as for
    :func:`conversion_failures`, which lists the cells that gave no number."""
    checks = []
    for name in spec.columns_with("amount", "deal_value"):
        raw = F.col("pick_" + name)
        # Deal values are imputed after conversion; re-read the pick.
        amount = F.col(name) if spec.rule(name) == "amount" else parse_amount(raw)
        found = F.struct(F.lit(name).alias("column_name"), raw.alias("raw"), amount.alias("amount"))
        checks.append(F.when(amount.isNotNull() & ~raw.rlike(PLAIN_AMOUNT), found))
    cells = clean_with_picks.select(
        "page_id", "item_id", "board_id", F.explode_outer(F.array_compact(F.array(*checks))).alias("f")
    ).filter(F.col("f").isNotNull())
    return cells.select(F.lit(spec.table_name).alias("table_name"), "page_id", "item_id", "f.column_name", "board_id", "f.raw", "f.amount")


def status_label_audit(clean_with_picks: DataFrame, spec: TableSpec) -> DataFrame:
    """Every picked status text with its canonical label and row count;
    ``pass_through`` marks labels that are not canonical."""
    return (
        clean_with_picks.groupBy(F.col("pick_status").alias("raw"), "status")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(spec.table_name).alias("table_name"), "raw", "status", F.col("rows").cast("long"),
            (~F.col("status").isin(*CANONICAL_STATUSES)).alias("pass_through"),
        )
    )


def funnel_by_export(deals_all_exports: DataFrame, pages: DataFrame) -> DataFrame:
    """Funnel scorecard per export run.  A board whose pages in an export
    include a bad page contributes nothing to that export."""
    refused = pages.filter(bad_page()).select("board_id", "export_id").distinct()
    contributing = deals_all_exports.join(refused, ["board_id", "export_id"], "left_anti")
    return contributing.groupBy("export_id").agg(*metrics.deal_parts()).select("export_id", *metrics.deal_summary_columns())


def alias_feeds(specs=(WORK_ORDERS, DEALS)) -> dict[str, str]:
    """Alias title -> the clean columns it can feed, as ``Table.column``
    names joined by ``, `` in spec order."""
    feeds: dict[str, list[str]] = {}
    for spec in specs:
        for name, _, aliases in spec.columns:
            for a in aliases:
                feeds.setdefault(a, []).append(f"{spec.table_name}.{name}")
        for a in spec.priority_aliases:
            feeds.setdefault(a, []).append(f"{spec.table_name}.priority (imputation)")
    return {t: ", ".join(dict.fromkeys(cols)) for t, cols in feeds.items()}


def alias_title_drift(pages: DataFrame, items: DataFrame, specs=(WORK_ORDERS, DEALS)) -> DataFrame:
    """Per board and export (after the board's first export with items): the
    cell titles that appeared or disappeared since the board's previous
    export with items, and the clean columns each title can feed.

    A renamed board column shows up here as one title disappearing and
    another appearing; when the old title was an alias and the new one is
    not, the clean column it fed goes empty from that export on.

    Items are reduced to distinct ``(page_id, title)`` before they meet the
    pages, so the page join and everything after it work on titles, not
    cells.  The previous export comes from a lag over the small table of one
    row per board and export.
    """
    page_titles = (
        items.select("page_id", F.explode(F.col("column_values")["column"]["title"]).alias("title"))
        .filter(F.col("title").isNotNull())
        .distinct()
    )
    titles = (
        page_titles.join(pages.select("page_id", "board_id", "export_id"), "page_id")
        .select("board_id", "export_id", "title")
        .distinct()
    )
    order = Window.partitionBy("board_id").orderBy("export_id")
    pairs = (
        titles.select("board_id", "export_id").distinct()
        .withColumn("previous_export", F.lag("export_id").over(order))
        .filter(F.col("previous_export").isNotNull())
    )
    now = titles.join(pairs, ["board_id", "export_id"]).withColumn("_now", F.lit(True))
    before = (
        titles.withColumnRenamed("export_id", "previous_export")
        .join(pairs, ["board_id", "previous_export"])
        .withColumn("_before", F.lit(True))
    )
    keys = ["board_id", "export_id", "previous_export", "title"]
    changed = now.join(before, keys, "full").filter(F.col("_now").isNull() | F.col("_before").isNull())
    feeds = alias_feeds(specs)
    feed_map = F.create_map(*[F.lit(x) for kv in feeds.items() for x in kv])
    return changed.select(
        *keys,
        F.when(F.col("_now").isNotNull(), F.lit("appeared")).otherwise(F.lit("disappeared")).alias("change"),
        F.try_element_at(feed_map, F.col("title")).alias("feeds"),
    )


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


# DuckDB SQL stating the title drift between consecutive exports of each
# board; the feeds table is the alias lists of both clean tables.
ALIAS_TITLE_DRIFT_SQL = """
WITH page_titles AS (
  SELECT DISTINCT page_id, cv.column.title AS title
  FROM (SELECT page_id, unnest(column_values) AS cv FROM board_items)
  WHERE cv.column.title IS NOT NULL
),
titles AS (
  SELECT DISTINCT p.board_id, p.export_id, t.title FROM page_titles t JOIN board_pages p USING (page_id)
),
pairs AS (
  SELECT * FROM (
    SELECT board_id, export_id, lag(export_id) OVER (PARTITION BY board_id ORDER BY export_id) AS previous_export
    FROM (SELECT DISTINCT board_id, export_id FROM titles)
  ) WHERE previous_export IS NOT NULL
),
now AS (SELECT t.board_id, t.export_id, p.previous_export, t.title FROM titles t JOIN pairs p USING (board_id, export_id)),
was AS (
  SELECT p.board_id, p.export_id, p.previous_export, t.title
  FROM titles t JOIN pairs p ON t.board_id = p.board_id AND t.export_id = p.previous_export
),
feeds(title, feeds) AS (VALUES FEEDS_ROWS)
SELECT board_id, export_id, previous_export, title,
  CASE WHEN n.title IS NOT NULL THEN 'appeared' ELSE 'disappeared' END AS change, f.feeds
FROM now n FULL JOIN was w USING (board_id, export_id, previous_export, title)
LEFT JOIN feeds f USING (title)
WHERE n.title IS NULL OR w.title IS NULL
""".replace("FEEDS_ROWS", ", ".join(f"({_sql_text(t)}, {_sql_text(f)})" for t, f in alias_feeds().items()))
