"""Ready-to-run jobs: each takes a session and the folder of landed tables
and returns the job's result as a DataFrame.

Jobs that report on the clean tables read the current written snapshot of
the folder's workspace (refreshed when the landed files change), so a batch of reports
shares one cleaning pass.  Parameters that a job fixes here (a filter set,
a pattern) are the defaults of the underlying library functions' callers;
use the operator modules directly for other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.aliases import pick, picked_title
from .functions.amounts import format_inr as format_inr_text
from .functions.amounts import parse_amount
from .functions.dates import format_date, quarter_label
from .functions.labels import normalize_sector as sector_label
from .functions.labels import normalize_status as status_label
from .functions.labels import status_bucket
from .functions.text import clean_text as clean_text_expr
from .operators import accounts, audits, filters, history, metrics, periods, quality, questions, reports, titles
from .plans.snapshots import new_run_id
from .plans.specs import DEALS, WORK_ORDERS
from .plans.workspace import BoardWorkspace, workspace
from .sources import landed, sinks
from .sources.boards import DEALS_ROLE, WORK_ORDERS_ROLE, discover_roles

# Parameters of the fixed-parameter jobs.
STATUS_PATTERN = "open"
QUARTER = "Q3 2025"
COMBINED_FILTERS = {"sector": "energy", "status": "open", "quarter": "Q3 2025", "owner": "KAM_0", "customer": "ACCT-00"}
SLICE_FILTERS = {"sector": "energy", "quarter": "Q3 2025"}
SUMMARY_FILTERS = {"sector": "energy", "owner": "KAM_0"}
VALUE_ALIASES = WORK_ORDERS.aliases("value")


def _ws(spark: SparkSession, data_dir: str) -> BoardWorkspace:
    return workspace(spark, data_dir)


def _output_path(ws: BoardWorkspace, name: str) -> str:
    return f"{ws.snapshot_root}/{name}/run={new_run_id()}"


# ------------------------------------------------------------------ landing

def board_export_scan(spark, data_dir):
    ws = _ws(spark, data_dir)
    return landed.export_scan(ws.table("board_pages"), landed.read_table(spark, data_dir, "board_items", raw_cells=True))


def page_error_check(spark, data_dir):
    ws = _ws(spark, data_dir)
    return landed.page_errors(ws.table("board_pages"))


def item_flatten(spark, data_dir):
    ws = _ws(spark, data_dir)
    return landed.flatten_items(ws.table("board_items"))


def board_role_discovery(spark, data_dir):
    return discover_roles(_ws(spark, data_dir).table("boards"))


def column_catalog(spark, data_dir):
    ws = _ws(spark, data_dir)
    return landed.column_catalog(ws.table("board_columns"), ws.table("board_pages"), ws.table("board_items"))


def board_export_load(spark, data_dir):
    """Write the items of every board's newest complete export as the current
    load, and beside them the boards refused for a bad page; returns the items."""
    ws = _ws(spark, data_dir)
    run_id = ws.refresh(["loaded_items"])
    ws.refused_boards().write.parquet(f"{ws.snapshot_root}/refused_boards/run={run_id}")
    return ws.snapshot("loaded_items")


def refused_board_history(spark, data_dir):
    """Per board, the run of refused exports ending at its newest export and
    the last loadable one, to explain a stale or empty snapshot."""
    return landed.refused_board_history(_ws(spark, data_dir).table("board_pages"))


def landing_health(spark, data_dir):
    ws = _ws(spark, data_dir)
    return landed.landing_health(ws.table("board_pages"), ws.table("board_items"))


def export_item_churn(spark, data_dir):
    ws = _ws(spark, data_dir)
    return landed.export_item_churn(ws.table("board_pages"), ws.table("board_items"))


# ------------------------------------------------------------------ snapshots

def work_orders_snapshot(spark, data_dir):
    """Write the work orders afresh and return them."""
    ws = _ws(spark, data_dir)
    ws.refresh(["work_orders"])
    return ws.work_orders()


def deals_snapshot(spark, data_dir):
    """Write the deals afresh and return them."""
    ws = _ws(spark, data_dir)
    ws.refresh(["deals"])
    return ws.deals()


def snapshot_refresh(spark, data_dir):
    """Write both clean tables afresh; returns, per board with a role, the
    export loaded, whether it loaded and the rows written."""
    ws = _ws(spark, data_dir)
    ws.refresh()
    return ws.manifest().drop("carried")


def snapshot_update(spark, data_dir):
    """Clean only what landed since the last run; returns what
    :func:`snapshot_refresh` does, and which boards were ``carried`` over."""
    ws = _ws(spark, data_dir)
    ws.update()
    return ws.manifest()


def board_refresh(spark, data_dir):
    """Write both clean tables afresh and return their headline scorecard."""
    ws = _ws(spark, data_dir)
    ws.refresh()
    return metrics.headline_kpis(ws.work_orders(), ws.deals())


def table_listing(spark, data_dir):
    ws = _ws(spark, data_dir)
    counts = [
        ws.work_orders().agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(WORK_ORDERS.table_name).alias("table_name"), "row_count"),
        ws.deals().agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(DEALS.table_name).alias("table_name"), "row_count"),
    ]
    return counts[0].unionByName(counts[1])


def work_orders_clean(spark, data_dir):
    return _ws(spark, data_dir).work_orders_of_all_exports().drop("board_id", "export_id")


def deals_clean(spark, data_dir):
    return _ws(spark, data_dir).deals_of_all_exports().drop("board_id", "export_id")


# ------------------------------------------------------------------ cell rules

def _all_cells(ws: BoardWorkspace) -> DataFrame:
    return ws.table("board_items").select("board_id", F.inline("column_values"))


def clean_text(spark, data_dir):
    ws = _ws(spark, data_dir)
    raws = _all_cells(ws).select(F.col("text").alias("raw")).filter(F.col("raw").isNotNull()).distinct()
    return raws.select("raw", clean_text_expr(F.col("raw")).alias("cleaned"))


def standardize_dates(spark, data_dir):
    return _ws(spark, data_dir).date_texts().select("raw", F.col("primary").alias("parsed"))


def recover_dates(spark, data_dir):
    dates = _ws(spark, data_dir).date_texts()
    return dates.filter(F.col("primary").isNull() & F.col("readable")).select("raw", F.col("recovered").alias("parsed"))


def format_dates(spark, data_dir):
    return _ws(spark, data_dir).date_texts().select("raw", format_date(F.col("parsed")).alias("rendered"))


def quarter_labels(spark, data_dir):
    return _ws(spark, data_dir).date_texts().select("raw", quarter_label(F.col("parsed")).alias("quarter"))


def _amount_texts(ws: BoardWorkspace) -> DataFrame:
    numbers = ws.table("board_columns").filter(F.col("type") == "numbers").select("board_id", F.col("column_id").alias("id")).distinct()
    cells = _all_cells(ws).select("board_id", "id", F.col("text").alias("raw")).filter(F.col("raw").isNotNull())
    # board_columns is the catalog's column list (one row per board column).
    return cells.join(numbers, ["board_id", "id"], "left_semi").select("raw").distinct()


def standardize_amounts(spark, data_dir):
    return _amount_texts(_ws(spark, data_dir)).select("raw", parse_amount(F.col("raw")).alias("amount"))


def format_inr(spark, data_dir):
    amounts = standardize_amounts(spark, data_dir)
    return amounts.select("raw", "amount", format_inr_text(F.col("amount")).alias("rendered"))


def _picked_everywhere(ws: BoardWorkspace, column: str) -> DataFrame:
    cells = landed.with_cell_map(ws.table("board_items").select("column_values"), strip=False)
    picks = cells.select(F.explode_outer(F.array(
        pick(F.col("cells"), WORK_ORDERS.aliases(column)), pick(F.col("cells"), DEALS.aliases(column))
    )).alias("raw"))
    return picks.distinct()


def normalize_status(spark, data_dir):
    raws = _picked_everywhere(_ws(spark, data_dir), "status")
    return raws.select("raw", status_label(F.col("raw")).alias("status"))


def normalize_sector(spark, data_dir):
    raws = _picked_everywhere(_ws(spark, data_dir), "sector")
    return raws.select("raw", sector_label(F.col("raw")).alias("sector"))


def alias_coalesce(spark, data_dir):
    ws = _ws(spark, data_dir)
    items = ws.table("board_items").select("page_id", "item_id", "column_values")
    picked = landed.with_cell_map(items, strip=False).select(
        "page_id", "item_id",
        picked_title(F.col("cells"), VALUE_ALIASES).alias("picked_title"),
        pick(F.col("cells"), VALUE_ALIASES).alias("picked"),
    )
    # Repeated landings are identical; collapse them on the flat result.
    return picked.dropDuplicates(["page_id", "item_id"])


# DuckDB SQL stating the picked value alias of every distinct item: the
# last cell under each key (title, else cell id), then the first usable
# alias in order.  The white-space class is the one strip_ws removes.
ALIAS_COALESCE_SQL = r"""
WITH items AS (
  SELECT DISTINCT ON (page_id, item_id) page_id, item_id, column_values FROM board_items
),
cells AS (
  SELECT page_id, item_id, unnest(column_values) AS cv, generate_subscripts(column_values, 1) AS pos FROM items
),
last_cells AS (
  SELECT page_id, item_id, coalesce(cv.column.title, cv.id) AS k, cv.text AS text
  FROM cells
  WHERE coalesce(cv.column.title, cv.id) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY page_id, item_id, coalesce(cv.column.title, cv.id) ORDER BY pos DESC) = 1
),
aliases(alias, alias_rank) AS (VALUES ALIAS_ROWS),
stripped AS (
  SELECT c.page_id, c.item_id, a.alias, a.alias_rank, regexp_replace(c.text,
    '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
    '', 'g') AS s
  FROM last_cells c JOIN aliases a ON c.k = a.alias
  WHERE c.text IS NOT NULL
),
best AS (
  SELECT page_id, item_id, arg_min(alias, alias_rank) AS picked_title, arg_min(s, alias_rank) AS picked
  FROM stripped
  WHERE s NOT IN ('', 'None', 'null', 'N/A', '-', 'NONE')
  GROUP BY ALL
)
SELECT i.page_id, i.item_id, b.picked_title, b.picked
FROM items i LEFT JOIN best b USING (page_id, item_id)
""".replace("ALIAS_ROWS", ", ".join(
    "('" + a.replace("'", "''") + f"', {i})" for i, a in enumerate(VALUE_ALIASES)
))


def impute_by_priority(spark, data_dir):
    ws = _ws(spark, data_dir)
    parsed = parse_amount(F.col("pick_value"))
    return ws.snapshot("deals").select(
        "page_id", "item_id", F.col("pick_priority").alias("priority"), "value", parsed.isNull().alias("imputed"),
    )


# ------------------------------------------------------------------ filters

def filter_contains(spark, data_dir):
    deals = _ws(spark, data_dir).deals()
    return filters.filter_contains(deals, "status", STATUS_PATTERN).select("page_id", "item_id", F.col("status").alias("matched"))


def filter_quarter(spark, data_dir):
    deals = _ws(spark, data_dir).deals()
    return filters.filter_quarter(deals, QUARTER).select("page_id", "item_id", "quarter")


def filter_combined(spark, data_dir):
    ws = _ws(spark, data_dir)
    d = filters.filter_deals(ws.deals(), COMBINED_FILTERS).select(F.lit(DEALS.table_name).alias("table_name"), "page_id", "item_id")
    w = filters.filter_work_orders(ws.work_orders(), COMBINED_FILTERS).select(
        F.lit(WORK_ORDERS.table_name).alias("table_name"), "page_id", "item_id"
    )
    return d.unionByName(w)


def status_buckets(spark, data_dir):
    deals = _ws(spark, data_dir).deals()
    return deals.select("page_id", "item_id", "status", status_bucket(F.col("status")).alias("bucket"))


# ------------------------------------------------------------------ scorecards

def deal_funnel_summary(spark, data_dir):
    return metrics.deal_funnel_summary(_ws(spark, data_dir).deals())


def work_order_summary(spark, data_dir):
    return metrics.work_order_summary(_ws(spark, data_dir).work_orders())


def win_rate(spark, data_dir):
    return metrics.win_rate(_ws(spark, data_dir).deals())


def deals_by_status(spark, data_dir):
    return metrics.breakdown(_ws(spark, data_dir).deals(), "status")


def deals_by_sector(spark, data_dir):
    return metrics.breakdown(_ws(spark, data_dir).deals(), "sector")


def deals_by_owner(spark, data_dir):
    return metrics.breakdown(_ws(spark, data_dir).deals(), "owner")


def work_orders_by_status(spark, data_dir):
    return metrics.breakdown(_ws(spark, data_dir).work_orders(), "status")


def work_orders_by_sector(spark, data_dir):
    return metrics.breakdown(_ws(spark, data_dir).work_orders(), "sector")


def top_customers(spark, data_dir):
    return metrics.breakdown(_ws(spark, data_dir).work_orders(), "customer", count_name="orders")


def headline_kpis(spark, data_dir):
    ws = _ws(spark, data_dir)
    return metrics.headline_kpis(ws.work_orders(), ws.deals())


def top_k_groups(spark, data_dir):
    deals = _ws(spark, data_dir).deals().filter(F.col("owner").isNotNull())
    totals = deals.groupBy("status", "owner").agg(
        F.count("name").alias("count"), metrics.money_sum(F.col("value")).alias("_t")
    ).select("status", "owner", "count", metrics.money_total(F.col("_t")).alias("total_value"))
    return metrics.top_groups_per_list(totals, "status", "owner").select("status", "rank", "owner", "count", "total_value")


def funnel_by_quarter(spark, data_dir):
    return metrics.funnel_by(_ws(spark, data_dir).deals(), "quarter")


def owner_scorecard(spark, data_dir):
    return metrics.funnel_by(_ws(spark, data_dir).deals(), "owner")


def sector_deals_vs_work_orders(spark, data_dir):
    ws = _ws(spark, data_dir)
    return metrics.sector_comparison(ws.deals(), ws.work_orders())


def account_statement(spark, data_dir):
    """Every customer's deals and work orders side by side, across all boards."""
    ws = _ws(spark, data_dir)
    return metrics.account_statement(ws.deals(), ws.work_orders())


def won_deal_orders(spark, data_dir):
    """Won deals with the work orders that came of them, to find won revenue
    that never reached delivery."""
    ws = _ws(spark, data_dir)
    return accounts.won_deal_orders(ws.deals(), ws.work_orders())


def account_matches(spark, data_dir):
    """The different spellings of each customer, joined to one account."""
    ws = _ws(spark, data_dir)
    return accounts.account_matches(ws.deals(), ws.work_orders())


# ------------------------------------------------------------------ quality

def slice_missing_counts(spark, data_dir):
    ws = _ws(spark, data_dir)
    return quality.slice_missing_counts(ws.deals(), ws.work_orders(), DEALS, WORK_ORDERS)


def null_profile(spark, data_dir):
    ws = _ws(spark, data_dir)
    return quality.null_profile(ws.work_orders(), WORK_ORDERS).unionByName(quality.null_profile(ws.deals(), DEALS))


def sparse_columns(spark, data_dir):
    return quality.sparse_columns(null_profile(spark, data_dir))


def complete_records(spark, data_dir):
    ws = _ws(spark, data_dir)
    return quality.complete_records(ws.work_orders(), WORK_ORDERS).unionByName(quality.complete_records(ws.deals(), DEALS))


def quality_report(spark, data_dir):
    ws = _ws(spark, data_dir)
    return quality.quality_report(ws.work_orders(), ws.deals(), WORK_ORDERS, DEALS)


def report_json(spark, data_dir):
    """Quality report rows as JSON documents, also written as JSON lines."""
    ws = _ws(spark, data_dir)
    docs = sinks.report_json(quality_report(spark, data_dir), "table_name")
    return sinks.write_documents(docs, _output_path(ws, "quality_report_json"))


# ------------------------------------------------------------------ reports

def deal_funnel_report(spark, data_dir):
    """The top-10 lists of one slice of the deals.  The slice's figures, missing
    counts and filters, or an error when there are no deals at all, are written
    beside them as a document."""
    ws = _ws(spark, data_dir)
    _write_slice_summary(ws, DEALS.table_name, "deal_funnel_report")
    return reports.deal_funnel_breakdowns(ws.deals(), SLICE_FILTERS)


def work_order_report(spark, data_dir):
    """The top-10 lists of one slice of the work orders, and its summary as above."""
    ws = _ws(spark, data_dir)
    _write_slice_summary(ws, WORK_ORDERS.table_name, "work_order_report")
    return reports.work_order_breakdowns(ws.work_orders(), SLICE_FILTERS)


def _write_slice_summary(ws: BoardWorkspace, table_name: str, report: str) -> None:
    summary = reports.slice_report_summary(ws.deals(), ws.work_orders(), SLICE_FILTERS).filter(F.col("table_name") == table_name)
    sinks.write_json_lines(sinks.report_json(summary, "table_name"), _output_path(ws, report))


def slice_report_summary(spark, data_dir):
    """Figures, missing counts and filters of one slice of both tables."""
    ws = _ws(spark, data_dir)
    return reports.slice_report_summary(ws.deals(), ws.work_orders(), SUMMARY_FILTERS)


def rejected_filter_patterns(spark, data_dir):
    """Saved filter entries that aren't valid patterns, for their owners to mend."""
    return filters.rejected_patterns(_ws(spark, data_dir).table("filter_sets"))


def cross_summary(spark, data_dir):
    ws = _ws(spark, data_dir)
    return reports.cross_summary(ws.deals(), ws.work_orders(), SLICE_FILTERS)


def cross_sector(spark, data_dir):
    ws = _ws(spark, data_dir)
    return reports.cross_sector(ws.deals(), ws.work_orders(), SLICE_FILTERS)


def leadership_pack(spark, data_dir):
    ws = _ws(spark, data_dir)
    return reports.leadership_pack(ws.deals(), ws.work_orders())


def leadership_pack_export(spark, data_dir):
    """The leadership pack as one JSON document, also written as a file."""
    ws = _ws(spark, data_dir)
    doc = reports.leadership_document(reports.leadership_pack(ws.deals(), ws.work_orders()))
    return sinks.write_documents(doc, _output_path(ws, "leadership_pack"))


def saved_filter_reports(spark, data_dir):
    ws = _ws(spark, data_dir)
    return reports.saved_filter_reports(ws.table("filter_sets"), ws.deals(), ws.work_orders())


# ------------------------------------------------------------------ questions

def question_tags(spark, data_dir):
    return questions.question_tags(_ws(spark, data_dir).table("question_log"))


def question_topics(spark, data_dir):
    return questions.question_topics(_ws(spark, data_dir).table("question_log"))


def question_metrics(spark, data_dir):
    """The headline figures that each logged question asks about.  They are
    written with the unfiltered quality report attached to every answer."""
    ws = _ws(spark, data_dir)
    answers = questions.question_metrics(ws.table("question_log"), ws.deals(), ws.work_orders())
    quality_doc = questions.quality_document(quality.quality_report(ws.work_orders(), ws.deals(), WORK_ORDERS, DEALS))
    path = _output_path(ws, "question_metrics")
    answers.crossJoin(F.broadcast(quality_doc)).write.parquet(path)  # one row
    return spark.read.parquet(path).select(answers.columns)


def question_breakdowns(spark, data_dir):
    """The top-10 lists of the slice that each logged question asks about."""
    ws = _ws(spark, data_dir)
    return questions.question_breakdowns(ws.table("question_log"), ws.deals(), ws.work_orders())


def question_answer_coverage(spark, data_dir):
    """Weekly share of logged questions, per topic, whose tags select an empty
    slice of the report their topic chooses."""
    ws = _ws(spark, data_dir)
    return questions.question_answer_coverage(ws.table("question_log"), ws.deals(), ws.work_orders())


def question_batch_answers(spark, data_dir):
    """Every logged question answered in one batch, one JSON document each
    (tags, topic, the figures of its slice and the quality report)."""
    ws = _ws(spark, data_dir)
    answers = questions.question_answers(
        ws.table("question_log"), ws.deals(), ws.work_orders(),
        quality.quality_report(ws.work_orders(), ws.deals(), WORK_ORDERS, DEALS),
    )
    return sinks.write_documents(answers, _output_path(ws, "question_answers"))


def question_periods(spark, data_dir):
    """Deals and work orders in the relative periods that questions mention."""
    ws = _ws(spark, data_dir)
    return periods.question_periods(ws.table("question_log"), ws.deals(), ws.work_orders())


def conversation_context(spark, data_dir):
    return questions.conversation_context(_ws(spark, data_dir).table("chat_messages"))


def question_topic_trend(spark, data_dir):
    return questions.question_topic_trend(_ws(spark, data_dir).table("question_log"))


# ------------------------------------------------------------------ audits

def title_suggestions(spark, data_dir):
    """Clean columns that unknown cell titles may belong to, judged by their values."""
    ws = _ws(spark, data_dir)
    specs = {WORK_ORDERS_ROLE: WORK_ORDERS, DEALS_ROLE: DEALS}
    return titles.title_suggestions(ws.snapshot("loaded_items"), ws.role_table(), ws.table("board_columns"), specs)


def alias_resolution_profile(spark, data_dir):
    ws = _ws(spark, data_dir)
    wo = audits.alias_resolution_profile(ws.loaded_items(WORK_ORDERS_ROLE), WORK_ORDERS)
    dl = audits.alias_resolution_profile(ws.loaded_items(DEALS_ROLE), DEALS)
    return wo.unionByName(dl)


def conversion_failures(spark, data_dir):
    """Unconvertible date and amount cells of the snapshot input, also
    written to a quarantine folder beside the snapshots."""
    ws = _ws(spark, data_dir)
    wo = audits.conversion_failures(ws.snapshot("work_orders"), WORK_ORDERS)
    dl = audits.conversion_failures(ws.snapshot("deals"), DEALS)
    path = _output_path(ws, "quarantine")
    wo.unionByName(dl).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def suspect_amounts(spark, data_dir):
    """Money cells of the snapshots that were read as a number although they
    aren't plainly written, for correction at the source."""
    ws = _ws(spark, data_dir)
    wo = audits.suspect_amounts(ws.snapshot("work_orders"), WORK_ORDERS)
    dl = audits.suspect_amounts(ws.snapshot("deals"), DEALS)
    return wo.unionByName(dl)


def status_label_audit(spark, data_dir):
    ws = _ws(spark, data_dir)
    wo = audits.status_label_audit(ws.snapshot("work_orders"), WORK_ORDERS)
    dl = audits.status_label_audit(ws.snapshot("deals"), DEALS)
    return wo.unionByName(dl)


def funnel_by_export(spark, data_dir):
    ws = _ws(spark, data_dir)
    return audits.funnel_by_export(ws.deals_of_all_exports(), ws.table("board_pages"))


# ------------------------------------------------------------------ deals over time

def deal_history(spark, data_dir):
    """Write every version of every deal, with the exports in which it held,
    and return them."""
    ws = _ws(spark, data_dir)
    return ws.stored("deal_history", lambda: history.deal_history(ws.deals_of_all_exports(), ws.table("board_pages")))


def funnel_movement(spark, data_dir):
    """How each deals board's open value moved from each export to the next."""
    ws = _ws(spark, data_dir)
    deal_boards = ws.role_table().filter(F.col("role") == DEALS_ROLE).select("board_id")
    return history.funnel_movement(ws.deals_of_all_exports(), ws.table("board_pages"), deal_boards)


def stage_durations(spark, data_dir):
    """How long open deals stay in each stage, to tell when one is stuck."""
    ws = _ws(spark, data_dir)
    return history.stage_durations(ws.deals_of_all_exports(), ws.table("board_pages"))


def delivery_slippage(spark, data_dir):
    """How far each work order's end date has moved since it was first planned."""
    ws = _ws(spark, data_dir)
    return history.delivery_slippage(ws.work_orders_of_all_exports(), ws.table("board_pages"))


def revenue_forecast(spark, data_dir):
    """Won revenue to expect per quarter from the deals that are open now."""
    return history.revenue_forecast(_ws(spark, data_dir).deals(), deal_history(spark, data_dir))


def open_deal_watchlist(spark, data_dir):
    """Every open deal by value, with days overdue and how long its status has stood still."""
    ws = _ws(spark, data_dir)
    return history.open_deal_watchlist(ws.snapshot("deals"), ws.deals_of_all_exports(), ws.table("board_pages"))


def alias_title_drift(spark, data_dir):
    """Titles each board gained or lost between consecutive exports, with the
    clean columns they can feed, to catch renamed columns early."""
    ws = _ws(spark, data_dir)
    return audits.alias_title_drift(ws.table("board_pages"), ws.table("board_items"))
