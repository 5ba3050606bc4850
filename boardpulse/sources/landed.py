"""Landed board exports: pages, items and their cell maps.

An export run walks every board's cursor and lands one ``board_pages`` row
per response page and one ``board_items`` row per item on it.  Pages can
fail (API errors, 429/5xx), land days late, or land twice; items are
repeated when their page landed twice.

The jobs here turn those tables into one flat row per item with its cells as
a title -> text map, and decide which export of each board is loadable.

Scale notes.  ``board_items`` is the only large table.  It meets
``board_pages`` in one join on ``page_id``, and only items of pages that landed
twice are shuffled to drop their copies.  The pages are sent to the items, up to
``MOST_PAGES``, as they are some eighty times fewer and far narrower.  Per-board decisions (newest export,
refused or not) are tiny aggregates that meet pages, never items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..session import staged

LANDED_TABLES = (
    "boards", "board_columns", "board_pages", "board_items",
    "filter_sets", "question_log", "chat_messages",
)

ITEM_KEY = ("page_id", "item_id")

# Pages that are sent to all executors at once, at some 50 bytes each.  With more,
# Spark may shuffle them and their items.
MOST_PAGES = 10_000_000

# Items without the raw JSON of their cells, a third of the stored bytes.
ITEM_SCHEMA = (
    "page_id bigint, board_id bigint, item_id bigint, item_name string, "
    "column_values array<struct<id:string,column:struct<title:string>,text:string>>"
)


def read_table(spark: SparkSession, data_dir: str, name: str, raw_cells: bool = False) -> DataFrame:
    """One landed table, stored as ``<data_dir>/<name>.parquet``.  Item cells
    come without their raw JSON ``value`` unless ``raw_cells`` asks for it."""
    reader = spark.read.schema(ITEM_SCHEMA) if name == "board_items" and not raw_cells else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bad_page(http_status: Column | None = None, errors: Column | None = None) -> Column:
    """A page is bad when the API answered with a status other than 200 or
    with an ``errors`` member (any text, even ``[]``)."""
    http_status = F.col("http_status") if http_status is None else http_status
    errors = F.col("errors") if errors is None else errors
    return F.coalesce(http_status != 200, F.lit(True)) | errors.isNotNull()


def _cell_text(text: Column) -> Column:
    return F.when(text.isNull() | (text == ""), F.lit(None).cast("string")).otherwise(strip_ws(text))


def with_cell_map(df: DataFrame, out: str = "cells", strip: bool = True, source: str = "column_values") -> DataFrame:
    """``df`` with the title -> trimmed text map of its cell array ``source``
    as column ``out`` (``source`` itself is kept).

    The key is the column title, or the cell id when the column or its title
    is missing.  Text is stripped of Unicode white space; NULL or empty text
    is NULL and white-space-only text is ``''``.  A later cell with an equal
    key (case-sensitive) overwrites an earlier one, even with NULL; cells
    without any key are dropped.  With ``strip=False`` the values are the
    raw texts (for callers that strip and test for blanks themselves, such
    as alias picking).

    Keys and values are computed once, as columns of their own, before the
    map is built: items whose keys are all present and distinct (nearly all)
    take ``map_from_arrays``; only items that repeat a key look for later
    copies of each key, in the materialised key array.
    """
    cv = F.col(source)
    keys_col, values_col = f"_{out}_keys", f"_{out}_values"
    listed = df.select(
        "*",
        F.transform(cv, lambda c: F.coalesce(c["column"]["title"], c["id"])).alias(keys_col),
        (F.transform(cv["text"], _cell_text) if strip else cv["text"]).alias(values_col),
    )
    keys, values = F.col(keys_col), F.col(values_col)
    n = F.size(keys)
    distinct = (F.size(F.array_compact(keys)) == n) & (F.size(F.array_distinct(keys)) == n)
    last = F.filter(
        F.arrays_zip(keys, values),
        lambda e, i: e[keys_col].isNotNull()
        & ~F.array_contains(F.slice(keys, i + 2, F.greatest(n, F.lit(1))), e[keys_col]),
    )
    cells = F.when(distinct, F.map_from_arrays(keys, values)).otherwise(F.map_from_entries(last))
    return listed.withColumn(out, cells).drop(keys_col, values_col)


def sent_to_items(pages: DataFrame) -> DataFrame:
    """``pages``, of a few short columns, marked for a join that leaves the items
    where they are read.  By itself Spark shuffles all cells once it takes the
    pages for more than 10 MB."""
    return F.broadcast(pages) if pages.count() <= MOST_PAGES else pages


def distinct_items(items: DataFrame) -> DataFrame:
    """One row per ``(page_id, item_id)``: repeated landings of a page carry
    identical rows, so any copy will do.

    Cells are by far the widest data here, and few pages land twice.  So the
    pages with repeated items are found on keys alone, and only their items are
    shuffled to collapse them; all others stay where they were read.
    """
    counts = items.groupBy(*ITEM_KEY).agg(F.count("*").alias("copies"))
    repeated = staged(counts.filter("copies > 1").select(F.col("page_id").alias("repeated_page")).distinct(), "repeated-pages")
    repeated = sent_to_items(repeated)
    again = F.col("page_id").eqNullSafe(F.col("repeated_page"))
    once = items.join(repeated, again, "left_anti")
    return once.unionByName(items.join(repeated, again, "left_semi").dropDuplicates(list(ITEM_KEY)))


def flatten_items(items: DataFrame) -> DataFrame:
    """Every distinct landed item with its cell map (all exports, all pages)."""
    rows = distinct_items(items).select("page_id", "item_id", "board_id", "item_name", "column_values")
    return with_cell_map(rows).drop("column_values")


def export_scan(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Every distinct landed item tagged with its board, export and page
    position; items whose page is unknown keep NULL page fields."""
    page_info = pages.select("page_id", "export_id", "page_no", "fetched_at")
    joined = items.join(sent_to_items(page_info), "page_id", "left")
    return distinct_items(joined).select(
        "board_id", "export_id", "page_id", "page_no", "fetched_at", "item_id", "item_name",
        F.coalesce(F.size("column_values"), F.lit(0)).cast("int").alias("n_cells"),
        "column_values",
    )


def page_errors(pages: DataFrame) -> DataFrame:
    """Bad pages, with whether each one blocks its board's load (it lies in
    the board's newest export)."""
    newest = pages.groupBy("board_id").agg(F.max("export_id").alias("newest_export"))
    bad = pages.filter(bad_page())
    return bad.join(newest, "board_id", "left").select(
        "page_id", "board_id", "export_id", "page_no", "http_status", "errors",
        (F.col("export_id") == F.col("newest_export")).alias("blocks_load"),
    )


def export_status(pages: DataFrame) -> DataFrame:
    """Per board: its newest export and whether that export has a bad page
    (which refuses the board's load; there is no fallback)."""
    per_export = pages.groupBy("board_id", "export_id").agg(F.max(bad_page().cast("int")).alias("bad_pages"))
    return per_export.groupBy("board_id").agg(
        F.max("export_id").alias("export_id"),
        (F.max_by("bad_pages", "export_id") > 0).alias("refused"),
    )


def loadable_exports(pages: DataFrame) -> DataFrame:
    """``(board_id, export_id)`` of every board whose newest export has no
    bad page; one row per board."""
    status = export_status(pages)
    return status.filter(~F.col("refused")).select("board_id", "export_id")


def refused_board_history(pages: DataFrame) -> DataFrame:
    """Per board: its newest export, whether that export is refused (it has a
    bad page), the run of consecutive refused exports ending at the newest
    (its length and first export), the last loadable export before it and
    the number of refused exports overall.

    A board whose newest load is refused serves no snapshot rows; this table
    says since which export and how far back the last good one lies.  All
    steps are aggregates with map-side partial results.
    """
    per_export = pages.groupBy("board_id", "export_id").agg(F.max(bad_page().cast("int")).alias("bad"))
    per_board = per_export.groupBy("board_id").agg(
        F.max("export_id").alias("newest_export"),
        (F.max_by("bad", "export_id") > 0).alias("newest_refused"),
        F.max(F.when(F.col("bad") == 0, F.col("export_id"))).alias("last_loadable_export"),
        F.count_if(F.col("bad") > 0).cast("long").alias("refused_exports"),
    )
    # Every export after the last loadable one is refused: that is the run.
    run = (
        per_export.join(per_board.select("board_id", "last_loadable_export"), "board_id")
        .filter(F.col("last_loadable_export").isNull() | (F.col("export_id") > F.col("last_loadable_export")))
        .groupBy("board_id")
        .agg(F.count(F.lit(1)).alias("refused_run"), F.min("export_id").alias("run_started_export"))
    )
    return per_board.join(run, "board_id", "left").select(
        "board_id", "newest_export", "newest_refused",
        F.coalesce("refused_run", F.lit(0)).cast("long").alias("refused_run"),
        "run_started_export", "last_loadable_export", "refused_exports",
    )


# DuckDB SQL stating each board's refusal history.
REFUSED_BOARD_HISTORY_SQL = """
WITH per_export AS (
  SELECT board_id, export_id, max(CASE WHEN errors IS NOT NULL OR http_status IS DISTINCT FROM 200 THEN 1 ELSE 0 END) AS bad
  FROM board_pages GROUP BY ALL
),
per_board AS (
  SELECT board_id, max(export_id) AS newest_export, arg_max(bad, export_id) > 0 AS newest_refused,
    max(export_id) FILTER (WHERE bad = 0) AS last_loadable_export,
    count(*) FILTER (WHERE bad > 0)::BIGINT AS refused_exports
  FROM per_export GROUP BY board_id
)
SELECT b.board_id, b.newest_export, b.newest_refused,
  (SELECT count(*) FROM per_export e WHERE e.board_id = b.board_id
     AND (b.last_loadable_export IS NULL OR e.export_id > b.last_loadable_export))::BIGINT AS refused_run,
  (SELECT min(e.export_id) FROM per_export e WHERE e.board_id = b.board_id
     AND (b.last_loadable_export IS NULL OR e.export_id > b.last_loadable_export)) AS run_started_export,
  b.last_loadable_export, b.refused_exports
FROM per_board b
"""


def load_newest_exports(pages: DataFrame, items: DataFrame, loadable: DataFrame | None = None,
                        strip: bool = True, dedupe: bool = True) -> DataFrame:
    """One flat row per distinct item of each board's newest export, for
    boards whose newest export has no bad page (``strip`` as in :func:`with_cell_map`).

    With ``dedupe=False`` repeated landings are kept, for callers that
    collapse them later on flat columns (cheaper than on the nested cells).
    """
    loadable = loadable if loadable is not None else loadable_exports(pages)
    load_pages = pages.select("page_id", "board_id", "export_id").join(loadable, ["board_id", "export_id"], "left_semi")
    joined = items.join(sent_to_items(load_pages.select("page_id", "export_id")), "page_id")
    rows = (distinct_items(joined) if dedupe else joined).select(
        "board_id", "export_id", "page_id", "item_id", "item_name", "column_values"
    )
    return with_cell_map(rows, strip=strip).drop("column_values")


def good_page_items(pages: DataFrame, items: DataFrame, strip: bool = True, dedupe: bool = True) -> DataFrame:
    """Distinct flat items on good pages of every export, with export_id
    (``dedupe`` as in :func:`load_newest_exports`)."""
    good = pages.filter(~bad_page()).select("page_id", "export_id")
    joined = items.join(sent_to_items(good), "page_id")
    rows = (distinct_items(joined) if dedupe else joined).select(
        "board_id", "export_id", "page_id", "item_id", "item_name", "column_values"
    )
    return with_cell_map(rows, strip=strip).drop("column_values")


def landing_health(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Per board and export: pages, bad pages, late pages, distinct items,
    repeated item rows, and whether the export is complete."""
    flagged = pages.select(
        "page_id", "board_id", "export_id", "landed_at", "fetched_at", bad_page().alias("bad")
    )
    first_fetch = pages.groupBy("board_id", "export_id").agg(F.min("fetched_at").alias("first_fetch"))
    # Earliest fetch of any later export of the same board: a running
    # minimum over the exports newer than this one, on the small table of
    # one row per board and export.
    newer = Window.partitionBy("board_id").orderBy(F.col("export_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = first_fetch.select("board_id", "export_id", F.min("first_fetch").over(newer).alias("next_fetch"))
    page_stats = (
        flagged.join(later, ["board_id", "export_id"], "left")
        .groupBy("board_id", "export_id")
        .agg(
            F.count("*").alias("pages"),
            F.count_if("bad").alias("bad_pages"),
            F.count_if(F.col("next_fetch").isNotNull() & (F.col("landed_at") > F.col("next_fetch"))).alias("late_pages"),
        )
    )
    per_page = items.groupBy("page_id").agg(
        F.count("*").alias("item_rows"), F.count_distinct("item_id").alias("items")
    )
    item_stats = (
        per_page.join(pages.select("page_id", "board_id", "export_id"), "page_id")
        .groupBy("board_id", "export_id")
        .agg(F.sum("items").alias("items"), F.sum("item_rows").alias("item_rows"))
    )
    return page_stats.join(item_stats, ["board_id", "export_id"], "left").select(
        "board_id", "export_id", "pages", "bad_pages", "late_pages",
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        (F.coalesce("item_rows", F.lit(0)) - F.coalesce("items", F.lit(0))).cast("long").alias("repeated_rows"),
        (F.col("bad_pages") == 0).alias("complete"),
    )


def export_item_churn(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Per board, items that left, arrived or stayed between its two newest
    exports (bad pages ignored, repeated rows collapsed)."""
    exports = pages.groupBy("board_id", "export_id").count().select("board_id", "export_id")
    latest = exports.groupBy("board_id").agg(F.max("export_id").alias("latest_export"))
    pair = (
        exports.join(latest, "board_id")
        .filter(F.col("export_id") < F.col("latest_export"))
        .groupBy("board_id", "latest_export")
        .agg(F.max("export_id").alias("previous_export"))
    )
    compared = (
        pages.filter(~bad_page()).select("page_id", "board_id", "export_id").join(pair, "board_id")
        .filter(F.col("export_id").isin(F.col("previous_export"), F.col("latest_export")))
    )
    membership = (
        items.select("page_id", "item_id").join(compared, "page_id")
        .groupBy("board_id", "item_id", "previous_export", "latest_export")
        .agg(
            F.max((F.col("export_id") == F.col("previous_export")).cast("int")).alias("in_prev"),
            F.max((F.col("export_id") == F.col("latest_export")).cast("int")).alias("in_latest"),
        )
    )
    return membership.select(
        "board_id", "item_id", "previous_export", "latest_export",
        F.when((F.col("in_prev") == 1) & (F.col("in_latest") == 1), "stayed")
        .when(F.col("in_prev") == 1, "left")
        .otherwise("arrived")
        .alias("change"),
    )


def column_catalog(columns: DataFrame, pages: DataFrame, items: DataFrame) -> DataFrame:
    """Each board column with a sample text from the board's first item:
    the smallest item id on the lowest-numbered page (with items) of the
    board's newest export."""
    newest = pages.groupBy("board_id").agg(F.max("export_id").alias("export_id"))
    newest_pages = pages.select("page_id", "board_id", "export_id", "page_no").join(newest, ["board_id", "export_id"], "left_semi")
    # The first item of each board is found on keys alone; only that one
    # item's cells are then fetched, through a broadcast of one key per board.
    first_key = (
        items.select("page_id", "item_id")
        .join(newest_pages.select("page_id", "board_id", "page_no"), "page_id")
        .groupBy("board_id")
        .agg(F.min(F.struct("page_no", "item_id", "page_id")).alias("k"))
        .select("board_id", F.col("k.page_id").alias("page_id"), F.col("k.item_id").alias("item_id"))
    )
    first = (
        items.select("page_id", "item_id", "column_values")
        .join(first_key, ["page_id", "item_id"])
        .dropDuplicates(["page_id", "item_id"])
    )
    samples = first.select("board_id", F.inline(F.transform(
        "column_values",
        lambda c, i: F.struct(c["id"].alias("column_id"), c["text"].alias("text"), i.alias("pos")),
    ))).groupBy("board_id", "column_id").agg(F.min_by("text", "pos").alias("sample_text"))
    return columns.join(samples, ["board_id", "column_id"], "left").select(
        "board_id", "column_id", "title", "type", "position", "sample_text"
    )


# DuckDB SQL stating the bad pages and whether each blocks its board's load.
PAGE_ERROR_CHECK_SQL = """
SELECT page_id, board_id, export_id, page_no, http_status, errors,
  export_id = max(export_id) OVER (PARTITION BY board_id) AS blocks_load
FROM board_pages
QUALIFY errors IS NOT NULL OR http_status IS DISTINCT FROM 200
"""

# DuckDB SQL stating the per-board, per-export landing counts.
LANDING_HEALTH_SQL = """
WITH per_export AS (
  SELECT board_id, export_id, min(fetched_at) AS first_fetch FROM board_pages GROUP BY ALL
),
next_fetch AS (
  SELECT a.board_id, a.export_id, min(b.first_fetch) AS next_fetch
  FROM per_export a JOIN per_export b ON a.board_id = b.board_id AND b.export_id > a.export_id
  GROUP BY ALL
),
items_per_page AS (
  SELECT page_id, count(*) AS item_rows, count(DISTINCT item_id) AS items FROM board_items GROUP BY page_id
)
SELECT p.board_id, p.export_id,
  count(*)::BIGINT AS pages,
  count(*) FILTER (WHERE p.errors IS NOT NULL OR p.http_status IS DISTINCT FROM 200)::BIGINT AS bad_pages,
  count(*) FILTER (WHERE n.next_fetch IS NOT NULL AND p.landed_at > n.next_fetch)::BIGINT AS late_pages,
  coalesce(sum(i.items), 0)::BIGINT AS items,
  (coalesce(sum(i.item_rows), 0) - coalesce(sum(i.items), 0))::BIGINT AS repeated_rows,
  count(*) FILTER (WHERE p.errors IS NOT NULL OR p.http_status IS DISTINCT FROM 200) = 0 AS complete
FROM board_pages p
LEFT JOIN next_fetch n USING (board_id, export_id)
LEFT JOIN items_per_page i USING (page_id)
GROUP BY p.board_id, p.export_id
"""

# DuckDB SQL stating which items left, arrived or stayed between each
# board's two newest exports (good pages only).
EXPORT_ITEM_CHURN_SQL = """
WITH exports AS (
  SELECT board_id, export_id, dense_rank() OVER (PARTITION BY board_id ORDER BY export_id DESC) AS k
  FROM (SELECT DISTINCT board_id, export_id FROM board_pages)
),
pair AS (
  SELECT board_id,
    max(export_id) FILTER (WHERE k = 2) AS previous_export,
    max(export_id) FILTER (WHERE k = 1) AS latest_export
  FROM exports GROUP BY board_id HAVING count(*) FILTER (WHERE k = 2) > 0
),
membership AS (
  SELECT DISTINCT i.board_id, i.item_id, p.export_id
  FROM board_items i JOIN board_pages p USING (page_id)
  WHERE p.errors IS NULL AND p.http_status = 200
)
SELECT m.board_id, m.item_id, pair.previous_export, pair.latest_export,
  CASE
    WHEN bool_or(m.export_id = pair.previous_export) AND bool_or(m.export_id = pair.latest_export) THEN 'stayed'
    WHEN bool_or(m.export_id = pair.previous_export) THEN 'left'
    ELSE 'arrived'
  END AS change
FROM membership m JOIN pair USING (board_id)
WHERE m.export_id IN (pair.previous_export, pair.latest_export)
GROUP BY m.board_id, m.item_id, pair.previous_export, pair.latest_export
"""

# DuckDB SQL stating each board column with the text of its first cell in
# the board's first item (newest export, lowest page_no, smallest item_id).
COLUMN_CATALOG_SQL = """
WITH newest AS (SELECT board_id, max(export_id) AS export_id FROM board_pages GROUP BY board_id),
newest_pages AS (SELECT p.page_id, p.board_id, p.page_no FROM board_pages p JOIN newest USING (board_id, export_id)),
first_key AS (
  SELECT np.board_id, i.page_id, i.item_id
  FROM board_items i JOIN newest_pages np USING (page_id)
  QUALIFY row_number() OVER (PARTITION BY np.board_id ORDER BY np.page_no, i.item_id, i.page_id) = 1
),
first_item AS (
  SELECT f.board_id, any_value(i.column_values) AS column_values
  FROM first_key f JOIN board_items i USING (page_id, item_id)
  GROUP BY f.board_id
),
cells AS (
  SELECT board_id, unnest(column_values) AS cv, generate_subscripts(column_values, 1) AS pos FROM first_item
),
samples AS (
  SELECT board_id, cv.id AS column_id, cv.text AS sample_text
  FROM cells
  QUALIFY row_number() OVER (PARTITION BY board_id, cv.id ORDER BY pos) = 1
)
SELECT c.board_id, c.column_id, c.title, c.type, c.position, s.sample_text
FROM board_columns c LEFT JOIN samples s USING (board_id, column_id)
"""
