"""Deals followed from export to export.

An export of a board is usable when none of its pages is bad; the others are
skipped, as if the export had not run.  Usable exports are numbered per board, so
that neighbours are one apart.  A deal is a board and an item.  Everything that
compares a deal with itself runs over the few exports that hold it, so no task
has more than one deal's history to keep.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.amounts import parse_amount
from ..functions.labels import status_bucket
from ..plans.specs import DEALS
from ..sources.landed import bad_page, loadable_exports
from .metrics import money_sum, money_total, resum_parts
from .ranking import ranked

DEAL = ("board_id", "item_id")
MOVEMENTS = ("opening_value", "added", "reopened", "revalued", "won", "lost", "parked", "gone", "closing_value")


def export_day(export_id: Column) -> Column:
    """The day that an export id names as yyyymmdd, or null."""
    text = export_id.cast("string")
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def usable_exports(pages: DataFrame, dated: bool = False) -> DataFrame:
    """``(board_id, export_id, place, next_export)``, optionally only exports
    whose id names a day.  One row per board and export, however many items."""
    usable = pages.groupBy("board_id", "export_id").agg(F.max(bad_page()).alias("bad")).filter("not bad").drop("bad")
    if dated:
        usable = usable.filter(export_day(F.col("export_id")).isNotNull())
    order = Window.partitionBy("board_id").orderBy("export_id")
    return usable.select("*", F.row_number().over(order).alias("place"), F.lead("export_id").over(order).alias("next_export"))


def deal_states(deals: DataFrame, exports: DataFrame, columns: Sequence[str] = DEALS.data_columns) -> DataFrame:
    """One row per deal (or work order) and usable export: of several pages the last one counts."""
    best = F.max(F.struct("page_id", *columns)).alias("deal")
    held = deals.groupBy(*DEAL, "export_id").agg(best).select(*DEAL, "export_id", *[F.col(f"deal.{c}").alias(c) for c in columns])
    return held.join(exports, ["board_id", "export_id"])


def runs_of(states: DataFrame, same: Column) -> DataFrame:
    """``states`` with the number of the unbroken ``run`` of exports that each
    belongs to, in which ``same`` keeps its value."""
    order = Window.partitionBy(*DEAL).orderBy("place")
    goes_on = (F.lag("place").over(order) == F.col("place") - 1) & F.lag("_same").over(order).eqNullSafe(F.col("_same"))
    marked = states.withColumn("_same", same).withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    return marked.withColumn("run", F.sum("_starts").over(order)).drop("_same", "_starts")


def deal_history(deals: DataFrame, pages: DataFrame) -> DataFrame:
    """Every version of every deal, with the exports in which it held."""
    states = runs_of(deal_states(deals, usable_exports(pages)), F.struct(*DEALS.data_columns))
    last = F.max(F.struct("export_id", "next_export", *DEALS.data_columns)).alias("last")
    versions = states.groupBy(*DEAL, "run").agg(F.min("export_id").alias("from_export"), F.count("*").alias("exports"), last)
    return versions.select(
        *DEAL, "from_export", F.col("last.export_id").alias("to_export"), "exports",
        F.col("last.next_export").isNull().alias("is_current"), *[F.col(f"last.{c}").alias(c) for c in DEALS.data_columns],
    )


def funnel_movement(deals: DataFrame, pages: DataFrame, deal_boards: DataFrame) -> DataFrame:
    """Per deals board and pair of neighbouring usable exports, how open value
    moved: what was open before plus what came less what went is open after."""
    exports = usable_exports(pages).join(deal_boards, "board_id", "left_semi")
    order = Window.partitionBy(*DEAL).orderBy("place")
    state = F.struct("place", F.coalesce(status_bucket(F.col("status")), F.lit("parked")).alias("bucket"))
    states = deal_states(deals, exports).withColumn("now", state)
    states = states.select("*", F.lag("now").over(order).alias("before"), F.lead("now").over(order).alias("after"))
    before, after = (F.when(F.col(f"{side}.place") == F.col("place") + step, F.col(f"{side}.bucket")) for side, step in (("before", -1), ("after", 1)))
    went = F.when(after.isNull(), "gone").when(after == "open", "revalued").otherwise(after)
    came = F.when(before.isNull(), "added").when(before == "open", "revalued").otherwise("reopened")

    def part(shift: int, movement: Column, value: Column) -> Column:
        return F.struct((F.col("place") + shift).alias("place"), movement.alias("movement"), value.alias("value"))

    value = F.col("value")
    parts = F.array(
        part(0, F.lit("opening_value"), value), part(0, went, F.when(went == "revalued", -value).otherwise(value)),
        part(-1, F.lit("closing_value"), value), part(-1, came, value),
    )
    moved = states.filter("now.bucket = 'open'").select("board_id", F.inline(parts))
    sums = moved.groupBy("board_id", "place").agg(*[money_sum(F.when(F.col("movement") == m, F.col("value"))).alias(m) for m in MOVEMENTS])
    pairs = exports.filter("next_export is not null").select("board_id", "place", F.col("export_id").alias("from_export"), F.col("next_export").alias("to_export"))
    return pairs.join(sums, ["board_id", "place"], "left").select("board_id", "from_export", "to_export", *[money_total(F.col(m)).alias(m) for m in MOVEMENTS])


def stage_durations(deals: DataFrame, pages: DataFrame) -> DataFrame:
    """How long open deals stay in a stage: per stage and number of days at
    which stays ended, the share that stays longer (a Kaplan-Meier estimate, so
    that stays which haven't ended count for as long as they were seen)."""
    is_open = F.coalesce(status_bucket(F.col("status")) == "open", F.lit(False))
    states = runs_of(deal_states(deals, usable_exports(pages, dated=True)), F.struct(is_open, F.when(is_open, F.col("stage"))))
    order = Window.partitionBy(*DEAL).orderBy("place")
    states = states.withColumn("seen_next", F.coalesce(F.lead("place").over(order) == F.col("place") + 1, F.lit(False)))
    last = F.max(F.struct("export_id", "next_export", "seen_next")).alias("last")
    stays = states.filter(is_open).groupBy(*DEAL, "run", "stage").agg(F.min("export_id").alias("first"), last)
    until = F.when(F.col("last.seen_next"), F.col("last.next_export")).otherwise(F.col("last.export_id"))
    lengths = stays.select("stage", F.date_diff(export_day(until), export_day(F.col("first"))).alias("days"), F.col("last.seen_next").alias("ended"))
    # from here on one row per stage and number of days
    counts = lengths.groupBy("stage", "days").agg(F.count("*").alias("stays"), F.count_if("ended").alias("ended"))
    longer = Window.partitionBy("stage").orderBy(F.desc("days"))
    shorter = Window.partitionBy("stage").orderBy("days")
    at_risk = counts.withColumn("at_risk", F.sum("stays").over(longer)).filter("ended > 0")
    return at_risk.select("stage", "days", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter).alias("share_staying"))


def status_since(deals: DataFrame, pages: DataFrame) -> DataFrame:
    """``(board_id, item_id, status, status_since)``: the first export of the
    unbroken run up to the board's newest usable export in which the item has
    this status on some page."""
    held = deals.select(*DEAL, "export_id", "status").distinct().join(usable_exports(pages), ["board_id", "export_id"])
    run = F.col("place") - F.row_number().over(Window.partitionBy(*DEAL, "status").orderBy("place"))
    runs = held.withColumn("run", run).groupBy(*DEAL, "status", "run")
    return runs.agg(F.min("export_id").alias("status_since"), F.max(F.col("next_export").isNull()).alias("current")).filter("current").drop("run", "current")


def open_deal_watchlist(snapshot: DataFrame, deals: DataFrame, pages: DataFrame) -> DataFrame:
    """Every open deal of the deals ``snapshot`` by value, with the days since
    its close date and the export since which its status hasn't changed.
    ``deals`` holds the deals of all exports."""
    is_open = snapshot.filter(status_bucket(F.col("status")) == "open")
    day = export_day(F.col("export_id"))
    overdue = F.when(day.isNotNull() & F.col("close_date").isNotNull(), F.greatest(F.date_diff(day, "close_date"), F.lit(0)))
    listed = is_open.select(
        "page_id", "item_id", "board_id", "export_id", "name", "company", "owner", "status", "value", "close_date",
        parse_amount(F.col("pick_value")).isNull().alias("estimated"), overdue.alias("overdue_days"),
    )
    order = [F.round("value", 2).desc(), F.col("page_id").asc(), F.col("item_id").asc()]
    return ranked(listed, order, "value_rank").join(status_since(deals, pages), [*DEAL, "status"], "left").select(
        "page_id", "item_id", "board_id", "export_id", "name", "company", "owner", "status", "value", "close_date",
        "value_rank", "estimated", "overdue_days", "status_since",
    )


def delivery_slippage(orders: DataFrame, pages: DataFrame) -> DataFrame:
    """Every work order of the current snapshot with how far its end date has
    moved since it was first planned.  ``orders`` holds those of all exports."""
    states = deal_states(orders, usable_exports(pages), ("customer", "status", "assigned_to", "value", "end_date"))
    planned = states.filter("end_date is not null").select(*DEAL, "place", "end_date")
    later = F.col("end_date") > F.lag("end_date").over(Window.partitionBy(*DEAL).orderBy("place"))
    plans = planned.withColumn("later", later).groupBy(*DEAL).agg(F.min_by("end_date", "place").alias("first_end_date"), F.count_if("later").alias("postponements"))
    current = states.join(loadable_exports(pages), ["board_id", "export_id"], "left_semi")
    return current.join(plans, list(DEAL), "left").select(
        *DEAL, "customer", "status", "assigned_to", "value", "first_end_date", "end_date",
        F.date_diff("end_date", "first_end_date").alias("slipped_days"), F.coalesce("postponements", F.lit(0)).alias("postponements"),
    )


def revenue_forecast(snapshot: DataFrame, versions: DataFrame) -> DataFrame:
    """Open value per quarter, and what to expect of it: each open deal is
    weighted with the share of settled deals that were won after being open in
    its stage.  ``versions`` is the deal history."""
    bucket = status_bucket(F.col("status"))
    ends = versions.groupBy(*DEAL).agg(F.max_by(F.struct(bucket.alias("bucket")), "from_export")["bucket"].alias("end"))
    passed = versions.filter(bucket == "open").select(*DEAL, "stage").distinct().join(ends.filter("end in ('won', 'lost')"), list(DEAL))
    won = F.avg((F.col("end") == "won").cast("int"))
    shares = passed.groupBy(F.col("stage").alias("_stage")).agg(won.alias("share"))
    overall = passed.select(*DEAL, "end").distinct().agg(F.coalesce(won, F.lit(0.0)).alias("overall"))
    by_stage = snapshot.filter(bucket == "open").groupBy("quarter", "stage").agg(F.count("*").alias("deals"), money_sum(F.col("value")).alias("value"))
    weighted = by_stage.join(shares, F.col("stage").eqNullSafe(F.col("_stage")), "left").crossJoin(overall)  # one row
    expected = F.sum(money_total(F.col("value")) * F.coalesce("share", "overall")).alias("expected_value")
    quarters = weighted.groupBy("quarter").agg(F.sum("deals").alias("deals"), *resum_parts(["value"]), expected)
    return quarters.select("quarter", "deals", money_total(F.col("value")).alias("open_value"), "expected_value")
