"""One account for the different spellings of a customer, and the work orders of won deals.

Spellings are linked when their words are the same, or differ in one letter of one
long word.  Candidates meet under keys that already prove the link, so no pairs are
compared: a word with one letter left open is the same for all words that differ in
that letter only, and a word without one of its letters may be another word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import WON_STATUS
from ..session import staged

WORD = r"[\p{L}\p{M}]+|\p{Nd}+"
LEAST_LETTERS = 5


def spelling_words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(F.col(text)), F.lit(WORD), 0)


def near_spellings(names: DataFrame) -> DataFrame:
    """``(a, b)``: links between the word sequences ``names(words)`` that differ
    in one letter.  Every sequence is linked with the smallest under each key."""
    each = names.select("words", F.posexplode("words").alias("at", "word"))
    long = each.filter((F.length("word") >= LEAST_LETTERS) & ~F.col("word").rlike(r"^\p{Nd}"))
    rest = [F.slice("words", 1, F.col("at")).alias("before"), F.expr("slice(words, at + 2, size(words))").alias("after")]

    def without(letter: str) -> Column:
        return F.concat(F.expr(f"substring(word, 1, {letter} - 1)"), F.lit("\x00" if letter == "open" else ""), F.expr(f"substring(word, {letter} + 1)"))

    places = F.expr("sequence(2, length(word))")  # the first letter stays
    opened = long.select("words", "word", *rest, F.explode(places).alias("open"))
    changed = opened.select("words", "before", "after", without("open").alias("key"))
    shorter = long.select("words", "word", *rest, F.explode(places).alias("gone")).select("words", "before", "after", without("gone").alias("key"))
    whole = long.select("words", *rest, F.col("word").alias("key"))
    in_place = changed.groupBy("before", "after", "key").agg(F.min("words").alias("low"))
    replaced = changed.join(in_place, ["before", "after", "key"]).filter("words <> low").select(F.col("words").alias("a"), F.col("low").alias("b"))
    removed = shorter.join(whole.withColumnRenamed("words", "short"), ["before", "after", "key"]).select(F.col("words").alias("a"), F.col("short").alias("b"))
    return replaced.union(removed).distinct()


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node that ``links(a, b)`` lead to.  In each
    round every node takes the smallest label around it, and that label's label."""
    both = staged(links.union(links.select("b", "a")), "links")
    labels = staged(nodes.select("node", F.col("node").alias("label")), "labels")
    while True:
        around = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        near = labels.join(around, F.col("node") == F.col("a"), "left").select("node", "label", F.least("label", F.coalesce("near", "label")).alias("near"))
        ahead = labels.select(F.col("node").alias("near"), F.col("label").alias("next"))
        moved = staged(near.join(ahead, "near").select("node", F.col("next").alias("label"), (F.col("next") != F.col("label")).alias("changed")), "labels")
        labels = moved.select("node", "label")
        if moved.filter("changed").isEmpty():
            return labels


def account_matches(deals: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Every spelling of a customer with its account, the most frequent of all
    connected spellings, and the deals and work orders that use it."""
    rows = deals.select(F.col("company").alias("spelling"), F.lit(1).alias("deal")).union(work_orders.select("customer", F.lit(0)))
    counts = rows.filter("spelling is not null").groupBy("spelling").agg(F.sum("deal").alias("deals"), F.sum(1 - F.col("deal")).alias("work_orders"))
    spellings = staged(counts.withColumn("words", spelling_words("spelling")), "spellings")
    names = spellings.filter("size(words) > 0").select("words").distinct()
    labels = connected(names.withColumnRenamed("words", "node"), near_spellings(names))
    grouped = spellings.join(labels, F.col("words") == F.col("node"), "left").withColumn("group", F.coalesce("label", F.array("spelling")))
    grouped = grouped.withColumn("worded", F.size("words") > 0)
    # of equally frequent spellings the smallest
    first = F.min_by("spelling", F.struct(-(F.col("deals") + F.col("work_orders")), "spelling")).alias("account")
    return grouped.join(grouped.groupBy("worded", "group").agg(first), ["worded", "group"]).select("spelling", "account", "deals", "work_orders")


def won_deal_orders(deals: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Every won deal with the work order that came of it.

    Within an account, in lower case, won deals wait in line by close date, and
    every work order goes to the first deal that waits when it starts.  The line
    needs no loop: a work order finds nobody waiting exactly when more work orders
    than deals have come than ever before, and the others go to deals in turn.
    """
    won = deals.filter(F.col("status") == WON_STATUS)
    ready = F.col("company").isNotNull() & F.col("close_date").isNotNull()
    date = F.coalesce("start_date", "po_date")
    key = ["page_id", "item_id"]
    waiting = won.filter(ready).select(F.lower("company").alias("account"), F.col("close_date").alias("date"), F.lit(0).alias("is_order"), *key, F.lit(None).cast("double").alias("value"))
    orders = work_orders.filter(F.col("customer").isNotNull() & date.isNotNull()).select(F.lower("customer").alias("account"), date.alias("date"), F.lit(1).alias("is_order"), *key, "value")
    # on the same day deals come first, since an order may start when the deal closes
    line = Window.partitionBy("account").orderBy("date", "is_order", *key).rowsBetween(Window.unboundedPreceding, 0)
    events = waiting.union(orders).withColumns({"orders": F.sum("is_order").over(line), "deals": F.sum(1 - F.col("is_order")).over(line)})
    events = events.withColumn("unused", F.greatest(F.max(F.col("orders") - F.col("deals")).over(line), F.lit(0)))
    used = events.withColumn("before", F.coalesce(F.lag("unused").over(Window.partitionBy("account").orderBy("date", "is_order", *key)), F.lit(0)))
    used = used.filter((F.col("is_order") == 1) & (F.col("unused") == F.col("before")))
    taken = used.select("account", (F.col("orders") - F.col("unused")).alias("turn"), F.struct(F.col("page_id").alias("order_page_id"), F.col("item_id").alias("order_item_id"), F.col("date").alias("order_date"), F.col("value").alias("order_value")).alias("order"))
    served = events.filter("is_order = 0").select(*key, "account", F.col("deals").alias("turn")).join(taken, ["account", "turn"]).select(*key, "order.*")
    return won.select(*key, "company", "value", "close_date").join(served, key, "left").withColumn("days", F.date_diff("order_date", "close_date"))
