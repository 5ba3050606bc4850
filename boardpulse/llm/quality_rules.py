"""Quality rules for texts, with a verdict on their hosts.

A text fails by itself if it has under ``MIN_WORDS`` words or repeats too much
of itself.  A host's share of failed texts is drawn towards the share usual
among all hosts, by a beta prior fitted to them, so that a host with few texts
isn't judged by chance.  The texts of a host whose drawn-in share is above
``MAX_FAILED`` are dropped too.

Words are runs without white space.  Null or empty texts have none and fail.
A text without host is judged by itself only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.llm.tables import read_table, staged

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
MAX_FAILED = 0.7

# Hashes of all windows of 8 words, from the hashes of the words.
WINDOWS = f"""
transform(sequence(0, size(hashes) - {WINDOW}), i -> xxhash64({", ".join(f"hashes[i + {k}]" for k in range(WINDOW))}))
"""

# Words inside repeated windows: sort the windows with their positions, keep those equal to a neighbour, and count
# what each adds past the one before it.
REPEATED_WORDS = f"""
aggregate(
  array_sort(flatten(transform(array(array_sort(transform(windows, (w, i) -> struct(w, i)))), s ->
    transform(filter(sequence(0, size(s) - 1), k -> (k > 0 and s[k].w = s[k - 1].w) or (k < size(s) - 1 and s[k].w = get(s, k + 1).w)), k -> s[k].i)))),
  struct(0L as n, cast({-WINDOW} as int) as at),
  (seen, i) -> struct(seen.n + least({WINDOW}, i - seen.at) as n, i as at),
  seen -> seen.n)
"""


def text_measures(docs: DataFrame) -> DataFrame:
    """Word counts, symbols and repetition of every text, from whole texts."""
    words = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", F.expr(r"filter(split(text, '[ \\t-\\r]+'), w -> w <> '')"))
    counts = words.select(
        "doc_id",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.expr(r"filter(split(text, '\n'), line -> line rlike '[^ \\t-\\r]')").alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    windows = counts.withColumn("windows", F.expr(f"if(size(hashes) < {WINDOW}, cast(array() as array<bigint>), {WINDOWS})"))
    return windows.select(
        "doc_id",
        "source",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # most texts repeat no window, and need no sorting
        F.expr(f"if(size(array_distinct(windows)) = size(windows), 0L, {REPEATED_WORDS})").alias("n_repeat_words"),
    )


def host_shares(texts: DataFrame) -> DataFrame:
    """Per host of ``texts(source, base_failed)``: its drawn-in share of failed
    texts.  The prior has the hosts' mean and variance of shares; with no more
    variance than chance gives, it has the weight of the mean host."""
    hosts = texts.where("source is not null").groupBy("source").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    share = F.col("failed") / F.col("n")
    prior = hosts.agg(F.avg(share).alias("mean"), F.coalesce(F.var_samp(share), F.lit(0.0)).alias("variance"), F.avg("n").alias("size"), F.avg(1 / F.col("n")).alias("inverse"))
    spread = "mean * (1 - mean)"
    beyond_chance = f"variance - {spread} * inverse"
    prior = prior.select("mean", F.expr(f"if({beyond_chance} > 0, greatest(1, {spread} / ({beyond_chance}) - 1), size)").alias("weight"))
    prior = prior.select(F.struct("mean", "weight").alias("prior"))
    return hosts.select("*", prior.scalar().alias("prior")).select("source", ((F.col("failed") + F.col("prior.mean") * F.col("prior.weight")) / (F.col("n") + F.col("prior.weight"))).alias("failed_share"))


def judged(docs: DataFrame, max_failed: float = MAX_FAILED) -> DataFrame:
    """The measures of every text, ``base_failed``, and whether it is ``kept``."""
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    texts = staged(text_measures(docs).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive), "text-measures")
    found = texts.join(host_shares(texts), "source", "left")
    return found.withColumn("kept", ~F.col("base_failed") & (F.coalesce("failed_share", F.lit(0.0)) <= max_failed))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    found = judged(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source", "failed_share")
