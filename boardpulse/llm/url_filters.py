"""Allow and block verdicts for web addresses from Bloom filter cascades.

A cascade answers "is this key listed?" exactly for every key of a corpus,
from a few bits a listed key.  Its first filter encodes the listed keys.  The
corpus keys that it passes wrongly go into the second filter, the listed keys
that this one passes wrongly into the third, and so on until none is left.  A
key is listed if the first filter that doesn't know it has an even number.  So
no page is joined with a list; the filters travel as a few constants.

Keys are a host, or one of the domains above it, alone or with the start of a
path.  An address that is null or has no ``://`` has an empty host and path.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpulse.llm.tables import read_table, staged

# Verdicts by domain and start of path; the longest that fits wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Words in host names that put a host on the block list.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "gambling", "pills", "porn", "spam", "warez", "xxx")

HASHES = 3
BITS_PER_KEY = 8

A_TO_Z = "".join(map(chr, range(65, 91)))


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host and path."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), A_TO_Z, A_TO_Z.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def lookup_keys(path_lengths: list[int], labels: int) -> Column:
    """Every key under which ``host`` and ``path`` may be listed: the whole host,
    and its domains of up to ``labels`` labels.  Blocked words of a domain are
    also in the hosts below it, so only rules need the domains."""
    domains = f"array_distinct(concat(transform(sequence(1, least({labels}, size(split(host, '[.]')))), n -> substring_index(host, '.', -n)), array(host)))"
    starts = ", ".join(["''", *(f"if(char_length(path) >= {n}, substring(path, 1, {n}), null)" for n in path_lengths)])
    return F.expr(f"flatten(transform({domains}, domain -> transform(filter(array({starts}), start -> start is not null), start -> concat(domain, start))))")


class BloomCascade:
    """Exact membership of ``keys(key, listed)``, which holds every key that
    will ever be asked for, once."""

    def __init__(self, keys: DataFrame):
        self.sizes: list[int] = []
        self.levels: list[DataFrame] = []
        encoded, others = keys.where("listed").select("key"), keys.where("not listed").select("key")
        while size := encoded.count():
            # the first filter sees all other keys, so it gets more bits when those are many
            extra = 0 if self.levels else max(0.0, math.log2(max(1, others.count()) / size))
            bits = 64 * math.ceil(size * (BITS_PER_KEY + 2 * extra) / 64)
            self.sizes.append(bits)
            self.levels.append(staged(self.filter_words(encoded, bits, len(self.levels)), "bloom"))
            wrong = self.with_filters(others).where(self.passes(F.col("key"), len(self.levels) - 1)).select("key")
            encoded, others = staged(wrong, "bloom-keys"), encoded

    @staticmethod
    def positions(key: Column, bits: int, level: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(bits)) for i in range(HASHES)]

    def filter_words(self, keys: DataFrame, bits: int, level: int) -> DataFrame:
        """The filter as one array of 64-bit words; its size follows the list."""
        at = keys.select(F.explode(F.array(*self.positions(F.col("key"), bits, level))).alias("bit"))
        words = at.groupBy((F.col("bit") / 64).cast("long").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("value"))
        every = keys.sparkSession.range(bits // 64).withColumnRenamed("id", "word").join(words, "word", "left")
        return every.agg(F.array_sort(F.collect_list(F.struct("word", F.coalesce("value", F.lit(0)).alias("value")))).getField("value").alias("words"))

    def with_filters(self, df: DataFrame, prefix: str = "filter") -> DataFrame:
        return df.select("*", *(level.scalar().alias(f"{prefix}_{i}") for i, level in enumerate(self.levels)))

    def passes(self, key: Column, level: int, prefix: str = "filter") -> Column:
        found = F.lit(True)
        for at in self.positions(key, self.sizes[level], level):
            word = F.get(F.col(f"{prefix}_{level}"), F.shiftright(at, 6).cast("int"))
            found = found & (F.getbit(word, (at % 64).cast("int")) == 1)
        return found

    def contains(self, key: Column, prefix: str = "filter") -> Column:
        """Whether ``key`` is listed, on a table from ``with_filters``."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(~self.passes(key, level, prefix), F.lit(level % 2 == 1)).otherwise(answer)
        return answer


def judged(pages: DataFrame, rules: dict[str, str] = RULES, blocked_words: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits best (or null)
    and the ``verdict``: the rule's, else ``block`` for hosts on the block
    list or below one, else ``allow``."""
    host, path = address_parts(F.col("url"))
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    labels = max((rule[: rule.index("/")].count(".") + 1 for rule in rules), default=1)
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    asked = pages.select("host", F.substring("path", 1, max(lengths, default=0)).alias("path")).distinct().select(F.explode(lookup_keys(lengths, labels)).alias("key")).distinct()
    spam = ~F.col("key").contains("/") & F.col("key").rlike(rf"(^|[.-])({'|'.join(blocked_words)})([.-]|$)") if blocked_words else F.lit(False)
    keys = staged(asked.select("key", F.col("key").isin(*rules).alias("ruled"), spam.alias("spam")), "url-keys")
    listed = BloomCascade(keys.select("key", (F.col("ruled") | F.col("spam")).alias("listed")))
    allowed = BloomCascade(keys.where("ruled or spam").select("key", F.col("key").isin(*(r for r, v in rules.items() if v == "allow")).alias("listed")))

    found = allowed.with_filters(listed.with_filters(pages, "listed"), "allowed")
    found = found.withColumn("keys", F.filter(lookup_keys(lengths, labels), lambda key: listed.contains(key, "listed")))
    longest = F.array_max(F.transform(F.filter("keys", lambda key: key.contains("/")), lambda key: F.struct(F.length(key).alias("size"), key.alias("key"))))["key"]
    found = found.withColumn("rule", longest)
    verdict = F.when(F.col("rule").isNotNull(), F.when(allowed.contains(F.col("rule"), "allowed"), "allow").otherwise("block"))
    return found.select("page_id", "host", "path", "rule", F.coalesce(verdict, F.when(F.size("keys") > 0, "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return judged(read_table(spark, data_dir, "pages"))
