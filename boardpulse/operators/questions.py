"""Jobs over tables of questions and chat transcripts.

Questions typed into the reporting chat are tagged with the sector,
quarter and status they mention and labelled with the report they call for
(deal funnel, work orders or both).  Tags are substring tests on the
lower-cased text, so they run as plain column expressions on any number of
questions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import WS_CLASS, strip_ws
from ..session import staged
from . import metrics
from .slices import SLICE_KEY, attach, slice_lists, slice_parts

# Sector keywords in priority order; the keyword itself is the tag.
SECTOR_TAGS = (
    "energy", "technology", "tech", "finance", "healthcare", "manufacturing",
    "retail", "construction", "telecom", "education", "logistics",
)
# Status keywords in priority order, with the label each one tags.
STATUS_TAGS = (
    ("open", "Open"), ("won", "Won"), ("lost", "Lost"), ("closed", "Closed"),
    ("pending", "Pending"), ("on hold", "On Hold"), ("in progress", "In Progress"),
)
# A quarter mention: q1-q4, optional white space, optional four-digit year.
QUARTER_MENTION = "q([1-4])" + WS_CLASS + "*(\\p{Nd}{4})?"
DEFAULT_QUARTER_YEAR = "2024"

# Topic keyword lists.
PIPELINE_KEYWORDS = ("pipeline", "deal", "funnel", "sales", "revenue", "win rate", "close", "prospect")
WORK_ORDER_KEYWORDS = ("work order", "project", "execution", "delivery", "customer", "work")
CROSS_KEYWORDS = ("overview", "overall", "business", "both", "all", "health", "summary", "report", "brief")

PIPELINE_TOPIC = "pipeline"
WORK_ORDERS_TOPIC = "work_orders"
CROSS_TOPIC = "cross"

# Dimensions that the tags of a question filter by.
TAG_DIMS = ("sector", "status", "quarter")

# Top-10 lists of each table, by the column they group by, and those that each topic asks for.
DEAL_LISTS = {"deals_by_status": "status", "deals_by_sector": "sector", "deals_by_owner": "owner"}
WORK_ORDER_LISTS = {"work_orders_by_status": "status", "work_orders_by_sector": "sector", "top_customers": "customer"}
TOPIC_LISTS = {
    PIPELINE_TOPIC: tuple(DEAL_LISTS),
    WORK_ORDERS_TOPIC: tuple(WORK_ORDER_LISTS),
    CROSS_TOPIC: ("deals_by_sector", "work_orders_by_sector"),
}


def _first_contained(low: Column, pairs) -> Column:
    out = None
    for kw, tag in pairs:
        c = low.contains(kw)
        out = F.when(c, F.lit(tag)) if out is None else out.when(c, F.lit(tag))
    return out


def sector_tag(low: Column) -> Column:
    return _first_contained(low, [(k, k) for k in SECTOR_TAGS])


def status_tag(low: Column) -> Column:
    return _first_contained(low, STATUS_TAGS)


def quarter_tag(low: Column) -> Column:
    """``Q<n> <year>`` from the leftmost quarter mention (year 2024 by default)."""
    year = F.regexp_extract(low, QUARTER_MENTION, 2)
    return F.when(
        low.rlike(QUARTER_MENTION),
        F.concat(
            F.lit("Q"), F.regexp_extract(low, QUARTER_MENTION, 1), F.lit(" "),
            F.when(year == "", F.lit(DEFAULT_QUARTER_YEAR)).otherwise(year),
        ),
    )


def _score(low: Column, keywords) -> Column:
    return sum((low.contains(k).cast("int") for k in keywords), F.lit(0))


def topic(pipeline_score: Column, work_order_score: Column, cross_score: Column) -> Column:
    """``cross`` when any cross keyword is present or both other lists hit;
    otherwise the list with the higher score, ``pipeline`` on a tie."""
    return (
        F.when((cross_score > 0) | ((pipeline_score > 0) & (work_order_score > 0)), F.lit(CROSS_TOPIC))
        .when(pipeline_score >= work_order_score, F.lit(PIPELINE_TOPIC))
        .otherwise(F.lit(WORK_ORDERS_TOPIC))
    )


def question_tags(questions: DataFrame, text_col: str = "text") -> DataFrame:
    low = F.lower(F.col(text_col))
    return questions.select(
        "question_id", sector_tag(low).alias("sector"), quarter_tag(low).alias("quarter"), status_tag(low).alias("status")
    )


def question_topics(questions: DataFrame, text_col: str = "text") -> DataFrame:
    low = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    scored = questions.select(
        "question_id",
        _score(low, PIPELINE_KEYWORDS).cast("int").alias("pipeline_score"),
        _score(low, WORK_ORDER_KEYWORDS).cast("int").alias("work_order_score"),
        _score(low, CROSS_KEYWORDS).cast("int").alias("cross_score"),
    )
    return scored.withColumn("topic", topic(F.col("pipeline_score"), F.col("work_order_score"), F.col("cross_score")))


def tagged_questions(questions: DataFrame, text_col: str = "text") -> DataFrame:
    """Questions with their tags and topic, in one projection."""
    low = F.lower(F.col(text_col))
    low0 = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    return questions.select(
        *questions.columns,
        sector_tag(low).alias("sector"), quarter_tag(low).alias("quarter"), status_tag(low).alias("status"),
        topic(_score(low0, PIPELINE_KEYWORDS), _score(low0, WORK_ORDER_KEYWORDS), _score(low0, CROSS_KEYWORDS)).alias("topic"),
    )


def question_metrics(questions: DataFrame, deals: DataFrame, work_orders: DataFrame, carry=()) -> DataFrame:
    """Every question with the headline figures of the slice its tags select,
    from the report its topic chooses.  Slices are evaluated once per
    distinct tag combination over pre-aggregated cubes.  ``carry`` names
    question columns passed through to the output (after the figures)."""
    carry = list(carry)
    tagged = tagged_questions(questions).select("question_id", "topic", "sector", "quarter", "status", *carry)
    dims = ["sector", "status", "quarter"]
    d_parts = slice_parts(tagged, deals, ["sector", "status"], metrics.deal_parts(), metrics.DEAL_PART_NAMES)
    w_parts = slice_parts(
        tagged, work_orders, ["sector", "status"], metrics.work_order_parts(), metrics.WORK_ORDER_PART_NAMES
    ).select("_slice_key", *[F.col(n).alias("w_" + n) for n in metrics.WORK_ORDER_PART_NAMES])
    joined = attach(tagged, d_parts, dims).join(w_parts, "_slice_key", "left")
    dcols = metrics.deal_summary_columns()
    wcols = metrics.work_order_summary_columns(prefix="w_")
    wants_deals = F.col("topic").isin(PIPELINE_TOPIC, CROSS_TOPIC)
    wants_wos = F.col("topic").isin(WORK_ORDERS_TOPIC, CROSS_TOPIC)
    total_deals, won_deals, win_rate, pipeline_value = dcols[0], dcols[2], dcols[4], dcols[5]
    total_wos, wo_value = wcols[0], wcols[1]
    return joined.select(
        "question_id", "topic", "sector", "quarter", "status",
        F.when(wants_deals, total_deals).alias("total_deals"),
        F.when(wants_deals, won_deals).alias("won_deals"),
        F.when(wants_deals, win_rate).alias("win_rate_pct"),
        F.when(wants_deals, pipeline_value).alias("total_pipeline_value"),
        F.when(wants_wos, total_wos).alias("total_work_orders"),
        F.when(wants_wos, wo_value).alias("work_order_value"),
        F.when(F.col("topic") == CROSS_TOPIC, pipeline_value + wo_value).alias("combined_value"),
        *carry,
    )


def with_lists(tagged: DataFrame, deals: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Tagged questions with the top-10 ``lists`` that their topic asks for, of
    the slice that their tags select; an empty array where nothing matches."""
    def lists(facts: DataFrame, names: dict[str, str], name: str) -> DataFrame:
        asked = tagged.filter(F.col("topic").isin([t for t, wanted in TOPIC_LISTS.items() if set(wanted) & set(names)]))
        return slice_lists(asked, facts, TAG_DIMS[:2], names).withColumnRenamed("lists", name)

    none = F.array().cast("array<struct<breakdown:string,rank:int,key:string,count:bigint,total_value:double>>")
    found = attach(tagged, lists(deals, DEAL_LISTS, "_deals"), TAG_DIMS).join(lists(work_orders, WORK_ORDER_LISTS, "_orders"), SLICE_KEY, "left")
    every = F.concat(F.coalesce("_deals", none), F.coalesce("_orders", none))
    wanted = F.coalesce(*[F.when(F.col("topic") == t, F.array(*map(F.lit, names))) for t, names in TOPIC_LISTS.items()])
    return found.withColumn("lists", F.filter(every, lambda entry: F.array_contains(wanted, entry["breakdown"]))).drop("_deals", "_orders", SLICE_KEY)


def question_breakdowns(questions: DataFrame, deals: DataFrame, work_orders: DataFrame) -> DataFrame:
    """One row per question, list and rank: 'Revenue by sector' gets sectors."""
    tagged = tagged_questions(questions).select("question_id", "topic", *TAG_DIMS)
    return with_lists(tagged, deals, work_orders).select("question_id", F.inline("lists"))


def quality_document(quality: DataFrame) -> DataFrame:
    """The quality report, one row per clean table, as one JSON text."""
    return quality.agg(F.to_json(F.collect_list(F.struct(*quality.columns)), {"ignoreNullFields": "false"}).alias("data_quality"))


def question_answer_coverage(questions: DataFrame, deals: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Per week (starting Monday) and topic: the logged questions, those whose
    tags select an empty slice of the report their topic chooses (no deals
    for a funnel question, no work orders for a work-order question, neither
    for a cross question), and that share in percent with one decimal.

    A high share means users ask about sectors, quarters or statuses the
    boards do not hold, or that tagging picks the wrong words.  Built on
    :func:`question_metrics`, which carries ``asked_at`` through, so no join
    back to the question log is needed.
    """
    answered = question_metrics(questions, deals, work_orders, carry=("asked_at",))
    empty = (
        F.when(F.col("topic") == PIPELINE_TOPIC, F.col("total_deals") == 0)
        .when(F.col("topic") == WORK_ORDERS_TOPIC, F.col("total_work_orders") == 0)
        .otherwise((F.col("total_deals") == 0) & (F.col("total_work_orders") == 0))
    )
    counted = answered.groupBy(F.to_date(F.date_trunc("week", "asked_at")).alias("week"), "topic").agg(
        F.count(F.lit(1)).alias("questions"), F.count_if(empty).alias("empty_slice_questions")
    )
    return counted.select(
        "week", "topic", F.col("questions").cast("long"), F.col("empty_slice_questions").cast("long"),
        metrics.win_rate_pct(F.col("empty_slice_questions"), F.col("questions")).alias("empty_share_pct"),
    )


# Turns per chunk when splitting a conversation for the context window; a
# chunk is the unit one task sorts, so a very long conversation spreads over
# many tasks instead of landing in one.
CONTEXT_CHUNK_TURNS = 1 << 14


def kept_messages(messages: DataFrame) -> DataFrame:
    """One message per ``(conv_id, turn)``: logged-twice copies collapse, and
    of different rows sharing a turn the one with the latest ``sent_at``
    (then the greatest text) is kept.  An aggregate with map-side partial
    results, so many copies of one message never meet in one task."""
    best = F.max(F.struct("sent_at", "text", "role")).alias("m")
    return messages.groupBy("conv_id", F.col("turn").cast("int").alias("turn")).agg(best).select(
        "conv_id", "turn", F.col("m.role").alias("role"), F.col("m.text").alias("text")
    )


def conversation_context(messages: DataFrame, history: int = 6, chunk_turns: int = CONTEXT_CHUNK_TURNS) -> DataFrame:
    """For every user message, the ``history`` kept messages before it in
    its conversation, ordered by turn (fewer near the start).

    Conversations are cut into chunks of ``chunk_turns`` turns and the
    sliding window runs per chunk.  The few rows a chunk's first messages
    need from earlier chunks (the ``history`` largest turns before the chunk)
    are found on turn numbers alone; those messages are then emitted into
    the chunks they feed as carried rows, which enter the window but are not
    reported themselves.
    """
    kept = kept_messages(messages).withColumn("chunk", F.floor(F.col("turn") / F.lit(chunk_turns)).cast("long"))

    # The last ``history`` turns of every chunk (keys only).
    by_turn_desc = Window.partitionBy("conv_id", "chunk").orderBy(F.col("turn").desc())
    tails = (
        kept.select("conv_id", "chunk", "turn")
        .withColumn("_r", F.row_number().over(by_turn_desc))
        .filter(F.col("_r") <= history)
        .groupBy("conv_id", "chunk")
        .agg(F.collect_list("turn").alias("tail"))
    )
    # Turns carried into a chunk: the ``history`` largest turns of the
    # ``history`` non-empty chunks before it (each holds at least one turn).
    # This table has one row per non-empty chunk, not per message.
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(-history, -1)
    carry = tails.select(
        "conv_id", "chunk",
        F.slice(F.sort_array(F.flatten(F.collect_list("tail").over(earlier)), asc=False), 1, history).alias("carry"),
    ).select("conv_id", "chunk", F.explode("carry").alias("turn"))
    # Per carried message, the (at most ``history``) chunks it is carried
    # into; the left join is on the key ``kept`` is already grouped by.
    into = carry.groupBy("conv_id", "turn").agg(F.collect_list("chunk").alias("_into"))
    copies = F.concat(
        F.array(F.struct(F.col("chunk").alias("chunk"), F.lit(False).alias("carried"))),
        F.transform(F.coalesce("_into", F.array().cast("array<long>")), lambda c: F.struct(c.alias("chunk"), F.lit(True).alias("carried"))),
    )
    rows = kept.join(into, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "role", "text", F.inline(copies)
    ).withColumnRenamed("carried", "_carried")
    before = Window.partitionBy("conv_id", "chunk").orderBy("turn").rowsBetween(-history, -1)
    with_context = rows.withColumn("context", F.collect_list(F.struct("turn", "role", "text")).over(before))
    is_user = F.lower(strip_ws(F.col("role"))) == "user"
    return with_context.filter(~F.col("_carried") & is_user).select("conv_id", "turn", "context")


def question_topic_trend(questions: DataFrame) -> DataFrame:
    """Questions and distinct askers per day and topic."""
    days = questions.withColumn("day", F.to_date("asked_at"))
    return tagged_questions(days).groupBy("day", "topic").agg(
        F.count(F.lit(1)).alias("questions"), F.count_distinct("user_id").alias("askers")
    )


def question_answers(questions: DataFrame, deals: DataFrame, work_orders: DataFrame, quality: DataFrame) -> DataFrame:
    """One JSON answer document per question: its tags and topic, the scorecard
    and the top-10 lists of the slice its tags select (from the report its topic
    chooses) and the unfiltered quality report."""
    tagged = tagged_questions(questions).select("question_id", "text", "topic", "sector", "quarter", "status")
    tagged = staged(with_lists(tagged, deals, work_orders), "question-lists")
    dims = list(TAG_DIMS)
    d_parts = slice_parts(tagged, deals, ["sector", "status"], metrics.deal_parts(), metrics.DEAL_PART_NAMES)
    w_parts = slice_parts(
        tagged, work_orders, ["sector", "status"], metrics.work_order_parts(), metrics.WORK_ORDER_PART_NAMES
    ).select("_slice_key", *[F.col(n).alias("w_" + n) for n in metrics.WORK_ORDER_PART_NAMES])
    joined = attach(tagged, d_parts, dims).join(w_parts, "_slice_key", "left")
    wants_deals = F.col("topic").isin(PIPELINE_TOPIC, CROSS_TOPIC)
    wants_wos = F.col("topic").isin(WORK_ORDERS_TOPIC, CROSS_TOPIC)
    pipeline = F.when(wants_deals, F.struct(*metrics.deal_summary_columns()))
    execution = F.when(wants_wos, F.struct(*metrics.work_order_summary_columns(prefix="w_")))
    combined = F.when(
        F.col("topic") == CROSS_TOPIC,
        metrics.deal_summary_columns()[5] + metrics.work_order_summary_columns(prefix="w_")[1],
    )
    answers = joined.select(
        "question_id", "topic",
        F.struct(
            F.col("question_id"), F.col("text").alias("question"), F.col("topic"),
            F.struct("sector", "status", "quarter").alias("filters"),
            pipeline.alias("pipeline"), execution.alias("work_orders"), combined.alias("combined_value"), F.col("lists").alias("breakdowns"),
        ).alias("answer"),
    ).crossJoin(F.broadcast(quality_document(quality)))  # one row
    doc = F.concat(
        F.expr("substring(to_json(answer, map('ignoreNullFields', 'false')), 1, length(to_json(answer, map('ignoreNullFields', 'false'))) - 1)"),
        F.lit(',"data_quality":'), F.col("data_quality"), F.lit("}"),
    )
    return answers.select("question_id", "topic", doc.alias("doc"))


# DuckDB SQL stating the tags of every logged question.  The white-space
# class is the one the cell rules strip; digits are Unicode decimal digits.
QUESTION_TAGS_SQL = r"""
WITH q AS (SELECT question_id, lower(text) AS t FROM question_log)
SELECT question_id,
  CASE
    WHEN contains(t, 'energy') THEN 'energy' WHEN contains(t, 'technology') THEN 'technology'
    WHEN contains(t, 'tech') THEN 'tech' WHEN contains(t, 'finance') THEN 'finance'
    WHEN contains(t, 'healthcare') THEN 'healthcare' WHEN contains(t, 'manufacturing') THEN 'manufacturing'
    WHEN contains(t, 'retail') THEN 'retail' WHEN contains(t, 'construction') THEN 'construction'
    WHEN contains(t, 'telecom') THEN 'telecom' WHEN contains(t, 'education') THEN 'education'
    WHEN contains(t, 'logistics') THEN 'logistics'
  END AS sector,
  CASE WHEN regexp_matches(t, 'q[1-4]') THEN
    'Q' || regexp_extract(t, 'q([1-4])[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(\p{Nd}{4})?', 1)
    || ' ' || coalesce(nullif(regexp_extract(t, 'q([1-4])[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(\p{Nd}{4})?', 2), ''), '2024')
  END AS quarter,
  CASE
    WHEN contains(t, 'open') THEN 'Open' WHEN contains(t, 'won') THEN 'Won' WHEN contains(t, 'lost') THEN 'Lost'
    WHEN contains(t, 'closed') THEN 'Closed' WHEN contains(t, 'pending') THEN 'Pending'
    WHEN contains(t, 'on hold') THEN 'On Hold' WHEN contains(t, 'in progress') THEN 'In Progress'
  END AS status
FROM q
"""

# DuckDB SQL stating the keyword scores and topic of every logged question.
QUESTION_TOPICS_SQL = """
WITH q AS (SELECT question_id, lower(coalesce(text, '')) AS t FROM question_log),
s AS (
  SELECT question_id,
    (contains(t, 'pipeline')::INT + contains(t, 'deal')::INT + contains(t, 'funnel')::INT + contains(t, 'sales')::INT
      + contains(t, 'revenue')::INT + contains(t, 'win rate')::INT + contains(t, 'close')::INT + contains(t, 'prospect')::INT) AS pipeline_score,
    (contains(t, 'work order')::INT + contains(t, 'project')::INT + contains(t, 'execution')::INT + contains(t, 'delivery')::INT
      + contains(t, 'customer')::INT + contains(t, 'work')::INT) AS work_order_score,
    (contains(t, 'overview')::INT + contains(t, 'overall')::INT + contains(t, 'business')::INT + contains(t, 'both')::INT
      + contains(t, 'all')::INT + contains(t, 'health')::INT + contains(t, 'summary')::INT + contains(t, 'report')::INT
      + contains(t, 'brief')::INT) AS cross_score
  FROM q
)
SELECT question_id, pipeline_score, work_order_score, cross_score,
  CASE
    WHEN cross_score > 0 OR (pipeline_score > 0 AND work_order_score > 0) THEN 'cross'
    WHEN pipeline_score >= work_order_score THEN 'pipeline'
    ELSE 'work_orders'
  END AS topic
FROM s
"""

# DuckDB SQL stating questions and distinct askers per day and topic.
QUESTION_TOPIC_TREND_SQL = """
WITH q AS (SELECT question_id, user_id, asked_at, lower(coalesce(text, '')) AS t FROM question_log),
s AS (
  SELECT user_id, CAST(asked_at AS DATE) AS day,
    (contains(t, 'pipeline')::INT + contains(t, 'deal')::INT + contains(t, 'funnel')::INT + contains(t, 'sales')::INT
      + contains(t, 'revenue')::INT + contains(t, 'win rate')::INT + contains(t, 'close')::INT + contains(t, 'prospect')::INT) AS p,
    (contains(t, 'work order')::INT + contains(t, 'project')::INT + contains(t, 'execution')::INT + contains(t, 'delivery')::INT
      + contains(t, 'customer')::INT + contains(t, 'work')::INT) AS w,
    (contains(t, 'overview')::INT + contains(t, 'overall')::INT + contains(t, 'business')::INT + contains(t, 'both')::INT
      + contains(t, 'all')::INT + contains(t, 'health')::INT + contains(t, 'summary')::INT + contains(t, 'report')::INT
      + contains(t, 'brief')::INT) AS c
  FROM q
)
SELECT day,
  CASE WHEN c > 0 OR (p > 0 AND w > 0) THEN 'cross' WHEN p >= w THEN 'pipeline' ELSE 'work_orders' END AS topic,
  count(*)::BIGINT AS questions, count(DISTINCT user_id)::BIGINT AS askers
FROM s GROUP BY ALL
"""

# DuckDB SQL stating the six-message context of every user message (one
# window over each whole conversation; the Spark job splits it in chunks).
CONVERSATION_CONTEXT_SQL = r"""
WITH kept AS (
  SELECT conv_id, turn, role, text FROM chat_messages
  QUALIFY row_number() OVER (PARTITION BY conv_id, turn ORDER BY sent_at DESC, text DESC NULLS LAST, role DESC) = 1
),
ctx AS (
  SELECT conv_id, turn, role,
    list(struct_pack(turn := turn, role := role, text := text))
      OVER (PARTITION BY conv_id ORDER BY turn ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS context
  FROM kept
)
SELECT conv_id, turn, coalesce(context, []) AS context
FROM ctx
WHERE lower(regexp_replace(role,
  '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
  '', 'g')) = 'user'
"""
