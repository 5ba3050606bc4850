"""Mixed-format date text to typed dates, as native Spark expressions.

Board date cells are typed by hand: ``03/04/2025``, ``June 5, 2025``,
``2025-06-12T10:30:00+05:30``, ``20250612``, ``7/28/25`` ... The parser
tries an ordered list of layouts; the first one that yields a real calendar
date wins, so ambiguous dates read day-first.  Text that fits none of the
eleven primary layouts gets a second pass over a closed list of recovery
layouts (timestamps, month-year, compact and short-year dates, read
month-first).  Anything else is NULL -- never a guess.

Each layout is an anchored regular expression, so a lenient parser never
gets to accept ``005/06/2025`` or the year 45000; the matched parts are
reordered to year, month and day and a date is built from them, which
rejects impossible days.  One ``regexp_replace`` per layout keeps the
generated code small enough for whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import DATE_NULL_TOKENS, WS_CLASS, ascii_digits, null_if_token, strip_ws

# English month names and their three-letter abbreviations, January first.
MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
MONTH_ABBREVIATIONS = (
    "jan", "feb", "mar", "apr", "may", "jun",
    "jul", "aug", "sep", "oct", "nov", "dec",
)

_Y4 = "((?!0000)[0-9]{4})"
_N = "([0-9]{1,2})"
_SP = WS_CLASS + "+"
_FULL = "(" + "|".join(MONTHS) + ")"
_ABBR = "(" + "|".join(MONTH_ABBREVIATIONS) + ")"
_ANY = "(" + "|".join(MONTHS + MONTH_ABBREVIATIONS) + ")"
_TIME = (
    f"(?:T|{_SP})(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\\.[0-9]+)?)?"
    f"(?:{WS_CLASS}*(?:Z|UTC|GMT|[+-][0-9]{{2}}(?::?[0-9]{{2}})?))?"
)

# Date layouts grouped by shape.  Each entry is (layouts, regex, candidates):
# the regex's groups are numbered from 1 within the entry, and each
# candidate names the groups holding (year, month, day) -- day 0 means the
# first of the month.  Shapes never overlap (separators and digit counts
# differ), so a text matches at most one entry; within an entry the
# candidates are tried in order and the first real calendar date wins.
# Month groups hold digits or an English month name; month names and the
# layout letters match in any case.

# The eleven primary layouts: y-m-d, d/m/y, m/d/y, d-m-y, 'Month d, y',
# 'Mon d, y', 'd Month y', 'd Mon y', y/m/d, d.m.y, m-d-y.  Ambiguous dates
# therefore read day-first.
PRIMARY_SHAPES = (
    ("y-m-d", f"{_Y4}-{_N}-{_N}", ((1, 2, 3),)),
    ("d/m/y, m/d/y", f"{_N}/{_N}/{_Y4}", ((3, 2, 1), (3, 1, 2))),
    ("d-m-y, m-d-y", f"{_N}-{_N}-{_Y4}", ((3, 2, 1), (3, 1, 2))),
    ("Month d, y", f"{_FULL}{_SP}{_N},{_SP}{_Y4}", ((3, 1, 2),)),
    ("Mon d, y", f"{_ABBR}{_SP}{_N},{_SP}{_Y4}", ((3, 1, 2),)),
    ("d Month y", f"{_N}{_SP}{_FULL}{_SP}{_Y4}", ((3, 2, 1),)),
    ("d Mon y", f"{_N}{_SP}{_ABBR}{_SP}{_Y4}", ((3, 2, 1),)),
    ("y/m/d", f"{_Y4}/{_N}/{_N}", ((1, 2, 3),)),
    ("d.m.y", f"{_N}\\.{_N}\\.{_Y4}", ((3, 2, 1),)),
)

# The recovery layouts, for text the primary layouts reject: an ISO date with
# a time and optional zone (the written date is kept, no zone shift), y-m,
# 'Month y' / 'Mon y', yyyymmdd, d-Mon-y, 'Month d y' / 'Mon d y', and
# two-digit years read month-first, then day-first.
RECOVERY_SHAPES = (
    ("iso date and time", f"{_Y4}-{_N}-{_N}{_TIME}", ((1, 2, 3),)),
    ("y-m", f"{_Y4}-{_N}", ((1, 2, 0),)),
    ("Month y", f"{_ANY}{_SP}{_Y4}", ((2, 1, 0),)),
    ("yyyymmdd", "((?!0000)[0-9]{4})([0-9]{2})([0-9]{2})", ((1, 2, 3),)),
    ("d-Mon-y", f"{_N}-{_ABBR}-{_Y4}", ((3, 2, 1),)),
    ("Month d y", f"{_ANY}{_SP}{_N}{_SP}{_Y4}", ((3, 1, 2),)),
    ("m/d/yy, d/m/yy", f"{_N}/{_N}/([0-9]{{2}})", ((3, 1, 2), (3, 2, 1))),
)

# Two-digit years from this value up are 19xx, below it 20xx.
TWO_DIGIT_YEAR_PIVOT = 69

# Marks a text the shape regex matched; it cannot be the first character of
# stripped cell text, since it is one of the stripped characters.
_HIT = "\x1f"
_FIELDS = 6  # year, month, day of the first candidate, then of the second


def _compile_shapes(shapes) -> tuple[str, str]:
    """One anchored regex for all shapes and a replacement template that
    writes ``HIT y1|m1|d1|y2|m2|d2`` from whichever shape matched (groups of
    the other shapes are empty)."""
    alternatives = []
    fields = [[] for _ in range(_FIELDS)]
    offset = 0
    for _, regex, candidates in shapes:
        alternatives.append(regex)
        for c, cand in enumerate(candidates):
            for f, g in enumerate(cand):
                if g:
                    fields[c * 3 + f].append(f"${offset + g}")
        offset += _count_groups(regex)
    pattern = "(?i)^(?:" + "|".join(alternatives) + ")$"
    template = _HIT + "|".join("".join(f) for f in fields)
    return pattern, template


def _count_groups(regex: str) -> int:
    """Capturing groups of a regex written with plain ``(`` groups, ``(?:``
    and ``(?!`` (the only forms used above) and ``[...]`` classes."""
    count, i, in_class = 0, 0, False
    while i < len(regex):
        ch = regex[i]
        if ch == "\\":
            i += 2
            continue
        if in_class:
            in_class = ch != "]"
        elif ch == "[":
            in_class = True
        elif ch == "(" and not regex.startswith("(?", i):
            count += 1
        i += 1
    return count


_PRIMARY = _compile_shapes(PRIMARY_SHAPES)
_RECOVERY = _compile_shapes(RECOVERY_SHAPES)
# No text fits both a primary and a recovery shape, so one pass over all
# shapes reads a date exactly as the primary pass followed by the recovery
# pass would.
_ALL = _compile_shapes(PRIMARY_SHAPES + RECOVERY_SHAPES)


def prepare_date_text(col: Column) -> Column:
    """Strip white space, map Unicode digits to ASCII and null the tokens."""
    return null_if_token(ascii_digits(strip_ws(col)), DATE_NULL_TOKENS)


def _month_number(m: Column) -> Column:
    low = F.lower(m)
    by_name = F.greatest(
        F.array_position(F.array(*[F.lit(x) for x in MONTHS]), low),
        F.array_position(F.array(*[F.lit(x) for x in MONTH_ABBREVIATIONS]), low),
    )
    return F.coalesce(m.try_cast("int"), F.when(by_name > 0, by_name).cast("int"))


def _candidate(y: Column, m: Column, d: Column) -> Column:
    year = y.try_cast("int")
    year = F.when(F.length(y) == 2, F.when(year >= TWO_DIGIT_YEAR_PIVOT, year + 1900).otherwise(year + 2000)).otherwise(year)
    day = F.when(d == "", F.lit(1)).otherwise(F.trim(d).try_cast("int"))
    # Built from its parts; an impossible day or month gives NULL.
    midnight = F.try_make_timestamp_ntz(year, _month_number(m), day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(y != "", midnight.cast("date"))


def match_shapes(prepared: Column, compiled: tuple[str, str] | None = None) -> Column:
    """Stage 1: the shape regex rewritten to ``HIT y1|m1|d1|y2|m2|d2``."""
    pattern, template = compiled or _ALL
    return F.regexp_replace(prepared, pattern, template)


def shape_parts(matched: Column) -> Column:
    """Stage 2: the six candidate fields, NULL when no shape matched."""
    return F.when(F.startswith(matched, F.lit(_HIT)), F.split(F.substring(matched, 2, 1 << 16), r"\|"))


def date_from_parts(parts: Column) -> Column:
    """Stage 3: the first candidate that is a real calendar date."""
    field = [F.get(parts, i) for i in range(_FIELDS)]
    return F.when(F.size(parts) == _FIELDS, F.coalesce(_candidate(*field[:3]), _candidate(*field[3:])))


def _parse_shapes(prepared: Column, compiled: tuple[str, str]) -> Column:
    return date_from_parts(shape_parts(match_shapes(prepared, compiled)))


SHAPE_SETS = {"all": _ALL, "primary": _PRIMARY, "recovery": _RECOVERY}


def with_parsed_dates(df: DataFrame, outputs: dict[str, str], keep_inputs: bool = True, shapes: str = "all") -> DataFrame:
    """Add date columns ``{output: text column}`` in three projections.

    ``shapes`` picks the layouts: ``all`` (primary, then recovery),
    ``primary`` or ``recovery`` only.

    Staging gives each regex result and split its own column, so Spark
    evaluates them once per row and the generated code of a wide table stays
    small; a single nested expression would repeat them per reference.
    """
    tmp = {out: f"__date_{i}" for i, out in enumerate(outputs)}
    base = df.columns
    compiled = SHAPE_SETS[shapes]
    stage1 = df.select(
        *base, *[match_shapes(prepare_date_text(F.col(src)), compiled).alias(tmp[o] + "_m") for o, src in outputs.items()]
    )
    stage2 = stage1.select(*base, *[shape_parts(F.col(tmp[o] + "_m")).alias(tmp[o] + "_p") for o in outputs])
    stage3 = stage2.select(*base, *[date_from_parts(F.col(tmp[o] + "_p")).alias(o) for o in outputs])
    return stage3 if keep_inputs else stage3.drop(*outputs.values())


def parse_primary(prepared: Column) -> Column:
    """Date from the eleven primary layouts (first real date wins)."""
    return _parse_shapes(prepared, _PRIMARY)


def parse_recovery(prepared: Column) -> Column:
    """Date from the recovery layouts, for text the primary layouts reject."""
    return _parse_shapes(prepared, _RECOVERY)


def standardize_date(col: Column) -> Column:
    """Primary layouts only (NULL where none fits)."""
    return parse_primary(prepare_date_text(col))


def recover_date(col: Column) -> Column:
    """Recovery layouts only, applied to text the primary layouts reject."""
    s = prepare_date_text(col)
    return F.when(parse_primary(s).isNull(), parse_recovery(s))


def parse_date(col: Column) -> Column:
    """Full date reading: primary layouts, then recovery layouts.

    As one nested expression Spark re-evaluates the match for each field it
    reads; on large tables prefer :func:`with_parsed_dates`, which stages it.
    """
    return _parse_shapes(prepare_date_text(col), _ALL)


def format_date(date: Column) -> Column:
    """ISO ``yyyy-MM-dd`` text, or the literal ``Unknown`` for NULL."""
    return F.coalesce(F.date_format(date, "yyyy-MM-dd"), F.lit("Unknown"))


def quarter_label(date: Column) -> Column:
    """Calendar quarter label such as ``Q2 2025``; NULL without a date."""
    return F.when(
        date.isNotNull(),
        F.concat(F.lit("Q"), F.quarter(date).cast("string"), F.lit(" "), F.year(date).cast("string")),
    )
