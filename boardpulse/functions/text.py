"""Free-text cell standardisation as native Spark column expressions.

Board cells arrive as displayed text: padded with spaces, tabs or no-break
spaces, and filled with placeholder tokens such as ``N/A`` or ``-`` where a
value is missing.  Everything here maps a ``Column`` to a ``Column`` so the
rules run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping cell text: the Unicode
# White_Space set plus the four ASCII information separators (0x1C-0x1F),
# i.e. exactly the characters for which Python's str.isspace() is true.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class.
WS_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Placeholder tokens, compared after stripping and case-sensitively.  Each
# rule has its own list: text cells, alias choice, dates and amounts.
TEXT_NULL_TOKENS = ("", "None", "null", "N/A", "-", "n/a", "NONE")
PICK_NULL_TOKENS = ("", "None", "null", "N/A", "-", "NONE")
DATE_NULL_TOKENS = ("", "None", "null", "N/A", "-")
AMOUNT_NULL_TOKENS = ("", "None", "null", "N/A", "-", "TBD")

# Letters that have case (upper, lower, title); title-casing starts a word at
# each run of them.
_CASED_RUN = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.trim(col, F.lit(WHITESPACE))


def null_if_token(col: Column, tokens=TEXT_NULL_TOKENS) -> Column:
    """NULL when the (already stripped) text is one of ``tokens``."""
    return F.when(~col.isin(*tokens), col)


def clean_text(col: Column, tokens=TEXT_NULL_TOKENS) -> Column:
    """Strip white space and turn placeholder tokens into NULL."""
    return null_if_token(strip_ws(col), tokens)


@lru_cache(maxsize=1)
def unicode_digit_tables() -> tuple[str, str]:
    # Every non-ASCII Unicode decimal digit (category Nd) with its ASCII
    # equivalent, derived from the Unicode database rather than listed.
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(col: Column) -> Column:
    """Replace every Unicode decimal digit (full-width, Devanagari, ...) by
    its ASCII digit, so numbers written in any script parse by value."""
    src, dst = unicode_digit_tables()
    return F.translate(col, src, dst)


def title_case(col: Column) -> Column:
    """Capitalise the first letter of every run of cased letters and lower
    the rest: ``re-open`` -> ``Re-Open``, ``n/a`` -> ``N/A``.

    Spark's ``initcap`` only starts words after spaces, so the text is split
    into cased and uncased runs and each run is capitalised on its own.
    """
    runs = F.regexp_extract_all(col, F.lit(_CASED_RUN), 0)
    return F.array_join(
        F.transform(
            runs,
            lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ),
        "",
    )


# DuckDB SQL stating the cleaned form of every distinct cell text.  The
# white-space class is the one strip_ws removes.
CLEAN_TEXT_SQL = r"""
WITH raws AS (
  SELECT DISTINCT cv.text AS raw
  FROM (SELECT unnest(column_values) AS cv FROM board_items)
  WHERE cv.text IS NOT NULL
),
stripped AS (
  SELECT raw, regexp_replace(raw,
    '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
    '', 'g') AS s
  FROM raws
)
SELECT raw, CASE WHEN s IN ('', 'None', 'null', 'N/A', '-', 'n/a', 'NONE') THEN NULL ELSE s END AS cleaned
FROM stripped
"""
