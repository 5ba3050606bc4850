"""Money text to numbers, and numbers to rupee display text.

Amount cells hold ``12,34,567``, ``₹4,50,000``, ``$1.2M``, ``2.5k``,
``Rs. 500``, ``(500)`` or ``-750``.  The rule is deliberately simple and
reproducible:

* if the last character is K, M or B (any case), keep only the digits and
  dots of the rest and multiply by 10^3, 10^6 or 10^9;
* otherwise (or if that reading fails) keep digits, dots and minus signs of
  the whole text and read that;
* anything that still is not a number is NULL.

So ``-5K`` loses its sign, ``Rs. 500`` reads as 0.5 (the prefix's dot
survives) and a lakh or crore suffix is ignored.  Digits of any script count
by value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import AMOUNT_NULL_TOKENS, unicode_digit_tables, ascii_digits, null_if_token, strip_ws

# Suffix letters and their multipliers.
SUFFIX_MULTIPLIERS = (("K", 1_000.0), ("M", 1_000_000.0), ("B", 1_000_000_000.0))

_UNSIGNED_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
_SIGNED_NUMBER = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _read(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast("double"))


def prepare_amount_text(col: Column) -> Column:
    """Strip white space, map Unicode digits to ASCII and null the tokens."""
    return null_if_token(ascii_digits(strip_ws(col)), AMOUNT_NULL_TOKENS)


def amount_from_prepared(s: Column) -> Column:
    """Numeric value of prepared money text (see :func:`prepare_amount_text`)."""
    last = F.upper(F.substring(s, -1, 1))
    body = F.regexp_replace(F.substring(s, 1, F.char_length(s) - 1), r"[^0-9.]", "")
    mult = None
    for letter, factor in SUFFIX_MULTIPLIERS:
        mult = (F.when(last == letter, F.lit(factor)) if mult is None
                else mult.when(last == letter, F.lit(factor)))
    suffixed = F.when(mult.isNotNull(), _read(body, _UNSIGNED_NUMBER) * mult)
    plain = _read(F.regexp_replace(s, r"[^0-9.\-]", ""), _SIGNED_NUMBER)
    return F.coalesce(suffixed, plain)


def parse_amount(col: Column) -> Column:
    """Numeric value of money text, NULL when it cannot be read."""
    return amount_from_prepared(prepare_amount_text(col))


def format_decimals(x: Column, places: int) -> Column:
    """``x`` with a fixed number of decimals, rounded half-to-even on the
    exact binary value, without grouping separators (``format_number`` with a
    pattern; the integer form would add commas)."""
    pattern = "0." + "0" * places if places else "0"
    return F.call_function("format_number", x, F.lit(pattern))


def round_half_even(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals the way decimal text rounding
    does: the exact binary value, ties to even, read back as a double."""
    return format_decimals(x, places).try_cast("double")


def format_inr(amount: Column) -> Column:
    """Rupee display text: crore from 10^7, lakh from 10^5, thousand from
    10^3.  The unit is chosen before rounding; negatives are never scaled."""
    rupee = F.lit("₹")
    return (
        F.when(amount.isNull(), F.lit("N/A"))
        .when(amount >= 1e7, F.concat(rupee, format_decimals(amount / 1e7, 2), F.lit(" Cr")))
        .when(amount >= 1e5, F.concat(rupee, format_decimals(amount / 1e5, 2), F.lit("L")))
        .when(amount >= 1e3, F.concat(rupee, format_decimals(amount / 1e3, 1), F.lit("K")))
        .otherwise(F.concat(rupee, format_decimals(amount, 2)))
    )


def _amounts_sql() -> str:
    src, dst = unicode_digit_tables()
    return AMOUNT_SQL_TEMPLATE.replace("{DIGITS_FROM}", src).replace("{DIGITS_TO}", dst)


# DuckDB SQL stating the number read from every distinct text of a
# ``numbers`` column.  {DIGITS_FROM}/{DIGITS_TO} are the Unicode digit tables
# of ascii_digits; the white-space class is the one strip_ws removes.
AMOUNT_SQL_TEMPLATE = r"""
WITH number_columns AS (
  SELECT DISTINCT board_id, column_id FROM board_columns WHERE type = 'numbers'
),
cells AS (SELECT board_id, unnest(column_values) AS cv FROM board_items),
raws AS (
  SELECT DISTINCT cells.cv.text AS raw
  FROM cells JOIN number_columns n ON n.board_id = cells.board_id AND n.column_id = cells.cv.id
  WHERE cells.cv.text IS NOT NULL
),
stripped AS (
  SELECT raw, translate(regexp_replace(raw,
    '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
    '', 'g'), '{DIGITS_FROM}', '{DIGITS_TO}') AS s
  FROM raws
),
prepared AS (
  SELECT raw, CASE WHEN s IN ('', 'None', 'null', 'N/A', '-', 'TBD') THEN NULL ELSE s END AS s FROM stripped
),
parts AS (
  SELECT raw, upper(right(s, 1)) AS last,
    regexp_replace(left(s, length(s) - 1), '[^0-9.]', '', 'g') AS body,
    regexp_replace(s, '[^0-9.\-]', '', 'g') AS plain
  FROM prepared
)
SELECT raw, coalesce(
  CASE WHEN last IN ('K', 'M', 'B') AND regexp_matches(body, '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
    THEN CAST(body AS DOUBLE) * CASE last WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 ELSE 1e9 END END,
  CASE WHEN regexp_matches(plain, '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(plain AS DOUBLE) END
) AS amount
FROM parts
"""

STANDARDIZE_AMOUNTS_SQL = _amounts_sql()

# DuckDB SQL stating the rupee display text of every amount read above.
FORMAT_INR_SQL = f"""
WITH amounts AS ({STANDARDIZE_AMOUNTS_SQL})
SELECT raw, amount,
  CASE
    WHEN amount IS NULL THEN 'N/A'
    WHEN amount >= 1e7 THEN '₹' || printf('%.2f', amount / 1e7) || ' Cr'
    WHEN amount >= 1e5 THEN '₹' || printf('%.2f', amount / 1e5) || 'L'
    WHEN amount >= 1e3 THEN '₹' || printf('%.1f', amount / 1e3) || 'K'
    ELSE '₹' || printf('%.2f', amount)
  END AS rendered
FROM amounts
"""
