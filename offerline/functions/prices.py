"""Price and discount column expressions.

Two readings of a price text exist side by side:

* the default parse reads grouping and decimal separators the way shoppers
  mean them (``EGP 1,299`` is 1299, ``1.299,50`` is 1299.5) and gives NULL
  when there is no number;
* the compat parse reproduces the collector's original reading, where the
  last separator is always the decimal point (``EGP 1,299`` is 1.299) and a
  failure gives the 0.0 sentinel.  It exists to compare with stored messages.

All of it is built-in column expressions, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arabic-Indic (U+0660..U+0669) and Extended Arabic-Indic (U+06F0..U+06F9)
# digits, mapped to ASCII 0-9 before any parsing.
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹"
ASCII_DIGITS = "0123456789" * 2

# First number of a price text: a run of digits, then groups that are "." or
# "," plus digits, or one space / no-break space plus three digits.
NUMBER_PATTERN = "[0-9]+(?:[.,][0-9]+|[ \u00a0][0-9]{3})*"
# A final "." or "," followed by one or two digits is the decimal point.
FRACTION_PATTERN = "[.,]([0-9]{1,2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_digits(c) -> Column:
    """Map Arabic-Indic digits to ASCII digits."""
    return F.translate(_col(c), ARABIC_INDIC_DIGITS, ASCII_DIGITS)


def clean_price_text(c) -> Column:
    """Keep digits of any script, '.', ',' and white space; strip the ends.

    A null input or an empty result gives the text ``N/A``.
    """
    kept = F.regexp_replace(_col(c), r"(?U)[^\p{Nd}.,\s]", "")
    stripped = F.regexp_replace(kept, r"(?U)^\s+|\s+$", "")
    return F.when(stripped.isNull() | (stripped == ""), F.lit("N/A")).otherwise(stripped)


def _price_parts(c):
    """(integer digits, fraction digits) of the first number, or nulls."""
    number = F.regexp_extract(ascii_digits(c), NUMBER_PATTERN, 0)
    frac = F.regexp_extract(number, FRACTION_PATTERN, 1)
    whole = F.when(frac != "", F.regexp_replace(number, FRACTION_PATTERN, "")).otherwise(number)
    digits = F.regexp_replace(whole, "[^0-9]", "")
    found = number != ""
    return F.when(found, digits), F.when(found, frac)


def parse_price(c) -> Column:
    """Default price parse: the first number, separators read as meant.

    Signs are ignored; no number (or null) gives NULL.
    """
    digits, frac = _price_parts(c)
    text = F.when(frac != "", F.concat(digits, F.lit("."), frac)).otherwise(digits)
    return text.try_cast("double")


def price_cents(c) -> Column:
    """The default parse as an exact whole number of hundredths (decimal)."""
    digits, frac = _price_parts(c)
    return F.concat(digits, F.rpad(frac, 2, "0")).try_cast("decimal(38,0)")


def parse_price_compat(c) -> Column:
    """The collector's original price parse, mistakes included.

    Keeps digits, '.' and ','; turns ',' into '.'; keeps only the last '.';
    reads the rest as a number.  Empty, unreadable or null text gives 0.0.
    """
    kept = F.regexp_replace(ascii_digits(c), "[^0-9.,]", "")
    dotted = F.translate(kept, ",", ".")
    single = F.regexp_replace(dotted, r"\.(?=.*\.)", "")
    return F.coalesce(single.try_cast("double"), F.lit(0.0))


def discount_percent(old, current) -> Column:
    """Whole-percent discount from old and current price texts, exactly.

    floor((old - cur) * 100 / old) when both parse, old > 0 and old > cur;
    otherwise NULL.  Computed on whole hundredths with decimal arithmetic:
    subtracting the remainder first makes the division exact, so no rounding
    can push a result over a whole percent.
    """
    old_c, cur_c = price_cents(old), price_cents(current)
    ok = (
        old_c.isNotNull()
        & cur_c.isNotNull()
        & (old_c > 0)
        & (old_c > cur_c)
        & (old_c < F.lit("1" + "0" * 30).cast("decimal(38,0)"))
    )
    num = (old_c - cur_c) * 100
    return F.when(ok, ((num - num % old_c) / old_c).cast("int"))


def discount_percent_compat(old, current) -> Column:
    """The collector's discount text, float truncation included.

    With the compat parses, ``int((old - cur) / old * 100)`` followed by '%'
    when old > cur and old > 0, else ``N/A``.  An unparseable current price
    reads as 0.0 and so gives ``100%``.
    """
    o, c = parse_price_compat(old), parse_price_compat(current)
    pct = ((o - c) / o * F.lit(100.0)).try_cast("long")
    text = F.concat(pct.cast("string"), F.lit("%"))
    return F.coalesce(F.when((o > c) & (o > 0), text), F.lit("N/A"))
