"""Display and text column expressions for deals, cards and offers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A discount text: optional edge white space, digits with an optional
# fraction, an optional trailing '%'.
DISCOUNT_PATTERN = r"^\s*([0-9]+(?:\.[0-9]+)?)%?\s*$"


def discount_text_number(c) -> Column:
    """The number part of a discount text ('20%', '20', '20.0'), or NULL."""
    num = F.regexp_extract(_col(c), DISCOUNT_PATTERN, 1)
    return F.when(num != "", num)


def discount_number(c) -> Column:
    """:func:`discount_value` as an exact decimal, for comparing scores without rounding."""
    return discount_text_number(c).try_cast("decimal(24,10)")


def discount_value(c) -> Column:
    """Numeric discount of a snapshot or message discount text.

    Accepts both the older ``"20%"`` form and the newer bare ``20`` /
    ``20.0``; anything else (``N/A``, null, other text) is NULL.
    """
    return discount_text_number(c).try_cast("double")


def discount_whole_text(c) -> Column:
    """The integer part of a discount text as digits, without leading zeros."""
    whole = F.regexp_extract(discount_text_number(c), r"^([0-9]+)", 1)
    return F.regexp_replace(whole, "^0+(?=[0-9])", "")


def category_label(c) -> Column:
    """Display label of a category code: 'smart_TV' -> 'Smart TV'.

    Splits on '_', upper-cases each piece's first character, leaves the rest
    (so it is not ``initcap``) and joins with single spaces.
    """
    pieces = F.split(_col(c), "_", -1)
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.array_join(capped, " ")


def deal_description(category, discount) -> Column:
    """'<category with spaces> • <whole discount>% off', or the category alone.

    ``discount`` is the raw discount text; with no numeric discount the
    description is the category text with underscores replaced.
    """
    cat = F.regexp_replace(_col(category), "_", " ")
    whole = discount_whole_text(discount)
    return F.when(
        discount_text_number(discount).isNotNull(),
        F.concat(cat, F.lit(" • "), whole, F.lit("% off")),
    ).otherwise(cat)


def price_label(price, currency) -> Column:
    """'1299.50 EGP': two decimals, half up, no grouping, then the currency.

    The double is rounded on its shortest decimal text, so 1.005 gives 1.01.
    """
    amount = _col(price).try_cast("decimal(38,2)").cast("string")
    return F.when(_col(price).isNotNull(), F.concat(amount, F.lit(" "), _col(currency)))


def cut(c, n: int) -> Column:
    """The first ``n`` Unicode code points of a text; nulls stay null."""
    return F.substring(_col(c), 1, n)


TITLE_LIMIT = 200
URL_LIMIT = 500


def limit_title(c) -> Column:
    """Cut a title to 200 code points."""
    return cut(c, TITLE_LIMIT)


def limit_url(c) -> Column:
    """Cut a link to 500 code points."""
    return cut(c, URL_LIMIT)


def is_blank(c) -> Column:
    """Empty or only (Unicode) white space."""
    return F.regexp_like(_col(c), F.lit(r"(?U)^\s*$"))


def normalized_key(c) -> Column:
    """Trimmed, lower-cased text used to match retailer names and aliases."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))
