"""Spark side of offer extraction from stored listing pages.

Pages are joined to their retailer profile (a small, size-checked
broadcast), then one Arrow-batched Python pass per partition parses each
page once and emits card rows.  Everything after parsing - caps, validity,
price cleaning, discounts, link resolution - is column expressions.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerline.operators import html as _html
from offerline.operators.html import grouped_fields, page_cards, ranked_fields

from offerline.functions.prices import clean_price_text, discount_percent
from offerline.functions.text import limit_title
from offerline.operators.catalog import profile_names
from offerline.operators.joins import bounded_broadcast
from offerline.operators.offers import resolve_link
from offerline.operators.partitioning import spread_for_cpu

PROFILE_COLUMNS = [
    "style",
    "base_url",
    "card_selectors",
    "title_selectors",
    "price_selectors",
    "old_price_selectors",
    "link_selectors",
    "examine_cap",
    "keep_cap",
]

PAGE_SUMMARY_SCHEMA = "page_id long, retailer string, winning_rank int, cards int"
CARD_SCHEMA = "page_id long, position int, selector string"
FIELD_SCHEMA = (
    "page_id long, run_id long, retailer string, style string, base_url string, keep_cap int, "
    "position int, title string, price_text string, old_price_text string, link string"
)
# With page rows: each page also gives a row at position 0 with its number of cards.
AUDIT_SCHEMA = FIELD_SCHEMA + ", cards int, no_cards_reason string"
_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def _arrow_schema(ddl: str) -> pa.Schema:
    fields = [part.strip().split() for part in ddl.split(",")]
    return pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in fields])


_SUMMARY_ARROW = _arrow_schema(PAGE_SUMMARY_SCHEMA)
_CARD_ARROW = _arrow_schema(CARD_SCHEMA)
_FIELD_ARROW = _arrow_schema(FIELD_SCHEMA)
_AUDIT_ARROW = _arrow_schema(AUDIT_SCHEMA)


def pages_with_profiles(pages: DataFrame, profiles: DataFrame, exact: bool = True) -> DataFrame:
    """Pages with html joined to their profile.

    Parsing HTML is the costly step, so pages are spread over all cores first.

    ``exact`` matches the page's retailer to a profile name exactly;
    otherwise by name or alias after trimming and ignoring case.
    """
    p = profiles.select(F.col("retailer").alias("profile_retailer"), *PROFILE_COLUMNS)
    pages = spread_for_cpu(pages.filter(F.col("html").isNotNull()))
    if exact:
        return pages.join(bounded_broadcast(p), pages["retailer"] == p["profile_retailer"])
    names = profile_names(profiles).join(p, "profile_retailer")
    lookup = bounded_broadcast(names)
    key = F.lower(F.regexp_replace(pages["retailer"], r"(?U)^\s+|\s+$", ""))
    return pages.join(lookup, key == lookup["name_key"]).drop("name_key")


def _ship_by_value() -> None:
    """Pickle the HTML pass and its helpers by value.

    Executors then need no installed copy of this package for the Arrow
    pass; on a cluster that ships the package anyway this costs nothing.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(_html)


def _few_pages(batches, pages: int = 16):
    """The same pages in small batches, since their text and trees take many times the room of their markup."""
    for batch in batches:
        for at in range(0, batch.num_rows, pages):
            yield batch.slice(at, pages)


def _summaries(batches):
    for batch in _few_pages(batches):
        d = batch.to_pydict()
        out = {"page_id": [], "retailer": [], "winning_rank": [], "cards": []}
        for i in range(batch.num_rows):
            rank, _, n, _ = page_cards(d["html"][i], d["card_selectors"][i], 0)
            out["page_id"].append(d["page_id"][i])
            out["retailer"].append(d["retailer"][i])
            out["winning_rank"].append(rank)
            out["cards"].append(n)
        yield pa.RecordBatch.from_pydict(out, schema=_SUMMARY_ARROW)


def _cards(batches):
    for batch in _few_pages(batches):
        d = batch.to_pydict()
        out = {"page_id": [], "position": [], "selector": []}
        for i in range(batch.num_rows):
            _, text, _, cards = page_cards(d["html"][i], d["card_selectors"][i])
            for pos in range(1, len(cards) + 1):
                out["page_id"].append(d["page_id"][i])
                out["position"].append(pos)
                out["selector"].append(text)
        yield pa.RecordBatch.from_pydict(out, schema=_CARD_ARROW)


def _fields_pass(compat: bool = False, page_rows: bool = False):
    def run(batches):
        return _fields(batches, compat, page_rows)

    return run


def _fields(batches, compat, page_rows):
    keys = ["page_id", "run_id", "retailer", "style", "base_url", "keep_cap"]
    schema = _AUDIT_ARROW if page_rows else _FIELD_ARROW
    for batch in _few_pages(batches):
        d = batch.to_pydict()
        out = {name: [] for name in schema.names}
        for i in range(batch.num_rows):
            _, _, found, cards = page_cards(d["html"][i], d["card_selectors"][i], d["examine_cap"][i])
            if page_rows:
                page = {k: d[k][i] for k in keys} | {"position": 0, "cards": found}
                page["no_cards_reason"] = None if found else d["no_cards_reason"][i]
                for name, values in out.items():
                    values.append(page.get(name))
            for pos, card in enumerate(cards, start=1):
                if d["style"][i] == "grouped":
                    f = grouped_fields(
                        card, d["title_selectors"][i], d["price_selectors"][i], d["old_price_selectors"][i], compat
                    )
                else:
                    f = ranked_fields(
                        card, d["title_selectors"][i], d["price_selectors"][i], d["link_selectors"][i], compat
                    )
                for k in keys:
                    out[k].append(d[k][i])
                out["position"].append(pos)
                for k, v in f.items():
                    out[k].append(v)
                if page_rows:
                    out["cards"].append(None)
                    out["no_cards_reason"].append(None)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def page_card_summary(joined: DataFrame) -> DataFrame:
    """One row per page: winning selector rank and its number of matched cards."""
    cols = joined.select("page_id", F.col("profile_retailer").alias("retailer"), "html", "card_selectors")
    _ship_by_value()
    return cols.mapInArrow(_summaries, PAGE_SUMMARY_SCHEMA)


def matched_cards(joined: DataFrame) -> DataFrame:
    """One row per element the winning card selector matches, in document order."""
    cols = joined.select("page_id", "html", "card_selectors")
    _ship_by_value()
    return cols.mapInArrow(_cards, CARD_SCHEMA)


def card_fields(joined: DataFrame, examine: bool = True, compat: bool = False) -> DataFrame:
    """Raw fields of each page's cards: the first ``examine_cap``, or all.

    ``compat`` reproduces the collector's original field readings.
    """
    cap = F.col("examine_cap") if examine else F.lit(None).cast("int")
    cols = joined.select(
        "page_id", "run_id", F.col("profile_retailer").alias("retailer"), "html",
        *[c for c in PROFILE_COLUMNS if c != "examine_cap"], cap.alias("examine_cap"),
    )
    _ship_by_value()
    return cols.mapInArrow(_fields_pass(compat), FIELD_SCHEMA)


def page_audit(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every page and every examined card, with why it gave nothing.

    One row per page at position 0, with its number of ``cards`` before any
    cap, and one per card up to the examine cap.  ``reason`` is null where
    there were cards or the card is an offer.  Each page is parsed once.
    """
    p = profiles.select(F.col("retailer").alias("profile_retailer"), *PROFILE_COLUMNS)
    joined = spread_for_cpu(pages).join(
        bounded_broadcast(p), pages["retailer"] == p["profile_retailer"], "left"
    )
    reason = (
        F.when(F.col("html").isNull(), "not_fetched")
        .when(F.col("profile_retailer").isNull(), "unknown_retailer")
        .when(F.col("http_status") != 200, "http_error")
        .otherwise("no_cards")
    )
    cols = joined.select("page_id", "run_id", "retailer", "html", *PROFILE_COLUMNS, reason.alias("no_cards_reason"))
    _ship_by_value()
    rows = cols.mapInArrow(_fields_pass(page_rows=True), AUDIT_SCHEMA)
    return rows.select(
        "page_id",
        "run_id",
        "retailer",
        "position",
        "keep_cap",
        "cards",
        F.when(F.col("position") == 0, F.col("no_cards_reason")).otherwise(card_fault()).alias("reason"),
    )


def card_fault() -> Column:
    """Why a card is no offer: ``no_title``, ``no_price``, or null for a good card."""
    price_ok = F.coalesce(F.col("price_text").rlike(r"\p{Nd}"), F.lit(False))
    return F.when(~_title_ok(), "no_title").when(~price_ok, "no_price")


def _title_ok() -> Column:
    length = F.char_length(F.col("title"))
    return F.when(F.col("style") == "grouped", length >= 3).otherwise(length > 3) & F.col("title").isNotNull()


def validated_offers(cards: DataFrame) -> DataFrame:
    """Cards -> offers: clean prices, discount, absolute link and validity.

    Grouped cards need a title of at least 3 characters, ranked cards a
    longer one, and both a price text holding a digit.  Titles and links are
    cut to the lengths a deal message allows.  The discount is derived from
    the old price where the style has one.
    """
    price = clean_price_text("price_text")
    old = F.when(F.col("old_price_text").isNotNull(), clean_price_text("old_price_text"))
    pct = discount_percent(old, price)
    return cards.select(
        "page_id",
        "run_id",
        "retailer",
        "position",
        "keep_cap",
        limit_title("title").alias("item"),
        price.alias("price"),
        old.alias("original_price"),
        F.coalesce(resolve_link(F.col("link"), F.col("base_url")), F.lit("")).alias("url"),
        F.coalesce(F.concat(pct.cast("string"), F.lit("%")), F.lit("N/A")).alias("discount"),
        card_fault().isNull().alias("valid"),
    )


def cap_per_page(offers: DataFrame) -> DataFrame:
    """Keep the first ``keep_cap`` valid offers of each page (cards were already
    limited to the first ``examine_cap``, so invalid cards use up that cap)."""
    w = Window.partitionBy("page_id").orderBy("position")
    kept = offers.filter(F.col("valid")).withColumn("_k", F.row_number().over(w))
    return kept.filter(F.col("_k") <= F.col("keep_cap")).drop("_k", "valid", "keep_cap")
