"""Extraction from hand-built listing pages (all markup below is made up for the tests)."""

import datetime as dt


from offerline.operators import extract as X
from offerline.operators.html import parse_html, selector

PROFILE_DDL = (
    "retailer string, style string, base_url string, search_url_template string, space_code string, "
    "card_selectors array<string>, title_selectors array<string>, price_selectors array<string>, "
    "old_price_selectors array<string>, link_selectors array<string>, examine_cap int, keep_cap int, "
    "aliases array<string>, currency string, active boolean"
)
GROUPED = (
    "Gridshop", "grouped", "https://grid.example", "https://grid.example/s?q={query}", "+",
    ["div.product-tile", "li.result-item"], ["a.tile-link", "h2.tile-name"], [".price"],
    [".price-was .price", ".price-old"], None, 5, 5, ["grid"], "EGP", True,
)
RANKED = (
    "Rankmart", "ranked", "https://rank.example", "https://rank.example/s?q={query}", "%20",
    ['div[data-card="product"]', "div.item-box"], ["h3", "h2", ".name", '[class*="title"]', "a"],
    [".amount", '[class*="price"]', "strong"], None, ['a[href*="/"]', "a"], 10, 5, ["rank"], "EGP", True,
)
PAGE_DDL = "page_id long, run_id long, retailer string, query string, url string, fetched_at timestamp, http_status int, html string"


def _pages(spark, pages):
    now = dt.datetime(2026, 1, 1)
    rows = [(i, 1, r, "q", "u", now, 200, h) for i, (r, h) in enumerate(pages, start=1)]
    return spark.createDataFrame(rows, PAGE_DDL)


def _offers(spark, pages, capped=True):
    prof = spark.createDataFrame([GROUPED, RANKED], PROFILE_DDL)
    joined = X.pages_with_profiles(_pages(spark, pages), prof, exact=False)
    offers = X.validated_offers(X.card_fields(joined, examine=capped))
    if capped:
        return X.cap_per_page(offers).orderBy("page_id", "position").collect()
    return offers.filter("valid").orderBy("page_id", "position").collect()


def grouped_card(title='<a class="tile-link" href="/p/1">Air Fryer 4L</a>', prices=None):
    prices = prices if prices is not None else (
        '<span class="price">EGP 1,200.00</span><span class="price-was"><span class="price">EGP 1,500.00</span></span>'
    )
    return f'<div class="product-tile">{title}{prices}</div>'


def test_grouped_card_as_shown(spark):
    [o] = _offers(spark, [("Gridshop", grouped_card())])
    assert (o.item, o.price, o.original_price, o.url, o.discount) == (
        "Air Fryer 4L", "1,200.00", "1,500.00", "https://grid.example/p/1", "20%"
    )


def test_grouped_old_price_first_is_not_taken_as_current(spark):
    prices = '<span class="price-was"><span class="price">EGP 1,500.00</span></span><span class="price">EGP 1,200.00</span>'
    [o] = _offers(spark, [("Gridshop", grouped_card(prices=prices))])
    assert (o.price, o.discount) == ("1,200.00", "20%")


def test_grouped_title_fragments_keep_spaces(spark):
    title = '<a class="tile-link" href="/p/1">Air <b>Fryer</b></a>'
    [o] = _offers(spark, [("Gridshop", grouped_card(title=title))])
    assert o.item == "Air Fryer"


def test_grouped_validity_and_caps(spark):
    cards = [
        grouped_card(),
        grouped_card(title='<a class="tile-link" href="/p/2">TV</a>'),
        grouped_card(title='<a class="tile-link" href="/p/3">Fan</a>'),
        grouped_card(prices=""),
        grouped_card(),
        grouped_card(),
    ]
    offers = _offers(spark, [("Gridshop", "".join(cards))])
    # examine 5 cards: #2 (2-letter title) and #4 (no price) are invalid -> 3 offers
    assert [o.position for o in offers] == [1, 3, 5]
    assert offers[1].item == "Fan"


def ranked_card(body, cls='data-card="product"'):
    return f"<div {cls}>{body}</div>"


def test_ranked_priority_and_link(spark):
    card = ranked_card('<h2>Second choice</h2><h3>First choice</h3><span class="amount">EGP 999</span><a href="/x">view</a>')
    [o] = _offers(spark, [("Rankmart", card)])
    assert (o.item, o.price, o.url, o.discount) == ("First choice", "999", "https://rank.example/x", "N/A")


def test_ranked_rejects_short_title_and_priceless_cards(spark):
    cards = [
        ranked_card('<h3>TV</h3><span class="amount">EGP 999</span>'),
        ranked_card('<h3>Good Title</h3><span class="amount">Out of stock</span>'),
        ranked_card('<h3>Linkless Fryer</h3><span class="amount">EGP 5</span>'),
    ]
    offers = _offers(spark, [("Rankmart", "".join(cards))])
    assert [(o.item, o.url) for o in offers] == [("Linkless Fryer", "")]


def test_ranked_backup_selector_and_caps(spark):
    valid = ranked_card('<h3>Valid Title</h3><span class="amount">EGP 10</span><a href="/v">v</a>', cls='class="item-box"')
    invalid = ranked_card("<h3>TV</h3>", cls='class="item-box"')
    assert len(_offers(spark, [("Rankmart", valid * 12)])) == 5
    assert len(_offers(spark, [("Rankmart", invalid * 7 + valid * 5)])) == 3
    assert len(_offers(spark, [("Rankmart", valid * 12)], capped=False)) == 12


def test_page_card_counts_ignore_scripts_comments_and_cut_tags(spark):
    html = (
        "<script>var s='<div class=\"product-tile\">';</script><!-- <div class=\"product-tile\"> -->"
        + grouped_card() + '<li class="result-item">x</li><div class="product-tile'
    )
    prof = spark.createDataFrame([GROUPED, RANKED], PROFILE_DDL)
    joined = X.pages_with_profiles(_pages(spark, [("Gridshop", html), ("Gridshop", "<p>nothing</p>"), ("Rankmart", ranked_card("", cls='class="item-box"'))]), prof)
    rows = {r.page_id: r for r in X.page_card_summary(joined).collect()}
    assert (rows[1].winning_rank, rows[1].cards) == (1, 1)
    assert (rows[2].winning_rank, rows[2].cards) == (None, 0)
    assert (rows[3].winning_rank, rows[3].cards) == (2, 1)


def test_selector_forms():
    _, els = parse_html('<div class="a b" data-x="Yes"><span title="big price">1</span><a HREF="/p">x</a></div>')
    div, span, a = els
    assert selector("div.a.b").matches(div) and not selector("div.c").matches(div)
    assert selector('[data-x="Yes"]').matches(div) and not selector('[data-x="yes"]').matches(div)
    assert selector('[title*="price"]').matches(span)
    assert selector("div span").matches(span) and not selector("a span").matches(span)
    assert selector("h1, a").matches(a) and a.attrs["href"] == "/p"


def _compat_offers(spark, pages):
    prof = spark.createDataFrame([GROUPED, RANKED], PROFILE_DDL)
    joined = X.pages_with_profiles(_pages(spark, pages), prof, exact=False)
    return X.card_fields(joined, compat=True).orderBy("page_id", "position").collect()


def test_compat_readings_keep_the_collector_quirks(spark):
    prices = '<span class="price-was"><span class="price">EGP 1,500.00</span></span><span class="price">EGP 1,200.00</span>'
    title = '<a class="tile-link" href="/p/1">Air <b>Fryer</b></a>'
    [g] = _compat_offers(spark, [("Gridshop", grouped_card(title=title, prices=prices))])
    assert (g.title, g.price_text) == ("AirFryer", "EGP 1,500.00")
    [r] = _compat_offers(spark, [("Rankmart", ranked_card('<h3>TV</h3><span class="amount">Out of stock</span>'))])
    assert (r.title, r.price_text) == ("TV", "Out of stock")


def test_price_without_digit_is_no_price(spark):
    cards = grouped_card(prices='<span class="price">L.E.</span>') + grouped_card()
    assert [o.position for o in _offers(spark, [("Gridshop", cards)])] == [2]


def test_unsupported_selectors_cost_only_their_own_profile(spark):
    broken = list(RANKED)
    broken[6] = ["h3:hover >> x"]
    prof = spark.createDataFrame([GROUPED, tuple(broken)], PROFILE_DDL)
    card = ranked_card('<h3>Good Title</h3><span class="amount">EGP 5</span>')
    pages = _pages(spark, [("Gridshop", grouped_card()), ("Rankmart", card)])
    rows = X.page_audit(pages, prof).filter("position > 0").collect()
    assert {(r.retailer, r.reason) for r in rows} == {("Gridshop", None), ("Rankmart", "no_title")}


def test_audit_gives_every_page_and_card_its_reason(spark):
    prof = spark.createDataFrame([GROUPED, RANKED], PROFILE_DDL)
    cards = grouped_card() + grouped_card(prices="") + grouped_card(title="") + grouped_card(title="", prices="")
    pages = _pages(
        spark, [("Gridshop", cards), ("Gridshop", None), ("grid", grouped_card()), ("Gridshop", "<p>none</p>"), ("Rankmart", "")]
    ).selectExpr("*", "if(page_id = 5, 503, 200) AS code").drop("http_status").withColumnRenamed("code", "http_status")
    got = {(r.page_id, r.position): (r.cards, r.reason) for r in X.page_audit(pages, prof).collect()}
    assert got == {
        (1, 0): (4, None), (1, 1): (None, None), (1, 2): (None, "no_price"), (1, 3): (None, "no_title"), (1, 4): (None, "no_title"),
        (2, 0): (0, "not_fetched"), (3, 0): (0, "unknown_retailer"), (4, 0): (0, "no_cards"), (5, 0): (0, "http_error"),
    }


def test_pages_are_read_a_few_at_a_time():
    """However many pages come in one batch, only a few are held as text and trees."""
    import pyarrow as pa

    from offerline.operators import extract as X

    page = {"page_id": 1, "html": "<p class='c'>x</p>", "card_selectors": [".c"]}
    out = list(X._cards([pa.RecordBatch.from_pylist([page] * 100)]))
    assert sum(b.num_rows for b in out) == 100
    assert max(b.num_rows for b in out) <= 16


def test_pages_of_one_row_group_are_spread_over_all_cores(spark, tmp_path):
    """A file split by bytes has many partitions, though one task reads all rows of its only row group."""
    from pyspark.sql import functions as F

    from offerline.operators.partitioning import spread_for_cpu

    spark.range(4000).select("id", F.sha2(F.col("id").cast("string"), 512).alias("html")).coalesce(1).write.parquet(str(tmp_path / "p"))
    size, opened = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = {key: spark.conf.get(key) for key in (size, opened)}
    try:
        spark.conf.set(size, "4096")
        spark.conf.set(opened, "0")
        pages = spark.read.parquet(str(tmp_path / "p"))
        assert pages.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
        rows = [r["count"] for r in spread_for_cpu(pages).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(rows) == 4000 and len(rows) >= spark.sparkContext.defaultParallelism
    assert max(rows) <= 2 * min(rows) + 8
