"""Edge vectors for the column functions, in default and compat modes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from offerline.functions import prices as P
from offerline.functions import text as X
from offerline.operators.offers import resolve_link

PRICE_VECTORS = [
    # text, compat, default
    ("EGP 1,299.00", 1299.0, 1299.0),
    ("EGP 1,299", 1.299, 1299.0),
    ("1.299,50", 1299.5, 1299.5),
    ("1,234,567", 1234.567, 1234567.0),
    ("12,5", 12.5, 12.5),
    ("1 299", 1299.0, 1299.0),
    ("2,499 L.E.", 2499.0, 2499.0),
    ("99.99 L.E.", 9999.0, 99.99),
    ("L.E. 500", 0.5, 500.0),
    ("-5", 5.0, 5.0),
    ("100 - 200", 100200.0, 100.0),
    ("١٢٩٩", 1299.0, 1299.0),
    ("1 299", 1299.0, 1299.0),
    (".", 0.0, None),
    ("Out of stock", 0.0, None),
    ("N/A", 0.0, None),
    ("", 0.0, None),
    (None, 0.0, None),
]


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_parse_price_default_and_compat(spark):
    rows = [(t,) for t, _, _ in PRICE_VECTORS]
    default = _one(spark, rows, "p string", P.parse_price("p"))
    compat = _one(spark, rows, "p string", P.parse_price_compat("p"))
    assert default == [d for _, _, d in PRICE_VECTORS]
    assert compat == [c for _, c, _ in PRICE_VECTORS]


DISCOUNT_VECTORS = [
    # old, current, compat, default
    ("100", "80", "20%", 20),
    ("100", "71", "28%", 29),
    ("1000", "999", "0%", 0),
    ("100", "100", "N/A", None),
    ("100", "120", "N/A", None),
    ("100", "N/A", "100%", None),
    ("1,200", "900", "N/A", 25),
    (None, "900", "N/A", None),
]


def test_discount_percent_default_and_compat(spark):
    df = spark.createDataFrame([(o, c) for o, c, _, _ in DISCOUNT_VECTORS], "o string, c string")
    got = df.select(P.discount_percent_compat("o", "c"), P.discount_percent("o", "c")).collect()
    assert [tuple(r) for r in got] == [(c, d) for _, _, c, d in DISCOUNT_VECTORS]


def test_discount_percent_is_exact_near_whole_percent(spark):
    # 3,000,001 -> 2,100,000.71 is 29.9999997%: it must floor to 29, not round to 30.
    got = _one(spark, [("3000001", "2100000.71")], "o string, c string", P.discount_percent("o", "c"))
    assert got == [29]


def test_clean_price_text(spark):
    rows = [("EGP 1,299.00",), ("Free",), ("L.E.",), ("2,499 L.E.",), (None,), ("  12  ",), ("١٢",)]
    assert _one(spark, rows, "p string", P.clean_price_text("p")) == [
        "1,299.00", "N/A", "..", "2,499 ..", "N/A", "12", "١٢"
    ]


def test_discount_value_forms(spark):
    rows = [("20%",), ("20",), ("20.0",), (" 35% ",), ("N/A",), (None,), ("20.%",), ("abc",), ("7.5",)]
    assert _one(spark, rows, "d string", X.discount_value("d")) == [20.0, 20.0, 20.0, 35.0, None, None, None, None, 7.5]


def test_category_label_keeps_inner_case(spark):
    rows = [("air_fryer",), ("smart_TV",), ("Smart_Tv",), ("a__b",), ("",)]
    assert _one(spark, rows, "c string", X.category_label("c")) == ["Air Fryer", "Smart TV", "Smart Tv", "A  B", ""]


def test_deal_description(spark):
    rows = [("air_fryer", "20%"), ("air_fryer", "20"), ("air_fryer", "20.0"), ("air_fryer", "N/A"), ("tv", "07.9")]
    got = _one(spark, rows, "c string, d string", X.deal_description("c", "d"))
    assert got == ["air fryer • 20% off", "air fryer • 20% off", "air fryer • 20% off", "air fryer", "tv • 7% off"]


def test_price_label_half_up_on_decimal_text(spark):
    rows = [(1299.5, "EGP"), (1.005, "EGP"), (0.0, "EGP"), (None, "EGP"), (12345678.9, "EGP")]
    got = _one(spark, rows, "p double, c string", X.price_label("p", "c"))
    assert got == ["1299.50 EGP", "1.01 EGP", "0.00 EGP", None, "12345678.90 EGP"]


def test_limit_fields_counts_code_points(spark):
    title = "😀" * 250
    got = spark.createDataFrame([(title,)], "t string").select(X.limit_title("t")).collect()[0][0]
    assert got == "😀" * 200


@pytest.mark.parametrize(
    "url,base,expected",
    [
        ("/x", "https://a.example", "https://a.example/x"),
        ("p/1", "https://a.example", "https://a.example/p/1"),
        ("//cdn.example/p", "https://a.example", "https://cdn.example/p"),
        ("http://b/c", "https://a.example", "http://b/c"),
        ("", "https://a.example", ""),
        (None, "https://a.example", None),
        ("/x", None, "/x"),
    ],
)
def test_resolve_link(spark, url, base, expected):
    got = _one(spark, [(url, base)], "u string, b string", resolve_link(F.col("u"), F.col("b")))
    assert got == [expected]


def test_resolve_link_compat_concatenates(spark):
    got = _one(spark, [("p/1", "https://a.example"), ("/x", "https://a.example")], "u string, b string",
               resolve_link(F.col("u"), F.col("b"), compat=True))
    assert got == ["https://a.examplep/1", "https://a.example/x"]
