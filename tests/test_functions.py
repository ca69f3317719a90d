"""Column expressions: address parsing, ratios, percentages and rounding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from telesight.functions.address import has_address_format, postcode, split_address, street_part
from telesight.functions.ratios import percent_text, round_amount, safe_ratio

# (address, street_address, zip_code, format_ok); Dutch-style addresses made up for the test.
ADDRESS_CASES = [
    ("Turfsingel, 61, 9711 VK", "Turfsingel, 61,", "9711 VK", True),
    ("Pad, 9, 7314 PW, 8243 RT", "Pad, 9,", "7314 PW", True),
    ("6534 XL, Nijdam", "Nijdam", "6534 XL", False),
    ("Veldkade, 12, 3456 GH", "Veldkade, 12,", "3456 GH", True),
    ("Molenweg 4, 2345 KL, Oosterdam", "Molenweg 4, Oosterdam", "2345 KL", False),
    ("Hoflaan 98765 XYZ", "Hoflaan 9Z", "8765 XY", False),
    ("Brink, 7, 1234AB", "Brink, 7, 1234AB", "", False),
    ("Brink, 7,2345 KL", "Brink, 7", "2345 KL", True),
    ("Brink 7", "Brink 7", "", False),
    ("St. Kerklaan, 4, 1234 AB", "St. Kerklaan, 4,", "1234 AB", False),
    ("  Padded, 1, 1234 AB  ", "Padded, 1,", "1234 AB", True),
    ("Tab, 1, 1234\tAB", "Tab, 1,", "1234\tAB", True),
    ("Lower, 1, 1234 ab", "Lower, 1, 1234 ab", "", False),
    (None, None, None, None),
]


def test_address_parsing(spark):
    df = spark.createDataFrame([(a,) for a, *_ in ADDRESS_CASES], "address string")
    got = df.select(
        "address",
        street_part("address").alias("street"),
        postcode("address").alias("zip"),
        has_address_format("address").alias("ok"),
    ).collect()
    assert [tuple(r) for r in got] == [tuple(c) for c in ADDRESS_CASES]


def test_split_address_passes_columns_through(spark):
    df = spark.createDataFrame([(1, "x", "Molenweg, 12, 4321 ZX", 2.5)], "id bigint, name string, address string, v double")
    out = split_address(df)
    assert out.columns == ["id", "name", "address", "v", "zip_code", "street_address"]
    assert tuple(out.first()) == (1, "x", "Molenweg, 12, 4321 ZX", 2.5, "4321 ZX", "Molenweg, 12,")


@pytest.mark.parametrize(
    "num, den, ratio, text",
    [
        (23, 160, 23 / 160, "14.37%"),
        (1, 32, 1 / 32, "3.12%"),
        (25, 2, 12.5, "1,250.00%"),
        (5, -1, -5.0, "-500.00%"),
        (10, 1, 10.0, "1,000.00%"),
        (0, 5, 0.0, "0.00%"),
        (3, 0, None, None),
        (None, 4, None, None),
        (4, None, None, None),
    ],
)
def test_ratio_and_percent(spark, num, den, ratio, text):
    df = spark.createDataFrame([(num, den)], "n int, d int")
    row = df.select(safe_ratio("n", "d").alias("r"), percent_text(safe_ratio("n", "d")).alias("t")).first()
    assert row.r == ratio
    assert row.t == text


def test_safe_ratio_is_double_for_integers(spark):
    df = spark.createDataFrame([(1, 2)], "n bigint, d int")
    assert dict(df.select(safe_ratio("n", "d").alias("r")).dtypes)["r"] == "double"


@pytest.mark.parametrize(
    "value, rounded",
    [(1.005, 1.01), (-2.345, -2.35), (2.5, 2.5), (1234.5678, 1234.57), (0.004, 0.0), (None, None)],
)
def test_round_amount(spark, value, rounded):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(round_amount("x").alias("r")).first().r == rounded


def test_percent_rounds_half_even_on_binary_value(spark):
    # 0.03125 * 100 = 3.125 exactly: half to even gives 3.12; 0.14375 is below its decimal.
    df = spark.createDataFrame([(0.03125,), (0.14375,)], "r double")
    got = [r.t for r in df.select(percent_text(F.col("r")).alias("t")).collect()]
    assert got == ["3.12%", "14.37%"]
