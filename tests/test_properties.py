"""Generated inputs: expressions agree with plain Python statements of the same rules."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from telesight.functions.address import has_address_format, postcode, street_part
from telesight.functions.ratios import percent_text, safe_ratio

POSTCODE = re.compile(r"\d{4}\s[A-Z]{2}", re.ASCII)
LAYOUT = re.compile(r"^[A-Za-z0-9 ]+,\s*\d+,\s*\d{4}\s[A-Z]{2}", re.ASCII)


def python_street(address: str) -> str:
    text = POSTCODE.sub("", address)
    text = re.sub(r",\s*,", ",", text, flags=re.ASCII)
    text = re.sub(r"^,\s*", "", text, flags=re.ASCII)
    text = re.sub(r"\s*,$", "", text, flags=re.ASCII)
    return text.strip(" ")


def python_postcode(address: str) -> str:
    m = POSTCODE.search(address)
    return m.group(0) if m else ""


def python_percent(num: int, den: int) -> str | None:
    if den == 0:
        return None
    value = Decimal(num / den * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
    return f"{value:,}%"


# Address-like text: letters, digits, spaces, commas, tabs, dots and hyphens, no line breaks.
address_text = st.text(alphabet="ABCDEFGHXYZabcxyz0123456789 ,,,\t.-", max_size=40)
slow = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@slow
@given(st.lists(address_text, min_size=1, max_size=200))
def test_address_parsing_agrees_with_python(spark, addresses):
    df = spark.createDataFrame([(a,) for a in addresses], "address string")
    got = df.select(
        street_part("address").alias("s"), postcode("address").alias("z"), has_address_format("address").alias("ok")
    ).collect()
    want = [(python_street(a), python_postcode(a), bool(LAYOUT.match(a))) for a in addresses]
    assert [tuple(r) for r in got] == want


@slow
@given(st.lists(st.tuples(st.integers(-2000, 2000), st.integers(-400, 400)), min_size=1, max_size=300))
def test_percent_text_agrees_with_exact_decimal_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "n int, d int")
    got = [r.t for r in df.select(percent_text(safe_ratio("n", "d")).alias("t")).collect()]
    assert got == [python_percent(n, d) for n, d in pairs]


def _csv_field(draw_text: str, quoted: bool) -> str:
    return '"' + draw_text.replace('"', '""') + '"' if quoted else draw_text


plain_text = st.text(alphabet="abcXYZ019 -.", max_size=8)
quoted_text = st.text(alphabet='abc019 ,"', max_size=8)
number_text = st.one_of(
    st.integers(-(2**40), 2**40).map(str),
    st.sampled_from(["", " 12 ", "n/a", "1.5", "-0", "99999999999999999999", "3e2", "twelve"]),
)


@st.composite
def delivered_line(draw):
    fields = []
    for kind in ("number", "text", "text", "number"):
        if kind == "number":
            fields.append(draw(number_text))
        elif draw(st.booleans()):
            fields.append(_csv_field(draw(quoted_text), True))
        else:
            fields.append(draw(plain_text))
    width = draw(st.integers(1, 6))
    fields = (fields + ["extra", "more"])[:width]
    line = ",".join(fields)
    if draw(st.booleans()):
        line += "\r"
    return line
