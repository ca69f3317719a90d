"""Address parsing with Spark regular expressions.

A Dutch postcode is four digits, one white-space character and two capital
letters. It is searched anywhere in the text, without word boundaries, so the
digits may be the tail of a longer number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesight.functions.columns import as_column

# Dutch postcode: four ASCII digits, one white-space character, two capitals.
POSTCODE_PATTERN = r"\d{4}\s[A-Z]{2}"

# Expected address layout at the start of the text: street of ASCII letters,
# digits and spaces, a comma, the house number, a comma, then the postcode.
ADDRESS_FORMAT_PATTERN = r"^[A-Za-z0-9 ]+,\s*\d+,\s*\d{4}\s[A-Z]{2}"


def postcode(address: str | Column, pattern: str = POSTCODE_PATTERN) -> Column:
    """First postcode in the address; ``''`` if none; NULL for a NULL address."""
    return F.regexp_extract(as_column(address), f"({pattern})", 1)


def street_part(address: str | Column, pattern: str = POSTCODE_PATTERN) -> Column:
    """The address with every postcode deleted and the punctuation tidied.

    Steps, in order: delete every postcode; turn each comma, optional white
    space, comma into one comma (one left-to-right pass); drop a leading comma
    and the white space after it; drop white space followed by a final comma;
    trim spaces at both ends. The trim comes last, so a comma that was
    followed by a space before the postcode was deleted survives:
    ``Veldkade, 12, 3456 GH`` gives ``Veldkade, 12,``.
    """
    text = F.regexp_replace(as_column(address), pattern, "")
    text = F.regexp_replace(text, r",\s*,", ",")
    text = F.regexp_replace(text, r"^,\s*", "")
    text = F.regexp_replace(text, r"\s*,$", "")
    return F.trim(text)


def has_address_format(address: str | Column, pattern: str = ADDRESS_FORMAT_PATTERN) -> Column:
    """True when the address matches the layout pattern; NULL for NULL."""
    return as_column(address).rlike(pattern)


def split_address(
    df: DataFrame,
    address: str = "address",
    zip_name: str = "zip_code",
    street_name: str = "street_address",
    pattern: str = POSTCODE_PATTERN,
) -> DataFrame:
    """Append the postcode, then the street part, passing every column through."""
    return df.withColumns(
        {zip_name: postcode(address, pattern), street_name: street_part(address, pattern)}
    )
