"""Numeric column expressions: safe ratios, money rounding and percentage text.

All builders return plain Spark ``Column`` expressions, so they stay inside
whole-stage code generation and can be combined freely by callers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telesight.functions.columns import as_column


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; NULL on a zero or NULL divisor.

    Spark 4 runs with ANSI mode on, where ``/`` raises on a zero divisor, so
    the division goes through ``try_divide``. Integer inputs give a double.
    """
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator).cast("double"))


def round_amount(value: str | Column, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` decimals, keeping a double.

    Spark rounds a double on its shortest decimal form, so ``1.005`` becomes
    ``1.01`` rather than the ``1.0`` that binary rounding would give.
    """
    return F.round(as_column(value), scale)


def percent_text(ratio: str | Column, decimals: int = 2) -> Column:
    """Ratio times 100 as text with ``decimals`` places, thousands grouped, then ``%``.

    The ratio is multiplied after dividing, and ``format_number`` rounds the
    product's exact binary value half to even: 23/160 gives ``14.37%`` and
    1/32 gives ``3.12%``. A NULL ratio stays NULL.
    """
    return F.concat(F.format_number(as_column(ratio) * F.lit(100), decimals), F.lit("%"))
