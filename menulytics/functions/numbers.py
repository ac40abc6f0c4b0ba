"""Numeral and money parsing, rounding and guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from menulytics.functions.text import strip

# A plain decimal numeral: optional leading minus, digits with at most one point.
PLAIN_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(col: Column | str) -> Column:
    """The stripped text read as a plain decimal numeral, else null.

    Exponents, ``nan``, ``inf`` and words are rejected before casting, so the
    result is never NaN or infinite."""
    t = strip(_col(col))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_money(col: Column | str) -> Column:
    """An exported amount as a number: currency signs, whole currency codes in
    any case, white space and thousands commas removed, then read as a plain
    decimal numeral; anything else is null."""
    t = F.regexp_replace(_col(col), "[£$€]", "")
    t = F.regexp_replace(t, "(?i)GBP|USD|EUR", "")
    t = F.regexp_replace(t, r"\s", "")
    t = F.regexp_replace(t, ",", "")
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def round_half_even(col: Column | str, places: int = 0) -> Column:
    """Round half to even the way NumPy does: scale, round to the nearest even
    integer, scale back."""
    c = _col(col)
    if places == 0:
        return F.rint(c)
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def div0(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` when the denominator is above 0, else 0."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d > 0, F.try_divide(n.cast("double"), d.cast("double"))).otherwise(F.lit(0.0))


def ratio_or_one(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator``, with 1 as the divisor when it is not above 0."""
    n, d = _col(numerator), _col(denominator)
    return F.try_divide(n.cast("double"), F.when(d > 0, d.cast("double")).otherwise(F.lit(1.0)))


def quantile_by_size(values: Column, count: Column, cfg) -> Column:
    """Element of a ``percentile(x, [large, medium, small])`` result chosen by
    the number of items: the small-menu quantile under ``small_menu_items``,
    the medium one under ``medium_menu_items``, else the large one."""
    return (
        F.when(count < cfg.small_menu_items, F.element_at(values, 3))
        .when(count < cfg.medium_menu_items, F.element_at(values, 2))
        .otherwise(F.element_at(values, 1))
    )
