"""Scalar column expressions used by the vault and the marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country names that count as the home country (exact text comparison).
HOME_COUNTRIES = ("Россия", "Российская Федерация")

# Monthly official income cuts of the dashboard's income bands, in roubles:
# above the upper cut is 'high', above the lower cut 'medium', else 'low'.
INCOME_BAND_UPPER = 543101
INCOME_BAND_LOWER = 156730

# An area is readable when it is digits with at most one dot and at least one
# digit: '45', '45.5', '.5' and '5.' are readable; '45,5', '1.2.3', '.' are not.
READABLE_AREA_PATTERN = r"\A(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"

# Household-member texts of the asset feeds and the role each one means.
# Comparison is made after trimming and lower-casing.  The first spouse
# spelling has a Latin 'a', the second a Cyrillic 'а'.
FAMILY_ROLES = {
    "чиновник": "official",
    "супруг(a)": "spouse",
    "супруг(а)": "spouse",
    "супруга": "spouse",
    "ребенок": "child",
    "несовершеннолетний ребенок": "child",
}


_QUOTED = r"""(?:"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')"""
# Whole text is a JSON array whose elements are all quoted strings.
STRING_ARRAY_PATTERN = (r"\A\s*\[\s*(?:" + _QUOTED + r"\s*(?:,\s*" + _QUOTED
                        + r"\s*)*)?\]\s*\z")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_foreign(country: str | Column, home: Sequence[str] = HOME_COUNTRIES) -> Column:
    """True when the country is present and is none of the home names."""
    c = _col(country)
    return c.isNotNull() & ~c.isin(*home)


def income_band(value: str | Column, upper: float | Column = INCOME_BAND_UPPER,
                lower: float | Column = INCOME_BAND_LOWER) -> Column:
    """'high' above ``upper``, 'medium' above ``lower``, else (NULL too) 'low'.

    The cuts may be numbers or columns (per-group cuts).
    """
    v = _col(value)
    hi = upper if isinstance(upper, Column) else F.lit(upper)
    lo = lower if isinstance(lower, Column) else F.lit(lower)
    return (F.when(v > hi, F.lit("high"))
            .when(v > lo, F.lit("medium"))
            .otherwise(F.lit("low")))


def is_readable_area(text: str | Column) -> Column:
    """True when the area text is a plain decimal number (NULL gives false)."""
    return F.coalesce(_col(text).rlike(READABLE_AREA_PATTERN), F.lit(False))


def parse_area(text: str | Column, precision: int = 18, scale: int = 4) -> Column:
    """Area text as ``decimal(precision, scale)``, rounded half up; unreadable gives 0."""
    t = _col(text)
    dec = f"decimal({precision},{scale})"
    return F.coalesce(
        F.when(is_readable_area(t), t.try_cast(dec)),
        F.lit(0).cast(dec))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double when ``den`` is positive, else 0.0 (NULL stays NULL)."""
    n, d = _col(num), _col(den)
    return (F.when(d > 0, n.cast("double") / d.cast("double"))
            .when(d.isNotNull(), F.lit(0.0)))


def positive_flag(value: str | Column) -> Column:
    """1 when the value is positive, 0 otherwise, as a tinyint."""
    v = _col(value)
    return F.when(v > 0, F.lit(1)).when(v.isNotNull(), F.lit(0)).cast("tinyint")


def family_role(family: str | Column) -> Column:
    """Normalised household role ('official', 'spouse', 'child') or NULL."""
    norm = F.lower(F.regexp_replace(_col(family), r"^\s+|\s+$", ""))
    expr = None
    for text, role in FAMILY_ROLES.items():
        expr = (F.when(norm == text, F.lit(role)) if expr is None
                else expr.when(norm == text, F.lit(role)))
    return expr


def parse_json_list(text: str | Column) -> Column:
    """A JSON array of strings as ``array<string>``; anything else gives NULL.

    Single-quoted strings are accepted.  Arrays holding non-string elements
    (numbers, objects, nulls) give NULL.
    """
    t = _col(text)
    parsed = F.from_json(t, "array<string>",
                         {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    # from_json would also turn numbers and objects into text, so the raw
    # text must first have the shape of an array of quoted strings.
    return F.when(t.rlike(STRING_ARRAY_PATTERN), parsed)


def split_key_part(key: str | Column, part: str, sep: str = "|") -> Column:
    """Part of a ``tag|descriptor|year`` key: 'tag', 'descriptor' or 'year'.

    The descriptor is everything between the first and the last separator,
    so a descriptor holding the separator stays whole.
    """
    k = _col(key)
    first = F.instr(k, sep)
    last = F.length(k) - F.locate(sep, F.reverse(k)) + 1
    if part == "tag":
        return F.when(first > 0, F.substring_index(k, sep, 1))
    if part == "year":
        return F.when(first > 0, F.substring_index(k, sep, -1))
    if part == "descriptor":
        return F.when(last > first, k.substr(first + 1, last - first - 1))
    raise ValueError(f"unknown key part {part!r}")
