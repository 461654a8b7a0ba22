"""Business keys and hash keys as native column expressions.

All of these stay inside the JVM (no Python UDF), so key derivation runs
in whole-stage generated code next to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a missing key part, so that a business key is never NULL.
MISSING_TOKEN = "nan"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_part(c: str | Column, missing: str = MISSING_TOKEN) -> Column:
    """Text of one key component: the value cast to string, or ``missing``.

    Integers print as digits and decimals keep their declared scale
    (``1234.50``), so keys are stable across engines and partitionings.
    """
    return F.coalesce(_col(c).cast("string"), F.lit(missing))


def business_key(cols: Sequence[str | Column], sep: str = "_",
                 missing: str = MISSING_TOKEN) -> Column:
    """Join the texts of ``cols`` with ``sep``; missing parts become ``missing``."""
    return F.concat_ws(sep, *[key_part(c, missing) for c in cols])


def hash_key(c: str | Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 text; NULL stays NULL."""
    return F.sha2(_col(c).cast("string"), 256)


def link_hash(first: str | Column, second: str | Column) -> Column:
    """Hash of two hub hashes written one after the other (order matters).

    NULL when either hash is NULL.
    """
    return F.sha2(F.concat(_col(first), _col(second)), 256)


def tagged_key(tag: str, descriptor: str | Column, year: str | Column,
               sep: str = "|") -> Column:
    """``tag|descriptor|year`` with a missing year written as ``nan``."""
    return F.concat_ws(sep, F.lit(tag), _col(descriptor), key_part(year))
