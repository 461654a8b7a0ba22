"""Tables stored so that a few rows are found by key without reading all of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.operators.vault import hash_texts
from sparkvault.session import CODEC

#: Bytes of a row group, the least that a lookup reads, and about how many rows have that size.
GROUP, GROUP_ROWS = 8 << 20, 100_000


def store_for_lookup(df: DataFrame, path: str, keys: Sequence[str], group: int = GROUP) -> None:
    """Replace ``path`` with ``df``, sorted by the first of ``keys`` and with a Bloom filter for each of them.

    A lookup by the first key skips row groups by their range of values, one by the other keys by the filters.
    Hashes that ``df`` has as bytes become text after sorting.
    """
    writer = hash_texts(df.repartitionByRange(keys[0]).sortWithinPartitions(keys[0])).write.mode("overwrite").options(compression=CODEC, **{"parquet.block.size": str(group)})
    for key in keys:
        writer = (writer.option(f"parquet.bloom.filter.enabled#{key}", "true")
                  .option(f"parquet.bloom.filter.expected.ndv#{key}", str(GROUP_ROWS)))
    writer.parquet(path)


def lookup(spark: SparkSession, path: str, key: str, values: Sequence[str]) -> DataFrame:
    """Rows of a stored table whose ``key`` is one of a few ``values``; unknown and repeated values add nothing."""
    return spark.read.parquet(path).where(F.col(key).isin(sorted(set(values))))
