"""Bounded groups for comparing the members of a key with each other."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_tiles(rows: DataFrame, keys: Sequence[str], member: str, tile_rows: int) -> DataFrame:
    """Group rows for pairwise comparison within ``keys``, at most about 2 * ``tile_rows`` together.

    A key's members are cut into parts by a hash of ``member``.  Adds tile_a,
    tile_b and side: each pair of parts is one tile, with side 0 for part
    tile_a and 1 for part tile_b, and each part by itself is one with only
    side 0.  So any two members of a key meet in exactly one tile.  Keys with one
    member are left out.  Partitions hold whole tiles, sorted by them.
    """
    counts = (rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    on = [F.col(k) == F.col(f"_{k}") for k in keys]
    parts = F.ceil(F.col("_n") / tile_rows)
    own = F.pmod(F.xxhash64(member), parts)
    tiles = [*keys, "tile_a", "tile_b"]
    return (rows.join(counts, on).withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
            .withColumn("tile_a", F.least("_own", "_other")).withColumn("tile_b", F.greatest("_own", "_other"))
            .withColumn("side", F.when(F.col("_own") == F.col("tile_a"), 0).otherwise(1))
            .drop("_n", "_own", "_other", *[f"_{k}" for k in keys])
            .repartition(*tiles).sortWithinPartitions(*tiles))


def groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Tables of the consecutive rows with equal (never NULL) ``keys``."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        change = np.zeros(len(table), bool)
        for k in keys:
            column = table[k].to_numpy()
            change[1:] |= column[1:] != column[:-1]
            change[0] |= bool(held) and held[-1][k][-1] != table[k][0]
        cuts = np.flatnonzero(change)
        if len(cuts):
            held.append(table.slice(0, cuts[0]))
            whole = pa.concat_tables(held).combine_chunks()
            if len(whole):
                yield whole
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield table.slice(a, b - a)
            held = [table.slice(cuts[-1])]
        else:
            held.append(table)
    if held:
        yield pa.concat_tables(held).combine_chunks()
