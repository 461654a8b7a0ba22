"""Balanced shards from a consistent-hash ring with bounded loads."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ring_points(shards: int, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted places of every shard's virtual nodes, and the shard of each."""
    place = np.array([xxhash.xxh64_intdigest(f"{shard}/{i}") for shard in range(shards) for i in range(points)], np.uint64).view(np.int64)
    order = np.argsort(place)
    return place[order], np.repeat(np.arange(shards), points)[order]


def place_loads(loads: Mapping[int, int], owners: np.ndarray, shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the keys of each arc go: (arc, first key, key after the last, shard, first slot).

    Every shard holds its equal share of all keys, give or take one.  In each
    round, waiting keys ask the shard at their place on the ring; those that
    find it full continue to the next virtual node.
    """
    total = sum(loads.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, placed = [0] * shards, []
    waiting = {arc: [(arc, 0, n)] for arc, n in sorted(loads.items()) if n}
    while waiting:
        ahead = defaultdict(list)
        for node, parts in sorted(waiting.items()):
            shard = int(owners[node])
            for arc, first, last in parts:
                fits = min(last - first, room[shard] - used[shard])
                if fits:
                    placed.append((arc, first, first + fits, shard, used[shard]))
                    used[shard] += fits
                if first + fits < last:
                    ahead[(node + 1) % len(owners)].append((arc, first + fits, last))
        waiting = ahead
    return placed


def spread_step(size: int) -> int:
    """A step that visits all ``size`` slots of a shard and puts neighbours far apart."""
    step = max(1, min(round(size * 0.618), (1 << 62) // max(size, 1)))
    while math.gcd(step, size) > 1:
        step -= 1
    return step


def shard_rows(docs: DataFrame, shards: int = 24, key: str = "doc_id", text: str = "text", points: int = 128) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot (0, 1, ... within the shard).

    A row's place on the ring comes from a hash of its key and text, so rows
    that share one of them still spread.  Each arc between two virtual
    nodes sorts its own rows; only the number of rows per arc (``shards`` *
    ``points`` numbers) reaches the driver, which lets full arcs overflow
    clockwise.  Shards differ by one row at most.  Adding a shard moves the
    rows of its arcs and what the new bounds push on.  Equal rows have one place
    but never neighbouring slots, unless a shard has only a few.  They are
    interchangeable; NULL keys and texts are hashed like others.  Columns named
    shard or slot are replaced.
    """
    places, owners = ring_points(shards, points)

    @F.arrow_udf("int")
    def arc(hashes: pa.Array) -> pa.Array:
        return pa.array((np.searchsorted(places, hashes.to_numpy()) % len(places)).astype(np.int32))

    # The row is one column, so its columns may have any names.
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    placed = (docs.select(F.struct(*columns).alias("row"), F.xxhash64(key, text).alias("place"), F.col(key).alias("key"))
              .withColumn("arc", arc("place")))
    loads = {r[0]: r[1] for r in placed.groupBy("arc").count().collect()}
    plan = place_loads(loads, owners, shards)
    sizes = Counter()
    for _, first, last, shard, _ in plan:
        sizes[shard] += last - first
    ends = docs.sparkSession.createDataFrame([(*part, sizes[part[3]], spread_step(sizes[part[3]])) for part in plan],
                                             "from_arc int, first long, last long, shard int, start long, size long, step long")
    rank = F.row_number().over(Window.partitionBy("arc").orderBy("place", "key")) - 1
    slot = F.pmod((F.col("start") + F.col("rank") - F.col("first")) * F.col("step"), F.col("size"))
    return (placed.withColumn("rank", rank)
            .join(F.broadcast(ends), (F.col("arc") == F.col("from_arc")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
            .select("row.*", "shard", slot.alias("slot")))
