"""Mixing document sources to target weights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkvault.session import materialize


def range_bits(documents: int) -> int:
    """Bits of a document's random place that name its range.

    There are about as many ranges as documents in each, so neither grows faster
    than the square root of the documents.
    """
    return (documents.bit_length() + 1) // 2


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space (NULL: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycle_weights(sources, weights=(5, 2, 1)) -> dict:
    """Weights in turn to the sources by code point, NULL last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: weights[i % len(weights)] for i, source in enumerate(ordered)}


def target_sizes(sizes: Mapping, weights: Mapping, most: float = 3) -> dict:
    """Share the total size by weight, at most ``most`` times each source's own.

    What a source cannot take is shared again among those below their limit.
    """
    left, open_, targets = float(sum(sizes.values())), set(sizes), {}
    while open_:
        weight = sum(weights[s] for s in open_)
        full = [s for s in open_ if not weight or left * weights[s] / weight > most * sizes[s]]
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_}
        for s in full:
            targets[s] = float(most * sizes[s]) if weight else 0.0
            open_.remove(s)
        left -= sum(targets[s] for s in full)
    return targets


def mix_sources(docs: DataFrame, weights=None, key: str = "doc_id", text: str = "text", source: str = "source",
                most: float = 3, seed: int = 11, name: str = "mix") -> DataFrame:
    """Add ``name``: (size, source_size, target, copies) of every document.

    ``weights`` maps each source to its weight (default: ``cycle_weights``);
    one row per source is what the driver holds.  Sizes are words.  Each
    source gives its target in whole passes over its documents and a last,
    partial one: documents have hash-random places, sizes are summed by range
    of places, and only the range in which the budget ends is sorted to find
    the exact cut, so the partial pass misses it by half a document at most.
    The rest compare their place with the cut and are never shuffled.

    A NULL source is a source.  Rows with equal key and text have one place
    and are taken together.  Reruns choose the same documents.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 1)
    sized = materialize(docs.select(F.col(source).alias("source"), place.alias("place"), word_count(F.col(text)).alias("size")), "sizes")
    below = 63 - range_bits(sized.count())
    ranges = sized.groupBy("source", F.shiftright("place", below).alias("range")).agg(F.sum("size").alias("size"))
    ranges = materialize(ranges, "ranges")
    sizes = {r[0]: r[1] for r in ranges.groupBy("source").agg(F.sum("size")).collect()}
    targets = target_sizes(sizes, weights or cycle_weights(sizes), most)
    spark, kind = docs.sparkSession, sized.schema["source"].dataType.simpleString()
    passes = {s: int(targets[s] // size) if size else 0 for s, size in sizes.items()}
    rests = spark.createDataFrame([(s, targets[s] - passes[s] * size) for s, size in sizes.items()], f"_s {kind}, rest double")
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    same = lambda other: F.col("source").eqNullSafe(F.col(other))
    last = (ranges.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .join(F.broadcast(rests), same("_s"))
            .where(F.col("before") <= F.col("rest")).groupBy("source")
            .agg(F.max_by(F.struct("range", "before", "rest"), "range").alias("last")).select(F.col("source").alias("_s"), "last.*"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    inside = (sized.join(F.broadcast(last), same("_s") & (F.shiftright("place", below) == F.col("range")))
              .withColumn("end", F.col("before") + running)
              .groupBy("source").agg(F.max(F.when(F.col("end") - F.col("size") / 2 < F.col("rest"), F.col("place"))).alias("cut"),
                                     F.first("range").alias("range")))
    cuts = {r[0]: r[1] for r in inside.select("source", F.coalesce("cut", F.shiftleft("range", below) - 1)).collect()}
    plan = spark.createDataFrame([(s, size, targets[s], passes[s], cuts.get(s, -1)) for s, size in sizes.items()],
                                 f"_mix_source {kind}, _mix_size long, _mix_target double, _mix_passes int, _mix_cut long")
    return (docs.join(F.broadcast(plan), F.col(source).eqNullSafe(F.col("_mix_source")), "left")
            .withColumn(name, F.struct(word_count(F.col(text)).alias("size"), F.col("_mix_size").alias("source_size"),
                                       F.col("_mix_target").alias("target"),
                                       (F.col("_mix_passes") + (place <= F.col("_mix_cut")).cast("int")).alias("copies")))
            .drop(*plan.columns))
