"""Profiling operators: column profiles, frequencies, exact and approximate
quantiles, previews and reproducible samples.

Exact ranks and quantiles are computed without gathering a column (or one
group) into a single task: rows are range-partitioned by (group, value) and
sorted, so even a hot group spreads over many partitions; a row's rank is
the count of its group's rows in earlier partitions plus its place in its
own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkvault.session import materialize


def profile_columns(df: DataFrame, dataset: str) -> DataFrame:
    """(dataset, column_name, ordinal, data_type, non_null, row_count) per column.

    One aggregate computes every column's non-NULL count in a single pass;
    types come from the schema.
    """
    fields = df.schema.fields
    aggs = [F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)]
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_c{i}").alias("non_null"))
        for i, f in enumerate(fields)])).alias("_r")
    return counts.select(F.lit(dataset).alias("dataset"), rows, "_rows").select(
        "dataset", "_r.column_name", "_r.ordinal", "_r.data_type", "_r.non_null",
        F.col("_rows").alias("row_count"))


def _ordered_partitions(df: DataFrame, sort_cols: Sequence[Column]) -> DataFrame:
    """Range-partition and sort ``df``, tagging partition id and a row id.

    Materialised, so partition ids and row ids are fixed for later joins.
    """
    return materialize(
        df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()))


def group_rank(df: DataFrame, group_cols: Sequence[str], sort_cols: Sequence[Column],
               name: str = "rank") -> DataFrame:
    """1-based position of each row within its group in ``sort_cols`` order.

    Positions are distinct (ties in the sort take an arbitrary but fixed
    order).  ``group_cols`` may be empty for a global rank.  Only a small
    table of (group, partition) counts is aggregated; no group is ever sent
    to one task whole.
    """
    gcols = list(group_cols)
    keyed = _ordered_partitions(df, [F.col(c) for c in gcols] + list(sort_cols))
    per_part = keyed.groupBy("_part", *gcols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = (Window.partitionBy(*[F.col(c) for c in gcols]).orderBy("_part")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_part.select(
        "_part", *gcols, "_first",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    cond = F.col("_part") == F.col("_o_part")
    for c in gcols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    renamed = offsets.select(F.col("_part").alias("_o_part"),
                             *[F.col(c).alias(f"_o_{c}") for c in gcols],
                             "_first", "_off")
    return (keyed.join(renamed, cond, "inner")
            .withColumn(name, F.col("_off") + F.col("_mid") - F.col("_first") + 1)
            .drop("_part", "_mid", "_first", "_off", "_o_part",
                  *[f"_o_{c}" for c in gcols]))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (), names: Sequence[str] | None = None,
                    weight: str | None = None) -> DataFrame:
    """Exact quantiles by linear interpolation, per group (NULL values ignored).

    For n sorted values v0..v(n-1) and h = p(n-1) the p quantile is
    v(floor h) + (h - floor h)(v(floor h + 1) - v(floor h)).  A row counts
    ``weight`` times (a column of whole numbers; default once).  Returns the
    group columns, ``n`` (non-NULL values) and one double column per
    probability; groups whose values are all NULL get n = 0 and NULL
    quantiles.

    Equal values are counted before anything is sorted, so a frequent value
    is one row, and running counts over ranges of values find the quantiles.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    if not group_cols:
        # One group for the whole input; dropped again at the end.
        out = exact_quantiles(df.withColumn("_all", F.lit(0)), value, probs, ["_all"], names, weight)
        return out.drop("_all")
    gcols = list(group_cols)
    v = F.col(value).cast("double")
    times = F.when(v.isNotNull(), F.col(weight) if weight else F.lit(1)).otherwise(0)
    counted = df.groupBy(*gcols, v.alias("_v")).agg(F.sum(times).alias("_w"))
    keyed = materialize(counted.repartitionByRange(*gcols, "_v").withColumn("_part", F.spark_partition_id()), "value_counts")
    earlier = Window.partitionBy(*gcols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (keyed.groupBy("_part", *gcols).agg(F.sum("_w").alias("_sum"))
             .select(F.col("_part").alias("_o_part"), *[F.col(c).alias(f"_o_{c}") for c in gcols],
                     F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_off"),
                     F.sum("_sum").over(Window.partitionBy(*gcols)).alias("n")))
    same = F.col("_part") == F.col("_o_part")
    for c in gcols:
        same = same & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    upto = F.col("_off") + F.sum("_w").over(Window.partitionBy("_part", *gcols).orderBy("_v"))
    places = keyed.join(parts, same).withColumn("_to", upto)

    def value_at(place: Column) -> Column:
        """The value at a 1-based place of the sorted values."""
        return F.max(F.when((place > F.col("_to") - F.col("_w")) & (place <= F.col("_to")), F.col("_v")))

    steps = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    picked = places.groupBy(*gcols).agg(
        F.max("n").alias("n"),
        *[value_at(F.floor(h) + 1).alias(f"_a{i}") for i, h in enumerate(steps)],
        *[value_at(F.least(F.floor(h) + 2, F.col("n"))).alias(f"_b{i}") for i, h in enumerate(steps)])
    return picked.select(*gcols, "n", *[
        (F.col(f"_a{i}") + (h - F.floor(h)) * (F.col(f"_b{i}") - F.col(f"_a{i}"))).alias(name)
        for i, (h, name) in enumerate(zip(steps, names))])


def value_counts(df: DataFrame, col: str, value_name: str = "value", weight: str | None = None) -> DataFrame:
    """Frequency of each non-NULL value; rank 1 is the most frequent.

    A row counts ``weight`` times (a column; default once).
    Ties in frequency are ranked by ascending value, so ranks are distinct.
    """
    counts = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(value_name))
              .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("count")))
    ranked = group_rank(counts, [], [F.col("count").desc(), F.col(value_name).asc()])
    return ranked.select(value_name, "count", F.col("rank").cast("int").alias("rank"))


def head_rows(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``order`` and their rank (a top-k)."""
    top = df.orderBy(F.col(order).asc()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(order))))


def sample_rows(df: DataFrame, n: int, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """Exactly ``n`` distinct rows (all if fewer), uniformly at random.

    Each row's draw is a hash of the seed and its key, so the same seed and
    input give the same rows whatever the partitioning; the ``n`` smallest
    draws are kept by a distributed top-k.
    """
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    return (df.withColumn("_draw", draw)
            .orderBy(F.col("_draw"), *[F.col(c).asc_nulls_first() for c in key_cols])
            .limit(n).drop("_draw"))


def format_amount(value: str | Column) -> Column:
    """Whole roubles, halves to even, with commas between thousands groups."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.isNotNull(), F.format_number(v, 0))


def quartile_bands(quantiles: DataFrame, q1: str = "q1", q2: str = "q2",
                   q3: str = "q3") -> DataFrame:
    """Low / medium / high ranges split at the lower and upper quartiles.

    Input: one row of quartiles.  Output: band, lower, upper, median,
    lower_text, upper_text.
    """
    null = F.lit(None).cast(T.DoubleType())
    bands = F.explode(F.array(
        F.struct(F.lit("low").alias("band"), null.alias("lower"), F.col(q1).alias("upper")),
        F.struct(F.lit("medium").alias("band"), F.col(q1).alias("lower"),
                 F.col(q3).alias("upper")),
        F.struct(F.lit("high").alias("band"), F.col(q3).alias("lower"),
                 null.alias("upper")))).alias("_b")
    return (quantiles.select(bands, F.col(q2).alias("median"))
            .select("_b.band", "_b.lower", "_b.upper", "median")
            .withColumn("lower_text", format_amount("lower"))
            .withColumn("upper_text", format_amount("upper")))
