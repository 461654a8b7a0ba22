"""Version selection and validity intervals of versioned satellites."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkvault.session import materialize


def _null_safe_partition(keys: Sequence[str]):
    # Window partitioning already groups NULL with NULL.
    return [F.col(k) for k in keys]


def latest_version(sat: DataFrame, keys: str | Sequence[str],
                   ts: str = "load_date") -> DataFrame:
    """Rows whose ``ts`` equals their key's greatest ``ts``; ties are kept.

    Rows with a NULL ``ts`` never match.  The rank filter lets Spark insert
    a per-partition group limit before the shuffle, so only candidate rows
    of each key cross the network.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*_null_safe_partition(keys)).orderBy(F.col(ts).desc())
    return (sat.where(F.col(ts).isNotNull())
            .withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def previous_in_group(df: DataFrame, group_cols: Sequence[str],
                      order_cols: Sequence[str], value_cols: Sequence[str],
                      prefix: str = "prev_") -> DataFrame:
    """Add ``<prefix><value>``: the values of the previous row of the same group.

    Rows are ordered ascending by ``order_cols``, which must be unique within
    a group.  Groups compare NULL equal to NULL; the first row of a group
    gets NULLs.
    Rows are range-partitioned by (group, order) and sorted, so a group
    holding a large share of all rows spans many partitions instead of one
    task.  Within a partition the previous row comes from a window over the
    (partition, group) slice; the first row of a slice takes the last row of
    the same group in the preceding partition, found in a small table of one
    row per (partition, group).
    """
    groups = [F.col(c) for c in group_cols]
    sort = groups + [F.col(c) for c in order_cols]
    keyed = materialize(df.repartitionByRange(*sort).sortWithinPartitions(*sort)
                        .withColumn("_part", F.spark_partition_id()), "ordered")
    slice_w = Window.partitionBy("_part", *groups).orderBy(*order_cols)
    within = keyed.select(
        "*", F.row_number().over(slice_w).alias("_pos"),
        *[F.lag(F.col(v)).over(slice_w).alias(f"_lag_{v}") for v in value_cols])
    # Last row of each (partition, group) slice, then the last row of the
    # previous slice of the same group (groups span consecutive partitions).
    rank_key = F.struct(*[F.col(c) for c in order_cols])
    lasts = keyed.groupBy("_part", *groups).agg(
        F.max_by(F.struct(*[F.col(v) for v in value_cols]), rank_key).alias("_last"))
    carry_w = Window.partitionBy(*groups).orderBy("_part")
    carry = lasts.select(F.col("_part").alias("_c_part"),
                         *[F.col(c).alias(f"_c_{c}") for c in group_cols],
                         F.lag("_last").over(carry_w).alias("_carry"))
    cond = F.col("_part") == F.col("_c_part")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_c_{c}"))
    joined = within.join(carry, cond, "left")
    first = F.col("_pos") == 1
    out = joined.select(
        *df.columns,
        *[F.when(first, F.col(f"_carry.{v}")).otherwise(F.col(f"_lag_{v}"))
          .alias(f"{prefix}{v}") for v in value_cols])
    return out


def validity_intervals(sat: DataFrame, keys: Sequence[str], ts: str,
                       valid_from: str = "valid_from", valid_to: str = "valid_to",
                       current: str = "is_current") -> DataFrame:
    """Half-open ``[valid_from, valid_to)`` intervals per version.

    ``valid_to`` is the next strictly greater ``ts`` of the same key (NULL
    for the current version); rows tied on ``ts`` share an interval.  Rows
    with NULL ``ts`` are left out.  The distinct (key, time) pairs are
    aggregated first; each pair's predecessor, found without gathering a key
    into one task, closes the predecessor's interval.
    """
    base = sat.where(F.col(ts).isNotNull())
    times = base.select(*keys, ts).distinct()
    chained = previous_in_group(times, keys, [ts], [ts], prefix="_prev_")
    ends = chained.where(F.col(f"_prev_{ts}").isNotNull()).select(
        *[F.col(k).alias(f"_e_{k}") for k in keys],
        F.col(f"_prev_{ts}").alias("_e_start"), F.col(ts).alias("_e_end"))
    cond = F.col(ts) == F.col("_e_start")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_e_{k}"))
    return (base.join(ends, cond, "left")
            .select(*base.columns, F.col(ts).alias(valid_from),
                    F.col("_e_end").alias(valid_to))
            .withColumn(current, F.col(valid_to).isNull()))


def unchanged_periods(states: DataFrame, keys: Sequence[str], ts: str, values: Sequence[str]) -> DataFrame:
    """The longest periods in which none of ``values`` changes.

    ``states`` has one row per key and moment at which something happened, with
    the values from then on.  Neighbours with equal values (NULL equals
    NULL) become one period.  Returns the keys, ``valid_from`` (included),
    ``valid_to`` (excluded, NULL for the last period) and the values.
    """
    order = Window.partitionBy(*keys).orderBy(ts)
    now, before = F.struct(*values), F.lag(F.struct(*values)).over(order)
    starts = states.withColumn("_same", now.eqNullSafe(before)).where(~F.col("_same")).drop("_same")
    return starts.select(*keys, F.col(ts).alias("valid_from"), F.lead(ts).over(order).alias("valid_to"), *values)


def at_moments(versions: DataFrame, key: str, moments: Mapping[int, dt.datetime], ts: str = "load_date") -> DataFrame:
    """Each version once for every one of ``moments`` at which it is its key's latest; ``moment`` has the moment's number.

    Tables brought to the same moments this way can be joined on key and
    moment, so a state at many times needs no join by range.  A key has one version per ``ts``.
    """
    until = F.lead(ts).over(Window.partitionBy(key).orderBy(ts))
    times = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(time).cast("timestamp_ntz").alias("time")) for n, time in moments.items()])
    held = F.filter("_times", lambda m: (m["time"] >= F.col(ts)) & (F.col("_until").isNull() | (m["time"] < F.col("_until"))))
    return (versions.withColumns({"_until": until, "_times": times}).withColumn("moment", F.explode(F.transform(held, lambda m: m["n"])))
            .drop("_until", "_times"))
