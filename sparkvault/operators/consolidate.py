"""Feed consolidation: null-safe many-to-many merges and column clean-up."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_safe_on(a: str, b: str, keys: Sequence[str]):
    return reduce(lambda x, y: x & y,
                  [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in keys])


def null_safe_merge(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    how: str = "full") -> DataFrame:
    """Join ``left`` and ``right`` on ``keys`` where NULL matches NULL.

    Every matching pair gives one row (many-to-many), unmatched rows keep
    NULLs for the other side, and each key takes whichever side is not NULL.
    Values compare exactly.  Catalyst rewrites the null-safe equalities into
    ordinary equi-join keys, so this plans as a shuffled sort-merge join
    (never a nested loop); AQE may broadcast a side it measures as small.
    Columns: the keys, then the other columns of ``left``, then of ``right``.
    """
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    if clash:
        raise ValueError(f"columns on both sides besides the keys: {sorted(clash)}")
    lhs, rhs = left.alias("_l"), right.alias("_r")
    joined = lhs.join(rhs, _null_safe_on("_l", "_r", keys), how)
    if how in ("full", "full_outer", "outer"):
        key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    elif how in ("right", "right_outer"):
        key_cols = [F.col(f"_r.{k}").alias(k) for k in keys]
    else:
        key_cols = [F.col(f"_l.{k}").alias(k) for k in keys]
    rest = ([F.col(f"_l.{c}") for c in left.columns if c not in keys]
            + [F.col(f"_r.{c}") for c in right.columns if c not in keys])
    return joined.select(*key_cols, *rest)


#: Rows that a task gathers at most, unless one key has more: few enough to sort in a task's memory.
GATHERED_ROWS = 50_000


def merge_gathered(tables: Mapping[str, DataFrame], by: Sequence[str], member: str, rows: int | None = None) -> DataFrame:
    """``null_safe_merge`` of all ``tables``, one after the other, with a single shuffle.

    Tables that have the column ``member`` match on ``by`` and ``member``, the others on ``by``
    alone.  All rows with equal ``by`` are gathered first, so they must fit a task, and have
    few members; then every combination of matching rows is given out.  ``rows``, the number of
    all rows, sets the number of tasks, so that each can sort its rows in memory.
    Columns: ``by``, ``member``, then the other columns of each table.
    """
    with_member = [name for name, df in tables.items() if member in df.columns]
    parts = [df.select(*by, F.struct(*[c for c in df.columns if c not in by]).alias(f"_{name}")) for name, df in tables.items()]
    # Lists made before the shuffle would take more space than the rows.
    tasks = [] if rows is None else [1 + rows // GATHERED_ROWS]
    out = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).repartition(*tasks, *by).groupBy(*by)
           .agg(*[F.collect_list(f"_{name}").alias(f"_{name}") for name in tables]))
    members = F.array_distinct(F.concat(*[F.transform(f"_{name}", lambda row: row[member]) for name in with_member]))
    out = out.withColumn(member, F.explode_outer(members))
    for name in tables:
        own = F.col(f"_{name}")
        if name in with_member:
            own = F.filter(own, lambda row: row[member].eqNullSafe(F.col(member)))
        out = out.withColumn(f"_{name}", F.explode_outer(own))
    return out.select(*by, member, *[F.col(f"_{name}.{c}").alias(c) for name, df in tables.items()
                                     for c in df.columns if c not in by and c != member])


def heavy_keys(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> tuple[dict[str, dict[int, int]], int]:
    """Rows of each table per hash of ``keys``, for keys with more rows than a task should get, and that number."""
    return count_keys(tables, keys)[:2]


def count_keys(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> tuple[dict[str, dict[int, int]], int, int]:
    """``heavy_keys``, and the number of all rows.

    A task's share is the largest table's rows by the number of shuffle
    partitions, but at least a thousandth.  So there are few heavy keys, and one
    pass with small sketches finds all of them; counts are close estimates.
    """
    spark = next(iter(tables.values())).sparkSession
    # Far more keys are tracked than can be heavy.
    found = reduce(DataFrame.unionAll, [
        df.agg(F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(xxhash64({', '.join(f'`{k}`' for k in keys)}), 1000, 8000)").alias("top"))
        .select(F.lit(name), "rows", "top") for name, df in tables.items()]).collect()
    share = max(1, max(rows for _, rows, _ in found) // min(1000, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    heavy = {key for _, _, top in found for key, n in top or () if n > share}
    return {name: {key: n for key, n in top or () if key in heavy} for name, _, top in found}, share, sum(rows for _, rows, _ in found)


def merge_heavy(left: DataFrame, right: DataFrame, keys: Sequence[str], by: Sequence[str],
                parts: Mapping[int, tuple[int, int]]) -> DataFrame:
    """``null_safe_merge``, in which rows of heavy keys are dealt to a grid of tasks.

    ``parts`` gives, for each heavy hash of the columns ``by`` (some of ``keys``), the
    parts into which rows of ``left`` and of ``right`` are dealt.  Each pair of parts meets in
    a task of its own.  Rows of heavy keys that the other side lacks are added afterwards.
    """
    if not parts:
        return null_safe_merge(left, right, keys)
    spark, place = left.sparkSession, F.xxhash64(*by)
    grid = spark.createDataFrame([(key, *sides) for key, sides in parts.items()], "_key long, _left long, _right long")
    heavy = place.isin(list(parts))
    usual = null_safe_merge(left.where(~heavy), right.where(~heavy), keys)

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one part of its own side and in all parts of the other."""
        return (df.join(F.broadcast(grid), place == F.col("_key")).drop("_key")
                .withColumn(own, F.pmod(F.xxhash64(*df.columns), F.col(own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))))

    met = null_safe_merge(dealt(left, "_left", "_right"), dealt(right, "_right", "_left"), [*keys, "_left", "_right"], "inner")

    def alone(df: DataFrame, other: DataFrame) -> DataFrame:
        known = other.where(heavy).select(*keys).distinct()
        return df.where(heavy).alias("_l").join(known.alias("_r"), _null_safe_on("_l", "_r", keys), "left_anti")

    found = [usual, met.drop("_left", "_right"), alone(left, right), alone(right, left)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found).select(*usual.columns)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop ``cols``; unlike ``DataFrame.drop`` a missing name is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns: {missing}")
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; a name that is not present is an error."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def column_labels(df: DataFrame, labels: DataFrame,
                  name_col: str = "column_name", label_col: str = "label") -> DataFrame:
    """One row per column of ``df``: ordinal, column_name, display_name.

    ``display_name`` is the label whose ``name_col`` equals the column name
    exactly, else the column name itself.  The column list is schema
    metadata; the label lookup is a join.
    """
    spark = df.sparkSession
    cols = spark.createDataFrame(
        [(i + 1, c) for i, c in enumerate(df.columns)],
        "ordinal int, column_name string")
    lab = labels.select(F.col(name_col).alias("_name"), F.col(label_col).alias("_label"))
    return (cols.join(F.broadcast(lab.where(F.col("_name").isin(df.columns))),
                      F.col("column_name") == F.col("_name"), "left")
            .select("ordinal", "column_name",
                    F.coalesce("_label", "column_name").alias("display_name")))


def apply_labels(df: DataFrame, labels: DataFrame,
                 name_col: str = "column_name", label_col: str = "label") -> DataFrame:
    """Rename ``df``'s columns to their display labels (rows unchanged).

    Only the labels of ``df``'s own columns reach the driver, so what is
    collected is bounded by the schema width, not by the data.
    """
    wanted = (labels.where(F.col(name_col).isin(df.columns))
              .select(name_col, label_col).collect())
    mapping = {r[0]: r[1] for r in wanted}
    return df.withColumnsRenamed(mapping) if mapping else df
