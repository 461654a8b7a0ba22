"""Integrity checks of a vault: primary keys, foreign keys, required columns.

Parquet tables cannot declare constraints, so these checks stand in for
them.  Each check is one aggregation or anti-join per table; the results
of all tables are unioned into one report.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvault.operators.vault import hash_text


def declared_key(table: str, df: DataFrame) -> str:
    """The declared primary key column of a vault table.

    Links are keyed by their own hash; hubs and satellites by the hub hash.
    """
    if table.startswith("l_"):
        return f"{table}_hash"
    return next(c for c in df.columns if c.endswith("_hash"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_primary_keys(vault: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, key_column, key_value, copies) for keys on several rows.

    NULL keys are not reported.  Counting aggregates on the map side, so a
    heavily repeated key does not overload one task.
    """
    parts = []
    for table, df in vault.items():
        key = declared_key(table, df)
        counted = (df.where(F.col(key).isNotNull())
                   .groupBy(F.col(key).alias("key_value"))
                   .agg(F.count(F.lit(1)).alias("copies"))
                   .where(F.col("copies") > 1))
        parts.append(counted.select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                                    hash_text(counted, "key_value"), "copies"))
    return _union(parts)


# (table, column, hub) pairs checked against hubs.
def _references(vault: Mapping[str, DataFrame]) -> list[tuple[str, str, str]]:
    refs = []
    for table, df in vault.items():
        if table.startswith("l_"):
            for col in df.columns:
                if col.endswith("_hash") and col != f"{table}_hash":
                    refs.append((table, col, f"h_{col[:-5]}"))
        elif table.startswith("s_"):
            col = declared_key(table, df)
            refs.append((table, col, f"h_{col[:-5]}"))
    return refs


def check_foreign_keys(vault: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, key_value, rows) for hub keys missing in the hub.

    Each referencing column is counted per distinct value and then
    anti-joined with the hub's keys; NULLs are not reported.
    """
    parts = []
    for table, col, hub in _references(vault):
        keys = vault[hub].select(F.col(col).alias("_hub_key")).distinct()
        counted = (vault[table].where(F.col(col).isNotNull())
                   .groupBy(F.col(col).alias("key_value"))
                   .agg(F.count(F.lit(1)).alias("rows")))
        parts.append(counted.join(keys, F.col("key_value") == F.col("_hub_key"), "left_anti")
                     .select(F.lit(table).alias("table_name"),
                             F.lit(col).alias("column_name"), hash_text(counted, "key_value"), "rows"))
    return _union(parts)


def required_columns(vault: Mapping[str, DataFrame]) -> list[tuple[str, str]]:
    """Hash key of every hub and satellite; own hash and hub hashes of links."""
    out = []
    for table, df in vault.items():
        if table.startswith("l_"):
            out += [(table, c) for c in df.columns if c.endswith("_hash")]
        else:
            out.append((table, declared_key(table, df)))
    return out


def check_not_null(vault: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, null_count) for each required column, zeros included.

    One aggregate per table counts all of its required columns at once.
    """
    parts = []
    for table, df in vault.items():
        cols = [c for t, c in required_columns(vault) if t == table]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
            for c in cols])).alias("_r"))
        parts.append(stacked.select(F.lit(table).alias("table_name"),
                                    "_r.column_name", "_r.null_count"))
    return _union(parts)
