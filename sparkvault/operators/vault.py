"""Staging and the hub, satellite and link builders.

Staging adds business keys, hashes and audit columns to every consolidated
row in one projection (no shuffle).  Each vault table is then one
deduplicating aggregation over the staged rows; all of them aggregate
partially on the map side, so a hot key (one asset kind on a third of all
rows, say) is reduced to one row per task before it is shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvault.functions.keys import business_key, hash_key, link_hash, tagged_key
from sparkvault.spec import HubSpec, LinkSpec, SatelliteSpec, VaultModel


def audit_columns(df: DataFrame, load_date: dt.datetime, source: str) -> DataFrame:
    """Stamp rows with the run's load time and record source.

    The load time is a literal taken once per run, so every table of one
    load carries the same value (a clock read per action would differ).
    """
    return df.withColumns({
        "load_date": F.lit(load_date).cast("timestamp_ntz"),
        "source": F.lit(source),
    })


def order_key(order_cols: Sequence[str]) -> Column:
    """Row order as a struct, NULL ids counting as -1."""
    return F.struct(*[F.coalesce(F.col(c), F.lit(-1)).alias(c) for c in order_cols])


def subtype_tag(rules: Sequence) -> Column:
    """Tag of the first rule whose required columns are all present, else NULL."""
    expr = None
    for rule in rules:
        cond = F.lit(True)
        for c in rule.required:
            cond = cond & F.col(c).isNotNull()
        expr = (F.when(cond, F.lit(rule.tag)) if expr is None
                else expr.when(cond, F.lit(rule.tag)))
    return expr


def subtype_key(rules: Sequence, year_col: str, sep: str = "|") -> Column:
    """``tag|descriptor|year`` of the first matching rule, else NULL."""
    expr = None
    for rule in rules:
        cond = F.lit(True)
        for c in rule.required:
            cond = cond & F.col(c).isNotNull()
        key = tagged_key(rule.tag, rule.descriptor, year_col, sep)
        expr = F.when(cond, key) if expr is None else expr.when(cond, key)
    return expr


def stage_entity(df: DataFrame, hub: HubSpec, load_date: dt.datetime | None = None,
                 source: str | None = None) -> DataFrame:
    """Add ``<name>_business_key`` and ``<name>_hash`` (and audit columns).

    Row count is unchanged.  For a subtype hub also adds ``<name>_type``;
    untagged rows get NULL key and hash.
    """
    if hub.rules:
        cols = {hub.type_col: subtype_tag(hub.rules),
                hub.key_col: subtype_key(hub.rules, hub.year_col, hub.sep)}
    else:
        cols = {hub.key_col: business_key(hub.key_cols, hub.sep)}
    out = df.withColumns(cols).withColumn(hub.hash_col, hash_key(hub.key_col))
    if load_date is not None:
        out = audit_columns(out, load_date, source)
    return out


def first_by_order(df: DataFrame, key: str, order_cols: Sequence[str],
                   payload: Sequence[str]) -> DataFrame:
    """One row per ``key``: the payload of the key's first row in row order.

    ``min_by`` over the order struct keeps whole rows together and
    aggregates partially before the shuffle; the order must be unique for
    the choice to be deterministic.
    """
    picked = (df.groupBy(key)
              .agg(F.min_by(F.struct(*[F.col(c) for c in payload]),
                            order_key(order_cols)).alias("_row")))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in payload])


def entity_rows(staged: DataFrame, hub: HubSpec, satellites: Sequence[SatelliteSpec],
                order_cols: Sequence[str]) -> DataFrame:
    """One row per non-NULL hash: its business key, or the columns that make it, and all its satellites' attributes.

    Attributes are those of the hash's first staged row.  The hub and every
    satellite are projections of this table, so staged rows are reduced once
    per entity.
    """
    keyed = hub.key_col in staged.columns
    payload = [*([hub.key_col] if keyed else hub.key_cols), *([hub.type_col] if hub.rules else []),
               *[c for sat in satellites for c in sat.cols], "load_date", "source"]
    return first_by_order(staged.where(F.col(hub.hash_col).isNotNull()), hub.hash_col,
                          order_cols, list(dict.fromkeys(payload)))


def build_hub(entity: DataFrame, hub: HubSpec) -> DataFrame:
    """(hash, business key, load_date, source) of each row of ``entity_rows``."""
    key = hub.key_col if hub.key_col in entity.columns else business_key(hub.key_cols, hub.sep).alias(hub.key_col)
    return entity.select(hub.hash_col, key, "load_date", "source")


def build_satellite(entity: DataFrame, sat: SatelliteSpec, hub: HubSpec) -> DataFrame:
    """Attributes of each row of ``entity_rows`` (of one subtype when the satellite has a tag).

    A subtype's tag is part of its keys, so all rows of a hash have the same one.
    Columns: the hash, the satellite's attributes, load_date, source.
    """
    rows = entity if sat.tag is None else entity.where(F.col(hub.type_col) == sat.tag)
    return rows.select(hub.hash_col, *sat.cols, "load_date", "source")


def build_link(staged: DataFrame, link: LinkSpec, first: HubSpec, second: HubSpec,
               distinct: bool | None = None) -> DataFrame:
    """Link rows from hub hashes found on the same staged row.

    Pairs with a NULL hash are dropped.  With ``distinct`` (the default of
    the spec) there is one row per pair; without it one row per staged row.
    Rows come grouped by pair, so counting links per pair needs no other shuffle.
    """
    distinct = link.distinct if distinct is None else distinct
    pairs = (staged.where(F.col(first.hash_col).isNotNull()
                          & F.col(second.hash_col).isNotNull())
             .select(first.hash_col, second.hash_col, "load_date", "source"))
    if distinct:
        audit = F.min(F.struct("load_date", "source")).alias("_audit")
        pairs = pairs.groupBy(first.hash_col, second.hash_col).agg(audit).select(first.hash_col, second.hash_col, "_audit.*")
    return pairs.select(link_hash(hash_text(pairs, first.hash_col), hash_text(pairs, second.hash_col)).alias(link.hash_col),
                        first.hash_col, second.hash_col, "load_date", "source")


def stage(df: DataFrame, model: VaultModel, load_date: dt.datetime,
          source: str | None = None) -> DataFrame:
    """Stage every hub of ``model`` on the same rows in one projection."""
    out = df
    for hub in model.hubs:
        out = stage_entity(out, hub)
    return audit_columns(out, load_date, source or model.source)


def required_columns(model: VaultModel) -> list[str]:
    """Staged columns the model's tables read, in a stable order.

    Selecting only these before materialising staged rows lets Catalyst
    prune every other column back through the joins to the scans.
    """
    cols: list[str] = []

    def add(*names):
        for n in names:
            if n not in cols:
                cols.append(n)

    for hub in model.hubs:
        add(hub.hash_col, hub.key_col)
        if hub.rules:
            add(hub.type_col)
    for sat in model.satellites:
        add(*sat.cols)
    add(*model.order_cols, "load_date", "source")
    return cols


def hash_text(df: DataFrame, column: str) -> Column:
    """A hash column as hex text, also when ``df`` has it as bytes."""
    text = F.lower(F.hex(column)) if dict(df.dtypes)[column] == "binary" else F.col(column)
    return text.alias(column)


def hash_texts(df: DataFrame) -> DataFrame:
    """``df`` with all its hashes as hex text."""
    return df.select(*[hash_text(df, c) if c.endswith("_hash") else c for c in df.columns])


def compact(staged: DataFrame, model: VaultModel) -> DataFrame:
    """The columns that ``build_tables`` reads, in the least space.

    Hashes become bytes, half as long as their hex text and more than half of a
    staged row.  Business keys made of a hub's own columns are left out, since the tables make them again.
    """
    made_again = [hub.key_col for hub in model.hubs if hub.key_cols]
    columns = dict.fromkeys([*required_columns(model), *[c for hub in model.hubs for c in hub.key_cols]])
    return staged.select(*[F.unhex(c).alias(c) if c.endswith("_hash") else c for c in columns if c not in made_again])


def entity_tables(staged: DataFrame, model: VaultModel) -> dict[str, DataFrame]:
    """``entity_rows`` of every hub of ``model``, by hub name."""
    return {hub.name: entity_rows(staged, hub, [s for s in model.satellites if s.hub == hub.name],
                                  model.order_cols)
            for hub in model.hubs}


def build_tables(staged: DataFrame, model: VaultModel, distinct_links: bool | None = None,
                 entities: dict[str, DataFrame] | None = None, as_bytes: bool = False) -> dict[str, DataFrame]:
    """All hub, link and satellite DataFrames of ``model`` from staged rows, which may be ``compact``.

    ``entities`` may hold stored ``entity_tables``, for jobs that write every table.
    With ``as_bytes``, hub hashes stay as the staged rows have them, for jobs that only join on them.
    """
    entities = entities or entity_tables(staged, model)
    tables: dict[str, DataFrame] = {}
    for hub in model.hubs:
        tables[hub.table] = build_hub(entities[hub.name], hub)
    for link in model.links:
        tables[link.table] = build_link(staged, link, model.hub(link.first),
                                        model.hub(link.second), distinct_links)
    for sat in model.satellites:
        tables[sat.table] = build_satellite(entities[sat.hub], sat, model.hub(sat.hub))
    return tables if as_bytes else {name: hash_texts(df) for name, df in tables.items()}
