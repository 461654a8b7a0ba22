"""Declarative description of a Data Vault model.

A model lists its hubs (how a business key is formed from a staged row),
its satellites (which attributes describe a hub key, optionally of one
subtype) and its links (which hub keys occur together on a staged row).
The operators in ``sparkvault.operators.vault`` turn a model into Spark
jobs; only ``sparkvault.plans.declarations`` knows a concrete domain.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class SubtypeRule:
    """Tags a staged row with ``tag`` when all ``required`` columns are present.

    The key of a tagged row is ``tag|<descriptor>|<year>``.
    """

    tag: str
    descriptor: str
    required: tuple[str, ...]


@dataclass(frozen=True)
class HubSpec:
    """A hub: ``<name>_hash`` and ``<name>_business_key``.

    Either ``key_cols`` (joined with ``sep``) or ``rules`` (subtype keys,
    first matching rule wins) define the business key.
    """

    name: str
    key_cols: tuple[str, ...] = ()
    sep: str = "_"
    rules: tuple[SubtypeRule, ...] = ()
    year_col: str = "year"

    @property
    def table(self) -> str:
        return f"h_{self.name}"

    @property
    def hash_col(self) -> str:
        return f"{self.name}_hash"

    @property
    def key_col(self) -> str:
        return f"{self.name}_business_key"

    @property
    def type_col(self) -> str:
        return f"{self.name}_type"


@dataclass(frozen=True)
class SatelliteSpec:
    """Descriptive attributes of a hub key, optionally for one subtype tag."""

    hub: str
    cols: tuple[str, ...]
    tag: str | None = None

    @property
    def table(self) -> str:
        suffix = f"_{self.tag.lower()}" if self.tag else ""
        return f"s_{self.hub}{suffix}"


@dataclass(frozen=True)
class LinkSpec:
    """Association of two hubs found on the same staged row."""

    first: str
    second: str
    distinct: bool = True

    @property
    def table(self) -> str:
        return f"l_{self.first}_{self.second}"

    @property
    def hash_col(self) -> str:
        return f"{self.table}_hash"


DEFAULT_LOAD_DATE = dt.datetime(2024, 1, 1, 0, 0, 0)


@dataclass(frozen=True)
class VaultModel:
    """Hubs, satellites and links plus the order that decides "first row"."""

    hubs: tuple[HubSpec, ...]
    satellites: tuple[SatelliteSpec, ...]
    links: tuple[LinkSpec, ...]
    # Staged rows are ordered by these columns, NULL counting as -1, when a
    # satellite keeps the first row of a key.
    order_cols: tuple[str, ...] = ()
    source: str = "SOURCE"
    audit_cols: tuple[str, ...] = field(default=("load_date", "source"))

    def hub(self, name: str) -> HubSpec:
        for h in self.hubs:
            if h.name == name:
                return h
        raise KeyError(name)

    @property
    def tables(self) -> tuple[str, ...]:
        """Table names in load order: hubs, then links, then satellites."""
        return (tuple(h.table for h in self.hubs) + tuple(l.table for l in self.links)
                + tuple(s.table for s in self.satellites))
