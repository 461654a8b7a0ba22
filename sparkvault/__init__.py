"""Spark-native Data Vault warehouse builder.

The package turns raw, delimited declaration feeds into a Data Vault (hubs,
links, satellites), checks its integrity, and publishes analytical marts on
top of it.  Every step is a DataFrame transformation, so Catalyst plans it and
the work runs distributed on the cluster:

* ``sparkvault.functions`` - column expressions (business keys, hashes,
  area parsing, flags and bands).
* ``sparkvault.sources`` - feed readers, CSV/JDBC/catalog sources and sinks.
* ``sparkvault.operators`` - generic operators: null-safe feed merges,
  staging, hub/satellite/link builders, version selection, profiling and
  integrity checks.
* ``sparkvault.plans`` - the bundled declarations model and its jobs.
* ``sparkvault.streaming`` - Structured Streaming jobs over the feeds.
"""

__version__ = "0.1.0"
