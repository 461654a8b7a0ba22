"""Near-duplicate embeddings: random hyperplanes, exact cosines, components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.components import connected_components
from sparkvault.llm.simhash import _forest
from sparkvault.llm.tiles import deal_tiles, groups
from sparkvault.session import materialize


def plan_tables(rows: int, threshold: float, bucket_rows: int = 256, missed: float = 1e-3) -> tuple[int, int]:
    """(bits, tables) for buckets of about ``bucket_rows`` that miss a pair at the threshold with chance ``missed``."""
    bits = max(1, min(62, math.ceil(math.log2(max(rows, 2) / bucket_rows)))) if rows > bucket_rows else 1
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - together))


def _signatures(bits: int, tables: int, seed: int):
    @F.arrow_udf("array<long>")
    def sign(vectors: pa.Array) -> pa.Array:
        out = [None] * len(vectors)
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            planes = np.random.default_rng([seed, int(size)]).standard_normal((int(size), bits * tables))
            matrix = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), -1).astype(float)
            signs = (matrix @ planes > 0).reshape(len(at), tables, bits) @ (1 << np.arange(bits))
            for i, row in zip(at, signs):
                out[i] = row
        return pa.array(out, pa.list_(pa.int64()))
    return sign


def _links(threshold: float, block: int = 1000):
    """Compare each tile's vectors: a count of links per vector, and links that join the components."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["table", "bucket", "size", "tile_a", "tile_b"]):
            ids, copies, side = (group[c].to_numpy() for c in ("id", "copies", "side"))
            vectors = group["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(group), -1).astype(float)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            table = group["table"][0].as_py()
            seen = group["signatures"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(group), -1)[:, :table]
            left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
            alone = group["tile_a"][0] == group["tile_b"][0]
            right = left if alone else right
            count, forest = np.zeros(len(group), np.int64), [np.zeros((2, 0), int)]
            for i in range(0, len(left), block):
                for j in range(i if alone else 0, len(right), block):
                    rows, columns = left[i:i + block], right[j:j + block]
                    a, b = np.nonzero(vectors[rows] @ vectors[columns].T >= threshold)
                    a, b = rows[a], columns[b]
                    if alone and i == j:
                        a, b = a[a < b], b[a < b]
                    # A pair that an earlier table has together was counted there.
                    new = ~(seen[a] == seen[b]).any(axis=1) if table else np.ones(len(a), bool)
                    a, b = a[new], b[new]
                    if len(a):
                        np.add.at(count, a, copies[b])
                        np.add.at(count, b, copies[a])
                        forest.append(_forest(a, b))
            a, b = np.concatenate(forest, axis=1)
            some = np.flatnonzero(count)
            yield pa.record_batch({
                "a": np.concatenate([ids[a], ids[some]]),
                "b": pa.array(np.concatenate([ids[b], ids[some]]), mask=np.arange(len(a) + len(some)) >= len(a)),
                "links": np.concatenate([np.zeros(len(a), np.int64), count[some]])})
    return compare


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95,
                 tile_rows: int = 5000, seed: int = 3) -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    Vectors link when their cosine, in double precision, is at least
    ``threshold``.  Candidates share the signs of all random hyperplanes of one
    of several tables, whose number follows the rows so that a pair at
    the threshold is missed once in a thousand.  Equal vectors are compared
    once, with their number.  ``component_id`` is the smallest key that links
    reach, and ``kept`` marks the row with that key.

    Vectors that are NULL, zero, or hold NULL or non-finite numbers link with
    nothing, nor do rows with a NULL key or vectors of different lengths.  Rows that share a key
    count as one vertex.
    """
    x = F.col("vector")
    usable = (F.coalesce(F.size(x) > 0, F.lit(False)) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
              & F.exists(x, lambda v: v != 0))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    classes = materialize(rows.where(F.col("id").isNotNull() & usable).groupBy("vector")
                          .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    bits, tables = plan_tables(classes.count(), threshold)
    dealt = (classes.withColumn("size", F.size("vector")).withColumn("signatures", _signatures(bits, tables, seed)("vector"))
             .select("*", F.posexplode("signatures").alias("table", "bucket")))
    found = materialize(deal_tiles(dealt, ["table", "bucket", "size"], "id", tile_rows)
                        .mapInArrow(_links(threshold), "a long, b long, links long"), "vector_links")
    roots = connected_components(found.where("b is not null"))
    counts = found.where("b is null").groupBy(F.col("a").alias("_a")).agg(F.sum("links").alias("links"))
    labelled = (classes.join(roots, F.col("id") == F.col("node"), "left").join(counts, F.col("id") == F.col("_a"), "left")
                .select(F.col("vector").alias("_same"), F.coalesce("root", "id").alias("root"),
                        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    component = F.coalesce("root", "id")
    return (rows.join(labelled, F.col("id").isNotNull() & (F.col("vector") == F.col("_same")), "left")
            .select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
