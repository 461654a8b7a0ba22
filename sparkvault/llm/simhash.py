"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkvault.llm.components import connected_components, local_roots
from sparkvault.llm.tiles import deal_tiles, groups
from sparkvault.llm.words import slices, split_words
from sparkvault.session import materialize


def _fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    words = split_words(texts)
    sizes = words.ends - words.starts
    # The words again, each followed by one space.
    stops = np.cumsum(sizes + 1)
    starts = stops - sizes - 1
    joined = np.full(int(stops[-1]) if len(stops) else 0, 32, np.uint8)
    joined[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = words.data[
        np.repeat(words.starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    text, digest, out = memoryview(joined.tobytes()), xxhash.xxh64_intdigest, np.zeros(len(texts), np.uint64)
    for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        if a == b:
            continue
        last = max(b - shingle, a)
        hashes = np.array([digest(text[x:y], 42) for x, y in
                           zip(starts[a:last + 1].tolist(), (stops[min(a + shingle, b) - 1:b] - 1).tolist())], np.uint64)
        ones = np.zeros(64, int)
        for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
            ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=int)
        out[i] = np.packbits(ones * 2 > len(hashes)).view(">u8")[0]
    return out


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """64-bit SimHash of a whole text: bits set in over half of its shingles' hashes.

    Words are runs of bytes other than ASCII white space, A-Z in lower case.
    A shorter text is one shingle; without words the fingerprint is 0.
    """
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        parts = [_fingerprints(part, shingle) for part in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))
    return compute(text)


def _compare(prints: np.ndarray, side: np.ndarray, radius: int, tile: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within ``radius`` bits, between two sides or within a single one.

    Fingerprints are sorted by their number of set bits and cut into tiles; tiles
    whose numbers lie more than ``radius`` apart hold no pair.
    """
    bits = np.bitwise_count(prints).astype(int)
    order = np.argsort(bits, kind="stable")
    left, right = order[side[order] == 0], order[side[order] != 0]
    alone = not len(right)
    right = left if alone else right
    found = [np.zeros((2, 0), int)]
    for i in range(0, len(left), tile):
        rows = left[i:i + tile]
        for j in range(i if alone else 0, len(right), tile):
            columns = right[j:j + tile]
            if bits[columns[0]] - bits[rows[-1]] > radius:
                break
            if bits[rows[0]] - bits[columns[-1]] > radius:
                continue
            near = np.bitwise_count(prints[rows][:, None] ^ prints[columns]) <= radius
            a, b = np.nonzero(near)
            # Only what joins the tiles' members is kept, not every pair.
            found.append(_forest(rows[a], columns[b]))
    return tuple(np.concatenate(found, axis=1))


def _forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A link from each node to its component's smallest node."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = local_roots(place[:len(a)], place[len(a):], len(nodes))
    move = root != np.arange(len(nodes))
    return np.stack([nodes[move], nodes[root[move]]])


def linked_fingerprints(prints: DataFrame, radius: int = 4, tile_rows: int = 20000) -> DataFrame:
    """(a, b) links that connect all distinct ``print`` values within ``radius`` bits.

    Two fingerprints within the radius agree in at least one of radius + 1
    slices, so they are dealt to tiles by the value of each slice and
    compared exactly there.  A slice value with more than ``tile_rows``
    fingerprints is spread over several tiles, one for each pair of its parts.
    """
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    part = F.explode(F.array(*[
        F.struct(F.lit(i).alias("slice"), F.shiftrightunsigned("print", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])).alias("key")
    dealt = deal_tiles(prints.select("print", part).select("print", "key.*"), ["slice", "value"], "print", tile_rows)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["slice", "value", "tile_a", "tile_b"]):
            own = group["print"].to_numpy().view(np.uint64)
            a, b = _compare(own, group["side"].to_numpy(), radius)
            yield pa.record_batch({"a": own[a].view(np.int64), "b": own[b].view(np.int64)})
    return dealt.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    radius: int = 4) -> DataFrame:
    """(key, text_hash, print, component_id, keeper): each row's fingerprint and group.

    ``component_id`` is the smallest key that chains of links within
    ``radius`` bits reach.  ``keeper`` is true for the row with that key and,
    should the key have several texts, the smallest ``text_hash``.  Equal
    texts have equal fingerprints, so only distinct ones are compared.  NULL and
    empty texts share fingerprint 0 and link like others.  Rows with a NULL
    key take part, but name a group only if it has no other keys.
    """
    prints = materialize(docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"),
                                     fingerprint(F.col(text), shingle).alias("print")), "fingerprints")
    row = F.struct(F.col("key").isNull().alias("unnamed"), "key", "text_hash")
    distinct = prints.groupBy("print").agg(F.min(row).alias("first"))
    links = connected_components(linked_fingerprints(distinct.select("print"), radius))
    rooted = (distinct.join(links, F.col("print") == F.col("node"), "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    # Stored, so that the join can split a group with very many fingerprints.
    chosen = materialize(rooted.groupBy("root").agg(F.min("first").alias("chosen")), "keepers")
    found = rooted.join(chosen, "root").select(F.col("print").alias("same"), "chosen")
    return (prints.join(found, F.col("print") == F.col("same"))
            .select(F.col("key").alias(key), "text_hash", "print", F.col("chosen.key").alias("component_id"),
                    row.eqNullSafe(F.col("chosen")).alias("keeper")))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the ``keeper`` of each group, once."""
    keep = (near_duplicates(docs, key, text, **options).where("keeper")
            .select(F.col(key).alias("_keep_key"), F.col("text_hash").alias("_keep_text")).distinct())
    same = Window.partitionBy("_keep_text", "_keep_key").orderBy("_keep_text")
    return (docs.join(keep, (F.xxhash64(text) == F.col("_keep_text")) & F.col(key).eqNullSafe(F.col("_keep_key")))
            .withColumn("_copy", F.row_number().over(same)).where("_copy = 1").select(*docs.columns))
