"""Benchmark passages in training documents, found by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.words import ALPHANUMERIC, Words, mix, slices, split_words
from sparkvault.session import materialize

#: Words in a fingerprint.
GRAM = 5
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)
FOUND = "struct<n_words: long, starts: array<long>, ends: array<long>, items: array<string>>"


def grams(hashes: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on; the largest value where the text ends before."""
    out = np.zeros(len(hashes), np.uint64)
    for i in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15)
        out[:max(0, len(hashes) - i)] += hashes[i:]
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
    return np.where(left >= width, np.minimum(mix(out), _LAST - np.uint64(1)), _LAST)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (a minimum or maximum) of each ``width`` neighbours, by the first of them."""
    span = 1
    while span * 2 <= width:
        values, span = pick(values[:-span], values[span:]), span * 2
    rest = width - span
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def fingerprints(prints: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the least hash of some ``window`` neighbouring ones (of all, where fewer)."""
    if not len(prints):
        return np.zeros(0, int)
    padded = np.concatenate([prints, np.full(max(0, window - len(prints)), _LAST)])
    least = _sliding(padded, window, np.minimum)
    around = np.concatenate([np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)])
    return np.flatnonzero((_sliding(around, window, np.maximum)[:len(prints)] == prints) & (prints != _LAST))


@dataclass
class Index:
    """Passages of a block of benchmark items."""

    prints: np.ndarray   # sorted fingerprints of items of at least a window's length
    passages: dict       # by passage length: sorted hashes, item number of each
    names: np.ndarray    # item ids as text


def build_index(names: list, texts: pa.Array, window: int) -> Index:
    """Every ``window`` consecutive words of an item, or all of a shorter item's words."""
    words = split_words(texts, ALPHANUMERIC)
    hashes, sizes = words.hashes(), np.diff(words.bounds)
    prints = grams(hashes, words.bounds, GRAM)
    chosen = fingerprints(prints, window - GRAM + 1)
    passages, owner = {}, words.owner()
    for width in sorted({min(int(n), window) for n in sizes if n}):
        every = grams(hashes, words.bounds, width)
        use = (every != _LAST) & ((sizes == width) | (width == window))[owner]
        pairs = np.unique(np.stack([every[use], owner[use].astype(np.uint64)]), axis=1)
        passages[width] = (pairs[0], pairs[1].astype(int))
    return Index(np.unique(prints[chosen]), passages, np.array([None if x is None else str(x) for x in names], object))


def _hits(words: Words, index: Index, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per passage length: first words of the passages found, and the item each belongs to."""
    hashes = words.hashes()
    for width, (known, items) in index.passages.items():
        if width == window:
            # A shared passage has a fingerprint in common; extend each common one to the passages around it.
            prints = grams(hashes, words.bounds, GRAM)
            chosen = fingerprints(prints, window - GRAM + 1)
            shared = chosen[np.isin(prints[chosen], index.prints)]
            first = np.unique((shared[:, None] - np.arange(window - GRAM + 1)).ravel())
            first = first[first >= 0]
            if not len(first):
                continue
        else:
            first = np.arange(len(hashes))
        every = grams(hashes, words.bounds, width)[first]
        low, high = np.searchsorted(known, every), np.searchsorted(known, every, side="right")
        found = np.flatnonzero((high > low) & (every != _LAST))
        n = (high - low)[found]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield width, np.repeat(first[found], n), items[np.repeat(low[found], n) + within]


def _spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _search(texts: pa.Array, index: Index, window: int) -> list[dict]:
    words = split_words(texts, ALPHANUMERIC)
    change = np.zeros(len(words.starts) + 1, int)
    items = [set() for _ in range(len(texts))]
    for width, first, owner in _hits(words, index, window):
        at = np.unique(first)
        np.add.at(change, at, 1)
        np.add.at(change, at + width, -1)
        documents = np.searchsorted(words.bounds, first, side="right") - 1
        for i, item in np.unique(np.stack([documents, owner]), axis=1).T if len(first) else ():
            items[i].add(index.names[item])
    covered = np.cumsum(change[:-1]) > 0
    out = []
    for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
        starts, ends = _spans(covered[a:b]) if items[i] else ((), ())
        out.append({"n_words": int(b - a), "starts": list(starts), "ends": list(ends), "items": sorted(items[i] - {None})})
    return out


def _merge(a: dict, b: dict) -> dict:
    """Findings of one document in two blocks of items."""
    mask = np.zeros(a["n_words"], bool)
    for found in (a, b):
        for start, end in zip(found["starts"], found["ends"]):
            mask[start:end] = True
    starts, ends = _spans(mask)
    return {"n_words": a["n_words"], "starts": list(starts), "ends": list(ends), "items": sorted({*a["items"], *b["items"]})}


def _finder(index, window: int):
    kind = pa.struct([("n_words", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found = [x for part in slices(texts) for x in _search(part, index.value, window)]
        return pa.array([x if old is None else _merge(old, x) for x, old in zip(found, earlier.to_pylist())], kind)
    return find


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = 13, block_bytes: int = 16 << 20,
                  name: str = "found") -> DataFrame:
    """Add a column (n_words, starts, ends, items): benchmark passages in each document.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  A passage is any ``window`` consecutive words of an item, or all
    words of a shorter one.  ``starts`` and ``ends`` bound the runs of document
    words that lie in passages; ``items`` are the ids, as sorted text, of the
    items they come from.

    Both sides keep the least 5-word hash of every few neighbouring ones,
    which guarantees a common fingerprint in every common passage; those found are
    extended to whole passages.  Documents are not shuffled: the items' index
    is broadcast in blocks of about ``block_bytes`` of text, and a larger
    benchmark takes one pass over the documents for each block.  NULL and empty texts have no
    words, items without words are in no document, and repeated items count
    once per id.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = 1 + size // block_bytes
    dealt = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("text"),
                             F.pmod(F.xxhash64(item, item_text), F.lit(blocks)).alias("block"))
    out = docs.withColumn(name, F.lit(None).cast(FOUND))
    for block in range(blocks):
        rows = dealt.where(F.col("block") == block).select("id", "text").toArrow()
        texts = pa.concat_arrays([x.cast(pa.large_string()) for x in rows["text"].chunks] or [pa.array([], pa.large_string())])
        index = spark.sparkContext.broadcast(build_index(rows["id"].to_pylist(), texts, window))
        if block:
            out = materialize(out, "passages")
        out = out.withColumn(name, _finder(index, window)(F.col(text), F.col(name)))
    return out


def covered_words(found: Column) -> Column:
    """Number of document words that lie in benchmark passages."""
    lengths = F.zip_with(found["starts"], found["ends"], lambda a, b: b - a)
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)


def is_contaminated(found: Column, percent: int = 5) -> Column:
    """Whether passages cover at least ``percent`` of a document's words."""
    hit = covered_words(found)
    return (hit > 0) & (hit * 100 >= found["n_words"] * percent)
