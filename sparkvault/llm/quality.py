"""Text quality classifier on learned subword vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.words import RollingHash, mix, slices, split_words, sum_by_document, utf8
from sparkvault.session import materialize

#: Bytes in the character n-grams.
WIDTHS = (3, 4)
#: The one bucket of a word that repeats the word before it.
REPEATED = 1


def _buckets(texts: pa.Array, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers below ``size`` and each document's bounds in them, per kind of feature.

    The kinds are character n-grams of each width, words, pairs of
    neighbouring words, and one constant for every document.
    """
    data, offsets = utf8(texts)
    rolling, kinds = RollingHash(data), []
    for width in WIDTHS:
        first = np.arange(len(data) - width + 1) if len(data) >= width else np.zeros(0, int)
        inside = np.ones(len(first), bool)
        crossing = (offsets[1:-1, None] - np.arange(1, width)).ravel()
        inside[crossing[(crossing >= 0) & (crossing < len(first))]] = False
        kinds.append(((rolling.every(width) + np.uint64(width))[inside], np.searchsorted(first[inside], offsets)))
    words = split_words(texts, lower=False)
    hashes = rolling.of(words.starts, words.ends)
    kinds.append((hashes, words.bounds))
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    pairs[hashes[:-1] == hashes[1:]] = REPEATED
    owner = words.owner()
    same = owner[:-1] == owner[1:]
    kinds.append((pairs[same], np.searchsorted(owner[:-1][same], np.arange(len(texts) + 1))))
    kinds.append((np.zeros(len(texts), np.uint64), np.arange(len(texts) + 1)))
    return [((x % np.uint64(size)).astype(np.int32), bounds) for x, bounds in kinds]


def bucket_counts(text: Column, size: int) -> Column:
    """Distinct feature numbers of a text and their shares of all its features."""
    @F.arrow_udf("struct<ids: array<int>, shares: array<float>>")
    def count(texts: pa.Array) -> pa.Array:
        ids, shares = [], []
        for part in slices(texts):
            kinds = _buckets(part, size)
            for i in range(len(part)):
                found, n = np.unique(np.concatenate([x[b[i]:b[i + 1]] for x, b in kinds]), return_counts=True)
                ids.append(found)
                shares.append((n / n.sum()).astype(np.float32))
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["ids", "shares"])
    return count(text)


def fit(examples: DataFrame, text: str = "text", label: str = "label", size: int = 1 << 18,
        width: int = 16, epochs: int = 8, rate: float = 0.5, seed: int = 7,
        most_features: int = 1 << 25) -> np.ndarray:
    """Learn from (text, 0 or 1) rows; returns one number per feature bucket.

    ``examples`` must be a bounded number of rows.  Their features come to the
    driver, eight bytes each and about 40 KB for a document of 3,000
    characters.  If there are more than ``most_features``, as in a sample of
    books, it learns from as many texts, in the order of their hashes, as
    stay within that number.  Every bucket has a
    vector of ``width`` numbers; a document is the mean of its features'
    vectors, and a softmax layer on it gives the two classes'
    probabilities.  Vectors and layer are trained by stochastic gradient
    descent, one document at a time.  The layer is linear, so each bucket's
    vector is folded into its share of the difference between the
    classes.  Without examples every text scores 0.5.
    """
    counted = materialize(examples.select(bucket_counts(F.col(text), size).alias("x"), F.col(label).cast("int").alias("y"),
                                          F.xxhash64(text).alias("key")), "examples")
    sizes = counted.select("key", F.size("x.ids").cast("long").alias("n")).toArrow().sort_by("key")
    beyond = np.flatnonzero(np.cumsum(sizes["n"].to_numpy()) > most_features)
    if len(beyond):
        counted = counted.where(F.col("key") < sizes["key"][beyond[0]].as_py())
    rows = counted.toArrow()
    x = rows["x"].combine_chunks()
    ids, shares = (x.field(i).flatten().to_numpy(zero_copy_only=False) for i in (0, 1))
    bounds = np.concatenate([[0], np.cumsum(x.field(0).value_lengths().to_numpy(zero_copy_only=False))]).astype(int)
    labels = rows["y"].to_numpy()
    # The sample's rows arrive in any order; a fixed order makes runs agree.
    order = np.argsort(rows["key"].to_numpy(), kind="stable")
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / width, 1 / width, (size, width)).astype(np.float32)
    layer = np.zeros((width, 2), np.float32)
    for step in range(epochs * len(order)):
        if step % len(order) == 0:
            queue = rng.permutation(order)
        i = queue[step % len(order)]
        own, share = ids[bounds[i]:bounds[i + 1]], shares[bounds[i]:bounds[i + 1]]
        mean = share @ vectors[own]
        odds = np.exp(mean @ layer - np.max(mean @ layer))
        error = odds / odds.sum()
        error[labels[i]] -= 1
        pace = np.float32(rate * (1 - step / (epochs * len(order))))
        back = layer @ error
        layer -= pace * np.outer(mean, error)
        vectors[own] -= pace * np.outer(share, back) * np.float32(len(own) ** 0.5)
    return vectors @ (layer[:, 1] - layer[:, 0])


def quality(text: Column, weights) -> Column:
    """Probability of class 1 for a whole text; ``weights`` is a broadcast result of ``fit``.

    NULL and empty texts have only the feature that all documents share.
    """
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = weights.value.astype(np.float64)
        for texts in batches:
            parts = [np.zeros(0)]
            for part in slices(texts):
                kinds = _buckets(part, len(table))
                total = sum(sum_by_document(table[x], b) for x, b in kinds)
                parts.append(1 / (1 + np.exp(-total / sum(np.diff(b) for _, b in kinds))))
            yield pa.array(np.concatenate(parts))
    return score(text)


def fold(key: Column, folds: int = 5) -> Column:
    """A document's fold from the CRC-32 of its id as text (NULL: 0)."""
    return F.coalesce(F.crc32(key.cast("string")), F.lit(0)) % folds


def train_on_labels(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                    text: str = "text", held_out: int = 0, training_rows: int = 3000):
    """Fit on a sample of labelled documents and broadcast the result.

    The sample is the ``training_rows`` documents with the smallest hashes
    among those labelled and outside fold ``held_out``; that bound, and the
    one on features in ``fit``, keep the driver's share fixed.  Repeated labels of a document count as the lowest.
    """
    sample = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (fold(F.col(key)) != held_out))
              .groupBy(F.col(key).alias("key")).agg(F.min(label).alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(training_rows))
    examples = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                .join(F.broadcast(sample), "key").dropDuplicates(["key"]))
    return docs.sparkSession.sparkContext.broadcast(fit(examples))
