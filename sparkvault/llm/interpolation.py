"""Word-pair language model with deleted interpolation.

A token's probability mixes three estimates: its relative frequency after the
token before it, its relative frequency anywhere, and a uniform share.  The
mixture depends on how often the preceding token was seen.  Counts cover all
learning documents.

Tokens are far too many to shuffle one by one, so documents are dealt to
chunks, and tasks exchange sorted arrays of hashed keys: each chunk sends
every shard of the key space its distinct keys and their counts, and gets the
corpus totals back in the same order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.words import mix, slices, split_words
from sparkvault.session import materialize

#: The token after each text, which is also what a text's first word follows.
END = np.uint64(0x5851F42D4C957F2C)
#: Parts of a chunk's learning documents whose counts are left out in turn.
BLOCKS = 4
#: Steps per doubling in the tables from which the mixture is learned.
STEPS = 8


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and each text's bounds."""
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, int)]
    for part in slices(texts):
        words = split_words(part)
        hashes.append(np.insert(words.hashes(), words.bounds[1:], END))
        sizes.append(np.diff(words.bounds) + 1)
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(int)


def _keys(tokens: np.ndarray) -> np.ndarray:
    """Keys of all tokens (even), then of each with the one before it (odd)."""
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    pairs = mix(before * np.uint64(0xD6E8FEB86659FD93) + tokens)
    return np.concatenate([tokens & ~np.uint64(1), pairs | np.uint64(1)])


def _pack(numbers: np.ndarray) -> bytes:
    """Bytes of equal rank side by side: high zero bytes compress to nothing."""
    return np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _ask(shards: int):
    """Per chunk: the distinct keys and own counts, cut by shard of the key space."""
    width = (1 << 64) // shards

    def ask(chunk: pa.Table) -> pa.Table:
        tokens, bounds = _tokens(chunk["text"].combine_chunks())
        learn = np.repeat(chunk["learn"].to_numpy(), np.diff(bounds))
        keys, place = np.unique(_keys(tokens), return_inverse=True)
        own = np.bincount(place[np.tile(learn, 2)], minlength=len(keys))
        cuts = np.searchsorted(keys, np.array([i * width for i in range(shards)], np.uint64))
        cuts = np.append(cuts, len(keys))
        some = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "shard": pa.array(some, pa.int64()), "chunk": pa.array([chunk["chunk"][0].as_py()] * len(some), pa.int64()),
            "keys": pa.array([_pack(np.diff(keys[cuts[i]:cuts[i + 1]], prepend=np.uint64(0))) for i in some], pa.binary()),
            "counts": pa.array([_pack(own[cuts[i]:cuts[i + 1]]) for i in some], pa.binary())})
    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Per shard: the totals of each chunk's keys, and a row (chunk -1) of token and type counts."""
    keys = [np.cumsum(_unpack(x.as_py()), dtype=np.uint64) for x in asked["keys"]]
    own = np.concatenate([_unpack(x.as_py()) for x in asked["counts"]])
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, weights=own, minlength=len(known)).astype(np.uint64)
    words = totals[(known & np.uint64(1)) == 0]
    answers = [_pack(x) for x in np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])]
    return pa.table({
        "chunk": pa.array(asked["chunk"].to_pylist() + [-1], pa.int64()),
        "shard": pa.array(asked["shard"].to_pylist() + asked["shard"].to_pylist()[:1], pa.int64()),
        "totals": pa.array(answers + [_pack(np.array([words.sum(), np.count_nonzero(words)]))], pa.binary())})


def _levels(counts: np.ndarray) -> np.ndarray:
    """0 for 0, then one more for each doubling."""
    return np.where(counts > 0, np.floor(np.log2(np.maximum(counts, 1))) + 1, 0).astype(int)


def _left_out(totals, place, owner, learn, n) -> tuple[np.ndarray, np.ndarray]:
    """How often each (context level, pair ratio, word count) arises when a block's own counts are left out."""
    codes = []
    for block in range(BLOCKS):
        mine = learn[owner] & (owner % BLOCKS == block)
        rest = totals - np.bincount(place[np.tile(mine, 2)], minlength=len(totals))
        word, pair = rest[place[:n]], rest[place[n:]]
        context = np.concatenate([word[-1:], word[:-1]])  # the last token is an end
        word, pair, context = word[mine], pair[mine], context[mine]
        ratio = np.where(pair > 0, np.rint(STEPS * np.log2(np.maximum(context, 1) / np.maximum(pair, 1))) + 1, 0)
        size = np.where(word > 0, np.rint(STEPS * np.log2(np.maximum(word, 1))) + 1, 0)
        codes.append(((_levels(context) << 20) + (ratio.astype(int) << 10) + size.astype(int)))
    return np.unique(np.concatenate(codes), return_counts=True)


def _attach(chunk: pa.Table, answers: pa.Table) -> pa.Table:
    """Per document: corpus counts of its tokens and token pairs; then a row for the mixture or the totals."""
    empty = pa.array([], pa.list_(pa.int64()))
    answers = answers.sort_by("shard")
    totals = np.concatenate([_unpack(x.as_py()) for x in answers["totals"]]).astype(np.int64) if len(answers) else np.zeros(0, np.int64)
    if not len(chunk):  # the shards' own figures
        return pa.table({"id": pa.nulls(1, chunk["id"].type), "words": empty.take(pa.array([None], pa.int64())), "pairs": empty.take(pa.array([None], pa.int64())),
                         "codes": pa.array([[-2, -1]], pa.list_(pa.int64())),
                         "weights": pa.array([[int(totals[0::2].sum()), int(totals[1::2].sum())]], pa.list_(pa.int64()))})
    tokens, bounds = _tokens(chunk["text"].combine_chunks())
    _, place = np.unique(_keys(tokens), return_inverse=True)
    n, owner = len(tokens), np.repeat(np.arange(len(chunk)), np.diff(bounds))
    codes, weights = _left_out(totals, place, owner, chunk["learn"].to_numpy(), n)
    lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(totals[x])) for x in (place[:n], place[n:])]
    nothing = [None] * len(chunk)
    return pa.table({
        "id": pa.chunked_array([*chunk["id"].chunks, pa.nulls(1, chunk["id"].type)]),
        **{name: pa.chunked_array([x, pa.nulls(1, x.type)]) for name, x in zip(("words", "pairs"), lists)},
        "codes": pa.array(nothing + [codes.tolist()], pa.list_(pa.int64())),
        "weights": pa.array(nothing + [weights.tolist()], pa.list_(pa.int64()))})


def learn_mixture(codes: np.ndarray, weights: np.ndarray, tokens: int, types: int, rounds: int = 60) -> np.ndarray:
    """Shares of pair, word and uniform estimates per context level, by expectation-maximisation."""
    level, ratio, size = codes >> 20, (codes >> 10) & 1023, codes & 1023
    parts = np.stack([np.where(ratio > 0, 2.0 ** (-(ratio - 1) / STEPS), 0),
                      np.where(size > 0, 2.0 ** ((size - 1) / STEPS) / max(tokens, 1), 0),
                      np.full(len(codes), 1 / (types + 1))], axis=1)
    shares = np.tile([0.3, 0.5, 0.2], (65, 1))
    shares[0] = [0, 0.8, 0.2]
    for _ in range(rounds):
        expected = shares[level] * parts
        expected *= (weights / expected.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(level, weights=expected[:, i], minlength=65) for i in range(3)], axis=1)
        seen = sums.sum(axis=1) > 0
        shares[seen] = np.maximum(sums[seen] / sums[seen].sum(axis=1, keepdims=True), 1e-6)
    return shares / shares.sum(axis=1, keepdims=True)


def _scores(tokens: int, types: int, shares: np.ndarray):
    @F.arrow_udf("struct<n_known: long, base_score: double, score: double>")
    def score(words: pa.Array, pairs: pa.Array) -> pa.Array:
        rows = []
        for w, p in zip(words, pairs):
            word, pair = (x.values.to_numpy().astype(np.float64) for x in (w, p))
            context = np.concatenate([word[-1:], word[:-1]])
            part = shares[_levels(context)]
            mixed = part[:, 0] * pair / np.maximum(context, 1) + part[:, 1] * word / max(tokens, 1) + part[:, 2] / (types + 1)
            rows.append((int(np.count_nonzero(word)), float(np.log10((word + 0.5) / (tokens + 0.5 * (types + 1))).sum()), float(np.log10(mixed).sum())))
        known, base, own = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(own, pa.float64())], ["n_known", "base_score", "score"])
    return score


def score_documents(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text",
                    chunk_bytes: int = 8 << 20) -> DataFrame:
    """One row per document: key, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows where ``learn`` is true and scores all.
    Words are runs of bytes other than ASCII white space with A-Z in lower case; every
    text ends with one more token.  ``base_score`` is the log10 probability
    under single-word counts with half a count added to each, ``score`` that
    under the mixture.  NULL texts count as empty, and repeated rows each
    count.  ``chunk_bytes`` of text are held by one task at a time.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = 1 + size // chunk_bytes
    dealt = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"),
                        F.pmod(F.xxhash64(key, text), F.lit(chunks)).alias("chunk"))
    answers = (dealt.groupBy("chunk").applyInArrow(_ask(chunks), "shard long, chunk long, keys binary, counts binary")
               .groupBy("shard").applyInArrow(_answer, "chunk long, shard long, totals binary"))
    kind = dealt.schema["id"].dataType.simpleString()
    counted = materialize(dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _attach, f"id {kind}, words array<long>, pairs array<long>, codes array<long>, weights array<long>"), "token_counts")
    # At most one row per combination of quantised levels, whatever the input.
    table = (counted.where("codes is not null").select(F.explode(F.arrays_zip("codes", "weights")).alias("x"))
             .groupBy("x.codes").agg(F.sum("x.weights").alias("n")).toArrow())
    codes, weights = table["codes"].to_numpy(), table["n"].to_numpy()
    tokens, types = (int(weights[codes == x].sum()) for x in (-2, -1))
    shares = learn_mixture(codes[codes >= 0], weights[codes >= 0], tokens, types)
    return (counted.where("codes is null").withColumn("x", _scores(tokens, types, shares)("words", "pairs"))
            .select(F.col("id").alias(key), F.size("words").cast("long").alias("n_tokens"), "x.n_known",
                    F.lit(tokens).cast("long").alias("train_tokens"), "x.base_score", "x.score"))
