"""Phrases whose words occur together far more often than by chance.

Phrases are counted in stripes: for each prefix, how often each word follows
it.  Tasks count stripes over slices of text, and Spark adds them up word by
word.  A phrase's extensions, the totals of its parts and the counts of
the phrases that contain it are all read from the merged stripes.

Most phrases of a corpus are rare, and their texts would be most of what
tasks exchange.  So hashes of phrases are counted first, in a byte or two each,
and stripes hold only phrases whose hash is frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkvault.llm.words import mix, slices, split_words
from sparkvault.session import materialize

#: Bytes that end a piece of text; phrases don't cross them.
_BREAKS = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
_LETTERS = ~_BREAKS & ~np.isin(np.arange(256), [*b" \t"])
#: Bytes of text that a task counts at once.
COUNTED = 2 << 20
#: Bytes of counted phrases that a task merges before it passes them on.
HELD = 64 << 20
#: Size of the filter that tasks get, as a power of two in bits: 16 MB, whatever the data.
FILTER = 27
#: Hash values that are counted together in one array, as a power of two.
BLOCK = 22


class Pieces:
    """Words of some texts, and which of them follow each other in one piece."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        found = split_words(texts, _LETTERS)
        self.hashes = found.hashes()
        _, first, self.word = np.unique(self.hashes, return_index=True, return_inverse=True)
        raw = memoryview(found.data)
        self.names = pa.array([str(raw[found.starts[i]:found.ends[i]], "utf-8") for i in first], pa.string())
        langs = langs.dictionary_encode()
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy(zero_copy_only=False)[found.owner()].astype(np.int64)
        breaks = np.concatenate([[0], np.cumsum(_BREAKS[found.data])])
        self.follows = np.zeros(len(self.word) + 1, bool)
        self.follows[1:-1] = breaks[found.starts[1:]] == breaks[found.ends[:-1]]
        self.follows[found.bounds] = False

    def phrases(self, longest: int, known: Filter | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """First words and hashes of all phrases of one word, then two, and so on.

        With ``known``, only of those that it has; a phrase is never more frequent than its start.
        """
        at = np.arange(len(self.word))
        key = np.array([xxhash.xxh64_intdigest(name) for name in self.langs.to_pylist()], np.uint64)[self.lang]
        for size in range(1, longest + 1):
            if size > 1:
                longer = self.follows[at + size - 1]
                at, key = at[longer], key[longer]
            key = mix(key + self.hashes[at + size - 1])
            if known:
                has = known.has(key)
                at, key = at[has], key[has]
            yield at, key


class Filter:
    """Marks of frequent hashes, with few false hits: those phrases are counted and dropped later."""

    def __init__(self, frequent: DataFrame, space: int):
        self.mask = min(space, 1 << FILTER) - 1
        bit = F.col("hash").bitwiseAND(self.mask) + 1
        blocks = (frequent.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("block"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
        marks = np.zeros(1 << (FILTER - 3), np.uint8).reshape(-1, 4096)
        for block, bits in blocks.collect():
            marks[block - 1] = np.frombuffer(bits, np.uint8)
        self.marks = marks.reshape(-1)

    def has(self, key: np.ndarray) -> np.ndarray:
        bit = key & np.uint64(self.mask)
        return (self.marks[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Pieces]:
    for batch in batches:
        start = 0
        for texts in slices(batch["text"], COUNTED):
            yield Pieces(texts, batch["lang"].slice(start, len(texts)))
            start += len(texts)


def frequent_hashes(docs: DataFrame, least: int, longest: int) -> Filter:
    """Marks every phrase of up to ``longest`` words that occurs at least ``least`` times in ``docs`` (lang, text).

    Hashes are cut to a range that grows with the texts, so that few rare phrases share one.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    space = 1 << max(BLOCK, (size // 4).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _slices(batches):
            keys = np.concatenate([key for _, key in pieces.phrases(longest)]) & np.uint64(space - 1)
            keys, n = np.unique(keys, return_counts=True)
            blocks, first = np.unique(keys >> np.uint64(BLOCK), return_index=True)
            # Sorted hashes lie close together: the steps between them take little room.
            parts = [zstandard.compress(np.concatenate([np.diff(k, prepend=k[:1]), times], dtype=np.uint32, casting="unsafe").tobytes(), 1)
                     for k, times in zip(np.split(keys, first[1:]), np.split(n, first[1:]))] if len(keys) else []
            yield pa.record_batch({"block": pa.array(blocks.astype(np.int64)), "least": pa.array(keys[first].astype(np.int64)),
                                   "steps": pa.array(parts, pa.binary())})

    def add(parts: pa.Table) -> pa.Table:
        block = parts["block"][0].as_py() << BLOCK
        total = np.zeros(1 << BLOCK, np.int64)
        for start, steps in zip(parts["least"].to_pylist(), parts["steps"]):
            steps, times = np.frombuffer(zstandard.decompress(steps.as_py()), np.uint32).reshape(2, -1)
            total[np.cumsum(steps, dtype=np.int64) + (start - block)] += times
        return pa.table({"hash": pa.array(np.flatnonzero(total >= least) + block, pa.int64())})

    counted = docs.mapInArrow(count, "block long, least long, steps binary")
    return Filter(counted.groupBy("block").applyInArrow(add, "hash long"), space)


def counted_phrases(pieces: Pieces, longest: int, known: Filter) -> Iterator[pa.RecordBatch]:
    """(lang, prefix, next, n): how often each word follows each prefix in these texts.

    The prefix of a single word is empty.  A NULL word stands for all words of a language.
    """
    total = np.bincount(pieces.lang, minlength=len(pieces.langs))
    yield pa.record_batch({"lang": pieces.langs, "prefix": pa.array([""] * len(total), pa.string()),
                           "next": pa.nulls(len(total), pa.string()), "n": pa.array(total, pa.int64())})
    # The phrase that starts at each word, as its place among the distinct ones.
    phrase, phrases, phrase_lang = pieces.lang.copy(), None, np.arange(len(total))
    for size, (at, _) in enumerate(pieces.phrases(longest, known), 1):
        key, phrase[at], n = np.unique(phrase[at] * len(pieces.names) + pieces.word[at + size - 1], return_inverse=True, return_counts=True)
        prefix, last = key // len(pieces.names), key % len(pieces.names)
        phrase_lang, following = phrase_lang[prefix], pieces.names.take(last)
        yield pa.record_batch({
            "lang": pieces.langs.take(phrase_lang), "next": following, "n": pa.array(n, pa.int64()),
            "prefix": phrases.take(prefix) if phrases is not None else pa.array([""] * len(key), pa.string())
        }).select(["lang", "prefix", "next", "n"])
        phrases = following if phrases is None else pc.binary_join_element_wise(phrases.take(prefix), following, " ")


def stripes(parts: list[pa.RecordBatch]) -> pa.Table:
    """One row per (lang, prefix): its counter, as arrays of following words and their counts."""
    each = pa.Table.from_batches(parts).group_by(["lang", "prefix", "next"], use_threads=False).aggregate([("n", "sum")])
    counters = each.group_by(["lang", "prefix"], use_threads=False).aggregate([("next", "list"), ("n_sum", "list")])
    return counters.rename_columns({"next_list": "next", "n_sum_list": "n"}).select(["lang", "prefix", "next", "n"])


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Merged stripes (lang, prefix, next, n) of all phrases with at least ``least`` occurrences, and (lang, total) words.

    A stripe may have any number of words and is never gathered in one place.
    """
    send = docs.sparkSession.sparkContext.broadcast(frequent_hashes(docs, least, longest))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for pieces in _slices(batches):
            held += counted_phrases(pieces, longest, send.value)
            if sum(part.nbytes for part in held) > HELD:
                yield from stripes(held).to_batches()
                held = []
        if held:
            yield from stripes(held).to_batches()

    counted = docs.mapInArrow(count, "lang string, prefix string, next array<string>, n array<long>")
    merged = materialize(counted.select("lang", "prefix", F.inline(F.arrays_zip("next", "n")))
                         .groupBy("lang", "prefix", "next").agg(F.sum("n").alias("n"))
                         .where((F.col("n") >= least) | F.col("next").isNull()), "stripes")
    return merged.where("next is not null"), merged.where("next is null").select("lang", F.col("n").alias("total"))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    Texts are cut into pieces at ``.,;:!?`` and line breaks, and pieces into
    words at blanks and tabs; A-Z count as a-z.  A phrase has 2 to
    ``longest`` words and a >= ``least`` occurrences.  Of all cuts into two parts with l
    and r occurrences the one with the lowest score 1000 * a * n / (l * r), rounded
    down, counts (ties: the shortest first part); n is the number of words in the language.
    Phrases that occur only within one longer phrase are left out.  Returns lang, rank, phrase, a,
    l, r, n, score.  NULL texts are empty and a NULL language is 'und'.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found, totals = phrase_counts(docs, least, longest)
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    known = found.select("lang", "prefix", phrase.alias("phrase"), F.col("n").alias("a"))
    part = known.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("a").alias("times"))
    candidates = known.where("prefix != ''")
    # One word more on either side is enough: whatever lies between two phrases occurs as often as they do.
    rest = F.expr("substring(phrase, locate(' ', phrase) + 1)")
    longer = (candidates.select("lang", F.explode(F.array("prefix", rest)).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    kept = candidates.join(longer, ["lang", "phrase"], "left").where("within is null or within < a")
    words = F.split("phrase", " ")
    cuts = F.explode(F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("left"),
        F.array_join(F.slice(words, k + 1, F.size(words) - k), " ").alias("right"))))
    cut = kept.select("lang", "phrase", "a", cuts.alias("cut")).select("lang", "phrase", "a", "cut.*")
    for side, times in (("left", "l"), ("right", "r")):
        cut = (cut.join(part.withColumnRenamed("times", times), (F.col("lang") == F.col("_lang")) & (F.col(side) == F.col("_part")))
               .drop("_lang", "_part"))
    # Products pass 64 bits.
    score = F.expr("cast(a * 1000 as decimal(19, 0)) * cast(total as decimal(18, 0)) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    lowest = (cut.join(totals, "lang").withColumn("score", score).groupBy("lang", "phrase", "a", F.col("total").alias("n"))
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
