"""Exact token counts of texts and of all their prefixes."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkvault.llm.words import NOT_SPACE, RollingHash, slices, utf8

#: Entries of each table that a task remembers before it starts afresh.
REMEMBERED = 300_000
#: Bytes of text handled at once: the more, the fewer chunks are looked up twice.
LARGE = 2 << 20
#: Byte ends of non-ASCII white space: (last byte, byte before).
_WIDE_SPACE = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_WIDE_LEAD = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])
#: Endings that a byte-level tokenizer cuts off as pieces of their own.
_ENDINGS = {"'re", "'ve", "'ll"}
_RUN = re.compile(r"[^\S\x1c-\x1f]+")


class PrefixCounter:
    """Token counts of a byte-level BPE tokenizer by dynamic programming.

    A text's last token depends only on which earlier prefix it follows: it is
    the one vocabulary entry that ends there and that merges leave apart from
    the prefix's own last token.  So one pass finds the last token and the count of every
    prefix, each from a shorter one.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, added)) or "(?!)")
        self.tokens = ahocorasick.Automaton()
        for token in self.tokenizer.get_vocab(with_added_tokens=False):
            self.tokens.add_word(token, (len(token), token))
        self.tokens.make_automaton()
        self._apart: dict[tuple[str, str], bool] = {}
        self._pieces_seen: dict[str, int] = {}
        self._counts: dict[int, int] = {}

    def _stays(self, before: str, token: str) -> bool:
        """Whether merges keep ``token`` whole and apart from the token ``before``."""
        if len(self._apart) > REMEMBERED:
            self._apart.clear()
        parts = [t.value for t in self.tokenizer.model.tokenize(before + token)]
        self._apart[before, token] = stays = parts == ([before, token] if before else [token])
        return stays

    def piece(self, piece: str) -> list[int]:
        """Counts of a piece's prefixes, by number of bytes; no token crosses pieces."""
        last, counts, solved, apart = [""], [0], 0, self._apart
        for end, (size, token) in self.tokens.iter(piece):  # all tokens ending at each byte
            if end < solved:
                continue
            before = last[end + 1 - size]
            stays = apart.get((before, token))
            if stays or stays is None and self._stays(before, token):
                last.append(token)
                counts.append(counts[end + 1 - size] + 1)
                solved += 1
        return counts

    def _total(self, piece: str) -> int:
        total = self._pieces_seen.get(piece)
        if total is None:
            if len(self._pieces_seen) > REMEMBERED:
                self._pieces_seen.clear()
            total = self._pieces_seen[piece] = self.piece(piece)[-1]
        return total

    def _pieces(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(text)

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        total, start = 0, 0
        for found in self.special.finditer(text):
            total += 1 + sum(self._total(p) for p, _ in self._pieces(text[start:found.start()]))
            start = found.end()
        return total + sum(self._total(p) for p, _ in self._pieces(text[start:]))

    def prefixes(self, text: str) -> array:
        """Tokens of text[:0], text[:1], ... and the whole text."""
        counts, start = array("q", [0]), 0
        for found in [*self.special.finditer(text), None]:
            part = text[start:found.start() if found else len(text)]
            for piece, (a, b) in self._pieces(part):
                table, at, before = self.piece(piece), 0, counts[-1]
                for character in part[a:b]:
                    at += len(character.encode())
                    counts.append(before + table[at])
                if part[a:b] in _ENDINGS:
                    # Cut here, the apostrophe and the letter are separate pieces.
                    counts[-2] = before + 2
            run = None
            for run in _RUN.finditer(part):
                # White space that ends a text is one piece; its last space joins a word that follows.
                table, at = self.piece(self._pieces(run[0])[0][0]), 0
                for i, character in enumerate(run[0], start + run.start() + 1):
                    at += len(character.encode())
                    counts[i] = counts[start + run.start()] + table[at]
            if found:
                # Part of a special token's string is ordinary text, which may join what stands before it.
                since = start + (run.start() if run else 0)
                counts.extend([counts[since] + self.count(text[since:i]) for i in range(found.start() + 1, found.end())])
                counts.append(counts[found.start()] + 1)
                start = found.end()
        return counts

    def column(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text.

        Texts are cut where ASCII white space begins.  No token crosses such a cut,
        so a chunk has the same count in every text and is worked
        out once.
        """
        data, offsets = utf8(texts)
        space = ~NOT_SPACE[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = space[1:] & ~space[:-1]
        if len(data) > 2:  # a run may begin with wider white space
            cut[2:] &= ~(_WIDE_SPACE[data[1:-1]] & _WIDE_LEAD[data[:-2]])
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        hashes, first, place = np.unique(RollingHash(data).of(starts, ends), return_index=True, return_inverse=True)
        if len(self._counts) > REMEMBERED:
            self._counts.clear()
        known, raw = self._counts, memoryview(data)
        counts = np.zeros(len(hashes), np.int64)
        for i, key in enumerate(hashes.tolist()):
            n = known.get(key)
            if n is None:
                at = first[i]
                n = known[key] = self.count(str(raw[starts[at]:ends[at]], "utf-8"))
            counts[i] = n
        total = np.concatenate([[0], np.cumsum(counts[place])])
        bounds = np.searchsorted(starts, offsets)
        return total[bounds[1:]] - total[bounds[:-1]]


def check_definition(definition: str) -> None:
    """Raise an error for a tokenizer whose counts can't be added up from pieces of a text.

    That needs byte-level pieces of the text as it stands: no normaliser, and no
    space put before a text.
    """
    parts = json.loads(definition)
    steps = parts["pre_tokenizer"] or {}
    if parts["normalizer"] is not None or steps.get("type") != "ByteLevel" or steps["add_prefix_space"] or not steps.get("use_regex", True):
        raise ValueError("token counts need a byte-level tokenizer without normalizer or added prefix space")


def _definition(spark: SparkSession, path: str):
    """The tokenizer file's text, read once and sent to every executor."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    check_definition(definition)
    return spark.sparkContext.broadcast(definition)


def token_count(spark: SparkSession, text: Column, path: str) -> Column:
    """Tokens of whole texts under the byte-level BPE tokenizer in ``path`` (.json); NULL: 0.

    No tokens are added around a text.  Strings of special tokens in a text
    count as those tokens.
    """
    definition = _definition(spark, path)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixCounter(definition.value)
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *(counter.column(part) for part in slices(texts, LARGE))]))
    return count(text)


def prefix_counts(spark: SparkSession, text: Column, path: str) -> Column:
    """Tokens of every prefix of each text, from none of its characters to all (NULL: NULL).

    Stored once, they answer any question about lengths: element n has the tokens
    of the first n characters, and ``first_tokens`` cuts texts to a limit.
    """
    definition = _definition(spark, path)

    @F.arrow_udf("array<int>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixCounter(definition.value)
        for texts in batches:
            yield pa.array([None if x is None else np.frombuffer(counter.prefixes(x), np.int64).astype(np.int32)
                            for x in texts.to_pylist()], pa.list_(pa.int32()))
    return count(text)


def first_tokens(text: Column, counts: Column, limit: int) -> Column:
    """The longest prefix of each text with at most ``limit`` tokens, read from its ``prefix_counts``."""
    # A longer prefix can have fewer tokens, so the last one that fits counts.
    fits = F.transform(counts, lambda n, i: F.when(n <= limit, i))
    return F.substr(text, F.lit(1), F.array_max(fits))


def truncated(spark: SparkSession, text: Column, path: str, limit: int) -> Column:
    """The longest prefix of each text with at most ``limit`` tokens (NULL: NULL).

    For several limits, store ``prefix_counts`` and use ``first_tokens``.
    """
    return first_tokens(text, prefix_counts(spark, text, path), limit)
