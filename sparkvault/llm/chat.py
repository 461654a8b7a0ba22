"""Conversations as training texts that mark turns and what a model learns from.

A run of turns of one role is written as ``start role between text between
text end``.  Texts and roles that contain such control strings are escaped, so
the turns can be read back exactly and no text can pass for a turn.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Control strings of a chat format.

    ``reserved`` are further strings that tokenizers take for control tokens.
    Each control string begins with a character that it has nowhere else.
    """

    start: str = "<|im_start|>"
    between: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        strings = (self.start, self.between, self.end, *self.reserved)
        if any(len(s) < 2 or "\\" in s or s[0] in "".join(t[1:] for t in strings) for s in strings):
            raise ValueError("control strings need two characters, no backslash and a first character that none has later")

    def _inside(self, slashes: str) -> str:
        """Pattern of the place after a control string's first character, from which ``slashes`` are taken."""
        strings = (self.start, self.between, self.end, *self.reserved)
        firsts = "".join(sorted({re.escape(s[0]) for s in strings}))
        rests = "|".join(re.escape(s[1:]) for s in strings)
        return rf"([{firsts}]){slashes}(?=\\*(?:{rests}))"

    def escaped(self, text: Column) -> Column:
        """``text`` with a backslash after the first character of each control string.

        One that has backslashes there already gets another, so ``unescaped`` restores any text.
        """
        return F.regexp_replace(text, self._inside(""), r"$1\\")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside(r"\\"), "$1")


def format_conversations(rows: DataFrame, template: Template = Template(), key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text", learned: str = "assistant") -> DataFrame:
    """One row per conversation: ``key`` and segments, an array of (text, learn).

    The segments joined are the formatted conversation; a model learns from
    those with ``learn``, the texts of the role ``learned``.  Turns come in the
    order of ``turn`` (NULL first), then role and text.  Adjacent turns of one role share a
    header and stay apart.  NULL roles and texts are empty, repeated rows are turns of their
    own, and a NULL ``key`` is a conversation.  A conversation is one value, which Spark limits to 2 GB.
    """
    clean = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turns = rows.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), clean(role).alias("role"), clean(text).alias("text")))).alias("_turns"))
    piece = lambda value, learn: F.struct(value.alias("text"), learn.alias("learn"))

    def marked(now: Column, before: Column) -> Column:
        """A turn's segments; ``before`` is NULL at the first turn and ``now`` after the last one."""
        header = F.concat(F.lit(template.start), template.escaped(now["role"]), F.lit(template.between))
        mark = (F.when(now.isNull(), F.lit(template.end)).when(before.isNull(), header)
                .when(now["role"] == before["role"], F.lit(template.between)).otherwise(F.concat(F.lit(template.end), header)))
        marks = F.array(piece(mark, F.lit(False)))
        return F.when(now.isNull(), marks).otherwise(
            F.concat(marks, F.array(piece(template.escaped(now["text"]), now["role"] == learned))))

    earlier = F.concat(F.array(F.lit(None)), "_turns")
    return turns.select(key, F.flatten(F.zip_with("_turns", earlier, marked)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """The texts that a model learns from, as they were before escaping, with nothing between them."""
    learned = F.filter(segments, lambda s: s["learn"])
    return F.array_join(F.transform(learned, lambda s: template.unescaped(s["text"])), "")


def read_turns(conversation: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    pieces = lambda value, mark: F.split(value, re.escape(mark), -1)
    # What follows the last end mark is empty.
    runs = F.filter(pieces(conversation, template.end), lambda run: run != "")
    parts = F.transform(runs, lambda run: pieces(F.substr(run, F.lit(len(template.start) + 1)), template.between))
    # The first part is the role of all others.
    turns = lambda run: F.transform(F.slice(run, F.lit(2), F.size(run) - 1), lambda text: F.struct(
        template.unescaped(F.get(run, F.lit(0))).alias("role"), template.unescaped(text).alias("text")))
    return F.flatten(F.transform(parts, turns))
