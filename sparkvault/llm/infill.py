"""Fill-in-the-middle examples from texts stored as seekable compressed frames.

A text is kept as zstandard frames that can each be read alone, with the
number of units up to each frame's end; a unit is a word with the white space
before it.  Cutting a text opens only the frames in which cuts fall.  The others
move as they are, since frames put one after the other are a valid
zstandard stream.
"""

from __future__ import annotations

import hashlib
import io
import re
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
#: Characters from which on a frame ends with the unit it is in.
FRAME = 1 << 16
#: Marks before the first part, the last part and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_FRAMES = pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))
_EXAMPLE = pa.struct([("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("data", pa.binary())])


def _frame(units: int, text: str) -> dict:
    return {"units": units, "chars": len(text), "data": zstandard.compress(text.encode())}


def _open(frame: dict) -> str:
    return zstandard.decompress(frame["data"]).decode()


def to_frames(text: str, size: int = FRAME) -> list[dict]:
    """A text's frames, each with its own number of units and characters."""
    frames, start, units = [], 0, 0
    for unit in UNIT.finditer(text):
        units += 1
        if unit.end() - start >= size or unit.end() == len(text):
            frames.append(_frame(units, text[start:unit.end()]))
            start, units = unit.end(), 0
    return frames


def cut_frames(frames: list[dict], units: int) -> tuple[list[dict], list[dict]]:
    """The frames before and after the first ``units`` units; at most one frame is opened."""
    for i, end in enumerate(accumulate(frame["units"] for frame in frames)):
        if end == units:
            return frames[:i + 1], frames[i + 1:]
        if end > units:
            inside = units - (end - frames[i]["units"])
            if not inside:
                return frames[:i], frames[i:]
            text = _open(frames[i])
            place = next(unit.end() for n, unit in enumerate(UNIT.finditer(text), 1) if n == inside)
            return ([*frames[:i], _frame(inside, text[:place])], [_frame(end - units, text[place:]), *frames[i + 1:]])
    return frames, []


def _reader(data: bytes) -> io.BufferedReader:
    return io.BufferedReader(zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True))


@F.arrow_udf(from_arrow_type(_FRAMES))
def frames_of(texts: pa.Array) -> pa.Array:
    """Frames of each text, with units and characters up to each frame's end (NULL and empty texts have none)."""
    def cumulative(text):
        units = chars = 0
        for frame in to_frames(text or ""):
            units, chars = units + frame["units"], chars + frame["chars"]
            yield frame | {"units": units, "chars": chars}
    return pa.array([list(cumulative(text.as_py())) for text in texts], _FRAMES)


@F.arrow_udf(from_arrow_type(_EXAMPLE))
def _arranged(frames: pa.Array, form: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    out = []
    for stored, form, a, b in zip(frames, form.to_pylist(), first.to_pylist(), second.to_pylist()):
        whole, units, chars = [], 0, 0
        for frame in stored.as_py():
            whole.append(frame | {"units": frame["units"] - units, "chars": frame["chars"] - chars})
            units, chars = frame["units"], frame["chars"]
        if form == "plain":
            out.append({"data": b"".join(frame["data"] for frame in whole)})
            continue
        prefix, rest = cut_frames(whole, a)
        middle, suffix = cut_frames(rest, b - a)
        parts = [(PREFIX, prefix), (SUFFIX, suffix), (MIDDLE, middle)]
        if form == "spm":
            parts[:2] = parts[1::-1]
        out.append({"prefix_chars": sum(frame["chars"] for frame in prefix), "middle_chars": sum(frame["chars"] for frame in middle),
                    "data": b"".join(zstandard.compress(mark.encode()) + b"".join(frame["data"] for frame in part) for mark, part in parts)})
    return pa.array(out, _EXAMPLE)


@F.arrow_udf(StringType())
def unpacked(data: pa.Array) -> pa.Array:
    """The text that a stream of frames holds."""
    return pa.array([None if stream.as_py() is None else _reader(stream.as_py()).read().decode() for stream in data], pa.string())


@F.arrow_udf(StringType())
def digest(data: pa.Array) -> pa.Array:
    """Lowercase hex SHA-256 of the text in a stream of frames, never held whole."""
    return pa.array([None if stream.as_py() is None else hashlib.file_digest(_reader(stream.as_py()), "sha256").hexdigest()
                     for stream in data], pa.string())


def store_frames(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with frames in the place of the text, and whether it is marked: contains one of the marks.

    Columns named frames or marked are replaced.
    """
    marked = F.coalesce(F.col(text).rlike(f"{PREFIX}|{SUFFIX}|{MIDDLE}"), F.lit(False))
    return docs.select(*[c for c in docs.columns if c not in (text, "frames", "marked")],
                       frames_of(F.col(text)).alias("frames"), marked.alias("marked"))


def fill_in_middle(stored: DataFrame, key: str = "doc_id", seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """One training example for each row of ``store_frames``; another ``seed`` gives others.

    Returns ``key``, n (units), form, prefix_chars, middle_chars and data, the
    example as a stream of frames.  ``rate`` percent of the texts are cut at two
    random places between units: into prefix, suffix and middle ('psm') or, for
    ``suffix_first`` percent of them, suffix, prefix and middle ('spm').  The others, empty texts
    and texts that contain a mark stay as they are ('plain').
    What a row gets depends on its key alone, so reruns agree; a NULL key is a key of its own.
    """
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(draws, 8 * i + 1, 8), 16, 10).cast("long")
    n = F.coalesce(F.try_element_at("frames", F.lit(-1))["units"], F.lit(0))
    form = F.when((n == 0) | F.col("marked") | (draw(2) % 100 >= rate), "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    places = [draw(i) % (n + 1) for i in (0, 1)]
    return (stored.select(F.col(key), n.alias("n"), form.alias("form"), _arranged("frames", form, F.least(*places), F.greatest(*places)).alias("_example"))
            .select(key, "n", "form", "_example.*"))


def restored(example: Column, form: Column) -> Column:
    """The text from which an (unpacked) example was made."""
    parts = F.split(example, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    part = lambda i: F.get(parts, F.lit(i))
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(form == "spm", F.concat(part(2), part(3), part(1)))
            .otherwise(example))
