import re

import numpy as np
import pyarrow as pa

from sparkvault.llm.words import ALPHANUMERIC, NOT_SPACE, slices, split_words
from tests.llm.conftest import made_up_texts


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_words_match_patterns():
    texts = made_up_texts(200)
    for letters, pattern in ((NOT_SPACE, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        for column in (pa.array(texts), pa.array(["x", *texts])[1:]):
            got = split_words(column, letters)
            cut = [bytes(got.data[a:b]).decode() for a, b in zip(got.starts, got.ends)]
            want = [re.findall(pattern, lower(t)) for t in texts]
            assert cut == [w for own in want for w in own]
            assert np.diff(got.bounds).tolist() == [len(own) for own in want]


def test_equal_words_have_equal_hashes():
    got = split_words(pa.array(made_up_texts(200)))
    words = [bytes(got.data[a:b]) for a, b in zip(got.starts, got.ends)]
    assert len(set(zip(words, got.hashes().tolist()))) == len(set(words)) == len(set(got.hashes().tolist()))


def test_slices_are_the_whole_column():
    texts = made_up_texts(50)
    for size in (1, 100, 10 ** 6):
        assert [x for part in slices(pa.array(texts), size) for x in part.to_pylist()] == texts
