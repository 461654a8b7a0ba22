import random

import pytest

#: Texts made up for these tests, among them white space of all kinds, letters
#: beyond ASCII, shouting, repeats and a passage that several texts share.
SHARED = "the quick brown fox jumps over the lazy dog while seven wise owls watch from a tall tree"


def made_up_texts(n: int = 60, seed: int = 5) -> list:
    rng = random.Random(seed)
    words = ["the", "of", "Ärger", "naïve", "café", "don't", "we'll", "A1", "x", "東京", " b", "é", "end.", "!!", "12,5"]
    texts = [None, "", " ", "\n\n", "one", "One two", "  　 x", "a\n\nb\n", SHARED, SHARED.upper() + "!"]
    while len(texts) < n:
        body = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\n", "\t", ", "]) for _ in range(rng.randint(1, 60)))
        texts.append(body if rng.random() < 0.7 else body + SHARED + " " + body[:20])
    return texts + texts[12:16]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with NULLs, a repeated row, a repeated id and columns named like results."""
    texts = made_up_texts()
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, i) for i, t in enumerate(texts)]
    rows += [rows[20], (21, "another text under a used id", "s1", 0), (None, "no id", "s0", 1), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score int").repartition(5)
