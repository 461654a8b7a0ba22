"""Corpus jobs on a small folder of tables, against plain versions of their rules."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from sparkvault.llm import jobs
from sparkvault.llm.token_counts import check_definition
from sparkvault.llm.vectors import near_vectors, plan_tables
from tests.llm.conftest import SHARED, made_up_texts

SPACE = " \t\n\x0b\f\r"
ITEMS = {7: SHARED, 12: "seven wise owls", 30: "nobody has ever written these words", 31: None, 32: "..."}


def lower(text):
    return re.sub("[A-Z]+", lambda x: x[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts, one of them a million characters long with a benchmark passage at its end."""
    long = " ".join(f"w{i * i % 9973}" for i in range(170_000)) + "\n" + SHARED
    return dict(enumerate([*made_up_texts(), *["Menu\n" + SHARED[:i] for i in range(12)], long]))


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None) for i, t in texts.items()], "doc_id long, text string, source string") \
        .repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_benchmark_passages(spark, root, texts):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for item, text in ITEMS.items():
        own = words(text)
        for i in range(max(len(own) - 12, 1) if own else 0):
            windows[tuple(own[i:i + 13])].add(str(item))
    got = by_id(jobs.benchmark_passages(spark, root))
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        own, hit, items = words(text), set(), set()
        for width in {len(w) for w in windows}:
            for i in range(len(own) - width + 1):
                if found := windows.get(tuple(own[i:i + width])):
                    hit.update(range(i, i + width))
                    items |= found
        assert tuple(got[key]) == (key, len(own), len(hit), len(items), sha(",".join(sorted(items))), 0 < len(own) <= 20 * len(hit)), key


def test_fingerprint_groups(spark, root, texts):
    prints = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(len(words) - 3, 1))] if words else []
        prints[key] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    root_of = {key: key for key in prints}
    for _ in prints:
        root_of = {a: min(root_of[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    got = by_id(jobs.fingerprint_groups(spark, root))
    assert {k: (r.fingerprint, r.component_id) for k, r in got.items()} == {k: (f"{p:016x}", root_of[k]) for k, p in prints.items()}


def test_line_deduplication(spark, root, texts):
    keys = {k: [lower(line.strip(SPACE)) for line in (t or "").split("\n")] for k, t in texts.items()}
    seen = Counter(line for own in keys.values() for line in set(own))
    got = by_id(jobs.line_deduplication(spark, root))
    assert seen["menu"] >= 10 and got.keys() == texts.keys()
    for key, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line, name in zip(lines, keys[key]) if not name or seen[name] < 10]
        assert tuple(got[key]) == (key, len(lines), len(lines) - len(kept), sha("\n".join(kept))), key


def test_source_mix(spark, root, texts):
    got = by_id(jobs.source_mix(spark, root))
    assert {k: r["size"] for k, r in got.items()} == {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in texts.items()}
    sources = defaultdict(list)
    for key, row in got.items():
        assert 0 <= row.taken <= 3 * row["size"]
        sources[f"s{key % 3}" if key % 7 else None].append(row)
    for own in sources.values():
        assert {r.source_size for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own) / 2 + 1


def test_training_shards(spark, root, texts):
    got = by_id(jobs.training_shards(spark, root, 5))
    slots = defaultdict(list)
    for key, text in texts.items():
        data, row = (text or "").encode(), got[key]
        assert (row["size"], row.text_crc32, row.law, row.grown_shard) == (len(data) + 8, zlib.crc32(data), "rows", None)
        slots[row.shard].append(row.slot)
    assert set(slots) == set(range(5)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_token_totals(spark, root, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, got = Tokenizer.from_file(path), by_id(jobs.token_totals(spark, root))
    for key, text in texts.items():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert tuple(got[key]) == (key, len((text or "").encode()), n, n > 512)


@pytest.mark.parametrize("change", [('"normalizer":null', '"normalizer":{"type":"NFC"}'), ("false", "true"), ("ByteLevel", "Whitespace")])
def test_other_kinds_of_tokenizers_are_refused(change):
    known = '{"normalizer":null,"pre_tokenizer":{"type":"ByteLevel","add_prefix_space":false,"use_regex":true}}'
    check_definition(known)
    with pytest.raises(ValueError, match="byte-level"):
        check_definition(known.replace(*change))


def test_recall_of_pairs_at_the_threshold(spark):
    """10,000 pairs just above the threshold, among buckets as a large table has them."""
    rng = np.random.default_rng(8)
    first, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.standard_normal((2, 10_000, 48)))
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    second = 0.9501 * first + np.sqrt(1 - 0.9501 ** 2) * other
    assert plan_tables(20_000, 0.95)[0] > 5
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors(df).collect()}
    assert len(got) == 20_000 and all(r.component_id in (i, i - 10_000) for i, r in got.items())
    assert sum(got[i + 10_000].component_id == i for i in range(10_000)) >= 9_900
