"""Operators on texts, against plain versions of the same rules."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sparkvault.llm import jobs
from sparkvault.llm.decontamination import covered_words, find_passages
from sparkvault.llm.interpolation import STEPS, learn_mixture, score_documents
from sparkvault.llm.lines import drop_common_lines
from sparkvault.llm.quality import bucket_counts, fit, quality, train_on_labels
from sparkvault.llm.simhash import keep_one_of_each, near_duplicates
from sparkvault.llm.token_counts import PrefixCounter, first_tokens, prefix_counts, token_count, truncated
from tests.llm.conftest import SHARED, made_up_texts
from tests.llm.test_words import lower


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_language_model_counts(odd_docs):
    got = score_documents(odd_docs, F.col("doc_id") % 3 != 0, chunk_bytes=500)
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [None]
    docs = [(r.doc_id, tokens(r.text)) for r in odd_docs.collect()]
    counts = Counter(w for i, own in docs if i is not None and i % 3 for w in own)
    n, v = sum(counts.values()), len(counts)
    base = lambda own: sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)
    want = sorted(((i, len(own), sum(w in counts for w in own), n, round(base(own), 6)) for i, own in docs), key=repr)
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got.collect()), key=repr) == want
    assert all(r.score < 0 for r in got.collect())


def test_language_model_does_not_depend_on_chunks(odd_docs):
    few, many = (score_documents(odd_docs, F.lit(True), chunk_bytes=size).agg(F.sum("base_score")).first()[0] for size in (300, 10 ** 7))
    assert few == pytest.approx(many)


def test_mixture_follows_the_better_estimate():
    sure = np.array([(5 << 20) + (1 << 10) + 1])  # the pair estimate is 1
    never = np.array([(5 << 20) + 1 + STEPS])
    assert learn_mixture(sure, np.array([9]), 100, 10)[5, 0] > 0.9
    assert learn_mixture(never, np.array([9]), 100, 10)[5, 0] < 0.01


def test_language_model_beats_single_words_on_new_texts(spark, small_root):
    got = jobs.language_model_scores(spark, small_root).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > got[1]


def passages_by_hand(text, items, window=13):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    own, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        size = min(window, len(w))
        windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), ",".join(sorted(found))


@pytest.mark.parametrize("block_bytes", [16 << 20, 60])
def test_benchmark_passages(spark, odd_docs, block_bytes):
    items = [(1, SHARED), (2, "One, two"), (3, None), (4, ""), (5, SHARED[10:] + " and more"), (10, "don't"), (10, "don't"),
             (7, made_up_texts()[30]), (8, SHARED + " " + made_up_texts()[40])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = find_passages(odd_docs, bench, block_bytes=block_bytes)
    got = rows(found.select("doc_id", "found.n_words", covered_words(F.col("found")), F.array_join("found.items", ",")))
    assert got == sorted(((r.doc_id, *passages_by_hand(r.text, items)) for r in odd_docs.collect()), key=repr)


def simhash_by_hand(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes) > 0)


@pytest.mark.parametrize("radius", [4, 20])
def test_simhash_groups(odd_docs, radius):
    """The wider radius links many of the short texts."""
    docs = [(r.doc_id, simhash_by_hand(r.text)) for r in odd_docs.collect()]
    found = near_duplicates(odd_docs, radius=radius).collect()
    assert sorted(((r.doc_id, r.print % 2 ** 64) for r in found), key=repr) == sorted(docs, key=repr)
    group = {p: {p} for _, p in docs}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= radius and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    first = lambda p: min((i for i, q in docs if q in group[p] and i is not None), default=None)
    assert {(r.doc_id, r.print % 2 ** 64, r.component_id) for r in found} == {(i, p, first(p)) for i, p in docs}
    kept = keep_one_of_each(odd_docs, radius=radius)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({id(g) for g in group.values()})


def lines_by_hand(texts, enough):
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    seen = Counter(k for _, t in set(texts) for k in {key(x) for x in (t or "").split("\n")} if k)
    for i, text in texts:
        own = (text or "").split("\n")
        kept = [x for x in own if seen[key(x)] < enough]
        yield i, len(own), len(own) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("batches", [1, 5])
def test_common_lines(spark, batches):
    texts = [(i, "\n".join(x for j, x in enumerate(["Menu ", "\tmenu", "HOME", "", f"only {i}", "home", "É"]) if (i * 7 + j) % (j + 2)))
             for i in range(40)] + [(None, None), (50, ""), (1, "menu"), (3, "\n"), (3, "\n")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, n_lines string")
    got = drop_common_lines(docs, enough=10, batches=batches)
    assert rows(got.select("doc_id", "n_lines", "n_dropped", "text")) == sorted(lines_by_hand(texts, 10), key=repr)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_prefix_has_its_own_count(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = PrefixCounter(file.read())
    own = ["we're", "we'r", "\"'re", "a   b", "\n\n  b\n c", "  ", "x<|endoftext|> y<|endo", "  <|endoftext|>'ll", "a   　b", "!!!!!!!!!???", "1234567 89"]
    for text in [t for t in made_up_texts(40) if t] + own:
        want = [len(counter.tokenizer.encode(text[:i]).ids) for i in range(len(text) + 1)]
        assert counter.prefixes(text).tolist() == want, text
        assert counter.count(text) == want[-1]


def test_token_counts_and_truncation(spark, odd_docs, tokenizer_file):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_file)
    docs = odd_docs.unionByName(spark.createDataFrame([(900, "a" * 3000 + " <|endoftext|>  é  x", None, 1)], odd_docs.schema))
    got = docs.select("text", token_count(spark, F.col("text"), tokenizer_file), truncated(spark, F.col("text"), tokenizer_file, 9)).collect()
    for text, n, start in got:
        assert n == len(library.encode(text or "").ids)
        assert (start or "") == (text or "")[:len(start or "")]
        if text and len(start) < len(text):
            assert all(len(library.encode(text[:i]).ids) > 9 for i in range(len(start) + 1, min(len(text), len(start) + 9) + 1))


def test_stored_prefix_counts_answer_every_limit(spark, odd_docs, tokenizer_file, tmp_path):
    odd_docs.select("text", prefix_counts(spark, F.col("text"), tokenizer_file).alias("counts")).write.parquet(f"{tmp_path}/counts")
    limits = (0, 1, 9, 10 ** 6)
    stored = spark.read.parquet(f"{tmp_path}/counts")
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = PrefixCounter(file.read())
    for text, counts, *starts in stored.select("*", *[first_tokens(F.col("text"), F.col("counts"), n) for n in limits]).collect():
        assert counts == (None if text is None else counter.prefixes(text).tolist())
        assert starts == [text and text[:max(i for i, n in enumerate(counts) if n <= limit)] for limit in limits]


def test_quality_on_held_out_labels(spark, small_root):
    root = os.path.join(os.path.dirname(small_root), "sf0.01")
    got = (jobs.quality_scores(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
           .select("predicted", "quality").collect())
    assert sum(p == q for p, q in got) >= 0.95 * len(got) > 0


def test_quality_of_odd_texts(spark, odd_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)] + [(None, 1), (3, None), (999, 0)], "doc_id long, quality int")
    model = train_on_labels(odd_docs, labels)
    scores = odd_docs.select("text", quality(F.col("text"), model)).collect()
    assert all(0 <= s <= 1 for _, s in scores)
    none = train_on_labels(odd_docs, labels.limit(0))
    assert {s for _, s in odd_docs.select("text", quality(F.col("text"), none)).collect()} == {0.5}


def test_learning_stays_within_its_number_of_features(spark):
    texts = spark.createDataFrame([(f"{'good' if i % 2 else 'bad'} text {i} " * (i + 1), i % 2) for i in range(40)], "text string, label int")
    order = texts.orderBy(F.xxhash64("text")).select("text", F.size(bucket_counts(F.col("text"), 1 << 12)["ids"])).collect()
    first = texts.where(F.col("text").isin([t for t, _ in order[:15]]))
    limit = sum(n for _, n in order[:15])
    assert np.array_equal(fit(texts, size=1 << 12, most_features=limit), fit(first, size=1 << 12))
    assert not np.array_equal(fit(texts, size=1 << 12), fit(first, size=1 << 12))


def test_empty_tables(spark, odd_docs, tokenizer_file):
    docs = odd_docs.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert score_documents(docs, F.lit(True)).count() == 0
    assert find_passages(docs, bench).count() == 0
    assert find_passages(odd_docs, bench).where("size(found.items) > 0").count() == 0
    assert near_duplicates(docs).count() == 0
    assert drop_common_lines(docs).count() == 0
    assert docs.select(token_count(spark, F.col("text"), tokenizer_file)).count() == 0
