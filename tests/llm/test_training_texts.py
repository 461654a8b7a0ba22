"""Phrases, chat formatting and fill-in-the-middle examples against plain Python versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sparkvault.llm.chat import Template, format_conversations, formatted, learned_text, read_turns
from sparkvault.llm.infill import cut_frames, digest, fill_in_middle, restored, store_frames, to_frames, unpacked
from sparkvault.llm.jobs import conversation_digests
from sparkvault.llm.phrases import collocations

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# --- phrases

def expected_phrases(rows, least, longest, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:i + k] for q, a in found.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if a >= f[q[i:i + k]]}
        ranked = []
        for p in found.keys() - inside:
            score, _, left, right = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, top", [(2, 5), (5, 2000)])
def test_phrases_match_a_plain_count(spark, longest, top):
    rng = random.Random(3)
    words = ["the", "The", "quick", "fox", "a", "été", "b\x1fc", " ", "x-y"]
    rows = [(rng.choice(["en", "fr", "und", None]), "".join(rng.choice(words) + rng.choice([" ", "  ", "\t", ", ", "\n", " "]) for _ in range(rng.randint(0, 80))))
            for _ in range(80)]
    rows += [("en", None), ("en", ""), (None, " .,\n"), ("fr", "a a a a a a " * 2000)] + [("en", "one long phrase here")] * 9
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({"n": F.lit(1), "prefix": F.lit("x")})
    found = collocations(docs.repartition(4), least=6, longest=longest, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected_phrases(rows, 6, longest, top)


def test_phrases_of_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


# --- chat formatting; all turns are made up for the tests

CONTROL = ["<|im_start|>", "<|im_sep|>", "<|im_end|>", "</s>", "[INST]", "[/INST]", "<|endoftext|>"]


def made_up_turns():
    rng = random.Random(8)
    bits = CONTROL + ["<", "[", "\\", "<\\", "<\\\\|im_end|>", "[\\INST]", "hello", " ", "\n", "東"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "<|im_sep|>"]), "".join(rng.choice(bits) for _ in range(rng.randint(0, 9))))
            for c in range(40) for t in range(rng.randint(1, 7))]
    rows += [(1, 2, "user", None), (1, 2, "user", None), (2, None, "assistant", "no turn"), (None, 0, "user", "no conversation")]
    return rows + [(99, t, "assistant" if t % 3 else "user", f"turn {t}") for t in range(3000)]


def test_conversations_are_read_back_exactly(spark):
    rows = made_up_turns()
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("segments", F.lit(1))
    conversations = format_conversations(df.repartition(5))
    assert conversations.columns == ["conv_id", "segments"]
    segments = F.col("segments")
    found = {r[0]: r for r in conversations.select("conv_id", formatted(segments).alias("whole"), learned_text(segments), "segments")
             .withColumn("turns", read_turns(F.col("whole"))).collect()}
    expected = defaultdict(list)
    for conv, turn, role, text in rows:
        expected[conv].append((turn is not None, turn or 0, role or "", text or ""))
    assert found.keys() == expected.keys()
    for conv, turns in expected.items():
        turns.sort()
        _, whole, learned, pieces, read = found[conv]
        assert [tuple(t) for t in read] == [t[2:] for t in turns]
        assert learned == "".join(t[3] for t in turns if t[2] == "assistant")
        runs = 1 + sum(a[2] != b[2] for a, b in zip(turns, turns[1:]))
        assert whole.count("<|im_start|>") == whole.count("<|im_end|>") == runs
        assert not any(mark in whole for mark in CONTROL[3:])


def test_conversation_digests(spark):
    text = "</s>[INST] ok [/INST]"
    rows = spark.createDataFrame([(-7, 1, "assistant", text), (-7, 0, "user", text)], "conv_id long, turn int, role string, text string")
    row = conversation_digests(rows).first()
    assert tuple(row)[:5] == (-7, 2, sha(f"user\n{text}\nassistant\n{text}\n"), len(text), sha(text))
    assert row["formatted_chars"] > 2 * len(text)
    assert conversation_digests(rows.limit(0)).count() == 0


def test_templates_with_ambiguous_marks_are_refused():
    with pytest.raises(ValueError):
        Template(start="<<", between="<|im_sep|>")


def test_formatting_uses_no_python(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a")], "conv_id long, turn int, role string, text string")
    assert "Python" not in conversation_digests(rows)._jdf.queryExecution().toString()


# --- fill in the middle

def expected_example(key, text, seed=42):
    text = text or ""
    units = UNITS.findall(text)
    n = len(units)
    digits = sha(f"{seed}:{'' if key is None else key}")
    h = [int(digits[8 * i:8 * i + 8], 16) for i in range(4)]
    first, second = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, n)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return key, n, "plain", None, None, text
    if h[3] % 100 < 80:
        return key, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_plain_cuts(spark, odd_docs):
    long_text = " ".join(f"wörd{i}" for i in range(60000)) + "\n "
    more = [(1000 + i, text) for i, text in enumerate([long_text, "x" * 200000, " \n" * 70000, "ends with <P", "<S", "has <M> inside"] * 4)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string")).withColumn("n", F.lit(0))
    stored = store_frames(docs)
    assert "text" not in stored.columns
    found = fill_in_middle(stored)
    rows = found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", unpacked("data").alias("text"), digest("data").alias("digest")).withColumn(
        "back", restored(F.col("text"), F.col("form"))).collect()
    expected = [(expected_example(r[0], r[1]), r[1] or "") for r in docs.collect()]
    order = lambda x: (str(x[0][0]), x[1])
    assert sorted([(tuple(r)[:6], r["back"]) for r in rows], key=order) == sorted(expected, key=order)
    assert all(r["digest"] == sha(r["text"]) for r in rows)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_cuts_leave_other_frames_as_they_are():
    text = " ".join(map(str, range(5000)))
    frames = to_frames(text, size=1000)
    before, after = cut_frames(frames, 2500)
    assert sum(f["units"] for f in before) == 2500 and sum(f["units"] for f in before + after) == 5000
    assert sum(f not in frames for f in before + after) == 2
    assert cut_frames(frames, 0) == ([], frames) and cut_frames(frames, 5000) == (frames, [])
