"""Corpus jobs: functions of (spark, folder of tables) over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkvault.llm.chat import format_conversations, formatted, learned_text, read_turns
from sparkvault.llm.decontamination import covered_words, find_passages, is_contaminated
from sparkvault.llm.infill import digest, fill_in_middle, restored, store_frames, unpacked
from sparkvault.llm.interpolation import score_documents
from sparkvault.llm.lines import drop_common_lines
from sparkvault.llm.mixing import mix_sources
from sparkvault.llm.phrases import collocations
from sparkvault.llm.quality import fold, quality, train_on_labels
from sparkvault.llm.ring import shard_rows
from sparkvault.llm.simhash import near_duplicates
from sparkvault.llm.token_counts import token_count
from sparkvault.llm.vectors import near_vectors
from sparkvault.session import materialize

#: Documents with at least this probability of good quality pass.
GOOD = 0.3
#: Tokens that fit a training sequence.
SEQUENCE = 512


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality, learned from labels outside one fold."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    model = train_on_labels(docs, read(spark, root, "labels"))
    return (docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), quality(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each document under a word-pair model, beside that of single words."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id")) == 1
    return (score_documents(docs, ~held_out)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = F.col("found")
    return find_passages(docs, read(spark, root, "benchmark")).select(
        "doc_id", found["n_words"].alias("n_words"), covered_words(found).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"), F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of sources takes from each document."""
    docs = read(spark, root, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target",
                                    (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = near_duplicates(read(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def training_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Shard and slot of each document, with equally many documents per shard."""
    text = F.coalesce("text", F.lit(""))
    # Taken before rows are dealt out, so that texts aren't shuffled.
    docs = read(spark, root, "documents").select("doc_id", "text", (F.octet_length(text) + 8).cast("long").alias("size"),
                                                 F.crc32(text).alias("text_crc32"))
    return shard_rows(docs, shards).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                           F.lit(None).cast("int").alias("grown_shard"))


def line_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without the lines that many documents share."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of each embedding."""
    return near_vectors(read(spark, root, "embeddings").select("vec_id", "embedding"))


def token_totals(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of each document and whether they exceed a training sequence.

    ``tokenizer`` is a byte-level BPE file; by default byte_bpe_50k.json in
    the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(spark, text, path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > SEQUENCE))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The most telling phrases of each language."""
    return collocations(read(spark, root, "documents"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns, and the text that a model learns from."""
    segments = F.col("segments")
    conversations = format_conversations(rows).select("conv_id", formatted(segments).alias("text"), learned_text(segments).alias("learned"))
    turns = conversations.withColumn("turns", read_turns(F.col("text")))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
                        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.char_length("text").cast("long").alias("formatted_chars"))


def infill_examples(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle example of each document, as digests of the example and of the text restored from it."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    examples = fill_in_middle(materialize(store_frames(docs), "frames"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest("data").alias("output_sha256"),
                           F.sha2(restored(unpacked("data"), F.col("form")), 256).alias("restored_sha256"))
