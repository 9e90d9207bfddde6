"""The operators applied to a folder of tables.

Every function takes ``(spark, data_dir)`` and covers the whole table it
names; ``data_dir`` holds ``documents``, ``labels``, ``benchmark`` and
``conversations`` Parquet tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlapse.llm import chat, decontamination, language, near_duplicates, packing, quality, records, secrets, suffix_tree, tensored, tokens, toxicity
from viewlapse.session import materialize, scratch_path

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the checksum of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with profiles learned from four folds of five."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    profiles = language.learn_profiles(documents.where(_fold("doc_id", 5) != 0))
    return (language.identify_language(documents.select("doc_id", "text"), profiles)
            .select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two folds of three of the labelled ones."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where("toxic is not null")
    learned = labels.where(_fold("doc_id", 3) != 1).dropDuplicates(["doc_id"])
    weights = toxicity.train(documents.join(learned, "doc_id"))
    return (toxicity.score_toxicity(documents, weights)
            .select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), F.col("toxic_score").alias("score"),
                    (F.col("toxic_score") >= 0.7).cast("int").alias("predicted")))


def tokenizer_definition(name: str) -> str:
    """The tokenizer file ``name`` of the folder that TOKENIZER_DIR names."""
    return tokens.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records and report each record as read back."""
    path = scratch_path(spark, "records")
    records.write_records(_table(spark, data_dir, "documents"), path, tokenizer_definition("word_bpe_49k.json"), end_id=2)
    return records.read_records(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens and report where each piece lies."""
    packed = packing.pack(_table(spark, data_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"), end_id=2, capacity=1024)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of texts alike in their word pairs that every document belongs to, and which document of each stays."""
    return tensored.duplicate_components(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document; a document counts as repository and its source as owner."""
    documents = _table(spark, data_dir, "documents")
    found = secrets.scan_secrets(documents)
    always = F.filter("secrets", lambda s: s["kind"] < len(secrets.ALWAYS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind.name}")
              for i, kind in enumerate(secrets.ALWAYS)]
    described = found.select("doc_id", *counts, F.sha2(secrets.span_list(always), 256).alias("base_sha256"),
                             secrets.span_list(F.col("secrets")).alias("spans"),
                             F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
    return documents.select("doc_id").join(described, "doc_id", "left").na.fill(
        {**{f"n_{kind.name}": 0 for kind in secrets.ALWAYS}, "n_live": 0, "spans": "", "base_sha256": EMPTY_SHA256})


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep: fixed rules first, then cutoffs chosen on the labelled documents of each language."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality").dropDuplicates(["doc_id"])
    measured = materialize(quality.measure(documents).drop("text"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    cutoffs = materialize(quality.choose_cutoffs(measured.where(~base_failed).join(labels, "doc_id"), "lang", "quality"))
    return quality.apply_cutoffs(measured, "lang", cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from four folds of five."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 5) == 1
    scored = suffix_tree.score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations with their turn order repaired, rendered turn by turn."""
    return chat.format_chats(_table(spark, data_dir, "conversations"))
