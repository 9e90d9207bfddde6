"""From raw documents to packed training sequences, in five stages.

Every stage is a function ``(spark, docs, data_dir) -> DataFrame`` over a table
with the columns of ``documents`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``; more may be there). All but the last return the same columns.
:func:`run` writes each stage's result to shared storage and reads it back for
the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlapse.llm.decontamination import find_leaks
from viewlapse.llm.graphs import broadcast_if_small
from viewlapse.llm.language import UNDETERMINED, identify_language, learn_profiles
from viewlapse.llm.near_duplicates import near_duplicates
from viewlapse.llm.packing import pack
from viewlapse.llm.queries import tokenizer_definition
from viewlapse.llm.secrets import redact, scan_secrets
from viewlapse.session import materialize, number_rows

LEAST_LANGUAGE_SCORE = 0.25
CAPACITY = 1024
END_ID = 2


def _without(numbered: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents of a numbered table whose number isn't in ``rows`` (one column ``row``)."""
    listed = broadcast_if_small(materialize(rows.distinct()))
    return numbered.join(listed, "row", "left_anti").select("document.*")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those unlike every language of the table.

    Profiles come from the documents whose ``lang`` is known; when there are none, everything stays.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs
    judged = identify_language(docs.select(F.struct("*").alias("_document"), "text"), profiles)
    return (judged.where((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE))
            .select("_document.*"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Only texts are compared: rows that share an id, or have none, are documents like all others.
    """
    numbered = number_rows(docs)
    classes = near_duplicates(numbered.select("row", "document.text"), key="row")
    linked = materialize(classes.where("n_links > 0").select("row", "class_id"))
    ids = linked.join(numbered.select("row", "document.doc_id"), "row")
    first = ids.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return _without(numbered, linked.select("row").join(first.select("first.row"), "row", "left_anti"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    numbered = number_rows(docs)
    return _without(numbered, find_leaks(numbered.select("row", "document.text"), benchmark, key="row").select("row"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace live-looking secrets by a mark; every document stays."""
    numbered = number_rows(docs)
    found = scan_secrets(numbered.select("row", "document.text", "document.source"), key="row", repository="row")
    table = broadcast_if_small(materialize(found.where(F.exists("secrets", lambda s: s["live"]))))
    joined = numbered.join(table, "row", "left")
    hit, own = F.col("secrets").isNotNull(), F.col("document.text")
    text = F.when(hit, redact(own, F.col("secrets"))).otherwise(own)
    changed = {"text": text, "n_chars": F.when(hit, F.length(text)).otherwise(F.col("document.n_chars")).cast("long")}
    return joined.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences: one row per piece with its ids and place."""
    return pack(docs, tokenizer_definition("byte_bpe_50k.json"), END_ID, CAPACITY)


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
