"""From raw web documents to packed training windows, in five stages.

Every stage reads what the one before it kept.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partcatalog.llm import language_id, packing, passages, quality_rules, simhash
from partcatalog.llm.word_tokens import tokenizer_file
from partcatalog.session import new_work_path
from partcatalog.sources.tables import read_table

# Texts less like every known language than this are rejected (1: the same
# n-gram order as a profile, 0: nothing in common).
MIN_LANGUAGE_SCORE = 0.2


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date after texts have changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take out failing lines and reject documents that fail the quality rules.
    Null and short texts are rejected."""
    report = quality_rules.quality_report(docs, carry=True).where("kept")
    cleaned = [F.col("clean_text").alias("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns]
    return _with_length(report.select(*cleaned))


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Reject documents without letters and those unlike any language that the
    labelled documents are written in.  Without labelled documents no language
    is known, and all documents with letters stay."""
    profiles = language_id.learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(docs, profiles, carry=True)
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return found.where(known).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest doc_id,
    or any if none has one.  Rows are told apart by doc_id and text, so of
    repeated rows one stays, and texts that share a doc_id are judged each for
    itself."""
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    texts = rows.select(F.col("key").alias("doc_id"), F.col("document.text").alias("text"))
    groups = simhash.near_duplicate_groups(texts, shingle_words=3, radius=3).select(F.col("doc_id").alias("key"), "component_id")
    ids = rows.select("key", F.col("document.doc_id").alias("doc_id")).distinct()
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("key"))
    first = groups.distinct().join(ids, "key").groupBy("component_id").agg(F.min_by("key", order).alias("key")).select("key")
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents left empty."""
    return _with_length(passages.remove_repeated_passages(docs))


def pack_windows(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of the documents' token ids in training windows."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table.  Each result is written under
    the shared work folder and read again by the next stage."""
    docs = read_table(spark, source_dir, "documents")
    folder = new_work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
