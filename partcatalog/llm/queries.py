"""The text operators applied to the corpus tables of a source folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partcatalog.llm import byte_bpe, html_text, language_id, lexical_search, ngram_join, packing, passages, pu_quality
from partcatalog.llm import quality_rules, simhash, token_files, top_vectors, whitening
from partcatalog.llm.word_tokens import tokenizer_file
from partcatalog.session import new_work_path
from partcatalog.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def _remainder(divisor: int) -> Column:
    """crc32 of the doc_id as text (empty for null), modulo ``divisor``: the fold
    of a document."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages that a document shares with an earlier one."""
    return passages.repeated_passages(read_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held
    out from learning the profiles."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    profiles = language_id.learn_profiles(docs.where(_remainder(5) != 0))
    found = language_id.identify_languages(docs, profiles)
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = read_table(spark, source_dir, "embeddings").select(
        "vec_id", top_vectors.whole_numbers(F.col("embedding"), 1024).alias("vector")
    )
    return top_vectors.top_inner_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    texts = html_text.extract_main_text(read_table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learned quality of every document; a third of the documents is held out
    from learning."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = pu_quality.learn_quality(docs, read_table(spark, source_dir, "labels"), _remainder(3) != 1)
    scored = pu_quality.score_quality(docs, model)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", predicted.alias("predicted"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training windows."""
    docs = read_table(spark, source_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_offsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents as flat token files under the shared work folder
    and lists where each document lies in them, as read back."""
    folder = new_work_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, source_dir, "documents"), folder, tokenizer_file(WORD_TOKENIZER))
    stored = token_files.read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document's byte-level token ids, and of
    the text decoded from them."""
    ranks = byte_bpe.share_ranks(spark, tokenizer_file(BYTE_RANKS))
    encoded = byte_bpe.encode_documents(read_table(spark, source_dir, "documents"), ranks, decode=True)
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics and the verdict of the line-first quality rules."""
    report = quality_rules.quality_report(read_table(spark, source_dir, "documents"))
    return report.drop("clean_text")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, source_dir, "documents"))
    shown = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", shown.alias("fingerprint"), "component_id")


def overlapping_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return ngram_join.ngram_groups(read_table(spark, source_dir, "documents"), size=3, percent=90)


def lexical_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by shared words."""
    return lexical_search.best_documents(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), k=10
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the eight strongest components of all embeddings, one
    row per component."""
    whole = top_vectors.whole_numbers(F.col("embedding"), 1024)
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", F.transform(whole, lambda x: x + 100_000).alias("vector"))
    fitted = whitening.fit_whitening(vectors, k=8)
    shares = F.array(*[F.lit(float(x)) for x in fitted.explained]).cast("array<double>")
    return (
        whitening.whiten(vectors, fitted)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(fitted.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(fitted.identity_error).alias("identity_error"),
        )
    )
