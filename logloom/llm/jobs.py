"""Runnable jobs: each reads its tables from a folder and applies one operator
of this subpackage to them with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import decontamination, language_mix, lexical_search, line_quality, mixing, nearest_vectors, piece_tokens, \
    repeats, similar_sets, source_divergence, surrogates, token_counts, toxic_spans
from logloom.llm.training_rows import fold
from logloom.sources.tables import read_table

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
RANKS_FILE = "byte_bpe_50k.tiktoken"  # in the folder that TOKENIZER_DIR names
PIECES_FILE = "piece_bpe_32k.model"
SURROGATE_KEY = "corpus release 1"


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document."""
    return similar_sets.similar_documents(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier documents already hold, and a digest of what stays."""
    return repeats.without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def leaked_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return decontamination.find_items(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("text_key")


def surrogate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data and secrets replaced."""
    return surrogates.with_surrogates(read_table(spark, folder, "documents"), SURROGATE_KEY)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a third of the documents is held out from learning."""
    scored = line_quality.quality_scores(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), usable=fold("doc_id", 3) != 1)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "good_lines", "lines")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    found = language_mix.with_language(read_table(spark, folder, "documents").select("doc_id", "text", "lang"), fold("doc_id", 4) != 2)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.share").alias("score"), "language.languages")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a quarter of the documents is held out from learning."""
    scored = toxic_spans.toxicity(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), usable=fold("doc_id", 4) != 2)
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document and of each of its lines."""
    return token_counts.section_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors.nearest_vectors(read_table(spark, folder, "embeddings"), queries=F.col("vec_id") % 100 == 0)


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each item of the benchmark."""
    return lexical_search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    encoded = piece_tokens.with_piece_ids(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    decoded = piece_tokens.with_decoded_text(encoded.select("doc_id", "piece_ids"), model)
    return decoded.select("doc_id", F.size("piece_ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def source_terms(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their terms."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))
