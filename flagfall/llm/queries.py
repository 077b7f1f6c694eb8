"""Queries that run each operator on a directory of corpus tables with production settings."""

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, length, sha2, zeroifnull

from flagfall.llm.corpus import load, normalize_whitespace
from flagfall.llm.embeddings import embedding_components
from flagfall.llm.jaccard import jaccard_components
from flagfall.llm.language_model import LanguageModel
from flagfall.llm.licenses import scan_licenses
from flagfall.llm.lines import remove_repeated_lines
from flagfall.llm.mixing import cycle_schedules, plan_curriculum
from flagfall.llm.packing import pack_documents
from flagfall.llm.quality import evaluate_quality
from flagfall.llm.substrings import remove_repeated_substrings
from flagfall.llm.toxicity import fit_toxicity, score_toxicity


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license notices and license texts in each document."""
    return scan_licenses(load(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.filter(~is_holdout(5)))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_holdout(5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    return checksum_packed_chunks(
        pack_documents(load(spark, data_dir, "documents"), default_tokenizer_path())
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word substrings that occur more than once and summarize each document's result."""
    return remove_repeated_substrings(
        load(spark, data_dir, "documents"), window=35
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
        "removed",
    )


def source_curriculum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a training order 1.5 times the corpus size, cycling source weights through 3, 1, 2."""
    docs = load(spark, data_dir, "documents")
    return plan_curriculum(docs, cycle_schedules(docs), budget=1.5, max_epochs=2)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and degree at 85% Jaccard similarity of 4-word shingles."""
    docs = load(spark, data_dir, "documents")
    return jaccard_components(docs, width=4, min_percent=85, count_links=True)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and result, using its source as the host."""
    return evaluate_quality(load(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of embeddings linked by a cosine similarity of at least 0.95."""
    return embedding_components(load(spark, data_dir, "embeddings"), threshold=0.95)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word."""
    docs = load(spark, data_dir, "documents")
    docs_with_length = docs.select(
        "doc_id", "text", length("text").alias("chars_before")
    )
    chars_removed = zeroifnull(col("chars_before") - length("text")).cast("long")
    return remove_repeated_lines(docs_with_length).select(
        "doc_id", "text", chars_removed.alias("n_chars_removed")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with a 10% holdout."""
    _, scores = LanguageModel.train_and_score(
        load(spark, data_dir, "documents"), ~is_holdout(10)
    )
    return scores.select(
        "doc_id", is_holdout(10).alias("held_out"), *scores.columns[1:]
    )


def is_holdout(n_folds: int) -> Column:
    """Return whether a row's `doc_id` hashes to the first of `n_folds` folds."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def default_tokenizer_path() -> str:
    """Return the path of the tokenizer file used for packing, under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def checksum_packed_chunks(chunks: DataFrame) -> DataFrame:
    """Replace each packed chunk's token ids with the CRC-32 of their little-endian int32 bytes."""

    @arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    crc = checksum("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )
