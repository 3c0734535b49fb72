"""Predefined jobs that each apply one operator, with production settings, to a full table in a corpus directory.

The directory contains `documents`, `benchmark`, `embeddings`, `pages` and `conversations`, each as `<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.chats import format_chats
from martwright.llm.decontamination import find_contamination
from martwright.llm.graph_search import search_to_recall
from martwright.llm.jaccard import jaccard_join
from martwright.llm.language import identify_language, train_language_model
from martwright.llm.line_runs import remove_repeated_lines
from martwright.llm.main_text import extract_main_text, learn_content_weights
from martwright.llm.neighbour_graph import build_neighbour_graph
from martwright.llm.packing import pack_documents
from martwright.llm.repeated_bytes import remove_repeated_bytes
from martwright.llm.repeated_words import remove_repeated_words
from martwright.sources import read_as_delivered


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every twentieth embedding.

    The graph search is widened until it reaches 95% recall on a sample of the queries.
    """
    embeddings = read_as_delivered(spark, source_dir, "embeddings")
    return search_to_recall(
        build_neighbour_graph(embeddings), embeddings.where(F.col("vec_id") % 20 == 0)
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count at a 5-gram Jaccard similarity of at least 0.8."""
    return jaccard_join(read_as_delivered(spark, source_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching items."""
    documents, benchmark = (
        read_as_delivered(spark, source_dir, name)
        for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_as_delivered(spark, source_dir, "documents")
    predictions = identify_language(
        documents, train_language_model(documents.where(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove duplicate lines and runs of lines from the corpus, keeping the first occurrence."""
    cleaned = remove_repeated_lines(
        read_as_delivered(spark, source_dir, "documents"), single_lines=True
    )
    n_runs = F.size("removed_spans").cast("long")
    return cleaned.select(
        "doc_id", "n_lines", "n_removed", n_runs.alias("n_runs"), "text"
    )


def formatted_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that are a prefix of a longer conversation."""
    return format_chats(read_as_delivered(spark, source_dir, "conversations"))


def without_repeated_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate 35-word windows, returning each document's removed word count and a hash of the remaining text."""
    cleaned = remove_repeated_words(read_as_delivered(spark, source_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def without_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate 200-byte substrings, returning each document's removed byte count and a hash of the remaining bytes."""
    return remove_repeated_bytes(
        read_as_delivered(spark, source_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each web page using weights learned from pages with article markup."""
    pages = read_as_delivered(spark, source_dir, "pages")
    return extract_main_text(pages, learn_content_weights(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    return with_piece_checksums(
        pack_documents(
            read_as_delivered(spark, source_dir, "documents"), default_tokenizer()
        )
    )


def held_out() -> Column:
    """Return a predicate for the deterministic third of documents held out to evaluate the language model."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary, based on the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def with_piece_checksums(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the metadata of each packed piece with a CRC32 checksum of its token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )
