"""Pipeline that turns raw documents into packed training sequences using the `martwright.llm` operators.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory. Every stage except the
last preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import find_contamination
from martwright.llm.frames import ScratchSpace
from martwright.llm.jaccard import drop_near_duplicates
from martwright.llm.jobs import default_tokenizer, held_out, with_piece_checksums
from martwright.llm.language import has_letter, identify_language, train_language_model
from martwright.llm.line_runs import remove_repeated_lines
from martwright.llm.packing import pack_documents
from martwright.sources import read_as_delivered

# Low enough to keep a document that is evenly split between two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, have no letters, or score too low on a language model trained on `lang`.

    A document's `lang` label may be null. If training yields no languages, all documents with a letter are kept.
    """
    model = train_language_model(docs.where(~held_out()))
    if not model.languages:
        return docs.where(has_letter(F.col("text")))
    return (
        identify_language(_wrap_documents(docs), model)
        .where(F.col("score") >= MIN_LANGUAGE_SCORE)
        .select("document.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, then update `n_chars` and drop documents left blank.

    Documents with no lines removed are returned unchanged, including null and empty ones.
    """
    deduplicated_df = remove_repeated_lines(_wrap_documents(docs), single_lines=True)
    is_unchanged = F.col("n_removed") == 0
    text = F.col("text")
    document = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars",
            F.when(is_unchanged, F.col("document.n_chars")).otherwise(F.length(text)),
        )
    return (
        deduplicated_df.where(is_unchanged | text.rlike(r"\S"))
        .select(document.alias("document"))
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an n-gram from a benchmark item. Null and empty texts are kept."""
    flagged_df = find_contamination(
        _wrap_documents(docs), read_as_delivered(spark, sf_dir, "benchmark")
    )
    return flagged_df.where(~F.col("contaminated")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and sequence positions. Null text is treated as empty."""
    return with_piece_checksums(pack_documents(docs, default_tokenizer()), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet in the shared directory."""
    docs = read_as_delivered(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with ScratchSpace() as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store("documents", stage(spark, docs, sf_dir))
        # Packing materializes its own output, so the result stays valid after the scratch files are deleted.
        return packing_stage(spark, docs, sf_dir)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select id, text and the full row as a struct, so operator outputs cannot overwrite the original columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))
