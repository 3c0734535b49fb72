"""Tests for the pipeline on a synthetic corpus that includes rows for every stage to filter out."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from martwright.llm.jobs import default_tokenizer, without_repeated_lines
from martwright.llm.tokens import TOKEN_DTYPE
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

rng = random.Random(0)
FOOTER, ITEM, ORIGINAL, TAIL = "\n".join(prose(rng, 8) for _ in range(3)), *(
    prose(rng, 100) for _ in range(3)
)
CLEAN_TEXTS = {doc_id: prose(rng, 80) for doc_id in range(10)} | {
    10: prose(rng, 50_000),
    11: FOOTER,
    12: ORIGINAL,
}
TEXTS = CLEAN_TEXTS | {
    20: None,
    21: "",
    22: "1 + 1",
    30: FOOTER,
    31: f"{FOOTER}\n{TAIL}",
}
TEXTS |= {40: f"{ORIGINAL} too", 50: ITEM[:150]}


@pytest.fixture
def corpus(frame, tmp_path):
    def write_corpus(texts, repeated=0):
        rows = [
            (doc_id, text, "ww" if doc_id else None, None, len(text or ""))
            for doc_id, text in texts.items()
        ]
        frame(DOCUMENTS_SCHEMA, *rows, *rows[:repeated]).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        frame("item_id long, text string", (1, ITEM)).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_expected_rows_and_preserves_schema(spark, corpus):
    corpus_dir = corpus(TEXTS, repeated=2)
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("score", "n_removed", "contaminated", "document", "row")
    }
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").withColumns(
        conflicting_columns
    )
    expected_dtypes = docs.dtypes
    remaining_ids = sorted([*TEXTS, 0, 1])
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, ([20, 21, 22], [30], [0, 1, 40], [50])
    ):
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert (
            docs.dtypes == expected_dtypes
            and [doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))]
            == remaining_ids
        )
    assert collect_sorted_rows(
        docs.select(
            F.length("text") == F.col("n_chars"), *conflicting_columns
        ).distinct()
    ) == [(True, *["mine"] * 5)]


def test_packed_pieces_decode_to_clean_documents(spark, corpus):
    ids_by_doc = {}
    for row in corpus_pipeline.run(spark, corpus(TEXTS)).orderBy("start").collect():
        ids_by_doc[row.doc_id] = (
            ids_by_doc.get(row.doc_id, [])
            + np.frombuffer(row.ids, TOKEN_DTYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(default_tokenizer())
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == CLEAN_TEXTS | {31: TAIL}


def test_stage_and_job_remove_boilerplate_line_between_unique_lines(spark, corpus):
    # The notice is synthetic test data.
    notice = "All rights reserved."
    corpus_dir = corpus(
        {
            1: f"a\n{notice}\nb",
            2: f"c\n {notice}\nd",
            3: notice,
            4: f"e\n{notice}\nb\nf",
            5: "g\ng",
        },
        2,
    )
    expected = [
        *[(1, f"a\n{notice}\nb")] * 2,
        *[(2, "c\nd")] * 2,
        (4, "e\nf"),
        (5, "g"),
    ]
    stage_result = corpus_pipeline.drop_repeated_lines(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    assert collect_sorted_rows(stage_result.select("doc_id", "text")) == expected
    assert collect_sorted_rows(
        without_repeated_lines(spark, corpus_dir).select("doc_id", "text")
    ) == sorted([*expected, (3, "")])


def test_empty_corpus_returns_no_pieces(spark, corpus):
    assert corpus_pipeline.run(spark, corpus({})).collect() == []


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, frame
):
    docs = frame(
        DOCUMENTS_SCHEMA,
        (0, "some words", None, None, None),
        (1, "123", None, None, None),
    )
    assert (
        collect_sorted_rows(corpus_pipeline.keep_known_languages(spark, docs, "unused"))
        == collect_sorted_rows(docs)[:1]
    )
