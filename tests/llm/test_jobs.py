"""Tests for the built-in jobs on the provided corpus."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from martwright.llm import jobs, sql
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.made_up import find_contiguous_spans

REFERENCE_SQL = {
    jobs.near_duplicate_classes: sql.NEAR_DUPLICATE_CLASSES,
    jobs.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
    jobs.without_repeated_lines: sql.WITHOUT_REPEATED_LINES,
    jobs.without_repeated_words: sql.WITHOUT_REPEATED_WORDS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, shop_sources, job):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{shop_sources}/{name}.parquet").create_view(name)
        actual = conn.from_arrow(job(spark, shop_sources).toArrow())
        expected = conn.sql(REFERENCE_SQL[job])
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert sort_rows(actual.fetchall()) == sort_rows(expected.fetchall())


def test_byte_deduplication_matches_brute_force(spark, shop_sources, given):
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in given("documents")}
    windows = {
        doc_id: [hash(data[i : i + 200]) for i in range(len(data) - 199)]
        for doc_id, data in texts.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    expected = []
    for doc_id, data in sorted(texts.items()):
        removed_mask = np.zeros(len(data), bool)
        for start, stop in find_contiguous_spans(
            {i for i, window in enumerate(windows[doc_id]) if counts[window] > 1}
        ):
            removed_mask[start : stop + 199] = True
        checksum = hashlib.sha256(
            np.frombuffer(data, np.uint8)[~removed_mask]
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(data),
                removed_mask.sum(),
                len(find_contiguous_spans(set(np.flatnonzero(removed_mask).tolist()))),
                checksum,
            )
        )
    assert (
        collect_sorted_rows(jobs.without_repeated_bytes(spark, shop_sources))
        == expected
    )


def test_nearest_embeddings_have_exact_scores_and_high_recall(
    spark, shop_sources, given
):
    rows = sorted(given("embeddings"), key=lambda row: row["vec_id"])
    ids = np.array([row["vec_id"] for row in rows])
    vectors = np.array([row["embedding"] for row in rows])
    scores = vectors @ vectors.T - np.diag(np.full(len(ids), np.inf))
    result = jobs.nearest_embeddings(spark, shop_sources)
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    query_ids, ranks, neighbour_ids, actual_scores = map(
        np.array, zip(*collect_sorted_rows(result))
    )
    assert ranks.tolist() == [*range(1, 21)] * np.count_nonzero(ids % 20 == 0)
    assert np.allclose(
        actual_scores,
        scores[ids.searchsorted(query_ids), ids.searchsorted(neighbour_ids)],
        rtol=0,
        atol=1e-14,
    )
    assert (
        np.mean(
            actual_scores >= np.sort(scores)[ids.searchsorted(query_ids), -20] - 1e-14
        )
        > 0.95
    )


def test_language_id_is_accurate_on_held_out_documents(spark, shop_sources, given):
    labels = {row["doc_id"]: row["lang"] for row in given("documents")}
    rows = jobs.document_languages(spark, shop_sources).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_page_texts_match_article_blocks(spark, shop_sources, given):
    def extract_article_text(page):
        inner_html = re.sub(
            "</?b>|<br>", "", page.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    expected = [
        (
            row["page_id"],
            row["url"],
            text := extract_article_text(row["html"]),
            len(text),
        )
        for row in given("pages")
    ]
    assert collect_sorted_rows(jobs.page_texts(spark, shop_sources)) == sorted(expected)


def test_formatted_chats_render_every_turn_of_retained_conversations(
    spark, shop_sources, given
):
    turn_counts = Counter(row["conv_id"] for row in given("conversations"))
    rows = jobs.formatted_chats(spark, shop_sources).collect()
    assert rows and all(
        row.text.count("<|im_start|>") == row.n_turns == turn_counts[row.conv_id]
        for row in rows
    )


def test_packed_sequences_have_correct_checksums_and_low_padding(
    spark, shop_sources, given
):
    documents = given("documents")
    rows = jobs.packed_sequences(spark, shop_sources).collect()
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    encodings = tokenizer.encode_batch(
        [row["text"] or "" for row in documents], add_special_tokens=False
    )
    token_ids = {
        row["doc_id"]: np.array([*encoding.ids, 0], "<u4")
        for row, encoding in zip(documents, encodings)
    }
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in rows
    )
    total_tokens = sum(row.length for row in rows)
    assert (
        sum(map(len, token_ids.values()))
        == total_tokens
        > 0.99 * 1024 * len({row.sequence_id for row in rows})
    )
