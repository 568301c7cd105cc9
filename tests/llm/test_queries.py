"""Validate each query on sample data against SQL, a reference implementation or held-out rows."""

import re
from hashlib import sha256
from html import unescape
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from skytally.llm import queries, queries_sql
from skytally.llm.byte_bpe import Vocabulary
from tests.llm import test_pii
from tests.llm.support import run_duckdb_query
from tests.llm.test_byte_bpe import tiktoken_encoder
from tests.support import assert_same_rows, collect_rows, values


@pytest.fixture(scope="module")
def docs(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in run_duckdb_query("FROM documents ORDER BY doc_id", sample_dir)
    }


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicates", "benchmark_contamination"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = run_duckdb_query(getattr(queries_sql, name.upper()), sample_dir)
    assert_same_rows(collect_rows(getattr(queries, name)(spark, sample_dir)), expected)


def test_personal_data_spans(spark, sample_dir, docs):
    actual = collect_rows(queries.personal_data_spans(spark, sample_dir))
    assert len(actual) == len(docs)
    for row in actual:
        spans = test_pii.brute_force(docs[row["doc_id"]]["text"])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == digest(",".join(span_strings))
        assert set(span_strings) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{k}"] == [span[0] for span in spans].count(k)
            for k in test_pii.RULES
        )


def test_token_file_checksums(spark, sample_dir, docs):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    encodings = tokenizer.encode_batch(
        [doc["text"] for doc in docs.values()], False, False
    )
    expected, offset = [], 0
    for doc_id, encoding in zip(docs, encodings):
        ids = np.array([*encoding.ids, 1], "<u4")
        expected.append((doc_id, offset, len(ids), crc32(ids)))
        offset += len(ids)
    result_df = queries.token_file_checksums(spark, sample_dir)
    assert values(result_df, *result_df.columns) == expected


def test_byte_pair_round_trip(spark, sample_dir, docs):
    encode = tiktoken_encoder(
        Vocabulary.read(queries.resolve_tokenizer_path(queries.BYTE_RANKS))
    )
    encoded = (
        (doc_id, encode(doc["text"]), doc["text"]) for doc_id, doc in docs.items()
    )
    expected = [
        (n, len(ids), digest(",".join(map(str, ids))), digest(t))
        for n, ids, t in encoded
    ]
    result_df = queries.byte_pair_round_trip(spark, sample_dir)
    assert values(result_df, *result_df.columns) == expected


def test_language_model_outperforms_count_baseline_on_held_out_documents(
    spark, sample_dir, docs
):
    scores_df = queries.language_model_scores(spark, sample_dir).where("held_out")
    doc_ids, baseline_scores, model_scores = zip(
        *values(scores_df, "doc_id", "base_score", "score")
    )
    assert list(doc_ids) == [n for n in docs if crc32(str(n).encode()) % 7 == 2]
    assert 0.95 * sum(baseline_scores) < sum(model_scores) < 0


def test_language_predictions_are_accurate_on_held_out_documents(
    spark, sample_dir, docs
):
    predictions = collect_rows(
        queries.language_predictions(spark, sample_dir).where("held_out")
    )
    assert {row["doc_id"] for row in predictions} == {
        n for n in docs if crc32(str(n).encode()) % 4 == 2
    }
    assert (
        np.mean(
            [row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in predictions]
        )
        > 0.98
    )
    assert np.mean([row["rejected"] for row in predictions]) < 0.02


def test_page_main_texts_match_article_content(spark, sample_dir):
    expected = []
    for page in run_duckdb_query("FROM pages ORDER BY page_id", sample_dir):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        expected.append((page["page_id"], "\n".join(filter(None, blocks))))
    assert (
        values(queries.page_main_texts(spark, sample_dir), "page_id", "text")
        == expected
    )
