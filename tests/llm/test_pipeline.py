from hashlib import sha256
from random import Random

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from skytally.llm.staging import materialize
from tests.llm.support import random_words, with_clashing_columns
from tests.support import make_arrow_table, make_df, values

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FIRST, SECOND, THIRD, FOURTH, QUESTION, LONG = (
    " ".join(random_words(Random(seed), n_words))
    for seed, n_words in enumerate([80, 80, 80, 80, 20, 20_000])
)
ROWS = [
    (1, FIRST, "xx", "web", 1),
    (1, FIRST, "xx", "web", 1),
    (2, FIRST.replace(" ", "\n"), "xx", None, None),
    (3, f"{FIRST} abcdef", "xx", "web", 1),
    (4, SECOND, None, None, None),
    (5, f"{THIRD} {QUESTION}", "xx", "web", 1),
    (6, None, "xx", "web", 1),
    (7, "", "xx", "web", 1),
    (8, "Совсем другой язык, которого никто не размечал", None, "web", 1),
    (9, LONG, "xx", "web", 1),
    (None, FOURTH, "xx", "web", 1),
]


@pytest.fixture
def tables(tmp_path) -> str:
    benchmark = make_arrow_table(
        "item_id bigint, text string", [(1, QUESTION), (2, None)]
    )
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, tables):
    docs_df = with_clashing_columns(make_df(spark, DOCUMENT_SCHEMA, ROWS).coalesce(2))
    expected_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for name, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, tables), name).rows
        assert docs_df.dtypes == expected_dtypes
        doc_ids_by_stage.append([doc_id for (doc_id,) in values(docs_df, "doc_id")])
    assert doc_ids_by_stage == [
        [None, 1, 1, 2, 3, 4, 5, 9],
        [None, 1, 3, 4, 5, 9],
        [None, 1, 4, 5, 9],
        [None, 1, 4, 9],
    ]
    encoded = values(STAGES[-1][1](spark, docs_df, tables), "doc_id", "decoded_sha256")
    expected = [
        sha256(text.encode()).hexdigest() for text in (FOURTH, FIRST, SECOND, LONG)
    ]
    assert [digest for _, digest in encoded] == expected


@pytest.mark.parametrize(
    "name, kept",
    [
        ("near_dedup", [None, 1, 4, 5, 6, 7, 8, 9]),
        ("decontamination", [None, 1, 1, 2, 3, 4, 6, 7, 8, 9]),
        ("byte_pair_encoding", [None, 1, *range(1, 10)]),
    ],
)
def test_downstream_stage_handles_edge_case_rows_in_isolation(
    spark, tables, name, kept
):
    docs_df = with_clashing_columns(make_df(spark, DOCUMENT_SCHEMA, ROWS).coalesce(2))
    assert values(dict(STAGES)[name](spark, docs_df, tables), "doc_id") == [
        (n,) for n in kept
    ]


def test_pipeline_handles_empty_corpus(spark, tables):
    assert run(spark, tables).isEmpty()
