from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.byte_bpe import Vocabulary, decode_ids, encode_texts
from skytally.llm.queries import BYTE_RANKS, resolve_tokenizer_path
from skytally.llm.rank_queue import RankQueue
from tests.llm.support import EDGE_CASE_DOCS, documents, sort_rows
from tests.support import values


def tiktoken_encoder(vocabulary: Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    options = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def assert_matches_tiktoken(
    vocabulary: Vocabulary, texts: list[str], encode=None
) -> None:
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(encode or tiktoken_encoder(vocabulary), texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(resolve_tokenizer_path(BYTE_RANKS))


@pytest.fixture(scope="module")
def encode(vocabulary):
    return tiktoken_encoder(vocabulary)


def test_rank_queue_pops_lowest_rank_first():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, 4096, 300_000, 64, 63]), np.arange(6))
    popped = [queue.pop()]
    queue.push(np.array([0]), np.array([9]))
    while queue:
        popped.append(queue.pop())
    actual = [(rank, positions.tolist()) for rank, positions in popped]
    assert actual == [(63, [5]), (0, [9]), (64, [1, 4]), (4096, [2]), (299_999, [0])]


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cn", "Cs"])) | st.text(" \n'stlé1.")
    )
)
def test_arbitrary_text_encoding_matches_tiktoken(vocabulary, encode, texts):
    assert_matches_tiktoken(vocabulary, texts, encode)


def test_very_long_pre_tokens(vocabulary, encode):
    letters = "".join(Random(0).choices("etaoinshréß", k=30_000))
    assert_matches_tiktoken(
        vocabulary, [letters, "a" * 30_001, " " * 9999, "=-" * 9999], encode
    )


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_ranks_match_tiktoken(seed):
    rng = Random(seed)
    merged = (
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(30)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *dict.fromkeys(merged)]
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(50)]
    assert_matches_tiktoken(
        Vocabulary.of({token: rank for rank, token in enumerate(tokens)}), texts
    )


def test_edge_case_rows_round_trip(spark, vocabulary, encode):
    rows = [*EDGE_CASE_DOCS, (7, "<|endoftext|>")]
    encoded = encode_texts(documents(spark, rows), vocabulary)
    assert values(encoded, "doc_id", "ids") == sort_rows(
        (doc_id, encode(text or "")) for doc_id, text in rows
    )
    decoded = values(decode_ids(encoded, vocabulary), "doc_id", "decoded")
    assert decoded == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )
    assert encode_texts(documents(spark, []), vocabulary).isEmpty()


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_id(vocabulary):
    assert vocabulary.decode(
        pa.array([None, []], pa.list_(pa.int32()))
    ).to_pylist() == [b"", b""]
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[60_000]]))
