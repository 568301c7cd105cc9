from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skytally.llm import text_encoder
from skytally.llm.planes import Layout, PlaneReader, PlaneWriter
from skytally.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from skytally.llm.text_encoder import ReuseLevel, TextEncoder
from skytally.llm.token_files import read_token_files, write_token_files
from skytally.session import session_settings
from tests.llm.support import EDGE_CASE_DOCS, documents, sort_rows
from tests.support import values


def write_to_buffer(layout: Layout, *chunks: np.ndarray) -> pa.Buffer:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    for chunk in chunks:
        writer.append(chunk)
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bytes", [2, 4])
def test_range_reads_return_written_ids(id_bytes, plane_bits):
    ids = np.random.default_rng(0).integers(256**id_bytes, size=1003, dtype=np.uint32)
    buffer = write_to_buffer(
        Layout(100, id_bytes, plane_bits), *np.split(ids, [0, 7, 100, 450])
    )
    reader = PlaneReader(pa.BufferReader(buffer))
    for start, count in [(0, 1003), (99, 2), (100, 100), (1002, 1), (1003, 0), (0, 0)]:
        assert reader.read(start, count).tolist() == ids[start : start + count].tolist()
    with pytest.raises(IndexError):
        reader.read(1000, 4)
    with pytest.raises(ValueError, match="complete file"):
        PlaneReader(pa.BufferReader(buffer[:-1]))


def test_unused_bit_planes_add_negligible_storage():
    ids = np.random.default_rng(0).integers(2**10, size=100_000, dtype=np.uint32)
    assert len(write_to_buffer(Layout(plane_bits=1), ids)) * 8 < 10.2 * len(ids)
    with pytest.raises(ValueError, match="does not fit"):
        write_to_buffer(Layout(id_bytes=2), np.uint32([2**16]))


@pytest.mark.parametrize(
    "name, reuse",
    [
        (WORD_TOKENIZER, ReuseLevel.BARE_WORDS),
        ("byte_bpe_50k.json", ReuseLevel.NOTHING),
    ],
)
def test_edge_case_rows_round_trip_in_order_and_match_tokenizer(
    spark, tmp_path, name, reuse
):
    rows = [*EDGE_CASE_DOCS, (7, "a<|endoftext|>b \u0301e\u0301 X'S")]
    tokenizer = Tokenizer.from_file(path := resolve_tokenizer_path(name))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, rows), tmp_path, path, 1, reuse=reuse, block_ids=999
        )
    assert len(list(tmp_path.glob("ids/*.planes"))) > 1
    (tmp_path / "ids" / "0000000000-of-a-lost-executor.planes").write_bytes(
        b"half a file"
    )

    actual = values(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "ids"
    )
    offsets, doc_ids, lengths, ids = zip(*actual)
    expected = sort_rows(
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    )
    assert (
        sort_rows(zip(doc_ids, (np.frombuffer(i, "<u4").tolist() for i in ids)))
        == expected
    )
    assert doc_ids == (-5, 1, 2, 3, 4, 4, 4, 6, 7, None, None)
    assert offsets == tuple(accumulate(lengths[:-1], initial=0))


@pytest.mark.parametrize("reuse", ReuseLevel)
def test_each_reuse_level_preserves_token_ids_when_cache_is_full(monkeypatch, reuse):
    monkeypatch.setattr(text_encoder, "_CACHED_WORD_BYTES", 2000)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    rng = Random(0)
    encoder = TextEncoder(tokenizer.to_str(), reuse, special_as_text=False)
    fragments = [
        *"     \n\xa0.,!'sSJÉßΣ×ª1\u030c\u0338=",
        "Word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for length in (30, 0, 30):
        texts = ["".join(rng.choices(fragments, k=length)) for _ in range(500)]
        expected = [tokenizer.encode(text).ids for text in texts]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_empty_input_writes_empty_index(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), 1
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
