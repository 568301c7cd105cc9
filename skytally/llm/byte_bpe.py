"""Byte-level BPE encoding and decoding, using the merge ranks from a `.tiktoken` file.

Tasks split their texts into pre-tokens and merge each distinct one once, using the queue in
`rank_queue`. No shuffle is required.
"""

from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, lit, sha2, size, to_json

from skytally.llm.batches import (
    Batches,
    TokenizedTexts,
    lengths_to_offsets,
    releasing_memory,
    slice_batches,
)
from skytally.llm.corpus import texts
from skytally.llm.rank_queue import Merges

# The pre-tokenization pattern published with GPT-2.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# More text per queue means fewer repeated merges, but memory use is about 25 times the text size.
_BYTES_PER_QUEUE = 4 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, merge rules and the pre-tokenization pattern."""

    tokens: pa.BinaryArray
    merges: Merges
    pattern: str

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Build a vocabulary from token ranks.

        `ranks` must contain all 256 single bytes, and `pattern` must have no capturing groups.
        """
        merges = Merges.of(ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        return cls(
            pa.array(map(tokens_by_rank.get, range(merges.none)), pa.binary()),
            merges,
            pattern,
        )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.of({b64decode(token): int(rank) for token, rank in lines}, pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pre_tokens = self._split(texts)
        merged_ids = self.merges.apply(*_get_bytes_and_offsets(pre_tokens.distinct))
        # A pre-token found in the vocabulary is encoded as one token, even if no merges produce it.
        vocab_ids = pre_tokens.rows_in(self.tokens)
        indices = np.arange(len(vocab_ids))
        single_token_ids = pa.ListArray.from_arrays(
            np.arange(len(vocab_ids) + 1), vocab_ids.astype(np.int32)
        )
        selected_indices = np.where(vocab_ids < 0, indices, indices + len(indices))
        return pre_tokens.expand(
            pa.concat_arrays([merged_ids, single_token_ids]).take(selected_indices)
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("An id is null or not in the vocabulary")
        data, token_offsets = _get_bytes_and_offsets(tokens)
        text_offsets = token_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        buffers = [None, pa.py_buffer(text_offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(ids), buffers)

    def _split(self, texts: pa.Array) -> TokenizedTexts:
        find_all = regex.compile(self.pattern).findall
        pre_tokens = [
            pa.array(find_all(text.as_py(), concurrent=False), pa.binary())
            for text in texts
        ]
        encoded = (
            pa.chunked_array(pre_tokens, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        offsets = lengths_to_offsets([len(matches) for matches in pre_tokens])
        return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def encode_texts(
    docs_df: DataFrame, vocabulary: Vocabulary, *, decode: bool = False
) -> DataFrame:
    """Tokenize each row of `docs_df` into `doc_id` and `ids`, treating special tokens as plain text.

    With `decode`, the same task also decodes the ids into a binary `decoded` column for round-trip
    validation. Null or empty text yields no token ids, and there is no length limit on texts or
    pre-tokens. Null and duplicate `doc_id` values pass through, other columns are ignored, and
    empty input gives an empty result.
    """

    @releasing_memory
    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=_BYTES_PER_QUEUE):
            ids = vocabulary.encode(batch["text"])
            extra_columns = {"decoded": vocabulary.decode(ids)} if decode else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, **extra_columns}
            )

    schema = "doc_id bigint, ids array<int>" + (", decoded binary" if decode else "")
    return texts(docs_df).mapInArrow(encode_batches, schema)


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids`, returning `doc_id` and a binary `decoded` column.

    A null array is treated as empty. An unknown token id raises an error.
    """

    @releasing_memory
    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = vocabulary.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids_df = encoded_df.select(col("doc_id").cast("long"), "ids")
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, decoded binary")


def compute_round_trip_digests(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_tokens`, SHA-256 digests of the ids and the decoded bytes, and `ids`."""
    return encode_texts(docs_df, vocabulary, decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _get_bytes_and_offsets(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a newly built (unsliced) array."""
    _, offsets, data = values.buffers()
    offsets = (
        np.frombuffer(offsets, np.int32, len(values) + 1)
        if len(values)
        else np.int32([0])
    )
    return np.frombuffer(data or b"", np.uint8)[: offsets[-1]], offsets
