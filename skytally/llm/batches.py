"""Helpers for Python tasks that process Arrow batches of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 4 * 2**20
_SLICE_BYTES = 8 * 2**20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: `codes[bounds[i]:bounds[i + 1]]` indexes `distinct` for text `i`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def expand(self, ids_per_word: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, given the token ids of each distinct word."""
        ordered_ids = ids_per_word.take(self.codes)
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(self.bounds), ordered_ids.values
        )

    def rows_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each distinct word in `vocabulary`, or -1 if it is missing."""
        codes = (
            pc.index_in(vocabulary, value_set=self.distinct).fill_null(-1).to_numpy()
        )
        matched_indices = np.flatnonzero(codes >= 0)
        indices = np.full(len(self.distinct), -1)
        indices[codes[matched_indices]] = matched_indices
        return indices


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.values, "")
    empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    offsets = tokens.offsets.to_numpy()
    encoded = tokens.values.filter(is_word).dictionary_encode()
    codes = encoded.indices.to_numpy()
    return TokenizedTexts(
        encoded.dictionary, codes, offsets - empty_indices.searchsorted(offsets)
    )


def slice_batches(
    batches: Batches, column: str = "text", size: int = _SLICE_BYTES
) -> Iterator:
    """Yield slices of whole rows with about `size` bytes in `column`, to limit memory use."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[column]).to_numpy() + 1)
        if len(end_offsets):
            split_points = np.linspace(
                0, end_offsets[-1], -(-end_offsets[-1] // size) + 1
            )
            for start, stop in pairwise(
                np.unique(end_offsets.searchsorted(split_points, side="right"))
            ):
                yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def cache_per_worker(spark: SparkSession, factory: Callable) -> Callable:
    """Return a getter that calls `factory` once per Python worker and caches the result.

    A broadcast variable serves as the cache, because a worker keeps its copy between tasks.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create():
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a limit is already set.

    The JVM and the Python worker each hold several copies of a batch, all off-heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _SMALL_BATCH_BYTES)


def releasing_memory(
    task: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap a task so that it releases unused Arrow memory to the operating system.

    Workers are reused, and would otherwise retain their peak allocation while later stages need it.
    """

    def wrapper(batches: Batches) -> Iterator[pa.RecordBatch]:
        for result in task(batches):
            yield result
            pa.default_memory_pool().release_unused()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper
