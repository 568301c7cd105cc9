"""Byte-pair merging driven by a bucket priority queue of merge ranks.

The symbols of many pre-tokens are stored in one linked list. Each mergeable pair is queued in the
bucket for its rank, and a hierarchical bitmap finds the lowest non-empty bucket. A whole bucket is
merged at once, so runtime scales with the number of bytes regardless of pre-token length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from skytally.llm.batches import lengths_to_offsets

_WORD_BITS = 64


class RankQueue:
    """Bucket queue of positions by rank. A set bit marks a non-empty bucket or child word."""

    def __init__(self, n_ranks: int):
        self._n_ranks = n_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (n_ranks // _WORD_BITS + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // _WORD_BITS + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, ignoring ranks of `n_ranks` or higher."""
        valid_indices = np.flatnonzero(ranks < self._n_ranks)
        if not len(valid_indices):
            return
        order = valid_indices[ranks[valid_indices].argsort(kind="stable")]
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._buckets:
                self._buckets[rank] = []
                self._mark(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-rank bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            lowest_set_bit = (level[rank] & -level[rank]).bit_length() - 1
            rank = rank * _WORD_BITS + lowest_set_bit
        self._unmark(rank)
        return rank, np.concatenate(self._buckets.pop(rank))

    def _mark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] |= 1 << bit

    def _unmark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] &= ~(1 << bit)
            if level[index]:
                break


@dataclass(frozen=True)
class Merges:
    """BPE merge table. A token's id is its rank, and `none` is the sentinel for no token."""

    none: int
    byte_ranks: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Merges":
        sentinel = max(ranks.values()) + 1
        table = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged_ranks = np.array(
            [*table, (sentinel << 32 | sentinel, sentinel)]
        ).T
        dtype = np.min_scalar_type(sentinel)
        byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)], dtype)
        return cls(sentinel, byte_ranks, pairs.copy(), merged_ranks.astype(dtype))

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = np.int64(left) << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.ranks[indices], self.none
        )

    def apply(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each pre-token `data[offsets[i]:offsets[i + 1]]`."""
        symbols = _TokenLinkedList(self, data, offsets)
        while symbols.queue:
            symbols.merge(*symbols.queue.pop())
        is_token = symbols.token != self.none
        lengths = np.add.reduceat(is_token, symbols.borders, dtype=np.int32)[:-1]
        ids = symbols.token[is_token].astype(np.int32)
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids)


class _TokenLinkedList:
    """A doubly linked list of tokens, with sentinels that prevent merges across pre-tokens."""

    def __init__(self, merges: Merges, data: np.ndarray, offsets: np.ndarray):
        self.merges = merges
        self.borders = offsets + np.arange(len(offsets))
        # Encode boundaries as 256 so the initial tokens and ranks come from two small lookup tables.
        codes = np.insert(data.astype(np.int16), offsets, 256)
        tokens = np.append(merges.byte_ranks, merges.byte_ranks.dtype.type(merges.none))
        self.token = tokens[codes]
        self.pair_rank = merges.rank_of(tokens[:, None], tokens)[
            codes, np.roll(codes, -1)
        ]
        positions = np.arange(len(codes), dtype=np.int32)
        self.previous = positions - 1
        self.next = positions + 1
        self.queue = RankQueue(merges.none)
        self.queue.push(self.pair_rank, positions)

    def merge(self, rank: int, queued: np.ndarray) -> None:
        """Merge one bucket's pairs, with the same result as sequential left-to-right merging."""
        candidates = np.sort(queued[self.pair_rank[queued] == rank])
        if not len(candidates):
            return
        pos = self._without_overlaps(candidates)
        before = self.previous[pos]
        absorbed = self.next[pos]
        after = self.next[absorbed]
        left_token = self.token[before]
        adjacent = np.flatnonzero(after[:-1] == pos[1:])
        before[adjacent + 1], left_token[adjacent + 1] = pos[adjacent], rank
        left_rank = self.merges.rank_of(left_token, rank)
        right_rank = self.merges.rank_of(rank, self.token[after])

        # A new lower-rank pair takes priority, so defer the remaining merges in its pre-token.
        has_lower_rank = np.minimum(left_rank, right_rank) < rank
        if has_lower_rank.any():
            pre_token = self.borders.searchsorted(pos)
            last_deferred = np.maximum.accumulate(
                np.where(has_lower_rank, pre_token, -1)
            )
            ready = np.append(True, last_deferred[:-1] != pre_token[1:])
            pos = pos[ready]
            before = before[ready]
            absorbed = absorbed[ready]
            after = after[ready]
            left_rank = left_rank[ready]
            right_rank = right_rank[ready]
            self.queue.push(self.pair_rank[candidates], candidates)

        self.token[pos] = rank
        self.token[absorbed] = self.pair_rank[absorbed] = self.merges.none
        self.next[pos], self.previous[after] = after, pos
        self.pair_rank[pos] = right_rank
        self.pair_rank[before] = left_rank
        self.queue.push(
            np.concatenate([left_rank, right_rank]), np.concatenate([before, pos])
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlaps: in a run such as `aaaaa`, keep every other pair, starting at the first."""
        overlaps = self.next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        index = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, index)
        )
        return positions[(index - run_start) % 2 == 0]
