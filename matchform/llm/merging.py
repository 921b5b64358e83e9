"""BPE merging of pre-token bytes: lowest-ranked pair first, with ties broken left to right."""

import heapq
from itertools import count, repeat

import numpy as np
import pandas as pd
import pyarrow as pa

from matchform.llm.ragged import Ragged

# Pre-tokens of up to this many bytes are merged in a vectorized batch, one per matrix row.
_SHORT_BYTES = 32
# Approximate size at which a worker's cache is reset, and the estimated overhead per entry.
_CACHE_BYTES = 2**26
_ENTRY_BYTES = 128
# Sentinel for a missing token; sorts after every valid rank.
_NONE = 2**31 - 1


class PairMerger:
    """Encodes pre-tokens as token IDs and caches the merge results."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), _NONE], np.int32)
        self._forget()

    def ids(self, pretokens: pa.BinaryArray) -> pa.ListArray:
        """Return the token IDs for each pre-token. The pre-tokens must be distinct."""
        if self._cached_bytes > _CACHE_BYTES:
            self._forget()
        pretokens = pretokens.to_numpy(zero_copy_only=False)
        rows = np.fromiter(
            map(self._rows.get, pretokens, repeat(-1)), np.int64, len(pretokens)
        )
        misses = np.flatnonzero(rows < 0)
        is_short = np.fromiter(map(len, pretokens[misses]), np.int64) <= _SHORT_BYTES
        for indices, merge in (
            (misses[is_short], self._merge_short),
            (misses[~is_short], self._merge_long),
        ):
            if len(indices):
                rows[indices] = self._remember(
                    pretokens[indices], merge(pretokens[indices])
                )
        return self._cached.to_arrow().take(rows)

    def _forget(self) -> None:
        """Reset the cache to the vocabulary tokens, which are looked up without merging."""
        self._rows, self._cached_bytes = dict(zip(self._ranks, count())), 0
        ids = np.fromiter(self._ranks.values(), np.int32)
        self._cached = Ragged(ids, np.arange(len(ids) + 1))

    def _remember(self, pretokens: np.ndarray, ids: Ragged) -> np.ndarray:
        cached = self._cached
        self._cached = Ragged(
            np.append(cached.values, ids.values),
            np.append(cached.starts, ids.offsets + len(cached.values)),
        )
        self._rows.update(zip(pretokens, count(len(cached))))
        self._cached_bytes += (
            sum(map(len, pretokens)) + ids.values.nbytes + _ENTRY_BYTES * len(ids)
        )
        return len(cached) + np.arange(len(ids))

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def _merge_short(self, pretokens: np.ndarray) -> Ragged:
        """Merge short pre-tokens as a batch, applying at most one merge to each per iteration.

        Each token is stored at the index of its first byte, with the rank of the pair it starts.
        """
        sizes = np.fromiter(map(len, pretokens), np.int64)
        width = sizes.max() + 2
        byte_indices = Ragged.ranges(
            np.arange(len(pretokens)) * width + 1, sizes
        ).values
        ids, ranks = np.full((2, len(pretokens) * width), _NONE, np.int32)
        ids[byte_indices] = self._byte_ids[np.frombuffer(b"".join(pretokens), np.uint8)]
        ranks[byte_indices] = self._rank_of(ids[byte_indices], ids[byte_indices + 1])
        prev_index = np.arange(-1, len(ids) - 1)
        next_index = np.arange(1, len(ids) + 1)
        active_rows = np.arange(len(pretokens))
        while len(active_rows):
            left = active_rows * width + ranks.reshape(-1, width)[active_rows].argmin(
                axis=1
            )
            active_rows = active_rows[ranks[left] != _NONE]
            left = left[ranks[left] != _NONE]
            before, right = prev_index[left], next_index[left]
            after = next_index[right]
            ids[left], ids[right], ranks[right] = ranks[left], _NONE, _NONE
            next_index[left], prev_index[after] = after, left
            ranks[before] = self._rank_of(ids[before], ids[left])
            ranks[left] = self._rank_of(ids[left], ids[after])
        is_token = ids != _NONE
        return Ragged.of_sizes(ids[is_token], is_token.reshape(-1, width).sum(axis=1))

    def _merge_long(self, pretokens: np.ndarray) -> Ragged:
        return Ragged.of_rows(
            [np.array(self._merge_alone(pretoken), np.int32) for pretoken in pretokens]
        )

    def _merge_alone(self, pretoken: bytes) -> list[int]:
        """Merge one pre-token using a heap, which takes near-linear time even for megabytes."""
        ranks, size = self._ranks, len(pretoken)
        # Indexed by start offset: each token's end (0 once merged away) and its predecessor's start.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := ranks.get(pretoken[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := ranks.get(pretoken[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if (
                end < size
                and (rank := ranks.get(pretoken[start : ends[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return [ranks[pretoken[start:end]] for start, end in enumerate(ends) if end]
