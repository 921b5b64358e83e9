"""Benchmark decontamination using a size-partitioned MinHash containment search.

MinHash estimates similarity, not containment, so it misses items in much larger documents.
As in LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size, and each partition
is tuned separately. A document is split into windows as long as a partition's largest item, and
each window's MinHashes are looked up in the item index. Every candidate is then verified against
the document's full shingle set.

The index is broadcast in blocks of bounded size, so scanning the corpus needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.batches import map_texts, iter_slices
from matchform.llm.characters import split_words
from matchform.llm.ragged import Ragged, sorted_set
from matchform.llm.shingles import (
    SHINGLE_WORDS,
    permute_hashes,
    hash_shingles,
    compute_minhash_signatures,
    required_trials,
)
from matchform.llm.texts import sanitize_text
from matchform.sources.scratch import materialize

_MATCHES_SCHEMA = "matches array<struct<item_id: bigint, containment: double>>"
# Index overhead for an item's MinHashes. The rest of its entry is about the size of its text.
_BYTES_PER_ITEM = 1024


@dataclass(frozen=True)
class ContainmentSearch:
    """Finds items with at least `threshold` of their distinct `n`-word shingles in a document.

    There are no false positives. A match exactly at the threshold is found with probability
    `recall`, regardless of where its shingles occur. If the index exceeds `block_bytes`, the
    corpus is scanned once per block, with the same result.

    A benchmark has an integer `item_id` and a `text`. Case and punctuation are ignored. An item
    with fewer than `n` words only matches a document with exactly those words, and a text that is
    null or has no words matches nothing. Items are deduplicated.
    """

    n: int = SHINGLE_WORDS
    threshold: float = 0.8
    recall: float = 0.99999
    block_bytes: int = 2**26

    def n_hashes(self, min_shingles: int, window: int) -> int:
        """Return the signature length for items of at least `min_shingles`, with one row per band.

        The item's minimum-hash shingle is in the document with probability at least `threshold`.
        It is also its window's MinHash if it hashes lower than the window's other shingles.
        """
        return required_trials(
            self.threshold * min_shingles / (min_shingles + window - 1), self.recall
        )

    def mark(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `matches`: the items found, with their `containment`."""
        searched_df = self._search(docs.select("doc_id", "text"), benchmark)
        return searched_df.select("row.doc_id", "matches")

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop rows that contain a benchmark item, preserving all columns."""
        return (
            self._search(docs, benchmark).filter(F.size("matches") == 0).select("row.*")
        )

    def _search(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        rows_df = docs.select(F.struct("*").alias("row"))
        text = sanitize_text("row.text")
        indexes = (_BenchmarkIndex(self, block) for block in self._blocks(benchmark))
        searched_df = map_texts(
            rows_df, next(indexes).search, _MATCHES_SCHEMA, source=text
        )

        # Scan once per remaining block, then join the matches back on a row key.
        join_key = F.sha2(F.concat_ws(":", "row.doc_id", text), 256)
        keyed_df = rows_df.withColumn("key", join_key)
        match_dfs = []
        for index in indexes:
            match_df = map_texts(
                keyed_df, index.search, _MATCHES_SCHEMA, keep=["key"], source=text
            )
            match_dfs.append(
                materialize(match_df.select("key", F.explode("matches")), "matches")
            )
        matches = F.col("matches")
        if match_dfs:
            extra_df = (
                reduce(DataFrame.union, match_dfs)
                .groupBy("key")
                .agg(F.collect_set("col"))
            )
            searched_df = searched_df.withColumn("key", join_key).join(
                extra_df.toDF("key", "more"), "key", "left"
            )
            matches = F.concat(matches, F.coalesce("more", F.array()))
        return searched_df.select(
            "row", F.sort_array(F.array_distinct(matches)).alias("matches")
        )

    def _blocks(self, benchmark: DataFrame) -> Iterator[pa.Table]:
        """Split the items into blocks that fit `block_bytes`, excluding each one's largest item."""
        items_df = benchmark.select(
            F.col("item_id").cast("bigint"), sanitize_text().alias("text")
        ).distinct()
        item_bytes, n_blocks = F.octet_length("text") + _BYTES_PER_ITEM, 1
        while True:
            block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
            loads_df = items_df.groupBy(block_id).agg(
                (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
            )
            max_load = loads_df.agg(F.max("load")).first()[0] or 0
            if max_load <= self.block_bytes:
                return (
                    items_df.filter(block_id == i).toArrow() for i in range(n_blocks)
                )
            n_blocks = math.ceil(1.1 * n_blocks * max_load / self.block_bytes)


class _SizePartition:
    """MinHash index of the items whose sizes round up to the same power of two, `window`."""

    def __init__(self, window: int, item_indices: np.ndarray, signatures: np.ndarray):
        self.window = window
        self.n_hashes = signatures.shape[1]
        order = np.argsort(signatures, axis=None)
        self._keys, self._items = (
            signatures.ravel()[order],
            item_indices[order // self.n_hashes],
        )
        # Nearly all window MinHashes match no item, so prefilter them with a single bitmap lookup.
        self._mask = 2 ** (16 * len(order)).bit_length() - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[self._slots(self._keys)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & self._mask

    def hits(self, minhashes: np.ndarray) -> np.ndarray:
        """Return the positions of the MinHashes that match an indexed item."""
        candidates = np.flatnonzero(self._occupied.take(self._slots(minhashes)))
        nearest_keys = self._keys.take(
            np.searchsorted(self._keys, minhashes[candidates]), mode="clip"
        )
        return candidates[nearest_keys == minhashes[candidates]]

    def items_with(self, key: np.uint64) -> np.ndarray:
        return self._items[
            self._keys.searchsorted(key) : self._keys.searchsorted(key, "right")
        ]


class _BenchmarkIndex:
    """Index of one benchmark block: its shingle sets and size partitions, in ascending size."""

    def __init__(self, settings: ContainmentSearch, items: pa.Table):
        self._settings = settings
        self._item_ids = []
        self._partitions = []
        texts, shingle_sets = items["text"].cast(pa.string()).combine_chunks(), []
        for batch in iter_slices(texts):
            has_words = pc.greater(pc.list_value_length(split_words(texts[batch])), 0)
            self._item_ids += items["item_id"][batch].filter(has_words).to_pylist()
            shingle_sets += map(
                sorted_set, hash_shingles(texts[batch].filter(has_words), settings.n)
            )
        if not shingle_sets:
            return
        self._sets = Ragged.of_rows(shingle_sets)
        windows = 2 ** np.ceil(np.log2(self._sets.sizes)).astype(np.int64)
        for window in sorted_set(windows).tolist():
            item_indices = np.flatnonzero(windows == window).astype(np.int32)
            sets = Ragged.of_rows([shingle_sets[i] for i in item_indices])
            signatures = compute_minhash_signatures(
                sets, settings.n_hashes(sets.sizes.min(), window)
            )
            self._partitions.append(_SizePartition(window, item_indices, signatures))

    def search(self, texts: pa.StringArray) -> list[list]:
        matches = [[] for _ in range(len(texts))]
        if self._partitions:
            shingles = hash_shingles(texts, self._settings.n)
            for row, hits in self._probe(shingles).items():
                candidates = np.concatenate(
                    [partition.items_with(key) for partition, key in hits]
                )
                matches[row] = self._verify(
                    sorted_set(shingles[row]), sorted_set(candidates)
                )
        return [matches]

    def _probe(self, shingles: Ragged) -> dict[int, set]:
        """Return, per text, the window MinHashes that match an item in that window's partition.

        `shingles` must be in document order. Each window spans whole windows of the previous
        partition, so its MinHashes are computed from theirs.
        """
        levels, windows, width = [], shingles, 1
        for partition in self._partitions:
            step = partition.window // width
            width = partition.window
            windows = Ragged.ranges(windows.starts, -(-windows.sizes // step), step)
            levels.append((partition, windows.values, windows.owners))
        hits = {}
        n_hashes = max(partition.n_hashes for partition in self._partitions)
        for hash_index, minhashes in enumerate(
            permute_hashes(shingles.values, n_hashes)
        ):
            for partition, starts, row_indices in levels:
                minhashes = np.minimum.reduceat(minhashes, starts)
                for i in (
                    partition.hits(minhashes) if hash_index < partition.n_hashes else ()
                ):
                    hits.setdefault(row_indices[i], set()).add(
                        (partition, minhashes[i])
                    )
        return hits

    def _verify(
        self, doc_shingles: np.ndarray, candidates: np.ndarray
    ) -> list[tuple[int, float]]:
        sizes = self._sets.offsets[candidates + 1] - self._sets.offsets[candidates]
        positions = Ragged.ranges(self._sets.offsets[candidates], sizes)
        item_shingles = self._sets.values[positions.values]
        is_present = (
            doc_shingles.take(np.searchsorted(doc_shingles, item_shingles), mode="clip")
            == item_shingles
        )
        containment = (
            np.add.reduceat(is_present, positions.starts, dtype=np.int64) / sizes
        )
        match_indices = np.flatnonzero(containment >= self._settings.threshold)
        return [(self._item_ids[candidates[i]], containment[i]) for i in match_indices]
