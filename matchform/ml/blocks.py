"""Cached NumPy blocks and distributed aggregations over them.

This is the only module that uses RDDs. Training repeats the same pass up to hundreds of times,
and a DataFrame would be replanned and converted to Arrow on every pass.
"""

import gc
import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache, partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from matchform.session import ship_library
from matchform.sources.scratch import enable_checkpoints

# Approximate limit on partial sums merged per process; larger passes use a multi-level reduce.
_FAN_IN = 32
_UPDATES_PER_CHECKPOINT = 20
# Sending a record to a Python worker copies it in full several times, each into a new allocation.
# Blocks are therefore cached as records of about this size, so that buffers can be reused.
_FRAME_BYTES = 2**19


def merge_sums(add: Callable[[Any, Any], Any], left: Any, right: Any) -> Any:
    if isinstance(left, dict):
        merged = {
            key: merge_sums(add, left[key], right[key]) for key in left if key in right
        }
        return left | right | merged
    if isinstance(left, list):
        return [merge_sums(add, a, b) for a, b in zip(left, right, strict=True)]
    return add(left, right)


@cache
def _freeze_worker_gc() -> None:
    # Spark's Python workers run garbage collection after every task. Freezing the objects created
    # by imports saves more time per pass than a small block takes to process.
    gc.collect()
    gc.freeze()


def _to_frames(block: Any) -> Iterator[bytes]:
    """Serialize a block as a header frame, followed by its large arrays in out-of-band chunks."""
    buffers: list[memoryview] = []

    def buffer_callback(buffer: pickle.PickleBuffer) -> bool:
        if is_large := buffer.raw().nbytes > _FRAME_BYTES:
            buffers.append(buffer.raw())
        return not is_large

    pickled = cloudpickle.dumps(
        block, pickle.HIGHEST_PROTOCOL, buffer_callback=buffer_callback
    )
    yield pickle.dumps((pickled, list(map(len, buffers))))
    for data in buffers:
        for start in range(0, len(data), _FRAME_BYTES):
            yield bytes(data[start : start + _FRAME_BYTES])


def _from_frames(frames: Iterable[bytes]) -> Iterator:
    frames = iter(frames)
    for pickled, sizes in map(pickle.loads, frames):
        buffers = [np.empty(size, np.uint8) for size in sizes]
        for data in buffers:
            for start in range(0, len(data), _FRAME_BYTES):
                data[start : start + _FRAME_BYTES] = np.frombuffer(
                    next(frames), np.uint8
                )
        yield pickle.loads(pickled, buffers=buffers)


def _shuffle_messages(outboxes: RDD, n_blocks: int) -> RDD:
    """Shuffle messages keyed by receiver into one dict per receiver, keyed and sorted by sender."""

    def key_by_receiver(sender: int, partition: Iterable[Mapping]) -> Iterator:
        return (
            (dst, (sender, msg)) for outbox in partition for dst, msg in outbox.items()
        )

    def build_inbox(received: Iterable) -> list[dict]:
        _freeze_worker_gc()
        return [
            dict(sorted((entry for _, entry in received), key=operator.itemgetter(0)))
        ]

    return (
        outboxes.mapPartitionsWithIndex(key_by_receiver)
        .partitionBy(n_blocks, int)
        .mapPartitions(build_inbox)
    )


def _deliver_messages(
    blocks: RDD, outboxes: RDD, receive_fn: Callable[[Any, dict], Any]
) -> RDD:
    paired = blocks.glom().zip(_shuffle_messages(outboxes, blocks.getNumPartitions()))
    return paired.flatMap(
        lambda pair: [receive_fn(block, pair[1]) for block in pair[0]]
    )


class Blocks:
    """Python objects cached on the executors, which Spark recomputes if an executor is lost."""

    def __init__(self, spark: SparkSession, rdd: RDD):
        self.spark = spark
        self._cache(rdd)
        self._superseded: list[RDD] = []
        self._checkpointed: list[RDD] = []
        self._updates = 0

    @classmethod
    def from_partitions(
        cls, df: DataFrame, build_fn: Callable[[pa.Table], Any]
    ) -> "Blocks":
        """Build one block per non-empty partition of `df`."""

        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batch_list := list(batches):
                for frame in _to_frames(build_fn(pa.Table.from_batches(batch_list))):
                    yield pa.record_batch({"frame": [frame]})

        ship_library(df.sparkSession)
        frames = df.mapInArrow(serialize_partition, "frame binary").rdd.map(
            lambda row: row.frame
        )
        return cls(df.sparkSession, frames.mapPartitions(_from_frames))

    @classmethod
    def of(cls, spark: SparkSession, block: Any) -> "Blocks":
        """Create a single-partition collection containing `block`."""
        ship_library(spark)
        return cls(spark, spark.sparkContext.parallelize([block], 1))

    def sum(self, map_fn: Callable[[Any], Any], add: Callable = operator.add) -> Any:
        """Apply `map_fn` to every block and sum the results with a tree reduce, in one pass.

        Dicts are merged by key, lists element-wise, and anything else with `add`.
        """

        def map_partition(blocks: Iterable) -> Iterator:
            _freeze_worker_gc()
            return map(map_fn, blocks)

        combine = partial(merge_sums, add)
        partials = self._rdd.mapPartitions(map_partition)
        depth = math.ceil(math.log(self._rdd.getNumPartitions(), _FAN_IN))
        result = (
            partials.treeReduce(combine, depth)
            if depth > 1
            else partials.reduce(combine)
        )
        self._release_superseded(checkpoints_needed=1)
        return result

    def map(self, map_fn: Callable[[Any], Any]) -> "Blocks":
        return Blocks(self.spark, self._rdd.map(map_fn))

    def regroup(
        self,
        groups: list[int],
        split_fn: Callable[[Any], Mapping[int, Any]],
        merge_fn: Callable[[int, list], Any],
        required_tasks: int,
        core_fraction: float = 1.0,
    ) -> "Blocks":
        """Split every block by group, then repartition and merge into single-group blocks.

        Each task then handles one or two groups, so it returns few partial sums. Uses only as
        many tasks as are needed to hold the data (`required_tasks`) or to keep `core_fraction` of
        the cores busy.
        """
        n_inputs = self._rdd.getNumPartitions()
        target_tasks = max(
            required_tasks,
            math.ceil(core_fraction * self.spark.sparkContext.defaultParallelism),
        )
        n_tasks = max(min(target_tasks, n_inputs), len(groups))

        def assign_partitions(index: int, blocks: Iterable) -> Iterator:
            for block in blocks:
                for group, part in split_fn(block).items():
                    position = groups.index(group) * n_inputs + index
                    yield position * n_tasks // (len(groups) * n_inputs), (group, part)

        def merge_partition(keyed_parts: Iterable) -> Iterator:
            parts_by_group: dict[int, list] = {}
            for _, (group, part) in keyed_parts:
                parts_by_group.setdefault(group, []).append(part)
            return (merge_fn(group, parts) for group, parts in parts_by_group.items())

        keyed_parts = self._rdd.mapPartitionsWithIndex(assign_partitions)
        if len(groups) > 1 or n_tasks < n_inputs:
            keyed_parts = keyed_parts.partitionBy(n_tasks, int)
        return Blocks(self.spark, keyed_parts.mapPartitions(merge_partition))

    def update(self, update_fn: Callable[[Any], Any]) -> None:
        """Replace every block with `update_fn(block)`, evaluated lazily in the next pass.

        The result is periodically checkpointed to shared storage. This bounds both the lineage
        and the recomputation needed after an executor is lost.
        """
        self._replace(self._rdd.map(update_fn))

    def deal(
        self, send_fn: Callable[[Any], Mapping], build_fn: Callable, n_blocks: int
    ) -> "Blocks":
        """Shuffle messages by target index and build each new block from its sender-keyed inbox."""
        return Blocks(
            self.spark,
            _shuffle_messages(self._rdd.map(send_fn), n_blocks).map(build_fn),
        )

    def consult(
        self,
        others: "Blocks",
        request_fn: Callable,
        reply_fn: Callable,
        update_fn: Callable,
    ) -> None:
        """Update the blocks through a request/reply exchange with `others`, shuffling only messages.

        `request_fn(block)` returns requests keyed by target block index, and
        `reply_fn(other, requests)` returns replies keyed by requesting block index.
        `update_fn(block, replies)` returns the updated block.
        """
        replies = _deliver_messages(others._rdd, self._rdd.map(request_fn), reply_fn)
        self._replace(_deliver_messages(self._rdd, replies, update_fn))

    def _cache(self, rdd: RDD) -> None:
        self._frames = rdd.flatMap(_to_frames).persist(StorageLevel.MEMORY_AND_DISK)
        self._rdd = self._frames.mapPartitions(_from_frames)

    def _replace(self, rdd: RDD) -> None:
        self._superseded.append(self._frames)
        self._cache(rdd)
        self._updates += 1
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            enable_checkpoints(self.spark)
            self._frames.checkpoint()
            self._checkpointed.append(self._frames)

    def to_table(
        self, to_rows: Callable[[Any], Iterable[tuple]], schema: str
    ) -> DataFrame:
        """Convert the blocks to a DataFrame, for results too large to aggregate with `sum`."""
        return self.spark.createDataFrame(self._rdd.flatMap(to_rows), schema)

    def release(self) -> None:
        self._superseded.append(self._frames)
        self._release_superseded(checkpoints_needed=0)

    def _release_superseded(self, checkpoints_needed: int) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()
        while len(self._checkpointed) > checkpoints_needed:
            # Spark's cleaner removes only this RDD's own checkpoint directory.
            cleaner = self.spark.sparkContext._jsc.sc().cleaner()
            stale_rdd = self._checkpointed.pop(0)
            if cleaner.isDefined():
                cleaner.get().doCleanCheckpoint(stale_rdd.id())

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *_: object) -> None:
        self.release()
