"""A reproducible shuffle of the corpus into shards of equal row counts.

Rows are numbered by `doc_id`, and a keyed Feistel permutation maps each row number to a position
in the shuffled corpus (Black and Rogaway, 2002). Shard and slot are derived from the position, so
a reader can map row numbers to locations and back without a lookup table.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.columns import SEED
from matchform.llm.ordering import with_row_numbers
from matchform.operators.rows import quoted

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of the integers from 0 to `size` - 1, as column expressions.

    The network's domain size is `size` rounded up to a perfect square. Out-of-range results are
    fed back through the network until they fall in range (cycle walking).
    """

    size: int
    seed: int = SEED

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def forward(self, row_number: Column) -> Column:
        def apply_round(value: Column, round_index: Column) -> Column:
            left, right = self._halves(value)
            return right * self._side + F.pmod(
                left + self._noise(right, round_index), self._side
            )

        return self._walk(row_number, apply_round, range(_FEISTEL_ROUNDS))

    def inverse(self, position: Column) -> Column:
        def invert_round(value: Column, round_index: Column) -> Column:
            left, right = self._halves(value)
            return (
                F.pmod(right - self._noise(left, round_index), self._side) * self._side
                + left
            )

        return self._walk(position, invert_round, range(_FEISTEL_ROUNDS)[::-1])

    def _halves(self, value: Column) -> tuple[Column, Column]:
        return F.call_function("div", value, F.lit(self._side)), value % self._side

    def _noise(self, half: Column, round_index: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(self.seed), round_index, half), self._side)

    def _walk(
        self,
        start: Column,
        round_fn: Callable[[Column, Column], Column],
        rounds: Sequence[int],
    ) -> Column:
        def apply_network(value: Column) -> Column:
            return F.aggregate(F.lit(list(rounds)), value, round_fn)

        def step(value: Column, _: Column) -> Column:
            return F.when(value < self.size, value).otherwise(apply_network(value))

        def cycle_walk(value: Column) -> Column:
            # A walk never revisits a value, so the number of out-of-range values bounds its length.
            steps = F.array_repeat(value, self._side**2 - self.size)
            return F.when(value < self.size, value).otherwise(
                F.aggregate(steps, value, step)
            )

        return F.transform(F.array(apply_network(start.cast("bigint"))), cycle_walk)[0]


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = SEED,
    tie_breakers: Sequence[str] = ("text",),
) -> DataFrame:
    """Add `row_number`, `shard` and `slot`. Slots are contiguous; shard sizes differ by at most 1.

    The result depends only on the rows and the seed, not on input order or partitioning. Rows
    with a null `doc_id` are numbered first, and rows with equal IDs are ordered by `tie_breakers`.
    Duplicate rows each get their own slot. Only columns used downstream are shuffled, by ID range,
    so repeated texts or sources never cause partition skew. Skewed IDs are split across tasks.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, not {n_shards}.")
    numbered_df, n_rows = with_row_numbers(
        docs, [F.xxhash64(quoted(name)) for name in tie_breakers]
    )
    position = FeistelPermutation(n_rows, seed).forward(F.col("row_number"))
    return numbered_df.withColumns(
        {
            "shard": (position % n_shards).cast("int"),
            "slot": F.call_function("div", position, F.lit(n_shards)),
        }
    )


def row_number_at(
    shard: Column, slot: Column, n_rows: int, n_shards: int, seed: int = SEED
) -> Column:
    """Return the `row_number` that `assign_shards` maps to the given shard and slot."""
    return FeistelPermutation(n_rows, seed).inverse(slot * n_shards + shard)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one Parquet directory per shard. Reading its files in name order gives slot order.

    Multiple tasks can write to the same shard. `path` must not already exist.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
