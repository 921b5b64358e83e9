"""Training data for the classifiers, prepared once and reused across fits.

A *fit* is one model to be trained, such as the model for one cross-validation fold. Everything a
fit learns, including its scaling, categories and class weights, comes only from its own rows.

Divisions are one-hot encoded, and their cardinality grows with the data. At low cardinality, all
divisions are *shared*: their rows may span partitions, and their sums are aggregated across tasks.
Otherwise only divisions too large for one partition are shared, and each *local* division stays in
a single partition, where one task processes it. Both layouts produce the same models.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from functools import partial, reduce
from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from matchform import settings
from matchform.columns import FEATURES, MATCH_ID_KEY
from matchform.ml.arrays import N_CLASSES
from matchform.ml.blocks import Blocks, merge_sums
from matchform.operators.rows import alias_columns, create_local_table

FIT_COLUMN = "fit"
LOCAL = -1

# Task startup costs about as much as processing this many rows.
_MIN_ROWS_PER_TASK = 5_000
# A standard deviation this small relative to the mean is rounding noise, so the column is treated
# as constant.
_CONSTANT_SPREAD = 1e-12
_SUMMARY_ROWS = 2**12


def division_key() -> Column:
    """Hash the division to a numeric key for use in tasks. Null counts as a separate division."""
    return F.xxhash64("division")


@dataclass(frozen=True)
class Rows:
    """Training rows within a task, sorted by division key."""

    features: np.ndarray
    labels: np.ndarray
    row_keys: np.ndarray
    division_keys: np.ndarray
    slots: np.ndarray  # Index into the shared divisions, or `LOCAL`.

    def __getitem__(self, index: np.ndarray | slice) -> "Rows":
        return Rows(*(getattr(self, field.name)[index] for field in fields(self)))

    def __len__(self) -> int:
        return len(self.labels)

    @classmethod
    def concatenate(cls, parts: Sequence["Rows"]) -> "Rows":
        names = [field.name for field in fields(cls)]
        return cls(
            *(np.concatenate([getattr(part, name) for part in parts]) for name in names)
        )


@dataclass(frozen=True)
class Block:
    """One partition's rows, stored once, with a training mask for each fit."""

    rows: Rows
    members: Mapping[int, np.ndarray]

    def per_fit(self, fits: Iterable[int] | None = None) -> Iterator[tuple[int, Rows]]:
        for fit in self.members if fits is None else fits:
            yield fit, self.rows[self.members[fit]]

    def pieces(self, n_rows: int) -> Iterator["Block"]:
        """Yield views of about `n_rows` rows each, without splitting a local division."""
        keys, start = self.rows.division_keys, 0
        while start < len(keys):
            stop = min(start + n_rows, len(keys))
            if self.rows.slots[stop - 1] == LOCAL:
                stop = np.searchsorted(keys, keys[stop - 1], "right")
            members = {
                fit: is_member[start:stop] for fit, is_member in self.members.items()
            }
            yield Block(self.rows[start:stop], members)
            start = stop


@dataclass(frozen=True)
class FitSummary:
    """Preprocessing statistics computed from one fit's training rows."""

    class_counts: np.ndarray
    mean: np.ndarray
    spread: np.ndarray  # Population standard deviation; 0 for a constant feature.
    has_shared_division: np.ndarray
    n_divisions: int

    @property
    def n_rows(self) -> int:
        return int(self.class_counts.sum())

    @property
    def scale(self) -> np.ndarray:
        return np.where(self.spread > 0, self.spread, 1.0)

    @property
    def class_weights(self) -> np.ndarray:
        """Balanced weights: observed classes get equal totals, which sum to the row count."""
        n_present = np.count_nonzero(self.class_counts)
        return self.n_rows / np.maximum(n_present * self.class_counts, 1)


class TrainingSet:
    """Labelled rows, shuffled into blocks once and shared by all fits and classifiers.

    `examples` requires non-null `features`, `division`, `label` and a unique `key`. It is scanned
    several times, so it should be materialized. `fits` maps each fit ID to the predicate that
    selects its rows; the default is a single fit, with ID 0, on all rows. Use the training set as
    a context manager to release its cache.
    """

    def __init__(
        self,
        examples: DataFrame,
        fits: Mapping[int, Column] | None = None,
        features: Sequence[str] = FEATURES,
        key: Sequence[str] = MATCH_ID_KEY,
    ):
        fits = fits or {0: F.lit(True)}
        self.spark = examples.sparkSession
        self.features = tuple(features)
        self.fits = list(fits)
        membership = {
            _member_column(fit): predicate.eqNullSafe(True)
            for fit, predicate in fits.items()
        }
        self._rows = examples.select(
            *(F.col(name).cast("double") for name in features),
            "division",
            "label",
            *alias_columns(
                {
                    "row_key": F.xxhash64(*key),
                    "division_key": division_key(),
                    **membership,
                }
            ),
        ).where(F.array_contains(F.array(*membership), True))
        n_rows = self._find_shared_divisions()
        self.blocks = self._build_blocks(n_rows)
        self.summaries = summarize_fits(self.blocks, len(self.shared_keys))

    def divisions(self) -> DataFrame:
        """Return the distinct (`fit`, `division`) pairs in the training rows."""
        fits = F.array(*(F.when(F.col(_member_column(fit)), fit) for fit in self.fits))
        membership_aggs = (
            F.max(name).alias(name) for name in map(_member_column, self.fits)
        )
        divisions_df = self._rows.groupBy("division").agg(*membership_aggs)
        return divisions_df.select(
            F.explode(fits).alias(FIT_COLUMN), "division"
        ).dropna(subset=FIT_COLUMN)

    def _find_shared_divisions(self) -> int:
        """Select a bounded number of shared divisions and return the total row count.

        As in `skew.find_skewed_keys`, with N tasks, a division outside the N largest cannot hold
        more than 1/N of the rows.
        """
        counts_df = self._rows.groupBy("division", "division_key").count()
        sorted_df = counts_df.orderBy(F.desc("count"), "division_key")
        limit = settings.SHARED_DIVISIONS.get(self.spark)
        shared = sorted_df.limit(limit + 1).collect()
        self.has_local_divisions = len(shared) > limit
        n_rows = sum(division["count"] for division in shared)
        if self.has_local_divisions:
            n_rows = self._rows.count()
            oversized_df = sorted_df.where(
                F.col("count") > settings.BLOCK_ROWS.get(self.spark)
            )
            shared = oversized_df.limit(
                max(limit, settings.task_count(self.spark))
            ).collect()
        shared.sort(key=lambda division: division["division_key"])
        self.shared_divisions = [division["division"] for division in shared]
        self.shared_keys = np.array(
            [division["division_key"] for division in shared], np.int64
        )
        self._shared_sizes = [division["count"] for division in shared]
        return n_rows

    def _build_blocks(self, n_rows: int) -> Blocks:
        """Build the blocks, range-partitioning shared divisions evenly so each holds only a few."""
        df = self._rows.drop("division")
        build_block = partial(
            _to_block, features=self.features, fits=self.fits, shared=self.shared_keys
        )
        if n_rows == 0:
            return Blocks.of(
                self.spark, build_block(to_arrow_schema(df.schema).empty_table())
            )
        *offsets, n_shared_rows = accumulate(self._shared_sizes, initial=0)
        offsets_df = create_local_table(
            self.spark,
            zip(self.shared_keys.tolist(), offsets, self._shared_sizes, strict=True),
            "division_key bigint, _start bigint, _size bigint",
        )
        n_blocks = block_count(self.spark, n_rows, len(self.fits))
        relative_offset = (F.col("_start") + F.pmod("row_key", "_size")) / max(
            n_shared_rows, 1
        )
        block = F.coalesce(
            F.floor(relative_offset * n_blocks), F.pmod("division_key", F.lit(n_blocks))
        )
        assigned_df = df.join(F.broadcast(offsets_df), "division_key", "left")
        assigned_df = assigned_df.select(*df.columns, block.cast("int").alias("_block"))
        return Blocks.from_partitions(
            assigned_df.repartitionById(n_blocks, "_block"), build_block
        )

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *_: object) -> None:
        self.blocks.release()


def block_count(spark: SparkSession, n_rows: int, n_fits: int = 1) -> int:
    """Return a block count that bounds block size, raised while parallelism speeds up a pass."""
    min_blocks = math.ceil(n_rows / settings.BLOCK_ROWS.get(spark))
    target_parallelism = math.ceil(math.sqrt(n_rows * n_fits / _MIN_ROWS_PER_TASK))
    return max(
        2, min_blocks, min(target_parallelism, spark.sparkContext.defaultParallelism)
    )


def validate_training_rows(features: np.ndarray, labels: np.ndarray) -> None:
    if not np.isfinite(features).all() or not np.isin(labels, range(N_CLASSES)).all():
        raise ValueError("Training rows need finite features and a label of 0, 1 or 2.")


def _member_column(fit: int) -> str:
    return f"trains_{fit}"


def _to_block(
    table: pa.Table, features: Sequence[str], fits: Sequence[int], shared: np.ndarray
) -> Block:
    # A deterministic row order makes floating-point sums reproducible.
    order = np.lexsort([table[name].to_numpy() for name in ("row_key", "division_key")])

    def get_sorted_column(name: str) -> np.ndarray:
        return table[name].to_numpy()[order]

    division_keys = get_sorted_column("division_key")
    unique_keys, codes = np.unique(division_keys, return_inverse=True)
    slot_by_key = {key: slot for slot, key in enumerate(shared.tolist())}
    rows = Rows(
        features=np.empty((len(table), len(features))),
        labels=get_sorted_column("label"),
        row_keys=get_sorted_column("row_key"),
        division_keys=division_keys,
        slots=np.array(
            [slot_by_key.get(key, LOCAL) for key in unique_keys.tolist()], np.int32
        )[codes],
    )
    for index, name in enumerate(features):
        rows.features[:, index] = get_sorted_column(name)
    validate_training_rows(rows.features, rows.labels)
    return Block(rows, {fit: get_sorted_column(_member_column(fit)) for fit in fits})


def _sum_by_fit(measure: Callable[[int, Rows], object], block: Block) -> dict:
    """Sum `measure` over each fit's rows in batches, to avoid copying the whole block."""
    partial_sums = (
        {fit: measure(fit, rows) for fit, rows in batch.per_fit()}
        for batch in list(block.pieces(_SUMMARY_ROWS)) or [block]
    )
    return reduce(partial(merge_sums, add), partial_sums)


def summarize_fits(blocks: Blocks, n_shared: int) -> dict[int, FitSummary]:
    """Compute each fit's preprocessing statistics in two passes."""

    def compute_totals(rows: Rows) -> dict:
        is_local = rows.slots == LOCAL
        return {
            "classes": np.bincount(rows.labels, minlength=N_CLASSES),
            "features": np.einsum("rf->f", rows.features),
            "shared": np.bincount(rows.slots[~is_local], minlength=n_shared),
            "n_local": len(np.unique(rows.division_keys[is_local])),
        }

    totals = blocks.sum(partial(_sum_by_fit, lambda _, rows: compute_totals(rows)))
    row_counts = {fit: max(1, total["classes"].sum()) for fit, total in totals.items()}
    approx_means = {
        fit: total["features"] / row_counts[fit] for fit, total in totals.items()
    }

    def sum_deviations(fit: int, rows: Rows) -> np.ndarray:
        centered = rows.features - approx_means[fit]
        return np.array(
            [np.einsum("rf->f", centered), np.einsum("rf,rf->f", centered, centered)]
        )

    summaries = {}
    for fit, sums in blocks.sum(partial(_sum_by_fit, sum_deviations)).items():
        correction, mean_square = sums / row_counts[fit]
        mean = approx_means[fit] + correction
        stddev = np.sqrt(np.maximum(mean_square - correction**2, 0))
        has_shared = totals[fit]["shared"] > 0
        summaries[fit] = FitSummary(
            class_counts=totals[fit]["classes"],
            mean=mean,
            spread=np.where(stddev > _CONSTANT_SPREAD * np.abs(mean), stddev, 0.0),
            has_shared_division=has_shared,
            n_divisions=int(has_shared.sum()) + totals[fit]["n_local"],
        )
    return summaries
