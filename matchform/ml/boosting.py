"""Multiclass gradient-boosted trees, trained from histograms aggregated on the executors.

Every boosting round adds one tree per class, and every pass over the data adds one level to a
tree. Training rounds sequentially would take `n_rounds * max_depth` passes. Instead, rounds are
pipelined: every pass starts a new one while earlier ones are still growing, which takes about
`n_rounds` passes. A tree's upper splits then use gradients that are a few rounds stale, but its
last splits and all its leaf values use current ones. Set `overlap=False` to train sequentially.
"""

import math
from collections.abc import Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.columns import CLASS_CODES, SEED
from matchform.ml.arrays import N_CLASSES, one_hot_encode
from matchform.ml.base import (
    PREDICTION_COLUMNS,
    Classifier,
    OutcomeModel,
    predict_from_scores,
)
from matchform.ml.binning import BinnedRows, Bins, learn_bins
from matchform.ml.blocks import Blocks
from matchform.ml.shards import (
    CandidateSums,
    GrowingTree,
    Shard,
    PassSpec,
    bytes_per_row,
    consecutive_spans,
)
from matchform.ml.training import FIT_COLUMN, Block, Rows, TrainingSet, division_key
from matchform.ml.trees import DIVISION, Round, SplitRule, Splits, add_rounds
from matchform.operators import metrics
from matchform.session import run_concurrently
from matchform.settings import SHARD_BYTES

# Cached scores are refreshed once they lag by this many rounds; until then each pass applies the
# pending trees on the fly.
_MAX_SCORE_LAG = 4
_MAX_DEPTH = 10
_MAX_BINS = 256
_MAX_CONCURRENT_FITS = 5
# Concurrent fits oversubscribe the cores, so spare tasks can run between another fit's passes.
_TASKS_PER_CORE = 1.25


@dataclass(frozen=True)
class Forest:
    """The feature bins and trees of one fit, with one tree per class per boosting round."""

    bins: Bins
    rounds: Sequence[Round]

    def stages(
        self, features: np.ndarray, division_keys: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the class scores after each round. The same array is updated in place."""
        binned = BinnedRows.of(self.bins.apply(features), division_keys)
        scores = np.zeros((N_CLASSES, len(features)))
        for trees in self.rounds:
            yield add_rounds(scores, [trees], binned)

    def outputs(self, features: np.ndarray, division_keys: np.ndarray) -> np.ndarray:
        *_, scores = self.stages(features, division_keys)
        return predict_from_scores(scores)


@dataclass(frozen=True)
class BoostedModel(OutcomeModel):
    features: Sequence[str]
    fits: Mapping[int, Forest]

    def _predict(self, df: DataFrame) -> DataFrame:
        return self._with_outputs(
            self._batched_by_fit(df), PREDICTION_COLUMNS, division_key()
        )

    def staged_tallies(
        self,
        df: DataFrame,
        group_col: str,
        fit: Column | int = 0,
        rounds: Container[int] | None = None,
    ) -> DataFrame:
        """Compute a `metrics.tally` per `round_no` and integer column `group_col`, in one pass.

        If `rounds` is given, only those rounds are evaluated.
        """
        forests, features = self.fits, list(self.features)

        def evaluate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for (fit_id, group), group_pdf in batch.to_pandas().groupby(
                    [FIT_COLUMN, group_col]
                ):
                    inputs = (
                        group_pdf[features].to_numpy(),
                        group_pdf["division_key"].to_numpy(),
                    )
                    labels = group_pdf["label"].to_numpy()
                    one_hot = one_hot_encode(labels).astype(float)
                    round_stats = [
                        {
                            group_col: int(group),
                            "round_no": round_no,
                            **_tally_metrics(scores, labels, one_hot),
                        }
                        for round_no, scores in enumerate(
                            forests[fit_id].stages(*inputs), 1
                        )
                        if rounds is None or round_no in rounds
                    ]
                    yield pa.RecordBatch.from_pylist(round_stats)

        input_df = df.select(
            F.lit(fit).alias(FIT_COLUMN),
            group_col,
            "label",
            *features,
            division_key().alias("division_key"),
        )
        partial_stats_df = self._batched_by_fit(input_df).mapInArrow(
            evaluate_batches,
            f"{group_col} bigint, round_no bigint, {metrics.METRIC_STATS_SCHEMA}",
        )
        group_keys = [
            F.col(name).cast("int").alias(name) for name in (group_col, "round_no")
        ]
        return metrics.merge(partial_stats_df, group_keys)

    def _batched_by_fit(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(FIT_COLUMN) if len(self.fits) > 1 else df


@dataclass(frozen=True)
class BoostedTrees(Classifier):
    """Second-order boosting of the softmax log loss, without class weights."""

    n_rounds: int = 400
    max_depth: int = 5
    learning_rate: float = 0.08
    row_share: float = 0.9
    column_share: float = 0.9
    leaf_penalty: float = 1.0
    min_child_curvature: float = 1.0
    max_bins: int = _MAX_BINS
    seed: int = SEED
    overlap: bool = True

    def __post_init__(self) -> None:
        limits = {"n_rounds": np.inf, "max_depth": _MAX_DEPTH, "max_bins": _MAX_BINS}
        for name, limit in limits.items():
            if not 1 <= getattr(self, name) <= limit:
                raise ValueError(f"{name} must lie between 1 and {limit}.")

    def train(self, training: TrainingSet) -> BoostedModel:
        bins = learn_bins(training, self.max_bins)
        growers = {
            fit: _BoostingState(self, bins[fit], training.shared_keys) for fit in bins
        }
        if len(growers) > 1 and _tasks_needed(training, growers) > 1:
            # Run large fits concurrently to keep the cores busy while one fit waits for the last
            # task of a pass and selects its splits. Small fits share passes to run fewer jobs.
            concurrency = min(len(growers), _MAX_CONCURRENT_FITS)
            core_share = _TASKS_PER_CORE / concurrency
            fit_fns = (
                partial(_grow_forests, training, {fit: growers[fit]}, core_share)
                for fit in growers
            )
            run_concurrently(fit_fns, training.spark, concurrency)
        else:
            _grow_forests(training, growers)
        forests = {
            fit: Forest(grower.bins, grower.rounds) for fit, grower in growers.items()
        }
        return BoostedModel(training.features, forests)


class _BoostingState:
    """The state of one fit between passes: its completed rounds and in-progress trees."""

    def __init__(self, settings: BoostedTrees, bins: Bins, shared_keys: np.ndarray):
        cut_counts = list(map(len, bins.cuts))
        self.bins = bins
        self.spans = consecutive_spans(cut_counts)
        self.rounds: list[Round] = []
        self.unapplied: list[Round] = []
        self._settings = settings
        self._rule = SplitRule(settings.leaf_penalty, settings.min_child_curvature)
        self._growing: list[GrowingTree] = []
        self._tests = np.repeat(range(len(cut_counts)), cut_counts)
        self._cuts = np.concatenate(list(map(np.arange, cut_counts)))
        self._shared_keys = shared_keys

    @property
    def is_finished(self) -> bool:
        return len(self.rounds) >= self._settings.n_rounds

    def take_unapplied(self) -> list[Round]:
        pending_rounds, self.unapplied = self.unapplied, []
        return pending_rounds

    def next_step(self) -> PassSpec:
        """Start a new round if one is due, and return the spec for the next pass."""
        settings = self._settings
        n_started = len(self.rounds) + len(self._growing) // N_CLASSES
        if n_started < settings.n_rounds and (settings.overlap or not self._growing):
            self._growing += self._start_round(n_started)
        sample_rates = settings.row_share, settings.column_share
        return PassSpec(
            self._rule, *sample_rates, tuple(self.unapplied), tuple(self._growing)
        )

    def _start_round(self, index: int) -> Iterator[GrowingTree]:
        rng = np.random.default_rng([self._settings.seed, index])
        n_features = len(self.spans)
        for class_code in CLASS_CODES:
            n_sampled = max(
                1, int(self._settings.column_share * n_features + rng.random())
            )
            features = tuple(rng.permutation(n_features)[:n_sampled].tolist())
            yield GrowingTree(class_code, int(rng.integers(2**32)), features)

    def best_splits(self, spec: PassSpec, sums: CandidateSums) -> Splits:
        """Find the best feature or division split for each leaf of the in-progress trees."""
        find_best = partial(self._rule.best, sums.totals)
        keys = self._shared_keys[sums.slots]
        return (
            find_best(sums.cuts.values[:, :, :-1], self._tests, self._cuts)
            .or_better(
                find_best(sums.shared * spec.drawn_divisions(keys), DIVISION, keys)
            )
            .or_better(find_best(sums.local.right_sums, DIVISION, sums.local.keys))
        )

    def deepen(self, spec: PassSpec, splits: Splits, totals: np.ndarray) -> None:
        """Add a level to all in-progress trees, and finalize the oldest round if it is complete."""
        values = self._settings.learning_rate * self._rule.child_values(totals, splits)
        for i, (growing, span) in enumerate(spec.leaf_spans()):
            new_tree = growing.tree.deepened(
                splits.tests[span], splits.cuts[span], values[:, span]
            )
            self._growing[i] = growing._replace(tree=new_tree)
        if self._growing[0].tree.depth == self._settings.max_depth:
            completed_round = [growing.tree for growing in self._growing[:N_CLASSES]]
            del self._growing[:N_CLASSES]
            self.rounds.append(completed_round)
            self.unapplied.append(completed_round)


def _tasks_needed(training: TrainingSet, fits: Iterable[int]) -> int:
    """Return the number of tasks needed to hold the binned rows of the given fits."""
    n_rows = sum(training.summaries[fit].n_rows for fit in fits)
    n_bytes = n_rows * bytes_per_row(len(training.features))
    return math.ceil(n_bytes / SHARD_BYTES.get(training.spark))


def _grow_forests(
    training: TrainingSet,
    growers: Mapping[int, _BoostingState],
    core_share: float = 1.0,
) -> None:
    """Train all rounds of the given fits, sharing each pass over the data."""
    bins = {fit: grower.bins for fit, grower in growers.items()}
    spans = {fit: grower.spans for fit, grower in growers.items()}

    def bin_rows_by_fit(block: Block) -> dict[int, Rows]:
        return {
            fit: replace(rows, features=bins[fit].apply(rows.features))
            for fit, rows in block.per_fit(bins)
        }

    def build_shard(fit: int, parts: list[Rows]) -> Shard:
        return Shard.of(fit, Rows.concatenate(parts), spans[fit])

    n_tasks = _tasks_needed(training, growers)
    with training.blocks.regroup(
        list(growers), bin_rows_by_fit, build_shard, n_tasks, core_share
    ) as shards:
        while not all(grower.is_finished for grower in growers.values()):
            _grow_one_level(shards, growers)


def _grow_one_level(shards: Blocks, growers: Mapping[int, _BoostingState]) -> None:
    """Add one tree level in a single pass, regardless of the number of fits and divisions."""
    if any(len(grower.unapplied) >= _MAX_SCORE_LAG for grower in growers.values()):
        pending_rounds = {
            fit: grower.take_unapplied() for fit, grower in growers.items()
        }
        shards.update(lambda shard: shard.after(pending_rounds[shard.fit]))
    specs = {fit: grower.next_step() for fit, grower in growers.items()}
    sums = shards.sum(lambda shard: {shard.fit: shard.candidate_sums(specs[shard.fit])})
    for fit, grower in growers.items():
        grower.deepen(
            specs[fit], grower.best_splits(specs[fit], sums[fit]), sums[fit].totals
        )


def _tally_metrics(scores: np.ndarray, labels: np.ndarray, one_hot: np.ndarray) -> dict:
    max_scores = scores.max(axis=0)
    # Pick the first class with the highest score. `argmax` is slow along such a short axis.
    predicted = sum(accumulate((scores[:-1] < max_scores).view(np.uint8), and_))
    confusion = np.bincount(N_CLASSES * labels + predicted, minlength=N_CLASSES**2)
    shifted = scores - max_scores
    loss = np.log(np.exp(shifted).sum(axis=0)).sum() - np.vdot(shifted, one_hot)
    return dict(
        zip(
            metrics.METRIC_STATS_COLUMNS,
            [*confusion.tolist(), len(labels), float(loss)],
        )
    )
