"""Logistic regression baseline with several one-hot encoded categorical columns.

Each row has a category in every column, so the category coefficients (*offsets*) are coupled and
can't be eliminated independently like division offsets. Their number grows with the data, so they
are sharded across the executors. Each pass shuffles them to the row blocks that use them and
shuffles their gradients back. The driver runs vector-free L-BFGS, which needs only dot products
(Chen, Wang and Zhou, 2014).
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from matchform.columns import CLASS_CODES
from matchform.ml.arrays import N_CLASSES, one_hot_encode, log_softmax
from matchform.ml.base import PREDICTION_COLUMNS, LinearFit, OutcomeModel
from matchform.ml.blocks import Blocks
from matchform.ml.descent import NotConvergedError, Trials, next_mix
from matchform.ml.stages import OutcomeClassificationModel
from matchform.ml.training import (
    FIT_COLUMN,
    FitSummary,
    Rows,
    block_count,
    validate_training_rows,
    summarize_fits,
)
from matchform.operators.rows import alias_columns
from matchform.sources.scratch import materialize

# A fit has converged when the next step's predicted relative loss reduction is below this value.
_TOLERANCE = 1e-7
_CHUNK_ROWS = 2**13
# Added to the score of a class absent from a fit's training rows to force its probability to 0.
_ABSENT_CLASS_SCORE = -1e9


def _value_keys(categories: Sequence[str]) -> list[Column]:
    """Return a hash key per column to identify its value in tasks. Null is a distinct category."""
    return [F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in categories]


@dataclass(frozen=True)
class OneHotModel(OutcomeModel):
    """Fitted one-hot model. `offsets` has one row per fit and category seen by that fit."""

    features: Sequence[str]
    fits: Mapping[int, LinearFit]
    categories: Sequence[str]
    offsets: DataFrame

    def _predict(self, df: DataFrame) -> DataFrame:
        offset_columns = [f"_offset_{code}" for code in CLASS_CODES]
        df = df.withColumns(dict.fromkeys(offset_columns, F.lit(0.0)))
        offset_updates = {
            name: F.col(name) + F.coalesce(F.col("_offsets")[code], F.lit(0.0))
            for code, name in enumerate(offset_columns)
        }
        for key in _value_keys(self.categories):
            joined_df = df.withColumn("_key", key).join(
                self.offsets, [FIT_COLUMN, "_key"], "left"
            )
            df = joined_df.withColumns(offset_updates).drop("_key", "_offsets")
        return self._with_outputs(
            df, PREDICTION_COLUMNS, *map(F.col, offset_columns)
        ).drop(*offset_columns)


class OneHotLogistic(Estimator):
    """Logistic regression estimator that one-hot encodes its categorical columns.

    Null is its own category, unseen categories encode as all zeros, and none is dropped or merged.
    """

    def __init__(
        self,
        features: Sequence[str],
        categories: Sequence[str],
        cost: float,
        max_iterations: int,
    ):
        super().__init__()
        self._features = features
        self._categories = categories
        self._cost = cost
        self._max_iterations = max_iterations

    def _fit(self, dataset: DataFrame) -> OutcomeClassificationModel:
        return OutcomeClassificationModel(self.train(dataset, {0: F.lit(True)}))

    def train(self, df: DataFrame, fits: Mapping[int, Column]) -> OneHotModel:
        """Train one model per filter condition in `fits`, sharing passes over the data."""
        spark, n_rows = df.sparkSession, df.count()
        n_blocks = block_count(spark, n_rows, len(fits))
        n_shards = min(n_blocks, spark.sparkContext.defaultParallelism)
        # Co-locate rows with the same categories so that each block needs only a few offsets.
        sort_keys = [*self._categories, F.xxhash64("label", *self._features)]
        sorted_df = df.repartitionByRange(n_blocks, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
        columns = {
            "feature": [F.col(name).cast("double") for name in self._features],
            "key": _value_keys(self._categories),
            "member": [condition.eqNullSafe(True) for condition in fits.values()],
        }
        projection = {
            f"{prefix}_{i}": c
            for prefix in columns
            for i, c in enumerate(columns[prefix])
        }
        input_df = sorted_df.select("label", *alias_columns(projection))
        build_block = partial(_Examples.of, n_shards)
        if n_rows:
            blocks = Blocks.from_partitions(input_df, build_block)
        else:
            blocks = Blocks.of(
                spark, build_block(to_arrow_schema(input_df.schema).empty_table())
            )
        with blocks:
            terms = _Terms.of(blocks, self._cost)
            get_key_weights = partial(
                _Examples.introductions, class_weights=terms.class_weights
            )
            with blocks.deal(get_key_weights, _Offsets.of, n_shards) as shards:
                point = self._descend(blocks, shards, terms)
                offsets_df = shards.to_table(
                    partial(_Offsets.rows, fits=list(fits)),
                    f"{FIT_COLUMN} int, _key bigint, _offsets array<double>",
                )
                materialized_df = materialize(offsets_df, "offsets")
        linear_fits = dict(zip(fits, terms.linear_fits(point), strict=True))
        return OneHotModel(
            self._features, linear_fits, self._categories, materialized_df
        )

    def _descend(self, blocks: Blocks, shards: Blocks, terms: "_Terms") -> np.ndarray:
        """Run L-BFGS, leaving the fitted offsets in `shards` and returning the other parameters."""
        trials = Trials.from_origin(*terms.whitening.shape[:2], N_CLASSES)
        losses = []
        mix, converged = np.zeros((len(terms.summaries), 0)), np.zeros(
            len(terms.summaries), bool
        )
        for _ in range(self._max_iterations):
            point = trials.mixed(mix)
            evaluate_block = partial(_Examples.measure, terms=terms, point=point)
            get_offsets, update_shard = (
                partial(fn, mix=mix) for fn in (_Offsets.trial, _Offsets.after)
            )
            shards.consult(blocks, get_offsets, evaluate_block, update_shard)
            loss, gradient, dot_products = shards.sum(_Offsets.report)
            penalty, gradient = terms.penalised(point, gradient)
            trials = trials.after(point, gradient)
            losses = [*losses, loss + penalty][-len(trials) :]
            steps = map(
                next_mix, np.transpose(losses), dot_products + trials.products()
            )
            mix, predicted_reductions = map(np.array, zip(*steps))
            converged |= predicted_reductions <= _TOLERANCE * np.maximum(losses[-1], 1)
            if converged.all():
                return point
            mix[converged] = np.eye(mix.shape[1])[len(trials) - 1]
        raise NotConvergedError(
            f"Training had not converged after {self._max_iterations} passes."
        )


@dataclass(frozen=True)
class _Terms:
    """Per-fit preprocessing, with a whitening transform that preconditions the feature terms.

    A parameter array `point` has axes (fit, term, class). The last term is the intercept.
    """

    summaries: Sequence[FitSummary]
    class_weights: np.ndarray
    scaling: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, blocks: Blocks, cost: float) -> "_Terms":
        summaries = list(summarize_fits(blocks, n_shared=1).values())
        class_weights = cost * np.array(
            [summary.class_weights for summary in summaries]
        )
        scaling = np.array(
            [np.diag(np.append(1 / summary.scale, 1)) for summary in summaries]
        )
        scaling[:, -1, :-1] = [-summary.mean / summary.scale for summary in summaries]
        moments = blocks.sum(lambda block: block.moments(class_weights, scaling))
        cholesky_factors = np.linalg.cholesky(
            moments / N_CLASSES + np.eye(moments.shape[1])
        )
        return cls(
            summaries, class_weights, scaling, np.linalg.inv(cholesky_factors).mT
        )

    def unscaled(self, point: np.ndarray) -> np.ndarray:
        """Convert `point` to coefficients and intercepts that apply to unscaled features."""
        terms = self.scaling @ self.whitening @ point
        terms[:, -1] += [
            np.where(summary.class_counts > 0, 0, _ABSENT_CLASS_SCORE)
            for summary in self.summaries
        ]
        return terms

    def penalised(
        self, point: np.ndarray, gradient: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms' L2 penalty and the penalised gradient with respect to `point`.

        `gradient` is the loss gradient with respect to the `unscaled` terms.
        """
        coefficients = self.whitening @ point
        coefficients[:, -1] = 0
        penalty = (coefficients**2).sum(axis=(1, 2)) / 2
        return penalty, self.whitening.mT @ (self.scaling.mT @ gradient + coefficients)

    def linear_fits(self, point: np.ndarray) -> Iterator[LinearFit]:
        for summary, terms in zip(self.summaries, self.whitening @ point):
            intercepts = np.where(summary.class_counts > 0, terms[-1], -np.inf)
            yield LinearFit(summary.mean, summary.scale, terms[:-1].T, intercepts)


@dataclass(frozen=True)
class _Examples:
    """A task's training rows. `codes` index into `keys`; `places` has each shard's key indices."""

    inputs: np.ndarray
    labels: np.ndarray
    members: np.ndarray
    codes: np.ndarray
    keys: np.ndarray
    places: Sequence[np.ndarray]

    @classmethod
    def of(cls, n_shards: int, table: pa.Table) -> "_Examples":
        def stack_columns(prefix: str) -> np.ndarray:
            return np.array(
                [
                    table[c].to_numpy()
                    for c in table.column_names
                    if c.startswith(prefix)
                ]
            )

        features = stack_columns("feature").T
        labels = table["label"].to_numpy()
        validate_training_rows(features, labels)
        keys, codes = np.unique(stack_columns("key"), return_inverse=True)
        return cls(
            inputs=np.ascontiguousarray(
                np.column_stack([features, np.ones(len(table))])
            ),
            labels=labels.astype(np.int8),
            members=stack_columns("member"),
            codes=codes.astype(np.min_scalar_type(len(keys))),
            keys=keys,
            places=[
                np.flatnonzero(keys % n_shards == shard) for shard in range(n_shards)
            ],
        )

    def pieces(self, batch_size: int) -> Iterator["_Examples"]:
        for start in range(0, max(1, len(self.labels)), batch_size):
            span = slice(start, start + batch_size)
            members = self.members[:, span]
            codes = self.codes[:, span]
            yield _Examples(
                self.inputs[span],
                self.labels[span],
                members,
                codes,
                self.keys,
                self.places,
            )

    def per_fit(self) -> Iterator[tuple[int, Rows]]:
        """Yield each fit's features and labels, treating all rows as one shared division."""
        zeros = np.zeros(len(self.labels), np.int8)
        rows = Rows(self.inputs[:, :-1], self.labels, zeros, zeros, zeros)
        return (
            (fit_idx, rows[is_member]) for fit_idx, is_member in enumerate(self.members)
        )

    def weights(self, class_weights: np.ndarray) -> np.ndarray:
        return class_weights[:, self.labels] * self.members

    def moments(self, class_weights: np.ndarray, scaling: np.ndarray) -> np.ndarray:
        """Return the weighted Gram matrix of the scaled inputs for each fit."""
        moments = np.zeros(scaling.shape)
        for batch in self.pieces(_CHUNK_ROWS):
            scaled = batch.inputs @ scaling
            moments += scaled.mT @ (scaled * batch.weights(class_weights)[:, :, None])
        return moments

    def introductions(self, class_weights: np.ndarray) -> dict[int, tuple]:
        """Return this block's category keys and their total weight per fit, grouped by shard."""
        weights = self._sum_by_key(self.weights(class_weights))
        return {
            shard: (self.keys[idx], weights[:, idx])
            for shard, idx in enumerate(self.places)
        }

    def measure(
        self,
        offsets_by_shard: Mapping[int, np.ndarray],
        terms: _Terms,
        point: np.ndarray,
    ) -> dict[int, tuple]:
        """Return each shard's offset gradient. Shard 0 also gets the loss and term gradient."""
        unscaled = np.ascontiguousarray(terms.unscaled(point).transpose(2, 0, 1))
        offsets = np.zeros((*unscaled.shape[:2], len(self.keys)))
        for shard, idx in enumerate(self.places):
            offsets[:, :, idx] = offsets_by_shard[shard].transpose(2, 0, 1)
        loss, term_gradient, offset_gradient = (
            0,
            np.zeros(unscaled.shape),
            np.zeros(offsets.shape),
        )
        for batch in self.pieces(max(_CHUNK_ROWS, len(self.keys) // 4)):
            scores = unscaled @ batch.inputs.T
            for codes in batch.codes:
                scores += offsets.take(codes, axis=2)
            weights = batch.weights(terms.class_weights)
            targets = one_hot_encode(batch.labels)[:, None]
            log_p = log_softmax(scores)
            residuals = weights * (np.exp(log_p) - targets)
            loss -= np.vecdot(weights, (log_p * targets).sum(axis=0))
            term_gradient += residuals @ batch.inputs
            offset_gradient += batch._sum_by_key(residuals)
        block_totals = {0: (loss, term_gradient.transpose(1, 2, 0))}
        return {
            shard: (
                offset_gradient[:, :, idx].transpose(1, 2, 0),
                *block_totals.get(shard, (0, 0)),
            )
            for shard, idx in enumerate(self.places)
        }

    def _sum_by_key(self, per_row: np.ndarray) -> np.ndarray:
        sums = np.zeros((*per_row.shape[:-1], len(self.keys)))
        for codes in self.codes.astype(np.intp):
            for idx in np.ndindex(per_row.shape[:-1]):
                sums[idx] += np.bincount(codes, per_row[idx], len(self.keys))
        return sums


@dataclass(frozen=True)
class _Offsets:
    """A shard of category offsets: key indices per block, weights per fit and L-BFGS history."""

    keys: np.ndarray
    places: Mapping[int, np.ndarray]
    weights: np.ndarray
    trials: Trials
    loss: np.ndarray | float = 0.0
    term_gradient: np.ndarray | float = 0.0

    @classmethod
    def of(cls, key_weights_by_block: Mapping[int, tuple]) -> "_Offsets":
        key_arrays, weight_arrays = zip(*key_weights_by_block.values())
        keys = np.unique(np.concatenate(key_arrays))
        key_indices = [np.searchsorted(keys, block_keys) for block_keys in key_arrays]
        weights = np.zeros((len(weight_arrays[0]), len(keys)))
        for idx, block_weights in zip(key_indices, weight_arrays):
            weights[:, idx] += block_weights
        trials = Trials.from_origin(*weights.shape, N_CLASSES)
        return cls(keys, dict(zip(key_weights_by_block, key_indices)), weights, trials)

    @property
    def _units(self) -> np.ndarray:
        """Parameter-to-offset scale factors that roughly equalise curvature across categories."""
        return 1 / np.sqrt(self.weights / N_CLASSES + 1)[:, :, None]

    def trial(self, mix: np.ndarray) -> dict[int, np.ndarray]:
        """Return the offsets of each block's categories at the next trial point."""
        offsets = self._units * self.trials.mixed(mix)
        return {block: offsets[:, idx] for block, idx in self.places.items()}

    def after(self, block_results: Mapping[int, tuple], mix: np.ndarray) -> "_Offsets":
        """Return a copy that records a trial from the blocks' results plus the L2 penalty."""
        point = self.trials.mixed(mix)
        gradient = self._units * point
        penalty = (gradient**2).sum(axis=(1, 2)) / 2
        offset_gradients, losses, term_gradients = zip(*block_results.values())
        for block, block_gradient in zip(block_results, offset_gradients):
            gradient[:, self.places[block]] += block_gradient
        trials = self.trials.after(point, self._units * gradient)
        return replace(
            self,
            trials=trials,
            loss=penalty + sum(losses),
            term_gradient=sum(term_gradients),
        )

    def report(self) -> list:
        return [self.loss, self.term_gradient, self.trials.products()]

    def rows(self, fits: Sequence[int]) -> Iterator[tuple]:
        """Yield each fit's latest offsets for the categories in its training rows."""
        for fit, weights, offsets in zip(
            fits, self.weights, self._units * self.trials.points[-1]
        ):
            for key, key_offsets in zip(
                self.keys[weights > 0].tolist(), offsets[weights > 0].tolist()
            ):
                yield fit, key, key_offsets
