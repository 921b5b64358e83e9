"""Class-weighted multinomial logistic regression on scaled features and one-hot encoded divisions.

Minimises the weighted log loss plus an L2 penalty: half the sum of squared coefficients divided by
`cost`. Intercepts are not penalised. Several features are perfectly collinear, so gradient methods
need hundreds of passes, whereas Newton's method converges in about six.

Each row belongs to one division, so the division part of the Hessian is block diagonal. Each
division's three coefficients (its *offsets*) are eliminated independently via the Schur complement,
leaving a Newton system whose size depends only on the number of features.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.columns import CLASS_CODES, OUTCOMES
from matchform.functions.outcomes import decode_label
from matchform.ml.arrays import N_CLASSES, one_hot_encode
from matchform.ml.base import PREDICTION_COLUMNS, Classifier, LinearFit, OutcomeModel
from matchform.ml.descent import Evaluation, DescentSearch, minimize_together
from matchform.ml.one_hot_logistic import OneHotLogistic
from matchform.ml.training import (
    FIT_COLUMN,
    LOCAL,
    Block,
    Rows,
    TrainingSet,
    division_key,
)
from matchform.operators.rows import left_join_nulls_equal, create_local_table
from matchform.sources.scratch import materialize

_OFFSETS_SCHEMA = "fit int, division string, offsets array<double>"
# Rows per batch, chosen so that the inputs and their products fit in the CPU cache.
_PIECE_ROWS = 2**13
# Lower bound on log odds, so that even squared odds don't underflow to zero.
_MIN_LOG_ODDS = -300.0
# The softmax loss has curvature p_a * p_b along the contrast of each class pair (a, b).
_FIRST, _SECOND = np.transpose(list(combinations(CLASS_CODES, 2)))
_CONTRASTS = np.eye(N_CLASSES)[_FIRST] - np.eye(N_CLASSES)[_SECOND]
_CONTRAST_OUTER_PRODUCTS = _CONTRASTS[:, :, None] * _CONTRASTS[:, None]


@dataclass(frozen=True)
class LogisticModel(OutcomeModel):
    """Fitted logistic model. Offsets are a DataFrame, so it scales to any number of divisions."""

    features: Sequence[str]
    fits: Mapping[int, LinearFit]
    offsets: DataFrame

    def _predict(self, rows: DataFrame) -> DataFrame:
        joined_df = left_join_nulls_equal(rows, self.offsets, [FIT_COLUMN, "division"])
        offsets = (
            F.coalesce(F.col("offsets")[code], F.lit(0.0)) for code in CLASS_CODES
        )
        return self._with_outputs(joined_df, PREDICTION_COLUMNS, *offsets).drop(
            "offsets"
        )

    def coefficients(self, fit: int = 0) -> DataFrame:
        """Return one row per term (feature, division or intercept) and outcome seen in training."""
        linear_fit = self.fits[fit]
        seen_codes = [
            code for code in CLASS_CODES if np.isfinite(linear_fit.intercepts[code])
        ]
        names = [
            *(("feature", name) for name in self.features),
            ("intercept", "intercept"),
        ]
        values = np.column_stack(
            [linear_fit.coefficients, linear_fit.intercepts]
        ).tolist()
        global_df = create_local_table(
            self.offsets.sparkSession,
            (
                (OUTCOMES[code], *name, v)
                for code in seen_codes
                for name, v in zip(names, values[code])
            ),
            "y_ftr string, term_kind string, term string, coefficient double",
        )
        division_df = (
            self.offsets.filter(F.col(FIT_COLUMN) == fit)
            .select("division", F.posexplode("offsets").alias("code", "coefficient"))
            .filter(F.col("code").isin(seen_codes))
            .select(
                decode_label(F.col("code")),
                F.lit("division"),
                "division",
                "coefficient",
            )
        )
        return global_df.union(division_df)


@dataclass(frozen=True)
class LogisticRegression(Classifier):
    """Logistic classifier. `features` optionally selects a subset of the training features."""

    cost: float = 1.0
    max_iterations: int = 5_000
    tolerance: float = 1e-12
    features: Sequence[str] | None = None

    def train(self, training: TrainingSet) -> LogisticModel:
        features = tuple(self.features or training.features)
        columns = [training.features.index(name) for name in features]
        objectives = {
            fit: _Objective(
                columns=columns,
                mean=summary.mean[columns],
                scale=summary.scale[columns],
                class_weights=self.cost * summary.class_weights,
                is_present=summary.class_counts > 0,
                n_shared=len(training.shared_keys),
            )
            for fit, summary in training.summaries.items()
        }

        def evaluate(points: dict[int, np.ndarray]) -> dict[int, Evaluation]:
            sums = training.blocks.sum(
                partial(_evaluate_block, objectives, columns, points)
            )
            return {
                fit: objectives[fit].evaluate(points[fit], sums[fit]) for fit in points
            }

        searches = {
            fit: DescentSearch(objective.origin(), objective.newton_step)
            for fit, objective in objectives.items()
        }
        points = minimize_together(
            searches, evaluate, self.tolerance, self.max_iterations
        )
        fits = {fit: objectives[fit].linear_fit(point) for fit, point in points.items()}
        return LogisticModel(
            features, fits, _build_offsets_table(training, objectives, columns, points)
        )

    def with_categories(
        self, features: Sequence[str], categories: Sequence[str]
    ) -> OneHotLogistic:
        return OneHotLogistic(
            self.features or features, categories, self.cost, self.max_iterations
        )


@dataclass(frozen=True)
class _Objective:
    """One fit's loss as a function of the parameter vector `point`.

    The vector holds each class's terms (coefficients, then intercept), then the shared offsets.
    """

    columns: list[int]
    mean: np.ndarray
    scale: np.ndarray
    class_weights: np.ndarray
    is_present: np.ndarray
    n_shared: int

    @property
    def n_terms(self) -> int:
        return N_CLASSES * (len(self.columns) + 1)

    def origin(self) -> np.ndarray:
        return np.zeros(self.n_terms + N_CLASSES * self.n_shared)

    def split(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        terms, offsets = np.split(point, [self.n_terms])
        return terms.reshape(N_CLASSES, -1), offsets.reshape(-1, N_CLASSES)

    def linear_fit(self, point: np.ndarray) -> LinearFit:
        terms, _ = self.split(point)
        intercepts = np.where(self.is_present, terms[:, -1], -np.inf)
        return LinearFit(self.mean, self.scale, terms[:, :-1], intercepts)

    def score(self, rows: Rows, point: np.ndarray) -> "_Scored":
        """Score a batch from `_iter_fit_batches`, optimising local division offsets for `point`."""
        terms, shared_offsets = self.split(point)
        inputs = np.empty((terms.shape[1], len(rows)))
        inputs[:-1], inputs[-1] = rows.features.T, 1
        inputs[:-1] -= self.mean[:, None]
        inputs[:-1] *= 1 / self.scale[:, None]
        scores = terms @ inputs
        scores[~self.is_present] = -np.inf
        weights = self.class_weights[rows.labels]
        runs = _DivisionRuns(rows.division_keys)
        slots = rows.slots[runs.starts]
        offsets = np.zeros((len(slots), N_CLASSES))
        if (slots == LOCAL).any():
            offsets = _optimize_offsets(runs, rows.labels, scores, weights)
        offsets[slots != LOCAL] = shared_offsets[slots[slots != LOCAL]]
        return _Scored(
            inputs, scores + runs.spread(offsets), weights, runs, slots, offsets
        )

    def no_sums(self) -> dict[str, np.ndarray]:
        return {
            "loss": np.zeros(()),
            "gradient": self.origin(),
            "hessian": np.zeros((self.n_terms, self.n_terms)),
            "coupling": np.zeros((self.n_shared, N_CLASSES, self.n_terms)),
        }

    def measure(
        self, rows: Rows, point: np.ndarray, sums: dict[str, np.ndarray]
    ) -> None:
        """Accumulate the batch's loss and derivatives in `sums`, eliminating local divisions."""
        scored = self.score(rows, point)
        log_odds = scored.scores - scored.scores.max(axis=0)
        p = np.exp(log_odds)
        total_odds = p.sum(axis=0)
        p *= 1 / total_odds
        losses = np.log(total_odds) - log_odds[rows.labels, np.arange(len(rows))]
        residuals = scored.weights * (p - one_hot_encode(rows.labels))
        hessian, coupling = _second_derivatives(scored, p)
        is_local = scored.slots == LOCAL
        term_gradient, offset_gradient = self.split(sums["gradient"])
        term_gradient += residuals @ scored.inputs.T
        offset_gradient[scored.slots[~is_local]] += scored.runs.sum(residuals)[
            ~is_local
        ]
        sums["coupling"][scored.slots[~is_local]] += coupling[~is_local]
        sums["hessian"] += hessian - _schur_correction(coupling[is_local])
        sums["loss"] += (
            scored.weights @ losses + (scored.offsets[is_local] ** 2).sum() / 2
        )

    def evaluate(self, point: np.ndarray, sums: Mapping[str, np.ndarray]) -> Evaluation:
        """Add the L2 penalty to the loss and derivatives aggregated across tasks."""
        intercept_idx = np.arange(self.n_terms).reshape(N_CLASSES, -1)[:, -1]
        penalised = point.copy()
        penalised[intercept_idx] = 0
        # The loss is invariant to a common intercept shift and to absent classes' intercepts. Adding
        # curvature in only these directions makes the system nonsingular and keeps them at zero.
        ridge = np.eye(self.n_terms)
        present = self.is_present
        ridge[np.ix_(intercept_idx, intercept_idx)] = np.outer(
            present, present
        ) | np.diag(~present)
        return Evaluation(
            sums["loss"] + penalised @ penalised / 2,
            sums["gradient"] + penalised,
            (sums["hessian"] + ridge, sums["coupling"]),
        )

    def newton_step(self, _: np.ndarray, evaluation: Evaluation) -> np.ndarray:
        hessian, coupling = evaluation.curvature
        term_gradient, offset_gradient = self.split(evaluation.gradient)
        inverses = _inverse_offset_curvature(coupling)
        gradient_correction = np.einsum(
            "dct,dck,dk->t", coupling, inverses, offset_gradient
        )
        term_step = np.linalg.solve(
            hessian - _schur_correction(coupling),
            gradient_correction - term_gradient.ravel(),
        )
        offset_step = -np.einsum(
            "dck,dk->dc", inverses, offset_gradient + coupling @ term_step
        )
        return np.concatenate([term_step, offset_step], axis=None)


class _DivisionRuns:
    """Contiguous runs of equal division keys in rows sorted by division."""

    def __init__(self, division_keys: np.ndarray):
        is_first = np.ones(len(division_keys), bool)
        is_first[1:] = division_keys[1:] != division_keys[:-1]
        self.starts = np.flatnonzero(is_first)
        self.keys = division_keys[self.starts]
        self.sizes = np.diff(self.starts, append=len(division_keys))

    def sum(self, per_row: np.ndarray) -> np.ndarray:
        """Sum per-row values (last axis) into per-division totals (first axis)."""
        return np.add.reduceat(per_row, self.starts, axis=-1).T

    def spread(self, per_division: np.ndarray) -> np.ndarray:
        """Repeat per-division values (first axis) for each row in the division (last axis)."""
        return np.repeat(per_division.T, self.sizes, axis=-1)


@dataclass(frozen=True)
class _Scored:
    inputs: np.ndarray
    scores: np.ndarray
    weights: np.ndarray
    runs: _DivisionRuns
    slots: np.ndarray
    offsets: np.ndarray


def _second_derivatives(
    scored: _Scored, p: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Hessian of the class terms and each division's offset-term cross derivatives."""
    gram_matrices, division_sums = [], []
    for curvature in scored.weights * p[_FIRST] * p[_SECOND]:
        weighted_inputs = scored.inputs * curvature
        gram_matrices.append(weighted_inputs @ scored.inputs.T)
        division_sums.append(scored.runs.sum(weighted_inputs))
    hessian = np.einsum("pab,pij->aibj", _CONTRAST_OUTER_PRODUCTS, gram_matrices)
    coupling = np.einsum("pab,pdi->dabi", _CONTRAST_OUTER_PRODUCTS, division_sums)
    n_terms = N_CLASSES * len(scored.inputs)
    return hessian.reshape(n_terms, n_terms), coupling.reshape(-1, N_CLASSES, n_terms)


def _inverse_offset_curvature(coupling: np.ndarray) -> np.ndarray:
    # An offset acts as an intercept within its division, so it has the same second derivatives.
    stride = coupling.shape[-1] // N_CLASSES
    return np.linalg.inv(coupling[:, :, stride - 1 :: stride] + np.eye(N_CLASSES))


def _schur_correction(coupling: np.ndarray) -> np.ndarray:
    """Return the matrix to subtract from the term Hessian to eliminate these divisions' offsets."""
    offset_sensitivity = _inverse_offset_curvature(coupling) @ coupling
    return np.tensordot(coupling, offset_sensitivity, axes=([0, 1], [0, 1]))


def _optimize_offsets(
    runs: _DivisionRuns, labels: np.ndarray, scores: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the loss-minimising offsets for divisions fully contained in this batch."""
    observed = runs.sum(weights * one_hot_encode(labels))
    odds = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_LOG_ODDS))
    odds[np.isneginf(scores)] = 0
    weighted_odds = weights * odds
    pair_odds = weighted_odds[_FIRST] * odds[_SECOND]
    offsets = np.zeros((len(runs.keys), N_CLASSES))
    step_range = np.inf
    while np.max(step_range) > 1e-7:
        # Offsets scale the odds of every row in a division equally, so apply them after summing.
        factors = np.exp(offsets - offsets.max(axis=1, keepdims=True))
        normalizers = 1 / np.einsum("cr,cr->r", odds, runs.spread(factors))
        gradient = factors * runs.sum(weighted_odds * normalizers) - observed + offsets
        curvatures = (
            factors[:, _FIRST]
            * factors[:, _SECOND]
            * runs.sum(pair_odds * normalizers**2)
        )
        hessian = np.einsum(
            "dp,pab->dab", curvatures, _CONTRAST_OUTER_PRODUCTS
        ) + np.eye(N_CLASSES)
        step = np.linalg.solve(hessian, -gradient[:, :, None])[:, :, 0]
        # Damping the Newton step by this factor guarantees the softmax loss doesn't increase.
        step_range = np.ptp(step, axis=1, keepdims=True) + np.finfo(float).tiny
        offsets += step * np.log1p(step_range) / step_range
    return offsets


def _iter_fit_batches(
    block: Block, columns: list[int], fits: Iterable[int]
) -> Iterator[tuple[int, Rows]]:
    """Yield each fit's rows projected to `columns`, in batches to avoid copying the whole block."""
    for batch in block.pieces(_PIECE_ROWS):
        projected = replace(
            batch.rows, features=batch.rows.features.take(columns, axis=1)
        )
        yield from Block(projected, batch.members).per_fit(fits)


def _evaluate_block(
    objectives: Mapping[int, _Objective],
    columns: list[int],
    points: Mapping[int, np.ndarray],
    block: Block,
) -> dict:
    sums = {fit: objectives[fit].no_sums() for fit in points}
    for fit, rows in _iter_fit_batches(block, columns, points):
        objectives[fit].measure(rows, points[fit], sums[fit])
    return sums


def _build_offsets_table(
    training: TrainingSet,
    objectives: Mapping[int, _Objective],
    columns: list[int],
    points: Mapping[int, np.ndarray],
) -> DataFrame:
    def iter_shared_offsets() -> Iterator[tuple]:
        for fit, point in points.items():
            offsets = objectives[fit].split(point)[1]
            for slot in np.flatnonzero(training.summaries[fit].has_shared_division):
                yield fit, training.shared_divisions[slot], offsets[slot].tolist()

    def iter_local_offsets(block: Block) -> Iterator[tuple]:
        for fit, rows in _iter_fit_batches(block, columns, points):
            scored = objectives[fit].score(rows[rows.slots == LOCAL], points[fit])
            for key, offsets in zip(scored.runs.keys.tolist(), scored.offsets.tolist()):
                yield fit, key, offsets

    shared_df = create_local_table(
        training.spark, iter_shared_offsets(), _OFFSETS_SCHEMA
    )
    if not training.has_local_divisions:
        return shared_df
    local_df = training.blocks.to_table(
        iter_local_offsets, "fit int, key bigint, offsets array<double>"
    )
    joined_df = (
        training.divisions()
        .withColumn("key", division_key())
        .join(local_df, [FIT_COLUMN, "key"])
    )
    return materialize(shared_df.unionByName(joined_df.drop("key")), "offsets")
