"""NBSVM quality classifier: an SVM on naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. Each binary feature is scaled by its
log-count ratio between high- and low-quality texts, and a linear hinge-loss model is fitted to
the result by dual coordinate descent (Hsieh et al., 2008).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matchform.columns import SEED
from matchform.llm.batches import iter_slices
from matchform.llm.ragged import Ragged, sorted_set
from matchform.llm.shingles import hash_ngrams, string_hashes
from matchform.llm.supervised import SampleLimit, TextClassifier, fit_classifier

# Minimum score for a document to pass the quality filter.
QUALITY_THRESHOLD = 0.3

COST = 1.0
SMOOTHING = 20.0

_N_FEATURES = 2**20
_TOLERANCE = 0.01

# A token's shape keeps punctuation and symbols, and collapses each of these runs to one character.
_SHAPE_PATTERNS = {r"\p{Lu}+": "A", r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+": "a", r"\p{N}+": "0"}


def _shape_hashes(tokens: pa.StringArray) -> np.ndarray:
    encoded = tokens.dictionary_encode()
    shapes = encoded.dictionary
    for pattern, replacement in _SHAPE_PATTERNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    return ~string_hashes(shapes)[encoded.indices.to_numpy()]


def features(texts: pa.StringArray) -> Ragged:
    """Return each text's distinct hashed n-grams of 1-2 tokens and of 1-4 token shapes.

    Tokens are split on whitespace. Shapes capture all-caps text, markup and repetition in any
    language: a token that repeats the previous one gets a different shape hash.
    """
    token_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    words = Ragged(
        string_hashes(pc.utf8_lower(token_lists.values)), token_lists.offsets.to_numpy()
    )
    is_repeat = words.values == np.roll(words.values, 1)
    is_repeat[words.starts] = False
    shapes = Ragged(_shape_hashes(token_lists.values) + is_repeat, words.offsets)
    ngrams = [hash_ngrams(words, n) for n in (1, 2)] + [
        hash_ngrams(shapes, n) for n in (1, 2, 3, 4)
    ]
    keys = [
        g.owners * _N_FEATURES + (g.values % _N_FEATURES).astype(np.int64)
        for g in ngrams
    ]
    row_ids, indices = np.divmod(sorted_set(np.concatenate(keys)), _N_FEATURES)
    return Ragged.of_sizes(
        indices.astype(np.int32), np.bincount(row_ids, minlength=len(texts))
    )


def log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in class 1 to that in class 0.

    Each feature gets `smoothing` pseudocounts, split in proportion to the class totals, so the
    log ratio shrinks toward zero for rare features and is zero for unseen ones.
    """
    counts = np.zeros((2, _N_FEATURES))
    for indices, label in zip(rows, labels, strict=True):
        counts[int(label), indices] += 1
    totals = counts.sum(axis=1, keepdims=True)
    frequencies = counts / totals + smoothing / totals.sum()
    return np.log(frequencies[1] / frequencies[0])


def dual_coordinate_descent(
    rows: list[np.ndarray], ratios: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise `(|w|^2 + b^2) / 2 + cost * sum of hinge losses`.

    A row's feature values are the `ratios` at its indices, divided by `_length_norm`. Each step
    solves exactly for one row's dual variable. Rows that stay at a bound are skipped until the
    active set converges (shrinking). The solver stops when a full pass is within tolerance.
    """
    signs = np.where(labels, 1.0, -1.0)
    squared_norms = np.array([ratios[indices] @ ratios[indices] for indices in rows])
    length_norms = _length_norm(squared_norms)
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(SEED)
    active_rows = range(len(rows))
    while True:
        updated_rows, max_violation = [], 0.0
        for row in rng.permutation(active_rows):
            indices = rows[row]
            values = ratios.take(indices) / length_norms[row]
            gradient = signs[row] * (weights.take(indices) @ values + bias) - 1
            curvature = squared_norms[row] / length_norms[row] ** 2 + 1
            step = min(max(duals[row] - gradient / curvature, 0.0), cost) - duals[row]
            if step:
                duals[row] += step
                weights[indices] += step * signs[row] * values
                bias += step * signs[row]
                updated_rows.append(row)
                max_violation = max(max_violation, abs(step) * curvature)
        if max_violation >= _TOLERANCE:
            active_rows = updated_rows
        elif len(active_rows) < len(rows):
            active_rows = range(len(rows))
        else:
            return weights, float(bias)


def _length_norm(squared_norm: np.ndarray) -> np.ndarray:
    """Return the smoothed L2 norm that scales features so long texts don't outweigh short ones."""
    return np.sqrt(squared_norm + 1)


@dataclass(frozen=True)
class NaiveBayesSvm:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        texts: pa.StringArray,
        labels: np.ndarray,
        cost: float = COST,
        smoothing: float = SMOOTHING,
    ) -> "NaiveBayesSvm":
        rows = [
            row
            for batch_slice in iter_slices(texts)
            for row in features(texts[batch_slice])
        ]
        ratios = log_count_ratios(rows, labels, smoothing)
        weights, bias = dual_coordinate_descent(rows, ratios, labels, cost)
        return cls(ratios.astype(np.float32), weights.astype(np.float32), bias)

    def margins(self, texts: pa.StringArray) -> np.ndarray:
        indices = features(texts)
        values = self.ratios.take(indices.values).astype(float)
        dot_products = Ragged(
            values * self.weights.take(indices.values), indices.offsets
        ).sums()
        return (
            dot_products / _length_norm(Ragged(values**2, indices.offsets).sums())
            + self.bias
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    cost: float = COST,
    smoothing: float = SMOOTHING,
    bound: SampleLimit = SampleLimit(),
) -> TextClassifier:
    """Fit a classifier for high-quality documents (label 1) on a sample limited by `bound`.

    `cost` trades off hinge loss against L2 regularization; `smoothing` downweights rare n-grams.
    See `fit_classifier` for label edge cases. If there are no labels, every text passes.
    """
    fit_model = partial(NaiveBayesSvm.fit, cost=cost, smoothing=smoothing)
    return fit_classifier(docs, labels, label, fit_model, bound, usual=1)
