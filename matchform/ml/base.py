"""Base classes and shared helpers for classifiers and their models."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.columns import FEATURES, MATCH_ID_KEY, PROBABILITY_COLUMNS
from matchform.ml.arrays import softmax
from matchform.ml.training import FIT_COLUMN, TrainingSet
from matchform.session import ship_library

PREDICTION_COLUMNS = ("prediction", *PROBABILITY_COLUMNS)


class FittedModel(Protocol):
    """Learned parameters of one fit. They are sent to tasks, so must not grow with the data."""

    def outputs(self, features: np.ndarray, *division: np.ndarray) -> np.ndarray:
        """Return one output row per feature row, with the predicted class first."""


def predict_from_scores(scores: np.ndarray) -> np.ndarray:
    """Convert scores with one row per class to `PREDICTION_COLUMNS`. The lowest class wins ties."""
    probabilities = softmax(scores)
    return np.column_stack([probabilities.argmax(axis=0), *probabilities])


@dataclass(frozen=True)
class LinearFit:
    """Feature scaling and per-class parameters of one fit. Unseen classes have intercept -inf."""

    mean: np.ndarray
    scale: np.ndarray
    coefficients: np.ndarray
    intercepts: np.ndarray

    def outputs(self, features: np.ndarray, *offsets: np.ndarray) -> np.ndarray:
        scaled = (features - self.mean) / self.scale
        # Clamp to a finite minimum so probabilities are uniform if no class was seen in training.
        intercepts = np.maximum(self.intercepts, np.finfo(float).min)
        return predict_from_scores(
            self.coefficients @ scaled.T + intercepts[:, None] + offsets
        )


class OutcomeModel(ABC):
    """A trained classifier, holding one fitted model per fit of the training set."""

    features: Sequence[str]
    fits: Mapping[int, FittedModel]

    def predict(self, df: DataFrame, fit_id: Column | int = 0) -> DataFrame:
        """Add `prediction`, `p_h`, `p_d` and `p_a`, using the fit selected by `fit_id` per row.

        All outputs are null for a row with a feature that is null, NaN or infinite.
        """
        ship_library(df.sparkSession)
        return self._predict(df.withColumn(FIT_COLUMN, F.lit(fit_id))).drop(FIT_COLUMN)

    @abstractmethod
    def _predict(self, df: DataFrame) -> DataFrame: ...

    def _with_outputs(
        self, df: DataFrame, output_cols: Sequence[str], *division: Column
    ) -> DataFrame:
        """Compute the fitted models' `outputs` on Arrow batches and add them as `output_cols`."""
        fits, n_features = self.fits, len(self.features)

        @F.arrow_udf(", ".join(f"{name} double" for name in output_cols))
        def apply_fits(*columns: pa.Array) -> pa.Array:
            fit_ids, *arrays = (
                column.to_numpy(zero_copy_only=False) for column in columns
            )
            inputs = [np.column_stack(arrays[:n_features]), *arrays[n_features:]]
            is_complete = np.isfinite(inputs[0]).all(axis=1)
            outputs = np.zeros((len(output_cols), len(fit_ids)))
            for fit_id in np.unique(fit_ids[is_complete]):
                in_fit = is_complete & (fit_ids == fit_id)
                outputs[:, in_fit] = (
                    fits[fit_id].outputs(*(array[in_fit] for array in inputs)).T
                )
            return pa.StructArray.from_arrays(
                list(outputs), output_cols, mask=pa.array(~is_complete)
            )

        features = (F.col(name).cast("double") for name in self.features)
        return (
            df.withColumn("_outputs", apply_fits(FIT_COLUMN, *features, *division))
            .withColumns({name: F.col("_outputs")[name] for name in output_cols})
            .withColumn("prediction", F.col("prediction").cast("int"))
            .drop("_outputs")
        )


class Classifier(ABC):
    """Base estimator for predicting a home win, draw or away win. Holds the hyperparameters."""

    @abstractmethod
    def train(self, training: TrainingSet) -> OutcomeModel:
        """Train all fits of `training` simultaneously."""

    def fit(
        self,
        examples: DataFrame,
        features: Sequence[str] = FEATURES,
        key: Sequence[str] = MATCH_ID_KEY,
    ) -> OutcomeModel:
        """Train one model on all `examples`."""
        with TrainingSet(examples, features=features, key=key) as training:
            return self.train(training)

    def with_categories(
        self, features: Sequence[str], categories: Sequence[str]
    ) -> Estimator:
        """Return an estimator that one-hot encodes multiple categorical columns, if supported."""
        raise ValueError(f"{type(self).__name__} takes at most one categorical column.")
