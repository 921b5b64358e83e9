"""Train a text classifier on labelled documents and calibrate it on the full labelled set.

The learner is trained on a bounded sample. Its margins are converted to probabilities by Platt
scaling (Platt, 1999), fitted on the out-of-sample margin of every labelled document.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.columns import SEED
from matchform.llm.batches import CompressedPickle, map_texts, iter_slices
from matchform.llm.texts import sanitize_text
from matchform.operators.pruning import split_by_keys
from matchform.operators.rows import create_local_table
from matchform.operators.sampling import sample_exact
from matchform.session import ship_library
from matchform.sources.scratch import materialize

_N_FOLDS = 4
_NO_FOLD = _N_FOLDS
# Bin width of the calibration histogram. Margins are clipped to ±_MAX_MARGIN.
_MARGIN_STEP = 1 / 128
_MAX_MARGIN = 16.0


class Model(Protocol):
    def margins(self, texts: pa.StringArray) -> np.ndarray:
        """Return one margin per text. Higher values mean label 1 is more likely."""


# Trains a model from texts and their boolean labels. Both classes are always present.
Learner = Callable[[pa.StringArray, np.ndarray], Model]


@dataclass(frozen=True)
class SampleLimit:
    """Per-class limits on the training sample's row count and total text size."""

    rows: int = 10_000
    text_bytes: int = 12 * 2**20


class _ConstantModel:
    """Fallback model for training data that does not contain both classes."""

    def margins(self, texts: pa.StringArray) -> np.ndarray:
        return np.zeros(len(texts))


@dataclass(frozen=True)
class TextClassifier:
    """A calibrated model. A margin of `-intercept / slope` maps to a score of 0.5."""

    model: Model
    slope: float
    intercept: float

    def probabilities(self, texts: pa.StringArray) -> np.ndarray:
        return _sigmoid(self.slope * self.model.margins(texts) + self.intercept)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability of label 1.

        The score depends only on the row's full text, so duplicate rows get the same score.
        Null text is treated as empty.
        """
        return map_texts(
            docs,
            partial(_apply_as_column, self.probabilities),
            "score double",
            ["doc_id"],
        )

    def keep(
        self, docs: DataFrame, lowest: float = 0.0, highest: float = 1.0
    ) -> DataFrame:
        """Filter to rows with a score in [`lowest`, `highest`], preserving all columns."""
        packed = docs.select(F.struct("*").alias("row"))
        score_fn = partial(_apply_as_column, self.probabilities)
        scored = map_texts(
            packed, score_fn, "score double", source=sanitize_text("row.text")
        )
        return scored.filter(F.col("score").between(lowest, highest)).select("row.*")


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    learner: Learner,
    bound: SampleLimit,
    usual: int,
) -> TextClassifier:
    """Train a classifier on the `label` column of `labels`, joined to `docs` on `doc_id`.

    Labels other than 0 and 1, labels without a document and conflicting labels are ignored, and
    duplicate rows count once. With a single class, every text gets the same score, favouring
    that class. With no labels, the score favours the default class `usual`.
    """
    valid_labels = materialize(_get_valid_labels(docs, labels, label), "labels")
    sample_ids, sample = _draw_sample(docs, valid_labels, bound)
    model, margin_counts = _fit_folds(sample, learner)
    if valid_labels.count() > len(margin_counts):
        unsampled = valid_labels.join(F.broadcast(sample_ids), "doc_id", "left_anti")
        margin_counts = np.vstack(
            [
                margin_counts,
                _margin_counts(docs, materialize(unsampled, "labels"), model),
            ]
        )
    return TextClassifier(
        model,
        *fit_sigmoid(*(margin_counts if len(margin_counts) else np.c_[0, usual, 1]).T),
    )


def _apply_as_column(
    function: Callable[[pa.StringArray], np.ndarray], texts: pa.StringArray
) -> list:
    return [function(texts)]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _get_valid_labels(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    value = F.col(label).cast("double")
    means = (
        labels.filter(value.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(value).alias("label"))
    )
    consistent = means.filter(F.col("label").isin(0, 1)).withColumn(
        "label", F.col("label").cast("int")
    )
    return consistent.join(docs.select("doc_id"), "doc_id", "left_semi")


def _draw_sample(
    docs: DataFrame, valid_labels: DataFrame, bound: SampleLimit
) -> tuple[DataFrame, DataFrame]:
    """Return the sampled ids and their labelled texts.

    The ids are sampled first and broadcast, so unsampled texts are never shuffled.
    """
    negatives, positives = (
        sample_exact(
            valid_labels.filter(F.col("label") == value), bound.rows, key=["doc_id"]
        )
        for value in (0, 1)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    candidates = materialize(
        texts.join(F.broadcast(negatives.union(positives)), "doc_id"), "drawn"
    )
    by_doc = candidates.groupBy(F.xxhash64(F.lit(SEED), "doc_id"), "doc_id", "label")
    remaining_bytes = [bound.text_bytes] * 2
    selected = []
    for _, doc_id, label, size in sorted(
        by_doc.agg(F.max(F.octet_length("text"))).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected.append([doc_id])
    sample_ids = materialize(
        create_local_table(docs.sparkSession, selected, "doc_id bigint").coalesce(1),
        "ids",
    )
    sample = candidates.join(F.broadcast(sample_ids), "doc_id").groupBy(
        "doc_id", "label"
    )
    return sample_ids, sample.agg(F.min("text").alias("text"))


def _fit_folds(sample: DataFrame, learner: Learner) -> tuple[Model, np.ndarray]:
    """Return the full-sample model and out-of-fold margins in the format of `_margin_counts`.

    Each fit runs as one task with its own copy of the sample. Identical texts share a fold.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            examples = pa.Table.from_batches(batch_list).sort_by("doc_id")
            held_out_fold = examples["left_out"][0].as_py()
            result = cloudpickle.dumps(
                CompressedPickle(_fit_excluding_fold(held_out_fold, examples, learner))
            )
            # The worker is reused, and Arrow's pool would otherwise retain the freed memory.
            pa.default_memory_pool().release_unused()
            yield pa.record_batch({"left_out": [held_out_fold], "result": [result]})

    ship_library(sample.sparkSession)
    replicated = sample.select(
        "*",
        F.pmod(F.xxhash64("text"), F.lit(_N_FOLDS)).alias("fold"),
        F.explode(F.sequence(F.lit(0), F.lit(_NO_FOLD))).alias("left_out"),
    )
    partitioned = replicated.repartitionById(_N_FOLDS + 1, "left_out")
    results = partitioned.mapInArrow(
        fit_partition, "left_out bigint, result binary"
    ).collect()
    fold_results = {
        held_out_fold: cloudpickle.loads(result) for held_out_fold, result in results
    }
    return fold_results.pop(_NO_FOLD, _ConstantModel()), np.vstack(
        [np.empty((0, 3)), *fold_results.values()]
    )


def _fit_excluding_fold(
    fold: int, examples: pa.Table, learner: Learner
) -> Model | np.ndarray:
    texts = examples["text"].cast(pa.string()).combine_chunks()
    labels = examples["label"].to_numpy() == 1
    is_train = examples["fold"].to_numpy() != fold
    has_both_classes = 0 < labels[is_train].sum() < is_train.sum()
    model = (
        learner(texts.filter(is_train), labels[is_train])
        if has_both_classes
        else _ConstantModel()
    )
    if fold == _NO_FOLD:
        return model
    held_out = texts.filter(~is_train)
    margins = np.concatenate(
        [[], *(model.margins(held_out[rows]) for rows in iter_slices(held_out))]
    )
    return np.c_[
        margins.clip(-_MAX_MARGIN, _MAX_MARGIN),
        labels[~is_train],
        np.ones(len(held_out)),
    ]


def _margin_counts(docs: DataFrame, labels: DataFrame, model: Model) -> np.ndarray:
    """Return a histogram of the labelled documents as (binned margin, label, count) rows."""
    candidates, _ = split_by_keys(docs.select("doc_id", "text"), labels, "doc_id")
    scored = map_texts(
        candidates,
        partial(_apply_as_column, model.margins),
        "margin double",
        ["doc_id"],
    )
    deduplicated = (
        scored.groupBy("doc_id")
        .agg(F.min("margin").alias("margin"))
        .join(labels, "doc_id")
    )
    clipped = F.least(F.greatest("margin", F.lit(-_MAX_MARGIN)), F.lit(_MAX_MARGIN))
    counts = deduplicated.groupBy(
        F.round(clipped / _MARGIN_STEP) * _MARGIN_STEP, "label"
    ).count()
    return np.array(counts.collect(), float).reshape(-1, 3)


def fit_sigmoid(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the slope and intercept of the maximum-likelihood non-decreasing sigmoid.

    Uses Newton's method. Targets are smoothed away from 0 and 1 so that a solution exists even
    for perfectly separable classes.
    """
    n_positive = counts[labels == 1].sum()
    n_negative = counts[labels == 0].sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, design @ params) - targets * (design @ params))

    base_rate = np.average(targets, weights=counts)
    params = intercept_only = np.array([0.0, np.log(base_rate / (1 - base_rate))])
    while True:
        fitted = _sigmoid(design @ params)
        hessian = design.T @ (design * (counts * fitted * (1 - fitted))[:, None])
        step = np.linalg.solve(
            hessian + 1e-6 * np.eye(2), (counts * (targets - fitted)) @ design
        )
        best = min((params + step / 2**halvings for halvings in range(16)), key=loss)
        if not loss(best) < loss(params) * (1 - 1e-12):
            return tuple((params if params[0] > 0 else intercept_only).tolist())
        params = best
