"""Cross-validation and walk-forward validation for comparing classifiers on held-out data."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import product, starmap

from pyspark import StorageLevel
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform import settings
from matchform.columns import (
    CATEGORICAL_COLUMNS,
    FEATURES,
    MATCH_ID_KEY,
    N_FOLDS,
    PROBABILITY_COLUMNS,
    SEED,
)
from matchform.ml.base import Classifier, OutcomeModel
from matchform.ml.boosting import BoostedModel, BoostedTrees
from matchform.ml.estimators import fit_estimator, predict_with
from matchform.ml.logistic import LogisticRegression
from matchform.ml.svm import KernelSvm
from matchform.ml.training import TrainingSet, block_count
from matchform.operators import metrics
from matchform.operators.metrics import MODEL_COLUMN, STANDARD_METRICS, Metrics
from matchform.operators.rows import alias_columns, create_local_table
from matchform.operators.sampling import stratified_folds
from matchform.session import run_concurrently
from matchform.sources.scratch import materialize, temporarily_materialized

# A built-in classifier, or any `pyspark.ml` classifier or pipeline.
Candidate = Classifier | Estimator

FULL_CLASSIFIERS: Mapping[str, Classifier] = {
    "logreg": LogisticRegression(),
    "svm_rbf": KernelSvm(),
    "boosted_trees": BoostedTrees(),
}
SMOKE_CLASSIFIERS: Mapping[str, Classifier] = {
    "logreg": LogisticRegression(max_iterations=2_000),
    "svm_rbf": KernelSvm(),
    "boosted_trees": BoostedTrees(
        n_rounds=50,
        max_depth=3,
        learning_rate=0.3,
        row_share=1.0,
        column_share=1.0,
        seed=0,
    ),
}

_MAX_CONCURRENT_TRAININGS = 5


def train_all(
    classifiers: Iterable[Classifier], training: TrainingSet
) -> list[OutcomeModel]:
    jobs = (partial(clf.train, training) for clf in classifiers)
    return run_concurrently(jobs, training.spark, _MAX_CONCURRENT_TRAININGS)


@dataclass(frozen=True)
class Folds:
    """A materialized feature matrix with a `fold` column, for cross-validating classifiers.

    The folds ignore time, so a model may train on matches later than its test matches. This is
    suitable for model comparison; use `walk_forward_validate` to estimate forecast performance.

    `categories` lists the columns that the built-in classifiers one-hot encode. All support zero
    or one column, and logistic regression supports several. A pipeline selects its own inputs.
    """

    rows: DataFrame
    n_folds: int = N_FOLDS
    key: Sequence[str] = MATCH_ID_KEY
    features: Sequence[str] = FEATURES
    categories: Sequence[str] = CATEGORICAL_COLUMNS

    @classmethod
    def deal(
        cls,
        examples: DataFrame,
        n_folds: int = N_FOLDS,
        seed: int = SEED,
        key: Sequence[str] = MATCH_ID_KEY,
        features: Sequence[str] = FEATURES,
        categories: Sequence[str] = CATEGORICAL_COLUMNS,
    ) -> "Folds":
        """Split a feature matrix into stratified, shuffled folds."""
        with temporarily_materialized(examples, "examples") as materialized_df:
            folds_df = materialize(
                stratified_folds(materialized_df, n_folds, seed, key), "folds"
            )
        return cls(folds_df, n_folds, key, features, categories)

    @property
    def inputs(self) -> DataFrame:
        """The rows with `division` set to the single categorical column, or null without one."""
        if len(self.categories) > 1:
            raise ValueError(
                "Only `predict` and what builds on it take several categories."
            )
        category = F.col(*self.categories) if self.categories else F.lit(None)
        return self.rows.withColumn("division", category.cast("string"))

    def training_set(self, held_out: Iterable[int] | None = None) -> TrainingSet:
        """Build one fit per `held_out` fold (all by default), each training on the other folds."""
        folds = range(self.n_folds) if held_out is None else held_out
        fits = {fold: F.col("fold") != fold for fold in folds}
        return TrainingSet(self.inputs, fits, self.features, self.key)

    def train_without(self, fold: int, classifier: Classifier) -> OutcomeModel:
        """Train a model with `fold` held out. Its single fit uses `fold` as its ID."""
        with self.training_set([fold]) as training:
            return classifier.train(training)

    def predict(self, classifiers: Mapping[str, Candidate]) -> DataFrame:
        """Return one out-of-fold prediction per row and classifier."""
        builtin = {
            name: clf
            for name, clf in classifiers.items()
            if isinstance(clf, Classifier)
        }
        estimators = {
            name: clf for name, clf in classifiers.items() if name not in builtin
        }

        def select_output(name: str, predictions: DataFrame) -> DataFrame:
            prob_cols = [
                column
                for column in PROBABILITY_COLUMNS
                if column in predictions.columns
            ]
            model_col = F.lit(name).alias(MODEL_COLUMN)
            return predictions.select(
                model_col, *self.key, "label", "fold", "prediction", *prob_cols
            )

        return _union_by_name(
            starmap(
                select_output,
                [*self._by_own(builtin), *self._by_estimators(estimators)],
            )
        )

    def _by_own(
        self, classifiers: Mapping[str, Classifier]
    ) -> list[tuple[str, DataFrame]]:
        """Predict with the built-in classifiers, which train all their folds at once."""
        if not classifiers:
            return []
        if len(self.categories) > 1:
            return [
                (name, self._by_categories(clf)) for name, clf in classifiers.items()
            ]
        with self.training_set() as training:
            models = train_all(classifiers.values(), training)
        predictions = (model.predict(self.inputs, F.col("fold")) for model in models)
        return list(zip(classifiers, predictions, strict=True))

    def _by_categories(self, classifier: Classifier) -> DataFrame:
        fits = {fold: F.col("fold") != fold for fold in range(self.n_folds)}
        model = classifier.with_categories(self.features, self.categories).train(
            self.rows, fits
        )
        return model.predict(self.rows, F.col("fold"))

    def _by_estimators(
        self, estimators: Mapping[str, Estimator]
    ) -> list[tuple[str, DataFrame]]:
        """Predict with `pyspark.ml` estimators, refitting each and its preprocessing per fold."""
        if not estimators:
            return []
        # Seeded estimators sample by row position, so partition and sort deterministically.
        # Persist the result to avoid repeating the shuffle for every action of every fit.
        spark = self.rows.sparkSession
        n_rows = self.rows.count()
        df = self.rows.repartition(block_count(spark, n_rows), *self.key)
        df = df.sortWithinPartitions(*self.key).persist(StorageLevel.DISK_ONLY)
        # An estimator may cache its own copy of the rows, so only small fits run concurrently.
        row_capacity = (
            settings.BLOCK_ROWS.get(spark) * spark.sparkContext.defaultParallelism
        )
        concurrency = min(
            _MAX_CONCURRENT_TRAININGS, max(1, row_capacity // max(n_rows, 1))
        )

        def fit_and_predict(name: str, fold: int) -> tuple[str, DataFrame]:
            is_test = F.col("fold") == fold
            model = fit_estimator(estimators[name], df.filter(~is_test), self.features)
            return name, predict_with(model, self.rows.filter(is_test))

        fits = product(estimators, range(self.n_folds))
        try:
            df.count()
            return run_concurrently(
                (partial(fit_and_predict, *fit) for fit in fits), spark, concurrency
            )
        finally:
            df.unpersist()

    def tally(self, classifiers: Mapping[str, Candidate]) -> DataFrame:
        """Aggregate the out-of-fold predictions by classifier and fold."""
        return metrics.tally(self.predict(classifiers), [MODEL_COLUMN, "fold"])

    def score(
        self, classifier: Candidate, scorers: Metrics = STANDARD_METRICS
    ) -> DataFrame:
        """Return one classifier's metrics and test row count (`n_test`) for each held-out fold."""
        tallies = self.tally({"candidate": classifier})
        return tallies.select(
            "fold", *metrics.measure({"n_test": metrics.n_scored, **scorers})
        )

    def compare(
        self, classifiers: Mapping[str, Candidate], scorers: Metrics = STANDARD_METRICS
    ) -> DataFrame:
        """Return each metric's mean and standard deviation across folds, per classifier."""
        return metrics.summarize_folds(self.tally(classifiers), metrics=scorers)

    def loss_curve(self, fold: int, classifier: BoostedTrees) -> DataFrame:
        """Return the log loss on the training folds and on `fold` after each boosting round."""
        model = self.train_without(fold, classifier)
        is_test = F.col("is_test") == 1
        flagged_df = self.inputs.withColumn(
            "is_test", (F.col("fold") == fold).cast("int")
        )
        return (
            model.staged_tallies(flagged_df, "is_test", fold)
            .groupBy("round_no")
            .agg(
                F.sum(metrics.n_scored()).alias("n_rows"),
                F.max(F.when(~is_test, metrics.log_loss())).alias("train_log_loss"),
                F.max(F.when(is_test, metrics.log_loss())).alias("test_log_loss"),
            )
        )

    def search_boosting(self, candidates: Iterable[BoostedTrees]) -> DataFrame:
        """Cross-validate boosting candidates by `n_rounds`, `max_depth` and `learning_rate`.

        Metrics are summarized as in `compare`. A shorter ensemble is a prefix of a longer one, so
        candidates that differ only in `n_rounds` are trained once.
        """
        round_counts: dict[BoostedTrees, list[int]] = {}
        for candidate in candidates:
            round_counts.setdefault(replace(candidate, n_rounds=1), []).append(
                candidate.n_rounds
            )
        with self.training_set() as training:
            max_round_configs = [
                replace(config, n_rounds=max(round_counts[config]))
                for config in round_counts
            ]
            models = train_all(max_round_configs, training)

        def evaluate_rounds(config: BoostedTrees, model: BoostedModel) -> DataFrame:
            staged_df = model.staged_tallies(
                self.inputs, "fold", F.col("fold"), round_counts[config]
            )
            params = {
                "max_depth": config.max_depth,
                "learning_rate": config.learning_rate,
            }
            return staged_df.select(
                F.col("round_no").alias("n_rounds"), *alias_columns(params), "*"
            )

        group_cols = ["n_rounds", "max_depth", "learning_rate"]
        return metrics.summarize_folds(
            _union_by_name(map(evaluate_rounds, round_counts, models)), group_cols
        )


def walk_forward_validate(
    examples: DataFrame,
    classifier: Classifier,
    period_col: str,
    test_periods: Sequence[int],
    key: Sequence[str] = MATCH_ID_KEY,
) -> DataFrame:
    """Score each of the `test_periods` in `period_col` with a model trained on all earlier periods.

    Periods with no test rows or no earlier training rows are omitted.
    """
    materialized_df = materialize(
        examples.filter(F.col(period_col) <= max(test_periods)), "examples"
    )
    train_filters = {period: F.col(period_col) < period for period in test_periods}
    with TrainingSet(materialized_df, train_filters, key=key) as training:
        model = classifier.train(training)
    train_sizes_df = create_local_table(
        examples.sparkSession,
        (
            (period, summary.n_rows)
            for period, summary in training.summaries.items()
            if summary.n_rows
        ),
        f"{period_col} int, n_train bigint",
    )
    predictions = model.predict(
        materialized_df.join(F.broadcast(train_sizes_df), period_col), F.col(period_col)
    )
    return metrics.tally(predictions, train_sizes_df.columns).select(
        *train_sizes_df.columns, metrics.n_scored().alias("n_test"), *metrics.measure()
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
