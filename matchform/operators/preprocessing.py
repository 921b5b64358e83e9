"""Model-agnostic feature scaling, one-hot encoding of divisions and class weighting.

The classifiers in `matchform.ml` apply the same rules inside their tasks. Each operator here reads
its input more than once, so the input should be materialized.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from matchform.columns import CLASS_CODES, FEATURES, N_FOLDS
from matchform.functions.outcomes import select_by_class
from matchform.operators.rows import (
    left_join_nulls_equal,
    alias_columns,
    create_local_table,
)
from matchform.operators.timeline import Timeline

_STATISTICS = {"mean": F.avg, "variance": F.var_pop, "low": F.min, "high": F.max}


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and scale (population standard deviation, or 1 for a constant feature)."""

    features: Sequence[str]
    means: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def learn(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> "Scaling":
        return cls._pooled(features, _collect_feature_stats(df, features, F.lit(0)))

    @classmethod
    def learn_without_each_fold(
        cls, df: DataFrame, n_folds: int, features: Sequence[str] = FEATURES
    ) -> list["Scaling"]:
        """Fit one scaler per `fold` on the other folds' rows, in a single pass."""
        fold_stats = _collect_feature_stats(df, features, F.col("fold"))
        return [
            cls._pooled(features, [stats for stats in fold_stats if stats.part != fold])
            for fold in range(n_folds)
        ]

    @classmethod
    def _pooled(cls, features: Sequence[str], group_stats: Sequence[Row]) -> "Scaling":
        feature_params = (
            _mean_and_scale(
                [stats for stats in group_stats if stats.feature == feature_index]
            )
            for feature_index in range(len(features))
        )
        return cls(features, *zip(*feature_params))

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score."""
        feature_params = zip(self.features, self.means, self.scales)
        return df.withColumns(
            {name: (F.col(name) - mean) / scale for name, mean, scale in feature_params}
        )


def _collect_feature_stats(
    df: DataFrame, features: Sequence[str], group_col: Column
) -> list[Row]:
    values_df = df.select(
        group_col.alias("part"), F.posexplode(F.array(*features)).alias("feature", "x")
    )
    agg_exprs = {
        "n": F.count("x"),
        **{name: agg_fn("x") for name, agg_fn in _STATISTICS.items()},
    }
    return (
        values_df.dropna()
        .groupBy("part", "feature")
        .agg(*alias_columns(agg_exprs))
        .collect()
    )


def _mean_and_scale(group_stats: Sequence[Row]) -> tuple[float, float]:
    extrema = {value for stats in group_stats for value in (stats.low, stats.high)}
    if len(extrema) < 2:
        return next(iter(extrema), 0.0), 1.0
    counts, means, variances = np.transpose(
        [(stats.n, stats.mean, stats.variance) for stats in group_stats]
    )
    mean = np.average(means, weights=counts)
    variance = np.average(variances + (means - mean) ** 2, weights=counts)
    return float(mean), float(np.sqrt(variance)) or 1.0


def _index_divisions(divisions: DataFrame, group_col: str) -> DataFrame:
    """Index the divisions flagged `is_category` within each group, in code point order, nulls last."""
    timeline = Timeline([group_col], [F.col("division").isNull()], ["division"])
    ranked_df = timeline.running_total(
        divisions, F.col("is_category").cast("int"), "place", "size"
    )
    return ranked_df.select(
        group_col,
        "division",
        F.col("size").cast("int").alias("n_categories"),
        F.when(F.col("is_category"), F.col("place") - 1).cast("int").alias("hot_index"),
    )


def one_hot_divisions(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """One-hot encode `division` using the categories in `train_df`.

    The vector is stored sparsely as its length `n_categories` and the `hot_index` of its single 1.
    Divisions unseen in training get a null `hot_index`, which represents an all-zero vector.
    """
    categories_df = train_df.select("division").distinct()
    indexed_df = _index_divisions(
        categories_df.withColumns({"all": F.lit(0), "is_category": F.lit(True)}), "all"
    )
    with_size_df = df.withColumn(
        "n_categories", F.lit(categories_df.count()).cast("int")
    )
    return left_join_nulls_equal(
        with_size_df, indexed_df.select("division", "hot_index"), ["division"]
    )


def build_fold_design_matrix(
    folds_df: DataFrame, n_folds: int = N_FOLDS, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Scale and encode each row using the statistics and divisions of the other folds.

    The design vector is the array `scaled` followed by the one-hot encoded division. It has
    `n_columns` entries, and `hot_index` is the position of the active indicator, if any.
    """
    scalers = Scaling.learn_without_each_fold(folds_df, n_folds, features)
    scalers_df = create_local_table(
        folds_df.sparkSession,
        ((fold, scaler.means, scaler.scales) for fold, scaler in enumerate(scalers)),
        "fold int, means array<double>, scales array<double>",
    )
    fold = F.col("fold")
    divisions = (
        folds_df.groupBy("division")
        .agg(F.min("fold").alias("lowest"), F.max("fold").alias("highest"))
        .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
        .withColumn(
            "is_category", (F.col("lowest") != fold) | (F.col("highest") != fold)
        )
    )
    scaled_cols = (
        (F.col(name) - F.col("means")[i]) / F.col("scales")[i]
        for i, name in enumerate(features)
    )
    return (
        left_join_nulls_equal(
            folds_df, _index_divisions(divisions, "fold"), ["fold", "division"]
        )
        .join(F.broadcast(scalers_df), "fold")
        .select(
            *folds_df.columns,
            F.array(*scaled_cols).alias("scaled"),
            (F.col("n_categories") + len(features)).alias("n_columns"),
            (F.col("hot_index") + len(features)).alias("hot_index"),
        )
    )


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add a `weight` that gives every `label` the same total and sums to the row count."""
    class_counts = dict(df.groupBy("label").count().collect())
    weights = {
        label: sum(class_counts.values()) / (len(class_counts) * count)
        for label, count in class_counts.items()
    }
    weight_cols = [F.lit(weights.get(code, 0.0)) for code in CLASS_CODES]
    return df.withColumn("weight", select_by_class(F.col("label"), weight_cols))
