"""Classification metrics for any table of labels and predictions.

A single pass aggregates predictions into sufficient statistics per group: nine confusion matrix
counts plus the log loss count and sum. These statistics are additive, so they can be merged across
folds or batches, and every metric and report is derived from them.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.columns import CLASS_CODES, OUTCOMES, PROBABILITY_COLUMNS
from matchform.functions import scoring
from matchform.functions.scoring import format_mean_std, safe_divide, sum_columns
from matchform.operators.rows import alias_columns, stack

MODEL_COLUMN = "model_name"

_CONFUSION_CELL_COLUMNS = {
    (actual, predicted): f"n_{OUTCOMES[actual]}_as_{OUTCOMES[predicted]}".lower()
    for actual, predicted in product(CLASS_CODES, repeat=2)
}
METRIC_STATS_COLUMNS = (*_CONFUSION_CELL_COLUMNS.values(), "n_with_loss", "loss_sum")
METRIC_STATS_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in METRIC_STATS_COLUMNS[:-1]), "loss_sum double"]
)

# Mean accuracy is rounded to this many decimals for ranking. Ties are broken by model name.
_RANKING_DECIMALS = 12

GroupColumns = Sequence[str | Column]


def tally(
    predictions: DataFrame,
    group_cols: GroupColumns,
    probability_cols: Sequence[str] = PROBABILITY_COLUMNS,
) -> DataFrame:
    """Aggregate `label`, `prediction` and optional probabilities into metric statistics per group."""
    label = F.col("label")
    prediction = F.col("prediction")
    has_probabilities = set(probability_cols) <= set(predictions.columns)
    loss = (
        scoring.log_loss(label, probability_cols) if has_probabilities else F.lit(None)
    )
    cells = {
        name: F.count_if((label == t) & (prediction == p))
        for (t, p), name in _CONFUSION_CELL_COLUMNS.items()
    }
    return (
        predictions.withColumn("_loss", loss.cast("double"))
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                {**cells, "n_with_loss": F.count("_loss"), "loss_sum": F.sum("_loss")}
            )
        )
    )


def merge(stats_df: DataFrame, group_cols: GroupColumns) -> DataFrame:
    """Sum metric statistics into coarser groups."""
    return stats_df.groupBy(*group_cols).agg(
        *alias_columns({name: F.sum(name) for name in METRIC_STATS_COLUMNS})
    )


def cell(actual: int, predicted: int) -> Column:
    return F.col(_CONFUSION_CELL_COLUMNS[actual, predicted])


def _sum_confusion_cells(cells: Iterable[tuple[int, int]]) -> Column:
    return F.expr(
        " + ".join(_CONFUSION_CELL_COLUMNS[class_pair] for class_pair in cells)
    )


def support(code: int) -> Column:
    return _sum_confusion_cells((code, predicted) for predicted in CLASS_CODES)


def n_predicted(code: int) -> Column:
    return _sum_confusion_cells((actual, code) for actual in CLASS_CODES)


def n_scored() -> Column:
    return _sum_confusion_cells(_CONFUSION_CELL_COLUMNS)


def n_correct() -> Column:
    return _sum_confusion_cells((code, code) for code in CLASS_CODES)


def precision(code: int) -> Column:
    return safe_divide(cell(code, code), n_predicted(code))


def recall(code: int) -> Column:
    return safe_divide(cell(code, code), support(code))


def f1(code: int) -> Column:
    return safe_divide(2 * cell(code, code), support(code) + n_predicted(code))


def macro_mean(per_class: Callable[[int], Column]) -> Column:
    """Return the unweighted mean over the classes present in the labels or predictions."""
    presence_flags = (
        (support(code) + n_predicted(code) > 0).cast("int") for code in CLASS_CODES
    )
    return safe_divide(
        sum_columns(map(per_class, CLASS_CODES)), sum_columns(presence_flags)
    )


def weighted_mean(per_class: Callable[[int], Column]) -> Column:
    """Return the mean over the classes, weighted by support."""
    return safe_divide(
        sum_columns(per_class(code) * support(code) for code in CLASS_CODES), n_scored()
    )


def accuracy() -> Column:
    return safe_divide(n_correct(), n_scored())


def f1_macro() -> Column:
    return macro_mean(f1)


def f1_weighted() -> Column:
    return weighted_mean(f1)


def log_loss() -> Column:
    """Return the mean log loss over rows with all probabilities, or null if there are none."""
    return F.try_divide(F.col("loss_sum"), F.col("n_with_loss"))


Metrics = Mapping[str, Callable[[], Column]]

STANDARD_METRICS: Metrics = {
    "accuracy": accuracy,
    "f1_macro": f1_macro,
    "f1_weighted": f1_weighted,
    "log_loss": log_loss,
}
_CLASS_METRICS = {"class_precision": precision, "class_recall": recall, "class_f1": f1}


def measure(metrics: Metrics = STANDARD_METRICS) -> list[Column]:
    """Return aliased metric expressions to select from the output of `tally`."""
    return alias_columns({name: metric() for name, metric in metrics.items()})


def class_scores(code: int) -> dict[str, Column]:
    """Return the precision, recall, F1 and support of one class."""
    return {
        **{name: metric(code) for name, metric in _CLASS_METRICS.items()},
        "support": support(code),
    }


def confusion_matrix(
    stats_df: DataFrame, group_cols: GroupColumns = (MODEL_COLUMN,)
) -> DataFrame:
    """Return nine rows per group, each with a cell's count and its fraction of the true class."""
    cells = (
        {
            "true_class": OUTCOMES[actual],
            "predicted_class": OUTCOMES[predicted],
            "n_scored": cell(actual, predicted),
            "row_share": safe_divide(cell(actual, predicted), support(actual)),
        }
        for actual, predicted in _CONFUSION_CELL_COLUMNS
    )
    return stats_df.select(*group_cols, stack(cells))


def classification_report(
    stats_df: DataFrame, group_cols: GroupColumns = (MODEL_COLUMN,)
) -> DataFrame:
    """Return six rows per group: one per class, accuracy, macro average and weighted average."""

    def build_summary_row(title: str, average_fn: Callable[[Callable], Column]):
        scores = {name: average_fn(metric) for name, metric in _CLASS_METRICS.items()}
        return {"report_row": title, **scores, "support": n_scored()}

    report_rows = [
        *({"report_row": OUTCOMES[code], **class_scores(code)} for code in CLASS_CODES),
        build_summary_row("accuracy", lambda _: accuracy()),
        build_summary_row("macro avg", macro_mean),
        build_summary_row("weighted avg", weighted_mean),
    ]
    return stats_df.select(*group_cols, stack(report_rows))


def summarize_folds(
    fold_stats_df: DataFrame,
    group_cols: GroupColumns = (MODEL_COLUMN,),
    metrics: Metrics = STANDARD_METRICS,
) -> DataFrame:
    """Compute each metric's mean and population standard deviation across a group's folds.

    Folds are weighted equally regardless of size. Rows with a null `fold` are excluded.
    """
    scores_df = fold_stats_df.filter(F.col("fold").isNotNull()).select(
        *group_cols, *measure(metrics)
    )
    agg_fns = {"mean": F.avg, "std": F.stddev_pop}
    return scores_df.groupBy(*group_cols).agg(
        *alias_columns(
            {
                f"{name}_{stat}": agg_fn(name)
                for name in metrics
                for stat, agg_fn in agg_fns.items()
            }
        )
    )


def _ranking_order() -> list[Column]:
    return [F.round("accuracy_mean", _RANKING_DECIMALS).desc(), F.col(MODEL_COLUMN)]


def rank_models(summary: DataFrame) -> DataFrame:
    """Add `model_rank`, by descending mean accuracy, to a summary with one row per model."""
    return summary.withColumn(
        "model_rank", F.row_number().over(Window.orderBy(*_ranking_order()))
    )


def best_model(summary: DataFrame) -> DataFrame:
    """Return the summary row with the highest mean accuracy."""
    return summary.orderBy(*_ranking_order()).limit(1)


def leaderboard(summary: DataFrame) -> DataFrame:
    """Rank the models and format each standard metric's mean and standard deviation as a string."""
    formatted_metrics = {
        name: format_mean_std(F.col(f"{name}_mean"), F.col(f"{name}_std"))
        for name in STANDARD_METRICS
    }
    return rank_models(summary).select(
        MODEL_COLUMN, "model_rank", "accuracy_mean", *alias_columns(formatted_metrics)
    )


def best_model_report(fold_stats_df: DataFrame) -> DataFrame:
    """Return the classification report over all rows of the model with the best mean accuracy."""
    best_df = best_model(summarize_folds(fold_stats_df, metrics={"accuracy": accuracy}))
    merged_df = merge(
        fold_stats_df.join(F.broadcast(best_df), MODEL_COLUMN),
        [MODEL_COLUMN, "accuracy_mean"],
    )
    return classification_report(merged_df, [MODEL_COLUMN, "accuracy_mean"])
