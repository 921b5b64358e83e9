"""End-to-end jobs that read a folder of raw season files and write tables and reports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.columns import (
    CLASS_CODES,
    FILE_ROW_KEY,
    KEY_FEATURES,
    N_FOLDS,
    OUTCOMES,
    SEED,
)
from matchform.functions.outcomes import decode_label
from matchform.jobs.forecasting import forecast, upcoming_features
from matchform.jobs.ingest import read_matches
from matchform.ml.base import Classifier
from matchform.ml.saving import load_model, save_model
from matchform.ml.validation import FULL_CLASSIFIERS, SMOKE_CLASSIFIERS, Folds
from matchform.operators import metrics, profile
from matchform.operators.metrics import MODEL_COLUMN
from matchform.operators.model_table import feature_matrix, model_table
from matchform.operators.rows import alias_columns, stack
from matchform.operators.sampling import sample_exact
from matchform.sources.outputs import Outputs
from matchform.sources.scratch import materialize

PREVIEW_COLUMNS = ("division", "kickoff", "home_team", "away_team", "ftr", "y_ftr")


def write_model_table(raw_folder: str, outputs: Outputs) -> DataFrame:
    """Write the loaded `matches` and the `model_table`, which preserves all match columns."""
    matches = outputs.table(
        "matches", read_matches(outputs.spark, raw_folder, for_features=True)
    )
    return outputs.table("model_table", model_table(matches, FILE_ROW_KEY))


def explore(raw_folder: str, outputs: Outputs) -> DataFrame:
    """Write the model table, a preview, key feature histograms and a profiling report.

    Returns the report, which covers table shape, class balance and key feature correlations.
    """
    model_df = write_model_table(raw_folder, outputs)
    ranges = profile.value_ranges(model_df, KEY_FEATURES)
    preview_df = profile.preview(
        model_df.select(*FILE_ROW_KEY, *PREVIEW_COLUMNS), FILE_ROW_KEY
    )
    outputs.csv_report("preview", preview_df, "position")
    outputs.table("histograms", profile.histograms(model_df, ranges))
    outputs.table("pair_histograms", profile.pair_histograms(model_df, ranges))

    def build_row(section: str, item: Column | str, value: Column | int):
        return {"section": section, "item": item, "figure": F.lit(value).cast("double")}

    n_columns = len(model_df.drop("row_no").columns)
    outcome = F.col("y_ftr")
    feature_pair = F.concat_ws("|", "feature_x", "feature_y")
    shape_rows = [
        build_row("shape", "rows", F.col("count")),
        build_row("shape", "columns", n_columns),
    ]
    balance_rows = [
        build_row("class_count", outcome, F.col("n_matches")),
        build_row("class_share", outcome, F.col("share")),
    ]
    correlation_row = build_row("correlation", feature_pair, F.col("correlation"))
    sections = [
        model_df.groupBy().count().select(stack(shape_rows)),
        profile.class_balance(model_df).select(stack(balance_rows)),
        profile.correlation_matrix(model_df).select(*alias_columns(correlation_row)),
    ]
    return outputs.csv_report(
        "report", reduce(DataFrame.union, sections), "section", "item"
    )


def write_run_meta(
    df: DataFrame, outputs: Outputs, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Write `cv_meta` with the row count, `y_ftr` class balance, number of folds and seed."""
    class_shares = F.when(
        F.col("share").isNotNull(), F.struct("y_ftr", F.bround("share", 4))
    )
    meta = {
        "n_rows": F.max("n_rows"),
        "n_splits": n_folds,
        "random_state": seed,
        "class_balance": F.map_from_entries(F.collect_list(class_shares)),
    }
    return outputs.json_report(
        "cv_meta", profile.class_balance(df).agg(*alias_columns(meta))
    )


def export_cv_results(
    raw_folder: str,
    outputs: Outputs,
    classifiers: Mapping[str, Classifier] = FULL_CLASSIFIERS,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate classifiers on shared folds and write `cv_metrics`, `cv_meta` and `cv_table`.

    Returns the written metrics with the row count and run settings from `cv_meta`.
    """
    folds = Folds.deal(
        _build_examples(_matches(raw_folder, outputs)), n_folds, seed, FILE_ROW_KEY
    )
    summary = outputs.csv_report("cv_metrics", folds.compare(classifiers), MODEL_COLUMN)
    outputs.csv_report(
        "cv_table", metrics.leaderboard(summary).drop("accuracy_mean"), "model_rank"
    )
    outcomes = folds.rows.select(decode_label(F.col("label")).alias("y_ftr"))
    meta = write_run_meta(outcomes, outputs, n_folds, seed).drop("class_balance")
    return summary.withColumns(
        {name: meta.select(name).scalar() for name in meta.columns}
    )


def diagnose(
    raw_folder: str,
    outputs: Outputs,
    classifiers: Mapping[str, Classifier] = FULL_CLASSIFIERS,
) -> DataFrame:
    """Write a `ranking` of classifiers, their `confusion_matrices` and the `best_model_report`.

    Returns prediction counts and scores per model and true class. All outputs reuse one set
    of out-of-fold predictions, so no model is trained twice.
    """
    folds = Folds.deal(_build_examples(_matches(raw_folder, outputs)), key=FILE_ROW_KEY)
    fold_stats = materialize(folds.tally(classifiers), "tallies")
    pooled_stats = metrics.merge(fold_stats, [MODEL_COLUMN])
    ranked = metrics.rank_models(metrics.summarize_folds(fold_stats))
    ranking = outputs.csv_report("ranking", ranked, "model_rank")
    sort_cols = (MODEL_COLUMN, "true_class", "predicted_class")
    outputs.csv_report(
        "confusion_matrices", metrics.confusion_matrix(pooled_stats), *sort_cols
    )
    outputs.csv_report(
        "best_model_report", metrics.best_model_report(fold_stats), "report_row"
    )

    def build_class_row(code: int):
        counts = {
            f"n_pred_{OUTCOMES[i].lower()}": metrics.cell(code, i) for i in CLASS_CODES
        }
        class_support = {"true_class": OUTCOMES[code], "support": metrics.support(code)}
        return class_support | counts | metrics.class_scores(code)

    per_class = pooled_stats.select(
        MODEL_COLUMN, stack(map(build_class_row, CLASS_CODES))
    )
    return per_class.join(
        ranking.select(MODEL_COLUMN, "accuracy_mean", "model_rank"), MODEL_COLUMN
    )


def smoke_test(
    raw_folder: str,
    outputs: Outputs,
    n_rows: int = 1_500,
    n_folds: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Smoke-test all classifiers on a sample with lightweight settings; write `smoke_metrics`."""
    matches = _matches(raw_folder, outputs)
    sample = sample_exact(
        _build_examples(matches),
        n_rows,
        seed,
        FILE_ROW_KEY,
        rough_count=matches.count(),
    )
    folds = Folds.deal(sample, n_folds, seed, FILE_ROW_KEY)
    scorers = {"accuracy": metrics.accuracy, "f1_macro": metrics.f1_macro}
    run_meta = {"n_rows": F.lit(folds.rows.count()).cast("bigint"), "n_splits": n_folds}
    summary = folds.compare(SMOKE_CLASSIFIERS, scorers)
    report = summary.select(
        MODEL_COLUMN, *alias_columns(run_meta), "accuracy_mean", "f1_macro_mean"
    )
    return outputs.csv_report("smoke_metrics", report, MODEL_COLUMN)


def forecast_with_best(
    raw_folder: str,
    outputs: Outputs,
    classifiers: Mapping[str, Classifier] = FULL_CLASSIFIERS,
) -> DataFrame:
    """Write a `ranking` of classifiers, save the best as `model`, and write its `forecasts`.

    The best classifier is refit on all usable matches, saved, and reloaded for inference. Every
    unplayed match with complete features is scored; unplayed matches do not affect training.
    """
    matches = _matches(raw_folder, outputs)
    folds = Folds.deal(_build_examples(matches), key=FILE_ROW_KEY)
    ranked = metrics.rank_models(folds.compare(classifiers))
    best_row = (
        outputs.csv_report("ranking", ranked, "model_rank")
        .orderBy("model_rank")
        .first()
    )
    best_name = best_row[MODEL_COLUMN] if best_row else min(classifiers)
    save_model(
        classifiers[best_name].fit(folds.rows, key=FILE_ROW_KEY),
        outputs.within("model"),
    )
    model = load_model(outputs.within("model"))
    model_meta = {
        MODEL_COLUMN: F.lit(best_name),
        "n_train": F.lit(folds.rows.count()).cast("bigint"),
    }
    upcoming = upcoming_features(matches, FILE_ROW_KEY).withColumns(model_meta)
    passthrough_cols = [*FILE_ROW_KEY, "kickoff", "home_team", "away_team", *model_meta]
    return outputs.table("forecasts", forecast(model, upcoming, passthrough_cols))


def _matches(raw_folder: str, outputs: Outputs) -> DataFrame:
    """Materialize the match fields to a scratch table so the raw files are parsed only once."""
    records = read_matches(
        outputs.spark, raw_folder, for_features=True, all_columns=False
    )
    return materialize(records, "matches")


def _build_examples(matches: DataFrame) -> DataFrame:
    return feature_matrix(model_table(matches, FILE_ROW_KEY), FILE_ROW_KEY)
