"""Evaluation of forecasts from models, baseline rules and bookmakers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.columns import (
    CLASS_CODES,
    IMPLIED_PROB_COLUMNS,
    MARKET_FEATURES,
    PROBABILITY_COLUMNS,
)
from matchform.functions.outcomes import decode_label, argmax_class
from matchform.functions.scoring import (
    all_of,
    equal_width_bin,
    has_probabilities,
    log_loss,
)
from matchform.operators.metrics import MODEL_COLUMN
from matchform.operators.model_table import filter_labelled_matches
from matchform.operators.odds import filter_valid_odds
from matchform.operators.rows import alias_columns, stack

# Points-per-game difference above which the form rule predicts a win rather than a draw.
_FORM_DIFF_THRESHOLD = 0.33


def filter_valid_predictions(forecasts: DataFrame) -> DataFrame:
    return forecasts.filter(F.col("prediction").isin(*CLASS_CODES))


def join_forecasts_to_results(
    forecasts: DataFrame, matches: DataFrame, match_columns: Sequence[str] = ()
) -> DataFrame:
    """Inner-join forecasts that predict a valid class to their match results, adding `label`.

    The join key is unique in `matches`, so adaptive query execution can split the skewed partition
    when one match has many forecasts.
    """
    results_df = filter_labelled_matches(matches).select(
        "match_id", "label", *match_columns
    )
    return filter_valid_predictions(forecasts).join(results_df, "match_id")


def compute_calibration(
    df: DataFrame,
    prob_cols: Sequence[str] = PROBABILITY_COLUMNS,
    by: Sequence[str] = (),
    n_bins: int = 10,
) -> DataFrame:
    """Compute each outcome's observed frequency in `label` per predicted probability bin."""
    exploded_df = df.select(
        *by, "label", F.posexplode(F.array(*prob_cols)).alias("outcome", "p")
    )
    return (
        exploded_df.groupBy(
            *by, "outcome", equal_width_bin(F.col("p"), 0, 1, n_bins).alias("bin_no")
        )
        .agg(
            F.count("*").alias("n_scored"),
            F.avg("p").alias("mean_probability"),
            F.avg((F.col("label") == F.col("outcome")).cast("int")).alias(
                "observed_share"
            ),
        )
        .withColumn("outcome", decode_label(F.col("outcome")))
    )


def filter_valid_probabilities(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts whose probabilities are all in [0, 1]."""
    return forecasts.filter(
        all_of(F.col(name).between(0, 1) for name in PROBABILITY_COLUMNS)
    )


def predict_with_rules(examples: DataFrame) -> DataFrame:
    """Predict each feature matrix row with three untrained baselines, identified by `rule_name`.

    `market` uses the implied probabilities, `form` predicts a win for the team in clearly better
    form, and `home` predicts a home win with probability 1.
    """
    home, draw, away = CLASS_CODES
    form_diff = F.col("pts_diff_roll")
    form_prediction = (
        F.when(form_diff > _FORM_DIFF_THRESHOLD, home)
        .when(form_diff < -_FORM_DIFF_THRESHOLD, away)
        .otherwise(draw)
    )
    rules = {
        "market": (
            argmax_class(IMPLIED_PROB_COLUMNS),
            map(F.col, IMPLIED_PROB_COLUMNS),
        ),
        "form": (
            form_prediction,
            [
                F.when(form_prediction == code, 0.5).otherwise(0.25)
                for code in CLASS_CODES
            ],
        ),
        "home": (home, [float(code == home) for code in CLASS_CODES]),
    }
    predictions = (
        {
            "rule_name": name,
            "prediction": prediction,
            **dict(zip(PROBABILITY_COLUMNS, probabilities)),
        }
        for name, (prediction, probabilities) in rules.items()
    )
    return examples.select("label", stack(predictions))


def compare_models_to_market(forecasts: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare each model with the market, using only matches where both have probabilities."""
    label = F.col("label")
    model_is_correct = F.col("prediction") == label
    market_is_correct = argmax_class(IMPLIED_PROB_COLUMNS) == label
    return (
        join_forecasts_to_results(
            forecasts.filter(has_probabilities()),
            filter_valid_odds(matches),
            IMPLIED_PROB_COLUMNS,
        )
        .groupBy(MODEL_COLUMN)
        .agg(
            F.count("*").alias("n_scored"),
            F.count_if(model_is_correct & market_is_correct).alias("n_both_right"),
            F.count_if(model_is_correct & ~market_is_correct).alias("n_only_model"),
            F.count_if(~model_is_correct & market_is_correct).alias("n_only_market"),
            F.avg(log_loss(label)).alias("model_log_loss"),
            F.avg(log_loss(label, IMPLIED_PROB_COLUMNS)).alias("market_log_loss"),
        )
    )


def compare_bookmakers(
    matches: DataFrame, bookmakers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the overround, accuracy and log loss per bookmaker and division.

    Only matches with valid odds from every bookmaker are included. `bookmakers` maps each name to
    its three odds columns.
    """
    df = filter_labelled_matches(matches)
    for name, odds_cols in bookmakers.items():
        market = F.struct(F.lit(name).alias("bookmaker"), *MARKET_FEATURES)
        df = filter_valid_odds(df, odds_cols).withColumn(f"market_{name}", market)
    label = F.col("label")
    markets = F.array(*(f"market_{name}" for name in bookmakers))
    return (
        df.select("division", label, F.inline(markets))
        .groupBy("bookmaker", "division")
        .agg(
            F.count("*").alias("n_matches"),
            F.avg("overround").alias("mean_overround"),
            F.avg((argmax_class(IMPLIED_PROB_COLUMNS) == label).cast("int")).alias(
                "accuracy"
            ),
            F.avg(log_loss(label, IMPLIED_PROB_COLUMNS)).alias("log_loss"),
        )
    )


def compute_overround_quantiles(
    matches: DataFrame, quantiles: Mapping[str, float], relative_error: float = 0.001
) -> DataFrame:
    """Approximate the named overround quantiles per division, within `relative_error` in rank."""
    percentiles = F.percentile_approx(
        "overround", list(quantiles.values()), round(1 / relative_error)
    )
    quantile_cols = {name: percentiles[i] for i, name in enumerate(quantiles)}
    return (
        filter_valid_odds(matches)
        .groupBy("division")
        .agg(*alias_columns({"n_matches": F.count("*"), **quantile_cols}))
    )
