"""Data quality checks for loaded matches that are dropped from, or would distort, the model table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.columns import FORM_WINDOW, MATCH_ID_KEY
from matchform.functions.outcomes import result_from_score
from matchform.operators import form
from matchform.operators.model_table import is_usable, with_kickoff, with_label
from matchform.operators.rows import filter_without_pushdown
from matchform.operators.timeline import Timeline


def drop_reason() -> Column:
    """Return the first rule that excludes a `with_features` row from the model table, or null."""
    return (
        F.when(F.isnull("kickoff"), "no_kickoff")
        .when(F.isnull("home_team") | F.isnull("away_team"), "no_team")
        .when(F.isnull("fthg") | F.isnull("ftag"), "no_score")
        .when(F.isnull("ftr"), "no_result")
        .when(F.isnull("y_ftr"), "bad_label")
        .when(F.isnull("overround"), "bad_odds")
        .when(~is_usable(), "no_history")
    )


def get_quarantined_rows(features_df: DataFrame) -> DataFrame:
    """Return the unusable `with_features` rows, with a drop `reason` and a `feeds_form` flag."""
    annotated_df = features_df.withColumns(
        {"reason": drop_reason(), "feeds_form": form.is_complete()}
    )
    return annotated_df.filter(~is_usable())


def count_rows_by_source_file(features_df: DataFrame) -> DataFrame:
    """Count the `with_features` rows that pass each successive filter, per source file."""
    is_complete = form.is_complete()
    is_labelled = is_complete & F.col("y_ftr").isNotNull()
    complete_kickoff = F.when(is_complete, F.col("kickoff"))
    return features_df.groupBy("source_file").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_complete).alias("n_complete"),
        F.count_if(is_labelled).alias("n_labelled"),
        F.count_if(is_labelled & F.col("overround").isNotNull()).alias("n_priced"),
        F.count_if(is_usable()).alias("n_usable"),
        F.min(complete_kickoff).alias("first_kickoff"),
        F.max(complete_kickoff).alias("last_kickoff"),
    )


def find_duplicate_matches(matches: DataFrame) -> DataFrame:
    """Return one row per duplicated (division, kickoff, home team, away team) key."""

    def has_conflicting_values(goals_col: str) -> Column:
        is_partly_null = F.count(goals_col).between(1, F.count("*") - 1)
        return is_partly_null | ~F.min(goals_col).eqNullSafe(F.max(goals_col))

    with_teams_df = matches.filter(
        F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
    )
    return (
        filter_without_pushdown(
            with_kickoff(with_teams_df), F.col("kickoff").isNotNull()
        )
        .groupBy("division", "kickoff", "home_team", "away_team")
        .agg(
            F.min("match_id").alias("first_match_id"),
            F.max("match_id").alias("last_match_id"),
            F.count("*").alias("n_copies"),
            (has_conflicting_values("fthg") | has_conflicting_values("ftag")).alias(
                "scores_differ"
            ),
        )
        .filter(F.col("n_copies") > 1)
    )


def find_result_conflicts(matches: DataFrame) -> DataFrame:
    """Return matches whose valid result `y_ftr` differs from the goal-derived `score_result`."""
    expected_result = result_from_score(F.col("fthg"), F.col("ftag"))
    results_df = with_label(matches).withColumn("score_result", expected_result)
    return results_df.filter(F.col("y_ftr") != F.col("score_result"))


def find_same_kickoff_games(
    matches: DataFrame, key: Sequence[str] = MATCH_ID_KEY, window: int = FORM_WINDOW
) -> DataFrame:
    """Return games whose form features leak results from the same kickoff time.

    `n_tied` counts the team's games at that kickoff, and `n_leaked` counts those inside the window.
    """
    kickoff_timeline = Timeline(["team", "kickoff"], [-F.col("is_home")], key)
    ranked_df = kickoff_timeline.number(
        form.to_team_games(with_kickoff(matches), key), "_place", size="n_tied"
    )
    n_leaked = F.least(F.col("_place") - 1, F.lit(window)).cast("int")
    return (
        ranked_df.filter(F.col("_place") > 1)
        .withColumn("n_leaked", n_leaked)
        .drop("_place")
    )
