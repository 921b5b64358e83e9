"""Queries that build pre-match features from loaded matches, step by step and end to end."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.columns import (
    FEATURES,
    FORM_MEANS,
    MARKET_FEATURES,
    MATCH_INFO_COLUMNS,
    NUMERIC_ODDS_COLUMNS,
    SIDE_FORM_COLUMNS,
    SIDES,
)
from matchform.functions.parsing import finite_or_null
from matchform.jobs.forecasting import upcoming_features
from matchform.operators import form, odds, ratings
from matchform.operators import model_table as builder
from matchform.operators.rows import stack
from matchform.operators.timeline import Timeline
from matchform.sources import tables
from matchform.sources.outputs import Outputs
from matchform.sources.scratch import materialize

MODEL_TABLE_COLUMNS = ("match_id", "source_file", *MATCH_INFO_COLUMNS, *FEATURES)

_GAME_KEY = ("match_id", "is_home")


def model_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the model table: every usable match with both teams' form and the market features.

    The written table also keeps every other input column.
    """
    model_df = builder.model_table(tables.raw_matches(spark, data_dir))
    return (
        Outputs.at(spark, output_dir)
        .table("model_table", model_df)
        .select(*MODEL_TABLE_COLUMNS)
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model inputs: only data known before kickoff, plus the encoded label."""
    return builder.feature_matrix(
        builder.model_table(tables.raw_matches(spark, data_dir))
    )


def fixture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same features for unplayed matches, from games strictly before their kickoff."""
    upcoming = upcoming_features(tables.raw_matches(spark, data_dir))
    return upcoming.select(
        "match_id", "division", "kickoff", "home_team", "away_team", *FEATURES
    )


def validate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the required columns exist, and return every match with its strings parsed."""
    parsed = builder.parse_matches(tables.raw_matches(spark, data_dir))
    return parsed.select(
        "match_id", "source_file", *MATCH_INFO_COLUMNS, *MARKET_FEATURES
    )


def parse_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse day-first date and time strings into a timestamp, or null if either is invalid."""
    return _load_matches_with_kickoff(spark, data_dir).select("match_id", "kickoff")


def implied_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the odds and compute normalized implied probabilities and the bookmaker's overround."""
    odds_df = odds.with_implied_probabilities(tables.raw_matches(spark, data_dir))
    return odds_df.select("match_id", *NUMERIC_ODDS_COLUMNS, *MARKET_FEATURES)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the results, keep the valid ones, and encode H, D and A as 0, 1 and 2."""
    labelled = builder.filter_labelled_matches(tables.raw_matches(spark, data_dir))
    return labelled.select("match_id", "y_ftr", "label")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the matches that count towards form: those with kickoff, teams, score and result."""
    complete = form.filter_complete_matches(_load_matches_with_kickoff(spark, data_dir))
    team_and_score_cols = ("home_team", "away_team", "fthg", "ftag", "ftr")
    return complete.select("match_id", "division", "kickoff", *team_and_score_cols)


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each complete match into one row per team, with goals and points."""
    games = form.to_team_games(_load_matches_with_kickoff(spark, data_dir))
    team_cols = ("team", "opponent", "goals_for", "goals_against", "points")
    return games.select(*_GAME_KEY, "division", "kickoff", *team_cols)


def team_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each team's games by kickoff, then home before away, then by match."""
    matches = _load_matches_with_kickoff(spark, data_dir)
    numbered = form.build_team_timeline(matches).number(
        form.to_team_games(matches), "game_no"
    )
    return numbered.select(*_GAME_KEY, "team", "kickoff", "game_no")


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's mean goals, points and home game share over its previous five games."""
    return form.compute_team_form(_load_matches_with_kickoff(spark, data_dir)).select(
        *_GAME_KEY, "team", "kickoff", *FORM_MEANS
    )


def team_form_windows(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = (3, 10, 38)
) -> DataFrame:
    """Compute each team's form over several window sizes, from a few games to a whole season."""

    def build_window_columns(window_size: int):
        metric_names = ("n_previous", *FORM_MEANS)
        metric_cols = {
            name: F.col(form.windowed_column_name(name, window_size))
            for name in metric_names
        }
        return {"window_size": window_size, "team": F.col("team"), **metric_cols}

    wide_df = form.compute_team_form_windows(
        _load_matches_with_kickoff(spark, data_dir), windows
    )
    return wide_df.select(*_GAME_KEY, stack(map(build_window_columns, windows)))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' Elo ratings at the start of the match's month, and the expected score."""
    return ratings.with_ratings(
        builder.with_kickoff(tables.raw_matches(spark, data_dir))
    )


def current_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's current form, ahead of its next match."""
    return form.with_current_form(
        form.collect_recent_games(_load_matches_with_kickoff(spark, data_dir))
    ).drop("recent")


def side_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the home and away teams' form into one row per complete match."""
    return form.with_form_gaps(
        form.pivot_form_by_side(
            form.compute_team_form(_load_matches_with_kickoff(spark, data_dir))
        )
    )


def attach_form_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a stored form table to both sides of each match by division, kickoff and team.

    Duplicate join keys cause fan-out: a match that was loaded twice produces eight rows.
    """
    return _join_form_by_key(spark, data_dir, list(SIDES))


def attach_home_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a stored form table to each match's home side by division, kickoff and team."""
    return _join_form_by_key(spark, data_dir, ["home"])


def attach_away_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a stored form table to each match's away side by division, kickoff and team."""
    return _join_form_by_key(spark, data_dir, ["away"])


def user_event_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the lagged mean to event data: average `value` over a user's previous five events."""
    events = tables.read_table(spark, data_dir, "events").select(
        "event_id",
        "user_id",
        "ts",
        finite_or_null(F.col("value")).alias("value"),
        # File path and row index distinguish exact duplicates, so they can be split across slices.
        F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("copy"),
    )
    timeline = Timeline(
        ["user_id"], ["ts", "event_id", F.col("value").isNull(), "value"], ["copy"]
    )
    valid_events = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    rolling_means = form.with_lagged_means(
        valid_events, timeline, {"value_roll": "value"}
    )
    return rolling_means.select("event_id", "user_id", "n_previous", "value_roll")


def _load_matches_with_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return builder.with_kickoff(tables.raw_matches(spark, data_dir))


def _join_form_by_key(
    spark: SparkSession, data_dir: str, sides: Sequence[str]
) -> DataFrame:
    matches = _load_matches_with_kickoff(spark, data_dir)
    form_df = form.compute_team_form(matches).select(
        *_GAME_KEY, "division", "kickoff", "team", *FORM_MEANS
    )
    stored_form = materialize(form_df, "form")
    joined = form.filter_complete_matches(matches)
    for side in sides:
        joined = form.join_side_form_by_key(joined, stored_form, side)
    lineage_cols = (
        f"{side}_from_{suffix}" for side in sides for suffix in ("id", "is_home")
    )
    return joined.select(
        "match_id",
        *lineage_cols,
        *(n for n in SIDE_FORM_COLUMNS if n in joined.columns),
    )
