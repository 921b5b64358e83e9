"""Build the model table: every usable match with its pre-match features.

The order of the steps matters. Form is computed from all complete matches before filtering out
those with an invalid result, invalid odds or no history. A match excluded from training therefore
still contributes to its teams' later form.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from matchform.columns import (
    CORE_FIELDS,
    FEATURES,
    FORM_DIFFS,
    FORM_MEANS,
    FORM_WINDOW,
    MATCH_ID_KEY,
    NUMERIC_ODDS_COLUMNS,
    ODDS_COLUMNS,
    SIDES,
)
from matchform.functions.outcomes import clean_result, encode_label
from matchform.functions.parsing import kickoff, whole_number
from matchform.operators import form
from matchform.operators.odds import with_implied_probabilities
from matchform.operators.rows import stack, filter_without_pushdown


def require_columns(
    available_cols: Collection[str],
    core_cols: Sequence[str] = CORE_FIELDS,
    odds: Sequence[str] = ODDS_COLUMNS,
) -> None:
    """Raise `ValueError` if any core or odds column is missing, without reading any data."""
    if missing := sorted(name for name in core_cols if name not in available_cols):
        raise ValueError(f"The matches lack required columns: {', '.join(missing)}")
    if missing := sorted(name for name in odds if name not in available_cols):
        raise ValueError(f"The matches lack odds columns: {', '.join(missing)}")


def with_kickoff(matches: DataFrame) -> DataFrame:
    """Add `kickoff`. The time defaults to midnight only if the `match_time` column is absent."""
    match_time = F.col("match_time") if "match_time" in matches.columns else None
    return matches.withColumn("kickoff", kickoff(F.col("match_date"), match_time))


def with_label(matches: DataFrame) -> DataFrame:
    """Add the cleaned result `y_ftr` and its class code `label`, both null for an invalid result."""
    cleaned_df = matches.withColumn("y_ftr", clean_result(F.col("ftr")))
    return cleaned_df.withColumn("label", encode_label(F.col("y_ftr")))


def filter_labelled_matches(matches: DataFrame) -> DataFrame:
    """Return the matches with a valid result, adding `y_ftr` and `label`."""
    results_df = matches.filter(F.col("ftr").isNotNull())
    return filter_without_pushdown(with_label(results_df), F.col("label").isNotNull())


def parse_matches(matches: DataFrame, odds: Sequence[str] = ODDS_COLUMNS) -> DataFrame:
    """Validate required columns and add the row-level kickoff, result and market features."""
    require_columns(matches.columns, odds=odds)
    return _with_market_features(_with_result(matches), odds)


def with_goals(matches: DataFrame) -> DataFrame:
    """Parse the goal columns as integers where needed. Non-integer values become null."""
    parsed_goals = {
        name: whole_number(F.col(name).cast("string"))
        for name in ("fthg", "ftag")
        if not isinstance(matches.schema[name].dataType, IntegerType)
    }
    return matches.withColumns(parsed_goals)


def _with_result(matches: DataFrame) -> DataFrame:
    return with_kickoff(with_goals(matches)).withColumn(
        "y_ftr", clean_result(F.col("ftr"))
    )


def _with_market_features(matches: DataFrame, odds: Sequence[str]) -> DataFrame:
    return with_implied_probabilities(matches, odds).drop(*NUMERIC_ODDS_COLUMNS)


def _has_result_and_odds() -> Column:
    return F.col("y_ftr").isNotNull() & F.col("overround").isNotNull()


def _has_history() -> Column:
    return F.col("home_pts_roll").isNotNull() & F.col("away_pts_roll").isNotNull()


def is_usable() -> Column:
    """Return a predicate for the rows of `with_features` that belong in the model table."""
    return _has_result_and_odds() & _has_history()


def _compute_side_form(
    parsed_df: DataFrame, key: Sequence[str], window: int
) -> DataFrame:
    return form.with_form_gaps(
        form.pivot_form_by_side(form.compute_team_form(parsed_df, key, window), key)
    )


def _join_side_form(
    matches: DataFrame, side_form: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    # Use a sort-merge join: both inputs have one row per match, so neither is worth broadcasting,
    # and the form is already partitioned by the join key.
    return matches.join(side_form.hint("merge"), list(key), how)


def with_features(
    matches: DataFrame,
    key: Sequence[str] = MATCH_ID_KEY,
    window: int = FORM_WINDOW,
    odds: Sequence[str] = ODDS_COLUMNS,
) -> DataFrame:
    """Add the fifteen features to every match, usable or not. Unavailable features are null."""
    require_columns(matches.columns, odds=odds)
    results_df = _with_result(matches)
    return _with_market_features(
        _join_side_form(
            results_df, _compute_side_form(results_df, key, window), key, "left"
        ),
        odds,
    )


def model_table(
    matches: DataFrame,
    key: Sequence[str] = MATCH_ID_KEY,
    window: int = FORM_WINDOW,
    odds: Sequence[str] = ODDS_COLUMNS,
) -> DataFrame:
    """Return usable matches with their input columns, `kickoff`, `y_ftr` and the fifteen features.

    A match is usable if it is complete, its result is valid, its odds yield implied probabilities
    and both teams have played before. `key` must be unique and non-null; it also breaks ties
    between games with the same kickoff.
    """
    parsed_df = parse_matches(matches, odds)
    side_form = _compute_side_form(parsed_df, key, window).filter(_has_history())
    return _join_side_form(
        filter_without_pushdown(parsed_df, _has_result_and_odds()), side_form, key
    )


def model_table_windows(
    matches: DataFrame, windows: Sequence[int], key: Sequence[str] = MATCH_ID_KEY
) -> DataFrame:
    """Build the model table with form features per window size; see `form.windowed_column_name`."""
    parsed_df = parse_matches(matches)
    mean_cols = [
        form.windowed_column_name(name, window)
        for window in windows
        for name in FORM_MEANS
    ]
    diff_cols = {
        form.windowed_column_name(diff_col, window): form.windowed_column_name(
            name, window
        )
        for window in windows
        for diff_col, name in FORM_DIFFS.items()
    }
    pivoted_df = form.pivot_form_by_side(
        form.compute_team_form_windows(parsed_df, windows, key), key, mean_cols
    )
    side_form = form.with_form_gaps(pivoted_df.dropna(), diff_cols)
    return _join_side_form(
        filter_without_pushdown(parsed_df, _has_result_and_odds()), side_form, key
    )


def feature_matrix(
    df: DataFrame,
    keep: Sequence[str] = MATCH_ID_KEY,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Select the `keep` columns, the model inputs and the encoded label from the model table.

    An allowlist prevents target leakage from a match's own goals and statistics, regardless of
    which other columns the source files contain.
    """
    return df.select(
        *keep, *features, "division", encode_label(F.col("y_ftr")).alias("label")
    )


def filter_fixtures(matches: DataFrame) -> DataFrame:
    """Return the parsed matches that have a kickoff and both teams but no score yet."""
    unplayed_df = matches.filter(
        F.col("home_team").isNotNull()
        & F.col("away_team").isNotNull()
        & F.col("fthg").isNull()
        & F.col("ftag").isNull()
    )
    return filter_without_pushdown(
        parse_matches(unplayed_df), F.col("kickoff").isNotNull()
    )


def fixture_features(
    fixtures: DataFrame,
    history: DataFrame,
    key: Sequence[str] = MATCH_ID_KEY,
    history_key: Sequence[str] = MATCH_ID_KEY,
) -> DataFrame:
    """Add the model table's form features to `filter_fixtures` rows, from `form.build_form_history`."""
    side_columns = (
        {"is_home": is_home, "team": F.col(f"{side}_team")}
        for side, is_home in SIDES.items()
    )
    lookups = fixtures.select(*key, "kickoff", stack(side_columns))
    form_df = form.form_as_of(lookups, history, key, history_key)
    return _join_side_form(
        fixtures, form.with_form_gaps(form.pivot_form_by_side(form_df, key)), key
    )
