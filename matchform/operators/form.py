"""Team form features: rolling statistics over each team's previous games.

Teams are identified by name only, so form carries across seasons and divisions. Games are ordered
by kickoff, then home before away, then by the match key. Input matches must already have a
`kickoff` column; see `model_table.with_kickoff`.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchform.columns import FORM_DIFFS, FORM_MEANS, FORM_WINDOW, MATCH_ID_KEY, SIDES
from matchform.functions.outcomes import league_points
from matchform.functions.scoring import all_of
from matchform.operators.pruning import split_by_keys
from matchform.operators.rows import alias_columns, stack, filter_without_pushdown
from matchform.operators.skew import salted_left_join
from matchform.operators.timeline import Timeline
from matchform.sources.scratch import materialize

_RESULT_FIELDS = ("home_team", "away_team", "fthg", "ftag", "ftr")
# Width of the time buckets used to prune history for as-of lookups. Does not affect results.
_PERIOD_DAYS = 14


def is_complete() -> Column:
    """Check that kickoff, teams, score and result are non-null, as required to compute form."""
    return all_of(F.col(name).isNotNull() for name in ("kickoff", *_RESULT_FIELDS))


def filter_complete_matches(matches: DataFrame) -> DataFrame:
    """Return the matches used to compute form, whether or not their odds and result are valid."""
    played_df = matches.filter(
        all_of(F.col(name).isNotNull() for name in _RESULT_FIELDS)
    )
    return filter_without_pushdown(played_df, F.col("kickoff").isNotNull())


def get_team_names(matches: DataFrame) -> DataFrame:
    """Return one `team` row for each non-null home or away team of each match."""
    return matches.select(
        F.explode(F.array("home_team", "away_team")).alias("team")
    ).dropna()


def build_team_timeline(
    matches: DataFrame | None = None, key: Sequence[str] = MATCH_ID_KEY
) -> Timeline:
    """Build the per-team game timeline. Passing `matches` makes skew detection cheaper."""
    team_names_df = None if matches is None else get_team_names(matches)
    return Timeline(["team"], ["kickoff", -F.col("is_home")], key, team_names_df)


def to_team_games(matches: DataFrame, key: Sequence[str] = MATCH_ID_KEY) -> DataFrame:
    """Unpivot each complete match into one row per team, with that team's goals and points."""

    def build_side_columns(
        is_home: int,
        team_col: str,
        opponent_col: str,
        scored_col: str,
        conceded_col: str,
    ):
        return {
            "is_home": is_home,
            "team": F.col(team_col),
            "opponent": F.col(opponent_col),
            "goals_for": F.col(scored_col),
            "goals_against": F.col(conceded_col),
        }

    side_columns = [
        build_side_columns(SIDES["home"], "home_team", "away_team", "fthg", "ftag"),
        build_side_columns(SIDES["away"], "away_team", "home_team", "ftag", "fthg"),
    ]
    games = filter_complete_matches(matches).select(
        *key, "division", "kickoff", stack(side_columns)
    )
    return games.withColumn(
        "points", league_points(F.col("goals_for"), F.col("goals_against"))
    )


def _window_means(
    value_cols: Mapping[str, str], frame: WindowSpec
) -> dict[str, Column]:
    return {
        name: F.avg(value_col).over(frame) for name, value_col in value_cols.items()
    }


def _validate_window(window: int) -> None:
    if window < 1:
        raise ValueError(f"A window must cover at least one row, not {window}.")


def _lagged_mean_columns(
    value_cols: Mapping[str, str], window_spec: WindowSpec, window: int
) -> dict[str, Column]:
    _validate_window(window)
    frame = window_spec.rowsBetween(-window, -1)
    return {
        "n_previous": F.count("*").over(frame).cast("int"),
        **_window_means(value_cols, frame),
    }


def with_lagged_means(
    df: DataFrame,
    timeline: Timeline,
    value_cols: Mapping[str, str],
    window: int = FORM_WINDOW,
) -> DataFrame:
    """Add rolling means over up to `window` preceding rows of any timeline.

    `value_cols` maps each output column to its source column. The current row is excluded, so the
    means are null for a key's first row. `n_previous` is the number of rows in the frame.
    """
    return timeline.look_back(
        df,
        window,
        lambda window_spec: _lagged_mean_columns(value_cols, window_spec, window),
    )


def compute_team_form(
    matches: DataFrame, key: Sequence[str] = MATCH_ID_KEY, window: int = FORM_WINDOW
) -> DataFrame:
    """Return one row per team and game, with the team's pre-match form."""
    return with_lagged_means(
        to_team_games(matches, key),
        build_team_timeline(matches, key),
        FORM_MEANS,
        window,
    )


def windowed_column_name(name: str, window: int) -> str:
    """Suffix a form column name with its window size, for tables with multiple window sizes."""
    return f"{name}_{window}"


def compute_team_form_windows(
    matches: DataFrame, windows: Sequence[int], key: Sequence[str] = MATCH_ID_KEY
) -> DataFrame:
    """Compute team form for multiple window sizes in one sort; see `windowed_column_name`.

    Goals and points are integers, so a window's sum is exactly the difference of two running totals.
    The cost is independent of window size, whereas Spark re-aggregates a sliding frame for every row.
    """
    _validate_window(min(windows))

    def build_lagged_columns(window_spec: WindowSpec, window: int) -> dict[str, Column]:
        def running_total(value_col: str, lag: int) -> Column:
            frame = window_spec.rowsBetween(Window.unboundedPreceding, -lag)
            return F.coalesce(F.sum(value_col).over(frame), F.lit(0))

        n_previous = F.least(F.row_number().over(window_spec) - 1, F.lit(window))
        means = {
            name: F.try_divide(
                running_total(value_col, 1) - running_total(value_col, window + 1),
                n_previous,
            )
            for name, value_col in FORM_MEANS.items()
        }
        return {"n_previous": n_previous, **means}

    def build_form_columns(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            windowed_column_name(name, window): column
            for window in windows
            for name, column in build_lagged_columns(window_spec, window).items()
        }

    return build_team_timeline(matches, key).look_back(
        to_team_games(matches, key), max(windows), build_form_columns
    )


def collect_recent_games(
    matches: DataFrame,
    key: Sequence[str] = MATCH_ID_KEY,
    window: int = FORM_WINDOW,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return each team's `n_games` and last `window` games as the array `recent`, oldest first.

    `earlier` is a previous result of this function for other games of the same teams. It is merged
    in regardless of which games came first, allowing incremental updates without the full history.
    """
    games = to_team_games(matches, key)
    timeline = build_team_timeline(matches, key)
    game_cols = ["kickoff", *key, "division", *FORM_MEANS.values()]
    candidates_df = games.select("team", *game_cols)
    counts_df = games.select("team", F.lit(1).alias("n_games"))
    if earlier is not None:
        candidates_df = candidates_df.unionByName(
            earlier.select("team", F.inline("recent"))
        )
        counts_df = counts_df.unionByName(earlier.select("team", "n_games"))
    sortable_game = F.struct(
        timeline.place().alias("place"), F.struct(*game_cols).alias("game")
    )
    return (
        timeline.last(candidates_df, window)
        .groupBy("team")
        .agg(F.sort_array(F.collect_list(sortable_game))["game"].alias("recent"))
        .join(counts_df.groupBy("team").agg(F.sum("n_games").alias("n_games")), "team")
    )


def with_current_form(recent_games_df: DataFrame) -> DataFrame:
    """Add each team's form ahead of its next match to the output of `collect_recent_games`."""

    def recent_mean(field: str) -> Column:
        return F.aggregate(
            f"recent.{field}", F.lit(0.0), lambda acc, x: acc + x
        ) / F.size("recent")

    last_game = F.element_at("recent", -1)
    return recent_games_df.select(
        "*",
        last_game["kickoff"].alias("last_kickoff"),
        last_game["division"].alias("last_division"),
        *alias_columns(
            {name: recent_mean(field) for name, field in FORM_MEANS.items()}
        ),
    )


def build_form_history(
    matches: DataFrame, key: Sequence[str] = MATCH_ID_KEY, window: int = FORM_WINDOW
) -> DataFrame:
    """Build the history of each team's post-match `form`, for lookups by `form_as_of`.

    A row is stale after its `superseded_at`. A null there does not guarantee the row is current.
    """

    def build_history_columns(window_spec: WindowSpec) -> dict[str, Column]:
        means = _window_means(FORM_MEANS, window_spec.rowsBetween(1 - window, 0))
        return {
            "form": F.struct(*alias_columns(means)),
            "superseded_at": F.lead("kickoff").over(window_spec),
        }

    history = build_team_timeline(matches, key).look_back(
        to_team_games(matches, key), window, build_history_columns
    )
    return history.select("team", "kickoff", "is_home", *key, "form", "superseded_at")


def _get_relevant_history(lookups: DataFrame, history: DataFrame) -> DataFrame:
    """Prune `build_form_history` output to rows that may match the `team` and `kickoff` lookups.

    Most rows are superseded by the end of the next time bucket, so they are only needed if their
    team has a lookup in the same or the next bucket. Pruning does not shuffle the history.
    """

    def time_bucket(timestamp_col: str) -> Column:
        return F.floor(F.unix_date(F.col(timestamp_col).cast("date")) / _PERIOD_DAYS)

    bucket = time_bucket("kickoff")
    wildcard = F.lit(None).cast("bigint")
    lookup_hashes = F.array(
        *(F.xxhash64("team", candidate) for candidate in (bucket, bucket - 1, wildcard))
    )
    lookup_hashes_df = lookups.select(F.explode(lookup_hashes).alias("_slot"))
    history_hash = F.xxhash64(
        "team",
        F.when(time_bucket("superseded_at") <= bucket + 1, bucket).otherwise(wildcard),
    )
    effective_df = history.filter(~F.col("superseded_at").eqNullSafe(F.col("kickoff")))
    pruned_df, _ = split_by_keys(
        effective_df.withColumn("_slot", history_hash), lookup_hashes_df, "_slot"
    )
    return pruned_df.drop("_slot", "superseded_at")


def form_as_of(
    lookups: DataFrame,
    history: DataFrame,
    lookup_key: Sequence[str] = MATCH_ID_KEY,
    history_key: Sequence[str] = MATCH_ID_KEY,
) -> DataFrame:
    """As-of join rows of `team`, `kickoff` and `is_home` to the form from strictly earlier games.

    Lookups are unioned with the history, sorted before games with the same kickoff and
    forward-filled. This avoids joining each lookup to all of a team's games and reads `history` once.
    """
    timeline = Timeline(
        key=["team"],
        order=["kickoff", "is_game", -F.col("is_home")],
        identity=list(dict.fromkeys([*history_key, *lookup_key])),
    )
    combined_df = lookups.withColumn("is_game", F.lit(False)).unionByName(
        _get_relevant_history(lookups, history).withColumn("is_game", F.lit(True)),
        allowMissingColumns=True,
    )
    filled_df = timeline.fill_forward(materialize(combined_df, "form-lookups"), "form")
    return filled_df.filter(~F.col("is_game")).select(*lookups.columns, "form.*")


def pivot_form_by_side(
    form_df: DataFrame,
    key: Sequence[str] = MATCH_ID_KEY,
    mean_cols: Collection[str] = FORM_MEANS,
) -> DataFrame:
    """Pivot each match's two team rows into one row with `home_*` and `away_*` form columns."""
    agg_exprs = {
        f"{side}_{name}": F.max(F.when(F.col("is_home") == is_home, F.col(name)))
        for side, is_home in SIDES.items()
        for name in mean_cols
    }
    return form_df.groupBy(*key).agg(*alias_columns(agg_exprs))


def with_form_gaps(
    matches: DataFrame, diff_cols: Mapping[str, str] = FORM_DIFFS
) -> DataFrame:
    """Add the home-minus-away differences in points, goals scored and goals conceded."""
    return matches.withColumns(
        {
            diff_col: F.col(f"home_{name}") - F.col(f"away_{name}")
            for diff_col, name in diff_cols.items()
        }
    )


def join_side_form_by_key(
    matches: DataFrame, form_df: DataFrame, side: str
) -> DataFrame:
    """Join an external form table to one side of each match on division, kickoff and team.

    Use this for form tables whose IDs differ from the match IDs. The natural key is not guaranteed
    to be unique, so a match appears once per candidate, identified by `<side>_from_id` and
    `<side>_from_is_home`. The model table joins on ID instead and never fans out.
    """
    candidates_df = form_df.select(
        "division",
        "kickoff",
        F.col("team").alias(f"{side}_team"),
        F.col("match_id").alias(f"{side}_from_id"),
        F.col("is_home").alias(f"{side}_from_is_home"),
        *(F.col(name).alias(f"{side}_{name}") for name in FORM_MEANS),
    )
    natural_key = ["division", "kickoff", f"{side}_team"]
    return salted_left_join(matches, candidates_df, natural_key, F.col("match_id"))
