"""Column names and defaults shared across the library."""

# Home win, draw, away win. An outcome's class code is its index in this tuple.
OUTCOMES = ("H", "D", "A")
CLASS_CODES = tuple(range(len(OUTCOMES)))
PROBABILITY_COLUMNS = ("p_h", "p_d", "p_a")

# A match is keyed either by a loader-assigned id or by its season file and row number.
MATCH_ID_KEY = ("match_id",)
FILE_ROW_KEY = ("source_file", "row_no")

# Maps season CSV headers to column names.
CSV_COLUMNS = {
    "Div": "division",
    "Date": "match_date",
    "Time": "match_time",
    "HomeTeam": "home_team",
    "AwayTeam": "away_team",
    "FTHG": "fthg",
    "FTAG": "ftag",
    "FTR": "ftr",
    "B365H": "b365h",
    "B365D": "b365d",
    "B365A": "b365a",
}
MATCH_FIELDS = tuple(CSV_COLUMNS.values())
CORE_FIELDS = (
    "division",
    "match_date",
    "home_team",
    "away_team",
    "fthg",
    "ftag",
    "ftr",
)
ODDS_COLUMNS = ("b365h", "b365d", "b365a")
CORE_HEADERS = tuple(
    header for header, name in CSV_COLUMNS.items() if name in CORE_FIELDS
)
ODDS_HEADERS = tuple(
    header for header, name in CSV_COLUMNS.items() if name in ODDS_COLUMNS
)

# Maps each rolling form column to the per-game column it averages.
FORM_MEANS = {
    "gf_roll": "goals_for",
    "ga_roll": "goals_against",
    "pts_roll": "points",
    "home_share_roll": "is_home",
}
# Maps each home-minus-away difference column to its source form column.
FORM_DIFFS = {
    "pts_diff_roll": "pts_roll",
    "gf_diff_roll": "gf_roll",
    "ga_diff_roll": "ga_roll",
}
# Maps each side of a match to its `is_home` flag.
SIDES = {"home": 1, "away": 0}
SIDE_FORM_COLUMNS = tuple(f"{side}_{mean}" for side in SIDES for mean in FORM_MEANS)

NUMERIC_ODDS_COLUMNS = ("odds_h", "odds_d", "odds_a")
IMPLIED_PROB_COLUMNS = ("imp_h", "imp_d", "imp_a")
MARKET_FEATURES = (*IMPLIED_PROB_COLUMNS, "overround")
FORM_FEATURES = (*SIDE_FORM_COLUMNS, *FORM_DIFFS)
FEATURES = (*MARKET_FEATURES, *FORM_FEATURES)
CATEGORICAL_COLUMNS = ("division",)
KEY_FEATURES = (
    *IMPLIED_PROB_COLUMNS,
    "home_pts_roll",
    "away_pts_roll",
    "pts_diff_roll",
)

# Descriptive match columns included in the model table alongside the features.
MATCH_INFO_COLUMNS = (
    "division",
    "kickoff",
    "home_team",
    "away_team",
    "fthg",
    "ftag",
    "y_ftr",
)

FORM_WINDOW = 5
N_FOLDS = 5
SEED = 42
