"""DuckDB SQL equivalents of the `features` queries, defined over the input tables."""

from matchform.columns import FEATURES, FORM_DIFFS, FORM_MEANS, SIDES

_FEATURE_LIST = ", ".join(FEATURES)
_ASCII_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]*"
_UNICODE_WHITESPACE_PATTERN = r"[\t\n\x0B\f\r\x85\pZ]"


def _parse_number_sql(column: str) -> str:
    pattern = rf"^{_ASCII_WHITESPACE_PATTERN}([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){_ASCII_WHITESPACE_PATTERN}$"
    number = f"TRY_CAST(regexp_extract({column}, '{pattern}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def _form_means_sql(over_clause: str) -> str:
    return ", ".join(
        f"avg({column}) {over_clause} AS {name}" for name, column in FORM_MEANS.items()
    )


def _side_form_sql(*sides: str) -> str:
    return ", ".join(
        f"{side}.{name} AS {side}_{name}" for side in sides for name in FORM_MEANS
    )


def with_market_sql(source: str) -> str:
    """Build SQL adding overround and implied probabilities from `odds_h`, `odds_d` and `odds_a`."""
    return f"""
    SELECT * EXCLUDE (total),
           CASE WHEN total <> 0 AND isfinite(total) THEN total END AS overround,
           1 / odds_h / overround AS imp_h,
           1 / odds_d / overround AS imp_d,
           1 / odds_a / overround AS imp_a
    FROM (SELECT *, 1 / nullif(odds_h, 0) + 1 / nullif(odds_d, 0) + 1 / nullif(odds_a, 0) AS total
          FROM {source})
    """


def parsed_sql(source: str) -> str:
    """Build SQL deriving kickoff, normalized result, label, numeric odds and probabilities."""
    return with_market_sql(rf"""(
    WITH pieces AS (
        SELECT *,
               regexp_extract(match_date, '^{_ASCII_WHITESPACE_PATTERN}(\d\d?)/(\d\d?)/(\d\d|\d{{4}}){_ASCII_WHITESPACE_PATTERN}$',
                              ['d', 'm', 'y']) AS dmy,
               regexp_extract(match_time, '^{_ASCII_WHITESPACE_PATTERN}(\d\d?):(\d\d){_ASCII_WHITESPACE_PATTERN}$', ['h', 'm']) AS hm,
               TRY_CAST(dmy['y'] AS INT) + CASE WHEN length(dmy['y']) = 4 THEN 0
                                                WHEN dmy['y'] >= '69' THEN 1900
                                                ELSE 2000 END AS full_year,
               upper(regexp_replace(ftr, '^{_UNICODE_WHITESPACE_PATTERN}+|{_UNICODE_WHITESPACE_PATTERN}+$', '', 'g')) AS letter
        FROM {source})
    SELECT * EXCLUDE (dmy, hm, full_year, letter),
           CASE WHEN full_year BETWEEN 1678 AND 2261 AND TRY_CAST(hm.h AS INT) < 24 THEN
               try_strptime(concat_ws(' ', full_year, dmy.m, dmy.d, hm.h, hm.m), '%Y %m %d %H %M')
           END AS kickoff,
           CASE WHEN letter IN ('H', 'D', 'A') THEN letter END AS y_ftr,
           CASE letter WHEN 'H' THEN 0 WHEN 'D' THEN 1 WHEN 'A' THEN 2 END AS label,
           {_parse_number_sql("b365h")} AS odds_h, {_parse_number_sql("b365d")} AS odds_d, {_parse_number_sql("b365a")} AS odds_a
    FROM pieces)""")


def feature_ctes_sql(source: str = "raw_matches") -> str:
    """Build a `WITH` clause defining the `parsed`, `complete`, `games`, `form` and `model` CTEs."""
    return f"""
    WITH parsed AS MATERIALIZED ({parsed_sql(source)}),
    complete AS (
        SELECT * FROM parsed
        WHERE kickoff IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
          AND fthg IS NOT NULL AND ftag IS NOT NULL AND ftr IS NOT NULL),
    games AS (
        SELECT *,
               CASE WHEN goals_for > goals_against THEN 3
                    WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points,
               row_number() OVER (PARTITION BY team ORDER BY kickoff, is_home DESC, match_id)
                   AS game_no
        FROM (SELECT match_id, 1 AS is_home, division, kickoff, home_team AS team,
                     away_team AS opponent, fthg AS goals_for, ftag AS goals_against
              FROM complete
              UNION ALL
              SELECT match_id, 0, division, kickoff, away_team, home_team, ftag, fthg
              FROM complete)),
    form AS MATERIALIZED (
        SELECT *, {_form_means_sql("OVER previous")} FROM games
        WINDOW previous AS
            (PARTITION BY team ORDER BY game_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
    sides AS (
        SELECT home.match_id, {_SIDE_FEATURE_LIST} FROM form home
        JOIN form away ON home.match_id = away.match_id AND home.is_home = 1 AND away.is_home = 0),
    model AS MATERIALIZED (
        SELECT * FROM complete JOIN sides USING (match_id)
        WHERE y_ftr IS NOT NULL AND overround IS NOT NULL AND pts_diff_roll IS NOT NULL)
    """


def _join_form_sql(*sides: str) -> str:
    source_columns = (
        f"{side}.match_id AS {side}_from_id, {side}.is_home AS {side}_from_is_home"
        for side in sides
    )
    joins = (
        f"LEFT JOIN form {side} ON {side}.division IS NOT DISTINCT FROM m.division "
        f"AND {side}.kickoff = m.kickoff AND {side}.team = m.{side}_team"
        for side in sides
    )
    return f"""{FEATURE_CTES}
    SELECT m.match_id, {", ".join(source_columns)}, {_side_form_sql(*sides)} FROM complete m {" ".join(joins)}
    """


_GAPS = ", ".join(
    f"home.{name} - away.{name} AS {diff_name}"
    for diff_name, name in FORM_DIFFS.items()
)
_SIDE_FEATURE_LIST = f"{_side_form_sql(*SIDES)}, {_GAPS}"

FEATURE_CTES = feature_ctes_sql()

MODEL_TABLE = f"""{FEATURE_CTES}
SELECT match_id, source_file, division, kickoff, home_team, away_team, fthg, ftag, y_ftr,
       {_FEATURE_LIST}
FROM model
"""

FEATURE_MATRIX = (
    f"{FEATURE_CTES} SELECT match_id, {_FEATURE_LIST}, division, label FROM model"
)

FIXTURE_FEATURES = f"""{FEATURE_CTES},
fixtures AS (
    SELECT * FROM parsed
    WHERE kickoff IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
      AND fthg IS NULL AND ftag IS NULL),
moments AS (
    SELECT home_team AS team, kickoff FROM fixtures UNION SELECT away_team, kickoff FROM fixtures),
form_before AS (
    SELECT team, moment, {_form_means_sql("")}
    FROM (SELECT games.*, moments.kickoff AS moment
          FROM moments JOIN games ON games.team = moments.team AND games.kickoff < moments.kickoff
          QUALIFY row_number() OVER (PARTITION BY games.team, moment ORDER BY game_no DESC) <= 5)
    GROUP BY ALL)
SELECT match_id, division, kickoff, home_team, away_team, imp_h, imp_d, imp_a, overround,
       {_SIDE_FEATURE_LIST}
FROM fixtures
LEFT JOIN form_before home ON home.team = home_team AND home.moment = kickoff
LEFT JOIN form_before away ON away.team = away_team AND away.moment = kickoff
"""

VALIDATE_MATCHES = f"""{FEATURE_CTES}
SELECT match_id, source_file, division, kickoff, home_team, away_team, fthg, ftag, y_ftr,
       imp_h, imp_d, imp_a, overround
FROM parsed
"""

PARSE_KICKOFF = f"{FEATURE_CTES} SELECT match_id, kickoff FROM parsed"

IMPLIED_PROBS = f"""{FEATURE_CTES}
SELECT match_id, odds_h, odds_d, odds_a, imp_h, imp_d, imp_a, overround FROM parsed
"""

ENCODE_LABELS = (
    f"{FEATURE_CTES} SELECT match_id, y_ftr, label FROM parsed WHERE label IS NOT NULL"
)

DROP_INCOMPLETE = f"""{FEATURE_CTES}
SELECT match_id, division, kickoff, home_team, away_team, fthg, ftag, ftr FROM complete
"""

TEAM_GAMES = f"{FEATURE_CTES} SELECT * EXCLUDE (game_no) FROM games"

TEAM_TIMELINE = (
    f"{FEATURE_CTES} SELECT match_id, is_home, team, kickoff, game_no FROM games"
)

TEAM_FORM = f"{FEATURE_CTES} SELECT match_id, is_home, team, kickoff, {', '.join(FORM_MEANS)} FROM form"

TEAM_FORM_WINDOWS = f"""{FEATURE_CTES}
SELECT match_id, is_home, window_size, team, CAST(count(*) OVER previous AS INT) AS n_previous,
       {_form_means_sql("OVER previous")}
FROM (SELECT *, unnest([3, 10, 38]) AS window_size FROM games)
WINDOW previous AS (PARTITION BY team, window_size ORDER BY game_no
                    ROWS BETWEEN window_size PRECEDING AND 1 PRECEDING)
"""

CURRENT_TEAM_FORM = f"""{FEATURE_CTES}
SELECT team, max(game_no) AS n_games, max(kickoff) AS last_kickoff,
       last(division ORDER BY game_no) AS last_division, {_form_means_sql("")}
FROM (SELECT * FROM games QUALIFY game_no > max(game_no) OVER (PARTITION BY team) - 5)
GROUP BY team
"""

SIDE_FEATURES = f"{FEATURE_CTES} SELECT * FROM sides"

ATTACH_FORM_BY_KEY = _join_form_sql(*SIDES)

ATTACH_HOME_FORM = _join_form_sql("home")

ATTACH_AWAY_FORM = _join_form_sql("away")

USER_EVENT_FORM = """
SELECT event_id, user_id, CAST(count(*) OVER previous AS INT) AS n_previous,
       avg(amount) OVER previous AS value_roll
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS amount FROM events)
WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW previous AS (PARTITION BY user_id ORDER BY ts, event_id, amount NULLS LAST
                    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""
