"""DuckDB reference queries for `audits`, run over the input tables."""

from matchform.plans.features_sql import FEATURE_CTES

QUARANTINE_MATCHES = f"""{FEATURE_CTES}
SELECT match_id, source_file,
       CASE WHEN kickoff IS NULL THEN 'no_kickoff'
            WHEN home_team IS NULL OR away_team IS NULL THEN 'no_team'
            WHEN fthg IS NULL OR ftag IS NULL THEN 'no_score'
            WHEN ftr IS NULL THEN 'no_result'
            WHEN y_ftr IS NULL THEN 'bad_label'
            WHEN overround IS NULL THEN 'bad_odds'
            ELSE 'no_history' END AS reason,
       reason IN ('bad_label', 'bad_odds', 'no_history') AS feeds_form
FROM parsed ANTI JOIN model USING (match_id)
"""

SOURCE_FILE_YIELD = f"""{FEATURE_CTES}
SELECT parsed.source_file, count(*) AS n_rows, count(complete.match_id) AS n_complete,
       count(complete.y_ftr) AS n_labelled,
       count(complete.label + complete.overround) AS n_priced, count(model.match_id) AS n_usable,
       min(complete.kickoff) AS first_kickoff, max(complete.kickoff) AS last_kickoff
FROM parsed LEFT JOIN complete USING (match_id) LEFT JOIN model USING (match_id)
GROUP BY ALL
"""

DUPLICATE_MATCHES = f"""{FEATURE_CTES}
SELECT min(match_id) AS first_match_id, max(match_id) AS last_match_id,
       division, kickoff, home_team, away_team, count(*) AS n_copies,
       count(DISTINCT concat(fthg, ':', ftag)) > 1 AS scores_differ
FROM parsed
WHERE kickoff IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

RESULT_CONFLICTS = f"""{FEATURE_CTES}
SELECT match_id, source_file, fthg, ftag, y_ftr,
       CASE WHEN fthg > ftag THEN 'H' WHEN fthg = ftag THEN 'D' WHEN fthg < ftag THEN 'A' END
           AS score_result
FROM parsed WHERE y_ftr <> score_result
"""

SAME_KICKOFF_GAMES = f"""{FEATURE_CTES}
SELECT match_id, is_home, team, kickoff, count(*) OVER tied AS n_tied,
       CAST(least(game_no - min(game_no) OVER tied, 5) AS INT) AS n_leaked
FROM games
WINDOW tied AS (PARTITION BY team, kickoff)
QUALIFY n_leaked > 0
"""
