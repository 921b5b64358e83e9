"""DuckDB SQL batch queries that reproduce the final tables of `streams`."""

from matchform.plans.corrections_sql import LATEST_UPDATES
from matchform.plans.evaluation_sql import SCORED_CTES
from matchform.plans.features_sql import (
    CURRENT_TEAM_FORM,
    MODEL_TABLE,
    FEATURE_CTES,
    parsed_sql,
)

STREAM_UPSERT_MATCHES = LATEST_UPDATES

STREAM_CLOSING_ODDS = f"""
SELECT match_id, sent_at AS closed_at, first(imp_h) OVER in_order AS open_h,
       first(imp_d) OVER in_order AS open_d, first(imp_a) OVER in_order AS open_a,
       imp_h, imp_d, imp_a, overround
FROM ({parsed_sql("match_updates")})
WHERE overround IS NOT NULL AND sent_at < kickoff
WINDOW in_order AS (PARTITION BY match_id ORDER BY sent_at, update_id)
QUALIFY row_number() OVER in_order = count(*) OVER (PARTITION BY match_id)
"""

STREAM_TEAM_FORM = f"SELECT * EXCLUDE (last_division) FROM ({CURRENT_TEAM_FORM})"

STREAM_MODEL_TABLE = MODEL_TABLE

STREAM_CLASS_BALANCE = f"""{FEATURE_CTES}
SELECT CAST(date_trunc('week', kickoff) AS DATE) AS week_start, count(*) AS n_matches,
       avg(CAST(label = 0 AS INT)) AS share_h, avg(CAST(label = 1 AS INT)) AS share_d,
       avg(CAST(label = 2 AS INT)) AS share_a
FROM parsed WHERE kickoff IS NOT NULL AND label IS NOT NULL GROUP BY ALL
"""

STREAM_FORECAST_SCORES = f"""{SCORED_CTES}
SELECT model_name, CAST(date_trunc('month', issued_at) AS DATE) AS month_start,
       count(*) AS n_scored, avg(CAST(prediction = label AS INT)) AS accuracy, avg(loss) AS log_loss
FROM (SELECT DISTINCT ON (forecast_id) * FROM scored) GROUP BY ALL
"""

STREAM_SETTLE_FORECASTS = f"""
SELECT DISTINCT forecast_id, update_id, model_name, match_id, prediction, label,
       prediction = label AS is_correct
FROM forecasts JOIN ({parsed_sql("match_updates")}) USING (match_id)
WHERE prediction IN (0, 1, 2) AND label IS NOT NULL
  AND sent_at BETWEEN issued_at AND issued_at + INTERVAL 7 DAY
"""
