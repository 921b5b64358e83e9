"""DuckDB SQL equivalents of the `preparation` queries that involve no randomness."""

from matchform.columns import FEATURES
from matchform.plans.features_sql import FEATURE_CTES

_Z_SCORES = ", ".join(
    f"CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0 "
    f"ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS {name}"
    for name in FEATURES
)

STANDARDIZE = f"{FEATURE_CTES} SELECT match_id, {_Z_SCORES} FROM model"

ONE_HOT_DIVISION = f"""{FEATURE_CTES},
categories AS (
    SELECT division AS category,
           CAST(row_number() OVER (ORDER BY division NULLS LAST) - 1 AS INT) AS hot_index
    FROM model GROUP BY division)
SELECT match_id, division, CAST((SELECT count(*) FROM categories) AS INT) AS n_categories, hot_index
FROM raw_matches LEFT JOIN categories ON division IS NOT DISTINCT FROM category
"""

BALANCED_WEIGHTS = f"""{FEATURE_CTES}
SELECT match_id, label,
       count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
           AS weight
FROM model
"""
