"""DuckDB reference queries for `corrections`, written as full rebuilds."""

from matchform.columns import FEATURES, MATCH_INFO_COLUMNS, MATCH_FIELDS
from matchform.plans.features_sql import feature_ctes_sql

_FIELDS = ", ".join(MATCH_FIELDS)

LATEST_UPDATES = f"""
SELECT match_id, update_id, sent_at, {_FIELDS} FROM match_updates
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY sent_at DESC, update_id DESC) = 1
"""

UPSERT_MATCHES = f"""
SELECT match_id, source_file, update_id, {_FIELDS}
FROM ({LATEST_UPDATES}) LEFT JOIN (SELECT match_id, source_file FROM raw_matches) USING (match_id)
UNION ALL
SELECT match_id, source_file, NULL, {_FIELDS}
FROM raw_matches ANTI JOIN match_updates USING (match_id)
"""

_CHANGE_CONDITIONS = [
    *(f"earlier.{name} IS DISTINCT FROM later.{name}" for name in MATCH_INFO_COLUMNS),
    *(f"abs(earlier.{name} - later.{name}) > 1e-9" for name in FEATURES),
]

REFRESH_MODEL_TABLE = f"""
SELECT match_id,
       CASE WHEN earlier.match_id IS NULL THEN 'added' WHEN later.match_id IS NULL THEN 'removed'
            WHEN {" OR ".join(_CHANGE_CONDITIONS)} THEN 'changed' END AS change_kind,
       {", ".join(f"later.{name}" for name in (*MATCH_INFO_COLUMNS, *FEATURES))}
FROM ({feature_ctes_sql()} SELECT * FROM model) earlier
FULL JOIN ({feature_ctes_sql(f"({UPSERT_MATCHES})")} SELECT * FROM model) later USING (match_id)
WHERE change_kind IS NOT NULL
"""
