"""DuckDB SQL equivalents of the `profiles` queries with exact results, over the input tables."""

from matchform.columns import FEATURES, KEY_FEATURES
from matchform.plans.features_sql import FEATURE_CTES

CLASSES = "(VALUES ('H', 0), ('D', 1), ('A', 2))"

_SIGNAL_CTES = f"""{FEATURE_CTES},
signals AS (
    SELECT *, min(v) OVER same AS lo, max(v) OVER same AS hi,
           CASE WHEN lo = hi THEN 0
                ELSE CAST(least(floor(20 * (v - lo) / (hi - lo) + 1e-9), 19) AS INT) END AS bin_no
    FROM (SELECT match_id, y_ftr, unnest({list(KEY_FEATURES)}) AS feature,
                 unnest([{", ".join(KEY_FEATURES)}]) AS v, unnest(range(6)) AS place
          FROM model)
    WINDOW same AS (PARTITION BY feature))
"""

TABLE_SHAPE = f"""{FEATURE_CTES}
SELECT count(*) AS n_rows,
       CAST((SELECT count(*) FROM (DESCRIBE raw_matches)) + 17 AS INT) AS n_columns
FROM model
"""

PREVIEW_MATCHES = f"""{FEATURE_CTES}
SELECT match_id, CAST(row_number() OVER (ORDER BY match_id) AS INT) AS row_no,
       division, kickoff, home_team, away_team, ftr, y_ftr
FROM model QUALIFY row_no <= 5
"""

CLASS_BALANCE = f"""{FEATURE_CTES}
SELECT y_ftr, label, n_matches, share, size_rank
FROM {CLASSES} classes(y_ftr, label)
LEFT JOIN (SELECT label, count(*) AS n_matches, count(*) / sum(count(*)) OVER () AS share,
                  CAST(row_number() OVER (ORDER BY count(*) DESC, label) AS INT) AS size_rank
           FROM model GROUP BY label) USING (label)
"""

EXPORT_RUN_META = f"""{FEATURE_CTES}
SELECT y_ftr, round_even(10000 * count(*) / sum(count(*)) OVER (), 0) / 10000 AS share,
       (SELECT count(*) FROM model) AS n_rows, 5 AS n_splits, 42 AS random_state
FROM model GROUP BY y_ftr
"""

DIVISION_COUNTS = f"""{FEATURE_CTES}
SELECT division, count(*) AS n_matches, count(*) FILTER (y_ftr = 'H') AS n_home,
       count(*) FILTER (y_ftr = 'D') AS n_draw, count(*) FILTER (y_ftr = 'A') AS n_away,
       length(list_distinct(list(home_team) || list(away_team))) AS n_teams
FROM model GROUP BY division
"""

CORRELATION_MATRIX = f"""{_SIGNAL_CTES}
SELECT feature_x, feature_y, correlation
FROM (FROM unnest({list(KEY_FEATURES)}) x(feature_x), unnest({list(KEY_FEATURES)}) y(feature_y))
LEFT JOIN (SELECT x.feature AS feature_x, y.feature AS feature_y, corr(x.v, y.v) AS correlation
           FROM signals x JOIN signals y USING (match_id)
           WHERE x.lo < x.hi AND y.lo < y.hi GROUP BY ALL) USING (feature_x, feature_y)
"""

FEATURE_HISTOGRAM_BY_CLASS = f"""{_SIGNAL_CTES}
SELECT feature, y_ftr, bin_no, count(*) AS n_matches,
       count(*) / sum(count(*)) OVER (PARTITION BY feature, y_ftr) AS class_fraction, lo, hi
FROM signals GROUP BY feature, y_ftr, bin_no, lo, hi
"""

FEATURE_PAIR_BINS = f"""{_SIGNAL_CTES}
SELECT x.feature AS feature_x, y.feature AS feature_y, x.y_ftr, x.bin_no AS bin_x,
       y.bin_no AS bin_y, count(*) AS n_matches
FROM signals x JOIN signals y ON x.match_id = y.match_id AND x.place < y.place GROUP BY ALL
"""

ODDS_VS_OUTCOME = f"""{FEATURE_CTES}
SELECT outcome, CAST(least(greatest(floor(10 * p + 1e-9), 0), 9) AS INT) AS bin_no,
       count(*) AS n_matches, avg(p) AS mean_implied,
       avg(CAST(y_ftr = outcome AS INT)) AS observed_share
FROM (SELECT y_ftr, unnest(['H', 'D', 'A']) AS outcome, unnest([imp_h, imp_d, imp_a]) AS p
      FROM model)
GROUP BY ALL
"""

SEASON_DRIFT = f"""{FEATURE_CTES},
measures AS (
    SELECT CAST(year(kickoff - INTERVAL 6 MONTH) AS INT) AS season_year,
           unnest({[*FEATURES, "is_h", "is_d", "is_a"]}) AS measure,
           unnest([{", ".join(FEATURES)},
                   CAST(label = 0 AS INT), CAST(label = 1 AS INT), CAST(label = 2 AS INT)]) AS v
    FROM model)
SELECT season_year, measure, count(*) AS n_matches, avg(v) AS season_mean,
       stddev_pop(v) AS season_std, overall_mean
FROM measures JOIN (SELECT measure, avg(v) AS overall_mean FROM measures GROUP BY ALL)
     USING (measure)
GROUP BY ALL
"""
