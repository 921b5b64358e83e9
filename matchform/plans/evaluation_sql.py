"""DuckDB reference queries for the exact results of `evaluation`, run over the input tables."""

from matchform.plans.features_sql import FEATURE_CTES, with_market_sql
from matchform.plans.profiles_sql import CLASSES

_METRICS = ("accuracy", "f1_macro", "f1_weighted", "log_loss")
_RANKING_ORDER = "ORDER BY round(accuracy_mean, 12) DESC, model_name"
_FAVOURITE = "list_position([imp_h, imp_d, imp_a], greatest(imp_h, imp_d, imp_a)) - 1"


def _log_loss_sql(probabilities: str) -> str:
    return f"-ln(least(greatest([{probabilities}][label + 1], pow(2, -52)), 1 - pow(2, -52)))"


def _class_scores_sql(table: str, by: str) -> str:
    return f"""
    SELECT {by}, outcome, count(*) FILTER (label = code) AS support,
           count(*) FILTER (prediction = code) AS n_predicted,
           count(*) FILTER (label = code AND prediction = code) AS n_right,
           coalesce(n_right / nullif(n_predicted, 0), 0) AS class_precision,
           coalesce(n_right / nullif(support, 0), 0) AS class_recall,
           coalesce(2 * n_right / nullif(support + n_predicted, 0), 0) AS class_f1,
           avg(loss) AS mean_loss
    FROM (SELECT *, unnest([0, 1, 2]) AS code, unnest(['H', 'D', 'A']) AS outcome FROM {table})
    GROUP BY {by}, outcome
    """


def _scores_sql(table: str, by: str) -> str:
    return f"""
    SELECT {by}, CAST(sum(support) AS BIGINT) AS n_scored, sum(n_right) / n_scored AS accuracy,
           avg(class_f1) FILTER (support + n_predicted > 0) AS f1_macro,
           sum(class_f1 * support) / n_scored AS f1_weighted, max(mean_loss) AS log_loss,
           max(class_recall) FILTER (outcome = 'D') AS draw_recall
    FROM ({_class_scores_sql(table, by)}) GROUP BY {by}
    """


def _format_three_decimals_sql(value: str) -> str:
    return f"printf('%.3f', round_even(1000 * {value}, 0) / 1000)"


SCORED_CTES = f"""{FEATURE_CTES},
scored AS (
    SELECT *, CASE WHEN NOT (isnan(p_h) OR isnan(p_d) OR isnan(p_a))
                   THEN {_log_loss_sql("p_h, p_d, p_a")} END AS loss
    FROM forecasts JOIN parsed USING (match_id)
    WHERE prediction IN (0, 1, 2) AND label IS NOT NULL)
"""

_REPORT_CTES = f"""{SCORED_CTES},
summary AS (
    SELECT model_name,
           {", ".join(f"avg({m}) AS {m}_mean, stddev_pop({m}) AS {m}_std" for m in _METRICS)}
    FROM ({_scores_sql("scored", "model_name, fold")}) WHERE fold IS NOT NULL GROUP BY model_name),
per_class AS ({_class_scores_sql("scored", "model_name")}),
report AS (
    SELECT model_name, outcome AS report_row, class_precision, class_recall, class_f1, support
    FROM per_class
    UNION ALL
    SELECT model_name, 'accuracy', sum(n_right) / sum(support), sum(n_right) / sum(support),
           sum(n_right) / sum(support), CAST(sum(support) AS BIGINT)
    FROM per_class GROUP BY model_name
    UNION ALL
    SELECT model_name, 'macro avg', avg(class_precision), avg(class_recall), avg(class_f1),
           CAST(sum(support) AS BIGINT)
    FROM per_class WHERE support + n_predicted > 0 GROUP BY model_name
    UNION ALL
    SELECT model_name, 'weighted avg', weighted_avg(class_precision, support),
           weighted_avg(class_recall, support), weighted_avg(class_f1, support),
           CAST(sum(support) AS BIGINT)
    FROM per_class GROUP BY model_name)
"""

FORECAST_ACCURACY = f"""{SCORED_CTES}
SELECT model_name, fold, count(*) AS n_scored, count(*) FILTER (prediction = label) AS n_correct,
       n_correct / n_scored AS accuracy
FROM scored GROUP BY model_name, fold
"""

FORECAST_F1 = f"""{SCORED_CTES}
SELECT model_name, fold, n_scored, f1_macro, f1_weighted
FROM ({_scores_sql("scored", "model_name, fold")})
"""

FORECAST_LOG_LOSS = f"""{SCORED_CTES}
SELECT model_name, fold, count(*) AS n_scored, avg(loss) AS log_loss
FROM scored WHERE loss IS NOT NULL GROUP BY ALL
"""

CONFUSION_MATRIX = f"""{SCORED_CTES}
SELECT model_name, true_class, predicted_class,
       count(*) FILTER (label = truth AND prediction = guess) AS n_scored,
       coalesce(n_scored / nullif(count(*) FILTER (label = truth), 0), 0) AS row_share
FROM scored, {CLASSES} t(true_class, truth), {CLASSES} p(predicted_class, guess)
GROUP BY model_name, true_class, predicted_class
"""

CLASSIFICATION_REPORT = f"{_REPORT_CTES} SELECT * FROM report"

CV_SUMMARY = f"{_REPORT_CTES} SELECT * FROM summary"

_FORMATTED_METRICS = ", ".join(
    f"{_format_three_decimals_sql(f'{m}_mean')} || ' ± ' || {_format_three_decimals_sql(f'{m}_std')} AS {m}"
    for m in _METRICS
)

LEADERBOARD = f"""{_REPORT_CTES}
SELECT model_name, CAST(row_number() OVER ({_RANKING_ORDER}) AS INT) AS model_rank, accuracy_mean,
       {_FORMATTED_METRICS}
FROM summary
"""

BEST_MODEL = f"{_REPORT_CTES} SELECT * FROM summary {_RANKING_ORDER} LIMIT 1"

BEST_MODEL_REPORT = f"""{_REPORT_CTES}
SELECT * FROM (SELECT model_name, accuracy_mean FROM summary {_RANKING_ORDER} LIMIT 1)
JOIN report USING (model_name)
"""

DIVISION_SCORES = f"""{SCORED_CTES}
SELECT model_name, division, n_scored, accuracy, f1_macro, draw_recall
FROM ({_scores_sql("scored", "model_name, division")})
"""

FORECAST_CALIBRATION = f"""{SCORED_CTES}
SELECT model_name, outcome, CAST(least(floor(10 * p + 1e-9), 9) AS INT) AS bin_no,
       count(*) AS n_scored, avg(p) AS mean_probability,
       avg(CAST(y_ftr = outcome AS INT)) AS observed_share
FROM (SELECT model_name, y_ftr, unnest(['H', 'D', 'A']) AS outcome, unnest([p_h, p_d, p_a]) AS p
      FROM scored
      WHERE NOT isnan(p_h + p_d + p_a)
        AND p_h BETWEEN 0 AND 1 AND p_d BETWEEN 0 AND 1 AND p_a BETWEEN 0 AND 1)
GROUP BY ALL
"""

DECODED_FORECASTS = """
SELECT forecast_id, model_name, match_id,
       CASE prediction WHEN 0 THEN 'H' WHEN 1 THEN 'D' WHEN 2 THEN 'A' END AS predicted_ftr
FROM forecasts
"""

BASELINE_SCORES = f"""{FEATURE_CTES},
rules AS (
    SELECT 'market' AS rule_name, label, {_FAVOURITE} AS prediction,
           {_log_loss_sql("imp_h, imp_d, imp_a")} AS loss
    FROM model
    UNION ALL
    SELECT 'form', label,
           CASE WHEN pts_diff_roll > 0.33 THEN 0 WHEN pts_diff_roll < -0.33 THEN 2 ELSE 1 END
               AS prediction,
           -ln(CASE WHEN prediction = label THEN 0.5 ELSE 0.25 END)
    FROM model
    UNION ALL
    SELECT 'home', label, 0, {_log_loss_sql("1, 0, 0")} FROM model)
SELECT rule_name, n_scored AS n_matches, {", ".join(_METRICS)}
FROM ({_scores_sql("rules", "rule_name")})
"""

MODEL_VS_MARKET = f"""{SCORED_CTES}
SELECT model_name, count(*) AS n_scored,
       count(*) FILTER (prediction = label AND favourite = label) AS n_both_right,
       count(*) FILTER (prediction = label AND favourite <> label) AS n_only_model,
       count(*) FILTER (prediction <> label AND favourite = label) AS n_only_market,
       avg(loss) AS model_log_loss, avg({_log_loss_sql("imp_h, imp_d, imp_a")}) AS market_log_loss
FROM (SELECT *, {_FAVOURITE} AS favourite FROM scored)
WHERE loss IS NOT NULL AND overround IS NOT NULL GROUP BY model_name
"""

_BOOKMAKER_ODDS = """(
    SELECT match_id, division, label, unnest(['b365', 'bk2']) AS bookmaker,
           unnest([odds_h, bk2h]) AS odds_h, unnest([odds_d, bk2d]) AS odds_d,
           unnest([odds_a, bk2a]) AS odds_a
    FROM parsed WHERE label IS NOT NULL AND isfinite(bk2h) AND isfinite(bk2d) AND isfinite(bk2a))
"""

BOOKMAKER_COMPARISON = f"""{FEATURE_CTES}
SELECT bookmaker, division, count(*) AS n_matches, avg(overround) AS mean_overround,
       avg(CAST({_FAVOURITE} = label AS INT)) AS accuracy,
       avg({_log_loss_sql("imp_h, imp_d, imp_a")}) AS log_loss
FROM (SELECT * FROM ({with_market_sql(_BOOKMAKER_ODDS)})
      QUALIFY count(overround) OVER (PARTITION BY match_id) = 2)
GROUP BY bookmaker, division
"""
