"""DuckDB SQL equivalents of the score metric and model comparison queries."""

from __future__ import annotations

VALID_SCORES = """
SELECT *, predicted_probability AS p FROM model_scores
WHERE isfinite(predicted_probability) AND predicted_probability BETWEEN 0 AND 1"""

USABLE_SCORES = f"{VALID_SCORES} AND target IN (0, 1)"


def ranked(scores_sql: str) -> str:
    """Build a subquery that adds the rank ``r`` and row count ``n`` within each score set."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY model_name, cohort ORDER BY p DESC, sk_id_curr) AS r,
           count(*) OVER (PARTITION BY model_name, cohort) AS n
    FROM ({scores_sql}))"""


_DECILE = "(CASE WHEN r = 1 THEN 1 ELSE ceil(10 * (r - 1) / (n - 1)) END)::INT"

RISK_RANKING = f"""
SELECT model_name, cohort, sk_id_curr, predicted_probability, r AS risk_rank,
       r / n AS percentile_rank, {_DECILE} AS risk_decile
FROM {ranked(VALID_SCORES)}"""

# Add bad and good counts to each row: at or above its score, tied with it, and per score set.
_CUMULATIVE_COUNTS = f"""(
SELECT *, sum(target) OVER from_top AS tp, sum(1 - target) OVER from_top AS fp,
       sum(target) OVER tied AS tied_bads, sum(1 - target) OVER tied AS tied_goods,
       sum(target) OVER whole AS bads, sum(1 - target) OVER whole AS goods
FROM ({USABLE_SCORES})
WINDOW whole AS (PARTITION BY model_name, cohort), tied AS (PARTITION BY model_name, cohort, p),
       from_top AS (PARTITION BY model_name, cohort ORDER BY p DESC))"""

SCORE_METRICS = f"""
SELECT model_name, cohort, count(*) AS row_count, sum(target)::BIGINT AS bad_count,
       sum((1 - target) * (tp - tied_bads / 2)) / nullif(bads * goods, 0) AS roc_auc,
       avg(tp / (tp + fp)) FILTER (target = 1) AS pr_auc,
       max(tp * goods - fp * bads) / nullif(bads * goods, 0) AS ks,
       CASE WHEN ks > 0 THEN first(p ORDER BY tp * goods - fp * bads DESC, p DESC)
            WHEN ks = 0 THEN 'inf'::DOUBLE END AS ks_threshold,
       avg((p - target) ** 2) AS brier_score,
       avg(-ln(least(greatest(if(target = 1, p, 1 - p), 2 ** -52), 1 - 2 ** -52))) AS log_loss
FROM {_CUMULATIVE_COUNTS} GROUP BY model_name, cohort, bads, goods"""

SCORE_CURVES = f"""
WITH points AS (
    SELECT model_name, cohort, p, tied_bads, tied_goods, tp, fp, bads, goods FROM {_CUMULATIVE_COUNTS}
    UNION SELECT model_name, cohort, 'inf'::DOUBLE, 0, 0, 0, 0, bads, goods FROM {_CUMULATIVE_COUNTS})
SELECT model_name, cohort, p AS threshold,
       tied_bads::BIGINT AS bad_count, tied_goods::BIGINT AS good_count,
       tp::BIGINT AS true_positives, fp::BIGINT AS false_positives,
       tp / nullif(bads, 0) AS tpr, fp / nullif(goods, 0) AS fpr,
       if(tp + fp = 0, 1, tp / (tp + fp)) AS "precision", bads / (bads + goods) AS base_rate
FROM points"""

CONFUSION_METRICS = f"""
SELECT model_name, cohort,
       tn AS true_negative, fp AS false_positive, fn AS false_negative, tp AS true_positive,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy
FROM (SELECT model_name, cohort,
             count(*) FILTER (target = 0 AND p < 0.5) AS tn,
             count(*) FILTER (target = 0 AND p >= 0.5) AS fp,
             count(*) FILTER (target = 1 AND p < 0.5) AS fn,
             count(*) FILTER (target = 1 AND p >= 0.5) AS tp
      FROM ({USABLE_SCORES}) GROUP BY model_name, cohort)"""

RISK_DECILES = f"""
SELECT model_name, cohort, risk_decile, count(*) AS applicant_count,
       sum(target)::BIGINT AS bad_count, avg(target) AS observed_bad_rate,
       avg(p) AS average_predicted_probability, min(p) AS minimum_predicted_probability,
       max(p) AS maximum_predicted_probability, avg(target) / nullif(overall, 0) AS bad_rate_lift,
       count(*) / n AS population_share
FROM (SELECT *, {_DECILE} AS risk_decile,
             avg(target) OVER (PARTITION BY model_name, cohort) AS overall
      FROM {ranked(USABLE_SCORES)})
GROUP BY model_name, cohort, risk_decile, overall, n"""

SHARED_COHORT_CHECK = """
WITH holdout AS (FROM model_scores WHERE cohort = 'holdout'),
sizes AS (SELECT model_name, count(*) AS n FROM holdout GROUP BY model_name),
shared AS (
    SELECT a.model_name AS first_model, b.model_name AS second_model, count(*) AS ids,
           count(*) FILTER (a.target IS DISTINCT FROM b.target) AS mismatches
    FROM holdout a JOIN holdout b USING (sk_id_curr) GROUP BY ALL)
SELECT a.model_name AS first_model, b.model_name AS second_model, coalesce(ids, 0) AS shared_ids,
       a.n - shared_ids AS only_first, b.n - shared_ids AS only_second,
       coalesce(mismatches, 0) AS label_mismatches,
       only_first + only_second + label_mismatches = 0 AS comparable
FROM sizes a JOIN sizes b ON a.model_name < b.model_name
LEFT JOIN shared ON shared.first_model = a.model_name AND shared.second_model = b.model_name"""

ALIGNED_PREDICTIONS = f"""
SELECT sk_id_curr, a.target,
       {", ".join(f"{m}.predicted_probability AS probability_model_{m}" for m in "abcde")},
       coalesce({" AND ".join(f"a.target = {m}.target" for m in "bcde")}, false) AS labels_agree
FROM (FROM model_scores WHERE cohort = 'holdout' AND model_name = 'model_a') a""" + "".join(
    f""" JOIN (FROM model_scores WHERE cohort = 'holdout' AND model_name = 'model_{m}') {m}
         USING (sk_id_curr)"""
    for m in "bcde"
)

_METRICS = [
    *("roc_auc", "pr_auc", "ks", "top_decile_bad_rate", "top_decile_lift"),
    *("brier_score", "log_loss", "decile_calibration_error"),
]

MODEL_LEADERBOARD = f"""
WITH deciles AS (
    SELECT model_name, cohort,
           sum(population_share * abs(observed_bad_rate - average_predicted_probability))
               AS decile_calibration_error,
           max(observed_bad_rate) FILTER (risk_decile = 1) AS top_decile_bad_rate,
           max(bad_rate_lift) FILTER (risk_decile = 1) AS top_decile_lift
    FROM ({RISK_DECILES}) GROUP BY model_name, cohort),
measured AS (
    SELECT model_name, unnest({_METRICS}) AS metric, unnest([{", ".join(_METRICS)}]) AS metric_value
    FROM ({SCORE_METRICS}) JOIN deciles USING (model_name, cohort) WHERE cohort = 'holdout')
SELECT *, metric_value - first_value(metric_value) OVER (PARTITION BY metric ORDER BY model_name)
              AS change_vs_baseline,
       metric_value IS NOT NULL AND row_number() OVER (
           PARTITION BY metric
           ORDER BY if(metric IN {tuple(_METRICS[5:])}, 1, -1) * round(metric_value, 13) NULLS LAST,
                    model_name) = 1 AS is_winner
FROM measured"""

AUC_GAIN_INTERVALS = f"""
WITH holdout AS (FROM ({USABLE_SCORES}) WHERE cohort = 'holdout'),
models AS (SELECT DISTINCT model_name FROM holdout),
pairs AS (
    SELECT a.model_name AS first_model, b.model_name AS second_model
    FROM models a JOIN models b ON a.model_name < b.model_name),
covered AS (
    SELECT a.model_name AS first_model, b.model_name AS second_model, sk_id_curr, target,
           a.p AS first_p, b.p AS second_p
    FROM holdout a JOIN holdout b USING (sk_id_curr, target) WHERE a.model_name < b.model_name),
placed AS (
    SELECT own.first_model, own.second_model, own.target,
           avg(sign(own.first_p - other.first_p) * (2 * own.target - 1) + 1) / 2 AS one,
           avg(sign(own.second_p - other.second_p) * (2 * own.target - 1) + 1) / 2 AS two
    FROM covered own LEFT JOIN covered other ON own.target = 1 - other.target
     AND own.first_model = other.first_model AND own.second_model = other.second_model
    GROUP BY own.first_model, own.second_model, own.sk_id_curr, own.target)
SELECT first_model, second_model,
       count(*) FILTER (target = 1) AS bad_count, count(*) FILTER (target = 0) AS good_count,
       avg(one) FILTER (target = 1) AS first_auc, avg(two) FILTER (target = 1) AS second_auc,
       second_auc - first_auc AS auc_gain,
       sqrt(var_samp(two - one) FILTER (target = 1) / bad_count
            + var_samp(two - one) FILTER (target = 0) / good_count) AS standard_error,
       auc_gain - 1.96 * standard_error AS gain_low, auc_gain + 1.96 * standard_error AS gain_high
FROM pairs LEFT JOIN placed USING (first_model, second_model) GROUP BY first_model, second_model"""
