"""DuckDB SQL equivalents of the score store and export queries."""

from __future__ import annotations

_IS_VALID_SCORE = "(isfinite(predicted_probability) AND predicted_probability BETWEEN 0 AND 1) IS TRUE"

PREDICTION_STORE = f"""
SELECT model_name, cohort, count(*) AS row_count, count(target) AS labelled_count,
       count(*) FILTER (target = 1) AS bad_count, count(*) FILTER ({_IS_VALID_SCORE}) AS valid_count,
       avg(predicted_probability) FILTER ({_IS_VALID_SCORE}) AS mean_probability,
       min(sk_id_curr) AS min_id, max(sk_id_curr) AS max_id
FROM model_scores GROUP BY model_name, cohort"""

SUBMISSION_EXPORT = f"""
SELECT model_name, sk_id_curr, predicted_probability AS target
FROM model_scores WHERE cohort = 'test'
QUALIFY bool_and({_IS_VALID_SCORE}) OVER (PARTITION BY model_name)
    AND count(*) OVER (PARTITION BY model_name) = (SELECT count(*) FROM sample_submission)"""

REUSE_OUT_OF_FOLD_SCORES = f"""
WITH expected AS (
    FROM (SELECT unnest((SELECT list(DISTINCT model_name) FROM model_scores)) AS model_name,
                 sk_id_curr, target
          FROM application_train)
    ANTI JOIN (FROM model_scores WHERE cohort = 'holdout') USING (model_name, sk_id_curr)),
judged AS (
    SELECT model_name, sk_id_curr, expected.target, predicted_probability,
           bool_and(expected.target IS NOT NULL AND {_IS_VALID_SCORE}) OVER (PARTITION BY model_name)
               AS reusable
    FROM expected
    FULL JOIN (FROM model_scores WHERE cohort = 'development') USING (model_name, sk_id_curr))
SELECT model_name, sk_id_curr, target, reusable,
       CASE WHEN reusable THEN predicted_probability END AS oof_probability
FROM judged WHERE target IS NOT NULL"""
