"""The policy back-tests in DuckDB SQL, evaluating every applicant at every cut-off."""

from __future__ import annotations

from loanlens.operators.matrix import HEADLINE_FEATURES
from loanlens.queries.evaluation_sql import (
    SCORE_METRICS,
    USABLE_SCORES,
    VALID_SCORES,
    ranked,
)
from loanlens.queries.marts_sql import BUREAU_FEATURES, WIDE_MATRIX

FIXED_THRESHOLDS = (
    "[t / 100 FOR t IN [2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 50]]"
)

# The sixteen policy aggregates. Input must have ``target``, ``p`` and ``rejected`` columns.
POLICY_MEASURES = """
count(*) AS applicant_count,
count(*) FILTER (NOT rejected) AS approval_count,
approval_count / applicant_count AS approval_rate,
count(*) FILTER (rejected) AS rejection_count,
rejection_count / applicant_count AS rejection_rate,
count(*) FILTER (NOT rejected AND target = 1) AS approved_bad_count,
avg(target) FILTER (NOT rejected) AS approved_bad_rate,
count(*) FILTER (rejected AND target = 1) AS rejected_bad_count,
avg(target) FILTER (rejected) AS rejected_bad_rate,
avg(rejected::INT) FILTER (target = 1) AS bad_capture_rate,
count(*) FILTER (rejected AND target = 0) AS good_rejection_count,
avg(rejected::INT) FILTER (target = 0) AS good_rejection_rate,
rejected_bad_rate AS rejection_precision,
avg(p) FILTER (NOT rejected) AS average_approved_probability,
avg(CASE WHEN rejected THEN 0 WHEN target = 1 THEN -50 ELSE 8 END) / 100
    AS normalized_value_per_applicant,
avg(if(target = 1, -50, 8)) FILTER (NOT rejected) / 100 AS normalized_value_per_approved"""

THRESHOLD_POLICY = f"""
WITH grid AS (
    SELECT model_name, cohort,
           unnest(list_distinct(list_append({FIXED_THRESHOLDS}, ks_threshold))) AS threshold
    FROM ({SCORE_METRICS}))
SELECT model_name, cohort, threshold, {POLICY_MEASURES}
FROM (SELECT *, p >= threshold AS rejected
      FROM ({USABLE_SCORES}) JOIN grid USING (model_name, cohort))
GROUP BY model_name, cohort, threshold"""

CAPACITY_POLICY = f"""
SELECT model_name, cohort, target_rejection_share,
       coalesce(min(p) FILTER (rejected), 'inf'::DOUBLE) AS threshold, {POLICY_MEASURES}
FROM (SELECT *, r <= ceil(n * target_rejection_share) AS rejected
      FROM (SELECT *, unnest([0, 5, 10, 15, 20, 30, 40, 50]) / 100 AS target_rejection_share
            FROM {ranked(USABLE_SCORES)}))
GROUP BY model_name, cohort, target_rejection_share"""

BEST_CAPACITY = f"""
SELECT model_name, cohort, target_rejection_share, threshold, applicant_count, rejection_count,
       approved_bad_rate, bad_capture_rate, normalized_value_per_applicant
FROM ({CAPACITY_POLICY})
QUALIFY row_number() OVER (
    PARTITION BY model_name, cohort
    ORDER BY 8 * approval_count - 58 * approved_bad_count DESC, target_rejection_share) = 1"""

POLICY_SENSITIVITY = f"""
WITH curve AS (
    SELECT model_name, n, share_pct, ceil(n * (share_pct / 100))::BIGINT AS rejection_count,
           count(*) FILTER (target = 1 AND r > ceil(n * (share_pct / 100))) AS approved_bad_count
    FROM (SELECT *, unnest(range(51))::INT AS share_pct FROM {ranked(USABLE_SCORES)})
    WHERE cohort = 'holdout' GROUP BY model_name, n, share_pct),
scenarios AS (
    SELECT *, margin_pct * (n - rejection_count - approved_bad_count)
              - lgd_pct * approved_bad_count AS value
    FROM (SELECT *, unnest(range(10, 91, 5))::INT AS lgd_pct
          FROM (SELECT *, unnest(range(1, 21))::INT AS margin_pct FROM curve)))
SELECT model_name, share_pct, margin_pct, lgd_pct, rejection_count, approved_bad_count,
       value / (100 * n) AS normalized_value_per_applicant,
       row_number() OVER (
           PARTITION BY model_name, margin_pct, lgd_pct ORDER BY value DESC, share_pct) = 1
           AS is_best
FROM scenarios"""

_BANDED_SCORES = f"""(
SELECT *, CASE WHEN 10 * r <= n THEN 'reject' WHEN 10 * r <= 3 * n THEN 'review' ELSE 'approve' END
              AS risk_band
FROM {ranked(USABLE_SCORES)})"""

THREE_BAND_POLICY = f"""
SELECT *
FROM (SELECT DISTINCT model_name, cohort, unnest(['reject', 'review', 'approve']) AS risk_band
      FROM ({USABLE_SCORES}))
LEFT JOIN (
    SELECT model_name, cohort, risk_band, count(*) AS applicant_count,
           sum(target)::BIGINT AS bad_count, avg(target) AS observed_bad_rate,
           avg(p) AS average_predicted_probability, min(p) AS minimum_probability,
           max(p) AS maximum_probability, count(*) / n AS population_share
    FROM {_BANDED_SCORES} GROUP BY model_name, cohort, risk_band, n
) USING (model_name, cohort, risk_band)"""

_FEATURE_MEANS = [
    f"avg({c}) FILTER (isfinite({c}::DOUBLE)) AS mean_{c}" for c in HEADLINE_FEATURES
]

RISK_BAND_PROFILE = f"""
SELECT model_name, cohort, risk_band, count(*) AS applicant_count,
       count(dataset_split) AS matched_count, {", ".join(_FEATURE_MEANS)}
FROM {_BANDED_SCORES} LEFT JOIN (FROM ({WIDE_MATRIX}) WHERE dataset_split = 'train') USING (sk_id_curr)
GROUP BY model_name, cohort, risk_band"""

APPLICANT_DECISIONS = f"""
SELECT model_name, cohort, sk_id_curr, target, predicted_probability,
       if(p >= 15 / 100, 'reject', 'approve') AS threshold_decision,
       if(r <= ceil(n * (15 / 100)), 'reject', 'approve') AS capacity_decision
FROM {ranked(VALID_SCORES)}"""

ARREARS_RULE_POLICY = f"""
SELECT model_name, cohort, {POLICY_MEASURES}
FROM (SELECT *, coalesce(bureau_severe_delinquent_month_count, 0) > 0 AS rejected
      FROM ({USABLE_SCORES}) LEFT JOIN ({BUREAU_FEATURES}) USING (sk_id_curr))
GROUP BY model_name, cohort"""

POLICY_SWAP_SETS = f"""
WITH holdout AS ({USABLE_SCORES} AND cohort = 'holdout'),
placed AS (
    SELECT c.model_name, b.target,
           ceil(count(*) OVER (PARTITION BY c.model_name) * (15 / 100)) AS capacity,
           row_number() OVER (PARTITION BY c.model_name ORDER BY b.p DESC, sk_id_curr) AS old_rank,
           row_number() OVER (PARTITION BY c.model_name ORDER BY c.p DESC, sk_id_curr) AS new_rank
    FROM holdout b JOIN holdout c USING (sk_id_curr)
    WHERE b.model_name = (SELECT min(model_name) FROM holdout) AND c.model_name != b.model_name)
SELECT model_name, if(old_rank <= capacity, 'reject', 'approve') AS baseline_decision,
       if(new_rank <= capacity, 'reject', 'approve') AS challenger_decision,
       count(*) AS applicant_count, sum(target)::BIGINT AS bad_count,
       avg(target) AS observed_bad_rate
FROM placed GROUP BY ALL"""

FAIRNESS_REVIEW = f"""
WITH people AS (
    SELECT sk_id_curr, unnest(['gender', 'age_decade']) AS attribute,
           unnest([code_gender, (10 * floor(-days_birth / 3652.5))::BIGINT::TEXT]) AS given
    FROM application_train),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, cohort, attribute, level ORDER BY p)
           + (count(*) OVER (PARTITION BY model_name, cohort, attribute, level, p) - 1) / 2 AS r
    FROM (SELECT *, coalesce(given, '__MISSING__') AS level FROM people)
    JOIN ({USABLE_SCORES}) USING (sk_id_curr))
SELECT model_name, cohort, attribute, level, count(*) AS applicant_count,
       avg(target) AS observed_bad_rate, avg(p) AS average_predicted_probability,
       (sum(r * target) - sum(target) * (sum(target) + 1) / 2)
       / nullif(sum(target) * sum(1 - target), 0) AS roc_auc,
       avg((p < 0.15)::INT) AS approval_rate,
       approval_rate
       / nullif(max(approval_rate) OVER (PARTITION BY model_name, cohort, attribute), 0)
           AS approval_ratio,
       avg((p >= 0.15)::INT) FILTER (target = 1) AS bad_capture_rate,
       avg((p >= 0.15)::INT) FILTER (target = 0) AS good_rejection_rate
FROM ranked GROUP BY model_name, cohort, attribute, level"""
