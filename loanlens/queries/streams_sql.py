"""DuckDB SQL equivalents of the streaming jobs' results after processing a full table."""

from __future__ import annotations

from loanlens.queries.evaluation_sql import USABLE_SCORES
from loanlens.queries.loading_sql import VALIDATED_LINES
from loanlens.queries.marts_sql import STATUS_LEVEL
from loanlens.queries.policies_sql import FIXED_THRESHOLDS, POLICY_MEASURES

BUREAU_ARREARS = f"""
SELECT sk_id_curr, count(*) AS month_count, count(*) FILTER (level >= 1) AS delinquent_month_count,
       count(*) FILTER (level >= 3) AS severe_delinquent_month_count,
       max(level) AS max_monthly_status, max(months_balance) AS latest_month
FROM (SELECT *, {STATUS_LEVEL} AS level FROM bureau_balance)
JOIN (SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau) USING (sk_id_bureau)
GROUP BY sk_id_curr"""

DAILY_LOAD_STATISTICS = f"""
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, count(*) AS line_count,
       count(*) FILTER (reject_reason IS NULL) AS accepted_count,
       count(*) FILTER (reject_reason = 'field_count') AS field_count_rejects,
       count(*) FILTER (reject_reason = 'bad_number') AS bad_number_rejects,
       count(*) FILTER (reject_reason = 'missing_key') AS missing_key_rejects,
       count(reject_reason) / count(*) AS reject_rate
FROM ({VALIDATED_LINES}) GROUP BY sent_day"""

FIXED_THRESHOLD_POLICY = f"""
SELECT model_name, cohort, threshold, {POLICY_MEASURES}
FROM (SELECT *, p >= threshold AS rejected
      FROM (SELECT *, unnest({FIXED_THRESHOLDS}) AS threshold FROM ({USABLE_SCORES})))
GROUP BY model_name, cohort, threshold"""
