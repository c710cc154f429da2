"""DuckDB SQL equivalents of the exploratory queries."""

from __future__ import annotations

from loanlens.queries.marts_sql import MATRIX_FEATURES, POS_CASH_FEATURES, WIDE_MATRIX

WORST_POS_ARREARS = f"""
SELECT row_number() OVER (ORDER BY pos_max_dpd DESC NULLS LAST, sk_id_curr)::INT AS arrears_rank,
       sk_id_curr, pos_contract_count, pos_month_count, pos_oldest_month, pos_latest_month,
       pos_max_dpd, pos_delinquent_month_share
FROM ({POS_CASH_FEATURES}) QUALIFY arrears_rank <= 50"""

TRAINING_PREVIEW = f"""
SELECT sk_id_curr, target, amt_income_total, amt_credit, bureau_credit_count,
       bureau_total_debt_amount, card_avg_utilization, installment_late_payment_share
FROM ({WIDE_MATRIX}) WHERE dataset_split = 'train' ORDER BY sk_id_curr LIMIT 50"""


def _field_struct_sql(name: str, data_type: str) -> str:
    def cast_or_null(*accepted_types: str) -> str:
        return f"{name if data_type in accepted_types else 'NULL'}::{accepted_types[0]}"

    return f"""{{'column_name': '{name}', 'integer_value': {cast_or_null("bigint", "int")},
                 'double_value': {cast_or_null("double")}, 'string_value': {cast_or_null("string")},
                 'boolean_value': {cast_or_null("boolean")}}}"""


_FIELD_STRUCTS = ", ".join(
    _field_struct_sql(*column)
    for column in {"target": "bigint", **MATRIX_FEATURES}.items()
)

APPLICANT_LOOKUP = f"""
SELECT sk_id_curr, unnest([{_FIELD_STRUCTS}], recursive := true)
FROM ({WIDE_MATRIX}) WHERE dataset_split = 'train' AND sk_id_curr = 100002"""

APPLICANT_POS_HISTORY = """
SELECT *, dense_rank() OVER (ORDER BY months_balance)::INT AS month_rank
FROM pos_cash_balance WHERE sk_id_curr = 100002"""

APPLICANT_TIMELINE = """
SELECT source, contract_id, day::DOUBLE AS day, status, amount, overdue::DOUBLE AS days_overdue
FROM (
    SELECT sk_id_curr, 'bureau', sk_id_bureau, days_credit, credit_active, amt_credit_sum,
           credit_day_overdue
    FROM bureau
    UNION ALL
    SELECT sk_id_curr, 'bureau_balance', sk_id_bureau, 30 * months_balance, status, NULL, NULL
    FROM bureau_balance
    JOIN (SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau) USING (sk_id_bureau)
    UNION ALL
    SELECT sk_id_curr, 'previous_application', sk_id_prev, days_decision, name_contract_status,
           amt_credit, NULL
    FROM previous_application
    UNION ALL
    SELECT sk_id_curr, 'pos_cash_balance', sk_id_prev, 30 * months_balance, name_contract_status,
           NULL, sk_dpd
    FROM pos_cash_balance
    UNION ALL
    SELECT sk_id_curr, 'credit_card_balance', sk_id_prev, 30 * months_balance,
           name_contract_status, amt_balance, sk_dpd
    FROM credit_card_balance
    UNION ALL
    SELECT sk_id_curr, 'installments_payments', sk_id_prev, days_instalment,
           if(amt_payment IS NULL, 'Unpaid', 'Paid'), amt_payment,
           days_entry_payment - days_instalment
    FROM installments_payments
) AS events(sk_id_curr, source, contract_id, day, status, amount, overdue)
WHERE sk_id_curr = 100002"""
