"""The marts and the feature matrix in DuckDB SQL."""

from __future__ import annotations

from loanlens.sources.schemas import APPLICATION_TRAIN

# An aggregate measure as (SQL expression, data type).
Measure = tuple[str, str]

STATUS_LEVEL = r"""coalesce(
    CASE WHEN regexp_full_match(status, '\s*[+-]?[0-9]+\s*') THEN try_cast(status AS INT) END, 0)"""


def _count_rows(condition: str = "true") -> Measure:
    return f"count(*) FILTER ({condition})", "bigint"


def _count_distinct(column: str) -> Measure:
    return f"count(DISTINCT {column})", "bigint"


def _share(condition: str) -> Measure:
    return f"count(*) FILTER ({condition}) / count(*)", "double"


def _sum(expr: str, dtype: str = "double") -> Measure:
    return f"coalesce(sum({expr}), 0)", dtype


def _avg(expr: str) -> Measure:
    return f"avg({expr})", "double"


def _min(expr: str) -> Measure:
    return f"min({expr})", "bigint"


def _max(expr: str, dtype: str = "bigint") -> Measure:
    return f"max({expr})", dtype


def _avg_and_max(name: str, expr: str, dtype: str) -> dict[str, Measure]:
    return {f"avg_{name}": _avg(expr), f"max_{name}": _max(expr, dtype)}


def _group_by_sql(
    source: str, key: str, prefix: str, measures: dict[str, Measure]
) -> str:
    columns = [
        f"({sql})::{dtype} AS {prefix}_{name}"
        for name, (sql, dtype) in measures.items()
    ]
    return f"SELECT {key}, {', '.join(columns)} FROM {source} GROUP BY {key}"


_LOAN_MONTH_MEASURES = {
    "month_count": _count_rows(),
    "contract_count": _count_distinct("sk_id_prev"),
    "oldest_month": _min("months_balance"),
    "latest_month": _max("months_balance"),
}
_DAYS_PAST_DUE_MEASURES = {
    **_avg_and_max("dpd", "sk_dpd", "bigint"),
    **_avg_and_max("dpd_def", "sk_dpd_def", "bigint"),
    "delinquent_month_share": _share("sk_dpd > 0"),
}
_ACCOUNT_MEASURES = {
    "balance_month_count": _count_rows(),
    "oldest_balance_month": _min("months_balance"),
    "latest_balance_month": _max("months_balance"),
    "delinquent_month_count": _count_rows(f"{STATUS_LEVEL} >= 1"),
    "severe_delinquent_month_count": _count_rows(f"{STATUS_LEVEL} >= 3"),
    "max_monthly_status": _max(STATUS_LEVEL, "int"),
}
_FEATURES = {
    "bureau": {
        "credit_count": _count_rows(),
        "active_credit_count": _count_rows("credit_active = 'Active'"),
        "closed_credit_count": _count_rows("credit_active = 'Closed'"),
        "credit_type_count": _count_distinct("credit_type"),
        "oldest_credit_days": _min("days_credit"),
        "most_recent_credit_days": _max("days_credit"),
        "avg_credit_days": _avg("days_credit"),
        "max_credit_day_overdue": _max("credit_day_overdue"),
        "total_credit_prolong": _sum("cnt_credit_prolong", "bigint"),
        "total_credit_amount": _sum("amt_credit_sum"),
        "total_debt_amount": _sum("amt_credit_sum_debt"),
        "total_overdue_amount": _sum("amt_credit_sum_overdue"),
        "max_overdue_amount": _max("coalesce(amt_credit_sum_overdue, 0)", "double"),
        "total_annuity": _sum("amt_annuity"),
        "balance_month_count": _sum("bureau_balance_month_count", "bigint"),
        "delinquent_month_count": _sum("bureau_delinquent_month_count", "bigint"),
        "severe_delinquent_month_count": _sum(
            "bureau_severe_delinquent_month_count", "bigint"
        ),
        "max_monthly_status": _max("coalesce(bureau_max_monthly_status, 0)", "int"),
    },
    "previous": {
        "application_count": _count_rows(),
        "approved_count": _count_rows("name_contract_status = 'Approved'"),
        "refused_count": _count_rows("name_contract_status = 'Refused'"),
        "canceled_count": _count_rows("name_contract_status = 'Canceled'"),
        "contract_type_count": _count_distinct("name_contract_type"),
        "portfolio_count": _count_distinct("name_portfolio"),
        "avg_decision_days": _avg("days_decision"),
        "most_recent_decision_days": _max("days_decision"),
        "avg_application_amount": _avg("amt_application"),
        "total_application_amount": _sum("amt_application"),
        "avg_credit_amount": _avg("amt_credit"),
        "total_credit_amount": _sum("amt_credit"),
        "avg_annuity": _avg("amt_annuity"),
        "avg_payment_count": _avg("cnt_payment"),
        "avg_credit_to_application": _avg("amt_credit / nullif(amt_application, 0)"),
    },
    "pos": {
        **_LOAN_MONTH_MEASURES,
        "avg_instalment_count": _avg("cnt_instalment"),
        "avg_future_instalment_count": _avg("cnt_instalment_future"),
        **_DAYS_PAST_DUE_MEASURES,
        "completed_month_count": _count_rows("name_contract_status = 'Completed'"),
    },
    "card": {
        **_LOAN_MONTH_MEASURES,
        **_avg_and_max("balance", "amt_balance", "double"),
        **_avg_and_max("credit_limit", "amt_credit_limit_actual", "bigint"),
        **_avg_and_max(
            "utilization", "amt_balance / nullif(amt_credit_limit_actual, 0)", "double"
        ),
        "total_drawings": _sum("amt_drawings_current"),
        "total_payments": _sum("amt_payment_total_current"),
        **_avg_and_max("total_receivable", "amt_total_receivable", "double"),
        **_DAYS_PAST_DUE_MEASURES,
    },
    "installment": {
        "record_count": _count_rows(),
        "contract_count": _count_distinct("sk_id_prev"),
        "number_count": _count_distinct("num_instalment_number"),
        "total_scheduled_amount": _sum("scheduled"),
        "total_paid_amount": _sum("paid"),
        "total_shortfall": _sum(
            "CASE WHEN scheduled - paid > 0 THEN scheduled - paid END"
        ),
        "payment_ratio": ("sum(paid) / nullif(sum(scheduled), 0)", "double"),
        **_avg_and_max("days_late", "days_entry_payment - days_instalment", "double"),
        "late_payment_share": _share("days_entry_payment > days_instalment"),
        "short_payment_share": _share("amt_payment < amt_instalment"),
    },
}


def _mart_sql(source: str, prefix: str) -> str:
    return _group_by_sql(source, "sk_id_curr", prefix, _FEATURES[prefix])


BUREAU_BALANCE_ROLLUP = _group_by_sql(
    "bureau_balance", "sk_id_bureau", "bureau", _ACCOUNT_MEASURES
)


def _enriched_accounts_sql(accounts: str) -> str:
    return f"SELECT * FROM {accounts} LEFT JOIN ({BUREAU_BALANCE_ROLLUP}) USING (sk_id_bureau)"


def bureau_features_sql(accounts: str) -> str:
    """Return the SQL that builds the bureau mart from a table or subquery of accounts."""
    return _mart_sql(f"({_enriched_accounts_sql(accounts)})", "bureau")


BUREAU_ACCOUNTS_ENRICHED = _enriched_accounts_sql("bureau")
BUREAU_FEATURES = bureau_features_sql("bureau")
PREVIOUS_APPLICATION_FEATURES = _mart_sql("previous_application", "previous")
POS_CASH_FEATURES = _mart_sql("pos_cash_balance", "pos")
CREDIT_CARD_FEATURES = _mart_sql("credit_card_balance", "card")
INSTALLMENT_FEATURES = _mart_sql(
    """(SELECT *, coalesce(amt_instalment, 0) AS scheduled, coalesce(amt_payment, 0) AS paid
        FROM installments_payments)""",
    "installment",
)

PAYMENT_GAPS = """
SELECT sk_id_curr, sk_id_prev, num_instalment_number, if(unpaid > 0, unpaid, 0) AS shortfall,
       days_entry_payment - days_instalment AS days_late,
       (days_entry_payment > days_instalment) IS TRUE AS is_late,
       (amt_payment < amt_instalment) IS TRUE AS is_short
FROM (SELECT *, ifnull(amt_instalment, 0) - ifnull(amt_payment, 0) AS unpaid
      FROM installments_payments)
WHERE is_late OR unpaid > 0"""

APPLICATIONS = """
SELECT *, 'train' AS dataset_split FROM application_train
UNION ALL BY NAME SELECT *, 'test' AS dataset_split FROM application_test"""

WIDE_MATRIX = f"SELECT * FROM ({APPLICATIONS})" + "".join(
    f" LEFT JOIN ({mart}) USING (sk_id_curr)"
    for mart in (
        BUREAU_FEATURES,
        PREVIOUS_APPLICATION_FEATURES,
        POS_CASH_FEATURES,
        CREDIT_CARD_FEATURES,
        INSTALLMENT_FEATURES,
    )
)

# Data type of each feature, in feature matrix column order.
APPLICATION_FEATURES = {
    f.name: f.dataType.simpleString() for f in APPLICATION_TRAIN.fields[2:]
}
MATRIX_FEATURES = APPLICATION_FEATURES | {
    f"{prefix}_{name}": dtype
    for prefix, measures in _FEATURES.items()
    for name, (_, dtype) in measures.items()
}


def _pack_by_type_sql(table: str, feature_types: dict[str, str]) -> str:
    def column_list_sql(*dtypes: str) -> str:
        return ", ".join(
            name for name, dtype in feature_types.items() if dtype in dtypes
        )

    return f"""
    SELECT sk_id_curr, target, dataset_split, emergencystate_mode,
           [{column_list_sql("bigint", "int")}] AS integer_values,
           [{column_list_sql("double")}] AS double_values,
           [{column_list_sql("string")}] AS string_values
    FROM ({table})"""


APPLICATIONS_UNION = _pack_by_type_sql(APPLICATIONS, APPLICATION_FEATURES)
FEATURE_MATRIX = _pack_by_type_sql(WIDE_MATRIX, MATRIX_FEATURES)

ARREARS_TIMELINE_FEATURES = f"""
WITH reports AS (
    SELECT sk_id_curr, 'bureau' AS product, months_balance, {STATUS_LEVEL} >= 1 AS late
    FROM bureau_balance JOIN bureau USING (sk_id_bureau)
    UNION ALL SELECT sk_id_curr, 'pos', months_balance, sk_dpd > 0 FROM pos_cash_balance
    UNION ALL SELECT sk_id_curr, 'card', months_balance, sk_dpd > 0 FROM credit_card_balance),
calendar AS (
    SELECT sk_id_curr, product, months_balance AS m, coalesce(bool_or(late), false) AS late
    FROM reports WHERE months_balance <= 0 GROUP BY ALL),
islands AS (
    SELECT *, m - row_number() OVER (PARTITION BY sk_id_curr, product, late ORDER BY m) AS spell
    FROM calendar),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY sk_id_curr, product, late, spell) AS size FROM islands)
SELECT sk_id_curr, product, count(*) AS observed_months, count(*) FILTER (late) AS late_months,
       count(*) FILTER (m >= -3) AS observed_months_3m,
       count(*) FILTER (late AND m >= -3) AS late_months_3m,
       count(*) FILTER (m >= -12) AS observed_months_12m,
       count(*) FILTER (late AND m >= -12) AS late_months_12m,
       max(m) FILTER (late) AS latest_late_month,
       count(DISTINCT spell) FILTER (late) AS spell_count,
       coalesce(max(size) FILTER (late), 0) AS longest_spell_months
FROM sized GROUP BY sk_id_curr, product"""
