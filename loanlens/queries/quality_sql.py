"""The data quality audits and checks in DuckDB SQL."""

from __future__ import annotations

from loanlens.operators.profiling import NATURAL_KEYS
from loanlens.queries.features_sql import CATEGORICAL, NUMERIC, cleaned_number
from loanlens.queries.marts_sql import APPLICATIONS, WIDE_MATRIX
from loanlens.sources.schemas import APPLICATION_TRAIN, SOURCE_SCHEMAS

_APPLICANTS = f"({APPLICATIONS})"
_MATRIX = f"({WIDE_MATRIX})"
_LOAN_TABLES = {
    "POS_CASH": "pos_cash_balance",
    "credit_card": "credit_card_balance",
    "installments": "installments_payments",
}
_RECORD_TABLES = ("bureau", "previous_application")


def _percent_sql(numerator: str, denominator: str) -> str:
    return f"round_even({numerator} * 1000000 / nullif({denominator}, 0), 0) / 10000"


def _duplicate_count_sql(table: str) -> str:
    return f"SELECT count(*) - count(DISTINCT sk_id_curr) FROM {table}"


def _orphan_count_sql(child: str, parent: str, join_key: str = "sk_id_curr") -> str:
    return f"SELECT count(*) FROM {child} ANTI JOIN {parent} USING ({join_key})"


def _row_count_diff_sql(matrix_filter: str, source: str) -> str:
    return f"abs((SELECT count(*) FROM {_MATRIX} WHERE {matrix_filter}) - (SELECT count(*) FROM {source}))"


def _union_checks_sql(checks: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, ({count_sql}) AS violations"
        for name, count_sql in checks.items()
    )


_COMMON_CHECKS = {
    "application_train duplicate SK_ID_CURR": _duplicate_count_sql("application_train"),
    "application_test duplicate SK_ID_CURR": _duplicate_count_sql("application_test"),
    **{
        f"{display_name} rows without application parent": _orphan_count_sql(
            table, _APPLICANTS
        )
        for display_name, table in _LOAN_TABLES.items()
    },
}

KEY_INTEGRITY_CHECKS = _union_checks_sql(
    {
        **_COMMON_CHECKS,
        "train-test overlapping SK_ID_CURR": (
            "SELECT count(*) FROM application_train JOIN application_test USING (sk_id_curr)"
        ),
        **{
            f"{table} orphan SK_ID_CURR": _orphan_count_sql(table, _APPLICANTS)
            for table in _RECORD_TABLES
        },
        "bureau_balance rows without bureau parent": (
            _orphan_count_sql("bureau_balance", "bureau", "sk_id_bureau")
        ),
        **{
            f"{display_name} rows without previous_application parent": (
                _orphan_count_sql(table, "previous_application", "sk_id_prev")
            )
            for display_name, table in _LOAN_TABLES.items()
        },
    }
)

_GATE_CHECKS = {
    **_COMMON_CHECKS,
    "applications duplicate SK_ID_CURR": _duplicate_count_sql(_APPLICANTS),
    "feature_matrix duplicate SK_ID_CURR": _duplicate_count_sql(_MATRIX),
    **{
        f"{t} rows without application parent": _orphan_count_sql(t, _APPLICANTS)
        for t in _RECORD_TABLES
    },
    "feature_matrix row count": _row_count_diff_sql("true", _APPLICANTS),
    "train row count": _row_count_diff_sql(
        "dataset_split = 'train'", "application_train"
    ),
    "train positive count": _row_count_diff_sql(
        "target = 1", "application_train WHERE target = 1"
    ),
}

BUILD_GATE_CHECKS = f"""
SELECT check_name, violations AS violation_rows, violations = 0 AS passed
FROM ({_union_checks_sql(_GATE_CHECKS)})"""

_TABLE_SIZES = " UNION ALL ".join(
    f"""SELECT '{table}' AS item, count(*) AS "rows",
               (SELECT count(*) FROM (DESCRIBE {table})) AS "columns" FROM {table}"""
    for table in SOURCE_SCHEMAS
)
_NULL_COUNTS = ", ".join(
    f"count(*) - count({name})" for name in APPLICATION_TRAIN.names
)

_APPLICATION_NULL_COUNTS = f"""
SELECT n, generate_subscripts(nulls, 1) AS column_index, unnest({APPLICATION_TRAIN.names}) AS item,
       unnest(nulls) AS missing
FROM (SELECT count(*) AS n, [{_NULL_COUNTS}] AS nulls FROM application_train)"""

MOST_MISSING_COLUMNS = f"""
SELECT row_number() OVER (ORDER BY missing DESC, column_index)::INT AS place, item AS column_name,
       missing AS missing_count, {_percent_sql("missing", "n")} AS missing_pct
FROM ({_APPLICATION_NULL_COUNTS}) QUALIFY place <= 15"""

LABEL_BALANCE = """
SELECT count(*) AS total, count(*) FILTER (target = 1) AS difficulties,
       avg(target) AS difficulty_rate
FROM application_train"""

RAW_DATA_AUDIT = f"""
WITH gaps AS ({_APPLICATION_NULL_COUNTS}),
labels AS (SELECT [total, difficulties, difficulty_rate] AS found FROM ({LABEL_BALANCE}))
SELECT 'table' AS section, item, unnest(['rows', 'columns']) AS measure,
       unnest(["rows", "columns"])::DOUBLE AS value
FROM ({_TABLE_SIZES})
UNION ALL SELECT 'missingness', item, 'missing_count', missing FROM gaps
UNION ALL SELECT 'missingness', item, 'missing_pct', {_percent_sql("missing", "n")} FROM gaps
UNION ALL SELECT 'keys', check_name, 'violations', violations FROM ({KEY_INTEGRITY_CHECKS})
UNION ALL SELECT 'label', 'application_train',
                 unnest(['total', 'difficulties', 'difficulty_rate']), unnest(found) FROM labels"""

ORPHAN_HISTORY_KEYS = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, {join_key} AS parent_key, count(*) AS orphan_rows
        FROM {child} ANTI JOIN {parent} USING ({join_key}) GROUP BY {join_key}"""
    for child, join_key, parent in [
        ("bureau_balance", "sk_id_bureau", "bureau"),
        *[
            (table, "sk_id_prev", "previous_application")
            for table in _LOAN_TABLES.values()
        ],
    ]
)

HISTORY_DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, n AS row_count, keys AS distinct_keys,
               n - keys AS key_violations, n - variants AS copied_rows
        FROM (SELECT (SELECT count(*) FROM {table}) AS n,
                     (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS variants,
                     (SELECT count(*) FROM (SELECT DISTINCT {", ".join(key_cols)} FROM {table})
                      WHERE COLUMNS(*) IS NOT NULL) AS keys)"""
    for table, key_cols in NATURAL_KEYS.items()
)

_NULL_CONDITIONS = [f"{name} IS NULL" for name in NUMERIC + CATEGORICAL]
_NULL_AFTER_CLEANING_CONDITIONS = [
    f"{cleaned_number(name)} IS NULL" for name in NUMERIC
] + _NULL_CONDITIONS[len(NUMERIC) :]

MATRIX_MISSINGNESS = f"""
SELECT *, {_percent_sql("missing_count", "row_count")} AS missing_pct,
       rank() OVER (PARTITION BY dataset_split ORDER BY missing_count DESC)::INT AS missing_rank
FROM (
    SELECT dataset_split, feature, count(*) AS row_count, count(*) FILTER (gap) AS null_count,
           count(*) FILTER (unusable) AS missing_count
    FROM (SELECT dataset_split, unnest({NUMERIC + CATEGORICAL}) AS feature,
                 unnest([{", ".join(_NULL_CONDITIONS)}]) AS gap, unnest([{", ".join(_NULL_AFTER_CLEANING_CONDITIONS)}]) AS unusable
          FROM {_MATRIX})
    GROUP BY dataset_split, feature)"""

MODEL_FRAME_CHECKS = f"""
SELECT *, train_duplicate_ids + test_duplicate_ids + invalid_labels = 0 AS passed
FROM (SELECT (SELECT count(*) FROM application_train) AS train_rows,
             (SELECT count(*) FROM application_test) AS test_rows,
             {len(NUMERIC)} AS numeric_feature_count,
             {len(CATEGORICAL)} AS categorical_feature_count,
             true AS same_features,
             ({_duplicate_count_sql("application_train")}) AS train_duplicate_ids,
             ({_duplicate_count_sql("application_test")}) AS test_duplicate_ids,
             (SELECT count(*) FROM application_train
              WHERE target IS NULL OR target NOT IN (0, 1)) AS invalid_labels)"""

SCORE_CHECKS = """
SELECT *, null_scores + non_finite_scores + out_of_range_scores + duplicate_ids + invalid_labels = 0
          AND (expected_rows IS NULL OR row_count = expected_rows) AS passed
FROM (
    SELECT model_name, cohort, count(*) AS row_count,
           count(*) FILTER (p IS NULL) AS null_scores,
           count(*) FILTER (NOT isfinite(p)) AS non_finite_scores,
           count(*) FILTER (isfinite(p) AND (p < 0 OR p > 1)) AS out_of_range_scores,
           count(*) - count(DISTINCT sk_id_curr) AS duplicate_ids,
           count(*) FILTER (cohort != 'test' AND coalesce(target, -1) NOT IN (0, 1))
               AS invalid_labels,
           CASE WHEN cohort = 'test' THEN (SELECT count(*) FROM sample_submission) END
               AS expected_rows
    FROM (SELECT *, predicted_probability AS p FROM model_scores) GROUP BY model_name, cohort)"""
