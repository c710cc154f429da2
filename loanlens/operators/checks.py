"""Data quality checks for raw tables, the feature matrix, model input and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from loanlens.columns import (
    ACCOUNT_ID,
    APPLICANT_ID,
    COHORT,
    LABEL,
    LOAN_ID,
    SCORE,
    SCORE_SET_KEYS,
    SPLIT,
)
from loanlens.errors import DataQualityError
from loanlens.functions.aggregates import alias_with_prefix
from loanlens.functions.numeric import is_finite
from loanlens.operators.key_rules import (
    KeyRule,
    count_violations,
    disjoint,
    has_parent,
    unique,
    violating_keys,
)
from loanlens.operators.matrix import APPLICANT_HISTORIES, APPLICATION_TABLES, Tables
from loanlens.operators.model_input import FeatureRoles, feature_names
from loanlens.operators.scores import is_binary_label, is_probability

# Loan history tables, mapped to the display names used in check names.
_LOAN_HISTORY_TABLES = {
    "pos_cash_balance": "POS_CASH",
    "credit_card_balance": "credit_card",
    "installments_payments": "installments",
}
_MAX_REPORTED_FAILURES = 20


def _unique_applicant_rule(title: str, *tables: str) -> KeyRule:
    return unique(f"{title} duplicate SK_ID_CURR", APPLICANT_ID, *(tables or [title]))


def _application_fk_rule(
    table: str, wording: str = "rows without application parent"
) -> KeyRule:
    name = f"{_LOAN_HISTORY_TABLES.get(table, table)} {wording}"
    return has_parent(name, APPLICANT_ID, table, *APPLICATION_TABLES)


def _foreign_key_rule(child: str, key: str, parent: str) -> KeyRule:
    name = f"{_LOAN_HISTORY_TABLES.get(child, child)} rows without {parent} parent"
    return has_parent(name, key, child, parent)


# Foreign keys below the applicant level, as (child table, key, parent table).
_FOREIGN_KEYS = [
    ("bureau_balance", ACCOUNT_ID, "bureau"),
    *[(table, LOAN_ID, "previous_application") for table in _LOAN_HISTORY_TABLES],
]

ADVISORY_RULES = (
    *map(_unique_applicant_rule, APPLICATION_TABLES),
    disjoint("train-test overlapping SK_ID_CURR", APPLICANT_ID, *APPLICATION_TABLES),
    *[
        _application_fk_rule(table, "orphan SK_ID_CURR")
        for table in ("bureau", "previous_application")
    ],
    *map(_application_fk_rule, _LOAN_HISTORY_TABLES),
    *[_foreign_key_rule(*foreign_key) for foreign_key in _FOREIGN_KEYS],
)

# Sources routinely contain monthly balances and payments with no parent account or loan record.
# The marts tolerate these orphans, so only applicant-level rules can block a build.
BLOCKING_RULES = (
    *map(_unique_applicant_rule, (*APPLICATION_TABLES, "feature_matrix")),
    _unique_applicant_rule("applications", *APPLICATION_TABLES),
    *map(_application_fk_rule, APPLICANT_HISTORIES),
)


def check_key_integrity(tables: Tables) -> DataFrame:
    """Count the violations of each advisory rule: duplicates, train-test overlap and orphans."""
    return count_violations(tables, ADVISORY_RULES)


def find_orphan_history_keys(tables: Tables) -> DataFrame:
    """Return the account and loan ids that have history rows but no parent record."""
    rules = [
        has_parent(child, key, child, parent) for child, key, parent in _FOREIGN_KEYS
    ]
    return violating_keys(tables, rules).toDF(
        "child_table", "parent_key", "orphan_rows"
    )


def find_duplicate_applicants(df: DataFrame) -> DataFrame:
    """Return each duplicated applicant id with its number of ``surplus_rows``."""
    duplicates = violating_keys({"rows": df}, [_unique_applicant_rule("rows")])
    return duplicates.drop("check_name").toDF(APPLICANT_ID, "surplus_rows")


def check_feature_matrix(
    tables: Tables, matrix: DataFrame, expected_positives: int | None = None
) -> DataFrame:
    """Run the checks that a matrix built from ``tables`` must pass before it is published.

    The positive label count must equal ``expected_positives``, which defaults to the source count.
    """
    labels = (
        matrix.selectExpr("true AS built", f"{SPLIT} = 'train' AS train", LABEL)
        .union(tables["application_train"].selectExpr("false", "true", LABEL))
        .union(tables["application_test"].selectExpr("false", "false", "NULL"))
    )

    def row_count_diff(condition: str, expected: int | None = None):
        expected_sql = (
            f"count_if(NOT built AND {condition})"
            if expected is None
            else int(expected)
        )
        return expr(f"abs(count_if(built AND {condition}) - {expected_sql})")

    count_diffs = labels.agg(
        row_count_diff("true").alias("feature_matrix row count"),
        row_count_diff("train").alias("train row count"),
        row_count_diff(f"train AND {LABEL} = 1", expected_positives).alias(
            "train positive count"
        ),
    )
    source_tables = {
        name: tables[name] for name in (*APPLICATION_TABLES, *APPLICANT_HISTORIES)
    }
    return (
        count_violations({**source_tables, "feature_matrix": matrix}, BLOCKING_RULES)
        .unionByName(count_diffs.unpivot([], None, "check_name", "violations"))
        .selectExpr(
            "check_name", "violations AS violation_rows", "violations = 0 AS passed"
        )
    )


def check_model_frames(train: DataFrame, test: DataFrame) -> DataFrame:
    """Check for matching features, unique ids and binary training labels. Returns one row."""
    roles = FeatureRoles.of(train)
    ids = train.select(
        APPLICANT_ID, lit(True).alias("train"), (~is_binary_label()).alias("invalid")
    )
    ids = ids.union(test.selectExpr(APPLICANT_ID, "false", "false"))
    counts_by_id = ids.groupBy(APPLICANT_ID).agg(
        *alias_with_prefix(train=count_if("train"), test=count_if(~col("train"))),
        count_if("invalid").alias("invalid"),
    )

    def duplicate_count_sql(split: str) -> str:
        return f"coalesce(sum({split}), 0) - count_if({split} > 0 AND {APPLICANT_ID} IS NOT NULL)"

    return counts_by_id.selectExpr(
        "coalesce(sum(train), 0) AS train_rows",
        "coalesce(sum(test), 0) AS test_rows",
        f"{len(roles.numeric)} AS numeric_feature_count",
        f"{len(roles.categorical)} AS categorical_feature_count",
        f"{feature_names(train) == feature_names(test)} AS same_features",
        f"{duplicate_count_sql('train')} AS train_duplicate_ids",
        f"{duplicate_count_sql('test')} AS test_duplicate_ids",
        "coalesce(sum(invalid), 0) AS invalid_labels",
    ).withColumn(
        "passed",
        expr(
            "same_features AND train_duplicate_ids + test_duplicate_ids + invalid_labels = 0"
        ),
    )


def check_scores(scores: DataFrame, expected_test_rows: int) -> DataFrame:
    """Count the violations in each score set. Test sets need no labels but must be complete."""
    is_test = col(COHORT) == "test"
    violation_counts = {
        "null_scores": count_if(isnull(SCORE)),
        "non_finite_scores": count_if(~is_finite(SCORE)),
        "out_of_range_scores": count_if(is_finite(SCORE) & ~is_probability()),
        "duplicate_ids": count("*") - count_distinct(APPLICANT_ID),
        "invalid_labels": count_if(~is_test & ~is_binary_label()),
    }
    passed_sql = f"{' + '.join(violation_counts)} = 0 AND row_count = coalesce(expected_rows, row_count)"
    return (
        scores.groupBy(*SCORE_SET_KEYS)
        .agg(*alias_with_prefix(row_count=count("*"), **violation_counts))
        .withColumn(
            "expected_rows", when(is_test, lit(expected_test_rows).cast("bigint"))
        )
        .withColumn("passed", expr(passed_sql))
    )


def collect_failures(checks: DataFrame) -> list[dict]:
    """Collect the first failing rows of a check table for an error or log message."""
    return [
        row.asDict() for row in checks.where("NOT passed").take(_MAX_REPORTED_FAILURES)
    ]


def require_passed(checks: DataFrame, subject: str) -> None:
    """Raise ``DataQualityError`` if any row of a check table failed."""
    if failures := collect_failures(checks):
        failure_count = checks.where("NOT passed").count()
        raise DataQualityError(
            f"{subject} failed in {failure_count:,} case(s), first: {failures}"
        )
