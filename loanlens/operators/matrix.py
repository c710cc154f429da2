"""Build the feature matrix by joining applications to their credit history features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from loanlens.columns import ACCOUNT_ID, APPLICANT_ID, LABEL, SPLIT
from loanlens.functions.literals import quoted
from loanlens.operators import marts
from loanlens.operators.lookups import prefilter_by_ids

Tables = Mapping[str, DataFrame]

APPLICATION_TABLES = ("application_train", "application_test")
APPLICANT_HISTORIES = (
    "bureau",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
)
HISTORY_TABLES = (*APPLICANT_HISTORIES, "bureau_balance")

# Maps each mart to its builder function and source tables, in join order.
HISTORY_MARTS = {
    "bureau_features": (marts.bureau_features, "bureau", "bureau_balance"),
    "previous_application_features": (
        marts.previous_application_features,
        "previous_application",
    ),
    "pos_cash_features": (marts.pos_cash_features, "pos_cash_balance"),
    "credit_card_features": (marts.credit_card_features, "credit_card_balance"),
    "installment_features": (marts.installment_features, "installments_payments"),
}

# Features shown in applicant previews and summaries.
HEADLINE_FEATURES = (
    "amt_income_total",
    "amt_credit",
    "bureau_credit_count",
    "bureau_total_debt_amount",
    "card_avg_utilization",
    "installment_late_payment_share",
)

# SQL templates for the train and test views, with a placeholder for the stored table's name.
SPLIT_VIEWS = {
    f"feature_matrix_{split}": (
        f"SELECT * EXCEPT ({excluded_cols}) FROM {{feature_matrix}} WHERE {SPLIT} = '{split}'"
    )
    for split, excluded_cols in (("train", SPLIT), ("test", f"{SPLIT}, {LABEL}"))
}


def union_applications(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the labelled and unlabelled applications, tagging each row with ``dataset_split``."""
    test_cols = {LABEL: lit(None).cast("bigint"), SPLIT: lit("test")}
    return train_df.withColumn(SPLIT, lit("train")).unionByName(
        test_df.withColumns(test_cols)
    )


def build_history_marts(tables: Tables) -> dict[str, DataFrame]:
    """Build the five applicant-level marts, keyed by name."""
    return {
        name: build(*[tables[source] for source in sources])
        for name, (build, *sources) in HISTORY_MARTS.items()
    }


def join_history_features(
    applications: DataFrame, feature_dfs: Iterable[DataFrame], bucketed: bool = False
) -> DataFrame:
    """Left-join applicant-level marts. A missing history gives null features, including counts.

    The join key is the marts' grouping key, so only the applications are shuffled, and that shuffle
    is skipped if they are ``bucketed`` like the marts. The many application columns are packed into
    one struct so that the joins copy them as a block rather than field by field; the optimizer
    still prunes unused fields.
    """
    fields = ", ".join(
        quoted(column) for column in applications.columns if column != APPLICANT_ID
    )
    df = applications.selectExpr(APPLICANT_ID, f"struct({fields}) AS application")
    df = df if bucketed else df.repartition(APPLICANT_ID)
    for mart_df in feature_dfs:
        df = df.join(mart_df, APPLICANT_ID, "left")
    return df.selectExpr(APPLICANT_ID, "application.*", *map(quoted, df.columns[2:]))


def feature_matrix(tables: Tables) -> DataFrame:
    """Return all applications with their 75 history features, before any cleaning."""
    applications = union_applications(
        tables["application_train"], tables["application_test"]
    )
    return join_history_features(applications, build_history_marts(tables).values())


def build_labelled_matrix(tables: Tables) -> DataFrame:
    """Build the train split of the feature matrix without reading the unlabelled applications."""
    return join_history_features(
        tables["application_train"], build_history_marts(tables).values()
    )


def select_train_split(matrix: DataFrame) -> DataFrame:
    """Return the labelled rows."""
    return matrix.where(col(SPLIT) == "train").drop(SPLIT)


def test_view(matrix: DataFrame) -> DataFrame:
    """Return the unlabelled rows, without the label column."""
    return matrix.where(col(SPLIT) == "test").drop(SPLIT, LABEL)


def register_views(matrix: DataFrame) -> None:
    """Register the ``feature_matrix_train`` and ``feature_matrix_test`` temporary views."""
    select_train_split(matrix).createOrReplaceTempView("feature_matrix_train")
    test_view(matrix).createOrReplaceTempView("feature_matrix_test")


def filter_tables_by_applicant(
    tables: Tables, condition: Column
) -> dict[str, DataFrame]:
    """Filter the labelled applications and all history tables by a condition on the applicant id.

    The predicate is pushed down to each scan. ``bureau_balance`` has no applicant id, so the
    optimizer cannot filter it; it is prefiltered by account id instead.
    """
    table_names = ("application_train", *APPLICANT_HISTORIES)
    filtered_tables = {name: tables[name].where(condition) for name in table_names}
    (balance_df,) = prefilter_by_ids(
        filtered_tables["bureau"].select(ACCOUNT_ID), tables["bureau_balance"]
    )
    return {**filtered_tables, "bureau_balance": balance_df}
