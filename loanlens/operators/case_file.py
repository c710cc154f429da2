"""Look up one applicant's records across all history tables for case review.

Every filter is an equality or a short IN list, which Spark pushes down to Parquet. On the
warehouse's sorted tables, a lookup therefore reads a few row groups instead of the full table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanlens.columns import ACCOUNT_ID, APPLICANT_ID, LOAN_ID
from loanlens.operators.matrix import Tables
from loanlens.operators.reshape import union_all

_MAX_LISTED_ACCOUNTS = 1_000
_TIMELINE_COLUMN_TYPES = {
    "contract_id": "bigint",
    "day": "double",
    "status": "string",
    "amount": "double",
    "days_overdue": "double",
}
_MONTHS_TO_DAYS_SQL = "30 * months_balance"

# SQL expressions that map each history table to the timeline columns.
HISTORY_COLUMNS = {
    "bureau": (
        ACCOUNT_ID,
        "days_credit",
        "credit_active",
        "amt_credit_sum",
        "credit_day_overdue",
    ),
    "bureau_balance": (ACCOUNT_ID, _MONTHS_TO_DAYS_SQL, "status", "NULL", "NULL"),
    "previous_application": (
        LOAN_ID,
        "days_decision",
        "name_contract_status",
        "amt_credit",
        "NULL",
    ),
    "pos_cash_balance": (
        LOAN_ID,
        _MONTHS_TO_DAYS_SQL,
        "name_contract_status",
        "NULL",
        "sk_dpd",
    ),
    "credit_card_balance": (
        LOAN_ID,
        _MONTHS_TO_DAYS_SQL,
        "name_contract_status",
        "amt_balance",
        "sk_dpd",
    ),
    "installments_payments": (
        LOAN_ID,
        "days_instalment",
        "if(amt_payment IS NULL, 'Unpaid', 'Paid')",
        "amt_payment",
        "days_entry_payment - days_instalment",
    ),
}


def get_applicant_records(
    tables: Tables, table_name: str, applicant_id: int
) -> DataFrame:
    """Return an applicant's rows from any table, unchanged and including duplicates.

    Monthly account balances have no applicant id, so they are filtered by the applicant's account
    ids, using an IN list or a semi join if there are too many.
    """
    if APPLICANT_ID in tables[table_name].columns:
        return tables[table_name].where(col(APPLICANT_ID) == applicant_id)
    accounts = get_applicant_records(tables, "bureau", applicant_id).select(ACCOUNT_ID)
    account_ids = [
        row[ACCOUNT_ID] for row in accounts.distinct().take(_MAX_LISTED_ACCOUNTS + 1)
    ]
    if len(account_ids) > _MAX_LISTED_ACCOUNTS:
        return tables[table_name].join(accounts, ACCOUNT_ID, "left_semi")
    return tables[table_name].where(col(ACCOUNT_ID).isin(account_ids))


def get_ordered_history(
    tables: Tables, table_name: str, applicant_id: int
) -> DataFrame:
    """Return an applicant's rows from one history table, oldest first and then by contract id."""
    contract_col, day_expr, *_ = HISTORY_COLUMNS[table_name]
    return get_applicant_records(tables, table_name, applicant_id).orderBy(
        F.expr(day_expr), contract_col
    )


def build_timeline(tables: Tables, applicant_id: int) -> DataFrame:
    """Union an applicant's rows from all history tables into a common schema, oldest first.

    ``day`` is relative to the application date, with 30-day months. An unknown id returns no rows.
    """

    def select_events(table_name: str) -> DataFrame:
        column_specs = zip(
            HISTORY_COLUMNS[table_name], _TIMELINE_COLUMN_TYPES.items(), strict=True
        )
        casts = [
            f"CAST({expr} AS {dtype}) AS {column}"
            for expr, (column, dtype) in column_specs
        ]
        return get_applicant_records(tables, table_name, applicant_id).selectExpr(
            f"'{table_name}' AS source", *casts
        )

    return union_all(map(select_events, HISTORY_COLUMNS)).orderBy(
        "day", "source", "contract_id"
    )
