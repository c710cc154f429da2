"""Tests for arrears timeline features: edge-case inputs and shuffles in the query plan."""

import re

from loanlens.operators.lookups import create_local_df
from loanlens.operators.timelines import arrears_calendar, timeline_features
from loanlens.queries import marts
from loanlens.session import overridden
from tests.helpers import collect_by_key

LOAN_MONTHS_SCHEMA = "sk_id_curr bigint, months_balance bigint, sk_dpd bigint"
SCHEMAS = {
    "bureau": "sk_id_bureau bigint, sk_id_curr bigint",
    "bureau_balance": "sk_id_bureau bigint, months_balance bigint, status string",
    "pos_cash_balance": LOAN_MONTHS_SCHEMA,
    "credit_card_balance": LOAN_MONTHS_SCHEMA,
}


def compute_features(spark, **rows_by_table):
    tables = {
        name: create_local_df(spark, rows_by_table.get(name, []), SCHEMAS[name])
        for name in SCHEMAS
    }
    features_by_key = collect_by_key(
        timeline_features(arrears_calendar(tables)), "sk_id_curr", "product"
    )
    return {key: row[2:] for key, row in features_by_key.items()}


def test_on_time_or_missing_month_ends_arrears_spell(spark):
    overdue_rows = [(1, month, 5) for month in (-1, -13, -4, -(2**40), -12, 0, -14, -3)]
    actual = compute_features(
        spark,
        pos_cash_balance=[
            *overdue_rows,
            *overdue_rows,
            (1, -2, 0),
            (1, -13, 0),
            (1, 1, 5),
        ],
    )
    assert actual == {(1, "pos"): (9, 8, 4, 3, 6, 5, 0, 4, 3)}


def test_handles_null_applicant_ids_months_and_days_past_due(spark):
    card_rows = [
        (None, -1, 9),
        (None, -2, 9),
        (1, -5, None),
        (1, None, 9),
        (2, None, 9),
        (3, 1, 9),
    ]
    assert compute_features(spark, credit_card_balance=card_rows) == {
        (None, "card"): (2, 2, 2, 2, 2, 2, -1, 1, 2),
        (1, "card"): (1, 0, 0, 0, 1, 0, None, 0, 0),
    }


def test_bureau_balances_join_to_every_account_holder(spark):
    bureau_rows = [(10, 1), (10, 1), (11, 1), (11, 2), (12, None), (13, 3), (None, 4)]
    balance_rows = [
        (10, -1, "1"),
        (10, -1, "C"),
        (10, -2, None),
        (11, -2, "2"),
        (11, -3, ""),
    ]
    balance_rows += [
        (12, -20, "X"),
        (13, 1, "1"),
        (13, None, "1"),
        (99, -1, "1"),
        (None, -1, "1"),
    ]
    assert compute_features(spark, bureau=bureau_rows, bureau_balance=balance_rows) == {
        (1, "bureau"): (3, 2, 3, 2, 3, 2, -1, 1, 2),
        (2, "bureau"): (2, 1, 2, 1, 2, 1, -2, 1, 1),
        (None, "bureau"): (1, 0, 0, 0, 0, 0, None, 0, 0),
    }


def test_empty_history_tables_produce_no_features(spark):
    assert compute_features(spark) == {}


def test_plan_does_not_shuffle_monthly_rows(spark, tiny_dir, capsys):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        marts.arrears_timeline_features(spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and not any(
        "months_balance" in columns for columns in shuffle_inputs
    )
    assert not re.search("Window|Broadcast", plan)
