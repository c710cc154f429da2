"""Aggregate credit histories into 75 features, with one row per applicant.

Rows are not deduplicated. Loan histories are grouped by their own applicant id, so loans missing
from the previous applications table are still included. All measures use map-side aggregation and
distinct values are shuffled by (applicant, value), so no task holds the full history of a heavily
skewed applicant id, such as a pooled dealer account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    lit,
    nullif,
    shiftright,
    when,
)

from loanlens.columns import ACCOUNT_ID, APPLICANT_ID, LOAN_ID
from loanlens.functions import repayment
from loanlens.functions.aggregates import (
    alias_with_prefix,
    coalesce_zero,
    fraction_where,
    sum_or_zero,
)
from loanlens.functions.numeric import safe_ratio
from loanlens.operators.lookups import skew_join

INSTALLMENT_NUMBER = "num_instalment_number"


def _count_equal(column: str, value: str) -> Column:
    return count_if(col(column) == value)


def _avg_and_max(**measures: Column | str) -> dict[str, Column]:
    return {
        f"{prefix}_{name}": agg_func(value)
        for name, value in measures.items()
        for prefix, agg_func in (("avg", avg), ("max", F.max))
    }


def _loan_month_aggregates() -> dict[str, Column]:
    return {
        "month_count": count("*"),
        "contract_count": count_distinct(LOAN_ID),
        "oldest_month": F.min("months_balance"),
        "latest_month": F.max("months_balance"),
    }


def _days_past_due_aggregates() -> dict[str, Column]:
    return {
        **_avg_and_max(dpd="sk_dpd", dpd_def="sk_dpd_def"),
        "delinquent_month_share": fraction_where(col("sk_dpd") > 0),
    }


def bureau_balance_rollup(months: DataFrame) -> DataFrame:
    """Aggregate monthly records into the month range and arrears of each bureau account."""
    level = repayment.delinquency_level()
    measures = alias_with_prefix(
        "bureau_",
        balance_month_count=count("*"),
        oldest_balance_month=F.min("months_balance"),
        latest_balance_month=F.max("months_balance"),
        delinquent_month_count=count_if(level >= repayment.DELINQUENT_LEVEL),
        severe_delinquent_month_count=count_if(level >= repayment.SEVERE_LEVEL),
        max_monthly_status=F.max(level),
    )
    return months.groupBy(ACCOUNT_ID).agg(*measures)


def bureau_accounts_enriched(accounts: DataFrame, months: DataFrame) -> DataFrame:
    """Join accounts to their monthly rollup. Aggregating first avoids fan-out that inflates amounts."""
    return skew_join(accounts, bureau_balance_rollup(months), ACCOUNT_ID, "left")


def _aggregate_monthly_arrears(accounts: DataFrame, months: DataFrame) -> DataFrame:
    """Aggregate account rollups per applicant. Duplicate accounts are joined as one weighted row."""
    count_cols = (
        "balance_month_count",
        "delinquent_month_count",
        "severe_delinquent_month_count",
    )
    features = alias_with_prefix(
        "bureau_",
        **{
            name: sum_or_zero(col(f"bureau_{name}") * col("copies"))
            for name in count_cols
        },
        max_monthly_status=F.max(coalesce_zero("bureau_max_monthly_status")),
    )
    return (
        accounts.groupBy(ACCOUNT_ID, APPLICANT_ID)
        .agg(count("*").alias("copies"))
        .join(bureau_balance_rollup(months), ACCOUNT_ID, "left")
        .groupBy(APPLICANT_ID)
        .agg(*features)
    )


def bureau_features(accounts: DataFrame, months: DataFrame) -> DataFrame:
    """Aggregate each applicant's exposure and arrears at other lenders."""
    features = alias_with_prefix(
        "bureau_",
        credit_count=count("*"),
        active_credit_count=_count_equal("credit_active", "Active"),
        closed_credit_count=_count_equal("credit_active", "Closed"),
        credit_type_count=count_distinct("credit_type"),
        oldest_credit_days=F.min("days_credit"),
        most_recent_credit_days=F.max("days_credit"),
        avg_credit_days=avg("days_credit"),
        max_credit_day_overdue=F.max("credit_day_overdue"),
        total_credit_prolong=sum_or_zero("cnt_credit_prolong"),
        total_credit_amount=sum_or_zero("amt_credit_sum"),
        total_debt_amount=sum_or_zero("amt_credit_sum_debt"),
        total_overdue_amount=sum_or_zero("amt_credit_sum_overdue"),
        max_overdue_amount=F.max(coalesce_zero("amt_credit_sum_overdue")),
        total_annuity=sum_or_zero("amt_annuity"),
    )
    exposure_df = accounts.groupBy(APPLICANT_ID).agg(*features)
    return exposure_df.join(
        _aggregate_monthly_arrears(accounts, months), APPLICANT_ID, "left"
    )


def previous_application_features(applications: DataFrame) -> DataFrame:
    """Aggregate the decisions, products, amounts and terms of previous applications to this lender.

    A second ``count_distinct`` would make Spark triple the rows. Instead, rows are pre-aggregated by
    contract type and portfolio, and a lag window counts only the first occurrence of each portfolio.
    """
    measures = {
        "days": "days_decision",
        "asked": "amt_application",
        "credit": "amt_credit",
        "annuity": "amt_annuity",
        "term": "cnt_payment",
        "ratio": safe_ratio("amt_credit", "amt_application"),
    }
    statuses = ("Approved", "Refused", "Canceled")
    subtotals_df = applications.groupBy(
        APPLICANT_ID, "name_contract_type", "name_portfolio"
    ).agg(
        *alias_with_prefix(rows=count("*"), latest=F.max("days_decision")),
        *[
            _count_equal("name_contract_status", status).alias(status)
            for status in statuses
        ],
        *alias_with_prefix(
            "sum_", **{name: F.sum(value) for name, value in measures.items()}
        ),
        *alias_with_prefix(
            "count_", **{name: count(value) for name, value in measures.items()}
        ),
    )

    def mean(name: str) -> Column:
        return safe_ratio(F.sum(f"sum_{name}"), F.sum(f"count_{name}"))

    features = alias_with_prefix(
        "previous_",
        application_count=F.sum("rows"),
        **{f"{status.lower()}_count": F.sum(status) for status in statuses},
        contract_type_count=count_distinct("name_contract_type"),
        portfolio_count=count(nullif("name_portfolio", "portfolio_before")),
        avg_decision_days=mean("days"),
        most_recent_decision_days=F.max("latest"),
        avg_application_amount=mean("asked"),
        total_application_amount=sum_or_zero("sum_asked"),
        avg_credit_amount=mean("credit"),
        total_credit_amount=sum_or_zero("sum_credit"),
        avg_annuity=mean("annuity"),
        avg_payment_count=mean("term"),
        avg_credit_to_application=mean("ratio"),
    )
    prev_portfolio = lag("name_portfolio").over(
        Window.partitionBy(APPLICANT_ID).orderBy("name_portfolio")
    )
    return (
        subtotals_df.withColumn("portfolio_before", prev_portfolio)
        .groupBy(APPLICANT_ID)
        .agg(*features)
    )


def pos_cash_features(months: DataFrame) -> DataFrame:
    """Aggregate the terms and days past due of point-of-sale and cash loans per applicant."""
    features = alias_with_prefix(
        "pos_",
        **_loan_month_aggregates(),
        avg_instalment_count=avg("cnt_instalment"),
        avg_future_instalment_count=avg("cnt_instalment_future"),
        **_days_past_due_aggregates(),
        completed_month_count=_count_equal("name_contract_status", "Completed"),
    )
    return months.groupBy(APPLICANT_ID).agg(*features)


def credit_card_features(months: DataFrame) -> DataFrame:
    """Aggregate card balances, utilisation (not clipped), payments and days past due per applicant."""
    features = alias_with_prefix(
        "card_",
        **_loan_month_aggregates(),
        **_avg_and_max(
            balance="amt_balance",
            credit_limit="amt_credit_limit_actual",
            utilization=safe_ratio("amt_balance", "amt_credit_limit_actual"),
        ),
        total_drawings=sum_or_zero("amt_drawings_current"),
        total_payments=sum_or_zero("amt_payment_total_current"),
        **_avg_and_max(total_receivable="amt_total_receivable"),
        **_days_past_due_aggregates(),
    )
    return months.groupBy(APPLICANT_ID).agg(*features)


def payment_gaps(payments: DataFrame) -> DataFrame:
    """Return the payment records that are late or have a shortfall, with days late and shortfall."""
    gap_cols = alias_with_prefix(
        shortfall=repayment.payment_shortfall(),
        days_late=repayment.days_late(),
        is_late=repayment.is_late(),
        is_short=repayment.is_underpaid(),
    )
    flagged_df = payments.select(APPLICANT_ID, LOAN_ID, INSTALLMENT_NUMBER, *gap_cols)
    return flagged_df.where("is_late OR shortfall > 0")


def count_installment_numbers(word_index: Column) -> Column:
    """Return an aggregate that counts the distinct instalment numbers in one 64-bit bitmap word."""
    bit_mask = expr(f"shiftleft(1L, int({INSTALLMENT_NUMBER} & 63))")
    return bit_count(
        bit_or(
            when(shiftright(INSTALLMENT_NUMBER, 6) == word_index, bit_mask).otherwise(0)
        )
    )


def installment_aggregates(
    contract_count: Column, number_count: Column, is_record: Column
) -> list[Column]:
    """Build the instalment aggregates, given distinct counts of loans and instalment numbers.

    The batch and streaming jobs share these aggregates and differ only in how they count distinct
    values. An unpaid instalment adds to the shortfall but is neither late nor underpaid. Rows where
    ``is_record`` is false only feed the two distinct counts, and must have null amounts and days.
    """
    record_count = count_if(is_record)
    return alias_with_prefix(
        "installment_",
        record_count=record_count,
        contract_count=contract_count,
        number_count=number_count,
        total_scheduled_amount=sum_or_zero("amt_instalment"),
        total_paid_amount=sum_or_zero("amt_payment"),
        total_shortfall=sum_or_zero(repayment.payment_shortfall()),
        payment_ratio=safe_ratio(
            sum_or_zero("amt_payment"), sum_or_zero("amt_instalment")
        ),
        **_avg_and_max(days_late=repayment.days_late()),
        late_payment_share=safe_ratio(count_if(repayment.is_late()), record_count),
        short_payment_share=safe_ratio(
            count_if(repayment.is_underpaid()), record_count
        ),
    )


def installment_features(payments: DataFrame) -> DataFrame:
    """Aggregate scheduled versus actual payments per applicant: shortfall, payment ratio and lateness.

    A second ``count_distinct`` would make Spark triple the rows of the largest table, so distinct
    instalment numbers are counted with a bitmap instead. Every record is aggregated in word 0, which
    covers numbers 0-63. The rare record outside that range is duplicated to set a bit in its own word.
    """
    word = col("word")
    record_word = shiftright(INSTALLMENT_NUMBER, 6)
    words = when(record_word != 0, array(lit(0), record_word)).otherwise(array(lit(0)))
    measures = installment_aggregates(
        count_distinct(LOAN_ID), count_installment_numbers(word), lit(True)
    )
    per_word_df = (
        payments.withColumn("word", explode(words))
        .groupBy(APPLICANT_ID, word)
        .agg(*measures)
    )
    features = {
        name: F.max(when(word == 0, col(name))) for name in per_word_df.columns[2:]
    }
    features["installment_number_count"] = F.sum("installment_number_count")
    return per_word_df.groupBy(APPLICANT_ID).agg(*alias_with_prefix(**features))
