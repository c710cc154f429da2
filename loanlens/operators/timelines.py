"""Recency, frequency and duration of arrears per applicant and product."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    collect_set,
    explode,
    lit,
    size,
    sort_array,
    when,
    zip_with,
)

from loanlens.columns import ACCOUNT_ID, APPLICANT_ID
from loanlens.functions import repayment
from loanlens.functions.aggregates import alias_with_prefix, coalesce_zero
from loanlens.operators.reshape import union_all

MONTH = "months_balance"
RECENT_MONTHS = (3, 12)
_INTERNAL_PRODUCT_TABLES = {"pos": "pos_cash_balance", "card": "credit_card_balance"}


def _collect_months_by_key(reports: DataFrame, key: str) -> DataFrame:
    """Return one row per key with its distinct ``observed`` months and the ``late`` subset."""
    month = col(MONTH)
    agg_exprs = alias_with_prefix(
        observed=collect_set(month), late=collect_set(when(col("is_late"), month))
    )
    return reports.where(month <= 0).groupBy(key).agg(*agg_exprs)


def arrears_calendar(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``observed`` and ``late`` months for each applicant and ``product``.

    A month is late if any account was in arrears. Months after the application and months of
    external accounts missing from ``bureau`` are excluded. Months are deduplicated across accounts
    and rows, so the arrays stay small even for a hot key.
    """
    in_arrears = repayment.delinquency_level() >= repayment.DELINQUENT_LEVEL
    account_holders = tables["bureau"].select(ACCOUNT_ID, APPLICANT_ID).distinct()
    # Repartition explicitly: Spark would size the join's tasks by the small pre-explode input.
    num_partitions = int(
        account_holders.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bureau_reports = (
        _collect_months_by_key(
            tables["bureau_balance"].withColumn("is_late", in_arrears), ACCOUNT_ID
        )
        .join(account_holders.repartition(num_partitions, ACCOUNT_ID), ACCOUNT_ID)
        .withColumn(MONTH, explode("observed"))
        .withColumn("is_late", array_contains("late", col(MONTH)))
    )
    is_overdue = (col("sk_dpd") > 0).eqNullSafe(True)
    internal_reports = {
        product: tables[name].withColumn("is_late", is_overdue)
        for product, name in _INTERNAL_PRODUCT_TABLES.items()
    }
    return union_all(
        _collect_months_by_key(reports, APPLICANT_ID).withColumn(
            "product", lit(product)
        )
        for product, reports in {"bureau": bureau_reports, **internal_reports}.items()
    )


def _count(months: Column) -> Column:
    return size(months).cast("bigint")


def _filter_months_since(months: Column, start_month: int) -> Column:
    return F.filter(months, lambda month: month >= start_month)


def timeline_features(
    calendar: DataFrame, lookbacks: Sequence[int] = RECENT_MONTHS
) -> DataFrame:
    """Compute observed and late month counts, overall and per lookback, and arrears spell features.

    A spell is a run of consecutive late months, ended by an on-time or unobserved month. Each
    calendar row holds a complete timeline, so no shuffle is needed.
    """
    observed, late = col("observed"), col("late")
    counts = {"observed_months": _count(observed), "late_months": _count(late)}
    for lookback in lookbacks:
        counts[f"observed_months_{lookback}m"] = _count(
            _filter_months_since(observed, -lookback)
        )
        counts[f"late_months_{lookback}m"] = _count(
            _filter_months_since(late, -lookback)
        )
    starts = sort_array(F.filter(late, lambda month: ~array_contains(late, month - 1)))
    ends = sort_array(F.filter(late, lambda month: ~array_contains(late, month + 1)))
    lengths = zip_with(starts, ends, lambda start, end: end - start + 1)
    spell_cols = alias_with_prefix(
        latest_late_month=array_max(late),
        spell_count=_count(starts),
        longest_spell_months=coalesce_zero(array_max(lengths)),
    )
    return calendar.select(
        APPLICANT_ID, "product", *alias_with_prefix(**counts), *spell_cols
    )
