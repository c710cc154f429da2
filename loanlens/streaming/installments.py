"""Per-applicant repayment features, updated incrementally as payment records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from loanlens.columns import APPLICANT_ID, LOAN_ID
from loanlens.operators.marts import (
    INSTALLMENT_NUMBER,
    installment_aggregates,
    count_installment_numbers,
)
from loanlens.session import overridden
from loanlens.sources.keyed_table import VERSION_COLUMN, KeyedTable
from loanlens.streaming.batches import publish_batches, use_rocksdb_state_store

_BITMAP_COUNT = 2  # each bitmap covers 64 installment numbers, starting from 0

# Spark rejects chained aggregations in update mode, since the first may re-emit a key or emit it
# behind the watermark. This query is safe: each key is emitted only once and there is no watermark.
_CHAINED_AGGREGATES_CONF = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def _deduplicate_loans_and_installments(payments_df: DataFrame) -> DataFrame:
    """Emit one row per applicant for each new loan or installment number outside the bitmap range.

    ``dropDuplicates`` would shuffle every payment in the stream and send all rows of a skewed loan
    to one task, whereas an aggregation combines them map-side first. A value is new if all of its
    records belong to the same micro-batch.
    """
    overflow_expr = f"if({INSTALLMENT_NUMBER} NOT BETWEEN 0 AND {64 * _BITMAP_COUNT - 1}, {INSTALLMENT_NUMBER}, NULL)"
    unpivot_expr = (
        f"stack(2, true, {LOAN_ID}, false, {overflow_expr}) AS (is_loan, value)"
    )
    return (
        payments_df.selectExpr(
            APPLICANT_ID, "current_timestamp() AS batch_time", unpivot_expr
        )
        .where("value IS NOT NULL")
        .groupBy(APPLICANT_ID, "is_loan", "value")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .select(APPLICANT_ID, "is_loan")
    )


def aggregate_installment_features(payments_df: DataFrame) -> DataFrame:
    """Aggregate a payment stream into per-applicant installment features, for update output mode.

    Streaming queries do not support distinct counts, and a set per applicant would grow without
    bound for large applicants. Instead, common installment numbers are tracked in fixed-size
    bitmaps. Each loan and each out-of-range number gets its own narrow state row and is unioned
    with the payments once, to be counted. Payments may arrive years late, so there is no watermark
    and state never expires.
    """
    combined_df = payments_df.unionByName(
        _deduplicate_loans_and_installments(payments_df), allowMissingColumns=True
    )
    is_loan = col("is_loan")
    in_range_count = sum(
        count_installment_numbers(lit(index)) for index in range(_BITMAP_COUNT)
    )
    distinct_counts = count_if(is_loan), in_range_count + count_if(~is_loan)
    return combined_df.groupBy(APPLICANT_ID).agg(
        *installment_aggregates(*distinct_counts, is_loan.isNull())
    )


class InstallmentFeatureStream:
    """Upserts the applicants whose features changed in each micro-batch into a keyed table.

    The state store holds the full aggregates, so a micro-batch never reads the target table and its
    cost is independent of the table's size. State grows with the number of loans, so it is kept
    off-heap in RocksDB. ``partitions`` fixes the number of state partitions on first start and
    defaults to one per core.
    """

    def __init__(self, spark: SparkSession, root: str, partitions: int | None = None):
        self._table = KeyedTable(spark, root, APPLICANT_ID)
        self._partitions = partitions or spark.sparkContext.defaultParallelism

    def start(
        self, payments_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job."""
        spark = payments_df.sparkSession
        features_df = aggregate_installment_features(payments_df)
        table = self._table
        with use_rocksdb_state_store(spark, self._partitions), overridden(
            spark, _CHAINED_AGGREGATES_CONF
        ):
            return publish_batches(
                features_df,
                table.versions,
                table.write_changes,
                "update",
                trigger_interval,
            )

    def result(self) -> DataFrame:
        """Return the features as of the latest micro-batch."""
        return self._table.read().drop(VERSION_COLUMN)
