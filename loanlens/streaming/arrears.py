"""Incrementally aggregate each applicant's arrears at other lenders from monthly statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from loanlens.columns import ACCOUNT_ID, APPLICANT_ID
from loanlens.operators.lookups import prefilter_by_ids
from loanlens.operators.marts import bureau_balance_rollup
from loanlens.sources.keyed_table import VERSION_COLUMN, KeyedTable
from loanlens.sources.versions import Version
from loanlens.streaming.batches import publish_batches

# Output column -> (account-level source column, function that merges partial aggregates).
_ARREARS_AGGREGATES = {
    "month_count": ("bureau_balance_month_count", F.sum),
    "delinquent_month_count": ("bureau_delinquent_month_count", F.sum),
    "severe_delinquent_month_count": ("bureau_severe_delinquent_month_count", F.sum),
    "max_monthly_status": ("bureau_max_monthly_status", F.max),
    "latest_month": ("bureau_latest_balance_month", F.max),
}


class BureauArrearsStream:
    """Merges each micro-batch into the stored aggregates of the affected applicants.

    The stored table is the job's only state. This lets each batch be pre-aggregated by account
    before it is joined to the account owners, so a hot account cannot skew the join. For a small
    batch, the accounts and the stored aggregates are only scanned, not shuffled.
    """

    def __init__(self, spark: SparkSession, root: str, bureau: DataFrame):
        self._table = KeyedTable(spark, root, APPLICANT_ID)
        self._owners = bureau.select(ACCOUNT_ID, APPLICANT_ID)

    def start(
        self, balances_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. Records for unknown accounts are dropped."""
        return publish_batches(
            balances_df, self._table.versions, self._add, every=trigger_interval
        )

    def _add(self, batch_df: DataFrame, draft: Version) -> None:
        (owners_df,) = prefilter_by_ids(
            batch_df.select(ACCOUNT_ID).distinct(), self._owners
        )
        accounts_df = bureau_balance_rollup(batch_df).join(
            owners_df.distinct(), ACCOUNT_ID
        )
        partials_df = accounts_df.select(
            APPLICANT_ID,
            *[col(src).alias(name) for name, (src, _) in _ARREARS_AGGREGATES.items()],
        )
        if self._table.versions.count():
            (stored_df,) = prefilter_by_ids(
                owners_df.select(APPLICANT_ID), self.result()
            )
            partials_df = partials_df.unionByName(
                stored_df.join(partials_df, APPLICANT_ID, "left_semi")
            )
        agg_exprs = [
            agg_fn(name).alias(name)
            for name, (_, agg_fn) in _ARREARS_AGGREGATES.items()
        ]
        self._table.write_changes(
            partials_df.groupBy(APPLICANT_ID).agg(*agg_exprs), draft
        )

    def result(self) -> DataFrame:
        """Return the per-applicant aggregates as of the latest micro-batch."""
        return self._table.read().drop(VERSION_COLUMN)
