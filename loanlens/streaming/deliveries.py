"""Streaming ingestion of bureau deliveries, with a quarantine table and daily load statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from loanlens.functions.aggregates import alias_with_prefix
from loanlens.plans.ingest import write_validated_lines
from loanlens.session import cached, run_in_parallel
from loanlens.sources.deliveries import REJECT_REASONS, validate_lines
from loanlens.sources.exports import write_table
from loanlens.sources.tables import read_table
from loanlens.sources.versions import Version, VersionedFolder
from loanlens.streaming.batches import read_appended_table, publish_batches

_UTC_DAY_EXPR = "date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400)))"


def count_daily_outcomes(validated_df: DataFrame) -> DataFrame:
    """Count lines by validation outcome and UTC send date, regardless of the session time zone."""
    reason = col("reject_reason")
    return validated_df.groupBy(expr(_UTC_DAY_EXPR).alias("sent_day")).agg(
        *alias_with_prefix(
            line_count=count("*"), accepted_count=count_if(reason.isNull())
        ),
        *[count_if(reason == name).alias(f"{name}_rejects") for name in REJECT_REASONS],
    )


class DeliveryStream:
    """Atomically publishes each micro-batch's accepted rows, rejected lines and updated statistics.

    Late-arriving files are never dropped and count towards the day they were sent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._versions = VersionedFolder(spark, root)

    def start(
        self, lines_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job."""
        validated_df = validate_lines(lines_df)
        append_tables = ["accepted", "quarantine"]
        return publish_batches(
            validated_df,
            self._versions,
            self._load,
            every=trigger_interval,
            appends=append_tables,
        )

    def _load(self, validated_df: DataFrame, draft: Version) -> None:
        counts_df = count_daily_outcomes(validated_df)
        if self._versions.count():
            counts_df = counts_df.unionByName(self.result().drop("reject_rate"))
        totals_df = counts_df.groupBy("sent_day").agg(
            *[F.sum(c).alias(c) for c in counts_df.columns[1:]]
        )
        totals_df = totals_df.selectExpr(
            "*", "(line_count - accepted_count) / line_count AS reject_rate"
        )
        with cached(validated_df):
            run_in_parallel(
                validated_df.sparkSession,
                lambda: write_validated_lines(validated_df, draft.path),
                lambda: write_table(
                    totals_df, f"{draft.path}/daily_statistics.parquet"
                ),
            )

    def result(self) -> DataFrame:
        """Return the daily statistics as of the latest micro-batch."""
        return read_table(
            self._versions.spark, self._versions.require().path, "daily_statistics"
        )

    def accepted(self) -> DataFrame:
        """Return all account reports accepted so far, with typed columns."""
        return read_appended_table(self._versions, "accepted")

    def quarantine(self) -> DataFrame:
        """Return all lines rejected so far, with their raw text and reject reason."""
        return read_appended_table(self._versions, "quarantine")
