"""Streaming scoring and decisioning of loan applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanlens.plans.scoring import Scorer
from loanlens.sources.exports import write_table
from loanlens.sources.versions import Version, VersionedFolder
from loanlens.streaming.batches import read_appended_table, publish_batches


class ApplicationScoringStream:
    """Appends a fixed scorer's decisions to a table, with the same results as batch scoring."""

    def __init__(self, spark: SparkSession, root: str, scorer: Scorer):
        self._versions = VersionedFolder(spark, root)
        self._scorer = scorer

    def start(
        self, applications_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. A score outside [0, 1] fails it without publishing the batch."""
        return publish_batches(
            applications_df,
            self._versions,
            self._decide,
            every=trigger_interval,
            appends=["decisions"],
        )

    def _decide(self, applications_df: DataFrame, draft: Version) -> None:
        write_table(
            self._scorer.decide(applications_df), f"{draft.path}/decisions.parquet"
        )

    def result(self) -> DataFrame:
        """Return all scores and decisions published so far."""
        return read_appended_table(self._versions, "decisions")
