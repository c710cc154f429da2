"""Metrics for each probability threshold, updated incrementally as labelled scores arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanlens.columns import SCORE_SET_KEYS
from loanlens.functions.literals import array_literal
from loanlens.operators.policy import (
    THRESHOLDS,
    Economics,
    bucket_by_threshold,
    evaluate_thresholds,
)
from loanlens.operators.scores import filter_labelled_scores
from loanlens.sources.exports import write_table
from loanlens.sources.tables import read_table
from loanlens.sources.versions import Version, VersionedFolder
from loanlens.streaming.batches import publish_batches, use_rocksdb_state_store

_STATE_PARTITIONS = 4


class ThresholdMonitor:
    """Publishes the threshold policy table after every micro-batch.

    State is bounded to one row per score set and threshold bucket, regardless of input volume.
    The thresholds define those buckets, so they must not change when the job resumes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        thresholds: Sequence[float] = THRESHOLDS,
        economics: Economics = Economics(),
    ):
        self._versions = VersionedFolder(spark, root)
        self._thresholds = thresholds
        self._economics = economics

    def start(
        self, scores_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job."""
        buckets_df = bucket_by_threshold(
            filter_labelled_scores(scores_df), SCORE_SET_KEYS, self._thresholds
        )
        with use_rocksdb_state_store(scores_df.sparkSession, _STATE_PARTITIONS):
            return publish_batches(
                buckets_df, self._versions, self._write, "complete", trigger_interval
            )

    def _write(self, buckets_df: DataFrame, draft: Version) -> None:
        threshold_grid = array_literal(self._thresholds, "double")
        policy_df = evaluate_thresholds(
            buckets_df, threshold_grid, SCORE_SET_KEYS, self._economics
        )
        write_table(policy_df, f"{draft.path}/threshold_policy.parquet")

    def result(self) -> DataFrame:
        """Return the policy table as of the latest micro-batch."""
        return read_table(
            self._versions.spark, self._versions.require().path, "threshold_policy"
        )
