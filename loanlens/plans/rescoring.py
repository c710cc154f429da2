"""Incrementally update scores and decisions from bureau deliveries, without retraining."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loanlens.columns import APPLICANT_ID, COHORT, LABEL, MODEL
from loanlens.operators import checks
from loanlens.plans.bureau_updates import BureauStore
from loanlens.plans.scoring import Scorer
from loanlens.session import checkpoint
from loanlens.sources.keyed_table import VERSION_COLUMN, KeyedTable


@dataclass(frozen=True)
class LiveScores:
    """Stored decisions for a fixed set of applications, kept in sync with a store's bureau mart.

    ``scorer`` must read that mart. The table records the mart version used for scoring, so a run
    interrupted at any step is completed by the next run.
    """

    table: KeyedTable
    applications: DataFrame
    scorer: Scorer
    bureau: BureauStore
    months: DataFrame

    def take_deliveries(self, lines: DataFrame) -> None:
        """Merge delivery lines, refresh the mart and rescore the affected applicants."""
        self.bureau.merge(lines)
        self.catch_up()

    def catch_up(self) -> None:
        """Score all applicants on the first run, then only those whose bureau features changed."""
        self.bureau.refresh_features(self.months)
        table_version = self.table.versions.current()
        features_version = self.bureau.features_version()
        pending_df = self.applications
        if table_version:
            if table_version.notes["features_version"] == features_version:
                return
            changed_df = self.bureau.refreshed_after(
                table_version.notes["features_version"]
            )
            pending_df = pending_df.join(changed_df, APPLICANT_ID, "left_semi")
        decisions_df = checkpoint(self.scorer.decide(pending_df))
        test_cohort_cols = {MODEL: lit("live"), COHORT: lit("test"), LABEL: lit(None)}
        check_results = checks.check_scores(
            decisions_df.withColumns(test_cohort_cols), pending_df.count()
        )
        checks.require_passed(check_results, "a score check")
        self.table.upsert(decisions_df, features_version=features_version)

    def current(self) -> DataFrame:
        """Return each applicant's score, decision and a ``rescored`` flag for the latest update."""
        is_rescored = (col(VERSION_COLUMN) == self.table.versions.count()) & (
            col(VERSION_COLUMN) > 1
        )
        return (
            self.table.read().withColumn("rescored", is_rescored).drop(VERSION_COLUMN)
        )
