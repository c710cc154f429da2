"""Blend the stored scores of several models into one score, without retraining the base models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loanlens.columns import MODEL
from loanlens.models.blending import BlendModel
from loanlens.operators.reshape import union_all
from loanlens.plans.score_exports import run_records
from loanlens.session import run_in_parallel
from loanlens.sources.exports import write_table
from loanlens.sources.versions import VersionedFolder


def blend_models(
    scores: DataFrame, output: VersionedFolder, overwrite: bool = False
) -> DataFrame:
    """Publish the blend, its holdout and test scores, and metrics for it and each base model."""
    with output.publishing(overwrite) as draft:
        blend = BlendModel.fit(scores)
        blend.save(output.spark, draft.path)
        blended_df = write_table(blend.score(scores), f"{draft.path}/scores.parquet")

        def build_records(df: DataFrame, is_blend: bool) -> DataFrame:
            records_df = run_records(df, {"fit_rows": blend.fit_rows})
            return records_df.withColumn("is_blend", lit(is_blend))

        record_dfs = run_in_parallel(
            output.spark,
            lambda: build_records(blended_df.withColumn(MODEL, lit("blend")), True),
            lambda: build_records(
                scores.where(col(MODEL).isin(list(blend.fill_values))), False
            ),
        )
        union_all(record_dfs).write.json(f"{draft.path}/run.json")
    return blended_df
