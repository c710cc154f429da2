"""Export fitted models as MLlib pipelines that any Spark application can load without this library.

Cleaning, imputation, scaling and encoding become built-in MLlib stages ahead of the model. After
``PipelineModel.load(path)``, in Python or on the JVM, ``transform`` takes rows with the raw feature
columns and adds the ``probability`` vector, whose second element is the probability of default.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    CountVectorizerModel,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanlens.columns import SCORE
from loanlens.models.boosting.inputs import ABOVE_ALL_NUMBERS
from loanlens.models.boosting.trees import BoostedModel
from loanlens.models.logistic import MAX_INPUTS, LogisticModel
from loanlens.models.ridge import logistic_stage
from loanlens.operators.encoding import Vocabulary
from loanlens.operators.lookups import collect_bounded
from loanlens.operators.model_input import cleaning_sql

PROBABILITY = "probability"


def _projection_stage(
    add_columns: Mapping[str, str], drop_columns: Iterable[str] = ()
) -> SQLTransformer:
    passthrough = f"* EXCEPT ({names})" if (names := ", ".join(drop_columns)) else "*"
    columns = ",\n".join(
        [passthrough, *[f"{sql} AS {name}" for name, sql in add_columns.items()]]
    )
    return SQLTransformer(statement=f"SELECT {columns}\nFROM __THIS__")


def _assign_indexed_names(prefix: str, expressions: Iterable[str]) -> dict[str, str]:
    return {f"_{prefix}_{index}": sql for index, sql in enumerate(expressions)}


def _collect_tagged_levels(vocabulary: Vocabulary) -> list[list[str]]:
    """Collect each feature's levels in code order, prefixed with the feature index.

    MLlib stages hold these in memory.
    """
    levels_by_feature = [[] for _ in vocabulary.features]
    levels = vocabulary.levels.select("feature_index", "code", "level")
    for feature_index, _, level in sorted(
        collect_bounded(levels, MAX_INPUTS, "levels")
    ):
        levels_by_feature[feature_index].append(f"{feature_index}={level}")
    return levels_by_feature


def _logistic_stage(
    features_col: str, weights: list[float], intercept: float
) -> Transformer:
    stage = (
        logistic_stage(weights, intercept)
        .setFeaturesCol(features_col)
        .setProbabilityCol(PROBABILITY)
    )
    return stage.setRawPredictionCol("").setPredictionCol("")


def _logistic_stages(
    model: LogisticModel, numbers: list[str], levels: list[str]
) -> list:
    def build_scaling_sql(column) -> str:
        source_col = numbers[column.source_index]
        if column.fill_value is None:
            value_sql = f"double({source_col} IS NULL)"
        else:
            value_sql = f"coalesce({source_col}, {column.fill_value}D)"
        return f"({value_sql} - ({column.mean_value}D)) / {column.scale_value}D"

    scaled_exprs = _assign_indexed_names(
        "scaled", map(build_scaling_sql, model.design.numeric.columns)
    )
    level_exprs = {"_levels": f"array({', '.join(levels)})"}
    stages = [_projection_stage(scaled_exprs | level_exprs, [*numbers, *levels])]
    input_cols = list(scaled_exprs)
    if slots := [
        level
        for labels in _collect_tagged_levels(model.design.vocabulary)
        for level in labels
    ]:
        stages.append(
            CountVectorizerModel.from_vocabulary(slots, "_levels", "_one_hot")
        )
        input_cols.append("_one_hot")
    return [
        *stages,
        VectorAssembler(inputCols=input_cols, outputCol="_inputs"),
        _logistic_stage("_inputs", model.weights, model.intercept),
        _projection_stage({}, [*input_cols, *level_exprs, "_inputs"]),
    ]


def _boosted_stages(model: BoostedModel, numbers: list[str], levels: list[str]) -> list:
    stages = []
    levels_by_feature = _collect_tagged_levels(model.inputs.levels)
    if rank_cols := list(_assign_indexed_names("rank", levels)):
        stages.append(
            StringIndexerModel.from_arrays_of_labels(
                levels_by_feature, levels, rank_cols, "keep"
            )
        )
    numeric_exprs = [
        f"coalesce({sign}D * {numbers[feature_index]}, {ABOVE_ALL_NUMBERS}D)"
        for feature_index, sign in model.inputs.sources
        if feature_index < len(numbers)
    ]
    categorical_exprs = [
        f"if({rank_col} = {len(labels)}, {unseen_rank}D, {rank_col})"
        for rank_col, labels, unseen_rank in zip(
            rank_cols, levels_by_feature, model.inputs.unseen_ranks, strict=True
        )
    ]
    input_exprs = _assign_indexed_names("input", [*numeric_exprs, *categorical_exprs])
    ensemble = model.first_rounds(model.rounds).ensemble.setFeaturesCol("_inputs")
    return [
        *stages,
        _projection_stage(input_exprs, [*numbers, *levels, *rank_cols]),
        VectorAssembler(inputCols=list(input_exprs), outputCol="_inputs"),
        ensemble.setRawPredictionCol("_margins")
        .setProbabilityCol("")
        .setPredictionCol(""),
        _logistic_stage("_margins", [-1, 1], model.intercept),
        _projection_stage({}, [*input_exprs, "_inputs", "_margins"]),
    ]


def to_pipeline_model(model: LogisticModel | BoostedModel) -> PipelineModel:
    """Convert a model and its preprocessing to one pipeline that produces the same scores."""
    cleaning_exprs = cleaning_sql(model.roles)
    numeric_count = len(model.roles.numeric)
    numbers = _assign_indexed_names("number", cleaning_exprs[:numeric_count])
    levels = _assign_indexed_names(
        "level",
        [f"'{i}=' || {sql}" for i, sql in enumerate(cleaning_exprs[numeric_count:])],
    )
    build_stages = (
        _logistic_stages if isinstance(model, LogisticModel) else _boosted_stages
    )
    return PipelineModel(
        [
            _projection_stage(numbers | levels),
            *build_stages(model, [*numbers], [*levels]),
        ]
    )


def score_with_pipeline(pipeline: PipelineModel, features: DataFrame) -> DataFrame:
    """Uncleaned rows with their ``predicted_probability``."""
    score = vector_to_array(col(PROBABILITY))[1]
    return pipeline.transform(features).withColumn(SCORE, score).drop(PROBABILITY)
