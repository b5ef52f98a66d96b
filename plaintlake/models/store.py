"""Save and load trained models in a lake by name. Saving under an existing name replaces the model atomically."""

from __future__ import annotations

import uuid
from typing import ClassVar, Protocol, Self, TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from plaintlake.schemas import Schema
from plaintlake.sources.lake import Lake

_SAVED_PIPELINE_SCHEMA = Schema({"folder": "string"})


class TableModel(Protocol):
    """A model small enough to serialize as a few rows matching ``SCHEMA``."""

    SCHEMA: ClassVar[Schema]

    def to_rows(self, spark: SparkSession) -> DataFrame: ...

    @classmethod
    def from_rows(cls, df: DataFrame) -> Self: ...


Model = TypeVar("Model", bound=TableModel | PipelineModel)


def save_model(lake: Lake, name: str, model: TableModel | PipelineModel) -> None:
    """Save a ``TableModel`` or a Spark ML ``PipelineModel`` under ``name``."""
    if isinstance(model, PipelineModel):
        table = lake.artifact(name, _SAVED_PIPELINE_SCHEMA)
        folder = f"model-{uuid.uuid4().hex[:16]}"
        model.save(f"{table.path}/{folder}")
        table.replace(lake.spark.sql("SELECT ? AS folder", [folder]))
    else:
        lake.artifact(name, model.SCHEMA).replace(model.to_rows(lake.spark).coalesce(1))


def load_model(lake: Lake, name: str, model_class: type[Model]) -> Model:
    """Load the latest model saved under ``name``, which must be an instance of ``model_class``."""
    table = lake.artifact(
        name,
        _SAVED_PIPELINE_SCHEMA if model_class is PipelineModel else model_class.SCHEMA,
    )
    if not table.folders():
        raise FileNotFoundError(f"{lake.root} holds no model named {name}")
    if model_class is PipelineModel:
        return PipelineModel.load(f"{table.path}/{table.read().first().folder}")
    return model_class.from_rows(table.read())
