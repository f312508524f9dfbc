"""Save and load a model together with the artifacts needed to score raw claims."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from wardledger.models.classifiers import ReadmissionModel
from wardledger.models.features import INDICATOR_SCHEMA, FeatureSpec
from wardledger.sources.folders import child
from wardledger.sources.journal import Journal


@dataclass(frozen=True)
class SavedModel:
    """A model and the charge cap applied to its training data."""

    model: ReadmissionModel
    charge_cap: float | None


def save_model(spark: SparkSession, saved: SavedModel, model_dir: str) -> None:
    """Write a new model version to ``model_dir``. Readers see it only once it is fully written."""
    version = f"pipeline-{uuid.uuid4().hex}"
    spec = saved.model.spec
    saved.model.pipeline.save(child(model_dir, version))
    spec.indicators.write.parquet(child(model_dir, version, "indicators"))
    Journal(spark, model_dir).append(
        pipeline=version,
        features={
            "medians": spec.medians,
            "widths": spec.widths,
            "value_bytes": spec.value_bytes,
        },
        importances=saved.model.importances,
        charge_cap=saved.charge_cap,
    )


def load_model(spark: SparkSession, model_dir: str) -> SavedModel:
    """Load the latest model version from ``model_dir``."""
    entry = Journal(spark, model_dir).latest()
    if not entry:
        raise FileNotFoundError(f"there is no saved model in {model_dir}")
    version_dir = child(model_dir, entry["pipeline"])
    indicators = spark.read.schema(INDICATOR_SCHEMA).parquet(
        child(version_dir, "indicators")
    )
    spec = FeatureSpec(indicators=indicators, **entry["features"])
    model = ReadmissionModel(
        spec, PipelineModel.load(version_dir), entry["importances"]
    )
    return SavedModel(model, entry["charge_cap"])
