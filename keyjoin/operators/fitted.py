"""Fitted models that can be sent to executors."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from keyjoin.session import shared_dir


def detached(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """``model`` saved and loaded again.

    A freshly fitted model keeps a training summary, and with it the session, which
    can't be serialised once it has observed metrics. A loaded model has no summary.
    """
    path = shared_dir(spark, "model")
    model.write().save(path)
    return PipelineModel.load(path)
