"""A distributed regression on numbers and categories that may be missing.

Each number comes with a flag that tells whether it is missing, and categories are
hashed, so a category that training never saw still gets a prediction. Fitting runs
as Spark jobs; only the coefficients reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyjoin.operators.fitted import detached


def _inputs(rows: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    columns = {f"_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numbers}
    columns |= {f"_{c}_missing": F.col(c).isNull().cast("double") for c in numbers}
    return rows.withColumns(columns | {f"_{c}": F.col(c).cast("string") for c in categories})


def fit_regression(
    known: DataFrame,
    target: str,
    numbers: Sequence[str],
    categories: Sequence[str] = (),
    num_features: int = 1 << 12,
    reg_param: float = 0.01,
) -> PipelineModel:
    """Fit a linear regression of ``target`` on the given columns of ``known``, which must have a row."""
    columns = [f"_{c}" for c in [*numbers, *categories]] + [f"_{c}_missing" for c in numbers]
    stages = [
        FeatureHasher(inputCols=columns, outputCol="_features", numFeatures=num_features),
        LinearRegression(
            featuresCol="_features", labelCol=target, predictionCol="predicted", regParam=reg_param, solver="l-bfgs", maxIter=50
        ),
    ]
    return detached(Pipeline(stages=stages).fit(_inputs(known, numbers, categories)), known.sparkSession)


def predict_number(
    model: PipelineModel, rows: DataFrame, numbers: Sequence[str], categories: Sequence[str] = ()
) -> DataFrame:
    """``rows`` with ``predicted``."""
    return model.transform(_inputs(rows, numbers, categories)).select(*rows.columns, "predicted")
