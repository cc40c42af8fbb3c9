"""A distributed text classifier: hashed TF-IDF features and multinomial logistic regression.

Built from Spark ML stages only, so tokenising, feature hashing, IDF fitting
and the L-BFGS training rounds all run as Spark jobs over the whole labelled
table; nothing is collected to the driver except model coefficients, whose
size is fixed by ``num_features`` times the number of classes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyjoin.operators.fitted import detached


def canonical_label(c: str):
    """A label with case, surrounding blanks and inner runs of blanks normalised: ' late  DELIVERY' -> 'Late Delivery'."""
    return F.initcap(F.lower(F.regexp_replace(F.btrim(F.col(c)), r"\s+", " ")))


def fit_text_classifier(
    labelled: DataFrame,
    text: str,
    label: str,
    num_features: int = 1 << 16,
    max_iter: int = 20,
    reg_param: float = 0.01,
) -> PipelineModel:
    """Fit tokenizer, hashed term frequencies, IDF and logistic regression on ``labelled``."""
    indexer = StringIndexer(inputCol=label, outputCol="_label", handleInvalid="skip")
    stages = [
        indexer,
        RegexTokenizer(inputCol=text, outputCol="_tokens", pattern=r"\W+", toLowercase=True, minTokenLength=2),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
        LogisticRegression(
            featuresCol="_features", labelCol="_label", predictionCol="_pred", probabilityCol="_prob",
            rawPredictionCol="_raw", family="multinomial", maxIter=max_iter, regParam=reg_param,
        ),
    ]
    fitted = Pipeline(stages=stages).fit(labelled)
    labels = fitted.stages[0].labels
    # The label indexer is only needed for training; scoring rows have no label.
    named = IndexToString(inputCol="_pred", outputCol="_predicted", labels=labels)
    return detached(PipelineModel(stages=[*fitted.stages[1:], named]), labelled.sparkSession)


def predict_text_class(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``rows`` plus ``predicted`` label and its ``confidence`` (top probability)."""
    scored = model.transform(rows)
    return scored.select(
        *keep,
        F.col("_predicted").alias("predicted"),
        F.array_max(vector_to_array(F.col("_prob"))).alias("confidence"),
    )
