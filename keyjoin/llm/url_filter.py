"""Judge URLs by host and path rules, and by a learned model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.

Defined cases: a null URL, or one without ``://``, has an empty host and path
and is judged by the model. Where the labelled table lacks allowed or blocked
URLs, every URL without a rule is allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyjoin.session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """A verdict on the URLs of ``host`` and its subdomains whose path begins with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


# House rules: what is allowed or blocked whatever the model says.
RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end; ASCII letters lowered."""
    # The pattern is lazy, so it stops at the first "://".
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def rule_for(rules: tuple[Rule, ...], result: str) -> Column:
    """``result`` (``"rule"`` or ``"verdict"``) of the longest rule that fits ``host`` and ``path``, else null."""
    found = [F.lit(None).cast("string")]
    for r in sorted(rules, key=lambda r: -len(str(r))):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        found.append(F.when(fits, F.lit(str(r) if result == "rule" else r.verdict)))
    return F.coalesce(*found)


def _grams(sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """Character n-grams of host and path; ``^`` and ``$`` mark the ends of the host."""
    text = F.concat(F.lit("^"), F.col("host"), F.lit("$"), F.col("path"))
    return F.concat(
        *[
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1))),
                lambda i, size=size: F.substring(text, i, F.lit(size)),
            )
            for size in sizes
        ]
    )


def judge_urls(
    pages: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = RULES, features: int = 1 << 16
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages`` (``page_id``, ``url``).

    ``labelled`` has ``url`` and ``blocked`` (0 or 1). It is small: a few thousand
    rows; rows with a null in either column are not learned from.
    """
    parted = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parted.withColumn("rule", rule_for(rules, "rule")).withColumn("_ruled", rule_for(rules, "verdict"))

    hashing = HashingTF(numFeatures=features, binary=True, inputCol="_grams", outputCol="_features")
    known = labelled.where(F.col("url").isNotNull() & F.col("blocked").isin(0, 1)).select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("blocked").cast("double").alias("label")
    )
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return judged.select("page_id", "host", "path", "rule", F.coalesce("_ruled", F.lit("allow")).alias("verdict"))
    # Both verdicts weigh the same, however rare blocked URLs are.
    weight = F.when(F.col("label") == 1, 0.5 / counts[1.0]).otherwise(0.5 / counts[0.0]) * sum(counts.values())
    train = hashing.transform(known.withColumn("_grams", _grams()).withColumn("weight", weight))
    fitted = LogisticRegression(
        featuresCol="_features",
        weightCol="weight",
        regParam=0.01,
        maxIter=50,
        standardization=False,
        predictionCol="_blocked",
        rawPredictionCol="_raw",
        probabilityCol="_probability",
    ).fit(train)
    # A fitted model holds the session, which can't always be sent to executors; a loaded one doesn't.
    path = shared_dir(pages.sparkSession, "url-model")
    fitted.save(path)
    model = LogisticRegressionModel.load(path)
    scored = model.transform(hashing.transform(judged.withColumn("_grams", _grams())))
    verdict = F.coalesce("_ruled", F.when(F.col("_blocked") == 1, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
