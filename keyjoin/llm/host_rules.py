"""Text quality rules, with a verdict on whole hosts from how often their documents fail.

Every document is measured against two rules: it needs 50 words, and no more
than half of its words may lie in three-word passages that the document repeats.
Failures are then summed by host (the ``source`` of a document). A host's rate
is shrunk towards the rate of all hosts with a beta prior estimated from the
hosts themselves, so a host with three documents is not judged like one with
three million. Where even the lower end of a host's shrunk rate is above the
limit, the host's remaining documents go as well.

Everything is a DataFrame expression: a text is measured inside its own row, so
no words are shuffled, and a host that holds most documents is summed in parts.

Defined cases: a null or blank text has no words and fails. Documents without a
host are judged by the rules alone. Repeated rows count once each and get the
same verdict. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyjoin.llm.storage import stored
from keyjoin.llm.words import words
from keyjoin.sources.tables import read_table

MIN_WORDS = 50
SYMBOLS = "[#*$%&|<>]"


def _repeated(neighbours: str) -> Column:
    """Sorted start positions of the windows that occur twice or more, from neighbours in word order."""
    # Neighbours mostly share their first words, so the last one is compared first.
    twice = F.filter(
        neighbours,
        lambda p: (p["x"]["c"] == p["y"]["c"]) & (p["x"]["b"] == p["y"]["b"]) & (p["x"]["a"] == p["y"]["a"]),
    )
    return F.sort_array(F.flatten(F.transform(twice, lambda p: F.array(p["x"]["at"], p["y"]["at"]))))


def _covered(starts: Column) -> Column:
    """Number of positions in three-word windows that begin at the sorted ``starts``, repeats allowed."""
    state = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        starts,
        state,
        lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(3), at - s["last"])).alias("n")),
        lambda s: s["n"],
    )


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    count = F.greatest(F.size("_words") - 2, F.lit(0))
    windows = F.arrays_zip(
        F.slice("_words", 1, count).alias("a"),
        F.slice("_words", 2, count).alias("b"),
        F.slice("_words", 3, count).alias("c"),
        F.slice(F.sequence(F.lit(0), F.greatest(F.size("_words"), F.lit(1))), 1, count).alias("at"),
    )
    return (
        docs.withColumn("_words", words(F.col("text")))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("_windows", F.sort_array(windows))
        .withColumn(
            "_neighbours",
            F.arrays_zip(
                F.slice("_windows", 1, F.greatest(F.size("_windows") - 1, F.lit(0))).alias("x"),
                F.slice("_windows", 2, F.greatest(F.size("_windows") - 1, F.lit(0))).alias("y"),
            ),
        )
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", _covered(_repeated("_neighbours")))
        .withColumn(
            "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
        )
        .drop("_words", "_lines", "_windows", "_neighbours")
    )


def _prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta prior of the hosts' failure rates by the method of moments; one row reaches the driver."""
    rate = F.col("failed") / F.col("n")
    # The rates of small hosts scatter by chance alone; that part of the variance is taken off.
    row = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("var"), F.avg(1 / F.col("n")).alias("chance")).first()
    mean = min(max(row["mean"] or 0.0, 1e-3), 1 - 1e-3)
    spread = mean * (1 - mean)
    between = (row["var"] or 0.0) - spread * (row["chance"] or 0.0)
    strength = min(max(spread / between - 1, 1.0), 1000.0) if between > 0 else 1000.0
    return mean * strength, (1 - mean) * strength


def failing_hosts(measured: DataFrame, host: str, limit: float = 0.5, deviations: float = 3.0) -> DataFrame:
    """Hosts whose shrunk failure rate lies above ``limit`` by so many standard deviations; one column, ``host``."""
    # Grouping on a struct leaves the join that follows its own shuffle, so a host with most rows can be split there.
    hosts = (
        measured.where(F.col(host).isNotNull())
        .groupBy(F.struct(F.col(host).alias("h")).alias("key"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    )
    a, b = _prior(hosts)
    total = F.col("n") + a + b
    rate = (F.col("failed") + a) / total
    return hosts.where(rate - deviations * F.sqrt(rate * (1 - rate) / (total + 1)) > limit).select(
        F.col("key.h").alias(host)
    )


def document_rules(spark, base_dir: str) -> DataFrame:
    """Every document with its measures, whether it fails the rules, and whether it is kept."""
    docs = measure(read_table(spark, base_dir, "documents").select("doc_id", "text", "source")).drop("text")
    measured = stored(docs, "rules")
    failing = failing_hosts(measured, "source").withColumn("_failing", F.lit(True))
    return measured.join(failing, "source", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.col("_failing").isNull()).alias("kept"),
    )


def keep_clean_hosts(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules and do not come from a failing host, with their own columns."""
    flagged = measure(docs.select("text", "source", F.struct(*docs.columns).alias("_row")))
    measured = stored(flagged.select("_row", "source", "base_failed"), "rules")
    # Stored, so that its size is known: a short list is sent to the documents, which then stay where they are.
    failing = stored(failing_hosts(measured, "source"), "failing-hosts")
    return measured.where(~F.col("base_failed")).join(failing, "source", "left_anti").select("_row.*")
