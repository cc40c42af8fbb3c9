"""Turn the raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame. All but the
last return documents with the columns they came with; the last says where each
piece of each document stands in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyjoin.llm.compression_quality import keep_good
from keyjoin.llm.host_rules import keep_clean_hosts
from keyjoin.llm.near_duplicates import keep_one_of_each
from keyjoin.llm.packing import pack_documents
from keyjoin.llm.storage import stored
from keyjoin.sources.tables import read_table


def quality_classifier(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that compress like labelled bad text."""
    return keep_good(docs, base_dir)


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop short and repetitive documents, and those of hosts that mostly publish such."""
    return keep_clean_hosts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; what each returns is stored before the next one reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
