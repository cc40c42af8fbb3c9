"""The corpus pipeline on whole small tables: which documents each stage keeps."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from keyjoin.llm import compression_quality, host_rules, near_duplicates
from keyjoin.llm.storage import stored


def ids(df) -> set[int]:
    found = [r.doc_id for r in df.select("doc_id").collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_stages_keep_what_their_rules_say(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = [docs]
    for name, stage in corpus_pipeline.STAGES:
        kept.append(stored(stage(spark, kept[-1], sf001), name.replace(" ", "-")))
    everything, good, clean, single, packed = kept
    assert good.columns == clean.columns == single.columns == docs.columns
    assert ids(good) == ids(compression_quality.document_quality(spark, sf001).where("predicted = 1"))
    failing = host_rules.measure(good).where("base_failed")
    assert ids(clean) <= ids(good) - ids(failing)
    classes = near_duplicates.near_duplicate_classes(clean)
    assert ids(single) == ids(classes.where("doc_id = class_id"))
    assert ids(packed.select("doc_id").distinct()) == ids(single)
    assert ids(single) and len(ids(single)) < len(ids(everything))


def test_pipeline_takes_odd_rows(spark, odd_dir):
    placed = corpus_pipeline.run(spark, odd_dir)
    assert placed.where(F.col("length") > 2048).count() == 0 and placed.count() > 0
