"""The text classifier learns a separable labelling and beats the majority class on held-out rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from keyjoin.operators.text_model import canonical_label, fit_text_classifier, predict_text_class


def test_held_out_accuracy_on_separable_text(spark):
    rng = random.Random(11)
    vocab = {
        "Late Delivery": ["delayed", "late", "waiting", "overdue"],
        "Damaged Cargo": ["crushed", "broken", "wet", "dented"],
        "Lost Parcel": ["missing", "lost", "vanished", "untracked"],
    }
    filler = ["the", "parcel", "driver", "depot", "yard", "route"]
    rows = []
    for i in range(900):
        label = list(vocab)[i % 3]
        words = rng.sample(filler, 3) + rng.sample(vocab[label], 2)
        rng.shuffle(words)
        # Made-up descriptions; labels carry case and blank variants.
        shown = label if i % 4 else f"  {label.upper()} "
        rows.append((i, " ".join(words), shown))
    df = spark.createDataFrame(rows, "unique_key long, text string, label string").withColumn("label", canonical_label("label"))
    assert df.select("label").distinct().count() == 3
    split = F.pmod(F.xxhash64("unique_key"), F.lit(5)) == 0
    model = fit_text_classifier(df.where(~split), "text", "label", num_features=1 << 10)
    scored = predict_text_class(model, df.where(split), ["label"])
    accuracy = scored.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    assert accuracy > 0.9
