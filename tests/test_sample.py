"""The review sample: reproducible, whole survivor rows, each once, sized near the fraction."""

from __future__ import annotations

import math

from keyjoin.operators.sketches import hash_sample
from keyjoin.plans.common import TRIP_KEY
from keyjoin.plans.trips import trip_latest_per_key, trip_review_sample


def test_review_sample_is_a_sample_of_survivors(spark, sf001):
    population = trip_latest_per_key(spark, sf001)
    sample = trip_review_sample(spark, sf001)
    rows = [tuple(r) for r in sample.collect()]
    assert len(rows) == len(set(rows))
    # Drawing after de-duplication gives exactly the same rows.
    expected = {tuple(r) for r in hash_sample(population, TRIP_KEY, 0.01, 20260101).collect()}
    assert set(rows) == expected
    assert set(rows) <= {tuple(r) for r in population.collect()}
    n = population.count()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert sorted(rows, key=repr) == sorted((tuple(r) for r in trip_review_sample(spark, sf001).collect()), key=repr)
