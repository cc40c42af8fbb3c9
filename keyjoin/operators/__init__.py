"""DataFrame-to-DataFrame building blocks.

survivor    composite keys and one deterministic survivor row per key
joins       keyed joins in seven modes over survivors
cogroup     co-grouping of any number of inputs; pandas merges over weighted rows
project     projection onto a fixed schema; a pass-through metrics tap
sketches    distinct-key estimates, match-rate estimates, reproducible samples
components  connected components of large graphs
sequence    consecutive pairs of ordered rows per key, hot keys spread over tasks
text_model  a distributed text classifier
"""

from keyjoin.operators.cogroup import cogroup, cogroup_apply, cogroup_counts, per_key
from keyjoin.operators.joins import keyed_join
from keyjoin.operators.project import project, tap
from keyjoin.operators.survivor import distinct_keys, one_per_key, with_key

__all__ = [
    "cogroup",
    "cogroup_apply",
    "cogroup_counts",
    "distinct_keys",
    "keyed_join",
    "one_per_key",
    "per_key",
    "project",
    "tap",
    "with_key",
]
