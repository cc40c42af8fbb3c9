"""Projection onto a fixed output schema, and a pass-through metrics tap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def project(df: DataFrame, columns: Sequence[str], types: Mapping[str, str] | None = None) -> DataFrame:
    """Keep ``columns`` in that order; drop the rest; null-fill any the input lacks.

    A missing column becomes a typed null (``types[name]``, text by default), so
    the output schema never depends on which columns the source happened to have.
    """
    types = dict(types or {})
    present = {c.lower(): c for c in df.columns}
    cols = []
    for name in columns:
        src = present.get(name.lower())
        if src is None:
            cols.append(F.lit(None).cast(types.get(name, "string")).alias(name))
        else:
            col = F.col(src)
            cols.append((col.cast(types[name]) if name in types else col).alias(name))
    return df.select(*cols)


def tap(df: DataFrame, columns: Sequence[str], name: str = "tap") -> tuple[DataFrame, Observation]:
    """Pass ``df`` through unchanged while counting rows and nulls per column.

    The counts are gathered by ``DataFrame.observe`` in the same pass as whatever
    action consumes the returned frame; read them from the returned
    ``Observation`` (``.get``) once that action has run. Keys: ``rows`` and
    ``nulls_<column>`` for each of ``columns``.
    """
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in columns
    ]
    return df.observe(obs, *metrics), obs
