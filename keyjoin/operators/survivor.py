"""One survivor row per key.

The survivor of a key is its greatest row by ``order_by`` (nulls lowest), with
any remaining tie broken by the output columns themselves. The whole row is
taken from that one survivor; values are never mixed across rows.

Plan: ``max(struct(order_by..., row))`` per key. ``max`` is a partial
aggregate, so every map task first keeps one row per key it holds and only
those candidates cross the shuffle. A hot key that holds a third of the input
costs one row per task in the exchange, not a third of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyjoin.functions.keys import KEY, check_columns, text_key, tuple_key

_BEST = "_survivor"


def with_key(df: DataFrame, keys: Sequence[str], key_mode: str = "tuple") -> DataFrame:
    """Add the composite key column ``join_key``.

    ``key_mode='tuple'`` gives a collision-free struct key of the parts as text;
    ``'raw'`` the same struct with the parts in their own types; ``'concat'`` the
    unescaped ``'<a>#<b>'`` text key, collisions included. Unknown key columns raise,
    and so does a column of the input that already has the key's name.
    """
    check_columns(df, keys, "key")
    if KEY in (c.lower() for c in df.columns):
        raise ValueError(f"the input has a column named {KEY!r}, the name of the key; rename it first")
    if key_mode == "tuple":
        return df.withColumn(KEY, tuple_key(*keys))
    if key_mode == "raw":
        return df.withColumn(KEY, F.struct(*[F.col(k) for k in keys]))
    if key_mode == "concat":
        return df.withColumn(KEY, text_key(*keys))
    raise ValueError(f"key_mode must be 'tuple', 'raw' or 'concat', not {key_mode!r}")


def one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str] = (),
    key_mode: str = "tuple",
    keep_key: bool = False,
) -> DataFrame:
    """Collapse ``df`` to one survivor row per key.

    Returns the key parts (or ``join_key`` as the first column when ``keep_key``)
    followed by ``columns`` of the survivor. ``order_by`` columns decide the
    survivor, greatest first, nulls lowest; ties fall to the greatest ``columns``.
    """
    check_columns(df, list(order_by) + list(columns), "survivor")
    keyed = with_key(df, keys, key_mode)
    # Order fields first, then the output columns not already among them: comparing
    # a column twice cannot change the order, so each is carried once.
    fields = list(dict.fromkeys([*order_by, *columns]))
    ranked = F.struct(*[F.col(c).alias(f"_f{i}") for i, c in enumerate(fields)])
    best = keyed.groupBy(KEY).agg(F.max(ranked).alias(_BEST))
    out_cols = [F.col(f"{_BEST}._f{fields.index(c)}").alias(c) for c in columns]
    if keep_key:
        return best.select(KEY, *out_cols)
    # The key parts are the survivor's own values, so they come out as stored.
    return best.select(*out_cols)


def distinct_keys(df: DataFrame, keys: Sequence[str], key_mode: str = "tuple") -> DataFrame:
    """The set of keys of ``df`` as one ``join_key`` column (a partial aggregate)."""
    return with_key(df, keys, key_mode).select(KEY).distinct()
