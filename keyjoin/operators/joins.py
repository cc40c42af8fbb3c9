"""Keyed joins over survivor rows.

Every mode first reduces each side to one survivor per key (``one_per_key``),
so every mode gives at most one row per key:

=============  ======================================================
``matched``    left survivor of each key present on both sides (semi join)
``left_only``  left survivor of each key absent on the right (anti join)
``right_only`` right survivor of each key absent on the left
``left``       every left key, with the right survivor where present
``right``      every right key, with the left survivor where present
``full``       every key of either side
``inner``      keys on both sides, with both survivors
=============  ======================================================

Presence is decided by row existence, never by non-null values: a key whose
only row is all nulls is still present. Keys compare null-safely (null equals
null) through the struct key, which is also what the survivor aggregation
groups on, so the join reuses that hash partitioning: two shuffles in total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyjoin.functions.keys import KEY
from keyjoin.operators.survivor import distinct_keys, one_per_key

SEMI_MODES = ("matched", "left_only", "right_only")
OUTER_MODES = ("left", "right", "full", "inner")


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    columns: Sequence[str],
    right_columns: Sequence[str] | None = None,
    order_by: Sequence[str] = (),
    right_order_by: Sequence[str] | None = None,
    key_mode: str = "tuple",
    prefixes: tuple[str, str] = ("left_", "right_"),
) -> DataFrame:
    """Join two inputs on a composite key; see the module docstring for modes.

    ``matched``, ``left_only`` and ``right_only`` return one side's ``columns``
    (``right_columns`` for ``right_only``). The other modes return the key parts,
    then ``has_left``, the left ``columns`` with the first prefix, ``has_right``
    and the right columns with the second prefix, nulls for a missing side.
    For ``inner`` the presence flags are omitted, since both are always true.
    """
    right_columns = list(right_columns if right_columns is not None else columns)
    right_order_by = list(right_order_by if right_order_by is not None else order_by)
    if how == "matched":
        l_best = one_per_key(left, keys, columns, order_by, key_mode, keep_key=True)
        return l_best.join(distinct_keys(right, keys, key_mode), KEY, "left_semi").drop(KEY)
    if how == "left_only":
        l_best = one_per_key(left, keys, columns, order_by, key_mode, keep_key=True)
        return l_best.join(distinct_keys(right, keys, key_mode), KEY, "left_anti").drop(KEY)
    if how == "right_only":
        r_best = one_per_key(right, keys, right_columns, right_order_by, key_mode, keep_key=True)
        return r_best.join(distinct_keys(left, keys, key_mode), KEY, "left_anti").drop(KEY)
    if how not in OUTER_MODES:
        raise ValueError(f"unknown join mode {how!r}")

    lp, rp = prefixes
    l_best = one_per_key(left, keys, columns, order_by, key_mode, keep_key=True)
    r_best = one_per_key(right, keys, right_columns, right_order_by, key_mode, keep_key=True)
    l_side = l_best.select(KEY, F.struct(*[F.col(c).alias(lp + c) for c in columns]).alias("_l"))
    r_side = r_best.select(KEY, F.struct(*[F.col(c).alias(rp + c) for c in right_columns]).alias("_r"))
    joined = l_side.join(r_side, KEY, "full" if how == "full" else how)
    key_parts = [F.col(f"{KEY}.{k}").alias(k) for k in keys] if key_mode in ("tuple", "raw") else [F.col(KEY)]
    left_cols = [F.col(f"_l.{lp}{c}").alias(lp + c) for c in columns]
    right_cols = [F.col(f"_r.{rp}{c}").alias(rp + c) for c in right_columns]
    if how == "inner":
        return joined.select(*key_parts, *left_cols, *right_cols)
    return joined.select(
        *key_parts,
        F.col("_l").isNotNull().alias("has_left"),
        *left_cols,
        F.col("_r").isNotNull().alias("has_right"),
        *right_cols,
    )
