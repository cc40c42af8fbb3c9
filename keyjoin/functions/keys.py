"""Composite join keys.

Two key forms are offered:

* ``tuple_key`` builds ``struct(part1, part2, ...)`` with every part cast to text.
  Two rows get equal keys exactly when every part is equal text or both are null,
  so nothing collides: a ``#`` inside a part, or the text ``'null'``, stays apart.
  This is the default key of every keyed operator.
* ``text_key`` builds the unescaped text ``'<part1>#<part2>'`` with null parts
  written as ``null``. It matches data keyed by that text, collisions included.

Parts are compared as text: the number ``1`` matches the text ``'1'`` but not ``'01'``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name of the key column that keyed operators add and consume.
KEY = "join_key"


def check_columns(df: DataFrame, columns: Sequence[str], what: str = "key") -> None:
    """Raise a clear error when a requested column is missing from ``df``."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise ValueError(f"{what} column(s) {missing} not found; input has {df.columns}")


def _as_text(name: str) -> Column:
    return F.col(name).cast("string")


def tuple_key(*parts: str) -> Column:
    """Collision-free key: a struct of the parts as text, named after the parts."""
    return F.struct(*[_as_text(p).alias(p) for p in parts])


def text_key(*parts: str, sep: str = "#", null_text: str = "null") -> Column:
    """The plain text key: parts joined by ``sep``, nulls written as ``null``."""
    return F.concat_ws(sep, *[F.coalesce(_as_text(p), F.lit(null_text)) for p in parts])


def key_fingerprint(*parts: str) -> Column:
    """An injective text encoding of the parts, for sketches and hashing.

    Each part is written as ``<length>:<text>``, or ``-1:`` when null, so
    distinct tuples always give distinct strings (null, ``'null'`` and ``''``
    all stay apart, and no separator inside a part can cause a collision).
    """
    pieces = []
    for p in parts:
        t = _as_text(p)
        pieces.append(F.coalesce(F.length(t).cast("string"), F.lit("-1")))
        pieces.append(F.lit(":"))
        pieces.append(F.coalesce(t, F.lit("")))
    return F.concat(*pieces)


# Characters stripped around key parts before a case-insensitive comparison.
_EDGE_BLANKS = " \t\r\n"


def normalized_part(name: str) -> Column:
    """Key part with surrounding space, tab, CR and LF removed, upper-cased; null stays null."""
    return F.upper(F.btrim(_as_text(name), F.lit(_EDGE_BLANKS)))


def blank_part(name: str) -> Column:
    """Whether a key part is null, empty or only space, tab, CR and LF."""
    return F.coalesce(F.btrim(_as_text(name), F.lit(_EDGE_BLANKS)) == "", F.lit(True))
