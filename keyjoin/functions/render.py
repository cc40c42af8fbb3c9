"""Row renderers: turn a row into one text line, entirely as Spark expressions.

* ``bracketed`` prints ``[v1, v2, ...]`` in column order, values as stored,
  null as ``null`` (or left out with ``skip_nulls``). No quoting or escaping.
* ``quoted_join`` trims each cell of every character up to U+0020 and joins
  cells with ``","``; with ``enclose`` it writes proper quoted CSV instead.
* ``csv_record`` writes one CSV record that reads back to the same values:
  non-null cells quoted with inner quotes doubled, null as an empty unquoted cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point from U+0000 to U+0020: what a Java-style trim removes.
_CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Timestamp text of exported records: ISO-8601 in UTC with microseconds.
ISO_UTC_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def _text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def java_trim(c: str | Column) -> Column:
    """Strip leading and trailing characters with code point U+0020 or below."""
    return F.btrim(_text(c), F.lit(_CONTROL_AND_SPACE))


def bracketed(columns: Sequence[str | Column], skip_nulls: bool = False) -> Column:
    """``'[' + cells joined by ', ' + ']'``; null cells print ``null`` or are skipped."""
    cells = F.array(*[_text(c) for c in columns])
    joined = F.array_join(cells, ", ") if skip_nulls else F.array_join(cells, ", ", "null")
    return F.concat(F.lit("["), joined, F.lit("]"))


def quoted_join(columns: Sequence[str | Column], enclose: bool = False) -> Column:
    """Trimmed cells joined by ``","``; null is empty text.

    With ``enclose`` every cell has its quotes doubled and is wrapped in quotes,
    and cells are joined by ``,``, which makes the line valid CSV.
    """
    cells = [F.coalesce(java_trim(c), F.lit("")) for c in columns]
    if not enclose:
        return F.concat_ws('","', *cells)
    wrapped = [F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')) for c in cells]
    return F.concat_ws(",", *wrapped)


def utc_text(c: str | Column) -> Column:
    """A timestamp as ISO-8601 UTC text with microseconds, whatever the session zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(F.to_utc_timestamp(col, F.current_timezone()), ISO_UTC_MICROS)


def csv_record(columns: Sequence[str | Column]) -> Column:
    """One CSV record: quoted cells with doubled inner quotes, null as an empty cell.

    Cells are not trimmed. Values may hold commas, quotes, CR and LF; a reader
    with multi-line records and ``"`` as escape gets the same values back.
    """
    cells = []
    for c in columns:
        t = _text(c)
        cells.append(
            F.when(t.isNull(), F.lit("")).otherwise(
                F.concat(F.lit('"'), F.replace(t, F.lit('"'), F.lit('""')), F.lit('"'))
            )
        )
    return F.concat_ws(",", *cells)
