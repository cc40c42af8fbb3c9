"""Arrow batches of texts, cut so that memory does not depend on how long the texts are."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def text_runs(texts: pa.Array, size: int = 4_000_000) -> Iterator[tuple[int, list[str | None]]]:
    """Cut a column into runs of some ``size`` characters: the first row of each, and its texts."""
    start, run, chars = 0, [], 0
    for i, text in enumerate(texts):
        run.append(text.as_py())
        chars += len(run[-1] or "")
        if chars > size:
            yield start, run
            start, run, chars = i + 1, [], 0
    if run:
        yield start, run
