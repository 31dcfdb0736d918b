"""Cutting what a task reads into parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def in_pieces(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, with about ``most`` bytes of text in each piece, or one longer text.

    Spark counts rows when it fills a batch, so with long texts a batch can be of any size.
    """
    for batch in batches:
        if not len(batch):
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(size // most)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            yield batch.slice(start, end - start)


def as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Each text in UTF-8; NULL is empty."""
    return (t.as_py() or b"" for t in texts.cast(pa.binary()))
