"""Helpers for running vectorised code over Spark's Arrow batches in size-limited chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

from transfer_atlas.llm.arrays import run_offsets, slice_by_size
from transfer_atlas.llm.expressions import sanitised_text

# Vectorised code needs tens of bytes per byte of text, so this determines per-task memory use.
CHUNK_BYTES = 2 * 2**20


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``chunk_bytes`` of text; an oversized text gets its own."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def map_text_chunks(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a column by applying ``kernel`` to ``text`` and any extra columns, chunk by chunk.

    The kernel takes one Arrow array per column and returns one value per row. Only these columns
    are sent to Python; the rest of the row stays in the JVM.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk in text_chunks(columns[0], chunk_bytes):
                yield kernel(*(column[chunk] for column in columns))

    return arrow_udf(apply_kernel, return_type)(struct(sanitised_text(), *cols))


def whole_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by numeric keys so that no group is split across batches."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        offsets = run_offsets(*(buffered[key].to_numpy() for key in keys))
        if len(offsets) > 2:
            yield buffered.slice(0, offsets[-2])
            buffered = buffered.slice(offsets[-2])
    if buffered is not None and buffered.num_rows:
        yield buffered
