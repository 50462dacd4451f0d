"""Intermediate tables and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestar.config import scratch_dir

#: Text handled at once inside a task, in bytes; a longer single text is handled alone.
SLICE_BYTES = 16 << 20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    Later steps then reread files, on any executor, instead of recomputing the frame.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, most_rows: int) -> DataFrame:
    """Mark a stored frame for broadcast if it has at most ``most_rows`` rows.

    A larger frame comes back as it is, and Spark shuffles it for the join.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a string array that hold about ``most_bytes`` each."""
    ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())).to_numpy()
    start = 0
    while start < len(texts):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(ends.searchsorted(before + most_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
