"""Surrogate keys: dense integers numbered in a total order, without one global task.

A plain ``row_number()`` over ``Window.orderBy(...)`` moves every row into one
partition.  Instead rows are cut into *buckets* of consecutive positions
(``source_file`` and a block of ``line_no``), which bounds each bucket by the
block size even when one file holds most of the data.  The per-bucket counts are
small; a running sum over them gives each bucket its offset, and
``row_number()`` within the bucket finishes the numbering.  The result equals
the global numbering and is deterministic, so a lost executor recomputes the
same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricestar.model import LINE_NO, SOURCE_FILE

# Consecutive line numbers that share one bucket.
BUCKET_LINES = 1 << 20


def position_buckets(file_col: str = SOURCE_FILE, line_col: str = LINE_NO) -> dict[str, Column]:
    """Bucket expressions for rows ordered by (file, line)."""
    return {"_bucket_file": F.col(file_col),
            "_bucket_block": F.floor(F.col(line_col) / F.lit(BUCKET_LINES))}


def assign_sequential_ids(df: DataFrame, id_col: str, order: Sequence[Column],
                          start: Column | int, buckets: dict[str, Column] | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1, 2, ... following ``order``.

    ``order`` must be a total order whose leading part is what ``buckets``
    computes (by default the first-appearance position of the row).  ``start``
    is the current maximum id, as a literal or a one-row column expression.
    """
    buckets = buckets if buckets is not None else position_buckets()
    bucket_names = list(buckets)
    with_bucket = df.select("*", *[c.alias(n) for n, c in buckets.items()])
    counts = with_bucket.groupBy(*bucket_names).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    running = Window.orderBy(*bucket_names).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(
        *bucket_names,
        (F.sum("_bucket_rows").over(running) - F.col("_bucket_rows")).alias("_bucket_offset"))
    within = Window.partitionBy(*bucket_names).orderBy(*order)
    start_col = F.lit(start) if isinstance(start, int) else start
    numbered = (with_bucket.join(offsets, bucket_names, "inner")
                .withColumn(id_col, (start_col + F.col("_bucket_offset")
                                     + F.row_number().over(within)).cast("long")))
    return numbered.drop(*bucket_names, "_bucket_offset")
