"""Whitened embeddings, from cross-products that are exact at any number of rows.

Whitening needs the covariance of all dimensions.  Here vectors are whole numbers, so
their cross-products are too.  Each task cuts its numbers into bit planes and packs a
plane's bits of 64 rows into one word.  Two dimensions' cross-product is then the
number of bits that their planes share, weighted by the planes' places.  Spark adds the tasks'
sums, which have one size however many rows there are, and the driver centres
them as whole numbers before it looks for eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricestar.llm.tables import stored

#: Steps per unit when an entry becomes a whole number, and what is then added to it.
STEPS, OFFSET = 64, 1_000_000
COMPONENTS = 32
#: Entries from this size on count as not finite.
LARGEST = 2.0**40
#: Rows whose bit planes are held at once, a multiple of 64.
ROWS_AT_ONCE = 8192
#: Components whose share of the variance is below this are rounding errors and have no direction.
LEAST_SHARE = 1e-12


class Whitening(NamedTuple):
    """What turns a whole-number vector into its whitened components."""

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: np.ndarray


def whole_numbers(embedding: Column) -> Column:
    """An embedding's entries as whole numbers, or null if an entry is missing, not finite or too large."""
    odd = F.exists(embedding, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST))
    steps = F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS) + F.lit(OFFSET).cast("bigint"))
    return F.when(embedding.isNotNull() & ~F.coalesce(odd, F.lit(False)), steps)


def cross_products(x: np.ndarray) -> np.ndarray:
    """The products of all pairs of columns, each summed over the rows, as Python integers."""
    low = x.min(axis=0)
    shifted = (x - low).T
    places = max(int(shifted.max()).bit_length(), 1)
    rows = -(-len(x) // 64) * 64
    bits = np.zeros((places, len(shifted), rows), np.uint8)
    for place in range(places):
        bits[place, :, :len(x)] = (shifted >> place) & 1
    planes = np.packbits(bits, axis=2).view(np.uint64)
    # Bits that two dimensions share, by the sum of the planes' places.
    shared = np.zeros((2 * places - 1, len(shifted), len(shifted)), np.int64)
    for place in range(places):
        for d in range(len(shifted)):
            shared[place:place + places, d, d:] += np.bitwise_count(planes[:, d:] & planes[place, d]).sum(axis=2, dtype=np.int64)
    products = sum(count.astype(object) << place for place, count in enumerate(shared))
    products = products + np.triu(products, 1).T
    # Undo the shift: (x + low)(y + low') = xy + low x' + ...
    sums, low = shifted.sum(axis=1).astype(object), low.astype(object)
    return products + np.outer(sums, low) + np.outer(low, sums) + len(x) * np.outer(low, low)


def matrix(batch: pa.RecordBatch, name: str, dtype: type) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    column = batch.column(name)
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def total(sums: DataFrame) -> list:
    """Add arrays of one length entry by entry; only the sum reaches the driver."""
    rows = sums.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value"))
    return [r["value"] for r in rows.orderBy("place").collect()]


def fit(vectors: DataFrame, dimensions: int, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of whole-number vectors ``x``; None if they don't vary."""
    upper = np.triu_indices(dimensions)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(dimensions, object), np.zeros((dimensions, dimensions), object)
        for batch in batches:
            x = matrix(batch, "x", np.int64)
            for start in range(0, len(x), ROWS_AT_ONCE):
                part = x[start:start + ROWS_AT_ONCE]
                n += len(part)
                sums += part.sum(axis=0).astype(object)
                products += cross_products(part)
        if n:
            row = [Decimal(int(value)) for value in (n, *sums, *products[upper])]
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.list_(pa.decimal128(38, 0)))], ["sums"])

    added = [int(value) for value in total(vectors.select("x").mapInArrow(add_up, "sums array<decimal(38,0)>"))]
    if not added:
        return None
    n, sums = added[0], added[1:dimensions + 1]
    products = np.zeros((dimensions, dimensions), object)
    products[upper] = added[dimensions + 1:]
    # n² times the covariance, still exact; only the division rounds.
    centred = n * products - np.triu(np.outer(np.array(sums, object), np.array(sums, object)))
    covariance = np.array([[value / (n * n) for value in row] for row in centred + np.triu(centred, 1).T], float)
    values, vectors_ = np.linalg.eigh(covariance)
    variance = float(np.trace(covariance))
    order = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > variance * LEAST_SHARE]
    if not order:
        return None
    return Whitening(n, sums, vectors_[:, order] / np.sqrt(values[order]), values[order] / variance)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The whitened components of every embedding.

    Reads ``vec_id`` and ``embedding``.  Returns one row per vector and component, numbered from 1
    by falling variance: vec_id, component, n (vectors the whitening was learned from), deviation (the squared
    distance from the mean, times n², exact, or null from 10^38 on), whitened, explained (the component's share of the variance), and
    identity_error (how far the covariance of all whitened values is from the identity at most).

    A vector that is null, empty or holds a null or an entry that is not finite is left out, as is one
    of another length than most vectors have.  Repeated rows count and return each time.  There are fewer
    components than asked for if the vectors vary in fewer directions; equal vectors, like an empty
    table, give no rows.
    """
    schema = ("vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    x = embeddings.select("vec_id", whole_numbers(F.col("embedding")).alias("x")).where(F.size("x") > 0)
    common = x.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    vectors = x.where(F.size("x") == common["size"]) if common else x
    learned = fit(vectors, common["size"], components) if common else None
    if learned is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    n, sums, projection, explained = learned
    kept = projection.shape[1]
    # The mean, as a whole number and the rest, so that nothing is lost when it is taken from an entry.
    mean = np.array([total // n for total in sums], np.int64)
    rest = np.array([total % n for total in sums], object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch, "x", np.int64) - mean
            deviation = ((n * x.astype(object) - rest) ** 2).sum(axis=1)
            whitened = (x - (rest / n).astype(float)) @ projection
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([Decimal(d) if d < 10**38 else None for d in deviation], pa.decimal128(38, 0)),
                 pa.FixedSizeListArray.from_arrays(whitened.ravel(), kept).cast(pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"])

    rows = stored(vectors.mapInArrow(project, "vec_id bigint, deviation decimal(38,0), whitened array<double>"), "whitened")
    upper = np.triu_indices(kept)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, sums = np.zeros((kept, kept)), np.zeros(kept)
        for batch in batches:
            w = matrix(batch, "whitened", float)
            products, sums = products + w.T @ w, sums + w.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([sums, products[upper]])], pa.list_(pa.float64()))], ["sums"])

    measured = np.array(total(rows.select("whitened").mapInArrow(squares, "sums array<double>"))) / n
    # Whitened values are centred already, so their means are rounding errors.
    means, covariance = measured[:kept], measured[kept:]
    error = float(np.abs(covariance - (means[upper[0]] * means[upper[1]]) - (upper[0] == upper[1])).max())
    shares = F.array(*[F.lit(float(share)) for share in explained])
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
                    F.col("value").alias("whitened"), shares[F.col("place")].alias("explained"),
                    F.lit(error).alias("identity_error")))
