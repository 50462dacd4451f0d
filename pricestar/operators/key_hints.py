"""Hints on why a feed's keys miss the stored dimensions, and how many of its facts are stored already."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricestar.functions.dates import day_of
from pricestar.model import FOOD_PRICE_STAR, GRAIN_COLUMNS, LINE_NO, LOCATION_DIM, SOURCE_FILE, StarSpec
from pricestar.operators.dimensions import members

#: Largest number of typing errors for which a stored member is suggested.  The search below relies on it.
MOST_ERRORS = 2


def unmatched_samples(staged: DataFrame, dimensions: dict[str, DataFrame], samples: int = 5,
                      star: StarSpec = FOOD_PRICE_STAR) -> DataFrame:
    """Sample keys of both sides for each dimension in which no key of the batch is stored.

    The batch's keys come by first appearance, the stored ones by id.  Returns dimension, source ("batch" or
    "stored"), position and key_values.
    """
    parts = [staged.sparkSession.createDataFrame([], "dimension string, source string, position int, key_values array<string>")]
    for spec in star.dimensions:
        keys = list(spec.natural_key)
        batch, stored = members(staged, spec), dimensions[spec.table]
        if batch.join(stored, keys, "left_semi").limit(1).count():
            continue
        for source, rows, order in (("batch", batch, [SOURCE_FILE, LINE_NO]), ("stored", stored, [spec.surrogate_key])):
            first = rows.orderBy(*order).limit(samples)
            parts.append(first.select(F.lit(spec.label).alias("dimension"), F.lit(source).alias("source"),
                                      F.row_number().over(Window.orderBy(*order)).alias("position"),
                                      F.array(*[F.col(k).cast("string") for k in keys]).alias("key_values")))
    return reduce(DataFrame.unionByName, parts)


def shortened(text: Column) -> Column:
    """A text and all texts with one character less.  Texts that are one typing error apart share one of these."""
    cut = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, cut).otherwise(F.array().cast("array<string>"))))


def signatures(keys: list[str]) -> Column:
    """Hashes of which two keys of three fields share at least one if they are up to two typing errors apart.

    Either both errors are in one field and the other two are equal, or two fields have one each and the third is equal.
    """
    def one_error_each(a: str, b: str, equal: str) -> Column:
        return F.flatten(F.transform(shortened(F.col(a)), lambda x: F.transform(
            shortened(F.col(b)), lambda y: F.xxhash64(F.lit(equal), F.col(equal), x, y))))

    out = []
    for equal in keys:
        a, b = (k for k in keys if k != equal)
        out += [F.array(F.xxhash64(F.lit(a + b), F.col(a), F.col(b))), one_error_each(a, b, equal)]
    return F.array_distinct(F.concat(*out))


def suggest_locations(staged: DataFrame, dim_location: DataFrame) -> DataFrame:
    """For each of the batch's locations that isn't stored, the stored ones it probably misspells.

    Those are the nearest by typing errors (characters to insert, delete or replace, over the three fields), if there are
    one or two.  Only keys that share a signature are compared, not all pairs.
    """
    keys = list(LOCATION_DIM.natural_key)
    batch = staged.groupBy(*keys).agg(F.count("*").alias("staged_rows")).join(dim_location, keys, "left_anti")
    mine = batch.select("staged_rows", F.array(*keys).alias("batch_key"), F.explode(signatures(keys)).alias("signature"))
    theirs = dim_location.select("location_id", F.array(*keys).alias("stored_key"), F.explode(signatures(keys)).alias("signature"))
    # A key has hundreds of signatures, which Spark's size estimate leaves out, so it would broadcast them all.
    pairs = mine.join(theirs.hint("merge"), "signature").drop("signature").distinct()
    errors = sum((F.levenshtein(F.col("batch_key")[i], F.col("stored_key")[i]) for i in range(len(keys))), F.lit(0))
    nearest = F.min("distance").over(Window.partitionBy("batch_key"))
    return (pairs.withColumn("distance", errors).where(F.col("distance") <= MOST_ERRORS).withColumn("_nearest", nearest)
            .where(F.col("distance") == F.col("_nearest"))
            .select("batch_key", "location_id", "stored_key", F.col("distance").cast("int").alias("distance"), "staged_rows"))


def estimate_overlap(staged: DataFrame, view: DataFrame, log_size: int = 18) -> DataFrame:
    """Estimate how many of the batch's grains the warehouse holds, without joining the two.

    Each side is read once into a theta sketch, which has one size whatever the data's, and sketches can be intersected.
    A sketch of 2 to the power of ``log_size`` entries has a standard error of 0.2 %; smaller sets are exact.
    """
    days = staged.select(day_of("date").alias("date_value"), "admin1", "admin2", "market", "category",
                         F.col("commodity").alias("commodity_name"), "unit", F.col("pricetype").alias("market_type"))
    sketch = lambda rows, name: rows.agg(F.theta_sketch_agg(F.xxhash64(*GRAIN_COLUMNS), log_size).alias(name))
    both = sketch(days, "batch").join(sketch(view, "stored"))
    estimate = lambda c: F.theta_sketch_estimate(c).cast("bigint")
    return both.select(estimate(F.col("batch")).alias("batch_grains"), estimate(F.col("stored")).alias("stored_grains"),
                       estimate(F.theta_intersection("batch", "stored")).alias("matched_grains"))
