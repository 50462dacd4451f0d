"""Data-quality checks, each returning a DataFrame.

Checks on a batch take the staging table and the stored dimensions before any
load.  Natural keys compare exactly: case and whitespace matter.  Dates in
checks are read without failing (an unreadable date has no day), so a check can
report what a load would stop on.

Grouped reports aggregate twice where a group could be hot: a first aggregate
with map-side combine reduces repeats, and only groups that qualify are
collected into arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricestar.config import materialize
from pricestar.functions.dates import parse_day
from pricestar.functions.prices import storable
from pricestar.model import (
    DATE_DIM, FOOD_PRICE_STAR, GRAIN_COLUMNS, PRICE_KES_TYPE, PRICE_USD_TYPE, REQUIRED_COLUMNS,
    StarSpec,
)
from pricestar.operators.staging import as_number, feed_fields, strip_names

LABELS = {"dim_date": "date", "dim_location": "location", "dim_commodity": "commodity",
          "dim_market_type": "market_type"}


def check_key_names(spark: SparkSession, columns: Sequence[str],
                    required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column: whether the feed has it (names stripped, case kept)."""
    present = set(strip_names(columns))
    return spark.createDataFrame([(c, c in present) for c in required],
                                 "column_name string, present boolean")


def batch_member_keys(staged: DataFrame, star: StarSpec = FOOD_PRICE_STAR) -> DataFrame:
    """Staged rows with each dimension's natural-key columns; unreadable dates give null days."""
    fields = feed_fields(staged)
    extra = {}
    for spec in star.dimensions:
        for key, src in spec.source.items():
            if key == DATE_DIM.natural_key[0]:
                extra[key] = parse_day(src if src != key else "date")
            elif key not in fields:
                extra[key] = F.col(src)
    return staged.select(*fields, *[c.alias(k) for k, c in extra.items()])


def match_counts(staged: DataFrame, dimensions: dict[str, DataFrame],
                 star: StarSpec = FOOD_PRICE_STAR) -> DataFrame:
    """Staged rows with ``_m_<label>``: how many stored members share each key.

    The dimensions are reduced to one row per key before the join, so each
    staged row stays one row.
    """
    rows = batch_member_keys(staged, star)
    for spec in star.dimensions:
        keys = list(spec.natural_key)
        m = f"_m_{spec.label}"
        counts = dimensions[spec.table].groupBy(*keys).agg(F.count(F.lit(1)).alias(m))
        rows = rows.join(counts, keys, "left").withColumn(m, F.coalesce(F.col(m), F.lit(0)))
    return rows


def check_key_coverage(staged: DataFrame, dimensions: dict[str, DataFrame],
                       star: StarSpec = FOOD_PRICE_STAR) -> DataFrame:
    """Per dimension: the batch's distinct keys and how many a stored member holds."""
    parts = []
    rows = batch_member_keys(staged, star)
    for spec in star.dimensions:
        keys = list(spec.natural_key)
        stored = dimensions[spec.table].select(*keys).distinct().withColumn("_hit", F.lit(1))
        batch = rows.select(*keys).distinct()
        parts.append(batch.join(stored, keys, "left").agg(
            F.lit(spec.label).alias("dimension"),
            F.count(F.lit(1)).alias("batch_keys"),
            F.count("_hit").alias("matched_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _fanout(star: StarSpec) -> list[Column]:
    return [F.greatest(F.col(f"_m_{spec.label}"), F.lit(1)) for spec in star.dimensions]


def check_join_cardinality(staged: DataFrame, dimensions: dict[str, DataFrame],
                           star: StarSpec = FOOD_PRICE_STAR) -> DataFrame:
    """Row counts after each lookup, computed from match counts without producing fan-out."""
    rows = match_counts(staged, dimensions, star)
    factors = _fanout(star)
    aggs = [F.count(F.lit(1)).alias("staged")]
    product = F.lit(1).cast("long")
    for spec, factor in zip(star.dimensions, factors):
        product = product * factor
        aggs.append(F.sum(product).alias(f"after_{spec.label}"))
    wide = rows.agg(*aggs)
    stages = ["staged"] + [f"after_{spec.label}" for spec in star.dimensions]
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0)).cast("long").alias("rows"))
        for s in stages])))


def null_key_counts(staged: DataFrame, dimensions: dict[str, DataFrame],
                    star: StarSpec = FOOD_PRICE_STAR) -> DataFrame:
    """Per foreign key: looked-up rows (fan-out counted) whose id stays null."""
    rows = match_counts(staged, dimensions, star)
    product = F.lit(1).cast("long")
    for factor in _fanout(star):
        product = product * factor
    aggs = [F.sum(F.when(F.col(f"_m_{spec.label}") == 0, product).otherwise(0)).alias(spec.surrogate_key)
            for spec in star.dimensions]
    wide = rows.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(spec.surrogate_key).alias("key_column"),
                 F.coalesce(F.col(spec.surrogate_key), F.lit(0)).cast("long").alias("null_count"))
        for spec in star.dimensions])))


def unresolved_feed_keys(staged: DataFrame, dimensions: dict[str, DataFrame],
                         star: StarSpec = FOOD_PRICE_STAR) -> DataFrame:
    """Staged rows naming a member the stored dimensions lack, with which ones."""
    rows = match_counts(staged, dimensions, star)
    names = F.array(*[F.when(F.col(f"_m_{spec.label}") == 0, F.lit(spec.label))
                      for spec in star.dimensions])
    fields = feed_fields(staged)
    return (rows.select(*fields, F.filter(names, lambda x: x.isNotNull()).alias("missing_keys"))
            .where(F.size("missing_keys") > 0))


def match_dimension_keys(staged: DataFrame, dim_commodity: DataFrame) -> DataFrame:
    """The batch's distinct commodity keys that a stored commodity row holds."""
    keys = ["category", "commodity_name", "unit"]
    batch = staged.select("category", F.col("commodity").alias("commodity_name"), "unit").distinct()
    return batch.join(dim_commodity.select(*keys), keys, "left_semi")


def _ids_of_groups(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """For groups of two or more rows: the keys, the ids ascending and the row count.

    One shuffle on the keys: a windowed count marks the repeated groups, and the
    following grouping reuses that partitioning, so only repeated keys build lists.
    """
    w = Window.partitionBy(*keys)
    members = (df.select(*keys, id_col, F.count(F.lit(1)).over(w).alias("row_count"))
               .where(F.col("row_count") > 1))
    return (members.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(id_col)).alias("ids"), F.max("row_count").alias("row_count")))


def check_unique_keys(dimensions: dict[str, DataFrame], star: StarSpec = FOOD_PRICE_STAR) -> DataFrame:
    """Natural keys held by more than one row of a dimension, with their ids."""
    parts = []
    for spec in star.dimensions:
        keys = list(spec.natural_key)
        groups = _ids_of_groups(dimensions[spec.table], keys, spec.surrogate_key)
        parts.append(groups.select(
            F.lit(spec.table).alias("table_name"),
            F.array(*[F.col(k).cast("string") for k in keys]).alias("natural_key"),
            F.col("ids").cast("array<bigint>").alias("ids"),
            F.col("row_count").cast("long").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(fact: DataFrame, dimensions: dict[str, DataFrame],
                       star: StarSpec = FOOD_PRICE_STAR) -> DataFrame:
    """Facts whose non-null id has no dimension row, one row per fact and column."""
    parts = []
    for spec in star.dimensions:
        key = spec.surrogate_key
        ids = dimensions[spec.table].select(key)
        parts.append(fact.where(F.col(key).isNotNull()).select(star.fact_key, key)
                     .join(ids, key, "left_anti")
                     .select(star.fact_key, F.lit(key).alias("column_name"),
                             F.col(key).cast("long").alias("missing_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staged_grains(staged: DataFrame) -> DataFrame:
    """Staged rows in grain form: the readable grain and the price as stored."""
    return staged.select(
        parse_day("date").alias("date_value"), "admin1", "admin2", "market", "category",
        F.col("commodity").alias("commodity_name"), "unit", F.col("pricetype").alias("market_type"),
        storable("price", PRICE_KES_TYPE).alias("price_kes"))


def grain_price_conflicts(staged: DataFrame) -> DataFrame:
    """Grains that the batch prices more than once, with their distinct prices."""
    per_price = (staged_grains(staged).groupBy(*GRAIN_COLUMNS, "price_kes")
                 .agg(F.count(F.lit(1)).alias("_n")))
    return (per_price.groupBy(*GRAIN_COLUMNS)
            .agg(F.sum("_n").cast("long").alias("staged_rows"),
                 F.array_sort(F.collect_list("price_kes")).alias("price_kes_values"))
            .where(F.col("staged_rows") >= 2))


def ignored_price_revisions(staged: DataFrame, facts: DataFrame, dimensions: dict[str, DataFrame],
                            star: StarSpec = FOOD_PRICE_STAR) -> DataFrame:
    """Batch prices of already stored grains that differ from every stored price.

    Both sides are compared by numbers that stand for the natural keys of the stored members, so that no texts are
    shuffled.  Members that share a natural key have one number.
    """
    batch, stored, numbered = staged_grains(staged), facts.select(*star.foreign_keys, "price_kes"), {}
    for spec in star.dimensions:
        keys, number = list(spec.natural_key), f"_{spec.label}"
        members = dimensions[spec.table].select(spec.surrogate_key, *keys)
        numbered[number] = materialize(members.select(*keys).distinct().withColumn(number, F.monotonically_increasing_id()), "members")
        batch = batch.join(numbered[number], keys).drop(*keys)
        stored = stored.join(members.join(numbered[number], keys).select(spec.surrogate_key, number).distinct(),
                             spec.surrogate_key).drop(spec.surrogate_key)
    # The calendar bounds the days, so they can be broadcast to cut the stored history first.
    days = staged.select("date").distinct().select(parse_day("date").alias("date_value")).join(numbered["_date"], "date_value")
    stored = (stored.join(F.broadcast(days.select("_date").distinct()), "_date", "left_semi")
              .groupBy(*numbered).agg(F.array_sort(F.collect_set("price_kes")).alias("stored_price_kes")))
    revised = batch.join(stored, list(numbered)).where(~F.array_contains("stored_price_kes", F.col("price_kes"))).distinct()
    for number, keys in numbered.items():
        revised = revised.join(keys, number)
    return revised.select(*GRAIN_COLUMNS, "price_kes", "stored_price_kes")


def stored_grain_repeats(fact: DataFrame, star: StarSpec = FOOD_PRICE_STAR) -> DataFrame:
    """Grains stored more than once, with the number of distinct price pairs."""
    ids = list(star.foreign_keys)
    per_price = fact.groupBy(*ids, "price_kes", "price_usd").agg(F.count(F.lit(1)).alias("_n"))
    return (per_price.groupBy(*ids)
            .agg(F.sum("_n").cast("long").alias("facts"), F.count(F.lit(1)).alias("distinct_prices"))
            .where(F.col("facts") >= 2))


def exact_duplicate_facts(fact: DataFrame, star: StarSpec = FOOD_PRICE_STAR) -> DataFrame:
    """Facts equal in every column but the fact id (null USD prices equal), with their ids."""
    cols = [*star.foreign_keys, "price_kes", "price_usd"]
    groups = _ids_of_groups(fact, cols, star.fact_key)
    return groups.select(*cols, F.col("ids").cast("array<bigint>").alias("fact_ids"))


def invalid_date_rows(staged: DataFrame) -> DataFrame:
    """Staged rows whose date cannot be read."""
    return staged.where(parse_day("date").isNull()).select(*feed_fields(staged))


def unstorable_price(staged: DataFrame) -> Column:
    return storable("price", PRICE_KES_TYPE).isNull() | storable("usdprice", PRICE_USD_TYPE).isNull()


def invalid_price_rows(staged: DataFrame) -> DataFrame:
    """Staged rows whose prices do not fit the warehouse decimals."""
    return staged.where(unstorable_price(staged)).select(*feed_fields(staged))


def unloadable_fields() -> Column:
    """Of a raw complete row, the names of the fields that would stop a load, among date, price and usdprice."""
    bad = {"date": parse_day("date").isNull(), "price": storable(as_number("price"), PRICE_KES_TYPE).isNull(),
           "usdprice": storable(as_number("usdprice"), PRICE_USD_TYPE).isNull()}
    return F.filter(F.array(*[F.when(is_bad, F.lit(name)) for name, is_bad in bad.items()]), lambda name: name.isNotNull())


def approx_distinct_batch_keys(staged: DataFrame, log_k: int = 16,
                               star: StarSpec = FOOD_PRICE_STAR) -> DataFrame:
    """HyperLogLog estimates of the batch's distinct keys per dimension, in one pass.

    A sketch has 2 to the power of ``log_k`` registers, so 16 gives a standard error of 0.4 %.
    It is one binary value, where ``approx_count_distinct`` at this precision needs
    thousands of buffer columns in every task.  Repeated rows don't change the estimates.
    """
    rows = batch_member_keys(staged, star)
    aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*spec.natural_key), log_k)).alias(spec.label)
            for spec in star.dimensions]
    wide = rows.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(spec.label).alias("dimension"), F.col(spec.label).cast("long").alias("approx_keys"))
        for spec in star.dimensions])))
