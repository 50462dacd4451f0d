"""Key constraints of the star schema, which file-based tables don't enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestar.functions.text import WHITESPACE
from pricestar.model import FOOD_PRICE_STAR, StarSpec
from pricestar.operators.quality import check_foreign_keys


def primary_key_violations(table: DataFrame, key: str) -> DataFrame:
    """Ids that are null or held by several rows, with their row counts."""
    return table.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col(key).isNull() | (F.col("row_count") > 1))


def audit_constraints(fact: DataFrame, dimensions: dict[str, DataFrame], star: StarSpec = FOOD_PRICE_STAR) -> DataFrame:
    """One row per declared key constraint with the number of rows that violate it.

    Every row of a repeated key counts.  A unique constraint covers all columns of a
    dimension that describe the member, and a null in one of them violates nothing.
    """
    def result(table, kind, columns, violating_rows):
        return violating_rows.select(F.lit(table).alias("table_name"), F.lit(kind).alias("constraint_type"),
                                     F.array(*[F.lit(c) for c in columns]).alias("column_names"),
                                     F.coalesce(violating_rows[violating_rows.columns[0]], F.lit(0)).cast("long").alias("violating_rows"))

    keys = [(d.table, dimensions[d.table], d.surrogate_key) for d in star.dimensions] + [(star.fact_table, fact, star.fact_key)]
    parts = [result(name, "primary key", [key], primary_key_violations(table, key).agg(F.sum("row_count")))
             for name, table, key in keys]
    for spec in star.dimensions:
        unique = [f.name for f in spec.schema.fields if f.name in spec.natural_key or f.name == "region"]
        repeated = (dimensions[spec.table].dropna(subset=unique).groupBy(*unique)
                    .agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1))
        parts.append(result(spec.table, "unique", unique, repeated.agg(F.sum("row_count"))))
    missing = check_foreign_keys(fact, dimensions, star)
    parts += [result(star.fact_table, "foreign key", [key], missing.where(F.col("column_name") == key).agg(F.count(F.lit(1))))
              for key in star.foreign_keys]
    return reduce(DataFrame.unionByName, parts)


def near_miss_keys(staged: DataFrame, dimensions: dict[str, DataFrame], star: StarSpec = FOOD_PRICE_STAR) -> DataFrame:
    """Batch keys that miss a stored member only by case or whitespace, with that member.

    A load would store such a key as a new member.  Dates have one spelling and are left out.
    """
    def plain(column: str):
        return F.lower(F.regexp_replace(column, f"(?U){WHITESPACE}+", ""))

    parts = []
    for spec in star.dimensions:
        if spec.table not in dimensions:
            continue
        keys = list(spec.natural_key)
        near = [plain(k).alias(f"_plain_{k}") for k in keys]
        stored = dimensions[spec.table].select(spec.surrogate_key, *keys)
        batch = (staged.groupBy(*[F.col(spec.source[k]).alias(k) for k in keys]).agg(F.count(F.lit(1)).alias("staged_rows"))
                 .join(stored, keys, "left_anti").select("staged_rows", F.array(*keys).alias("batch_key"), *near))
        members = stored.select(F.col(spec.surrogate_key).cast("long").alias("stored_id"), F.array(*keys).alias("stored_key"), *near)
        parts.append(batch.join(members, [f"_plain_{k}" for k in keys])
                     .select(F.lit(spec.label).alias("dimension"), "batch_key", "stored_id", "stored_key", "staged_rows"))
    return reduce(DataFrame.unionByName, parts)
