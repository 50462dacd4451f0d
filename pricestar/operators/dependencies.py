"""Columns that determine others with few exceptions, found from the data alone."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricestar.config import materialize


#: One row in this many is looked at first, to find the pairs of columns that are far from a rule.
FIRST_LOOK = 16


def count_pairs(rows: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """How often two columns hold two values together: a, b (column names), x, y (values) and n, for all pairs of columns in one pass."""
    values = F.array(*[F.struct(F.lit(i).alias("pair"), F.col(a).alias("x"), F.col(b).alias("y")) for i, (a, b) in enumerate(pairs)])
    names = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    return (rows.select(F.inline(values)).groupBy("pair", "x", "y").agg(F.count("*").alias("n"))
            .select(names[F.col("pair")].alias("names"), "x", "y", "n").select("names.*", "x", "y", "n"))


def both_ways() -> Column:
    """Each column of a counted pair as the determinant of the other."""
    return F.array(F.struct(F.col("a").alias("determinant"), F.col("b").alias("dependent"), F.col("x").alias("value"), F.col("y").alias("other")),
                   F.struct(F.col("b").alias("determinant"), F.col("a").alias("dependent"), F.col("y").alias("value"), F.col("x").alias("other")))


def exceptions_per_value(counts: DataFrame) -> DataFrame:
    return (counts.select(F.explode(both_ways()).alias("r"), "n").select("r.*", "n").groupBy("determinant", "dependent", "value")
            .agg((F.sum("n") - F.max("n")).alias("exceptions"), F.count("*").alias("others")))


def column_rule_exceptions(rows: DataFrame, columns: Sequence[str], most_exceptions: float = 0.01) -> DataFrame:
    """The exceptions to every rule "this column determines that one" that nearly all rows keep.

    A value's exceptions are its rows without its most frequent dependent value.  A pair of columns is a rule
    if they add up to at most the share ``most_exceptions`` of all rows.  Returns determinant, dependent, determinant_value,
    dependent_values (sorted) and exceptions, for the values with more than one dependent value.

    More rows never make for fewer exceptions.  So a pair that has too many among a part of the rows is no rule, and
    only the other pairs are counted over all rows.  Those have few distinct pairs of values, which is what gets shuffled.
    """
    rows = materialize(rows.select(*columns), "rule-rows")
    most, pairs = rows.count() * most_exceptions, list(combinations(columns, 2))
    part = rows.where(F.pmod(F.xxhash64(*columns), F.lit(FIRST_LOOK)) == 0)
    # A part may lack rows altogether, so the pairs that are out are asked for, not those that may stay.
    total = lambda values: values.groupBy("determinant", "dependent").agg(F.sum("exceptions").alias("all"))
    out = {(r.determinant, r.dependent) for r in total(exceptions_per_value(count_pairs(part, pairs))).where(F.col("all") > most).collect()}
    left = [(a, b) for a, b in pairs if not {(a, b), (b, a)} <= out]
    if not left:
        rows, left = rows.limit(0), pairs
    counts = materialize(count_pairs(rows, left), "column-pairs")
    values = exceptions_per_value(counts)
    rules = total(values).where(F.col("all") <= most).select("determinant", "dependent")
    # Only the values with exceptions are listed with what they determine.
    odd = values.where(F.col("others") > 1).join(F.broadcast(rules), ["determinant", "dependent"]).drop("others")
    listed = counts.select(F.explode(both_ways()).alias("r")).select("r.*").join(odd, ["determinant", "dependent", "value"])
    return (listed.groupBy("determinant", "dependent", F.col("value").alias("determinant_value"))
            .agg(F.array_sort(F.collect_set("other")).alias("dependent_values"), F.first("exceptions").alias("exceptions")))
