"""Fact loading: resolve the four dimension keys and append facts of new grains.

Lookups are left equi-joins on natural keys, so an unmatched row keeps a null
id and a key held by several dimension rows gives one fact per match.  Loads broadcast
dimensions of checked size and spread the rows of busy keys where a larger one is shuffled.

A fact is *already stored* when its grain (the four ids) occurs in the stored
fact table, whatever its prices.  Facts that share a new grain within the batch
are all appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricestar.functions.dates import day_of
from pricestar.functions.prices import to_price_kes, to_price_usd
from pricestar.model import FOOD_PRICE_STAR, LINE_NO, SOURCE_FILE, StarSpec
from pricestar.operators.busy_keys import look_up
from pricestar.operators.dimensions import member_columns
from pricestar.operators.keys import assign_sequential_ids
from pricestar.sources.warehouse import DATE_BLOCK_IDS


def with_member_keys(staged: DataFrame, star: StarSpec = FOOD_PRICE_STAR) -> DataFrame:
    """Staged rows with the natural-key columns of every dimension, under table names.

    The feed's own ``commodity_id`` is dropped first: the warehouse key replaces it.
    """
    fields = [c for c in staged.columns if c not in star.foreign_keys]
    keyed = {}
    for spec in star.dimensions:
        for name, expr in member_columns(spec).items():
            keyed.setdefault(name, expr)
    extra = [expr.alias(name) for name, expr in keyed.items() if name not in fields]
    return staged.select(*fields, *extra)


def lookup_keys(staged: DataFrame, dimensions: dict[str, DataFrame],
                star: StarSpec = FOOD_PRICE_STAR, most_broadcast: int | None = None) -> DataFrame:
    """Add each dimension's surrogate key to the staged rows by left joins, in lookup order.

    Unmatched rows keep a null id; a natural key held by several dimension rows
    multiplies the row.  With ``most_broadcast``, a dimension of more members is joined with the rows of
    busy keys spread over tasks; this counts rows first.  Without it, Spark picks the join.
    """
    rows = with_member_keys(staged, star)
    for spec in star.dimensions:
        keys = list(spec.natural_key)
        dim = dimensions[spec.table].select(spec.surrogate_key, *keys)
        rows = rows.join(dim, keys, "left") if most_broadcast is None else look_up(rows, dim, keys, most_broadcast)
    return rows


def grain_order(star: StarSpec = FOOD_PRICE_STAR) -> list[Column]:
    """Fact numbering order: first appearance of the staged row, then location and the other ids."""
    ids = list(star.foreign_keys)
    ids.remove("location_id")
    return [F.col(SOURCE_FILE), F.col(LINE_NO), F.col("location_id"), *[F.col(c) for c in ids]]


def fact_measures(rows: DataFrame, star: StarSpec = FOOD_PRICE_STAR) -> list[Column]:
    """Prices cast to the warehouse decimals; an unstorable value fails the query."""
    casts = {"price_kes": to_price_kes, "price_usd": to_price_usd}
    return [casts[name](src).alias(name) for name, (src, _) in star.measures.items()]


def flag_facts(looked_up: DataFrame, stored_facts: DataFrame, check_stored: bool = True,
               star: StarSpec = FOOD_PRICE_STAR, days: DataFrame | None = None) -> DataFrame:
    """Resolved facts with ``_orphan`` and ``_stored`` flags and their order columns.

    ``stored_facts`` may be any part of the fact table that holds the batch's days.  It is first cut to those days (a broadcast semi join
    on a set bounded by the calendar), then reduced to its distinct grains, so
    history outside the batch never reaches the shuffle.  ``days`` are the batch's date ids, from :func:`batch_days`;
    without them, all keys are looked up once more to find them.
    """
    ids = list(star.foreign_keys)
    facts = looked_up.select(SOURCE_FILE, LINE_NO, *ids, *fact_measures(looked_up, star))
    orphan = F.lit(False)
    for c in ids:
        orphan = orphan | F.col(c).isNull()
    facts = facts.withColumn("_orphan", orphan)
    if not check_stored:
        return facts.withColumn("_stored", F.lit(False))
    if days is None:
        days = facts.where(F.col("date_id").isNotNull()).select("date_id").distinct()
    stored_grains = (stored_facts.select(*ids)
                     .join(F.broadcast(days), "date_id", "left_semi")
                     .distinct()
                     .withColumn("_stored", F.lit(True)))
    return (facts.join(stored_grains, ids, "left")
            .withColumn("_stored", F.coalesce(F.col("_stored"), F.lit(False)) & ~F.col("_orphan")))


def number_facts(new_facts: DataFrame, start: int, star: StarSpec = FOOD_PRICE_STAR) -> DataFrame:
    """Fact rows numbered after ``start`` in grain order."""
    numbered = assign_sequential_ids(new_facts, star.fact_key, grain_order(star), start)
    return numbered.select(*[F.col(f.name).cast(f.dataType) for f in star.fact_schema.fields])


def fact_metrics(flagged: DataFrame) -> dict[str, int]:
    """Counts of resolved, orphaned, already stored and new facts, in one pass."""
    row = flagged.agg(
        F.count(F.lit(1)).alias("resolved"),
        F.count_if("_orphan").alias("orphaned"),
        F.count_if("_stored").alias("already_stored"),
    ).first()
    resolved, orphaned, stored = (int(row[0]), int(row[1]), int(row[2]))
    return {"resolved": resolved, "orphaned": orphaned, "already_stored": stored,
            "added": resolved - orphaned - stored}


def batch_days(staged: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The date ids of a batch's days; each date text is parsed once, not once per row."""
    days = staged.select("date").distinct().select(day_of("date").alias("date_value"))
    return days.join(dim_date, "date_value").select("date_id").distinct()


def date_blocks(days: DataFrame) -> list[int]:
    """The blocks in which date ids lie; the calendar bounds how many there are."""
    return [r[0] for r in days.select(F.floor(F.col("date_id") / DATE_BLOCK_IDS)).distinct().collect()]
