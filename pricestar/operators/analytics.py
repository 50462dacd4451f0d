"""The flat view over the star schema and the analyses built on it.

``star_view`` inner-joins every fact to its four dimension rows and exposes
readable names and the two prices, no ids.  The dimensions are small, so the
joins are broadcast hash joins when their statistics allow; filters on
dimension columns (such as a region) are pushed into the dimension scans
before the join.

Aggregates run as partial (map-side) then final hash aggregates, so a hot
commodity or market is combined before the shuffle.  Averages of
``DECIMAL(10,2)`` give ``DECIMAL(14,6)`` and of ``DECIMAL(10,4)`` give
``DECIMAL(14,8)``, rounded half up, as the contracts of these reports state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricestar.functions.units import kilograms_per_unit
from pricestar.model import VIEW_COLUMNS


def star_view(fact: DataFrame, dim_date: DataFrame, dim_location: DataFrame,
              dim_commodity: DataFrame, dim_market_type: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per fact whose four ids all have a dimension row; ``keep`` names fact columns to add."""
    return (fact.select(*keep, "date_id", "location_id", "commodity_id", "market_type_id",
                        "price_kes", "price_usd")
            .join(dim_date.select("date_id", "date_value"), "date_id")
            .join(dim_location.select("location_id", "region", "admin1", "admin2", "market"),
                  "location_id")
            .join(dim_commodity.select("commodity_id", "category", "commodity_name", "unit"),
                  "commodity_id")
            .join(dim_market_type.select("market_type_id", "market_type"), "market_type_id")
            .select(*keep, *VIEW_COLUMNS))


def view_of(warehouse) -> DataFrame:
    """The flat view over a warehouse's tables."""
    return star_view(warehouse.read("fact_food_prices"), warehouse.read("dim_date"),
                     warehouse.read("dim_location"), warehouse.read("dim_commodity"),
                     warehouse.read("dim_market_type"))


def filled_region(view: DataFrame) -> DataFrame:
    """The view with a missing region replaced by the location's admin1."""
    return view.withColumn("region", F.coalesce(F.col("region"), F.col("admin1")))


def filter_by_region(view: DataFrame, region: str | Column, fill: bool = False) -> DataFrame:
    """View rows of one region; exact comparison, and a null region never matches
    unless ``fill`` counts it under its admin1."""
    rows = filled_region(view) if fill else view
    value = F.lit(region) if isinstance(region, str) else region
    return rows.where(F.col("region") == value)


def filter_by_region_of(view: DataFrame, regions: DataFrame, fill: bool = False) -> DataFrame:
    """View rows whose region is the one value of the one-row frame ``regions``.

    A join keeps the choice of region inside the plan instead of collecting it.
    """
    rows = filled_region(view) if fill else view
    pick = F.broadcast(regions.select(F.col(regions.columns[0]).alias("_region")))
    return rows.join(pick, rows["region"] == pick["_region"], "left_semi")


def most_common_region(dim_location: DataFrame) -> DataFrame:
    """The non-null region held by the most location rows, ties to the smallest value."""
    return (dim_location.where(F.col("region").isNotNull())
            .groupBy("region").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col("region").asc()).limit(1).select("region"))


def admin1_of_location(dim_location: DataFrame, location_id: int) -> DataFrame:
    """The admin1 of one location row, as a one-row frame."""
    return dim_location.where(F.col("location_id") == location_id).select("admin1").limit(1)


def _avg(c: str, scale: int) -> Column:
    """Mean of the non-null values, rounded half up to ``scale`` places; null when there are none.

    Spark's ``avg`` on decimals cuts the quotient at the result scale instead
    of rounding it, so the exact decimal sum is divided by the count here and
    the cast does the rounding.
    """
    n = F.count(c)
    mean = F.when(n > 0, F.sum(c) / n.cast("decimal(20,0)"))
    return mean.cast(f"decimal(14,{scale})")


def avg_price_by(view: DataFrame, keys: list[str], usd: bool = False,
                 observations: bool = False) -> DataFrame:
    """Unweighted mean prices per group, repeats counted; null USD prices are skipped."""
    aggs = [_avg("price_kes", 6).alias("avg_price_kes")]
    if usd:
        aggs.append(_avg("price_usd", 8).alias("avg_price_usd"))
    if observations:
        aggs.append(F.count(F.lit(1)).alias("observations"))
    return view.groupBy(*keys).agg(*aggs)


def avg_price_by_commodity(view: DataFrame) -> DataFrame:
    """Mean local price per commodity name, mixing units and market types."""
    return avg_price_by(view, ["commodity_name"])


def avg_price_by_commodity_unit_market_type(view: DataFrame) -> DataFrame:
    """Mean prices per commodity, unit and market type, so units are not mixed."""
    return avg_price_by(view, ["commodity_name", "unit", "market_type"], usd=True, observations=True)


def avg_price_by_region_commodity(view: DataFrame) -> DataFrame:
    """Mean local price per region (admin1 where missing), commodity and unit."""
    return avg_price_by(filled_region(view), ["region", "commodity_name", "unit"], observations=True)


def with_month(view: DataFrame) -> DataFrame:
    return view.withColumn("year", F.year("date_value")).withColumn("month", F.month("date_value"))


def monthly_avg_price_by_commodity(view: DataFrame) -> DataFrame:
    """Monthly mean prices per commodity, unit and market type; empty months are absent."""
    return avg_price_by(with_month(view), ["year", "month", "commodity_name", "unit", "market_type"],
                        usd=True, observations=True)


def commodity_price_yoy_change(view: DataFrame) -> DataFrame:
    """Year-on-year change of each series' monthly mean local price.

    Monthly sums and counts are exact; the change is computed from them, so it
    does not inherit the rounding of the reported means.
    """
    keys = ["commodity_name", "unit", "market_type"]
    monthly = (with_month(view).groupBy(*keys, "year", "month")
               .agg(F.sum("price_kes").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy(*keys, "month").orderBy("year")
    both = monthly.select("*", *[F.lag(c).over(earlier).alias(name) for c, name in (
        ("year", "_pyear"), ("_sum", "_psum"), ("_n", "_pn"))]).where(F.col("_pyear") == F.col("year") - 1)
    num = F.col("_sum") * F.col("_pn") - F.col("_psum") * F.col("_n")
    den = F.col("_psum") * F.col("_n")
    return both.select(
        *keys, F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        (F.col("_sum") / F.col("_n")).cast("decimal(14,6)").alias("avg_price_kes"),
        (F.col("_psum") / F.col("_pn")).cast("decimal(14,6)").alias("prev_avg_price_kes"),
        F.when(F.col("_psum") != 0, F.lit(100.0) * num.cast("double") / den.cast("double"))
        .alias("pct_change"))


def market_month_coverage(view: DataFrame) -> DataFrame:
    """Prices and distinct commodities per market and month.

    Distinct commodities are counted after a first aggregate on
    (market, month, commodity), so a busy market is combined map-side.
    """
    keys = ["admin1", "admin2", "market", "year", "month"]
    per_commodity = (with_month(view)
                     .groupBy(*keys, "category", "commodity_name", "unit")
                     .agg(F.count(F.lit(1)).alias("_n")))
    return (per_commodity.groupBy(*keys)
            .agg(F.sum("_n").cast("long").alias("observations"),
                 F.count(F.lit(1)).alias("commodities"))
            .select("admin1", "admin2", "market", F.col("year").cast("int"), F.col("month").cast("int"),
                    "observations", "commodities"))


def unit_price_per_kg(view: DataFrame) -> DataFrame:
    """Mean local price per commodity name and weight unit, and that mean per kilogram.

    A commodity sold by the kilogram, the 50 KG bag and the 90 KG bag then
    compares on one scale.  Units that are not weights are left out.  The
    kilogram count is a function of the unit alone, so it is carried through
    the grouping and applied once to each group's mean.
    """
    weighed = (view.withColumn("kg_per_unit", kilograms_per_unit(F.col("unit")))
               .where(F.col("kg_per_unit").isNotNull()))
    return (avg_price_by(weighed, ["commodity_name", "unit", "kg_per_unit"], observations=True)
            .select("commodity_name", "unit", "kg_per_unit", "observations", "avg_price_kes",
                    (F.col("avg_price_kes").cast("double") / F.col("kg_per_unit"))
                    .alias("avg_price_kes_per_kg")))


def _month_index(c: Column) -> Column:
    return F.year(c) * F.lit(12) + F.month(c)


def stale_markets(view: DataFrame, gap_months: int = 3) -> DataFrame:
    """Markets whose latest reported month trails the newest month of the view
    by more than ``gap_months`` months: feeds that appear to have stopped.

    The latest day per market is a partial-then-final aggregate, so a market
    holding most rows is combined map-side.  The newest day of the whole view
    comes from those per-market rows and is one row, broadcast to them.
    """
    per_market = (view.groupBy("admin1", "admin2", "market")
                  .agg(F.max("date_value").alias("_last")))
    newest = F.broadcast(per_market.agg(F.max("_last").alias("_newest")))
    behind = _month_index(F.col("_newest")) - _month_index(F.col("_last"))
    return (per_market.join(newest, behind > F.lit(gap_months))
            .select("admin1", "admin2", "market",
                    F.trunc("_last", "month").alias("last_month"),
                    F.trunc("_newest", "month").alias("newest_month"),
                    behind.cast("int").alias("months_behind")))


def approx_markets_per_commodity(view: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct markets per commodity name."""
    market = F.xxhash64("admin1", "admin2", "market")
    return (view.groupBy("commodity_name")
            .agg(F.approx_count_distinct(market, rsd).alias("approx_markets"))
            .select("commodity_name", F.greatest(F.col("approx_markets"), F.lit(1)).cast("long")
                    .alias("approx_markets")))


def materialize_view(view: DataFrame, path: str) -> DataFrame:
    """Write the view to a Parquet folder, replacing an earlier copy, and read it back."""
    view.write.mode("overwrite").parquet(path)
    return view.sparkSession.read.parquet(path)


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "Column", "DataFrame", "Window", "F", "annotations", "VIEW_COLUMNS"}]
