"""Reviews of stored prices over time: outliers, a price index, turning points and alerts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricestar.operators.analytics import with_month

ITEM = ("commodity_name", "unit", "market_type")
SERIES = ("admin1", "admin2", "market", *ITEM)


def monthly_prices(view: DataFrame, series: tuple[str, ...]) -> DataFrame:
    """The unrounded mean local price of each series in each month it was priced in, as ``_price``."""
    return (with_month(view).groupBy(*series, "year", "month")
            .agg((F.sum("price_kes").cast("double") / F.count("price_kes")).alias("_price")))


def price_outliers(view: DataFrame, spreads: int = 3) -> DataFrame:
    """Facts priced far outside the month's spread of the same commodity, unit and market type.

    ``view`` is the flat view with ``fact_id``.  The limits lie ``spreads`` interquartile
    ranges beyond the quartiles; a price on a limit isn't listed.  Quartiles are exact
    and come from the row counts of each distinct price, so a group holding most rows is combined
    before it is sorted.
    """
    rows, group = with_month(view), [*ITEM, "year", "month"]
    by_price = rows.groupBy(*group, "price_kes").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group)
    up_to = whole.orderBy("price_kes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = by_price.select(*group, "price_kes", F.sum("_n").over(up_to).alias("_reached"), F.sum("_n").over(whole).alias("_all"))
    quartiles = reached.groupBy(*group).agg(
        F.min(F.when(4 * F.col("_reached") >= F.col("_all"), F.col("price_kes"))).alias("lower_quartile"),
        F.min(F.when(4 * F.col("_reached") >= 3 * F.col("_all"), F.col("price_kes"))).alias("upper_quartile"))
    margin = (F.col("upper_quartile") - F.col("lower_quartile")) * F.lit(spreads)
    return (rows.join(quartiles, group)
            .where((F.col("price_kes") < F.col("lower_quartile") - margin)
                   | (F.col("price_kes") > F.col("upper_quartile") + margin))
            .select("fact_id", "date_value", "admin1", "admin2", "market", *ITEM, "price_kes",
                    "lower_quartile", "upper_quartile"))


def food_price_index(view: DataFrame) -> DataFrame:
    """A monthly price index over all items, 100 in the first month, and its yearly inflation.

    Each month moves the index by the geometric mean of the price changes of all items
    that were also priced in the month before it.  So it compares like with like when items come
    and go.  Only the rows per month, which the calendar bounds, are sorted in one task.
    """
    prices = monthly_prices(view, ITEM)
    calendar = Window.orderBy("year", "month")
    months = prices.select("year", "month").distinct().withColumn("_no", F.row_number().over(calendar))
    item = Window.partitionBy(*ITEM).orderBy("_no")
    changes = (prices.where(F.col("_price") > 0).join(months, ["year", "month"])
               .select("_no", F.lag("_no").over(item).alias("_before"),
                       (F.ln("_price") - F.ln(F.lag("_price").over(item))).alias("_change"))
               .where(F.col("_before") == F.col("_no") - 1)
               .groupBy("_no").agg(F.count(F.lit(1)).alias("items"), F.avg("_change").alias("_change")))
    index = F.lit(100.0) * F.exp(F.sum(F.coalesce("_change", F.lit(0.0))).over(calendar))
    year_before = Window.orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-12, -12)
    return (months.join(changes, "_no", "left")
            .select("year", "month", F.coalesce("items", F.lit(0)).cast("long").alias("items"), index.alias("price_index"))
            .withColumn("inflation_pct", 100 * (F.col("price_index") / F.first("price_index").over(year_before) - 1)))


#: Lowest score of each alert level, in spreads above the expected price.
ALERT_LEVELS = (("crisis", 2.0), ("alert", 1.0), ("stress", 0.25))
MIN_ALERT_MONTHS = 36


def price_spikes(view: DataFrame) -> DataFrame:
    """How far each market's monthly price stands above its own trend and season, with an alert level.

    A series is one item in one market; it needs prices in ``MIN_ALERT_MONTHS`` months.  The expected
    price is the least-squares fit of a straight line over time plus one constant per calendar month.
    Taking each calendar month's mean from both prices and times leaves a fit of the line alone, so sums over windows
    give it.  Facts are averaged per month before they are shuffled, and the calendar bounds a series.
    """
    series, season = Window.partitionBy(*SERIES), Window.partitionBy(*SERIES, "month")
    time = F.col("year") * 12 + F.col("month")
    months = (monthly_prices(view, SERIES).withColumn("_months", F.count(F.lit(1)).over(series))
              .where(F.col("_months") >= MIN_ALERT_MONTHS)
              .withColumn("_usual", F.avg("_price").over(season))
              .withColumn("_time", time - F.avg(time).over(season))
              .withColumn("_slope", F.sum(F.col("_time") * (F.col("_price") - F.col("_usual"))).over(series)
                          / F.sum(F.col("_time") * F.col("_time")).over(series))
              .withColumn("expected_price", F.col("_usual") + F.col("_slope") * F.col("_time"))
              .withColumn("_above", F.col("_price") - F.col("expected_price"))
              .withColumn("_spread", F.sqrt(F.avg(F.col("_above") * F.col("_above")).over(series)))
              .withColumn("_largest", F.max(F.abs("_price")).over(series)))
    # A series that follows its trend exactly differs from it by rounding errors only.
    score = F.when(F.col("_spread") > F.col("_largest") * 1e-6, F.col("_above") / F.col("_spread")).otherwise(0.0)
    level = F.lit("normal")
    for name, least in reversed(ALERT_LEVELS):
        level = F.when(F.col("score") >= least, name).otherwise(level)
    return (months.withColumn("score", score)
            .select(*SERIES, F.col("year").cast("int"), F.col("month").cast("int"), F.col("_price").alias("avg_price_kes"),
                    "expected_price", "score", level.alias("alert_level")))


MIN_TREND_MONTHS = 12
#: What one more segment must save in squared residuals of the logarithm of the price.
SEGMENT_COST = 0.25


def best_segments(x: np.ndarray, y: np.ndarray, shortest: int = MIN_TREND_MONTHS, cost: float = SEGMENT_COST) -> list[int]:
    """Cut points into runs of at least ``shortest``, each with a line of its own, at the least total cost.

    Returns where each run begins, and the number of points at the end.  The cost is the sum of squared residuals plus
    ``cost`` per run; ties go to the fewest runs, then to the earliest cuts.  With fewer points than ``shortest``
    there is no run.
    """
    n = len(x)
    if n < shortest:
        return []
    x, y = x - x.mean(), y - y.mean()
    sums = np.zeros((n + 1, 5))
    sums[1:] = np.cumsum(np.column_stack([x, y, x * x, x * y, y * y]), axis=0)
    # The best way to cut the points from each one on: total cost, number of runs, and the next run's begin.
    total, runs, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    total[n] = 0
    for begin in range(n - shortest, -1, -1):
        ends = np.arange(begin + shortest, n + 1)
        sx, sy, sxx, sxy, syy = (sums[ends] - sums[begin]).T
        m = ends - begin
        residuals = (syy - sy * sy / m) - (sxy - sx * sy / m) ** 2 / (sxx - sx * sx / m)
        costs = np.maximum(residuals, 0) + cost + total[ends]
        if np.isinf(costs).all():
            continue
        equal = ends[costs <= costs.min() + 1e-9]
        end = equal[np.argmin(runs[equal])]
        total[begin], runs[begin], following[begin] = costs[end - begin - shortest], runs[end] + 1, end
    begins = [0]
    while begins[-1] < n:
        begins.append(int(following[begins[-1]]))
    return begins


def price_trend_breaks(view: DataFrame) -> DataFrame:
    """The months in which each item's price trend turned, and the monthly change in between.

    One row per run of months with one trend, numbered in time order.  Runs come from :func:`best_segments` over the
    logarithm of the monthly price, and a run's change from the median slope over all pairs of its months, which single
    odd months don't move.  Months priced 0 or less are left out.  Each item's months are cut in one task; the calendar
    bounds them.
    """
    def cut(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("_month", ignore_index=True)
        x, y = months["_month"].to_numpy(float), np.log(months["_price"].to_numpy(float))
        begins, rows = best_segments(x, y), []
        for begin, end in zip(begins, begins[1:]):
            first, second = np.triu_indices(end - begin, 1)
            slopes = (y[begin + second] - y[begin + first]) / (x[begin + second] - x[begin + first])
            rows.append((*months.loc[0, list(ITEM)], len(rows) + 1, int(x[begin]), int(x[end - 1]), end - begin,
                         float(100 * np.expm1(np.median(slopes)))))
        return pd.DataFrame(rows, columns=[*ITEM, "segment_no", "_first", "_last", "months", "monthly_change_pct"])

    points = (monthly_prices(view, ITEM).where(F.col("_price") > 0)
              .select(*ITEM, (F.col("year") * 12 + F.col("month") - 1).alias("_month"), "_price"))
    runs = points.groupBy(*ITEM).applyInPandas(
        cut, "commodity_name string, unit string, market_type string, segment_no int, _first int, _last int, months bigint, "
             "monthly_change_pct double")
    day = lambda month: F.make_date(F.floor(F.col(month) / 12).cast("int"), F.col(month) % 12 + 1, F.lit(1))
    return runs.select(*ITEM, "segment_no", day("_first").alias("first_month"), day("_last").alias("last_month"), "months",
                       "monthly_change_pct")
