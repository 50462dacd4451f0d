"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from pricestar.plans import queries
from pricestar.plans.reference_sql import REFERENCE_SQL
from tests.rowcompare import as_multiset, diff

TABLES = ("price_reports", "feed_lines", "dim_date", "dim_location", "dim_commodity",
          "dim_market_type", "fact_food_prices")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


# Estimates: the allowed relative error of each approximate job.
APPROXIMATE = {"approx_distinct_batch_keys": 0.02, "approx_markets_per_commodity": 0.05}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, sf_small, name):
    got = getattr(queries, name)(spark, sf_small)
    spark_rows = [tuple(r) for r in got.collect()]
    ref_rows = duckdb_rows(sf_small, REFERENCE_SQL[name])
    if name in APPROXIMATE:
        estimates = {r[:-1]: r[-1] for r in spark_rows}
        exact = {r[:-1]: r[-1] for r in ref_rows}
        assert estimates.keys() == exact.keys()
        for key, value in exact.items():
            assert abs(estimates[key] - value) <= APPROXIMATE[name] * value, (key, estimates[key], value)
        return
    assert as_multiset(spark_rows) == as_multiset(ref_rows), diff(spark_rows, ref_rows)


def test_means_round_half_up(spark):
    from decimal import Decimal

    from pricestar.operators import analytics

    # Made-up prices whose exact mean, 44.4199375, ends on a tie at the seventh place.
    prices = [Decimal("44.42")] * 159 + [Decimal("44.41")]
    view = spark.createDataFrame([("Sugar", "Head", "Retail", p, None) for p in prices],
                                 "commodity_name string, unit string, market_type string, "
                                 "price_kes decimal(10,2), price_usd decimal(10,4)")
    row = analytics.avg_price_by_commodity_unit_market_type(view).first()
    assert row.avg_price_kes == Decimal("44.419938")
    assert row.avg_price_usd is None
    assert row.observations == 160


def test_stale_markets_counts_calendar_months(spark):
    import datetime as dt

    from pricestar.operators import analytics

    # Made-up view rows: a fresh market, one exactly three months behind (kept out),
    # one four months behind across a year end, one with no market name, and repeats.
    d = dt.date
    rows = [("A", "X", "fresh", d(2024, 3, 31)),
            ("A", "X", "fresh", d(2024, 3, 1)),
            ("A", "X", "edge", d(2023, 12, 31)),
            ("A", "Y", "late", d(2023, 11, 30)),
            ("A", "Y", "late", d(2023, 11, 30)),
            ("A", "Y", "late", d(2023, 6, 2)),
            ("B", None, None, d(2023, 1, 15))]
    view = spark.createDataFrame(rows, "admin1 string, admin2 string, market string, date_value date")
    got = {(r.market, r.last_month, r.newest_month, r.months_behind)
           for r in analytics.stale_markets(view, gap_months=3).collect()}
    assert got == {("late", d(2023, 11, 1), d(2024, 3, 1), 4),
                   (None, d(2023, 1, 1), d(2024, 3, 1), 14)}


def test_kilograms_per_unit_reads_only_weights(spark):
    from pyspark.sql import functions as F

    from pricestar.functions.units import kilograms_per_unit

    units = ["KG", " 2 kg ", "50 KG", "400 G", "1.5 KG", "90KG", "L", "500 ML", "Dozen", "KGS", "0 KG", "", None]
    df = spark.createDataFrame([(u,) for u in units], "unit string")
    got = {r.unit: r.kg for r in df.select("unit", kilograms_per_unit(F.col("unit")).alias("kg")).collect()}
    assert got == {"KG": 1.0, " 2 kg ": 2.0, "50 KG": 50.0, "400 G": 0.4, "1.5 KG": 1.5, "90KG": 90.0,
                   "L": None, "500 ML": None, "Dozen": None, "KGS": None, "0 KG": None, "": None, None: None}
