"""Repairs, corrections and quarantined rows, on stored tables and made-up feeds."""

from __future__ import annotations
from pricestar.plans import load
from pricestar.plans import queries as q
from tests.rowcompare import as_multiset


def view(wh):
    return as_multiset(tuple(r) for r in q.appended_view(wh, None).collect())


def test_day_first_dates(spark):
    from pricestar.functions.dates import as_feed_date, parse_day

    texts = {"03/04/2021": "2021-04-03", "03/04/2021 10:30": "2021-04-03", "2021-04-03": None, "31/02/2021": None, "3/4/2021": None,
             "": None, None: None}
    frame = spark.createDataFrame([(t,) for t in texts], "date string")
    got = frame.select("date", parse_day(as_feed_date("date", "dd/MM/yyyy")).cast("string").alias("day")).collect()
    assert {r["date"]: r["day"] for r in got} == texts


def tables(wh):
    return {t: sorted(map(tuple, wh.read(t).collect()), key=repr) for t in wh.schemas}
