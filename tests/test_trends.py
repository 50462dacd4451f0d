"""Price alerts and turning points against plain fits, on made-up prices."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict
from decimal import Decimal
from functools import lru_cache

import numpy as np
import pytest

from pricestar.operators import trends

VIEW = ("date_value date, admin1 string, admin2 string, market string, commodity_name string, unit string, market_type string, "
        "price_kes decimal(10,2)")


def made_up_view(spark, prices: dict[tuple[str, str], dict[int, list[float]]]):
    """A flat view of prices by (market, commodity) and month, counted from January 2010."""
    rows = [(datetime.date(2010 + month // 12, month % 12 + 1, 1 + day % 28), "North", None, market, commodity, "KG", "Retail", Decimal(f"{price:.2f}"))
            for (market, commodity), months in prices.items() for month, found in months.items() for day, price in enumerate(found)]
    return spark.createDataFrame(rows, VIEW)


def test_price_spikes_match_a_plain_fit(spark):
    rng = random.Random(3)
    noisy = {m: [100 + m + 9 * (m % 12) + rng.gauss(0, 8) for _ in range(rng.randint(1, 3))] for m in rng.sample(range(90), 60)}
    exact = {m: [50 + 2 * m + 5 * (m % 12)] for m in range(40)}
    prices = {("Kisu", "Maize"): noisy, ("Kisu", "Rice"): exact, ("Goka", "Maize"): {m: [10 + m] for m in range(35)}}
    got = defaultdict(dict)
    for r in trends.price_spikes(made_up_view(spark, prices)).collect():
        got[r["market"], r["commodity_name"]][(r["year"] - 2010) * 12 + r["month"] - 1] = r
    assert {k: len(v) for k, v in got.items()} == {("Kisu", "Maize"): 60, ("Kisu", "Rice"): 40}  # 35 months are too few
    assert all(r["score"] == 0 and r["alert_level"] == "normal" for r in got["Kisu", "Rice"].values())

    months = sorted(noisy)
    y = np.array([np.mean([round(p, 2) for p in noisy[m]]) for m in months])
    design = np.array([[m, *(float(m % 12 == k) for k in range(12))] for m in months])
    expected = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    scores = (y - expected) / np.sqrt(np.mean((y - expected) ** 2))
    rows = [got["Kisu", "Maize"][m] for m in months]
    assert [r["expected_price"] for r in rows] == pytest.approx(list(expected))
    assert [r["score"] for r in rows] == pytest.approx(list(scores), abs=1e-9)
    level = lambda s: "crisis" if s >= 2 else "alert" if s >= 1 else "stress" if s >= 0.25 else "normal"
    assert [r["alert_level"] for r in rows] == [level(s) for s in scores]
    assert trends.price_spikes(made_up_view(spark, prices).limit(0)).count() == 0


def plain_segments(x, y, shortest, cost):
    """The best cut by trying all of them."""
    @lru_cache(maxsize=None)
    def residuals(a, b):
        return float(np.sum((y[a:b] - np.polyval(np.polyfit(x[a:b], y[a:b], 1), x[a:b])) ** 2))

    def cuts(begin):
        if begin == len(x):
            yield (begin,)
        for end in range(begin + shortest, len(x) + 1):
            yield from ((begin, *rest) for rest in cuts(end))

    total = lambda c: round(sum(residuals(a, b) + cost for a, b in zip(c, c[1:])), 8)
    return list(min(cuts(0), key=lambda c: (total(c), len(c), c), default=()))


def test_best_segments_match_a_full_search():
    rng = np.random.default_rng(5)
    for n in range(0, 17):
        for kind in range(4):
            x = np.sort(rng.choice(40, n, replace=False)).astype(float)
            y = [rng.normal(0, 1, n), np.abs(x - 20) / 2, np.where(x > 15, 3.0, 0.0), np.zeros(n)][kind]
            assert trends.best_segments(x, y, 3, 0.25) == (plain_segments(x, y, 3, 0.25) if n >= 3 else [])


def test_price_trend_breaks_are_found_in_their_month(spark):
    # Prices rise by 1 % a month, jump to double, and then fall by 2 % a month; one month is an outlier.
    rising = {m: [100 * 1.01 ** m] for m in range(30)}
    falling = {m: [500 * 0.98 ** (m - 30)] for m in range(30, 60) if m != 44}
    rising[10] = [120.0]
    prices = {("Kisu", "Maize"): rising | falling, ("Kisu", "Rice"): {m: [5.0] for m in range(11)},
              ("Kisu", "Beans"): {m: [0.0 if m == 3 else 7.0] for m in range(13)}}
    rows = trends.price_trend_breaks(made_up_view(spark, prices)).orderBy("commodity_name", "segment_no").collect()
    day = datetime.date
    assert [(r["commodity_name"], r["segment_no"], r["first_month"], r["last_month"], r["months"]) for r in rows] == [
        ("Beans", 1, day(2010, 1, 1), day(2011, 1, 1), 12), ("Maize", 1, day(2010, 1, 1), day(2012, 6, 1), 30),
        ("Maize", 2, day(2012, 7, 1), day(2014, 12, 1), 29)]
    assert [r["monthly_change_pct"] for r in rows] == pytest.approx([0, 1, -2], abs=0.01)
