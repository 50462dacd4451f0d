"""Hints on unmatched keys, column rules and stored overlap, against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

from pricestar.model import GRAIN_COLUMNS
from pricestar.operators import dependencies, key_hints
from pricestar.plans import queries as q


def edits(a: str, b: str) -> int:
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        line, before = [i], line
        for j, y in enumerate(b, 1):
            line.append(min(before[j] + 1, line[-1] + 1, before[j - 1] + (x != y)))
    return line[-1]


def test_suggestions_equal_a_comparison_of_all_pairs(spark):
    # Made-up places with up to three typing errors, an empty field and a letter outside the basic plane.
    rng = random.Random(9)
    names = ["Kisu", "Goka", "Old Town", "Bamo", "Bam", "", "Tusu🙂", "é"]
    stored = [tuple(rng.choice(names) for _ in range(3)) for _ in range(60)]
    stored += stored[:5]

    def mistype(key):
        key = list(key)
        for _ in range(rng.randint(1, 3)):
            i = rng.randrange(3)
            at = rng.randint(0, len(key[i]))
            key[i] = key[i][:at] + rng.choice(["", "x", "K"]) + key[i][at + rng.randint(0, 1):]
        return tuple(key)

    batch = [mistype(rng.choice(stored)) for _ in range(80)] + stored[:3]
    columns = "admin1 string, admin2 string, market string"
    got = key_hints.suggest_locations(spark.createDataFrame(batch, columns),
                                      spark.createDataFrame(list(enumerate(stored)), "location_id long, k struct<admin1: string, admin2: string, market: string>")
                                      .select("location_id", "k.*"))
    expected = set()
    for key, n in Counter(batch).items():
        errors = [sum(map(edits, key, other)) for other in stored]
        if 0 < min(errors) <= 2:
            expected |= {(key, i, stored[i], e, n) for i, e in enumerate(errors) if e == min(errors)}
    assert expected and {(tuple(r[0]), r[1], tuple(r[2]), r[3], r[4]) for r in got.collect()} == expected


def test_signatures_are_not_broadcast(spark, scratch):
    columns = "location_id long, admin1 string, admin2 string, market string"
    spark.createDataFrame([(1, "North", "Lake", "Kisu")], columns).write.parquet(str(scratch / "places"))
    places = spark.read.parquet(str(scratch / "places"))
    plan = key_hints.suggest_locations(places.drop("location_id"), places)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [signature" in plan


def test_column_rules_equal_a_count_of_all_pairs(spark):
    # Made-up rows: b follows a, but for one row in 200; c follows nothing; d is constant.
    rng = random.Random(3)
    rows = [(str(a), f"b{a // 2}", rng.choice("xyz"), "d") for a in (rng.randrange(12) for _ in range(600))]
    rows[10], rows[20], rows[30] = ("3", "b9", "x", "d"), ("3", "", "x", "d"), ("4", "b9", "x", "d")
    expected = set()
    for i, j in permutations(range(4), 2):
        values = defaultdict(Counter)
        for r in rows:
            values[r[i]][r[j]] += 1
        odd = {v: c.total() - max(c.values()) for v, c in values.items()}
        if sum(odd.values()) <= 6:
            expected |= {("abcd"[i], "abcd"[j], v, tuple(sorted(values[v])), n) for v, n in odd.items() if n}
    frame = spark.createDataFrame(rows, "a string, b string, c string, d string")
    got = {(r[0], r[1], r[2], tuple(r[3]), r[4]) for r in dependencies.column_rule_exceptions(frame, list("abcd")).collect()}
    assert got == expected and {(g[0], g[1]) for g in got} == {("a", "b")}


def test_only_pairs_near_a_rule_are_counted_over_all_rows(spark, monkeypatch):
    stored = {}
    keep = dependencies.materialize
    monkeypatch.setattr(dependencies, "materialize", lambda df, purpose: stored.setdefault(purpose, keep(df, purpose)))
    frame = spark.createDataFrame([(str(i % 7), str(i % 7 // 2) if i != 9 else "odd", str(i % 11)) for i in range(6000)],
                                  "a string, b string, c string")
    got = [tuple(r) for r in dependencies.column_rule_exceptions(frame, list("abc")).collect()]
    assert got == [("a", "b", "2", ["1", "odd"], 1)]
    assert {tuple(r) for r in stored["column-pairs"].select("a", "b").distinct().collect()} == {("a", "b")}


def test_overlap_estimate_is_near_the_exact_count(spark, sf_small):
    row = q.estimate_stored_overlap(spark, sf_small).first()
    staged = q.staged_feed(spark, sf_small).selectExpr(
        "to_date(substring(date, 1, 10)) AS date_value", "admin1", "admin2", "market", "category", "commodity AS commodity_name", "unit",
        "pricetype AS market_type").distinct()
    stored = q.stored_view(spark, sf_small).select(*GRAIN_COLUMNS).distinct()
    assert tuple(row) == (staged.count(), stored.count(), staged.intersect(stored).count())
