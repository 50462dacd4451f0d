"""Phrase mining against a brute-force count.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark import cloudpickle

from pricestar.llm import phrases

SCHEMA = "lang string, text string, phrase string, n int"


def brute_force(rows, least: int, most: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for language, text in rows:
        language = "und" if language is None else language
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            said = re.findall("[^ \t]+", piece)
            words[language] += len(said)
            for i in range(len(said)):
                counts[language].update(tuple(said[i:i + k]) for k in range(1, 6) if i + k <= len(said))
    out = []
    for language, n in words.items():
        count = counts[language]
        candidates = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inner = {q[i:j] for q, a in candidates.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                 if j - i < len(q) and a >= count[q[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in inner:
                score, cut = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        out += [(language, rank, p.decode(), -a, left, right, n, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    said = ["red", "Fox", "runs", "ümlaut", "x\x00y", "a", "b", "c|d", "中文", "it's"]
    texts = [[rng.choice(["en", "de", None, "", "x\ty"]), rng.choice(["", " ", "\t", "\n"]).join(
        rng.choice(said) + rng.choice([" ", "  ", ", ", "\t", ".\n"]) for _ in range(rng.randint(1, 60)))] for _ in range(300)]
    return [*texts, ["en", None], [None, ""], ["en", " .,;"], *[["de", "Same old line of words here"]] * 150, ["en", "long one " * 30_000]]


@pytest.mark.parametrize("most", [2000, 7])
def test_phrases_equal_a_brute_force_count(spark, rows, most):
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in phrases.mine_phrases(docs, least=12, most=most).collect())
    assert got and got == brute_force(rows, 12, most)


def test_crowded_filter_changes_no_count(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "holds", lambda bits, marks: phrases.np.full(len(marks), bits.any()))
    monkeypatch.setattr(phrases, "MOST_HELD", 50)
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows[:-1]], SCHEMA)
    got = sorted(tuple(r) for r in phrases.mine_phrases(docs, least=12).collect())
    assert got == brute_force(rows[:-1], 12, 2000)


@pytest.fixture
def changed_in_workers():
    """Send the module itself to the workers, so that they see what a test changed in it."""
    cloudpickle.register_pickle_by_value(phrases)
    yield
    cloudpickle.unregister_pickle_by_value(phrases)


@pytest.mark.parametrize("every", [2, 5])
def test_phrases_taken_for_frequent_too_early_change_no_count(spark, rows, monkeypatch, changed_in_workers, every):
    holds = phrases.holds
    # As soon as the filter holds anything, some phrases seem to be in it that aren't.
    monkeypatch.setattr(phrases, "holds", lambda bits, marks: holds(bits, marks) | ((marks >> 40) % every == 0) & bits.any())
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows[:-1]], SCHEMA).coalesce(1)
    got = sorted(tuple(r) for r in phrases.mine_phrases(docs, least=12).collect())
    assert got == brute_force(rows[:-1], 12, 2000)


@pytest.mark.parametrize("rows", [[], [("en", None, "x", 1), (None, " .", "x", 1)]])
def test_no_words_give_no_phrases(spark, rows):
    assert phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA)).count() == 0
