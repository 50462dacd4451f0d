"""Toxicity scores: exact search, held-out accuracy and odd rows.  All texts and labels are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricestar.llm import jobs, toxicity

RUDE = ["blorp", "zgrun", "Fnark"]


def vectors(rng: random.Random, n: int, terms: int) -> list[dict[int, float]]:
    out = []
    for _ in range(n):
        raw = {t: rng.random() + 0.1 for t in rng.sample(range(terms), rng.randint(1, 6))}
        length = sum(w * w for w in raw.values()) ** 0.5
        out.append({t: w / length for t, w in raw.items()})
    return out


def test_search_finds_the_nearest_examples():
    rng = random.Random(4)
    examples = vectors(rng, 700, 40)
    examples += examples[:100]
    index = toxicity.BlockMaxIndex(examples, 40)
    for query in [*vectors(rng, 60, 40), *examples[:20]]:
        cosines = np.round([sum(w * e.get(t, 0) for t, w in query.items()) for e in examples], 12)
        near = index.search(query, 15)
        assert near.examples.tolist() == np.lexsort((np.arange(800), -cosines))[:15].tolist()
        np.testing.assert_allclose(near.cosines, cosines[near.examples], atol=1e-11)


@pytest.fixture(scope="module")
def learned(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = [rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(rng.randint(1, 80))]
        if toxic := i % 5 == 0:
            words.insert(rng.randint(0, len(words)), rng.choice(RUDE))
        rows.append((i, " ".join(words), int(toxic), 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, score int")
    return docs, toxicity.learn(docs.where("doc_id < 450").drop("label"), docs.select("doc_id", "label"))


def test_held_out_texts_are_told_apart(learned):
    docs, examples = learned
    rows = docs.where("doc_id >= 450").select("doc_id", "label", toxicity.toxicity(F.col("text"), examples).alias("t")).collect()
    assert all((r["t"]["score"] >= 0.5) == bool(r["label"]) for r in rows)
    assert all(e % 5 == 0 for r in rows if r["label"] for e in r["t"]["evidence"][:1])


def test_odd_texts_have_a_score(spark, learned):
    texts = [None, "", " \n", "1234 !!", "blorp", "blorp " * 100_000, "中文 é", "x\x00y"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    scores = [r[0] for r in docs.select(toxicity.toxicity(F.col("text"), learned[1])["score"]).collect()]
    assert all(0 <= s <= 1 for s in scores) and [s >= 0.5 for s in scores] == [t is not None and "blorp" in t for t in texts]


def test_copies_of_a_text_have_one_vote(spark, learned):
    docs, examples = learned
    text = docs.where("doc_id = 1").first()["text"]
    copies = spark.range(1000, 1400).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"), F.lit(1).alias("label"), F.lit(1).alias("score"))
    both = docs.unionByName(copies)
    again = toxicity.learn(both.where("doc_id < 450 OR doc_id >= 1000").drop("label"), both.select("doc_id", "label"))
    assert again.texts.sum() == examples.texts.sum()
    assert again.score("a bb ccc")[0] < 0.5 < again.score("a blorp ccc")[0]


def test_without_both_labels_nothing_is_toxic(spark, learned):
    docs = learned[0]
    for labels in (docs.where("false"), docs.where("label = 0"), docs.select("doc_id", F.lit(None).cast("int").alias("label"))):
        assert toxicity.learn(docs.drop("label"), labels) is None
    assert docs.limit(3).select(toxicity.toxicity(F.col("text"), None)["score"].alias("s")).where("s != 0").count() == 0


def test_stored_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = jobs.score_toxicity(spark, folder).join(jobs.table(spark, folder, "labels"), "doc_id").where("held_out").toPandas()
    assert (rows["predicted"] == rows["toxic"]).mean() > 0.96
    # Calibrated: among texts of like scores, about that share is toxic.
    assert ((rows["score"] - rows["toxic"]) ** 2).mean() < 0.03 and abs(rows["score"].mean() - rows["toxic"].mean()) < 0.03
