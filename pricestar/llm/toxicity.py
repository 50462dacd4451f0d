"""Toxicity scores from the most similar labelled examples.

A text is compared with labelled examples by the cosine of their TF-IDF vectors, and the
nearest examples vote, the nearer ones with more weight.  Vectors hold only the words that the labels
depend on, since others would drown them, and one constant term that every text has, so
texts without any such word are near each other.

The examples are kept in an inverted index whose postings are cut into blocks of examples.  Each
block knows the largest weight a word has in it, which bounds the cosine of all its examples, so a
search opens the blocks with the highest bounds first and stops when no other block can hold a nearer
example.  The search is exact.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricestar.llm.tables import stored

WORD = re.compile(r"[^\W\d_]+")
#: Labelled ids to learn from at most, chosen by a hash of the id.  The index is sent to every task.
MOST_EXAMPLES = 20_000
#: Words that a vector can hold at most, and how much the labels must depend on each (chi-squared, one degree of freedom).
MOST_WORDS, LEAST_DEPENDENCE = 2000, 25.0
NEIGHBOURS = 15
BLOCK_EXAMPLES = 64
#: A neighbour's vote is its cosine to this power.
SHARPNESS = 4
#: Votes that the overall share of toxic examples has in every score.
PRIOR_VOTES = 0.5
EVIDENCE = 3


def word_counts(text: str | None) -> Counter[str]:
    return Counter(WORD.findall((text or "").lower()))


class Nearest(NamedTuple):
    """Examples near a text, the nearest first."""

    examples: np.ndarray
    cosines: np.ndarray


class BlockMaxIndex:
    """Unit vectors of examples, searched by exact cosine."""

    def __init__(self, vectors: list[dict[int, float]], terms: int):
        self.size, self.blocks = len(vectors), -(-len(vectors) // BLOCK_EXAMPLES)
        postings = sorted((term, i, weight) for i, vector in enumerate(vectors) for term, weight in vector.items())
        term = np.array([p[0] for p in postings], np.int64)
        self.example = np.array([p[1] for p in postings], np.int64)
        self.weight = np.array([p[2] for p in postings])
        # Postings are ordered by term and block; starts tells where each of these runs begins.
        run = term * self.blocks + self.example // BLOCK_EXAMPLES
        self.starts = np.searchsorted(run, np.arange(terms * self.blocks + 1))
        self.highest = np.zeros((terms, self.blocks))
        np.maximum.at(self.highest.reshape(-1), run, self.weight)

    def search(self, vector: dict[int, float], k: int) -> Nearest:
        """The ``k`` examples of the highest cosine, ties by position."""
        terms, weights = np.array(list(vector), np.int64), np.array(list(vector.values()))
        bounds = weights @ self.highest[terms]
        found, cosines = np.array([], np.int64), np.array([])
        for block in np.argsort(-bounds, kind="stable"):
            # Bounds and cosines are sums in different orders, so equal ones may differ in the last digits.
            if len(found) == k and bounds[block] < cosines[-1] - 1e-9:
                break
            scores = np.zeros(BLOCK_EXAMPLES)
            for term, weight in zip(terms * self.blocks + block, weights):
                run = slice(self.starts[term], self.starts[term + 1])
                scores[self.example[run] - block * BLOCK_EXAMPLES] += weight * self.weight[run]
            inside = np.arange(block * BLOCK_EXAMPLES, min((block + 1) * BLOCK_EXAMPLES, self.size))
            found = np.concatenate([found, inside])
            cosines = np.concatenate([cosines, scores[:len(inside)].round(12)])
            best = np.lexsort((found, -cosines))[:k]
            found, cosines = found[best], cosines[best]
        return Nearest(found, cosines)


class Examples:
    """Labelled examples and how their votes become a score."""

    def __init__(self, words: dict[str, float], rows: list[tuple[dict[str, int], int, int, int]], usual: float):
        """``words`` has each word's IDF; a row is an example's word counts, its texts, the toxic ones and an id."""
        self.numbers = {word: i for i, word in enumerate(words, 1)}
        self.idf = np.array([1.0, *words.values()])
        self.texts, self.toxic = np.array([r[1] for r in rows], float), np.array([r[2] for r in rows], float)
        self.ids, self.usual = [r[3] for r in rows], usual
        vectors = [self.vector(r[0]) for r in rows]
        self.index = BlockMaxIndex(vectors, len(self.idf))
        # The votes that an example gets from the others tell how often such votes are right.
        votes = [self.votes(self.index.search(v, NEIGHBOURS), left_out=i) for i, v in enumerate(vectors)]
        self.slope, self.shift = calibration(np.array(votes), self.texts, self.toxic)
        self.known: dict[tuple, tuple[float, list[int]]] = {}

    def vector(self, counts: dict[str, int]) -> dict[int, float]:
        """The unit TF-IDF vector of a text, by term number; term 0 is the one that all texts have."""
        weights = {0: self.idf[0]}
        for word, count in counts.items():
            if number := self.numbers.get(word):
                weights[number] = (1 + np.log(count)) * self.idf[number]
        length = np.sqrt(sum(w * w for w in weights.values()))
        return {term: weight / length for term, weight in weights.items()}

    def votes(self, near: Nearest, left_out: int = -1) -> float:
        """The share of toxic votes, as log-odds; one text of example ``left_out`` has no vote."""
        voters = self.texts[near.examples] - (near.examples == left_out)
        weight = near.cosines ** SHARPNESS * np.minimum(voters, NEIGHBOURS)
        share = self.toxic[near.examples] / self.texts[near.examples]
        toxic = (weight @ share + PRIOR_VOTES * self.usual) / (weight.sum() + PRIOR_VOTES)
        return float(np.log(toxic / (1 - toxic)))

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """The chance that a text is toxic, and the ids of the nearest examples."""
        counts = {word: count for word, count in word_counts(text).items() if word in self.numbers}
        key = tuple(sorted(counts.items()))
        if key not in self.known:
            near = self.index.search(self.vector(counts), NEIGHBOURS)
            score = 1 / (1 + np.exp(-(self.slope * self.votes(near) + self.shift)))
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[key] = float(score), [self.ids[i] for i in near.examples[:EVIDENCE]]
        return self.known[key]


def calibration(votes: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from votes to the share of texts that are toxic."""
    # One made-up text of each kind at every vote keeps the curve finite when votes part the labels without error.
    share = (toxic + toxic.sum() / texts.sum() * 0.1) / (texts + 0.1)
    points = np.stack([votes, np.ones_like(votes)])
    curve = np.array([1.0, 0.0])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(curve @ points, -30, 30)))
        slope = points @ (texts * (share - chance)) - 0.1 * (curve - [1, 0])
        bend = (points * (texts * chance * (1 - chance))) @ points.T + 0.1 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(bend, slope), -1, 1)
    return max(float(curve[0]), 0.01), float(curve[1])


def telling_words(examples: DataFrame, texts: int, toxic: int) -> dict[str, float]:
    """The words that the labels depend on most, with their IDF."""
    seen = examples.select(F.explode(F.map_keys("words")).alias("word"), "toxic").groupBy("word").agg(
        F.count("*").cast("double").alias("n"), F.sum("toxic").cast("double").alias("bad"))
    difference = F.col("bad") * texts - F.col("n") * toxic
    spread = F.col("n") * (texts - F.col("n")) * toxic * (texts - toxic)
    dependence = F.when(spread > 0, difference * difference * texts / spread)
    top = (seen.select("word", "n", dependence.alias("dependence")).where(F.col("dependence") >= LEAST_DEPENDENCE)
           .orderBy(F.desc("dependence"), "word").limit(MOST_WORDS))
    return {r["word"]: float(np.log((1 + texts) / (1 + r["n"])) + 1) for r in top.collect()}


def learn(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> Examples | None:
    """Learn from the documents that ``labels`` (doc_id, label) marks; None if it has no document of either kind.

    Reads ``doc_id`` and ``text``.  Copies of a text count once, by their mean label, so a group of copies
    has one vote.  At most ``most_examples`` labelled ids are used.
    """
    marked = (labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.avg("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples))
    texts = (docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id")
             .groupBy(F.xxhash64("text").alias("content")).agg(
                 F.min("doc_id").alias("doc_id"), F.first("text").alias("text"), (F.avg("label") >= 0.5).cast("int").alias("toxic")))

    @F.arrow_udf("map<string, int>")
    def words(column: pa.Array) -> pa.Array:
        return pa.array([list(word_counts(t.as_py()).items()) for t in column], pa.map_(pa.string(), pa.int32()))

    examples = stored(texts.select("doc_id", "toxic", words("text").alias("words")), "toxicity-examples")
    total, toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == total:
        return None
    telling = telling_words(examples, total, toxic)
    listed = F.array(*[F.lit(word) for word in telling]).cast("array<string>")
    kept = F.transform(F.array_sort(F.array_intersect(F.map_keys("words"), listed)),
                       lambda word: F.struct(word.alias("word"), F.col("words")[word].alias("count")))
    alike = examples.select(kept.alias("words"), "doc_id", "toxic").groupBy("words").agg(
        F.count("*").alias("texts"), F.sum("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
    rows = [({w["word"]: w["count"] for w in r["words"]}, r["texts"], r["toxic"], r["doc_id"]) for r in alike.collect()]
    return Examples(telling, sorted(rows, key=lambda r: r[3]), toxic / total)


def toxicity(text: Column, examples: Examples | None) -> Column:
    """A text's chance to be toxic and the ids of the nearest examples, as a struct of score and evidence.

    A null text counts as empty.  Without examples every score is 0.
    """
    @F.arrow_udf("struct<score: double, evidence: array<bigint>>")
    def score(texts: pa.Array) -> pa.Array:
        rows = [examples.score(t.as_py()) if examples else (0.0, []) for t in texts]
        return pa.array([{"score": s, "evidence": ids} for s, ids in rows],
                        pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.int64()))]))

    return score.asNondeterministic()(text)
