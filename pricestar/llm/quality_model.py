"""A quality score from gradient-boosted trees over document statistics.

The trees are fitted on histograms of a bounded sample of labelled documents and kept as
flat arrays, one row per tree with nodes in heap order.  A batch of documents goes
down all trees by array indexing, without a Python step per document and node.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 20_000
TREES, DEPTH, BINS = 80, 4, 64
LEARNING_RATE, LEAF_PENALTY, MIN_LEAF_WEIGHT = 0.15, 1.0, 2.0

LETTERS = bytes(range(ord("a"), ord("z") + 1))
CAPITALS = LETTERS.upper()
DIGITS = b"0123456789"
STOPS = b".,;:?!"
SYMBOLS = b"#*$%&|<>{}[]=@^~_\\/+"


def statistics(text: str) -> list[float]:
    """Numbers that describe a text's form; all zero for an empty text."""
    raw = text.encode()
    size = max(1, len(raw))
    words = raw.split()
    n = max(1, len(words))
    lines = [line.strip() for line in raw.split(b"\n") if line.strip()]
    n_lines = max(1, len(lines))
    counts = Counter(words)
    pairs = set(zip(words, words[1:], strict=False))
    share = lambda chars: (len(raw) - len(raw.translate(None, chars))) / size
    top = counts.most_common(1)[0][1] if words else 0
    entropy = -sum(c / n * math.log2(c / n) for c in counts.values())
    return [
        math.log1p(len(raw)), math.log1p(len(words)), math.log1p(len(lines)), sum(map(len, words)) / n,
        share(LETTERS), share(CAPITALS), share(DIGITS), share(STOPS), share(SYMBOLS), share(b"!"), share(b"|"),
        len(counts) / n, top / n, entropy / max(1.0, math.log2(n)), len(pairs) / n,
        len(set(lines)) / n_lines, sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / n_lines,
        max(map(len, words), default=0), len(words) / n_lines, (len(raw) - len(text)) / size,
    ]


@dataclass
class BoostedTrees:
    """Trees as arrays: node i of a tree splits ``feature`` at ``threshold`` into nodes 2i+1 and 2i+2."""

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        margin, rows = np.full(len(x), self.bias), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            margin += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-margin))


def fit(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Fit the trees by histograms of gradients.  Without both labels every score is their mean, or 0.5."""
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    mean = min(max(float(y.mean()) if len(y) else 0.5, 1e-3), 1 - 1e-3)
    trees = BoostedTrees(math.log(mean / (1 - mean)), np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)))
    if len(np.unique(y)) < 2:
        return trees
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)])
    margin = np.full(len(x), trees.bias)
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = p - y, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(x), np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            split_bin = np.full(inner, BINS)
            for f, column in enumerate(binned):
                key = (node - first) * BINS + column
                g, h = (np.bincount(key, v, width * BINS).reshape(width, BINS).cumsum(1) for v in (gradient, weight))
                total_g, total_h = g[:, -1:], h[:, -1:]
                gain = (g**2 / (h + LEAF_PENALTY) + (total_g - g)**2 / (total_h - h + LEAF_PENALTY)
                        - total_g**2 / (total_h + LEAF_PENALTY))
                gain[(h < MIN_LEAF_WEIGHT) | (total_h - h < MIN_LEAF_WEIGHT)] = 0
                gain[:, len(edges[f]):] = 0
                at = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(width), at] > best)
                best[better] = gain[better, at[better]]
                feature[first + better], split_bin[first + better] = f, at[better]
                threshold[first + better] = edges[f][at[better]]
            node = 2 * node + 1 + (binned[feature[node], np.arange(len(x))] > split_bin[node])
        at = node - inner
        leaf = -LEARNING_RATE * np.bincount(at, gradient, leaves) / (np.bincount(at, weight, leaves) + LEAF_PENALTY)
        margin += leaf[at]
        trees.feature, trees.threshold, trees.leaf = (
            np.vstack(pair) for pair in ((trees.feature, feature), (trees.threshold, threshold), (trees.leaf, leaf)))
    return trees


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> BoostedTrees:
    """Fit the trees on labelled documents: ``labels`` has doc_id and label (0 or 1).

    At most ``max_rows`` labels are used, picked by a hash of the id, so the model needs
    the same memory whatever the size of the corpus.  Null labels and texts of no document are left out.
    """
    picked = (labels.where("label IS NOT NULL").select("doc_id", F.col("label").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))

    @F.arrow_udf("array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py() or "") for t in texts], pa.list_(pa.float64()))

    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("doc_id", "label", describe("text").alias("x")).toPandas().sort_values(["doc_id", "label"]))
    width = len(statistics(""))
    return fit(np.array(rows["x"].tolist(), float).reshape(-1, width), rows["label"].to_numpy(float))


def quality_score(text: Column, trees: BoostedTrees) -> Column:
    """The score of a text from 0 to 1, higher for better; a null text counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = np.array([statistics(t.as_py() or "") for t in texts], float).reshape(len(texts), -1)
        return pa.array(trees.score(x) if len(x) else np.zeros(0))

    return score.asNondeterministic()(text)
