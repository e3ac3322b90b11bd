"""Quality scores of documents from a generalised additive model.

A score is a sum of lookup tables: one for each feature of the text and one
for each of the pairs of features that interact most. The tables are learned
by boosting shallow trees, one feature after the other in turns, so every
table can be read on its own. Scoring finds each value's bin and adds up.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignstar.llm.batches import map_texts
from campaignstar.llm.samples import labelled_sample

# Kinds of bytes whose share of a text is a feature.
BYTE_KINDS = {
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".!?",
    "commas": b",;:",
    "symbols": b"#$%&*@^~=+",
    "bars": b"|<>{}[]\\/_",
    "exclamations": b"!",
}
FEATURES = (*BYTE_KINDS, "log_words", "word_length", "distinct_words", "repeated_lines", "line_words")


def text_features(text: str | None) -> list[float]:
    """The values of FEATURES for a whole text; NULL counts as empty."""
    data = (text or "").encode()
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    size, count = max(1, len(data)), max(1, len(words))
    shares = [(len(data) - len(data.translate(None, kind))) / size for kind in BYTE_KINDS.values()]
    return [*shares, np.log1p(len(words)), sum(map(len, words)) / count, len(set(words)) / count,
            1 - len(set(lines)) / max(1, len(lines)), len(words) / max(1, len(lines))]


def _leaf(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return -slope / (weight + 1)


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope ** 2 / (weight + 1)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values per bin of the tree that best fits the bins' sums."""
    if depth and len(slope) > 1:
        s, w = np.cumsum(slope), np.cumsum(weight)
        gains = _gain(s[:-1], w[:-1]) + _gain(s[-1] - s[:-1], w[-1] - w[:-1])
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(s[-1], w[-1]) + 1e-9:
            return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1),
                                   _tree(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), _leaf(slope.sum(), weight.sum()))


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree with one cut on each axis."""
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def parts(x):
        low = x[:-1, :-1]
        return low, x[:-1, -1:] - low, x[-1:, :-1] - low, x[-1, -1] - x[:-1, -1:] - x[-1:, :-1] + low

    gains = sum(map(_gain, parts(s), parts(w)))
    if not gains.size:
        return 0.0, np.zeros_like(slope)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    leaves = [float(_leaf(a[row, column], b[row, column])) for a, b in zip(parts(s), parts(w))]
    table = np.empty_like(slope)
    table[:row + 1, :column + 1], table[:row + 1, column + 1:] = leaves[0], leaves[1]
    table[row + 1:, :column + 1], table[row + 1:, column + 1:] = leaves[2], leaves[3]
    return float(gains.max() - _gain(s[-1, -1], w[-1, -1])), table


@dataclass
class AdditiveModel:
    """`edges` bound the bins of each feature; `tables` hold what a bin adds,
    `pairs` what two bins add together."""

    bias: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edge, values[:, i], side="right") for i, edge in enumerate(self.edges)], 1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of feature values."""
        bins = self.bins(values)
        total = np.full(len(values), self.bias)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (a, b), table in self.pairs.items():
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(values: np.ndarray, labels: np.ndarray, good_share: float, bins: int = 24, interactions: int = 6,
        rounds: int = 120, rate: float = 0.1) -> AdditiveModel:
    """Fit on rows of feature values with labels 0 and 1. `good_share` is the
    share of label 1 where the model will be used. If only one label occurs,
    every text scores that share."""
    count = values.shape[1]
    edges = [np.unique(np.quantile(values[:, i], np.arange(1, bins) / bins)) if len(values) else np.zeros(0)
             for i in range(count)]
    model = AdditiveModel(0.0, edges, [np.zeros(len(edge) + 1) for edge in edges], {})
    odds = np.log(max(good_share, 1e-6) / max(1 - good_share, 1e-6))
    if len(set(labels.tolist())) < 2:
        model.bias = float(odds)
        return model
    sample_odds = np.log(labels.mean() / (1 - labels.mean()))
    placed, total = model.bins(values), np.full(len(labels), sample_odds)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return chance - labels, chance * (1 - chance)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            slope, weight = (np.bincount(placed[:, i], x, len(table)) for x in slopes())
            step = rate * _tree(slope, weight)
            table += step
            total += step[placed[:, i]]

    def grid(a: int, b: int) -> list[np.ndarray]:
        shape = len(model.tables[a]), len(model.tables[b])
        cells = placed[:, a] * shape[1] + placed[:, b]
        return [np.bincount(cells, x, shape[0] * shape[1]).reshape(shape) for x in slopes()]

    ranked = sorted(combinations(range(count), 2), key=lambda pair: -_quadrants(*grid(*pair))[0])
    model.pairs = {(a, b): np.zeros((len(model.tables[a]), len(model.tables[b]))) for a, b in ranked[:interactions]}
    for _ in range(rounds // 2):
        for (a, b), table in model.pairs.items():
            step = rate * _quadrants(*grid(a, b))[1]
            table += step
            total += step[placed[:, a], placed[:, b]]
    model.bias = float(odds)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  target: str = "quality", per_label: int = 2000) -> AdditiveModel:
    """Fit on about `per_label` labelled documents of each kind. Labels other
    than 0 and 1 are left out. Without labels every text scores 0.5."""
    known = labels.select(key, F.col(target).cast("int").alias("label")).filter("label in (0, 1)")
    samples, shares = labelled_sample(docs, known, per_label, key, text)
    values = np.array([text_features(text) for text, _ in samples]).reshape(-1, len(FEATURES))
    return fit(values, np.array([label for _, label in samples], float), shares.get(1, 0.0) if shares else 0.5)


def quality_scores(docs: DataFrame, model: AdditiveModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) for every row; a NULL text counts as empty."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array([text_features(text) for text in batch.column(0).to_pylist()])
        return pa.RecordBatch.from_arrays([batch.column(1), pa.array(model.score(values))], names=["doc_id", "score"])

    return map_texts(docs.select(F.col(text).alias("text"), F.col(key).cast("long").alias("doc_id")), run,
                     "doc_id long, score double")
