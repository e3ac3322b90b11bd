"""Toxicity scores of documents from a linear model over character n-grams.

Each n-gram feature is scaled by its naive Bayes log-count ratio: how much
more often it occurs in toxic than in other texts. A logistic regression over
the scaled features then separates the two. N-grams as common in both kinds
are scaled to almost nothing, so long documents don't gather noise.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignstar.llm.batches import filter_texts, map_texts
from campaignstar.llm.samples import labelled_sample
from campaignstar.llm.words import Ngrams, WordTable

SLOT_BITS = 18


def distinct_words(text: str | None) -> list[str]:
    """The lower-cased words of a text, each once."""
    return list(dict.fromkeys((text or "").lower().split()))


@dataclass
class LinearModel:
    """A text's score is the logistic of `bias` plus the weights of the
    n-grams in its distinct words."""

    bias: float
    weights: np.ndarray

    def scorer(self):
        """A function from a list of texts to their scores, 0 to 1."""
        table = WordTable(lambda words: Ngrams(words, SLOT_BITS).sums(self.weights))

        def score(texts: list[str | None]) -> np.ndarray:
            words = [distinct_words(text) for text in texts]
            values = table.rows[places] if len(places := table.number(list(chain.from_iterable(words)))) else np.zeros(0)
            owners = np.repeat(np.arange(len(texts)), [len(found) for found in words])
            return _logistic(self.bias + np.bincount(owners, values, len(texts)))

        return score


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(samples: list[tuple[str, int]], toxic_share: float, rounds: int = 80, penalty: float = 1e-3) -> LinearModel:
    """Fit on (text, label) pairs. `toxic_share` is the share of label 1 where
    the model will be used; the sample may hold another. If only one label
    occurs, every text scores that share."""
    slots_total = 1 << SLOT_BITS
    target = np.array([label for _, label in samples], float)
    if len(set(target)) < 2:
        share = min(max(toxic_share, 1e-6), 1 - 1e-6)
        return LinearModel(float(np.log(share / (1 - share))), np.zeros(slots_total, np.float32))
    table = WordTable(lambda words: np.zeros((len(words), 0)), most=1 << 62)
    words = [distinct_words(text) for text, _ in samples]
    places = table.number(list(chain.from_iterable(words)))
    owners = np.repeat(np.arange(len(samples)), [len(found) for found in words])
    slots, holders = Ngrams(list(table.numbers), SLOT_BITS).pairs()
    distinct = len(table.numbers)

    def by_slot(per_text: np.ndarray) -> np.ndarray:
        per_word = np.bincount(places, per_text[owners], distinct)
        return np.bincount(slots, per_word[holders], slots_total)

    toxic, other = 1 + by_slot(target), 1 + by_slot(1 - target)
    ratio = np.log(toxic / toxic.sum()) - np.log(other / other.sum())
    # Ratios that chance explains, about two standard errors, say nothing.
    ratio[np.abs(ratio) * np.sqrt(toxic + other - 2) < 2] = 0
    slots, holders = slots[ratio[slots] != 0], holders[ratio[slots] != 0]
    weights, bias = np.zeros(slots_total), 0.0
    moved, moved_bias = np.full(slots_total, 1e-8), 1e-8
    for _ in range(rounds):
        per_word = np.bincount(holders, (weights * ratio)[slots], distinct)
        error = _logistic(bias + np.bincount(owners, per_word[places], len(samples))) - target
        slope = ratio * by_slot(error) / len(samples) + penalty * weights
        moved += slope ** 2
        moved_bias += error.mean() ** 2
        weights -= 0.2 * slope / np.sqrt(moved)
        bias -= 0.2 * error.mean() / np.sqrt(moved_bias)
    share = target.mean()
    bias += np.log(toxic_share / (1 - toxic_share)) - np.log(share / (1 - share))
    return LinearModel(float(bias), (weights * ratio).astype(np.float32))


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   target: str = "toxic", per_label: int = 1000) -> LinearModel:
    """Fit on about `per_label` labelled documents of each kind. Labels other
    than 0 and 1 are left out. Without labels every text scores 0.5."""
    known = labels.select(key, F.col(target).cast("int").alias("label")).filter("label in (0, 1)")
    samples, shares = labelled_sample(docs, known, per_label, key, text)
    return fit(samples, shares.get(1, 0.0) if shares else 0.5)


def toxicity_scores(docs: DataFrame, model: LinearModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) for every row; a NULL text counts as empty."""
    made = []  # one scorer for each task

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        made or made.append(model.scorer())
        return pa.RecordBatch.from_arrays([batch.column(1), pa.array(made[0](batch.column(0).to_pylist()))],
                                          names=["doc_id", "score"])

    return map_texts(docs.select(F.col(text).alias("text"), F.col(key).cast("long").alias("doc_id")), run,
                     "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: LinearModel, text: str = "text", most: float = 0.5) -> DataFrame:
    """The rows whose text scores under `most`, all columns as they are."""
    made = []

    def accept(texts):
        made or made.append(model.scorer())
        return made[0](texts) < most

    return filter_texts(docs, text, accept)
