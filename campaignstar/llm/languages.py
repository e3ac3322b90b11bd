"""Languages of the words in a text by a linear-chain conditional random field.

Words are labelled in context, so a text may switch between languages. A
word's own evidence comes from its character n-grams (prefixes and suffixes
included) and from lexicons of frequent words; learned transition weights say
how likely the language changes from one word to the next. The
forward-backward algorithm gives each word's probability of each language,
and a text's language is the one with the most probability over its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignstar.llm.batches import filter_texts, map_texts
from campaignstar.llm.samples import labelled_sample
from campaignstar.llm.words import Ngrams, WordTable

SLOT_BITS = 16
UNDETERMINED = "und"


def has_letter(word: str) -> bool:
    return word.isalpha() or any(map(str.isalpha, word))


def marginals(evidence: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    `evidence` has a row of positive factors for each word, chain after chain;
    `moves` holds the factors of a move from one label to the next. Returns
    each word's label probabilities and the expected number of each move.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest + 1), side="right")
    forward = np.empty_like(evidence)
    state = np.full((len(lengths), len(moves)), 1 / max(1, len(moves)), evidence.dtype)
    for t in range(longest):
        at = starts[:active[t]] + t
        state = (state[:active[t]] @ moves if t else state[:active[t]]) * evidence[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    expected = np.zeros_like(moves, float)
    backward = np.ones((len(lengths), len(moves)), evidence.dtype)
    for t in range(longest - 2, -1, -1):
        n = active[t + 1]
        at = starts[:n] + t
        ahead = evidence[at + 1] * backward[:n]
        after = ahead @ moves.T
        before = forward[at]
        total = (before * after).sum(axis=1, keepdims=True)
        expected += moves * ((before / total).T @ ahead)
        backward[:n] = after / after.sum(axis=1, keepdims=True)
        forward[at] = before * backward[:n]
    forward /= forward.sum(axis=1, keepdims=True)
    return forward, expected


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    lexicon: dict[str, int]
    lexicon_weights: np.ndarray
    moves: np.ndarray

    def _describe(self, words: list[str]) -> np.ndarray:
        """Per word: evidence for each language, and 1 if it has a letter."""
        sums = Ngrams(words, SLOT_BITS).sums(self.weights)
        sums = sums + self.lexicon_weights[[self.lexicon.get(word, -1) for word in words]]
        letters = np.array([has_letter(word) for word in words], np.float32).reshape(-1, 1)
        return np.hstack([np.exp(np.clip(sums - sums.max(axis=1, keepdims=True), -30, 0)), letters]).astype(np.float32)

    def tagger(self) -> Callable[[list[str | None]], tuple[list, np.ndarray]]:
        """A function from a list of texts to the words of each and the
        probabilities of all words, a row for each word, text after text."""
        table = WordTable(self._describe)

        def tag(texts):
            words = [(text or "").lower().split() for text in texts]
            rows = table.number(list(chain.from_iterable(words)))
            found = table.rows[rows] if len(rows) else np.zeros((0, len(self.languages) + 1), np.float32)
            lengths = np.array([len(x) for x in words])
            probabilities, _ = marginals(found[:, :-1], lengths[lengths > 0], np.exp(self.moves).astype(np.float32))
            return words, probabilities, found[:, -1]

        return tag

    def predictor(self) -> Callable[[list[str | None]], tuple[list[str], np.ndarray]]:
        """A function from a list of texts to their languages and scores."""
        if not self.languages:
            return lambda texts: ([UNDETERMINED] * len(texts), np.zeros(len(texts)))
        tag = self.tagger()

        def predict(texts):
            words, probabilities, letters = tag(texts)
            owners = np.repeat(np.arange(len(texts)), [len(x) for x in words])
            counted = np.bincount(owners, letters, len(texts))
            shares = np.stack([np.bincount(owners, probabilities[:, i] * letters, len(texts))
                               for i in range(len(self.languages))])
            best = shares.argmax(axis=0)
            scores = np.where(counted > 0, shares.max(axis=0) / np.maximum(counted, 1), 0.0)
            return [self.languages[i] if n else UNDETERMINED for i, n in zip(best, counted)], np.clip(scores, 0, 1)

        return predict


def fit(samples: list[tuple[str, str]], run: int = 12, length: int = 48, rounds: int = 30,
        frequent: int = 300) -> LanguageModel:
    """Fit on (text, language) pairs.

    The texts are cut into runs of `run` words, which are shuffled and joined
    into chains of `length` words, so that the model sees switches. A lexicon
    holds up to `frequent` words of each language that are rare in others.
    """
    languages = sorted({language for _, language in samples})
    count = len(languages)
    texts = [(text.lower().split(), languages.index(language)) for text, language in samples]
    runs = [(words[i:i + run], label) for words, label in texts for i in range(0, len(words), run)]
    slots_total = 1 << SLOT_BITS
    model = LanguageModel(languages, np.zeros((slots_total, count), np.float32), {},
                          np.zeros((count + 1, count), np.float32), np.zeros((count, count)))
    if count < 2 or not runs:
        return model

    used = [Counter() for _ in languages]
    for words, label in texts:
        used[label].update(set(words))
    total = sum(used, Counter())
    for label, words in enumerate(used):
        own = [word for word, n in words.most_common(3 * frequent) if n > 0.9 * total[word] and n > 2]
        model.lexicon.update(dict.fromkeys(own[:frequent], label))

    np.random.default_rng(0).shuffle(order := np.arange(len(runs)))
    sequence = list(chain.from_iterable(runs[i][0] for i in order))
    labels = np.repeat([runs[i][1] for i in order], [len(runs[i][0]) for i in order])
    lengths = np.diff([*range(0, len(sequence), length), len(sequence)])
    table = WordTable(lambda words: np.zeros((len(words), 0)), most=1 << 62)
    places = table.number(sequence)
    distinct = len(table.numbers)
    slots, holders = Ngrams(list(table.numbers), SLOT_BITS).pairs()
    listed = np.array([model.lexicon.get(word, count) for word in table.numbers])
    inner = np.ones(len(sequence), bool)
    inner[np.cumsum(lengths)[:-1]] = False  # the first word of a chain has no move into it
    seen = np.zeros((count, count))
    np.add.at(seen, (labels[:-1][inner[1:]], labels[1:][inner[1:]]), 1)

    truth = np.eye(count)[labels]
    weights, lexicon, moves = np.zeros((slots_total, count)), np.zeros((count + 1, count)), np.zeros((count, count))
    squares = [np.full(x.shape, 1e-8) for x in (weights, lexicon, moves)]
    for _ in range(rounds):
        per_word = np.stack([np.bincount(holders, weights[slots, i], distinct) for i in range(count)], 1) + lexicon[listed]
        evidence = np.exp(np.clip(per_word - per_word.max(axis=1, keepdims=True), -30, 0))[places]
        found, expected = marginals(evidence, lengths, np.exp(moves))
        error = np.stack([np.bincount(places, (found - truth)[:, i], distinct) for i in range(count)], 1) / len(sequence)
        slopes = (np.stack([np.bincount(slots, error[holders, i], slots_total) for i in range(count)], 1) + 1e-6 * weights,
                  np.stack([np.bincount(listed, error[:, i], count + 1) for i in range(count)], 1),
                  (expected - seen) / len(sequence))
        for value, slope, square in zip((weights, lexicon, moves), slopes, squares):
            square += slope ** 2
            value -= 0.3 * slope / np.sqrt(square)
    lexicon[count] = 0
    return LanguageModel(languages, weights.astype(np.float32), model.lexicon, lexicon.astype(np.float32), moves)


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
                    where: Column | None = None, per_language: int = 100) -> LanguageModel:
    """Fit on about `per_language` whole documents of each language, chosen
    among the rows that `where` accepts and whose language isn't NULL."""
    rows = docs.filter(where) if where is not None else docs
    samples, _ = labelled_sample(docs, rows.select(key, F.col(language).alias("label")), per_language, key, text)
    return fit(samples)


def document_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, language, score) for every row. A text that is NULL or has no
    letter is "und" with score 0. The score is the language's share of the
    probability over all words that have a letter."""
    made = []  # one predictor for each task

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        made or made.append(model.predictor())
        found, scores = made[0](batch.column(0).to_pylist())
        return pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.string()), pa.array(scores)],
                                          names=["doc_id", "language", "score"])

    return map_texts(docs.select(F.col(text).alias("text"), F.col(key).cast("long").alias("doc_id")), run,
                     "doc_id long, language string, score double")


def drop_undetermined(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows whose text has a language, all columns as they are. Texts that
    are NULL or have no letter go. A model that knows no language, as that of
    an unlabelled corpus, keeps every text with a letter."""
    made = []

    def accept(texts):
        if not model.languages:
            return np.array([has_letter(text or "") for text in texts], bool)
        made or made.append(model.predictor())
        return np.array([language != UNDETERMINED for language in made[0](texts)[0]], bool)

    return filter_texts(docs, text, accept)
