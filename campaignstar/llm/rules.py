"""Quality rules combined by weak supervision.

Each rule looks at a few counts of a text and votes for or against it, or
abstains. How far a vote can be trusted isn't set by hand: expectation
maximisation estimates, from all documents' votes, how often each rule votes
each way on good and on bad texts. Bayes' rule turns the votes on a text into
the probability that it is good. So one trusted vote against a text can
outweigh several for it, which an all-must-pass filter can't express.

Everything that reads texts is a DataFrame expression. The estimation works
on the counts of distinct vote patterns, at most 3 ** (number of rules).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignstar.llm.arrays import WHITE_SPACE, first_places, with_later, words_of
from campaignstar.sources.storage import store

WINDOW = 8
# Runs of symbols, and words without a letter or digit.
SYMBOL_WORDS = r"[^\p{L}\p{M}\p{N}\s.,;:!?'\"()-]{3,}|(?<=\s)[^\p{L}\p{N}\s]+(?=\s)"
AGAINST, ABSTAIN, FOR = -1, 0, 1


def text_counts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of each whole text; a NULL text has none of anything.

    n_repeat_words counts the words inside 8-word windows that occur at least
    twice in the text, the first occurrence included.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), content.alias("text"))
    rows = rows.select(
        "doc_id", words_of(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(rf"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(SYMBOL_WORDS)).cast("long").alias("n_symbol_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}{3,}")).cast("long").alias("n_shouted"),
        F.regexp_count("text", F.lit(rf"[.!?](?:{WHITE_SPACE}|$)")).cast("long").alias("n_ends"))
    counts = [F.size("words").cast("long").alias("n_words"),
              F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols", "n_symbol_words",
              "n_shouted", "n_ends",
              F.size("lines").cast("long").alias("n_lines"),
              (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")]
    rows = rows.select("doc_id", *counts, F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    names = rows.columns[:-1]
    for distance in (1, 2, 4):  # hashes of 2, 4 and 8 words
        rows = rows.select(*names, with_later(F.col("hashes"), distance, lambda a, b: F.xxhash64(a, b)).alias("hashes"))
    rows = rows.select(*names, first_places(F.col("hashes"), WINDOW - 1).alias("windows"))
    return rows.select(*names, _repeated_words(rows)).select(
        *names, F.coalesce("n_repeat_words", F.lit(0)).cast("long").alias("n_repeat_words"))


def _repeated_words(rows: DataFrame) -> Column:
    """Words covered by windows whose hash occurs more than once. Only texts
    with such windows pay for sorting them."""
    placed = F.transform(F.col("windows"), lambda value, place: F.struct(value.alias("value"), place.alias("place")))

    def pair(a: Column, b: Column) -> Column:
        return F.when(a["value"] == b["value"], F.array(a["place"], b["place"])).otherwise(F.array().cast("array<int>"))

    def let(value: Column, use) -> Column:
        return F.element_at(F.transform(F.array(value), use), 1)

    covered = let(F.sort_array(placed), lambda ordered: let(
        F.sort_array(F.array_distinct(F.flatten(with_later(ordered, 1, pair)))),
        lambda places: F.aggregate(
            with_later(places, 1, lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n)))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return F.when(repeats, covered).alias("n_repeat_words")


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, AGAINST).when(good, FOR).otherwise(ABSTAIN)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote as an expression over the columns of `text_counts`."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))

    def share(count: str, of: Column, good: float, bad: float) -> Column:
        return _vote(F.col(count) / of <= good, F.col(count) / of > bad)

    mean = F.col("word_chars") / words
    return {
        "length": _vote(F.col("n_words") >= 40, F.col("n_words") < 10),
        "word_length": _vote(mean.between(3, 10), (mean < 2) | (mean > 15)),
        "symbols": share("n_symbols", words, 0.05, 0.3),
        "symbol_words": share("n_symbol_words", words, 0.05, 0.2),
        "shouting": share("n_shouted", words, 0.05, 0.5),
        "repetition": share("n_repeat_words", words, 0.05, 0.3),
        "same_lines": share("n_dup_lines", lines, 0.1, 0.5),
        "sentences": _vote(F.col("n_ends") / words >= 0.01, (F.col("n_ends") == 0) & (F.col("n_words") > 20)),
    }


def estimate_accuracies(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> tuple[float, list[dict]]:
    """Share of good texts, and for each rule the log-ratio that each vote adds
    in favour of "good". Whether a rule abstains says nothing about a text.

    `patterns` counts the distinct vote patterns. The start expects three
    votes in a hundred against a good text, and half the votes against a bad
    one. This expectation stays in force with a tenth of the weight of the
    data, so that the two groups keep their meaning.
    """
    rules, total = len(next(iter(patterns), ())), sum(patterns.values())
    expected = {True: (0.9, 0.03), False: (0.1, 0.5)}  # share of texts, votes against them
    share, against = 0.9, [{side: expected[side][1] for side in expected} for _ in range(rules)]
    for _ in range(rounds if total else 0):
        ratios = _ratios(against)
        good = {votes: _good_chance(votes, share, ratios) for votes in patterns}
        share = (sum(n * good[v] for v, n in patterns.items()) + 0.09 * total) / (1.1 * total)
        for i in range(rules):
            for side, (part, chance) in expected.items():
                weights = {v: n * (good[v] if side else 1 - good[v]) for v, n in patterns.items() if v[i] != ABSTAIN}
                prior = 0.1 * part * total
                found = sum(weight for v, weight in weights.items() if v[i] == AGAINST)
                against[i][side] = (found + prior * chance) / (sum(weights.values()) + prior)
    return share, _ratios(against)


def _ratios(against: list[dict]) -> list[dict]:
    return [{AGAINST: math.log(rule[True] / rule[False]), ABSTAIN: 0.0,
             FOR: math.log((1 - rule[True]) / (1 - rule[False]))} for rule in against]


def _good_chance(votes: tuple[int, ...], share: float, ratios: list[dict]) -> float:
    odds = math.log(share / (1 - share)) + sum(ratio[vote] for ratio, vote in zip(ratios, votes))
    return 1 / (1 + math.exp(-odds))


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """One row per input row: the columns of `text_counts`, base_failed,
    probability that the text is good, and kept.

    base_failed marks texts of under 20 words, or with over 30 % of their
    words in repeated windows; they are never kept. Others are kept from a
    probability of `least`. Repeated rows are judged alike; an empty table
    gives an empty result.
    """
    counts = store(text_counts(docs, key, text), "text-counts")
    votes = rule_votes()
    voted = counts.select(*[vote.alias(name) for name, vote in votes.items()]).groupBy(*votes).count().collect()
    share, ratios = estimate_accuracies({tuple(row[:-1]): row[-1] for row in voted})
    odds = F.lit(math.log(share / (1 - share)))
    for vote, ratio in zip(votes.values(), ratios):
        odds = odds + F.when(vote == AGAINST, ratio[AGAINST]).when(vote == FOR, ratio[FOR]).otherwise(ratio[ABSTAIN])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = counts.select("*", failed.alias("base_failed"), (1 / (1 + F.exp(-odds))).alias("probability"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= least))
