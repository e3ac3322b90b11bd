"""How the vocabulary of each source differs from others of its language.

Every source gives each term a probability, from which the divergence of two
sources follows term by term. But that value depends only on how often the
term occurs in each of the two. So a source keeps, for each count, the set of
terms that occur that often, as bits of 64-bit words. ANDing the sets of two
sources and counting bits says how many terms have a given pair of counts, and
the divergence is computed once for each pair of counts instead of each term.
Terms that a source lacks are in none of its sets; their numbers are what
remains of the others.

Terms are numbered from frequent to rare. Rare terms, by far the most, then
share their words with terms of the same few counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignstar.llm.batches import slices
from campaignstar.operators.keys import ordered_keys
from campaignstar.sources.storage import store

# Terms are runs of letters, which are A-Z, a-z and all characters beyond ASCII. A-Z become lower case, all else a blank.
LETTERS = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
MOST_COUNTED = 1_000_000  # distinct terms held in a task before their counts are passed on
ROWS_PER_BATCH = 50_000
PARTS = 1_000_000_000  # probabilities are whole numbers of this many parts


def term_counts(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and documents
    that have it, added up within each task. The term "" stands for the source
    itself, so that one without terms has a row too."""
    def counted(totals: dict, holders: dict) -> Iterator[pa.RecordBatch]:
        for (lang, name), counts in totals.items():
            held = holders[lang, name]
            columns = (pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64()),
                       pa.array(map(held.__getitem__, counts), pa.int64()))
            rows = pa.RecordBatch.from_arrays([pa.repeat(lang, len(counts)), pa.repeat(name, len(counts)), *columns],
                                              names=["lang", "source", "term", "n", "docs"])
            yield from (rows.slice(i, ROWS_PER_BATCH) for i in range(0, len(counts), ROWS_PER_BATCH))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, holders = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for part in slices(batch):
                for body, lang, name in zip(*(column.to_pylist() for column in part.columns)):
                    terms = body.translate(LETTERS).split()
                    totals[lang, name].update(terms)
                    totals[lang, name][b""] += 0
                    holders[lang, name].update(set(terms))
                if sum(map(len, totals.values())) > MOST_COUNTED:
                    yield from counted(totals, holders)
                    totals.clear()
                    holders.clear()
        yield from counted(totals, holders)

    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(to) for c, to in ((language, "lang"), (source, "source"))]
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"), *named)
    found = rows.mapInArrow(run, "lang string, source string, term binary, n long, docs long")
    return found.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _probability(n: str, total: str, terms: str) -> Column:
    """1 + PARTS * (n + 1) / (total + terms), rounded down. Counts times PARTS
    exceed 64 bits, so these are decimal numbers."""
    return F.expr(f"1 + ({PARTS}BD * cast({n} + 1 as decimal(20))) div cast(greatest({total} + {terms}, 1) as decimal(20))")


def _divergence(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _cells(*rows: str) -> Column:
    """Rows (a, b, cells), each given as "a, b, cells"."""
    values = (row.split(", ") for row in rows)
    return F.expr("inline(array(" + ", ".join(f"named_struct('a', {a}, 'b', {b}, 'cells', {n})" for a, b, n in values) + "))")


def _joint_cells(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """(lang, source, item, a, b, cells): for both orders of any two sources of
    a language, the number of terms that occur a times in `source` and b times
    in `item`, for all a and b from 0 on."""
    sets = store(counts.groupBy("lang", "source", F.expr("number div 64").alias("word"), "n")
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(number % 64 as int))")).alias("terms")), "term-sets")
    left, right = sets.alias("l"), sets.alias("r")
    meet = F.expr("l.lang = r.lang and l.word = r.word and l.source < r.source and l.terms & r.terms <> 0")
    both = store(left.join(right, meet)
                 .groupBy("l.lang", "l.source", F.col("r.source").alias("item"), F.col("l.n").alias("a"), F.col("r.n").alias("b"))
                 .agg(F.sum(F.expr("bit_count(l.terms & r.terms)")).cast("long").alias("cells")), "joint-counts")
    # Terms that only one of the two has, or neither, are what remains of its sets, or of all terms.
    levels = store(sets.groupBy("lang", "source", "n").agg(F.sum(F.expr("bit_count(terms)")).cast("long").alias("cells")), "count-sizes")
    pairs = (sizes.select("lang", "source", "terms").join(sizes.select("lang", F.col("source").alias("item")), "lang")
             .where("source < item"))
    first = pairs.join(levels, ["lang", "source"])
    second = pairs.join(levels.withColumnRenamed("source", "item"), ["lang", "item"])
    key = ("lang", "source", "item")
    cells = (both.select(*key, _cells("a, b, cells", "a, 0L, -cells", "0L, b, -cells", "0L, 0L, cells"))
             .unionByName(first.select(*key, _cells("n, 0L, cells", "0L, 0L, -cells")))
             .unionByName(second.select(*key, _cells("0L, n, cells", "0L, 0L, -cells")))
             .unionByName(pairs.select(*key, _cells("0L, 0L, terms")))
             .groupBy(*key, "a", "b").agg(F.sum("cells").alias("cells")))
    swap = F.expr("inline(array(struct(source, item, a, b), struct(item as source, source as item, b as a, a as b)))")
    return cells.select("lang", "cells", swap)


def source_divergence(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
                      least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source is from
    every other source of its language (part "pair", item the other source),
    and the terms that set it apart from the language as a whole (part "term",
    at most `most_terms`).

    A language's terms are those in at least `least_docs` of its documents.
    With p and q a term's probability in the source and in what it is compared
    with, in billionths and with one occurrence added to each term, its value
    is (p - q)^2 / q, rounded down. A pair's value is the sum over all terms.
    Ranks go from the largest value down, equal values by item.

    NULL texts, languages and sources count as "". Repeated rows are documents
    of their own. A source without terms is compared like any other. An empty
    table gives an empty result. Other columns are not read.
    """
    found = store(term_counts(docs, text, language, source), "term-counts")
    known = (found.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"))
             .where(F.col("docs") >= least_docs).drop("docs"))
    terms = store(ordered_keys(known, "number", ["lang", F.desc("in_lang"), "term"]), "terms")
    counts = store(found.select("lang", "source", "term", "n").join(terms, ["lang", "term"]), "known-term-counts")
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = store(found.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left")
                  .join(languages, "lang", "left").na.fill(0), "source-terms")

    other = sizes.select("lang", F.col("source").alias("item"), F.col("total").alias("item_total"))
    pairs = (_joint_cells(counts, sizes).join(sizes, ["lang", "source"]).join(other, ["lang", "item"])
             .withColumn("p", _probability("a", "total", "terms")).withColumn("q", _probability("b", "item_total", "terms"))
             .groupBy("lang", "source", "item").agg(F.sum(F.col("cells") * _divergence("p", "q")).alias("value")))
    words = (counts.join(sizes, ["lang", "source"])
             .withColumn("p", _probability("n", "total", "terms")).withColumn("q", _probability("in_lang", "lang_total", "terms"))
             .where("p > q").select("lang", "source", F.col("term").alias("item"), _divergence("p", "q").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(words, "term").where(F.col("rank") <= most_terms))
