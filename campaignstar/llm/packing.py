"""Packing tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut; everything else stays whole. What
goes together is decided on counts of pieces by length, at most one number
per token of sequence length whatever the corpus size:

1. For a piece, the gap it leaves is looked up among single lengths, sums of
   two and sums of three lengths. Combinations that fill the gap exactly are
   consumed as often as the counts allow.
2. What has no exact complement goes, longest first, into the fullest open
   sequence with room (best fit).

Each piece then finds its place from its rank among pieces of its length.
Ranks come from counts per task, so no task holds all pieces of a length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignstar.llm.batches import slices
from campaignstar.llm.tokens import rank_file, token_ids
from campaignstar.sources.storage import store

Group = tuple[tuple[int, ...], int]


class ExactFills:
    """Finds up to three lengths that sum to a gap and are all available."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        # Copies possible of the best pair for each sum. Counts only fall, so
        # an old entry is an upper bound, made exact when it is looked up.
        self.pairs = np.array([self._pair(total)[0] for total in range(len(counts))])

    def _pair(self, total: int) -> tuple[int, int]:
        if total < 2:
            return 0, 0
        low = np.arange(1, total // 2 + 1)
        copies = np.minimum(self.counts[low], self.counts[total - low])
        if total % 2 == 0:
            copies[-1] = self.counts[total // 2] // 2
        best = int(copies.argmax())
        return int(copies[best]), int(low[best])

    def find(self, gap: int) -> tuple[int, ...] | None:
        if gap < 1:
            return None
        if self.counts[gap]:
            return (gap,)
        if self.pairs[gap]:
            self.pairs[gap], low = self._pair(gap)
            if self.pairs[gap]:
                return low, gap - low
        third = np.arange(1, gap - 1)
        while len(third):
            copies = np.minimum(self.counts[third], self.pairs[gap - third])
            best = int(third[copies.argmax()])
            if not copies.max():
                return None
            rest = gap - best
            self.pairs[rest], low = self._pair(rest)
            found = (best, low, rest - low)
            if self.pairs[rest] and all(self.counts[x] >= n for x, n in Counter(found).items()):
                return found
            if self.pairs[rest]:  # the pair needs the same pieces as the third length
                third = third[third != best]
        return None


def plan_sequences(lengths: dict[int, int], limit: int) -> list[Group]:
    """Groups (lengths in one sequence, number of such sequences) that use
    each length as often as `lengths` counts it."""
    counts = np.zeros(limit + 1, np.int64)
    for length, count in lengths.items():
        counts[length] = count
    groups: list[Group] = [((limit,), int(counts[limit]))] if counts[limit] else []
    counts[limit] = 0
    fills = ExactFills(counts)
    for length in range(limit - 1, 0, -1):
        while counts[length]:
            counts[length] -= 1  # the piece whose gap is to be filled
            fill = fills.find(limit - length)
            counts[length] += 1
            if not fill:
                break
            uses = Counter((length, *fill))
            copies = min(int(counts[x]) // n for x, n in uses.items())
            for x, n in uses.items():
                counts[x] -= n * copies
            groups.append(((length, *fill), copies))
    return groups + _best_fit(counts, limit)


def _best_fit(counts: np.ndarray, limit: int) -> list[Group]:
    open_groups: dict[int, list[Group]] = {}

    def put(held: tuple[int, ...], copies: int) -> None:
        if copies:
            open_groups.setdefault(limit - sum(held), []).append((held, copies))

    for length in range(limit, 0, -1):
        left = int(counts[length])
        while left:
            gap = min((g for g in open_groups if g >= length), default=None)
            if gap is None:
                each = limit // length
                put((length,) * each, left // each)
                put((length,) * (left % each), 1 if left % each else 0)
                break
            held, copies = open_groups[gap].pop()
            if not open_groups[gap]:
                del open_groups[gap]
            used = min(left, copies)
            put((*held, length), used)
            put(held, copies - used)
            left -= used
    return [group for groups in open_groups.values() for group in groups]


def _places(groups: list[Group]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, rank after the last, sequence of the first rank,
    offset): where the pieces of each length go, in order of their rank."""
    rows, taken, sequence = [], Counter(), 0
    for held, copies in groups:
        offset = 0
        for length in held:
            rows.append((length, taken[length], taken[length] + copies, sequence, offset))
            taken[length] += copies
            offset += length
        sequence += copies
    return rows


def _ranks(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each value's number of earlier equal values, here and in `seen`."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    first = np.searchsorted(ordered, ordered)
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.arange(len(values)) - first + seen[ordered]
    seen += np.bincount(values, minlength=len(seen))
    return ranks


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int = 1024, end_id: int = 2,
                   ranks: str | None = None, payload: Callable[[np.ndarray], object] = np.ndarray.tolist,
                   payload_type: str = "array<long>") -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, payload,
    sequence_id and offset.

    Each document is its token ids followed by `end_id`; a NULL or empty text
    has only `end_id`. Documents of more than `limit` tokens are cut so that
    all pieces but the first are full. `payload` makes the column of that
    name from a piece's ids; by default it holds the ids. Repeated rows are
    packed as often as they occur. An empty table gives an empty result.
    `ranks` is the tokenizer's rank file, readable on every executor.
    """
    def run(batches):
        seen, part, path = np.zeros(limit + 1, np.int64), TaskContext.get().partitionId(), ranks or rank_file()
        for batch in batches:
            for rows in slices(batch):
                pieces = []
                for name, content in zip(rows.column(1).to_pylist(), rows.column(0).to_pylist()):
                    ids = np.append(token_ids(content or "", path), np.uint32(end_id))
                    cuts = [0, *range(len(ids) % limit or limit, len(ids) + 1, limit)] if len(ids) > limit else [0, len(ids)]
                    pieces += [(name, i, a, b - a, payload(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                columns = list(zip(*pieces))
                nth = _ranks(np.array(columns[3]), seen)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(columns[0], pa.int64()), "piece": pa.array(columns[1], pa.int32()),
                    "start": columns[2], "length": columns[3], "payload": columns[4],
                    "nth": nth, "part": pa.array([part] * len(nth), pa.int32())})

    rows = docs.select(F.col(text).alias("text"), F.col(key).cast("long").alias("doc_id"))
    pieces = store(rows.mapInArrow(
        run, f"doc_id long, piece int, start long, length long, payload {payload_type}, nth long, part int"), "pieces")

    counts = store(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    lengths = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(
        _places(plan_sequences(lengths, limit)), "size long, low long, high long, sequence long, offset long")
    ranked = pieces.join(firsts, ["length", "part"]).withColumn("rank", F.col("first") + F.col("nth"))
    # One row per length and group of the plan, a size that the limit bounds.
    return (ranked.join(F.broadcast(places), (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("low"))
                        & (F.col("rank") < F.col("high")))
            .select("doc_id", "piece", "start", "length", "payload",
                    (F.col("sequence") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset"))
