"""Near-duplicate groups of documents by SimHash fingerprints.

Documents with similar word shingles get 64-bit fingerprints that differ in
few bits. Fingerprints at most `max_bits` apart are linked, and linked
documents, directly or through others, form one group.

Links are searched with a table of Hamming distances to fixed reference
fingerprints (pivots). By the triangle inequality the distances of two
fingerprints to any pivot differ by no more than the two do themselves, so a
pair that differs by more than `max_bits` in any column of the table is
discarded before the pair itself is compared.

The table holds each distance as partial sums over `max_bits + 2` blocks of
bit positions. Up to `max_bits` differing bits leave two blocks untouched, so
linked fingerprints agree in all partial distances of some two blocks. An
equi-join on these finds every linked pair without comparing all pairs, and
rows of a large group of near copies meet only where they agree.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignstar.llm.batches import map_texts
from campaignstar.operators.components import component_labels
from campaignstar.sources.storage import store

SEED = 42
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of a text's word shingles, an unsigned 64-bit number.

    Only A-Z are lower-cased; words end at ASCII white space. A text with
    fewer than `words` words is one shingle; one without words gives 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) for every row; a NULL text
    counts as empty."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(t, words) for t in batch.column(0).to_pylist()], np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([batch.column(1), pa.array(found)], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(text).alias("text"), F.col(key).cast("long").alias("doc_id"))
    return map_texts(rows, run, "doc_id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _pivots(count: int) -> list[int]:
    """Fixed pseudo-random reference fingerprints."""
    return [_signed(xxhash.xxh64_intdigest(i.to_bytes(4, "little"), SEED)) for i in range(count)]


def links(values: DataFrame, max_bits: int = 2, pivots: int = 12) -> DataFrame:
    """All pairs (a, b), a < b, of the distinct numbers in column
    `fingerprint` that differ in 1 to `max_bits` bits."""
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [_signed((ALL_BITS >> (64 - high + low)) << low) for low, high in zip(edges, edges[1:])]
    value = F.col("fingerprint")
    partial = [[F.bit_count(value.bitwiseXOR(F.lit(p)).bitwiseAND(F.lit(m))) for p in _pivots(pivots)] for m in masks]
    table = values.select(
        value,
        *[sum(block[i] for block in partial).cast("byte").alias(f"d{i}") for i in range(pivots)],
        F.explode(F.array(*[F.xxhash64(F.lit(i), *partial[a], *partial[b])
                            for i, (a, b) in enumerate(combinations(range(blocks), 2))])).alias("meet"))
    left, right = table.alias("l"), table.alias("r")
    near = F.col("l.fingerprint") < F.col("r.fingerprint")
    for i in range(pivots):
        near = near & (F.abs(F.col(f"l.d{i}") - F.col(f"r.d{i}")) <= max_bits)
    differing = F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint")))
    return (left.join(right, (F.col("l.meet") == F.col("r.meet")) & near & (differing <= max_bits))
            .select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))
            .distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """One row per input row: doc_id, fingerprint (long) and component_id, the
    smallest doc_id of its group of linked documents.

    Equal fingerprints are linked too, those of texts without words included.
    Repeated rows share their group. A row without doc_id gets the group of
    its fingerprint; a group in which no row has one has a NULL component_id.
    An empty table gives an empty result. Other columns are not read.
    """
    rows = store(fingerprints(docs, key, text, words), "fingerprints")
    values = store(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-values")
    labels = component_labels(links(values.select("fingerprint"), max_bits))
    joined = values.join(labels, values.fingerprint == labels.node, "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label"))
    linked = store(joined, "fingerprint-groups")
    # Only groups of two or more fingerprints need their smallest id looked up.
    groups = store(linked.join(labels.select("label").distinct(), "label", "left_semi")
                   .groupBy("label").agg(F.min("first_id").alias("group_id")), "group-ids")
    members = store(linked.join(groups, "label", "left")
                    .select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id")), "group-members")
    return rows.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """The rows of `docs` without those that a document of their group with a
    smaller doc_id stands for. `key` must be unique; rows without it stay."""
    found = near_duplicates(docs, key, text, words, max_bits)
    dropped = store(found.filter("doc_id <> component_id").select("doc_id"), "near-duplicates")
    return docs.join(dropped, docs[key] == dropped.doc_id, "left_anti")
