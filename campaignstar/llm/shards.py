"""Shards that all have the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank
as a fraction of its source's size says how far through the source it comes;
ordered by that fraction, the sources interleave in proportion to their sizes.
Cutting this order into equal runs gives shards that each hold their share of
every source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignstar.operators.keys import ordered_keys
from campaignstar.sources.storage import store


def interleaved_shards(docs: DataFrame, shards: int = 40, key: str = "doc_id", text: str = "text",
                       source: str = "source", seed: int = 1) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard (0 to shards - 1)
    and slot, its place in the shard.

    Shards differ by one row at most; slots count from 0 without gaps. The
    rows that a source has in a shard differ from its exact share by 2 at most,
    plus twice the number of sources times its part of all rows. `size` is the
    text's bytes in UTF-8 plus 16.

    A NULL text is empty, and rows without a source are a source of their own.
    Rows without a key, repeated rows and equal texts each get a place of
    their own. An empty table gives an empty result. Other columns are not
    read.

    Texts stay where they are; only sizes and checksums are sorted. Both sorts
    are by ranges of a hash or fraction, so a source with very many rows is
    spread over all tasks.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = store(docs.select(
        F.col(key).cast("long").alias("doc_id"), F.octet_length(body).cast("long").alias("bytes"),
        F.crc32(body).alias("text_crc32"), F.col(source).cast("string").alias("source"),
        F.xxhash64(F.lit(seed), F.col(key).cast("string")).alias("shuffled")), "document-sizes")
    # Numbering all rows by source ranks each source's rows from its smallest number on.
    tie = ["shuffled", "doc_id", "text_crc32", "bytes"]
    ranked = store(ordered_keys(rows, "number", ["source", *tie]), "ranked-documents")
    sources = store(ranked.groupBy("source").agg(F.min("number").alias("first"), F.count("*").alias("n")), "source-sizes")
    # Each source starts at a point of its own, or small sources of equal size would all fall into the same shards.
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("s.source")), F.lit(1 << 20)) / (1 << 20)
    fraction = (F.col("number") - F.col("first") + start) / F.col("n")
    placed = (ranked.alias("r").join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
              .select("doc_id", "bytes", "text_crc32", "shuffled", fraction.alias("fraction")))
    ordered = ordered_keys(placed, "place", ["fraction", *tie])
    total = rows.count()
    shard = F.expr(f"(place - 1) * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")  # the first place that falls into the shard
    return (ordered.withColumn("shard", shard)
            .select("doc_id", (F.col("bytes") + 16).alias("size"), "text_crc32", F.col("shard").cast("int").alias("shard"),
                    (F.col("place") - 1 - first).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = 40, key: str = "doc_id", text: str = "text",
                 source: str = "source", seed: int = 1) -> None:
    """Write the rows of `docs`, all columns as they are, to the new folder
    `path` as shard=<n>/, each shard's rows in the order of their column
    `slot`. `key` must be unique and not NULL."""
    places = store(interleaved_shards(docs, shards, key, text, source, seed)
                   .select(F.col("doc_id").alias("_placed"), "shard", "slot"), "shard-places")
    (docs.join(places, docs[key] == places["_placed"]).drop("_placed")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
