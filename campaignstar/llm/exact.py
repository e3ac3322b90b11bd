"""Exact duplicates of whole texts, found with a two-pass Bloom filter.

Pass 1 puts every text's digest into a counting Bloom filter and keeps the
slots that were hit at least twice. Pass 2 tests each row against them: a row
with any slot hit only once has a text that no other row has, and passes
straight through. Only the rest, the repeated texts and a few false alarms,
is shuffled and compared by full SHA-256 digest, so the result is exact
whatever the filter's size. The filter grows with the number of rows up to
2**30 slots, 128 MB, which leave 9 in 10 unique rows alone among 150 million.
With more rows it fills up, and more of them are compared.

Where whole rows are filtered, comparing means shuffling texts. There the
digests alone are compared first, and the rows are tested against a filter of
the texts found to be repeated. It fills up with those only, however many rows
have a text of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignstar.sources.storage import store

SLOTS_PER_ROW = 16
SMALLEST_FILTER, LARGEST_FILTER = 1 << 20, 1 << 30
HASHES = 2


def filter_bits(rows: int) -> int:
    """Slots of the filter for a number of rows, a power of two."""
    return min(max(SMALLEST_FILTER, 1 << (SLOTS_PER_ROW * rows).bit_length()), LARGEST_FILTER)


def digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8 as 32 bytes; a NULL text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _slot(digests: Column, hash_number: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(digests, F.lit(hash_number)), F.lit(bits)) + 1


def hit_slots(digests: DataFrame, bits: int, least: int = 2) -> DataFrame:
    """Pass 1: the filter as (bucket, bitmap) rows. A set bit is a slot that
    at least `least` rows of column `digest` fall in. At most bits / 8 bytes."""
    slots = digests.select(F.explode(F.array(*[_slot(F.col("digest"), i, bits) for i in range(HASHES)])).alias("slot"))
    again = slots.groupBy("slot").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
    return (again.groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")))


def maybe_repeated(rows: DataFrame, slots: DataFrame, bits: int) -> DataFrame:
    """Pass 2: add the column `maybe` to rows with a column `digest`, True if
    all slots of the digest are set. The filter's size is bounded by `bits`,
    so it is broadcast and the rows stay where they are."""
    maybe = F.lit(True)
    names = rows.columns
    for i in range(HASHES):
        slot = _slot(F.col("digest"), i, bits)
        part = slots.select(F.col("bucket").alias(f"bucket_{i}"), F.col("bitmap").alias(f"bitmap_{i}"))
        rows = rows.join(F.broadcast(part), F.bitmap_bucket_number(slot) == F.col(f"bucket_{i}"), "left")
        place = F.bitmap_bit_position(slot)
        byte = F.conv(F.hex(F.substring(F.col(f"bitmap_{i}"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        maybe = maybe & (F.pmod(F.floor(byte / F.pow(F.lit(2), place % 8)), F.lit(2)) == 1)
    return rows.select(*names, F.coalesce(maybe, F.lit(False)).alias("maybe"))


def repeated_digests(digests: DataFrame, bits: int) -> DataFrame:
    """The values of column `digest` that two or more rows have."""
    suspects = maybe_repeated(digests, hit_slots(digests, bits), bits).filter("maybe")
    return suspects.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     bits: int | None = None) -> DataFrame:
    """One row per input row: doc_id, keep_id (the largest doc_id with this
    text), group_size, kept and text_sha256.

    Exactly one row of each group is kept, also where rows repeat with the
    same doc_id. A row without doc_id is kept only if no row of its group has
    one. NULL and empty texts form one group; an empty table gives an empty
    result. Other columns are not read.
    """
    rows = store(docs.select(F.col(key).cast("long").alias("doc_id"), digest(F.col(text)).alias("digest"),
                             F.monotonically_increasing_id().alias("row")), "text-digests")
    bits = bits or filter_bits(rows.count())
    tested = store(maybe_repeated(rows, hit_slots(rows, bits), bits), "tested-digests")
    suspects = tested.filter("maybe")
    groups = store(suspects.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                                  F.count("*").alias("group_size")), "text-groups")
    sha = F.lower(F.hex("digest")).alias("text_sha256")
    alone = tested.filter("not maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), sha)
    compared = suspects.join(groups, "digest").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), sha)
    return alone.unionByName(compared)


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          bits: int | None = None) -> DataFrame:
    """The rows of `docs` with one row per text, that with the largest `key`;
    all columns as they are. Rows with a text of their own are not shuffled."""
    columns = {field.name: F.col(f"`{field.name}`") for field in docs.schema}
    # Rows with the same text and key are told apart by their other columns; maps have no hash.
    told_apart = [columns[field.name] for field in docs.schema if "map<" not in field.dataType.simpleString()]
    packed = docs.select(digest(columns[text]).alias("digest"), F.struct(columns[key], F.xxhash64(*told_apart)).alias("rank"),
                         F.struct(*columns.values()).alias("row"))
    digests = store(packed.select("digest"), "text-digests")
    first = bits or filter_bits(digests.count())
    repeated = store(repeated_digests(digests, first), "repeated-digests")
    second = bits or filter_bits(repeated.count())
    tested = maybe_repeated(packed, store(hit_slots(repeated, second, least=1), "repeated-slots"), second)
    chosen = (tested.filter("maybe").groupBy("digest")
              .agg(F.max_by("row", "rank").alias("row")))
    return tested.filter("not maybe").select("row").unionByName(chosen.select("row")).select("row.*")
