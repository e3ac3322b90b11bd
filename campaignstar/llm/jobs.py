"""Jobs over a folder of tables: `documents`, `labels`, `pages` and `embeddings`.

Each job applies one operator to a whole table. Where an operator returns
token ids or texts that a report needn't carry, the job returns digests of
them instead.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignstar.llm import (bpe, clusters, divergence, exact, html, languages, licenses, packing, quality, rules,
                              shards, simhash, toxicity)
from campaignstar.llm.batches import fold_of
from campaignstar.sources.tables import load_table

# Rows in these folds never train a model, so its accuracy can be measured.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
LABEL_FOLDS, LABEL_HELD_OUT = 5, 0


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "documents")


def _training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "labels").filter(fold_of(F.col("doc_id"), LABEL_FOLDS) != LABEL_HELD_OUT)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint as 16 hexadecimal digits, and the
    smallest doc_id among the documents linked to it."""
    return simhash.near_duplicates(_documents(spark, folder), words=3, max_bits=2).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1024
    tokens, with the CRC-32 of the piece's ids."""
    packed = packing.pack_documents(_documents(spark, folder), limit=1024, end_id=2, payload_type="long",
                                    payload=lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
    return packed.withColumnRenamed("payload", "ids_crc32")


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, from a model that learned from the documents
    that aren't held out."""
    docs = _documents(spark, folder)
    held_out = fold_of(F.col("doc_id"), LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    found = languages.document_languages(docs, languages.learn_languages(docs, where=~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, and which one of them stays."""
    return exact.exact_duplicates(_documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length."""
    return html.extract_pages(load_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the
    text that they decode to."""
    return bpe.encode_documents(_documents(spark, folder)).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether the quality rules together keep it."""
    return rules.judge_quality(_documents(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in documents."""
    return licenses.find_licenses(_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, from a model that learned from the labels
    that aren't held out."""
    docs = _documents(spark, folder)
    scores = toxicity.toxicity_scores(docs, toxicity.learn_toxicity(docs, _training_labels(spark, folder)))
    return _with_prediction(scores, 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, from a model that learned from the labels that
    aren't held out."""
    docs = _documents(spark, folder)
    scores = quality.quality_scores(docs, quality.learn_quality(docs, _training_labels(spark, folder)))
    return _with_prediction(scores, 0.3)


def _with_prediction(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", (fold_of(F.col("doc_id"), LABEL_FOLDS) == LABEL_HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster and its distance to the centroid, with the
    SHA-256 of the centroid's components."""
    found = clusters.cluster_vectors(load_table(spark, folder, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabularies of a language's sources are from each other,
    and the terms that set each of them apart."""
    return divergence.source_divergence(_documents(spark, folder))


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 40 shards of equal numbers of rows, in which
    every source has its share. `grown_shard`, the place after adding a shard,
    is NULL: with one more shard, all places change."""
    found = shards.interleaved_shards(_documents(spark, folder), shards=40)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a model trained on the folder's labels accepts."""
    return toxicity.drop_toxic(docs, toxicity.learn_toxicity(docs, _training_labels(spark, folder)))


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose language can be told."""
    held_out = fold_of(F.col("doc_id"), LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    return languages.drop_undetermined(docs, languages.learn_languages(docs, where=~held_out))


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact.drop_exact_duplicates(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, words=3, max_bits=2)


def into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 1024 tokens: the token ids of each piece of a
    document and the piece's place in its sequence."""
    packed = packing.pack_documents(docs, limit=1024, end_id=2, payload_type="array<int>",
                                    payload=lambda ids: ids.astype(np.int32))
    return packed.withColumnRenamed("payload", "ids")
