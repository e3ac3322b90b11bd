"""Bounded samples of labelled documents, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, key: str = "doc_id",
                    text: str = "text") -> tuple[list[tuple[str, object]], dict[object, float]]:
    """Texts with their label, about `per_label` of each, and each label's
    share of all labelled rows.

    `labels` has the columns `key` and `label`; NULL labels are left out.
    Rows are chosen by a hash of the key, so the choice repeats. Only the
    chosen keys, whose number `per_label` bounds, are sent to the scan of
    `docs`, and only chosen texts reach the caller.
    """
    labels = labels.select(F.col(key).alias("sampled"), "label").filter("label is not null")
    counts = {row["label"]: row["n"] for row in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    buckets = 1 << 30
    place = F.pmod(F.xxhash64("sampled", F.lit("sample")), F.lit(buckets))
    chosen = F.lit(False)
    for label, count in counts.items():
        chosen = chosen | ((F.col("label") == label) & (place < int(buckets * min(1.0, per_label / count))))
    rows = (docs.select(F.col(key).alias("sampled"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .join(F.broadcast(labels.filter(chosen)), "sampled").select("text", "label", "sampled").collect())
    total = sum(counts.values())
    ordered = sorted(rows, key=lambda row: (row["sampled"], row["text"], row["label"]))
    return [(row["text"], row["label"]) for row in ordered], {label: n / total for label, n in counts.items()}
