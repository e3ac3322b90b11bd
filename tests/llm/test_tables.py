"""Clusters, divergence of sources and shards against brute force. All texts
and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from campaignstar.llm import clusters, divergence, jobs, shards

VECTORS = "vec_id long, embedding array<float>, cluster int, parts string"


def _clustered(rows, width, count, rounds):
    """Plain k-means over integers: every vector with every centroid."""
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:count]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(x) for x in zip(*members[j])] if members[j] else c for j, c in enumerate(centroids)]
    found = [(i, nearest(v)) for i, v in kept]
    inertia = Counter()
    for _, (distance, j) in found:
        inertia[j] += distance
    return sorted((i, j, d, inertia[j], sum(inertia.values()), tuple(centroids[j])) for i, (d, j) in found)


def _rows(found):
    return sorted((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, tuple(r.centroid)) for r in found.collect())


@pytest.mark.parametrize("width,count,spread", [(64, 16, 0.2), (5, 7, 3.0), (3, 4, 0.0)])
def test_clusters_equal_comparison_with_every_centroid(spark, width, count, spread):
    pick = np.random.default_rng(width)
    centres = pick.normal(0, 1, (6, width))
    vectors = [(centres[i % 6] + pick.normal(0, spread, width)).astype(np.float32).tolist() for i in range(300)]
    rows = [*enumerate(vectors), (300, vectors[0]), (301, vectors[0]), (302, None), (303, []), (304, [1.0] * (width + 1)),
            (305, [None] + vectors[0][1:]), (306, [math.nan] * width), (307, [math.inf] + vectors[0][1:]), (308, [0.0] * width)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], VECTORS)
    found = clusters.cluster_vectors(table, width=width, clusters=count, pivots=4)
    assert _rows(found) == _clustered(rows, width, count, 3)


def test_bounds_rule_out_most_centroids_and_never_the_nearest():
    pick = np.random.default_rng(1)
    centres = pick.integers(-60, 60, (16, 64))
    vectors = centres[pick.integers(0, 16, 2000)] + pick.integers(-8, 9, (2000, 64))
    simplex = clusters.Simplex(centres, 12)
    left = clusters.possible(simplex.apexes(vectors), simplex.apexes(centres))
    squares = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    assert left[squares == squares.min(axis=1, keepdims=True)].all()
    assert left.mean() < 0.2


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [0.5, -0.01], 1, "x"), (None, [0.5, 0.0], 1, "x")], VECTORS)
    found = clusters.cluster_vectors(table, width=2)
    assert sorted((r.vec_id or 0, r.distance, r.inertia) for r in found.collect()) == [(0, 0, 0), (1, 0, 0)]
    nothing = clusters.cluster_vectors(table.limit(0))
    assert nothing.count() == 0 and nothing.schema == found.schema


def test_cluster_report_has_the_digest_of_each_centroid(spark, sf_small):
    source = spark.read.parquet(f"{sf_small}/embeddings.parquet").select("vec_id", "embedding").collect()
    want = [(*r[:5], hashlib.sha256(",".join(map(str, r[5])).encode()).hexdigest()) for r in _clustered(source, 64, 16, 3)]
    assert sorted(map(tuple, jobs.vector_clusters(spark, sf_small).collect())) == want


DOCS = "doc_id long, text string, lang string, source string, n long, term string"


def _divergences(rows, most_terms=200):
    groups, langs, holders = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang, source].update(words)
        langs[lang].update(words)
        holders[lang].update(set(words))
    out = set()
    kept = {lang: [w for w in langs[lang] if holders[lang][w] >= 3] for lang in langs}

    def shares(counts, words):
        total = sum(counts[w] for w in words)
        return {w: 1 + 1000000000 * (counts[w] + 1) // (total + len(words)) for w in words}

    for (lang, source), counts in groups.items():
        words = kept[lang]
        own, whole = shares(counts, words), shares(langs[lang], words)
        pairs = []
        for (other_lang, other), other_counts in groups.items():
            if other_lang == lang and other != source:
                theirs = shares(other_counts, words)
                pairs.append((-sum((own[w] - theirs[w]) ** 2 // theirs[w] for w in words), other.encode()))
        terms = [(-((own[w] - whole[w]) ** 2 // whole[w]), w.encode()) for w in words if counts[w] and own[w] > whole[w]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most_terms])):
            out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_divergence_equals_term_by_term_sums(spark):
    pick = random.Random(4)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)] + ["Été", "ÉTÉ", "漢字", "Straße", "STRASSE"]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(" ".join(pick.choices(words, weights, k=pick.randint(0, 400))), pick.choice(["en", "fr"]),
             f"s{min(pick.randint(0, 12), 5)}") for _ in range(150)]
    rows += [(None, "en", "quiet"), ("", None, None), ("12 _ ^ 34", "xx", "a"), ("only-once", "xx", "b"), (rows[0])] + [("tie tie", None, "x")] * 3
    docs = spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(rows)], DOCS)
    for most in (200, 5):
        found = divergence.source_divergence(docs, most_terms=most).collect()
        assert len(found) == len(set(map(tuple, found))) and set(map(tuple, found)) == _divergences(rows, most)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_counts_passed_on_early_add_up(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "a b a é", "en", "s", 1, "x") for i in range(50)], DOCS)
    want = {("", 0, 0), ("a", 100, 50), ("b", 50, 50), ("é", 50, 50)}
    assert {(r.term, r.n, r.docs) for r in divergence.term_counts(docs).collect()} == want


def test_shards_have_equal_sizes_and_the_mixture_of_all_rows(spark):
    rows = [(i, None if i % 97 == 0 else "é" * (i % 7), "en", None if i % 11 == 0 else f"s{min(i % 30, 9)}", 1, "x")
            for i in range(2003)]
    rows += [rows[5]] * 3 + [(None, "ééé", "en", "other", 1, "x")] * 3
    found = shards.interleaved_shards(spark.createDataFrame(rows, DOCS), shards=40).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (r[0], 2 * len(r[1] or "") + 16, zlib.crc32((r[1] or "").encode())) for r in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(40)) and {len(s) for s in slots.values()} == {50, 51}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sources = {r[0]: r[3] for r in rows if r[0] is not None}
    shares, mixture = Counter(sources.values()), Counter((r.shard, sources[r.doc_id]) for r in found if r.doc_id is not None)
    for source, n in shares.items():
        most = 2 + 2 * n / len(rows) * (len(shares) + 1)
        assert all(abs(mixture[shard, source] - n / 40) <= most for shard in range(40)), source


def test_sources_with_a_single_row_are_spread_over_all_shards(spark):
    docs = spark.createDataFrame([(i, "x", "en", f"s{i}", 1, "x") if i < 400 else (i, "x", "en", "big", 1, "x") for i in range(800)], DOCS)
    small = Counter(r.shard for r in shards.interleaved_shards(docs, shards=8).collect() if r.doc_id < 400)
    assert all(30 <= small[shard] <= 70 for shard in range(8))


def test_few_rows_and_none_in_shards(spark):
    docs = spark.createDataFrame([(i, "x", "en", "s", 1, "x") for i in range(3)], DOCS)
    found = shards.interleaved_shards(docs, shards=5).collect()
    assert len({r.shard for r in found}) == 3 and {r.slot for r in found} == {0}
    assert shards.interleaved_shards(docs.limit(0)).count() == 0


def test_written_shards_hold_all_rows_in_order(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}", "en", f"s{i % 3}", i, "x") for i in range(100)], DOCS)
    shards.write_shards(docs, f"{scratch}/shards", shards=4)
    stored = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(tuple, stored.select(docs.columns).collect())) == sorted(map(tuple, docs.collect()))
    for n in range(4):
        slots = [r.slot for r in stored.where(stored.shard == n).collect()]
        assert sorted(slots) == list(range(25))
