"""Operators on documents against brute force, exact round trips and held-out
labels. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from campaignstar.llm import (bpe, exact, html, jobs, languages, licenses, packing, quality, rules, simhash,
                              tokens, toxicity)
from campaignstar.operators import components
from campaignstar.sources.tables import load_table

SCHEMA = "doc_id long, text string, digest int, label string"  # two names that operators use themselves
ODD = [None, "", " \n\t ", "one", "a b", "x" * 5000, "word " * 3000, "  two  spaces \n \n here ", "ünï çødé 漢字 😀",
       "same text again", "same text again"]


def _docs(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)


def _prose(seed, words=120):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeioulnrst") for _ in range(pick.randint(2, 8))) for _ in range(words)) + "."


def _same_components(pairs, nodes):
    label = {n: n for n in nodes}
    while True:
        new = dict(label)
        for a, b in pairs:
            new[a] = new[b] = min(new[a], new[b])
        if new == label:
            return label
        label = new


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)]
    found = components.component_labels(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.label for r in found} == _same_components(pairs, {x for p in pairs for x in p})


def test_near_duplicates_equal_comparison_of_all_pairs(spark):
    near = [_prose(i, 400) + f" end{j}" for i in range(4) for j in range(6)]
    texts = ODD + near
    prints = [simhash.fingerprint(t) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if bin(prints[i] ^ prints[j]).count("1") <= 2]
    want = _same_components(pairs, range(len(texts)))
    found = simhash.near_duplicates(_docs(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == \
        {i: (prints[i], want[i]) for i in range(len(texts))}
    kept = simhash.drop_near_duplicates(_docs(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(want.values()) and kept.columns == ["doc_id", "text", "digest", "label"]


@pytest.mark.parametrize("bits", [2, 3])
def test_links_among_random_numbers_are_complete(spark, bits):
    pick = random.Random(bits)
    values = {pick.getrandbits(64) for _ in range(50)}
    values |= {v ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, bits + 1))) for v in list(values)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    found = simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), bits).collect()
    assert {(r.a, r.b) for r in found} == {(a, b) for a in signed for b in signed
                                           if a < b and bin((a ^ b) % 2**64).count("1") <= bits}


@pytest.mark.parametrize("bits", [1 << 27, 32768])  # the small filter is full and lets every row be compared
def test_exact_duplicates(spark, bits):
    docs = _docs(spark, ODD).union(_docs(spark, ["same text again"], 10)).union(_docs(spark, [f"own {i}" for i in range(300)], 50))
    rows, groups = docs.collect(), defaultdict(list)
    for r in rows:
        groups[hashlib.sha256((r.text or "").encode()).hexdigest()].append(r.doc_id)
    found = exact.exact_duplicates(docs, bits=bits).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    assert all((r.keep_id, r.group_size) == (max(groups[r.text_sha256]), len(groups[r.text_sha256])) for r in found)
    left = exact.drop_exact_duplicates(docs, bits=bits)
    assert sorted(r.doc_id for r in left.collect()) == sorted(map(max, groups.values())) and left.columns == docs.columns


def test_packed_pieces_rebuild_every_document(spark):
    texts = ODD + [_prose(i, 20 * i + 1) for i in range(30)]
    pieces = packing.pack_documents(_docs(spark, texts), limit=64).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.payload) <= 64
        assert r.piece == 0 or r.length == 64
        ids[r.doc_id] += r.payload
        sequences[r.sequence_id].append((r.offset, r.length))
    path = tokens.rank_file()
    assert ids == {i: [*tokens.token_ids(t or "", path).tolist(), 2] for i, t in enumerate(texts)}
    for places in map(sorted, sequences.values()):
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64


def test_plans_use_every_piece_and_fill_sequences():
    pick = random.Random(1)
    lengths = Counter(pick.choice([pick.randint(1, 100), pick.randint(1, 20)]) for _ in range(5000))
    groups = packing.plan_sequences(lengths, 100)
    used = Counter()
    for held, copies in groups:
        assert sum(held) <= 100
        for length in held:
            used[length] += copies
    assert used == lengths
    assert sum(n for _, n in groups) <= 1.01 * sum(k * n for k, n in lengths.items()) / 100 + 1


def test_byte_pairs_equal_the_reference_tokenizer(spark):
    known = Tokenizer.from_file(bpe.vocabulary_file())
    texts = [t or "" for t in ODD] + [_prose(1), "a<|endoftext|>b", "I'LL don't ½ ²", "a   b\n \n c ", "\n   x", "aaaaaaaaaaaaa"]
    found = {r.doc_id: r for r in bpe.encode_documents(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        ids = known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids == tokens.token_ids(text, tokens.rank_file()).tolist()
        assert found[i].text == known.decode(ids, skip_special_tokens=False) == text


def _counts(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, lines = Counter(windows), [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_rule_counts_and_verdicts(spark):
    good = [_prose(i) for i in range(60)]
    bad = [" | ".join(_prose(i, 60).split()) for i in range(100, 106)]
    texts = ODD + ["line one\nline one\n\nb c d e f g h i j b c d e f g h i j"] + good + bad
    found = {r.doc_id: r for r in rules.judge_quality(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    start = len(texts) - len(good) - len(bad)
    assert all(found[start + i].kept for i in range(len(good)))
    assert not any(found[i].kept for i in range(start + len(good), len(texts)))


def test_license_notices_need_most_of_their_words(spark):
    long = next(text for _, text in licenses.NOTICES if len(text.split()) > 28)
    words = long.split()
    changed = [*words[:14], "changed", *words[15:]]
    texts = [None, "", "Released under the MIT License.", _prose(1) + " RELEASED under the (MIT) license", _prose(2) + long,
             " ".join(changed), " ".join(words[:12]), "Released under the terms of the License", _prose(3)]
    found = defaultdict(set)
    for r in licenses.find_licenses(_docs(spark, texts)).collect():
        found[r.doc_id].add((r.license, r.containment == 1))
    assert found == {2: {("MIT", True)}, 3: {("MIT", True)}, 4: {("MIT", True)}, 5: {("MIT", False)}}


def test_each_place_of_a_license_notice_has_a_row(spark):
    notice = "Released under the MIT License."
    text = " ".join([notice, _prose(1, 700), notice, notice, _prose(2, 600), notice])
    found = licenses.find_licenses(_docs(spark, [text])).collect()
    assert sorted((r.license, r.word) for r in found) == [("MIT", at) for at in (0, 705, 710, 1315)]


GNU = ("it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version "
       "{} of the License, or (at your option) any later version.")


def test_license_notices_tell_families_and_versions_apart(spark):
    cases = {
        "you can redistribute it and/or modify " + GNU.format("", 2): "GPL-2.0-or-later",
        "you can redistribute it and/or modify " + GNU.format("", 3): "GPL-3.0-or-later",
        "you can redistribute it and/or modify " + GNU.format("Lesser ", 3): "LGPL-3.0-or-later",
        "you can redistribute it and/or modify " + GNU.format("Lesser ", 2.1): "LGPL-2.1-or-later",
        "you can redistribute it and/or modify " + GNU.format("Affero ", 3): "AGPL-3.0-or-later",
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "Licensed under the GNU General Public License, version 3": "GPL-3.0",
        "This program is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "distributed under the MIT License": "MIT",
        "available under the ISC license": "ISC",
        "under the GNU GPL v3.0 or later": "GPL-3.0-or-later",
        "dedicated to the public under CC0 1.0 Universal": "CC0-1.0",
        "shared under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License": "CC-BY-NC-SA-3.0",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1-or-later",
    }
    texts = [f"{_prose(i)} {text}. {_prose(i + 50)}" for i, text in enumerate(cases)]
    found = licenses.find_licenses(_docs(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(cases.values()))


PAGE = """<html><body class="has-sidebar"><header><h1>Site</h1><a href=x>Home</a></header><nav><ul><li>One<li>Two</ul></nav>
<div class="cookie-notice">We use cookies &amp; more, so that this site works as well as it can for you.</div>
<article><h1>The&nbsp;title</h1><p>First  part,<br>with &lt;marks&gt;.<p>A longer part that goes on for a while.
<div class=ad>Buy this very cheap thing, today only, for everyone in town.</div><p>End.<script>x("<p>no</p>")</script></article>
<form><label>Mail</label><input></form><section id="comments"><p>I have a lot to say about this long article, as always.</p>
</section><footer>&copy; us</footer></body></html>"""


def test_most_unique_texts_pass_the_filter_and_maps_are_kept(spark):
    texts = [f"text {i}" for i in range(3000)] + ["text 1", "text 2"]
    docs = _docs(spark, texts).selectExpr("doc_id", "text", "map('a', doc_id) as `a.map`", "digest as `b.c`")
    digests = docs.select(exact.digest(docs.text).alias("digest"))
    for bits, most in ((exact.filter_bits(3002), 10), (1 << 16, 100)):
        tested = exact.maybe_repeated(digests, exact.hit_slots(digests, bits), bits)
        assert 4 <= tested.where("maybe").count() <= most
        kept = exact.drop_exact_duplicates(docs, bits=bits)
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(3002)) - {1, 2}
    # A full filter rules nothing out, yet only texts that are repeated make rows comparable.
    assert exact.repeated_digests(digests, 1 << 15).count() == 2
    assert exact.filter_bits(10**12) == 2**30


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>Only"), (5, "u", "<" * 3000)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html.extract_pages(pages).collect()}
    assert found[1] == "The title\n\nFirst part, with <marks>.\n\nA longer part that goes on for a while.\n\nEnd."
    assert (found[2], found[3], found[4], len(found)) == ("", "", "Only", 5)


def test_main_text_inside_marked_wrappers():
    part = "<h1>Title</h1><p>A paragraph of the article that is long enough to be read as text, and goes on.</p>"
    text = "Title\n\nA paragraph of the article that is long enough to be read as text, and goes on."
    menu, foot = "<nav><a href=x>Home</a></nav>", "<footer>About us</footer>"
    for page in (f'<div class="content-sidebar-wrap"><main>{part}</main><aside><p>Read this too.</aside></div>',
                 f'<div class="content-sidebar-wrap"><article>{part}</article></div>',
                 f'<div class="sidebar-layout"><div id="content">{part}</div></div>',
                 f'<main class="sidebar-right">{part}</main>',
                 f'<form id="form1"><div id=top>{menu}</div><main>{part}</main>{foot}</form>',
                 f'<form id="form1">{menu}<div>{part}</div>{foot}</form>'):
        assert html.main_text(f"<body>{menu}{page}{foot}</body>") == text, page
    for wrapper in ('div class="comments"', "aside", "nav", "footer", 'div class="related-posts"', 'div class="sidebar"', "div hidden"):
        other = "<article><p>Words of another text, which is not the one that this page is about.</article>"
        other = f"<{wrapper}>{other}</{wrapper.split()[0]}>"
        assert html.main_text(f"<body><article>{part}</article>{other}</body>") == text, wrapper
    form = "<form><p>Leave your address and we will write to you each week, free of charge.<input></form>"
    assert html.main_text(f"<body><article>{part}</article>{form}</body>") == text


def test_main_text_of_elements_whose_classes_mention_boilerplate():
    part = "<h1>Title</h1>" + "<p>A paragraph of the article that is long enough to be read as text, and goes on.</p>" * 3
    text = "\n\n".join(["Title"] + ["A paragraph of the article that is long enough to be read as text, and goes on."] * 3)
    menu, foot = "<nav><a href=x>Home</a></nav>", "<footer>About us</footer>"
    for tag in ('article class="post hentry comments-open"', 'article class="post category-social-media tag-ads"',
                'div class="post-content social-share-enabled"', 'div class="ad-free content"', 'div class="post tag-ads"',
                'div class="share-wrap"', 'div class="content social"', 'div id="banner-and-text"'):
        page = f"<{tag}>{part}</{tag.split()[0]}>"
        assert html.main_text(f"<body>{menu}{page}{foot}</body>") == text, tag
        for other in ("comments", "post-comments", "comment-list", "sidebar", "social-share", "related-posts", "ad-slot"):
            beside = f'<div class="{other}"><p>Some other text, which has no place in this article, but is of some length.</div>'
            assert html.main_text(f"<body>{menu}{page}{beside}{foot}</body>") == text, (tag, other)


@pytest.mark.parametrize("piece", ["<a ", '<a ">"', "<a '", "<!", "</", "<div>", "<b>x<p>y</p>", "<div></span>", "<form><div class=share>x", "<p "])
def test_broken_pages_take_time_in_proportion_to_their_length(piece):
    started = time.process_time()
    html.page_blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 10


def test_minimum_cut_equals_the_best_of_all_labellings():
    pick = random.Random(3)
    for _ in range(60):
        n = pick.randint(1, 8)
        scores = [pick.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, pick.uniform(0, 2)) for a in range(n) for b in range(a) if pick.random() < 0.5]

        def cost(sides):
            return (sum(max(0, s) if not side else max(0, -s) for s, side in zip(scores, sides))
                    + sum(c for a, b, c in edges if sides[a] != sides[b]))

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(html.minimum_cut(scores, edges)) == pytest.approx(best)


def test_words_of_a_mixed_text_have_their_own_language():
    words = {"xx": "kato reko mako toka rako", "yy": "blish frunt glosh spreth crilm"}
    pick = random.Random(5)
    samples = [(" ".join(pick.choices(words[x].split(), k=30)), x) for x in words for _ in range(20)]
    model = languages.fit(samples)
    found, probabilities, _ = model.tagger()(["kato reko toka makor glosh frunt blisht crilm"])
    assert [model.languages[i] for i in probabilities.argmax(axis=1)] == ["xx"] * 4 + ["yy"] * 4
    assert model.moves[0, 0] > model.moves[0, 1]
    names, scores = model.predictor()([None, "", "12 - 34", "kato kato"])
    assert names == ["und", "und", "und", "xx"] and scores[0] == 0 and 0.5 < scores[3] <= 1


def test_unlabelled_texts_with_letters_are_kept(spark):
    docs = _docs(spark, ["some words", "12 34", None, "", "漢字"])
    assert {r.doc_id for r in languages.drop_undetermined(docs, languages.fit([])).collect()} == {0, 4}


def test_forward_backward_equals_sums_over_all_paths():
    values = np.random.default_rng(0).uniform(0.1, 1, (5, 2))
    moves = np.array([[0.9, 0.2], [0.3, 0.7]])
    found, _ = languages.marginals(values, np.array([4, 1]), moves)
    total = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.prod([values[t, s] for t, s in enumerate(path)]) * np.prod([moves[a, b] for a, b in zip(path, path[1:])])
        total[range(4), path] += weight
    assert np.allclose(found[:4], total / total.sum(axis=1, keepdims=True)) and np.allclose(found[4], values[4] / values[4].sum())


def _accuracy(spark, folder, rows, column, folds, held_out, found):
    truth = {r.doc_id: r[column] for r in spark.read.parquet(f"{folder}/{rows}.parquet").collect()}
    tested = [r for r in found if zlib.crc32(str(r.doc_id).encode()) % folds == held_out and r.doc_id in truth]
    assert tested and all(r.held_out and 0 <= r.score <= 1 for r in tested)
    return np.mean([r[3 if column != "lang" else 2] == truth[r.doc_id] for r in tested])


def test_models_predict_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    assert _accuracy(spark, folder, "documents", "lang", 4, 2, jobs.languages_of_documents(spark, folder).collect()) > 0.97
    assert _accuracy(spark, folder, "labels", "toxic", 5, 0, jobs.toxicity_scores(spark, folder).collect()) > 0.95
    assert _accuracy(spark, folder, "labels", "quality", 5, 0, jobs.quality_scores(spark, folder).collect()) > 0.97


def test_models_without_labels_and_odd_texts(spark):
    docs, labels = _docs(spark, ODD), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for scores in (toxicity.toxicity_scores(docs, toxicity.learn_toxicity(docs, labels)),
                   quality.quality_scores(docs, quality.learn_quality(docs, labels))):
        assert [r.score for r in scores.collect()] == pytest.approx([0.5] * len(ODD))
    unknown = languages.learn_languages(docs, where=docs.doc_id < 0, language="label")
    assert {r.language for r in languages.document_languages(docs, unknown).collect()} == {"und"}


def test_empty_tables(spark):
    docs = _docs(spark, ["x"]).limit(0)
    for found in (simhash.near_duplicates(docs), exact.exact_duplicates(docs), packing.pack_documents(docs),
                  bpe.encode_documents(docs), rules.judge_quality(docs), licenses.find_licenses(docs)):
        assert found.count() == 0


def test_pipeline_leaves_one_clean_document_of_each_kind(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.01"))
    documents = packed.select("doc_id").distinct().count()
    assert 700 < documents < 1000 and packed.where("offset + length > 1024 or size(ids) <> length").count() == 0
    # The ids alone give back the texts.
    texts = {r.doc_id: r.text for r in load_table(spark, os.path.join(data_root, "sf0.01"), "documents").collect()}
    pieces = defaultdict(list)
    for row in packed.where("doc_id % 10 = 0").orderBy("doc_id", "start").collect():
        pieces[row.doc_id] += row.ids
    tokenizer = Tokenizer.from_file(tokens.rank_file("byte_bpe_50k.json"))
    assert all(ids[-1] == 2 and tokenizer.decode(ids[:-1], skip_special_tokens=False) == texts[doc] for doc, ids in pieces.items())


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return "%016x" % sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_report_columns_equal_those_of_single_documents(spark, sf_small):
    tokenizer = Tokenizer.from_file(tokens.rank_file("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in load_table(spark, sf_small, "documents").collect()}
    ids = {doc: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4") for doc, text in texts.items()}
    digests = jobs.token_digests(spark, sf_small).collect()
    assert {tuple(row) for row in digests} == {
        (doc, len(found), hashlib.sha256(found.tobytes()).hexdigest(), hashlib.sha256(texts[doc].encode()).hexdigest())
        for doc, found in ids.items()}
    for row in jobs.packed_sequences(spark, sf_small).collect():
        piece = np.append(ids[row.doc_id], np.uint32(2))[row.start:row.start + row.length]
        assert len(piece) == row.length and zlib.crc32(piece.astype("<u4").tobytes()) == row.ids_crc32
    groups = jobs.near_duplicate_groups(spark, sf_small).collect()
    assert {row.doc_id: row.fingerprint for row in groups} == {doc: _fingerprint(text) for doc, text in texts.items()}
    assert all(row.n_chars == len(row.text) for row in jobs.page_texts(spark, sf_small).collect())
