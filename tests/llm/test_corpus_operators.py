"""Corpus operators against brute-force versions on small made-up texts."""

import random
import re

import numpy as np
import pytest

from boardpulse.llm import byte_bpe, decontamination, language_id, license_scan, line_dedup, ngram_join, passage_dedup, quality_rules, token_files, url_filters

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rows long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    """Invented words; copies, near copies, shared lines and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))
    base = [" ".join(word() for _ in range(120)) for _ in range(12)]
    near = []
    for i in range(12):
        words = base[0].split()
        words[i * 9] = "changed"
        near.append(" ".join(words))
    shared = "A line that many of these documents have in common."
    lined = [f"{b}\n  {shared.upper()}\t\n{word()}" for b in base[1:8]]
    odd = [None, "", "   \n\t", "one", "x" * 9000, "a b c d " * 60, "'ll  's\r\n 12³ é\u0301 \u2003 ok!!", "Ünï\x00code \x0b \x85 end", "<|endoftext|> it's"]
    return base + near + lined + [base[2], base[2]] + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", None if i % 5 == 0 else "host", 0, i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_byte_bpe_tree_equals_encoding_at_once(tokenizers):
    ranks = byte_bpe.read_ranks(f"{tokenizers}/byte_bpe_50k.tiktoken")
    tree = byte_bpe.ByteBpe(ranks, leaf_chars=7, leaf_bytes=3)
    for text in filter(None, made_up_texts()):
        text = text[:3000]
        tokens = tree.encode(text)
        assert tokens == tree.leaf.encode_ordinary(text)
        assert tree.decode(tokens) == text.encode()


def test_token_files_round_trip(docs, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    reference = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in token_files.read_documents(token_files.write_blocks(docs, path, block_tokens=500)).collect()}
    at = 0
    for doc, text in sorted(texts_of(docs).items()):
        ids = np.array([*reference.encode(text, add_special_tokens=False).ids, 2], dtype="<u4")
        assert (found[doc].start, found[doc].n_tokens, found[doc].ids_crc32) == (at, len(ids), token_files.zlib.crc32(ids.tobytes()))
        at += len(ids)


@pytest.mark.parametrize("top, n", [(1, 1), (5, 7), (300, 1000), (70_000, 200_000), (200_000, 500_000)])
def test_packed_ids_round_trip(top, n):
    ids = (np.random.default_rng(0).random(n) ** 3 * top).astype("<u4")
    assert (token_files.unpacked(*token_files.packed(ids), n) == ids).all()


def test_frequent_words_outlive_a_full_cache(tokenizers, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 3)
    encoder = token_files.WordEncoder(f"{tokenizers}/word_bpe_49k.json")
    fresh = encoder.word
    asked = []
    encoder.word = lambda word: asked.append(word) or fresh(word)
    for i in range(20):
        encoder.encode(f"often new{i}a new{i}b")
    assert asked.count("often") == 1 and len(encoder.known) + len(encoder.older) < 15


def test_decontamination_finds_and_cuts_items(spark, docs):
    texts = texts_of(docs)
    items = spark.createDataFrame([(1, " ".join(texts[3].split()[20:45])), (2, "one"), (3, None), (None, "no such words here")], "item_id long, text string")
    for block in (decontamination.BLOCK_CHARS, 100):
        blocks = list(decontamination.item_blocks(items, block))
        assert sum(map(len, blocks)) == 3
    found = {r.doc_id: r for r in decontamination.hits(docs, items).collect()}
    assert found[3].n_hit == 25 and found[3].items == ["1"]
    assert {d for d, r in found.items() if "2" in r.items} == {d for d, t in texts.items() if "one" in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))}
    clean = {r.doc_id: r.text for r in decontamination.without_passages(docs, items).collect()}
    assert clean[3] == " ".join(texts[3].split()[:20]) + "  " + " ".join(texts[3].split()[45:])
    assert clean[4] == texts[4] and len(clean) == len(texts)


def test_cuts_do_not_depend_on_blocks_of_items(spark):
    words = [f"w{i}" for i in range(100)]
    items = spark.createDataFrame([(i, " ".join(words[a:b])) for i, (a, b) in enumerate([(0, 30), (40, 65)])], "item_id long, text string")
    near = spark.createDataFrame([(i, " ".join(words[a:b])) for i, (a, b) in enumerate([(10, 25), (20, 34)])], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(words)), (2, None)], "doc_id long, text string")
    for block_chars in (decontamination.BLOCK_CHARS, 20):
        assert [r.doc_id for r in decontamination.without_passages(docs, items, block_chars=block_chars).collect()] == [2]
        left = {r.doc_id: r.text for r in decontamination.without_passages(docs, near, block_chars=block_chars).collect()}
        assert left == {1: " ".join(words[:10]) + "  " + " ".join(words[34:]), 2: None}


def test_short_items_are_cut_from_five_words_on(spark):
    items = spark.createDataFrame([(1, "Who wrote the first one?"), (2, "by the way"), (3, "so")], "item_id long, text string")
    text = "They asked: who wrote the first one? Nobody knew, by the way, so so so so so they all went home and slept until noon."
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert decontamination.without_passages(docs, items).first().text == text.replace("who wrote the first one", "")


def test_near_duplicate_groups(docs):
    texts, sets = texts_of(docs), {}
    for doc, text in texts.items():
        w = WORD.findall(lower(text))
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.grouped(docs).collect()} == {d: (len(sets[d]), group[d]) for d in texts}


def test_copies_meet_the_text_they_come_from(spark, monkeypatch):
    """A group of near copies costs one comparison a copy, not one a pair."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    base = [word() for _ in range(60)]
    texts = [" ".join(base)] + [" ".join(base[:i] + [word()] + base[i + 1 :]) for i in (rng.randrange(60) for _ in range(299))]
    met, plausible = [], ngram_join.plausible
    monkeypatch.setattr(ngram_join, "plausible", lambda pairs, *rest: met.append(pairs.count()) or plausible(pairs, *rest))
    groups = ngram_join.grouped(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4), 4, 85)
    assert {r.component_id for r in groups.collect()} == {0}
    assert met == [299, 0, 0]


def test_bin_counts_keep_every_pair_that_links():
    rng = np.random.default_rng(4)
    kept = []
    for size in (1, 7, 200, 5_000, 150_000):
        for percent in (80, 85):
            for shared in {size, -(-2 * size * percent // (100 + percent)), size // 4}:
                values = rng.integers(0, 1 << 63, 2 * size - shared).astype(np.uint64)
                a, b = (ngram_join.bin_counts(np.zeros(size, dtype=np.int64), v, 1) for v in (values[:size], values[-size:]))
                links = 100 * shared >= percent * (2 * size - shared)
                found = ngram_join.leave_room(a, b, np.array([2 * size]), percent)[0]
                assert found or not links
                kept.append((size, bool(links), bool(found)))
    assert (200, False, False) in kept and (200, False, True) not in kept


def test_line_dedup_and_its_reversal(spark, docs):
    texts = texts_of(docs)
    found = {r.doc_id: r for r in line_dedup.deduplicated(docs).collect()}
    holders = [d for d, t in texts.items() if "IN COMMON" in t]
    assert {d for d, r in found.items() if r.n_dropped} == set(holders) - {max(holders)}
    assert all((found[d].text or "") == t for d, t in texts.items() if d not in holders)
    refs = line_dedup.references(docs)
    gone = spark.createDataFrame([(max(holders),)], "doc_id long")
    assert line_dedup.repeated_lines(line_dedup.without_documents(refs, gone)).where(f"documents = {len(holders) - 1}").first().keeper == sorted(holders)[-2]


def test_cuckoo_filter_inserts_and_deletes():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    cuckoo = line_dedup.CuckooFilter(3000)
    cuckoo.insert(keys)
    assert cuckoo.contains(keys).all()
    cuckoo.delete(keys[:2500])
    assert cuckoo.contains(keys[2500:]).all() and cuckoo.contains(keys[:2500]).mean() < 0.01


def test_repeated_passages(spark):
    rng = random.Random(2)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage = text(55)
    docs = spark.createDataFrame([(i, f"{text(40)} {passage if i < 4 else ''} {text(40)}") for i in range(9)] + [(9, None)], "doc_id long, text string")
    found = passage_dedup.repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {0, 1, 2, 3} and {r.keeper for r in found} == {0}


def passages_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r.doc_id, r.first, r.past, r.keeper) for r in passage_dedup.repeated_passages(docs).collect()}


def test_repeated_passages_are_whole_spans(spark):
    rng = random.Random(6)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    for size in (22, 30, 60, 100):
        passage = text(size)
        found = passages_of(spark, [" ".join(text(before) + passage + text(40)) for before in (7, 33)])
        assert found == {(0, 7, 7 + size, 0), (1, 33, 33 + size, 0)}


def test_passage_with_a_changed_word_is_one_span(spark):
    rng = random.Random(7)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    pairs = [text(60) for _ in range(40)]
    texts = [" ".join(text(30) + p + text(30)) for p in pairs] + [" ".join(text(30) + p[:30] + ["changed"] + p[31:] + text(30)) for p in pairs]
    assert passages_of(spark, texts) == {(i + 40 * copy, 30, 90, i) for i in range(40) for copy in (0, 1)}


def test_near_copies_meet_beside_an_unrelated_text(spark):
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    phrase, left, right = text(20), text(30), text(30)
    found = passages_of(spark, [" ".join(x) for x in (text(40) + phrase + text(40), left + phrase + right, left + phrase + right[:15] + ["changed"] + right[16:])])
    assert {(1, 0, 80, 1), (2, 0, 80, 1)} <= found


def test_passages_are_found_beside_a_first_text_with_fewer_of_their_words(spark):
    rng = random.Random(10)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    first, others = [], []
    for _ in range(60):
        passage = text(22)
        first.append([text(30) + passage[3:19] + text(30)])
        others += [[text(25) + passage + text(30)] for _ in range(2)]
    # the same in two paragraphs of one document
    passages = [text(22) for _ in range(60)]
    first.append([line for p in passages for line in (text(25) + p[3:19] + text(25), text(25) + p + text(25))])
    others.append([text(25) + p + text(25) for p in passages])
    found = passages_of(spark, ["\n".join(" ".join(line) for line in lines) for lines in first + others])
    pairs = {(61 + 2 * i + copy, 25, 47, 61 + 2 * i) for i in range(60) for copy in (0, 1)}
    lines = {(60, 138 * i + 91, 138 * i + 113, 60) for i in range(60)} | {(181, 72 * i + 25, 72 * i + 47, 60) for i in range(60)}
    assert found == pairs | lines


def test_short_texts_meet_beside_texts_with_fewer_of_their_words(spark):
    rng = random.Random(11)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    short = text(18)
    found = passages_of(spark, [" ".join(x) for x in [short[i : i + 16] + text(6) for i in range(3)] + [short, short]])
    assert found == {(3, 0, 18, 3), (4, 0, 18, 3)}


def test_short_texts_are_passages_as_a_whole(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for n in (1, 4, 9, 14, 20, 30, 48)]
    ends = [f"{t} more" for t in texts if len(t.split()) >= 14]
    found = passages_of(spark, texts + texts + ends + ["", None])
    n = len(texts)
    assert found == {(i + n * copy, 0, len(t.split()), i) for i, t in enumerate(texts) for copy in (0, 1)} | {(2 * n + i, 0, len(t.split()) - 1, 3 + i) for i, t in enumerate(ends)}


def test_language_id_learns_from_labels(spark):
    rng = random.Random(3)
    text = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))
    docs = spark.createDataFrame([(i, text("abcde" if i % 2 else "vwxyz"), "aa" if i % 2 else "zz", i) for i in range(80)] + [(90, "12 !", "aa", 0), (91, None, None, 0)], "doc_id long, text string, lang string, score long")
    found = {r.doc_id: r for r in language_id.predicted(docs, language_id.learned(docs.where("doc_id < 60"))).collect()}
    assert all(found[i].lang_pred == ("aa" if i % 2 else "zz") for i in range(60, 80))
    assert found[90].lang_pred == found[91].lang_pred == "und" and found[91].score == 0


def test_url_rules_and_cascade(spark):
    pages = spark.createDataFrame(
        [(1, "https://A.example.net/en/x?q"), (2, "http://a.net"), (3, "http://b.net/"), (4, "x://free-bets.example.org/a"), (5, None), (6, "no address"), (7, "http://example.com/de/#t"), (8, "http://notnet/"), (9, "http://" + "a." * 3000 + "net/")],
        "page_id long, url string",
    )
    found = {r.page_id: (r.rule, r.verdict) for r in url_filters.judged(pages).collect()}
    assert found == {1: ("example.net/en/", "allow"), 2: (None, "allow"), 3: ("net/", "block"), 4: (None, "block"), 5: (None, "allow"), 6: (None, "allow"), 7: ("example.com/de/", "block"), 8: (None, "allow"), 9: ("net/", "block")}


def test_hosts_with_many_labels(spark):
    deep = "a.b.c.d.e.f.g.example.com"
    pages = spark.createDataFrame([(1, f"http://casino.{deep}/"), (2, f"http://x.{deep}/"), (3, f"http://x.y.z.{deep}/free/1")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filters.judged(pages).collect()} == {1: "block", 2: "allow", 3: "allow"}
    found = {r.page_id: (r.rule, r.verdict) for r in url_filters.judged(pages, {f"{deep}/free/": "block"}).collect()}
    assert found == {1: (None, "block"), 2: (None, "allow"), 3: (f"{deep}/free/", "block")}


def test_bloom_cascade_is_exact(spark):
    keys = spark.range(3000).selectExpr("concat('k', id) key", "id % 7 = 0 listed")
    cascade = url_filters.BloomCascade(keys)
    assert len(cascade.levels) > 1
    assert cascade.with_filters(keys).where(cascade.contains(keys.key) != keys.listed).count() == 0


def test_licence_notices(spark):
    docs = spark.createDataFrame([(1, "Text.\nLicensed under the Apache License, Version 2.0."), (2, "Licensed under CC BY-NC 4.0. All rights reserved."), (3, "The MIT way"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: (r.licences, r.restricted) for r in license_scan.licences(docs).collect()}
    assert found == {1: (["Apache-2.0"], False), 2: (["All rights reserved", "CC-BY-NC-4.0"], True), 3: ([], False), 4: ([], False)}


APACHE = """Copyright 2020 A. Name. All rights reserved.

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM."""

GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""

BSD = """Copyright (c) 2020, A. Name. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


def test_official_licence_notices_wrapped_or_not(spark):
    notices = {"Apache-2.0": APACHE, "MIT": MIT, "GPL-3.0": GPL, "BSD-3-Clause": BSD}
    layouts = [lambda t: t, lambda t: " ".join(t.split()), lambda t: "Some text\n/*\n * " + t.replace("\n", "\r\n * ") + "\n */\ncode"]
    rows = [(i, layout(text), name) for i, (name, text, layout) in enumerate((n, t, x) for n, t in notices.items() for x in layouts)]
    found = {r.doc_id: (r.licences, r.restricted) for r in license_scan.licences(spark.createDataFrame(rows, "doc_id long, text string, name string")).collect()}
    assert found == {i: ([name], name == "GPL-3.0") for i, _, name in rows}


FREE = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
FSF = "Public License as published by the Free Software Foundation; either version"
OTHER_NOTICES = {
    "GPL-2.0": f"This program {FREE} General {FSF} 2 of the License, or (at your option) any later version.",
    "LGPL-2.1": f"This library {FREE} Lesser General {FSF} 2.1 of the License, or (at your option) any later version.",
    "AGPL-3.0": f"This program {FREE} Affero General {FSF} 3 of the License, or (at your option) any later version.".replace(";", ":", 1),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, you can obtain one.",
    "GPL-3.0": "// SPDX-License-Identifier: GPL-3.0-only\nint main;",
    "CC-BY-ND-4.0": "This work is licensed under CC BY-ND 4.0.",
    "CC-BY-NC-SA-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "CC-BY-SA-3.0": "This work is licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License.",
}


def test_licences_that_limit_reuse(spark):
    docs = spark.createDataFrame([(i, f"Intro text.\n{notice}\n\nMore.") for i, notice in enumerate(OTHER_NOTICES.values())], "doc_id long, text string")
    assert [(r.licences, r.restricted) for r in license_scan.licences(docs).orderBy("doc_id").collect()] == [([name], True) for name in OTHER_NOTICES]
    free = spark.createDataFrame([(1, "SPDX-License-Identifier: MIT"), (2, "licensed under CC BY 3.0"), (3, "MIT"), (4, "GPL-2.0")], "doc_id long, text string")
    assert [(r.licences, r.restricted) for r in license_scan.licences(free).orderBy("doc_id").collect()] == [(["MIT"], False), (["CC-BY-3.0"], False), ([], False), ([], False)]


def test_short_notice_on_a_line_between_others(spark):
    docs = spark.createDataFrame([(1, "A title\nReleased under the MIT license\nmore text"), (2, "Not released under the MIT license\nat all")], "doc_id long, text string")
    assert {r.doc_id: r.licences for r in license_scan.licences(docs).collect()} == {1: ["MIT"], 2: []}


def test_quality_measures(docs):
    found = {r.doc_id: r for r in quality_rules.judged(docs).collect()}
    for doc, text in texts_of(docs).items():
        words, repeated = WORD.findall(text), set()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        for i, window in enumerate(windows):
            if windows.count(window) > 1:
                repeated |= set(range(i, i + 8))
        assert (found[doc].n_words, found[doc].n_repeat_words) == (len(words), len(repeated))
        assert found[doc].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_bad_hosts_lose_their_good_texts(spark):
    good, bad = " ".join(f"w{i}" for i in range(40)), "too short"
    hosts = {"bad": (95, 5), "good": (2, 98), "few": (1, 1), None: (50, 50)}
    rows = [(text, host) for host, (n_bad, n_good) in hosts.items() for text in [bad] * n_bad + [good] * n_good]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, source string")
    found = quality_rules.judged(docs).collect()
    assert {(r.source, r.kept) for r in found if not r.base_failed} == {("bad", False), ("good", True), ("few", True), (None, True)}
    assert not any(r.kept for r in found if r.base_failed)
    texts = [r[0] for r in rows]
    assert {(r.doc_id, r.word_chars, r.n_symbols, r.n_dup_lines) for r in found} == {(i, len(t.replace(" ", "")), 0, 0) for i, t in enumerate(texts)}


def test_empty_tables(empty, spark, tokenizers):
    items = spark.createDataFrame([], "item_id long, text string")
    assert ngram_join.grouped(empty).count() == 0
    assert line_dedup.deduplicated(empty).count() == 0
    assert passage_dedup.repeated_passages(empty).count() == 0
    assert decontamination.hits(empty, items).count() == 0
    assert language_id.predicted(empty, language_id.learned(empty)).count() == 0
    assert quality_rules.judged(empty).count() == 0
    assert token_files.read_documents(token_files.write_blocks(empty, f"{tokenizers}/word_bpe_49k.json")).count() == 0
    assert url_filters.judged(spark.createDataFrame([], "page_id long, url string")).count() == 0
