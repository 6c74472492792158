"""Corpus operators against brute force on small rows made up for the tests, odd ones included."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from saleslane.llm import licences, lines, nearcopies, packing, preferences, quality, search, surrogates, webtext, wordbpe
from saleslane.llm.components import connected_components
from saleslane.llm.queries import tokenizer_file

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(n=150, seed=4):
    draw = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(400)]
    shared = [" ".join(draw.choices(words, k=6)) for _ in range(4)]
    texts = [None, "", "\n", " \t ", "one", "a b c", "x " * 30000]
    while len(texts) < n:
        if texts[7:] and draw.random() < 0.3:
            copy = draw.choice(texts[7:]).split(" ")
            copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
        else:
            rows = [" ".join(draw.choices(words, k=draw.randrange(1, 12))) for _ in range(draw.randrange(1, 9))]
            texts.append("\n".join([*rows, draw.choice(shared)]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"host{i % 5}" if i % 9 else None, len(t or "")) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


def test_shared_lines_stay_in_the_last_document_only(docs, texts):
    holders = defaultdict(set)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    lost = lambda i, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and i < max(holders[key(line)])
    for r in lines.drop_shared_lines(docs).collect():
        all_lines = (texts[r.doc_id] or "").split("\n")
        kept = [line for line in all_lines if not lost(r.doc_id, line)]
        assert (r.text or "", r.n_lines, r.n_dropped) == ("\n".join(kept), len(all_lines), len(all_lines) - len(kept))


def test_one_line_in_every_document_over_many_partitions(spark):
    common = "the same line in every document"
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit(common + "\n"), "id").alias("text"))
    out = lines.drop_shared_lines(rows.repartition(7))
    assert out.where("n_dropped = 0").select("doc_id").collect() == [(2999,)]


def test_measures_equal_a_plain_count(docs, texts):
    for r in quality.with_measures(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(WORD, text)
        places = defaultdict(list)
        for i in range(len(words) - 4):
            places[tuple(words[i : i + 5])].append(i)
        covered = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 5)}
        filled = [line for line in text.split("\n") if re.search(WORD, line)]
        want = (len(words), sum(map(len, words)), 0, len(filled), len(filled) - len(set(filled)), len(covered))
        assert tuple(r.measures) == want


def test_a_host_of_failing_documents_loses_its_good_ones(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, "short", "en", "bad", 5) for i in range(60)] + [(60, good, "en", "bad", 9)]
    rows += [(100 + i, good + str(i), "en", f"good{i % 4}", 9) for i in range(80)]
    kept = {r.doc_id for r in quality.keep_good_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {100 + i for i in range(80)}


def test_near_copies_equal_exhaustive_search(docs, texts):
    sets = {}
    for i, t in texts.items():
        words = (t or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nearcopies.near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_blocks_of_a_bucket_of_many_groups_are_bounded_and_cover_all_pairs(spark):
    mixed = spark.range(300).select(F.lit(1).cast("long").alias("bucket"), F.col("id").alias("doc_id"), F.greatest("id", F.lit(20)).alias("component"))
    blocks = defaultdict(list)
    for r in nearcopies._search_blocks(mixed, 50).collect():
        blocks[r.other_part, r.home_part].append(r)
    assert max(map(len, blocks.values())) <= 2 * 80
    pairs = Counter((a.doc_id, b.doc_id) for rows in blocks.values() for a in rows if a.other for b in rows if b.home)
    assert pairs == Counter((a, b) for a in range(21, 300) for b in range(300))


def test_partners_by_rare_shingles_miss_no_alike_sets_and_skip_template_pages():
    draw = np.random.default_rng(3)
    for percent in (50, 80, 95, 100):
        sets = [np.arange(n, dtype=np.uint64) for n in (1, 1, 2, 5)]
        while len(sets) < 120:
            base = sets[draw.integers(len(sets))] if draw.random() < 0.7 else draw.integers(0, 400, draw.integers(1, 90), dtype=np.uint64)
            sets.append(np.unique(np.append(base[draw.random(len(base)) < 0.95], draw.integers(0, 400, 2, dtype=np.uint64))))
        homes = np.arange(20, 120)
        for i, partners in nearcopies._possible_partners(sets, np.arange(60), homes, percent):
            assert {j for j in homes if nearcopies._alike(sets[i], sets[j], percent)} <= set(partners.tolist())
    pages = [np.append(np.arange(80), 1000 * i + np.arange(80, 100)).astype(np.uint64) for i in range(1, 60)]
    assert not any(len(p) > 1 for _, p in nearcopies._possible_partners(pages, np.arange(59), np.arange(59), 80))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{100 + i: 100 for i in range(50)}}


@pytest.mark.parametrize("lengths", [[2048] * 3, [1, 2047, 1025, 1025], [], [*np.random.default_rng(2).integers(1, 900, 20000)]])
def test_plan_places_every_piece_and_wastes_little(lengths):
    plan = packing.plan_sequences(Counter(int(x) for x in lengths), 2048)
    placed = Counter()
    for pattern, uses in plan:
        assert sum(pattern) <= 2048
        placed.update({length: n * uses for length, n in Counter(pattern).items()})
    assert placed == Counter(int(x) for x in lengths)
    if len(lengths) > 1000:
        assert sum(uses for _, uses in plan) <= 1.005 * sum(lengths) / 2048 + 1


def test_plan_never_needs_more_sequences_than_best_fit():
    total = np.full(2049, 50)
    total[0] = 0
    needed = lambda plan: sum(uses for _, uses in plan)
    assert needed(packing.plan_sequences(dict(enumerate(total.tolist())), 2048)) <= needed(packing._best_fit(total, 2048))


def test_packed_pieces_cover_documents_and_sequences(docs, texts):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    for spans, size in [(s, None) for s in sequences.values()] + [
        (pieces[i], len(library.encode(t or "", add_special_tokens=False).ids) + 1) for i, t in texts.items()
    ]:
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        assert end == size if size else end <= 2048


def test_word_encoder_equals_the_library():
    path = tokenizer_file("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), wordbpe.WordEncoder(open(path).read())
    draw = random.Random(8)
    texts = ["", "<|startoftext|>Hi<|endoftext|>", "ΑΣ İ ẞ é \x1c\x85", "#" * 3000 + "ab" * 2000, "it's 2024 🎉🎉"]
    texts += ["".join(draw.choice("aeinorsthld' \n.é") for _ in range(50)) for _ in range(2000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        coded = own.encode(text)
        assert np.frombuffer(coded, "<u4").tolist() == ids
        assert own.decode(coded).decode() == library.decode(ids, skip_special_tokens=False)


def test_page_text_follows_the_container_of_its_host(spark):
    page = lambda body: (
        f"<html><body><nav><a href='/x'>Menu</a></nav><div class='ad'>Buy</div>{body}"
        "<div class='comments'><p>A reader's comment</p></div><form>Name</form><footer>&copy;</footer></body></html>"
    )
    story = "<div class='post-{}'><h1>Title</h1><p>Tom &amp; Jerry<br>run\n far.<p><b>End</b></div>"
    rows = [(i, "http://a.example.org/p", page(story.format(i))) for i in range(3)]
    rows += [(3, "http://a.example.org/q", page("<article><script>x</script><p>Other</p></article>")), (4, None, None), (5, "::", "")]
    got = {r.page_id: r.text for r in webtext.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**dict.fromkeys(range(3), "Title\nTom & Jerry run far.\nEnd"), 3: "Other", 4: "", 5: ""}


@pytest.mark.parametrize("wrapper", ["content has-sidebar", "page no-sidebar", "widget"])
def test_an_article_in_a_wrapper_keeps_its_text_and_header(wrapper):
    page = f"<body><div class='{wrapper}'><article><div class='entry-header'><h1>Title</h1></div><p>Some long text</p></article>"
    page += "<div class='site-footer'>Imprint</div><div class='comments'><article>Me too</article></div></div></body>"
    assert webtext.text_within(webtext.text_parts(page), None) == "Title\nSome long text"


def test_text_around_the_longest_block_stays_and_teasers_do_not_win():
    text = "long text " * 50
    post = f"<body><div class='top'><a href='/'>Home</a></div><div class='post'><h1>Title</h1><p>Intro</p><div class='body'>{text}</div></div></body>"
    table = f"<body><div class='post'><p>Before</p><table><tr><td>{text}</td></tr></table></div></body>"
    teaser = f"<body><div class='post'>Teaser</div><div class='story'>{text}</div></body>"
    host = webtext.main_container(webtext.text_parts(post))
    assert host == "/body/div.post"
    got = [webtext.text_within(webtext.text_parts(page), host) for page in (post, table, teaser)]
    assert got == [f"Title\nIntro\n{text.strip()}", f"Before\n{text.strip()}", text.strip()]


def test_surrogates_are_consistent_distinct_and_keep_the_format(spark):
    # Invented personal data.
    rows = [(i, f"Mail u{i}@mail.example.com or +1 (070) 555-{i:04d}, card 4111111111111111. Mrs. Ann Lee") for i in range(300)]
    rows += [(300, None), (301, "Nothing here."), (302, "U7@mail.example.com")]
    out = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    assert (out[300].text, out[301].text, out[301].n_entities) == (None, "Nothing here.", 0)
    mails = {i: re.search(r"\S+@mail\.example\.com", out[i].text)[0] for i in range(300)}
    phones = {re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", out[i].text)[0] for i in range(300)}
    assert len(set(mails.values())) == len(phones) == 300
    assert not set(mails.values()) & {f"u{i}@mail.example.com" for i in range(300)}
    assert out[302].text.lower() == mails[7]
    assert len({re.search(r"card (\d{16})\. (Mrs\. \w+ \w+)", out[i].text).groups() for i in range(300)}) == 1


def test_short_entities_never_run_out_of_surrogates(spark):
    # Invented addresses and numbers, more of each kind than there are surrogates of the same length.
    entities = [("email", f"{c}@{host}.org") for c in "abcdefghijklmnopqrstuvwxyz" for host in ("foo", "bar", "example")]
    entities += [("ip", f"{a}.{b}.{c}.{d}") for a in range(1, 10) for b in range(1, 10) for c in range(1, 10) for d in range(1, 10)]
    entities += [("phone", f"1{i:04d}") for i in range(10000)]
    out = surrogates.assign_surrogates(spark.createDataFrame(entities, "kind string, entity string"), "k").collect()
    assert {(r.kind, r.entity) for r in out} == set(entities)
    drawn = {(r.kind, r.surrogate) for r in out}
    assert len(drawn) == len(entities) and not drawn & set(entities)
    assert surrogates.dress("phone", "+1 00 01", "1234567") == "+1 23 4567"


def test_whole_names_later_mentions_and_short_secrets_are_replaced(spark):
    # Invented people and passwords.
    texts = [
        "Mrs. Ann Maria Lee and Mr. J. Smith met. Smith's car is LEE's. Then J. Smith left Ann.",
        "Dr. J.R. van Dyke-Orr said I agree. Mr. and Mrs. Smith I think know.",
        "The password is hunter2, password: swordfish\npwd='open sesame' api_key=xy12zw34",
        "Password reset: the password must be changed. Mr. T. called.",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(frame, "k").collect()}
    names = r"Mrs\. (\w+) (?!Maria)\w+ (\w+) and Mr\. ([A-Z])\. (\w+) met\. (\w+)'s car is (\w+)'s\. Then ([A-Z])\. (\w+) left (\w+)\."
    ann, lee, j, smith, smith2, lee2, j2, smith3, ann2 = re.fullmatch(names, out[0]).groups()
    assert (ann, lee.upper(), j, smith, smith) == (ann2, lee2, j2, smith2, smith3)
    assert not {ann, lee, j, smith} & {"Ann", "Lee", "J", "Smith"}
    assert re.fullmatch(rf"Dr\. {j}\.[A-Z]\. van (?!Dyke)\w+ said I agree\. Mr\. and Mrs\. {smith} I think know\.", out[1])
    assert not re.search("hunter|swordfish|sesame|xy12", out[2])
    assert re.fullmatch(r"The password is [a-z]{6}\d, password: [a-z]{9}\npwd='[a-z]{4} [a-z]{6}' api_key=[a-z]{2}\d\d[a-z]{2}\d\d", out[2])
    assert re.fullmatch(r"Password reset: the password must be changed\. Mr\. [A-SU-Z]\. called\.", out[3])


def test_preference_pairs_share_their_prompt_once(spark):
    # Made-up chat turns.
    turns = [(1, side, 0, "user", "Hi") for side in (True, False)] + [(1, True, 1, "assistant", "Hello"), (1, False, 1, "assistant", None)]
    turns += [(2, True, 0, "user", "Alone"), (2, True, 0, "user", "Alone"), (None, True, 0, "user", "x")]
    frame = spark.createDataFrame(turns, "pair_id long, preferred boolean, turn long, role string, text string")
    got = {r.pair_id: r for r in preferences.format_preferences(frame).collect()}
    start, end = got[1].chosen_mask[0]
    assert (got[1].prompt, got[1].chosen[start:end]) == ("<|user|>\nHi<|end|>\n", "Hello<|end|>\n")
    assert (got[2].n_prompt_turns, got[2].chosen, got[2].rejected) == (0, "<|user|>\nAlone<|end|>\n", "")


def test_licences_by_sentence_sequence():
    apache = "Licensed under the Apache License,\nVersion 2.0. You may not use this file except in compliance with the License.\n"
    apache += "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0."
    assert [x[0] for x in licences.licences_in("Text\nReleased under the MIT License.\n" + apache)] == ["MIT", "Apache-2.0"]
    assert licences.licences_in("A license is needed. Permission is denied.") == []


GNU = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by\nthe Free Software Foundation; either version {} of the License, or (at your option) any later version."
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""


@pytest.mark.parametrize(
    "text, want",
    [
        ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
        ("This project is\nlicensed under the MIT License.", ["MIT"]),
        ("Licensed under the MIT license or the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
        ("This project is not licensed under the MIT License.", []),
        ("Tools that are licensed under the MIT License sell well.", []),
        ("This work is licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
        ("Licensed under the GNU General Public License version 3.", ["GPL-3.0-only"]),
        ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"]),
        ("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991", ["GPL-2.0-only"]),
        (GNU.format("General Public License", "2"), ["GPL-2.0-or-later"]),
        (GNU.format("Lesser General Public License", "2.1"), ["LGPL-2.1-or-later"]),
        (GNU.format("Affero General Public License", "3"), ["AGPL-3.0-or-later"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("Creative Commons Legal Code\nCC0 1.0 Universal\nLicense", ["CC0-1.0"]),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", ["ISC"]),
        (BSD, ["BSD-2-Clause"]),
        (BSD + "Neither the name of Google Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.", ["BSD-3-Clause"]),
    ],
)
def test_licence_families_and_notices(text, want):
    assert [licence for licence, _, _ in licences.licences_in(text)] == want


def test_search_equals_scoring_every_document(docs, texts, monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCS", 40)
    words = {i: Counter((t or "").encode().lower().split()) for i, t in texts.items()}
    words |= {i + 1000: words[i] for i in range(0, len(words), 3)}  # equal texts, whose scores tie
    copies = docs.where("doc_id % 3 = 0").withColumn("doc_id", F.col("doc_id") + 1000)
    mean = sum(c.total() for c in words.values()) / len(words)
    df = Counter(w for c in words.values() for w in c)
    idf = {w: np.log1p((len(words) - n + 0.5) / (n + 0.5)) for w, n in df.items()}
    score = lambda q, d: sum(n * idf[w] * d[w] * 2.2 / (d[w] + 1.2 * (0.25 + 0.75 * d.total() / mean)) for w, n in q.items() if w in d)
    got = defaultdict(list)
    for r in search.search_documents(docs.union(copies), F.col("doc_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.rank, r.doc_id, round(r.score, 5)))
    for q in (i for i in words if i % 20 == 0):
        best = sorted((-round(s, 5), i) for i, d in words.items() if (s := score(words[q], d)) > 0)[:10]
        assert got[q] == [(rank, i, -s) for rank, (s, i) in enumerate(best, 1)]


def test_repeated_rows_are_searched_and_listed_once(spark):
    rows = [(0, "red fox"), (0, "red fox"), (1, "red hen"), (1, "red hen"), (2, None), (None, "red fox")]
    found = search.search_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 0).collect()
    assert [(r.query_id, r.rank, r.doc_id) for r in found] == [(0, 1, 0), (0, 2, 1)]
    assert found[0].score < 4
    none = spark.createDataFrame([], "doc_id long, text string")
    assert search.search_documents(none, F.col("doc_id") == 0).count() == 0


def test_pipeline_stages_keep_the_columns_and_survive_an_empty_table(spark, docs):
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, "")
            assert rows.columns == docs.columns
        packed = corpus_pipeline.STAGES[-1][1](spark, rows, "")
        assert packed.select("doc_id").distinct().count() == rows.count()
