"""The operators on texts against plain Python, on small tables with odd rows.

All documents are made up for the test, credentials and insults included.
"""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import (
    bpe, components, contamination, near_duplicates as near, packing, secrets, similar_vectors as similar, toxicity,
)
from ledgerlake.llm.bpe import Encoder, tokenizer_file
from ledgerlake.llm.contamination import find_contamination
from ledgerlake.llm.languages import identify_languages
from ledgerlake.llm.licenses import find_licenses
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.repeated_lines import drop_repeated_lines
from ledgerlake.llm.secrets import find_secrets
from ledgerlake.llm.similar_vectors import similar_vectors
from ledgerlake.llm.token_counts import count_tokens
from ledgerlake.llm.toxicity import Automaton, quoted, score_toxicity

SCHEMA = "doc_id long, text string, n long, component string"
WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "me") for b in ("lan", "dor", "sek", "vim", "po", "qua")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 300).split()
    near = [" ".join(w if (i * 7 + k) % 60 else "other" for i, w in enumerate(base)) for k in range(30)]
    return [None, "", " \n ", "one two", "ONE  two", prose(2, 4000), "x" * 5000, "é ½ ² ñ  <|endoftext|> end ",
            "tabs\t\there 'll don't\n\n  12 34", *near, near[0], *[prose(k, 60) for k in range(10, 30)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, k, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id at all", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(docs, texts, empty):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                one, two = sorted((component[a], component[b]))
                component = [one if c == two else c for c in component]
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [got[k].n_shingles for k in range(len(sets))] == [len(s) for s in sets]
    assert [got[k].component_id for k in range(len(sets))] == component
    assert len(set(component)) < len(component) - 20 and got[None].kept
    assert near_duplicates(empty).count() == 0


def test_lists_are_joined_where_it_saves_work(spark, monkeypatch):
    rows = [(number, doc, 10) for number in (1, 2) for doc in range(9 * number, 9 * number + 10)]
    members = spark.createDataFrame(rows, "number long, doc long, members long")
    assert {tuple(r) for r in near._joined_lists(members).collect()} == {(9, doc) for doc in range(9, 28)}
    monkeypatch.setattr(near, "BLOCK", 5)
    assert {tuple(r) for r in near._joined_lists(members).collect()} == {r[:2] for r in rows}


def test_repeated_passages_stay_in_their_first_place(spark, empty):
    passage = "\n".join(prose(k, 20) for k in range(3))
    rows = [(1, "start\n" + passage + "\nend"), (2, passage), (3, "short\nline"), (4, "short\nline"),
            (5, None), (6, ""), (7, prose(9, 60) + "\n" + passage + "\nown"), (8, "\n".join([prose(50, 20)] * 9))]
    out = {r.doc_id: (r.text, r.removed_lines)
           for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[1] == (rows[0][1], 0) and out[2] == ("", 3)
    assert out[3] == out[4] == ("short\nline", 0) and out[5] == (None, 0) and out[6] == ("", 0)
    assert out[7] == (prose(9, 60) + "\nown", 3)
    assert out[8][1] == 6
    assert drop_repeated_lines(empty).count() == 0


def test_repeated_passages_beside_columns_of_any_name(spark):
    names = ["lost", "of", "doc", "lines", "row", "line", "rank", "_lost", "_of"]
    passage = "\n".join(prose(k, 20) for k in (40, 41, 42))
    docs = spark.createDataFrame([(*names, 1, passage), (*names, 2, passage)], [*names, "doc_id", "text"])
    out = drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "removed_lines"]
    assert sorted(map(tuple, out.collect())) == [(*names, 1, passage, 0), (*names, 2, "", 3)]


def test_repeated_passages_in_scripts_without_spaces(spark):
    rng = random.Random(6)
    chinese, japanese, thai = ("".join(chr(rng.randrange(*span)) for _ in range(1000))
                               for span in ((0x4E00, 0x9FA0), (0x3041, 0x3097), (0x0E01, 0x0E2F)))
    rows = [(n * 10 + k, f"{n} {k}\n{text}") for n in range(2) for k, text in enumerate((chinese, japanese, thai, chinese[:20], thai[:60]))]
    got = {r.doc_id: r.removed_lines
           for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 10: 1, 11: 1, 12: 1, 13: 0, 14: 0}


def test_components_of_few_links_stay_in_few_partitions(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).where("a % 100 != 99")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "20"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = components.connected_components(links)
        assert {r.node: r.component for r in found.collect()} == {n: n // 100 * 100 for n in range(300)}
        assert found.rdd.getNumPartitions() <= 21
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_encoder_remembers_chunks_over_tasks(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED", 3)
    encoder = bpe.shared_encoder(tokenizer_file())
    assert bpe.shared_encoder(tokenizer_file()) is encoder
    encoded, encode = [], encoder._encode_chunks
    monkeypatch.setattr(encoder, "_encode_chunks", lambda new: encoded.extend(new) or encode(new))
    for text in ("a one two three four", "b one five", None, "", "c  one\n two", "d one two three four five"):
        assert encoder.encode([text]) == [np.array(encoder.tokenizer.encode(text or "").ids, "<u4").tobytes()]
    assert encoded.count("one") == 1


def test_tokens_and_packing_follow_the_tokenizer(docs, texts, empty):
    encoder = Encoder(tokenizer_file())
    want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    got = {r.doc_id: r for r in count_tokens(docs).collect()}
    assert [got[k].n_tokens for k in range(len(texts))] == [len(ids) for ids in want]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, capacity=128).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, ids in enumerate(want):
        ids, at = np.array([*ids, 2], "<u4"), 0
        for r in sorted(pieces[k], key=lambda r: r.piece):
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) <= 1.1 * sum(len(ids) + 1 for ids in want) / 128 + 1
    assert count_tokens(empty).count() == packing.pack_documents(empty).count() == 0


def test_contamination_equals_brute_force(spark, docs, texts, empty):
    items = [(1, " ".join(texts[5].split()[100:130])), (2, "One, two!"), (3, None), (4, ""), (None, texts[5][-200:]),
             (1, "one two"), (5, "ñ")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i:i + 13])].add(item)
    got = {r.doc_id: r for r in find_contamination(docs, benchmark).collect()}
    for k, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= owners
        r = got[k]
        assert (r.n_words, r.n_hit, r.items) == (len(w), len(hit), sorted(str(i) for i in found if i is not None))
        assert sum(len(words(text[s.start:s.end])) for s in r.spans) == len(hit)
    assert find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert find_contamination(empty, benchmark).count() == 0


def test_secrets_by_pattern_and_by_model(spark, docs, empty):
    rng = random.Random(3)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(60)]
    rows = [(k, f'{prose(k, 80)} token = "{key}" {prose(k + 99, 30)}') for k, key in enumerate(keys)]
    rows += [(100, "see f3a9c07b1e5d2-84b6f0a7c9e1d3-5b2 now"), (101, None), (102, "plain_identifier_of_words_only")]
    got = {r.doc_id: r.spans for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all([s.kind for s in got[k]] == ["assign", "hex"] for k in range(60))
    assert [s.kind for s in got[100]] == ["random"]
    assert got[101] == got[102] == []
    assert find_secrets(docs).count() == docs.count() and find_secrets(empty).count() == 0


def test_random_secrets_where_few_documents_have_any(spark, monkeypatch):
    monkeypatch.setattr(secrets, "SAMPLE", 20)
    rng = random.Random(4)
    rows = [(k, prose(k, 40)) for k in range(2000)]
    rows += [(k, f'token = "{rng.randbytes(20).hex()}"') for k in range(2000, 2015)]
    rows += [(3000, "see f3a9c07b1e5d2-84b6f0a7c9e1d3-5b2 now")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [s.kind for s in found.where("doc_id = 3000").first().spans] == ["random"]


def test_licenses_differ_by_version(spark, empty):
    rows = [(1, "Text.\nLicensed under the Apache License, Version 2.0.\nMore"), (2, None), (3, "no notice, but a license"),
            (4, "This work is licensed under the GNU General Public License, version 2."),
            (5, "This work is licensed under the GNU General Public License, version 3.")]
    got = {r.doc_id: [n.license for n in r.notices]
           for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["Apache-2.0"], 2: [], 3: [], 4: ["GPL-2.0"], 5: ["GPL-3.0"]}
    assert find_licenses(empty).count() == 0


def test_license_notices_wrapped_over_lines(spark):
    gpl = (" * This program is free software: you can redistribute it and/or modify\n"
           " * it under the terms of the GNU General Public License as published by\n"
           " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted\n\n"
           "2. Redistributions in binary form must reproduce the above copyright notice\n")
    mpl = "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy"
    rows = [(1, gpl), (2, gpl.replace("version 3", "version 2")), (3, gpl.replace("General", "Lesser General")), (4, bsd),
            (5, bsd + "3. The name may not be used to endorse or\npromote products"), (6, mpl),
            (7, "All rights of the reader.\nSoftware mit einer freien License")]
    got = {r.doc_id: [n.license for n in r.notices]
           for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["GPL-3.0"], 2: ["GPL-2.0"], 3: ["LGPL-3.0"], 4: ["BSD-2-Clause"], 5: ["BSD-3-Clause"],
                   6: ["MPL-2.0"], 7: []}


def test_license_notices_in_long_lines(spark):
    wordings = {"Apache-2.0": "Licensed under the Apache License, Version 2.0", "MIT": "Released under the MIT License",
                "proprietary": "All rights reserved", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0"}
    text = prose(5, 20_000) + "".join(f" {w}. {prose(k, n)}" for n in (3, 5_000) for k, w in enumerate(wordings.values()))
    notices = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().notices
    assert [(n.license, text[n.start:n.end], n.differences) for n in notices] == [(k, w, 0) for k, w in wordings.items()] * 2


def test_languages_of_mixed_texts(spark, empty):
    def say(lang, seed, n=40):
        rng = random.Random(seed)
        return " ".join(rng.choice({"x": ["kato", "miro", "tane"], "y": ["schwol", "brecht", "pflug"],
                                    "z": ["привет", "слово"]}[lang]) for _ in range(n))
    known = [(k, say("xyz"[k % 3], k), "xyz"[k % 3]) for k in range(60)]
    rows = [(1, say("x", 500)), (2, say("z", 501)), (3, say("y", 502, 60) + " " + say("x", 503, 20)), (4, None), (5, "12 34!"), (6, "")]
    out = identify_languages(spark.createDataFrame(rows, "doc_id long, text string"),
                             spark.createDataFrame(known, "doc_id long, text string, lang string"))
    got = {r.doc_id: r for r in out.collect()}
    assert [got[k].lang_pred for k in range(1, 7)] == ["x", "z", "y", "und", "und", "und"]
    assert [s.lang for s in got[3].spans] == ["y", "x"]
    assert rows[2][1][got[3].spans[1].start:] == say("x", 503, 20)
    assert identify_languages(empty, spark.createDataFrame(known, "doc_id long, text string, lang string")).count() == 0


def test_toxicity_learns_misspelled_terms(spark, empty):
    rows = [(k, prose(k, 50) + (" you grumbler " * 2 if k % 4 == 0 else "")) for k in range(200)]
    extra = [(300, prose(7, 40) + " grumbbler grumblr"), (301, prose(8, 40)), (302, None), (303, "")]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)] + [(1, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows + extra, "doc_id long, text string")
    got = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert all((got[k].score >= 0.3) == (k % 4 == 0) for k in range(200))
    assert got[300].near == 2 and got[301].near == got[302].direct == 0 and got[303].score < 0.3
    assert score_toxicity(docs, labels.limit(0)).count() == len(rows) + len(extra)
    assert score_toxicity(empty, labels).count() == 0


def test_automaton_equals_edit_distance():
    def near(a, b):
        return any(b == a[:i] + x for i in range(len(a) + 1) for x in
                   [a[i + 1:], *(c + a[i + s:] for c in "abcdefghijklmnopqrstuvwxyz" for s in (0, 1))])
    automaton = Automaton(["grumbler$", "moan$"])
    words = ["grumbler", "grumblr", "grumbbler", "grxmbler", "grumblers", "rumbler", "grmblr", "moan", "moans", "moa", "zoo"]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    hits, verdicts = automaton.read(data, ends - [len(w) for w in words], ends)
    want = {i: 2 if w in ("grumbler", "moan") else 1 for i, w in enumerate(words) if w in ("grumbler", "moan") or near("grumbler", w)}
    assert dict(zip(hits.tolist(), verdicts.tolist(), strict=True)) == want
    assert quoted(b'they wrote "', b'" there') and not quoted(b"you are a ", b" indeed")


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 16))
    points = np.concatenate([centres, centres[:30] + 0.1 * rng.normal(size=(30, 16)), centres[:5], 3 * centres[:2]])
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(500, None), (501, []), (502, [0.0] * 16), (503, [float("nan")] * 16), (504, [1.0]), (505, [None] * 16), (None, [1.0] * 16)]
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert [got[k].n_links for k in range(len(points))] == ((unit @ unit.T >= 0.9).sum(1) - 1).tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in (500, 501, 502, 503, 504, 505, None))
    assert got[60].component_id == 0


def test_similar_vectors_of_several_lengths(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.0, 0.1]), (5, [0.0, 1.0, 0.0]), (6, [1.0]), (7, [3.0])]
    got = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (1, 6), 7: (1, 6)}


def test_links_that_one_side_finds_count_for_both(spark, monkeypatch):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(300, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    monkeypatch.setattr(similar, "RECALL", 0.9)
    grid = similar.Grid(points, 8, 0.9)
    near = grid.beyond(points)
    visited = np.zeros((300, 8, 8), bool)
    for k in range(300):
        for first, seconds in grid.visits([near[0][k], near[1][k]]):
            visited[k, first, seconds] = True
    one, two = grid.cells(points)
    seen = visited[:, one, two]
    assert (grid.unseen(points, points) == ~seen.T).all() and (seen != seen.T).any()


def best_fit(lengths, capacity):
    """How many sequences best-fit decreasing needs, piece by piece."""
    free, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = next((i for i, gap in enumerate(free) if gap >= length), None)
        gap = capacity if at is None else free.pop(at)
        opened += at is None
        free = sorted([*free, gap - length])
    return opened


def test_packing_needs_hardly_more_than_best_fit(spark):
    rng = random.Random(3)
    lengths = [min(int(rng.lognormvariate(3.3, 1)) + 1, 128) for _ in range(3000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id long, length int")
    placed = packing.place(pieces, 128)
    assert placed.count() == len(lengths)
    assert placed.select("sequence_id").distinct().count() <= 1.003 * best_fit(lengths, 128) + 1


def test_packing_is_planned_from_the_number_of_pieces_of_each_length(spark):
    """A few ranges of alike pieces, as many sequences as piece by piece, and one short plan of joins."""
    for seed in range(40):
        rng = random.Random(seed)
        lengths = [rng.randint(1, rng.choice((5, 40, 64))) for _ in range(rng.randint(1, 400))]
        ranks, sequences = defaultdict(set), defaultdict(list)
        for length, first, pieces, sequence, each, filled in packing.planned(Counter(lengths), 64):
            for k in range(pieces):
                ranks[length].add(first + k)
                sequences[sequence + k // each].append((filled + k % each * length, length))
        assert {length: set(range(n)) for length, n in Counter(lengths).items()} == ranks
        for parts in sequences.values():
            ends = [offset + length for offset, length in sorted(parts)]
            assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
        assert len(sequences) == best_fit(lengths, 64)
    many = {length: 10**9 // length for length in range(1, 1025)}
    assert len(packing.planned(many, 1024)) < 20_000
    rows = [(k, k * 7919 % 128 + 1) for k in range(3000)]
    plan = packing.place(spark.createDataFrame(rows, "id long, length int"), 128)._jdf.queryExecution().toString()
    assert plan.partition("== Physical Plan ==")[2].count("BroadcastHashJoin") <= 2


def test_contamination_by_blocks_of_items(spark, docs, texts, monkeypatch):
    """Several blocks of items find what one block finds."""
    items = [(k, " ".join((t or "").split()[k:k + 40])) for k, t in enumerate(texts)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(map(tuple, find_contamination(docs, benchmark).collect()), key=str)
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 2000)
    assert sorted(map(tuple, find_contamination(docs, benchmark).collect()), key=str) == whole
    assert any(row[2] for row in whole)


def test_terms_are_counted_in_parts(texts, monkeypatch):
    """A task passes counts on before it holds many terms; they add up to the same."""
    batch = pa.RecordBatch.from_pydict({"text": texts, "toxic": [k % 2 for k in range(len(texts))]})

    def counted():
        parts, total = list(toxicity._terms(iter([batch]))), defaultdict(lambda: np.zeros(2, int))
        for row in (row for part in parts for row in part.to_pylist()):
            total[row["term"]] += row["toxic"], row["other"]
        return len(parts), {term: tuple(n) for term, n in total.items()}

    one, whole = counted()
    monkeypatch.setattr(toxicity, "COUNTED", 20)
    several, parts = counted()
    assert one == 1 and several > 10 and parts == whole
