"""The corpus operators on small rows built here, odd ones included, against plain versions.

All texts, keys and chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import string
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import chat, components, decontamination, licenses, quality, repeats, secrets, sharding, simhash, tokens, urls

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts, ids=None):
    """Texts with an extra column whose name the operators use themselves."""
    rows = [(i, t, "mine") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, part string")


ODD = [None, "", " \n\t", "one", "é ß 日本 \u2028 x", "a" * 3000, prose(1, 9000), prose(1, 9000), "x \n x \n x"]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_statistics_count_each_repeated_word_once():
    counts = dict(zip(quality.COUNTS, quality.measure("a b c a b c a b\n##\n##")))
    assert counts == {"n_words": 10, "word_chars": 12, "n_symbols": 4, "n_dup_lines": 1, "n_repeat_words": 8}
    assert quality.measure(None)[:5] == quality.measure(" \n")[:5] == (0, 0, 0, 0, 0)


def test_learned_rules_reject_junk_and_keep_prose(spark):
    good = [prose(k, 120) for k in range(120)]
    junk = [" ".join(w + "&&&" for w in prose(k + 500, 120).split()) for k in range(60)]
    docs = documents(spark, good + junk)
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 180, 2)], "doc_id long, quality int")
    kept = by_id(quality.judge(docs, quality.learn_from_labels(docs, labels)))
    assert [kept[i]["kept"] for i in range(180)] == [True] * 120 + [False] * 60
    assert quality.learn_from_labels(docs, labels.limit(0)) == []


def test_simhash_classes_equal_brute_force(spark):
    base = prose(3, 400).split()
    near = [" ".join(base[:k] + ["other"] + base[k:]) for k in range(0, 400, 10)]
    texts = ODD + near + [prose(k, 60) for k in range(40)]
    found = by_id(simhash.near_duplicates(documents(spark, texts)))
    prints = [found[i]["fp"] % 2**64 for i in range(len(texts))]
    assert prints == [simhash.simhash(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert [found[i]["component_id"] for i in range(len(texts))] == root
    assert simhash.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_full_buckets_are_split_without_losing_links(spark):
    r = np.random.default_rng(1)
    centre = r.integers(0, 2**63, 3)
    values = sorted({int(c) ^ sum(1 << int(b) for b in r.choice(63, 2, False)) for c in centre for _ in range(150)})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long"), bucket=8)
    roots = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    want = {v: v for v in values}
    for _ in range(8):
        want = {v: min(want[u] for u in values if (u ^ v).bit_count() <= 3) for v in values}
    assert {v: roots.get(v, v) for v in values} == want


def test_parts_cover_every_pair_within_the_distance():
    distances = np.tile([0.01, 0.03, 0.1, 0.2], (8, 1))
    for rows in (10, 10**6, 10**10):
        parts = simhash.allocate(distances, rows)
        assert sum(t + 1 for _, _, t in parts) == simhash.DISTANCE + 1


def test_benchmark_passages_are_found_with_changed_words(spark):
    item = prose(7, 30).split()
    changed = item[:9] + ["else"] + item[10:20] + ["other"] + item[21:]
    texts = ODD + [
        prose(8, 200) + " " + " ".join(item) + " " + prose(9, 50), "X, ".join(changed).replace("X", ""),
        " ".join(item[:8]) + " " + prose(10, 40), " ".join(item).upper(),
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    found = decontamination.find_passages(documents(spark, texts), benchmark).collect()
    n = len(ODD)
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(n, 1), (n + 1, 1), (n + 3, 1)}
    assert {(r["start"], r["end"]) for r in found if r["doc_id"] == n} == {(200, 230)}
    assert decontamination.find_passages(documents(spark, texts), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("length, changes", [(14, 2), (20, 3)])
def test_passages_are_found_wherever_their_words_changed(spark, length, changes):
    item = prose(7, length).split()
    texts = []
    for places in itertools.combinations(range(length), changes):
        passage = " ".join("changed" if k in places else w for k, w in enumerate(item))
        texts.append(prose(8, 40) + " " + passage + " " + prose(9, 40))
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.find_passages(documents(spark, texts), benchmark)
    assert {r["doc_id"] for r in found.collect()} == set(range(len(texts)))


def test_short_benchmark_items_are_found(spark):
    """Items of one to nine words as they are, items of ten words with one changed."""
    items = {n: prose(700 + n, n) for n in range(1, 11)}
    texts = [prose(800 + n, 30) + " " + items[n].upper() + ", " + prose(900 + n, 30) for n in range(1, 10)]
    for k in range(10):
        words = items[10].split()
        words[k] = "changed"
        texts.append(prose(950 + k, 20) + " " + " ".join(words) + " " + prose(970 + k, 20))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_passages(documents(spark, texts), benchmark).collect()}
    assert {(n - 1, n) for n in range(1, 10)} | {(9 + k, 10) for k in range(10)} <= found
    assert all(f" {items[item]} " in f" {texts[doc].lower().replace(',', '')} " for doc, item in found if item < 10)


@pytest.fixture(scope="module")
def network():
    return secrets.train(secrets.example_findings(3000))


def test_network_finds_unseen_secrets(network):
    held_out = secrets.example_findings(600, seed=77)
    texts = list(held_out["before"] + held_out["value"] + held_out["after"])
    found = np.array([any(kind == "model" for *_, kind in spans) for spans in secrets.find_secrets(texts, network)])
    truth = held_out["secret"].to_numpy()
    assert found[truth].mean() > 0.85 and found[~truth].mean() < 0.05


def test_network_finds_keys_in_long_runs_and_without_digits(network):
    r = random.Random(4)  # the keys are random, made up for this test
    key = lambda n, letters=string.ascii_letters + string.digits: "".join(r.choices(letters, k=n))
    found = lambda texts: np.mean([any(kind == "model" for *_, kind in spans) for spans in secrets.find_secrets(texts, network)])
    assert found([f"see /account/session/reset/{key(32)}/confirm/step/index.html now" for _ in range(100)]) > 0.9
    assert found([f'key = "{key(20, string.ascii_letters)}" is' for _ in range(100)]) > 0.9
    assert found(["see /account/session/reset/password/confirm/step/index.html now", "a state-of-the-art-technology", "-" * 90]) == 0


@pytest.mark.parametrize("before", ["AKIA" + "Q7" * 8 + "/", "0123456789abcdef" * 2 + "."])
def test_keys_next_to_a_pattern_finding_are_found(network, before):
    """Random made-up keys that stand in one run with an access key or a long hexadecimal string."""
    r = random.Random(4)
    keys = ["".join(r.choices(string.ascii_letters + string.digits, k=36)) for _ in range(100)]
    texts = [f"see {before}{key} for more" for key in keys]
    found = secrets.find_secrets(texts, network)
    hidden = sum(any(k == "model" and a <= t.index(key) and b >= t.index(key) + 36 for a, b, k in own) for t, key, own in zip(texts, keys, found))
    assert hidden >= 95


def test_pattern_spans_and_redaction(network):
    text = "é pass PASSWORD='abc123' token: abc " + "AKIA" + "Q" * 16 + " " + "0a" * 12
    spans = [s for s in secrets.find_secrets([text, None, ""], network)[0] if s[2] != "model"]
    assert [(text[a:b], kind) for a, b, kind in spans] == [
        ("PASSWORD='abc123", "assign"), ("AKIA" + "Q" * 16, "access"), ("0a" * 12, "hex"),
    ]
    assert secrets.redact(text, spans) == "é pass <secret>' token: abc <secret> <secret>"


def test_urls_take_the_longest_rule(spark):
    rows = {
        "http://A.Com/x?q": ("a.com", "/x", "com/"), "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/"),
        "x://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"), "http://com": ("com", "", None),
        "http://dotcom/": ("dotcom", "/", None), "mailto:a": ("", "", None), "http://a.net/es/#t": ("a.net", "/es/", "net/es/"),
    }
    pages = spark.createDataFrame([(u,) for u in rows] + [(None,)], "url string")
    found = {r["url"]: (r["host"], r["path"], r["rule"]) for r in urls.with_parts(pages).collect()}
    assert found == rows | {None: ("", "", None)}
    new = spark.createDataFrame([("http://m.casino-win.example.org/en/7",), ("http://www.library.example.org/en/7",)], "url string")
    assert [r["verdict"] for r in urls.judge(new, None).collect()] == ["allow", "allow"]


def test_urls_of_names_outside_the_training_table(spark):
    unwanted = """jackpotcity-vip megapokerroom roulette-bonus buy-cialis-now sexcamlive instant-payday-cash replicahandbags
        keygen-downloads bestbettingtips hotnudes grandcasinos adultdating casino-win""".split()  # made up for the test
    ordinary = """oakfield-primary modelrailways pianolessons localhistory sourdough birdwatching tidetables villagehall handbook
        botanicgarden bookbinding essexcounty library""".split()
    assert len({*unwanted, *ordinary} & {*urls.UNWANTED.split(), *urls.ORDINARY.split()}) == 1
    new = spark.createDataFrame([(f"http://m.{name}.example.org/en/7", name) for name in unwanted + ordinary], "url string, name string")
    judged = urls.judge(new, urls.train(urls.example_urls(spark)))
    blocked = {r["name"] for r in judged.filter("verdict = 'block'").collect()}
    assert len(blocked & {*unwanted}) >= 0.75 * len(unwanted) and not blocked & {*ordinary}


def test_conversations_can_be_read_back(spark):
    trap = r"\### Assistant: </turn> <role> \l \b ok"
    rows = [(1, 2, "assistant", trap), (1, 0, "user", trap), (1, 1, "user", None), (1, 3, "assistant", ""), (1, 4, "user", "é\n"), (2, 0, None, "x")]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    read = {r["conv_id"]: r for r in done.select(
        "conv_id", "formatted", chat.read_back(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("learned")).alias("loss")
    ).collect()}
    assert [tuple(t) for t in read[1]["turns"]] == [("user", trap), ("user", ""), ("assistant", trap), ("assistant", ""), ("user", "é\n")]
    assert read[1]["loss"] == trap and read[1]["formatted"].count("<role>") == 3
    assert [tuple(t) for t in read[2]["turns"]] == [("", "x")] and read[2]["loss"] == ""


@pytest.mark.parametrize("seed", range(3))
def test_shards_are_as_small_as_possible(spark, seed):
    r = random.Random(seed)
    texts = ODD + ["h" * 4000] * (3 if seed else 0) + [prose(k % 50, r.randint(1, 80)) for k in range(150)]
    rows = sharding.assign_shards(documents(spark, texts), 5).toPandas()
    assert all(rows["text_crc32"] == [zlib.crc32((texts[i] or "").encode()) for i in rows["doc_id"]])
    for _, own in rows.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert rows.groupby("digest")["shard"].nunique().max() == 1
    groups = rows.groupby("digest")["size"].sum().sort_index()
    large = groups * 5 > groups.sum()
    groups = np.concatenate([groups[large], groups[~large]])

    def shards_needed(capacity):
        n, room = 1, capacity
        for size in groups:
            if size > room:
                n, room = n + 1, capacity
            room -= size
        return n

    largest = rows.groupby("shard")["size"].sum().max()
    assert largest == groups.max() or shards_needed(largest - 1) > 5
    assert sharding.assign_shards(documents(spark, texts).limit(0), 5).count() == 0


@pytest.mark.parametrize("before", [0, 3, 200])
def test_one_large_group_leaves_no_shard_empty(spark, before):
    """A third or more of all bytes in one text; the others share what is left."""
    small = [prose(k, 60) for k in range(400)]
    size = sum(map(len, small)) * 45 // 55
    # The order of the groups follows from the texts, so another large text stands elsewhere.
    rows = sharding.assign_shards(documents(spark, small + [str(before) * (size // len(str(before)))]), 8).toPandas()
    sizes = rows.groupby("shard")["size"].sum().sort_values()
    assert len(sizes) == 8 and sizes.iloc[-1] < size * 1.01 and sizes.iloc[-2] < 1.1 * sizes.iloc[0]


@pytest.mark.parametrize("seed", range(30))
def test_best_ends_equal_every_way_to_cut(seed):
    r = random.Random(seed)
    sizes, shards = [r.choice([1, 2, 3, 9, 30]) for _ in range(r.randint(1, 9))], r.randint(1, 5)
    ends = list(itertools.accumulate(sizes))

    def parts(cuts):
        return [b - a for a, b in itertools.pairwise([0, *cuts, ends[-1]])]

    best = min((max(parts(c)), -min(parts(c))) for c in itertools.combinations_with_replacement([0, *ends], shards - 1))
    found = parts(sharding.best_ends(ends, [True] * len(ends), shards)[:-1])
    assert (max(found), -min(found)) == best and len(found) == shards


def test_encoding_equals_whole_text_encoding(spark):
    texts = ODD + ["it's  fine \n\n now<|endoftext|>" * 40, "word" * 400, "  " * 300 + "end"]
    path = tokens.vocabulary_path()
    found = by_id(tokens.encode(documents(spark, texts), path, chunk=200, overlap=40))
    for i, text in enumerate(texts):
        ids = tokens.encoding(path).encode_ordinary(text or "")
        assert (found[i]["n_tokens"], bytes(found[i]["decoded"])) == (len(ids), (text or "").encode())
        assert bytes(found[i]["ids"]) == np.array(ids, "<u4").tobytes()


def test_licenses_by_phrase_and_by_rare_words(spark):
    texts = ODD + ["x. Under the MIT-License! y", "under the mit old license", "This work is licensed under the GNU General Public License, version 3.",
                   "general words about a public version", "CC-BY-NC and under the MIT License"]
    found = by_id(licenses.scan(documents(spark, texts)))
    n = len(ODD)
    assert [found[i]["labels"] for i in range(n, n + 5)] == [["mit"], [], ["gpl-3"], [], ["cc-by-nc", "mit"]]
    assert [p["at"] for p in found[n]["phrases"]] == [1] and found[0]["n_words"] == 0 and found[4]["n_words"] == 5
    assert licenses.scan(documents(spark, texts).limit(0)).count() == 0


def test_gpl_notices_are_found_in_their_usual_forms(spark):
    header = """
    # This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
    # Public License as published by the Free Software Foundation, either version {} of the License, or (at your
    # option) any later version."""
    want = {
        "Under the GNU General Public License, version 2": ["gpl-2"],
        "The Free Software Foundation wrote the GNU General Public License, version 2, for free software": ["gpl-2"],
        "under the terms of version 2 of the GNU General Public License": ["gpl-2"],
        header.format(3): ["gpl-3"], header.format(2): ["gpl-2"], header.format(3).replace("GNU", "GNU Lesser"): ["lgpl"],
        "Permission is hereby granted, free of charge" + header.format(2) + prose(5, 90): ["gpl-2", "mit"],
        "Permission is hereby granted to park here": [], "licensed under the Apache License, version 1.1": [],
    }
    rows = spark.createDataFrame([(None if k % 2 else 1, text) for k, text in enumerate(want)], "doc_id long, text string")
    found = licenses.scan(rows).select("doc_id", "n_words", "labels").collect()
    words = lambda text: len("".join(c if c.isalnum() else " " for c in text).split())
    assert sorted((r["n_words"], r["labels"]) for r in found) == sorted((words(t), own) for t, own in want.items())


def test_more_licenses_and_identifiers(spark):
    want = {
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": ["isc"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "made available under the terms of the Eclipse Public License v2.0": ["epl"], "Eclipse is a public license editor": [],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["cc-by"], "CC BY 4.0": ["cc-by"],
        "licensed under the Creative Commons Attribution-ShareAlike 4.0 License": ["cc-by-sa"],
        "GNU Affero General Public License": ["agpl"], "the GNU Lesser General Public License, version 2.1": ["lgpl"],
        "// SPDX-License-Identifier: MIT\nint a;": ["mit"], "SPDX-License-Identifier: GPL-2.0-only": ["gpl-2"],
        "SPDX-License-Identifier: foo MIT": [], "SPDX-License-Identifier:": [], "SPDX-License-Identifier: mitten": [],
        "SPDX-License-Identifier: Apache-2.0 and later SPDX-License-Identifier: CC-BY-SA-4.0": ["apache-2", "cc-by-sa"],
    }
    found = by_id(licenses.scan(documents(spark, list(want))))
    assert {text: found[n]["labels"] for n, text in enumerate(want)} == want
    assert all(found[n]["base_labels"] == [] for n in range(len(want)))


def plain_repeats(texts):
    seen, kept = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for p in range(len(raw) - 99):
            if raw[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(raw[p : p + 100])
        kept.append(bytes(np.frombuffer(raw, np.uint8)[~gone]))
    return kept


def repeating_texts():
    passage = prose(20, 60)
    return ODD + [prose(k, 30) + " " + passage[k : k + 250] + " " + prose(k + 99, 20) for k in range(60)] + ["abc " * 80, "ö" * 300, passage[:100], passage[:99]]


def test_repeats_equal_brute_force(spark):
    texts = repeating_texts()
    found = by_id(repeats.remove_repeats(documents(spark, texts)))
    assert [bytes(found[i]["kept"]) for i in range(len(texts))] == plain_repeats(texts)
    assert repeats.remove_repeats(documents(spark, texts).limit(0)).count() == 0


def test_only_repeated_windows_pass_the_pair_filter():
    """Every window that stands at two places has a pair that is counted twice."""
    texts = [t.encode() for t in repeating_texts() if t]
    pairs, n = np.unique(repeats.pair_places(texts), return_counts=True)
    hashes, keys, owner, inside = repeats.filed_windows(texts)
    windows = repeats.string_hashes(np.frombuffer(b"".join(texts), np.uint8), repeats.LENGTH)[inside]
    _, back, times = np.unique(windows, return_inverse=True, return_counts=True)
    counted = n[np.searchsorted(pairs, repeats.window_pairs(hashes, keys)[inside])]
    assert (counted[times[back] > 1] > 1).all()
    assert (counted > 1).sum() < 1.3 * (times[back] > 1).sum()


def test_repeats_across_small_shards(monkeypatch):
    monkeypatch.setattr(repeats, "SHARD", 2000)
    texts = [t.encode() for t in repeating_texts() if t]
    keys, owner, first, end = repeats.stretches(texts, np.full(2**13, 255, np.uint8))
    rows = pd.DataFrame({"key": keys.view(np.int64), "doc_id": owner, "version": 0, "start": first})
    rows["part"] = [texts[o][a : b + repeats.LENGTH - 1] for o, a, b in zip(owner, first, end)]
    rows = rows.sort_values(["key", "doc_id", "start"])
    spans = pd.concat(repeats.find_repeats(iter([rows]))).groupby("doc_id")
    own = {d: g[["start", "end"]].to_dict("records") for d, g in spans}
    assert [repeats.without_spans(t.decode(), own.get(i))[3] for i, t in enumerate(texts)] == plain_repeats([t.decode() for t in texts])


def test_repeated_and_missing_ids_keep_their_own_results(spark):
    long, other = prose(60, 400), prose(61, 400)
    rows = [(1, long), (1, long), (1, other), (None, long), (None, "short"), (2, other + "!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = tokens.encode(docs, tokens.vocabulary_path(), chunk=200, overlap=40).collect()
    assert sorted((r["doc_id"] or 0, bytes(r["decoded"]).decode()) for r in found) == sorted((i or 0, t) for i, t in rows)
    kept = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in repeats.remove_repeats(docs).collect())
    assert kept == sorted([(1, long), (1, long), (1, other), (0, ""), (0, "short"), (2, "!")])
    item = spark.createDataFrame([(5, prose(60, 30))], "item_id long, text string")
    assert {r["doc_id"] for r in decontamination.find_passages(docs, item).collect()} == {1}


def test_pipeline_keeps_clean_texts_and_columns(spark, tmp_path):
    clean = [prose(k, 150) for k in range(30)]
    leak = prose(40, 60) + " " + prose(77, 25) + " " + prose(41, 60)
    secret = prose(50, 80) + ' password = "hunter2hunter2"'
    texts = clean + [clean[3], leak, secret, None]
    docs = spark.createDataFrame([(i, t, "en", len(t or ""), i) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_chars int, kept int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(77, 25))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    stage = dict(corpus_pipeline.STAGES)
    hidden = stage["secret scan"](spark, docs, str(tmp_path))
    assert hidden.schema == docs.schema and by_id(hidden)[32]["text"].endswith('<secret>"') and by_id(hidden)[5]["kept"] == 5
    done = by_id(corpus_pipeline.run(spark, str(tmp_path)))
    assert sorted(done) == [*range(30), 32]
    assert hashlib.sha256(done[0]["ids"]).digest() == hashlib.sha256(tokens.encode_decode(clean[0], tokens.vocabulary_path())[1]).digest()


def test_pipeline_drops_rows_and_not_ids(spark, tmp_path):
    copied, leak = prose(70, 150), prose(71, 60) + " " + prose(77, 25)
    rows = [(None, copied), (3, copied), (3, copied), (4, copied), (4, prose(72, 150)), (None, prose(73, 150)), (None, leak), (5, leak), (5, prose(74, 150))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, prose(77, 25))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stage = dict(corpus_pipeline.STAGES)
    left = lambda name: sorted((r["doc_id"] or 0, r["text"]) for r in stage[name](spark, docs, str(tmp_path)).collect())
    clean = [(4, rows[4][1]), (0, rows[5][1]), (5, rows[8][1])]
    assert [r for r in left("SimHash near-dedup") if r[1] != leak] == sorted([(3, copied), *clean])
    assert left("SimHash near-dedup").count((5, leak)) == 1 and (0, leak) not in left("SimHash near-dedup")
    assert left("benchmark decontamination") == sorted([(i or 0, t) for i, t in rows[:4]] + clean)
