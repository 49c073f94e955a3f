"""Phrase mining, the dataset manifest and the Jaccard join against plain versions of themselves."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import root
from starmart.llm import collocations, common, jaccard, manifest

ASCII = str.maketrans(common.UPPER, common.LOWER)


def documents(spark, rows, schema="doc_id long, source string, lang string, n_chars long, text string"):
    return spark.createDataFrame(rows, schema)


# --- phrases ------------------------------------------------------------------------------


def plain_collocations(rows, least, most):
    """Every phrase in a dictionary."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII)):
            w = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(w[i : i + size]) for i in range(len(w) - size + 1))
    found = {}
    for lang, f in counts.items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            cuts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            inside = (q for q in candidates if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if not any(100 * candidates[q] >= 80 * a for q in inside):
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1):
            found[lang, rank] = (p.decode(), -a, left, right, n, -score)
    return found


def texts_for_phrases():
    words = "new york city of the light rail and United states été".split()
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(words, 40, p=[.2, .15, .05, .1, .15, .05, .05, .1, .05, .05, .05])) for _ in range(60)]
    texts = [re.sub(" of ", ". of\t", t) for t in texts]
    return [("en", t) for t in texts[:40]] + [("fr", t) for t in texts[40:]] + [
        (None, "a b c " * 50), (None, None), ("en", ""), ("de", "aha aha aha aha aha aha"), ("en", texts[0]), ("fr", "x" * 5000 + ",,;\n")]


@pytest.mark.parametrize("most", [4, 2000])
def test_phrases_equal_a_dictionary_of_all_phrases(spark, most):
    rows = texts_for_phrases()
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, text string").repartition(5), 5, most).collect()
    assert {(r.lang, r["rank"]): tuple(r)[2:] for r in found} == plain_collocations(rows, 5, most)


def test_phrases_with_a_vocabulary_in_slices(spark, monkeypatch):
    monkeypatch.setattr(collocations, "KNOWN", 4)
    rows = texts_for_phrases()
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, text string"), 5).collect()
    assert {(r.lang, r["rank"]): tuple(r)[2:] for r in found} == plain_collocations(rows, 5, 2000)


def test_packed_phrases_can_be_read_back():
    ids = np.random.default_rng(1).integers(1, 2**32, 1000).astype(np.uint64)
    front, back = collocations.unpermuted(*collocations.packed(ids, 4))
    assert (front == (ids[:-3] << np.uint64(32) | ids[1:-2])).all() and (back == (ids[2:-1] << np.uint64(32) | ids[3:])).all()


def test_merged_filters_keep_phrases_apart_that_agree_in_one_half():
    high, low = np.array([7, 7, 7, 1], np.uint64), np.array([2, 1, 2, 2], np.uint64)
    found = collocations.merged(high, low, np.array([1, 1, 1, 5]))
    assert [x.tolist() for x in found] == [[1, 7, 7], [2, 1, 2], [5, 1, 2]]


def test_phrase_report_over_the_documents(spark):
    rows = spark.read.parquet(root("sf0.001") + "/documents.parquet").select("lang", "text").collect()
    found = collocations.collocation_report(spark, root("sf0.001")).collect()
    assert {(r.lang, r["rank"]): tuple(r)[2:] for r in found} == plain_collocations(rows, 30, 2000)


# --- manifest -----------------------------------------------------------------------------


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def encoded(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(nodes):
    """Top and, for each node, the (side, digest) of its partners from the bottom up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            if k ^ 1 < len(nodes):
                paths[leaf].append((k & 1, nodes[k ^ 1]))
            else:
                paths[leaf].append((0, ""))
            at[leaf] = k // 2
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], paths


def plain_manifest(rows):
    languages = defaultdict(list)
    for row in rows:
        languages[row[2]].append((row[0] is not None, row[0], digest(*map(encoded, row)), row))
    order = sorted(languages, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([x[2] for x in sorted(languages[lang], key=lambda x: x[:3])]) for lang in order}
    top, above = plain_tree([trees[lang][0] for lang in order])
    found = []
    for lang, upper in zip(order, above):
        subroot, paths = trees[lang]
        for (_, doc_id, leaf, row), path in zip(sorted(languages[lang], key=lambda x: x[:3]), paths):
            path = path + upper
            seen = leaf
            if doc_id is not None and crc32(str(doc_id).encode()) % 7 == 0 and row[3] is not None:
                seen = digest(*map(encoded, (*row[:3], row[3] + 1, row[4])))
            for left, other in path:
                seen = digest(other, seen) if left else digest(seen, other)
            found.append((doc_id, leaf, subroot, top, digest(*(other for _, other in path)), seen, seen == top))
    return found


@pytest.mark.parametrize("sizes", [(1,), (1, 1), (2, 3), (64, 65), (150, 1, 0, 7)])
def test_manifest_equals_a_plain_tree(spark, tmp_path, sizes):
    languages = ["en", None, "", "é"]
    rows = [(k * 10 + n, None if k % 5 == 0 else "web", languages[n], None if k % 11 == 0 else k, "texté" * (k % 4) if k % 3 else None)
            for n, size in enumerate(sizes) for k in range(size)]
    documents(spark, rows).repartition(3).withColumn("rank", F.lit(3)).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, manifest.manifest_report(spark, str(tmp_path)).collect())) == sorted(plain_manifest(rows))


def test_manifest_of_repeated_rows_missing_ids_and_no_rows(spark, tmp_path):
    rows = [(5, "a", "en", 1, "x")] * 3 + [(None, "a", "en", 1, "y"), (None, None, None, None, None), (5, "b", "en", 1, "x")]
    documents(spark, rows).write.parquet(f"{tmp_path}/some/documents.parquet")
    order = lambda found: sorted(found, key=repr)
    assert order(map(tuple, manifest.manifest_report(spark, f"{tmp_path}/some").collect())) == order(plain_manifest(rows))
    documents(spark, []).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert manifest.manifest_report(spark, f"{tmp_path}/none").collect() == []


# --- Jaccard join -------------------------------------------------------------------------


def plain_components(rows, words=5, share=80):
    """All pairs compared."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII))
        sets.append({" ".join(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    label = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b]):
            label = [label[a] if x == label[b] else x for x in label]
    smallest = {}
    for (doc_id, _), own in zip(rows, label):
        if doc_id is not None:
            smallest[own] = min(doc_id, smallest.get(own, doc_id))
    return sorted(((d, len(s), smallest.get(own)) for (d, _), s, own in zip(rows, sets, label)), key=repr)


def near_copies(seed, groups=12, copies=14):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        text = rng.integers(0, 500, int(rng.integers(3, 120))).astype(str)
        shared = [f"passage{k}" for k in range(30)] if g % 3 == 0 else []
        for _ in range(copies):
            copy = text.copy()
            copy[rng.random(len(copy)) < rng.choice([0, 0.01, 0.03])] = "changed"
            rows.append(" ".join([*shared, *copy]))
    rows += ["", None, "two words", "Two  WORDS", "a b c d e", "a b c d", " \n "]
    return [(int(k), t) for k, t in zip(rng.permutation(len(rows)), rows)]


@pytest.mark.parametrize("tile", [jaccard.TILE, 500])
def test_similar_documents_equal_all_pairs(spark, tile):
    rows = near_copies(3)
    rows += [(None, rows[0][1]), rows[5], (None, "nothing like it at all")]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), tile=tile)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_components(rows)


def test_sets_at_the_very_limit_link(spark):
    words = [f"w{k}" for k in range(40)]  # 36 shingles; the longer text has 45, so 80% exactly
    rows = [(1, " ".join(words)), (2, " ".join(words + [f"x{k}" for k in range(9)])), (3, " ".join(words + [f"y{k}" for k in range(10)]))]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 36, 1), (2, 45, 1), (3, 46, 3)]


def test_similarity_report_over_the_documents(spark):
    rows = [tuple(r) for r in spark.read.parquet(root("sf0.001") + "/documents.parquet").select("doc_id", "text").collect()]
    found = jaccard.similarity_report(spark, root("sf0.001")).collect()
    assert sorted(map(tuple, found), key=repr) == plain_components(rows)


def test_mining_without_documents(spark):
    empty = documents(spark, [])
    assert collocations.collocations(empty).collect() == []
    assert jaccard.similar_documents(empty).collect() == []
