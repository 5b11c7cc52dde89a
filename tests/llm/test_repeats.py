"""Repeated passages and near copies against brute force."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from riskforge.llm import repeated_text
from riskforge.llm.components import connected_components
from riskforge.llm.near_copies import band_shape, near_copies


def cut_by_hand(texts):
    texts = [(x or "").encode() for x in texts]
    seen = Counter(x[i:i + 200] for x in texts for i in range(len(x) - 199))
    out = []
    for x in texts:
        gone = np.zeros(len(x), dtype=bool)
        for i in range(len(x) - 199):
            if seen[x[i:i + 200]] > 1:
                gone[i:i + 200] = True
        out.append(bytes(np.frombuffer(x, np.uint8)[~gone]))
    return out


def check_cut(docs):
    rows = docs.collect()
    want = Counter((r["doc_id"], kept) for r, kept in zip(rows, cut_by_hand([r["text"] for r in rows])))
    got = repeated_text.cut_repeats(docs).collect()
    assert Counter((r["doc_id"], bytes(r["kept"])) for r in got) == want
    assert all(r["n_removed"] == sum(s["end"] - s["start"] for s in r["spans"]) for r in got)


def test_cut_equals_brute_force(odd_docs):
    check_cut(odd_docs)


def test_crowded_buckets_are_refined_through_a_shuffle(odd_docs, monkeypatch):
    monkeypatch.setattr(repeated_text, "CROWD", 3)
    check_cut(odd_docs.filter("doc_id >= 200 or doc_id < 20"))


def test_texts_with_one_hash_stay_apart(odd_docs, monkeypatch):
    monkeypatch.setattr(repeated_text, "first_hash", lambda text: F.length(text).cast("long") % 3)
    check_cut(odd_docs.filter("doc_id is null or doc_id <> 407"))


def test_cut_without_rows(no_docs):
    assert repeated_text.cut_repeats(no_docs).count() == 0


def links_by_hand(rows):
    sets = []
    for r in rows:
        words = [w for w in re.split(r"[\x00-/:-@\[-`{-\x7f]+", (r["text"] or "").lower()) if w]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return [sum(bool(a) and i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets))
            for i, a in enumerate(sets)]


def test_links_equal_brute_force(odd_docs):
    rows = odd_docs.collect()
    want = Counter((r["doc_id"], n) for r, n in zip(rows, links_by_hand(rows)))
    got = near_copies(odd_docs).collect()
    assert Counter((r["doc_id"], r["n_links"]) for r in got) == want
    classes = {r["doc_id"]: r["class_id"] for r in got}
    assert {classes[300 + i] for i in range(12)} == {300}
    assert classes[510] == classes[5] == 5 and classes[401] == 401 and classes[400] == 400


def test_blocks_of_a_bucket_lose_no_link(odd_docs, monkeypatch):
    monkeypatch.setattr("riskforge.llm.near_copies.BLOCK_BYTES", 3000)
    docs = odd_docs.filter("doc_id between 300 and 320")
    assert [r["n_links"] for r in near_copies(docs).collect()] == [11] * 12


def test_near_copies_without_rows(no_docs):
    assert near_copies(no_docs).count() == 0


def test_band_shape_reaches_recall():
    bands, rows = band_shape(0.8, 0.99)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.99


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 130), 100)}
