"""Languages, benchmark items, quality, licences, transcripts and shards on small made-up rows."""

import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import pandas as pd
import pyarrow as pa
import pytest
from conftest import prose
from pyspark.sql import functions as F

from riskforge.llm import decontaminate, language, licences, quality, sharding, transcripts


def test_languages_of_held_out_texts(odd_docs):
    docs = odd_docs.withColumn("held_out", language.held_out(F.col("doc_id")))
    model = language.fit_language_model(docs.filter("not held_out and doc_id < 400"))
    rows = language.label_languages(docs, model).collect()
    assert len(rows) == docs.count()
    clear = [r for r in rows if r["held_out"] and r["doc_id"] < 120]
    assert sum(r["lang"] == r["lang_pred"] for r in clear) >= 0.95 * len(clear)
    by_id = {r["doc_id"]: r for r in rows}
    assert {by_id[k]["lang_pred"] for k in (400, 401, 402, 403)} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_language_changes_within_a_text(spark):
    rng = random.Random(1)
    model = language.fit_field([prose(rng, x, 100) for x in ("en", "de") * 50], ["en", "de"] * 50)
    mixed = prose(rng, "en", 40) + " " + prose(rng, "de", 40)
    row = language.label_languages(spark.createDataFrame([(mixed,)], "text string"), model).first()
    assert [r["lang"] for r in row["runs"]] == ["en", "de"] and abs(row["runs"][1]["first_word"] - 40) <= 2


def test_nothing_learned_from_no_labels(no_docs, odd_docs):
    model = language.fit_language_model(no_docs)
    assert {r["lang_pred"] for r in language.label_languages(odd_docs, model).collect()} == {"und"}


def test_edited_benchmark_items_are_found(spark, odd_docs):
    rng = random.Random(8)
    items = [(i, " ".join(f"{rng.choice('bcdfg')}{rng.randrange(10**5)}" for _ in range(n)))
             for i, n in enumerate([6, 15, 30, 60, 200])] + [(90, None), (91, ""), (92, "the of")]
    docs, want = [], set()
    for i, text in items[:5]:
        for share in (0, 0.1, 0.2):
            words = text.split()
            for _ in range(min(int(share * len(words)), (len(words) - 3) // 3)):
                words[rng.randrange(len(words))] = "edited"
            docs.append((len(docs), prose(rng, "fr", 50) + " " + " ".join(words).upper() + "! " + prose(rng, "fr", 9)))
            want.add((docs[-1][0], i))
    docs.append((99, " ".join(items[3][1].split()[:30])))  # half an item isn't the item
    table, given = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string")
    for size in (1 << 20, 50):  # one block of items, and several
        found = decontaminate.find_items(table, given, block_bytes=size).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == want
    # The item of two words is found where it stands as it is, the others nowhere.
    holds = odd_docs.filter(r"lower(text) rlike '(^|[^\\p{L}0-9])the[^\\p{L}0-9]+of($|[^\\p{L}0-9])'").count()
    assert [r["item_id"] for r in decontaminate.find_items(odd_docs, given).collect()] == [92] * holds
    assert decontaminate.find_items(odd_docs, given.filter("1 = 0")).count() == 0


def test_long_items_after_many_short_ones_get_their_walks():
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for n in [16] * 600 + [600] * 3]
    short = decontaminate.ItemIndex(texts[:600], 0.8, 0.99).repeats
    assert decontaminate.ItemIndex(texts, 0.8, 0.99).repeats > 2 * short


def counts_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_brute_force(spark, odd_docs):
    more = spark.createDataFrame([(900, "a b c d e f g h\n" * 3 + "\n\n x#|", None, None, None)], odd_docs.schema)
    docs = odd_docs.union(more)
    got = quality.rule_counts(docs).collect()
    assert Counter(tuple(r) for r in got) == Counter((r["doc_id"], *counts_by_hand(r["text"])) for r in docs.collect())


def test_anomalies_go_and_good_rows_stay(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, "en", 100)) for i in range(300)]
    rows += [(1000 + i, re.sub(r"(\w) ", r"\1### ", prose(rng, "en", 100))) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 1000)) for k, _ in rows if k % 2], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(docs, labels).collect()}
    assert sum(kept[k] for k in kept if k < 1000) >= 290 and sum(kept[k] for k in kept if k >= 1000) <= 3
    assert all(r["kept"] for r in quality.judge_quality(docs, labels.filter("1 = 0")).collect())
    assert quality.judge_quality(docs.filter("1 = 0"), labels).count() == 0


def test_licences_are_found_and_inherited(spark):
    files = [(1, "a/LICENSE", "Some words.\nReleased under the MIT License.\n"), (2, "a/b/c/x.py", "print()"),
             (3, "a/b/y.py", "# Licensed under the Apache License, Version 2.0."), (4, "z.py", "nothing"),
             (5, "a/b/COPYING.txt", licences.NOTICES[-1][1]), (6, "ab/x.py", None), (7, None, "free"), (8, "a/w", "")]
    rows = licences.scan_licences(spark.createDataFrame(files, "doc_id int, path string, text string")).collect()
    assert {r["doc_id"]: (r["licence"], r["basis"]) for r in rows} == {
        1: ("MIT", "own"), 2: ("CC-BY-SA-4.0", "inherited"), 3: ("Apache-2.0", "own"), 4: (None, None),
        5: ("CC-BY-SA-4.0", "own"), 6: (None, None), 7: (None, None), 8: ("MIT", "inherited")}


def test_files_named_after_their_licence(spark):
    """A made-up tree with two licences and a program that is named like a licence file."""
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = [(1, "a/LICENSE-MIT", mit), (2, "a/LICENSE-APACHE", apache), (3, "a/src/x.rs", ""), (4, "b/MIT-LICENSE.txt", mit),
             (5, "b/x.rb", ""), (6, "c/UNLICENSE", licences.TEXTS[10][1]), (7, "c/x.c", ""), (8, "d/license_check.py", mit), (9, "d/y.py", ""),
             (10, "e/LICENSE_1_0.txt", "Distributed under the Boost Software License, Version 1.0."), (11, "e/x.hpp", "")]
    rows = licences.scan_licences(spark.createDataFrame(files, "doc_id int, path string, text string")).collect()
    found = {r["doc_id"]: r["licence"] for r in rows if r["basis"] != "own"}
    assert found == {3: "Apache-2.0", 5: "MIT", 7: "Unlicense", 9: None, 11: "BSL-1.0"}
    assert licences.scan_licences(spark.createDataFrame([], "doc_id int, path string, text string")).count() == 0


def test_forest_splits_over_the_range_of_all_rows(spark, monkeypatch):
    """One made-up document of glued words lies outside what a small sample shows."""
    rng, ranges, forest = random.Random(3), [], quality.IsolationForest
    rows = [(i, prose(rng, "en", 100)) for i in range(200)] + [(200, " ".join("glued" * 40 + str(i) for i in range(30)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(quality, "IsolationForest", lambda x, low, high: ranges.append((low, high)) or forest(x, low, high))
    quality.judge_quality(docs, docs.selectExpr("doc_id", "1 as quality"))
    every = quality.features(pd.DataFrame(quality.count_rules(pa.array([x for _, x in rows]))))
    assert (ranges[0][0] == every.min(axis=0)).all() and (ranges[0][1] == every.max(axis=0)).all()


def test_forest_and_threshold_learn_from_every_labelled_row(spark, monkeypatch):
    """Made-up prose, of which every row is labelled good or bad."""
    rng, fitted, tried = random.Random(4), [], []
    docs = spark.createDataFrame([(i, prose(rng, "en", 40)) for i in range(150)], "doc_id long, text string").repartition(4)
    learn, choose = quality.IsolationForest.fit, quality.best_threshold
    monkeypatch.setattr(quality.IsolationForest, "fit", lambda self, counts: fitted.append(counts) or learn(self, counts))
    monkeypatch.setattr(quality, "best_threshold", lambda s, good, bad, k: tried.append((good.sum(), bad.sum())) or choose(s, good, bad, k))
    quality.judge_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 3 > 0) as quality"))
    assert (fitted[0].sum(axis=1) == 100).all() and tried == [(100, 50)]


def wrapped(text, mark="", width=60):
    return "\n".join(mark + line for line in textwrap.wrap(text, width))


def test_licences_in_wrapped_texts(spark):
    """Made-up files: whole licence texts with a title and a holder, and the same as comments above code."""
    texts = dict(reversed(licences.TEXTS))
    code = "\n\nimport os\n\n" + "def walk(tree):\n    return os.listdir(tree)\n" * 40
    files, want = [], {}
    for i, (name, text) in enumerate(texts.items()):
        for k, mark in enumerate(["", "# ", " * ", "REM "]):
            files.append((4 * i + k, f"{i}/{'x.py' if mark else 'LICENSE'}",
                          f"{mark}Copyright (c) 2020 Jane Doe\n{mark}\n" + wrapped(text, mark) + code * bool(mark)))
            want[4 * i + k] = (name, "own")
        files.append((1000 + i, f"{i}/src/y.py", code))
        want[1000 + i] = (name, "inherited")
    rows = licences.scan_licences(spark.createDataFrame(files, "doc_id int, path string, text string")).collect()
    assert {r["doc_id"]: (r["licence"], r["basis"]) for r in rows} == want


def test_versions_tell_licences_apart():
    """Made-up notices, most of which differ in a word or a number."""
    notices = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 7.": None,
        "Distributed under the GNU Lesser General Public License v2.1": "LGPL-2.1",
        "Available under the GNU Affero General Public License, version 3": "AGPL-3.0",
        "under the terms of the Mozilla Public License, v. 2.0": "MPL-2.0", "SPDX-License-Identifier: ISC": "ISC",
        "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0", "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0", "He was at MIT.": None}
    own = licences.Notices(licences.NOTICES)
    found = own.best(*licences._words(pa.array(list(notices))), 0.75)
    assert [own.names[found[i][0]] if i in found else None for i in range(len(notices))] == list(notices.values())


def test_licence_of_a_file_does_not_depend_on_other_files(spark):
    """A made-up notice, alone and among many files most of which have the same licence."""
    file = (0, "x.py", "Copyright 2020 Jane Doe. Licensed under the MIT License.")
    others = [(i, f"{i}.py", file[2] if i % 3 else f"file number {i}") for i in range(1, 300)]
    alone, among = (licences.scan_licences(spark.createDataFrame(files, "doc_id int, path string, text string"))
                    .filter("doc_id = 0").first() for files in ([file], [file, *others]))
    assert alone == among and alone["licence"] == "MIT"


@pytest.mark.parametrize("piece", [256, 2])
def test_roles_are_recovered(spark, monkeypatch, piece):
    """Made-up chats: half of the messages name their speaker."""
    rng, rows = random.Random(6), []
    for chat in range(60):
        for turn in range(rng.randrange(1, 9)):
            role = ["user", "assistant"][turn % 2]
            text = prose(rng, "en", 30 if turn % 2 else 6) + ("" if turn % 2 else "?")
            rows.append((chat, turn, role, text, rng.choice(["", f"{role.title()}: "]) + text))
    talks = spark.createDataFrame(rows, "conv_id int, turn int, role string, said string, text string")
    model = transcripts.fit_speakers(talks.filter("conv_id < 40"))
    monkeypatch.setattr(transcripts, "PIECE", piece)
    got = {(r["conv_id"], r["first_message"]): (r["role"], r["text"])
           for r in transcripts.parse_transcripts(talks, model).collect()}
    right = [got.get((c, t)) == (role, said) for c, t, role, said, _ in rows if c >= 40]
    assert sum(right) >= 0.95 * len(right)
    odd = spark.createDataFrame([(None, None, None), (1, None, "User: hi"), (2, 0, None), (2, 0, "")],
                                "conv_id int, turn int, text string")
    assert {r["conv_id"] for r in transcripts.parse_transcripts(odd, model).collect()} == {None, 1, 2}
    assert transcripts.parse_transcripts(odd.filter("1 = 0"), model).count() == 0


def test_shards_are_even_and_keep_groups(odd_docs, no_docs):
    rows = sharding.assign_shards(odd_docs, shards=4).collect()
    texts = defaultdict(set)
    slots, load = defaultdict(list), Counter()
    for r in rows:
        texts[r["text_crc32"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        load[r["shard"]] += r["size"]
    assert all(len(x) == 1 for x in texts.values())
    largest = max(sum(r["size"] for r in rows if r["text_crc32"] == x) for x in texts)
    assert max(load.values()) - min(load.values()) <= largest
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter(
        (d["doc_id"], len((d["text"] or "").encode()) + 1, zlib.crc32((d["text"] or "").encode())) for d in odd_docs.collect())
    assert sharding.assign_shards(no_docs).count() == 0


def test_largest_go_first_to_the_least_loaded():
    placed = sharding.least_loaded([(7, "a"), (6, "b"), (5, "c"), (4, "d"), (3, "e")], 2)
    assert placed == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 0}
