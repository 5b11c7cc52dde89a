"""Vector search, spelling groups and periodic runs against plain versions."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from riskforge.llm.jobs import run_digests
from riskforge.llm.periodic_runs import Grammar, collapse_runs
from riskforge.llm.spellings import group_spellings, last_forms
from riskforge.llm.vector_search import best_matches


def matches_by_hand(rows, k):
    usable = [(i, np.floor(256 * np.array(v, dtype=float))) for i, v in rows
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, q in usable:
        if i % 50 == 0:
            scores = sorted((-int(q @ v), j) for j, v in usable if j != i)[:k]
            out += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(scores)]
    return Counter(out)


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors of five components, many of them equal, and odd ones."""
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.7, 1.0]) for _ in range(5)]) for i in range(400)]
    rows += [(400 + i, [0.7] * 5) for i in range(60)]
    rows += [(500, None), (501, [0.1, None, 1.0, 1.0, 1.0]), (502, [float("nan")] * 5), (550, [float("inf")] * 5),
             (None, [9.0] * 5), (rows[7][0], rows[7][1])]
    return spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, score string").repartition(7)


@pytest.mark.parametrize("k,lists,block_bytes", [(5, 2, 1 << 20), (1, 3, 60), (1000, 1, 1 << 20)])
def test_matches_equal_brute_force(vectors, k, lists, block_bytes):
    found = best_matches(vectors, vectors.filter("vec_id % 50 = 0"), k=k, lists=lists, block_bytes=block_bytes)
    want = matches_by_hand([(r["vec_id"], r["embedding"]) for r in vectors.collect()], k)
    assert Counter(map(tuple, found.collect())) == want


def test_large_components_are_scored_exactly(spark):
    rows = [(0, [6e4, 1.0]), (1, [5e4, 3.0]), (2, [5e4, 3.00390625]), (3, [1e30, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert Counter(map(tuple, best_matches(table, table.filter("vec_id = 0")).collect())) == matches_by_hand(rows[:3], 5)


def test_search_without_rows(vectors):
    none = vectors.filter("1 = 0")
    assert best_matches(none, none).count() == best_matches(vectors, none).count() == best_matches(none, vectors).count() == 0


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_spellings_equal_brute_force(spark, odd_docs):
    # Made-up words over few letters, so that many are near each other.
    rng = random.Random(3)
    words = ["".join(rng.choice("abÉ") for _ in range(rng.randrange(4, 8))) for _ in range(300)]
    texts = [(None, " ".join(rng.choice(words[:rng.randrange(1, 300)]) for _ in range(200)), None, None, None) for _ in range(20)]
    docs = odd_docs.union(spark.createDataFrame(texts, odd_docs.schema))
    lower = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    counts = Counter(lower(w) for r in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", r["text"] or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    met = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(x, key=lambda y: (-counts[y], y)) for w, x in met.items() if x}
    form = {w: x for w, x in best.items() if counts[x] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), n, len(met[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(form) > 50
    assert set(map(tuple, group_spellings(docs).collect())) == want


def test_long_chains_of_forms_lead_to_their_end(spark):
    steps = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(40)], "word string, form string")
    assert {tuple(r) for r in last_forms(steps).collect()} == {(f"w{i}", "w40") for i in range(40)}


def test_spellings_without_rows(no_docs):
    assert group_spellings(no_docs).count() == 0


def runs_by_hand(words, times=4):
    found = {}
    for period in range(1, len(words) // times + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, times * period):
                found.setdefault((start, at + period - start), period)
            at += 1
    return [(start, length, period) for (start, length), period in sorted(found.items())]


def test_runs_equal_brute_force(spark, odd_docs):
    # Made-up texts of repeated phrases over one to three words.
    rng, texts = random.Random(5), []
    for i in range(150):
        words = []
        while len(words) < rng.randrange(1, 90):
            words += [rng.choice("abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 8))] * rng.randrange(1, 8)
        texts.append((1000 + i, rng.choice([" ", "\n ", "\t"]).join(words), None, None, None))
    docs = odd_docs.filter("doc_id is null or doc_id <> 407").union(spark.createDataFrame(texts, odd_docs.schema))
    source = Counter((r["doc_id"], r["text"]) for r in docs.collect())
    want = Counter()
    for (key, text), n in source.items():
        words = [w for w in re.split("[ \t-\r]+", text or "") if w]
        runs = runs_by_hand(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want[key, len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)] += n
    got = collapse_runs(docs).collect()
    assert Counter((r["doc_id"], r["n_words"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in got) == want
    assert {"lang", "source"} <= set(collapse_runs(docs).columns)


def test_digest_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " * 6 + "a b " * 5 + "a"), (2, None)], "doc_id long, text string")
    one, two = sorted(run_digests(docs).collect())
    assert tuple(one)[1:6] == (2, 6, 11, 2, 5500) and tuple(two)[1:6] == (0, None, None, None, None)
    assert two["runs_sha256"] == two["collapsed_sha256"]


def test_runs_without_rows(no_docs):
    assert collapse_runs(no_docs).count() == 0


def test_extensions_equal_word_by_word_comparison():
    rng = np.random.default_rng(1)
    for letters in (1, 2, 5):
        text = rng.integers(0, letters, 300)
        grammar, (a, b) = Grammar(text), rng.integers(0, 301, (2, 500))
        for i, j, on, before in zip(a, b, grammar.extend(a, b), grammar.extend(a, b, back=True)):
            differ = np.flatnonzero(text[i:][:300 - max(i, j)] != text[j:][:300 - max(i, j)])
            assert on == (differ[0] if len(differ) else 300 - max(i, j))
            differ = np.flatnonzero(text[:i][::-1][:min(i, j)] != text[:j][::-1][:min(i, j)])
            assert before == (differ[0] if len(differ) else min(i, j))
