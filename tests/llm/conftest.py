"""Small made-up documents for the corpus operators, odd rows among them."""

import random

import pytest

WORDS = {
    "en": "the of and house river green walk under bright table morning letter window garden stone".split(),
    "fr": "le la des maison rivière vert marche sous clair matin lettre fenêtre jardin pierre été".split(),
    "de": "der die und häuser fluss grün gehen unter hell tisch morgen brief fenster garten stein".split(),
}


def prose(rng: random.Random, lang: str, n: int) -> str:
    """Invented words of a language, with some sentences and lines."""
    out = []
    for i in range(n):
        word = rng.choice(WORDS[lang]) + rng.choice(["", "", rng.choice(WORDS[lang])])
        out.append(word + rng.choice(["", "", "", ".", ",", "\n"]))
    return " ".join(out)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, empty and long texts, repeated rows, copies and near copies."""
    rng = random.Random(4)
    rows = [(i, prose(rng, lang, rng.randrange(1, 200)), lang) for i, lang in
            enumerate(["en", "fr", "de"] * 40)]
    shared = prose(rng, "en", 70)
    rows += [(200 + i, prose(rng, "en", 20) + " " + shared + " " + prose(rng, "fr", 15), "en") for i in range(12)]
    near = prose(rng, "de", 150).split(" ")
    for i in range(12):
        words = list(near)
        words[rng.randrange(150)] = f"edit{i}"
        rows.append((300 + i, " ".join(words), "de"))
    rows += [(400, None, None), (401, "", "en"), (402, " \n\t ", None), (403, "123 456", "fr"), (404, "a" * 5000, "en"),
             (405, "ab" * 700, "en"), (406, " \x1c x y  \r\n<|endoftext|> İΣ é", "en"),
             (407, prose(rng, "fr", 20_000), "fr"), (None, shared, "en"), (None, None, None), rows[3], rows[3]]
    rows += [(500 + i, rows[5][1], "de") for i in range(20)]
    return spark.createDataFrame(
        [(k, x, lang, "s", "clash") for k, x, lang in rows],
        "doc_id long, text string, lang string, source string, kept string").repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("1 = 0")
