"""The stages of the corpus pipeline on odd rows, and what they must not lose."""

import base64
import random

import corpus_pipeline
import pytest
from conftest import prose
from pyspark.sql import functions as F

from riskforge.llm import bpe, decontaminate, jobs, language
from riskforge.llm.repeated_text import whole_characters


def test_split_characters_go(spark):
    rows = spark.createDataFrame([("é".encode()[:1] + b"ab" + "ü".encode(),), (None,), (b"",)], "kept binary")
    assert [r[0] for r in rows.select(whole_characters(F.col("kept"))).collect()] == ["abü", None, ""]


@pytest.fixture(scope="module")
def items_dir(spark, tmp_path_factory):
    """A made-up benchmark and a vocabulary of single bytes."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, "seven invented words that nobody else wrote"), (2, "the of"), (3, None)], "item_id int, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")
    with open(f"{folder}/bytes.tiktoken", "w") as file:
        file.writelines(f"{base64.b64encode(bytes([i])).decode()} {i}\n" for i in range(256))
    return folder


@pytest.fixture
def documents(spark, odd_docs):
    own = spark.createDataFrame([(900, "x y seven invented words that nobody else wrote z", "en", "s", "clash")], odd_docs.schema)
    return odd_docs.union(own).withColumn("n_chars", F.length("text").cast("long"))


def test_every_stage_keeps_clean_documents(spark, documents, items_dir, monkeypatch):
    monkeypatch.setattr(jobs, "tokenizer_file", lambda name: f"{items_dir}/bytes.tiktoken")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, documents, items_dir)
        kept[name] = [r["doc_id"] for r in rows.select("doc_id").collect()]
        if name != "tokens":
            assert rows.columns == documents.columns
        assert stage(spark, documents.filter("1 = 0"), items_dir).count() == 0
    everything = {r["doc_id"] for r in documents.select("doc_id").collect()}
    assert {400, 401, 402, 403} & set(kept["languages"]) == set() and {3, 407, 900} <= set(kept["languages"])
    copies = {*range(301, 312), *range(500, 520)}
    assert copies & set(kept["near copies"]) == set() and {3, 5, 300, 401, 900} <= set(kept["near copies"])
    assert {401, 900} <= set(kept["repeated passages"])
    assert set(kept["benchmark items"]) == everything - {900}
    assert len(kept["tokens"]) == documents.count()


def test_documents_stay_if_no_language_is_known(spark, documents, items_dir):
    rows = corpus_pipeline.keep_known_languages(spark, documents.withColumn("lang", F.lit(None).cast("string")), items_dir)
    assert rows.count() == documents.filter(F.col("text").rlike(r"\p{L}")).count() > 100


def test_short_and_unspaced_items_are_found(spark):
    chinese = "人工智能模型不应该见过这些测试题目"  # made up for the test
    items = [(1, "Zebra quilts hum"), (2, chinese), (3, "42"), (4, "!?")]
    texts = [(10, "so zebra, quilts hum."), (11, "前面的文字" + chinese + "后面的文字"), (12, "前面" + chinese.replace("智", "制") + "后面"),
             (13, "142 zebra quilts"), (14, "the answer is 42"), (15, "hum"), (16, "quilts hum zebra")]
    found = decontaminate.find_items(spark.createDataFrame(texts, "doc_id int, text string"),
                                     spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["n_edits"]) for r in found} == {(10, 1, 0), (11, 2, 0), (12, 2, 1), (14, 3, 0)}


def test_long_item_costs_short_ones_nothing():
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for n in [16] * 300 + [5000]]
    short, both = (decontaminate.ItemIndex(x, 0.8, 0.99) for x in (texts[:300], texts))
    assert both.groups[4][0] == short.groups[4][0] < both.groups[12][0]


def test_language_of_copied_texts_is_learned(spark):
    rng = random.Random(6)
    rows = [(prose(rng, "fr", 60), "fr") for _ in range(30)] * 100 + [(prose(rng, "en", 60), "en") for _ in range(60)]
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"), texts=60)
    asked = spark.createDataFrame([(prose(rng, "fr", 40),), (prose(rng, "en", 40),)], "text string")
    assert [r["lang_pred"] for r in language.label_languages(asked, model).collect()] == ["fr", "en"]


def test_piece_with_a_token_that_merges_never_reach():
    ranks = {bytes([i]): i for i in range(256)} | {b"abc": 256}
    assert bpe.PrefixEncoder(ranks).encode(b"abc") == [256]


def test_words_of_mixed_texts_count_for_their_language(spark):
    rng = random.Random(8)
    model = language.fit_language_model(spark.createDataFrame(
        [(prose(rng, lang, 60), lang) for lang in ("en", "fr") for _ in range(60)], "text string, lang string"))
    rows = [("a", prose(rng, "en", 300) + " " + prose(rng, "fr", 100)), ("a", None), ("b", prose(rng, "fr", 50)), ("b", "12 34"), (None, "")]
    found = {(r["source"], r["lang"]): r for r in language.language_mix(spark.createDataFrame(rows, "source string, text string"), model).collect()}
    assert found["a", "en"]["share"] == pytest.approx(0.75, abs=0.03) and found["b", "fr"]["share"] > 0.9
    assert sum(r["n_words"] for (source, _), r in found.items() if source == "a") == 400
