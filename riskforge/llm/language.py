"""Language of every word in mixed-language text, by a linear-chain random field.

Affixes, byte n-grams and the word itself give each language a score; learned
transitions make neighbours agree unless the words say otherwise. Forward and
backward passes turn both into probabilities, for which whole columns of text
are laid out as chains and advanced a word at a time together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskforge.llm.bytetext import (SEPARATORS, layout, mix, prefix_hash, row_of, slices, span_hash,
                                    word_spans)

UNKNOWN = "und"
#: Words in a chain; longer texts are several chains.
CHAIN = 64
_BUCKET_BITS = 18


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray      # feature bucket x language
    transitions: np.ndarray  # language x language, as log weights


def word_features(prefixes: np.ndarray, starts: np.ndarray,
                  ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word number and bucket of every feature: the word, its affixes and its byte trigrams."""
    every = np.arange(len(starts))
    words, hashes = [every], [span_hash(prefixes, starts, ends)]
    length = ends - starts
    for n in (2, 3, 4):
        long = np.flatnonzero(length > n)
        words += [long, long]
        hashes += [span_hash(prefixes, starts[long], starts[long] + n) + np.uint64(2 * n),
                   span_hash(prefixes, ends[long] - n, ends[long]) + np.uint64(2 * n + 1)]
    inner = np.maximum(length - 2, 0)
    word = np.repeat(every, inner)
    at = starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(inner) - inner, inner)
    words.append(word)
    hashes.append(span_hash(prefixes, at, at + 3) + np.uint64(99))
    return np.concatenate(words), (mix(np.concatenate(hashes)) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def _scores(weights: np.ndarray, words: np.ndarray, buckets: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(words, w[buckets], n) for w in weights.T], axis=1)


def posteriors(scores: np.ndarray, valid: np.ndarray,
               transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each label, and of each pair of neighbouring labels summed over all chains.

    ``scores`` is step x chain x label; ``valid`` marks the steps that a chain has.
    """
    steps, chains, labels = scores.shape
    fit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    ahead, back = np.empty_like(fit), np.ones_like(fit)
    ahead[0] = fit[0] / fit[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        a = (ahead[t - 1] @ move) * fit[t]
        ahead[t] = a / a.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        b = (fit[t + 1] * back[t + 1]) @ move.T
        back[t] = np.where(valid[t + 1][:, None], b / b.sum(axis=1, keepdims=True), 1.0)
    both = ahead * back
    both /= both.sum(axis=2, keepdims=True)
    left, right = ahead[:-1], fit[1:] * back[1:]
    weight = np.einsum("tci,ij,tcj->tc", left, move, right, optimize=True)
    weight = np.where(valid[1:], 1 / np.maximum(weight, 1e-300), 0)
    pairs = move * np.einsum("tci,tcj->ij", left * weight[:, :, None], right, optimize=True)
    return both, pairs


def fit_field(texts: list[str], labels: list[str], chains: int = 8000, steps: int = 32,
              epochs: int = 4, seed: int = 3) -> LanguageModel:
    """Train on texts of one language each.

    To learn from them how languages alternate, training chains are joined from
    pieces of 4 to ``steps`` words out of random texts.
    """
    languages = sorted(set(labels))
    column = pa.array(texts, pa.large_string())
    text, offsets = layout(column, lower=True)
    starts, ends, first = word_spans(text, offsets, SEPARATORS)
    prefixes = prefix_hash(text)
    truth = np.array([languages.index(x) for x in labels])[row_of(first)]
    full = np.flatnonzero(np.diff(first) > 0)
    rng = np.random.default_rng(seed)
    by_label = [full[np.array([languages.index(labels[i]) for i in full]) == k] for k in range(len(languages))]
    by_label = [rows for rows in by_label if len(rows)]
    k = len(languages)
    model = LanguageModel(languages, np.zeros((1 << _BUCKET_BITS, k)), np.zeros((k, k)))
    if not by_label:
        return model

    picks = np.zeros((steps, chains), dtype=np.int64)
    for c in range(chains):
        at = 0
        while at < steps:
            rows = by_label[rng.integers(len(by_label))]
            row = rows[rng.integers(len(rows))]
            begin = rng.integers(first[row], first[row + 1])
            n = min(steps - at, first[row + 1] - begin, rng.integers(4, steps + 1))
            picks[at:at + n, c] = np.arange(begin, begin + n)
            at += n
    words, buckets = word_features(prefixes, starts, ends)
    order = np.argsort(words, kind="stable")
    buckets, bound = buckets[order], np.searchsorted(words[order], np.arange(len(starts) + 1))
    seen_w, seen_t = np.full_like(model.weights, 1e-2), np.full((k, k), 1e-2)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(chains), max(1, chains // 250)):
            pick = picks[:, part]
            flat = pick.ravel()
            count = bound[flat + 1] - bound[flat]
            place = np.repeat(np.arange(len(flat)), count)
            used = buckets[np.repeat(bound[flat] - np.cumsum(count) + count, count) + np.arange(count.sum())]
            scores = _scores(model.weights, place, used, len(flat)).reshape(steps, len(part), k)
            label, pairs = posteriors(scores, np.ones(pick.shape, dtype=bool), model.transitions)
            target = np.eye(k)[truth[pick]]
            gap = (target - label).reshape(-1, k)
            seen_pairs = np.einsum("tci,tcj->ij", target[:-1], target[1:])
            slope = np.stack([np.bincount(used, gap[place, i], 1 << _BUCKET_BITS) for i in range(k)], axis=1)
            seen_w += slope ** 2
            model.weights += 0.2 * slope / np.sqrt(seen_w)
            slope_t = seen_pairs - pairs
            seen_t += slope_t ** 2
            model.transitions += 0.2 * slope_t / np.sqrt(seen_t)
    return model


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       texts: int = 4000, chars: int = 1500, seed: int = 3) -> LanguageModel:
    """Fit on about ``texts`` labelled rows, spread evenly over the languages, ``chars`` from each.

    The excerpt starts at a place that depends on the text's hash. Rows without
    text or language are left out; without any row the model knows no language.
    """
    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))
    # Copies of a text are learned from once, so they don't count here either.
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("n")).collect()}
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col("lang") == name, min(1.0, texts / len(counts) / max(n, 1))).otherwise(share)
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    spare = F.greatest(F.length("text") - chars, F.lit(0)) + 1
    excerpt = F.substring(F.col("text"), (F.pmod(F.hash("text"), spare) + 1).cast("int"), F.lit(chars))
    sample = sorted((r["excerpt"], r["lang"]) for r in
                    rows.filter(chance < share).select(excerpt.alias("excerpt"), "lang").distinct().collect())
    return fit_field([x for x, _ in sample], [x for _, x in sample], seed=seed)


def label_texts(column: pa.Array, model: LanguageModel) -> pa.RecordBatch:
    """lang_pred, score and runs for every text of a column."""
    k = len(model.languages)
    text, offsets = layout(column, lower=True)
    starts, ends, first = word_spans(text, offsets, SEPARATORS)
    n = len(offsets) - 1
    letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    rows = row_of(first)
    if k and len(starts):
        prefixes = prefix_hash(text)
        _, one, word = np.unique(span_hash(prefixes, starts, ends), return_index=True, return_inverse=True)
        scores = _scores(model.weights, *word_features(prefixes, starts[one], ends[one]), len(one))
        place = np.arange(len(starts)) - first[rows]
        chains = -(-np.diff(first) // CHAIN)
        chain = (np.cumsum(chains) - chains)[rows] + place // CHAIN
        laid = np.zeros((CHAIN, chains.sum(), k))
        valid = np.zeros(laid.shape[:2], dtype=bool)
        laid[place % CHAIN, chain] = scores[word]
        valid[place % CHAIN, chain] = True
        label = posteriors(laid, valid, model.transitions)[0][place % CHAIN, chain]
        shares = np.stack([np.bincount(rows, label[:, i], n) for i in range(k)], axis=1)
        shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-300)
        best = label.argmax(axis=1)
    else:
        shares, best = np.zeros((n, max(k, 1))), np.zeros(len(starts), dtype=np.int64)
        letters = letters & bool(k)
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    top = np.where(letters, shares.argmax(axis=1), -1)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (best[1:] != best[:-1])
    begin = np.flatnonzero(new & letters[rows])
    runs = pa.StructArray.from_arrays(
        [pa.array((begin - first[rows[begin]]).astype(np.int32)), pa.array(names[best[begin]], pa.string())],
        names=["first_word", "lang"])
    bounds = np.searchsorted(rows[begin], np.arange(n + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(names[top], pa.string()), pa.array(np.where(letters, shares.max(axis=1), 0.0)),
         pa.ListArray.from_arrays(pa.array(bounds), runs)], names=["lang_pred", "score", "runs"])


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score and runs appended, predicted from the text alone.

    ``lang_pred`` holds most of the words and ``score`` is its share of them;
    ``runs`` lists where in the text another language begins, by word number.
    A null text, or one without a letter, is ``und`` with score 0 and no runs.
    Columns of ``docs`` with these three names are replaced.
    """
    kept = [f for f in docs.schema if f.name not in ("lang_pred", "score", "runs")]
    place = [f.name for f in kept].index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches):
        for batch in batches:
            names = [f"c{i}" for i in range(batch.num_columns)]
            batch = pa.RecordBatch.from_arrays(batch.columns, names=names)
            for part in slices([batch], names[place]):
                found = label_texts(part.column(place), shared.value)
                yield pa.RecordBatch.from_arrays([*part.columns, *found.columns],
                                                 names=[f.name for f in schema])

    schema = StructType(kept + StructType.fromDDL(
        "lang_pred string, score double, runs array<struct<first_word:int,lang:string>>").fields)
    return docs.select([f.name for f in kept]).mapInArrow(label, schema)


def language_mix(docs: DataFrame, model: LanguageModel, group: str = "source", text: str = "text") -> DataFrame:
    """Words of each language in every ``group`` of documents, and their share of the group's words.

    Every word counts for the language that it has in its text, so mixed texts
    count for several. Texts without a letter have no language and don't count;
    rows without a group are a group of their own, and repeated rows count each.
    """
    @F.arrow_udf("long")
    def n_words(column: pa.Array) -> pa.Array:
        first = word_spans(*layout(column, lower=True), SEPARATORS)[2]
        return pa.array(np.diff(first).astype(np.int64))

    labelled = label_languages(docs.select(F.col(group).alias("part"), F.col(text).alias("text")), model)
    length = F.expr("transform(runs, (run, i) -> struct(run.lang, coalesce(get(runs, i + 1).first_word, words) - run.first_word as n))")
    words = (labelled.filter(F.size("runs") > 0).withColumn("words", n_words("text")).select("part", F.inline(length))
             .groupBy("part", "lang").agg(F.sum("n").alias("n_words")))
    share = F.col("n_words") / F.sum("n_words").over(Window.partitionBy("part"))  # a row for each language
    return words.select(F.col("part").alias(group), "lang", "n_words", share.alias("share"))


def held_out(key: Column) -> Column:
    """Whether a row is kept from training: its key's checksum leaves 2 on division by 4."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string")), F.lit(4)) == 2, F.lit(False))
