"""Tests for exchange clustering and scoring on a synthetic language with three parts of speech."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows
from wardcast.llm import exchange_clustering
from wardcast.llm.class_language_model import ClassLanguageModel, ClassModelSettings
from wardcast.llm.exchange_clustering import exchange_gains, log_likelihood
from wardcast.llm.packing import PACKED_CONF
from wardcast.llm.vocabulary import END_TOKEN, endings
from wardcast.session import using_settings
from wardcast.sources import workspace

SENTENCE_PARTS = [
    part.split()
    for part in ("the a this", "cat dog hen fox owl", "sees hears bites likes")
]
SETTINGS = ClassModelSettings(classes=4, sweeps=3, ending_units=8, broadcast_words=20)
FAST_SETTINGS = replace(SETTINGS, sweeps=1, broadcast_words=7)


def generate_sentences(seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(part) for part in SENTENCE_PARTS * rng.randint(1, 8))


TEXTS = [generate_sentences(n) for n in range(200)]


def get_word_classes(model, words):
    word_classes = {END_TOKEN: 0} | dict(model.words.select("token", "class").collect())
    suffix_classes = model.ending_classes[
        endings(pa.array(words), len(model.ending_classes))
    ]
    return [
        word_classes.get(word, fallback)
        for word, fallback in zip(words, suffix_classes)
    ]


def test_exchange_gains_match_recomputed_log_likelihood():
    rng = np.random.default_rng(0)
    units = rng.integers(0, 9, 500)
    classes = rng.integers(0, 4, 9)

    def count_bigrams(assignments):
        table = np.zeros((4, 4))
        np.add.at(table, (assignments[np.roll(units, 1)], assignments[units]), 1)
        return table

    for unit in range(9):
        following, preceding = (np.roll(units, step)[units == unit] for step in (-1, 1))
        after, before = (
            np.bincount(classes[side], minlength=4) for side in (following, preceding)
        )
        self_bigram_count = (following == unit).sum()
        moved = [
            count_bigrams(np.where(np.arange(9) == unit, target, classes))
            for target in range(4)
        ]
        expected = [
            log_likelihood(table) - log_likelihood(count_bigrams(classes))
            for table in moved
        ]
        gains = exchange_gains(
            count_bigrams(classes), classes[unit], after, before, self_bigram_count
        )
        assert gains == pytest.approx(expected, abs=1e-9)


def test_learns_parts_of_speech_and_word_order(spark):
    model = ClassLanguageModel.fit(documents(spark, TEXTS), SETTINGS)
    classes_by_part = [set(get_word_classes(model, part)) for part in SENTENCE_PARTS]
    assert sorted(map(sorted, classes_by_part)) == [[1], [2], [3]]
    assert model.transitions().sum(axis=1) == pytest.approx([1] * 4)
    eval_docs = documents(spark, ["THE owl bites", "bites owl the", "the owl xqzt"])
    fluent, scrambled, gibberish = sorted(model.score(eval_docs).collect())
    assert fluent.base_score == pytest.approx(scrambled.base_score)
    assert fluent.score > fluent.base_score > max(scrambled.score, gibberish.score)


def test_distinguishes_words_with_same_suffix_in_large_vocabulary(spark):
    nouns, verbs = ([f"{part}{n}ing" for n in range(20_000)] for part in "nv")
    texts = [f"the {noun} is {verb}" for noun, verb in zip(nouns, verbs)] * 2
    model = ClassLanguageModel.fit(
        documents(spark, texts), ClassModelSettings(classes=8, sweeps=2)
    )
    grammatical = [
        f"the {noun} is {verb}" for noun, verb in zip(nouns, reversed(verbs))
    ]
    swapped = [f"the {verb} is {noun}" for noun, verb in zip(nouns, reversed(verbs))]
    scores = (
        model.score(documents(spark, grammatical + swapped)).toArrow().sort_by("doc_id")
    )
    fluent, scrambled = scores["score"].to_numpy().reshape(2, -1)
    assert (fluent > scrambled + 1).all()


def test_scores_are_independent_of_sharding_and_broadcast(spark, monkeypatch):
    docs = documents(spark, [generate_prose(n) for n in range(60)])
    broadcast_model = ClassLanguageModel.fit(
        docs, replace(FAST_SETTINGS, broadcast_words=10_000)
    )
    monkeypatch.setattr(exchange_clustering, "_MAX_BROADCAST_UNITS", 0)
    sharded_model = ClassLanguageModel.fit(
        docs.repartition(3), replace(FAST_SETTINGS, shard_units=37)
    )
    assert_same_rows(sharded_model.score(docs), broadcast_model.score(docs))


def test_scores_match_formula_for_broadcast_joined_and_unknown_words(spark):
    training_texts = [*TEXTS, "the lone owl owl"]
    model = ClassLanguageModel.fit(
        documents(spark, training_texts).repartition(3), FAST_SETTINGS
    )
    texts = [*TEXTS[:5], "the unseen dog dog", "", "a lone hen"]
    counts = Counter(
        token for text in training_texts for token in brute_force.tokens(text)
    )
    words = [*counts, "unseen"]
    word_classes = dict(zip(words, get_word_classes(model, words)))
    type_counts = Counter(word_classes[token] for token in counts)
    bigrams = np.zeros((4, 4))
    for tokens in map(brute_force.tokens, training_texts):
        for prev_token, token in zip(["", *tokens], tokens):
            bigrams[word_classes[prev_token], word_classes[token]] += 1

    def compute_probability(prev_token, token):
        row = bigrams[word_classes[prev_token]]
        class_id = word_classes[token]
        size = bigrams[class_id].sum()
        n_successors = max(np.count_nonzero(row), 1)
        transition = (
            row[class_id] + n_successors * (size + 1) / (bigrams.sum() + 4)
        ) / (row.sum() + n_successors)
        oov_weight = (0.75 * type_counts[class_id] + 1) / (
            4 * type_counts[class_id] + 1
        )
        weight = counts[token] - 0.75 if token in counts else oov_weight
        return transition * (weight / (size + 1) if token else 1)

    expected = []
    for tokens in map(brute_force.tokens, texts):
        score = float(
            np.log10(list(map(compute_probability, ["", *tokens], tokens))).sum()
        )
        expected.append((score, 10 ** (-score / len(tokens))))
    assert_same_rows(
        model.score(documents(spark, texts)).select("score", "perplexity"), expected
    )


@pytest.mark.parametrize("trained_on", [0, 4, len(EDGE_CASE_ROWS)])
def test_unigram_stats_match_brute_force_on_edge_cases(spark, trained_on):
    ids, texts, _ = zip(*EDGE_CASE_ROWS)
    model = ClassLanguageModel.fit(documents(spark, texts[:trained_on]), FAST_SETTINGS)
    scores = model.score(make_edge_case_documents(spark)).toArrow()
    expected_stats = brute_force.compute_unigram_stats(texts[:trained_on], texts)
    assert_same_rows(
        scores.select(range(5)), [(n, *row) for n, row in zip(ids, expected_stats)]
    )
    assert all(-np.inf < score < 0 for score in scores["score"].to_pylist())


def test_packed_conf_limits_row_group_and_arrow_batch_sizes(spark, tmp_path):
    def get_batch_sizes(batches):
        yield pa.record_batch({"size": [batch.nbytes for batch in batches]})

    def generate_random_batches(_):
        rng = np.random.default_rng(0)
        yield from (
            pa.record_batch({"packed": [rng.bytes(200_000)]}) for _ in range(200)
        )

    df = spark.range(1, numPartitions=1).mapInArrow(
        generate_random_batches, "packed binary"
    )
    with using_settings(spark, PACKED_CONF):
        df.write.parquet(f"{tmp_path}/rows")
        assert max(df.mapInArrow(get_batch_sizes, "size long").collect()).size < 5e6
    (part_file,) = tmp_path.glob("rows/part-*")
    assert pq.read_metadata(part_file).num_row_groups >= 5


def test_cleans_up_intermediate_tables_and_restores_conf(spark, tmp_path, monkeypatch):
    docs = documents(spark, TEXTS)
    original_conf = [spark.conf.get(key, None) for key in PACKED_CONF]
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    scores = ClassLanguageModel.fit(docs, replace(FAST_SETTINGS, sweeps=0)).score(docs)
    remaining_tables = {
        folder.name.partition("-")[0] for folder in tmp_path.glob("wardcast-*/*")
    }
    assert "words" in remaining_tables and not remaining_tables & {
        "codes",
        "contexts",
        "profiles",
    }
    assert scores.count() == len(TEXTS)
    assert [spark.conf.get(key, None) for key in PACKED_CONF] == original_conf
