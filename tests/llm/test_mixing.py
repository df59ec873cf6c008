"""Tests for source mixing: per-source targets, epoch caps and block packing."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_edge_case_documents
from tests.support import assert_same_rows, make_dataframe
from wardcast.llm.mixing import MixSettings, mix_sources

SETTINGS = MixSettings(volume=1.5, max_epochs=2, block_words=8, shard_blocks=50)
SOURCES = ["B", "a", "a", "a", "a", "b", "é", "é", None]
# Each word encodes its document ID and position within the document.
ROWS = [
    (n, " ".join(f"{n}:{i}" for i in range(n % 41)), SOURCES[n % 9]) for n in range(900)
]


@pytest.fixture(scope="module")
def docs(spark):
    return make_dataframe(spark, "doc_id long, text string, source string", ROWS)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, (3, 1, 2), SETTINGS)


@pytest.fixture(scope="module")
def usage(mix):
    return mix.usage().collect()


@pytest.fixture(scope="module")
def blocks(mix):
    return sorted(mix.blocks().collect())


def test_each_source_meets_its_target(usage):
    sizes, sampled_counts = Counter(), Counter()
    for row in usage:
        assert row.size == row.doc_id % 41 and row.taken <= 2 * row.size
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    weights = {"B": 3, "a": 1, "b": 2, "é": 3, None: 1}
    targets = brute_force.compute_mix_targets(sizes, weights, 1.5, 2)
    assert {row.source: row.source_size for row in usage} == sizes
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert sampled_counts == pytest.approx(targets, abs=0.5)


def test_block_contents_match_reported_usage(usage, blocks):
    word_counts = Counter(word for block in blocks for word in block.text.split())
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == {row.doc_id: row.taken for row in usage if row.taken}
    assert max(word_counts.values()) == 2
    assert all(
        SOURCES[n % 9] == block.source for block in blocks for n in block.doc_ids
    )


def test_shards_are_full_with_partial_blocks_only_at_epoch_ends(blocks):
    assert [(b.shard, b.slot) for b in blocks] == [
        divmod(n, 50) for n in range(len(blocks))
    ]
    assert max(len(block.text.split()) for block in blocks) == 8
    assert (
        max(Counter(b.source for b in blocks if len(b.text.split()) < 8).values()) <= 2
    )


def test_source_counts_per_shard_have_multinomial_variance(blocks):
    is_source_a = np.array([block.source == "a" for block in blocks])
    counts = is_source_a[: len(blocks) // 50 * 50].reshape(-1, 50).sum(axis=1)
    assert counts.var() == pytest.approx(50 * is_source_a.var(), rel=0.5)


def test_mix_depends_on_seed_but_not_partitioning(docs, blocks):
    repartitioned_mix = mix_sources(docs.repartition(5), (3, 1, 2), SETTINGS)
    assert sorted(repartitioned_mix.blocks().collect()) == blocks
    reseeded_mix = mix_sources(docs, (3, 1, 2), replace(SETTINGS, seed=1))
    assert sorted(reseeded_mix.blocks().collect()) != blocks


def test_named_weights_on_edge_cases(spark):
    mix = mix_sources(
        make_edge_case_documents(spark),
        {"a": 1, None: 1, "b": 0},
        MixSettings(max_epochs=3),
    )
    included = [row for row in EDGE_CASE_ROWS if row[2] in ("a", None)]
    expected = [
        (r[0], 3 * len(brute_force.words(r[1])) * (r in included))
        for r in EDGE_CASE_ROWS
    ]
    assert_same_rows(mix.usage().select("doc_id", "taken"), expected)
    word_counts = Counter(
        word for row in mix.passages().collect() for word in row.text.split(" ")
    )
    assert word_counts == Counter(
        word for row in included * 3 for word in brute_force.words(row[1])
    )
