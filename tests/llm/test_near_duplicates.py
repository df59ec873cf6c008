"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, make_dataframe, settings_changed
from wardcast.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from wardcast.llm.prefix_filter import find_cross_component_candidates
from wardcast.llm.shingles import shingle_sets


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = [f"edit{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAÉé \n", max_size=30), min_size=2, max_size=4))
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts):
    hashed = [set(values) for values in shingle_sets(pa.array(texts, pa.string()), 5)]
    unhashed = [brute_force.shingles(text) for text in texts]
    assert list(map(len, hashed)) == list(map(len, unhashed))
    assert len(hashed[0] & hashed[1]) == len(unhashed[0] & unhashed[1])


def test_groups_match_brute_force(spark):
    rng = random.Random(0)
    unique_words = [f"w{n}" for n in range(400)]
    texts = [
        *[
            apply_random_edits(generate_prose(0, 120), rng.randint(0, 7), rng)
            for _ in range(300)
        ],
        *[
            apply_random_edits(generate_prose(n // 4 + 1, 80), rng.randint(0, 3), rng)
            for n in range(120)
        ],
        *[
            f"{generate_prose(n + 100, rng.randint(3, 40))} {generate_prose(99, 70)}"
            for n in range(150)
        ],
        *[" ".join(unique_words[n : n + 60]) for n in range(0, 300, 8)],
        *["a b c d e f g h", "A b\tc d e f g", "a b c d e f"],
        *["a b", "A  B", "É b", "é b", "", None],
    ]
    texts = dict(zip(rng.sample(range(-500, 10_000), len(texts)), texts))
    with settings_changed(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 97}):
        groups = group_near_duplicates(documents(spark, texts)).drop("key")
    expected = brute_force.near_duplicate_groups(texts)
    assert_same_rows(
        groups, [(n, size, root, n == root) for n, (size, root) in expected.items()]
    )


def test_prefix_filter_prunes_pairs_without_losing_cross_component_matches(spark):
    rng = random.Random(1)
    sets = [
        set(rng.sample(range(40), rng.randint(30, 40)))
        | {1000 * n + i for i in range(n % 9)}
        for n in range(1, 200)
    ]
    component = [0 if n % 2 else n + 1 for n in range(len(sets))]
    rows = [(n, component[n], list(values)) for n, values in enumerate(sets)]
    nodes = make_dataframe(
        spark, "node long, component long, shingles array<long>", rows
    )
    candidates = {
        (low, high)
        for high, low in find_cross_component_candidates(nodes, 75).collect()
    }
    cross_pairs = {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if component[a] != component[b]
    }
    matches = {
        (a, b) for a, b in cross_pairs if brute_force.is_similar(sets[a], sets[b])
    }
    assert (
        matches
        and matches <= candidates <= cross_pairs
        and len(candidates) < 0.7 * len(cross_pairs)
    )


def test_drops_only_duplicate_row_from_edge_cases(spark):
    deduplicated = drop_near_duplicates(make_edge_case_documents(spark))
    assert deduplicated.columns == make_edge_case_documents(spark).columns
    assert_same_rows(
        deduplicated.select("doc_id", "text", "source"), EDGE_CASE_ROWS[1:]
    )


def test_keeps_lowest_id_in_large_duplicate_group_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr("wardcast.llm.documents.MAX_BROADCAST_ROWS", -1)
    texts = {n: generate_prose(0) + " more" * (n % 2) for n in range(5, 5000)}
    texts |= {None: generate_prose(0), 2: generate_prose(1)}
    assert_same_rows(
        drop_near_duplicates(documents(spark, texts)).select("doc_id"), [(5,), (2,)]
    )
