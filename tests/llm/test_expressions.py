"""Tests for shared column expressions and helpers that run in Python workers."""

import subprocess
import sys
from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.support import make_dataframe
from wardcast.llm import batches, html_text, latent_semantics, shingles, zstd_frames
from wardcast.llm.expressions import permute, exclusive_scan


def test_exclusive_scan_accumulates_preceding_elements(spark):
    arrays = [list(range(3, 3 + length)) for length in (0, 1, 2, 3, 4, 8, 9, 10, 1000)]
    df = make_dataframe(spark, "a array<int>", [(values,) for values in arrays])
    for values, sums in df.select(
        "a", exclusive_scan(F.col("a"), lambda a, b: a + b)
    ).collect():
        assert sums == [0, *accumulate(values)][:-1]


def test_permute_is_bijective_for_any_size_and_varies_by_key(spark):
    cases = [
        (size, key, i) for size in (1, 2, 7, 100) for key in (1, 2) for i in range(size)
    ]
    df = make_dataframe(spark, "size long, key int, i long", cases)
    permutations = {}
    permuted = permute(df.i, df.size, df.key)
    for size, key, index in df.select("size", "key", permuted).collect():
        permutations.setdefault((size, key), []).append(index)
    assert all(
        sorted(values) == list(range(size))
        for (size, _), values in permutations.items()
    )
    assert sum(a == b for a, b in zip(permutations[100, 1], permutations[100, 2])) < 6


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \t\n\x0b\x1c é\U0001f600")), st.integers(1, 20))
def test_splitting_batch_slices_preserves_all_words(texts, size):
    array = pa.array(texts, pa.string())
    words = []
    counts = []
    for batch_slice in batches.slice_by_bytes(array, size):
        slice_words, slice_counts = batches.split_words(array[batch_slice])
        words = words + slice_words.to_pylist()
        counts = counts + slice_counts.tolist()
    assert words == [word for text in texts for word in brute_force.words(text)]
    assert counts == [len(brute_force.words(text)) for text in texts]


def test_pickled_tasks_run_without_package_installed(tmp_path):
    render = html_text.render
    start_archive = zstd_frames.start_archive
    shingle_sets = shingles.shingle_sets
    term_frequencies = latent_semantics.term_frequencies
    texts = pa.array(["a b"])
    task = cloudpickle.dumps(
        lambda: (
            render("<p>a"),
            start_archive([], 3),
            shingle_sets(texts, 5),
            term_frequencies(texts),
        )
    )
    script = "import pickle, sys; sys.modules['wardcast'] = None; pickle.load(sys.stdin.buffer)()"
    subprocess.run([sys.executable, "-c", script], input=task, cwd=tmp_path, check=True)
