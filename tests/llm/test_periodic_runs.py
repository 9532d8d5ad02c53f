import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldwise.llm.periodic_runs import (
    RunConfig,
    collapse_runs,
    most_repetitive_run,
    find_runs_in_texts,
)
from foldwise.llm.suffixes import WaveletTree, build_suffix_array
from tests.llm import made_up


def reference_runs(words, config=RunConfig()):
    """Return ``(start, length, period)`` for every run, by brute force over all periods."""
    word_ids = {word: word_id for word_id, word in enumerate(words)}
    codes = np.array([word_ids[word] for word in words])
    periods = {}
    for period in range(1, len(words) // config.min_repeats + 1):
        boundaries = np.diff(
            codes[:-period] == codes[period:], prepend=False, append=False
        )
        start, stop = np.flatnonzero(boundaries).reshape(-1, 2).T
        length = stop - start + period
        is_long_enough = length >= max(config.min_words, config.min_repeats * period)
        for span in zip(
            start[is_long_enough].tolist(), length[is_long_enough].tolist()
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda r: (r[0], r[2]),
    )


def remove_repeated_words(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def make_nested_repeats(rng, depth):
    """Generate recursively nested repeats with random truncation and trailing noise."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = make_nested_repeats(rng, depth - 1) + make_nested_repeats(
        rng, rng.randrange(depth)
    ) * rng.randint(0, 1)
    words = (unit * rng.choice([2, 3, 4, 9, 25]))[:1500]
    return words[rng.randrange(len(unit)) :] + rng.choices("abx", k=rng.randint(0, 2))


def make_fibonacci_word(min_length):
    previous, current = ["a"], ["a", "b"]
    while len(current) < min_length:
        previous, current = current, current + previous
    return current


def detect_runs(texts, config=RunConfig()):
    runs_per_text = find_runs_in_texts(
        pa.array([" ".join(words) for words in texts], pa.string()), config
    )
    return [[tuple(run.values()) for run in runs] for runs in runs_per_text.to_pylist()]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=70))
def test_suffix_array_is_sorted_and_block_ranges_match_occurrences(symbols):
    symbols = [*symbols, -1]
    suffix_array, repeated_blocks = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    for length, blocks in repeated_blocks.items():
        occurrences = {
            start: sorted(suffix_array[low:high]) for start, low, high in zip(*blocks)
        }
        for start in range(0, len(symbols), length):
            block = symbols[start : start + length]
            expected = [
                i for i in range(len(symbols)) if symbols[i : i + length] == block
            ]
            assert occurrences.get(start, [start]) == expected


@pytest.mark.parametrize("size", [1, 2, 63, 64, 65, 256, 1000])
def test_range_successor_matches_linear_scan(size):
    rng = np.random.default_rng(size)
    values = rng.permutation(size)
    lower_bounds = rng.integers(0, size + 3, 300)
    low, high = np.sort(rng.integers(0, size + 1, (2, 300)), axis=0)
    subarrays = (values[start:end] for start, end in zip(low, high))
    expected = [
        min(subarray[subarray >= bound], default=size)
        for subarray, bound in zip(subarrays, lower_bounds)
    ]
    assert (
        WaveletTree.of(values).successor(low, high, lower_bounds).tolist() == expected
    )


@pytest.mark.parametrize(
    "rule", [RunConfig(), RunConfig(1), RunConfig(7, 4), RunConfig(100)]
)
def test_runs_match_brute_force_reference(rule):
    rng = random.Random(rule.min_words)
    texts = [make_nested_repeats(rng, rng.randint(1, 4)) for _ in range(250)] + [
        [],
        make_fibonacci_word(2000),
        [],
    ]
    texts += [(["a"] * n + ["b"]) * 3 + ["a"] * (n % 5) for n in range(1, 140, 3)]
    assert detect_runs(texts, rule) == [reference_runs(words, rule) for words in texts]


def test_run_thresholds_are_exact_at_every_offset():
    for period in (1, 7, 8, 9, 15, 16, 17, 63, 64):
        length, periodic_words = (
            max(24, 3 * period),
            [f"w{i}" for i in range(period)] * 24,
        )
        texts = [
            made_up.words(n, n) + periodic_words[: length - n_trimmed]
            for n in range(70)
            for n_trimmed in (0, 1)
        ]
        assert detect_runs(texts) == [
            r for n in range(70) for r in ([(n, length, period)], [])
        ]


def test_detects_very_long_runs_and_periods():
    unit = made_up.words(50_000, "unit")
    inner_runs = [(1001 * i, 1000, 1) for i in range(200)]
    assert detect_runs([["ha"] * 300_000, unit * 4, (["ha"] * 1000 + ["!"]) * 200]) == [
        [(0, 300_000, 1)],
        [(0, 200_000, 50_000)],
        [inner_runs[0], (0, 200_200, 1001), *inner_runs[1:]],
    ]


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError):
        RunConfig(min_repeats=2)


def test_collapse_keeps_first_period_and_preserves_whitespace(spark):
    rng = random.Random(0)
    texts = [
        " Title\n\n" + "go on\n" * 12 + "end. ",
        "a " * 24 + "b " * 24 + "c d " * 13,
    ]
    texts += [" ".join(make_nested_repeats(rng, 3)) for _ in range(40)]
    collapsed_df = collapse_runs(made_up.documents(spark, enumerate(texts)))
    actual = sorted(
        collapsed_df.select(
            "doc_id", "text", most_repetitive_run(F.col("runs"))
        ).collect()
    )
    assert actual[:2] == [
        (0, " Title\n\ngo on\nend. ", (1, 24, 2)),
        (1, "a b c d ", (0, 24, 1)),
    ]
    for words, row in zip(map(str.split, texts), actual):
        assert row["text"].split() == remove_repeated_words(
            words, reference_runs(words)
        )


def test_collapse_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    collapsed_df = collapse_runs(odd_docs.withColumn("runs", F.lit("own")))
    assert Counter(collapsed_df.drop("runs").collect()) == Counter(odd_docs.collect())
    assert collapsed_df.where("size(runs) = 0").count() == odd_docs.count()
    duplicates_df = collapse_runs(made_up.documents(spark, [(None, "ha " * 30)] * 2))
    assert duplicates_df.select("text", "runs").collect() == [("ha ", [(0, 30, 1)])] * 2
    assert collapse_runs(no_docs).collect() == []
