import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from foldwise.llm import components, near_duplicates, queries
from foldwise.llm.components import connected_components
from foldwise.llm.darts import WeightedSets, compute_signatures
from foldwise.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from foldwise.session import create_local_df
from tests.llm import made_up


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def reference_duplicate_classes(rows):
    """Compute duplicate classes by brute force from all-pairs weighted Jaccard similarity."""
    shingle_sets = {}
    for doc_id, text in rows:
        words = made_up.split(text.lower())
        shingles = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        shingle_sets[doc_id] = {
            hash((shingle, i)) for shingle, n in shingles.items() for i in range(n)
        }

    def is_similar(a, b):
        return 9 * len(a & b) >= 4 * (len(a) + len(b))

    return reference_connected_components(
        shingle_sets,
        [
            p
            for p in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, p))
        ],
    )


def apply_random_edits(words, n_edits, seed):
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def get_class_ids(docs, config=SimilarityConfig()):
    return dict(duplicate_classes(docs, config).select("doc_id", "class_id").collect())


@pytest.mark.parametrize("scale", [0.001, 1, 5000])
def test_signature_match_rate_estimates_weighted_jaccard(scale):
    rng = np.random.default_rng(0)
    weights = (
        scale * rng.exponential(size=60) * rng.uniform([[1], [0.9], [0.2]], 1, (3, 60))
    )
    elements = np.tile(np.arange(60, dtype=np.uint64), 3)
    signatures = compute_signatures(
        WeightedSets(np.repeat(range(3), 60), elements, weights.ravel(), 3), 4000
    )
    for a, b in combinations(range(3), 2):
        similarity = (
            weights[[a, b]].min(axis=0).sum() / weights[[a, b]].max(axis=0).sum()
        )
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            similarity, abs=0.03
        )


def test_signatures_are_fully_populated_and_independent_of_batching():
    texts = [
        "",
        "one",
        "a a a a a a a a a",
        *(made_up.make_text(n, n) for n in range(5, 400, 3)),
    ]
    batched = compute_signatures(WeightedSets.of_shingles(pa.array(texts), 5), 125)
    unbatched = [
        compute_signatures(WeightedSets.of_shingles(pa.array([text]), 5), 125)[0]
        for text in texts
    ]
    assert batched.all() and np.array_equal(batched, unbatched)


@pytest.mark.parametrize("links_per_task", [20, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(400, 600)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    edges = [(a, b) for a, b in edges if a != b]
    edges_df = create_local_df(spark, edges, "a bigint, b bigint")
    actual = dict(connected_components(edges_df, links_per_task).collect())
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {
        node: expected[component_id] for node, component_id in actual.items()
    } == expected
    assert len(set(actual.values())) == len(set(expected.values()))


def test_star_graphs_contract_in_one_iteration_with_no_remaining_edges(
    spark, monkeypatch
):
    remaining_edge_counts = []

    def spy_connected_components(edges_df, *args):
        remaining_edge_counts.append(edges_df.where("a != b").count())
        return connected_components(edges_df, *args)

    monkeypatch.setattr(components, "connected_components", spy_connected_components)
    components_df = connected_components(
        spark.range(3, 30_000).selectExpr("id AS a", "id % 3 AS b")
    )
    assert remaining_edge_counts == [0]
    assert dict(components_df.collect()) == {node: node % 3 for node in range(30_000)}


@pytest.mark.parametrize("block_bytes", [20_000, 1 << 20])
def test_skewed_buckets_do_not_lose_duplicates(spark, no_broadcast, block_bytes):
    short_base = made_up.words(110, "cloud")
    long_base = made_up.words(300, "base")
    texts = [apply_random_edits(short_base, 2, i) for i in range(120)] + [
        apply_random_edits(long_base, 1, i) for i in range(100)
    ]
    texts += [
        f"{made_up.make_text(90, 'footer')} {made_up.make_text(35, i)}"
        for i in range(80)
    ]
    texts += [
        " ".join(made_up.words(500, "chain")[i : i + 100]) for i in range(0, 400, 8)
    ]
    rows = list(enumerate(texts + [made_up.make_text(50, "copy")] * 180))
    expected = reference_duplicate_classes(rows)
    assert 1 < len({expected[i] for i in range(120)}) < 110
    assert (
        get_class_ids(
            made_up.documents(spark, rows), SimilarityConfig(block_bytes=block_bytes)
        )
        == expected
    )


def test_texts_sharing_only_boilerplate_skip_tiled_comparison(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_tiles")
    rows = [
        (i, f"{made_up.make_text(90, 'footer')} {made_up.make_text(35, i)}")
        for i in range(300)
    ]
    assert get_class_ids(made_up.documents(spark, rows)) == {i: i for i in range(300)}


def test_threshold_is_exact_and_shingles_are_weighted_by_count(spark):
    words = made_up.words(104, 0)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:84]).upper()),
        (3, " ".join(words[21:])),
    ]
    rows += [(4, "a b c d e " * 10), (5, "a b c d e " * 30)]
    assert get_class_ids(made_up.documents(spark, rows)) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
    }


def test_deduplicates_edge_case_rows_to_one_row_per_class(spark, odd_docs):
    duplicates_df = made_up.documents(
        spark, [(9, made_up.LONG_TEXT[9:]), (8, made_up.make_text(80, "unnamed"))]
    )
    docs = odd_docs.union(made_up.with_conflicting_columns(duplicates_df))
    blank_rows = [(doc_id, 1, 4, doc_id == 1) for doc_id in (1, 2, 3, None)]
    paired_rows = [
        (5, 5, 2, True),
        (9, 5, 2, False),
        (8, 8, 2, True),
        (None, 8, 2, False),
    ]
    other_rows = [(4, 4, 1, True), *[(6, 6, 2, True), (7, 7, 1, True)] * 2]
    actual = duplicate_classes(docs).drop("row").collect()
    assert Counter(actual) == Counter(blank_rows + paired_rows + other_rows)
    deduplicated = drop_near_duplicates(docs).collect()
    assert sorted(row["doc_id"] for row in deduplicated) == [1, 4, 5, 6, 7, 7, 8]
    assert set(deduplicated) <= set(docs.collect())


def test_empty_input_produces_empty_output(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_report_matches_all_pairs_reference(spark, medium_dir):
    actual = queries.near_duplicate_classes(spark, medium_dir).collect()
    class_ids = reference_duplicate_classes(
        made_up.fetch_rows(medium_dir, "SELECT doc_id, text FROM documents")
    )
    sizes = Counter(class_ids.values())
    assert sorted(actual) == sorted(
        (i, class_id, sizes[class_id], i == class_id)
        for i, class_id in class_ids.items()
    )


def test_unspaced_texts_are_compared_by_character(spark):
    # Synthetic text of random CJK characters.
    text = "".join(
        random.Random(0).choices([chr(0x4E00 + i) for i in range(500)], k=6000)
    )
    rows = [(1, text[:3000]), (2, f"{text[:2999]}。"), (3, text[3000:])]
    assert get_class_ids(made_up.documents(spark, rows)) == {1: 1, 2: 1, 3: 3}


def test_tiles_cover_cross_component_pairs_with_a_plain_text_and_scale_linearly(spark):
    def check_and_count_assignments(n_extra_nodes):
        rows = [
            (1, i, 0 if i < 30 else i, 100, i % 3 == 0 and i < 45)
            for i in range(45 + n_extra_nodes)
        ]
        schema = (
            "band bigint, node bigint, component bigint, bytes int, is_plain boolean"
        )
        assignments = near_duplicates._tiles(
            create_local_df(spark, rows, schema), 400
        ).collect()
        tiles_by_node = {
            node: {tile for tile, member in assignments if member == node}
            for _, node, *_ in rows
        }
        for a, b in combinations(rows, 2):
            assert (
                tiles_by_node[a[1]] & tiles_by_node[b[1]]
                or a[2] == b[2]
                or not (a[4] or b[4])
            )
        return len(assignments)

    assert check_and_count_assignments(400) <= 4 * check_and_count_assignments(100)


def make_templated_text(seed):
    """Return a synthetic 110-word template with three words replaced by a seed-specific token."""
    words = made_up.words(110, "form")
    for position in random.Random(seed).sample(range(110), 3):
        words[position] = f"name{seed}"
    return " ".join(words)


def test_templated_texts_that_cannot_reach_threshold_are_pruned_before_tiling(
    spark, monkeypatch
):
    original_tile_links = near_duplicates._tile_links
    tiled_node_counts = []

    def spy_tile_links(tiles_df, config):
        tiled_node_counts.append(tiles_df.select("node").distinct().count())
        return original_tile_links(tiles_df, config)

    monkeypatch.setattr(near_duplicates, "_tile_links", spy_tile_links)
    rows = [(i, make_templated_text(i)) for i in range(600)]
    expected = reference_duplicate_classes(rows)
    assert len(set(expected.values())) < len(rows)
    assert get_class_ids(made_up.documents(spark, rows)) == expected
    assert 0 < sum(tiled_node_counts) < len(rows) / 4


def test_pruning_keeps_matches_between_templated_and_shorter_texts(spark):
    texts = [make_templated_text(i) for i in range(200)]
    texts += [" ".join(text.replace("name", "other").split()[:100]) for text in texts]
    texts += [
        " ".join(word for word in text.split() if "name" not in word)
        for text in texts[:200]
    ]
    rows = list(enumerate(texts))
    assert get_class_ids(made_up.documents(spark, rows)) == reference_duplicate_classes(
        rows
    )
