import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from foldwise.llm.components import MAX_EDGES_PER_TASK, connected_components
from foldwise.llm.metric_join import CELL, assign_voronoi_regions
from foldwise.llm.near_duplicates import drop_near_duplicates, find_jaccard_groups
from foldwise.sources.tables import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sort_rows,
    lowercase_ascii,
    prose,
    split_on_whitespace,
)
from tests.support import session_conf


def make_shingles(text):
    words = split_on_whitespace(lowercase_ascii(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_duplicate_groups(rows):
    shingle_sets = [make_shingles(text) for _, text in rows]
    neighbors = [set() for _ in rows]
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            neighbors[i].add(j)
            neighbors[j].add(i)
    for row_index, (doc_id, _) in enumerate(rows):
        component = {row_index}
        while (
            frontier := set().union(*(neighbors[member] for member in component))
            - component
        ):
            component |= frontier
        min_doc_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, len(shingle_sets[row_index]), min_doc_id, len(
            neighbors[row_index]
        )


@pytest.fixture(scope="module")
def rows():
    chain_words = prose("chain", 400).split()
    boilerplate = prose("boilerplate", 60)
    texts = [
        *(apply_random_edits(prose("crowd", 90), seed, seed % 5) for seed in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(f"{boilerplate} {prose(seed, 3 * seed)}" for seed in range(12)),
        *[prose("copied", 30)] * 20,
        *(prose("exactly at the threshold", n_words) for n_words in (34, 44, 58)),
        *(
            "two words",
            "TWO \n Words",
            "words two",
            prose("huge", 30_000),
            apply_random_edits(prose("huge", 30_000), 0, 300),
        ),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, "two words")]


@pytest.mark.usefixtures("small_parts")
def test_groups_and_edge_counts_match_brute_force_when_regions_are_split(spark, rows):
    actual = find_jaccard_groups(
        documents(spark, rows, ["block", "n_shingles", "digest"])
    ).drop("text_hash")
    assert sort_rows(actual.collect()) == sort_rows(brute_force_duplicate_groups(rows))


def test_keeps_one_row_per_group_with_all_columns(spark, rows):
    extra_columns = ["stays", "document", "text_hash", "a.b"]
    deduplicated = drop_near_duplicates(documents(spark, rows, extra_columns))
    canonical_rows = {
        row
        for row, (doc_id, _, min_doc_id, _) in zip(
            rows, brute_force_duplicate_groups(rows)
        )
        if doc_id == min_doc_id
    }
    assert deduplicated.columns == ["doc_id", "text", *extra_columns]
    assert sort_rows(deduplicated.collect()) == sort_rows(
        (*row, *extra_columns) for row in canonical_rows
    )


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_jaccard_groups(documents(spark, []), threshold=0)


def test_voronoi_regions_yield_close_pairs_once_and_prune_most_distant_pairs():
    rng, radius = np.random.default_rng(0), 0.03
    points = rng.random((200, 2)).round(2)
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    random_keys = rng.integers(1 << 63, size=200, dtype=np.uint64)
    assignments = zip(
        *assign_voronoi_regions(
            distances[:, :8], np.full(200, CELL), random_keys, radius
        )
    )
    pair_counts = Counter(
        (point, other_point)
        for (point, region, side), (
            other_point,
            other_region,
            other_side,
        ) in combinations(assignments, 2)
        if region == other_region and (side == CELL or side != other_side)
    )
    assert set(pair_counts.values()) == {1} and len(pair_counts) < 200 * 199 / 2 / 3
    assert all(
        pair in pair_counts
        for pair in combinations(range(200), 2)
        if distances[pair] <= radius
    )


def test_connected_components_are_merged_across_tasks(spark):
    nodes = random.Random(1).sample(range(-500, 500), 120)
    path = nodes[:60]
    hub = nodes[60]
    spokes = nodes[61:]
    edges = [
        *zip(path, path[1:]),
        *((hub, spoke) for spoke in spokes),
        (hub, spokes[0]),
        (999, 999),
    ]
    with session_conf(spark, {MAX_EDGES_PER_TASK.key: 50}):
        actual = dict(
            connected_components(
                create_small_dataframe(spark, edges, "a bigint, b bigint")
            ).collect()
        )
    assert actual == dict.fromkeys(path, min(path)) | dict.fromkeys(
        nodes[60:], min(nodes[60:])
    )
