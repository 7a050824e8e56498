from collections import Counter
from functools import partial

import pytest
from foldwise.plans.explanation import attribute_saved_trees
from tests.shapley import compute_shapley_values
from tests.support import by_key


def worth(tree, passenger, known, level=0, leaf=0):
    """Return the expected tree output, weighting branches by training row count for features not in ``known``."""
    if level == len(tree["splits"]):
        return tree["leaf_values"][leaf]
    feature, threshold = tree["splits"][level].values()
    branches = [leaf, leaf + (1 << level)]
    if feature in known:
        exceeds_threshold = (
            passenger[feature] is not None and passenger[feature] > threshold
        )
        return worth(tree, passenger, known, level + 1, branches[exceeds_threshold])
    row_counts = [sum(tree["leaf_rows"][branch :: 2 << level]) for branch in branches]
    weights = (
        [count / sum(row_counts) for count in row_counts]
        if sum(row_counts)
        else [0.5, 0.5]
    )
    return sum(
        weight * worth(tree, passenger, known, level + 1, branch)
        for weight, branch in zip(weights, branches)
    )


def test_attributions_match_brute_force_shapley_values(spark, odd_dir, odd_tables):
    actual = by_key(attribute_saved_trees(spark, odd_dir), "row_id", "feature")
    valid_trees = [tree for tree in odd_tables["saved_trees"] if tree["fold"] != 77]
    for passenger in odd_tables["passengers_test"]:
        expected = Counter()
        for tree in valid_trees:
            features = {split["feature"] for split in tree["splits"]}
            expected.update(
                compute_shapley_values(features, partial(worth, tree, passenger))
            )
        for feature, total in expected.items():
            assert actual.pop((passenger["row_id"], feature))[
                "attribution"
            ] == pytest.approx(total / 10)
    assert not actual
