"""Brute-force Shapley values, used as a reference for the optimized implementations."""

from itertools import permutations


def compute_shapley_values(players, value_fn):
    """Average each player's marginal contribution to ``value_fn`` over all permutations."""
    orderings = list(permutations(players))
    values = dict.fromkeys(players, 0.0)
    for ordering in orderings:
        for i, player in enumerate(ordering):
            values[player] += (
                value_fn(ordering[: i + 1]) - value_fn(ordering[:i])
            ) / len(orderings)
    return values
