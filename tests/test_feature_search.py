import math
from itertools import pairwise

import pytest
from foldwise.learning.annealing import AnnealingConfig, best_subset, run_annealing
from foldwise.passengers.columns import FEATURES
from foldwise.plans.feature_search import (
    anneal_feature_subset,
    eliminate_features_recursively,
)


def test_annealing_log_follows_proposal_and_acceptance_rules(spark):
    def score_subset(subset):
        return sum(math.sin(FEATURES.index(name)) for name in sorted(subset)) / 3

    log_df = run_annealing(
        spark, FEATURES, score_subset, AnnealingConfig(protected=["vip"])
    )
    log_rows = log_df.collect()
    assert [row.iteration for row in log_rows] == list(range(51)) and len(
        log_rows[0].candidate_features
    ) == 9
    assert (
        len(
            {
                tuple(row.candidate_features)
                for row in log_rows
                if "vip" in row.candidate_features
            }
        )
        == 51
    )
    assert {row.outcome for row in log_rows} == {
        "Start",
        "Improved",
        "Accept",
        "Reject",
    }
    for previous, row in pairwise(log_rows):
        current = {*previous.current_features}
        candidate = {*row.candidate_features}
        assert len(current - candidate) <= 1 and len(candidate - current) <= 1
        if row.candidate_score > previous.current_score:
            assert (row.outcome, row.accept_probability, row.random_draw) == (
                "Improved",
                None,
                None,
            )
        else:
            probability = math.exp(
                (row.candidate_score - previous.current_score)
                / 0.95 ** (row.iteration - 1)
            )
            assert row.accept_probability == pytest.approx(probability)
            assert row.outcome == (
                "Accept" if row.random_draw < probability else "Reject"
            )
        assert {*row.current_features} == (
            current if row.outcome == "Reject" else candidate
        )
        assert row.best_score == max(previous.best_score, row.candidate_score)
    best = best_subset(log_df).first()
    assert best.score == score_subset(best.features) == log_rows[-1].best_score


def test_annealing_stops_when_subsets_are_exhausted(spark):
    log_df = run_annealing(
        spark, ["a", "b", "c"], lambda subset: 0.5, AnnealingConfig(protected=["a"])
    )
    assert sorted("".join(row.candidate_features) for row in log_df.collect()) == [
        "ab",
        "abc",
        "ac",
    ]


def test_cooling_stops_at_minimum_temperature():
    assert list(
        AnnealingConfig(cooling="linear", cooling_rate=0.25).temperatures()
    ) == [1, 0.75, 0.5, 0.25]
    assert list(AnnealingConfig(cooling="slow", cooling_rate=40).temperatures()) == [
        1,
        1 / 41,
        1 / 81,
    ]
    assert len(list(AnnealingConfig(n_iterations=500).temperatures())) == 90
    with pytest.raises(ValueError, match="Unknown cooling schedule"):
        AnnealingConfig(cooling="sudden")
