"""Test the analysis of logged tuning trials on small studies with hand-computed expected results."""

import math
from datetime import UTC, datetime, timedelta
from statistics import fmean

import pytest

from foldwise.plans import tuning
from tests.support import assert_same_rows, by_key, write_tables


def trial(trial_id, score, rung_scores=None, study_id=1, model_name="model", **params):
    return {
        "trial_id": trial_id,
        "study_id": study_id,
        "model_name": model_name,
        "encoding_name": "NE",
        "metric": "mae",
        "params": [
            {"param_name": name, "param_value": str(value)}
            for name, value in params.items()
        ],
        "rung_scores": rung_scores,
        "score": score,
        "finished_at": datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=trial_id),
    }


@pytest.fixture(scope="module")
def study_dir(tmp_path_factory):
    trials = [
        trial(0, 4.0, [1.0], depth=2, kind="a"),
        trial(1, 2.0, [3.0], depth=2, kind="a"),
        trial(2, 3.0, [3.0], depth=10, kind="a"),
        trial(3, 1.0, [7.0, 1.0], depth=10, kind="b"),
        trial(4, None, [6.0], depth=5, kind="c"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("study"), {"tuning_trials": trials + trials[:1]}
    )


def columns(df, *names):
    return sorted(map(tuple, df.select(*names).collect()))


def test_computes_study_history_and_score_distribution(spark, study_dir):
    history = columns(
        tuning.trace_study_history(spark, study_dir),
        "trial_id",
        "best_so_far",
        "gap_to_best",
    )
    assert history == [(0, 4, 3), (1, 2, 1), (2, 2, 1), (3, 1, 0)]
    distribution = columns(
        tuning.study_score_distribution(spark, study_dir), "score", "share_as_good"
    )
    assert distribution == [(1, 0.25), (2, 0.5), (3, 0.75), (4, 1)]


def test_slices_scores_by_parameter_and_parameter_pair(spark, study_dir):
    depth_df = tuning.slice_scores_by_parameter(spark, study_dir).filter(
        "param_name = 'depth'"
    )
    assert columns(depth_df, "low", "n_trials", "mean_score", "best_score") == [
        (2, 2, 3, 2),
        (10, 2, 2, 1),
    ]
    pairs_df = tuning.slice_scores_by_parameter_pair(spark, study_dir)
    actual = columns(
        pairs_df, "slice_a", "slice_b", "low_a", "low_b", "mean_score", "best_trial_id"
    )
    assert actual == [
        ("0", "a", 2, None, 3, 1),
        ("2", "a", 10, None, 3, 2),
        ("2", "b", 10, None, 1, 3),
    ]


def test_aggregates_scores_by_rung(spark, study_dir):
    first_rung, second_rung = (
        row[2:]
        for row in sorted(tuning.trace_scores_by_rung(spark, study_dir).collect())
    )
    assert first_rung == (0, 5, 4, 3, 1, 7, 4, pytest.approx(-3 / math.sqrt(10)), 5)
    assert second_rung == (1, 1, 1, 1, 1, 1, 1, None, 1)


def test_high_cardinality_does_not_inflate_parameter_importance(spark, tmp_path):
    trials = [
        trial(i, float(i % 2), decisive=i % 2, unique=f"u{i}", noise=f"n{i // 3}")
        for i in range(60)
    ]
    importances = by_key(
        tuning.rank_parameter_importance(
            spark, write_tables(tmp_path, {"tuning_trials": trials})
        ),
        "param_name",
    )
    assert {name: row["importance"] for name, row in importances.items()} == {
        "decisive": 1,
        "unique": 0,
        "noise": 0,
    }
    assert importances["decisive"]["main_effect"] == 0.25


def test_proposals_cluster_around_known_optimum(spark, tmp_path, out):
    grid = [
        (10.0**power, depth, kind)
        for power in range(-6, 1)
        for depth in range(1, 21)
        for kind in "abc"
    ]
    trials = [
        trial(
            i,
            5 * abs(math.log10(rate) + 4) + abs(depth - 15) + 20 * (kind != "b"),
            rate=rate,
            depth=depth,
            kind=kind,
        )
        for i, (rate, depth, kind) in enumerate(grid)
    ]
    trials += [
        trial(1000, 1.0, study_id=2, depth=3),
        trial(1001, None, study_id=3, model_name="unlisted"),
    ]
    fields = (
        "param_id",
        "param_name",
        "param_type",
        "low_bound",
        "high_bound",
        "log_scale",
        "choices",
    )
    search_space = [
        (1, "rate", "float", 1e-6, 1.0, True),
        (2, "depth", "int", 1.0, 20.0),
        (3, "kind", "categorical", *[None] * 3, [*"abc"]),
    ]
    tables = {
        "tuning_trials": trials,
        "search_spaces": [
            dict(zip(fields, row), model_name="model") for row in search_space
        ],
    }
    proposals = tuning.propose_next_trials(
        spark, write_tables(tmp_path / "data", tables), out, n_proposals=40
    ).toArrow()

    samples = by_key(proposals, "study_id", "proposal", "param_name")
    assert len(samples) == 2 * 40 * 3 and {
        row["near_trial_id"] for key, row in samples.items() if key[0] == 2
    } == {None}
    top_trial_ids = sorted(
        range(len(grid)), key=lambda trial_id: trials[trial_id]["score"]
    )[:42]
    rates, depths, kinds = (
        [samples[1, i, name] for i in range(40)] for name in ("rate", "depth", "kind")
    )
    for rate, depth in zip(rates, depths):
        base_params = grid[rate["near_trial_id"]]
        assert (
            rate["near_trial_id"] in top_trial_ids
            and abs(math.log10(rate["number_value"] / base_params[0])) <= 6 / 5
        )
        assert depth["number_value"] in range(
            max(base_params[1] - 3, 1), min(base_params[1] + 3, 20) + 1
        )
    assert fmean(math.log10(row["number_value"]) for row in rates) == pytest.approx(
        -4, abs=0.5
    )
    assert fmean(row["number_value"] for row in depths) == pytest.approx(14.5, abs=1.5)
    assert 0.6 <= fmean(row["choice"] == "b" for row in kinds) <= 0.95
    assert (
        spark.read.parquet(f"{out}/reports/studies_without_space").first().study_id == 3
    )
    reordered_dir = write_tables(
        tmp_path / "reordered", tables | {"tuning_trials": trials[::-1] + trials[:9]}
    )
    assert_same_rows(
        tuning.propose_next_trials(spark, reordered_dir, n_proposals=40), proposals
    )
