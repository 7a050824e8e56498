import itertools
import random

import pytest
from pyspark.sql import functions as F

from foldwise.operators.metrics import evaluate, to_class_counts
from foldwise.plans import evaluation
from foldwise.plans.tuning import replay_successive_halving
from foldwise.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, by_key, get_physical_plan, write_tables

RANKING_METRICS = ["roc_auc", "average_precision"]


@pytest.fixture
def predictions(spark):
    rng = random.Random(5)
    rows = [
        (0, rng.random() < 0.4, round(rng.random(), 1), rng.randint(1, 4))
        for _ in range(60)
    ]
    return create_small_dataframe(
        spark, rows, "fold int, y boolean, probability double, times int"
    )


def test_ranking_metrics_match_brute_force(predictions):
    rows = predictions.collect()
    positives, negatives = (
        [row.probability for row in rows if row.y == y] for y in (True, False)
    )
    pair_scores = [
        (p > n) + (p == n) / 2 for p, n in itertools.product(positives, negatives)
    ]
    precisions = [
        sum(q >= p for q in positives) / sum(row.probability >= p for row in rows)
        for p in positives
    ]
    scores = evaluate(
        to_class_counts(predictions, "y"), ["fold"], RANKING_METRICS
    ).first()
    assert scores.roc_auc == pytest.approx(sum(pair_scores) / len(pair_scores))
    assert scores.average_precision == pytest.approx(sum(precisions) / len(precisions))


def test_sample_weights_are_equivalent_to_repeated_rows(predictions):
    repeated_df = predictions.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "times"))
    )
    assert_same_rows(
        evaluate(
            to_class_counts(predictions, "y", "times"),
            ["fold"],
            ["f1", *RANKING_METRICS],
        ),
        evaluate(to_class_counts(repeated_df, "y"), ["fold"], ["f1", *RANKING_METRICS]),
    )


def test_approximate_roc_auc_error_is_bounded_by_near_ties(spark, odd_dir, odd_tables):
    exact = by_key(evaluation.fold_roc_auc(spark, odd_dir), "run_id", "fold")
    estimates = by_key(evaluation.fold_roc_auc_approx(spark, odd_dir), "run_id", "fold")
    assert estimates.keys() == exact.keys()
    deduplicated = {
        (row["run_id"], row["row_id"]): row for row in odd_tables["fold_predictions"]
    }.values()
    for key, expected in exact.items():
        rows = [
            row
            for row in deduplicated
            if (row["run_id"], row["fold"]) == key and row["probability"] is not None
        ]
        by_class = (
            [row["probability"] for row in rows if row["transported"] == label]
            for label in (True, False)
        )
        gaps = [
            abs(positive - negative)
            for positive, negative in itertools.product(*by_class)
        ]
        tolerance = 1e-9 + sum(0 < gap <= 0.001 for gap in gaps) / max(2 * len(gaps), 1)
        assert estimates[key] == pytest.approx(expected, abs=tolerance)


@pytest.mark.parametrize(
    ("metrics", "message"),
    [
        ([], "at least one"),
        (["luck"], "Unknown metric"),
        ({"f1": "up"}, "Unknown direction"),
    ],
)
def test_rejects_invalid_metrics(spark, odd_dir, metrics, message):
    for job in (
        evaluation.fold_classification_metrics,
        evaluation.cross_validation_summary,
    ):
        with pytest.raises(ValueError, match=message):
            job(spark, odd_dir, metrics=metrics)


@pytest.mark.parametrize("factor", [1, 2.5])
def test_rejects_invalid_reduction_factor(spark, odd_dir, factor):
    with pytest.raises(ValueError, match="reduction factor"):
        replay_successive_halving(spark, odd_dir, factor=factor)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(evaluation.inspect_error_segments(spark, small_dir))
    assert "IsNotNull(probability)" in plan
    assert "scored_at" not in plan and "destination" not in plan


def test_run_records_are_upserted_by_run_id(spark, odd_dir, odd_tables, out, tmp_path):
    initial = by_key(evaluation.upsert_run_records(spark, odd_dir, out), "run_id")
    assert (
        by_key(evaluation.upsert_run_records(spark, odd_dir, out), "run_id") == initial
    )
    true_positive = odd_tables["fold_predictions"][0] | {
        "probability": 0.9,
        "transported": True,
    }
    updates = {
        "cv_runs": odd_tables["cv_runs"][:1],
        "fold_predictions": [
            true_positive | {"run_id": 2},
            true_positive | {"run_id": 50},
        ],
    }
    merged = by_key(
        evaluation.upsert_run_records(spark, write_tables(tmp_path, updates), out),
        "run_id",
    )
    assert merged.keys() == {*initial, 50}
    assert {run_id for run_id in initial if merged[run_id] != initial[run_id]} == {2}
    assert merged[2]["accuracy_final"] == merged[50]["accuracy_final"] == 1.0
