"""Feature selection by simulated annealing on a cross-validated score."""

from __future__ import annotations

import logging
import math
import random
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.checks import require_integer, require_one_of
from foldwise.functions.seeded import DEFAULT_SEED
from foldwise.learning.cross_validation import cross_validate, is_better
from foldwise.learning.learners import Learner
from foldwise.learning.packed_set import PackedSet
from foldwise.learning.training_set import TrainingSet
from foldwise.operators.metrics import METRIC_DIRECTIONS
from foldwise.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

FeatureSubset = frozenset[str]

MIN_TEMPERATURE = 0.01
# Each schedule maps (start temperature, cooling rate, cooling steps) to the current temperature.
COOLING_SCHEDULES: dict[str, Callable[[float, float, int], float]] = {
    "geometric": lambda start, rate, steps: start * rate**steps,
    "linear": lambda start, rate, steps: start - rate * steps,
    "slow": lambda start, rate, steps: start / (1 + rate * steps * start),
}
DEFAULT_COOLING_RATES = {"geometric": 0.95, "linear": 0.02, "slow": 5.0}

_LOG_SCHEMA = (
    "iteration int, candidate_features array<string>, candidate_score double, outcome string, "
    "accept_probability double, random_draw double, current_features array<string>, current_score double, "
    "best_score double"
)


@dataclass(frozen=True)
class AnnealingConfig:
    """Configuration for a simulated annealing search.

    A candidate that is worse by d is accepted with probability ``exp(-strictness * d / temperature)``.
    ``protected`` features are included in every subset and count towards ``min_features``.
    """

    n_iterations: int = 50
    protected: Sequence[str] = ()
    min_features: int = 2
    start_share: float = 0.66
    metric: str = "accuracy"
    cooling: str = "geometric"
    cooling_rate: float | None = None
    start_temperature: float = 1.0
    iterations_per_step: int = 1
    strictness: float = 1.0
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require_one_of("cooling schedule", self.cooling, COOLING_SCHEDULES)
        require_one_of("metric", self.metric, METRIC_DIRECTIONS)
        require_integer("smallest number of features", self.min_features, at_least=1)
        require_integer(
            "number of iterations per cooling step",
            self.iterations_per_step,
            at_least=1,
        )

    def temperatures(self) -> Iterator[float]:
        """Yield the temperature for each iteration, stopping early if it falls below ``MIN_TEMPERATURE``."""
        rate = (
            DEFAULT_COOLING_RATES[self.cooling]
            if self.cooling_rate is None
            else self.cooling_rate
        )
        for i in range(self.n_iterations):
            temperature = COOLING_SCHEDULES[self.cooling](
                self.start_temperature, rate, i // self.iterations_per_step
            )
            if temperature < MIN_TEMPERATURE:
                return
            yield temperature

    def first_subset(
        self, features: Collection[str], rng: random.Random
    ) -> FeatureSubset:
        """Return the protected features plus a random sample of others, to reach ``start_share`` of all features."""
        for name in self.protected:
            require_one_of("protected feature", name, features)
        unprotected = sorted({*features} - {*self.protected})
        size = min(
            max(round(self.start_share * len(features)), self.min_features),
            len(features),
        )
        return frozenset(
            [
                *self.protected,
                *rng.sample(unprotected, max(size - len({*self.protected}), 0)),
            ]
        )

    def next_subset(
        self,
        current: FeatureSubset,
        features: Collection[str],
        visited: Collection[FeatureSubset],
        rng: random.Random,
    ) -> FeatureSubset | None:
        """Sample a move type, then an unvisited neighbour of that type; return None if all neighbours are visited."""
        unselected = sorted({*features} - current)
        removable = sorted(current - {*self.protected})
        additions = [current | {new} for new in unselected]
        replacements = [
            current - {old} | {new} for old in removable for new in unselected
        ]
        removals = [
            current - {old} for old in removable if len(current) > self.min_features
        ]
        unvisited = (
            [s for s in moves if s not in visited]
            for moves in (additions, replacements, removals)
        )
        moves_by_type = [moves for moves in unvisited if moves]
        return rng.choice(rng.choice(moves_by_type)) if moves_by_type else None


def run_feature_annealing(
    training_set: TrainingSet | PackedSet, learner: Learner, config: AnnealingConfig
) -> DataFrame:
    """Run the search and return its log, one row per iteration. Every subset is scored on the same folds."""

    def score_subset(subset: FeatureSubset) -> float:
        result = cross_validate(
            training_set.restricted(sorted(subset)),
            learner,
            [config.metric],
            config.seed,
        )
        return result.final_score(config.metric)

    return run_annealing(
        training_set.spark, training_set.binning.features, score_subset, config
    )


def run_annealing(
    spark: SparkSession,
    features: Collection[str],
    score_fn: Callable[[FeatureSubset], float],
    config: AnnealingConfig,
) -> DataFrame:
    """Run simulated annealing with ``score_fn`` as the objective and return the search log."""
    rng = random.Random(config.seed)
    direction = METRIC_DIRECTIONS[config.metric]
    current = config.first_subset(features, rng)
    best_score = score_fn(current)
    scores = {current: best_score}
    log_rows = [
        (
            0,
            sorted(current),
            best_score,
            "Start",
            None,
            None,
            sorted(current),
            best_score,
            best_score,
        )
    ]
    for iteration, temperature in enumerate(config.temperatures(), start=1):
        candidate = config.next_subset(current, features, scores, rng)
        if candidate is None:
            break
        scores[candidate] = score_fn(candidate)
        if is_better(scores[candidate], scores[current], direction):
            outcome = "Improved"
            probability = None
            draw = None
        else:
            probability = math.exp(
                -config.strictness
                * abs(scores[candidate] - scores[current])
                / temperature
            )
            draw = rng.random()
            outcome = "Accept" if draw < probability else "Reject"
        if outcome != "Reject":
            current = candidate
        if is_better(scores[candidate], best_score, direction):
            best_score = scores[candidate]
        candidate_fields = (
            iteration,
            sorted(candidate),
            scores[candidate],
            outcome,
            probability,
            draw,
        )
        log_rows.append(
            (*candidate_fields, sorted(current), scores[current], best_score)
        )
        log.info("Iteration %d scores %.4f: %s", iteration, scores[candidate], outcome)
    return create_small_dataframe(spark, log_rows, _LOG_SCHEMA)


def best_subset(search_log: DataFrame) -> DataFrame:
    """Return the ``iteration``, ``features`` and ``score`` of the earliest candidate with the best score."""
    best_score = search_log.agg(F.max_by("best_score", "iteration")).scalar()
    best_df = (
        search_log.filter(F.col("candidate_score") == best_score)
        .orderBy("iteration")
        .limit(1)
    )
    return best_df.select("iteration", "candidate_features", "candidate_score").toDF(
        "iteration", "features", "score"
    )
