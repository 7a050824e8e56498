"""Hyperparameter proposals for many studies at once, sampled near the best trials so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.checks import require_integer
from foldwise.functions.cells import integer_divide
from foldwise.functions.seeded import DEFAULT_SEED, uniform
from foldwise.operators.lookup import lookup_join
from foldwise.operators.running import with_position
from foldwise.operators.search_space import draw_near, valid_parameters
from foldwise.operators.trials import STUDY_METRIC_KEYS, as_loss
from foldwise.sources.workspace import materialize

SERIES_KEYS = [*STUDY_METRIC_KEYS, "model_name"]

# The best 1/N of scored trials are the top trials. A series with fewer than N scored trials uses random search.
TOP_TRIAL_DIVISOR = 10
# Maximum numeric perturbation as a fraction of the range, and the probability of not resampling a categorical value.
PERTURBATION_SCALE = 0.15
KEEP_CHOICE_PROBABILITY = 0.65


def propose_trials(
    log_df: DataFrame,
    space_df: DataFrame,
    n_proposals: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a numeric or categorical value for each trial series, ``proposal`` and valid model parameter.

    Each proposal perturbs a randomly selected top trial, ``near_trial_id``. That trial is joined by rank, which
    avoids collecting an entire series in one task.
    """
    require_integer("number of proposals", n_proposals, at_least=1)
    trials_df = materialize(
        log_df.select("trial_id", *SERIES_KEYS, "score", "params").distinct()
    )
    ranked_df = with_position(
        trials_df.dropna(subset="score"),
        [as_loss(F.col("score")), "trial_id"],
        SERIES_KEYS,
    )
    top_trials_df = ranked_df.filter(
        F.col("position") * TOP_TRIAL_DIVISOR < F.col("group_rows")
    )

    series_df = trials_df.groupBy(SERIES_KEYS).agg(F.count("score").alias("n_scored"))
    proposals_df = series_df.withColumn(
        "proposal", F.explode(F.sequence(F.lit(0), F.lit(n_proposals - 1)))
    )
    n_top = integer_divide(F.col("n_scored") + TOP_TRIAL_DIVISOR - 1, TOP_TRIAL_DIVISOR)
    position = F.when(
        F.col("n_scored") >= TOP_TRIAL_DIVISOR,
        F.floor(uniform(seed, *SERIES_KEYS, "proposal") * n_top),
    )
    base_trials_df = proposals_df.withColumn("position", position).join(
        top_trials_df, [*SERIES_KEYS, "position"], "left"
    )

    parameters = F.collect_list(F.struct(*space_df.drop("model_name").columns)).alias(
        "parameters"
    )
    model_params_df = materialize(
        valid_parameters(space_df).groupBy("model_name").agg(parameters)
    )
    joined_df = lookup_join(
        base_trials_df,
        model_params_df,
        ["model_name"],
        spread_by="study_id",
        key_source=trials_df,
    )
    base_values = F.filter(
        "params", lambda entry: entry["param_name"] == F.col("param_name")
    )["param_value"]
    joined_df = joined_df.select("*", F.inline("parameters")).withColumn(
        "anchor", F.get(F.array_compact(base_values), 0)
    )
    value_draw, keep_draw = (
        uniform(seed + offset, *SERIES_KEYS, "proposal", "param_id")
        for offset in (1, 2)
    )
    number, choice = draw_near(
        F.col("anchor"),
        value_draw,
        keep_draw,
        PERTURBATION_SCALE,
        KEEP_CHOICE_PROBABILITY,
    )
    sampled_columns = {
        "near_trial_id": F.col("trial_id"),
        "number_value": number,
        "choice": choice,
    }
    return joined_df.withColumns(sampled_columns).select(
        *SERIES_KEYS, "proposal", "param_id", "param_name", "n_scored", *sampled_columns
    )
