"""DuckDB SQL reference queries for the hyperparameter tuning jobs."""

from foldwise.plans.shared_sql import UNION

_TRIALS = "(SELECT DISTINCT *, CASE WHEN metric = 'mae' THEN 1 ELSE -1 END AS sense FROM tuning_trials)"

BEST_TRIALS = f"""
SELECT * FROM (
    SELECT study_id, metric, count(*) AS n_trials, count(*) - count(score) AS n_failed FROM {_TRIALS} GROUP BY ALL
) LEFT JOIN (
    SELECT study_id, metric, trial_id AS best_trial_id, score AS best_score, model_name, encoding_name, params
    FROM {_TRIALS} WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY study_id, metric ORDER BY sense * score, finished_at, trial_id) = 1
) USING (study_id, metric)"""

IMPROVING_TRIALS = f"""
SELECT trial_id, study_id, metric, model_name, encoding_name, score, sense * best_loss AS previous_best,
    row_number() OVER (PARTITION BY model_name, encoding_name ORDER BY finished_at, trial_id) AS serial,
    model_name || '_' || encoding_name || '_best_trial_' || serial AS run_name
FROM (
    SELECT *, min(sense * score) OVER (
        PARTITION BY study_id, metric ORDER BY finished_at, trial_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS best_loss
    FROM {_TRIALS} WHERE score IS NOT NULL
)
WHERE best_loss IS NULL OR sense * score < best_loss"""


def _build_rung_cte(rung: int) -> str:
    promoted_filter = (
        f"trial_id IN (SELECT trial_id FROM rung_{rung - 1} WHERE promoted)"
        if rung
        else "true"
    )
    return f"""
rung_{rung} AS (
    SELECT trial_id, {rung} AS rung, study_id, metric, rung_scores[{rung + 1}] AS rung_score,
        count(*) OVER (PARTITION BY study_id, metric) AS n_entrants,
        row_number() OVER (PARTITION BY study_id, metric ORDER BY sense * rung_score, trial_id) AS place,
        place <= ceil(n_entrants / 2) AS promoted
    FROM {_TRIALS} WHERE rung_score IS NOT NULL AND {promoted_filter}
)"""


HALVING_RUNGS = f"""
WITH {",".join(map(_build_rung_cte, range(5)))}
{UNION.join(f"SELECT * FROM rung_{rung}" for rung in range(5))}"""

STUDY_HISTORY = f"""
SELECT trial_id, study_id, metric, finished_at, score,
    sense * min(sense * score) OVER (PARTITION BY study_id, metric ORDER BY finished_at, trial_id) AS best_so_far,
    sense * best_so_far - min(sense * score) OVER (PARTITION BY study_id, metric) AS gap_to_best
FROM {_TRIALS} WHERE score IS NOT NULL"""

SCORE_DISTRIBUTION = f"""
SELECT DISTINCT study_id, metric, score, count(*) OVER (PARTITION BY study_id, metric, score) AS n_trials,
    cume_dist() OVER (PARTITION BY study_id, metric ORDER BY sense * score) AS share_as_good
FROM {_TRIALS} WHERE score IS NOT NULL"""

_SLICED_PARAMS = rf"""(
    SELECT *, (rank() OVER (PARTITION BY study_id, metric, param_name, choice ORDER BY number) - 1) * 5
        // count(*) OVER (PARTITION BY study_id, metric, param_name, choice) AS place
    FROM (
        SELECT DISTINCT *,
            CASE WHEN regexp_full_match(param_value, '-?\d+(\.\d+)?([eE][-+]?\d\d?)?')
                THEN try_cast(param_value AS DOUBLE) END AS number,
            CASE WHEN number IS NULL THEN param_value END AS choice
        FROM (SELECT trial_id, study_id, metric, sense, score, unnest(params, recursive := true) FROM {_TRIALS})
        WHERE score IS NOT NULL AND param_name IS NOT NULL AND param_value IS NOT NULL
    )
)"""

PARAMETER_SLICES = f"""
SELECT study_id, metric, param_name, choice, min(number) AS low, max(number) AS high, count(*) AS n_trials,
    avg(score) AS mean_score, arg_min(score, sense * score) AS best_score
FROM {_SLICED_PARAMS} GROUP BY study_id, metric, param_name, choice, place"""

PARAMETER_IMPORTANCE = f"""
SELECT * EXCLUDE (beyond_chance),
    coalesce(main_effect / nullif(sum(main_effect) OVER (PARTITION BY study_id, metric), 0), 0) AS importance
FROM (
    SELECT study_id, metric, param_name, count(*) AS n_trials,
        var_pop(mean) - (count(DISTINCT (choice, place)) - 1) * avg((score - mean) ** 2)
            / nullif(count(*) - count(DISTINCT (choice, place)), 0) AS beyond_chance,
        CASE WHEN beyond_chance > 1e-12 * max(mean * mean) THEN beyond_chance ELSE 0 END AS main_effect
    FROM (
        SELECT *, avg(score) OVER (PARTITION BY study_id, metric, param_name, choice, place) AS mean
        FROM {_SLICED_PARAMS}
    )
    GROUP BY study_id, metric, param_name
)"""

PARAMETER_PAIR_SLICES = rf"""
WITH settings AS (
    SELECT *, CASE WHEN regexp_full_match(param_value, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
        AND isfinite(try_cast(param_value AS DOUBLE)) THEN try_cast(param_value AS DOUBLE) END AS parsed
    FROM (
        SELECT trial_id, study_id, metric, sense, score, unnest(params, recursive := true),
            generate_subscripts(params, 1) AS place
        FROM {_TRIALS}
    )
    WHERE score IS NOT NULL AND param_name IS NOT NULL AND param_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trial_id, param_name ORDER BY place) = 1
), sliced AS (
    SELECT *, CASE WHEN count(parsed) OVER parameter = count(*) OVER parameter THEN parsed END AS number,
        (rank() OVER (parameter ORDER BY parsed) - 1) * 5 // count(*) OVER parameter AS digit,
        CASE WHEN number IS NULL THEN param_value ELSE digit::VARCHAR END AS slice
    FROM settings WINDOW parameter AS (PARTITION BY study_id, metric, param_name)
)
SELECT a.study_id, a.metric, a.param_name AS param_a, b.param_name AS param_b, a.slice AS slice_a, b.slice AS slice_b,
    min(a.number) AS low_a, max(a.number) AS high_a, min(b.number) AS low_b, max(b.number) AS high_b,
    count(*) AS n_trials, avg(a.score) AS mean_score, arg_min(a.score, a.sense * a.score) AS best_score,
    first(a.trial_id ORDER BY a.sense * a.score, a.trial_id) AS best_trial_id
FROM sliced a JOIN sliced b ON a.trial_id = b.trial_id AND a.param_name < b.param_name
GROUP BY ALL"""

RUNG_SCORES = f"""
WITH cells AS (
    SELECT * FROM (
        SELECT trial_id, study_id, metric, sense, score, unnest(rung_scores) AS value,
            generate_subscripts(rung_scores, 1)::INTEGER - 1 AS rung
        FROM {_TRIALS}
    ) WHERE value IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY study_id, metric, rung ORDER BY sense * value) AS place,
        rank() OVER (finished ORDER BY value) + count(*) OVER (finished ORDER BY value) AS x,
        rank() OVER (finished ORDER BY score) + count(*) OVER (finished ORDER BY score) AS y
    FROM cells WINDOW finished AS (PARTITION BY study_id, metric, rung, score IS NULL)
)
SELECT study_id, metric, rung, count(*) AS n_trials, avg(value) AS mean_score, median(value) AS median_score,
    arg_min(value, place) AS best_score, arg_max(value, place) AS worst_score, count(score) AS n_finished,
    CASE WHEN count(DISTINCT score) > 1 AND count(DISTINCT value) FILTER (score IS NOT NULL) > 1
        THEN round(corr(x, y) FILTER (score IS NOT NULL), 9) END AS rank_correlation,
    max(place) FILTER (trial_id = best_trial_id) AS winner_place
FROM ranked LEFT JOIN (SELECT study_id, metric, best_trial_id FROM ({BEST_TRIALS})) USING (study_id, metric)
GROUP BY study_id, metric, rung"""
