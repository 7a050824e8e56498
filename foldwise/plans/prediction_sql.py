"""DuckDB reference queries for scoring with saved trees."""

from foldwise.plans.shared_sql import NUMERIC_COLUMNS, render_per_column

_TREE_SPLIT_FEATURES = [*NUMERIC_COLUMNS, "cryo_sleep", "vip"]

SAVED_TREE_VOTES = f"""
WITH trees AS (
    SELECT fold, leaf_values, [list_position({_TREE_SPLIT_FEATURES}, s.feature) FOR s IN splits] AS places,
        [s.threshold FOR s IN splits] AS thresholds
    FROM saved_trees
    WHERE list_count(places) = len(splits) AND list_count(thresholds) = len(splits)
        AND {render_per_column("len(@) = 2 ** len(splits) AND list_count(@) = len(@)", ["leaf_values", "leaf_rows"], " AND ")}
),
scored AS (
    SELECT row_id, [{render_per_column("@::DOUBLE", _TREE_SPLIT_FEATURES)}] AS x, unnest((SELECT list(trees) FROM trees), max_depth := 2)
    FROM passengers_test
),
models AS (
    SELECT row_id, fold, 1 / (1 + exp(-sum(leaf_values[1 + coalesce(list_sum([
        CASE WHEN x[places[i + 1]] > thresholds[i + 1] THEN 1 << i ELSE 0 END FOR i IN range(len(places))
    ]), 0)::INTEGER]))) AS probability
    FROM scored GROUP BY ALL
),
votes AS (
    SELECT row_id, (count(*) FILTER (probability > 0.5))::INTEGER AS votes, votes >= 5 AS hard_vote,
        avg(probability) AS mean_probability, mean_probability > 0.5 AS soft_vote
    FROM models GROUP BY row_id
)
SELECT * FROM (SELECT row_id FROM passengers_test) LEFT JOIN votes USING (row_id)"""

SAVED_TREE_SUBMISSION = f"""
SELECT * EXCLUDE (transported) FROM sample_submission LEFT JOIN ({SAVED_TREE_VOTES}) USING (row_id)"""
