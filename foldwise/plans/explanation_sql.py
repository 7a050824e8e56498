"""DuckDB reference queries for the jobs that aggregate logged attributions."""

from foldwise.plans.shared_sql import PREDICTIONS

_PER_FOLD = f"""(
    SELECT run_id, fold, feature, count(*) AS n_rows, avg(abs(attribution)) AS prediction_contribution,
        avg(abs(y - p) - abs(y - (p - attribution))) AS error_contribution, avg(abs(y - p)) AS mae
    FROM (SELECT DISTINCT * FROM feature_attributions WHERE attribution IS NOT NULL)
    JOIN (SELECT *, transported::INTEGER AS y, predicted::INTEGER AS p FROM {PREDICTIONS}) USING (run_id, row_id)
    GROUP BY ALL
)"""

FOLD_CONTRIBUTIONS = f"SELECT * EXCLUDE (mae) FROM {_PER_FOLD}"

FEATURE_CONTRIBUTIONS = f"""
SELECT run_id, feature, count(*)::INTEGER AS n_folds,
    least(avg(prediction_contribution), median(prediction_contribution)) AS prediction_contribution,
    greatest(avg(error_contribution), median(error_contribution)) AS error_contribution,
    greatest(avg(mae), median(mae)) AS mae
FROM {_PER_FOLD} GROUP BY ALL"""


def _build_weakest_feature_sql(criterion: str, sort_direction: str) -> str:
    order_by = f"ORDER BY round({criterion}_contribution, 9) {sort_direction}, feature"
    return f"""
    SELECT run_id, '{criterion}' AS criterion, first(feature {order_by}) AS feature,
        first({criterion}_contribution {order_by}) AS contribution, count(*)::INTEGER AS n_features
    FROM ({FEATURE_CONTRIBUTIONS}) GROUP BY run_id"""


WEAKEST_FEATURES = f"{_build_weakest_feature_sql('error', 'DESC')} UNION ALL {_build_weakest_feature_sql('prediction', 'ASC')}"
