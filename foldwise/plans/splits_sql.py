"""DuckDB reference queries for the unshuffled split jobs."""

CONTIGUOUS_FOLDS = """
SELECT row_id, row_number() OVER by_key - 1 AS row_no, (ntile(5) OVER by_key - 1)::INTEGER AS fold
FROM passengers_train WINDOW by_key AS (ORDER BY row_id)"""


def _build_stratified_folds_sql(stratify_column: str, fold_column: str) -> str:
    """Build a subquery that allocates folds round-robin, then assigns each class's sorted folds in key order."""
    return f"""(
    WITH classes AS (
        SELECT row_id, min(row_id) OVER (PARTITION BY {stratify_column}) AS class_id
        FROM passengers_train WHERE {stratify_column} IS NOT NULL
    ),
    dealt AS (SELECT *, (row_number() OVER (ORDER BY class_id, row_id) - 1) % 5 AS fold FROM classes)
    SELECT row_id, fold::INTEGER AS {fold_column}
    FROM (SELECT row_id, row_number() OVER (ORDER BY class_id, row_id) AS place FROM dealt)
    JOIN (SELECT fold, row_number() OVER (ORDER BY class_id, fold) AS place FROM dealt) USING (place)
)"""


STRATIFIED_FOLDS = f"""
SELECT * FROM {_build_stratified_folds_sql("transported", "label_fold")}
LEFT JOIN {_build_stratified_folds_sql("destination", "destination_fold")} USING (row_id)"""
