"""Map jobs to the reference SQL queries that define their expected results."""

from foldwise.plans import (
    evaluation_sql,
    ingestion_sql,
    prediction_sql,
    splits,
)
from foldwise.streaming import (
    arrivals,
    arrivals_sql,
    deliveries,
    monitors,
    monitors_sql,
)

SQL_BY_STREAMING_JOB = {
    deliveries.stream_ingest_manifests: ingestion_sql.ACCEPTED_LINES,
    arrivals.stream_prepare_passengers: arrivals_sql.PREPARED_PASSENGERS,
    arrivals.stream_score_passengers: prediction_sql.SAVED_TREE_VOTES,
    arrivals.stream_refresh_encoder: arrivals_sql.CATEGORY_ESTIMATES,
    monitors.stream_fold_confusion: monitors_sql.FOLD_OUTCOMES,
    monitors.stream_best_trial: monitors_sql.BEST_SCORES,
    monitors.stream_vote_tally: evaluation_sql.VOTE_TALLIES,
}
