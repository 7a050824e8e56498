"""Training and scoring jobs for CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.scores import HARD_VOTE_QUORUM, vote_columns
from foldwise.learning.imputer import FittedImputer
from foldwise.learning.learners import BOOSTED_TREES, Learner
from foldwise.learning.runs import RunStore
from foldwise.operators.encoders import MixedEncoder
from foldwise.passengers import rules
from foldwise.passengers.columns import KEY, LABEL
from foldwise.passengers.features import MIXED, engineer
from foldwise.plans.feature_sets import FeatureSet
from foldwise.plans.ingestion import ingest_manifest_csv
from foldwise.plans.model_imputation import impute_new_rows
from foldwise.plans.prediction import predict_prepared_pair
from foldwise.plans.preparation import (
    Preparation,
    prepare_training_data,
    read_stage,
    run_stages,
)
from foldwise.plans.training import baseline_name, run_baselines, train_baseline_matrix
from foldwise.session import run_concurrently
from foldwise.sources import files
from foldwise.sources.manifests import LINE_KEY, TEST_FILE, TRAIN_FILE
from foldwise.sources.pairs import TrainTestPair
from foldwise.sources.workspace import (
    materialize,
    resolve_output_folder,
    overwrite_table,
)

_PREPARATION_FILE = "preparation.json"


def export_delivered_pair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest record per passenger and file to ``delivered/train.csv`` and ``test.csv``.

    Rejected records go to ``quarantine``. Returns the deduplicated records.
    """
    folder = resolve_output_folder(spark, output_dir)
    latest_record = F.max_by(F.struct("*"), F.struct("delivery_id", "line_no")).alias(
        "last"
    )
    # Spark uses a sort-based aggregate here, which is only fast if the first grouping key has few ties.
    deduplicated = materialize(
        ingest_manifest_csv(spark, data_dir, folder)
        .groupBy(KEY, "file_name")
        .agg(latest_record)
        .select("last.*")
    )
    train, test = (
        deduplicated.filter(F.col("file_name") == name).drop(*LINE_KEY)
        for name in (TRAIN_FILE, TEST_FILE)
    )
    TrainTestPair(train, test.drop(LABEL)).write_csv(f"{folder}/delivered")
    return deduplicated


def predict_from_csv_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    preparation: Preparation = Preparation(),
    learner: str = BOOSTED_TREES,
) -> DataFrame:
    """Run the export, preparation, training and prediction jobs; downstream jobs read only upstream output.

    Returns each deduplicated test record with its predictions, the training row and outlier counts, and CV accuracy.
    """
    folder = resolve_output_folder(spark, output_dir)
    deduplicated = export_delivered_pair(spark, data_dir, folder)
    prepare_training_data(spark, f"{folder}/delivered", folder, preparation=preparation)
    scores = train_baseline_matrix(
        spark,
        folder,
        folder,
        pairs_dir=f"{folder}/selected",
        learners=[learner],
        encodings=[MIXED],
    )
    predictions = predict_prepared_pair(
        spark, folder, run_name=baseline_name(learner, MIXED)
    )

    accuracy = scores.filter(F.col("metric") == "accuracy").first()
    n_train = read_stage(spark, folder, "imputed").train.count()
    counts = {
        "n_train": F.lit(n_train).cast("bigint"),
        "n_outliers": F.lit(n_train - accuracy.n_rows).cast("bigint"),
    }
    test_records = deduplicated.filter(F.col("file_name") == TEST_FILE).select(
        KEY, "delivery_id", "line_no"
    )
    return test_records.join(predictions, KEY, "left").withColumns(
        counts | {"cv_accuracy": F.lit(accuracy.final_score)}
    )


def score_deliveries_with_saved_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str | None = None,
    preparation: Preparation = Preparation(),
    learner: Learner = Learner(BOOSTED_TREES),
    quorum: int | None = HARD_VOTE_QUORUM,
) -> DataFrame:
    """Score every valid record with the imputer, encoder and fold models saved as ``run_name`` in ``output_dir``.

    If ``run_name`` is omitted, a run is first trained on the training set. Scoring fits nothing and writes only to
    ``scored_deliveries``, where it overwrites ``predictions`` and ``quarantine``. Passengers without a group get
    null predictions.
    """
    run_store = RunStore(spark, resolve_output_folder(spark, output_dir))
    run = run_store.find(
        run_name
        or _record_run_with_preparation(run_store, data_dir, preparation, learner)
    )
    run_folder = run_store.folder_of(run.run_id)
    folder = f"{run_store.folder}/scored_deliveries"
    encoders = files.read_json(spark, f"{run_folder}/{_PREPARATION_FILE}")
    records, imputer, encoder, models = run_concurrently(
        spark,
        lambda: ingest_manifest_csv(spark, data_dir, folder),
        lambda: FittedImputer.load(spark, f"{run_folder}/imputer"),
        lambda: MixedEncoder(encoders, KEY, LABEL).load(spark, f"{run_folder}/encoder"),
        lambda: run_store.load_models(run),
    )
    imputed = impute_new_rows(
        materialize(rules.apply_rules(records.drop(LABEL))),
        imputer,
        folder,
        ignore=LINE_KEY,
    )
    scored = models.with_predictions(encoder.transform(engineer(imputed)), "by_fold")
    votes = scored.select(*LINE_KEY, *vote_columns(F.col("by_fold"), quorum))
    return overwrite_table(
        records.select(*LINE_KEY, KEY, LABEL).join(votes, LINE_KEY, "left"),
        f"{folder}/predictions",
    )


def _record_run_with_preparation(
    run_store: RunStore, data_dir: str, preparation: Preparation, learner: Learner
) -> str:
    """Record a run with a snapshot of its fitted imputer and encoder, so later preparation jobs cannot change them."""
    spark, folder = run_store.spark, run_store.folder
    run_stages(spark, data_dir, folder, preparation)
    (run_id,) = run_baselines(
        [FeatureSet.read(spark, f"{folder}/selected/{MIXED}", MIXED)],
        [learner],
        run_store,
        ["accuracy"],
    )
    run_folder = run_store.folder_of(run_id)
    if not files.exists(spark, f"{run_folder}/{_PREPARATION_FILE}"):
        FittedImputer.load(spark, f"{folder}/imputer").save(
            spark, f"{run_folder}/imputer"
        )
        encoder = MixedEncoder(preparation.encoders, KEY, LABEL)
        encoder.load(spark, f"{folder}/encoded/{MIXED}/encoder").save(
            f"{run_folder}/encoder"
        )
        files.write_json(
            spark, f"{run_folder}/{_PREPARATION_FILE}", preparation.encoders
        )
    return baseline_name(learner.name, MIXED)
