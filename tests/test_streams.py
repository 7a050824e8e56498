"""Streams end with the batch result, whatever the batches, the order of arrival and the restarts."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from foldwise.plans.ingestion_sql import ACCEPTED_LINES, REJECTED_LINES
from foldwise.sources import files
from foldwise.sources.batch_tables import N_BUCKETS
from foldwise.streaming import arrivals, deliveries, monitors
from foldwise.streaming.runner import Pace
from tests.stated_jobs import SQL_BY_STREAMING_JOB
from tests.support import assert_same_rows, run_sql, write_tables

OLD_TIMESTAMP = 1_000_000_000
STREAMED_TABLES = {
    deliveries.stream_ingest_manifests: "manifest_lines",
    arrivals.stream_prepare_passengers: "passengers_test",
    arrivals.stream_score_passengers: "passengers_test",
    arrivals.stream_refresh_encoder: "passengers_train",
    monitors.stream_fold_confusion: "fold_predictions",
    monitors.stream_best_trial: "tuning_trials",
    monitors.stream_vote_tally: "fold_votes",
}


@pytest.mark.parametrize("job", SQL_BY_STREAMING_JOB, ids=lambda job: job.__name__)
def test_a_stream_resumes_after_a_crash_and_takes_up_late_files(
    spark, odd_tables, tmp_path, out, monkeypatch, job
):
    name = STREAMED_TABLES[job]
    rows = odd_tables[name]
    pace = Pace(files_per_batch=1)
    data_dir = write_tables(tmp_path / "data", odd_tables | {name: rows[0::3]})
    write_tables(data_dir, {name: rows[1::3]}, part=1)

    def crash_after_writing_the_second_batch(
        session, path, text="", write=files.write_text
    ):
        write(session, path, text)
        if "/_batches/1." in path:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "write_text", crash_after_writing_the_second_batch)
        job(spark, data_dir, out, pace=pace)
    write_tables(data_dir, {name: rows[2::3]}, part=2)
    os.utime(
        f"{data_dir}/{name}.parquet/part-2.parquet", (OLD_TIMESTAMP, OLD_TIMESTAMP)
    )
    assert_same_rows(
        job(spark, data_dir, out, pace=pace),
        run_sql(SQL_BY_STREAMING_JOB[job], data_dir),
    )


@pytest.mark.parametrize(
    "job", [monitors.stream_fold_confusion, monitors.stream_best_trial]
)
def test_floods_of_copies_count_once_within_and_across_batches(
    spark, odd_tables, tmp_path, out, job
):
    name = STREAMED_TABLES[job]
    rows = odd_tables[name]
    for part, arriving in enumerate(
        [rows[::2] + rows[:1] * 5000, rows + rows[1:2] * 5000, rows]
    ):
        data_dir = write_tables(tmp_path / "data", {name: arriving}, part)
    assert_same_rows(
        job(spark, data_dir, out, pace=Pace(files_per_batch=1)),
        run_sql(SQL_BY_STREAMING_JOB[job], data_dir),
    )


def test_lines_wait_for_their_header(spark, odd_tables, tmp_path, out):
    lines = odd_tables["manifest_lines"]
    data_dir = write_tables(
        tmp_path / "data",
        {"manifest_lines": [line for line in lines if line["line_no"] != 1]},
    )
    assert deliveries.stream_ingest_manifests(spark, data_dir, out).count() == 0
    assert_same_rows(
        spark.read.parquet(f"{out}/streams/deliveries/not_loaded"),
        run_sql(REJECTED_LINES, data_dir),
    )
    write_tables(data_dir, {"manifest_lines": lines}, part=1)
    assert_same_rows(
        deliveries.stream_ingest_manifests(spark, data_dir, out),
        run_sql(ACCEPTED_LINES, data_dir),
    )
    assert_same_rows(
        spark.read.parquet(f"{out}/streams/deliveries/not_loaded"),
        run_sql(REJECTED_LINES, data_dir),
    )


def test_a_small_batch_of_votes_touches_only_its_own_bucket(
    spark, odd_tables, tmp_path, out
):
    vote = odd_tables["fold_votes"][0] | {"run_id": 1, "fold": 0, "probability": 0.9}
    data_dir = write_tables(
        tmp_path / "data",
        {"fold_votes": [vote | {"row_id": row_id} for row_id in range(200)]},
    )
    monitors.stream_vote_tally(spark, data_dir, out)
    standing = Path(f"{out}/streams/votes/standing")
    own = (
        f"bucket={spark.sql(f'SELECT pmod(xxhash64(1L, 7L), {N_BUCKETS})').first()[0]}"
    )
    # The other buckets are corrupted on purpose, so that reading any of them would fail.
    for path in standing.glob("batch=0/*/*.parquet"):
        if path.parent.name != own:
            path.write_text("not Parquet")
    write_tables(data_dir, {"fold_votes": [vote | {"row_id": 7, "fold": 1}]}, part=1)
    assert [
        row.row_id
        for row in monitors.stream_vote_tally(spark, data_dir, out)
        .filter("n_votes = 2")
        .collect()
    ] == [7]
    assert [path.name for path in standing.glob("batch=1/bucket=*")] == [own]
