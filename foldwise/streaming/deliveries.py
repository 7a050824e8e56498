"""Streaming ingestion of CSV lines that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.passengers.deliveries import passenger_format
from foldwise.session import run_concurrently
from foldwise.sources import manifests
from foldwise.sources.batch_tables import BatchTable
from foldwise.sources.pairs import TrainTestPair
from foldwise.sources.tables import SCHEMAS, create_small_dataframe
from foldwise.sources.workspace import (
    resolve_output_folder,
    overwrite_table,
    temporary_table,
)
from foldwise.streaming.runner import Pace, run_deduplicated_stream, read_table_stream


class DeliveryTables:
    """Output tables for a deduplicated stream of CSV lines.

    Lines that arrive before their header are buffered in a separate table and reread only by the micro-batch
    that contains the header. A stream-stream join would instead keep every line in state indefinitely and
    send all lines of a large file to a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        delivery_format: manifests.DeliveryFormat,
    ) -> None:
        self.format = delivery_format
        lines = create_small_dataframe(spark, [], SCHEMAS["manifest_lines"]).drop(
            "sent_at"
        )
        headers = delivery_format.check_headers(lines)
        validated = delivery_format.check_lines(lines.join(headers, manifests.FILE))
        accepted = delivery_format.accepted(validated)
        self.headers = BatchTable(
            spark, f"{folder}/headers", headers.schema, bucket_by=manifests.FILE
        )
        self.early = BatchTable(
            spark, f"{folder}/early", lines.schema, bucket_by=manifests.FILE
        )
        self.train = BatchTable(spark, f"{folder}/train", accepted.train.schema)
        self.test = BatchTable(spark, f"{folder}/test", accepted.test.schema)
        self.quarantine = BatchTable(
            spark,
            f"{folder}/quarantine",
            manifests.get_rejected_lines(validated).schema,
        )

    def load(self, lines: DataFrame, batch_id: int) -> None:
        """Route a micro-batch to the output tables. A retry completes any writes an interrupted attempt missed."""
        self.headers.append(self.format.check_headers(lines), batch_id)
        buffered = self.early.read_matching(
            lines.filter(manifests.is_header()).select(manifests.FILE), before=batch_id
        )
        with temporary_table(
            self.headers.read_matching(lines.select(manifests.FILE))
        ) as headers:
            self._sort(
                manifests.join_headers(
                    lines.filter(~manifests.is_header()).unionByName(buffered), headers
                ),
                batch_id,
            )

    def _sort(self, joined: DataFrame, batch_id: int) -> None:
        with temporary_table(
            self.format.check_lines(joined.filter(~manifests.is_awaiting_header()))
        ) as validated:
            accepted = self.format.accepted(validated)
            run_concurrently(
                joined.sparkSession,
                lambda: self.early.append(
                    joined.filter(manifests.is_awaiting_header()), batch_id
                ),
                lambda: self.train.append(accepted.train, batch_id),
                lambda: self.test.append(accepted.test, batch_id),
                lambda: self.quarantine.append(
                    manifests.get_rejected_lines(validated), batch_id
                ),
            )

    def accepted(self) -> TrainTestPair:
        return TrainTestPair(self.train.read(), self.test.read())

    def not_loaded(self) -> DataFrame:
        """Return quarantined lines and lines whose file header has not arrived yet."""
        pending = self.early.read().join(
            self.headers.read(), manifests.FILE, "left_anti"
        )
        return self.quarantine.read().unionByName(
            pending.withColumn("reason", F.lit("bad_header"))
        )


def stream_ingest_manifests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest each delivered line exactly once, however late it arrives, and quarantine invalid lines.

    Appends to ``train``, ``test`` and ``quarantine`` in ``streams/deliveries`` and returns the accepted lines.
    When the stream stops, writes ``not_loaded`` there: quarantined lines plus pending lines marked ``bad_header``.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/deliveries"
    tables = DeliveryTables(spark, folder, passenger_format())
    lines = read_table_stream(spark, data_dir, "manifest_lines", pace).drop("sent_at")
    run_deduplicated_stream(lines, manifests.LINE_KEY, tables.load, folder, pace)
    overwrite_table(tables.not_loaded(), f"{folder}/not_loaded")
    return tables.accepted().stacked().drop("split")
