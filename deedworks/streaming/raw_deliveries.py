"""Streaming ingestion of raw text files from a landing folder into the stored sale table."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from deedworks.operators.joins import semi_join, union_all
from deedworks.operators.staging import stage
from deedworks.sources.deliveries import DELIVERY_FILES, check_lines, with_any_fault
from deedworks.sources.store import TableStore
from deedworks.sources.text_files import TextFiles
from deedworks.streaming.history import AppendOnlyTable
from deedworks.streaming.sales import SaleUpsert


class RawDeliveries(SaleUpsert):
    """Validates each ``.txt`` file in ``landing`` and upserts sales from the valid ones, with each sale's first line.

    A file must be renamed into place atomically and is read only once, so a correction needs a new name. A batch's
    validation results and sales are published together. Empty and hidden files, which Spark's file stream never
    reports, are picked up by the next batch or at the end of ``catch_up``.
    """

    columns = (*SaleUpsert.columns, "file_name", "no_ligne")
    judged = AppendOnlyTable("file_verdicts", "verdict", "file_name")
    histories = (*SaleUpsert.histories, judged)

    def source(self, reader: DataStreamReader) -> DataFrame:
        return TextFiles(self.spark, self.landing, DELIVERY_FILES).stream(reader)

    def apply(self, batch: DataFrame, store: TableStore) -> None:
        folder = TextFiles(store.spark, self.landing, DELIVERY_FILES)
        sizes = self._arrivals(folder, store)
        lines = folder.numbered_lines(
            with_any_fault, union_all([batch, *folder.hidden_lines(sizes)])
        )
        new_files = store.spark.createDataFrame(
            pa.table(
                {
                    "file_name": pa.array(list(sizes), "string"),
                    "n_bytes": pa.array(sizes.values(), "int64"),
                }
            )
        )
        # Files that arrived after this batch was planned are deferred to the next batch.
        batch_files = semi_join(new_files, lines, ["file_name"]).union(
            new_files.filter("n_bytes = 0")
        )
        validation = check_lines(lines, batch_files, folder.encoded_names)
        self.judged.add(store, validation.report)
        if validation.n_valid or self.sales.name not in store:
            super().apply(
                stage(validation.staged_lines().select(*self.fields), "lines"), store
            )

    def catch_up(self) -> None:
        super().catch_up()
        folder = TextFiles(self.spark, self.landing, DELIVERY_FILES)
        store = TableStore(self.spark, self.target)
        if (
            self.sales.name not in store
            or folder.hidden
            and folder.hidden.intersection(self._arrivals(folder, store))
        ):
            self.commit(folder.lines().limit(0), store)

    def verdicts(self) -> DataFrame:
        """Return each processed file's ``verdict``, with the ``reason`` and ``first_bad_line`` for rejected files."""
        return TableStore(self.spark, self.target).read(self.judged.name).drop("shard")

    def _arrivals(self, folder: TextFiles, store: TableStore) -> dict[str, int]:
        return folder.arrivals(
            store.read(self.judged.name) if self.judged.name in store else None
        )
