"""Streaming checks on incoming deliveries: file validation and late-arriving line detection."""

from pyspark.sql import DataFrame

from deedworks.fields import INBOX_LINE_FIELDS, select_staged_fields
from deedworks.functions.codes import with_department
from deedworks.functions.expressions import aliased_exprs
from deedworks.operators.groups import over_preceding_rows
from deedworks.operators.joins import null_safe_join, semi_join
from deedworks.operators.sizes import broadcast_if_small
from deedworks.operators.staging import stage
from deedworks.sources.deliveries import with_fault
from deedworks.sources.store import TableStore
from deedworks.streaming.history import AppendOnlyTable, hash_bucket_expr
from deedworks.streaming.job import StreamJob
from deedworks.streaming.replay import get_file_arrivals
from deedworks.streaming.upserts import UpsertTable

_FILE_KEYS = ["file_name"]


class FileIntake(StreamJob):
    """Maintains a validation result for each delivered file as its lines arrive in any order.

    A new line may precede those already seen, which changes the header and every line number. Each
    line's offset and fault are therefore stored, and a batch revalidates only the files it adds lines to.
    """

    fields = INBOX_LINE_FIELDS
    line_faults = AppendOnlyTable(
        "line_faults", hash_bucket_expr("file_name"), "file_name"
    )
    histories = (line_faults,)
    verdicts = UpsertTable("file_verdicts", _FILE_KEYS)

    def transform(self, stream: DataFrame) -> DataFrame:
        deliveries = stream.filter("endswith(file_name, '.txt')")
        return with_fault(deliveries).select("file_name", "byte_offset", "fault")

    def apply(self, batch: DataFrame, store: TableStore) -> None:
        batch = stage(batch, "new-lines")
        existing_lines = semi_join(
            self.line_faults.near(store, batch), batch, _FILE_KEYS
        )
        lines = batch.union(stage(existing_lines, "earlier-lines"))
        self.line_faults.add(store, batch)
        headers = lines.groupBy("file_name").agg(
            *aliased_exprs(header="min(byte_offset)")
        )
        errors = (
            null_safe_join(lines.filter("fault IS NOT NULL"), headers, _FILE_KEYS)
            .filter("byte_offset > header")
            .groupBy("file_name")
            .agg(
                *aliased_exprs(
                    n_bad="count(*)",
                    at="min(byte_offset)",
                    reason="min_by(fault, byte_offset)",
                )
            )
        )
        by_file = null_safe_join(
            lines, broadcast_if_small(stage(errors, "faults")), _FILE_KEYS
        ).groupBy("file_name")
        validation_results = by_file.agg(
            *aliased_exprs(
                n_lines="count(*) - 1",
                n_bad="coalesce(max(n_bad), 0)",
                first_bad_line="nullif(count_if(byte_offset < at), 0)",
                reason="max(reason)",
                valid="max(n_bad) IS NULL",
            )
        )
        self.verdicts.merge(store, validation_results)

    def result(self, store: TableStore) -> DataFrame:
        return self.verdicts.read(store)


class LateLines(StreamJob):
    """Counts late lines per file and department.

    A line is late if it is dated more than ``grace_days`` before its department's high-water mark, the
    latest date in earlier files. Drops must contain complete files and land in arrival order.
    """

    fields = select_staged_fields(
        "file_name", "received_at", "code_departement", "date_mutation"
    )
    late_lines = AppendOnlyTable("late_lines", "left(coddep, 1)", "coddep")
    histories = (late_lines,)
    grace_days = 180

    def apply(self, batch: DataFrame, store: TableStore) -> None:
        daily = with_department(batch).groupBy("file_name", "coddep", "date_mutation")
        daily = stage(
            daily.agg(
                *aliased_exprs(n_lines="count(*)", received_at="min(received_at)")
            ),
            "days",
        )
        daily = daily.filter("coddep IS NOT NULL").join(
            get_file_arrivals(daily), "file_name"
        )

        arrival_keys = ["coddep", "arrival"]
        seen_dates = daily.selectExpr(*arrival_keys, "date_mutation AS newest_date")
        if self.late_lines.name in store:
            seen_dates = seen_dates.union(
                self.late_lines.near(store, daily).select(*seen_dates.columns)
            )
        high_water_marks = (
            seen_dates.groupBy(*arrival_keys)
            .agg(*aliased_exprs(newest="max(newest_date)"))
            .selectExpr(
                *arrival_keys,
                f"max(newest) {over_preceding_rows(['coddep'], 'arrival')} AS frontier",
            )
        )
        report = (
            daily.join(high_water_marks, arrival_keys)
            .groupBy("file_name", *arrival_keys, "frontier")
            .agg(
                *aliased_exprs(
                    n_lines="sum(n_lines)",
                    n_late=f"sum(if(datediff(frontier, date_mutation) > {self.grace_days}, n_lines, 0))",
                    oldest_date="min(date_mutation)",
                    newest_date="max(date_mutation)",
                )
            )
        )
        self.late_lines.add(store, report)

    def result(self, store: TableStore) -> DataFrame:
        return store.read(self.late_lines.name).drop("arrival", "newest_date", "shard")
