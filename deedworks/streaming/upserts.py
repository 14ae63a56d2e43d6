"""Keyed upserts and deletes on a stored table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from deedworks.functions.expressions import aliased_exprs
from deedworks.sources.store import TableStore


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, updated by appending changed rows.

    Write cost scales with the number of changes in a batch, not with table size. Reads return the latest
    version of each key, and the table is compacted once it has accumulated ``max_folders`` folders.
    """

    name: str
    keys: Sequence[str]
    max_folders: int = 16

    def read(self, store: TableStore) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        versions = store.read(self.name)
        columns = versions.drop("_version", "_deleted").columns
        latest_expr = f"max_by(struct({', '.join(columns)}, _deleted), _version)"
        latest_rows = (
            versions.groupBy(*self.keys)
            .agg(*aliased_exprs(_row=latest_expr))
            .select("_row.*")
        )
        return latest_rows.filter("NOT _deleted").drop("_deleted")

    def merge(
        self, store: TableStore, changes: DataFrame, delete_if: str = "false"
    ) -> None:
        """Upsert ``changes``. Rows matching ``delete_if`` are written as tombstones that delete their key."""
        if self.name in store and len(store.folders(self.name)) >= self.max_folders:
            compacted = self.read(store).selectExpr(
                "*", "0L AS _version", "false AS _deleted"
            )
            store.replace(self.name, compacted)
        version_key = f"{self.name}_version"
        store.notes[version_key] = version = store.notes.get(version_key, 0) + 1
        store.append(
            self.name,
            changes.selectExpr(
                "*", f"{version}L AS _version", f"{delete_if} AS _deleted"
            ),
        )
