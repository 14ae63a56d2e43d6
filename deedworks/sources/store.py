"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new folder, ``<table>/write=<id>``. A numbered JSON manifest under ``_releases``
lists the folders that make up each table, and readers use the latest manifest. A job that fails before
publishing therefore has no visible effect, a table can be rebuilt from itself, and no stored file is
ever overwritten or deleted.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedworks.functions.expressions import sql_literal
from deedworks.operators.concurrency import map_concurrently
from deedworks.operators.staging import COMPACT_CODEC
from deedworks.sources.filesystem import Folder, escape_glob

_RELEASE_PATH_TEMPLATE = "_releases/{:012d}.json"


class TableStore:
    """A snapshot of the latest or a given ``release`` under ``root``, plus this instance's unpublished changes.

    With ``start_empty`` the store starts with no tables, so publishing replaces all previous content.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        start_empty: bool = False,
        release: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self._folder = Folder(spark, root)
        self.release = release or int(
            PurePosixPath(self._folder.find_last("_releases/*.json") or "0").stem
        )
        manifest = {"tables": {}, "notes": {}}
        if self.release and not start_empty:
            manifest = json.loads(
                self._folder.read_text(_RELEASE_PATH_TEMPLATE.format(self.release))
            )
        self._tables: dict[str, dict[str, Any]] = manifest["tables"]
        self.notes: dict[str, Any] = manifest["notes"]
        self._scans: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        if name not in self:
            raise KeyError(f"{self.root} holds no table {name}")
        if name not in self._scans:
            self._scans[name] = self._scan(name, self.writes(name))
        return self._scans[name]

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read several tables into a dict keyed by name, listing their folders concurrently."""
        return map_concurrently(self.spark, names, self.read)

    def schema(self, name: str) -> StructType:
        """Return a table's schema from its metadata, without listing files."""
        return StructType.fromJson({"fields": self._tables[name]["fields"]})

    def writes(self, name: str) -> dict[str, list[str]]:
        """Return a table's write IDs, each mapped to its superseded departments."""
        return self._tables[name]["writes"]

    def folders(self, name: str) -> list[str]:
        """Return the Parquet folders that hold a table's current rows."""
        return [self._path(name, write_id) for write_id in self.writes(name)]

    def unused_folders(self) -> list[str]:
        """Return unreferenced folders from earlier releases and failed jobs, which can be cleaned up."""
        referenced = {folder for name in self._tables for folder in self.folders(name)}
        all_folders = (
            f"{self._folder.path}/{name}" for name in self._folder.find("*/write=*")
        )
        return [folder for folder in all_folders if folder not in referenced]

    def replace(
        self,
        name: str,
        df: DataFrame,
        divide_by: str | None = None,
        sort_by: Sequence[str] = (),
        gathered: bool = False,
    ) -> None:
        """Replace the entire contents of a table with ``df``.

        The output is partitioned by the column ``divide_by`` and sorted by ``sort_by`` within each partition,
        so that readers can use Parquet statistics for data skipping. See ``append`` for ``gathered``.
        """
        self._set(name, self._write(name, df, divide_by, sort_by, gathered))

    def append(
        self,
        name: str,
        df: DataFrame,
        divide_by: str | None = None,
        gathered: bool = False,
    ) -> None:
        """Append ``df`` to a table, creating the table if needed.

        Set ``gathered`` to skip the shuffle when ``df`` is already partitioned by ``divide_by``.
        """
        metadata = self._write(name, df, divide_by, gathered=gathered)
        self._set(
            name,
            (
                _merge_table_metadata(self._tables[name], metadata)
                if name in self
                else metadata
            ),
        )

    def replace_departments(
        self,
        name: str,
        df: DataFrame,
        departments: Sequence[str],
        gathered: bool = False,
    ) -> None:
        """Replace the given department partitions with the matching rows of ``df``, without rewriting the others."""
        metadata = self._write(
            name, df.filter(df.coddep.isin(*departments)), "coddep", gathered=gathered
        )
        self._set(
            name,
            _merge_table_metadata(
                _exclude_departments(self._tables[name], departments), metadata
            ),
        )

    def last_addition(self, name: str) -> DataFrame:
        """Return the rows that the latest ``append`` added to a table."""
        return self._scan(name, dict([*self.writes(name).items()][-1:]))

    def forget(self, name: str) -> None:
        """Drop a table from the next release."""
        self._tables.pop(name, None)
        self._scans.pop(name, None)

    def inherit(
        self, source_store: "TableStore", except_departments: Iterable[str] = ()
    ) -> None:
        """Add the rows of ``source_store`` outside ``except_departments`` by reference, without rewriting them.

        A table with no department column is inherited only if this store has no table of that name.
        """
        excluded = set(except_departments)
        for name, metadata in source_store._tables.items():
            if any(field["name"] == "coddep" for field in metadata["fields"]):
                inherited = _exclude_departments(metadata, excluded)
                self._set(
                    name,
                    (
                        _merge_table_metadata(self._tables[name], inherited)
                        if name in self
                        else inherited
                    ),
                )
            elif name not in self:
                self._set(name, metadata)

    def publish(self, **notes: Any) -> None:
        """Atomically commit all changes as a new release, storing ``notes`` as metadata for the next job.

        Raises FileExistsError if another writer has published since this store was opened.
        """
        self.notes.update(notes)
        manifest_json = json.dumps({"tables": self._tables, "notes": self.notes})
        self._folder.create_text(
            _RELEASE_PATH_TEMPLATE.format(self.release + 1), manifest_json
        )
        self.release += 1

    def _path(self, name: str, write_id: str) -> str:
        return f"{self._folder.path}/{name}/write={write_id}"

    def _write(
        self,
        name: str,
        df: DataFrame,
        divide_by: str | None,
        sort_by: Sequence[str] = (),
        gathered: bool = False,
    ) -> dict[str, Any]:
        """Write ``df`` to a new folder and return its metadata, with an empty list of departments to exclude."""
        partition_cols = [divide_by] if divide_by else []
        if sort_by:
            df = df.orderBy(*partition_cols, *sort_by)
        elif divide_by and not gathered:
            # Rebalancing gives a small department one file and spreads a large one over many tasks.
            df = df.hint("rebalance", divide_by)
        write_id = uuid.uuid4().hex
        df.write.parquet(
            self._path(name, write_id),
            partitionBy=partition_cols,
            compression=COMPACT_CODEC,
        )
        return {"fields": df.schema.jsonValue()["fields"], "writes": {write_id: []}}

    def _set(self, name: str, metadata: dict[str, Any]) -> None:
        self._tables[name] = metadata
        self._scans.pop(name, None)

    def _scan(self, name: str, writes: dict[str, list[str]]) -> DataFrame:
        schema = self.schema(name)
        columns = schema.fieldNames()
        reader = self.spark.read.schema(schema.add("write", "string"))
        reader = reader.option("basePath", f"{self._folder.path}/{name}")
        df = reader.parquet(
            *(escape_glob(self._path(name, write_id)) for write_id in writes)
        )
        for write_id, excluded in writes.items():
            if excluded:
                codes = ", ".join(map(sql_literal, excluded))
                df = df.filter(f"write != '{write_id}' OR coddep NOT IN ({codes})")
        return df.selectExpr(*columns)


def _exclude_departments(
    table: dict[str, Any], departments: Iterable[str]
) -> dict[str, Any]:
    return {
        **table,
        "writes": {
            key: sorted({*excluded, *departments})
            for key, excluded in table["writes"].items()
        },
    }


def _merge_table_metadata(
    existing: dict[str, Any], incoming: dict[str, Any]
) -> dict[str, Any]:
    """Merge the schemas and writes of two table entries. A column missing from one side reads as null there."""
    existing_names = {field["name"] for field in existing["fields"]}
    new_fields = [
        field for field in incoming["fields"] if field["name"] not in existing_names
    ]
    return {
        "fields": existing["fields"] + new_fields,
        "writes": existing["writes"] | incoming["writes"],
    }
