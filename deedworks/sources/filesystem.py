"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_HADOOP_FS_PACKAGE = "org.apache.hadoop.fs"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_indexed_paths(df: DataFrame) -> DataFrame:
    """Return the URI of each file in Spark's file index for ``df``, in the column ``value``."""
    spark = df.sparkSession
    paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toSeq()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )


def _get_relative_name(status: JavaObject, pattern: str) -> str:
    return "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])


class Folder:
    """A folder on the Hadoop file system resolved from its path and the session config.

    Names are relative to the folder. If ``checksums`` is false, local files get no Hadoop ``.crc`` sidecar files.
    """

    def __init__(self, spark: SparkSession, path: str, checksums: bool = True):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, f"{_HADOOP_FS_PACKAGE}.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(path).getFileSystem(hadoop_conf)
        if not checksums and (fs_uri := self._fs.getUri()).getScheme() == "file":
            self._fs = getattr(self._jvm, f"{_HADOOP_FS_PACKAGE}.RawLocalFileSystem")()
            self._fs.initialize(fs_uri, hadoop_conf)

    def __contains__(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    @property
    def location(self) -> str:
        """The folder's fully qualified path, including the file system scheme."""
        return self._qualified("").toString()

    @property
    def uri_path(self) -> str:
        """The folder's URI-encoded absolute path, without scheme or authority."""
        return self._qualified("").toUri().getRawPath().rstrip("/")

    def mounted(self, aliases: Mapping[str, str]) -> tuple[list[str], dict[str, str]]:
        """Return ViewFs paths that expose files under ``aliases``, and the reader options that mount them."""
        targets = {
            alias: self._qualified(name).toUri().toString()
            for alias, name in aliases.items()
        }
        mount_table = f"mount{uuid.uuid5(uuid.NAMESPACE_URL, repr(targets)).hex}"
        links = {
            f"fs.viewfs.mounttable.{mount_table}.link./{alias}": target
            for alias, target in targets.items()
        }
        options = links | {"fs.file.impl": f"{_HADOOP_FS_PACKAGE}.RawLocalFileSystem"}
        return [f"viewfs://{mount_table}/{alias}" for alias in aliases], options

    def _qualified(self, name: str) -> JavaObject:
        return self._fs.makeQualified(self._at(name))

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        return [_get_relative_name(match, pattern) for match in self._matches(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, without fetching the rest from the JVM."""
        matches = self._matches(pattern)
        return _get_relative_name(matches[-1], pattern) if matches else None

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or ()
        )

    def files_named(self, pattern: str) -> list[str]:
        """List the top-level files that match a glob pattern. Unlike ``find``, this supports colons in names."""
        glob_filter = getattr(self._jvm, f"{_HADOOP_FS_PACKAGE}.GlobFilter")(pattern)
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._at(""), glob_filter)
            if entry.isFile()
        ]

    def size(self, name: str) -> int:
        """Return the size of a file in bytes."""
        return self._fs.getFileStatus(self._at(name)).getLen()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising FileExistsError if the destination exists."""
        destination = self._at(new_name)
        if self._fs.exists(destination):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._at(name), destination):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def create_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its name."""
        name = self._create_unique(prefix)
        self._fs.deleteOnExit(self._at(name))
        return name

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its name, and delete it when the context exits."""
        name = self._create_unique(prefix)
        try:
            yield name
        finally:
            self._fs.delete(self._at(name), True)

    def _create_unique(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        return name
