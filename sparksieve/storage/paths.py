"""File system operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
import time

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if the folder is missing."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    matched_paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    if not matched_paths:
        return []
    # Concatenate the paths in the JVM to avoid a Py4J round trip per path.
    joined_paths = (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(matched_paths)
        .mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0"))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename the folder ``source`` to ``target``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, source)
    if not file_system.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def set_sequential_mtimes(spark: SparkSession, folder: str, pattern: str) -> None:
    """Set the matching files' mtimes at least 1 ms apart in name order, and earlier than any later write."""
    for name in list_names(spark, folder, pattern):
        file_system, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{name}")
        file_system.setTimes(hadoop_path, time.time_ns() // 1_000_000, -1)
        time.sleep(0.001)


class NewFolder:
    """A handle to a newly created folder. Deletion requires this handle, which protects pre-existing folders."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._file_system, self._location = _get_filesystem_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)
        self.uri: str = self._file_system.makeQualified(self._location).toString()

    def rename_to(self, path: str) -> None:
        """Rename the folder to ``path``."""
        rename(self._spark, self.uri, path)
        self.uri, (_, self._location) = qualify_path(
            self._spark, path
        ), _get_filesystem_and_path(self._spark, path)

    def remove_entry(self, name: str) -> None:
        """Delete the file or subfolder ``name`` from the folder."""
        self._file_system.delete(
            _get_filesystem_and_path(self._spark, f"{self.uri}/{name}")[1], True
        )

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)
