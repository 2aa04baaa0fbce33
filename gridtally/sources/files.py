"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise if a path does not exist, so a missing table is not mistaken for an empty one."""
    if not exists(spark, path):
        raise FileNotFoundError(path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return an existing path fully qualified with its scheme, as Spark reports input files."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getFileStatus(hadoop_path).getPath().toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.create(hadoop_path, True).close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing one."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def hand_over(spark: SparkSession, pattern: str, table: str) -> None:
    """Move completed files matching `pattern` into a table, keeping their parent directory names."""
    fs, glob_path = _resolve_filesystem(spark, pattern)
    join_path = spark._jvm.org.apache.hadoop.fs.Path
    for status in fs.globStatus(glob_path) or ():
        source = status.getPath()
        target_dir = join_path(table, source.getParent().getName())
        fs.mkdirs(target_dir)
        if not fs.rename(source, join_path(target_dir, source.getName())):
            raise OSError(f"cannot move {source.toString()} to {table}")


class ManagedFolder:
    """A directory created and owned by this process, and therefore safe to delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _resolve_filesystem(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory and its contents when the application exits."""
        self._file_system.deleteOnExit(self._location)


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
